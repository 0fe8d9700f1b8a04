"""Keeping a keyed target table in step with full snapshots of a source.

One call of ``sync_run`` is one scheduled load:

1. read the newest logged batch of the target (none: this is the first load),
2. build the change set for the chosen rules and count it (persisted once),
3. if nothing changed, skip the target write,
4. otherwise upsert the changes and write the result as a new batch folder,
5. publish the current batch over the catalog table, and
6. append the load-log row, last.

A run whose snapshot has the same fingerprint as the one applied last skips steps
2 to 4 without reading the target.

Until step 6 the previous batch stays the current one, so a load that stops
midway is invisible and a retry overwrites its unlogged batch folder.  This
assumes one writer per target; it is not a transaction protocol, and the
published copy can run ahead of the log until the retry finishes.

Rules (``SyncRules.mode``):

``audited``       difference on the compared columns; updates stamp
                  ``updated_col``; inserts stamp created and updated.
``created_only``  as audited, but inserts leave ``updated_col`` NULL.
``columns``       difference and upsert of the compared columns, no stamps.
``whole_rows``    difference on all source columns; matched rows are
                  replaced whole, unmatched ones inserted.
``all_rows``      no difference: every source row is upserted whole, so
                  NULL-key rows are added again by every load.
``new_keys``      only source rows with unseen keys are inserted, stamped
                  created; existing rows never change.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapsync.operators.columns import backfill_column, init_audit_columns, merged_schema, widen_columns
from snapsync.operators.diff import diff_columns, diff_rows
from snapsync.operators.joins import new_keys
from snapsync.operators.upsert import (
    ACTION,
    INSERT,
    KEEP,
    SOURCE_PREFIX,
    UPDATE,
    DuplicateKeyError,
    action_counts,
    count_and_max_key_repeat,
    upsert_all,
    upsert_audited,
    upsert_columns,
    without_action,
)
from snapsync.plans.staging import stage_by_day
from snapsync.session import new_workspace
from snapsync.sinks.tables import drop_table, point_table_at, publish_table
from snapsync.state.archive import batch_path, read_batch, rebalanced, write_batch
from snapsync.state.loadlog import DROP, LogEntry, append_entry, latest_entry, logged_file_days

MODES = ("audited", "created_only", "columns", "whole_rows", "all_rows", "new_keys")
STRATEGIES = ("diff_then_upsert", "one_pass")
ONE_PASS_MODES = ("audited", "created_only", "columns", "whole_rows")
# Up to this many keys are sent to every task, so that the target needs no shuffle to meet them.
FEW_KEYS = 1_000_000
# Changed rows are added to a batch in files of about this many.
ROWS_PER_FILE = 250_000


@dataclass(frozen=True)
class SyncTarget:
    """Where a synchronised table lives.

    ``root`` holds one folder per written batch; ``log_path`` is the load log
    (shared by many tables, told apart by ``table_name``); ``publish_as`` is
    the catalog table published after every load: by default a managed
    table that gets a full copy (``publish_mode="copy"``); with
    ``publish_mode="pointer"`` an external table re-pointed at the new batch
    folder, which costs no rewrite however large the target is.  A target
    stored partitioned (``partition_by``) needs its ``schema`` to read
    partition values back with their declared types.
    """

    root: str
    log_path: str
    table_name: str
    keys: tuple[str, ...] = ("id",)
    publish_as: str | None = None
    partition_by: tuple[str, ...] = ()
    schema: StructType | None = None
    publish_mode: str = "copy"

    def __post_init__(self):
        if self.publish_mode == "pointer" and self.partition_by:
            raise ValueError("a partitioned target can only be published as a copy")


@dataclass(frozen=True)
class SyncRules:
    """How a load changes the target (see the module docstring)."""

    mode: str = "audited"
    compare: tuple[str, ...] | None = None
    created_col: str = "created_date"
    updated_col: str = "updated_date"
    # True when every source already has at most one row per non-NULL key
    # (typed lines guarantee it); the repeated-key check is then skipped.
    source_keys_unique: bool = False
    # "diff_then_upsert" (default): difference first, then upsert the change
    # set.  "one_pass": one join of snapshot and target on the key finds the
    # changed rows (see ``one_pass_changes``); both give the same target.
    strategy: str = "diff_then_upsert"

    def __post_init__(self):
        if self.mode not in MODES:
            raise ValueError(f"unknown sync mode {self.mode!r}; expected one of {MODES}")
        if self.strategy not in STRATEGIES:
            raise ValueError(f"unknown strategy {self.strategy!r}; expected one of {STRATEGIES}")
        if self.strategy == "one_pass" and self.mode not in ONE_PASS_MODES:
            raise ValueError(f"the one-pass strategy applies to the modes {ONE_PASS_MODES}")

    @property
    def stamped(self) -> bool:
        return self.mode in ("audited", "created_only", "new_keys")


def read_target(spark: SparkSession, target: SyncTarget, batch_id: int) -> DataFrame:
    """One batch of the target (partitioned targets come back in their declared column order).

    Columns that the target has gained since its schema was declared come last.
    """
    stored = spark.read.parquet(batch_path(target.root, batch_id))
    if target.partition_by:
        return read_batch(spark, target.root, batch_id, merged_schema(target.schema, stored.schema), target.partition_by)
    return stored


def current_target(spark: SparkSession, target: SyncTarget) -> DataFrame | None:
    """The target as of its newest log row, or None before its first load or after a drop."""
    last = latest_entry(spark, target.log_path, target.table_name)
    return None if last is None or last.operation == DROP else read_target(spark, target, last.batch_id)


def drop_target(spark: SparkSession, target: SyncTarget, run_ts: datetime) -> LogEntry:
    """Drop the published table and mark the target dropped in the log.

    The next load then recreates the target from its snapshot alone.  Earlier
    batch folders stay on storage as history; no reader reaches them through
    the log any more.
    """
    if target.publish_as:
        drop_table(spark, target.publish_as)
    last = latest_entry(spark, target.log_path, target.table_name)
    return append_entry(
        spark, target.log_path, table_name=target.table_name, batch_id=0 if last is None else last.batch_id,
        batch_ts=run_ts, operation=DROP, n_rows=0, previous=last,
    )


def initial_target(source: DataFrame, rules: SyncRules, run_ts: datetime) -> DataFrame:
    """The first load: the target is the source (with audit stamps if the rules keep them)."""
    if rules.mode == "new_keys":
        return source
    if rules.stamped:
        return init_audit_columns(source, run_ts, rules.created_col, rules.updated_col)
    return source


def conform_to_target(source: DataFrame, current: DataFrame) -> DataFrame:
    """Cast source columns to the target's types where they differ (matched by name).

    Daily files read with inference can drift (a number column read as text);
    comparing them as they are would report false changes.  The cast follows
    the session's ANSI setting, so with ANSI on a value that does not fit
    fails the load before anything is written.
    """
    types = {f.name: f.dataType for f in current.schema.fields}
    if all(f.name not in types or f.dataType == types[f.name] for f in source.schema.fields):
        return source
    return source.select(
        *[F.col(f.name).cast(types[f.name]).alias(f.name) if f.name in types else F.col(f.name) for f in source.schema.fields]
    )


def change_set(source: DataFrame, current: DataFrame, target: SyncTarget, rules: SyncRules) -> DataFrame:
    """The source rows this load has to apply."""
    keys = list(target.keys)
    source = conform_to_target(source, current)
    if rules.mode in ("audited", "created_only", "columns"):
        cols = compared(source, rules)
        return diff_columns(source, current, cols)
    if rules.mode == "whole_rows":
        return diff_rows(source, current)
    if rules.mode == "new_keys":
        return new_keys(source, current, keys)
    return source


def apply_changes(
    current: DataFrame, changes: DataFrame, target: SyncTarget, rules: SyncRules, run_ts: datetime
) -> DataFrame:
    """The new target with the upsert action column."""
    keys = list(target.keys)
    changes = conform_to_target(changes, current)
    if rules.mode in ("audited", "created_only"):
        values = [c for c in changes.columns if c not in keys]
        return upsert_audited(
            current, changes, keys, values, run_ts, rules.created_col, rules.updated_col,
            stamp_inserts_updated=(rules.mode == "audited"),
        )
    if rules.mode == "columns":
        values = [c for c in changes.columns if c not in keys]
        return upsert_columns(current, changes, keys, values)
    if rules.mode in ("whole_rows", "all_rows"):
        return upsert_all(current, changes, keys)
    known = changes.select(*[c for c in changes.columns if c in current.columns]).withColumn(ACTION, F.lit(INSERT))
    return current.withColumn(ACTION, F.lit(KEEP)).unionByName(known, allowMissingColumns=True)


def _null_safe_equal(left: Sequence[Column], right: Sequence[Column]) -> Column:
    cond = F.lit(True)
    for a, b in zip(left, right):
        cond = cond & a.eqNullSafe(b)
    return cond


def compared(source: DataFrame, rules: SyncRules) -> list[str]:
    """The source columns that decide whether a row has changed."""
    return [c for c in rules.compare if c in source.columns] if rules.compare else source.columns


def fingerprint(source: DataFrame, rules: SyncRules) -> Column:
    """An aggregate that tells whether two snapshots hold the same lines, in whatever order.

    NULL for rules under which a second application of a snapshot could change the target.
    """
    if rules.mode in ("all_rows", "new_keys"):
        return F.lit(None).cast("string")
    columns = [F.col(c) for c in compared(source, rules)]
    # XOR alone would miss lines that come twice.  Sums of 24 bits fit a long for any number of lines.
    other = F.xxhash64(F.lit(1), *columns)
    sums = [F.sum(F.shiftrightunsigned(other, shift).bitwiseAND(F.lit((1 << 24) - 1))) for shift in (0, 24)]
    types = ",".join(f"{c} {source.schema[c].dataType.simpleString()}" for c in compared(source, rules))
    return F.concat_ws("/", F.lit(f"{rules.mode}({types})"), F.count(F.lit(1)), F.bit_xor(F.xxhash64(*columns)), *sums)


def new_lines(snapshots: DataFrame, target: SyncTarget, rules: SyncRules, day_col: str) -> DataFrame:
    """The snapshot lines that can change a target which took all earlier days of ``snapshots``.

    A line that equals its key's line on the last day that had the key is in the target
    already; where only unseen keys count, so is every key after its first day.  Lines
    with a NULL key all stay.  Needs at most one line per day and non-NULL key, except for
    ``new_keys``.
    """
    keyed = _null_safe_keys([F.col(k) for k in target.keys])
    by_key = Window.partitionBy(*target.keys)
    if rules.mode == "new_keys":
        is_new = F.col(day_col) == F.min(day_col).over(by_key)
    else:
        columns = compared(snapshots.drop(day_col), rules)
        snapshots = snapshots.select(day_col, *columns)
        before = by_key.orderBy(day_col)
        same = _null_safe_equal([F.col(c) for c in columns], [F.lag(c).over(before) for c in columns])
        is_new = ~same | (F.row_number().over(before) == 1)
    seen = snapshots.where(keyed).withColumn("__new", is_new).where("__new").drop("__new")
    return seen.unionByName(snapshots.where(~keyed))


def _shared_keys(df: DataFrame, keys: Sequence[str], few: bool) -> DataFrame:
    """The keys of ``df`` for a join that keeps or drops target rows.

    Spark judges a stored table's size by its compressed files, so a side that grows with
    the data is broadcast only when its rows have been counted.
    """
    found = df.select(*keys).where(_null_safe_keys([F.col(k) for k in keys]))
    return F.broadcast(found) if few else found.distinct().hint("merge")


def _kept_changes(changes: DataFrame, few: bool) -> DataFrame:
    """``changes`` persisted for the steps of one load.

    Adaptive execution leaves a persisted result in as many parts as its shuffles have, so
    that a ``few`` rows would keep hundreds of nearly empty tasks busy in each step.
    """
    parts = changes.coalesce(changes.sparkSession.sparkContext.defaultParallelism) if few else changes
    return parts.persist(StorageLevel.MEMORY_AND_DISK)


def _in_few_files(changes: DataFrame, n_rows: int) -> DataFrame:
    """Persisted ``changes`` in as many parts as their number of rows asks for.

    Each part becomes a file of the new batch.  Spark counts every file as some megabytes
    when it deals them to tasks: next to many tiny files, the large ones would all be read,
    and then written again, by one task.
    """
    return changes.coalesce(n_rows // ROWS_PER_FILE + 1)


def grown(current: DataFrame, source: DataFrame, rules: SyncRules) -> DataFrame:
    """The target with the source's new columns, NULL in all rows it already has, and its wider number types."""
    current = widen_columns(current, source.select(*compared(source, rules)).schema)
    types = {f.name: f.dataType for f in source.schema.fields}
    new = [c for c in compared(source, rules) if c not in current.columns]
    return current.withColumns({c: F.lit(None).cast(types[c]) for c in new}) if new else current


def one_pass_changes(
    current: DataFrame, source: DataFrame, target: SyncTarget, rules: SyncRules, run_ts: datetime, few: bool = False
) -> DataFrame:
    """The target rows that this load replaces or adds, with the upsert action column.

    Snapshot rows meet the target rows of their key in one join.  Those that
    equal one of them (NULLs equal) change nothing; otherwise every target row
    of the key is an update, and a snapshot row without one is an insert.
    NULL-key snapshot lines are inserted unless an identical NULL-key target
    row exists.  With ``few`` source rows, only the target rows of their keys are shuffled.
    """
    keys = list(target.keys)
    compare = compared(source, rules)
    values = [c for c in compare if c not in keys]
    types = {f.name: f.dataType for f in current.schema.fields}
    ts = F.lit(run_ts).cast("timestamp")
    src = conform_to_target(source.select(*compare), current)
    s = src.select(*[F.col(c).alias(f"{SOURCE_PREFIX}{c}") for c in compare])
    s_keys = [F.col(f"{SOURCE_PREFIX}{k}") for k in keys]
    keyed_s, keyed_t = _null_safe_keys(s_keys), _null_safe_keys([F.col(k) for k in keys])
    stamped = rules.mode in ("audited", "created_only")

    t = current.where(keyed_t)
    if few:
        t = t.join(_shared_keys(src, keys, few), keys, "left_semi")
    t = t.withColumn("__in_t", F.lit(True)).hint("merge")
    match = reduce(and_, [s[f"{SOURCE_PREFIX}{k}"] == t[k] for k in keys])
    same = F.col("__in_t") & _null_safe_equal([F.col(c) for c in values], [F.col(f"{SOURCE_PREFIX}{c}") for c in values])
    unchanged = F.max(F.coalesce(same, F.lit(False))).over(Window.partitionBy(*s_keys))
    changed = s.where(keyed_s).join(t, match, "left").withColumn("__unchanged", unchanged).where(~F.col("__unchanged"))

    def value(c: str, insert: Column) -> Column:
        if c in compare:
            return F.col(f"{SOURCE_PREFIX}{c}")
        if stamped and c == rules.created_col:
            return F.when(insert, ts).otherwise(F.col(c))
        if stamped and c == rules.updated_col:
            return F.when(~insert, ts) if rules.mode == "created_only" else ts
        return F.col(c)

    new = F.col("__in_t").isNull()
    keyed = changed.select(
        *[value(c, new).cast(types[c]).alias(c) for c in current.columns],
        F.when(new, F.lit(INSERT)).otherwise(F.lit(UPDATE)).alias(ACTION),
    )
    t_null = current.where(~keyed_t).select(*[F.col(c).alias(f"__t_{c}") for c in compare])
    known = _null_safe_equal([F.col(f"{SOURCE_PREFIX}{c}") for c in compare], [F.col(f"__t_{c}") for c in compare])
    blank = {c: F.lit(None).cast(types[c]) for c in current.columns if c not in compare}
    unkeyed = s.where(~keyed_s).distinct().join(t_null, known, "left_anti").withColumns(blank)
    return keyed.unionByName(
        unkeyed.select(*[value(c, F.lit(True)).cast(types[c]).alias(c) for c in current.columns], F.lit(INSERT).alias(ACTION))
    )


def _null_safe_keys(cols: Sequence[Column]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNotNull()
    return cond


def _observed(obs: Observation) -> dict | None:
    """Metrics of an observation, or None when the plan that carried it was cut short.

    Adaptive execution may replace a subtree it found empty, and the metrics
    collected in it are then lost; callers fall back to counting.
    """
    try:
        return dict(obs.get)
    except Exception:
        return None


def _count_written(spark: SparkSession, target: SyncTarget, batch_id: int) -> int:
    return read_target(spark, target, batch_id).count()


def _publish(spark: SparkSession, target: SyncTarget, batch_id: int) -> None:
    if not target.publish_as:
        return
    if target.publish_mode == "pointer":
        point_table_at(spark, target.publish_as, batch_path(target.root, batch_id))
    else:
        publish_table(spark, read_target(spark, target, batch_id), target.publish_as)


def sync_run(
    spark: SparkSession,
    source: DataFrame,
    target: SyncTarget,
    rules: SyncRules,
    run_ts: datetime,
    *,
    file_day: date | None = None,
    stop_after_batch: bool = False,
    last: LogEntry | None | bool = True,
    n_source: int | None = None,
    file_name: str | None = None,
    source_print: str | None = None,
    n_new: int | None = None,
) -> LogEntry | None:
    """Apply one snapshot to the target, publish it, and log the load.

    ``source`` is the snapshot (typed, one row per line).  For the
    ``new_keys`` mode it should already carry the audit stamps.  With
    ``stop_after_batch`` the run ends right after its batch is written,
    before publishing and logging, as an interrupted run would; the next
    run then redoes it.  ``last`` is the target's newest log entry when the
    caller already holds it (a replay loop); by default it is read from the
    log.  ``n_source`` and ``source_print`` are the source's row count and
    ``fingerprint`` when the caller already knows them.  With ``n_new``, ``source`` holds
    only the snapshot's ``new_lines``, so many of them.  Returns the appended log entry (None if stopped).
    """
    if last is True:
        last = latest_entry(spark, target.log_path, target.table_name)
    if rules.mode == "new_keys":
        source = init_audit_columns(source, run_ts, rules.created_col, rules.updated_col)

    if last is None or last.operation == DROP:
        # First load, or first load after a drop: the source becomes the target.
        batch_id = 1 if last is None else last.batch_id + 1
        first = rebalanced(initial_target(source, rules, run_ts), target.partition_by)
        obs = Observation()
        print_of_first = fingerprint(source, rules) if source_print is None else F.first(F.lit(source_print))
        write_batch(
            first.observe(obs, F.count(F.lit(1)).alias("n"), print_of_first.alias("print")), target.root, batch_id, target.partition_by
        )
        if stop_after_batch:
            return None
        m = _observed(obs)
        n = m["n"] if m else _count_written(spark, target, batch_id)
        _publish(spark, target, batch_id)
        return append_entry(
            spark, target.log_path, table_name=target.table_name, batch_id=batch_id, batch_ts=run_ts,
            operation="write", file_day=file_day, file_name=file_name, n_source=n, n_inserted=n, n_updated=0, n_rows=n,
            previous=last, fingerprint=m["print"] if m else None,
        )

    if n_source is None or source_print is None:
        n_source, source_print = source.agg(F.count(F.lit(1)), fingerprint(source, rules)).first()
    logged = dict(file_day=file_day, file_name=file_name, n_source=n_source, previous=last, fingerprint=source_print)

    def nothing_changed() -> LogEntry | None:
        if stop_after_batch:
            return None
        _publish(spark, target, last.batch_id)
        return append_entry(
            spark, target.log_path, table_name=target.table_name, batch_id=last.batch_id, batch_ts=run_ts,
            operation="noop", n_inserted=0, n_updated=0, n_rows=last.n_rows, **logged,
        )

    if source_print is not None and source_print == last.fingerprint:
        return nothing_changed()
    stored = read_target(spark, target, last.batch_id)
    current = grown(stored, source, rules)
    few = n_new is not None and n_new <= FEW_KEYS
    retyped = any(current.schema[f.name].dataType != f.dataType for f in stored.schema.fields)
    whole = rules.mode == "all_rows" or rules.mode == "whole_rows" and rules.strategy == "one_pass" and rules.source_keys_unique
    if whole and not few and set(compared(source, rules)) == set(source.columns) == set(current.columns):
        batch_id = last.batch_id + 1
        m = _replace_rows(spark, conform_to_target(source, current), current, target, rules, batch_id, retyped)
        if m is not None and m["n_changes"] == 0 and not retyped:
            return nothing_changed()
        if m is not None:
            if stop_after_batch:
                return None
            _publish(spark, target, batch_id)
            return append_entry(
                spark, target.log_path, table_name=target.table_name, batch_id=batch_id, batch_ts=run_ts, operation="merge",
                n_inserted=m["n_inserted"], n_updated=m["n_updated"], n_rows=last.n_rows + m["n_inserted"], **logged,
            )
    if rules.strategy == "one_pass":
        return _one_pass_run(
            spark, source, current, target, rules, run_ts, stop_after_batch, last, logged, None if retyped else nothing_changed, few
        )
    if few and rules.mode == "new_keys":
        touched = current.join(_shared_keys(source, target.keys, few), list(target.keys), "left_semi")
        changes = change_set(source, touched.select(*current.columns), target, rules)
    else:
        changes = change_set(source, current, target, rules)
    changes = _kept_changes(changes, few)
    try:
        if rules.source_keys_unique:
            n_changes, max_repeat = changes.count(), 1
        else:
            n_changes, max_repeat = count_and_max_key_repeat(changes, target.keys)
        if n_changes == 0 and not retyped:
            return nothing_changed()
        if max_repeat > 1 and rules.mode != "new_keys":
            raise DuplicateKeyError(
                f"{max_repeat} source rows share one key of {target.table_name}; nothing was written"
            )
        merged = apply_changes(current, _in_few_files(changes, n_changes), target, rules, run_ts)
        counts = Observation()
        batch_id = last.batch_id + 1
        observed = rebalanced(merged, target.partition_by).observe(counts, *action_counts(merged))
        write_batch(without_action(observed), target.root, batch_id, target.partition_by)
        if stop_after_batch:
            return None
        m = _observed(counts)
        if m is None:
            m = merged.agg(*action_counts(merged)).first().asDict()
    finally:
        changes.unpersist()
    _publish(spark, target, batch_id)
    return append_entry(
        spark, target.log_path, table_name=target.table_name, batch_id=batch_id, batch_ts=run_ts,
        operation="merge", n_inserted=m["n_inserted"], n_updated=m["n_updated"], n_rows=m["n_rows"], **logged,
    )


def key_overlap(source: DataFrame, current: DataFrame, keys: Sequence[str], compare_rows: bool) -> DataFrame:
    """Per non-NULL key: its rows in source and target, and whether one row on each side is the ``same``.

    Only keys are shuffled, with ``compare_rows`` also a hash of each row that tells NULLs
    in different columns apart.  Otherwise no key is ``same``.
    """
    row = F.xxhash64(*[x for c in current.columns for x in (F.col(c), F.col(c).isNull())]) if compare_rows else F.lit(None).cast("long")
    sides = [
        df.where(_null_safe_keys([F.col(k) for k in keys])).select(*keys, row.alias("__row"), F.lit(in_source).alias("__in_s"))
        for df, in_source in ((source, True), (current, False))
    ]
    return sides[0].unionByName(sides[1]).groupBy(*keys).agg(
        F.count_if("__in_s").alias("n_s"),
        F.count_if(~F.col("__in_s")).alias("n_t"),
        F.coalesce(F.bit_xor("__row") == 0, F.lit(False)).alias("same"),
    )


def _replace_rows(
    spark: SparkSession, source: DataFrame, current: DataFrame, target: SyncTarget, rules: SyncRules, batch_id: int, retyped: bool
) -> dict | None:
    """Write the batch in which the snapshot's rows replace the target's rows of their keys; what it changed.

    The snapshot's rows are taken as they are and join nothing, so only keys and the few
    target rows that the snapshot lacks are moved.  Writes nothing if nothing changed.  Returns
    None for a target that repeats keys: there each row of a key has to be overwritten.
    """
    keys, all_rows = list(target.keys), rules.mode == "all_rows"
    keyed = _null_safe_keys([F.col(k) for k in keys])
    unkeyed = source.where(~keyed)
    if not all_rows:
        t_null = current.where(~keyed).select(*[F.col(c).alias(f"__t_{c}") for c in source.columns])
        known = _null_safe_equal([F.col(c) for c in source.columns], [F.col(f"__t_{c}") for c in source.columns])
        unkeyed = unkeyed.distinct().join(t_null, known, "left_anti")
    overlap = key_overlap(source, current, keys, not all_rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        both = (F.col("n_s") > 0) & (F.col("n_t") > 0)
        m = overlap.agg(
            F.max("n_s").alias("max_s"), F.max("n_t").alias("max_t"), F.count_if(F.col("n_t") == 0).alias("n_inserted"),
            F.count_if(both & ~F.col("same")).alias("n_updated"), F.count_if(F.col("n_s") == 0).alias("n_kept"),
        ).first().asDict()
        if (m["max_s"] or 0) > 1:
            raise DuplicateKeyError(f"{m['max_s']} source rows share one key of {target.table_name}; nothing was written")
        if (m["max_t"] or 0) > 1:
            return None
        m["n_inserted"] += unkeyed.count()
        m["n_changes"] = m["n_inserted"] + m["n_updated"]
        if m["n_changes"] == 0 and not retyped:
            return m
        kept = current.join(_shared_keys(overlap.where("n_s = 0"), keys, m["n_kept"] <= FEW_KEYS), keys, "left_semi")
        parts = [source.where(keyed), unkeyed, kept, current.where(~keyed)]
        # Written where the rows are: each task holds many, and another shuffle would move the whole target.
        write_batch(reduce(DataFrame.unionByName, [p.select(*current.columns) for p in parts]), target.root, batch_id, target.partition_by)
    finally:
        overlap.unpersist()
    return m


def _write_logged(
    spark: SparkSession, df: DataFrame, target: SyncTarget, run_ts: datetime, operation: str, last: LogEntry | None, **file
) -> LogEntry:
    batch_id = 1 if last is None else last.batch_id + 1
    obs = Observation()
    write_batch(rebalanced(df, target.partition_by).observe(obs, F.count(F.lit(1)).alias("n")), target.root, batch_id, target.partition_by)
    m = _observed(obs)
    n = m["n"] if m else _count_written(spark, target, batch_id)
    _publish(spark, target, batch_id)
    return append_entry(
        spark, target.log_path, table_name=target.table_name, batch_id=batch_id, batch_ts=run_ts,
        operation=operation, n_source=n, n_inserted=n if last is None else 0, n_updated=0, n_rows=n,
        previous=last, **file,
    )


def adopt_table(spark: SparkSession, df: DataFrame, target: SyncTarget, run_ts: datetime) -> LogEntry:
    """Take over an existing table, as it is, as the target's next batch.

    Later loads treat it like any target: nothing is re-keyed or cleaned, so
    its repeated and NULL keys stay as they were.
    """
    last = latest_entry(spark, target.log_path, target.table_name)
    return _write_logged(spark, df, target, run_ts, "adopt", last)


def backfill_target_column(
    spark: SparkSession, target: SyncTarget, name: str, value, run_ts: datetime
) -> LogEntry | None:
    """Add a missing column to the current target, filled with ``value``.

    A target that already has the column is left alone (returns None);
    otherwise the widened table is written as a new batch, published and
    logged as a ``backfill``.
    """
    last = latest_entry(spark, target.log_path, target.table_name)
    if last is None or last.operation == DROP:
        raise ValueError(f"{target.table_name} has no current batch to backfill")
    widened, added = backfill_column(read_target(spark, target, last.batch_id), name, value)
    if not added:
        return None
    return _write_logged(spark, widened, target, run_ts, "backfill", last)


def _one_pass_run(
    spark: SparkSession,
    source: DataFrame,
    current: DataFrame,
    target: SyncTarget,
    rules: SyncRules,
    run_ts: datetime,
    stop_after_batch: bool,
    last: LogEntry,
    logged: dict,
    nothing_changed: Callable[[], LogEntry | None] | None,
    few: bool,
) -> LogEntry | None:
    """``sync_run`` with ``one_pass_changes``: only the changed rows are kept and counted before the write.

    Without ``nothing_changed`` the target is written in any case, since its types have.
    """
    if not rules.source_keys_unique:
        source = source.select(*compared(source, rules)).distinct()
        _, max_repeat = count_and_max_key_repeat(source, target.keys)
        if max_repeat > 1:
            raise DuplicateKeyError(f"{max_repeat} source rows share one key of {target.table_name}; nothing was written")
    changes = _kept_changes(one_pass_changes(current, source, target, rules, run_ts, few), few)
    try:
        m = {k: v or 0 for k, v in changes.agg(*action_counts(changes)).first().asDict().items()}
        if m["n_rows"] == 0 and nothing_changed:
            return nothing_changed()
        batch_id = last.batch_id + 1
        replaced = _shared_keys(changes.where(F.col(ACTION) == UPDATE), target.keys, m["n_updated"] <= FEW_KEYS)
        kept = current.join(replaced, list(target.keys), "left_anti").select(*current.columns)
        merged = kept.unionByName(without_action(_in_few_files(changes, m["n_rows"])))
        write_batch(rebalanced(merged, target.partition_by), target.root, batch_id, target.partition_by)
        m["n_rows"] = last.n_rows + m["n_inserted"]  # no row is ever deleted
    finally:
        changes.unpersist()
    if stop_after_batch:
        return None
    _publish(spark, target, batch_id)
    return append_entry(
        spark, target.log_path, table_name=target.table_name, batch_id=batch_id, batch_ts=run_ts,
        operation="merge", n_inserted=m["n_inserted"], n_updated=m["n_updated"], n_rows=m["n_rows"], **logged,
    )


def replay(
    spark: SparkSession,
    snapshots: DataFrame,
    target: SyncTarget,
    rules: SyncRules,
    run_ts_of: Callable[[date], datetime],
    *,
    day_col: str = "file_day",
    days: Iterable[date] | None = None,
) -> list[LogEntry]:
    """Run ``sync_run`` for every snapshot day in date order, resuming after a stop.

    ``snapshots`` holds many days' typed rows with a ``day_col`` column
    (ideally a Parquet dataset partitioned by it, so each run reads one
    folder).  Days that already have a log row are skipped, so calling this
    again after an interrupted replay finishes the work without running any
    day twice.

    The first of these loads meets the target with its whole snapshot.  Each later one
    brings only its ``new_lines``, which one pass over all the days finds.
    """
    # One small aggregate gives every day's row count and fingerprint (one row per day).
    prints = fingerprint(snapshots.drop(day_col), rules)
    known = {r[0]: r[1:] for r in snapshots.groupBy(day_col).agg(F.count(F.lit(1)), prints).collect()}
    if days is None:
        days = list(known)
    done = logged_file_days(spark, target.log_path, target.table_name)
    last = latest_entry(spark, target.log_path, target.table_name)
    todo = [d for d in sorted(days) if d not in done]
    entries, news, n_new = [], None, {}
    if len(todo) > 1 and (rules.mode == "new_keys" or rules.source_keys_unique and rules.mode != "all_rows"):
        news = new_lines(snapshots.where(F.col(day_col).isin(todo)), target, rules, day_col).where(F.col(day_col) != F.lit(todo[0]))
        # Stored by day, so that each load reads its own lines and not those of all days.
        news = stage_by_day(spark, news, f"{new_workspace(spark, 'new_lines')}/days", day_col)
        n_new = {d: 0 for d in todo[1:]} | {r[0]: r[1] for r in news.groupBy(day_col).count().collect()}
    for day in todo:
        lines = news if day in n_new else snapshots
        n, source_print = known.get(day, (0, None))
        last = sync_run(
            spark, lines.where(F.col(day_col) == F.lit(day)).drop(day_col), target, rules, run_ts_of(day), file_day=day,
            last=last, n_source=n, source_print=source_print, n_new=n_new.get(day),
        )
        entries.append(last)
    return entries


def replace_target(
    spark: SparkSession, df: DataFrame, target: SyncTarget, run_ts: datetime, operation: str,
    last: LogEntry | None | bool = True, **file,
) -> LogEntry:
    """Make ``df`` the target's next batch, publish it, and log it as ``operation``, with the file it belongs to.

    ``last`` is the target's newest log entry when the caller already holds it.
    """
    if last is True:
        last = latest_entry(spark, target.log_path, target.table_name)
    return _write_logged(spark, df, target, run_ts, operation, last, **file)
