"""Snapshots that arrive in several files, some of them delivered again with corrections.

A day's snapshot is the union of its parts.  ``DeliveryArchive`` keeps the typed
lines of every part and knows which file of a part counts: the one loaded last.
``load_delivery`` keeps an audited target right while files arrive in any order.  A
record is a function of its key's lines on all days, so a file that replaces another
one, or comes after files of later days, is applied by working out anew only the
records whose keys occur in it or in the file it replaces.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from snapsync.operators.upsert import ACTION, UPDATE, without_action
from snapsync.operators.validate import LineSpec, quarantine_conflicts
from snapsync.plans.backfill import backfill_audited
from snapsync.plans.staging import stage_by_day
from snapsync.plans.sync import SyncRules, SyncTarget, one_pass_changes, read_target, replace_target
from snapsync.session import from_micros, literal_rows
from snapsync.state.loadlog import LogEntry, all_entries, append_entry

FILE_NO = "_file_no"


def current_lines(
    lines: DataFrame, day_col: str = "file_day", part_col: str = "part_no", landed_col: str = "landed_at"
) -> DataFrame:
    """The lines of the newest file of every day and part.

    Lines of a replaced file are left out.  All lines of a day carry the
    landing time of the newest of its files that count, so that they read as
    one file.
    """
    newest = lines.groupBy(day_col, part_col).agg(F.max(landed_col).alias("__newest"))
    days = newest.groupBy(day_col).agg(F.max("__newest").alias("__day_landed"))
    files = newest.join(days, day_col)  # one row per file that counts
    return (
        lines.join(F.broadcast(files), [day_col, part_col])
        .where(F.col(landed_col) == F.col("__newest"))
        .withColumn(landed_col, F.col("__day_landed"))
        .select(*lines.columns)
    )


@dataclass(frozen=True, order=True)
class Delivery:
    """One delivered file; deliveries sort in the order in which they are loaded."""

    landed_at: datetime
    file_name: str
    file_day: date
    part_no: int

    @property
    def logged(self) -> dict:
        """The load-log columns that identify the file."""
        return {"batch_ts": self.landed_at, "file_name": self.file_name, "file_day": self.file_day, "part_no": self.part_no}

    def is_logged_by(self, entry: LogEntry) -> bool:
        return all(getattr(entry, column) == value for column, value in self.logged.items())


def delivered_files(lines: DataFrame) -> list[Delivery]:
    """All files of a feed in loading order (one value per file)."""
    files = lines.select(F.unix_micros("landed_at").alias("us"), "file_name", "file_day", "part_no").distinct().collect()
    return sorted(Delivery(from_micros(f.us), f.file_name, f.file_day, f.part_no) for f in files)


def stage_deliveries(spark: SparkSession, lines: DataFrame, files: Sequence[Delivery], path: str) -> Callable[[Delivery], DataFrame]:
    """Store ``lines`` in one folder per file, and return what reads the lines of one file back."""
    identity = "landed_at timestamp, file_name string, file_day date, part_no int"
    numbers = literal_rows(
        spark, f"{identity}, {FILE_NO} int", [(f.landed_at, f.file_name, f.file_day, f.part_no, n) for n, f in enumerate(files)]
    )
    numbered = lines.join(F.broadcast(numbers), ["landed_at", "file_name", "file_day", "part_no"])
    staged = stage_by_day(spark, numbered.select(*lines.columns, FILE_NO), path, FILE_NO)
    number_of = {f: n for n, f in enumerate(files)}
    return lambda file: staged.where(F.col(FILE_NO) == number_of[file]).drop(FILE_NO)


@dataclass(frozen=True)
class DeliveryArchive:
    """The lines of all files, stored partitioned by day, part and load; ``schema`` is that of the lines."""

    root: str
    log_path: str
    table_name: str
    schema: StructType

    def load(self, spark: SparkSession, lines: DataFrame, file: Delivery) -> LogEntry:
        """Add a file, which replaces all that the archive holds for its day and part.

        A file loaded before changes nothing, also if another one has replaced it
        since.  A load that stops midway leaves no trace that readers see.
        """
        loads = all_entries(spark, self.log_path, self.table_name)
        for done in loads:
            if file.is_logged_by(done):
                return done
        last = loads[-1] if loads else None
        batch_id = 1 if last is None else last.batch_id + 1
        folder = f"{self.root}/file_day={file.file_day}/part_no={file.part_no}/batch_id={batch_id}"
        lines.select(*[c for c in self.schema.fieldNames() if c not in ("file_day", "part_no")]).write.mode("overwrite").parquet(folder)
        n = spark.read.parquet(folder).count()
        return append_entry(
            spark, self.log_path, table_name=self.table_name, batch_id=batch_id, operation="append",
            n_source=n, n_inserted=n, n_updated=0, n_rows=n, previous=last, **file.logged,
        )

    def read(self, spark: SparkSession, loads: Sequence[LogEntry]) -> DataFrame:
        """The lines of the given loads; only their folders are read."""
        full = StructType([*self.schema.fields, StructField("batch_id", IntegerType())])
        if not loads:
            return literal_rows(spark, self.schema, [])
        stored = spark.read.schema(full).option("basePath", self.root).parquet(self.root)
        return stored.where(F.col("batch_id").isin([e.batch_id for e in loads])).select(*self.schema.fieldNames())

    def current(self, spark: SparkSession) -> DataFrame:
        """The lines of the file that counts of every day and part."""
        return self.read(spark, list(counting(all_entries(spark, self.log_path, self.table_name)).values()))


def counting(loads: Sequence[LogEntry]) -> dict[tuple[date, int], LogEntry]:
    """The newest load of every day and part."""
    return {(e.file_day, e.part_no): e for e in loads}


def _same_keys(left: DataFrame, keys: DataFrame, names: Sequence[str], how: str) -> DataFrame:
    """Join on keys whose NULLs are equal; ``keys`` holds distinct ones."""
    renamed = keys.select(*[F.col(k).alias(f"__k_{k}") for k in names])
    match = F.lit(True)
    for k in names:
        match = match & F.col(k).eqNullSafe(F.col(f"__k_{k}"))
    return left.join(renamed, match, how)


def record_changes(before: DataFrame, after: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Records that were added, removed or changed between two states of a table with unique non-NULL keys.

    ``change`` says which; the values are the new ones, or the last ones of a removed record.
    """
    old = before.where(F.col(key).isNotNull()).select(key, F.struct(*values).alias("__old"))
    new = after.where(F.col(key).isNotNull()).select(key, F.struct(*values).alias("__new"))
    change = F.when(F.col("__old").isNull(), "added").when(F.col("__new").isNull(), "removed").otherwise("changed")
    both = old.join(new, key, "full").where(~F.col("__old").eqNullSafe(F.col("__new"))).withColumn("change", change)
    return both.withColumn("__new", F.coalesce("__new", "__old")).select(key, "change", *[F.col(f"__new.{c}").alias(c) for c in values])


def load_delivery(
    spark: SparkSession,
    lines: DataFrame,
    file: Delivery,
    archive: DeliveryArchive,
    target: SyncTarget,
    feed: LineSpec,
    run_ts: Callable[[Column], Column],
    run_ts_of: Callable[[date], datetime],
    changes_path: str,
) -> LogEntry:
    """Load one delivered file into the archive and the audited target.

    ``lines`` are the file's typed lines; ``run_ts`` and ``run_ts_of`` map a day to the
    time that its records are stamped with.  After any sequence of files the target
    equals one that was loaded day by day from the files that count.  A file that
    replaces another is logged as ``correct``, and the records it changed are written
    under ``changes_path``.  A file loaded before changes nothing.
    """
    runs = all_entries(spark, target.log_path, target.table_name)
    for done in runs:
        if file.is_logged_by(done):
            return done
    last = runs[-1] if runs else None
    key, values = feed.key[0], list(feed.values)
    this = archive.load(spark, lines, file)
    # What the target was last told: all files before this one.
    loads = [e for e in all_entries(spark, archive.log_path, archive.table_name) if e.seq <= this.seq]
    before, now = counting(loads[:-1]), counting(loads)
    replaced = before.get((file.file_day, file.part_no))
    days = sorted({day for day, _ in now})
    first_day = file.file_day == days[0]

    landed = {day: max(e.batch_ts for (d, _), e in now.items() if d == day) for day in days}
    day_landed = literal_rows(spark, "file_day date, __landed timestamp", list(landed.items()))
    as_one_file = lambda df: df.join(F.broadcast(day_landed), "file_day").withColumn(feed.loaded_col, F.col("__landed")).select(
        feed.file_col, *feed.columns, feed.loaded_col
    )
    new = archive.read(spark, [this])
    if replaced is not None:
        touched = new.select(key).union(archive.read(spark, [replaced]).select(key))
    elif before and file.file_day < min(day for day, _ in before):
        touched = archive.read(spark, list(now.values())).select(key)  # the calendar begins earlier now
    elif first_day:
        touched = new.select(key)
    else:
        others = [e for (day, _), e in now.items() if day >= file.file_day and e.batch_id != this.batch_id]
        touched = _same_keys(new, archive.read(spark, others).select(key).distinct(), [key], "left_semi").select(key)
    folder = f"{changes_path}/work/{this.batch_id}"
    touched.distinct().write.mode("overwrite").parquet(folder)
    touched = spark.read.schema(StructType([archive.schema[key]])).parquet(folder)

    history = _same_keys(archive.read(spark, list(now.values())), touched, [key], "left_semi")
    calendar = literal_rows(spark, "file_day date", [(d,) for d in days])
    rebuilt = backfill_audited(quarantine_conflicts(as_one_file(history), feed), [key], values, run_ts, days=calendar)
    current = None if last is None else read_target(spark, target, last.batch_id)
    if current is None:
        merged, old = rebuilt, rebuilt.limit(0)
    else:
        old = _same_keys(current, touched, [key], "left_semi")
        others = _same_keys(current, touched, [key], "left_anti")
        plain = quarantine_conflicts(as_one_file(_same_keys(new, touched, [key], "left_anti")), feed)
        rules = SyncRules(mode="audited", compare=feed.columns)
        changes = one_pass_changes(others, plain.drop(feed.file_col), target, rules, run_ts_of(file.file_day))
        updated = changes.where(F.col(ACTION) == UPDATE).select(key).distinct()
        if first_day:  # records of the first day carry its newest landing time
            stamp = F.when(F.col(feed.loaded_col).isNotNull(), F.lit(landed[days[0]]))
            others = others.withColumn(feed.loaded_col, stamp)
        merged = others.join(updated, key, "left_anti").unionByName(without_action(changes)).unionByName(rebuilt)
        merged = merged.select(*current.columns)
    if replaced is not None:
        report = record_changes(old, rebuilt, key, values)
        report.write.mode("overwrite").parquet(f"{changes_path}/records/batch_id={this.batch_id}")
    operation = "write" if current is None else "merge" if replaced is None else "correct"
    named = {k: v for k, v in file.logged.items() if k != "batch_ts"}
    return replace_target(spark, merged.hint("rebalance"), target, file.landed_at, operation, last, **named)


def screen_files(values: DataFrame, n_files: int, factor: float = 2.0, share: float = 0.01) -> list[tuple[int, int, bool]]:
    """Hold back files in which too many values jump, compared with those accepted before.

    ``values`` has at most one value per file (``_file_no``, from 0) and ``key``.  A
    value jumps if it is more than ``factor`` times as large or as small as the key's
    last one in an accepted file.  Returns for each file how many keys could be
    compared, how many jumped, and whether it is accepted: if at most ``share`` jumped.

    One pass compares all files at once, as if all of them were accepted but those
    held back so far.  That is right up to the next faulty file, so there are as
    many passes as faulty files, and one more.
    """
    earlier = Window.partitionBy("key").orderBy(FILE_NO).rowsBetween(Window.unboundedPreceding, -1)
    value, held_back = F.col("value"), []
    while True:
        accepted = F.when(~F.col(FILE_NO).isin(held_back), value) if held_back else value
        known = values.withColumn("known", F.last(accepted, ignorenulls=True).over(earlier)).where("known IS NOT NULL")
        jumped = (value > factor * F.col("known")) | (factor * value < F.col("known"))
        found = {r[0]: (r[1], r[2]) for r in known.groupBy(FILE_NO).agg(F.count(F.lit(1)), F.count_if(jumped)).collect()}
        counts = [found.get(n, (0, 0)) for n in range(n_files)]
        faulty = [n for n, (compared, bad) in enumerate(counts) if bad > share * compared and n not in held_back]
        if not faulty:
            return [(*c, n not in held_back) for n, c in enumerate(counts)]
        held_back.append(faulty[0])
