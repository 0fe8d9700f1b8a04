"""Keyed upserts (MERGE) expressed as joins over plain Parquet tables.

``upsert`` is the one primitive: it returns the whole new table, with an
action column saying whether each row was kept, updated or inserted.  The
named variants below only choose its update and insert assignments.

Plan shape.  Target rows with a NULL key can never match, so they bypass the
join entirely (a flood of NULL keys never lands in one task).  Keyed target
rows are left-joined to the source on the key; Spark's adaptive skew handling
can split a hot target key on that side.  Inserted rows are the source rows
whose key the target lacks, found with an anti join against the target's
*distinct* keys, so map-side aggregation collapses repeated keys before the
shuffle.  When the caller has counted the source and found it small, the
source side is broadcast and the target is never shuffled at all.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTION = "_snapsync_action"
KEEP, UPDATE, INSERT = "keep", "update", "insert"
SOURCE_PREFIX = "__src_"

# An assignment is the name of a source column or a Column expression.
# Expressions see source columns through ``src(name)``.
Assignment = str | Column


def src(name: str) -> Column:
    """Refer to a source column inside an upsert assignment expression."""
    return F.col(f"{SOURCE_PREFIX}{name}")


def _resolve(value: Assignment) -> Column:
    return src(value) if isinstance(value, str) else value


def _keys_not_null(cols: Sequence[Column]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNotNull()
    return cond


def _key_cond(left_cols: Sequence[Column], right_cols: Sequence[Column]) -> Column:
    cond = None
    for a, b in zip(left_cols, right_cols):
        cond = (a == b) if cond is None else cond & (a == b)
    return cond


class DuplicateKeyError(ValueError):
    """Raised when two source rows would update the same target key."""


def assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Refuse a source in which a non-NULL key occurs more than once.

    Two such rows would both match one target row, which a MERGE rejects;
    checking first means nothing is written.
    """
    n_rows, max_repeat = count_and_max_key_repeat(df, keys)
    if max_repeat > 1:
        raise DuplicateKeyError(f"source repeats key(s) {list(keys)}; nothing was written")


def count_and_max_key_repeat(df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """Row count and the largest number of rows sharing one non-NULL key, in one job.

    The per-key counts are aggregated map-side first, so a hot key costs one
    partial count per task, not a shuffle of its rows.
    """
    keyed = _keys_not_null([F.col(k) for k in keys])
    row = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.max(keyed).alias("keyed"))
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
            F.coalesce(F.max(F.when(F.col("keyed"), F.col("n"))), F.lit(0)).alias("max_repeat"),
        )
        .first()
    )
    return int(row.n_rows), int(row.max_repeat)


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: Mapping[str, Assignment] | None = None,
    insert: Mapping[str, Assignment] | None = None,
    *,
    broadcast_source: bool = False,
) -> DataFrame:
    """MERGE ``source`` into ``target`` on ``keys``.

    ``update`` maps target columns to assignments for matched target rows
    (columns not listed are kept); ``None`` means matched rows are left alone.
    ``insert`` maps target columns to assignments for source rows whose key
    the target lacks (columns not listed are NULL); ``None`` means nothing is
    inserted.  A NULL key never matches, so such source rows are inserted and
    such target rows are never updated.  Every target row matching a source
    key is updated, so repeated target keys are all overwritten.

    The result has the target's columns plus ``ACTION``.  The source must not
    repeat a non-NULL key (see ``assert_unique_keys``).
    """
    tcols = target.columns
    types = {f.name: f.dataType for f in target.schema.fields}
    s = source.select(*[F.col(c).alias(f"{SOURCE_PREFIX}{c}") for c in source.columns])
    s_keys = [src(k) for k in keys]
    t_keys = [F.col(k) for k in keys]
    keyed = _keys_not_null(t_keys)
    t_keyed = target.where(keyed)
    t_nullkey = target.where(~keyed).withColumn(ACTION, F.lit(KEEP))
    s_keyed = s.where(_keys_not_null(s_keys))

    if update:
        right = F.broadcast(s_keyed) if broadcast_source else s_keyed
        joined = t_keyed.join(right, _key_cond([t_keyed[k] for k in keys], [right[f"{SOURCE_PREFIX}{k}"] for k in keys]), "left")
        matched = src(keys[0]).isNotNull()
        updated = joined.select(
            *[
                (F.when(matched, _resolve(update[c]).cast(types[c])).otherwise(F.col(c)) if c in update else F.col(c)).alias(c)
                for c in tcols
            ],
            F.when(matched, F.lit(UPDATE)).otherwise(F.lit(KEEP)).alias(ACTION),
        )
    else:
        updated = t_keyed.withColumn(ACTION, F.lit(KEEP))

    parts = [updated, t_nullkey]
    if insert is not None:
        tk_names = [f"__tk_{k}" for k in keys]
        target_keys = t_keyed.select(*[F.col(k).alias(n) for k, n in zip(keys, tk_names)])
        if broadcast_source:
            # Only the distinct target keys that some source row carries, so no
            # more of them than source rows.
            small = F.broadcast(s_keyed.select(*s_keys))
            target_keys = target_keys.join(small, _key_cond([F.col(n) for n in tk_names], s_keys), "left_semi")
            target_keys = F.broadcast(target_keys.distinct())
        else:
            target_keys = target_keys.distinct()
        new_rows = s.join(target_keys, _key_cond(s_keys, [F.col(n) for n in tk_names]), "left_anti")
        inserted = new_rows.select(
            *[(_resolve(insert[c]) if c in insert else F.lit(None)).cast(types[c]).alias(c) for c in tcols],
            F.lit(INSERT).alias(ACTION),
        )
        parts.append(inserted)

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def without_action(df: DataFrame) -> DataFrame:
    return df.drop(ACTION)


def action_counts(df: DataFrame):
    """Aggregates for ``DataFrame.observe``: rows inserted, rows updated, rows in total."""
    return (
        F.sum(F.when(F.col(ACTION) == INSERT, 1).otherwise(0)).cast("long").alias("n_inserted"),
        F.sum(F.when(F.col(ACTION) == UPDATE, 1).otherwise(0)).cast("long").alias("n_updated"),
        F.count(F.lit(1)).alias("n_rows"),
    )


# Named variants -----------------------------------------------------------


def upsert_all(target: DataFrame, source: DataFrame, keys: Sequence[str], **kw) -> DataFrame:
    """Matched rows take every source column; unmatched source rows are inserted whole."""
    cols = [c for c in source.columns if c in target.columns]
    assign = {c: c for c in cols}
    return upsert(target, source, keys, update=assign, insert=assign, **kw)


def upsert_columns(
    target: DataFrame, source: DataFrame, keys: Sequence[str], cols: Sequence[str], **kw
) -> DataFrame:
    """Matched rows take ``cols`` and keep the rest; inserts get keys and ``cols``, NULL elsewhere."""
    update = {c: c for c in cols if c not in keys}
    insert = {c: c for c in [*keys, *cols]}
    return upsert(target, source, keys, update=update, insert=insert, **kw)


def upsert_audited(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    run_ts: datetime,
    created_col: str = "created_date",
    updated_col: str = "updated_date",
    stamp_inserts_updated: bool = True,
    **kw,
) -> DataFrame:
    """``upsert_columns`` that stamps updates with ``run_ts`` in ``updated_col``.

    Inserts get ``created_col`` = run_ts, and ``updated_col`` = run_ts too
    unless ``stamp_inserts_updated`` is false (then it stays NULL until a
    real change).
    """
    ts = F.lit(run_ts).cast("timestamp")
    update = {c: c for c in cols if c not in keys}
    update[updated_col] = ts
    insert = {c: c for c in [*keys, *cols]}
    insert[created_col] = ts
    if stamp_inserts_updated:
        insert[updated_col] = ts
    return upsert(target, source, keys, update=update, insert=insert, **kw)


def insert_new_only(target: DataFrame, source: DataFrame, keys: Sequence[str], **kw) -> DataFrame:
    """Add source rows whose key is unseen; existing rows never change."""
    cols = [c for c in source.columns if c in target.columns]
    return upsert(target, source, keys, update=None, insert={c: c for c in cols}, **kw)


def update_matched_only(
    target: DataFrame, source: DataFrame, keys: Sequence[str], cols: Sequence[str], **kw
) -> DataFrame:
    """Change matched rows' ``cols`` from the source; unseen source keys are ignored."""
    return upsert(target, source, keys, update={c: c for c in cols if c not in keys}, insert=None, **kw)
