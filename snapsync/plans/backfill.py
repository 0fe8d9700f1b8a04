"""Rebuilding an audited target from a whole snapshot history in one pass.

Replaying years of daily snapshots load by load costs one full target rewrite
per day.  The audited rules make the final state a function of each key's
sequence of appearances, so the same target can be computed at once:

* a keyed row holds its last appearance's values;
* it was created by the run of its first appearance; its ingestion stamp is
  kept only if that was the first run (later inserts carry none);
* it was last updated by the latest run whose values differed from the key's
  previous appearance (an insert after the first run counts as an update);
* each distinct NULL-key line is inserted once, by the run that first saw it.

Plan shape: one shuffle by key for keyed lines (a key has at most one line
per day, so no key group can grow beyond the number of days), a window over
each key's days, and an aggregation on the same partitioning; NULL-key lines
aggregate on all their columns.  The run calendar is one row per day.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def run_calendar(days: DataFrame, run_ts: Callable[[Column], Column], day_col: str = "file_day") -> DataFrame:
    """(day, run_no, run_ts) for every distinct day, numbered in date order."""
    return (
        days.select(day_col)
        .distinct()
        .select(day_col, F.row_number().over(Window.orderBy(day_col)).alias("run_no"), run_ts(F.col(day_col)).alias("run_ts"))
    )


def backfill_audited(
    snapshots: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    run_ts: Callable[[Column], Column],
    *,
    days: DataFrame | None = None,
    day_col: str = "file_day",
    loaded_col: str = "ingestion_date",
    created_col: str = "created_date",
    updated_col: str = "updated_date",
) -> DataFrame:
    """The audited target after applying every day of ``snapshots`` in date order.

    ``snapshots`` holds typed lines (at most one per day and non-NULL key)
    with ``day_col``, ``keys``, ``values`` and ``loaded_col``; ``run_ts``
    maps the day column to the run time of that day's load.  ``days`` has the
    days of all runs, from a source that is cheaper to read than the lines; its
    calendar has one row per day and is broadcast.
    """
    keys, values = list(keys), list(values)
    cal = run_calendar(snapshots if days is None else days, run_ts, day_col)
    lines = snapshots.join(F.broadcast(cal), day_col)
    keyed_cond = F.lit(True)
    for k in keys:
        keyed_cond = keyed_cond & F.col(k).isNotNull()

    w = Window.partitionBy(*keys).orderBy("run_no")
    differs = F.lit(False)
    for c in values:
        differs = differs | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    seen = lines.where(keyed_cond).select(
        *keys, *values, loaded_col, "run_no", "run_ts",
        F.row_number().over(w).alias("n_seen"),
        differs.alias("differs"),
    )
    change = (F.col("n_seen") == 1) | F.col("differs")
    keyed = seen.groupBy(*keys).agg(
        F.max_by(F.struct(*values), "run_no").alias("v"),
        F.min("run_no").alias("first_no"),
        F.min_by(loaded_col, "run_no").alias("first_loaded"),
        F.min_by("run_ts", "run_no").alias(created_col),
        F.max(F.when(change & (F.col("run_no") > 1), F.col("run_ts"))).alias(updated_col),
    ).select(
        *keys, *[F.col(f"v.{c}").alias(c) for c in values],
        F.when(F.col("first_no") == 1, F.col("first_loaded")).alias(loaded_col),
        created_col, updated_col,
    )
    unkeyed = lines.where(~keyed_cond).groupBy(*keys, *values).agg(
        F.min("run_no").alias("first_no"),
        F.min_by(loaded_col, "run_no").alias("first_loaded"),
        F.min_by("run_ts", "run_no").alias(created_col),
    ).select(
        *keys, *values,
        F.when(F.col("first_no") == 1, F.col("first_loaded")).alias(loaded_col),
        created_col,
        F.when(F.col("first_no") > 1, F.col(created_col)).alias(updated_col),
    )
    return keyed.unionByName(unkeyed)


def backfill_whole_rows(batches: DataFrame, reads: DataFrame, keys: Sequence[str], batch_col: str = "batch_id") -> DataFrame:
    """The target after upserting whole rows of every batch named in ``reads``, in batch order.

    Such a target holds each key's row from the last of these batches that has the
    key, and each distinct row without a key once.  ``batches`` holds at most one row
    per batch and key.  ``reads`` has one row per run and is broadcast.
    """
    keys = list(keys)
    values = [c for c in batches.columns if c not in (*keys, batch_col)]
    rows = batches.join(F.broadcast(reads.select(batch_col).distinct()), batch_col, "left_semi")
    keyed = reduce(and_, [F.col(k).isNotNull() for k in keys])
    last = rows.where(keyed).groupBy(*keys).agg(F.max_by(F.struct(*values), batch_col).alias("last")).select(*keys, "last.*")
    return last.unionByName(rows.where(~keyed).select(*keys, *values).distinct())
