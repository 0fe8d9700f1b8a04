"""Lines that came without a key, and the periods in which a key was listed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def recover_keys(typed: DataFrame, raw: DataFrame, traits: Sequence[str], key: str = "id", day_col: str = "file_day") -> DataFrame:
    """The typed lines without a key, with ``n_candidates`` and ``recovered_id``.

    A candidate has a line with the same ``traits`` on some day, but no raw line on the
    day of the line in question.  A key is recovered if it is the only candidate of one
    line of that day and of no other.

    Candidates are counted, not listed: all keys with the same traits, less those
    that are present on the day.  The same difference of the sums of keys is the key
    itself where one is left, so traits that very many lines share make no pairs.
    """
    traits = list(traits)
    lost = typed.where(F.col(key).isNull())
    wanted = lost.dropna(subset=traits).select(*traits).distinct()
    bearers = typed.where(F.col(key).isNotNull()).join(wanted, traits, "left_semi").select(*traits, key).distinct()
    number = F.sum(F.col(key).cast("decimal(38,0)"))
    everyone = bearers.groupBy(*traits).agg(F.count(F.lit(1)).alias("_all"), number.alias("_sum"))
    present = (
        raw.where(F.col(key).isNotNull()).select(key, day_col).distinct().join(bearers, key)
        .groupBy(*traits, day_col).agg(F.count(F.lit(1)).alias("_here"), number.alias("_here_sum"))
    )
    none = F.lit(0)
    counted = lost.join(everyone, traits, "left").join(present, [*traits, day_col], "left").withColumns(
        {
            "n_candidates": (F.coalesce("_all", none) - F.coalesce("_here", none)).cast("long"),
            "_only": (F.col("_sum") - F.coalesce("_here_sum", none)).cast("long"),
        }
    )
    only = F.when(F.col("n_candidates") == 1, F.col("_only"))
    rivals = counted.where("n_candidates = 1").groupBy(day_col, "_only").agg(F.count(F.lit(1)).alias("_lines"))
    alone = rivals.where("_lines = 1").select(F.col(day_col).alias("_day"), F.col("_only").alias("recovered_id"))
    found = counted.withColumn("_only", only).join(
        alone, (F.col(day_col) == F.col("_day")) & (F.col("_only") == F.col("recovered_id")), "left"
    )
    return found.select(*[c for c in typed.columns if c != key], "n_candidates", "recovered_id")


def listed_periods(listed: DataFrame, calendar: DataFrame, key: str = "id", day_col: str = "file_day") -> DataFrame:
    """One row per key and longest run of days of the ``calendar`` without a gap on which the key is ``listed``."""
    in_order = Window.orderBy(day_col)  # one row per day
    numbered = calendar.select(day_col).distinct().select(
        day_col, F.row_number().over(in_order).alias("_no"), F.lead(day_col).over(in_order).isNull().alias("_newest")
    )
    by_day, by_period = Window.partitionBy(key).orderBy("_no"), Window.partitionBy(key).orderBy("first_day")
    runs = listed.select(key, day_col).distinct().join(F.broadcast(numbered), day_col)
    runs = runs.withColumn("_run", F.col("_no") - F.row_number().over(by_day))
    periods = runs.groupBy(key, "_run").agg(
        F.min(day_col).alias("first_day"), F.max(day_col).alias("last_day"), F.count(F.lit(1)).cast("int").alias("n_days"),
        F.max("_newest").alias("still_listed"),
    )
    return periods.select(key, F.row_number().over(by_period).alias("period_no"), "first_day", "last_day", "n_days", "still_listed")
