"""Staging many days of typed snapshots once, for day-by-day runs.

Typing a raw feed needs a shuffle (distinct lines, conflict check).  A
replay of many days types the whole feed in one job and writes it
partitioned by day, so every later run reads exactly its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def stage_by_day(spark: SparkSession, df: DataFrame, path: str, day_col: str = "file_day", regroup: bool = True) -> DataFrame:
    """Write ``df`` partitioned by ``day_col`` and return the stored copy.

    The copy is read back with the original schema, so the day column keeps
    its type and its position.  Without ``regroup`` the rows are written where they
    are: one shuffle of the whole feed less, for more and smaller files a day.  That
    suits rows that come out of a shuffle, whose tasks hold much data each.
    """
    schema: StructType = df.schema
    # Rebalance on the day: adaptive execution groups each day's rows into
    # few, evenly sized files and splits a day that is much larger than the
    # others, instead of every task writing a small file for every day.
    grouped = df.hint("rebalance", day_col) if regroup else df
    grouped.write.mode("overwrite").partitionBy(day_col).parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
