"""Shared wiring of the student feed: column roles, schemas, run times."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from snapsync.operators.validate import LineSpec
from snapsync.session import day_plus_hours

# Column roles of the daily student snapshot files, in file order.
STUDENT_FEED = LineSpec(
    columns=("id", "first_name", "last_name", "birth_date", "department", "salary"),
    key=("id",),
    text=("first_name", "last_name", "department"),
    dates=("birth_date",),
    ints=("salary",),
)
BUSINESS = STUDENT_FEED.columns
# The feed delivered in parts has one column more, from some day on.
DELIVERY_FEED = replace(STUDENT_FEED, columns=(*BUSINESS, "campus"), text=(*STUDENT_FEED.text, "campus"))
VALUES = STUDENT_FEED.values

TYPED_STUDENT = StructType(
    [
        StructField("id", LongType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("birth_date", DateType()),
        StructField("department", StringType()),
        StructField("salary", IntegerType()),
        StructField("ingestion_date", TimestampType()),
    ]
)
TYPED_DAY = StructType([StructField("file_day", DateType()), *TYPED_STUDENT.fields])
AUDITED_STUDENT = StructType(
    [*TYPED_STUDENT.fields, StructField("created_date", TimestampType()), StructField("updated_date", TimestampType())]
)
RAW_STUDENT_CSV = StructType(
    [
        StructField("id", LongType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("birth_date", StringType()),
        StructField("department", StringType()),
        StructField("salary", StringType()),
    ]
)

TARGET_TABLE = "student_record"
LANDING_TABLE = "student_landing"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def daily_run_ts(day: date) -> datetime:
    """Run time of the daily load of a file day: 06:00 UTC the day after."""
    return day_plus_hours(day, 30)


def file_catalog(raw: DataFrame) -> DataFrame:
    """One row per daily file: file_day, file_name, landed_at (bounded by the number of files)."""
    return raw.select("file_day", "file_name", "landed_at").distinct()


def sorted_file_days(raw: DataFrame) -> list[date]:
    """The feed's file days in order (one value per file, so small enough to collect)."""
    return sorted(r[0] for r in raw.select("file_day").distinct().collect())


def table_version(df: DataFrame) -> str:
    """What changes when a stored table does: its newest file's time and its number of rows."""
    return str(df.agg(F.unix_micros(F.max("_metadata.file_modification_time")), F.count(F.lit(1))).first())


def typed_day(typed: DataFrame, day: date) -> DataFrame:
    """One file day's typed lines without the day column."""
    return typed.where(F.col("file_day") == F.lit(day)).drop("file_day")
