"""Per-job last-run watermarks, kept as an append-only state table.

A job reads its watermark before a run and appends a new value only after
the run's output is safely written, so a failed run leaves it where it was.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapsync.functions.parse import parse_utc_stamp
from snapsync.session import from_micros, literal_rows

STATE_SCHEMA = "job_name string, last_run_ts timestamp, seq bigint"


def parse_run_state(run_state: DataFrame) -> DataFrame:
    """Stored text watermarks as typed UTC timestamps (NULL when absent or malformed)."""
    return run_state.select("job_name", parse_utc_stamp(F.col("last_run_timestamp")).alias("last_run_ts"))


def read_state(spark: SparkSession, state_path: str) -> DataFrame:
    try:
        return spark.read.schema(STATE_SCHEMA).parquet(state_path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e) and "Path does not exist" not in str(e):
            raise
        return literal_rows(spark, STATE_SCHEMA, [])


def init_state(spark: SparkSession, state_path: str) -> None:
    """Create an empty state table, so that readers find the folder before any run."""
    literal_rows(spark, STATE_SCHEMA, []).coalesce(1).write.mode("append").parquet(state_path)


def seed_state(spark: SparkSession, state_path: str, watermarks: DataFrame) -> None:
    """Start a state table from typed watermarks (job_name, last_run_ts)."""
    watermarks.select("job_name", "last_run_ts", F.lit(0).cast("long").alias("seq")).write.mode(
        "append"
    ).parquet(state_path)


def current_watermarks(spark: SparkSession, state_path: str) -> DataFrame:
    """The newest watermark of every job (job_name, last_run_ts)."""
    w = Window.partitionBy("job_name").orderBy(F.col("seq").desc())
    return (
        read_state(spark, state_path)
        .withColumn("__rank", F.row_number().over(w))
        .where(F.col("__rank") == 1)
        .select("job_name", "last_run_ts")
    )


def watermark_of(spark: SparkSession, state_path: str, job_name: str) -> DataFrame:
    """A one-row DataFrame (last_run_ts) for one job; NULL when it never ran."""
    wm = current_watermarks(spark, state_path).where(F.col("job_name") == job_name)
    one = spark.range(1).select(F.lit(job_name).alias("job_name"))
    return one.join(wm, "job_name", "left").select("last_run_ts")


def get_watermark(spark: SparkSession, state_path: str, job_name: str) -> datetime | None:
    """A job's watermark on the driver (one value)."""
    row = watermark_of(spark, state_path, job_name).select(F.unix_micros("last_run_ts").alias("us")).first()
    return None if row is None or row.us is None else from_micros(row.us)


def advance_watermark(spark: SparkSession, state_path: str, job_name: str, run_ts: datetime) -> None:
    """Record a successful run; call this only after the run's output is written."""
    last = (
        read_state(spark, state_path)
        .where(F.col("job_name") == job_name)
        .agg(F.max("seq").alias("seq"))
        .first()
    )
    seq = 1 if last is None or last.seq is None else last.seq + 1
    literal_rows(spark, STATE_SCHEMA, [(job_name, run_ts, seq)]).coalesce(1).write.mode("append").parquet(state_path)
