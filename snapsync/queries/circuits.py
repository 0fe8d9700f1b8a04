"""Jobs over the raw circuits file."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from snapsync.plans.ingest import Rule, ingest_checked_file, ingest_typed_file, ingest_validated, quarantine
from snapsync.queries.common import read_table
from snapsync.session import literal_rows, new_workspace, utc
from snapsync.sinks.tables import parquet_overwrite

# Declared schema of the raw circuits file, bound by position.
CIRCUITS_CSV = StructType(
    [
        StructField("circuit_id", LongType(), False),
        StructField("circuit_ref", StringType()),
        StructField("name", StringType()),
        StructField("location", StringType()),
        StructField("country", StringType()),
        StructField("lat", DoubleType()),
        StructField("lng", DoubleType()),
        StructField("alt", IntegerType()),
        StructField("url", StringType()),
    ]
)
# Kept columns and their curated names.
CIRCUITS_KEEP = ("circuit_id", "circuit_ref", "name", "location", "country", "lat", "lng", "alt")
CIRCUITS_RENAMES = {"lat": "latitude", "lng": "longitude", "alt": "altitude"}


def ingest_circuits_file(spark: SparkSession, csv_path: str, out_path: str, run_ts: datetime) -> DataFrame:
    """The raw circuits CSV as curated Parquet: declared types, url dropped, renamed, stamped."""
    return ingest_typed_file(spark, csv_path, CIRCUITS_CSV, CIRCUITS_KEEP, CIRCUITS_RENAMES, out_path, run_ts)


def ingest_checked_circuits_file(spark: SparkSession, csv_path: str, out_path: str, malformed_path: str, run_ts: datetime) -> DataFrame:
    """``ingest_circuits_file`` for a file with damaged lines, which are kept out; returns their report."""
    return ingest_checked_file(
        spark, csv_path, CIRCUITS_CSV, CIRCUITS_KEEP, CIRCUITS_RENAMES, out_path, malformed_path, run_ts, multi_line=True
    )


def circuit_rules() -> tuple[Rule, ...]:
    """Rules a raw circuit row must meet: a key, and coordinates on the globe."""
    return (
        Rule("null_id", F.col("circuit_id").isNull()),
        Rule("bad_latitude", F.col("lat").isNull() | ~F.col("lat").between(-90.0, 90.0)),
        Rule("bad_longitude", F.col("lng").isNull() | ~F.col("lng").between(-180.0, 180.0)),
    )


def circuits_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw circuit rows that must not enter the curated dataset, with the reason and copy count.

    The quarantined rows are written to their own dataset, apart from the
    curated one, and read back.
    """
    rows = quarantine(read_table(spark, tables_dir, "circuits"), ["circuit_id"], circuit_rules())
    out = f"{new_workspace(spark, 'quarantine')}/circuits_quarantine"
    parquet_overwrite(rows, out)
    return spark.read.parquet(out)


RUN_LOG = (
    "table_name string, batch_id int, batch_ts timestamp, operation string, n_read bigint, n_written bigint, n_quarantined bigint"
)


def circuits_ingest_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load log after ingesting the circuits file on two days: lines read, written and quarantined."""
    ws = new_workspace(spark, "circuits-log")
    raw = read_table(spark, tables_dir, "circuits")
    for batch_id, run_ts in enumerate((utc(2024, 3, 25, 6), utc(2024, 3, 26, 6)), 1):
        counts = ingest_validated(
            raw, ["circuit_id"], circuit_rules(), CIRCUITS_KEEP, CIRCUITS_RENAMES, f"{ws}/circuits", f"{ws}/refused", run_ts
        )
        entry = literal_rows(spark, RUN_LOG, [("circuits", batch_id, run_ts, "write", *counts)])
        entry.coalesce(1).write.mode("append").parquet(f"{ws}/log")
    return spark.read.schema(RUN_LOG).parquet(f"{ws}/log")
