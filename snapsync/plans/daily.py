"""The daily entry point: land one day's file, then synchronise it into the target."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from snapsync.operators.validate import LineSpec
from snapsync.plans.landing import Archive, land_csv_file
from snapsync.plans.sync import SyncRules, SyncTarget, sync_run
from snapsync.state.loadlog import LogEntry


@dataclass(frozen=True)
class DailyLoad:
    """Everything a daily load touches; all paths and names are the caller's."""

    raw_schema: StructType
    spec: LineSpec
    landing_table: str
    landing_path: str
    archive: Archive
    target: SyncTarget
    rules: SyncRules


def run_daily_load(
    spark: SparkSession, load: DailyLoad, csv_path: str, file_day: date, landed_at: datetime, run_ts: datetime
) -> LogEntry:
    """Land ``csv_path`` (landing table replaced, archive batch, log row), then sync it.

    The sync reads the freshly replaced landing table, so the target sees
    exactly what was landed; both steps log their own row.
    """
    land_csv_file(
        spark, csv_path, load.raw_schema, load.spec, load.archive, file_day, landed_at,
        landing_table=load.landing_table, landing_path=load.landing_path,
    )
    source = spark.table(load.landing_table)
    return sync_run(spark, source, load.target, load.rules, run_ts, file_day=file_day)
