"""Single upsert steps of the typed student feed into the legacy target.

The legacy target is the table an earlier loader left: typed, stamped with
a created time, without an updated column, and with a few repeated and NULL
keys.  Each job applies one day's typed lines with one MERGE variant.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.operators import upsert as U
from snapsync.operators.diff import diff_columns
from snapsync.operators.validate import typed_lines
from snapsync.queries.common import BUSINESS, STUDENT_FEED, VALUES, daily_run_ts, read_table, sorted_file_days, typed_day


def _legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "student_record_legacy")


def _day_lines(spark: SparkSession, tables_dir: str, which: int) -> DataFrame:
    raw = read_table(spark, tables_dir, "student_days")
    return typed_day(typed_lines(raw, STUDENT_FEED), sorted_file_days(raw)[which])


def upsert_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched legacy rows take every column of the last file's line; other lines are inserted."""
    out = U.upsert_all(_legacy(spark, tables_dir), _day_lines(spark, tables_dir, -1), ["id"])
    return U.without_action(out)


def upsert_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched legacy rows take the five business columns; inserts get NULL stamps."""
    out = U.upsert_columns(_legacy(spark, tables_dir), _day_lines(spark, tables_dir, -1), ["id"], VALUES)
    return U.without_action(out)


def _audited_step(spark: SparkSession, tables_dir: str, stamp_inserts_updated: bool) -> DataFrame:
    raw = read_table(spark, tables_dir, "student_days")
    first = sorted_file_days(raw)[0]
    run_ts: datetime = daily_run_ts(first)
    target = _legacy(spark, tables_dir).withColumn("updated_date", F.lit(None).cast("timestamp"))
    source = typed_day(typed_lines(raw, STUDENT_FEED), first)
    changes = diff_columns(source, target, BUSINESS)
    out = U.upsert_audited(target, changes, ["id"], VALUES, run_ts, stamp_inserts_updated=stamp_inserts_updated)
    return U.without_action(out)


def upsert_audited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One audited step: the first file's changed lines applied to the legacy target."""
    return _audited_step(spark, tables_dir, True)


def upsert_created_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``upsert_audited``, but inserted rows get only a created stamp."""
    return _audited_step(spark, tables_dir, False)


def insert_new_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy rows unchanged, plus the last file's lines whose key is unseen."""
    out = U.insert_new_only(_legacy(spark, tables_dir), _day_lines(spark, tables_dir, -1), ["id"])
    return U.without_action(out)


def update_matched_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy rows updated from the last file's lines; unseen keys are ignored."""
    out = U.update_matched_only(_legacy(spark, tables_dir), _day_lines(spark, tables_dir, -1), ["id"], VALUES)
    return U.without_action(out)
