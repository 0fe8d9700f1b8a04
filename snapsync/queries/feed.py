"""Reports and joins over the raw daily student files and the legacy target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.operators.joins import left_join_target, new_keys
from snapsync.operators.validate import typed_lines
from snapsync.plans import reports
from snapsync.plans.identities import listed_periods, recover_keys
from snapsync.queries.common import (
    BUSINESS,
    STUDENT_FEED,
    VALUES,
    file_catalog,
    read_table,
    sorted_file_days,
    typed_day,
)
from snapsync.state.watermark import parse_run_state


def daily_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per daily file: lines, typed rows, and students new, dropped and changed since the day before."""
    raw = read_table(spark, tables_dir, "student_days")
    typed = typed_lines(raw, STUDENT_FEED)
    return reports.daily_changes(raw, typed, "id", VALUES)


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily files that landed after a file for a later day (they break arrival-order processing)."""
    files = file_catalog(read_table(spark, tables_dir, "student_days"))
    out = reports.late_files(files)
    return out.select("file_day", "file_name", "landed_at", "overtaken_by")


def student_day_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw lines of the last file that the previous day's file does not contain.

    Values are compared exactly as stored (no trimming); NULLs compare equal.
    """
    raw = read_table(spark, tables_dir, "student_days")
    days = sorted_file_days(raw)
    last, previous = days[-1], days[-2]
    source = raw.where(F.col("file_day") == F.lit(last)).select(*BUSINESS)
    before = raw.where(F.col("file_day") == F.lit(previous)).select(*BUSINESS)
    return source.subtract(before)


def _typed(spark: SparkSession, tables_dir: str):
    raw = read_table(spark, tables_dir, "student_days")
    return raw, typed_lines(raw, STUDENT_FEED)


def pair_with_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each typed line of the last file next to the legacy row(s) of the same student, if any."""
    raw, typed = _typed(spark, tables_dir)
    source = typed_day(typed, sorted_file_days(raw)[-1]).select(*BUSINESS)
    legacy = read_table(spark, tables_dir, "student_record_legacy").select(*BUSINESS, "created_date")
    joined = left_join_target(source, legacy, ["id"], target_prefix="t_")
    return joined.select(*BUSINESS, *[f"t_{c}" for c in BUSINESS], "t_created_date")


def new_students_vs_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students of the first file whose key the legacy target lacks (NULL keys always count)."""
    raw, typed = _typed(spark, tables_dir)
    source = typed_day(typed, sorted_file_days(raw)[0]).select(*BUSINESS)
    legacy = read_table(spark, tables_dir, "student_record_legacy")
    return new_keys(source, legacy, ["id"])


def students_in_three_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students present in the first, middle and last files, with their salary on each day."""
    raw, typed = _typed(spark, tables_dir)
    days = sorted_file_days(raw)
    first, middle, last = days[0], days[len(days) // 2], days[-1]

    def keyed(day, salary_as):
        return typed_day(typed, day).where(F.col("id").isNotNull()).withColumnRenamed("salary", salary_as)

    a = keyed(first, "salary_first").select("id", "salary_first")
    b = keyed(middle, "salary_middle").select("id", "salary_middle")
    c = keyed(last, "salary_last").select("id", "first_name", "last_name", "department", "salary_last")
    joined = c.join(a, "id").join(b, "id")
    return joined.select("id", "first_name", "last_name", "department", "salary_first", "salary_middle", "salary_last")


def last_run_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each job's stored last-run time as a typed UTC timestamp (NULL when absent or malformed)."""
    return parse_run_state(read_table(spark, tables_dir, "run_state"))


def student_field_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per daily file and student: each business column whose value differs from the day before."""
    raw, typed = _typed(spark, tables_dir)
    return reports.field_changes(typed, "id", VALUES)


def recover_missing_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lines that came without an id, with the student they must belong to, if only one can be meant."""
    raw, typed = _typed(spark, tables_dir)
    lines = typed.select("file_day", *BUSINESS)
    return recover_keys(lines, raw, ["first_name", "last_name", "birth_date"])


def student_enrolment_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each student was listed without a gap, counting lines whose missing id could be recovered."""
    raw = read_table(spark, tables_dir, "student_days")
    found = recover_missing_ids(spark, tables_dir).where("recovered_id IS NOT NULL")
    listed = raw.where("id IS NOT NULL").select("id", "file_day").unionByName(found.select(F.col("recovered_id").alias("id"), "file_day"))
    return listed_periods(listed, raw)
