"""Table set-up and schema operations on the student target.

These are the one-off steps around the daily loads: provisioning a
database and a typed table, keeping a department-partitioned history,
adding a missing audit column, and replacing a table's rows while its
schema only grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.operators.validate import typed_lines
from snapsync.plans.staging import stage_by_day
from snapsync.plans.sync import SyncTarget, adopt_table, backfill_target_column, current_target
from snapsync.queries.common import (
    STUDENT_FEED,
    TARGET_TABLE,
    TYPED_DAY,
    TYPED_STUDENT,
    daily_run_ts,
    read_table,
    sorted_file_days,
    typed_day,
)
from snapsync.session import new_database_name, new_workspace
from snapsync.sinks.tables import (
    append_new_days,
    insert_by_name,
    overwrite_merge_schema,
    provision_database,
    provision_table,
)
from snapsync.state.loadlog import init_log

# Columns of the student target as provisioned ahead of the first load.
STUDENT_TABLE_DDL = (
    "id BIGINT, first_name STRING, last_name STRING, birth_date DATE, department STRING, "
    "salary INT, ingestion_date TIMESTAMP, created_date TIMESTAMP, updated_date TIMESTAMP"
)


def backfill_updated_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy target after adding its missing updated column (filled with the run time) twice.

    The second application finds the column and changes nothing.
    """
    ws = new_workspace(spark, "backfill")
    target = SyncTarget(root=f"{ws}/{TARGET_TABLE}", log_path=f"{ws}/load_log", table_name=TARGET_TABLE)
    init_log(spark, target.log_path)
    raw = read_table(spark, tables_dir, "student_days")
    first, second = [daily_run_ts(d) for d in sorted_file_days(raw)[:2]]
    adopt_table(spark, read_table(spark, tables_dir, "student_record_legacy"), target, first)
    for run_ts in (first, second):
        backfill_target_column(spark, target, "updated_date", F.lit(run_ts).cast("timestamp"), run_ts)
    return current_target(spark, target)


def overwrite_keep_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stored table overwritten with new rows while keeping its old columns (then new ones)."""
    ws = new_workspace(spark, "mergeschema")
    db = new_database_name("mergeschema")
    provision_database(spark, db, f"{ws}/catalog")
    table = f"{db}.{TARGET_TABLE}"
    read_table(spark, tables_dir, "student_record_legacy").write.format("parquet").saveAsTable(table)
    raw = read_table(spark, tables_dir, "student_days")
    last = sorted_file_days(raw)[-1]
    new_rows = typed_lines(raw, STUDENT_FEED).where(F.col("file_day") == F.lit(last))
    overwrite_merge_schema(spark, new_rows.select(*TYPED_DAY.fieldNames()), table)
    return spark.table(table)


def provision_student_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a database at a location and the typed table if missing (twice), then insert a day by name."""
    ws = new_workspace(spark, "provision")
    db = new_database_name("provision")
    table = f"{db}.{TARGET_TABLE}"
    for _ in range(2):
        provision_database(spark, db, f"{ws}/catalog")
        provision_table(spark, table, STUDENT_TABLE_DDL)
    raw = read_table(spark, tables_dir, "student_days")
    first = typed_day(typed_lines(raw, STUDENT_FEED), sorted_file_days(raw)[0])
    insert_by_name(spark, first.select(*TYPED_STUDENT.fieldNames()), table)
    return spark.table(table)


def department_partitioned_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day's typed lines appended, day by day, to an external table partitioned by department."""
    ws = new_workspace(spark, "deptarchive")
    db = new_database_name("deptarchive")
    provision_database(spark, db, f"{ws}/catalog")
    table = f"{db}.student_history"
    raw = read_table(spark, tables_dir, "student_days")
    days = stage_by_day(spark, typed_lines(raw, STUDENT_FEED).select(*TYPED_DAY.fieldNames()), f"{ws}/typed_days")
    append_new_days(days, table, f"{ws}/student_history", ["department"], sorted_file_days(raw))
    return spark.table(table).select(*TYPED_DAY.fieldNames())
