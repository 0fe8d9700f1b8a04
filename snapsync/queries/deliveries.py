"""Jobs over the student feed that arrives in parts, some of them delivered again with corrections."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType, TimestampType

from snapsync.functions.text import trim_blanks
from snapsync.functions.time import day_start_plus_hours
from snapsync.operators.validate import type_lines
from snapsync.plans.deliveries import (
    FILE_NO,
    Delivery,
    DeliveryArchive,
    current_lines,
    delivered_files,
    load_delivery,
    screen_files,
    stage_deliveries,
)
from snapsync.plans.sync import SyncTarget
from snapsync.queries.common import DELIVERY_FEED, TARGET_TABLE, TYPED_STUDENT, daily_run_ts, read_table
from snapsync.queries.students import load_delivered_days
from snapsync.session import literal_rows, new_database_name, new_workspace
from snapsync.sinks.tables import parquet_overwrite, provision_database
from snapsync.state.loadlog import init_log

CAMPUS_SINCE = date(2024, 4, 4)
ARCHIVED_LINES = StructType(
    [
        StructField("file_day", DateType()),
        StructField("part_no", IntegerType()),
        StructField("file_name", StringType()),
        *[f for f in TYPED_STUDENT.fields if f.name != "ingestion_date"],
        StructField("campus", StringType()),
        StructField("ingestion_date", TimestampType()),
    ]
)


def delivered_lines(spark: SparkSession, tables_dir: str, campus_since: date = CAMPUS_SINCE) -> DataFrame:
    """All raw lines; files for days before ``campus_since`` have no campus."""
    lines = read_table(spark, tables_dir, "student_deliveries")
    return lines.withColumn("campus", F.when(F.col("file_day") >= F.lit(campus_since), F.col("campus")))


def _staged(spark: SparkSession, tables_dir: str, workspace: str):
    """All files in loading order, and what reads the typed lines of one."""
    lines = delivered_lines(spark, tables_dir)
    files = delivered_files(lines)
    typed = type_lines(lines, DELIVERY_FEED, keep=["part_no", "file_name", "landed_at"])
    return files, stage_deliveries(spark, typed, files, f"{workspace}/files")


def _archive(spark: SparkSession, workspace: str) -> DeliveryArchive:
    init_log(spark, f"{workspace}/archive_log")
    return DeliveryArchive(f"{workspace}/archive", f"{workspace}/archive_log", "student_deliveries", ARCHIVED_LINES)


def archive_student_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of the file that counts of every day and part, after loading all files twice.

    The second time, in reverse order, stands for runs repeated after a failure.
    """
    workspace = new_workspace(spark, "delivery-archive")
    archive = _archive(spark, workspace)
    files, lines_of = _staged(spark, tables_dir, workspace)
    for file in [*files, *reversed(files)]:
        archive.load(spark, lines_of(file), file)
    return archive.current(spark)


CORRECTED = "change string, first_name string, last_name string, birth_date date, department string, salary int, campus string"


def correct_loaded_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record that a correction changed, while all files are loaded as they land."""
    return load_all_deliveries(spark, tables_dir)[0]


def load_all_deliveries(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, SyncTarget]:
    """Load all files as they land; the records changed by corrections, and the audited target."""
    workspace, database = new_workspace(spark, "corrections"), new_database_name("corrections")
    provision_database(spark, database, f"{workspace}/catalog")
    archive, changes = _archive(spark, workspace), f"{workspace}/changes"
    target = SyncTarget(
        root=f"{workspace}/{TARGET_TABLE}", log_path=f"{workspace}/load_log", table_name=TARGET_TABLE,
        publish_as=f"{database}.{TARGET_TABLE}", publish_mode="pointer",
    )
    init_log(spark, target.log_path)
    files, lines_of = _staged(spark, tables_dir, workspace)
    corrections: dict[int, Delivery] = {}
    for file in files:
        entry = load_delivery(
            spark, lines_of(file), file, archive, target, DELIVERY_FEED,
            lambda day: day_start_plus_hours(day, 30), daily_run_ts, changes,
        )
        if entry.operation == "correct":
            corrections[entry.batch_id] = file
    identity = "batch_id int, landed_at timestamp, file_name string, file_day date, part_no int"
    named = literal_rows(spark, identity, [(n, f.landed_at, f.file_name, f.file_day, f.part_no) for n, f in corrections.items()])
    schema = StructType.fromDDL(f"id bigint, {CORRECTED}, batch_id int")
    records = spark.read.schema(schema).parquet(f"{changes}/records") if corrections else literal_rows(spark, schema, [])
    columns = ["landed_at", "file_name", "file_day", "part_no", "id", *StructType.fromDDL(CORRECTED).fieldNames()]
    return records.join(F.broadcast(named), "batch_id").select(*columns), target


DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def screen_student_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered file with how many of its salaries jumped, and whether it was accepted.

    The audited target is loaded from the accepted files; the lines of the others
    are stored apart.
    """
    workspace = new_workspace(spark, "screening")
    lines = delivered_lines(spark, tables_dir)
    files = delivered_files(lines)
    identity = "landed_at timestamp, file_name string, file_day date, part_no int"
    keys = ["landed_at", "file_name", "file_day", "part_no"]
    row = lambda f: (f.landed_at, f.file_name, f.file_day, f.part_no)
    numbers = literal_rows(spark, f"{identity}, {FILE_NO} int", [(*row(f), n) for n, f in enumerate(files)])
    text = trim_blanks(F.col("salary"))
    salary = F.when(text.rlike(DECIMAL), text.try_cast("double"))
    values = (
        lines.join(F.broadcast(numbers), keys).where(F.col("id").isNotNull() & salary.isNotNull())
        .groupBy(FILE_NO, F.col("id").alias("key")).agg(F.min(salary).alias("value"), F.max(salary).alias("other"))
        .where("value = other").drop("other")
    )
    values.write.parquet(f"{workspace}/salaries")
    found = screen_files(spark.read.parquet(f"{workspace}/salaries"), len(files))
    report = literal_rows(
        spark, f"{identity}, n_known bigint, n_jumped bigint, accepted boolean", [(*row(f), *result) for f, result in zip(files, found)]
    )
    checked = lines.join(F.broadcast(report.select(*keys, "accepted")), keys)
    parquet_overwrite(checked.where("NOT accepted").drop("accepted"), f"{workspace}/held_back")
    load_delivered_days(spark, current_lines(checked.where("accepted").select(*lines.columns)), CAMPUS_SINCE)
    return report
