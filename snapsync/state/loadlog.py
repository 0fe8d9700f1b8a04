"""The load log: one row per load of a table, appended after the load succeeded.

It replaces a table format's commit history.  Readers take the current batch
of a table from its newest log row, so a load that stopped before writing its
log row stays invisible and is simply redone.  The log is small (one row per
run), so jobs read single rows of it on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsync.session import from_micros, literal_rows

DROP = "drop"  # the operation of a row that ends a table
UNDO = "undo"  # the operation of a row that takes a day's load back
LOG_COLUMNS = (
    "table_name",
    "file_day",
    "batch_id",
    "batch_ts",
    "operation",
    "n_source",
    "n_inserted",
    "n_updated",
    "n_rows",
)
# Stored form: the reported columns plus a per-table sequence number that
# orders entries even when two runs carry the same batch_ts.
LOG_SCHEMA = (
    "table_name string, file_day date, batch_id int, batch_ts timestamp, operation string, "
    "n_source bigint, n_inserted bigint, n_updated bigint, n_rows bigint, seq bigint, file_name string, part_no int, fingerprint string"
)


@dataclass(frozen=True)
class LogEntry:
    table_name: str
    file_day: date | None
    batch_id: int
    batch_ts: datetime
    operation: str
    n_source: int | None
    n_inserted: int | None
    n_updated: int | None
    n_rows: int | None
    seq: int
    file_name: str | None = None
    part_no: int | None = None
    fingerprint: str | None = None


def init_log(spark: SparkSession, log_path: str) -> None:
    """Create an empty log, so that readers find the folder before the first load."""
    literal_rows(spark, LOG_SCHEMA, []).coalesce(1).write.mode("append").parquet(log_path)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The whole stored log; empty when nothing has been logged yet."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(log_path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e) and "Path does not exist" not in str(e):
            raise
        return literal_rows(spark, LOG_SCHEMA, [])


def table_log(spark: SparkSession, log_path: str, table_name: str) -> DataFrame:
    """Log rows of one table in the reported column order."""
    return read_log(spark, log_path).where(F.col("table_name") == table_name).select(*LOG_COLUMNS)


def entries_by_seq(spark: SparkSession, log_path: str, table_name: str, seqs) -> DataFrame:
    """Given log rows of a table (by sequence number), in the reported column order."""
    return (
        read_log(spark, log_path)
        .where((F.col("table_name") == table_name) & F.col("seq").isin(list(seqs)))
        .select(*LOG_COLUMNS)
    )


def latest_entry(spark: SparkSession, log_path: str, table_name: str, **file) -> LogEntry | None:
    """The newest log row of a table, or None if it was never loaded.

    With values of columns that identify a file (``file_name``, ``batch_ts``,
    ``file_day``, ``part_no``), the row of that file's own load: what tells a retried
    load from a new file of the same name or day.
    """
    rows = read_log(spark, log_path).where(F.col("table_name") == table_name)
    for column, value in file.items():
        rows = rows.where(F.col(column) == F.lit(value))
    rows = (
        rows
        .orderBy(F.col("seq").desc())
        .limit(1)
        .withColumn("batch_ts", F.unix_micros("batch_ts"))
        .collect()
    )
    if not rows:
        return None
    r = rows[0].asDict()
    r["batch_ts"] = from_micros(r["batch_ts"])
    return LogEntry(**r)


def all_entries(spark: SparkSession, log_path: str, table_name: str) -> list[LogEntry]:
    """A table's log rows, oldest first (one per run)."""
    log = read_log(spark, log_path).where(F.col("table_name") == table_name)
    rows = [r.asDict() for r in log.withColumn("batch_ts", F.unix_micros("batch_ts")).collect()]
    return sorted((LogEntry(**(r | {"batch_ts": from_micros(r["batch_ts"])})) for r in rows), key=lambda e: e.seq)


def logged_file_days(spark: SparkSession, log_path: str, table_name: str) -> set[date]:
    """File days loaded since the table was last dropped (bounded by the number of runs).

    A day whose load was undone last may be loaded again.
    """
    rows = (
        since_drop(read_log(spark, log_path).where(F.col("table_name") == table_name))
        .where(F.col("file_day").isNotNull() & (F.col("operation") != DROP))
        .groupBy("file_day")
        .agg(F.max_by("operation", "seq").alias("operation"))
        .where(F.col("operation") != UNDO)
        .collect()
    )
    return {r.file_day for r in rows}


def since_drop(log: DataFrame) -> DataFrame:
    """One table's log rows from its newest drop on; what came before belongs to a table that is gone."""
    dropped = log.where(F.col("operation") == DROP).agg(F.max("seq")).first()[0]
    return log if dropped is None else log.where(F.col("seq") >= dropped)


def append_entry(
    spark: SparkSession,
    log_path: str,
    *,
    table_name: str,
    batch_id: int,
    batch_ts: datetime,
    operation: str,
    file_day: date | None = None,
    n_source: int | None = None,
    n_inserted: int | None = None,
    n_updated: int | None = None,
    n_rows: int | None = None,
    previous: LogEntry | None = None,
    file_name: str | None = None,
    part_no: int | None = None,
    fingerprint: str | None = None,
) -> LogEntry:
    """Append one log row; this is the last step of a successful load."""
    entry = LogEntry(
        table_name, file_day, batch_id, batch_ts, operation,
        n_source, n_inserted, n_updated, n_rows,
        (previous.seq + 1) if previous else _next_seq(spark, log_path, table_name),
        file_name,
        part_no,
        fingerprint,
    )
    row = (
        entry.table_name, entry.file_day, entry.batch_id, entry.batch_ts, entry.operation,
        entry.n_source, entry.n_inserted, entry.n_updated, entry.n_rows, entry.seq, entry.file_name,
        entry.part_no, entry.fingerprint,
    )
    literal_rows(spark, LOG_SCHEMA, [row]).coalesce(1).write.mode("append").parquet(log_path)
    return entry


def _next_seq(spark: SparkSession, log_path: str, table_name: str) -> int:
    last = latest_entry(spark, log_path, table_name)
    return 1 if last is None else last.seq + 1


def load_history(spark: SparkSession, log_path: str, table_name: str) -> DataFrame:
    """One row per write to the table (runs that found nothing to change are left out)."""
    return (
        read_log(spark, log_path)
        .where((F.col("table_name") == table_name) & ~F.col("operation").isin("noop", DROP))
        .select("batch_id", "batch_ts", "operation", "n_rows")
    )


def loads_since(
    spark: SparkSession, log_path: str, table_name: str, since: datetime | None
) -> DataFrame:
    """Log rows whose batch_ts is strictly after ``since``; every row when it is None."""
    log = table_log(spark, log_path, table_name)
    if since is None:
        return log
    return log.where(F.col("batch_ts") > F.lit(since).cast("timestamp"))
