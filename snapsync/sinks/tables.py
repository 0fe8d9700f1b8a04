"""Writing DataFrames to Parquet folders and catalog tables.

Each function is one write.  None of them deletes anything it was not asked
to replace: ``drop_table`` removes a managed table's files through the
catalog, and external tables keep their files.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapsync.operators.columns import align_to_schema, merged_schema


class SelfOverwriteError(ValueError):
    """Raised when a write would replace files that the same plan is reading."""


def _plain(path: str) -> str:
    if "://" in path:
        path = path.split("://", 1)[1]
    elif path.startswith("file:"):
        path = path[len("file:"):]
    return "/" + path.strip("/")


def _reads_path(df: DataFrame, path: str) -> bool:
    root = _plain(path) + "/"
    return any(_plain(f).startswith(root) for f in df.inputFiles())


def parquet_overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a Parquet dataset.  Refuses to overwrite a folder the plan reads."""
    if _reads_path(df, path):
        raise SelfOverwriteError(f"the plan reads {path}; write to a new location instead")
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append_run_output(df: DataFrame, path: str, partition_by: Sequence[str] = ("batch_id",)) -> None:
    """Add rows under per-run folders; folders of other runs are untouched.

    A run that is repeated replaces the rows it wrote before.
    """
    own_folders = {"partitionOverwriteMode": "dynamic"}
    df.hint("rebalance", *partition_by).write.mode("overwrite").options(**own_folders).partitionBy(*partition_by).parquet(path)


def external_table_overwrite(df: DataFrame, table: str, path: str) -> None:
    """Replace the data at ``path`` and register it as catalog table ``table``."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(table)


def partitioned_table_append(df: DataFrame, table: str, path: str, partition_by: Sequence[str]) -> None:
    """Append to an external table stored partitioned by ``partition_by``.

    Rows are rebalanced on the partition columns first, so each value gets a
    few evenly sized files and a hot value is split across tasks.
    """
    df.hint("rebalance", *partition_by).write.mode("append").format("parquet").partitionBy(*partition_by).option("path", path).saveAsTable(table)


def append_new_days(days: DataFrame, table: str, path: str, partition_by: Sequence[str], calendar: Sequence[date], day_col: str = "file_day") -> list[date]:
    """Append each day of ``calendar`` that the table does not hold yet, one append per day; the days appended.

    An append is committed whole, so a stopped run can be repeated: it goes on with
    the first missing day.  ``days`` should be stored by day, so that each append reads
    its own day only.
    """
    spark, held = days.sparkSession, set()
    if spark.catalog.tableExists(table):
        held = {r[0] for r in spark.table(table).select(day_col).distinct().collect()}
    missing = [d for d in calendar if d not in held]
    for day in missing:
        partitioned_table_append(days.where(F.col(day_col) == F.lit(day)), table, path, partition_by)
    return missing


def overwrite_merge_schema(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Replace all rows of catalog table ``table``; its schema only grows.

    Columns the table had but the new data lacks stay, all NULL; new columns
    are added at the end, and number columns take the wider type.  Only the old schema is read, never its rows.
    """
    if spark.catalog.tableExists(table):
        df = align_to_schema(df, merged_schema(spark.table(table).schema, df.schema))
    df.write.mode("overwrite").format("parquet").saveAsTable(table)


def overwrite_path_merge_schema(spark: SparkSession, df: DataFrame, path: str, old_schema: StructType | None) -> None:
    """``overwrite_merge_schema`` for a Parquet folder whose old schema is given."""
    if old_schema is not None:
        df = align_to_schema(df, merged_schema(old_schema, df.schema))
    parquet_overwrite(df, path)


def publish_table(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Copy a whole table over managed table ``table`` (schema kept or grown)."""
    overwrite_merge_schema(spark, df, table)


def point_table_at(spark: SparkSession, table: str, path: str, fmt: str = "parquet") -> None:
    """Make external table ``table`` read the files at ``path`` (created if missing).

    Publishing a new batch this way rewrites nothing: the catalog entry is
    re-pointed in one metadata operation, and the batch folder it leaves
    stays intact as history.  A table whose columns change their type is
    registered anew.
    """
    if spark.catalog.tableExists(table):
        known = {f.name: f.dataType for f in spark.table(table).schema.fields}
        stored = spark.read.format(fmt).load(path).schema.fields
        if any(f.dataType != known.get(f.name, f.dataType) for f in stored):
            drop_table(spark, table)  # external: the files stay
            spark.catalog.createTable(table, path=path, source=fmt)
            return
        new = [f for f in stored if f.name not in known]
        if new:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({columns})")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=path, source=fmt)


def provision_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a database stored at ``location`` if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")


def provision_table(spark: SparkSession, table: str, ddl_columns: str) -> None:
    """Create a typed Parquet table if it does not exist; an existing one is left alone."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl_columns}) USING parquet")


def insert_by_name(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Insert rows matching columns by name; table columns the rows lack are NULL."""
    align_to_schema(df, spark.table(table).schema).write.insertInto(table)


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a table if it exists (a managed table's files go with it)."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
