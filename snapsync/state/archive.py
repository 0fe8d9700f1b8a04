"""A snapshot archive: every load of a table kept as a numbered batch.

Batches live in ``<root>/batch_id=<n>``.  A load overwrites its own batch
folder (never the root), so a retried load replaces its unlogged attempt and
no reader ever sees a half-overwritten table.  Which batch is current, or was
current at a time, comes from the load log; reading one batch is a filter on
the partition column, which Spark prunes to that one folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from snapsync.state.loadlog import DROP, read_log, since_drop
from snapsync.session import from_micros

BATCH_COL = "batch_id"


class AsOfError(ValueError):
    """Raised for a time before the first load of a table."""


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/{BATCH_COL}={batch_id}"


def rebalanced(df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """``df`` redistributed for a write partitioned by ``partition_by`` (unchanged if none).

    Adaptive execution then writes a few well-sized files per partition value
    and splits a hot value across tasks.  Apply it *before* observing metrics
    on the rows, so the metrics are collected in the final write stage, where
    a retried task cannot count twice.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> str:
    """Write (or rewrite) one batch folder; partitioned writes expect ``rebalanced`` input."""
    path = batch_path(root, batch_id)
    w = df.write.mode("overwrite")
    if partition_by:
        # Replace the whole batch folder even where the session overwrites
        # partitions dynamically: a retried load must not keep partitions
        # that only its failed attempt wrote.
        w = w.partitionBy(*partition_by).option("partitionOverwriteMode", "static")
    w.parquet(path)
    return path


def read_batch(
    spark: SparkSession, root: str, batch_id: int, schema: StructType, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """One batch with ``schema``'s columns in order.

    With a declared schema, partition values read from folder names keep the
    declared type (``'007'`` stays a string) and the default partition comes
    back as NULL.
    """
    df = spark.read.schema(schema).parquet(batch_path(root, batch_id))
    return df.select(*schema.fieldNames()) if partition_by else df


def read_archive(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All batches, with ``batch_id`` as the first column."""
    full = StructType([*schema.fields, StructField(BATCH_COL, IntegerType())])
    df = spark.read.schema(full).option("basePath", root).parquet(root)
    return df.select(BATCH_COL, *schema.fieldNames())


def latest_batch_id(spark: SparkSession, log_path: str, table_name: str) -> int | None:
    row = read_log(spark, log_path).where(F.col("table_name") == table_name).agg(F.max(BATCH_COL).alias("b")).first()
    return None if row is None else row.b


def batch_as_of(spark: SparkSession, log_path: str, table_name: str, as_of: datetime) -> int:
    """The batch of the newest load at or before ``as_of`` (inclusive).

    A time after the last load gives the latest batch; a time before the
    first load is an error, as there was no table then.  A drop ends a table:
    its earlier batches can't be reached any more.
    """
    log = since_drop(read_log(spark, log_path).where(F.col("table_name") == table_name))
    row = (
        log.where(F.col("batch_ts") <= F.lit(as_of).cast("timestamp"))
        .orderBy(F.col("batch_ts").desc(), F.col("seq").desc())
        .select(BATCH_COL, "operation")
        .first()
    )
    if row is not None and row.operation == DROP:
        raise AsOfError(f"{table_name} was dropped before {as_of}")
    if row is None:
        first = log.agg(F.unix_micros(F.min("batch_ts")).alias("us")).first()
        when = "never loaded" if first is None or first.us is None else f"first loaded at {from_micros(first.us)}"
        raise AsOfError(f"{table_name} did not exist at {as_of} ({when})")
    return row[BATCH_COL]


def batches_as_of(log: DataFrame, times: DataFrame) -> DataFrame:
    """For each time in column ``as_of``, the batch of one table that a read as of it gets.

    The same answers as ``batch_as_of``, for many times at once.  Times at which there
    was no table have no row.  Log and times have one row per run, few enough to be
    put in order by one task.
    """
    loads = since_drop(log).select(
        F.col("batch_ts").alias("as_of"), "seq", F.struct(F.when(F.col("operation") != DROP, F.col(BATCH_COL)).alias("b")).alias("load")
    )
    reads = times.select("as_of", F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("struct<b:int>").alias("load"))
    before = Window.orderBy("as_of", F.col("seq").asc_nulls_last())
    current = F.last("load", ignorenulls=True).over(before)
    return (
        loads.unionByName(reads)
        .select("as_of", "seq", current["b"].alias(BATCH_COL))
        .where(F.col("seq").isNull() & F.col(BATCH_COL).isNotNull())
        .select("as_of", BATCH_COL)
    )


def batch_validity(log: DataFrame, since: datetime) -> DataFrame:
    """When each stored batch of one table was current, and whether reads as of ``since`` or later need it.

    A batch is current until the next one is written or the table is dropped
    (``valid_to``; NULL for the present one).  After a drop, no earlier batch can be read.
    """
    writes = log.where(F.col("operation") != "noop")
    later = Window.orderBy("seq")
    until = F.lead("batch_ts").over(later)
    gone = F.max(F.col("operation") == DROP).over(later.rowsBetween(1, Window.unboundedFollowing))
    read_from = F.greatest(F.lit(since).cast("timestamp"), F.col("valid_from"))
    return (
        writes.select(BATCH_COL, "operation", F.col("batch_ts").alias("valid_from"), until.alias("valid_to"), gone.alias("gone"))
        .where(F.col("operation") != DROP)
        .select(
            BATCH_COL, "valid_from", "valid_to",
            (~F.coalesce("gone", F.lit(False)) & F.coalesce(F.col("valid_to") > read_from, F.lit(True))).alias("needed"),
        )
    )


def snapshot(spark: SparkSession, root: str, schema: StructType, batch_id: int) -> DataFrame:
    """The rows of one archived batch, read through partition pruning."""
    return read_archive(spark, root, schema).where(F.col(BATCH_COL) == F.lit(batch_id))
