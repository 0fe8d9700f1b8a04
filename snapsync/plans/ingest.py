"""File ingestion: raw CSV with a declared schema into a curated Parquet dataset,
and validation that sets aside rows which must not enter it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapsync.operators.columns import rename_columns, select_columns, stamp_ingestion
from snapsync.sinks.tables import parquet_overwrite
from snapsync.sources.files import count_fields, read_csv_checked, read_csv_declared


def ingest_typed_file(
    spark: SparkSession,
    csv_path: str,
    schema: StructType,
    columns: Sequence[str],
    renames: Mapping[str, str],
    out_path: str,
    run_ts: datetime,
    stamp_col: str = "ingestion_date",
) -> DataFrame:
    """Read a headed CSV with a declared schema, keep and rename columns, stamp, overwrite Parquet.

    Returns the written dataset read back.  The whole plan is scan ->
    projection -> write: no shuffle, and with a declared schema no
    inference pass over the file.
    """
    df = read_csv_declared(spark, csv_path, schema)
    df = stamp_ingestion(rename_columns(select_columns(df, columns), renames), run_ts, stamp_col)
    parquet_overwrite(df, out_path)
    return spark.read.parquet(out_path)


def ingest_checked_file(
    spark: SparkSession,
    csv_path: str,
    schema: StructType,
    columns: Sequence[str],
    renames: Mapping[str, str],
    out_path: str,
    malformed_path: str,
    run_ts: datetime,
    multi_line: bool = False,
) -> DataFrame:
    """``ingest_typed_file`` that keeps lines with too few or too many fields out, and reports them.

    Returns the written report: each distinct malformed ``line`` with its number of
    fields and of copies.
    """
    # Parsed once for both outputs; Spark also refuses to read nothing but the text of bad lines from a file.
    lines = read_csv_checked(spark, csv_path, schema, multi_line=multi_line).persist(StorageLevel.MEMORY_AND_DISK)
    malformed, line = F.col("malformed_line").isNotNull(), F.col("malformed_line").alias("line")
    copies = lines.where(malformed).groupBy(line).agg(F.count(F.lit(1)).alias("n_copies"))
    parquet_overwrite(copies.select("line", count_fields(F.col("line")).alias("n_fields"), "n_copies"), malformed_path)
    good = rename_columns(select_columns(lines.where(~malformed), columns), renames)
    parquet_overwrite(stamp_ingestion(good, run_ts), out_path)
    lines.unpersist()
    return spark.read.parquet(malformed_path)


@dataclass(frozen=True)
class Rule:
    """A validation rule: rows for which ``broken`` is true get ``reason``."""

    reason: str
    broken: Column


def checked(df: DataFrame, key: Sequence[str], rules: Sequence[Rule], conflict_reason: str = "conflicting_id") -> DataFrame:
    """Distinct rows with ``n_copies`` and the ``reasons`` for which they are refused (none: an empty array).

    Rows are compared with NULLs equal.  Besides ``rules``, a row breaks
    ``conflict_reason`` when its non-NULL key occurs in two or more distinct
    rows.
    """
    cols = df.columns
    rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies"))
    keyed = F.lit(True)
    for k in key:
        keyed = keyed & F.col(k).isNotNull()
    conflicts = (
        rows.where(keyed).groupBy(*key).agg(F.count(F.lit(1)).alias("__versions")).where(F.col("__versions") > 1)
        .select(*key, F.lit(True).alias("__conflict"))
    )
    flagged = rows.join(conflicts, list(key), "left").select(*cols, "n_copies", "__conflict")
    checks = [F.when(r.broken, F.lit(r.reason)) for r in rules]
    checks.append(F.when(F.col("__conflict"), F.lit(conflict_reason)))
    reasons = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return flagged.select(*cols, "n_copies", reasons.alias("reasons"))


def quarantine(df: DataFrame, key: Sequence[str], rules: Sequence[Rule]) -> DataFrame:
    """The refused rows of ``checked``, one row per (row, reason); rows breaking nothing do not appear."""
    return checked(df, key, rules).select(*df.columns, F.explode("reasons").alias("reason"), "n_copies")


def ingest_validated(
    df: DataFrame,
    key: Sequence[str],
    rules: Sequence[Rule],
    columns: Sequence[str],
    renames: Mapping[str, str],
    out_path: str,
    refused_path: str,
    run_ts: datetime,
) -> tuple[int, int, int]:
    """Replace the curated dataset by the rows that pass, and the refused dataset by the others.

    Returns the numbers of lines read, written and refused, every copy of a
    repeated line counted.
    """
    rows = checked(df, key, rules)
    parquet_overwrite(rows.where(F.size("reasons") > 0), refused_path)
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("n_copies"))).alias("copy")
    good = rows.where(F.size("reasons") == 0).select(*columns, copies).drop("copy")
    parquet_overwrite(stamp_ingestion(rename_columns(good, renames), run_ts, "ingestion_date"), out_path)
    spark = df.sparkSession
    refused = spark.read.parquet(refused_path).agg(F.coalesce(F.sum("n_copies"), F.lit(0))).first()[0]
    return df.count(), spark.read.parquet(out_path).count(), int(refused)
