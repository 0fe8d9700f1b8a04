"""Column-level operators: keep, rename, stamp, and add audit columns.

All of them are projections, so Catalyst collapses them into the scan's
projection; none causes a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DataType, DoubleType, IntegerType, LongType, ShortType, StructField, StructType

# Number types in the order in which one can take over the values of another.
WIDENING = (ByteType(), ShortType(), IntegerType(), LongType(), DoubleType())


def select_columns(df: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    """Keep the listed columns, given as names, qualified names or Columns."""
    return df.select(*cols)


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns in place; the column order is kept."""
    missing = [old for old in renames if old not in df.columns]
    if missing:
        raise ValueError(f"cannot rename missing columns: {missing}")
    return df.withColumnsRenamed(dict(renames))


def stamp_ingestion(df: DataFrame, run_ts: datetime, name: str = "ingestion_date") -> DataFrame:
    """Add the load time to every row.

    The time is a literal taken once per run, so every write of the same
    DataFrame carries the same value (``current_timestamp()`` would be
    evaluated again by each action).
    """
    return df.withColumn(name, F.lit(run_ts).cast("timestamp"))


def init_audit_columns(
    df: DataFrame,
    run_ts: datetime,
    created_col: str = "created_date",
    updated_col: str = "updated_date",
    updated_value: datetime | None = None,
) -> DataFrame:
    """Add created = run_ts and updated = NULL (typed as timestamp)."""
    return df.withColumns(
        {
            created_col: F.lit(run_ts).cast("timestamp"),
            updated_col: F.lit(updated_value).cast("timestamp"),
        }
    )


def backfill_column(df: DataFrame, name: str, value: Column) -> tuple[DataFrame, bool]:
    """Add ``name`` filled with ``value`` only when the table lacks it.

    Returns the (possibly unchanged) DataFrame and whether the column was added.
    """
    if name in df.columns:
        return df, False
    return df.withColumn(name, value), True


def wider_type(old: DataType, new: DataType) -> DataType:
    """The type that holds numbers of both types; other types stay as they are."""
    both = old in WIDENING and new in WIDENING
    return max(old, new, key=WIDENING.index) if both else old


def widen_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the number columns that ``schema`` has with a wider type."""
    wider = {f.name: wider_type(df.schema[f.name].dataType, f.dataType) for f in schema.fields if f.name in df.columns}
    casts = {c: F.col(c).cast(t) for c, t in wider.items() if t != df.schema[c].dataType}
    return df.withColumns(casts) if casts else df


def merged_schema(old: StructType, new: StructType) -> StructType:
    """Old columns in their order, with the wider of two number types, followed by columns only the new data has."""
    types = {f.name: f.dataType for f in new.fields}
    kept = [StructField(f.name, wider_type(f.dataType, types.get(f.name, f.dataType)), f.nullable) for f in old.fields]
    return StructType([*kept, *[f for f in new.fields if f.name not in old.fieldNames()]])


def align_to_schema(df: DataFrame, schema) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types; missing ones are NULL."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
