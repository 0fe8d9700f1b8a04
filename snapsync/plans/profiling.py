"""Per-file type inference: which type every value of a column fits, file by file.

Values are unpivoted into (file, column, value) rows and reduced with
boolean aggregates, so the work is one partial aggregation however large the
files are; a hot file or column costs one partial result per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsync.functions.parse import DECIMAL_SHAPE, INTEGER_SHAPE, ISO_DATE_SHAPE

# Candidate types from narrowest to widest; the first one every value fits wins.
TYPE_ORDER = ("int", "bigint", "double", "date", "string")
NO_VALUES = "none"


def fits(values: str, column: str) -> bool:
    """Whether all values of an inferred type can be stored in a column of another one as they are."""
    return column in (values, "string") or values == NO_VALUES or values == "int" and column in ("bigint", "double")


def infer_column_types(df: DataFrame, file_col: str, columns: Sequence[str], without_values: str = "string") -> DataFrame:
    """(file, column_name, inferred_type) for text columns read without trimming.

    NULL and empty values are ignored; a column with no other value has the
    type ``without_values``.  int/bigint: optionally signed digits within 32/64-bit range;
    double: a decimal number with optional fraction or exponent; date: a
    valid YYYY-MM-DD date.  Anything else, a blank included, is a string.
    """
    long_form = df.select(
        file_col,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("cell"),
    ).select(file_col, "cell.column_name", "cell.value")
    present = long_form.where(F.col("value").isNotNull() & (F.col("value") != ""))
    v = F.col("value")
    is_int = v.rlike(INTEGER_SHAPE) & v.try_cast("int").isNotNull()
    is_long = v.rlike(INTEGER_SHAPE) & v.try_cast("bigint").isNotNull()
    is_double = v.rlike(DECIMAL_SHAPE) & v.try_cast("double").isNotNull()
    is_date = v.rlike(ISO_DATE_SHAPE) & F.call_function("try_to_date", v, F.lit("yyyy-MM-dd")).isNotNull()
    fits = present.groupBy(file_col, "column_name").agg(
        F.bool_and(is_int).alias("int"),
        F.bool_and(is_long).alias("bigint"),
        F.bool_and(is_double).alias("double"),
        F.bool_and(is_date).alias("date"),
    )
    chosen = F.when(F.col("int"), "int").when(F.col("bigint"), "bigint").when(F.col("double"), "double").when(F.col("date"), "date").otherwise("string")
    # Every (file, column) pair appears, even one holding only NULL or empty values.
    pairs = long_form.select(file_col, "column_name").distinct()
    return pairs.join(fits.select(file_col, "column_name", chosen.alias("inferred_type")), [file_col, "column_name"], "left").select(
        file_col, "column_name", F.coalesce("inferred_type", F.lit(without_values)).alias("inferred_type")
    )


def spark_inferred_types(spark, paths_by_file: dict[str, str]) -> "DataFrame":
    """What Spark's own CSV schema inference makes of each file, one file at a time.

    One inference pass per file (the number of files, not rows, drives the
    loop); the result is one row per (file_name, column_name) with Spark's
    type name, for comparing daily deliveries that drift.
    """
    from snapsync.session import literal_rows
    from snapsync.sources.files import read_csv_inferred

    rows = []
    for name, path in sorted(paths_by_file.items()):
        for field in read_csv_inferred(spark, path).schema.fields:
            rows.append((name, field.name, field.dataType.simpleString()))
    return literal_rows(spark, "file_name string, column_name string, spark_type string", rows)
