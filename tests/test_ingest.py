"""CSV ingestion: an exact round trip through files, declared schemas, and quarantine rules."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from snapsync.plans.ingest import Rule, quarantine

SCHEMA = StructType(
    [
        StructField("key", LongType(), False),
        StructField("label", StringType()),
        StructField("place", StringType()),
        StructField("x", DoubleType()),
        StructField("n", IntegerType()),
        StructField("note", StringType()),
    ]
)
# The same columns, all nullable, for building test rows (the declared key is
# non-null, which the CSV reader does not enforce).
DATA = StructType([StructField(f.name, f.dataType, True) for f in SCHEMA.fields])
# Made-up rows with awkward text: commas, quotes, edge blanks and tabs, backslash-N, non-ASCII.
ROWS = [
    (1, " Town, Region ", 'say "hi"', 0.1, 7, "\\N"),
    (2, "\tTab\t", "Zürich, Überland", -1e-7, None, "n/a"),
    (None, None, None, 12345.678901234, 0, "x" * 300),
    (1, " Town, Region ", 'say "hi"', 0.1, 7, "\\N"),
]


def test_quarantine_lists_each_reason(spark):
    df = spark.createDataFrame(
        [(1, 10.0), (1, 10.0), (2, 95.0), (3, 1.0), (3, 2.0), (None, None)], "k long, lat double"
    )
    rules = [Rule("null_id", F.col("k").isNull()), Rule("bad_latitude", F.col("lat").isNull() | ~F.col("lat").between(-90, 90))]
    got = sorted((r.k, r.lat, r.reason, r.n_copies) for r in quarantine(df, ["k"], rules).collect() if r.k is not None)
    assert got == [(2, 95.0, "bad_latitude", 1), (3, 1.0, "conflicting_id", 1), (3, 2.0, "conflicting_id", 1)]
    nulls = sorted(r.reason for r in quarantine(df, ["k"], rules).collect() if r.k is None)
    assert nulls == ["bad_latitude", "null_id"]
