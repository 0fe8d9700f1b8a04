import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapsync.functions.parse import parse_flexible_date, parse_int, parse_utc_stamp
from snapsync.functions.text import clean_text
from snapsync.functions.time import day_start_plus_hours


def one_col(spark, values, fn, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_name}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_text_trims_spaces_and_tabs_only(spark):
    got = one_col(spark, [" \tab c\t ", "", " \t", None, "x\n", "A"], clean_text)
    assert got == ["ab c", None, None, None, "x\n", "A"]


def test_flexible_dates_are_strict(spark):
    values = ["2024-02-29", "2023-02-29", "2024-2-3", "3/4/2001", "03/04/2001", "00/00/0000", "12/31/1999", "2/30/2000", "1999/12/31", None]
    got = one_col(spark, values, parse_flexible_date)
    assert got == [
        dt.date(2024, 2, 29), None, None, dt.date(2001, 3, 4), dt.date(2001, 3, 4), None,
        dt.date(1999, 12, 31), None, None, None,
    ]


def test_int_parsing(spark):
    values = ["12", "+12", "-7", "007", "2147483647", "2147483648", "1e3", "12.0", "n/a", "\\N", None]
    got = one_col(spark, values, parse_int)
    assert got == [12, 12, -7, 7, 2147483647, None, None, None, None, None, None]


@pytest.mark.parametrize(
    "text, micros",
    [
        ("2024-03-06T15:53:43.909174", 909174),
        ("2024-03-06T15:53:43.9", 900000),
        ("2024-03-06T15:53:43", 0),
    ],
)
def test_utc_stamps_keep_fractions(spark, text, micros):
    df = spark.createDataFrame([(text,)], "v string").select(F.unix_micros(parse_utc_stamp(F.col("v"))).alias("us"))
    want = dt.datetime(2024, 3, 6, 15, 53, 43, micros, tzinfo=dt.timezone.utc)
    assert df.first().us == int(want.timestamp()) * 1_000_000 + micros


def test_utc_stamps_reject_other_shapes(spark):
    got = one_col(spark, ["2024-03-06 15:53:43", "2024-03-06T15:53:43.1234567", "yesterday", None], parse_utc_stamp)
    assert got == [None, None, None, None]


def test_day_plus_hours_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.date(2024, 3, 4),)], "d date")
        us = df.select(F.unix_micros(day_start_plus_hours(F.col("d"), 30)).alias("us")).first().us
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert us == int(dt.datetime(2024, 3, 5, 6, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
