"""Lenient parsing of feed text, including the edge shapes the feeds carry."""

import datetime as dt

from pyspark.sql import functions as F

from gavel.functions import parsing as p


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_lenient_integer(spark):
    got = _one(spark, [" 12 ", "007", "12.7", "12.", "1e3", "", "3000000000", "+5", "-3", "S-12", None, "12\n"],
               lambda c: p.lenient_integer(c, 32))
    assert got == [12, 7, 12, 12, None, None, None, 5, -3, None, None, None]
    assert _one(spark, ["3000000000", "99999999999999999999"], p.lenient_integer) == [3000000000, None]


def test_decimal_number(spark):
    got = _one(spark, ["12.50", " 7.63 ", "1e3", "-1.5E-2", ".5", "n/a", " ", "NULL", "1,234.50", "USD 12.00",
                       "NaN", "Infinity", None], p.decimal_number)
    assert got == [12.5, 7.63, 1000.0, -0.015, 0.5, None, None, None, None, None, None, None, None]


def test_strict_timestamp_truncates_and_rejects(spark):
    values = ["2020-05-06 23:59:59.999999999", "2020-05-06 07:08:09", "2020-05-06T07:08:09.5",
              "2020-5-06 07:08:09.5", "2020-05-06 07:08:09.5 ", "2020-02-30 07:08:09.5", "2020-05-06 07:08:09.1234567890"]
    ts = _one(spark, values, p.strict_utc_timestamp)
    assert ts[0] == dt.datetime(2020, 5, 6, 23, 59, 59, 999999)
    assert ts[1:] == [None] * 6
    assert _one(spark, values[:2], p.strict_utc_date) == [dt.date(2020, 5, 6), None]


def test_timestamp_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2020-05-06 23:30:00.5",)], "v string")
        row = df.select(F.unix_micros(p.strict_utc_timestamp("v")), p.strict_utc_date("v")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row[0] == int(dt.datetime(2020, 5, 6, 23, 30, 0, 500000, tzinfo=dt.timezone.utc).timestamp() * 1e6)
    assert row[1] == dt.date(2020, 5, 6)


def test_first_number_and_trim(spark):
    assert _one(spark, ["7 day sale", "3 to 10 days", "open ended", "99999999999 days", "007"], p.first_number) == \
        [7, 3, None, None, 7]
    assert _one(spark, [" \ta ", "  x  "], p.trim_spaces) == ["\ta", "x"]
    assert _one(spark, ["2024-3-05 10:00"], p.digit_shape) == ["9999-9-99 99:99"]
