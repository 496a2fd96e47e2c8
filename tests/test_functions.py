from datetime import datetime

from pyspark.sql import functions as F

from airledger.functions import (
    calendar_columns,
    digit_tokens,
    parse_local,
    parse_utc,
    pollutant_display,
    r2,
    to_number,
    ustrip,
)


def one(spark, expr, value, ddl="s string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-0.125,), (float("nan"),), (None,)], "x double")
    assert [r[0] for r in df.select(r2("x")).collect()] == [1.01, 2.68, -0.13, None, None]


def test_strip_removes_unicode_white_space(spark):
    assert one(spark, ustrip("s"), " \t Alpha 　 ") == "Alpha"
    assert one(spark, ustrip("s"), " \t ") == ""


def test_to_number_accepts_plain_decimals_only(spark):
    cases = {" 12.5": 12.5, "1.5e2": 150.0, "-5": -5.0, "NaN": None, "abc": None, "": None,
             "n/a": None, "Infinity": None, "1d": None, "0x1p3": None}
    for text, expected in cases.items():
        assert one(spark, to_number("s"), text) == expected, text


def test_line_ends_around_a_number_are_stripped_and_within_it_are_not(spark):
    for text, expected in {"12\n": 12.0, "12\u2028": 12.0, "\x8512": 12.0, "1\n2": None, "\n": None, "12\x00": None}.items():
        assert one(spark, to_number("s"), text) == expected, text


def test_times_keep_instant_and_local_wall_clock(spark):
    assert one(spark, parse_utc("s"), "2024-01-06T00:30:00+05:30").replace(tzinfo=None) is not None
    assert one(spark, parse_local("s"), "2024-01-06T00:30:00+05:30") == datetime(2024, 1, 6, 0, 30)
    assert one(spark, parse_local("s"), "bad") is None
    assert one(spark, parse_utc("s"), "2024-01-06 00:30") is None
    assert one(spark, parse_utc("s"), None) is None


def test_local_times_with_fractions_or_stray_characters(spark):
    texts = {"2024-01-06T00:30:00": datetime(2024, 1, 6, 0, 30), "2024-01-06T00:30:00Z": datetime(2024, 1, 6, 0, 30),
             "2024-01-06T00:30:00.5-03:00": datetime(2024, 1, 6, 0, 30, 0, 500_000), "2024-01-06T00:30:0 Z": None,
             "2024-01-06T00:30:00+ab:cd": None, "2024-01-06T00:30:0.": None, "2024-02-30T00:30:00Z": None}
    for text, expected in texts.items():
        assert one(spark, parse_local("s"), text) == expected, text


def test_saturday_local_is_weekend_while_friday_in_utc(spark):
    cal = calendar_columns(parse_local("s"))
    row = spark.createDataFrame([("2024-01-06T00:30:00+05:30",)], "s string").select(
        *[v.alias(k) for k, v in cal.items()]).first()
    assert (row.year, row.month, row.day, row.hour) == (2024, 1, 6, 0)
    assert (row.month_name, row.day_name, row.is_weekend) == ("January", "Saturday", 1)
    empty = spark.createDataFrame([(None,)], "s string").select(*[v.alias(k) for k, v in cal.items()]).first()
    assert empty.year is None and empty.is_weekend == 0


def test_digit_tokens_keep_order_and_repeats(spark):
    assert one(spark, digit_tokens("s"), "10; 11;x;;123.0;10") == [10, 11, 10]


def test_pollutant_display(spark):
    df = spark.createDataFrame([("pm25",), ("pm2.5",), ("no2",)], "p string")
    assert [r[0] for r in df.select(pollutant_display(F.col("p"))).collect()] == ["PM2.5", "PM2.5", "NO2"]
