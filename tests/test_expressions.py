"""Column expressions on small rows built here, odd values included."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from bidlens.functions import expressions as X


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("out")).collect()]


INTERESTS = [
    ("IAB1-2,IAB1-3,IAB9", "IAB1,IAB9"),
    ("IAB9,IAB1", "IAB9,IAB1"),
    ("IAB1, IAB2", "IAB1"),
    ("IAB1,,IAB2-", "IAB1,IAB2"),
    ("x-IAB3", "IAB3"),
    ("IABfoo,IAB", "IABfoo,IAB"),
    (None, "No interest"),
    (" ", "No interest"),
    (",", "No interest"),
    ("12,34", "No interest"),
    ("iab1", "No interest"),
    ("", "Didn't work"),
    (" IAB4,IAB4-1,IAB4", "IAB4"),
]


def test_normalize_interests(spark):
    got = _one(spark, X.normalize_interests("s"), [(i,) for i, _ in INTERESTS], "s string")
    assert got == [e for _, e in INTERESTS]


def test_normalize_interests_long_list(spark):
    text = ",".join(f"IAB{i % 300}-{i}" for i in range(2000))
    got = _one(spark, X.normalize_interests("s"), [(text,)], "s string")[0]
    assert got.split(",") == [f"IAB{i}" for i in range(300)]


def test_hour_and_period(spark):
    hours = [(1704088800,), (0,), (-1,), (1704088800000,), (None,)]
    got = _one(spark, X.utc_hour("t"), hours, "t bigint")
    assert got[:3] == [6, 0, 23]
    assert got[3] == (1704088800000 % 86400) // 3600
    assert got[4] is None
    periods = _one(spark, X.day_period("h"), [(h,) for h in [0, 5, 6, 7, 10, 11, 12, 17, 18, 23]] + [(None,)], "h int")
    assert periods == ["Night", "Night", "Afternoon", "Morning", "Morning", "Afternoon", "Afternoon", "Afternoon", "Night", "Night", None]


def test_size_keys(spark):
    got = _one(spark, X.size_key("s"), [([300, 250],), ([300, None],), ([],), (None,)], "s array<bigint>")
    assert got == ["[300,250]", "[300]", "[]", "[]"]
    text = _one(spark, X.size_text_key("s"), [("[300,250]",), ("[300, 250]",), ("300x250",), (None,)], "s string")
    assert text == ["[300,250]", "[300, 250]", "[300x250]", "[]"]


def test_label_encoding(spark):
    got = _one(spark, X.label_to_double("l"), [("true",), ("True",), ("1",), ("false",), (None,)], "l string")
    assert got == [1.0, 0.0, 0.0, 0.0, 0.0]
    flags = _one(spark, X.label_to_double("l"), [(True,), (False,), (None,)], "l boolean")
    assert flags == [1.0, 0.0, 0.0]


@pytest.mark.parametrize(
    "text, expected",
    [("1.5", 1.5), (" 0.75 ", 0.75), ("-2e3", -2000.0), (".5", 0.5), ("3.", 3.0), ("n/a", None), ("0,75", None),
     ("", None), (None, None), ("Infinity", None), ("1d", None), ("1.5\n", None), ("\t1.5", None)],
)
def test_parse_double_text(spark, text, expected):
    got = _one(spark, X.parse_double_text("s"), [(text,)], "s string")[0]
    assert got == expected


def test_parse_double_nan(spark):
    got = _one(spark, X.parse_double_text("s"), [("NaN",), (" NaN",)], "s string")
    assert all(math.isnan(v) for v in got)


@pytest.mark.parametrize(
    "text, expected",
    [("1772324073", 1772324073), (" 17 ", 17), ("+5", 5), ("-3", -3), ("n/a", None), ("1.0", None), ("", None),
     ("99999999999999999999", None), ("12\n", None)],
)
def test_parse_long_text(spark, text, expected):
    assert _one(spark, X.parse_long_text("s"), [(text,)], "s string")[0] == expected


def test_epoch_day_and_hour_window(spark):
    df = spark.createDataFrame([(86399,), (86400,), (-1,), (None,)], "t bigint")
    got = df.select(X.epoch_day("t"), X.hour_window_start("t")).collect()
    assert [tuple(r) for r in got] == [(0, 82800), (1, 86400), (-1, -3600), (None, None)]


def test_valid_double(spark):
    got = _one(spark, X.valid_double("x"), [(1.0,), (float("nan"),), (None,)], "x double")
    assert got == [True, False, False]


def test_lowercase_keeps_spaces(spark):
    got = _one(spark, F.lower("s"), [(" iOS",), ("ANDROID",), (None,)], "s string")
    assert got == [" ios", "android", None]


def test_epoch_seconds_ignore_session_zone(spark):
    # 2026-03-08 is a daylight-saving change day in the session's zone; the result must not shift.
    df = spark.createDataFrame([("2026-03-08 12:00:00.250000",), ("1970-01-01 00:00:01",)], "s string")
    got = [float(r[0]) for r in df.select(X.epoch_seconds_ntz(F.col("s").cast("timestamp_ntz"))).collect()]
    assert got == [1772971200.25, 1.0]
