"""Column functions: strict timestamp parsing, padding, blanks, value maps, money and phones."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from sluice.functions import (
    is_blank, map_values, normalize_phone, parse_boolean_word, parse_decimal, parse_timestamp, trim_spaces,
)
from sluice.functions.values import clean_mapping

TS_CASES = [
    ("2021-03-04 05:06:07", dt.datetime(2021, 3, 4, 5, 6, 7)),
    (" 2021-03-04 05:06:07 ", dt.datetime(2021, 3, 4, 5, 6, 7)),
    ("2021-03-04", dt.datetime(2021, 3, 4)),
    ("2021-03-04T05:06:07", dt.datetime(2021, 3, 4, 5, 6, 7)),
    ("2021-03-04T05:06:07Z", dt.datetime(2021, 3, 4, 5, 6, 7)),
    ("2021-03-04T05:06:07+05:30", dt.datetime(2021, 3, 3, 23, 36, 7)),
    ("2021-03-04T05:06:07-02:00", dt.datetime(2021, 3, 4, 7, 6, 7)),
    ("2021-3-4", None),
    ("2021-02-30", None),
    ("04/03/2021 10:30", None),
    ("2021/03/04 05:06:07", None),
    ("2021-03", None),
    ("05:06:07", None),
    ("20210304", None),
    ("not-a-date", None),
    ("", None),
    (None, None),
    ("\t2021-03-04", None),
]


def test_parse_timestamp_shapes(spark):
    df = spark.createDataFrame([(v,) for v, _ in TS_CASES], "s string")
    got = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert got == [e for _, e in TS_CASES]


def test_parse_timestamp_ignores_session_zone(spark):
    df = spark.createDataFrame([("2021-03-04 05:06:07",), ("2021-03-04T05:06:07+05:30",)], "s string")
    utc = df.select(F.unix_micros(parse_timestamp("s"))).collect()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        tokyo = df.select(F.unix_micros(parse_timestamp("s"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == tokyo


def test_trim_and_blank_only_touch_plain_spaces(spark):
    rows = [("  a  ",), ("\ta\t",), (" a ",), ("   ",), ("",), (None,), ("a b",)]
    df = spark.createDataFrame(rows, "s string")
    out = df.select(trim_spaces("s").alias("t"), is_blank("s").alias("b")).collect()
    assert [r.t for r in out] == ["a", "\ta\t", " a ", "", "", None, "a b"]
    assert [r.b for r in out] == [False, False, False, True, True, True, False]


def test_blank_on_other_types(spark):
    df = spark.createDataFrame([(0, False, float("nan"), [])], "i int, b boolean, d double, a array<int>")
    row = df.select(is_blank("i"), is_blank("b"), is_blank("d"), is_blank("a")).collect()[0]
    assert list(row) == [False, False, False, False]


def test_value_map_keeps_misses_untrimmed(spark):
    mapping = {" M ": "Male", "male": "Male", "F": "Female", "female": "Female"}
    df = spark.createDataFrame([("m ",), (" FEMALE",), (" Other ",), (None,), ("Male",)], "g string")
    got = [r[0] for r in df.select(map_values("g", mapping)).collect()]
    assert got == ["Male", "Female", " Other ", None, "Male"]


def test_value_map_edge_cases(spark):
    assert clean_mapping({"A": "x", " a ": "y"}) == {"a": "y"}
    assert clean_mapping({"a": None}) == {}
    with pytest.raises(ValueError):
        clean_mapping({1: "x"})
    df = spark.createDataFrame([("a",)], "g string")
    assert df.select(map_values("g", {})).collect()[0][0] == "a"


def test_parse_decimal_money(spark):
    rows = [("1299",), ("1,299",), (" 1299.00 ",), ("N/A",), ("NA",), (None,), ("",), ("-12.5",), ("1,1234.50",)]
    df = spark.createDataFrame(rows, "p string")
    got = [r[0] for r in df.select(parse_decimal("p", 14, 2)).collect()]
    D = decimal.Decimal
    assert got == [D("1299.00"), D("1299.00"), D("1299.00"), None, None, None, None, D("-12.50"), D("11234.50")]
    unsigned = [r[0] for r in df.select(parse_decimal("p", 14, 2, allow_negative=False)).collect()]
    assert unsigned[7] is None


def test_phone_and_boolean_words(spark):
    df = spark.createDataFrame([("+91 98765-43210",), ("98765 43210",), ("12345",), (None,)], "p string")
    assert [r[0] for r in df.select(normalize_phone("p")).collect()] == ["9876543210", "9876543210", "12345", None]
    words = spark.createDataFrame([(" Yes",), ("N",), ("0",), ("maybe",), (None,)], "w string")
    assert [r[0] for r in words.select(parse_boolean_word("w")).collect()] == [True, False, False, None, None]
