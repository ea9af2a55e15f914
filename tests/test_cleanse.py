"""Cleansing steps and declared step chains."""

from __future__ import annotations

import datetime as dt

import pytest

from sluice.operators.cleanse import (
    cleanse_chain, normalize_email, parse_timestamps, standardize_values, step_from_dict, trim_strings,
)


def test_trim_strings_only_strings_and_idempotent(spark):
    df = spark.createDataFrame([(" a ", 5, [" x "], "\tb ")], "s string, n bigint, arr array<string>, t string")
    once = trim_strings(df)
    row = once.collect()[0]
    assert row.s == "a" and row.n == 5 and row.arr == [" x "] and row.t == "\tb"
    assert trim_strings(once).collect() == once.collect()


def test_normalize_email(spark):
    df = spark.createDataFrame([(" A@B.COM ",), (None,)], "email string")
    assert [r[0] for r in normalize_email(df).collect()] == ["a@b.com", None]
    with pytest.raises(ValueError):
        normalize_email(df, "mail")


def test_parse_timestamps_skips_missing_and_typed(spark):
    df = spark.createDataFrame([("2024-01-02", "x")], "d string, other string")
    out = parse_timestamps(df, ["d", "missing"]).collect()[0]
    assert out.d == dt.datetime(2024, 1, 2) and out.other == "x"
    again = parse_timestamps(parse_timestamps(df, ["d"]), ["d"]).collect()[0]
    assert again.d == dt.datetime(2024, 1, 2)


def test_standardize_values_rules(spark):
    df = spark.createDataFrame([(" f", 1), ("X", 2)], "gender string, n int")
    out = standardize_values(df, {"gender": {"f": "Female"}, "Gender": {"x": "y"}, "absent": {"a": "b"}})
    assert [r.gender for r in out.collect()] == ["Female", "X"]
    with pytest.raises(ValueError):
        standardize_values(df, {"n": {"1": "one"}})


def test_cleanse_chain_order_and_errors(spark):
    df = spark.createDataFrame([(" M ", " A@X.Y ", " 2024-05-06 ")], "gender string, email string, d string")
    steps = [{"type": "trim"}, {"type": "email_normalizer"}, {"type": "date_normalizer", "columns": ["d"]},
             {"type": "standardization", "mappings": {"gender": {"m": "Male"}}},
             lambda d: d.withColumnRenamed("d", "day")]
    row = cleanse_chain(df, steps).collect()[0]
    assert row.gender == "Male" and row.email == "a@x.y" and row.day == dt.datetime(2024, 5, 6)
    assert cleanse_chain(df, []).collect() == df.collect()
    with pytest.raises(ValueError):
        step_from_dict({"columns": ["d"]})
    with pytest.raises(ValueError):
        step_from_dict({"type": "uppercase"})
