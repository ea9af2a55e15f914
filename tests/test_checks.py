"""Checks: required values, first row per key, user rules, chains and reject counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sluice.operators.checks import (
    REQUIRED_REASON, check_chain, reject_counts, rejected_rows, required, required_check, rule, unique,
    unique_check, valid_rows,
)

DUP = "Duplicate record based on key(s): customer_id"


def reasons(df, order="seq"):
    return [r.validation_reason for r in df.orderBy(order).collect()]


def test_required_rejects_null_and_blank(spark):
    rows = [(1, "1", "Ann", "a@x"), (2, "2", None, "b@x"), (3, "3", "  ", "c@x"), (4, "4", "Dan", ""),
            (5, "5", "\tEve", "e@x")]
    df = spark.createDataFrame(rows, "seq int, customer_id string, first_name string, email string")
    tagged = required_check(df, ["customer_id", "first_name", "email"])
    assert reasons(tagged) == [None, REQUIRED_REASON, REQUIRED_REASON, REQUIRED_REASON, None]
    assert valid_rows(tagged).count() + rejected_rows(tagged).count() == df.count()


def test_required_missing_columns_named(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError, match="b.*c|c.*b"):
        required_check(df, ["b", "c"])
    assert required_check(df, []).where("validation_reason is not null").count() == 0


def test_unique_keeps_first_by_order(spark):
    rows = [(1, "1", "f1"), (2, "2", "f2"), (3, "1", "f3"), (4, " 1", "f4"), (5, None, "f5"), (6, None, "f6")]
    df = spark.createDataFrame(rows, "seq int, customer_id string, first_name string")
    tagged = unique_check(df, ["customer_id"], ["seq"])
    assert reasons(tagged) == [None, None, DUP, None, None, DUP]


def test_unique_without_file_identity_uses_window(spark):
    rows = [(2, "k"), (1, "k"), (3, "j")]
    df = spark.createDataFrame(rows, "seq int, customer_id string")
    tagged = unique_check(df, ["customer_id"], ["seq"])
    assert reasons(tagged) == [None, DUP, None]


def test_unique_exact_copies_keep_one(spark, tmp_path):
    rows = [(7, "x", 1)] * 4 + [(8, "y", 2)]
    path = str(tmp_path / "copies")
    spark.createDataFrame(rows, "customer_id int, v string, seq int").repartition(3).write.parquet(path)
    df = spark.read.parquet(path)
    tagged = unique_check(df, ["customer_id"], ["seq"])
    assert tagged.where("validation_reason is null").count() == 2
    assert tagged.where("validation_reason is not null").count() == 3


def test_unique_hot_key_matches_brute_force(spark, tmp_path):
    # one key holds a third of the rows; order ties broken by the file position
    rows = [(i, "hot" if i % 3 == 0 else f"k{i % 50}", i % 7) for i in range(3000)]
    path = str(tmp_path / "hot")
    spark.createDataFrame(rows, "seq int, customer_id string, o int").repartition(5).write.parquet(path)
    df = spark.read.parquet(path)
    tagged = unique_check(df, ["customer_id"], ["o", "seq"]).collect()
    kept = {r.customer_id: r.seq for r in tagged if r.validation_reason is None}
    expected = {}
    for seq, key, o in sorted(rows, key=lambda r: (r[2], r[0])):
        expected.setdefault(key, seq)
    assert kept == expected


def test_chain_rejects_once_and_later_checks_skip_rejected(spark):
    rows = [(1, "1", None, "a@x"), (2, "1", "Bo", "b@x"), (3, "2", "Cy", "c@x"), (4, "2", "Di", "d@x")]
    df = spark.createDataFrame(rows, "seq int, customer_id string, first_name string, email string")
    tagged = check_chain(df, [required(["customer_id", "first_name", "email"]), unique(["customer_id"], ["seq"])])
    assert reasons(tagged) == [REQUIRED_REASON, None, None, DUP]
    counts = {r.validation_reason: r.rejected_rows for r in reject_counts(tagged).collect()}
    assert counts == {REQUIRED_REASON: 1, DUP: 1, "TOTAL": 2}


def test_chain_from_dicts_and_user_rule(spark):
    rows = [(1, 5), (2, 0), (3, 101), (4, None)]
    df = spark.createDataFrame(rows, "seq int, quantity int")
    tagged = check_chain(df, [
        {"type": "required", "columns": ["quantity"]},
        {"type": "rule", "fails": "quantity NOT BETWEEN 1 AND 100", "reason": "range"},
    ])
    assert reasons(tagged) == [None, "range", "range", REQUIRED_REASON]
    with pytest.raises(ValueError):
        check_chain(df, [{"type": "nope"}])


def test_rule_null_outcome_passes(spark):
    df = spark.createDataFrame([(1, None)], "seq int, q int")
    tagged = check_chain(df, [rule(F.col("q") > 3, "big")])
    assert reasons(tagged) == [None]


def test_empty_chain_and_no_rejects_keep_schema(spark):
    df = spark.createDataFrame([(1, "a")], "seq int, s string")
    tagged = check_chain(df, [])
    assert "validation_reason" in rejected_rows(tagged).columns
    assert reject_counts(tagged).collect()[0].validation_reason == "TOTAL"


def test_dotted_and_spaced_column_names(spark):
    from sluice.operators.cleanse import standardize_values, trim_strings

    df = spark.createDataFrame([(1, " a ", "x"), (2, "a", " "), (3, " a ", "y")], "seq int, `cust.id` string, `first name` string")
    tagged = check_chain(df, [required(["first name"]), unique(["cust.id"], ["seq"])])
    assert reasons(tagged) == [None, REQUIRED_REASON, DUP.replace("customer_id", "cust.id")]
    cleaned = standardize_values(trim_strings(df), {"first name": {"x": "ex"}})
    assert [tuple(r) for r in cleaned.orderBy("seq").collect()] == [(1, "a", "ex"), (2, "a", ""), (3, "a", "y")]
