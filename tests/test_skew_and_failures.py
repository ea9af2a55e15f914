"""Hot keys are split, missing tables don't stop other datasets, changed customers are matched."""

import os

import pytest
from pyspark.sql import functions as F

from sluice.operators.checks import unique_check
from sluice.plans.customers import duplicate_candidates
from sluice.plans.jobs import RefreshError, refresh_datasets
from sluice.plans.products import dim_categories


def test_unique_check_splits_a_hot_key(spark, tmp_path):
    """A third of all rows has one key, and the repeated keys are too many to broadcast."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    rows = spark.range(300_000).select(F.when(F.col("id") % 3 == 0, -1).otherwise((F.col("id") / 2).cast("long")).alias("key"),
                                       F.col("id").alias("at"), F.hex(F.xxhash64("id")).alias("note"))
    rows.repartition(6).write.parquet(str(tmp_path / "rows"))
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        tagged = unique_check(spark.read.parquet(str(tmp_path / "rows")), ["key"], ["at"])
        result = tagged.select("key", F.col("validation_reason").isNull().alias("kept"), "note")
        kept = sum(r["kept"] for r in result.collect())
        plan = result._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert kept == rows.select("key").distinct().count()
    assert "skew=true" in plan


def test_refresh_survives_a_missing_table(spark, sf001, tmp_path):
    tables = tmp_path / "tables"
    tables.mkdir()
    for name in os.listdir(sf001):
        if name != "wishlist_entries.parquet":
            (tables / name).symlink_to(os.path.join(sf001, name))
    with pytest.raises(RefreshError) as error:
        refresh_datasets(spark, str(tables), str(tmp_path / "lake"))
    status = {r["dataset"]: r["status"] for r in error.value.report.collect()}
    assert status.pop("wishlist") == "failed" and len(status) == 5 and set(status.values()) == {"ok"}


def test_a_customer_with_new_email_and_phone_is_matched(spark):
    """Invented customers: 1 and 2 are one person, 3 shares only a phone."""
    columns = ["customer_id", "first_name", "last_name", "address", "city", "postal_code", "email", "phone_number",
               "date_of_birth", "last_modified_date", "landing_file", "line_no"]
    rows = [("1", "Ada", "Quill", "4 Elm Row, Oldtown", "Oldtown", "12345", "a@x.org", "5550000001", "1990-02-03", "2024-01-01", "f", 2),
            ("2", "Ada", "Quill", "4 Elm Row, Oldtown", "Oldtown", "12345", "b@y.org", "5550000002", "1990-02-03", "2024-01-02", "f", 3),
            ("3", "Bo", "Trent", "9 Far Lane, Newtown", "Newtown", "54321", "c@z.org", "5550000002", "1971-12-01", "2024-01-03", "f", 4)]
    pairs = {(r["customer_id_a"], r["customer_id_b"]): r["is_match"] for r in
             duplicate_candidates(spark.createDataFrame(rows, columns)).collect()}
    assert pairs == {("1", "2"): True, ("2", "3"): False}


def test_category_dimension(spark):
    rows = [(1, " Home ", None), (2, "Garden", 1), (3, "Tools", 2), (4, "Lost", 999), (5, "A", 6), (6, "B", 5), (7, "C", 5)]
    got = {r[0]: tuple(r)[1:] for r in dim_categories(spark.createDataFrame(
        rows, "category_id long, category_name string, parent_category_id long")).collect()}
    assert got[3] == ("Tools", 2, 1, "Home", 2, "Home > Garden > Tools")
    assert got[4] == ("Lost", 999, 4, "Lost", 0, "Lost")
    assert got[7] == ("C", 5, None, None, None, None) and got[1] == ("Home", None, 1, "Home", 0, "Home")
