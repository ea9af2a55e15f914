"""Versioned layers: atomic replace, unknown layers, interrupted writes, refine job behaviour."""

from __future__ import annotations

import pytest

from sluice.plans.datasets import customers_spec
from sluice.plans.refine import RejectGateError, refine
from sluice.sources.layers import (
    DatasetLayers, committed_versions, layer_meta, layer_overwrite, layer_scan, read_layer, write_layer,
)


def test_replace_is_whole_and_meta_commits_with_data(spark, tmp_path):
    path = str(tmp_path / "layer")
    write_layer(spark.range(5), path, {"batches": ["a"]})
    write_layer(spark.range(2), path, {"batches": ["a", "b"]})
    assert read_layer(spark, path).count() == 2
    assert layer_meta(spark, path) == {"batches": ["a", "b"]}
    assert len(committed_versions(spark, path)) == 2


def test_interrupted_write_stays_invisible(spark, tmp_path):
    path = str(tmp_path / "layer")
    write_layer(spark.range(3), path)
    with pytest.raises(InterruptedError):
        write_layer(spark.range(10), path, fail_before_commit=True)
    assert read_layer(spark, path).count() == 3


def test_unknown_and_source_layers_fail_before_io(spark, tmp_path):
    layers = DatasetLayers.under(str(tmp_path), "products", source=str(tmp_path / "src"))
    with pytest.raises(ValueError):
        layer_overwrite(spark.range(1), layers, "platinum")
    with pytest.raises(ValueError):
        layer_overwrite(spark.range(1), layers, "source")
    with pytest.raises(ValueError):
        layer_scan(spark, layers, "platinum")
    assert not (tmp_path / "platinum").exists()


def _customers(spark, rows):
    schema = ("customer_id string, first_name string, email string, last_modified_date string, "
              "landing_file string, line_no bigint")
    return spark.createDataFrame(rows, schema)


def test_refine_replaces_quarantine_even_when_clean(spark, tmp_path):
    layers = DatasetLayers.under(str(tmp_path), "customers")
    dirty = _customers(spark, [("1", None, "a@x", "2024-01-01", "f1", 2), ("2", "B", "b@x", "2024-01-01", "f1", 3)])
    res = refine(dirty, customers_spec(), layers)
    assert (res.input_rows, res.silver_rows, res.quarantine_rows) == (2, 1, 1)
    clean = _customers(spark, [("3", "C", "c@x", "2024-01-01", "f2", 2)])
    refine(clean, customers_spec(), layers)
    q = read_layer(spark, layers.path("quarantine"))
    assert q.count() == 0 and "validation_reason" in q.columns
    assert read_layer(spark, layers.path("silver")).count() == 1


def test_refine_gate_keeps_old_silver(spark, tmp_path):
    layers = DatasetLayers.under(str(tmp_path), "customers")
    refine(_customers(spark, [("1", "A", "a@x", "2024-01-01", "f1", 2)]), customers_spec(), layers)
    bad = _customers(spark, [("2", None, "b@x", "2024-01-01", "f2", 2), ("3", "C", "c@x", "2024-01-01", "f2", 3)])
    with pytest.raises(RejectGateError):
        refine(bad, customers_spec(), layers, gate_percent=5.0)
    assert [r.customer_id for r in read_layer(spark, layers.path("silver")).collect()] == ["1"]
    assert read_layer(spark, layers.path("quarantine")).count() == 1


def test_refine_refuses_output_over_input(spark, tmp_path):
    src = str(tmp_path / "silver" / "customers")
    _customers(spark, [("1", "A", "a@x", "2024-01-01", "f1", 2)]).write.parquet(src + "/v_in")
    df = spark.read.parquet(src + "/v_in")
    with pytest.raises(ValueError):
        refine(df, customers_spec(), DatasetLayers.under(str(tmp_path), "customers"))


def test_merge_on_read_upserts(spark, tmp_path):
    from sluice.sources.merged import UpsertRule, add_delta, compact, pending_deltas, read_merged

    rule = UpsertRule(keys=["k"], order=["t"], sums=["n"])
    table = str(tmp_path / "t")
    schema = "k string, t int, v string, n bigint"
    assert add_delta(spark.createDataFrame([("a", 1, "a1", 1), ("b", 5, "b5", 1)], schema), table, "one")
    assert add_delta(spark.createDataFrame([("a", 3, "a3", 2), ("b", 2, "b2", 1)], schema), table, "two")
    assert not add_delta(spark.createDataFrame([("a", 9, "x", 9)], schema), table, "one")
    before = sorted(map(tuple, read_merged(spark, table, rule).collect()))
    assert before == [("a", 3, "a3", 3), ("b", 5, "b5", 2)]
    compact(spark, table, rule)
    assert pending_deltas(spark, table) == 0
    assert sorted(map(tuple, read_merged(spark, table, rule).collect())) == before
    assert not add_delta(spark.createDataFrame([("a", 9, "x", 9)], schema), table, "two")
    assert add_delta(spark.createDataFrame([("c", 1, "c1", 1)], schema), table, "three")
    assert sorted(map(tuple, read_merged(spark, table, rule).collect())) == before + [("c", 1, "c1", 1)]


def test_refresh_all_isolates_a_failing_dataset(spark, tmp_path):
    from dataclasses import replace

    from sluice.plans.datasets import categories_spec
    from sluice.plans.refine import refresh_all

    good = customers_spec()
    broken = replace(categories_spec(), checks=({"type": "required", "columns": ["no_such_column"]},))
    bronze = {
        "shoppers": _customers(spark, [("1", "A", "a@x", "2024-01-01", "f1", 2), ("1", "B", "b@x", "2024-01-01", "f1", 3)]),
        "product_categories": spark.createDataFrame([(1, "Root")], "category_id bigint, category_name string"),
    }
    report, failures = refresh_all(spark, bronze.__getitem__, [good, broken], str(tmp_path))
    rows = {r.dataset: r for r in report.collect()}
    assert rows["customers"].status == "ok" and (rows["customers"].silver_rows, rows["customers"].quarantine_rows) == (1, 1)
    assert rows["categories"].status == "failed" and rows["categories"].input_rows is None
    assert len(failures) == 1 and failures[0].startswith("categories")
    assert read_layer(spark, str(tmp_path / "silver" / "customers")).count() == 1
    assert not (tmp_path / "silver" / "categories").exists()


def test_daily_run_names_the_dataset_on_failure(spark, tmp_path):
    from sluice.plans.refine import DatasetJobError, daily_run

    layers = DatasetLayers.under(str(tmp_path), "customers")
    with pytest.raises(DatasetJobError, match="customers"):
        daily_run(spark, str(tmp_path / "no_such_folder"), customers_spec(), layers)


def test_day_partitioned_items_replace_only_present_days(spark, tmp_path):
    import datetime as dt

    from sluice.plans.items import read_items_days, write_items_by_day

    schema = "order_item_id bigint, created_at timestamp_ntz"
    day1, day2 = dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 2, 10)
    path = str(tmp_path / "items")
    write_items_by_day(spark.createDataFrame([(1, day1), (2, day1), (3, day2)], schema), path)
    write_items_by_day(spark.createDataFrame([(4, day2)], schema), path)
    assert sorted(r.order_item_id for r in read_items_days(spark, path).collect()) == [1, 2, 4]
    assert sorted(r.order_item_id for r in read_items_days(spark, path, ["2024-01-01"]).collect()) == [1, 2]
    assert sorted(p.name for p in (tmp_path / "items").iterdir() if p.name.startswith("event_day=")) == [
        "event_day=2024-01-01", "event_day=2024-01-02"]


def test_ordinary_parquet_folders_are_layers(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id int, kind string")
    rows.write.parquet(str(tmp_path / "bronze" / "plain"))
    rows.write.partitionBy("kind").parquet(str(tmp_path / "bronze" / "by_kind"))
    for name in ("plain", "by_kind"):
        found = layer_scan(spark, DatasetLayers.under(str(tmp_path), name), "bronze")
        assert sorted(tuple(r) for r in found.select("id", "kind").collect()) == [(1, "a"), (2, "b")]
    # A first write that never committed stays invisible.
    with pytest.raises(InterruptedError):
        write_layer(rows, str(tmp_path / "half"), fail_before_commit=True)
    with pytest.raises(FileNotFoundError):
        read_layer(spark, str(tmp_path / "half"))


def _values(spark, path):
    return sorted(r[0] for r in read_layer(spark, path).collect())


def test_layers_published_together_change_together_or_not_at_all(spark, tmp_path):
    from sluice.sources.layers import PublishError, publish_together

    folder = str(tmp_path / "gold")
    write_layer(spark.range(1), f"{folder}/a")
    publish_together(spark, folder, {"a": lambda: spark.range(2), "b": lambda: spark.range(3)})
    assert (_values(spark, f"{folder}/a"), _values(spark, f"{folder}/b")) == ([0, 1], [0, 1, 2])

    broken = {"a": lambda: spark.range(9), "b": lambda: spark.range(9).selectExpr("raise_error('no prices') AS id")}
    with pytest.raises(PublishError, match="b: .*no prices") as failed:
        publish_together(spark, folder, broken)
    assert "a:" not in str(failed.value)
    assert (_values(spark, f"{folder}/a"), _values(spark, f"{folder}/b")) == ([0, 1], [0, 1, 2])
    assert len(list((tmp_path / "gold" / "a").glob("v_*"))) == 2  # nothing is left of the failed release

    write_layer(spark.range(5), f"{folder}/a")  # a later write of one layer counts from then on
    assert len(_values(spark, f"{folder}/a")) == 5 and len(_values(spark, f"{folder}/b")) == 3


def test_plain_layers_hold_exactly_the_last_rows(spark, tmp_path):
    layers = DatasetLayers.under(str(tmp_path), "items", plain=("silver",))
    layers.write(spark.range(4), "silver")
    own_rows = layer_scan(spark, layers, "silver")
    layers.write(own_rows.where("id > 0"), "silver")  # may read the folder that it replaces
    assert sorted(r.id for r in spark.read.parquet(layers.path("silver")).collect()) == [1, 2, 3]
    # A job that died between the two renames leaves no folder; the next one puts the old rows back first.
    (tmp_path / "silver" / "items").rename(tmp_path / "silver" / "_items.v_999999999999999_x.old")
    layers.write(spark.range(1), "silver")
    assert [r.id for r in spark.read.parquet(layers.path("silver")).collect()] == [0]


def test_only_own_superseded_versions_are_removed(spark, tmp_path):
    from sluice.sources.layers import remove_superseded

    path = str(tmp_path / "layer")
    foreign = tmp_path / "layer" / "v_000000000000001_other"
    spark.range(7).write.parquet(str(foreign))
    write_layer(spark.range(1), path)
    write_layer(spark.range(2), path)
    assert remove_superseded(spark, path) == [str(foreign)]
    assert foreign.exists() and len(list((tmp_path / "layer").glob("v_*"))) == 2 and _values(spark, path) == [0, 1]


def test_erasure_leaves_no_file_with_an_erased_customer(spark, tmp_path):
    from sluice.plans.erasure import ErasureIncompleteError, erase_customers

    (tmp_path / "requests").mkdir()
    # Made-up requests: padded, repeated, blank and unknown ids.
    (tmp_path / "requests" / "r.csv").write_text("customer_id,requested_at\n 7 ,2024-01-01\n7,2024-01-02\n ,x\n\n999,\n")
    rows = spark.createDataFrame([("7", 1), (" 7", 2), ("77", 3), (None, 4), ("", 5)], "customer_id string, n int")
    paths = {name: str(tmp_path / name) for name in ("customers", "orders", "rejected", "others")}
    for name in ("customers", "orders", "rejected"):
        write_layer(rows, paths[name])
    write_layer(rows.where("n > 2"), paths["others"])

    def erase():
        return sorted(map(tuple, erase_customers(
            spark, str(tmp_path / "requests"), {"customers": paths["customers"], "others": paths["others"]},
            {"orders": paths["orders"]}, {"rejected": paths["rejected"]}).collect()))

    assert erase() == [("customers", 5, 2, 3), ("orders", 5, 2, 5), ("others", 3, 0, 3)]
    everything = spark.read.option("recursiveFileLookup", "true").parquet(*paths.values())
    assert everything.where("trim(customer_id) = '7'").count() == 0 and everything.count() == 3 + 5 + 3 + 3
    assert erase() == [("customers", 3, 0, 3), ("orders", 5, 0, 5), ("others", 3, 0, 3)]

    foreign = f"{paths['customers']}/v_000000000000001_other"
    rows.write.parquet(foreign)
    with pytest.raises(ErasureIncompleteError) as left:
        erase()
    assert left.value.folders == [foreign] and left.value.report.count() == 3


def test_compaction_rewrites_only_buckets_with_new_rows(spark, tmp_path):
    from sluice.sources.merged import UpsertRule, add_delta, base_buckets, compact, read_merged

    rule, table = UpsertRule(keys=["k"], order=["t"]), str(tmp_path / "t")
    add_delta(spark.range(500).selectExpr("id AS k", "1 AS t"), table, "one")
    compact(spark, table, rule)
    first = base_buckets(spark, table)
    add_delta(spark.createDataFrame([(7, 2), (900, 2)], "k long, t int"), table, "two")
    compact(spark, table, rule)
    second = base_buckets(spark, table)
    changed = {b for b in second if second[b] != first.get(b)}
    assert len(first) > 50 and 1 <= len(changed) <= 2
    # Buckets that weren't touched are the same files; the whole table is right.
    assert {r.k: r.t for r in read_merged(spark, table, rule).collect()} == {i: 1 for i in range(500)} | {7: 2, 900: 2}
    add_delta(spark.createDataFrame([], "k long, t int"), table, "three")
    compact(spark, table, rule)
    assert base_buckets(spark, table) == second and read_merged(spark, table, rule).count() == 501


def test_a_batch_reads_only_the_buckets_of_its_keys(spark, tmp_path):
    from sluice.streaming.runner import read_keys_before, write_keys

    state = str(tmp_path / "seen")
    write_keys(spark.range(300), "id", state, 0)
    write_keys(spark.range(0), "id", state, 1)
    batch = spark.createDataFrame([(5,), (1000,)], "id long")
    own = {f.split("bucket=")[1].split("/")[0] for f in
           read_keys_before(batch, "id", state, 2).selectExpr("_metadata.file_path AS f").toPandas()["f"]}
    assert len(own) <= 2
    # Deliberately spoilt for the test: reading any file of another bucket would fail.
    for file in tmp_path.glob("seen/epoch=*/bucket=*/*.parquet"):
        if file.parent.name.split("=")[1] not in own:
            file.write_bytes(b"not parquet")
            (file.parent / f".{file.name}.crc").unlink(missing_ok=True)
    assert 5 in {r.id for r in read_keys_before(batch, "id", state, 2).collect()}
    assert read_keys_before(batch, "id", state, 0).count() == 0


def test_a_batch_meets_only_the_keys_it_repeats(spark, tmp_path):
    from sluice.streaming.runner import repeated_keys, write_keys

    state = str(tmp_path / "seen")
    batch = spark.createDataFrame([(5,), (5,), (350,), (1000,), (None,)], "id long")
    assert repeated_keys(batch, "id", state, 0).count() == 0
    write_keys(spark.range(300), "id", state, 0)
    write_keys(spark.range(300, 400), "id", state, 1)
    assert [r.id for r in repeated_keys(batch, "id", state, 1).collect()] == [5]
    assert sorted(r.id for r in repeated_keys(batch, "id", state, 2).collect()) == [5, 350]
    # Several tasks share the work of writing the buckets.
    assert len({f.name.split("-")[1] for f in tmp_path.glob("seen/epoch=000000000000/*/*.parquet")}) > 1
