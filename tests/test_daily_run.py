"""Datasets from delivered files to silver: declared by a mapping, run together, with a record of their files."""

from __future__ import annotations

import copy
import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.plans.daily import DailyRunError, delivery_day, reject_rates, run_datasets
from sluice.plans.mapping import MappingError, dataset_from_mapping
from sluice.sources.layers import read_layer

MAPPING = {
    "name": "parcels", "delimiter": "|",
    "columns": {"id": "bigint", "sent": "string", "state": "string", "price": "decimal(12,2)"},
    "validation": {"mandatory_columns": ["id", "sent"], "duplicate_keys": ["id"]},
    "transformations": [{"type": "trim"}, {"type": "date_normalizer", "columns": ["sent"], "formats": ["dd/MM/yyyy HH:mm"]},
                        {"type": "standardization", "mappings": {"state": {"ok": "Fine"}}}],
}


def deliver(folder, files):
    folder.mkdir()
    for name, lines in files.items():
        (folder / name).write_text("".join(line + "\n" for line in lines))
    return str(folder)


def test_a_mapping_alone_takes_files_to_silver(spark, tmp_path):
    source = deliver(tmp_path / "in", {
        "parcels_20240102_a.csv": ["ID|SENT|STATE|PRICE", "1| 03/02/2024 10:30 | OK |1,000.50", "2|2024-02-03|lost|x", "1|2024-01-01|ok|1"],
        "parcels_20240103_b.csv": ["ID|SENT|STATE|PRICE", "2|2024-02-04|ok|2", "x|2024-02-04|ok|2", "3|soon|ok|", ""],
        "parcels_20240103_header.csv": ["ID|SENT|STATE|PRICE"], "parcels_20240104_nothing.csv": []})
    spec, root = dataset_from_mapping(spark, MAPPING), str(tmp_path / "lake")
    report = run_datasets(spark, {"parcels": source}, [spec], root)
    assert [tuple(r) for r in report.collect()] == [("parcels", 4, 6, 1, 2, 3)]
    silver = {r.id: r for r in read_layer(spark, f"{root}/silver/parcels").collect()}
    assert {i: r.sent for i, r in silver.items()} == {
        1: dt.datetime(2024, 2, 3, 10, 30), 2: dt.datetime(2024, 2, 3), 3: None}
    assert silver[1].state == "Fine" and float(silver[1].price) == 1000.5 and silver[2].state == "lost"
    files = {r.source_file.rsplit("_", 1)[1]: (r.size_bytes > 0, r.bronze_rows)
             for r in read_layer(spark, f"{root}/files/parcels").collect()}
    assert files == {"a.csv": (True, 3), "b.csv": (True, 3), "header.csv": (True, 0), "nothing.csv": (False, 0)}
    rates = {(str(r.delivery_day), r.check_name): (r.input_rows, r.rejected_rows) for r in reject_rates(spark, [spec], root).collect()}
    assert rates == {("2024-01-02", "required"): (3, 0), ("2024-01-02", "unique"): (3, 1),
                     ("2024-01-03", "required"): (3, 1), ("2024-01-03", "unique"): (3, 1)}


def faulty(path, value):
    mapping = copy.deepcopy(MAPPING)
    place = mapping
    for key in path[:-1]:
        place = place[key]
    place[path[-1]] = value
    return mapping


@pytest.mark.parametrize("path,value,message", [
    (["transformations", 0, "type"], "trimm", "unknown step type 'trimm'"),
    (["transformations", 0], {}, "unknown step type None"),
    (["transformations", 1, "formats"], ["no such format {"], "unknown date format"),
    (["transformations", 1, "columns"], ["gone"], "unknown column 'gone'"),
    (["transformations", 2, "mappings"], {"id": {"1": "2"}}, "'id' is not text"),
    (["transformations", 2, "mappings"], {"state": {1: "x"}}, "keys must be text"),
    (["transformations", 2, "mapping"], {}, "unknown key 'mapping'"),
    (["validation", "mandatory_columns"], ["id", "weight"], "mandatory_columns names unknown column 'weight'"),
    (["validation", "duplicate_keys"], "id", "duplicate_keys is not a list"),
    (["validation", "max_bad_records_percent"], 101, "from 0 to 100"),
    (["columns", "id"], "bigintt", "unknown type 'bigintt'"),
    (["columns"], {}, "columns must give"),
    (["delimiter"], "||", "delimiter must be one character"),
    (["header"], "yes", "header must be"),
    (["name"], "a/b", "name must be"),
    (["colums"], {}, "unknown key 'colums'"),
])
def test_a_faulty_mapping_is_refused(spark, path, value, message):
    with pytest.raises(MappingError, match=message):
        dataset_from_mapping(spark, faulty(path, value))


def test_all_faults_are_named_at_once(spark):
    mapping = faulty(["validation", "mandatory_columns"], ["weight"]) | {"header": 1, "delimiter": ""}
    with pytest.raises(MappingError) as refused:
        dataset_from_mapping(spark, mapping)
    assert len(refused.value.faults) == 3


def test_a_failing_dataset_leaves_the_others_alone(spark, tmp_path):
    good = dataset_from_mapping(spark, MAPPING)
    bad = dataset_from_mapping(spark, MAPPING | {"name": "letters"})
    source = deliver(tmp_path / "in", {"a.csv": ["h", "1|2024-01-01|ok|1"]})
    with pytest.raises(DailyRunError, match="letters") as failed:
        run_datasets(spark, {"parcels": source, "letters": str(tmp_path / "missing")}, [good, bad], str(tmp_path / "lake"))
    assert sorted(map(tuple, failed.value.report.collect())) == [
        ("letters", None, None, None, None, None), ("parcels", 1, 1, 0, 0, 1)]


def test_delivery_day(spark):
    paths = {"x/a_20240131_b.csv": "2024-01-31", "a_20240231_b.csv": None, "20240131_b.csv": None, "d_20240131_/b.csv": None,
             "a_99999999_20240131_b": "2024-01-31", "a_120240131_b": None}
    df = spark.createDataFrame([(p,) for p in paths], "p string").select("p", delivery_day(F.col("p")).cast("string").alias("d"))
    assert {r.p: r.d for r in df.collect()} == paths
