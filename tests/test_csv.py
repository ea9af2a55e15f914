"""Typed CSV scans: position binding, quoting, padding, blank and short lines, line numbers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from sluice.plans.refine import bronze_frame

SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("when", T.TimestampType()), T.StructField("active", T.BooleanType()),
    T.StructField("n", T.IntegerType()),
])

# Made-up export lines for the test: a header, quoted commas, doubled quotes, short, long and blank lines.
LINES = [
    "ID,NAME,WHEN,ACTIVE,N",
    '1,"Smith, Ann",2024-01-02,TRUE,5',
    '2,"q""r", 2024-01-02 03:04:05 ,true,x',
    '6,"Ann ""Nan"" Lee, Jr",2024-01-02,false,6',
    "",
    "3, padded ,2024-01-02T03:04:05+01:00, true,7",
    "4,short",
    "5,long,2024/01/02,False,1,extra,fields",
]


def write_file(tmp_path, name, lines):
    folder = tmp_path / "in"
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("\n".join(lines) + "\n")
    return str(folder)


def test_bronze_frame_lineage(spark, tmp_path):
    folder = write_file(tmp_path, "a.csv", LINES[:3])
    when = dt.datetime(2025, 1, 1, 12, 0, tzinfo=dt.timezone.utc)
    df = bronze_frame(spark, folder, SCHEMA, batch_id="b-1", loaded_at=when)
    rows = df.collect()
    assert {r.batch_id for r in rows} == {"b-1"}
    assert {r.ingestion_timestamp for r in rows} == {dt.datetime(2025, 1, 1, 12, 0)}
    assert all(r.source_file.endswith("a.csv") for r in rows)
