"""The ingestion jobs: bronze ingest, silver refine (with quarantine and reject gate), refresh-all.

Silver refine plan: the checks give one tagged table, persisted once; the reject counts, the
quarantine write and the silver write all read it. The unique check scans bronze a second time
to find repeated keys. Tagging is deterministic (explicit order plus the
scan's row identity), so a lost cached partition is recomputed to the same rows and no row can
land in both outputs or in neither.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.checks import (
    REQUIRED_REASON, check_chain, check_from_dict, outcome_counts, rejected_rows, valid_rows,
)
from sluice.operators.cleanse import cleanse_chain
from sluice.plans.datasets import DatasetSpec
from sluice.sources.csv import csv_scan, csv_scan_numbered
from sluice.sources.layers import DatasetLayers, read_layer, write_layer
from sluice.sources.lineage import lineage_columns, new_batch_id


class RejectGateError(RuntimeError):
    """Raised when a refine run rejects more rows than the dataset allows; ``result`` holds the
    run's counts (the quarantine was written, silver was left as it was)."""

    def __init__(self, message: str, result: RefineResult | None = None):
        super().__init__(message)
        self.result = result


class DatasetJobError(RuntimeError):
    """A job step failed; the message names the dataset."""


@dataclass
class RefineResult:
    dataset: str
    input_rows: int
    silver_rows: int
    quarantine_rows: int
    rejects_by_check: dict = field(default_factory=dict)
    passed: bool = True
    silver_version: str | None = None
    quarantine_version: str | None = None


def _norm(path: str) -> str:
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            path = path[len(prefix):]
    return path.rstrip("/")


def _input_paths(df: DataFrame) -> list[str]:
    try:
        return [_norm(p) for p in df.inputFiles()]
    except Exception:
        return []


def guard_output_paths(df: DataFrame, outputs: list[str]) -> None:
    """Refuse to write a layer over the files the job reads (Spark would delete its own input)."""
    inputs = _input_paths(df)
    for out in outputs:
        o = _norm(out)
        for i in inputs:
            if i == o or i.startswith(o + "/"):
                raise ValueError(f"output path {out} holds the job's own input {i}")


# --------------------------------------------------------------------------- silver


def refine_tagged(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """The tagged table of a dataset's checks (lazy)."""
    return check_chain(df, list(spec.checks))


def refine(df: DataFrame, spec: DatasetSpec, layers: DatasetLayers, *, stop_after_quarantine: bool = False,
           gate_percent: float | None = None) -> RefineResult:
    """Check ``df`` (bronze rows), replace the quarantine layer with the rejected rows (raw, with
    their reason; written on every run, even when empty), cleanse the kept rows and replace the
    silver layer. Returns row counts per outcome and per check.

    With a reject gate (``gate_percent`` or the spec's ``max_bad_records_percent``) the silver
    layer is replaced only when ``100 * rejected <= limit * total``; otherwise the quarantine is
    written and :class:`RejectGateError` is raised. ``stop_after_quarantine`` simulates a crash
    between the two writes.
    """
    quarantine_path = layers.writable_path("quarantine")
    silver_path = layers.writable_path("silver")
    guard_output_paths(df, [quarantine_path, silver_path])
    limit = gate_percent if gate_percent is not None else spec.max_bad_records_percent

    checks = [c if not isinstance(c, Mapping) else check_from_dict(c) for c in spec.checks]
    tagged = check_chain(df, checks).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reasons = {f"c{i}": c.reason for i, c in enumerate(checks)}
        row = outcome_counts(tagged, reasons).collect()[0]
        total, rejected = int(row["total_rows"]), int(row["rejected_rows"])
        by_check = {c.reason: int(row[f"c{i}"]) for i, c in enumerate(checks)}
        passed = limit is None or 100 * rejected <= limit * total
        q_version = layers.write(rejected_rows(tagged), "quarantine")
        if stop_after_quarantine:
            raise InterruptedError(f"stopped after the quarantine write of {spec.name}")
        result = RefineResult(spec.name, total, total - rejected, rejected, by_check, passed,
                              quarantine_version=q_version)
        if not passed:
            raise RejectGateError(
                f"dataset {spec.name!r}: {rejected} of {total} rows rejected, above the limit of {limit}%", result
            )
        silver = cleanse_chain(valid_rows(tagged), list(spec.steps))
        result.silver_version = layers.write(silver, "silver")
        return result
    finally:
        tagged.unpersist()


GATE_SCHEMA = T.StructType([
    T.StructField("total_rows", T.LongType()), T.StructField("required_rejects", T.LongType()),
    T.StructField("duplicate_rejects", T.LongType()), T.StructField("rejected_rows", T.LongType()),
    T.StructField("rejected_pct", T.DoubleType()), T.StructField("passed", T.BooleanType()),
])


def gate_row(spark: SparkSession, result: RefineResult, spec: DatasetSpec) -> DataFrame:
    """The gate report of a finished refine run, from the counts the run already made."""
    checks = [c if not isinstance(c, Mapping) else check_from_dict(c) for c in spec.checks]
    required_n = sum(result.rejects_by_check.get(c.reason, 0) for c in checks if c.name == "required")
    duplicate_n = sum(result.rejects_by_check.get(c.reason, 0) for c in checks if c.name == "unique")
    total, rejected = result.input_rows, result.quarantine_rows
    pct = 0.0 if total == 0 else rejected * 100.0 / total
    return spark.createDataFrame([(total, required_n, duplicate_n, rejected, pct, result.passed)], GATE_SCHEMA)


def refresh_all(spark: SparkSession, bronze: Callable[[str], DataFrame], specs: list[DatasetSpec], root: str,
                parallelism: int | None = None) -> tuple[DataFrame, list[str]]:
    """Refine every dataset; a failure in one, also a missing table, leaves the others' layers alone.

    ``bronze`` opens a bronze table by its name.

    Datasets are refined concurrently (Spark runs jobs submitted from several threads side by
    side, so small datasets do not leave the cluster idle while a large one runs). Returns one
    report row per dataset (``status`` 'ok' or 'failed' with NULL counts) and the failure
    messages; callers end with an error when that list is not empty.
    """
    from concurrent.futures import ThreadPoolExecutor

    def run(spec: DatasetSpec):
        layers = DatasetLayers.under(root, spec.name)
        try:
            res = refine(bronze(spec.bronze_table), spec, layers)
            return (spec.name, res.input_rows, res.silver_rows, res.quarantine_rows, "ok"), None
        except Exception as exc:
            return (spec.name, None, None, None, "failed"), f"{spec.name}: {exc}"

    with ThreadPoolExecutor(max_workers=parallelism or max(len(specs), 1)) as pool:
        outcomes = list(pool.map(run, specs))
    rows = [row for row, _ in outcomes]
    failures = [err for _, err in outcomes if err]
    schema = T.StructType([
        T.StructField("dataset", T.StringType()), T.StructField("input_rows", T.LongType()),
        T.StructField("silver_rows", T.LongType()), T.StructField("quarantine_rows", T.LongType()),
        T.StructField("status", T.StringType()),
    ])
    return spark.createDataFrame(rows, schema), failures


# --------------------------------------------------------------------------- bronze


def bronze_frame(spark: SparkSession, source: str | list[str], schema: T.StructType, *, sep: str = ",",
                 header: bool = True, batch_id: str | None = None, loaded_at: dt.datetime | None = None,
                 line_numbers: bool = False) -> DataFrame:
    """Typed rows of the delivered files plus lineage columns (lazy; the rows are not shuffled
    unless line numbers are asked for)."""
    if line_numbers:
        df = csv_scan_numbered(spark, source, schema, sep=sep, header=header)
        df = lineage_columns(df, batch_id, loaded_at, source_file=F.col("source_file"))
        return df.select(*[f.name for f in schema.fields], "ingestion_timestamp", "source_file", "batch_id",
                         "line_no")
    df = csv_scan(spark, source, schema, sep=sep, header=header)
    df = lineage_columns(df, batch_id, loaded_at, source_file=F.col("source_file"))
    return df.select(*[f.name for f in schema.fields], "ingestion_timestamp", "source_file", "batch_id")


def bronze_ingest(spark: SparkSession, source: str | list[str], schema: T.StructType, layers: DatasetLayers, *,
                  sep: str = ",", header: bool = True, batch_id: str | None = None,
                  loaded_at: dt.datetime | None = None, line_numbers: bool = False,
                  stop_before_commit: bool = False) -> str:
    """Land delivered files as the bronze layer: typed scan, lineage, atomic replace.

    Returns the batch id. ``stop_before_commit`` simulates a crash after the data files are
    written and before the layer is switched to them.
    """
    batch = batch_id or new_batch_id()
    df = bronze_frame(spark, source, schema, sep=sep, header=header, batch_id=batch, loaded_at=loaded_at,
                      line_numbers=line_numbers)
    write_layer(df, layers.writable_path("bronze"), {"batch_id": batch}, fail_before_commit=stop_before_commit)
    return batch


def daily_run(spark: SparkSession, source: str | list[str], spec: DatasetSpec, layers: DatasetLayers,
              **bronze_options) -> RefineResult:
    """Ingest the day's files to bronze, then refine bronze into silver and quarantine.

    Any failure is raised again as :class:`DatasetJobError` naming the dataset.
    """
    try:
        bronze_ingest(spark, source, spec.schema, layers, **bronze_options)
        bronze = read_layer(spark, layers.path("bronze"))
        return refine(bronze, spec, layers)
    except Exception as exc:
        raise DatasetJobError(f"daily run of dataset {spec.name!r} failed: {exc}") from exc
