"""The daily run of several datasets: delivered files to bronze, then to silver and quarantine.

Besides its layers, each dataset keeps a record of its delivered files (layer ``files``): size and number
of data rows of every file of the run, also of files that hold only a header or nothing at all. Such files
leave no trace in bronze, but often mean that an export broke.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.checks import check_from_dict
from sluice.plans.datasets import DatasetSpec
from sluice.plans.refine import DatasetJobError, daily_run
from sluice.session import use_utc
from sluice.sources.layers import DatasetLayers, read_layer

LAYERS = ("bronze", "silver", "quarantine", "files")

REPORT_SCHEMA = ("dataset string, files bigint, bronze_rows bigint, required_rejects bigint, duplicate_rejects bigint, "
                 "silver_rows bigint")


class DailyRunError(DatasetJobError):
    """Some datasets failed; ``report`` holds one row per dataset, with NULL counts for those."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def delivered_files(spark: SparkSession, source: str | Sequence[str], bronze: DataFrame) -> DataFrame:
    """One row per file below ``source``: its path, bytes and rows in ``bronze``. The files are not read again.

    Spark's scans skip empty files, so the names come from the listing that Spark makes for a scan.
    """
    listing = spark.read.format("binaryFile").load(source)
    # The listing writes file:///x where scans write file:/x.
    names = spark.createDataFrame([(re.sub("^([a-z0-9]+):///", r"\1:/", f),) for f in listing.inputFiles()],
                                  "source_file string")
    sizes = listing.select(F.col("_metadata.file_path").alias("source_file"), F.col("length").alias("size_bytes"))
    rows = bronze.groupBy("source_file").agg(F.count(F.lit(1)).alias("bronze_rows"))
    return names.join(sizes, "source_file", "left").join(rows, "source_file", "left").na.fill(0)


def _rejects(spec: DatasetSpec, by_reason: Mapping[str, int], kind: str) -> int:
    reasons = {check_from_dict(c).reason for c in spec.checks if c["type"] == kind}
    return sum(by_reason.get(r, 0) for r in reasons)


def run_dataset(spark: SparkSession, source: str | Sequence[str], spec: DatasetSpec, root: str) -> tuple:
    """Take one dataset's files through all layers below ``root``; returns its row of the report."""
    layers = DatasetLayers.under(root, spec.name, LAYERS)
    result = daily_run(spark, source, spec, layers, sep=spec.sep, header=spec.header, line_numbers=True)
    layers.write(delivered_files(spark, source, read_layer(spark, layers.path("bronze"))), "files")
    return (spec.name, read_layer(spark, layers.path("files")).count(), result.input_rows,
            _rejects(spec, result.rejects_by_check, "required"), _rejects(spec, result.rejects_by_check, "unique"),
            result.silver_rows)


def run_datasets(spark: SparkSession, sources: Mapping[str, str | Sequence[str]], specs: Sequence[DatasetSpec],
                 root: str) -> DataFrame:
    """Run every dataset on its files, side by side; returns one report row per dataset.

    A dataset that fails, also for want of its files, leaves the others alone. The run then ends with
    :class:`DailyRunError`, which names it and carries the report.
    """
    use_utc(spark)

    def run(spec: DatasetSpec) -> tuple[tuple, str | None]:
        try:
            return run_dataset(spark, sources[spec.name], spec, root), None
        except Exception as error:
            return (spec.name, None, None, None, None, None), f"{spec.name}: {error}"

    with ThreadPoolExecutor(max_workers=max(len(specs), 1)) as pool:
        outcomes = list(pool.map(run, specs))
    report = spark.createDataFrame([row for row, _ in outcomes], REPORT_SCHEMA)
    failures = [error for _, error in outcomes if error]
    if failures:
        raise DailyRunError("daily run failed for: " + "; ".join(failures), report)
    return report


def delivery_day(path: Column) -> Column:
    """The first date written as ``_yyyyMMdd_`` in a file's name, or NULL."""
    digits = F.regexp_extract_all(F.substring_index(path, "/", -1), F.lit("_([0-9]{8})(?=_)"), F.lit(1))
    days = F.transform(digits, lambda d: F.to_date(F.try_to_timestamp(d, F.lit("yyyyMMdd"))))
    return F.get(F.filter(days, lambda d: d.isNotNull()), F.lit(0))


def reject_rates(spark: SparkSession, specs: Sequence[DatasetSpec], root: str) -> DataFrame:
    """Per dataset, delivery day and check: bronze rows and the share that the check rejected.

    Reads the layers of the last run. Days without rejects are listed too. Both layers are counted in one
    grouped sum, so a day with most of the rows is summed by many tasks.
    """
    parts = []
    for spec in specs:
        layers = DatasetLayers.under(root, spec.name, LAYERS)
        day, name = delivery_day(F.col("source_file")).alias("delivery_day"), F.lit(spec.name).alias("dataset")
        reasons = {check_from_dict(c).reason: c["type"] for c in spec.checks}
        check = F.coalesce(*[F.when(F.col("validation_reason") == r, k) for r, k in reasons.items()], F.lit("other"))
        parts.append(read_layer(spark, layers.path("bronze")).select(name, day, F.lit("input").alias("kind")))
        parts.append(read_layer(spark, layers.path("quarantine")).select(name, day, check.alias("kind")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    counts = rows.groupBy("dataset", "delivery_day").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in ("input", "required", "unique")])
    return counts.unpivot(["dataset", "delivery_day", "input"], ["required", "unique"], "check_name", "rejected_rows").select(
        "dataset", "delivery_day", "check_name", F.col("input").alias("input_rows"), "rejected_rows",
        (100 * F.col("rejected_rows") / F.col("input")).alias("rejected_pct"))
