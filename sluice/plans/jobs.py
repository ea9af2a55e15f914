"""Entry points that run several datasets in one go."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.plans.datasets import all_specs
from sluice.plans.refine import DatasetJobError, refresh_all
from sluice.session import use_utc, work_dir
from sluice.sources.tables import read_table


class RefreshError(DatasetJobError):
    """Some datasets failed; ``report`` holds the per-dataset rows (failed ones with NULL counts)."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def refresh_datasets(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Refine every configured dataset from its bronze table into silver and quarantine below
    ``root``; returns rows per layer and dataset, and raises :class:`RefreshError` (carrying the
    same report) when any dataset failed, after the others have been refreshed."""
    use_utc(spark)
    specs = all_specs()
    report, failures = refresh_all(spark, lambda table: read_table(spark, tables_dir, table), specs, root)
    if failures:
        raise RefreshError("refresh failed for: " + "; ".join(failures), report)
    return report


def refresh_all_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refine all six datasets below a fresh work folder and report rows per layer."""
    return refresh_datasets(spark, tables_dir, work_dir(spark, "refresh_all_datasets"))
