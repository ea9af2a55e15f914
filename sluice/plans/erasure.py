"""Erasure requests: delete customers' personal rows from stored layers and make their orders anonymous."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.text import is_blank
from sluice.operators.skew import own_shuffle
from sluice.sources.csv import csv_scan
from sluice.sources.layers import read_layer, remove_superseded, write_layer

REQUEST_SCHEMA = T.StructType([T.StructField("customer_id", T.StringType()), T.StructField("requested_at", T.TimestampType())])

REPORT_SCHEMA = "layer string, total_rows bigint, erased_rows bigint, remaining_rows bigint"


class ErasureIncompleteError(RuntimeError):
    """The layers are erased, but versions that other runs wrote still hold the old rows.

    ``folders`` lists these versions, for the owner of the storage to delete; ``report`` is the run's report.
    """

    def __init__(self, folders: list[str], report: DataFrame):
        super().__init__("delete these superseded versions to complete the erasure: " + ", ".join(folders))
        self.folders, self.report = folders, report


def requested_customers(spark: SparkSession, source: str) -> DataFrame:
    """The distinct customer ids of the request files, without U+0020 padding. Blank ids are left out."""
    requests = csv_scan(spark, source, REQUEST_SCHEMA).where(~is_blank("customer_id"))
    return requests.select(F.trim("customer_id").alias("_erase")).distinct()


def _customer(df: DataFrame) -> Column:
    return F.trim(df["customer_id"].cast("string"))


def erase_layer(spark: SparkSession, path: str, customers: DataFrame, anonymise: bool = False) -> tuple[int, int, int]:
    """Delete the customers' rows from a layer, or set their id to NULL with ``anonymise``.

    Returns the rows before, the rows erased, and the rows afterwards. The id column alone is read first; a
    layer that holds none of the customers isn't rewritten.
    """
    layer = read_layer(spark, path)
    total = layer.count()
    hits = layer.select("customer_id").join(customers, _customer(layer) == F.col("_erase"), "left_semi").count()
    if hits and anonymise:
        marked = layer.join(customers, _customer(layer) == F.col("_erase"), "left")
        kept_id = F.when(F.col("_erase").isNull(), F.col("customer_id"))
        write_layer(marked.withColumn("customer_id", kept_id).select(*layer.columns), path)
    elif hits:
        write_layer(layer.join(customers, _customer(layer) == F.col("_erase"), "left_anti"), path)
    return total, hits, read_layer(spark, path).count()


def erase_customers(spark: SparkSession, source: str, deleted: Mapping[str, str], anonymised: Mapping[str, str],
                    unreported: Mapping[str, str]) -> DataFrame:
    """Carry out the erasure requests in the files below ``source``; returns one report row per layer.

    Layers are given as name and path: rows in ``deleted`` and ``unreported`` (such as a quarantine) are
    deleted, those in ``anonymised`` lose their customer id. Superseded versions hold the erased rows too.
    Those that this process wrote are removed. For others the run ends with :class:`ErasureIncompleteError`.
    """
    customers = own_shuffle(requested_customers(spark, source).checkpoint())
    layers = {**deleted, **anonymised, **unreported}
    rows = [(name, *erase_layer(spark, path, customers, name in anonymised)) for name, path in layers.items()]
    report = spark.createDataFrame([r for r in rows if r[0] not in unreported], REPORT_SCHEMA)
    left = [folder for path in layers.values() for folder in remove_superseded(spark, path)]
    if left:
        raise ErasureIncompleteError(left, report)
    return report
