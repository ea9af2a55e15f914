"""Reports on delivered customer export files, line by line (``landing_lines``).

Field counting follows the CSV rules of the scans: commas split fields except inside double
quotes, and a doubled quote inside quotes is part of the field. Removing every quoted section
(``"..."``, which also swallows doubled quotes, as they are adjacent quoted sections) leaves only
the separating commas, so the count is a regular-expression replace and a length difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import work_dir
from sluice.sources.layers import write_layer
from sluice.sources.tables import read_table

EXPECTED_FIELDS = 16


def field_count(line: Column) -> Column:
    """Number of comma-separated fields outside double quotes; 0 for an empty line. An unclosed quote goes on to the end."""
    bare = F.regexp_replace(line, r'"[^"]*("|$)', "")
    commas = F.length(bare) - F.length(F.regexp_replace(bare, ",", ""))
    return F.when(line == "", F.lit(0)).otherwise(commas + 1).cast("int")


def landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer export files as delivered, one row per line."""
    return read_table(spark, tables_dir, "landing_lines")


def malformed_lines(lines: DataFrame, expected: int = EXPECTED_FIELDS) -> DataFrame:
    """Non-header lines that do not have the expected number of fields, with the reason."""
    counted = lines.where(F.col("line_no") != 1).withColumn("field_count", field_count(F.col("line")))
    reason = (
        F.when(F.col("line") == "", "blank line")
        .when(F.col("field_count") < expected, "too few fields")
        .when(F.col("field_count") > expected, "too many fields")
    )
    return counted.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "file_path", "line_no", "field_count", "reason")


def malformed_landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that do not have 16 fields, with the reason; also written to a quarantine layer."""
    bad = malformed_lines(landing_lines(spark, tables_dir))
    write_layer(bad, f"{work_dir(spark, 'malformed_landing_lines')}/quarantine/customer_lines")
    return bad


def landing_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: all lines, data lines, well-formed lines and well-formed lines whose id repeats
    an earlier well-formed line's id. Two aggregations; a file's lines are never gathered."""
    lines = landing_lines(spark, tables_dir)
    data = (F.col("line_no") != 1) & ~F.col("line").rlike(r"^[\x00-\x20]*$")
    tagged = lines.select(
        "file_path", data.alias("_data"),
        (data & (field_count(F.col("line")) == EXPECTED_FIELDS)).alias("_ok"),
        F.regexp_extract("line", r'^(?:[^",]|"[^"]*(?:"|$))*+', 0).alias("_id"),
    )
    per_id = tagged.where("_ok").groupBy("file_path", "_id").agg(F.count(F.lit(1)).alias("_n"))
    repeats = per_id.groupBy("file_path").agg(F.sum(F.col("_n") - 1).alias("repeated_ids"))
    totals = tagged.groupBy("file_path").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_lines"),
        F.count_if("_data").cast("bigint").alias("data_lines"),
        F.count_if("_ok").cast("bigint").alias("well_formed_lines"),
    )
    return totals.join(repeats, "file_path", "left").select(
        "file_path", "total_lines", "data_lines", "well_formed_lines",
        F.coalesce("repeated_ids", F.lit(0)).cast("bigint").alias("repeated_ids"),
    )
