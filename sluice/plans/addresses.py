"""Customer addresses of both sources, with unified spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import is_blank
from sluice.functions.values import ADDRESS_TYPES, COUNTRY_CODES, map_values
from sluice.session import work_dir
from sluice.sources.layers import write_layer
from sluice.sources.tables import read_table

SPELLINGS = {"address_type": ADDRESS_TYPES, "country": COUNTRY_CODES}


def standardized_addresses(df: DataFrame) -> DataFrame:
    """Address types and countries in their canonical spelling, and ``unmapped``: the columns with an unknown value.

    Unknown values keep their text. NULL and blank values stay too, but count as missing, not as unknown.
    """
    known = {c: map_values(c, m, keep_unmapped=False) for c, m in SPELLINGS.items()}
    unknown = [F.when(~is_blank(c) & k.isNull(), F.lit(c)) for c, k in known.items()]
    marked = df.withColumn("unmapped", F.nullif(F.concat_ws(", ", *unknown), F.lit("")))
    return marked.withColumns({c: F.coalesce(k, F.col(c)) for c, k in known.items()})


def customer_address_standardization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All customer addresses, standardized; rows with an unknown value also go to a quarantine layer."""
    columns = ["landing_file", "line_no", "customer_id", "address_type", "country"]
    both = [read_table(spark, tables_dir, t).select(F.lit(t).alias("source_table"), *columns) for t in ("shoppers", "address_book")]
    done = standardized_addresses(both[0].unionByName(both[1]))
    write_layer(done.where(F.col("unmapped").isNotNull()),
                f"{work_dir(spark, 'customer_address_standardization')}/quarantine/addresses")
    return done
