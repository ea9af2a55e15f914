"""Prepare a corpus for training a language model: from raw documents to shuffled token sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)`` and works on everything that
the step before it kept; its result is written as Parquet and read again as the next one's ``docs``.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.llm.decontamination import without_benchmark_copies
from sluice.llm.mixing import mixed_documents
from sluice.llm.simhash import one_of_each_group
from sluice.llm.toxicity import fit_toxicity, without_toxic
from sluice.llm.training_order import tokenise_in_training_order
from sluice.session import work_dir
from sluice.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not. NULL and empty texts stay."""
    return without_toxic(docs, fit_toxicity(docs, read_table(spark, tables_dir, "labels")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    NULL, empty and blank texts are copies of one another, so one of them stays.
    """
    return one_of_each_group(docs, shingle_words=3, max_bits=3)


def remove_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item, also an edited one. NULL and empty texts stay."""
    return without_benchmark_copies(docs, read_table(spark, tables_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out or repeat documents so that the sources have their target shares of the words.

    They come in the order of the mixing schedule. NULL and empty texts weigh nothing and stay once.
    """
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token shards and return the index of their sequences. NULL and empty texts are a lone end mark."""
    return tokenise_in_training_order(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_copies),
    ("mixing", mix_to_weights),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs, path = read_table(spark, tables_dir, "documents"), work_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
