"""Write a corpus as token ids in training order: fixed-length sequences in shuffled, equally long records.

1. Documents are tokenised, each followed by the end token, and packed into sequences of ``length`` ids.
   The last sequence of each task is filled up with end tokens.
2. Sequences are numbered from 0 to ``n - 1``. A keyed Feistel network permutes the numbers: four rounds
   over the next even power of two, applied again while the result is ``n`` or more (cycle-walking).
   So every sequence has its own slot, with no shuffled list to keep, and any slot can be traced back.
3. Slots are dealt to shards by range and written in order, in two waves, so that at most half of the tokens lie in
   shuffle files at a time. A record is ``length`` ids and a zero, as
   little-endian 16-bit numbers, so slot ``s`` starts at byte ``(s % per_shard) * stride`` of shard
   ``s // per_shard``: a reader seeks to where it stopped.

Shards are written by Spark's own text writer (bytes as they are, the zero as line separator), which
works on any store and commits whole folders, also after lost tasks.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.line_dedup import CLEAN_UP
from sluice.session import work_dir
from sluice.sources.tables import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
SEPARATOR = "\0\0"
ROUNDS = 4
WAVES = 2


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The id of each token, by its bytes, from the content of a rank file."""
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """A byte-level tokenizer from the content of a rank file."""
    return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={}, mergeable_ranks=read_ranks(ranks))


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    """A hash of 64-bit numbers (multiply and shift)."""
    x = (x ^ np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def permute(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """The slots of the given numbers below ``n``: a permutation of 0 to ``n - 1`` that the key chooses."""
    half = np.uint64(max((max(n - 1, 1).bit_length() + 1) // 2, 1))
    low = (np.uint64(1) << half) - np.uint64(1)
    out, todo = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & low
        for r in range(ROUNDS):
            left, right = right, left ^ (_mix(right, key * ROUNDS + r + 1) & low)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def _pack(batches: Iterator[pa.RecordBatch], ranks: bytes, length: int, out: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Sequences of one task, with the pieces of documents in them."""
    tokens, end = encoding(ranks), len(ranks.splitlines())
    task, number, filled = TaskContext.get().partitionId(), 0, 0
    buffer, pieces, rows = np.full(length, end, "<u2"), [], []

    def close() -> None:
        nonlocal number, filled, buffer, pieces
        rows.append({"task": task, "number": number, "tokens": buffer.tobytes(), "pieces": pieces})
        number, filled, buffer, pieces = number + 1, 0, np.full(length, end, "<u2"), []

    for batch in batches:
        for i in range(batch.num_rows):
            doc, text = batch.column(0)[i].as_py(), batch.column(1)[i].as_py()
            ids = np.array([*tokens.encode_ordinary(text), end], "<u2")
            at = 0
            while at < len(ids):
                n = min(length - filled, len(ids) - at)
                buffer[filled:filled + n] = ids[at:at + n]
                pieces.append({"id": doc, "first": at, "at": filled, "n": n})
                at, filled = at + n, filled + n
                if filled == length:
                    close()
            if len(rows) >= 256:
                yield pa.RecordBatch.from_pylist(rows, schema=out)
                rows.clear()
    if filled:
        close()
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=out)


def write_training_order(docs: DataFrame, path: str, ranks: bytes, length: int = 1024, per_shard: int = 65_536, key: int = 1,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the shards below ``path`` (``shard=<k>/``) and return where each document's tokens are.

    One row per sequence: ``(slot, shard, byte_offset, pieces)``, where ``pieces`` lists (id, first token
    of the document, place in the sequence, number of tokens) and the end token counts as the document's last.
    A NULL or empty text is one end token. Rows that repeat an id are written as often. An empty
    table writes nothing and returns no rows. Columns besides the two named play no part.
    """
    from sluice.llm.texts import _arrow_schema

    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"task int, number long, tokens binary, pieces array<struct<id:{id_type},first:long,at:long,n:long>>"
    arrow, staged = _arrow_schema(docs, schema), work_dir(spark, "token-sequences")
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    # Written once: numbering needs every task's count, and a second run of a task could pack in another order.
    texts.mapInArrow(lambda b: _pack(b, ranks, length, arrow), schema).write.option("compression", "zstd").option(
        "parquet.compression.codec.zstd.level", "9").parquet(staged)
    sequences = spark.read.parquet(staged)
    n = sequences.count()

    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sequences.groupBy("task").agg(F.count("*").alias("n"))
               .select("task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))

    @F.pandas_udf("long")
    def slot(numbers):
        import pandas as pd
        return pd.Series(permute(numbers.to_numpy(), n, key))

    placed = sequences.join(F.broadcast(offsets), "task").withColumn("slot", slot(F.col("offset") + F.col("number")))
    placed = placed.withColumn("shard", F.floor(F.col("slot") / per_shard))
    shards = -(-n // per_shard)
    wave = max(-(-shards // WAVES), 1)
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        for first in range(0, shards, wave):
            part = placed.where(F.col("shard").between(first, first + wave - 1))
            (part.select("shard", "slot", F.col("tokens").cast("string").alias("value"))
             .repartitionById(min(wave, shards - first), (F.col("shard") - first).cast("int"))
             .sortWithinPartitions("shard", "slot").drop("slot")
             .write.mode("append").partitionBy("shard").option("lineSep", SEPARATOR).text(path))
    finally:
        spark.conf.set(CLEAN_UP, before)
    stride = 2 * length + len(SEPARATOR)
    return placed.select("slot", "shard", (F.col("slot") % per_shard * stride).alias("byte_offset"), "pieces")


def read_records(shard: bytes, length: int, first: int = 0) -> np.ndarray:
    """The sequences of a shard's bytes, from its record ``first`` on, as rows of token ids."""
    return np.frombuffer(shard, "<u2").reshape(-1, length + 1)[first:, :length]


def document_training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as shuffled token sequences below the session's shared folder, with an index of who is where."""
    return tokenise_in_training_order(read_table(spark, tables_dir, "documents"))


def tokenise_in_training_order(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Shards of documents in a new folder, with the tokenizer in ``tokenizer_dir`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        ranks = f.read()
    path = work_dir(docs.sparkSession, "training-order")
    index = write_training_order(docs, path, ranks)
    return index.select(F.lit(path).alias("path"), "slot", "shard", "byte_offset",
                        F.array_distinct("pieces.id").alias("doc_ids"), "pieces")
