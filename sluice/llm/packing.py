"""Pack documents into as few training sequences as possible, with a proof of how few that is.

1. Documents are tokenised, each followed by an end token. Only those longer than a sequence are cut.
2. The pieces are dealt evenly to partitions. Each packs its own best-fit decreasing: longest first, each
   piece into the fullest sequence that still has room.
3. Dual-feasible functions give every partition a lower bound. They map lengths to weights of which no full
   sequence can hold more than 1, so the summed weights can't be beaten. A partition that needs no more
   sequences than that is certified: its packing is as good as any.
4. Partitions with a gap give up the pieces of all their unfilled sequences, certified ones those of their
   emptiest sequence. These pieces meet in new partitions and are packed again. A round that saves nothing is
   discarded and ends the exchange.

Partitions hold a bounded number of pieces, whatever the size of the corpus, and every round is written to
the shared folder, so a lost executor costs part of one round.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.texts import map_texts
from sluice.llm.training_order import PATTERN, RANKS_FILE, read_ranks
from sluice.session import work_dir
from sluice.sources.tables import read_table

CAPACITY = 2048
END_TOKEN = 0
#: The vocabulary's one special token. Where a text holds its name, that is one token.
SPECIAL = "<|endoftext|>"

#: About so many pieces are packed together in one task.
PIECES_TOGETHER = 100_000
#: At most so often are pieces exchanged between partitions.
EXCHANGES = 4


# --------------------------------------------------------------------------- documents to pieces


@lru_cache(maxsize=2)
def _tokenizer(path: str, content: bytes) -> tiktoken.Encoding:
    ranks = read_ranks(content)
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


def cut_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The documents' tokens in pieces of at most ``capacity`` ids, as a table in the shared folder.

    Columns: ``row`` (unique), the id, ``piece`` (from 0), ``start`` (the document's ids before it), ``length``
    and ``ids`` (little-endian 32-bit numbers). Every document ends with an extra 0. If it needs several pieces,
    only its first may be shorter than ``capacity``. NULL and empty texts are one piece with that 0, also if the
    id is NULL. Repeated rows are cut as often. The tokenizer lies in ``tokenizer_dir`` (default: ``TOKENIZER_DIR``).
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, RANKS_FILE), "rb") as f:
        content = f.read()
    id_type = docs.schema[id_col].dataType.simpleString()

    def start() -> Callable[[list, list[str]], Iterator[dict]]:
        tokens, row = _tokenizer(RANKS_FILE, content), TaskContext.get().partitionId() << 40

        def pieces(ids: list, texts: list[str]) -> Iterator[dict]:
            nonlocal row
            for doc, text in zip(ids, texts):
                found = tokens.encode(text, allowed_special="all") if SPECIAL in text else tokens.encode_ordinary(text)
                numbers = np.array([*found, END_TOKEN], "<u4")
                at, piece = 0, 0
                end = len(numbers) % capacity or capacity
                while at < len(numbers):
                    yield {"row": row, "id": doc, "piece": piece, "start": at, "length": end - at,
                           "ids": numbers[at:end].tobytes()}
                    row, piece, at, end = row + 1, piece + 1, end, end + capacity
        return pieces

    path = f"{work_dir(docs.sparkSession, 'document-pieces')}/pieces"
    cut = map_texts(docs, start, f"row long, id {id_type}, piece int, start long, length long, ids binary", id_col, text_col)
    cut.withColumnRenamed("id", id_col).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


# --------------------------------------------------------------------------- packing


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack lengths from 1 to ``capacity``: for each, the number of its sequence (from 0) and its place there."""
    bins, places = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0  # bit r of `rooms` is set while some sequence has room for exactly r
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, opened = capacity, opened, opened + 1
        bins[i], places[i] = chosen, capacity - room
        with_room[room - length].append(chosen)
        rooms |= 1 << (room - length)
    return bins, places


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the number of sequences, from two families of dual-feasible functions.

    The first, for each t up to half the capacity: lengths above ``capacity - t`` weigh 1, those below t
    nothing, and others their share. The second, on top of it, for small k: a share x weighs
    ``floor((k + 1) x) / k``, or x if ``(k + 1) x`` is whole.
    """
    if not len(lengths):
        return 0
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    used = sizes[counts > 0]
    n = counts[used]
    t = np.arange(capacity // 2 + 1)[:, None]
    raised = np.where(used > capacity - t, capacity, np.where(used < t, 0, used))
    best = int(-(-(raised @ n).max() // capacity))
    for k in range(1, 11):
        steps = (k + 1) * raised
        # Weights as whole numbers of 1 / (k * capacity).
        weights = np.where(steps % capacity == 0, k * raised, steps // capacity * capacity)
        best = max(best, int(-(-(weights @ n).max() // (k * capacity))))
    return best


def _pack_partition(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    lengths = rows["length"].to_numpy()
    order = np.argsort(rows["row"].to_numpy(), kind="stable")  # the same packing whatever order the rows come in
    bins, places = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
    bins[order], places[order] = best_fit_decreasing(lengths[order], capacity)
    filled = np.bincount(bins, lengths).astype(np.int64)
    given_up = filled < capacity
    if len(filled) == fewest_sequences(lengths, capacity):
        given_up &= np.arange(len(filled)) == filled.argmin()
    names = np.full(len(filled), np.iinfo(np.int64).max)
    np.minimum.at(names, bins, rows["row"].to_numpy())
    return pd.DataFrame({"row": rows["row"], "length": lengths, "sequence_id": names[bins], "offset": places,
                         "open": given_up[bins]})


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY, together: int = PIECES_TOGETHER,
                 exchanges: int = EXCHANGES) -> DataFrame:
    """Give every row its sequence: adds ``sequence_id`` and ``offset``, its place there, without gaps from 0.

    ``row`` must be unique and ``length`` from 1 to ``capacity``; other columns pass through. A sequence is named
    by the smallest ``row`` in it. The same table gives the same packing. An empty table gives no rows.
    """
    spark, folder = pieces.sparkSession, work_dir(pieces.sparkSession, "packing")
    lone = pieces.where(F.col("length") == capacity).select("row", F.col("row").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    todo = pieces.where(F.col("length") < capacity).select("row", "length")
    settled, left, before, last = [lone], todo.count(), None, None
    for exchange in range(exchanges + 1):
        if not left:
            break
        partitions = -(-left // together)
        dealt = todo.withColumn("_part", F.pmod(F.xxhash64("row", F.lit(exchange)), F.lit(partitions)))
        packed = dealt.groupBy("_part").applyInPandas(
            lambda rows: _pack_partition(rows, capacity), "row long, length long, sequence_id long, offset long, open boolean")
        packed.write.parquet(f"{folder}/round={exchange}")
        packed = spark.read.parquet(f"{folder}/round={exchange}")
        needed = packed.agg(F.count_distinct("sequence_id")).first()[0]
        if before is not None and needed >= before:
            break
        last, todo = packed, packed.where("open")
        settled.append(packed.where("NOT open").select("row", "sequence_id", "offset"))
        if partitions == 1:
            break  # one partition would only be packed again as it is
        counts = todo.agg(F.count("*"), F.count_distinct("sequence_id")).first()
        left, before = counts
    if last is not None:
        settled.append(last.where("open").select("row", "sequence_id", "offset"))
    placed = settled[0]
    for part in settled[1:]:
        placed = placed.unionByName(part)
    return pieces.join(placed, "row")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The token pieces of all documents (see :func:`cut_documents`) with their sequences (see :func:`place_pieces`)."""
    return place_pieces(cut_documents(docs, tokenizer_dir, capacity, id_col, text_col), capacity)


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which training sequence each piece of each document goes to, with a checksum of its token ids."""
    pieces = cut_documents(read_table(spark, tables_dir, "documents"))
    digests = pieces.select("row", "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return place_pieces(digests).drop("row")
