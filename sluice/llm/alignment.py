"""Align the tokens of two tokenizers over a corpus: which tokens cover the same bytes, and how common each pairing is.

1. Both tokenizers read every document. Their token ids are stored; all later steps align them anew, which is
   cheap: both sides' token ends are marked on the documents' bytes, and every stretch between two marks is a
   *link* between one token of each side.
2. The distinct pairs of linked ids get a minimal perfect hash: each pair its own number, from 0 and without
   gaps. Pairs are dealt to buckets. A bucket hashes its pairs into a row of bits and sets those that one pair
   hits alone; pairs that collide try the next, shorter row. A pair's number is the count of set bits before its own.
3. Every task counts, in a dense vector indexed by these numbers, in how many documents each pair is linked. The
   vectors are added up as a tree: in groups of tasks, then over all groups.
4. A second pass over the documents looks the counts up. The pair stored at each number is compared with the one
   asked for, so a pair outside the table is never taken for another.

The tables of at most ``PAIRS_AT_ONCE`` pairs are sent to all tasks at a time. If a corpus has more, steps 3 and 4 are
repeated for each part of the pairs, and the parts' sums are added.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.texts import ROWS_AT_A_TIME, map_texts
from sluice.llm.training_order import RANKS_FILE, _mix, encoding, read_ranks
from sluice.session import work_dir
from sluice.sources.tables import read_table

PIECES_FILE = "piece_bpe_32k.model"

#: Tables of at most so many pairs (about 40 bytes each) are sent to the tasks at a time.
PAIRS_AT_ONCE = 4_000_000
PAIRS_PER_BUCKET = 20_000
#: Slots of a count vector that travel together.
BLOCK = 65_536


# --------------------------------------------------------------------------- tokenizers


class Vocabularies:
    """Both tokenizers from their files' contents: A reads space and text, B adds the space itself."""

    def __init__(self, ranks: bytes, pieces: bytes):
        self.a = encoding(ranks)
        by_id = {i: t for t, i in read_ranks(ranks).items()}
        self.a_lengths = np.array([len(by_id[i]) for i in range(len(by_id))])
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())]
        self.b_lengths = np.array([len(t) for t in self.b_bytes])

    def tokenise(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Both sides' ids of each text; none where the text is empty or a side's tokens don't spell space and text."""
        nothing = np.zeros(0, np.int64)
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            whole = b" " + text.encode()
            if not text or b"".join(map(self.b_bytes.__getitem__, b)) != whole:
                yield nothing, nothing
                continue
            a = self.a.encode_to_numpy(" " + text, disallowed_special=())
            yield (a, np.array(b)) if self.a_lengths[a].sum() == len(whole) else (nothing, nothing)


@lru_cache(maxsize=2)
def vocabularies(ranks: bytes, pieces: bytes) -> Vocabularies:
    return Vocabularies(ranks, pieces)


# --------------------------------------------------------------------------- aligning


class Links:
    """The links of several documents, given both sides' ids of each and the bytes of every token.

    ``a`` and ``b`` are the ids of each link, ``doc`` the place of its document; ``n_links`` and ``n_groups``
    count per document. A group ends where tokens of both sides end.
    """

    def __init__(self, a: list[np.ndarray], b: list[np.ndarray], a_lengths: np.ndarray, b_lengths: np.ndarray):
        self.all_a, self.all_b = np.concatenate(a).astype(np.int64), np.concatenate(b).astype(np.int64)
        self.n_a, self.n_b = np.array([len(x) for x in a]), np.array([len(x) for x in b])
        a_ends, b_ends = np.cumsum(a_lengths[self.all_a]), np.cumsum(b_lengths[self.all_b])
        marks = np.zeros(int(a_ends[-1]) + 1 if len(a_ends) else 1, np.uint8)
        marks[a_ends] += 1
        marks[b_ends] += 2
        ends = np.flatnonzero(marks)
        self.a_ends, self.b_ends = (marks[ends] & 1).astype(bool), marks[ends] > 1
        self.both_end = self.a_ends & self.b_ends
        self.a = self.all_a[np.cumsum(self.a_ends) - self.a_ends]
        self.b = self.all_b[np.cumsum(self.b_ends) - self.b_ends]
        doc_ends = np.concatenate([[0], a_ends])[np.cumsum(self.n_a)]
        last = np.searchsorted(ends, doc_ends, "right")
        self.n_links = np.diff(last, prepend=0)
        self.n_groups = np.diff(np.concatenate([[0], np.cumsum(self.both_end)])[last], prepend=0)
        self.doc = np.repeat(np.arange(len(a)), self.n_links)

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """The sum of one value per link, for each document."""
        return np.diff(np.concatenate([[0], np.cumsum(values)])[np.cumsum(self.n_links)], prepend=0)

    def groups(self, a_words: np.ndarray, b_words: np.ndarray) -> list[str]:
        """Each document's groups as ``a1,a2|b1;a3|b2,b3``. The words are the ids' texts with both their separators."""
        group = np.cumsum(self.both_end) - self.both_end
        a_group, b_group = group[self.a_ends], group[self.b_ends]
        n = int(self.both_end.sum())
        b_before = np.concatenate([[0], np.cumsum(np.bincount(b_group, minlength=n))])
        a_upto = np.cumsum(np.bincount(a_group, minlength=n))
        words = np.empty(len(self.all_a) + len(self.all_b), object)
        words[np.arange(len(self.all_a)) + b_before[a_group]] = a_words[self.both_end[self.a_ends].astype(int), self.all_a]
        words[np.arange(len(self.all_b)) + a_upto[b_group]] = b_words[self.both_end[self.b_ends].astype(int), self.all_b]
        ends = np.cumsum(self.n_a + self.n_b).tolist()
        return ["".join(words[s:e].tolist())[:-1] for s, e in zip([0, *ends], ends)]


def id_words(size: int, last: str) -> np.ndarray:
    """The decimal ids followed by a comma, and followed by ``last``."""
    return np.array([[f"{i}," for i in range(size)], [f"{i}{last}" for i in range(size)]], object)


# --------------------------------------------------------------------------- perfect hashing


def hash_bucket(pairs: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """A minimal perfect hash of distinct numbers: the length of each row of bits, all bits, the numbers in their order."""
    sizes, rows, places, placed, left = [], [], [], [], pairs
    while len(left):
        size = 2 * len(left)
        at = (_mix(left.astype(np.uint64), len(sizes) + 1) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        places.append(at[alone[at]] + sum(sizes))
        placed.append(left[alone[at]])
        left = left[~alone[at]]
        sizes.append(size)
        rows.append(alone)
    order = np.argsort(np.concatenate(places))
    return sizes, np.concatenate(rows), np.concatenate(placed)[order]


class PairTable:
    """The perfect hash of a part of the pairs, joined from its buckets, with the pairs and their counts."""

    def __init__(self, buckets: int, parts: list[tuple[int, list[int], np.ndarray, np.ndarray]]):
        self.buckets, levels = buckets, max((len(p[1]) for p in parts), default=0)
        self.sizes, self.starts = np.zeros((levels, buckets), np.int64), np.zeros((levels, buckets), np.int64)
        start = 0
        for bucket, sizes, _, _ in parts:
            for level, size in enumerate(sizes):
                self.sizes[level, bucket], self.starts[level, bucket] = size, start
                start += size
        self.bits = np.concatenate([p[2] for p in parts] or [np.zeros(0, bool)])
        self.rank = (np.cumsum(self.bits) - self.bits).astype(np.int32)
        self.pairs = np.concatenate([p[3] for p in parts] or [np.zeros(0, np.int64)])
        self.counts = np.zeros(len(self.pairs), np.int64)

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """The number of each pair, or -1 for pairs that aren't in the table."""
        found, todo = np.full(len(pairs), -1), np.arange(len(pairs))
        for level, (sizes, starts) in enumerate(zip(self.sizes, self.starts)):
            bucket = pairs[todo] % self.buckets
            todo = todo[sizes[bucket] > 0]
            bucket = pairs[todo] % self.buckets
            at = (_mix(pairs[todo].astype(np.uint64), level + 1) % sizes[bucket].astype(np.uint64)).astype(np.int64) + starts[bucket]
            hit = self.bits[at]
            found[todo[hit]] = self.rank[at[hit]]
            todo = todo[~hit]
        known = found >= 0
        found[known] = np.where(self.pairs[found[known]] == pairs[known], found[known], -1)
        return found

    def counts_of(self, pairs: np.ndarray) -> np.ndarray:
        """In how many documents each pair is linked; 0 for pairs that aren't in the table."""
        found = self.find(pairs)
        return np.where(found >= 0, self.counts[found], 0) if len(self.counts) else np.zeros(len(pairs), np.int64)


# --------------------------------------------------------------------------- the corpus


class _Stored:
    """The stored token ids of a corpus and what is needed to align them in a task."""

    def __init__(self, rows: DataFrame, a_lengths: np.ndarray, b_lengths: np.ndarray):
        self.rows, self.a_lengths, self.b_lengths = rows, a_lengths, b_lengths

    def map(self, work: Callable[[Iterator[tuple[pa.RecordBatch, Links]]], Iterator[pa.RecordBatch]], schema: str,
            tasks: int | None = None) -> DataFrame:
        """Run ``work`` over the links of all documents, in at most ``tasks`` tasks."""
        a_lengths, b_lengths = self.a_lengths, self.b_lengths

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def links() -> Iterator[tuple[pa.RecordBatch, Links]]:
                for batch in batches:
                    for at in range(0, batch.num_rows, ROWS_AT_A_TIME):
                        part = batch.slice(at, ROWS_AT_A_TIME)
                        a, b = ([np.frombuffer(x, "<u2") for x in part.column(c).to_pylist()] for c in ("a", "b"))
                        yield part, Links(a, b, a_lengths, b_lengths)
            return work(links())

        rows = self.rows if tasks is None else self.rows.coalesce(tasks)
        return rows.mapInArrow(run, schema)


def _distinct_pairs(stored: _Stored, size_b: int) -> DataFrame:
    def work(links: Iterator[tuple[pa.RecordBatch, Links]]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for _, found in links:
            new = np.unique(found.a * size_b + found.b)
            seen = np.union1d(seen, new)
            if len(seen) > PAIRS_AT_ONCE:
                yield pa.record_batch([pa.array(seen)], ["pair"])
                seen = seen[:0]
        yield pa.record_batch([pa.array(seen)], ["pair"])
    return stored.map(work, "pair long").distinct()


def _add_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    total = np.sum([np.frombuffer(c, "<i8") for c in rows["counts"]], axis=0)
    return pd.DataFrame({"block": rows["block"].iloc[:1], "part": rows["part"].iloc[:1], "counts": [total.tobytes()]})


def _document_counts(stored: _Stored, table: PairTable, size_a: int, size_b: int) -> np.ndarray:
    """For each pair of the table the number of documents that hold it linked: dense vectors, added up as a tree."""
    spark = stored.rows.sparkSession
    shared = spark.sparkContext.broadcast(table)
    size = len(table.pairs)

    def work(links: Iterator[tuple[pa.RecordBatch, Links]]) -> Iterator[pa.RecordBatch]:
        known, vector = shared.value, np.zeros(size, np.int64)
        for _, found in links:
            once = np.unique((found.doc * size_a + found.a) * size_b + found.b) % (size_a * size_b)
            numbers = known.find(once)
            np.add.at(vector, numbers[numbers >= 0], 1)
        part = TaskContext.get().partitionId()
        for at in range(0, size, BLOCK):
            block = vector[at:at + BLOCK]
            if block.any():
                yield pa.record_batch([pa.array([at // BLOCK]), pa.array([part]), pa.array([block.astype("<i8").tobytes()])],
                                      ["block", "part", "counts"])

    schema, tasks = "block long, part long, counts binary", 4 * spark.sparkContext.defaultParallelism
    vectors = stored.map(work, schema, tasks).withColumn("part", F.floor(F.col("part") / max(int(tasks ** 0.5), 1)))
    summed = vectors.groupBy("part", "block").applyInPandas(_add_blocks, schema).groupBy("block").applyInPandas(_add_blocks, schema)
    counts = np.zeros(size, np.int64)
    for row in summed.collect():  # one vector as long as the table, which is bounded
        block = np.frombuffer(row.counts, "<i8")
        counts[row.block * BLOCK:row.block * BLOCK + len(block)] = block
    shared.unpersist()
    return counts


def align_tokenizers(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                     pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Align the byte-level and the piece tokenizer of ``tokenizer_dir`` (default: ``TOKENIZER_DIR``) on all documents.

    One row per row of ``docs``: the id; ``n_a``, ``n_b``: tokens; ``n_groups``: stretches that end where tokens of both
    sides end; ``n_links``: pairs of tokens that share bytes; ``n_best``: links to the partner that the A token's id
    has in most documents of the corpus, ties included; ``count_sum``: the links' document counts, summed;
    ``groups``: the ids, as ``a1,a2|b1;a3|b2,b3``. A text that is NULL, empty or changed by a tokenizer has no tokens: zeros
    and an empty string. Names of special tokens in a text are ordinary text. Repeated rows count as often.
    """
    spark, folder = docs.sparkSession, tokenizer_dir or os.environ["TOKENIZER_DIR"]
    contents = []
    for name in (RANKS_FILE, PIECES_FILE):
        with open(os.path.join(folder, name), "rb") as f:
            contents.append(f.read())
    both = vocabularies(*contents)
    size_a, size_b = len(both.a_lengths), len(both.b_lengths)
    if max(size_a, size_b) > 1 << 16:
        raise ValueError("token ids are stored in 16 bits")
    path, id_type = work_dir(spark, "token-alignment"), docs.schema[id_col].dataType.simpleString()

    def start() -> Callable[[list, list[str]], Iterator[dict]]:
        task, row = vocabularies(*contents), TaskContext.get().partitionId() << 40

        def tokenised(ids: list, texts: list[str]) -> Iterator[dict]:
            nonlocal row
            for doc, (a, b) in zip(ids, task.tokenise(texts)):
                yield {"row": row, "id": doc, "a": a.astype("<u2").tobytes(), "b": b.astype("<u2").tobytes()}
                row += 1
        return tokenised

    map_texts(docs, start, f"row long, id {id_type}, a binary, b binary", id_col, text_col).write.option(
        "compression", "zstd").parquet(f"{path}/tokens")
    stored = _Stored(spark.read.parquet(f"{path}/tokens"), both.a_lengths, both.b_lengths)

    _distinct_pairs(stored, size_b).write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    n = pairs.count()
    buckets, parts = n // PAIRS_PER_BUCKET | 1, max(-(-n // pairs_at_once), 1)

    def hashed(rows: pd.DataFrame) -> pd.DataFrame:
        sizes, bits, ordered = hash_bucket(np.sort(rows["pair"].to_numpy()))
        return pd.DataFrame({"bucket": rows["bucket"].iloc[:1], "sizes": [sizes], "bits": [np.packbits(bits).tobytes()],
                             "pairs": [ordered.astype("<i8").tobytes()]})

    pairs.withColumn("bucket", F.pmod("pair", F.lit(buckets))).groupBy("bucket").applyInPandas(
        hashed, "bucket long, sizes array<long>, bits binary, pairs binary").write.parquet(f"{path}/hashes")
    hashes = spark.read.parquet(f"{path}/hashes")

    def table(part: int) -> PairTable:
        rows = hashes.where(F.pmod("bucket", F.lit(parts)) == part).orderBy("bucket").collect()
        return PairTable(buckets, [(r.bucket, r.sizes, np.unpackbits(np.frombuffer(r.bits, np.uint8), count=sum(r.sizes)).astype(bool),
                                    np.frombuffer(r.pairs, "<i8")) for r in rows])

    highest, kept = np.zeros(size_a, np.int64), []
    for part in range(parts):
        known = table(part)
        known.counts = _document_counts(stored, known, size_a, size_b)
        np.maximum.at(highest, known.pairs // size_b, known.counts)
        kept.append(spark.sparkContext.broadcast(known))

    schema = (f"row long, {id_col} {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
              "groups string")

    def look_up(part: int) -> DataFrame:
        counts_of = kept[part]

        def work(links: Iterator[tuple[pa.RecordBatch, Links]]) -> Iterator[pa.RecordBatch]:
            known, a_words, b_words = counts_of.value, id_words(size_a, "|"), id_words(size_b, ";")
            for rows, found in links:
                counts = known.counts_of(found.a * size_b + found.b)
                best = (counts > 0) & (counts == highest[found.a])
                # The parts' sums are added, so all but the first leave the other columns at nothing.
                own = [found.n_a, found.n_b, found.n_groups, found.n_links] if part == 0 else [np.zeros(rows.num_rows, np.int64)] * 4
                groups = found.groups(a_words, b_words) if part == 0 else [""] * rows.num_rows
                yield pa.record_batch([rows.column("row"), rows.column("id"), *map(pa.array, own),
                                       pa.array(found.per_document(best)), pa.array(found.per_document(counts)), pa.array(groups)],
                                      ["row", id_col, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])
        return stored.map(work, schema)

    result = look_up(0)
    if parts > 1:
        for part in range(1, parts):
            result = result.unionByName(look_up(part))
        sums = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
        result = result.groupBy("row", f"`{id_col}`").agg(*[F.sum(c).alias(c) for c in sums], F.max("groups").alias("groups"))
    return result.drop("row")


def document_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document, with a checksum of the matched groups."""
    aligned = align_tokenizers(read_table(spark, tables_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
