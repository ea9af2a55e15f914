"""Near-duplicate documents by SimHash, joined through a segment-popcount embedding.

A text's fingerprint has a bit set where more than half of its word shingles' hashes have it set, so
similar texts differ in few bits. To find all pairs within ``max_bits`` without comparing everything:

1. **Embedding.** The 64 bits are cut into 32 segments of two; a fingerprint becomes the vector of
   its segments' bit counts (packed into one long). One differing bit moves one count by one, so
   the Manhattan distance of two vectors is a lower bound of the bits that differ.
2. **Grid range-join.** The counts are dealt into ``max_bits + 3`` axes. Vectors within the distance
   differ on at most ``max_bits`` axes, so they share a grid cell on some choice of three others: an
   equality join finds them, and the Manhattan distance drops most chance meetings.
3. **Verification.** The bits that differ are counted exactly.

Documents with the same fingerprint are one node of the graph, however many they are; components of
linked fingerprints are the groups.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.texts import lower_ascii, map_texts
from sluice.operators.graph import connected_components
from sluice.session import checkpoint_dir, work_dir
from sluice.sources.tables import read_table

SEED = 42
SHINGLES_AT_A_TIME = 50_000
SEGMENTS = 32
LOW_BITS = 0x5555555555555555
CELL_AXES = 3


def fingerprint(text: str, shingle_words: int) -> int:
    """The text's SimHash as a signed 64-bit number; 0 without words."""
    words = lower_ascii(text).encode("utf-8", "surrogatepass").split()
    size = min(shingle_words, len(words))
    total, ones = max(len(words) - size + 1, 0) if words else 0, np.zeros(64, np.int64)
    for at in range(0, total, SHINGLES_AT_A_TIME):
        part = words[at:min(at + SHINGLES_AT_A_TIME, total) + size - 1]
        shingles = map(b" ".join, zip(*[part[i:] for i in range(size)]))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """``(id, fingerprint)`` per document."""

    def start():
        return lambda ids, texts: ({"id": i, "fingerprint": fingerprint(t, shingle_words)} for i, t in zip(ids, texts))

    return map_texts(docs, start, f"id {docs.schema[id_col].dataType.simpleString()}, fingerprint long", id_col, text_col)


def _signed(bits: int) -> int:
    return bits - 2 ** 64 if bits >= 2 ** 63 else bits


def _cell_masks(max_bits: int) -> list[int]:
    """For every choice of three axes, the bits of their segments' counts."""
    edges = [round(i * SEGMENTS / (max_bits + CELL_AXES)) for i in range(max_bits + CELL_AXES + 1)]
    axes = [(1 << 2 * b) - (1 << 2 * a) for a, b in zip(edges, edges[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(axes, CELL_AXES)]


def _manhattan(a: Column, b: Column) -> Column:
    """Distance of two vectors of packed counts from 0 to 2: per count 01 and 11 are one apart, 10 is two."""
    x, low = a.bitwiseXOR(b), F.lit(LOW_BITS)
    two = F.shiftrightunsigned(x, 1).bitwiseAND(low).bitwiseAND(F.bitwise_not(x))
    return F.bit_count(x.bitwiseAND(low)) + 2 * F.bit_count(two)


def near_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """All pairs ``(a, b)`` of different values of column ``fingerprint`` that differ in at most ``max_bits`` bits."""
    f = F.col("fingerprint")
    first, second = f.bitwiseAND(F.lit(LOW_BITS)), F.shiftrightunsigned(f, 1).bitwiseAND(F.lit(LOW_BITS))
    counts = first.bitwiseXOR(second).bitwiseOR(F.shiftleft(first.bitwiseAND(second), 1))
    cells = F.array(*[F.struct(F.lit(i).alias("axes"), F.col("counts").bitwiseAND(F.lit(m)).alias("cell"))
                      for i, m in enumerate(_cell_masks(max_bits))])
    placed = distinct.select(f, counts.alias("counts")).select("fingerprint", "counts", F.inline(cells))
    a, b = placed.alias("a"), placed.alias("b")
    in_range = ((F.col("a.axes") == F.col("b.axes")) & (F.col("a.cell") == F.col("b.cell"))
                & (F.col("a.fingerprint") < F.col("b.fingerprint"))
                & (_manhattan(F.col("a.counts"), F.col("b.counts")) <= max_bits)
                & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits))
    return a.join(b, in_range).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).distinct()


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked: ``(id, fingerprint, component_id)`` per document.

    ``component_id`` is the smallest id in the group, the document's own if it stands alone. Texts
    that are NULL, empty or blank have fingerprint 0 and form a group with all that are near it;
    texts with fewer words than a shingle are one shingle. Rows that repeat an id give one row
    each, in the same group if their texts are near. Rows with a NULL id keep it and never name a
    group. Columns besides the two named play no part.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    marked = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    nodes = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
    links = near_fingerprints(nodes, max_bits).checkpoint()
    linked = connected_components(links.select(F.col("a").alias("id")), links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    # Only shared or linked fingerprints need a group; a written table is dealt anew for the join, so a huge group is split.
    linked_nodes = nodes.join(linked.withColumnRenamed("id", "fingerprint"), "fingerprint", "left")
    first = (linked_nodes.where("component IS NOT NULL").groupBy("component").agg(F.min("first_id").alias("component_id")))
    groups = (linked_nodes.where("n > 1 OR component IS NOT NULL").join(first, "component", "left")
              .select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")))
    path = work_dir(spark, "simhash-groups")
    groups.write.parquet(path)
    found = spark.read.parquet(path)
    return marked.join(found, "fingerprint", "left").select(
        F.col("id").alias(id_col), "fingerprint", F.coalesce("component_id", "id").alias("component_id"))


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The document with the smallest id of each group, unchanged.

    Rows that repeat an id are one document and stay or go together; rows with a NULL id stay.
    """
    groups = simhash_groups(docs, shingle_words, max_bits, id_col, text_col)
    later = groups.where(F.col("component_id") != F.col(id_col)).select(id_col).distinct()
    return docs.join(later, id_col, "left_anti").select(*[f"`{c}`" for c in docs.columns])


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies of one another but for a few words, so that a corpus keeps one of each group."""
    groups = simhash_groups(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
