"""Find benchmark items, also edited ones, inside training documents.

1. **Rare seeds.** Every run of three words of a benchmark item is counted in the whole corpus. From each
   ``window`` runs in a row the rarest becomes a seed, so that any stretch of ``window + 2`` unedited words
   holds a seed, while runs of common words seldom do.
2. **Join.** A document that holds a seed of an item is a candidate, at the place that the seed suggests.
3. **Alignment.** Smith-Waterman scores the best local alignment of the item's words with the words
   around that place, so changed, added and left-out words lower the score but don't hide a copy. The
   score is divided by that of a perfect copy.

Benchmark items reach the tasks in blocks of at most ``block_words`` words; each block reads the corpus twice.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.texts import alnum_words, keep_texts, map_texts
from sluice.sources.tables import read_table

SEED_WORDS = 3
MISMATCH = 0.5
GAP = 0.5


def align(item: np.ndarray, words: np.ndarray) -> tuple[float, int, int]:
    """Smith-Waterman: the best local alignment's score, and its first and end place in ``words``."""
    steps = GAP * np.arange(len(words) + 1)
    row, begin = np.zeros(len(words) + 1), np.arange(len(words) + 1)
    best = (0.0, 0, 0)
    for word in item:
        moved = np.zeros_like(row)
        from_ = np.arange(len(row))
        diagonal = row[:-1] + np.where(words == word, 1.0, -MISMATCH)
        above = row - GAP
        moved[1:] = np.maximum(diagonal, 0)
        from_[1:] = np.where(diagonal > 0, begin[:-1], from_[1:])
        from_ = np.where(above > moved, begin, from_)
        moved = np.maximum(moved, above)
        # A gap of any length in the item: the best start to the left, less its length.
        reach = moved + steps
        top = np.maximum.accumulate(reach)
        at = np.maximum.accumulate(np.where(reach == top, np.arange(len(row)), 0))
        row, begin = np.maximum(top - steps, 0), from_[at]
        begin = np.where(row > 0, begin, np.arange(len(row)))
        end = int(row.argmax())
        if row[end] > best[0]:
            best = (float(row[end]), int(begin[end]), end)
    return best


class BenchmarkBlock:
    """Benchmark items as word numbers, and the seeds that lead to them."""

    def __init__(self, items: list[tuple[object, str]]):
        self.numbers: dict[bytes, int] = {}
        self.names = [name for name, _ in items]
        self.items = [np.array([self.numbers.setdefault(w, len(self.numbers)) for w in alnum_words((text or "").lower())], np.int64)
                      for _, text in items]
        grams = [self._grams(item)[1] for item in self.items]
        self.grams = np.unique(np.concatenate([np.empty(0, np.int64), *grams]))
        self.seeds = self.grams
        self.places: dict[int, list[tuple[int, int]]] = {}

    def _grams(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and codes of runs of words that all occur in the benchmark."""
        a, b, c = words[:-2], words[1:-1], words[2:]
        at = np.flatnonzero((a >= 0) & (b >= 0) & (c >= 0)) if len(words) >= SEED_WORDS else np.empty(0, np.int64)
        return at, (a[at] * len(self.numbers) + b[at]) * len(self.numbers) + c[at]

    def choose_seeds(self, counts: dict[int, int], window: int) -> None:
        places = defaultdict(list)
        for i, item in enumerate(self.items):
            codes = self._grams(item)[1].tolist()
            ranked = [(counts.get(c, 0), c, at) for at, c in enumerate(codes)]
            for _, code, at in {min(ranked[j:j + window]) for j in range(max(len(ranked) - window, 0) + 1) if ranked}:
                places[code].append((i, at))
        self.places, self.seeds = dict(places), np.array(sorted(places), np.int64)

    def read(self, text: str) -> np.ndarray:
        words = alnum_words(text.lower())
        return np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and codes of the seeds among a document's words."""
        at, codes = self._grams(words)
        if not len(at) or not len(self.seeds):
            return at[:0], codes[:0]
        found = self.seeds[np.minimum(np.searchsorted(self.seeds, codes), len(self.seeds) - 1)] == codes
        return at[found], codes[found]

    def copies(self, text: str, min_score: float) -> Iterator[tuple[int, float, int, int]]:
        """(item, score, first word, end word) of the best copy of each item in the text."""
        words = self.read(text)
        starts = defaultdict(set)
        for at, code in zip(*map(np.ndarray.tolist, self.hits(words))):
            for item, place in self.places[code]:
                starts[item].add(at - place)
        for i, near in starts.items():
            item, best, done = self.items[i], (0.0, 0, 0), -1
            slack, tried = len(item) // 2 + 2, set()
            for start in sorted(near):
                if start <= done:  # inside the stretch that has just been aligned
                    continue
                first, done = max(start - slack, 0), start + slack // 2
                part = words[first:start + slack // 2 + len(item) + slack]
                if part.tobytes() in tried or np.isin(item, part).sum() < min_score * len(item):
                    continue
                tried.add(part.tobytes())
                score, a, b = align(item, part)
                best = max(best, (score / len(item), first + a, first + b), key=lambda x: x[0])
            if best[0] >= min_score:
                yield i, *best


def benchmark_blocks(docs: DataFrame, benchmark: DataFrame, window: int = 4, block_words: int = 1_000_000,
                     text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> Iterator[BenchmarkBlock]:
    """The benchmark in blocks, with seeds that are rare in ``docs``."""

    def block(items: list) -> BenchmarkBlock:
        found = BenchmarkBlock(items)

        def start():
            def work(ids, texts):
                codes = np.concatenate([found.hits(found.read(t))[1] for t in texts])
                for code, n in zip(*map(np.ndarray.tolist, np.unique(codes, return_counts=True))):
                    yield {"code": code, "n": n}
            return work

        texts = docs.select(F.lit(0).alias("id"), F.col(text_col).alias("text"))
        counts = map_texts(texts, start, "code long, n long", "id").groupBy("code").agg(F.sum("n").alias("n"))
        found.choose_seeds({r["code"]: r["n"] for r in counts.collect()}, window)
        return found

    items, size = [], 0
    for row in benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).toLocalIterator():
        items.append((row["item"], row["text"]))
        size += len(row["text"] or "") // 4
        if size >= block_words:
            yield block(items)
            items, size = [], 0
    if items:
        yield block(items)


def find_benchmark_copies(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5, id_col: str = "doc_id",
                          text_col: str = "text", item_col: str = "item_id", **blocks) -> DataFrame:
    """One row per document and item that it holds: ``(id, item, score, first_word, end_word)``.

    ``score`` is 1 for a perfect copy. NULL and empty texts, and items of fewer than three words, match
    nothing. Rows that repeat an id or an item give a row each. An empty table on either side gives
    an empty result. Further columns play no part.
    """
    id_type, item_type = (t.schema[c].dataType.simpleString() for t, c in ((docs, id_col), (benchmark, item_col)))
    schema = f"id {id_type}, item {item_type}, score double, first_word long, end_word long"

    def matches(block: BenchmarkBlock) -> DataFrame:
        def start():
            return lambda ids, texts: (
                {"id": doc, "item": block.names[i], "score": score, "first_word": a, "end_word": b}
                for doc, text in zip(ids, texts) for i, score, a, b in block.copies(text, min_score))
        return map_texts(docs, start, schema, id_col, text_col)

    found = [matches(b) for b in benchmark_blocks(docs, benchmark, text_col=text_col, item_col=item_col, **blocks)]
    rows = reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], schema)
    return rows.withColumnsRenamed({"id": id_col, "item": item_col})


def without_benchmark_copies(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5, text_col: str = "text",
                             **blocks) -> DataFrame:
    """The documents that hold no item, unchanged; the other rules are those of :func:`find_benchmark_copies`."""

    def clean(block: BenchmarkBlock):
        return lambda: lambda texts: (next(block.copies(t, min_score), None) is None for t in texts)

    found: Iterable[BenchmarkBlock] = list(benchmark_blocks(docs, benchmark, text_col=text_col, **blocks))
    return reduce(lambda kept, block: keep_texts(kept, clean(block), text_col), found, docs)


def benchmark_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, so that models aren't tested on what they were trained on."""
    return find_benchmark_copies(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
