"""Document quality by Bradley-Terry pairwise ranking.

Labelled documents give preference pairs: any good document is preferred to any poor one. The
model scores a document by a weighted sum of text features, so that the probability of preferring
``a`` to ``b`` is ``sigmoid(score(a) - score(b))``; the weights minimise the logistic loss on the
pairs' feature differences. The threshold between good and poor is the score quantile at the labelled
share of poor documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.texts import map_texts
from sluice.llm.toxicity import held_out_share
from sluice.sources.tables import read_table

#: Features of a text, in the order of :func:`text_features`.
FEATURES = ("log_words", "word_length", "upper", "digits", "symbols", "stops", "symbol_words", "distinct_words", "top_word",
            "repeats", "log_lines", "distinct_lines", "longest_word", "common_letters")
_CLASSES = np.zeros(256, np.int64)
for _kind, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b" \t\n\r\v\f",
                                b"abcdefghijklmnopqrstuvwxyz", bytes(range(128, 256))), 1):
    _CLASSES[list(_bytes)] = _kind
_SYMBOL_WORD = re.compile(r"(?<![^\s])[^\w\s]+(?![^\s])|[#$%&*!|~^=<>{}\\]{2,}")


def text_features(text: str) -> list[float]:
    """Shares and sizes that tell prose from shouting, symbol noise, lists and repetition; all zero for an empty text."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    other, upper, digits, stops, space, lower, beyond = np.bincount(_CLASSES[raw], minlength=7)[:7] / len(raw)
    counts, lines = Counter(words), text.split("\n")
    n = len(words)
    return [math.log(n), len(text) / n, upper, digits, other, stops, len(_SYMBOL_WORD.findall(text)) / n, len(counts) / n ** 0.8,
            max(counts.values()) / n, sum(map(str.__eq__, words, words[1:])) / n, math.log(len(lines)),
            len(set(lines)) / len(lines), math.log(max(map(len, counts))), lower + beyond]


@dataclass(frozen=True)
class QualityModel:
    """Bin edges per feature, a weight per bin, and the score that splits good from poor."""

    edges: np.ndarray
    weights: np.ndarray
    threshold: float
    spread: float
    cut: float

    def raw(self, features: np.ndarray) -> np.ndarray:
        return _above(features, self.edges) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; ``cut`` is the score of a document at the threshold."""
        z = (self.raw(features) - self.threshold) / self.spread + math.log(self.cut / (1 - self.cut))
        return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def _above(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """For each feature and edge, whether the feature lies above the edge: bends the linear score."""
    return (_coarse(features)[:, :, None] > edges[None]).reshape(len(features), -1).astype(np.float32)


def _coarse(features: np.ndarray) -> np.ndarray:
    """Features to three digits, so that each takes few enough values to count them all."""
    return np.minimum(features, 60_000).astype(np.float16).astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, bins: int = 12, steps: int = 15, cut: float = 0.7,
                id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit on every labelled document and every pair of a good and a poor one.

    The documents' features stay on the executors; sums over them come to the driver, whose size does
    not depend on the number of documents. Labels that are NULL are left out; repeated ids count
    once; with no good or no poor document every score equals ``cut``.
    """
    known = (labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
             .agg(F.max(F.col(label_col).cast("int")).alias("label")))

    def start():
        def work(ids, texts):
            for doc, features in zip(ids, _coarse(np.array([text_features(t) for t in texts])).tolist()):
                yield {"id": doc, "features": features}
        return work

    # Joined after the texts are reduced to 14 numbers, so that no text is shuffled.
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = map_texts(docs, start, f"id {id_type}, features array<float>", id_col, text_col).join(known, "id").select(
        (F.col("label") == 1).alias("good"), "features").persist()
    try:
        ranks = F.array(*[F.lit(float(q)) for q in np.linspace(0, 1, bins + 2)[1:-1]])
        found = rows.agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("poor"), *[
            F.percentile(F.when(who, F.col("features")[i]), ranks).alias(f"{kind}{i}")
            for kind, who in (("all", F.lit(True)), ("low", ~F.col("good"))) for i in range(len(FEATURES))]).first()
        if not found["good"] or not found["poor"]:
            return QualityModel(np.zeros((len(FEATURES), 1)), np.zeros(len(FEATURES), np.float32), 0.0, 1.0, cut)
        edges = np.array([found[f"all{i}"] + found[f"low{i}"] for i in range(len(FEATURES))])
        weights = _fit_pairs(rows, edges, steps)
        counts, grid = _score_counts(rows, edges, weights, 1 << 16)
    finally:
        rows.unpersist()
    # Half a row below the quantile, between the best poor and the worst good document of a clean split.
    below, n = np.cumsum(counts.sum(axis=0)), counts.sum()
    threshold = float(grid[np.searchsorted(below, [found["poor"], found["poor"] + 1])].mean())
    mean = counts.sum(axis=0) @ grid / n
    spread = math.sqrt(counts.sum(axis=0) @ (grid - mean) ** 2 / n)
    return QualityModel(edges, weights, threshold, max(spread, 1e-6), cut)


def _total(rows: DataFrame, add: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``add(good, features)`` over all batches of rows, added up on the executors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                features = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
                own = add(part.column(0).to_numpy(zero_copy_only=False).astype(bool), features)
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_pydict({"total": [total.astype(np.float64).tobytes()]})

    return rows.mapInArrow(run, "total binary").rdd.map(lambda r: np.frombuffer(r[0])).treeReduce(np.add)


def _grid(weights: np.ndarray, cells: int) -> np.ndarray:
    """Evenly spaced scores over all that the weights can give."""
    return np.linspace(np.minimum(weights, 0).sum() - 1e-3, np.maximum(weights, 0).sum() + 1e-3, cells)


def _cells(raw: np.ndarray, grid: np.ndarray) -> np.ndarray:
    return np.rint((raw - grid[0]) / (grid[1] - grid[0])).astype(np.int64).clip(0, len(grid) - 1)


def _score_counts(rows: DataFrame, edges: np.ndarray, weights: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """How many poor (first row) and good documents have each score of a grid, and the grid."""
    grid = _grid(weights, cells)
    counts = _total(rows, lambda good, x: np.bincount(
        _cells(_above(x, edges) @ weights, grid) + cells * good, minlength=2 * cells))
    return counts.reshape(2, cells), grid


def _fit_pairs(rows: DataFrame, edges: np.ndarray, steps: int, penalty: float = 1e-3, cells: int = 1024) -> np.ndarray:
    """Minimise the mean logistic loss of the score differences of all pairs of a good and a poor document.

    A document's share in the slope depends on its own score and on how many documents of the other
    kind have which score. Counting those on a grid takes all pairs in without forming them. Each step
    goes to the lowest point of a parabola that lies above the loss everywhere, so none overshoots.
    """

    def moments(good, x):
        seen = np.hstack([_above(x, edges), np.ones((len(x), 1), np.float32)])
        return np.stack([seen[~good].T @ seen[~good], seen[good].T @ seen[good]]).astype(np.float64).ravel()

    size = edges.size + 1
    poor, good = (m / m[-1, -1] for m in _total(rows, moments).reshape(2, size, size))
    # The mean outer product of a pair's difference; a logistic loss bends by at most a quarter of it.
    apart = (poor + good - np.outer(poor[-1], good[-1]) - np.outer(good[-1], poor[-1]))[:-1, :-1]
    bend = apart / 4 + penalty * np.eye(edges.size)
    weights = np.zeros(edges.size, np.float32)
    for _ in range(steps):
        counts, grid = _score_counts(rows, edges, weights, cells)
        n_poor, n_good = counts.sum(axis=1)
        wrong = 1 / (1 + np.exp(np.clip(grid[None] - grid[:, None], -50, 50)))  # by the poor and the good one's score
        # In steps of 2^-20, so that the sum does not depend on the order of its parts.
        pull = np.rint(np.concatenate([wrong @ counts[1] / n_good, -(counts[0] @ wrong) / n_poor]) * 2 ** 20) / 2 ** 20

        def slopes(good, x):
            seen = _above(x, edges)
            own = pull[_cells(seen @ weights, grid) + cells * good]
            return np.stack([np.where(good, 0, own) @ seen, np.where(good, own, 0) @ seen]).ravel()

        of_poor, of_good = _total(rows, slopes).reshape(2, -1)
        weights = (weights - np.linalg.solve(bend, of_poor / n_poor + of_good / n_good + penalty * weights)).astype(np.float32)
    return weights


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``score`` from 0 to 1, good from ``model.cut`` on, and the text's ``features``.

    A NULL or empty text has features of zero and is scored like any other. Repeated rows give
    repeated results; columns besides the two named play no part.
    """

    def start():
        def work(ids, texts):
            features = [text_features(t) for t in texts]
            for doc, score, own in zip(ids, model.score(np.array(features)).tolist(), features):
                yield {"id": doc, "score": score, "features": own}
        return work

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, start, f"id {id_type}, score double, features array<double>", id_col,
                     text_col).withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good each document's text is, learnt from three quarters of the labels; the rest is held out for testing."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = fit_quality(docs, labels.where(~held_out_share("doc_id", 4, 2)))
    return score_quality(docs, model).select(
        "doc_id", held_out_share("doc_id", 4, 2).alias("held_out"), "score",
        (F.col("score") >= model.cut).cast("int").alias("predicted"))
