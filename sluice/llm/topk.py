"""Exact top-k search by inner product with no-random-access aggregation over sorted lists.

Queries and vectors are dealt into groups of bounded size, and every group of queries meets every
group of vectors in a task of its own. There, each dimension has a list of the vectors' components
in order. A query reads all lists in step, from the end where the product with its own component is
highest. What has been read of a row gives bounds of its score:

* an unread product is at most that of the value read last from its list;
* by the Cauchy-Schwarz inequality, the unread products add up to no more than the length of the
  query's components there times that of the row's, which is its whole length less what was read.

Rows whose upper bound is below the ``k``-th best lower bound can't qualify. Reading stops when few
others are left, and their final scores are resolved in whole numbers. The best scores of a group's
earlier rows carry over, so later rows need less reading.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.sources.tables import read_table

#: Components that a group of queries or vectors holds at most, on average.
GROUP_VALUES = 2 ** 21
BLOCK_ROWS = 8192
QUERIES_AT_A_TIME = 256
#: Shares of the lists after which the bounds are compared; the last one reads them to their ends.
DEPTHS = (0.2, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0)


class SortedLists:
    """A block of integer vectors with a sorted list for every dimension, read for many queries at a time."""

    def __init__(self, vectors: np.ndarray):
        self.whole, self.x = vectors, vectors.astype(np.float64)
        self.lists = np.sort(self.x, axis=0)  # per dimension: values from low to high
        self.squares = self.x ** 2
        self.lengths = self.squares.sum(axis=1)[:, None]

    def bounds(self, queries: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of every row's score (rows x queries) once ``depth`` values of each list are read.

        A positive component of a query reads its list from the top, a negative one from the bottom.
        """
        x, top, bottom = self.x, self.lists[-depth], self.lists[depth - 1]
        rising, falling = np.maximum(queries, 0.0).T, np.minimum(queries, 0.0).T
        from_top, from_bottom = (x >= top).astype(np.float64), (x <= bottom).astype(np.float64)
        read = (x * from_top) @ rising + (x * from_bottom) @ falling
        at_most = np.maximum(x, top) @ rising + np.minimum(x, bottom) @ falling
        if depth == len(x):
            unread = np.zeros_like(read)
        else:
            of_query = (1 - from_top) @ rising ** 2 + (1 - from_bottom) @ falling ** 2
            of_row = self.lengths - (self.squares * from_top) @ (rising > 0) - (self.squares * from_bottom) @ (falling < 0)
            unread = np.sqrt(np.maximum(of_query, 0)) * np.sqrt(np.maximum(of_row, 0))
        # Far above the rounding errors of these sums, far below the differences that matter.
        slack = 1e-7 * np.sqrt(self.lengths) * np.sqrt((queries ** 2).sum(axis=1))
        return read - unread - slack, np.minimum(at_most, read + unread) + slack

    def search(self, queries: np.ndarray, k: int, floors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, float]]:
        """Per query: the rows that may be among the best ``k`` and reach its floor, their scores, and the share read."""
        n, waiting, out = len(self.x), np.arange(len(queries)), [None] * len(queries)
        for share in DEPTHS:
            lower, upper = self.bounds(queries[waiting].astype(np.float64), max(1, int(n * share)))
            best = np.partition(lower, n - k, axis=0)[n - k] if n > k else -np.inf
            left = upper >= np.maximum(best, floors[waiting])
            done = (left.sum(axis=0) <= max(2 * k, n // 50)) | (share == DEPTHS[-1])
            for q, column in zip(waiting[done], left.T[done]):
                rows = np.flatnonzero(column)
                out[q] = rows, self.whole[rows] @ queries[q], share
            waiting = waiting[~done]
            if not len(waiting):
                break
        return out


def _search(queries: pa.Table, vectors: pa.Table, k: int, out: pa.Schema) -> pa.Table:
    """The best ``k`` rows of a group of vectors for each of a group of queries."""
    size = max((max(t["vector"].combine_chunks().value_lengths().to_pylist(), default=0) for t in (queries, vectors)))
    query_ids, asked = queries["id"].to_numpy(), _matrix(queries["vector"], size)
    ids, rows = vectors["id"].to_numpy(), _matrix(vectors["vector"], size)
    none = np.zeros(0, np.int64)
    best = [(none, none)] * len(asked)  # per query: scores from high to low, and their ids
    for start in range(0, len(rows) if len(asked) else 0, BLOCK_ROWS):
        lists, block_ids = SortedLists(rows[start:start + BLOCK_ROWS]), ids[start:start + BLOCK_ROWS]
        for at in range(0, len(asked), QUERIES_AT_A_TIME):
            floors = np.array([s[-1] if len(s) == k else -np.inf for s, _ in best[at:at + QUERIES_AT_A_TIME]])
            # One more than asked for, as the query itself may be among them.
            for i, (found, scores, _) in enumerate(lists.search(asked[at:at + QUERIES_AT_A_TIME], k + 1, floors), at):
                other = block_ids[found] != query_ids[i]
                scores = np.concatenate([best[i][0], scores[other]])
                names = np.concatenate([best[i][1], block_ids[found][other]])
                first = np.lexsort((names, -scores))[:k]
                best[i] = scores[first], names[first]
    return pa.Table.from_arrays([
        pa.array(np.repeat(query_ids, [len(s) for s, _ in best]), pa.int64()),
        pa.array(np.concatenate([none, *(v for _, v in best)]), pa.int64()),
        pa.array(np.concatenate([none, *(s for s, _ in best)]), pa.int64())], schema=out)


def _matrix(lists: pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    lists = lists.combine_chunks()
    lengths = np.asarray(lists.value_lengths(), np.int64)
    out = np.zeros((len(lists), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = np.asarray(lists.flatten())
    return out


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int, group_values: int = GROUP_VALUES) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: ``(query_id, rank, vec_id, score)``.

    Both tables have the columns ``id`` (long) and ``vector`` (array of long). A query's own id is no
    candidate; ties go to the smaller id; with fewer candidates all are returned, and with an empty
    table none. Rows whose id or vector is NULL or empty, or holds a NULL, take no part, nor do further
    columns. Vectors of unequal length are compared as if filled up with zeros. Scores must fit a long.

    Each group of ``group_values`` components is copied once for every group of the other table, so
    larger groups mean less to shuffle and more memory for a task.
    """
    whole = "id IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)"
    queries, vectors = (t.where(whole).select("id", "vector") for t in (queries, vectors))
    extent = [t.agg(F.count("*").alias("rows"), F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("size")).first()
              for t in (queries, vectors)]
    most = max(1, group_values // max(1, *(e["size"] for e in extent)))
    n_queries, n_vectors = (max(1, ceil(e["rows"] / most)) for e in extent)
    # Small tables still keep every core busy.
    n_vectors = max(n_vectors, ceil(vectors.sparkSession.sparkContext.defaultParallelism / n_queries))

    def dealt(table: DataFrame, own: str, n: int, other: str, n_other: int) -> DataFrame:
        return table.select("*", F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int").alias(own),
                            F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    asked = dealt(queries, "query_group", n_queries, "vector_group", n_vectors)
    rows = dealt(vectors, "vector_group", n_vectors, "query_group", n_queries)
    cell, arrow = ("query_group", "vector_group"), pa.schema([(c, pa.int64()) for c in ("query_id", "vec_id", "score")])
    found = asked.groupBy(*cell).cogroup(rows.groupBy(*cell)).applyInArrow(
        lambda q, v: _search(q, v, k, arrow), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding, exactly: the yardstick for approximate indexes.

    Components are turned into whole numbers (256 to the unit), so that scores don't depend on the order of sums.
    """
    vectors = read_table(spark, tables_dir, "embeddings").where(
        "NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))").selectExpr(
        "vec_id AS id", "transform(embedding, x -> cast(floor(256 * cast(x AS double)) AS bigint)) AS vector")
    return top_inner_products(vectors.where("id % 50 = 0"), vectors, 5)
