"""Upsert tables kept merge-on-read: a compacted base plus committed deltas.

Current-record tables (newest version per key wins, counters add up) have an associative and
commutative merge, so a batch does not need to rewrite the table: it is reduced to one row per
key and committed as a delta of its own (an atomic layer write under a batch name), and readers
fold the base with every delta not yet in it in one grouped aggregation. ``compact`` folds the
deltas into the base, whose commit lists the deltas it holds, so they are not counted
twice. The base is kept in buckets by the hash of its keys. A compaction reads and rewrites only the buckets
that the deltas touch; its commit names, for every bucket, the version that holds it. A batch whose name is already committed is skipped, which makes reruns and replayed
micro-batches harmless. Each merge costs work in proportion to the batch, not the table.

Layout below the table folder: ``base/`` and ``deltas/<name>/`` are versioned layers
(:mod:`sluice.sources.layers`). Older versions of the base may hold current buckets, so none may be removed on its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.latest import merge_latest
from sluice.sources.layers import current_version, layer_exists, layer_meta, write_layer


#: Buckets of a new table's base. Existing tables keep the number in their commits.
BUCKETS = 64
BUCKET_COLUMN = "key_bucket"


@dataclass(frozen=True)
class UpsertRule:
    """How rows of the table combine: per ``keys`` the greatest ``order`` wins, ``sums`` add up."""

    keys: Sequence[str]
    order: Sequence[str]
    sums: Sequence[str] = ()


def _children(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def committed_deltas(spark: SparkSession, table: str) -> list[str]:
    """Names of committed deltas (folded into the base or not)."""
    return [n for n in _children(spark, f"{table}/deltas") if layer_exists(spark, f"{table}/deltas/{n}")]


def folded_deltas(spark: SparkSession, table: str) -> set[str]:
    return set((layer_meta(spark, f"{table}/base") or {}).get("deltas", [])) if layer_exists(
        spark, f"{table}/base") else set()


def delta_meta(spark: SparkSession, table: str) -> dict[str, dict]:
    """The metadata committed with each delta, by name."""
    return {n: layer_meta(spark, f"{table}/deltas/{n}") or {} for n in committed_deltas(spark, table)}


def _fold(parts: list[DataFrame], rule: UpsertRule) -> DataFrame:
    columns = parts[0].columns
    values = [c for c in columns if c not in rule.keys and c not in rule.sums]
    both = parts[0]
    for p in parts[1:]:
        both = both.unionByName(p)
    return merge_latest(both.limit(0), both, list(rule.keys), list(rule.order), values,
                        sum_cols=list(rule.sums)).select(*columns)


def _bucket(rule: UpsertRule, buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in rule.keys]), F.lit(buckets)).cast("int")


def base_buckets(spark: SparkSession, table: str) -> dict[int, str]:
    """The folder of each bucket of the base; buckets without rows have none."""
    base = f"{table}/base"
    version = current_version(spark, base)
    held = (layer_meta(spark, base) or {}).get("buckets", {}) if version else {}
    return {int(b): f"{base}/{v or version}/{BUCKET_COLUMN}={b}" for b, v in held.items()}


def _deltas(spark: SparkSession, table: str, names: Sequence[str]) -> DataFrame:
    return spark.read.parquet(*[f"{table}/deltas/{n}/{current_version(spark, f'{table}/deltas/{n}')}" for n in names])


def read_merged(spark: SparkSession, table: str, rule: UpsertRule) -> DataFrame | None:
    """The table as of now: base folded with the committed deltas it does not hold yet."""
    folded, base = folded_deltas(spark, table), base_buckets(spark, table)
    names = [n for n in committed_deltas(spark, table) if n not in folded]
    parts = [spark.read.parquet(*base.values())] if base else []
    if names:
        parts.append(_deltas(spark, table, names))
    if not parts:
        return None
    return _fold(parts, rule) if names else parts[0]


def add_delta(df: DataFrame, table: str, name: str, meta: Mapping | None = None) -> bool:
    """Commit ``df`` (already one row per key) as the delta ``name``; False if already there."""
    spark = df.sparkSession
    if name in folded_deltas(spark, table) or layer_exists(spark, f"{table}/deltas/{name}"):
        return False
    write_layer(df, f"{table}/deltas/{name}", meta)
    return True


def compact(spark: SparkSession, table: str, rule: UpsertRule) -> None:
    """Fold every committed delta into the base (atomic; readers see old or new). Deltas without rows wait."""
    folded, base = folded_deltas(spark, table), base_buckets(spark, table)
    pending = [n for n in committed_deltas(spark, table) if n not in folded]
    if not pending:
        return
    buckets = (layer_meta(spark, f"{table}/base") or {}).get("bucket_count", BUCKETS) if base else BUCKETS
    incoming = _deltas(spark, table, pending)
    touched = [r[0] for r in incoming.select(_bucket(rule, buckets)).distinct().collect()]  # at most one row per bucket
    if not touched:
        return
    stored = [base[b] for b in touched if b in base]
    parts = ([spark.read.parquet(*stored)] if stored else []) + [incoming]
    merged = _fold(parts, rule).withColumn(BUCKET_COLUMN, _bucket(rule, buckets)).hint("rebalance", BUCKET_COLUMN)
    kept = {str(b): folder.rsplit("/", 2)[1] for b, folder in base.items() if b not in touched}
    # An empty name stands for the version that this commit makes visible.
    meta = {"deltas": sorted(folded | set(pending)), "bucket_count": buckets, "buckets": kept | {str(b): "" for b in touched}}
    write_layer(merged, f"{table}/base", meta, partition_by=[BUCKET_COLUMN])


def pending_deltas(spark: SparkSession, table: str) -> int:
    folded = folded_deltas(spark, table)
    return sum(1 for n in committed_deltas(spark, table) if n not in folded)
