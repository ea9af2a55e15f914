"""Running file-fed streams to the end, with an optional stop and restart from the checkpoint.

Streams read new files of a folder (Spark's file source, ``maxFilesPerTrigger`` files per
micro-batch). Sinks are idempotent per micro-batch: either Spark's file sink (exactly once
through its commit log) or ``foreachBatch`` writes that replace the folder of that batch's
epoch, so a batch replayed after a restart rewrites the same rows instead of adding them.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

#: Hash buckets of the keys that a stream has accepted. Changing it needs a new state folder.
KEY_BUCKETS = 64


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """New Parquet files of ``path`` as a stream, oldest first, ``files_per_batch`` per batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(path))


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Replace the folder of one micro-batch: a replay rewrites it, never appends twice."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/epoch={epoch_id:012d}")


def read_epochs(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All micro-batch folders written by :func:`write_epoch`, without the epoch column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema.add("epoch", T.LongType()))
    return reader.parquet(path).drop("epoch")


def read_chosen_epochs(spark: SparkSession, path: str, epochs: Iterable[int]) -> DataFrame:
    """The rows of some micro-batches, without listing or opening the folders of the others."""
    return spark.read.parquet(*[f"{path.rstrip('/')}/epoch={e:012d}" for e in sorted(epochs)])


def _epochs(spark: SparkSession, path: str, before: int) -> list[str]:
    """The folders of the micro-batches before ``before``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hpath)]
    return [n for n in names if n.startswith("epoch=") and int(n[6:]) < before]


def _key_bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(KEY_BUCKETS)).cast("int")


def write_keys(df: DataFrame, key: str, path: str, epoch_id: int) -> None:
    """Record the keys that a micro-batch has accepted, in one folder per hash bucket.

    The buckets are dealt among all cores, as writing their files one after another takes longer than the keys do.
    """
    tasks = min(KEY_BUCKETS, df.sparkSession.sparkContext.defaultParallelism)
    keys = df.select(f"`{key}`").withColumn("bucket", _key_bucket(key)).repartition(tasks, "bucket")
    keys.write.mode("overwrite").partitionBy("bucket").parquet(f"{path.rstrip('/')}/epoch={epoch_id:012d}")


def read_keys_before(batch: DataFrame, key: str, path: str, epoch_id: int) -> DataFrame:
    """Keys accepted by micro-batches before ``epoch_id`` that the batch may repeat.

    Only the buckets into which the batch's own keys fall are read. A batch that is run again after a crash reads the
    same earlier keys, whatever it had written before.
    """
    spark = batch.sparkSession
    schema = T.StructType([T.StructField(key, batch.schema[key].dataType), T.StructField("bucket", T.IntegerType()),
                           T.StructField("epoch", T.LongType())])
    if not _epochs(spark, path, epoch_id):
        return batch.select(f"`{key}`").where(F.lit(False))
    buckets = [r[0] for r in batch.select(_key_bucket(key)).distinct().collect()]  # at most one row per bucket
    stored = spark.read.schema(schema).parquet(path)
    return stored.where((F.col("epoch") < epoch_id) & F.col("bucket").isin(buckets)).select(f"`{key}`")


def repeated_keys(batch: DataFrame, key: str, path: str, epoch_id: int) -> DataFrame:
    """Those keys accepted by micro-batches before ``epoch_id`` that the batch repeats, persisted.

    Only keys are shuffled for this. As the result is computed at once, Spark knows its size and can join it with the
    batch without shuffling the batch's whole rows, which are many more bytes. The caller unpersists it.
    """
    found = read_keys_before(batch, key, path, epoch_id).join(batch.select(f"`{key}`"), key, "left_semi").persist()
    found.count()
    return found


def run_until_done(make_writer: Callable[[], DataStreamWriter], stop_after_batches: int | None = None) -> None:
    """Process everything available. With ``stop_after_batches`` the query is first stopped once
    that many micro-batches completed and then restarted from its checkpoint, as after a crash
    or a redeploy; the final output must be the same as for one uninterrupted run."""
    if stop_after_batches:
        query = make_writer().trigger(availableNow=True).start()
        while query.isActive and len(query.recentProgress) < stop_after_batches:
            time.sleep(0.05)
        query.stop()
        _raise_if_failed(query)
    query = make_writer().trigger(availableNow=True).start()
    query.awaitTermination()
    _raise_if_failed(query)


def _raise_if_failed(query: StreamingQuery) -> None:
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")

