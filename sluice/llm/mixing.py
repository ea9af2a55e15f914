"""Mix sources to target weights with a low-discrepancy schedule, in DataFrame functions only.

1. **Targets.** The mixture has as many words as the corpus. Sources share it by weight, but none
   is repeated more than ``max_repeats`` times; what a source can't use is shared among the others.
2. **Schedule.** Slot ``i`` of the mixture has the point ``frac(i * golden ratio)``. The points are
   spread evenly at every length of the sequence, so when each is mapped through the sources'
   cumulative shares, every stretch of the mixture is close to the weights.
3. **Blocks.** Each source's documents are shuffled by a keyed hash and laid end to end, over and over.
   The line is cut into one block for each of the source's slots; its ``r``-th slot gets the ``r``-th
   block. The blocks of a source are equally long and together as long as its target.

The schedule has ``slots`` rows whatever the size of the corpus. Running word counts are built from
``STRETCHES`` hash ranges per source, so that a source with most of the rows is summed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.session import work_dir
from sluice.sources.tables import read_table

WEIGHTS = (5, 2, 1)
GOLDEN = 0.6180339887498949
STRETCHES = 512


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = 3) -> DataFrame:
    """Adds ``target`` and a ``number`` to ``(key, source, source_size)``: the words that the mixture takes from each source.

    Sources in code point order, NULL last, have the given weights in turn. Every source gets the same
    multiple of its weight, except those that stop at ``max_repeats`` times their size. They are the
    first in the order of size to weight, which gives the multiple without repeated sharing.
    """
    in_order, by_need = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("stops_at", "number")
    so_far = by_need.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return (
        sizes.withColumn("number", F.row_number().over(in_order))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("number") - 1) % len(weights) + 1))
        .withColumn("most", F.lit(max_repeats) * F.col("source_size"))
        .withColumn("stops_at", F.col("most") / F.col("weight"))
        # The multiple of the weights if exactly the sources before this one were at their most.
        .withColumn("multiple", (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(so_far), F.lit(0)))
                    / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(so_far), F.lit(0))))
        .withColumn("multiple", F.min(F.when(F.col("multiple") <= F.col("stops_at"), F.struct("stops_at", "number", "multiple")))
                    .over(everything)["multiple"])
        .select("key", "number", "source_size",
                F.least(F.col("most").cast("double"), F.col("weight") * F.col("multiple")).alias("target"))
    )


def schedule(targets: DataFrame, slots: int) -> DataFrame:
    """``(slot, number, rank, n_slots)``: the source of every slot, and the slot's rank among the source's own.

    A source too small for any of the points gets one further slot at the end.
    """
    ends = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("target").over(Window.partitionBy())
    shares = targets.where("target > 0").select(
        "number", (F.coalesce(F.sum("target").over(ends), F.lit(0.0)) / total).alias("point"))
    golden = targets.sparkSession.range(slots).selectExpr("id AS slot", f"id * {GOLDEN}D - floor(id * {GOLDEN}D) AS point")
    # In the order of both, a point belongs to the source whose share begins last before it.
    line = golden.unionByName(shares, allowMissingColumns=True)
    points = line.withColumn("number", F.last("number", ignorenulls=True).over(
        Window.orderBy("point", F.col("slot").asc_nulls_first()))).where("slot IS NOT NULL AND number IS NOT NULL")
    missed = shares.join(points.select("number").distinct(), "number", "left_anti").select(
        (F.lit(slots) + F.col("number")).alias("slot"), "number")
    own = Window.partitionBy("number")
    return points.select("slot", "number").unionByName(missed).select(
        "slot", "number", (F.row_number().over(own.orderBy("slot")) - 1).cast("long").alias("rank"),
        F.count("*").over(own).alias("n_slots"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = 3, slots: int = 65_536,
                seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Which words of which document stand in each slot of the mixture.

    One row per piece: ``(id, source, size, source_size, target, slot, repeat, n_words, place)``; ``size`` counts
    words between white space, ``repeat`` how often the source's documents had been used up before, and
    ``place`` tells rows apart.
    Documents of which nothing is taken have one row with a NULL ``slot`` and 0 words; so do NULL and
    empty texts. A NULL source is a source. Rows that repeat an id are documents of their own, and
    reruns agree. An empty table gives an empty mixture. Further columns play no part.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "document-sizes")
    id_, source = F.col(f"`{id_col}`"), F.col(f"`{source_col}`")
    # A key that is never NULL lets the NULL source take part in ordinary joins.
    docs.select(
        id_.alias("id"), source.alias("source"), F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("key"),
        F.coalesce(F.regexp_count(F.col(f"`{text_col}`"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), id_, F.col(f"`{text_col}`")).alias("shuffled"),
    ).write.parquet(path)
    sized = spark.read.parquet(path).withColumn("stretch", F.pmod("shuffled", F.lit(STRETCHES)))

    stretches = sized.groupBy("key", "stretch").agg(
        F.first("source").alias("source"), F.sum("size").alias("words"))
    per_source = stretches.groupBy("key").agg(F.first("source").alias("source"), F.sum("words").alias("source_size"))
    targets = source_targets(per_source, weights, max_repeats)
    plan = schedule(targets, slots)
    before = Window.partitionBy("key").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (stretches.select("key", "stretch", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
               .join(targets, "key").join(plan.select("number", "n_slots").distinct(), "number", "left"))
    # Rows of one source and stretch meet; a stretch is a small part of even the largest source.
    within = Window.partitionBy("key", "stretch").orderBy("shuffled", "id")
    placed = (sized.withColumn("start", F.coalesce(F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("place", F.struct("stretch", F.row_number().over(within)))
              .join(offsets, ["key", "stretch"])
              .withColumn("start", F.col("start") + F.col("offset")).withColumn("takes", F.floor("target")))
    copies = placed.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("repeat")).selectExpr(
        "*", "repeat * source_size + start AS first", "least(repeat * source_size + start + size, takes) AS end")
    # Block r of a source's line goes from word floor(r * takes / n_slots) to the next block's first word.
    block = "((({}) + 1) * n_slots - 1) div takes"
    pieces = (
        copies.where("repeat = 0 OR first < end")
        .withColumn("rank", F.expr(f"explode_outer(if(first < end, sequence({block.format('first')}, {block.format('end - 1')}), NULL))"))
        .withColumn("n_words", F.expr("if(rank IS NULL, 0, least(end, ((rank + 1) * takes) div n_slots)"
                                      " - greatest(first, (rank * takes) div n_slots))"))
    )
    return pieces.join(plan.select("number", "rank", "slot"), ["number", "rank"], "left").select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", "slot", "repeat",
        "n_words", "place")


def words_taken(pieces: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """How many words of each document the pieces of a mixture take, repeats counted, and in which slots.

    ``first_slot`` is NULL and ``n_slots`` 0 where nothing is taken.
    """
    return pieces.groupBy(source_col, "place", id_col, "size", "source_size", "target").agg(
        F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot"), F.count("slot").alias("n_slots")).select(
        id_col, "size", "source_size", "target", "taken", "first_slot", "n_slots")


def mixed_documents(docs: DataFrame, slots: int = 65_536, seed: int = 0, id_col: str = "doc_id", source_col: str = "source",
                    **mix) -> DataFrame:
    """The mixture as whole documents in the order of its schedule: each row as often as its words are taken, rounded.

    Partition ``i`` holds the ``i``-th stretch of the schedule, in order. As the slots of a source take equally
    many words, partitions are about equally large, and each is mixed by the weights. A copy of a document
    stands at the first slot that takes words of it. Rows that repeat an id are repeated equally often.
    Documents without words, which weigh nothing, stay once and are spread over the slots.
    """
    pieces = mix_sources(docs, slots=slots, seed=seed, id_col=id_col, source_col=source_col, **mix)
    repeats = (pieces.groupBy(source_col, "place", id_col, "repeat", "size").agg(F.sum("n_words").alias("taken"), F.min("slot").alias("slot"))
               .groupBy(id_col, "repeat").agg(F.sum("taken").alias("taken"), F.sum("size").alias("size"), F.min("slot").alias("slot")))
    taken = repeats.groupBy(id_col).agg(
        (F.sum("taken") / F.nullif(F.sum(F.when(F.col("repeat") == 0, F.col("size"))), F.lit(0))).alias("times"),
        F.array_sort(F.collect_list("slot")).alias("starts"))  # one for each repeat of the source
    # Longer than any column's name, so these clash with none.
    key, at = ("_".join([name, *docs.columns]) for name in ("key", "at"))
    anywhere = F.array(F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(slots)))
    wanted = taken.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias(key), F.when(
        F.col("times").isNull(), anywhere).otherwise(F.slice("starts", F.lit(1), F.round("times").cast("int"))).alias(at))
    columns, partitions = [F.col(f"`{c}`") for c in docs.columns], int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (docs.withColumn(key, F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit("")))
              .join(wanted.where(F.size(f"`{at}`") > 0), key).select(f"`{key}`", *columns, F.explode(f"`{at}`").alias(at)))
    stretch = F.least(F.floor(F.col(f"`{at}`") * partitions / slots), F.lit(partitions - 1)).cast("int")
    return placed.repartitionById(partitions, stretch).sortWithinPartitions(f"`{at}`", f"`{key}`").select(*columns)


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mixture with the weights 5, 2 and 1 takes, for planning a training run."""
    return words_taken(mix_sources(read_table(spark, tables_dir, "documents")))
