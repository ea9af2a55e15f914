"""A trie of conversations by their opening turns: what is shared, by how many, and what sharing it saves.

Every distinct run of first turns is a node. It is named by a 128-bit hash: the hashes of its turns, each taken with
its place, combined by exclusive or. So a node's parent is named by taking the last turn's hash out again, and a
conversation's own node by combining all of its turns.

Subtree totals come from parallel tree contraction. Each phase first *compresses*: nodes with one child form chains,
which pointer doubling skips in a logarithmic number of joins. It then *rakes*: all leaves are final, add their totals to
their parents and go. As every node left had two children, a phase at least halves the tree, however deep it
is. The skipped chains are then expanded again, last phase first: a node's total is that of its chain's end and
what lies between. No join pairs a node's children, and sums over children are combined before they are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.skew import own_shuffle
from sluice.session import work_dir

#: Conversation ids are listed in text by stretches of so many numbers before a node's list is hashed.
IDS_TOGETHER = 4096

Keep = Callable[[DataFrame, str], DataFrame]


def _keeper(df: DataFrame, name: str) -> Keep:
    """Writes tables to a new shared folder and reads them back, so that lost executors cost one step."""
    spark, folder = df.sparkSession, work_dir(df.sparkSession, name)

    def keep(table: DataFrame, step: str) -> DataFrame:
        table.write.parquet(f"{folder}/{step}")
        return spark.read.parquet(f"{folder}/{step}")
    return keep


# --------------------------------------------------------------------------- subtree totals


def _skip_chains(links: DataFrame, sums: Sequence[str], keep: Keep, phase: int) -> DataFrame:
    """Lead every link to the end of its chain by doubling: ``next`` becomes the first node that isn't in a chain."""
    done, step = None, 0
    open_links = links
    while True:
        reached = links.select(F.col("node").alias("_node"), F.col("next").alias("_next"), F.col("steps").alias("_steps"),
                               *[F.col(s).alias(f"_{s}") for s in sums])
        joined = open_links.join(reached, F.col("next") == F.col("_node"), "left")
        moved = keep(joined.select(
            "node", "parent", F.coalesce("_next", "next").alias("next"), (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"),
            *[(F.col(s) + F.coalesce(f"_{s}", F.lit(0))).alias(s) for s in sums], *[f"up_{s}" for s in sums],
            F.col("_node").isNull().alias("ended")), f"phase={phase}-links={step}")
        ended = moved.where("ended").drop("ended")
        done = ended if done is None else done.unionByName(ended)
        open_links, step = moved.where("NOT ended").drop("ended"), step + 1
        if open_links.isEmpty():
            return done
        links = open_links.unionByName(done)


def subtree_totals(nodes: DataFrame, values: Sequence[str]) -> DataFrame:
    """For each node the sums of ``values`` over itself and everything below it.

    ``nodes`` has a unique ``node``, its ``parent`` (NULL for roots) and whole-number values that aren't NULL. Every parent
    must be a node. Several roots are fine; so is an empty table.
    """
    keep = _keeper(nodes, "tree-contraction")
    # `up_x` is what a node's parent gets besides the node's own total: the sums of skipped chains.
    alive = nodes.select("node", "parent", *values, *[F.lit(0).cast("long").alias(f"up_{v}") for v in values])
    finals, chains, phase = [], [], 0
    while True:
        children = alive.where("parent IS NOT NULL").groupBy(F.col("parent").alias("_of")).agg(
            F.count("*").alias("children"), F.max("node").alias("child"), *[F.sum(f"up_{v}").alias(f"child_{v}") for v in values])
        state = keep(alive.join(children, F.col("node") == F.col("_of"), "left").drop("_of"), f"phase={phase}-state")
        rest = state.where("children IS NULL OR children > 1").select("node", "parent", "children", *values, *[f"up_{v}" for v in values])
        links = state.where("children = 1").select(
            "node", "parent", F.col("child").alias("next"), F.lit(1).cast("long").alias("steps"),
            *[(F.col(v) + F.col(f"child_{v}")).alias(v) for v in values], *[f"up_{v}" for v in values])
        if not links.isEmpty():
            skipped = _skip_chains(links, values, keep, phase)
            chains.append((phase, skipped))
            # The end of a chain takes the place of its top, which made the most steps.
            tops = skipped.groupBy(F.col("next").alias("_end")).agg(F.max_by(
                F.struct("parent", *[(F.col(v) + F.col(f"up_{v}")).alias(v) for v in values]), "steps").alias("_top"))
            moved = F.col("_end").isNotNull()
            rest = rest.join(tops, F.col("node") == F.col("_end"), "left").select(
                "node", F.when(moved, F.col("_top.parent")).otherwise(F.col("parent")).alias("parent"), "children", *values,
                *[F.when(moved, F.col(f"_top.{v}")).otherwise(F.col(f"up_{v}")).alias(f"up_{v}") for v in values])
        rest = keep(rest, f"phase={phase}-rest")
        leaves, inner = rest.where("children IS NULL"), rest.where("children IS NOT NULL").drop("children")
        finals.append((phase, leaves.select("node", *values)))
        if inner.isEmpty():
            break
        given = leaves.where("parent IS NOT NULL").groupBy(F.col("parent").alias("_of")).agg(
            *[F.sum(F.col(v) + F.col(f"up_{v}")).alias(f"given_{v}") for v in values])
        alive = inner.join(given, F.col("node") == F.col("_of"), "left").select(
            "node", "parent", *[(F.col(v) + F.coalesce(f"given_{v}", F.lit(0))).alias(v) for v in values], *[f"up_{v}" for v in values])
        phase += 1

    known = None
    skipped_in = dict(chains)
    for at, final in reversed(finals):
        known = final if known is None else known.unionByName(final)
        if at in skipped_in:
            ends = known.select(F.col("node").alias("_end"), *[F.col(v).alias(f"_{v}") for v in values])
            expanded = skipped_in[at].join(ends, F.col("next") == F.col("_end")).select(
                "node", *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values])
            known = known.unionByName(keep(expanded, f"phase={at}-expanded"))
    return known


# --------------------------------------------------------------------------- conversations


def _named(first: Column, second: Column) -> Column:
    return F.struct(first.alias("x"), second.alias("y"))


def _prefixes(turns: DataFrame, keep: Keep) -> DataFrame:
    """Per turn: the node that it completes, that node's parent, its depth and the text's length.

    Turns are sorted by range, so a very long conversation is spread over many tasks. Its parts number and hash
    their turns on their own, and then take up where the parts before them ended.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("c1"), F.xxhash64(F.lit(2), text, role).alias("c2"),
        F.char_length(text).cast("long").alias("chars"))
    order, parts = ["conv_id", "turn", "c1", "c2"], int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = keep(content.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()), "ordered-turns")

    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    in_part = Window.partitionBy("conv_id", "part").orderBy(F.asc_nulls_first("turn"), "c1", "c2")
    counts = dealt.groupBy("conv_id", "part").agg(F.count("*").alias("n")).select(
        "conv_id", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    placed = dealt.withColumn("at", F.row_number().over(in_part)).join(counts, ["conv_id", "part"]).withColumn(
        "depth", F.col("at") + F.col("earlier")).select(
        "conv_id", "part", "depth", "chars", F.xxhash64("depth", "c1", "c2").alias("h1"), F.xxhash64("c2", "depth", "c1").alias("h2"))
    placed = keep(placed, "placed-turns")

    sums = placed.groupBy("conv_id", "part").agg(F.bit_xor("h1").alias("s1"), F.bit_xor("h2").alias("s2")).select(
        "conv_id", "part", *[F.coalesce(F.bit_xor(s).over(before), F.lit(0)).alias(s) for s in ("s1", "s2")])
    so_far = Window.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    upto = placed.withColumns({f"p{i}": F.bit_xor(f"h{i}").over(so_far) for i in (1, 2)}).join(sums, ["conv_id", "part"])
    k1, k2 = F.col("p1").bitwiseXOR(F.col("s1")), F.col("p2").bitwiseXOR(F.col("s2"))
    return upto.select("conv_id", "depth", "chars", "h1", "h2", _named(k1, k2).alias("node"),
                       _named(k1.bitwiseXOR(F.col("h1")), k2.bitwiseXOR(F.col("h2"))).alias("parent"))


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node of its stretches of ids, which come in order; only one digest is open at a time."""
    node, digest, done = None, None, []
    for batch in batches:
        for x, y, ids in zip(*[batch.column(c).to_pylist() for c in ("x", "y", "ids")]):
            if (x, y) == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (x, y), hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield pa.record_batch([pa.array(c) for c in zip(*done)], ["x", "y", "ends_sha256"])
            done = []
    if node:
        yield pa.record_batch([pa.array([v]) for v in (*node, digest.hexdigest())], ["x", "y", "ends_sha256"])


def _ends(whole: DataFrame) -> DataFrame:
    """For each node at which conversations end: the SHA-256 of their ids, ascending and joined by commas."""
    stretches = whole.groupBy("x", "y", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("stretch")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))
    digests = stretches.repartition("x", "y").sortWithinPartitions("x", "y", "stretch").select("x", "y", "ids").mapInArrow(
        _hash_ids, "x long, y long, ends_sha256 string")
    return digests.select(_named(F.col("x"), F.col("y")).alias("_node"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct run of first turns, from the empty one (depth 0, the root) on.

    ``turns`` has a whole-number ``conv_id``, ``turn``, ``role`` and ``text``; other columns play no part. Turns are
    taken by number, NULL first; those with the same number in a fixed order of their content. NULL roles and texts
    are empty. Rows without a conversation are left out, repeated rows are further turns. ``conversations`` may name
    more ids in ``conv_id``, for those without turns. Without any conversation there are no rows.

    ``conv_id`` is the node's smallest member: the conversations that begin with it. ``parent_conv_id`` is the parent's.
    ``n_convs`` counts members, ``n_children`` children and ``n_leaves`` childless nodes in the subtree. ``saved_tokens`` sums over
    the subtree the characters of each last turn that its members but one need not store. ``ends_sha256`` is a digest of
    the ids of the conversations that end here.
    """
    keep = _keeper(turns, "prefix-trie")
    prefixes = keep(_prefixes(turns, keep), "prefixes")
    known = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    ids = known.where("conv_id IS NOT NULL").distinct()
    whole = prefixes.groupBy("conv_id").agg(F.bit_xor("h1").alias("x"), F.bit_xor("h2").alias("y"))
    whole = ids.join(whole, "conv_id", "left").select("conv_id", F.coalesce("x", F.lit(0)).alias("x"), F.coalesce("y", F.lit(0)).alias("y"))

    nothing = _named(F.lit(0).cast("long"), F.lit(0).cast("long"))
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        nothing.alias("node"), F.lit(None).cast("struct<x:long,y:long>").alias("parent"), "conv_id", F.lit(0).cast("long").alias("depth"),
        "n_convs", F.lit(0).cast("long").alias("saved_tokens"))
    nodes = prefixes.groupBy("node").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").cast("long").alias("depth"),
        F.count("*").alias("n_convs"), ((F.count("*") - 1) * F.max("chars")).alias("saved_tokens"))
    nodes = nodes.unionByName(root)
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("_node")).agg(F.count("*").alias("n_children"))
    nodes = keep(nodes.join(children, F.col("node") == F.col("_node"), "left").drop("_node").na.fill(0, ["n_children"]), "nodes")

    totals = subtree_totals(nodes.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"), "saved_tokens"),
                            ["n_leaves", "saved_tokens"])
    parents = own_shuffle(nodes.where("n_children > 0").select(F.col("node").alias("_parent"), F.col("conv_id").alias("parent_conv_id")))
    return (
        nodes.drop("saved_tokens").join(totals, "node")
        .join(_ends(whole), F.col("node") == F.col("_node"), "left")
        .join(parents, F.col("parent") == F.col("_parent"), "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )
