"""Walking a parent-pointer hierarchy (a category tree) by path doubling.

Every node starts with the step to its parent. Each round then appends, to each unfinished walk, the
walk of the node it has reached, so walks double in length: a chain of 1,000 nodes needs 10 rounds. A walk
ends at a node with no parent (a root) or at a parent id that does not exist (a dangling parent: the last
existing node is the root). Walks that run into a cycle never end. Once a round ends no walk, only those are
left; they go on until they have surely been round their cycle. Every round is one join and is written to
the checkpoint folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import checkpoint_dir


def walk_to_root(nodes: DataFrame, id_col: str, parent_col: str, name_col: str, sep: str = " > ") -> DataFrame:
    """For every node: ``root_id``, ``depth`` (steps taken), ``path`` (trimmed names from the
    root down, joined by ``sep``), ``dangling_parent`` and ``ancestors`` (the node and every
    node reached, root included). Nodes on or below a cycle get NULL root, depth and path."""
    checkpoint_dir(nodes.sparkSession)
    info = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"), F.trim(F.col(name_col)).alias("name"))
    parents = info.select(F.col("id").alias("far")).distinct()
    found = F.col("far").isNotNull()
    # `far` is the node reached; `steps`, `names` and `walked` cover the walk up to it, without it.
    state = info.join(parents, info["parent"] == parents["far"], "left").select(
        "id", F.coalesce("far", "id").alias("far"), found.cast("int").alias("steps"),
        F.when(found, F.col("name")).alias("names"), F.when(found, F.array("id")).otherwise(F.array().cast(f"array<{info.schema['id'].dataType.simpleString()}>")).alias("walked"),
        (~found).alias("done"), (~found & F.col("parent").isNotNull()).alias("dangling"),
    ).checkpoint()
    open_walks, length = state.where(~F.col("done")).count(), 1
    while open_walks:
        reached = state.select(F.col("id").alias("_id"), *[F.col(c).alias(f"_{c}") for c in
                                                           ("far", "steps", "names", "walked", "done", "dangling")])
        longer = state.where(~F.col("done")).join(reached, F.col("far") == F.col("_id")).select(
            "id", F.col("_far").alias("far"), (F.col("steps") + F.col("_steps")).alias("steps"),
            F.concat_ws(sep, "_names", "names").alias("names"),
            F.array_union("walked", "_walked").alias("walked"), F.col("_done").alias("done"),
            F.col("_dangling").alias("dangling"))
        state = state.where("done").unionByName(longer).checkpoint()
        before, open_walks, length = open_walks, state.where(~F.col("done")).count(), 2 * length
        if open_walks == before and length >= open_walks:
            break  # only walks on cycles are left, and each has seen all the nodes it can reach
    root_name = info.select(F.col("id").alias("_id"), F.col("name").alias("_name"))
    ended = F.col("done")
    return state.join(root_name, F.col("far") == F.col("_id")).select(
        "id", F.when(ended, F.col("far")).alias("root_id"), F.when(ended, F.col("steps")).cast("int").alias("depth"),
        F.when(ended, F.concat_ws(sep, "_name", "names")).alias("path"), (ended & F.col("dangling")).alias("dangling_parent"),
        F.array_union("walked", F.array("far")).alias("ancestors"))
