"""Top-k per group, global ranks, connected components and hierarchy walks against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sluice.operators.graph import connected_components
from sluice.operators.ranking import count_below, top_k_per_group
from sluice.operators.tree import walk_to_root


def test_top_k_with_ties_matches_rank(spark):
    rng = random.Random(3)
    rows = [(("hot" if i % 2 else f"g{i % 7}"), i, float(rng.randint(0, 40))) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, id int, v double")
    got = {(r.g, r.id): r.rank for r in top_k_per_group(df, ["g"], [F.col("v").desc()], 5, with_ties=True,
                                                           buckets=7).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        vals = [r for r in rows if r[0] == g]
        for r in vals:
            rank = 1 + sum(1 for x in vals if x[2] > r[2])
            if rank <= 5:
                expected[(g, r[1])] = rank
    assert got == expected


def test_top_k_exact_count(spark):
    df = spark.createDataFrame([("a", i) for i in range(500)] + [("b", 1)], "g string, id int")
    out = top_k_per_group(df, ["g"], [F.col("id")], 100, buckets=9)
    counts = {r.g: r["count"] for r in out.groupBy("g").count().collect()}
    assert counts == {"a": 100, "b": 1}
    assert sorted(r.id for r in out.where("g = 'a'").collect()) == list(range(100))


def test_count_below_is_exact(spark):
    rng = random.Random(5)
    vals = [rng.choice([None, *range(60)]) for _ in range(3000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v int")
    got = {r.id: r.below for r in count_below(df, "v", "below").collect()}
    present = [v for v in vals if v is not None]
    for i, v in enumerate(vals):
        assert got[i] == (None if v is None else sum(1 for x in present if x < v))
    desc = {r.id: r.above for r in count_below(df, "v", "above", descending=True).collect()}
    for i, v in enumerate(vals[:200]):
        assert desc[i] == (None if v is None else sum(1 for x in present if x > v))


def test_connected_components_against_union_find(spark):
    rng = random.Random(11)
    nodes = [f"n{i:03d}" for i in range(300)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(220)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expected = {n: min(g) for g in groups.values() for n in g}
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "id string"),
                               spark.createDataFrame(edges, "src string, dst string"))
    assert {r.id: r.component for r in got.collect()} == expected


def test_walk_to_root_roots_dangling_and_cycles(spark):
    rows = [(1, None, "Root"), (2, 1, " Child "), (3, 2, "Leaf"), (4, 999, "Orphan"), (5, 4, "Below orphan"),
            (6, 7, "Cyc A"), (7, 6, "Cyc B"), (8, 6, "Below cycle")]
    df = spark.createDataFrame(rows, "category_id bigint, parent_category_id bigint, category_name string")
    got = {r.id: r for r in walk_to_root(df, "category_id", "parent_category_id", "category_name").collect()}
    assert (got[3].root_id, got[3].depth, got[3].path, got[3].dangling_parent) == (1, 2, "Root > Child > Leaf", False)
    assert (got[1].root_id, got[1].depth, got[1].path) == (1, 0, "Root")
    assert (got[5].root_id, got[5].depth, got[5].dangling_parent) == (4, 1, True)
    assert got[6].root_id is None and got[6].path is None and got[6].dangling_parent is False
    assert got[8].root_id is None
    assert sorted(got[3].ancestors) == [1, 2, 3]
    assert sorted(got[8].ancestors) == [6, 7, 8]


def test_walk_to_root_doubles_its_steps_on_a_long_chain(spark, monkeypatch):
    from pyspark.sql import DataFrame

    rounds, checkpoint = [], DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda self, *a: rounds.append(1) or checkpoint(self, *a))
    ring = [(2000 + i, 2000 + (i + 1) % 40, "r") for i in range(40)]
    rows = [(i, i - 1 if i else None, f"n{i}") for i in range(1000)] + ring
    df = spark.createDataFrame(rows, "id int, parent int, name string")
    got = {r.id: r for r in walk_to_root(df, "id", "parent", "name", sep="/").collect()}
    assert len(rounds) <= 12
    assert all((got[i].root_id, got[i].depth) == (0, i) for i in range(1000))
    assert got[999].path == "/".join(f"n{i}" for i in range(1000)) and sorted(got[999].ancestors) == list(range(1000))
    assert got[2007].root_id is None and sorted(got[2007].ancestors) == [2000 + i for i in range(40)]
