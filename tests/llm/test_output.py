"""Nearest vectors, source mixing and token output."""

import glob
import os
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from sluice.llm import mixing, topk, training_order
from tests.llm.rows import ODD, documents, prose


def test_top_inner_products_match_brute_force(spark):
    r = np.random.default_rng(5)
    x = r.integers(-3, 4, (400, 8))  # small numbers give many ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(None, [1] * 8), (900, None), (901, []), (902, [1, None])]
    vectors = spark.createDataFrame(rows, "id long, vector array<long>").repartition(3)
    got = sorted(map(tuple, topk.top_inner_products(vectors.where("id < 20"), vectors, 5, group_values=60).collect()))
    expected = []
    for q in range(20):
        scores = sorted((-int(x[i] @ x[q]), i) for i in range(400) if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert got == expected
    assert topk.top_inner_products(vectors.limit(0), vectors, 5).count() == 0


def test_queries_stop_before_the_ends_of_the_lists():
    r = np.random.default_rng(6)
    x = np.floor(256 * r.normal(0, 0.125, (3000, 64))).astype(np.int64)
    x[:900] = x[0]  # a large group of copies
    x[900] = 0
    asked = x[850:950]
    found = topk.SortedLists(x).search(asked, 6, np.full(100, -np.inf))
    for q, (rows, scores, _) in zip(asked, found):
        assert sorted(scores)[-6:] == sorted(x @ q)[-6:] and (scores == x[rows] @ q).all()
    # The copies and the zero vector tie with too many rows to stop; nearly all others do.
    assert np.mean([share < 1 for *_, share in found[51:]]) > 0.9
    lower, upper = topk.SortedLists(x).bounds(asked.astype(float), 1500)
    assert (lower <= x @ asked.T).all() and (upper >= x @ asked.T).all()


def test_search_leaves_out_values_that_are_no_numbers(spark, tmp_path):
    rows = [(i, [float(i % 7), 1.0], "x") for i in range(60)] + [(100, [float("nan"), 1.0], "x"), (150, [float("inf"), 1.0], "x"),
                                                                 (200, None, "x"), (250, [None, 1.0], "x")]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = topk.nearest_embeddings(spark, str(tmp_path)).collect()
    assert sorted({r["query_id"] for r in got}) == [0, 50] and len(got) == 10 and all(r["vec_id"] < 60 for r in got)


def test_mixture_reaches_its_targets(spark):
    rows = [(i, prose(i, 20 + i % 30), ["a", "b", None][min(i % 10, 2)] if i % 10 < 9 else "tiny") for i in range(300)]
    docs = documents(spark, rows)
    taken = mixing.words_taken(mixing.mix_sources(docs, slots=500)).collect()
    again = mixing.words_taken(mixing.mix_sources(docs.repartition(5), slots=500)).collect()
    assert sorted(map(str, taken)) == sorted(map(str, again)) and len(taken) == 300
    source, sums = {i: s for i, _, s in rows}, defaultdict(int)
    for r in taken:
        assert r["size"] == len(rows[r["doc_id"]][1].split()) and r["taken"] <= 3 * r["size"]
        sums[source[r["doc_id"]], r["target"], r["source_size"]] += r["taken"]
    assert len(sums) == 4 and all(abs(n - target) <= 1 and target <= 3 * size for (_, target, size), n in sums.items())
    assert abs(sum(target for _, target, _ in sums) - sum(size for *_, size in sums)) < 1e-6


def test_slots_take_the_words_of_their_source_in_turn(spark, monkeypatch):
    """Word by word: each slot of the schedule takes the next block of its source's endless line of documents."""
    rows = [(i, prose(i, 5 + i % 17), "abc"[i % 7 % 3]) for i in range(90)]
    docs = documents(spark, rows)
    order = [r["doc_id"] for r in docs.orderBy(F.pmod(F.xxhash64(F.lit(0), "doc_id", "text"), F.lit(mixing.STRETCHES)),
                                               F.xxhash64(F.lit(0), "doc_id", "text")).select("doc_id").collect()]
    sizes = {source: sum(len(t.split()) for _, t, s in rows if s == source) for source in "abc"}
    targets = mixing.source_targets(spark.createDataFrame([(s, s, n) for s, n in sizes.items()], "key string, source string, source_size long"))
    target = {r["key"]: r["target"] for r in targets.collect()}
    results = []
    for step in (mixing.GOLDEN, 0.4142135623730951):
        monkeypatch.setattr(mixing, "GOLDEN", step)
        slots = ["abc"[r["number"] - 1] for r in mixing.schedule(targets, 40).orderBy("slot").collect()]
        taken, first = Counter(), {}
        for source in "abc":
            line = [i for i in order if rows[i][2] == source for _ in rows[i][1].split()]
            own = [slot for slot, s in enumerate(slots) if s == source]
            takes = int(target[source])
            for rank, slot in enumerate(own):
                for word in range(rank * takes // len(own), (rank + 1) * takes // len(own)):
                    taken[line[word % len(line)]] += 1
                    first.setdefault(line[word % len(line)], slot)
        got = {r["doc_id"]: (r["taken"], r["first_slot"]) for r in mixing.words_taken(mixing.mix_sources(docs, slots=40)).collect()}
        assert got == {i: (taken[i], first.get(i)) for i in range(90)}
        results.append(got)
    assert results[0] != results[1]


def test_mixing_keeps_repeated_rows_and_any_column(spark):
    docs = spark.createDataFrame([(1, "", "a", "x", 1), (1, "", "a", "x", 1), (2, "one two", "a", "y", 2)],
                                 "doc_id long, text string, source string, _id string, _times int")
    assert mixing.words_taken(mixing.mix_sources(docs)).count() == 3
    assert {r["_id"] for r in mixing.mixed_documents(docs).collect()} == {"x", "y"}


def test_mixed_documents_stand_in_the_order_of_the_schedule(spark):
    docs = documents(spark, [(i, prose(i, 10 + i % 5), "abc"[i % 7 % 3]) for i in range(900)] + [(1000, "", "a")])
    taken = {r["doc_id"]: r for r in mixing.words_taken(mixing.mix_sources(docs)).collect()}
    parts = [[r["doc_id"] for r in part] for part in mixing.mixed_documents(docs).rdd.glom().collect()]
    copies = Counter(i for part in parts for i in part)
    assert copies == Counter({i: int(r["taken"] / r["size"] + 0.5) if r["size"] else 1 for i, r in taken.items()})
    once = [taken[i]["first_slot"] for part in parts for i in part if copies[i] == 1 and i < 1000]
    assert once == sorted(once)
    share = [sum(i % 7 % 3 == 0 for i in part) / len(part) for part in parts]
    assert len(parts) > 1 and max(share) - min(share) < 0.15


def test_every_stretch_of_the_schedule_is_mixed(spark):
    targets = spark.createDataFrame([(1, 500.0), (2, 300.0), (3, 200.0), (4, 0.001)], "number int, target double")
    slots = [r["number"] for r in mixing.schedule(targets, 1000).orderBy("slot").collect()]
    assert slots.count(4) == 1
    for at in range(0, 1000, 100):
        part = slots[at:at + 100]
        assert abs(part.count(1) - 50) <= 3 and abs(part.count(2) - 30) <= 3


def test_mixing_odd_rows(spark):
    odd = documents(spark, ODD)
    assert mixing.mix_sources(odd.limit(0)).count() == 0
    mixed = mixing.mixed_documents(odd)
    assert mixed.columns == odd.columns and mixed.where("doc_id = 1").count() == 1


def test_permutation():
    for n in (1, 2, 3, 10, 1000, 4097):
        slots = training_order.permute(np.arange(n), n, key=3)
        assert sorted(slots) == list(range(n))
    assert (slots != training_order.permute(np.arange(n), n, key=4)).any()


def test_token_output_round_trip(spark, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], training_order.RANKS_FILE), "rb") as f:
        ranks = f.read()
    rows = [(i, prose(i, 5 * i), "s") for i in range(40)] + [(100, None, None), (101, "", "s"), (102, "\n\0 İ", "s")]
    index = training_order.write_training_order(documents(spark, rows).repartition(3), str(tmp_path / "out"), ranks, length=32,
                                                per_shard=20).collect()
    assert sorted(r["slot"] for r in index) == list(range(len(index)))
    parts = defaultdict(list)
    for r in index:
        (name,) = glob.glob(str(tmp_path / f"out/shard={r['shard']}/part-*"))
        with open(name, "rb") as f:
            record = training_order.read_records(f.read(), 32, r["byte_offset"] // 66)[0]
        for p in r["pieces"]:
            parts[p["id"]].append((p["first"], record[p["at"]:p["at"] + p["n"]].tolist()))
    encoding = training_order.encoding(ranks)
    for doc, text, _ in rows:
        ids = [t for _, piece in sorted(parts[doc]) for t in piece]
        assert ids[-1] == 50256 and encoding.decode(ids[:-1]) == (text or "")
