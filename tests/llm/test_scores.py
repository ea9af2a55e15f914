"""Toxicity and quality: fitted on invented labelled texts, scored on held-out ones."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from sluice.llm import quality, toxicity
from tests.llm.rows import ODD, documents, prose


def labelled(spark, poor):
    rows = [(i, poor(i) if i % 4 == 0 else prose(i), "s") for i in range(400)]
    labels = [(i, int(i % 4 == 0)) for i in range(400)]
    return documents(spark, rows), spark.createDataFrame(labels, "doc_id long, y int")


def insult(i):
    """An invented insult between ordinary words."""
    words = prose(i).split()
    words.insert(i % 50, ["blarghead", "snotfink"][i % 8 // 4])
    return " ".join(words)


def test_maximal_segments_match_brute_force():
    r = random.Random(1)
    for _ in range(300):
        values = [r.choice([-1.0, -1.0, -1.0, 2.5, 1.5]) for _ in range(r.randint(1, 12))]
        got = toxicity.maximal_segments([(i, v) for i, v in enumerate(values) if v > 0], 1.0)

        def split(a, b):  # the best segment first, then the same on either side of it
            spans = [(sum(values[i:j]), -(j - i), i, j) for i, j in itertools.combinations(range(a, b + 1), 2)]
            best = max(spans, default=(0,))
            if best[0] <= 0:
                return []
            return [*split(a, best[2]), (best[2], best[3], best[0]), *split(best[3], b)]

        assert sorted(s for *_, s in got) == sorted(s for *_, s in split(0, len(values)))


def test_toxic_documents_are_found_and_clean_ones_left_alone(spark):
    docs, labels = labelled(spark, insult)
    model = toxicity.fit_toxicity(docs.where("doc_id < 300"), labels, label_col="y")
    scored = toxicity.score_toxicity(docs, model).join(labels, "doc_id").where("doc_id >= 300")
    assert scored.where((F.col("score") >= 0.5) != (F.col("y") == 1)).count() == 0
    kept = toxicity.without_toxic(docs.where("doc_id >= 300"), model)
    assert kept.columns == docs.columns and kept.where("doc_id % 4 = 0").count() == 0 and kept.count() == 75


def test_quality_ranks_held_out_documents(spark):
    docs, labels = labelled(spark, lambda i: "### ".join(prose(i).upper().split()))
    labels = labels.withColumn("y", 1 - F.col("y"))
    model = quality.fit_quality(docs.where("doc_id < 300"), labels, label_col="y")
    scored = quality.score_quality(docs, model).join(labels, "doc_id").where("doc_id >= 300")
    assert scored.where((F.col("score") >= 0.7) != (F.col("y") == 1)).count() == 0


def test_quality_learns_from_every_label(spark):
    """Few poor documents among many good ones, which any choice by the ids' hashes would leave out."""
    ids = spark.range(21_000).withColumnRenamed("id", "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").toPandas().doc_id
    last = {int(i) for i in ids[-300:]}
    rows = [(i, "NO! " * (i % 9 + 3) if i in last else prose(i % 500, 12), "s") for i in range(21_000)]
    labels = spark.createDataFrame([(i, int(i not in last)) for i in range(21_000)], "doc_id long, y int")
    docs = documents(spark, rows)
    model = quality.fit_quality(docs, labels, label_col="y")
    poor = quality.score_quality(docs, model).where("score < 0.7")
    assert {r.doc_id for r in poor.collect()} == last


def test_quality_weights_minimise_the_loss_of_all_pairs(spark):
    rows = [(i, prose(i, 20 + i % 30).upper() if i % 3 == 0 else prose(i), "s") for i in range(90)]
    y = np.array([int(i % 3 > 0) if i % 5 else i % 2 for i in range(90)])  # some labels contradict the texts
    model = quality.fit_quality(documents(spark, rows), spark.createDataFrame(
        [(i, int(v)) for i, v in enumerate(y)], "doc_id long, y int"), label_col="y", steps=60)
    seen = quality._above(np.array([quality.text_features(t) for _, t, _ in rows]), model.edges)
    gaps = (seen[y == 1][:, None] - seen[y == 0][None]).reshape(-1, seen.shape[1])

    def loss(w):
        return np.log1p(np.exp(-gaps @ w)).mean() + 1e-3 / 2 * w @ w

    best = np.zeros(seen.shape[1])
    for _ in range(30):  # Newton's method on the pairs themselves
        wrong = 1 / (1 + np.exp(gaps @ best))
        bend = (gaps.T * (wrong * (1 - wrong))) @ gaps / len(gaps) + 1e-3 * np.eye(len(best))
        best = best - np.linalg.solve(bend, 1e-3 * best - gaps.T @ wrong / len(gaps))
    assert loss(best) <= loss(model.weights) < loss(best) + 0.01 < loss(0 * best) / 2


def test_odd_rows_and_missing_labels(spark):
    odd, none = documents(spark, ODD), spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for fit, score in ((toxicity.fit_toxicity, toxicity.score_toxicity), (quality.fit_quality, quality.score_quality)):
        rows = score(odd, fit(odd, none)).collect()
        assert len(rows) == len(ODD) and all(0 <= r["score"] <= 1 for r in rows)
        assert score(odd.limit(0), fit(odd.limit(0), none)).count() == 0
