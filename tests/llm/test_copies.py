"""Near duplicates, benchmark copies and repeated lines, against comparisons of all pairs."""

import random

import numpy as np
import pytest
import xxhash

from sluice.llm import decontamination, simhash
from tests.llm.rows import ODD, documents, prose


def edited(text, *places):
    return " ".join("changed" if i in places else w for i, w in enumerate(text.split()))


def test_fingerprint_by_definition():
    text = "The Cat sat on the mat and the cat sat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text, 3) % 2 ** 64 == expected
    assert simhash.fingerprint(" \n", 3) == 0
    assert simhash.fingerprint("One two", 3) % 2 ** 64 == xxhash.xxh64_intdigest("one two", 42)


def test_all_near_fingerprints_are_joined(spark):
    r = np.random.default_rng(2)
    values = {int(v) for v in r.integers(-2 ** 63, 2 ** 63 - 1, 60)}
    for v in list(values):
        for n in (1, 2, 3, 4):
            near = v % 2 ** 64
            for b in r.choice(64, n, replace=False):
                near ^= 1 << int(b)
            values.add(near - 2 ** 64 if near >= 2 ** 63 else near)
    got = {(p["a"], p["b"]) for p in simhash.near_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 3)
           .collect()}
    assert got == {(a, b) for a in values for b in values if a < b and ((a ^ b) % 2 ** 64).bit_count() <= 3}


def test_one_document_of_each_group_stays(spark):
    long = prose(1, 3000)
    docs = documents(spark, [(3, long, "s"), (2, edited(long, 700), "s"), (9, long, "s"), (5, prose(8), "s"), *ODD[:3]])
    groups = {r["doc_id"]: r["component_id"] for r in simhash.simhash_groups(docs).collect()}
    assert groups == {3: 2, 2: 2, 9: 2, 5: 5, None: 1, 1: 1, 2: groups[2]} and groups[2] in (1, 2)
    kept = simhash.one_of_each_group(documents(spark, [(3, long, "s"), (2, edited(long, 700), "s"), (5, prose(8), "s")]))
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 5] and kept.columns == docs.columns


def test_benchmark_copies(spark):
    item, other = prose(21, 40), prose(22, 30)
    benchmark = spark.createDataFrame([(7, item), (8, other), (9, None), (10, "too short")], "item_id long, text string")
    docs = documents(spark, [
        (1, f"{prose(30)} {item} {prose(31)}", "s"), (2, f"{prose(32)} {edited(item, 5, 17, 29)}", "s"), (3, prose(33, 500), "s"),
        (4, f"{other.upper()}. {item}", "s"), *ODD[:4]])
    found = {(r["doc_id"], r["item_id"]): r for r in decontamination.find_benchmark_copies(docs, benchmark).collect()}
    assert set(found) == {(1, 7), (2, 7), (4, 7), (4, 8)}
    assert found[1, 7]["score"] == 1 and (found[1, 7]["first_word"], found[1, 7]["end_word"]) == (60, 100)
    assert 0.8 < found[2, 7]["score"] < 1
    kept = decontamination.without_benchmark_copies(docs, benchmark)
    assert kept.count() == 5 and kept.where("doc_id IN (1, 2, 4) AND source = 's'").count() == 0
    assert decontamination.find_benchmark_copies(docs, benchmark.limit(0)).count() == 0
