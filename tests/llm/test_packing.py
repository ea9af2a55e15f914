"""Packing documents into sequences: whole pieces, certified counts, the same tokens as the tokenizer's own."""

import itertools
import os
import zlib

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from sluice.llm import packing
from sluice.llm.packing import best_fit_decreasing, cut_documents, fewest_sequences, pack_documents, place_pieces
from tests.llm.rows import ODD, documents, prose


def fewest_by_search(lengths, capacity):
    """The true minimum for a few lengths: try every way to fill sequences one after another."""
    best = [len(lengths)]

    def place(rest, rooms):
        if len(rooms) >= best[0]:
            return
        if not rest:
            best[0] = len(rooms)
            return
        for i in {r: i for i, r in enumerate(rooms) if r >= rest[0]}.values():
            place(rest[1:], [r - rest[0] if i == j else r for j, r in enumerate(rooms)])
        place(rest[1:], [*rooms, capacity - rest[0]])

    place(sorted(lengths, reverse=True), [])
    return best[0]


def test_bounds_never_exceed_the_true_minimum():
    rng = np.random.default_rng(3)
    certified = 0
    for _ in range(150):
        lengths = rng.integers(1, 21, rng.integers(1, 10))
        bins, places = best_fit_decreasing(lengths, 20)
        needed, true, bound = bins.max() + 1, fewest_by_search(lengths.tolist(), 20), fewest_sequences(lengths, 20)
        assert bound <= true <= needed
        certified += bound == true
        for b in range(needed):
            spans = sorted(zip(places[bins == b], lengths[bins == b]))
            assert [p for p, _ in spans] == [0, *itertools.accumulate(n for _, n in spans)][:-1] and sum(n for _, n in spans) <= 20
    assert certified > 130
    assert fewest_sequences(np.array([11] * 7), 20) == 7  # two never fit together, though little more than half full


def test_partitions_exchange_pieces(spark):
    rng = np.random.default_rng(4)
    lengths = [int(n) for n in rng.integers(1, 101, 3000)]
    rows = spark.createDataFrame(list(enumerate(lengths)), "row long, length long")
    alone = place_pieces(rows, 100, together=100, exchanges=0).select("sequence_id").distinct().count()
    placed = place_pieces(rows, 100, together=100)
    found = {r.row: (r.sequence_id, r.offset) for r in placed.collect()}
    needed, bound = len({s for s, _ in found.values()}), fewest_sequences(np.array(lengths), 100)
    assert bound <= needed < alone and needed <= 1.04 * bound
    filled = {}
    for row, (sequence, offset) in found.items():
        filled.setdefault(sequence, []).append((offset, lengths[row]))
    for spans in filled.values():
        assert [at for at, _ in sorted(spans)] == [0, *itertools.accumulate(n for _, n in sorted(spans))][:-1]
        assert sum(n for _, n in spans) <= 100
    again = place_pieces(rows.repartition(7), 100, together=100)
    assert {r.row: (r.sequence_id, r.offset) for r in again.collect()} == found


#: Unusual white space, joined characters and a special token's name, made up for the test.
STRANGE = "a\x1cb\x85c​　 d  \n\n\t é \U0001f468‍\U0001f469 ำ x<|endoftext|>y <|endoftext|  'ſ 'S 1²٣"


def test_documents_keep_their_tokens(spark):
    rows = [*ODD, (7, STRANGE, "a"), (8, prose(8, 1500), "a")]
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = {}
    for r in pack_documents(documents(spark, rows)).select("*", F.crc32("ids").alias("crc")).collect():
        assert r.length == len(r.ids) // 4 <= packing.CAPACITY and r.crc == zlib.crc32(r.ids)
        pieces.setdefault(r.doc_id, []).append((r.row, r.piece, r.start, bytes(r.ids)))
    for doc in {r[0] for r in rows}:
        texts = [t or "" for i, t, _ in rows if i == doc]
        ids = [*tokenizer.encode(texts[0], add_special_tokens=False).ids, 0]
        own = sorted(pieces[doc])
        assert np.frombuffer(b"".join(p[3] for p in own), "<u4").tolist() == ids * len(texts)
        assert all(len(p[3]) == 4 * packing.CAPACITY for p in own if p[1] > 0)
        assert all(p[2] == 0 for p in own if p[1] == 0)


def test_empty_table(spark):
    assert pack_documents(documents(spark, [])).count() == 0
    assert cut_documents(documents(spark, [])).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_document_packing(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = packing.document_packing(spark, path)
    assert got.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    rows = got.collect()
    documents_in = spark.read.parquet(f"{path}/documents.parquet").count()
    assert sum(r.piece == 0 for r in rows) == documents_in
    bound = fewest_sequences(np.array([r.length for r in rows]), packing.CAPACITY)
    assert bound <= len({r.sequence_id for r in rows}) <= bound + 1
