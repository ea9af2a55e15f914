"""Aligned tokens against a plain comparison of all token pairs of each document."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

from sluice.llm.alignment import PairTable, align_tokenizers, document_token_alignment, hash_bucket
from tests.llm.rows import ODD, documents, prose

#: Joined characters, odd white space, a piece's own space mark and names of special tokens, made up for the test.
STRANGE = ["  two  spaces\n\n\ttab ", "naïve café \U0001f600 美玲", "▁mark", "<s> <|endoftext|> </s>", "ﬁ ² ـ\x00", "x", " ", "İlkay's 12,345.67"]


def byte_table():
    """The character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def spans(ids, spelled):
    at, found = 0, []
    for i in ids:
        found.append((i, at, at + len(spelled(i))))
        at += len(spelled(i))
    return found


def plainly(texts):
    """The results of each text, from every overlapping pair of tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    to_byte = byte_table()

    def spell_a(i):
        return bytes(to_byte[c] for c in first.id_to_token(i))

    def spell_b(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    aligned, held = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        whole = (" " + text).encode() if text else b""
        if b"".join(map(spell_a, a)) != whole or b"".join(map(spell_b, b)) != whole:
            a, b = [], []
        a, b = spans(a, spell_a), spans(b, spell_b)
        links = [(i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f)]
        groups = []
        for end in sorted({e for _, _, e in a} & {f for _, _, f in b}):
            start = groups[-1][0] if groups else 0
            sides = [",".join(str(i) for i, s, _ in side if start <= s < end) for side in (a, b)]
            groups.append((end, "|".join(sides)))
        aligned.append((len(a), len(b), links, ";".join(g for _, g in groups), len(groups)))
        held.update(set(links))
    highest = defaultdict(int)
    for (i, _), n in held.items():
        highest[i] = max(highest[i], n)
    return [(n_a, n_b, n_groups, len(links), sum(held[p] == highest[p[0]] for p in links), sum(held[p] for p in links), groups)
            for n_a, n_b, links, groups, n_groups in aligned]


@pytest.mark.parametrize("pairs_at_once", [4_000_000, 150])
def test_same_as_comparing_all_pairs(spark, pairs_at_once):
    rows = [*[r for r in ODD if len(r[1] or "") < 10_000], *[(20 + i, t, "a") for i, t in enumerate(STRANGE)],
            *[(40 + i, prose(i % 4, 40), "a") for i in range(8)]]
    got = align_tokenizers(documents(spark, rows), pairs_at_once=pairs_at_once).collect()
    expected = [(r[0], *result) for r, result in zip(rows, plainly([t or "" for _, t, _ in rows]))]
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    assert sum(r.n_a == 0 for r in got) < len(rows) / 2


def test_very_long_texts_and_empty_tables(spark):
    text = prose(5, 60_000)
    row = align_tokenizers(documents(spark, [(1, text, "a")])).first()
    assert row.n_groups <= min(row.n_a, row.n_b) and row.n_links >= max(row.n_a, row.n_b)
    assert row.groups.count(";") == row.n_groups - 1 and row.groups.count(",") == row.n_a + row.n_b - 2 * row.n_groups
    assert align_tokenizers(documents(spark, [])).count() == 0
    assert [r.count_sum for r in align_tokenizers(documents(spark, [(1, None, "a")])).collect()] == [0]


def test_perfect_hash_gives_each_pair_its_own_number():
    rng = np.random.default_rng(1)
    pairs = np.unique(rng.integers(0, 1 << 40, 30_000))
    parts = []
    for bucket in range(3):
        sizes, bits, ordered = hash_bucket(pairs[pairs % 3 == bucket])
        parts.append((bucket, sizes, bits, ordered))
    table = PairTable(3, parts)
    assert sorted(table.find(pairs)) == list(range(len(pairs)))
    others = np.setdiff1d(rng.integers(0, 1 << 40, 5_000), pairs)
    assert (table.find(others) == -1).all()
    assert (PairTable(3, []).counts_of(pairs) == 0).all()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_document_token_alignment(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = document_token_alignment(spark, path)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    rows = got.collect()
    assert len(rows) == len(texts) and all(r.groups_sha256 == "" or len(r.groups_sha256) == 64 for r in rows)
    short = {d: t for d, t in texts if t and len(t) < 300}
    digests = {r.doc_id: r.groups_sha256 for r in rows}
    for doc, result in zip(short, plainly(list(short.values()))):
        if sum(d == doc for d, _ in texts) == 1:
            assert digests[doc] == (hashlib.sha256(result[-1].encode()).hexdigest() if result[-1] else "")
