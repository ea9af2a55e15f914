"""Find personal data by anchor expansion.

An Aho-Corasick automaton finds every anchor of a text in one pass: at-signs, address schemes, starts of
numbers, and words that announce an identifier. A small deterministic parser per kind then expands
the anchor to the boundaries of the e-mail address, network address, card, phone or account around
it and validates what it found. Text without anchors is never looked at twice.

Spans of one kind never overlap: matching goes on after the end of the last match of that kind, whether
or not that match was valid.
"""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import DataFrame, SparkSession

from sluice.llm.texts import lower_ascii, map_texts
from sluice.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("address", "account")
KINDS = BASE_KINDS + ADDED_KINDS

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: ``scheme://user[:password]@host``: an address that carries an account.
USER_ADDRESS = re.compile(r"://[^\s/@\"'<>]+@[A-Za-z0-9.-]+[A-Za-z0-9]")
#: What may stand between a word that announces an identifier and the identifier itself.
ACCOUNT = re.compile(r"[\"']?[ ]?[=:][ ]?[\"']?([A-Za-z0-9_+/.-]{8,})")
ACCESS_KEY = re.compile(r"AKIA[0-9A-Z]{16}(?![0-9A-Za-z])")
#: Words that announce an identifier.
CUES = ("password", "passwd", "pwd", "secret", "token", "api_key", "apikey", "access_key", "iban", "account", "ssn")
SCHEME = frozenset("abcdefghijklmnopqrstuvwxyz0123456789+.-")
DIGITS = "0123456789"


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    found.add_word("@", ("email", 1))
    found.add_word("://", ("address", 3))
    found.add_word("akia", ("key", 4))
    for cue in CUES:
        found.add_word(cue, ("account", len(cue)))
    for a in DIGITS:
        found.add_word(f"{a}.", ("ip", 2))
        found.add_word(f"+{a}", ("phone", 2))
        for b in DIGITS:
            for sep in ("", " ", "-"):
                found.add_word(a + sep + b, ("card", 2 + len(sep)))
    found.make_automaton()
    return found


def _small_parts(address: str) -> bool:
    return all(len(p) <= 3 and int(p) <= 255 for p in (x.lstrip("0") or "0" for x in address.split(".")))


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """(kind's place in KINDS, start, end) of every span, in code points, in text order."""
    spans: list[tuple[int, int, int]] = []
    done = dict.fromkeys((*KINDS, "key"), 0)
    for last, (kind, size) in automaton.iter(lower_ascii(text)):
        at = last - size + 1
        if at < done[kind]:
            continue
        if kind == "card":
            m = CARD.match(text, at)
            done[kind] = m.end()
            digits = m.group().replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append((at, 2, m.end()))
        elif kind == "email":
            start = at
            while start > done[kind] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at)):
                done[kind] = m.end()
                spans.append((start, 0, m.end()))
        elif kind == "ip":
            start = at
            while start > done[kind] and text[start - 1] in DIGITS:
                start -= 1
            if m := IP.match(text, start):
                done[kind] = m.end()
                if _small_parts(m.group()):
                    spans.append((start, 1, m.end()))
        elif kind == "phone":
            if m := PHONE.match(text, at):
                done[kind] = m.end()
                if 10 <= sum(c in DIGITS for c in m.group()) <= 15:
                    spans.append((at, 3, m.end()))
        elif kind == "address":
            start = at
            while start > done[kind] and text[start - 1].lower() in SCHEME:
                start -= 1
            if start < at and (m := USER_ADDRESS.match(text, at)):
                done[kind] = m.end()
                spans.append((start, 4, m.end()))
        elif kind == "key":
            if m := ACCESS_KEY.match(text, at):
                done[kind] = m.end()
                spans.append((at, 5, m.end()))
        elif (m := ACCOUNT.match(text, last + 1)) and any(c in DIGITS for c in m.group(1)):
            done[kind] = m.end()
            spans.append((m.start(1), 5, m.end()))
    spans.sort()
    return [(kind, start, end) for start, kind, end in spans]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with ``spans``: an array of (kind, start, end, value) in text order.

    Positions are code points, the end exclusive. A NULL or empty text has an empty array. Repeated
    rows give repeated results; columns besides the two named play no part.
    """

    def start():
        automaton = anchors()

        def work(ids, texts):
            for doc, text in zip(ids, texts):
                yield {"id": doc, "spans": [{"kind": KINDS[k], "start": a, "end": b, "value": text[a:b]}
                                            for k, a, b in find_spans(text, automaton)]}
        return work

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, start, f"id {id_type}, spans array<struct<kind:string,start:long,end:long,value:string>>",
                     id_col, text_col).withColumnRenamed("id", id_col)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data, so that it can be masked or the document left out."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    base = ", ".join(f"'{k}'" for k in BASE_KINDS)
    joined = "array_join(transform({}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"
    return found.selectExpr(
        "doc_id",
        *[f"cast(size(filter(spans, s -> s.kind = '{k}')) as bigint) AS n_{k}" for k in BASE_KINDS],
        f"sha2({joined.format(f'filter(spans, s -> s.kind IN ({base}))')}, 256) AS base_sha256",
        f"{joined.format('spans')} AS spans",
    )
