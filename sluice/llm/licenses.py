"""Find licence notices in texts with a generalised suffix automaton of licence words.

The templates (short phrases and whole notices) are read into one suffix automaton. A text is then
streamed through it once: at every word the automaton gives the *matching statistic*, the length of
the longest run of words ending there that occurs in any template. Phrases are reported wherever
they stand in full. For notices, runs of at least ``min_run`` words are chained, in template order
and with small gaps, into spans; a notice counts as present when its chain covers at least
``min_cover`` of its words, so edited or re-wrapped notices are still found.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from sluice.llm.texts import alnum_words, map_texts
from sluice.sources.tables import read_table

#: Phrases that name a licence, with the licence's label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices as they stand in source files and on pages, with the licence's label.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
           "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
           "copies of the Software, and to permit persons to whom the Software is furnished to do so",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met: Redistributions of source code must retain the above copyright "
           "notice, this list of conditions and the following disclaimer",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "apache": "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
              "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
              "software distributed under the License is distributed on an \"AS IS\" BASIS",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
           "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
           "option) any later version",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
           "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
}


class LicenceAutomaton:
    """Suffix automaton of several word sequences; each state knows where its runs end in each template."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str]):
        self.templates = [(label, alnum_words(text), True) for text, label in phrases.items()]
        self.templates += [(label, alnum_words(text), False) for label, text in notices.items()]
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]
        for t, (_, words, _) in enumerate(self.templates):
            last = 0
            for at, word in enumerate(words):
                last = self._add(last, self.ids.setdefault(word, len(self.ids)))
                self.ends[last].setdefault(t, at)
        order = sorted(range(1, len(self.link)), key=lambda v: -self.length[v])
        for v in order:
            for t, at in self.ends[v].items():
                known = self.ends[self.link[v]]
                known[t] = min(known.get(t, at), at)
        self.phrases: list[list[int]] = [[] for _ in self.link]
        for v in reversed(order):
            own = [t for t, at in self.ends[v].items() if self.templates[t][2] and at + 1 == len(self.templates[t][1])
                   and self.length[self.link[v]] < at + 1 <= self.length[v]]
            self.phrases[v] = self.phrases[self.link[v]] + own

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.link) - 1

    def _split(self, p: int, c: int) -> int:
        """The state of exactly the run of ``p`` followed by ``c``, split off from a longer one if needed."""
        q = self.next[p][c]
        if self.length[q] == self.length[p] + 1:
            return q
        short = self._state(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = short
        while p != -1 and self.next[p].get(c) == q:
            self.next[p][c] = short
            p = self.link[p]
        return short

    def _add(self, last: int, c: int) -> int:
        if c in self.next[last]:
            return self._split(last, c)
        new = self._state(self.length[last] + 1, 0, {})
        while last != -1 and c not in self.next[last]:
            self.next[last][c] = new
            last = self.link[last]
        if last != -1:
            self.link[new] = self._split(last, c)
        return new

    def matching_statistics(self, ids: list[int]) -> list[tuple[int, int]]:
        """(state, run length) after each word."""
        out, state, run = [], 0, 0
        for c in ids:
            while state and c not in self.next[state]:
                state = self.link[state]
                run = self.length[state]
            if c in self.next[state]:
                state, run = self.next[state][c], run + 1
            out.append((state, run))
        return out

    def scan(self, words: list[bytes], min_run: int, max_gap: int) -> tuple[list[tuple[int, int]], list[tuple]]:
        """Phrases as (first word, template), and chained notice spans as (first word, end, template, share covered)."""
        ids = np.fromiter(map(self.ids.get, words, repeat(-1)), np.int64, len(words))
        known = np.flatnonzero(ids >= 0)
        found, runs = [], defaultdict(list)
        for part in np.split(known, np.flatnonzero(np.diff(known) > 1) + 1):
            if len(part) < 2:
                continue
            stats = self.matching_statistics(ids[part].tolist())
            for i, (state, run) in enumerate(stats):
                end = int(part[i])
                found += [(end - len(self.templates[t][1]) + 1, t) for t in self.phrases[state]
                          if len(self.templates[t][1]) <= run]
                if run >= min_run and (i + 1 == len(stats) or stats[i + 1][1] <= run):
                    for t, at in self.ends[state].items():
                        if not self.templates[t][2]:
                            runs[t].append((end - run + 1, end + 1, at - run + 1, at + 1))
        return found, [span for t, own in runs.items() for span in self._chain(t, own, max_gap)]

    def _chain(self, template: int, runs: list[tuple], max_gap: int) -> list[tuple]:
        """Join runs that follow each other in text and template; overlapping words count once."""
        size, spans = len(self.templates[template][1]), []
        for first, end, t_first, t_end in runs:
            if spans:
                s = spans[-1]
                if t_end > s[2] and first - s[1] <= max_gap and t_first - s[2] <= max_gap:
                    s[3] += t_end - max(t_first, s[2])
                    s[1], s[2] = end, t_end
                    continue
            spans.append([first, end, t_end, t_end - t_first])
        return [(first, end, template, covered / size) for first, end, _, covered in spans]


def scan_licences(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                  min_run: int = 5, max_gap: int = 12, min_cover: float = 0.5, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: ``n_words``, the places of phrases and the covered notice spans.

    ``phrase_hits`` is an array of (first_word, label), ``notices`` one of (first_word, end_word,
    label, cover), both in text order; words count from 0. A NULL or empty text has no words and
    empty arrays. Repeated rows give repeated results; columns besides the two named play no part.
    """
    phrases = PHRASES if phrases is None else phrases
    notices = NOTICES if notices is None else notices

    def start():
        automaton = LicenceAutomaton(phrases, notices)
        label = [t[0] for t in automaton.templates]

        def work(ids, texts):
            for doc, text in zip(ids, texts):
                words = alnum_words(text)
                found, spans = automaton.scan(words, min_run, max_gap)
                yield {"id": doc, "n_words": len(words),
                       "phrase_hits": [{"first_word": a, "label": label[t]} for a, t in sorted(found)],
                       "notices": [{"first_word": a, "end_word": b, "label": label[t], "cover": c}
                                   for a, b, t, c in sorted(spans) if c >= min_cover]}
        return work

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (f"id {id_type}, n_words long, phrase_hits array<struct<first_word:long,label:string>>, "
              "notices array<struct<first_word:long,end_word:long,label:string,cover:double>>")
    return map_texts(docs, start, schema, id_col, text_col).withColumnRenamed("id", id_col)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licences each document names or quotes, so that a corpus can be limited to permitted ones.

    ``score`` is the share of the best-covered template: 1 for a phrase in full, 0 for none.
    """
    scanned = scan_licences(read_table(spark, tables_dir, "documents"))
    return scanned.selectExpr(
        "doc_id", "n_words", "cast(size(phrase_hits) as bigint) AS n_base",
        "array_min(phrase_hits.first_word) AS first_word", "array_max(phrase_hits.first_word) AS last_word",
        "array_join(array_sort(array_distinct(phrase_hits.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(concat(phrase_hits.label, notices.label))), ',') AS labels",
        "greatest(if(size(phrase_hits) > 0, 1D, 0D), coalesce(array_max(notices.cover), 0D)) AS score",
        "notices",
    )
