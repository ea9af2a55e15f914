"""Toxic passages by maximum-scoring segment search over word log-odds.

1. **Word scores.** From labelled documents, each word gets the log-odds of standing in a toxic
   rather than a clean document. A Dirichlet prior, taken from the word's share of *all* documents
   of the corpus, keeps rare words near zero; only words whose log-odds are significant count.
   Every other word costs ``gap_cost``, so chance hits far apart do not add up.
2. **Passages.** One linear scan per text finds all maximal-scoring word segments (Ruzzo and Tompa).
3. **Calibration.** The best segment of ``n`` random words of clean text follows an extreme-value
   distribution: ``P(score >= s) = 1 - exp(-k n exp(-lambda s))``. ``lambda`` is solved from the
   word scores' distribution in clean text. This makes passages of short and long texts comparable.
   With the labelled toxic share as prior odds it gives the document's probability of being toxic.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.texts import alnum_words, keep_texts, map_texts
from sluice.sources.tables import read_table


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of the significant words, and what calibrates a segment's score."""

    scores: dict[bytes, float]
    gap_cost: float
    rate: float
    prior: float
    k: float = 0.1

    def segments(self, words: list[bytes]) -> list[tuple[int, int, float, float]]:
        """Maximal segments of a text as (first word, end word, score, chance)."""
        scored = [(i, s) for i, s in enumerate(map(self.scores.get, words)) if s is not None]
        return [(a, b, s, self.chance(s, len(words))) for a, b, s in maximal_segments(scored, self.gap_cost)]

    def chance(self, score: float, n_words: int) -> float:
        """Probability that clean text of ``n_words`` holds a segment of this score or more."""
        return -math.expm1(-self.k * n_words * math.exp(-self.rate * score))

    def probability(self, segments: list[tuple[int, int, float, float]]) -> float:
        """Probability that a text with these segments is toxic."""
        return self.prior / (self.prior + (1 - self.prior) * min((s[3] for s in segments), default=1.0))


def maximal_segments(scored: list[tuple[int, float]], gap_cost: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (first word, end word, score), in linear time.

    ``scored`` lists (word position, positive score); each word between them costs ``gap_cost``.
    """
    total, before = 0.0, 0
    stack: list[tuple[int, int, float, float, int]] = []  # first, end, sum before it, sum after it, next to look at
    for at, score in scored:
        total -= gap_cost * (at - before)
        before = at + 1
        first, end, left = at, at + 1, total
        total += score
        right = total
        j = len(stack) - 1
        while j >= 0:
            if stack[j][2] >= left:
                j = stack[j][4]
            elif stack[j][3] >= right:
                break
            else:
                first, left, j = stack[j][0], stack[j][2], stack[j][4]
                while stack and stack[-1][0] >= first:
                    stack.pop()
        stack.append((first, end, left, right, j))
    return [(first, end, right - left) for first, end, left, right, _ in stack]


def _count_words(docs: DataFrame, only: set[bytes] | None, groups: int) -> DataFrame:
    """Documents per word: ``(word, n0, .., n<groups-1>)`` by the value of column ``x``; one row per word and task batch."""
    counts = ", ".join(f"n{g} long" for g in range(groups))

    def start():
        def work(ids, texts, group):
            found: dict[bytes, list[int]] = {}
            for text, g in zip(texts, group):
                words = set(alnum_words(text))
                for w in words if only is None else words & only:
                    found.setdefault(w, [0] * groups)[g] += 1
            for w, n in found.items():
                yield {"word": w, **{f"n{g}": n[g] for g in range(groups)}}
        return work

    return map_texts(docs, start, f"word binary, {counts}", "id", "text", ("x",)).groupBy("word").agg(
        *[F.sum(f"n{g}").alias(f"n{g}") for g in range(groups)])


def _count_contexts(docs: DataFrame, only: set[bytes]) -> DataFrame:
    """Different pairs of neighbours that each word stands between: ``(word, n)``."""

    def start():
        def work(ids, texts):
            for text in texts:
                words = [b"", *alnum_words(text), b""]
                for i in [i for i, w in enumerate(words) if w in only]:
                    yield {"word": words[i], "context": words[i - 1] + b" " + words[i + 1]}
        return work

    return map_texts(docs, start, "word binary, context binary", "id", "text").distinct().groupBy("word").agg(
        F.count("*").alias("n"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, min_docs: int = 3,
                 significance: float = 2.5, gap_cost: float = 0.1, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic") -> ToxicityModel:
    """Fit word scores on at most ``max_labelled`` labelled documents, chosen by a hash of their id.

    The bound keeps the labelled ids, and the words of their texts, small enough for every machine; the
    words' prior shares are counted over every document. Labels that are NULL are left out; with
    no toxic or no clean document the model scores every word 0. Repeated ids count once.
    """
    sample = (labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
              .agg(F.max(F.col(label_col).cast("int")).alias("x"))
              .orderBy(F.xxhash64("id"), "id").limit(max_labelled))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labelled = texts.join(F.broadcast(sample), "id")
    sizes = {r["x"]: r["n"] for r in sample.groupBy("x").agg(F.count("*").alias("n")).collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    prior = min(max(toxic / max(clean + toxic, 1), 0.01), 0.49)
    if not clean or not toxic:
        return ToxicityModel({}, gap_cost, 1.0, prior)
    # A word as common among toxic documents as elsewhere can't score; this leaves few enough to collect.
    seen = {bytes(r["word"]): (r["n0"], r["n1"]) for r in _count_words(labelled, None, 2)
            .where((F.col("n1") >= min_docs) & (F.col("n1") / toxic > 2 * F.col("n0") / clean)).toLocalIterator()}
    corpus = {bytes(r["word"]): r["n0"] for r in _count_words(texts.withColumn("x", F.lit(0)), set(seen), 1).collect()}
    # In copies of one toxic text every word looks toxic, but it always stands between the same neighbours.
    contexts = {bytes(r["word"]): r["n"] for r in _count_contexts(labelled.where("x = 1"), set(seen)).collect()}
    n_docs = texts.count()
    scores, shares = {}, []
    for word, (n0, n1) in seen.items():
        if contexts.get(word, 0) < max(min_docs, n1 / 2):
            continue
        alpha = toxic * corpus.get(word, 0) / max(n_docs, 1) + 1e-3
        odds = [math.log((n + alpha) / max(size + toxic - n - alpha, 0.5)) for n, size in ((n1, toxic), (n0, clean))]
        gain = odds[0] - odds[1]
        if gain / math.sqrt(1 / (n1 + alpha) + 1 / (n0 + alpha)) >= significance:
            scores[word] = gain
            shares.append(((n0 + 0.5) / (clean + 1) / 100, gain))  # of a clean text's words, at about 100 to a text
    return ToxicityModel(scores, gap_cost, _rate(shares, gap_cost), prior)


def _rate(shares: list[tuple[float, float]], gap_cost: float) -> float:
    """The positive root of ``sum(share * exp(rate * score)) = 1`` over the words of clean text."""
    rest = 1 - min(sum(p for p, _ in shares), 0.99)
    low, high = 0.0, 20.0
    for _ in range(60):
        mid = (low + high) / 2
        if rest * math.exp(-mid * gap_cost) + sum(p * math.exp(min(mid * s, 500)) for p, s in shares) < 1:
            low = mid
        else:
            high = mid
    return max(low, 0.05)


def score_toxicity(docs: DataFrame, model: ToxicityModel, max_chance: float = 0.05, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: ``score`` (probability of being toxic) and its significant ``passages``.

    ``passages`` is an array of (first_word, end_word, score, chance) in text order, where ``chance``
    is at most ``max_chance``. A NULL or empty text has no passages and the score of a text without
    evidence. Repeated rows give repeated results; columns besides the two named play no part.
    """

    def start():
        def work(ids, texts):
            for doc, text in zip(ids, texts):
                found = model.segments(alnum_words(text))
                yield {"id": doc, "score": model.probability(found),
                       "passages": [dict(zip(("first_word", "end_word", "score", "chance"), f)) for f in found
                                    if f[3] <= max_chance]}
        return work

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (f"id {id_type}, score double, "
              "passages array<struct<first_word:long,end_word:long,score:double,chance:double>>")
    return map_texts(docs, start, schema, id_col, text_col).withColumnRenamed("id", id_col)


def without_toxic(docs: DataFrame, model: ToxicityModel, cut: float = 0.5, text_col: str = "text") -> DataFrame:
    """The documents whose probability of being toxic is below ``cut``, unchanged."""
    return keep_texts(docs, lambda: lambda texts: (model.probability(model.segments(alnum_words(t))) < cut for t in texts),
                      text_col)


def held_out_share(id_col: str, parts: int, part: int) -> Column:
    """Whether a row is in the given part of ``parts``, dealt by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == part, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from four fifths of the labels; the rest is held out for testing."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = fit_toxicity(docs, labels.where(~held_out_share("doc_id", 5, 0)))
    return score_toxicity(docs, model).select(
        "doc_id", held_out_share("doc_id", 5, 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
