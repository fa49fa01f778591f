"""Quality classifier and language model: held-out results and counts by hand."""

import math
import zlib
from collections import Counter

from pyspark.sql import functions as F

from cumulus.llm.language_model import BACKOFF, language_model_scores, score_texts
from cumulus.llm.quality import fit_quality, keep_good, quality_scores, score_quality, train
from llm.documents import ODD, documents


def test_quality_of_held_out_documents(spark, tables):
    scores = quality_scores(spark, f"{tables}/sf0.01").filter("held_out")
    rows = scores.join(spark.read.parquet(f"{tables}/sf0.01/labels.parquet"), "doc_id").collect()
    assert len(rows) > 50
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.95


def test_quality_of_odd_texts_and_tables(spark):
    network = train([b"good words here", b"%%% $$$ %%%"] * 20, [1, 0] * 20)
    rows = score_quality(documents(spark, ODD), network).collect()
    assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
    assert score_quality(documents(spark, []), network).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert keep_good(documents(spark, ODD), fit_quality(documents(spark, ODD), labels)).count() == len(ODD)


def test_language_model_counts(spark):
    texts = ODD[:8] + ["the cat sat", "The cat ran", "a dog sat", "the cat sat", "unseen words only"]
    scores, total = score_texts(documents(spark, texts), F.col("doc_id") < 12)
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = Counter(w for t in tokens[:12] for w in t)
    assert total == sum(counts.values())
    for r in scores.collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(own), sum(w in counts for w in own))
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert r.score < 0
    assert score_texts(documents(spark, []), F.lit(True))[0].count() == 0


class PlainTrigrams:
    """The language model with plain dictionaries; None ends a text, "<" stands before it."""

    def __init__(self, texts):
        self.counts = Counter(tuple(t[i - k:i + 1]) for t in (["<", *t] for t in texts) for i in range(1, len(t)) for k in range(min(i, 2) + 1))
        self.words = {k[0]: c for k, c in self.counts.items() if len(k) == 1} | {"<": len(texts)}
        seen = [c for w, c in self.words.items() if w != "<"]
        self.n, self.distinct = sum(seen), len(seen)
        self.discount = min(max(seen.count(1) / max(seen.count(1) + 2 * seen.count(2), 1), 0.1), 0.9)

    def probability(self, before, word):
        """Of `word` after the last one or two words `before`."""
        count = self.words.get(word, 0)
        p = (count - self.discount if count else self.discount * self.distinct) / self.n
        for k in range(1, len(before) + 1):
            state = tuple(before[-k:])
            seen = self.words.get(state[0], 0) if k == 1 else self.counts[state]
            p = (self.counts[*state, word] + BACKOFF[k - 1] * p) / (seen + BACKOFF[k - 1])
        return p

    def score(self, text):
        whole = ["<", *text]
        return sum(math.log10(self.probability(whole[max(0, i - 2):i], whole[i])) for i in range(1, len(whole)))


def test_scores_equal_those_of_a_plain_model(spark):
    """Repeated rows and documents without an id are learned and scored like others."""
    texts = [*ODD[:8], *["the cat sat on the mat", "The cat ran", "a dog sat on the mat"] * 3, "the the the the", "the cat sat on a dog", "never seen", None]
    rows = [(None if i == 9 else i % 17, t) for i, t in enumerate(texts)]
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    model = PlainTrigrams([t for (i, _), t in zip(rows, tokens) if i is not None and i < 12])
    for before in (["<"], [b"the"], [b"on", b"the"], ["<", b"the"], [b"never"], [b"mat", b"cat"]):
        assert math.isclose(sum(model.probability(before, w) for w in [*model.words, "unknown"] if w != "<"), 1.0)
    got = score_texts(documents(spark, rows), F.col("doc_id") < 12)[0].collect()
    assert sorted((r.doc_id if r.doc_id is not None else -1, round(r.score, 6)) for r in got) == sorted(
        (i if i is not None else -1, round(model.score(t), 6)) for (i, _), t in zip(rows, tokens))


def test_language_model_of_held_out_documents(spark, tables):
    """Longer contexts tell more about texts that were not learned."""
    row = language_model_scores(spark, f"{tables}/sf0.01").filter("held_out").agg(
        F.sum("score") / F.sum("n_tokens"), F.sum("base_score") / F.sum("n_tokens")).first()
    assert row[0] > -2.8 and row[0] > row[1] + 1
