"""Phrases against plain counts of every word sequence."""

import re
from collections import Counter, defaultdict

import pytest

from cumulus.llm import phrases
from cumulus.llm.phrases import collocations
from llm.documents import ODD, documents


def plain_phrases(rows: list[tuple[str | None, str | None]], least: int, best: int = 2000, longest: int = 5) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        covered = {p[i:j] for p, c in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and c >= f[p[i:j]]}
        scored = []
        for p, a in candidates.items():
            if p not in covered:
                score, _, left, right = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, n, -score) for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("size, least", [("sf0.001", 5), ("odd", 5), ("sf0.01", 100)])
def test_stored_documents(spark, tables, size, least):
    docs = spark.read.parquet(f"{tables}/{size}/documents.parquet")
    want = plain_phrases([(r.lang, r.text) for r in docs.select("lang", "text").collect()], least)
    assert len(want) > 10
    assert sorted(map(tuple, collocations(docs, least=least).collect())) == want


def test_small_chunks_full_bitmap_and_odd_texts(spark, monkeypatch):
    """Results don't depend on how texts are cut up, nor on how full the bitmap is."""
    monkeypatch.setattr(phrases, "CHUNK_TOKENS", 20)
    monkeypatch.setattr(phrases, "LEAST_BITS", 6)
    monkeypatch.setattr(phrases, "MOST_BITS", 6)
    texts = [*ODD, *["New York city, NEW YORK state. a a a a a a\tb"] * 4, "\x1cnew york\x00 x", "new york?city\x0bnew york"]
    docs = documents(spark, texts).withColumnRenamed("source", "count")
    assert sorted(map(tuple, collocations(docs, least=3).collect())) == plain_phrases([("en", t) for t in texts], 3)
    assert sorted(map(tuple, collocations(docs, least=3, best=2).collect())) == plain_phrases([("en", t) for t in texts], 3, 2)
    assert collocations(documents(spark, [])).count() == 0
