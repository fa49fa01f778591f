"""Lexical search against a plain ranking of all documents."""

import math
import re
from collections import Counter

import pytest

from cumulus.llm import lexical_search
from cumulus.llm.lexical_search import benchmark_search, search
from llm.documents import ODD, documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs: list[tuple[int, str | None]], items: dict[int, str | None], best: int = 20) -> list[tuple]:
    own = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs if terms(t)]
    n_docs, length = len(own), sum(n for _, _, n in own)
    df = Counter(t for _, c, _ in own for t in c)
    rows = []
    for item, text in items.items():
        scored = []
        for i, counts, n in own:
            m = 75 + 25 * n * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * counts[t] // (1000 * counts[t] + 12 * m))
                        for t in terms(text) if t in counts)
            if score:
                scored.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:best], 1)]
    return sorted(rows)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_benchmark_items(spark, tables, size):
    docs = spark.read.parquet(f"{tables}/{size}/documents.parquet").select("doc_id", "text").collect()
    items = {}
    for r in spark.read.parquet(f"{tables}/{size}/benchmark.parquet").collect():
        items[r.item_id] = max(items.get(r.item_id) or "", r.text or "")
    assert sorted(map(tuple, benchmark_search(spark, f"{tables}/{size}").collect())) == plain_ranking(docs, items)


def test_ties_odd_texts_and_many_shards(spark, monkeypatch):
    """Ties between copies, words repeated in a query, and blocks of one query each."""
    monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", 7)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 150)
    texts = [*ODD, *["red fox"] * 30, *[f"fox {'den ' * k}" for k in range(30)], "Red RED Ünï42"]
    items = {1: "red fox red", 2: "den", 3: None, 4: "absent", 5: "word ünï42 tab", 6: "Fox\x00den"}
    queries = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = search(documents(spark, texts).withColumnRenamed("lang", "score"), queries, 20)
    assert sorted(map(tuple, got.collect())) == plain_ranking(list(enumerate(texts)), items)
    assert search(documents(spark, []), queries).count() == 0
    assert search(documents(spark, texts), queries.limit(0)).count() == 0
