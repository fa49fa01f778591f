import random

import numpy as np
import pytest
import xxhash

from cumulus.llm.components import smallest_reachable
from cumulus.llm.simhash import anchors, near_duplicates, simhash_groups
from llm.documents import ODD, documents


def fingerprint(text):
    """SimHash of three-word shingles, bit by bit."""
    words = (text or "").encode().lower().split()
    shingles = [words[i:i + 3] for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_force(rows, bits=3):
    prints = {i: fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and group[a] < group[b]:
                    group[b], changed = group[a], True
    return {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def result(df):
    return {r.doc_id: (r.fingerprint, r.component_id) for r in df.collect()}


def near_copies(seed, n):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(n):
        words = rng.choices(vocabulary, k=300)
        for _ in range(rng.randrange(1, 6)):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(300)] = "changed"
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_match_all_pairs(spark):
    rows = near_copies(3, 60)
    want = brute_force(rows)
    assert len({g for _, g in want.values()}) < len({f for f, _ in want.values()})  # links between different fingerprints
    assert result(near_duplicates(documents(spark, rows))) == want


def test_odd_texts_and_thresholds(spark):
    rows = list(enumerate(ODD * 2 + ["One two", "one TWO", "one"]))
    for bits in (0, 3):
        assert result(near_duplicates(documents(spark, rows), max_bits=bits)) == brute_force(rows, bits)
    with pytest.raises(ValueError):
        near_duplicates(documents(spark, rows), max_bits=4)


def test_no_rows_missing_and_repeated_ids(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
    rows = near_duplicates(documents(spark, [(None, "a b c d"), (3, "a b c d"), (3, "a b c d")])).collect()
    assert [(r.doc_id, r.component_id) for r in rows] == [(3, 3), (3, 3)]


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_stored_tables(spark, tables, size):
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/{size}/documents.parquet").select("doc_id", "text").collect()]
    assert result(simhash_groups(spark, f"{tables}/{size}")) == brute_force(rows)


def test_values_one_bit_apart_share_an_anchor():
    values = np.random.default_rng(5).integers(0, 2**31, 300)
    index, words = anchors(np.concatenate([values] + [values ^ (1 << b) for b in range(31)]))
    met = [set() for _ in range(32 * 300)]
    for i, w in zip(index, words):
        met[i].add(w)
    assert all(met[i % 300] & met[i] for i in range(len(met)))
    assert max(map(len, met)) <= 16


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    edges = spark.createDataFrame(chain + star + [(5, 5)], "a long, b long")
    got = {r.node: r.component for r in smallest_reachable(edges).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]}
