import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cumulus.llm.line_dedup import dedup_lines, filter_size, line_dedup_digest
from cumulus.llm.seen_filter import SeenFilter, all_set, merge_parts, probes
from llm.documents import ODD, documents

WHITE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows):
    """{doc_id: (lines, dropped, kept text)} by the definition."""
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[line.strip(WHITE).translate(LOWER)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        keep = []
        for line in lines:
            key = line.strip(WHITE).translate(LOWER)
            if len(key) < 10 or len(holders[key]) < 2 or min(holders[key]) == i:
                keep.append(line)
        out[i] = len(lines), len(lines) - len(keep), "\n".join(keep)
    return out


def check(spark, rows):
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in dedup_lines(documents(spark, rows), filter_bits=1 << 20).collect()}
    assert got == brute_force(rows)


def test_repeats_within_and_across_documents(spark):
    check(spark, [(5, "A common line\nown text here\nA common line"), (2, "x\n  a COMMON line \nx"),
                  (9, "a common line\nshort\nshort"), (7, "short"), (8, "Ünique line\nünique line"), (11, "ünique line")])


def test_odd_texts(spark):
    check(spark, list(enumerate(ODD + ODD)))


def test_a_line_in_every_document_and_many_lines(spark):
    check(spark, [(i, "\n".join(f"line number {j}" for j in range(i, i + 40)) + "\nthe shared footer") for i in range(60)])


def test_full_filter_changes_nothing(spark):
    """With 8 bits every line is a suspect; the exact step alone decides."""
    rows = [(i, f"a line of its own {i}\nthe shared footer") for i in range(40)]
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in dedup_lines(documents(spark, rows), filter_bits=8).collect()}
    assert got == brute_force(rows)


def test_missing_ids_clashing_columns_and_no_rows(spark):
    docs = documents(spark, [(None, "the same long line"), (1, "the same long line"), (2, "the same long line"), (2, "the same long line")])
    docs = docs.withColumn("drop", F.lit(7)).withColumn("key", F.lit("k")).withColumn("n_lines", F.lit("old"))
    rows = dedup_lines(docs).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_dropped, r["drop"], r.key) for r in rows] == [(None, 0, 7, "k"), (1, 0, 7, "k"), (2, 1, 7, "k"), (2, 1, 7, "k")]
    assert dedup_lines(documents(spark, [])).count() == 0


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_digest_of_stored_tables(spark, tables, size):
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/{size}/documents.parquet").select("doc_id", "text").collect()]
    want = {i: (n, d, hashlib.sha256(t.encode()).hexdigest()) for i, (n, d, t) in brute_force(rows).items()}
    assert {r.doc_id: tuple(r)[1:] for r in line_dedup_digest(spark, f"{tables}/{size}").collect()} == want
    assert any(d for _, d, _ in want.values())


def test_merged_filters_miss_no_repeat():
    rng = np.random.default_rng(1)
    parts, seen = [], rng.integers(0, 2**63, 500).astype(np.uint64)
    for i in range(5):
        part = SeenFilter(1 << 16)
        part.add(np.concatenate([seen[i * 50:i * 50 + 100], rng.integers(0, 2**63, 50).astype(np.uint64)]))
        parts += part.parts()
    merged = [b.to_pylist()[0] for b in merge_parts(iter(parts))]
    twice = np.frombuffer(b"".join(m["twice"] for m in merged), np.uint8)
    assert all_set(twice, probes(seen[50:250], 1 << 16)).all()
    assert all_set(twice, probes(rng.integers(0, 2**63, 1000).astype(np.uint64), 1 << 16)).mean() < 0.02


def test_filter_that_fits_its_lines_suspects_few_unique_ones():
    bits, hashes = 1 << 20, np.random.default_rng(8).integers(0, 2**64, (1 << 20) // 8, np.uint64)
    parts = []
    for some in np.array_split(hashes, 16):  # as if sixteen tasks had read them
        seen = SeenFilter(bits)
        seen.add(some)
        parts += seen.parts()
    twice = np.zeros((bits // 8 // (1 << 16), 1 << 16), np.uint8)
    for batch in merge_parts(iter(parts)):
        for i, segment in zip(batch.column("segment").to_pylist(), batch.column("twice").to_pylist()):
            twice[i] = np.frombuffer(segment, np.uint8)
    assert all_set(twice.ravel(), probes(hashes, bits)).mean() < 0.05


def test_filter_grows_with_the_text():
    assert [filter_size(n) for n in (0, 2 * 10**9, 10**14)] == [1 << 27, 1 << 28, 1 << 30]
