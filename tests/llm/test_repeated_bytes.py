"""Removal of repeated byte strings, and its run-length index, against brute force."""

from collections import Counter

import numpy as np
import pytest

from cumulus.llm.repeated_bytes import GROUP_BYTES, range_bits, remove_repeats, repeated_anchors
from cumulus.llm.run_index import build, repeated_spans
from llm.documents import ODD, documents


def covered(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Which bytes of each text lie in a string of `length` bytes that starts in two places or more."""
    starts, out = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1)), []
    for text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if starts[text[i:i + length]] > 1:
                gone[i:i + length] = True
        out.append(gone)
    return out


def test_index_finds_all_long_matches():
    rng = np.random.default_rng(5)
    for _ in range(150):
        pieces = [bytes(rng.integers(97, 97 + rng.integers(1, 5), rng.integers(1, 80), np.uint8)) for _ in range(5)]
        strings = [pieces[i][rng.integers(len(pieces[i])):] + pieces[j] for i, j in rng.integers(0, 5, (rng.integers(1, 9), 2))]
        length = int(rng.integers(3, 30))
        got = [np.zeros(len(s), bool) for s in strings]
        for string, start, end in zip(*repeated_spans(strings, length)):
            got[string][start:end] = True
        assert all(np.array_equal(a, b) for a, b in zip(got, covered(strings, length)))


def test_index_of_copies_has_few_runs():
    text = bytes(np.random.default_rng(6).integers(97, 123, 3000, np.uint8))
    assert len(build([text] * 20).symbols) < len(build([text]).symbols) + 20


@pytest.mark.parametrize("group_bytes", [GROUP_BYTES, 0])
def test_repeated_bytes_match_brute_force(spark, group_bytes):
    rng = np.random.default_rng(4)
    shared = bytes(rng.integers(97, 123, 900, np.uint8)).decode()
    period = shared[:130] * 4
    texts = ODD + [shared, "é" + shared[100:500], shared[300:499] + "!", "own " + shared[600:], "ab" * 300, period, shared[:40] + "?" + shared[41:]]
    texts += [shared[200:420] + str(i) * 90 for i in range(12)] + [shared[200:420] + "0" * 90]
    data = [(t or "").encode() for t in texts]
    rows = {r.doc_id: r for r in remove_repeats(documents(spark, texts), group_bytes).collect()}
    assert len(rows) == len(texts)
    for i, (text, gone) in enumerate(zip(data, covered(data, 200))):
        assert bytes(rows[i].kept) == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert (rows[i].n_bytes, rows[i].n_removed) == (len(text), gone.sum())
        assert rows[i].n_spans == np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1)


def test_repeated_rows_and_empty_tables(spark):
    text = "Made up for this test. " * 3 + "".join(map(str, range(200)))
    rows = remove_repeats(documents(spark, [(None, text), (7, text), (7, text), (7, "short")])).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in rows) == [(0, 0), (7, 0), (7, 0), (7, 5)]
    assert remove_repeats(documents(spark, [])).count() == 0


def test_more_ranges_find_the_same_anchors(spark):
    docs = documents(spark, ["".join(map(str, range(n, n + 300))) for n in range(0, 2000, 100)])
    found = repeated_anchors(docs, 8)
    assert any(found) and found == repeated_anchors(docs, 12)
    assert range_bits(10**9) == 11 and range_bits(10**14) == 21
