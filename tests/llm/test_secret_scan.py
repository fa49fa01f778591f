import hashlib
import random
import re

import pytest

from cumulus.llm.automaton import compile_patterns
from cumulus.llm.secret_scan import RULES, find_secrets, secrets_digest
from llm.documents import ODD, documents

# All credentials in this file are made up for the tests.
PATTERNS = {
    "assign": (r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]+)", 32),
}


def brute_force(text):
    """Base spans by running each pattern over the whole text."""
    spans = []
    for order, (kind, (pattern, least)) in enumerate(PATTERNS.items()):
        spans += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if len(m[1]) >= least]
    return [s for _, _, s in sorted(spans)]


def base(row):
    return [f"{s['kind']}:{s['start']}:{s['end']}" for s in row.spans if s["kind"] in PATTERNS]


def pieces(seed, n):
    """Texts glued from fragments of secrets, so that matches touch, nest and fail."""
    rng = random.Random(seed)
    parts = ["token", "Secret", "api_key", "apikey", "passwd", "PASSWORD", "=", ":", " ", " ", '"', "'", "é", "AKIA", "AKIAABCDEF", "0123456789AB",
             "abcdef0123456789", "deadbeef", "x", "-", ".", "\n", "longvalue", "==", "🙂", "K"]
    return ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(n)]


def test_base_kinds_match_whole_text_search(spark):
    texts = ODD + pieces(7, 1500)
    got = {r.doc_id: base(r) for r in find_secrets(documents(spark, texts)).collect()}
    assert got == {i: brute_force(t) for i, t in enumerate(texts)}
    assert sum(map(len, got.values())) > 300


def test_further_kinds(spark):
    texts = ["é -----BEGIN RSA PRIVATE KEY-----", "-----BEGIN PUBLIC KEY-----"]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(documents(spark, texts)).collect()}
    assert got == {0: [("private_key", 2, 33)], 1: []}


def test_missing_ids_and_no_rows(spark):
    assert find_secrets(documents(spark, [])).count() == 0
    rows = find_secrets(documents(spark, [(None, "f" * 32), (1, "f" * 32), (1, "f" * 32)])).collect()
    assert [len(r.spans) for r in rows] == [1, 1, 1]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_digest_of_stored_tables(spark, tables, size):
    docs = spark.read.parquet(f"{tables}/{size}/documents.parquet").select("doc_id", "text").collect()
    want = {r.doc_id: hashlib.sha256(",".join(brute_force(r.text)).encode()).hexdigest() for r in docs}
    got = secrets_digest(spark, f"{tables}/{size}").collect()
    assert {r.doc_id: r.base_sha256 for r in got} == want
    assert sum(r.n_assign + r.n_hex for r in got) > 0


def test_automaton_is_minimal_and_rests():
    automaton = compile_patterns([rb"ab+c", rb"(?:x|ab)bc", rb"[^a-z]{2}"])
    assert len(automaton.next_state) == 12
    with pytest.raises(ValueError):
        compile_patterns([rb"a*?b"])
    assert len(compile_patterns([r.scanned for r in RULES]).next_state) < 10_000


def test_automaton_of_more_states_than_two_bytes_number():
    """Any of 2**16 combinations of the last sixteen letters can be under way."""
    automaton = compile_patterns([rb"a[ab]{16}c"])
    assert len(automaton.next_state) > 1 << 16
    state = 0
    for byte in b"a" + b"b" * 16 + b"c":
        state = automaton.next_state[state][byte]
    assert state >= automaton.accepting
