"""Finds credentials in texts: all rules scanned by one automaton in one pass."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.automaton import Automaton, compile_patterns
from cumulus.llm.common import id_and_text, read_documents, text_bytes


@dataclass(frozen=True)
class Rule:
    """A kind of secret.

    `pattern` takes what belongs together, greedily from the left, and the
    length of its last group (or of all) must then be `least` or more.
    `scanned` is the same with the length written into it.
    """

    kind: str
    pattern: bytes
    least: int
    scanned: bytes


_ASSIGN = rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
BASE_RULES = (
    Rule("assign", _ASSIGN + rb"([A-Za-z0-9+/_.=-]+)", 8, _ASSIGN + rb"[A-Za-z0-9+/_.=-]{8,}"),
    Rule("access", rb"AKIA[A-Z0-9]+", 16, rb"AKIA[A-Z0-9]{12,}"),
    Rule("hex", rb"[0-9a-f]+", 32, rb"[0-9a-f]{32,}"),
)


def fixed(kind: str, pattern: bytes) -> Rule:
    """A rule without a length to check."""
    return Rule(kind, pattern, 0, pattern)


RULES = BASE_RULES + (
    fixed("private_key", rb"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
SPANS = "array<struct<kind: string, start: long, end: long>>"


def live_regions(data: bytes, step: list[list[int]], accepting: int, patterns: tuple[int, ...]) -> list[tuple[int, int, int]]:
    """(start, end, rule bits) of stretches in which some rule matches.

    A stretch is bounded by bytes at which no match of any rule is under
    way, so it can be looked at on its own.
    """
    found, state, rest, hit = [], 0, 0, 0
    for i, byte in enumerate(data):
        state = step[state][byte]
        if not state:
            if hit:
                found.append((rest, i, hit))
                hit = 0
            rest = i
        elif state >= accepting:
            hit |= patterns[state - accepting]
    if hit:
        found.append((rest, len(data), hit))
    return found


def secret_spans(data: bytes, rules: tuple[Rule, ...], step: list[list[int]], automaton: Automaton) -> list[dict]:
    """Spans of a text in code points, by start and then in the order of the rules."""
    spans = []
    for start, end, hit in live_regions(data, step, automaton.accepting, automaton.patterns):
        for i, rule in enumerate(rules):
            if hit >> i & 1:  # a rule ended here; its bounds follow within the stretch
                for m in re.finditer(rule.pattern, data[start:end]):
                    if len(m[m.re.groups]) >= rule.least:
                        spans.append((start + m.start(), i, start + m.end()))
    out, at, chars = [], 0, 0
    for start, i, end in sorted(spans):
        chars, at = chars + len(data[at:start].decode(errors="replace")), start
        out.append({"kind": rules[i].kind, "start": chars, "end": chars + end - start})  # secrets are ASCII
    return out


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, spans): every secret in every text, with its kind and position in code points.

    Per kind, matches are leftmost and do not overlap; one that is too short
    is dropped. Null and empty texts have no spans. Every row gives a row,
    repeated and null doc_ids too; an empty table gives an empty table.
    Other columns are not read.
    """
    automaton = compile_patterns([r.scanned for r in rules])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = automaton.next_state.tolist()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [secret_spans(t, rules, step, automaton) for t in text_bytes(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])

    return id_and_text(docs).mapInArrow(scan, f"doc_id long, spans {SPANS}")


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(kind: str) -> Column:
    """How many of the spans are of a kind."""
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def secrets_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: secrets of each base kind, a digest of those, and all spans as text."""
    found = find_secrets(read_documents(spark, source_dir))
    kinds = [r.kind for r in BASE_RULES]
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    counts = [count_of(k).alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
