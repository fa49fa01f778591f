"""Personal data against a plain search of whole texts, and against data planted in made-up ones."""

import random
import re

import pytest

from cumulus.llm.pii import find_personal_data, personal_data_digest
from llm.documents import ODD, documents

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, match):
    digits = [int(d) for d in re.sub("[^0-9]", "", match)]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def strict_spans(text):
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern in KINDS.items()
            for m in re.finditer(pattern, text or "") if valid(kind, m[0])]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_strict_spans_of_stored_tables(spark, tables, size):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/{size}/documents.parquet").select("doc_id", "text").collect()}
    for row in personal_data_digest(spark, f"{tables}/{size}").collect():
        want = strict_spans(texts[row.doc_id])
        assert set(want) <= set(row.spans.split(",")) | {""}
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(want)


def planted(seed, n):
    """Made-up texts, each with one span: (text, the span if it is personal data that no strict pattern finds)."""
    rng = random.Random(seed)

    def digits(size):
        return "".join(rng.choices("123456789", k=size))

    def name():
        return "".join(rng.choices("abcdefghiklmnoprstuvw", k=7))

    hidden = [lambda: ("write to ", f"{name()} at {name()} dot org"), lambda: ("my mail: ", f"{name()} [at] {name()} [dot] com"),
              lambda: ("call me: ", f"({digits(3)}) {digits(3)}-{digits(4)}"), lambda: ("phone ", f"0{digits(2)} {digits(7)}"),
              lambda: ("her mobile is ", f"0049 {digits(3)} {digits(7)}"), lambda: ("login from host ", f"2001:db8:{digits(4)}::{digits(2)}")]
    strict = [lambda: ("mail ", f"{name()}@{name()}.com"), lambda: ("call ", f"+1 {digits(3)} {digits(3)} {digits(4)}"),
              lambda: ("server ", f"{rng.randrange(1, 200)}.{digits(2)}.{digits(2)}.{digits(2)}")]
    harmless = [lambda: ("we call on ", f"20{digits(2)}-0{digits(1)}-1{digits(1)}"), lambda: ("version ", f"{digits(3)}.{digits(4)}.{digits(3)}.{digits(4)}"),
                lambda: ("sum x", f"{digits(18)}y"), lambda: ("we met at noon ", "at the dot")]
    for _ in range(n):
        is_hidden, (lead, span) = (kind := rng.choice([hidden, hidden, strict, harmless])) is hidden, rng.choice(kind)()
        start = len(f"{(before := name())} é {lead}")
        yield f"{before} é {lead}{span} {name()}.", (start, start + len(span)) if is_hidden else None


def test_labelers_add_what_strict_patterns_miss(spark):
    rows = list(planted(3, 1200))
    found = {r.doc_id: {(s.start, s.end) for s in r.spans if not s.valid} for r in find_personal_data(documents(spark, [t for t, _ in rows])).collect()}
    want = {i: {span} if span else set() for i, (_, span) in enumerate(rows)}
    right = sum(len(found[i] & want[i]) for i in want)
    assert right >= 0.9 * sum(map(len, want.values()))
    assert right >= 0.9 * sum(map(len, found.values()))


def test_odd_rows(spark):
    assert find_personal_data(documents(spark, [])).count() == 0
    texts = [(None, "a@b.org"), (1, "a@b.org"), (1, "a@b.org"), (None, None), *((10 + i, t) for i, t in enumerate(ODD))]
    rows = find_personal_data(documents(spark, texts)).collect()
    assert len(rows) == len(texts) and sum(len(r.spans) for r in rows) == 3
