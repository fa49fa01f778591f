"""Subword encoding: the same ids as the tokenizers library, and back to text."""

import hashlib
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cumulus.llm.subwords import VOCABULARY, Subwords, decode_ids, encode_texts, subword_digest
from llm.documents import ODD, documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
LIBRARY, OWN = Tokenizer.from_file(PATH), Subwords(PATH)


def library_ids(text: str | None) -> list[int]:
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


def test_every_character_is_encoded_alike():
    texts = [f"a{chr(c)}b'{chr(c)}{chr(c)} 1" for c in range(0x110000) if not 0xD800 <= c < 0xE000 and (c < 0x3000 or c % 7 == 0)]
    for text, want in zip(texts, LIBRARY.encode_batch(texts, add_special_tokens=False)):
        assert OWN.encode(text).tolist() == want.ids, hex(ord(text[1]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["the", "ab", "a", "'LL", "'s", " ", "\n", "Σ", "é", "é", "7", "<|endoftext|>", "<|", "中", "🙂", "..."]), max_size=60))
def test_mixed_texts(parts):
    text = "".join(parts)
    ids = OWN.encode(text).tolist()
    assert ids == library_ids(text)
    assert OWN.decode(pa.array([ids, None], pa.list_(pa.int32()))).to_pylist() == [LIBRARY.decode(ids, skip_special_tokens=False), ""]


def test_odd_and_repeated_rows(spark):
    rows = [(i % 7 or None, t) for i, t in enumerate([*ODD, "ab" * 50_000, "same", "same"])]
    docs = documents(spark, rows).withColumnRenamed("lang", "ids")
    got = decode_ids(encode_texts(docs, PATH), PATH).collect()
    want = [(i, library_ids(t)) for i, t in rows]
    assert sorted(((r.doc_id or 0, r.ids) for r in got)) == sorted((i or 0, ids) for i, ids in want)
    assert all(r.decoded == LIBRARY.decode(r.ids, skip_special_tokens=False) for r in got)
    assert encode_texts(documents(spark, []), PATH).count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_digest_of_stored_tables(spark, tables, size):
    want = {}
    for r in spark.read.parquet(f"{tables}/{size}/documents.parquet").select("doc_id", "text").collect():
        ids = library_ids(r.text)
        texts = " ".join(map(str, ids)), LIBRARY.decode(ids, skip_special_tokens=False)
        want[r.doc_id] = (len(ids), *(hashlib.sha256(t.encode()).hexdigest() for t in texts))
    assert {r[0]: tuple(r)[1:] for r in subword_digest(spark, f"{tables}/{size}").collect()} == want
