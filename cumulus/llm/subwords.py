"""Byte-pair encoding of whole texts with a given vocabulary, and decoding of ids.

A word starts as a doubly linked list of its bytes. A priority queue holds
the merges that neighbours allow, best rank first; entries whose neighbours
have changed since are skipped when they come up. So even a word of a
million letters takes little more than linear time. Frequent words are
encoded once per worker. Decoding concatenates the vocabulary's strings.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from cumulus.llm.common import id_and_text, read_documents

VOCABULARY = "word_bpe_49k.json"
# The vocabulary's own rule for splitting a text into words; what it leaves out is white space.
RULE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The same for characters below U+0500, whose classes no Unicode version changes any more.
WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_²³¹¼½¾]+|[\d²³¹¼½¾]|(?:[^\t-\r \x85\xa0\w]|_)+")
BEYOND = re.compile("[^\x00-\u04ff]")
REMEMBERED, LONGEST_REMEMBERED = 500_000, 64  # words, and characters of a word
ROWS = 1000  # texts handled at a time


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if it prints in Latin-1, else the next free one from U+0100."""
    printed = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in printed else next(free)) for b in range(256)]


class Subwords(dict):
    """A vocabulary; as a dictionary it holds the ids of words met lately."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        by_id = {i: s for s, i in (ids | self.special).items()}
        self.strings = pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.string())
        self.width, merges = len(self.strings), spec["model"]["merges"]
        self.ranks = {ids[a] * self.width + ids[b]: rank for rank, (a, b) in enumerate(merges)}
        self.merged_into = [ids[a + b] for a, b in merges]
        letters = byte_letters()
        self.inner, self.last = [ids[c] for c in letters], [ids[c + end] for c in letters]
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")

        self.small = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()]).normalize_str
        self.split = pre_tokenizers.Split(Regex(RULE), "removed", invert=True).pre_tokenize_str

    def words(self, text: str) -> list[str]:
        """A text's words in lower case.

        What is a letter depends on the Unicode version, so texts with newer
        characters take the tokenizers library's slower way.
        """
        if text.isascii() or not BEYOND.search(text):
            # Letter by letter, a capital sigma has one small form, also at the end of a word.
            return WORD.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        return [word for word, _ in self.split(self.small(text))]

    def merged(self, word: str) -> list[int]:
        """The ids of one word."""
        data = word.encode()
        symbols = [*map(self.inner.__getitem__, data[:-1]), self.last[data[-1]]]
        n, width, rank_of = len(symbols), self.width, self.ranks.get
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))  # n ends the list
        # An entry is the rank of a merge and the place of its left symbol, in one number.
        queue = [rank * n + i for i in range(n - 1) if (rank := rank_of(symbols[i] * width + symbols[i + 1])) is not None]
        heapify(queue)
        while queue:
            rank, i = divmod(heappop(queue), n)
            j, symbol = after[i], symbols[i]
            if symbol < 0 or j == n or rank_of(symbol * width + symbols[j]) != rank:
                continue  # a neighbour has been merged since
            symbols[i] = new = self.merged_into[rank]
            symbols[j], after[i] = -1, (k := after[j])
            if k < n:
                before[k] = i
                if (rank := rank_of(new * width + symbols[k])) is not None:
                    heappush(queue, rank * n + i)
            if (k := before[i]) >= 0 and (rank := rank_of(symbols[k] * width + new)) is not None:
                heappush(queue, rank * n + k)
        return [s for s in symbols if s >= 0]

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.merged(word), np.int32).tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text. The strings of special tokens become those tokens."""
        parts = []
        for i, part in enumerate(self.cut.split(text)):
            parts += [np.int32(self.special[part]).tobytes()] if i % 2 else map(self.__getitem__, self.words(part))
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The vocabulary's strings of each list of ids, a space between them; null ids give an empty text."""
        ends = pa.array(np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_numpy()]).astype(np.int32))
        return pc.binary_join(pa.ListArray.from_arrays(ends, self.strings.take(ids.flatten())), " ")


@cache
def subwords(path: str) -> Subwords:
    """The vocabulary at `path`, read once per process."""
    return Subwords(path)


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ROWS, so that long texts don't fill a worker's memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids): the token ids of every whole text.

    Null and empty texts, and those of white space only, have no ids. Every
    row gives a row, repeated and null doc_ids too; an empty table gives an
    empty table. Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = subwords(vocabulary).encode
        for batch in in_slices(batches):
            found = [encode(t) for t in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], names=["doc_id", "ids"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The rows of `encoded` (doc_id, ids) with the text of their ids, `decoded`; null ids give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = subwords(vocabulary).decode
        for batch in in_slices(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, decode(batch.column("ids"))], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def subword_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: number of token ids, and SHA-256 of the ids and of the text decoded from them.

    The vocabulary is in the folder that TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    decoded = decode_ids(encode_texts(read_documents(spark, source_dir), path), path)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
