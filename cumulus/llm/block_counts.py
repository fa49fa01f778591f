"""Corpus-wide counts of many keys, returned to the blocks of documents that asked.

Documents are dealt into blocks of bounded size. A block sends its distinct
keys in packed form, split by key range; each range adds up the counts of all
blocks and answers every block in the order of its keys. That moves a few
bytes per distinct key where a join would move whole rows, and neither a
block nor a range grows with the corpus: their number does.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.common import id_and_text, saved

BLOCK_BYTES = 6_000_000
ASKED = "kind int, part long, block long, keys binary, counts binary"
ANSWER = "kind int, part long, block long, counts binary, stats array<long>"
Keys = Callable[[pa.Table], list[tuple[np.ndarray, np.ndarray]]]


def in_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """(doc_id, text, block) and the number of bits that number the blocks of about `block_bytes` each."""
    texts = id_and_text(docs)
    size = texts.agg(F.sum(F.octet_length("text").cast("long") + 100)).first()[0] or 0
    blocks = 1 + size // block_bytes
    return texts.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks))), int(blocks - 1).bit_length()


def packed(values: np.ndarray) -> bytes:
    """Numbers as their first bytes, then their second bytes and so on, as far as the largest one needs."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    columns = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    values = np.zeros((columns.shape[1], 8), np.uint8)
    values[:, :data[0]] = columns.T
    return values.view("<u8").ravel()


def count_in_corpus(blocks: DataFrame, bits: int, keys_of: Keys, key_bits: list[int]) -> DataFrame:
    """Answers to every block: corpus-wide counts of its keys, and statistics of all keys.

    `keys_of` gives, per kind of key, (key, count) arrays of a block; a key
    of kind k is a number below 2**key_bits[k]. Statistics, in rows without a
    block: the sum of counts, and how many keys have a count of 1 or more, of
    1, and of 2.
    """
    def ask(table: pa.Table) -> pa.Table:
        rows = []
        for kind, (keys, counts) in enumerate(keys_of(table)):
            distinct, where = np.unique(keys, return_inverse=True)
            total = np.bincount(where, counts, len(distinct)).astype(np.uint64)
            part = distinct >> np.uint64(key_bits[kind] - bits)
            edges = np.flatnonzero(np.diff(part, prepend=part[:1] + np.uint64(1), append=part[-1:] + np.uint64(1)))
            for a, b in zip(edges, edges[1:]):
                rows.append((kind, int(part[a]), table["block"][0].as_py(), packed(np.diff(distinct[a:b], prepend=np.uint64(0))), packed(total[a:b])))
        types = pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, types)], names=["kind", "part", "block", "keys", "counts"])

    def answer(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpacked(k), dtype=np.uint64) for k in table["keys"].to_pylist()]
        distinct, where = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(where, np.concatenate([unpacked(c) for c in table["counts"].to_pylist()]), len(distinct)).astype(np.uint64)
        back = [packed(x) for x in np.split(total[where], np.cumsum([len(k) for k in keys])[:-1])]
        stats = [int(total.sum()), int((total > 0).sum()), int((total == 1).sum()), int((total == 2).sum())]
        n = len(keys)
        return pa.table([pa.array([table["kind"][0].as_py()] * (n + 1), pa.int32()), pa.array([table["part"][0].as_py()] * (n + 1), pa.int64()),
                         pa.array([*table["block"].to_pylist(), None], pa.int64()), pa.array([*back, None], pa.binary()),
                         pa.array([None] * n + [stats], pa.list_(pa.int64()))], names=["kind", "part", "block", "counts", "stats"])

    return saved(blocks.groupBy("block").applyInArrow(ask, ASKED).groupBy("kind", "part").applyInArrow(answer, ANSWER), "corpus_counts")


def counts_of_keys(answers: pa.Table, kind: int, keys: np.ndarray) -> np.ndarray:
    """The corpus-wide count of each of a block's keys, given as when asking."""
    if not len(keys):
        return np.zeros(0)
    own = sorted((p, c) for k, p, c in zip(*(answers[n].to_pylist() for n in ("kind", "part", "counts"))) if k == kind)
    return np.concatenate([unpacked(c) for _, c in own])[np.unique(keys, return_inverse=True)[1]].astype(float)


def statistics(answers: DataFrame, kind: int) -> list[int]:
    """Sum of counts; number of keys with a count of at least 1, of 1, and of 2."""
    row = answers.filter((F.col("kind") == kind) & F.col("block").isNull()).agg(*[F.sum(F.col("stats")[i]) for i in range(4)]).first()
    return [x or 0 for x in row]
