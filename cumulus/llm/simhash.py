"""Near-duplicate groups by SimHash, with candidates from a covering code.

A 64-bit fingerprint is looked at as two halves. Two fingerprints at most
three bits apart differ in at most one bit of one half. The codewords of the
Hamming code of length 31 are the anchors of a half: every value is at most
one bit away from an anchor, so it is copied to all anchors within one bit
(the covering radius) plus one bit (the threshold of a half), 16 at most.
Any linked pair then meets at an anchor, where whole fingerprints are
compared. Copies of one fingerprint travel as a single row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.common import id_and_text, read_documents, saved, text_bytes
from cumulus.llm.components import local_labels, smallest_reachable

CODE_LENGTH = 31
MAX_BITS = 3
PAIRS_AT_ONCE = 1 << 21


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """XXH64 (seed 42) of every run of `size` words, of the whole text if it has fewer."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    if len(words) <= size:
        return np.array([xxhash.xxh64_intdigest(joined, 42)], np.uint64)
    ends = list(accumulate(len(w) + 1 for w in words))
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[a:b - 1], 42) for a, b in zip([0, *ends], ends[size - 1:])], np.uint64)


def simhash(text: bytes, size: int = 3) -> int:
    """The fingerprint: a bit is set if it is set in more than half of the shingle hashes."""
    hashes = shingle_hashes(text, size)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def anchors(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codewords at most two bits from each 31-bit value: (index of the value, codeword).

    A codeword's set positions, counted from 1, XOR to zero. The XOR of any
    other value names the one bit to flip; flipping two positions that XOR
    to it gives the codewords two bits away.
    """
    syndrome = np.zeros(len(values), np.int64)
    for i in range(CODE_LENGTH):
        syndrome ^= ((values >> i) & 1) * (i + 1)
    nearest = np.where(syndrome > 0, values ^ (1 << np.maximum(syndrome - 1, 0)), values)
    index, words = [np.arange(len(values))], [nearest]
    for i in range(1, CODE_LENGTH + 1):
        other = syndrome ^ i
        at = np.flatnonzero((syndrome > 0) & (other > i))
        index.append(at)
        words.append(values[at] ^ (1 << (i - 1)) ^ (1 << (other[at] - 1)))
    return np.concatenate(index), np.concatenate(words)


def to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copy each fingerprint to the anchors near either half."""
    for batch in batches:
        values = batch.column("fp").to_numpy()
        for start in range(0, len(values), 5_000):
            part = values[start:start + 5_000]
            for half in (0, 1):
                index, words = anchors((part >> (32 * half)) & (2**CODE_LENGTH - 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words * 2 + half), pa.array(part[index])], names=["anchor", "fp"])


def links_at_anchors(max_bits: int):
    """A function over rows sorted by anchor that links fingerprints at most `max_bits` apart.

    It emits a spanning forest of the links at each anchor rather than all
    pairs: each fingerprint with one of its group, so at most a row each.
    """

    def forest(anchor: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
        left, right, size = [], [], 0
        active, step = np.arange(len(fp)), 1
        while True:
            active = active[active + step < len(fp)]
            active = active[anchor[active] == anchor[active + step]]
            if not len(active):
                break
            near = active[np.bitwise_count((fp[active] ^ fp[active + step]).view(np.uint64)) <= max_bits]
            left.append(near)
            right.append(near + step)
            size += len(near)
            step += 1
            if size > PAIRS_AT_ONCE:  # keep one link per node instead of all pairs
                label = local_labels(len(fp), np.concatenate(left), np.concatenate(right))
                moved = np.flatnonzero(label != np.arange(len(fp)))
                left, right, size = [moved], [label[moved]], 0
        label = local_labels(len(fp), np.concatenate([*left, active]), np.concatenate([*right, active]))
        moved = np.flatnonzero(label != np.arange(len(fp)))
        return pa.RecordBatch.from_arrays([pa.array(fp[moved]), pa.array(fp[label[moved]])], names=["x", "y"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, fp = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            anchor = np.concatenate([anchor, batch.column("anchor").to_numpy()])
            fp = np.concatenate([fp, batch.column("fp").to_numpy()])
            if len(anchor):
                whole = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on in the next batch
                yield forest(anchor[:whole], fp[:whole])
                anchor, fp = anchor[whole:], fp[whole:]
        yield forest(anchor, fp)

    return scan


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fp) of every document, fp being the fingerprint's bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([simhash(t, shingle_words) for t in text_bytes(batch)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], names=["doc_id", "fp"])

    return id_and_text(docs).filter("doc_id is not null").mapInArrow(run, "doc_id long, fp long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id): near-duplicate groups of all documents.

    Fingerprints link if at most `max_bits` (0 to 3) bits differ; component_id
    is the smallest doc_id reachable over links, the document's own if it has
    none. Null, empty and white-space texts have fingerprint zero and link
    like any other. Rows without a doc_id are left out; a repeated doc_id
    gives a row for each. An empty table gives an empty table. Other columns
    are not read.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    nodes = saved(prints.groupBy("fp").agg(F.min("doc_id").alias("node")), "fingerprint_nodes")
    linked = (nodes.select("fp").mapInArrow(to_anchors, "anchor long, fp long")
              .repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(links_at_anchors(max_bits), "x long, y long").distinct())
    edges = (linked.join(nodes.toDF("x", "a"), "x").join(nodes.toDF("y", "b"), "y").select("a", "b"))
    # A doc_id can stand for several fingerprints if it repeats; each of its rows keeps its own group.
    groups = smallest_reachable(edges)
    named = (nodes.join(groups, "node", "left")
             .select("fp", F.coalesce("component", "node").alias("component_id")))
    return (prints.join(named, "fp")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document of the corpus."""
    return near_duplicates(read_documents(spark, source_dir))
