"""Removes long byte strings that occur more than once in a corpus.

A string of 200 bytes holds several anchors: 48-byte strings picked by their
hash alone, wherever they stand. If one anchor in it is unique, so is the
whole string. A bitmap of repeated anchors therefore leaves few strings.

These are cut into passages, so that all strings of a passage share the anchor
with the smallest hash. Equal strings have equal anchors: passages are counted,
dealt out by anchor, and each group gets a run-length index of its own, which
finds the long matches among its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.common import id_and_text, read_documents, saved, size_of, text_bytes
from cumulus.llm.run_index import repeated_spans

LENGTH, ANCHOR, EVERY = 200, 48, 16
MAP_BITS = 28  # the bitmap of repeated anchors has 2**28 bits, at any input size
LEAST_RANGES, RANGE_BYTES = 11, 1 << 26  # anchors are counted in 2**11 ranges of their hashes, or one for so many bytes of text
ANCHORS_AT_ONCE = 1 << 22
STRETCH = 1 << 18
INDEX_BYTES = 1 << 21  # an index takes whole groups of passages until it has so many bytes
GROUP_BYTES = 1 << 22  # larger groups are settled string by string, in many tasks
BATCH_BYTES = 1 << 24
PASSAGE = "struct<at: int, anchor: long, again: boolean, passage: binary>"
SPANS = "anchor long, id long, start int, end int"
BYTE = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


UP, DOWN = powers(BASE, STRETCH + LENGTH), powers(INVERSE, STRETCH + LENGTH)


def running_sum(data: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any string of `data` follows."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE[data] * UP[:len(data)], dtype=np.uint64)])


def hashes(total: np.ndarray, length: int, at: np.ndarray | slice) -> np.ndarray:
    """Hashes of the strings of one length that start `at` these places."""
    h = (total[length:][at] - total[:-length][at]) * DOWN[:len(total) - length][at]
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(32)


def stretches(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """A text in stretches that overlap so that each long string lies in exactly one."""
    data = np.frombuffer(text, np.uint8)
    for start in range(0, max(len(data) - LENGTH + 1, 0), STRETCH):
        yield start, data[start:start + STRETCH + LENGTH - 1]


def picked(total: np.ndarray, start: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(position, hash) of anchors from `start` on: the strings whose hash says so."""
    anchor = hashes(total, ANCHOR, slice(start, None))
    at = np.flatnonzero(anchor % np.uint64(EVERY) == 0)
    return at + start, anchor[at]


def range_bits(text_size: int) -> int:
    """The power of two of ranges in which the anchors of so many bytes of text are counted."""
    return min(max((text_size // RANGE_BYTES).bit_length(), LEAST_RANGES), MAP_BITS - 3)


def repeated_anchors(texts: DataFrame, bits_of_range: int) -> bytes:
    """A bitmap, by the first bits of their hash, of the anchors found more than once.

    Tasks send 40 bits of each distinct anchor's hash, sorted and as
    differences, split by range; every range is counted on its own. There are
    2**`bits_of_range` ranges, at least 2**8, so that differences fit 32 bits.
    """
    low = 40 - bits_of_range

    def rows(anchors: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(anchors) >> np.uint64(24), return_counts=True)
        keys = np.repeat(keys, np.minimum(counts, 2)).astype(np.int64)
        edges = np.searchsorted(keys, np.arange(2**bits_of_range + 1) << low)
        parts = [(i, np.diff(keys[a:b] - (i << low), prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())
                 for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
        return pa.RecordBatch.from_arrays([pa.array([p[0] for p in parts], pa.int32()), pa.array([p[1] for p in parts], pa.binary())], names=["range", "keys"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for text in text_bytes(batch):
                for start, data in stretches(text):
                    # The overlap's anchors were added with the stretch before.
                    found.append(picked(running_sum(data), LENGTH - ANCHOR if start else 0)[1])
                    size += len(found[-1])
                    if size > ANCHORS_AT_ONCE:
                        yield rows(found)
                        found, size = [], 0
        if found:
            yield rows(found)

    def count(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(np.frombuffer(k, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel(), dtype=np.int64) for k in table["keys"].to_pylist()]
        distinct, counts = np.unique(np.concatenate(keys), return_counts=True)
        bits = np.zeros(2**(MAP_BITS - bits_of_range), bool)
        bits[distinct[counts > 1] >> (40 - MAP_BITS)] = True
        return pa.table({"range": table["range"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()])})

    width, out = 2**(MAP_BITS - bits_of_range) // 8, bytearray(2**MAP_BITS // 8)
    for row in texts.mapInArrow(gather, "range int, keys binary").groupBy("range").applyInArrow(count, "range int, bits binary").collect():
        out[row.range * width:(row.range + 1) * width] = row.bits
    return bytes(out)


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` values in a row."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return np.minimum(values[:len(values) - width + size], values[width - size:])


def suspects(total: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where long strings start whose picked anchors all seem to repeat."""
    size = len(total) - 1
    at, anchor = picked(total)
    bit = (anchor >> np.uint64(64 - MAP_BITS)).astype(np.int64)
    unique = np.zeros(size - ANCHOR + 2, np.int32)
    unique[at[known[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 0] + 1] = 1
    unique = np.cumsum(unique)
    return np.flatnonzero(unique[LENGTH - ANCHOR + 1:] == unique[:size - LENGTH + 1])


def passages(text: bytes, known: np.ndarray) -> list[dict]:
    """The suspected strings of a text, joined while they follow each other and share their smallest anchor.

    `again` tells whether that anchor stands in the passage more than once;
    only then can the passage repeat a string within itself.
    """
    found = []
    for start, data in stretches(text):
        total = running_sum(data)
        left = suspects(total, known)
        if not len(left):
            continue
        anchors = hashes(total, ANCHOR, slice(None))
        least = smallest(anchors, LENGTH - ANCHOR + 1)[left]
        cuts = np.flatnonzero((np.diff(left) != 1) | (least[1:] != least[:-1])) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(left)]):
            first, end = int(left[a]), int(left[b - 1]) + LENGTH
            again = np.count_nonzero(anchors[first:end - ANCHOR + 1] == least[a]) > 1
            found.append({"at": start + first, "anchor": int(least[a].view(np.int64)), "again": again, "passage": data[first:end].tobytes()})
    return found


def untouched_texts(texts: DataFrame, known: Broadcast) -> DataFrame:
    """The texts without any suspected string."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(known.value, np.uint8)
        for batch in batches:
            yield batch.filter(pa.array([not any(len(suspects(running_sum(d), table)) for _, d in stretches(t))
                                         for t in text_bytes(batch)], pa.bool_()))

    return texts.mapInArrow(run, texts.schema)


def suspected_texts(texts: DataFrame, known: Broadcast) -> DataFrame:
    """The other texts, with their passages."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.binary()), ("passages", pa.list_(pa.struct(
        [("at", pa.int32()), ("anchor", pa.int64()), ("again", pa.bool_()), ("passage", pa.binary())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, rows, size = np.frombuffer(known.value, np.uint8), [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_bytes(batch)):
                if found := passages(text, table):
                    rows.append({"doc_id": doc_id, "text": text, "passages": found})
                    size += len(text)
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return texts.mapInArrow(run, f"doc_id long, text binary, passages array<{PASSAGE}>")


def spans_by_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches of the passages found once, by one run-length index for several groups.

    Rows come in the order of their anchors, and no group is split.
    """
    def settle(rows: list[tuple]) -> pa.RecordBatch:
        string, start, end = repeated_spans([r[4] for r in rows], LENGTH)
        once = np.array([r[2] == 1 for r in rows])[string]
        anchor, ids = (np.array([r[i] for r in rows], np.int64)[string[once]] for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(ids), pa.array(start[once], pa.int32()), pa.array(end[once], pa.int32())],
                                          names=["anchor", "id", "start", "end"])

    def groups() -> Iterator[list[tuple]]:
        group: list[tuple] = []
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "id", "n", "again", "passage"))):
                if group and group[0][0] != row[0]:
                    yield group
                    group = []
                group.append(row)
        yield group

    rows, size = [], 0
    for group in groups():
        # Passages found several times repeat as a whole; a single one can only repeat within itself.
        if any(r[2] == 1 for r in group) and (len(group) > 1 or group[0][3]):
            rows += group
            size += sum(len(r[4]) for r in group)
            if size > INDEX_BYTES:
                yield settle(rows)
                rows, size = [], 0
    if rows:
        yield settle(rows)


def spans_by_string(distinct: DataFrame) -> DataFrame:
    """Repeated strings of passages, each string counted on its own: no group is held in one task."""
    starts = F.sequence(F.lit(0), F.length("passage") - LENGTH)
    strings = distinct.select("anchor", "id", "n", F.posexplode(F.transform(starts, lambda i: F.substr("passage", i + 1, F.lit(LENGTH)))).alias("start", "string"))
    repeated = strings.groupBy("string").agg(F.sum("n").alias("n")).filter("n > 1").select("string")
    return strings.join(repeated, "string").select("anchor", "id", "start", (F.col("start") + LENGTH).alias("end"))


def repeated_stretches(found: DataFrame, group_bytes: int) -> DataFrame:
    """(anchor, id, start, end): the stretches to remove from each distinct passage, which may overlap."""
    distinct = saved(found.groupBy("anchor", "id", "again", "passage").agg(F.count("*").alias("n")), "distinct_passages")
    large = saved(distinct.groupBy("anchor").agg(F.sum(F.length("passage")).alias("size")).filter(F.col("size") > group_bytes)
                  .select("anchor"), "large_groups")
    whole = distinct.filter("n > 1").select("anchor", "id", F.lit(0).alias("start"), F.length("passage").alias("end"))
    indexed = (distinct.join(large, "anchor", "left_anti").select("anchor", "id", "n", "again", "passage")
               .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(spans_by_index, SPANS))
    return whole.unionByName(indexed).unionByName(spans_by_string(distinct.join(large, "anchor", "left_semi")))


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the given stretches from each text."""
    types = pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), batch.column("spans")):
            depth = np.zeros(len(text) + 1, np.int32)
            if spans.is_valid:
                np.add.at(depth, spans.values.field("start").to_numpy(), 1)
                np.add.at(depth, spans.values.field("end").to_numpy(), -1)
            gone = np.cumsum(depth)[:-1] > 0
            runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
            rows.append((doc_id, len(text), int(gone.sum()), runs, np.frombuffer(text, np.uint8)[~gone].tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, types)],
                                         names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): texts without repeated strings of 200 bytes.

    Every byte of a string that also starts anywhere else in the corpus goes,
    in all places; `kept` has the other bytes, which may break a character.
    Strings are compared byte by byte. Null texts count as empty. Every row is
    a text of its own, repeated and null doc_ids too; an empty table gives an
    empty table. Other columns are not read. Passages of one anchor with more
    than `group_bytes` in all are compared string by string across the cluster.
    """
    texts = id_and_text(docs)
    known = docs.sparkSession.sparkContext.broadcast(repeated_anchors(texts, range_bits(size_of(texts))))
    untouched = untouched_texts(texts, known).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.col("text").cast("binary").alias("kept"))
    # Saved with their numbers, so that these stay the same if a task is repeated.
    others = saved(suspected_texts(texts, known).withColumn("row", F.monotonically_increasing_id()), "suspected_texts")
    found = others.select("row", F.inline("passages")).withColumn("id", F.xxhash64("passage"))
    spans = (found.select("row", "at", "anchor", "id").join(repeated_stretches(found.drop("row", "at"), group_bytes), ["anchor", "id"])
             .groupBy("row").agg(F.collect_list(F.struct((F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("end")).alias("end"))).alias("spans")))
    return untouched.unionByName(others.select("row", "doc_id", "text").join(spans, "row", "left").select("doc_id", "text", "spans")
                                 .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeated_bytes_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: bytes, removed bytes and runs of them, and the SHA-256 of what is kept."""
    return remove_repeats(read_documents(spark, source_dir)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
