"""Exact removal of lines that repeat across documents.

A first pass fills two Bloom filters, for line hashes seen once and seen in
a second document. Only lines that the merged filter suspects are shuffled;
there their text is compared exactly and the smallest doc_id keeps them.
Unique lines, the bulk of a corpus, never leave their task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.common import id_and_text, read_documents, saved, size_of, text_bytes, unused_name
from cumulus.llm.seen_filter import PARTS_DDL, SeenFilter, all_set, probes, seen_twice

WHITE_SPACE = b" \t\n\v\f\r"
LEAST_BITS, MOST_BITS = 1 << 27, 1 << 30  # filters of 16 to 128 MB
BYTES_A_BIT = 8  # so a line of 64 bytes has eight bits


def filter_size(text_size: int) -> int:
    """Bits of a filter for the lines of so many bytes of text: a power of two, safe to broadcast."""
    return min(max(1 << (text_size // BYTES_A_BIT).bit_length(), LEAST_BITS), MOST_BITS)


def keyed_lines(text: bytes, min_chars: int) -> dict[bytes, list[int]]:
    """Line numbers by key, for keys of at least `min_chars` code points."""
    found: dict[bytes, list[int]] = {}
    for i, line in enumerate(text.split(b"\n")):
        key = line.strip(WHITE_SPACE).lower()  # lower() of bytes changes A-Z only
        if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars):
            found.setdefault(key, []).append(i)
    return found


def hashes_of(keys) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(k) for k in keys), np.uint64)


def dedup_lines(docs: DataFrame, min_chars: int = 10, filter_bits: int | None = None) -> DataFrame:
    """Remove repeated lines; returns `docs` with new text, plus n_lines and n_dropped.

    A line's key is the line without ASCII white space at its ends and with
    A-Z lower-cased. A key of at least `min_chars` characters found in two or
    more documents keeps its lines only in the smallest doc_id that has it.

    Null texts count as empty (one empty line) and come back empty. Rows
    without a doc_id are returned unchanged and take no part. Rows that
    repeat both id and text are one document and are treated alike. An empty
    table gives an empty table. Columns named n_lines or n_dropped are
    replaced; all others are passed on.

    The filters have `filter_bits` bits (a power of two); by default they grow
    with the texts. Above 8 GB of text they stay at 128 MB and let more unique
    lines through to the exact step, which keeps results the same.
    """
    spark = docs.sparkSession
    texts = id_and_text(docs).filter("doc_id is not null")
    filter_bits = filter_bits or filter_size(size_of(texts))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenFilter(filter_bits)
        for batch in batches:
            seen.add(hashes_of(k for text in text_bytes(batch) for k in keyed_lines(text, min_chars)))
        yield from seen.parts()

    repeats = spark.sparkContext.broadcast(seen_twice(texts.mapInArrow(fill, PARTS_DDL), filter_bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(repeats.value, np.uint8)
        for batch in batches:
            rows = [(i, k, at) for i, text in zip(batch.column("doc_id").to_pylist(), text_bytes(batch))
                    for k, at in keyed_lines(text, min_chars).items()]
            hit = np.flatnonzero(all_set(known, probes(hashes_of(r[1] for r in rows), filter_bits)))
            rows = [rows[i] for i in hit]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary()),
                 pa.array([r[2] for r in rows], pa.list_(pa.int32()))], names=["doc_id", "key", "at"])

    lines = saved(texts.mapInArrow(suspects, "doc_id long, key binary, at array<int>"), "suspected_lines")
    # Saved before the join, so that Spark can split a line that very many documents share.
    owners = saved(lines.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                   .filter("first < last").select("key", "first"), "line_owners")
    drop, key, text = (unused_name(docs, c) for c in ("drop", "drop_id", "whole_text"))
    drops = (lines.join(owners, "key").filter("doc_id > first").groupBy(F.col("doc_id").alias(key))
             .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("at")))).alias(drop)))
    return (docs.join(drops, docs["doc_id"] == F.col(key), "left")
            .withColumn(text, F.split(F.coalesce("text", F.lit("")), "\n"))
            .withColumns({"n_lines": F.size(text).cast("long"),
                          "n_dropped": F.coalesce(F.size(drop), F.lit(0)).cast("long"),
                          "text": F.when(F.col(drop).isNull(), F.coalesce("text", F.lit("")))
                          .otherwise(F.array_join(without(F.col(text), F.col(drop)), "\n"))})
            .drop(drop, key, text))


def without(items, positions):
    """`items` without those at `positions` (ascending, from 0): the runs between them, joined."""
    bounds = F.concat(F.array(F.lit(-1)), positions)
    ends = F.concat(positions, F.array(F.size(items)))
    return F.flatten(F.zip_with(bounds, ends, lambda a, b: F.slice(items, a + 2, b - a - 1)))


def line_dedup_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped, and the SHA-256 of the text that is kept."""
    kept = dedup_lines(read_documents(spark, source_dir))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
