"""Packs tokenised documents into training sequences with almost no padding.

Each document fills whole sequences first; what is left of it is one piece.
How many pieces have which length is a table of at most one row per length,
so a plan for the whole corpus is made from it alone: a subset-sum over the
remaining lengths, held as the bits of one number, finds the pieces that
fill a sequence best, and that filling is repeated as often as the counts
allow. Spark then looks up each piece's place by its rank within its length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cumulus.llm.common import id_and_text, read_documents, saved

CAPACITY = 2048
END_ID = 1
ROWS_PER_PART = 100_000
# The split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


@cache
def encoder(folder: str) -> tiktoken.Encoding:
    """The 50k byte-level vocabulary in `folder`, in its fast form."""
    import base64
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


@cache
def patient_encoder(folder: str) -> Tokenizer:
    """The same vocabulary in a slower form that takes white space of any length."""
    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def token_ids(text: str, folder: str) -> np.ndarray:
    """A document's ids, with the id that ends it."""
    try:
        ids = encoder(folder).encode_to_numpy(text, allowed_special=set(SPECIAL))
    except ValueError:  # the fast form gives up on about a million white-space characters in a row
        ids = patient_encoder(folder).encode(text, add_special_tokens=False).ids
    return np.append(ids, END_ID).astype("<u4")


def pieces(docs: DataFrame, capacity: int, folder: str) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens): documents cut every `capacity` ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = token_ids(text, folder)
                rows += [(i, at, len(part := ids[at:at + capacity]), zlib.crc32(part.tobytes()), len(ids)) for at in range(0, len(ids), capacity)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 5,
                                             names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def best_filling(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """{length: how many}: the longest piece left, and those that fill the rest closest to `capacity`.

    Bit s of `reach` says that some pieces add up to s. Each step keeps the
    bits from before it, from which the chosen pieces are traced back.
    """
    longest = max(counts)
    room, reach, steps = capacity - longest, 1, []
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == longest), room // length)
        take = 1
        while left > 0 and not reach >> room & 1:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= (reach << length * take) & ((2 << room) - 1)
            left, take = left - take, take * 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, {longest: 1}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """(length, first rank, last rank, pieces per sequence, first sequence, offset) for all pieces."""
    left, used, plan, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        filling = best_filling(left, capacity)
        times, offset = min(left[n] // k for n, k in filling.items()), 0
        for length, k in filling.items():
            plan.append((length, used[length], used[length] + k * times - 1, k, sequence, offset))
            used[length] += k * times
            left[length] -= k * times
            offset += length * k
            if not left[length]:
                del left[length]
        sequence += times
    return plan


def pack(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    Every id of every document, and the id that ends it, is in exactly one
    piece, and pieces follow each other without gaps in their sequence. Null
    and empty texts are one ending id. Repeated rows and null doc_ids are
    packed like others. An empty table gives an empty table. Other columns
    are not read.
    """
    spark = docs.sparkSession
    rows = saved(pieces(docs, capacity, tokenizer_dir), "pieces")
    counts = {r.length: r["count"] for r in rows.groupBy("length").count().collect()}
    plan = spark.createDataFrame(packing_plan(counts, capacity), "of long, low long, high long, each long, sequence long, at long")
    # Ranks within a length: first over the parts of each length, then within a part.
    parts = 1 + sum(counts.values()) // ROWS_PER_PART
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)))
    before = (rows.groupBy("length", "part").count()
              .select("length", "part", (F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")).alias("before")))
    place = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")
    ranked = (rows.withColumn("rank", F.row_number().over(place) - 1).join(before, ["length", "part"])
              .withColumn("rank", F.col("rank") + F.col("before")))
    # The plan has a few rows per length, whatever the corpus, so it can be broadcast.
    inside = F.col("rank") - F.col("low")
    return (ranked.join(F.broadcast(plan), (F.col("length") == F.col("of")) & F.col("rank").between(F.col("low"), F.col("high")))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                    (F.col("sequence") + F.floor(inside / F.col("each"))).alias("sequence_id"),
                    (F.col("at") + inside % F.col("each") * F.col("length")).alias("offset")))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed with the vocabulary in the folder that TOKENIZER_DIR names."""
    return pack(read_documents(spark, source_dir), os.environ["TOKENIZER_DIR"])
