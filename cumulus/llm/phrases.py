"""Finds fixed phrases: word sequences more frequent than their parts suggest.

Counts are held in stripes: each prefix keys a counter of the words after it.
A task makes the stripes of its texts; those of the same prefix are then
merged word by word. One merged stripe tells which words extend the prefix
often enough, how often the prefix occurs in all, and the count of its most
frequent extension, which shows whether a longer phrase makes it redundant.

Phrases grow by one word at a time. A phrase can only be frequent if both of
its parts without one end are, so a bitmap of the frequent phrases of one
length keeps nearly all others of the next length out of the shuffle. The
bitmap lets some through, which then turn out to be rare; it never loses one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.llm.common import read_documents, saved

CHUNK_TOKENS = 2_000_000  # words that a task turns into stripes at a time
SPREAD = 32  # stripes of single words are long, so each is cut into so many by the word that follows
LEAST_BITS, MOST_BITS = 16, 28  # size of the bitmap as a power of two: 16 bits a phrase, but at most 32 MB
STRIPES = "lang string, prefix string, part int, following string, counts array<int>"
# A to Z become small, the ends of a piece a line break, and a tab a space.
PIECE_BYTES = bytes(0x0A if b in b".,;:!?\n\v\f\r" else 0x20 if b == 0x09 else b for b in range(256)).lower()
NOTHING, BREAK = 0, 1


class Words:
    """The words of some texts as numbers in order; a BREAK follows each piece."""

    def __init__(self):
        self.numbers: dict[bytes, int] = defaultdict(None, {b"": NOTHING, b"\n": BREAK})
        self.numbers.default_factory = self.numbers.__len__
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, text: bytes) -> None:
        found = text.translate(PIECE_BYTES).replace(b"\n", b" \n ").split(b" ")
        numbers = np.fromiter(map(self.numbers.__getitem__, chain(found, (b"\n",))), np.int64, len(found) + 1)
        self.parts.append(numbers[numbers != NOTHING])
        self.size += len(found)

    def hashes(self) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.numbers), np.uint64, len(self.numbers))


def positions(hashes: list[np.ndarray], bits: int) -> np.ndarray:
    """A place in the bitmap for each phrase, from the hashes of its first words, of its second words and so on."""
    mixed = reduce(lambda h, word: (h ^ h >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + word, hashes)
    return ((mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - bits)).astype(np.int64)


def stripes_of(words: Words, lang: str, size: int, frequent: np.ndarray | None, bits: int) -> pa.RecordBatch:
    """Stripes of all prefixes of `size` - 1 words, with packed counters.

    Those of single words also count the ends of pieces, as an empty word.
    Longer ones have only phrases whose parts of one word less are in the bitmap.
    """
    token = np.concatenate([*words.parts, np.full(size, BREAK)])
    last, n = size - 1, len(token) - size
    hashes = words.hashes()
    at = np.flatnonzero(token[:n] != BREAK)
    if frequent is not None:
        known = np.ones(n + 1, bool)
        for i in range(last):
            known &= token[i:n + 1 + i] != BREAK
        where = np.flatnonzero(known)
        place = positions([hashes[token[where + i]] for i in range(last)], bits)
        known[where] = frequent[place >> 6] >> (place & 63) & 1 == 1
        at = np.flatnonzero(known[:-1] & known[1:])
    prefix = token[at]
    for i in range(1, last):
        prefix = np.unique(prefix << 32 | token[at + i], return_inverse=True)[1]
    key, sample, count = np.unique(prefix << 32 | token[at + last], return_index=True, return_counts=True)
    part = (hashes[key & 0xFFFFFFFF] % np.uint64(SPREAD if size == 2 else 1)).astype(np.int32)
    order = np.lexsort((part, key >> 32))
    key, sample, count, part = key[order], at[sample[order]], count[order], part[order]
    starts = np.flatnonzero(np.diff(key >> 32, prepend=-1) | np.diff(part, prepend=-1))
    ends = pa.array(np.append(starts, len(key)).astype(np.int32))
    text = pa.array([b"", b"", *list(words.numbers)[2:]], pa.binary()).cast(pa.string())
    prefixes = [text.take(pa.array(token[sample[starts] + i])) for i in range(last)]
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(starts), pa.string()), pc.binary_join_element_wise(*prefixes, " ") if last > 1 else prefixes[0], pa.array(part[starts]),
         pc.binary_join(pa.ListArray.from_arrays(ends, text.take(pa.array(token[sample + last]))), " "),
         pa.ListArray.from_arrays(ends, pa.array(count.astype(np.int32)))], names=["lang", "prefix", "part", "following", "counts"])


def merged_stripes(texts: DataFrame, size: int, least: int, bitmap=None, bits: int = 0) -> DataFrame:
    """(lang, prefix, total, extensions) of all texts: the stripes merged word by word.

    `extensions` are the following words with a count of `least` or more.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = bitmap and np.frombuffer(bitmap.value, np.int64)
        for batch in batches:
            waiting: dict[str, Words] = defaultdict(Words)
            for lang, text in zip(batch.column("lang").to_pylist(), pc.cast(batch.column("text"), pa.binary())):
                waiting[lang].add(text.as_py())
                if waiting[lang].size >= CHUNK_TOKENS:
                    yield stripes_of(waiting.pop(lang), lang, size, frequent, bits)
            for lang, words in waiting.items():
                yield stripes_of(words, lang, size, frequent, bits)

    key = ["lang", "prefix", "part"]
    counters = texts.mapInArrow(run, STRIPES).repartition(*key)
    words = (counters.select(*key, F.inline(F.arrays_zip(F.split("following", " ").alias("word"), F.col("counts").alias("count"))))
             .groupBy(*key, "word").agg(F.sum("count").alias("count")))
    enough = (F.col("count") >= least) & (F.col("word") != "")
    return words.groupBy(*key).agg(F.sum("count").alias("total"), F.collect_list(F.when(enough, F.struct("word", "count"))).alias("extensions"))


def bitmap_of(phrases: DataFrame, size: int) -> tuple[bytes, int]:
    """A bitmap of the hashes of all phrases (`size` words each), and its size as a power of two."""
    bits = min(max((16 * phrases.count()).bit_length(), LEAST_BITS), MOST_BITS)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [p.encode().split(b" ") for p in batch.column("phrase").to_pylist()]
            hashes = [np.fromiter((xxhash.xxh3_64_intdigest(w[i]) for w in words), np.uint64, len(words)) for i in range(size)]
            yield pa.RecordBatch.from_arrays([pa.array(positions(hashes, bits))], names=["place"])

    filled = (phrases.select("phrase").mapInArrow(place, "place long").groupBy(F.shiftright("place", 6).alias("cell"))
              .agg(F.bit_or(F.expr("shiftleft(1L, CAST(place & 63 AS INT))")).alias("bits"))).toArrow()
    cells = np.zeros(1 << bits - 6, np.int64)
    cells[filled["cell"].to_numpy()] = filled["bits"].to_numpy()
    return cells.tobytes(), bits


def frequent_phrases(texts: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, size, count) of all phrases of up to `longest` words with `least` occurrences, and (lang, n) with all words counted."""
    spark = texts.sparkSession
    pairs = saved(merged_stripes(texts, 2, least), "word_stripes")
    totals = pairs.groupBy("lang").agg(F.sum("total").alias("n"))
    words = pairs.groupBy("lang", F.col("prefix").alias("phrase")).agg(F.sum("total").alias("count")).filter(F.col("count") >= least)
    found, stripes = [words.select("lang", "phrase", F.lit(1).alias("size"), "count")], pairs
    for size in range(2, longest + 1):
        longer = saved(stripes.select("lang", "prefix", F.inline("extensions")).select(
            "lang", F.concat_ws(" ", "prefix", "word").alias("phrase"), F.lit(size).alias("size"), "count"), "frequent_phrases")
        found.append(longer)
        if size < longest:
            bitmap, bits = bitmap_of(longer, size)
            stripes = merged_stripes(texts, size + 1, least, spark.sparkContext.broadcast(bitmap), bits)
    return saved(reduce(DataFrame.unionByName, found), "phrases"), totals


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, best: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's strongest phrases.

    Words are compared with A-Z lower-cased; phrases don't cross punctuation
    or lines. a is how often the phrase occurs, n the number of all words of
    the language. A phrase is cut in two where that explains it best: l and r
    are the counts of the parts, and score is 1000 * a * n / (l * r), rounded
    down. Phrases that never occur outside one longer phrase are left out.

    A null lang is `und`; null and empty texts have no phrases. Repeated rows
    and null doc_ids count like others. An empty table gives an empty table.
    Columns other than lang and text are not read.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    phrases, totals = frequent_phrases(texts, longest, least)

    def cut(first: str, length: str) -> str:
        return f"array_join(slice(words, {first}, {length}), ' ')"

    longer = phrases.filter("size > 1").withColumn("words", F.split("phrase", " "))
    inside = (longer.select("lang", "count", F.explode(F.array(F.expr(cut("1", "size - 1")), F.expr(cut("2", "size - 1")))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("count").alias("most")))
    kept = longer.join(inside, ["lang", "phrase"], "left").filter("most is null or most < count")
    cuts = kept.select("lang", "phrase", F.col("count").alias("a"), "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr(cut("1", "k")).alias("first"), F.expr(cut("k + 1", "size - k")).alias("rest"))
    known = phrases.select("lang", "phrase", "count")
    scored = (cuts.join(known.toDF("lang", "first", "l"), ["lang", "first"]).join(known.toDF("lang", "rest", "r"), ["lang", "rest"]).join(totals, "lang")
              .withColumn("score", F.expr("(CAST(1000 * a AS DECIMAL(19, 0)) * CAST(n AS DECIMAL(18, 0))) div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(18, 0)))"))
              .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language of the documents."""
    return collocations(read_documents(spark, source_dir))
