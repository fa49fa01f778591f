"""Finds documents that contain benchmark items, re-parameterised ones too.

Numbers, units after numbers, and names are replaced by typed placeholders,
so that a question with other values keeps its template. Template windows of
five words, or as long as a shorter item, are joined by hash with those of the
benchmark. An item counts as
contained if enough of its windows follow in place. Windows in which a name, a
unit or a number is replaced by another one than elsewhere don't count. Equal
numbers can be different quantities, so what a number counts is part of it:
5 apples and 5 pears may get values of their own, 5 apples named twice may not.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.common import read_documents
from cumulus.llm.seen_filter import PARTS_DDL, SeenFilter, all_set, probes, seen_twice

WINDOW = 5
SHARE = 0.8
FILTER_BITS = 1 << 23
# Thai, Lao, Burmese, Khmer, kana and Chinese characters: no spaces part their words, so each one counts as a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
TOKEN = re.compile(rf"[^\W_{UNSPACED}]+|[.!?\n]|(?!_)\w")
UNITS = frozenset("mm cm m km g kg mg t s ms h min hour hours day days week weeks month months year years mile miles foot feet "
                  "inch inches pound pounds ounce ounces liter liters litre litres ml l percent dollar dollars euro euros cent cents "
                  "degree degrees watt watts volt volts".split())
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
WINDOWS = pa.schema([("id", pa.int64()), ("key", pa.int64()), ("at", pa.int32()), ("template", pa.bool_()), ("of", pa.int32()),
                     ("templates", pa.int32()), ("size", pa.int32()), ("slots", pa.list_(pa.string()))])
ALIGNED = ["doc_id", "item_id", "item_windows", "templates", "places", "template_places"]


def template(text: str, begins: bool = True, after_number: bool = False) -> tuple[list[str], list[str], list[bool]]:
    """(canonical tokens, lower-case originals, whether each is a placeholder).

    A name is a capitalised word that doesn't begin a sentence; numbers start
    with a digit. `begins` and `after_number` say what the first word follows.
    """
    canonical, original, slot = [], [], []
    for token in TOKEN.findall(text):
        if token in ".!?\n":
            begins = begins or bool(canonical)
            continue
        low = token.lower()
        if token[0].isdigit():
            kind = "<number>"
        elif after_number and low in UNITS:
            kind = "<unit>"
        elif not begins and len(token) > 1 and token[0].isupper() and token[1:].islower():
            kind = "<name>"
        else:
            kind = low
        canonical.append(kind)
        original.append(low)
        slot.append(kind is not low)
        begins, after_number = False, kind == "<number>"
    return canonical, original, slot


def singular(unit: str) -> str:
    """A unit without its plural ending; other words as they are."""
    if unit == "feet":
        return "foot"
    return next((unit[:-n] for n in (1, 2) if len(unit) > 3 and unit.endswith("s") and unit[:-n] in UNITS), unit)


def slot_values(canonical: list[str], original: list[str]) -> list[str | None]:
    """What fills each placeholder: a name, a unit, or a number with the word after it."""
    after = [*original[1:], ""]
    return [f"{word} {singular(then)}" if kind == "<number>" else singular(word) if kind == "<unit>" else word if kind == "<name>" else None
            for kind, word, then in zip(canonical, original, after)]


def hashes_of(words: list[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), np.uint64, len(words))


def windows(canonical: np.ndarray, original: np.ndarray, slots: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, whether it is a template) of each window of `size` words, from the hashes of the words.

    Templates have three literal words, or all of fewer. Other windows would
    match almost anything, so they are hashed with their original words.
    """
    total = max(0, len(slots) - size + 1)
    filled = np.zeros(total, int)
    for i in range(size):
        filled += slots[i:i + total]
    open_ = size - filled >= min(3, size)
    hashes = np.full(total, size, np.uint64)
    for i in range(size):
        hashes = (hashes ^ np.where(open_, canonical[i:i + total], original[i:i + total])) * MULTIPLIER
        hashes ^= hashes >> np.uint64(31)
    return hashes, open_


def template_windows(table: DataFrame, id_column: str, known=None, short: tuple[int, ...] = ()) -> DataFrame:
    """(id, key, at, template, of, templates, size, slots): one row per window; only windows that `known` may hold, if given.

    Without `known`, a text of fewer than five words is one window, and the
    first window has further rows for its first word read as a name or a unit,
    as it is where other words lead in. With `known`, texts also have windows
    of the `short` sizes, each different one once.
    `of` is the number of windows of the text, `templates` that of those which
    are templates; `slots` has what fills a template's placeholders, by their place.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(known.value, np.uint8) if known else None
        for batch in batches:
            rows: list[tuple] = []
            for i, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                for reading, lead in enumerate([(True, False)] if known else [(True, False), (False, False), (False, True)]):
                    canonical, original, slot = template(text, *lead)
                    values = slot_values(canonical, original)
                    slots, literal = np.array(slot, bool), hashes_of(canonical)
                    exact = literal.copy()
                    exact[slots] = hashes_of([w for w, s in zip(original, slot) if s])
                    for size in (WINDOW, *short) if known else (min(WINDOW, len(canonical)),) if canonical else ():
                        hashes, open_ = windows(literal, exact, slots, size)
                        if not reading:
                            is_template, templates = open_, int(open_.sum())
                        at = np.flatnonzero(all_set(table, probes(hashes, FILTER_BITS))) if known else np.arange(1 if reading else len(hashes))
                        if size < WINDOW:
                            at = at[np.unique(hashes[at], return_index=True)[1]]
                        for key, p in zip(hashes[at].view(np.int64).tolist(), at.tolist()):
                            filled = values[p:p + size] if open_[p] else [None] * size
                            rows.append((i, key, p, bool(is_template[p]), len(hashes), templates, size, filled))
            columns = list(zip(*rows)) or [()] * len(WINDOWS)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, WINDOWS)], schema=WINDOWS)

    return (table.select(F.col(id_column).cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text")).filter("id is not null")
            .mapInArrow(run, "id long, key long, at int, template boolean, of int, templates int, size int, slots array<string>"))


def agreeing(found: list[dict]) -> list[dict]:
    """Windows of one alignment whose placeholders are filled as before or with their most frequent replacement."""
    pairs = [[(w["at"] + i, a, b) for i, (a, b) in enumerate(zip(w["slots"], w["doc_slots"])) if a != b] for w in found]
    usual: dict[str, str] = {}
    for (value, other), _ in sorted(Counter((a, b) for _, a, b in set(chain(*pairs))).items(), key=lambda p: (p[1], p[0])):
        usual[value] = other  # the most frequent one comes last
    return [w for w, changed in zip(found, pairs) if all(usual[a] == b for _, a, b in changed)]


def alignments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places of agreeing windows, all and templates only, of each alignment."""
    for batch in batches:
        kept = [agreeing(found) for found in batch.column("found").to_pylist()]
        places = pa.array([[w["at"] for w in k] for k in kept], pa.list_(pa.int32()))
        template_places = pa.array([[w["at"] for w in k if w["template"]] for k in kept], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ALIGNED[:4]), places, template_places], names=ALIGNED)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """(doc_id, item_id, windows, item_windows): benchmark items that documents contain.

    An item is contained if a document has at least `share` of its template
    windows, counted where they keep their distances and agree on names, units
    and numbers; or `share` of all its windows, where those with too few literal
    words for a template must have the same words. Repeated rows of either table give
    one match. Null and empty texts match nothing; rows without an id take no
    part. Other columns are not read.
    """
    items = template_windows(benchmark, "item_id").dropDuplicates(["id", "key", "at"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenFilter(FILTER_BITS)
        for batch in batches:
            seen.add(np.repeat(batch.column("key").to_numpy().view(np.uint64), 2))  # twice, so that the merged filter has it
        yield from seen.parts()

    # The filter has a fixed size; windows that pass it are joined exactly.
    known = docs.sparkSession.sparkContext.broadcast(seen_twice(items.select("key").mapInArrow(fill, PARTS_DDL), FILTER_BITS))
    short = tuple(r["size"] for r in items.filter(F.col("size") < WINDOW).select("size").distinct().collect())
    found = template_windows(docs, "doc_id", known, short)
    pairs = (found.select(F.col("id").alias("doc_id"), "key", F.col("at").alias("doc_at"), F.col("slots").alias("doc_slots"))
             .join(items.withColumnRenamed("id", "item_id"), "key"))
    in_place = (pairs.groupBy("doc_id", "item_id", (F.col("doc_at") - F.col("at")).alias("shift"))
                .agg(F.first("of").alias("item_windows"), F.first("templates").alias("templates"),
                     F.collect_set(F.struct("at", "template", "slots", "doc_slots")).alias("found"))
                .mapInArrow(alignments, "doc_id long, item_id long, item_windows int, templates int, places array<int>, template_places array<int>"))

    def places(name: str) -> Column:
        return F.size(F.array_distinct(F.flatten(F.collect_list(name)))).cast("long")

    return (in_place.groupBy("doc_id", "item_id")
            .agg(places("places").alias("windows"), F.first("item_windows").cast("long").alias("item_windows"),
                 places("template_places").alias("found"), F.first("templates").alias("templates"))
            .filter((F.col("windows") >= share * F.col("item_windows")) | (F.col("templates") > 0) & (F.col("found") >= share * F.col("templates")))
            .select("doc_id", "item_id", "windows", "item_windows"))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item found in a document, for all documents."""
    return benchmark_matches(read_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
