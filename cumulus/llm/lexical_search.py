"""Ranks all documents for a set of queries by the words they share.

Documents are indexed in strata of equal length normaliser. Within one, what
an occurrence adds to a score depends only on how often the word occurs, so
it is computed once for each such count. A stratum's largest values bound
the score of all its documents; the most promising strata are visited first,
and those whose bound lies below the results so far are never scored.

The index holds the words that the queries ask for, in shards of bounded size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.llm.common import id_and_text, read_documents, saved, text_bytes

SHARD_DOCUMENTS = 20_000
QUERY_BYTES = 4_000_000  # queries searched at a time; more are taken in several blocks
# A to Z become small; every other ASCII character that is no digit or letter ends a term.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
POSTINGS = "doc_id long, n long, terms array<int>, counts array<int>"
FOUND = "query int, doc_id long, score long"


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document: its number of terms, and how often it has each of the numbered ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in text_bytes(batch):
                own = terms_of(text)
                sizes.append(len(own))
                found.append(Counter([numbers[t] for t in own if t in numbers]))
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array([list(c) for c in found], kind), pa.array([list(c.values()) for c in found], kind)],
                names=["doc_id", "n", "terms", "counts"])

    return id_and_text(docs).mapInArrow(run, POSTINGS)


class Shard:
    """Documents in order of their stratum, and the postings of each term in the same order."""

    def __init__(self, table: pa.Table, weights: np.ndarray):
        self.weights = weights
        norm = table["norm"].to_numpy()
        self.ids = table["doc_id"].to_numpy()
        values, stratum = np.unique(norm, return_inverse=True)
        self.sizes = np.bincount(stratum, minlength=len(values))
        terms, counts = (table[c].combine_chunks() for c in ("terms", "counts"))
        doc = np.repeat(np.arange(len(norm)), np.diff(terms.offsets.to_numpy()))
        term, count = terms.flatten().to_numpy(), counts.flatten().to_numpy()
        order = np.lexsort((count, stratum[doc], term))
        term, count, self.doc = term[order], count[order].astype(np.int64), doc[order]
        self.stratum = stratum[self.doc]
        # One value for each count within a stratum.
        pairs, where = np.unique(np.stack([values[self.stratum], count]), axis=1, return_inverse=True)
        self.impact = (1_000_000_000 * pairs[1] // (1000 * pairs[1] + 12 * pairs[0]))[where.ravel()]
        self.start = np.searchsorted(term, np.arange(len(weights) + 1))
        # Within a term and stratum the last posting has the greatest count, and so the greatest impact.
        self.last = np.flatnonzero(np.diff(term, append=-1) | np.diff(self.stratum, append=-1))
        self.last_start = np.searchsorted(self.last, self.start)

    def bounds(self, query: dict[int, int]) -> np.ndarray:
        """No document of a stratum scores higher than this."""
        most = np.zeros(len(self.sizes), np.int64)
        for term, times in query.items():
            ends = self.last[self.last_start[term]:self.last_start[term + 1]]
            most[self.stratum[ends]] += times * self.weights[term] * self.impact[ends]
        return most

    def best_of(self, query: dict[int, int], strata: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the best documents within the given strata."""
        scores = np.zeros(len(self.ids), np.int64)
        for term, times in query.items():
            own = slice(self.start[term], self.start[term + 1])
            kept = strata[self.stratum[own]]
            scores[self.doc[own][kept]] += times * self.weights[term] * self.impact[own][kept]
        hits = np.flatnonzero(scores)
        if len(hits) > best:
            hits = hits[scores[hits] >= np.partition(scores[hits], -best)[-best]]
        hits = hits[np.lexsort((self.ids[hits], -scores[hits]))][:best]
        return hits, scores[hits]

    def search(self, query: dict[int, int], best: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best documents; equal scores by id."""
        bounds = self.bounds(query)
        order = np.argsort(-bounds, kind="stable")
        first = np.zeros(len(bounds), bool)
        first[order[:1 + np.searchsorted(np.cumsum(self.sizes[order]), best)]] = True
        hits, scores = self.best_of(query, first, best)
        rest = bounds >= (scores[-1] if len(hits) == best else 1)
        if (rest & ~first).any():
            hits, scores = self.best_of(query, first | rest, best)
        return self.ids[hits], scores


def search_block(docs: DataFrame, texts: list[str | None], best: int) -> DataFrame:
    """(query, doc_id, score): each query's best documents of every shard; queries are numbered from 0."""
    asked = [Counter(terms_of((t or "").encode())) for t in texts]
    numbers = {t: i for i, t in enumerate(dict.fromkeys(t for q in asked for t in q))}
    queries = [{numbers[t]: times for t, times in q.items()} for q in asked]
    index = saved(postings(docs, numbers).filter("n > 0"), "postings")
    documents, length = index.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    with_term = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # one row per term asked for
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * with_term.get(i, 0) + 1))) for i in range(len(numbers))], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if rows:
            shard = Shard(pa.Table.from_batches(rows), weights)
            for i, query in enumerate(queries):
                ids, scores = shard.search(query, best)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), i, np.int32)), pa.array(ids), pa.array(scores)], names=["query", "doc_id", "score"])

    norm = F.expr(f"75 + (CAST(25 * n AS DECIMAL(19, 0)) * {documents}) div {max(length, 1)}")
    shards = index.filter("size(terms) > 0").select(F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), norm.alias("norm"), "terms", "counts")
    return shards.repartitionByRange(1 + documents // SHARD_DOCUMENTS, "norm", "doc_id").mapInArrow(run, FOUND)


def search(docs: DataFrame, queries: DataFrame, best: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the documents that fit each query best.

    `queries` has item_id and text. Rare terms weigh more, repeats within a
    document add less and less, and long documents count less per
    occurrence. Only scores above 0 count; equal ones go by ascending
    doc_id. Null and empty texts, on either side, match nothing. Rows of
    `queries` that repeat an item_id are ranked as one item, by the text
    that sorts last. Rows without a doc_id share the id -1. Empty tables give an
    empty table, and other columns are not read.
    """
    spark = docs.sparkSession
    items = queries.groupBy("item_id").agg(F.max("text").alias("text"))
    size = items.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0
    blocks = 1 + size // QUERY_BYTES
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        ids = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], "query int, item_id long")
        found = found.unionByName(search_block(docs, [r.text for r in rows], best).join(F.broadcast(ids), "query").drop("query"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best."""
    return search(read_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
