"""Scores texts with a word trigram model, as a weighted backoff automaton.

Each pair of words seen in training is a state, and each single word. A
state's arcs are the words seen after it; its failure arc leads from a pair
to its last word, and from a word to the root, whose arcs are all words. A
text is traversed once from left to right, adding up log-probabilities. The
automaton grows with the corpus, so no task holds all of it: a block of
documents gets the weights of exactly those arcs that its texts can take.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.block_counts import count_in_corpus, counts_of_keys, in_blocks, statistics
from cumulus.llm.common import read_documents, text_bytes
from cumulus.llm.quality import remainder

END = xxhash.xxh3_64_intdigest(b"\n")  # white space is never a word
START = np.uint64(xxhash.xxh3_64_intdigest(b" "))
BACKOFF = 50.0, 10.0  # how many sightings of a word, and of a pair, weigh as much as what their failure arcs lead to
SCORES = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"


def words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, each text followed by its end, and the number of tokens per text."""
    digest, tokens, sizes = xxhash.xxh3_64_intdigest, [], []
    for text in texts:
        own = text.lower().split()
        tokens += map(digest, own)
        tokens.append(END)
        sizes.append(len(own) + 1)
    return np.array(tokens, np.uint64), np.array(sizes, np.int64)


def arcs(tokens: np.ndarray, sizes: np.ndarray, words_before: int, key_bits: int) -> np.ndarray:
    """A key for each token with the `words_before` ones before it; before a text there are only START words."""
    mixed, place = np.zeros(len(tokens), np.uint64), np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    for back in range(words_before, -1, -1):
        word = np.where(place >= back, np.roll(tokens, back), START)
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) ^ word
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - key_bits)


def traverse(tokens: np.ndarray, sizes: np.ndarray, word: np.ndarray, pair: np.ndarray, triple: np.ndarray, totals: list[int]) -> np.ndarray:
    """The log10 probability of each text, from the counts of each token alone and with the one and two before it.

    The root gives seen words their discounted share and the rest to one
    unknown word. A state's arcs hold their own share plus that of the state
    its failure arc leads to, in proportion to BACKOFF, so each state's
    probabilities add up to one.
    """
    n, distinct, once, twice = totals
    if not n:
        return np.zeros(len(sizes))  # nothing learned: the unknown word is all there is
    discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
    share = np.where(word > 0, word - discount, discount * distinct) / n
    starts = np.cumsum(sizes) - sizes
    for arc, state, backoff, first in ((pair, word, BACKOFF[0], word[tokens == np.uint64(END)][0]), (triple, pair, BACKOFF[1], 0.0)):
        seen = np.roll(state, 1)  # sightings of the state before each token
        seen[starts] = first  # a text starts in the state of all texts, which has no pair
        known = arc.copy()
        if state is pair:
            known[starts] = 0
        share = (known + backoff * share) / (seen + backoff)
    return sums(np.log10(share), sizes)


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of runs of values; each run has at least one."""
    return np.add.reduceat(values, np.cumsum(sizes) - sizes)


def score_texts(docs: DataFrame, learn: Column) -> tuple[DataFrame, int]:
    """(doc_id, learned, n_tokens, n_known, base_score, score) per document, and the number of training tokens.

    The model learns from the documents that `learn` selects by doc_id.
    base_score is that of single words with one added to each count; score is
    the automaton's. Null and empty texts consist of their end. Every row
    gives a row, repeated and null doc_ids too; an empty table gives an empty
    table. Other columns are not read.
    """
    blocks, bits = in_blocks(docs)
    blocks = blocks.withColumn("learned", F.coalesce(learn, F.lit(False)))
    arc_bits = min(64, 34 + bits)

    def keys_of(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
        tokens, sizes = words(text_bytes(table))
        counted = np.repeat(table["learned"].to_numpy(), sizes).astype(float)
        return [(tokens, counted), *((arcs(tokens, sizes, n, arc_bits), counted) for n in (1, 2))]

    answers = count_in_corpus(blocks, bits, keys_of, [64, arc_bits, arc_bits])
    totals = statistics(answers, 0)

    def score(table: pa.Table, known: pa.Table) -> pa.Table:
        tokens, sizes = words(text_bytes(table))
        if not len(sizes):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64())],
                            names=["doc_id", "learned", "n_tokens", "n_known", "base_score", "score"])
        word = counts_of_keys(known, 0, tokens)
        pair, triple = (counts_of_keys(known, n, arcs(tokens, sizes, n, arc_bits)) for n in (1, 2))
        base = sums(np.log10((word + 1) / (totals[0] + totals[1] + 1)), sizes)
        return pa.table({"doc_id": table["doc_id"], "learned": table["learned"], "n_tokens": sizes, "n_known": sums((word > 0).astype(np.int64), sizes),
                         "base_score": base, "score": traverse(tokens, sizes, word, pair, triple, totals)})

    known = answers.filter("block is not null").select("block", "kind", "part", "counts")
    return blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(score, SCORES), totals[0]


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them is held out from training."""
    scores, train_tokens = score_texts(read_documents(spark, source_dir), remainder(7) != 2)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known",
                         F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score")
