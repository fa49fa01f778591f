"""Document quality from a byte-level convolutional network in numpy.

Learned filters slide over every byte of a text. The text is read in
overlapping chunks; each filter's strongest response per chunk is kept, and
the highest and the mean response over all chunks give one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.llm.common import id_and_text, read_documents, saved, text_bytes

FILTERS, WIDTH, CHUNK = 12, 4, 256
TRAIN_DOCUMENTS = 2_000  # labelled documents that training sees, about
TRAIN_BYTES = 32_000_000  # and the length of all their texts together, at most


@dataclass
class Network:
    """filters[position, byte, filter]; weights of the highest responses, then of the mean ones, then the bias."""

    filters: np.ndarray
    weights: np.ndarray

    def pooled(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Per chunk and filter: the strongest response, and where it is in the text."""
        data = np.frombuffer(text + bytes(WIDTH), np.uint8)  # padded, so short and empty texts have a chunk too
        best, places = [], []
        for start in range(0, len(data) - WIDTH + 1, CHUNK):
            part = data[start:start + CHUNK + WIDTH - 1]  # overlaps the next chunk, so no window is missed
            response = self.filters[0][part[:len(part) - WIDTH + 1]]
            for i in range(1, WIDTH):
                response += self.filters[i][part[i:len(part) - WIDTH + 1 + i]]
            at = response.argmax(axis=0)
            best.append(response[at, np.arange(FILTERS)])
            places.append(at + start)
        return np.maximum(np.array(best), 0), np.array(places)

    def features(self, chunks: np.ndarray) -> np.ndarray:
        return np.concatenate([chunks.max(axis=0), chunks.mean(axis=0), [1.0]])

    def score(self, text: bytes) -> float:
        """Probability that the text is of good quality."""
        return float(1 / (1 + np.exp(-np.clip(self.features(self.pooled(text)[0]) @ self.weights, -30, 30))))


def train(texts: list[bytes], labels: list[int], steps: int = 500, seed: int = 1) -> Network:
    """Fit filters and weights by stochastic gradient steps (Adam), weighting both labels alike.

    Few texts are gone through more often, so that `steps` are taken in any case.
    """
    rng = np.random.default_rng(seed)
    net = Network(rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), rng.normal(0, 0.1, 2 * FILTERS + 1))
    good = sum(labels)
    if not 0 < good < len(labels):  # nothing to tell apart
        net.weights[:] = 0
        net.weights[-1] = 0.0 if not labels else 4.0 if good else -4.0
        return net
    share = {1: len(labels) / (2 * good), 0: len(labels) / (2 * (len(labels) - good))}
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (net.filters, net.weights)]
    step, batch = 0, 16
    for _ in range(-(-steps * batch // len(texts))):
        order = rng.permutation(len(texts))
        for begin in range(0, len(order), batch):
            grads = [np.zeros_like(net.filters), np.zeros_like(net.weights)]
            for k in order[begin:begin + batch]:
                chunks, places = net.pooled(texts[k])
                x = net.features(chunks)
                error = (1 / (1 + np.exp(-np.clip(x @ net.weights, -30, 30))) - labels[k]) * share[labels[k]] / batch
                grads[1] += error * x
                back = np.repeat(error * net.weights[None, FILTERS:-1] / len(chunks), len(chunks), axis=0)
                back[chunks.argmax(axis=0), np.arange(FILTERS)] += error * net.weights[:FILTERS]
                back[chunks <= 0] = 0
                data = np.frombuffer(texts[k] + bytes(WIDTH), np.uint8)
                for i in range(WIDTH):
                    np.add.at(grads[0][i], (data[places + i], np.arange(FILTERS)[None, :]), back)
            step += 1
            for p, g, m in zip((net.filters, net.weights), grads, moments):
                m[0] = 0.9 * m[0] + 0.1 * g
                m[1] = 0.99 * m[1] + 0.01 * g * g
                p -= 0.01 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)
    return net


def training_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text, quality) of about TRAIN_DOCUMENTS labelled documents, whole texts.

    Ids are chosen by their hash from the labels alone, so only they meet
    the texts, in a broadcast join that doesn't shuffle any text. Labels
    other than 0 and 1 take no part.
    """
    known = labels.filter("quality in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("id")).agg(F.min("quality").alias("quality"))
    share = min(1.0, TRAIN_DOCUMENTS / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).limit(2 * TRAIN_DOCUMENTS)
    return id_and_text(docs).join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).select("doc_id", "text", "quality")


def fit_quality(docs: DataFrame, labels: DataFrame) -> Network:
    """Train on whole texts of a bounded sample of labelled documents.

    The sample has about TRAIN_DOCUMENTS documents. Those that would take
    it over TRAIN_BYTES in total, shortest first, are left out whole.
    """
    sample = saved(training_sample(docs, labels), "training_sample")
    upto = F.sum(F.octet_length("text")).over(Window.orderBy(F.octet_length("text"), "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    rows = sample.withColumn("upto", upto).filter(F.col("upto") <= TRAIN_BYTES).collect()
    return train([r.text.encode() for r in rows], [r.quality for r in rows])


def score_quality(docs: DataFrame, network: Network) -> DataFrame:
    """(doc_id, score): quality of every whole text, from 0 to 1.

    Null texts are scored as empty ones, which get one defined score. Every
    row gives a row, repeated and null doc_ids too; an empty table gives an
    empty table. Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([network.score(t) for t in text_bytes(batch)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], names=["doc_id", "score"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, network: Network, least: float = 0.5) -> DataFrame:
    """The rows of `docs` whose text scores `least` or more, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([network.score(t or b"") >= least for t in text_bytes(batch)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def remainder(of: int) -> Column:
    """crc32 of the doc_id's digits, modulo `of`: a fixed fold for each document."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(of))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document; a third of them is held out from training."""
    docs = read_documents(spark, source_dir)
    held_out = remainder(3) == 1
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").filter(~held_out)
    return score_quality(docs, fit_quality(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
