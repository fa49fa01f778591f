"""Nearest neighbours by inner product, from forests of random-projection trees.

Vectors are dealt into blocks, and each block grows its own forest over all
its vectors. Every query is sent to every block. There it searches all trees
through one priority queue that always opens the branch with the smallest
distance to a passed split, and is compared exactly with the vectors of the
leaves it reaches. The best of each block are then ranked together.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TREES, LEAF, LEAVES = 16, 64, 60
LEAF_SHARE = 40  # leaves of fuller blocks hold one part in so many: a query is then compared with the same share of any block
BLOCKS, BLOCK_ROWS = 24, 250_000  # at least so many blocks, of about so many vectors at most
FOUND = "query_id long, vec_id long, score double"


@dataclass
class Forest:
    """Inner nodes have a normal, a threshold and two children; a negative child is leaf -child - 1."""

    normals: np.ndarray
    thresholds: np.ndarray
    children: list[tuple[int, int]]
    roots: list[int]
    leaves: list[np.ndarray]


def grow(vectors: np.ndarray, trees: int, leaf: int, seed: int = 1) -> Forest:
    """Split at the median along the line between two random points until at most `leaf` rows are left."""
    rng = np.random.default_rng(seed)
    normals, thresholds, children, leaves = [], [], [], []

    def split(rows: np.ndarray) -> int:
        if len(rows) > leaf:
            for _ in range(5):
                a, b = vectors[rng.choice(rows, 2, replace=False)]
                along = vectors[rows] @ (a - b)
                middle = float(np.median(along))
                left = along < middle
                if left.any():
                    node, length = len(normals), np.linalg.norm(a - b)
                    normals.append((a - b) / length)
                    thresholds.append(middle / length)
                    children.append((0, 0))
                    children[node] = split(rows[left]), split(rows[~left])
                    return node
        leaves.append(rows)  # few enough, or all alike
        return -len(leaves)

    roots = [split(np.arange(len(vectors))) for _ in range(trees)]
    return Forest(np.array(normals).reshape(-1, vectors.shape[1]), np.array(thresholds), children, roots, leaves)


def nearest_leaves(forest: Forest, margins: list[float], most: int) -> list[np.ndarray]:
    """Leaves in the order in which one queue over all trees reaches them; `margins` are the query's distances to the splits."""
    queue, found = [(0.0, root) for root in forest.roots], []
    heapq.heapify(queue)
    while queue and len(found) < most:
        passed, node = heapq.heappop(queue)
        while node >= 0:
            margin = margins[node]
            far, near = forest.children[node]
            if margin < 0:
                near, far = far, near
            heapq.heappush(queue, (max(passed, abs(margin)), far))
            node = near
        found.append(forest.leaves[-node - 1])
    return found


class Block:
    """The vectors of one block with their forest."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int):
        once = list({(i, v.tobytes()): n for n, (i, v) in enumerate(zip(ids.tolist(), vectors))}.values())
        self.ids, self.vectors = ids[once], vectors[once]
        # One more component gives all vectors the same length: the largest inner product is then the closest.
        square = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.forest = grow(np.column_stack([self.vectors, np.sqrt(square.max() - square)]), trees,
                           max(LEAF, len(once) // LEAF_SHARE))

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, leaves: int) -> pa.RecordBatch:
        """The best k of the block for each query, ties at the end included in the order of their ids."""
        margins = queries @ self.forest.normals[:, :-1].T - self.forest.thresholds
        columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
        for own, query, margin in zip(ids, queries, margins):
            reached = np.zeros(len(self.ids), bool)
            reached[np.concatenate(nearest_leaves(self.forest, margin.tolist(), leaves))] = True
            rows = np.flatnonzero(reached & (self.ids != own))
            near = self.vectors[rows]
            # Row by row, so that equal vectors get exactly equal scores.
            score = np.einsum("ij,ij->i", near, np.broadcast_to(query, near.shape))
            if len(score) > k:
                close = np.flatnonzero(score >= np.partition(score, -k)[-k])
                rows, score = rows[close], score[close]
            best = np.lexsort((self.ids[rows], -score))[:k]
            for column, values in zip(columns, (np.full(len(best), own), self.ids[rows[best]], score[best])):
                column.append(values)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], names=["query_id", "vec_id", "score"])


def usable(vector: str = "embedding") -> Column:
    """Whether a vector is neither null nor zero and all its components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def as_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: Column, k: int = 20, trees: int = TREES, leaves: int = LEAVES) -> DataFrame:
    """(query_id, rank, vec_id, score): up to k nearest vectors of each row that `queries` selects.

    Nearness is the largest inner product in double precision; ties go to the
    smaller vec_id. A row is not its own neighbour. Vectors that are null,
    zero, not finite or of another length than most take no part, nor do rows
    without a vec_id; repeated rows count once. An empty table gives an empty
    table. Other columns are not read. `leaves` is how many leaves a query
    opens in each block: more find more of the true neighbours.
    """
    rows = (vectors.withColumn("is_query", F.coalesce(queries, F.lit(False))).filter(usable() & F.col("vec_id").isNotNull())
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"), "is_query"))
    width, total = rows.agg(F.mode(F.size("v"), True), F.count("*")).first()
    rows = rows.filter(F.size("v") == F.lit(width))
    blocks = BLOCKS + total // BLOCK_ROWS

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reads each block's vectors, then its queries, which are never held together."""
        at, members, block = None, [], None
        for batch in batches:
            key = batch.column("block").to_numpy() * 2 + batch.column("asks").to_numpy()
            edges = np.flatnonzero(np.diff(key, prepend=-1, append=-1))
            for a, b in zip(edges, edges[1:]):
                if key[a] // 2 != at:
                    at, members, block = key[a] // 2, [], None
                ids, v = batch.column("vec_id")[a:b].to_numpy(), as_matrix(batch.column("v")[a:b])
                if not key[a] % 2:
                    members.append((ids, v))
                elif members:
                    block = block or Block(*map(np.concatenate, zip(*members)), trees)
                    yield block.search(ids, v, k, leaves)

    members = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("long").alias("block"), F.lit(0).alias("asks"), "vec_id", "v")
    asked = rows.filter("is_query").select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
                                           F.lit(1).alias("asks"), "vec_id", "v")
    found = (members.unionByName(asked).repartition("block").sortWithinPartitions("block", "asks", "vec_id")
             .mapInArrow(search, FOUND).distinct())
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched among all."""
    return nearest(spark.read.parquet(f"{source_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
