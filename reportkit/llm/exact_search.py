"""Exact search for the largest inner products with k-d trees.

Vectors are dealt to shards at random.  Each shard builds a k-d tree: halves at
the median of the widest dimension, each with the tightest box around its
vectors.  A box bounds the inner product of everything in it, so a search opens
the most promising box first and stops when no box can reach its k-th score.
A query is first searched in one shard; the k-th score found there goes with it
to all others.

Every query meets every shard, in blocks of queries; what grows with the
product of both is only the arithmetic that the bounds can't avoid.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.llm.runs import searches
from reportkit.llm.stored import stored
from reportkit.llm.vectors import best_rows, finite_vectors, matrix, query_block
from reportkit.session import read_table

SCALE = 1024
NEIGHBOURS = 10
SHARD_VECTORS = 1 << 17   # 64 MB for vectors of 64 components
LEAF_VECTORS = 128
NO_SCORE = -(1 << 63)


class BoxTree:
    """A k-d tree over rows of whole numbers, with inner products exact in doubles or longs."""

    def __init__(self, points: np.ndarray, ids: np.ndarray):
        largest = float(np.abs(points).max(initial=0))
        self.exact = largest * largest * points.shape[1] < 2.0 ** 53
        self.points, self.ids = points.astype(float) if self.exact else points, ids
        self.rows: list[np.ndarray] = []
        self.halves: list[tuple[int, int] | None] = []
        self._grow(np.arange(len(points)))
        self.low = np.stack([self.points[r].min(axis=0) for r in self.rows])
        self.high = np.stack([self.points[r].max(axis=0) for r in self.rows])
        self.smallest_id = np.array([ids[r].min() for r in self.rows])

    def _grow(self, rows: np.ndarray) -> int:
        node = len(self.rows)
        self.rows.append(rows)
        self.halves.append(None)
        if len(rows) > LEAF_VECTORS:
            own = self.points[rows]
            widest = int(np.argmax(own.max(axis=0) - own.min(axis=0)))
            order = np.argpartition(own[:, widest], len(rows) // 2)
            self.halves[node] = (self._grow(rows[order[:len(rows) // 2]]),
                                 self._grow(rows[order[len(rows) // 2:]]))
        return node

    def search(self, queries: np.ndarray, own_ids: np.ndarray, floors: np.ndarray,
               k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of each query's best rows, those under its floor left out."""
        fits = self.exact and float(np.abs(queries).max(initial=0)) * float(
            max(np.abs(self.low).max(), np.abs(self.high).max())) * queries.shape[1] < 2.0 ** 53
        kind = float if fits else np.int64
        points, queries = self.points.astype(kind, copy=False), queries.astype(kind)
        bounds = (np.maximum(queries, 0) @ self.high.astype(kind).T
                  + np.minimum(queries, 0) @ self.low.astype(kind).T)
        for query, own, floor, bound in zip(queries, own_ids, floors, bounds):
            ids, scores = self.ids[:0], np.empty(0, kind)
            heap = [(-bound[0], 0)]
            while heap:
                reach, node = heapq.heappop(heap)
                if -reach < floor:
                    break
                if len(ids) == k and (-reach < scores[-1] or -reach == scores[-1] and self.smallest_id[node] > ids[-1]):
                    continue
                if self.halves[node]:
                    for half in self.halves[node]:
                        heapq.heappush(heap, (-bound[half], half))
                    continue
                rows = self.rows[node]
                new = points[rows] @ query
                good = (new >= (scores[-1] if len(ids) == k else floor)) & (self.ids[rows] != own)
                ids, scores = np.append(ids, self.ids[rows[good]]), np.append(scores, new[good])
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
            yield ids, scores.astype(np.int64)


def _search_shards(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, of = None, None
        for candidates, queries in searches(batches, ["width", "shard"]):
            if candidates is not of:
                tree, of = BoxTree(matrix(candidates), candidates["vec_id"].to_numpy()), candidates
            own = queries["vec_id"].to_numpy()
            found = list(tree.search(matrix(queries), own, queries["floor"].to_numpy(), k))
            yield pa.record_batch([np.repeat(own, [len(ids) for ids, _ in found]),
                                   np.concatenate([ids for ids, _ in found]),
                                   np.concatenate([scores for _, scores in found])],
                                  ["query_id", "vec_id", "score"])
    return run


def largest_products(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, scale: int = SCALE) -> DataFrame:
    """Each query's ``k`` rows of the largest inner product, exactly.

    ``vectors`` needs ``vec_id`` and ``embedding``; ``is_query`` picks the
    queries among them by ``vec_id``.  Components are turned into
    floor(``scale`` * component), so products are whole numbers.  Vectors that
    can't be compared take no part (see ``finite_vectors``); those of different
    lengths are only compared with their like.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to
    the smaller ``vec_id``; a query is never its own result.
    """
    whole = stored(finite_vectors(vectors).select(
        "vec_id", F.size("embedding").alias("width"),
        F.transform("embedding", lambda x: F.floor(x * scale)).alias("embedding")), "whole-vectors")
    shards = max(1, -(-whole.count() // SHARD_VECTORS))
    home = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    floor = F.lit(NO_SCORE).cast("long")
    candidates = whole.select("width", home.alias("shard"), F.lit(0).cast("long").alias("block"),
                              "vec_id", "embedding", floor.alias("floor"))
    queries = whole.where(is_query)
    queries = queries.withColumn("block", query_block(queries.count()).cast("long")).withColumn("home", home)

    def search(asked: DataFrame) -> DataFrame:
        rows = candidates.unionByName(asked.select(*candidates.columns))
        return (rows.repartition("width", "shard").sortWithinPartitions("width", "shard", "block")
                .mapInArrow(_search_shards(k), "query_id long, vec_id long, score long"))

    first = search(queries.withColumn("shard", F.col("home")).withColumn("floor", floor))
    if shards == 1:
        return best_rows(first, k)
    first = stored(first, "home-results")
    floors = first.groupBy("query_id").agg(
        F.when(F.count("*") >= k, F.min("score")).otherwise(floor).alias("floor"))
    others = (queries.join(floors, F.col("vec_id") == F.col("query_id"), "left")
              .withColumn("floor", F.coalesce("floor", floor))
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard <> home"))
    return best_rows(first.union(search(others)), k)


def run_largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 largest integer products of every hundredth vector with all others."""
    return largest_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
