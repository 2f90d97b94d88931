"""Approximate search for the largest inner products by multiprobe hashing.

Vectors are scaled into the unit ball and lifted onto its sphere, where the
largest inner product is the smallest distance.  Each table cuts a few random
projections into cells of equal width (p-stable hashing); a cell of all of them
is a bucket.  A query visits its own bucket and perturbed ones, in the order of
their estimated success: the squared distances from the query's projections to
the bucket, summed.  Candidates of all tables are ranked by their exact product.

How far to visit depends on the data, so it is measured: for a sample of
queries the true neighbours are found by comparing with every vector, and the
search goes as far as a target share of those needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reportkit.llm.runs import searches
from reportkit.llm.stored import stored
from reportkit.llm.vectors import best_rows, finite_vectors, matrix, query_block
from reportkit.llm.words import mix
from reportkit.session import read_table

NEIGHBOURS = 20
TABLES = 2
CELL = 1.5
BUCKET_VECTORS = 200      # aimed at when the number of projections is chosen
CHUNK_VECTORS = 4096      # larger buckets are searched in parts
SAMPLE_QUERIES = 256
TARGET_RECALL = 0.95


@dataclass
class Hashing:
    """Projections of all tables, and the longest vector, which sets the scale."""

    directions: np.ndarray    # table, component (one more than the vectors have), projection
    shifts: np.ndarray        # table, projection
    longest: float

    def project(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        """Places of vectors on each table's projections, in cells."""
        if queries:
            unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            lift = np.zeros(len(unit))
        else:
            unit = vectors / self.longest
            lift = np.sqrt(np.maximum(0.0, 1.0 - (unit ** 2).sum(axis=1)))
        return np.column_stack([unit, lift]) @ self.directions / CELL + self.shifts[:, None]


def _bucket(cells: np.ndarray) -> np.ndarray:
    """One number for each row of cells."""
    key = np.zeros(len(cells), np.uint64)
    for column in cells.astype(np.int64).T:
        key = mix(key + column.view(np.uint64) + np.uint64(1))
    return key.view(np.int64)


def _cost(place: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Squared distance from a place to cells, per projection."""
    return np.maximum(np.maximum(cells - place, place - cells - 1), 0.0) ** 2


def probes(place: np.ndarray, reach: float) -> np.ndarray:
    """Buckets whose squared distance from ``place`` is at most ``reach``, nearest first."""
    cells, costs = np.empty((1, 0)), np.zeros(1)
    for x in place:
        near = np.arange(np.floor(x - np.sqrt(reach)), np.floor(x + np.sqrt(reach)) + 1)
        total = costs[:, None] + _cost(x, near)
        row, column = np.nonzero(total <= reach)
        cells, costs = np.column_stack([cells[row], near[column]]), total[row, column]
    return cells[np.argsort(costs, kind="stable")]


def top_products(ids: np.ndarray, vectors: np.ndarray, own_ids: np.ndarray, queries: np.ndarray,
                 k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and scores of each query's ``k`` best candidates, ties to the smaller id."""
    for query, own, rough in zip(queries, own_ids, queries @ vectors.T):
        rough[ids == own] = -np.inf
        rows = np.flatnonzero(rough > -np.inf)
        if len(rows) > k:
            last = np.partition(rough, len(rough) - k)[-k]
            # Equal vectors may differ in the last digits here; the scores below agree.
            rows = np.flatnonzero((rough >= last - 1e-9 * (1 + abs(last))) & (rough > -np.inf))
        scores = np.einsum("ij,j->i", vectors[rows], query)
        best = np.lexsort((ids[rows], -scores))[:k]
        yield rows[best], scores[best]


def _sample_neighbours(hashing: Hashing, own_ids: np.ndarray, queries: np.ndarray, k: int):
    """True neighbours of the sample within a task's vectors, and how far each lies in hash cells."""
    places = hashing.project(queries, True)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, vectors = batch["vec_id"].to_numpy(), matrix(batch)
            cells = np.floor(hashing.project(vectors, False))
            for i, (rows, scores) in enumerate(top_products(ids, vectors, own_ids, queries, k)):
                cost = _cost(places[:, i][:, None], cells[:, rows]).sum(axis=2).min(axis=0)
                yield pa.record_batch([np.full(len(rows), own_ids[i]), ids[rows], scores, cost],
                                      ["query_id", "vec_id", "score", "cost"])
    return compare


def _bucket_rows(hashing: Hashing, reach: float | None):
    """A row for each table and bucket: one per vector, or those a query visits."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            for table, places in enumerate(hashing.project(matrix(batch), reach is not None)):
                if reach is None:
                    rows, buckets = np.arange(len(places)), _bucket(np.floor(places))
                else:
                    visited = [_bucket(probes(place, reach)) for place in places]
                    rows = np.repeat(np.arange(len(places)), [len(v) for v in visited])
                    buckets = np.concatenate(visited)
                yield pa.record_batch([np.full(len(rows), table, np.int32), buckets, batch["vec_id"].take(rows)],
                                      ["table", "bucket", "vec_id"])
    return assign


def _search_buckets(k: int):
    """The best candidates of each query among a task's buckets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0

        def best() -> np.ndarray:
            rows = np.concatenate(held)
            rows = rows[np.lexsort((rows["vec"], -rows["score"], rows["query"]))]
            same = (rows["query"][1:] == rows["query"][:-1])
            rows = rows[np.append(True, ~(same & (rows["vec"][1:] == rows["vec"][:-1])))]
            begins = np.flatnonzero(np.append(True, rows["query"][1:] != rows["query"][:-1]))
            rank = np.arange(len(rows)) - np.repeat(begins, np.diff(np.append(begins, len(rows))))
            return rows[rank < k]

        def batch(rows: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch([np.ascontiguousarray(rows[c]) for c in ("query", "vec", "score")],
                                   ["query_id", "vec_id", "score"])

        for candidates, queries in searches(batches, ["table", "bucket", "chunk"]):
            ids, vectors = candidates["vec_id"].to_numpy(), matrix(candidates)
            own = queries["vec_id"].to_numpy()
            for query, (rows, scores) in zip(own, top_products(ids, vectors, own, matrix(queries), k)):
                found = np.empty(len(rows), [("query", np.int64), ("vec", np.int64), ("score", float)])
                found["query"], found["vec"], found["score"] = query, ids[rows], scores
                held.append(found)
                size += len(found)
            if size > 1_000_000:
                held = [best()]
                size = len(held[0])
                if size > 500_000:
                    yield batch(held[0])
                    held, size = [], 0
        if size:
            yield batch(best())
    return run


def nearest_products(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS,
                     recall: float = TARGET_RECALL) -> DataFrame:
    """Each query's ``k`` rows of the largest inner product among those its probes reach.

    ``vectors`` needs ``vec_id`` and ``embedding``; ``is_query`` picks the
    queries by ``vec_id``.  Zero vectors and vectors that can't be compared take
    no part (see ``finite_vectors``); those of different lengths are only compared
    with their like.  ``recall`` is the share of true neighbours that the probes of
    ``SAMPLE_QUERIES`` sampled queries must reach.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner
    product in double precision, ties to the smaller ``vec_id``.  A query that
    reaches fewer than ``k`` candidates is compared with all.
    """
    spark = vectors.sparkSession
    rows = finite_vectors(vectors).withColumn("width", F.size("embedding")).withColumn(
        "norm", F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))).where("norm > 0")
    rows = stored(rows, "vectors")
    found = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    # One row per length of vectors.
    for alike in rows.groupBy("width").agg(F.count("*").alias("rows"), F.max("norm").alias("longest")).orderBy("width").collect():
        own = rows.where(F.col("width") == alike["width"]).select("vec_id", "embedding")
        found = found.unionByName(_nearest_alike(own, is_query, k, recall, alike))
    return found


def _nearest_alike(rows: DataFrame, is_query: Column, k: int, recall: float, common: Row) -> DataFrame:
    """``nearest_products`` of vectors of one length; ``common`` tells how many and how long."""
    spark = rows.sparkSession
    queries = rows.where(is_query)
    sample = queries.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_QUERIES).toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    projections = max(2, round(np.log(common["rows"] / BUCKET_VECTORS) / np.log(4)))
    random = np.random.default_rng(7)
    hashing = Hashing(random.standard_normal((TABLES, common["width"] + 1, projections)),
                      random.random((TABLES, projections)), common["longest"])
    neighbours = rows.mapInArrow(
        _sample_neighbours(hashing, sample["vec_id"].to_numpy(), matrix(sample), k),
        "query_id long, vec_id long, score double, cost double")
    true = best_rows(neighbours.withColumn("score", F.struct("score", "cost")), k)
    reach = true.agg(F.percentile("score.cost", F.lit(recall))).first()[0] or 0.0

    indexed = rows.mapInArrow(_bucket_rows(hashing, None), "table int, bucket long, vec_id long")
    sizes = stored(indexed.groupBy("table", "bucket").count().select(
        "table", "bucket", F.ceil(F.col("count") / CHUNK_VECTORS).alias("chunks")), "bucket-sizes")
    chunk = F.pmod(F.xxhash64("vec_id"), F.col("chunks"))
    block = query_block(queries.count()).cast("long")
    candidates = (indexed.join(sizes, ["table", "bucket"]).withColumn("chunk", chunk)
                  .withColumn("block", F.lit(0).cast("long")))
    asked = (queries.mapInArrow(_bucket_rows(hashing, reach), "table int, bucket long, vec_id long")
             .join(sizes, ["table", "bucket"])
             .withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
             .withColumn("block", block))
    found = (candidates.unionByName(asked).drop("chunks").join(rows, "vec_id")
             .repartition("table", "bucket", "chunk")
             .sortWithinPartitions("table", "bucket", "chunk", "block")
             .mapInArrow(_search_buckets(k), "query_id long, vec_id long, score double"))
    best = stored(best_rows(found.distinct(), k), "nearest")
    wanted = min(k, common["rows"] - 1)
    served = best.groupBy("query_id").count().where(F.col("count") >= wanted)
    missed = stored(queries.join(served, F.col("vec_id") == F.col("query_id"), "left_anti"), "short-queries")
    if missed.isEmpty():
        return best
    parts = -(-common["rows"] // CHUNK_VECTORS)
    whole = F.lit(0).alias("table"), F.lit(0).cast("long").alias("bucket")
    all_rows = rows.select("*", *whole, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("chunk"),
                           F.lit(0).cast("long").alias("block"))
    asked = missed.select("*", *whole, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("chunk"),
                          query_block(queries.count()).cast("long").alias("block"))
    rest = (all_rows.unionByName(asked).repartition("chunk").sortWithinPartitions("table", "bucket", "chunk", "block")
            .mapInArrow(_search_buckets(k), "query_id long, vec_id long, score double"))
    complete = best.join(missed.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti")
    return complete.unionByName(best_rows(rest, k))


def run_nearest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest found for every twentieth vector."""
    return nearest_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
