"""Shards of near equal size whose documents lie close together in their metadata.

A k-d tree over metadata: the documents of a node are split at a weighted
median of the dimension in which they spread widest, until every leaf has its
share of the bytes.  A median is found by summing bytes into buckets of the
dimension's value and splitting only the bucket that the median falls into, so
a node of any size is only ever summed.  Ties are ordered by the text's checksum:
equal texts stay together unless there are too many of them for one shard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportkit.llm.stored import stored
from reportkit.session import read_table

SHARDS = 40
ROW_BYTES = 16            # a row's bytes besides its text
DIMENSIONS = ("lang", "n_bytes")
COORDINATE_BITS, CHECKSUM_BITS, ROW_BITS = 20, 20, 22
KEY_BITS = COORDINATE_BITS + CHECKSUM_BITS + ROW_BITS
ROUND_BITS = (10, 10, 10, 10, 11, 11)     # of the key, settled in one pass each
KEPT_TOGETHER = 0.05      # of a shard: equal texts up to this size are not split
SLOT_ROWS = 100_000       # rows numbered in one task


@dataclass
class Node:
    """Shards ``first`` up to ``end``, not yet told apart."""

    first: int
    end: int

    @property
    def middle(self) -> int:
        return (self.first + self.end) // 2


def _small_table(spark: SparkSession, columns: str, rows: list[tuple]) -> DataFrame:
    """A table of at most one row per shard."""
    values = ", ".join(f"({', '.join(map(str, row))})" for row in rows)
    return F.broadcast(spark.sql(f"SELECT * FROM VALUES {values} AS t({columns})"))


def _coordinates(docs: DataFrame, dimensions: tuple[str, ...]) -> list[Column]:
    """Each dimension on a scale of ``COORDINATE_BITS``: numbers between their extremes,
    other values by hash."""
    kinds = dict(docs.dtypes)
    top = (1 << COORDINATE_BITS) - 1
    numeric = [d for d in dimensions if kinds[d] != "string"]
    ends = docs.agg(*[f(d).cast("double") for d in numeric for f in (F.min, F.max)]).first() if numeric else []
    out = []
    for d in dimensions:
        if d in numeric:
            low, high = (ends[2 * numeric.index(d) + i] or 0.0 for i in (0, 1))
            value = (F.col(d) - F.lit(low)) * (top / (high - low) if high > low else 0.0)
        else:
            value = F.pmod(F.xxhash64(d), F.lit(top))
        out.append(F.coalesce(value.cast("long"), F.lit(0).cast("long")))
    return out


def _medians(rows: DataFrame, nodes: list[Node], total: int, shards: int) -> dict[int, int]:
    """For each node, the key at which its bytes split in proportion to its shards.

    ``rows`` has ``node``, ``key`` and ``size``.
    """
    spark = rows.sparkSession
    sizes = {r["node"]: r["size"] for r in rows.groupBy("node").agg(F.sum("size").alias("size")).collect()}
    # Per node: where its median lies (begin of a range of keys) and the bytes wanted from there on.
    state = {n.first: (0, sizes.get(n.first, 0) * (n.middle - n.first) / (n.end - n.first)) for n in nodes}
    open_nodes, bits = dict(state), KEY_BITS
    found: dict[int, int] = {}
    for settled in ROUND_BITS:
        span, bits = 1 << bits, bits - settled
        ranges = _small_table(spark, "node, begin, need", [
            (k, f"{begin}L", f"{need}D") for k, (begin, need) in open_nodes.items()])
        sums = (rows.join(ranges, "node").where((F.col("key") >= F.col("begin")) & (F.col("key") < F.col("begin") + span))
                .groupBy("node", "need", F.shiftright("key", bits).alias("bucket"))
                .agg(F.sum("size").alias("size"), F.min("key").alias("low"), F.max("key").alias("high")))
        running = Window.partitionBy("node").orderBy("bucket")
        cuts = (sums.withColumn("until", F.sum("size").over(running)).where("until >= need")
                .groupBy("node").agg(F.min(F.struct("bucket", "until", "size", "low", "high", "need")).alias("cut")))
        next_nodes = {}
        for node, cut in ((r["node"], r["cut"]) for r in cuts.collect()):
            before = cut["until"] - cut["size"]
            whole = cut["low"] >> ROW_BITS == cut["high"] >> ROW_BITS     # one text, or equal ones
            if cut["low"] == cut["high"] or whole and cut["size"] <= KEPT_TOGETHER * total / shards or not bits:
                nearer_end = cut["until"] - cut["need"] < cut["need"] - before
                found[node] = cut["high"] + 1 if nearer_end else cut["low"]
            else:
                next_nodes[node] = (cut["bucket"] << bits, cut["need"] - before)
        open_nodes = next_nodes
        if not open_nodes:
            break
    return found


def assign_shards(docs: DataFrame, shards: int = SHARDS, dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Deal documents to ``shards`` shards of near equal bytes.

    ``docs`` needs ``doc_id``, ``text`` and the columns named in
    ``dimensions``, which may also name ``n_bytes``, the length of the text;
    other columns are ignored.  A document's size is its UTF-8
    bytes plus 16; a missing text has no bytes and the checksum of an empty one.

    Returns a row per input row: ``doc_id``, ``size``, ``text_crc32``,
    ``shard`` and ``slot``, its number in the shard, without gaps from 0.
    Rows equal in all of these are alike, so it does not matter which is which.
    """
    spark = docs.sparkSession
    binary = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    own = [d for d in dimensions if d != "n_bytes"]
    rows = stored(docs.select("doc_id", *own, F.octet_length(binary).cast("long").alias("n_bytes"),
                              F.crc32(binary).alias("text_crc32")), "document-metadata")
    places = _coordinates(rows, dimensions)
    tie = (F.shiftleft(F.shiftright("text_crc32", 32 - CHECKSUM_BITS), ROW_BITS)
           + F.shiftrightunsigned(F.xxhash64("doc_id", "text_crc32"), 64 - ROW_BITS))
    rows = rows.select("doc_id", (F.col("n_bytes") + ROW_BYTES).alias("size"), "text_crc32",
                       F.array(*places).alias("place"), tie.alias("tie"), F.lit(0).alias("node"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    nodes = [Node(0, shards)] if total else []
    while nodes := [n for n in nodes if n.end - n.first > 1]:
        spread = rows.groupBy("node").agg(*[
            (F.max(F.col("place")[i]) - F.min(F.col("place")[i])).alias(f"d{i}") for i in range(len(dimensions))])
        widest = {r["node"]: max(range(len(dimensions)), key=lambda i: r[i + 1]) for r in spread.collect()}
        chosen = _small_table(spark, "node, widest, middle", [
            (n.first, widest.get(n.first, 0), n.middle) for n in nodes])
        key = F.shiftleft(F.get("place", F.col("widest")), CHECKSUM_BITS + ROW_BITS) + F.col("tie")
        medians = _medians(rows.join(chosen, "node").select("node", key.alias("key"), "size"), nodes, total, shards)
        splits = _small_table(spark, "node, widest, middle, median", [
            (n.first, widest.get(n.first, 0), n.middle, f"{medians.get(n.first, 0)}L") for n in nodes])
        rows = rows.join(splits, "node", "left").withColumn(
            "node", F.when(key >= F.col("median"), F.col("middle")).otherwise(F.col("node"))) \
            .drop("widest", "middle", "median")
        nodes = [half for n in nodes for half in (Node(n.first, n.middle), Node(n.middle, n.end))]
    return _number(stored(rows.select("doc_id", "size", "text_crc32", F.col("node").alias("shard")), "shards"))


def _number(rows: DataFrame) -> DataFrame:
    """Add ``slot``: rows are numbered in parts of each shard, each after the parts before it."""
    parts = max(1, -(-rows.count() // SLOT_ROWS))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    return (rows.withColumn("number", F.row_number().over(within) - 1).join(starts, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("number")).alias("slot")))


def run_assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    return assign_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
