"""Near-duplicate documents by compressed MinHash sketches.

A document's set holds its distinct shingles of five words.  The set's hashes
are dealt to buckets, and each bucket keeps its smallest hash as the number of
leading zeros plus the mantissa bits that follow (HyperMinHash), two bytes in
all.  Bands of registers propose candidates, the registers' Jaccard estimate,
corrected for chance collisions of the compressed values, drops most of them,
and the full sets decide the rest.

Skew.  Documents with equal sets are one node from the start.  Within a bucket
of equal bands, every node is first compared with one leader only.  Nodes that
are then connected need no further comparison; what is left of a bucket is
compared in blocks of bounded size.  No step lists all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.llm.components import connected
from reportkit.llm.runs import key_runs
from reportkit.llm.stored import stored
from reportkit.llm.words import mix, read_words, window_hashes
from reportkit.session import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 80       # percent: intersection over union
BANDS, BAND_REGISTERS, FOLDS = 20, 4, 4
COARSE = BANDS * BAND_REGISTERS
REGISTERS = COARSE * FOLDS
MANTISSA_BITS = 10
EMPTY = np.uint16(0xFFFF)
NO_ID = (1 << 63) - 1     # stands for a missing doc_id
ANY_WORD = r"[^\x20\x09-\x0D]"
BLOCK_NODES = 512         # nodes of one block; two blocks meet in one comparison


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    for words in read_words(texts):
        hashes = words.hashes(lower=True)
        windows = window_hashes(hashes, SHINGLE_WORDS)
        for begin, end in zip(words.first[:-1], words.first[1:]):
            if end - begin >= SHINGLE_WORDS:
                yield np.unique(windows[begin:end - SHINGLE_WORDS + 1])
            elif end > begin:
                yield window_hashes(hashes[begin:end], end - begin) ^ np.uint64(end - begin)
            else:
                yield hashes[:0]


def _set_id(shingles: np.ndarray) -> int | None:
    """One number for the whole set: equal sets share it, and two of a billion
    different sets share it with a chance under 3 %."""
    if not len(shingles):
        return None
    return int(mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64).astype(np.int64))


def _registers(shingles: np.ndarray) -> np.ndarray:
    """Smallest hash per bucket, as (leading zeros, mantissa) in an order-keeping code."""
    smallest = np.zeros(REGISTERS, np.uint64)
    # Shingles ascend, so of those written to a bucket the last one is its smallest.
    down = shingles[::-1]
    smallest[down % np.uint64(REGISTERS)] = (down >> np.uint64(11)) + np.uint64(1)
    length = np.frexp(smallest.astype(float))[1]           # 54 less the leading zeros
    shift = length - 1 - MANTISSA_BITS
    mantissa = np.where(shift >= 0, smallest >> np.maximum(shift, 0).astype(np.uint64),
                        smallest << np.maximum(-shift, 0).astype(np.uint64))
    code = (length.astype(np.uint64) << np.uint64(MANTISSA_BITS)) | (
        mantissa & np.uint64((1 << MANTISSA_BITS) - 1))
    return np.where(smallest == 0, EMPTY, code).astype(np.uint16)


def _bands(registers: np.ndarray) -> np.ndarray:
    """A key for each band of the registers folded to ``COARSE`` buckets; empty bands have none."""
    coarse = registers.reshape(FOLDS, COARSE).min(axis=0)
    packed = np.ascontiguousarray(coarse).view(np.uint64)
    keys = mix(packed ^ mix(np.arange(1, BANDS + 1, dtype=np.uint64)))
    return keys[packed != np.uint64(0xFFFFFFFFFFFFFFFF)].view(np.int64)


def _chance_collisions(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Chance that registers of two disjoint sets of these sizes agree."""
    a, b = np.maximum(a / REGISTERS, 1e-9), np.maximum(b / REGISTERS, 1e-9)
    total = 0.0
    for zeros in range(40):
        high = 2.0 ** -zeros
        cells = np.exp(-(a + b) * high / 2) - np.exp(-(a + b) * high)
        total = total + high / 2 ** (MANTISSA_BITS + 1) * cells
    return total * a * b / (a + b)


# By size class, four to a doubling: the chance changes little within one.
_SIZES = 2.0 ** (np.arange(161) / 4)
CHANCE = _chance_collisions(_SIZES[:, None], _SIZES)


def estimate(left: np.ndarray, right: np.ndarray, n_left: np.ndarray,
             n_right: np.ndarray) -> np.ndarray:
    """Jaccard estimate of register rows (last axis), corrected for chance collisions."""
    used = ((left != EMPTY) | (right != EMPTY)).sum(axis=-1)
    same = ((left == right) & (left != EMPTY)).sum(axis=-1)
    classes = [np.rint(4 * np.log2(np.maximum(n, 1))).astype(int) for n in (n_left, n_right)]
    chance = CHANCE[classes[0], classes[1]]
    return (same / np.maximum(used, 1) - chance) / (1 - chance)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for shingles in _sets(batch["text"]):
            registers = _registers(shingles)
            rows.append((len(shingles), _set_id(shingles), _bands(registers), registers.tobytes()))
        n, ids, bands, registers = zip(*rows) if rows else ([], [], [], [])
        yield pa.record_batch([batch["doc_id"], batch["mark"], pa.array(n, pa.int64()), pa.array(ids, pa.int64()),
                               pa.array(bands, pa.list_(pa.int64())),
                               pa.array(registers, pa.binary())],
                              ["doc_id", "mark", "n_shingles", "set_id", "bands", "registers"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(_sets(batch["text"]))
        yield pa.record_batch([pa.array(map(_set_id, sets), pa.int64()),
                               pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                              ["set_id", "shingles"])


def _as_registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _least_estimate(percent: int) -> float:
    """The estimate's lower limit for pairs at ``percent``: five standard errors under it."""
    similarity = percent / 100
    return similarity - 5 * (similarity * (1 - similarity) / REGISTERS) ** 0.5


def _close(similarity: float):
    """Keeps pairs whose estimate lets them reach ``similarity``."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = estimate(_as_registers(batch["registers_a"]), _as_registers(batch["registers_b"]),
                            batch["n_a"].to_numpy(), batch["n_b"].to_numpy()) >= similarity
            yield batch.select(["a", "b"]).filter(pa.array(near))
    return keep


def _connect_blocks(percent: int):
    """Links that connect the components of each block: estimated, then confirmed on full sets.

    A pair that the block's earlier links connect is left out, so a block of
    ``n`` nodes gives fewer than ``n`` links.
    """
    similarity = _least_estimate(percent)

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in key_runs(batches, ["band", "low", "high"]):
            nodes, labels = block["set_id"].to_numpy(), block["component"].to_numpy().copy()
            registers, sets = _as_registers(block["registers"].combine_chunks()), block["shingles"].combine_chunks()
            n = np.diff(sets.offsets.to_numpy())
            shingles = [s.view(np.uint64) for s in np.split(sets.flatten().to_numpy(), np.cumsum(n)[:-1])]
            links = []
            for i in range(len(nodes) - 1):
                others = np.flatnonzero(labels[i + 1:] != labels[i]) + i + 1
                if not len(others):
                    continue
                near = estimate(registers[others], registers[i], n[others], n[i]) >= similarity
                others = others[near]
                if not len(others):
                    continue
                theirs = np.concatenate([shingles[j] for j in others])
                at = np.minimum(np.searchsorted(shingles[i], theirs), n[i] - 1)
                common = np.add.reduceat(shingles[i][at] == theirs, np.cumsum(n[others]) - n[others], dtype=np.int64)
                linked = others[100 * common >= percent * (n[i] + n[others] - common)]
                for label, first in zip(*np.unique(labels[linked], return_index=True)):
                    links.append((nodes[i], nodes[linked[first]]))
                    labels[labels == label] = labels[i]
            if links:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*links)], ["a", "b"])
    return connect


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    both = (pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("in_a")), "a")
            .join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("in_b")), "b"))
    common = F.size(F.array_intersect("in_a", "in_b")).cast("long")
    return (both.select("a", "b", common.alias("common"),
                        (F.size("in_a").cast("long") + F.size("in_b")).alias("sizes"))
            .where(F.expr(f"100 * common >= {percent} * (sizes - common)")).select("a", "b"))


def _place() -> Column:
    """Orders rows by id, those without one last, and rows of one id by text."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "mark")


def _grouped(docs: DataFrame, percent: int) -> DataFrame:
    """``doc_id``, ``mark`` (a hash of the text), ``n_shingles`` and ``first``, the place of
    the group's first row, for every row; texts without words have no ``first``."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("mark"), "text")
    signed = stored(docs.mapInArrow(
        _signatures, "doc_id long, mark long, n_shingles long, set_id long, bands array<long>, registers binary"),
        "signatures")
    nodes = signed.where("set_id is not null").groupBy("set_id").agg(
        F.min(_place()).alias("place"), F.first("n_shingles").alias("n_shingles"))
    banded = signed.where("set_id is not null").select("set_id", F.explode("bands").alias("band"))
    buckets = (banded.groupBy("band")
               .agg(F.min("set_id").alias("leader"), F.max("set_id").alias("last"))
               .where("leader < last").select("band", "leader"))
    members = stored(banded.distinct().join(buckets, "band"), "band-members")

    wanted = members.select("set_id").distinct()
    # Copies of a text are reduced to one before they meet in a task.
    registers = signed.select("set_id", "registers", "n_shingles").dropDuplicates(["set_id"]) \
        .join(wanted, "set_id", "left_semi")
    registers = stored(registers, "registers")
    sources = nodes.join(wanted, "set_id", "left_semi").select("place.doc_id")
    limit = _least_estimate(percent)

    def side(name: str) -> DataFrame:
        return registers.select(F.col("set_id").alias(name), F.col("registers").alias(f"registers_{name}"),
                                F.col("n_shingles").alias(f"n_{name}"))

    led = (members.where("set_id > leader").select(F.col("leader").alias("a"), F.col("set_id").alias("b"))
           .distinct().join(side("a"), "a").join(side("b"), "b")
           .mapInArrow(_close(limit), "a long, b long"))
    led = stored(led, "leader-pairs")
    sets = stored(docs.join(sources, docs.doc_id.eqNullSafe(sources.doc_id), "left_semi")
                  .mapInArrow(_shingle_sets, "set_id long, shingles array<long>")
                  .dropDuplicates(["set_id"]), "shingle-sets")
    links = stored(_confirm(led, sets, percent), "leader-links")
    groups = connected(links)

    # Buckets that still hold more than one component, beyond pairs with their leader.
    labelled = (members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
                .withColumn("component", F.coalesce("component", "set_id")))
    open_buckets = (labelled.groupBy("band")
                    .agg(F.count("*").alias("size"), F.min("component").alias("low"),
                         F.max("component").alias("high"))
                    .where("size > 2 and low < high")
                    .select("band", F.ceil(F.col("size") / BLOCK_NODES).alias("parts")))
    part = F.pmod(F.xxhash64("set_id"), F.col("parts"))
    blocks = (labelled.join(open_buckets, "band").withColumn("part", part)
              .join(registers.select("set_id", "registers"), "set_id").join(sets, "set_id")
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .select("band", F.least("part", "other").alias("low"),
                      F.greatest("part", "other").alias("high"),
                      "set_id", "component", "registers", "shingles"))
    more = stored(blocks.repartition("band", "low", "high").sortWithinPartitions("band", "low", "high")
                  .mapInArrow(_connect_blocks(percent), "a long, b long").distinct(), "block-links")
    groups = connected(links.union(more)) if not more.isEmpty() else groups

    named = nodes.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .withColumn("component", F.coalesce("component", "set_id"))
    first = named.groupBy("component").agg(F.min("place").alias("first"))
    named = named.join(first, "component").select("set_id", "first")
    return (signed.select("doc_id", "mark", "n_shingles", "set_id").join(named, "set_id", "left")
            .select("doc_id", "mark", "n_shingles", "first"))


def near_duplicates(docs: DataFrame, percent: int = MIN_SIMILARITY) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words
    are compared with A to Z in lower case.  A text of fewer than five words
    has one shingle, all of it; one without words, or a missing one, has none
    and is linked with nothing.

    Returns a row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` reachable over links, itself included) and
    ``kept`` (whether this is that document).  Rows that repeat a ``doc_id``
    are rows of their own, and all that carry the group's smallest id are
    kept; a missing id is never the smallest unless its group has no other.
    """
    first = F.coalesce("first.doc_id", "doc_id")
    return _grouped(docs, percent).select("doc_id", "n_shingles", first.alias("component_id"),
                                          F.col("doc_id").eqNullSafe(first).alias("kept"))


def drop_copies(docs: DataFrame, percent: int = MIN_SIMILARITY) -> DataFrame:
    """Keep one row of each group of near duplicates.

    Groups are those of ``near_duplicates``; the row of the smallest ``doc_id``
    stays, one without an id only if its group has no other.  Each row is judged
    by its id and text together, so rows that share an id or have none do not
    stand for one another.  Rows without words all stay.  All columns stay.
    """
    columns = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    has_words = F.coalesce(F.col("text").rlike(ANY_WORD), F.lit(False))
    own_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("_doc")
    copies = _grouped(docs, percent).where(_place() > F.col("first")).select(own_id, F.col("mark").alias("_mark"))
    kept = (docs.where(has_words).select(columns, own_id, F.xxhash64("text").alias("_mark"), "text")
            .join(copies.distinct(), ["_doc", "_mark"], "left_anti"))
    # Rows that repeat the kept one; they lie together after the join.
    return kept.dropDuplicates(["_doc", "_mark", "text"]).select("row.*").union(docs.where(~has_words))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, linked from 85 % similarity."""
    return near_duplicates(read_table(spark, data_dir, "documents"), percent=85)
