"""Draw documents so that the corpus looks like a target.

Words and pairs of neighbouring words are counted in hash buckets, once over the
corpus and once over the target.  A bucket's gain is the logarithm of how much
more often the target uses it; a document's weight is the mean gain of its
features.  Gumbel noise turns the highest weights into a draw without
replacement in proportion to the weights' exponentials, fixed by the seed and
the document's id.

The lowest score that is still drawn is found without a sort.  Every partition
tells the median of the rows that are left and how many there are.  The median of
those medians, weighted by the counts, has at least a quarter of all rows on
either side, so each pass drops that much until it meets the row in question.
Only the rows drawn are put in order.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportkit.llm.stored import stored
from reportkit.llm.words import LOWER, Words, read_words
from reportkit.session import read_table

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 25
SEED = 7
LONG_WORD = 64            # longer words are summed one by one
REWRITE = 8               # the rows left are written anew once so many times fewer
NO_ID = (1 << 63) - 1     # orders a missing id after all others
KEYS = ["key", "id", "place"]

# Digits, letters and everything outside ASCII belong to words.
IN_WORD = np.ones(256, bool)
IN_WORD[:128] = False
IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True


def _crc_table() -> np.ndarray:
    """What each byte does to a CRC-32, of the polynomial that zip files use."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC = _crc_table()


def _crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """The CRC-32 of each word, or of what is ``before`` it and the word."""
    out = np.zeros(len(starts), np.uint32) if before is None else before.copy()
    out ^= np.uint32(0xFFFFFFFF)
    live = np.flatnonzero(ends - starts <= LONG_WORD)
    at, end = starts[live], ends[live]
    while len(live):
        out[live] = CRC[(out[live] ^ data[at]) & 255] ^ out[live] >> np.uint32(8)
        at = at + 1
        more = at < end
        live, at, end = live[more], at[more], end[more]
    out ^= np.uint32(0xFFFFFFFF)
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        out[i] = zlib.crc32(data[starts[i]:ends[i]], 0 if before is None else int(before[i]))
    return out


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, Words]]:
    """For some texts at a time: the bucket of each word and of each pair that it
    begins, and whether both words of the pair stand in one text."""
    for words in read_words(texts, IN_WORD):
        data = LOWER[words.data]
        single = _crc32(data, words.starts, words.ends)
        blank = CRC[(single ^ np.uint32(0xFFFFFFFF) ^ np.uint32(32)) & 255] \
            ^ (single ^ np.uint32(0xFFFFFFFF)) >> np.uint32(8) ^ np.uint32(0xFFFFFFFF)
        pairs = _crc32(data, words.starts[1:], words.ends[1:], blank[:-1])
        together = np.ones(max(len(single) - 1, 0), bool)
        edges = words.first[1:-1]
        together[edges[(edges > 0) & (edges < len(single))] - 1] = False
        yield single % BUCKETS, pairs % BUCKETS, together, words


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for single, pairs, together, _ in _features(batch["text"]):
            counts += np.bincount(single, minlength=BUCKETS) + np.bincount(pairs[together], minlength=BUCKETS)
    found = np.flatnonzero(counts)
    yield pa.record_batch([found, counts[found]], ["bucket", "count"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(_count, "bucket long, count long").groupBy("bucket").sum("count").collect():
        counts[row[0]] = row[1]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousandfold logarithm of how much more often the target uses each bucket."""
    total, target_total = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * total / ((s + 1.0) * target_total)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weigh(gains: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, weights = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for single, pairs, together, words in _features(batch["text"]):
                worth = gains[single]
                worth[:-1] += np.where(together, gains[pairs], 0)
                sums = np.concatenate([[0], np.cumsum(worth)])[words.first]
                count = np.maximum(2 * np.diff(words.first) - 1, 0)
                counts.append(count)
                weights.append(np.diff(sums) // np.maximum(count, 1))
            yield pa.record_batch([batch["doc_id"], np.concatenate(counts), np.concatenate(weights)],
                                  ["doc_id", "n_features", "weight"])
    return weigh


def _noise(seed: int) -> Column:
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.ln(-F.ln((drawn + 0.5) / 4294967296)))


def _medians(pivot: tuple | None):
    """The rows of a partition before and after ``pivot``: how many, and their median."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.stack([batch[k].to_numpy() for k in KEYS]) for batch in batches if batch.num_rows]
        if not parts:
            return
        keys = np.concatenate(parts, axis=1)
        keys = keys[:, np.lexsort(keys[::-1])]
        before, same = np.zeros(keys.shape[1], bool), np.ones(keys.shape[1], bool)
        for values, value in zip(keys, pivot or ()):
            before |= same & (values < value)
            same &= values == value
        cut = int(before.sum())
        rest = cut + (int(same.sum()) if pivot else 0)
        for after, side in enumerate((keys[:, :cut], keys[:, rest:])):
            size = side.shape[1]
            if size:
                middle = side[:, (size - 1) // 2]
                yield pa.record_batch([[after], [size], *[[int(v)] for v in middle]], ["after", "size", *KEYS])
    return find


def last_of_first(rows: DataFrame, count: int) -> tuple:
    """The ``KEYS`` of row number ``count`` (from 1) in the order of these keys.

    ``rows`` is a stored table with more than ``count`` - 1 rows, no two alike in ``KEYS``.
    """
    key, schema = F.struct(*KEYS), "after long, size long, " + ", ".join(f"{k} long" for k in KEYS)
    pivot, left, written, wanted = None, rows, None, count
    while True:
        # One row or two from each partition.
        medians = left.select(*KEYS).mapInArrow(_medians(pivot), schema).collect()
        before = sum(m["size"] for m in medians if not m["after"])
        if pivot and wanted == before + 1:
            return pivot
        after = not pivot or wanted > before
        if pivot:
            bound = F.struct(*[F.lit(v).alias(k) for k, v in zip(KEYS, pivot)])
            left = left.where(key > bound if after else key < bound)
            wanted -= before + 1 if after else 0
        side = sorted((tuple(m[k] for k in KEYS), m["size"]) for m in medians if m["after"] == after)
        sizes = np.cumsum([size for _, size in side])
        pivot = side[int(np.searchsorted(sizes, sizes[-1] / 2))][0]
        written = written or sizes[-1]
        if sizes[-1] * REWRITE < written:
            left, written = stored(left.select(*KEYS), "rows-left"), sizes[-1]


def resample_to_target(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
                       seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents of ``min_words`` or more, likest to ``target`` first.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``, ``target`` needs
    ``text``; other columns are ignored.  Words are runs of letters, digits and
    all characters outside ASCII, without the case of A to Z.

    Returns a row per input row: ``doc_id``, ``n_features``, ``weight``, ``score``
    and ``rank``, from 1 on in falling order of scores, NULL for rows not drawn.
    Equal scores are ordered by ``doc_id``, those without one last.  A missing text
    has no features and the weight 0.  Rows without an id share their noise.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                  .mapInArrow(_weigh(gains), "doc_id long, n_features long, weight long")
                  .withColumn("score", F.col("weight") + _noise(seed))
                  .select("*", (-F.col("score")).alias("key"), F.coalesce("doc_id", F.lit(NO_ID)).alias("id"),
                          F.monotonically_increasing_id().alias("place")), "scored-documents")
    long_enough = F.col("n_features") >= 2 * min_words - 1
    count = percent * rows.where(long_enough).count() // 100
    out = ["doc_id", "n_features", "weight", "score"]
    if not count:
        return rows.select(*out, F.lit(None).cast("long").alias("rank"))
    last = last_of_first(rows.where(long_enough), count)
    drawn = long_enough & (F.struct(*KEYS) <= F.struct(*[F.lit(v).alias(k) for k, v in zip(KEYS, last)]))
    # Scores lie within some ten thousand values, so few rows share one.
    higher = Window.orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    earlier = rows.where(drawn).groupBy("key").count().select(
        "key", F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("earlier"))
    ranked = (rows.where(drawn).withColumn("number", F.row_number().over(Window.partitionBy("key").orderBy("id", "place")))
              .join(earlier, "key").select(*out, (F.col("earlier") + F.col("number")).alias("rank")))
    return ranked.unionByName(rows.where(~drawn).select(*out, F.lit(None).cast("long").alias("rank")))


def run_resample_to_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of all documents, drawn to resemble the benchmark's texts."""
    return resample_to_target(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
