"""Find benchmark items inside training documents by winnowed fingerprints.

A document is contaminated where it holds ``length`` consecutive words of an
item.  Both sides are read as groups of four words, and of the groups in every
window of ``length`` words only the one with the smallest hash is kept.  Equal
windows keep equal groups, so a document and an item that share a window share a
fingerprint: none is missed.  Only documents that do are read again; there each
hit is extended to the windows that chose it, and these are compared word by
word with the item's.

All of it is DataFrame functions.  Documents meet items only in joins on
fingerprints and on whole windows, which Spark broadcasts while the benchmark is
small and shuffles otherwise.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.llm.stored import stored
from reportkit.session import read_table

LENGTH = 10
GROUP_WORDS = 4
# What parts words: all of ASCII but digits and letters; texts are lower-cased from A to Z first.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]++"
KEY = ["mark", "check"]      # 96 bits of hash stand for a row: its id and its text


def _words(text: str) -> Column:
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def _over_runs(rows: DataFrame, column: str, size: int, combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Replace each value of an array by that of the ``size`` values from it on.

    Runs grow from two shorter ones that may overlap, so a few passes do for any size.
    """
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        later = F.slice(column, step + 1, F.greatest(F.size(column), F.lit(1)))
        rows = rows.withColumn(column, F.zip_with(column, later, combine))
        covered += step
    return rows


def _with_smallest_groups(rows: DataFrame, length: int) -> DataFrame:
    """Add ``smallest``: for each window of ``length`` of the ``words``, its smallest group hash."""
    size = min(GROUP_WORDS, length)
    rows = rows.withColumn("smallest", F.transform("words", lambda word: F.xxhash64(word)))
    rows = _over_runs(rows, "smallest", size, lambda a, b: F.xxhash64(a, b))
    # The last groups are cut short by the end of the text; no whole window holds them.
    rows = _over_runs(rows, "smallest", length - size + 1, lambda a, b: F.least(a, b))
    windows = F.greatest(F.size("words") - (length - 1), F.lit(0))
    return rows.withColumn("smallest", F.slice("smallest", 1, windows))


def _fingerprints(docs: DataFrame, length: int) -> DataFrame:
    """Each fingerprint of a document with the windows that chose it: ``count`` from ``start`` on."""
    def changed(value: Column, i: Column) -> Column:
        return F.when((i == 0) | (value != F.get("smallest", i - 1)),
                      F.struct(value.alias("fingerprint"), i.alias("start")))

    def counted(run: Column, i: Column) -> Column:
        following = F.coalesce(F.get("runs", i + 1)["start"], F.col("windows"))
        return F.struct(run["fingerprint"].alias("fingerprint"), run["start"].alias("start"),
                        (following - run["start"]).alias("count"))

    runs = (_with_smallest_groups(docs.select(*KEY, _words("text").alias("words")), length)
            .select(*KEY, F.size("smallest").alias("windows"),
                    F.filter(F.transform("smallest", changed), lambda run: run.isNotNull()).alias("runs")))
    return (runs.select(*KEY, F.explode(F.transform("runs", counted)).alias("run"))
            .select(*KEY, F.lit(length).alias("length"), "run.*"))


def _item_windows(items: DataFrame, length: int) -> DataFrame:
    """Each window of the items of one window length, with its fingerprint and its words."""
    def window(value: Column, i: Column) -> Column:
        return F.struct(value.alias("fingerprint"), F.array_join(F.slice("words", i + 1, length), " ").alias("window"))

    return (_with_smallest_groups(items.where(F.col("length") == length), length)
            .select("item_id", "length", F.explode(F.transform("smallest", window)).alias("w"))
            .select("item_id", "length", "w.*"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _covered(spans: Column) -> Column:
    """How many places an array of (start, end) covers."""
    def add(seen: Column, span: Column) -> Column:
        new = span["end"] - F.greatest(span["start"], seen["reach"])
        return F.struct((seen["places"] + F.greatest(new, F.lit(0))).alias("places"),
                        F.greatest(span["end"], seen["reach"]).alias("reach"))

    return F.aggregate(F.array_sort(spans), F.struct(F.lit(0).alias("places"), F.lit(0).alias("reach")),
                       add, lambda seen: seen["places"])


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, length: int = LENGTH) -> DataFrame:
    """Report the benchmark items in each document.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored.  Words are compared without the case of
    A to Z and without marks.  An item of fewer than ``length`` words counts where
    all of it occurs; an item without words never does.

    Returns a row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    any item's window), ``items`` (the ids found, as sorted texts) and ``spans``
    (from which word to before which, overlaps included).  A missing text has no
    words.  Items that share an id count once, and those without an id only as hits.
    """
    docs = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("mark"), F.hash("text", "doc_id").alias("check"), "text")
    counted = docs.select("doc_id", *KEY, F.size(_words("text")).alias("n_words"))
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), _words("text").alias("words")) \
        .withColumn("length", F.least(F.size("words"), F.lit(length)))
    # At most ``length`` different values.
    lengths = sorted(row[0] for row in items.select("length").distinct().collect() if row[0])
    if not lengths:
        return counted.select("doc_id", "n_words", F.lit(0).alias("n_hit"), F.array().cast("array<string>").alias("items"),
                              F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    windows = stored(_union([_item_windows(items, n) for n in lengths]).distinct(), "item-windows")

    by_print = _union([_fingerprints(docs, n) for n in lengths]).join(
        windows.select("length", "fingerprint").distinct(), ["length", "fingerprint"], "left_semi")
    hits = stored(by_print.groupBy(*KEY).agg(F.collect_set(F.struct("length", "start", "count")).alias("hits")),
                  "fingerprint-hits")

    def places(hit: Column) -> Column:
        return F.transform(F.sequence(hit["start"], hit["start"] + hit["count"] - 1), lambda start: F.struct(
            start.alias("start"), hit["length"].alias("length"),
            F.array_join(F.slice("words", start + 1, hit["length"]), " ").alias("window")))

    # Exploding an array of one keeps Spark from splitting the text anew for every window.
    candidates = (docs.join(hits, KEY).select(*KEY, F.explode(F.array(_words("text"))).alias("words"), "hits")
                  .select(*KEY, F.explode(F.flatten(F.transform("hits", places))).alias("w")).select(*KEY, "w.*"))
    found = stored(candidates.join(windows.select("length", "window").distinct(), ["length", "window"], "left_semi")
                   .distinct(), "item-hits")
    spans = found.groupBy(*KEY).agg(F.array_sort(F.collect_list(
        F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("spans"))
    ids = (found.select(*KEY, "length", "window").distinct()
           .join(windows.select("length", "window", "item_id"), ["length", "window"])
           .groupBy(*KEY).agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    return (counted.join(spans.join(ids, KEY, "left"), KEY, "left")
            .select("doc_id", "n_words", F.coalesce(_covered(F.col("spans")), F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans")))


def run_find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items in all documents, as counts and a digest of the item ids."""
    found = find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), F.col("n_hit").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
