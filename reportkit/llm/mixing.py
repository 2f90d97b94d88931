"""Mix sources to target weights by thresholds on a hash.

Every document has a hash.  A source is taken whole as often as its target
allows, and once more for the documents whose hash lies under a threshold.
Words are summed by source and hash bucket; the first bucket that no longer
fits the budget is the only one that is split further, until it holds a single
document.  What is then left of the budget is filled in the same way from the
shorter documents beyond the threshold.  Nothing is sorted, and a source of
any size is only ever summed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportkit.llm.stored import release_unused, stored
from reportkit.session import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_REPEATS = 2
HASH_BITS, BUCKET_BITS = 60, 12
FILLINGS = 4              # the threshold, and three fillings from ever shorter documents


def word_count(text: Column) -> Column:
    """Words of a text; a missing one has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def position(seed: int) -> Column:
    """A document's place on the hash line, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float,
                   max_repeats: int) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has a row per source (``source``, ``source_size``).  Sources in
    code point order, a missing one last, get the weights in turn.  No target
    exceeds ``max_repeats`` times its source; what is cut off is shared out
    again by weight.
    """
    # One row per source: these windows never see documents.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    cap = F.col("source_size") * float(max_repeats)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)) \
        .withColumn("cap", cap).withColumn("full_at", F.col("cap") / F.col("weight"))
    # If the sources that fill up first are full, the rest share evenly per weight.
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    shared = weighed.withColumn("level", level)
    final = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)
    return shared.withColumn("final", final.getField("level")).select(
        "source", "source_size",
        F.when(F.col("final").isNull(), F.col("cap"))
        .otherwise(F.least("cap", F.col("final") * F.col("weight"))).alias("target"))


def _threshold(rows: DataFrame, needs: DataFrame) -> DataFrame:
    """For each source, the hash below which its ``rows`` hold about ``need`` words, never more.

    Returns ``source``, ``until`` (the threshold) and ``need`` (what is still missing).
    """
    state = needs.select("source", "need", F.lit(0).cast("long").alias("begin"))
    for low_bits in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        width = 1 << low_bits
        span = width << BUCKET_BITS
        inside = (rows.join(state.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
                  .where((F.col("hash") >= F.col("begin")) & (F.col("hash") < F.col("begin") + span)))
        bucket = F.shiftright(F.col("hash"), low_bits)
        sums = inside.groupBy("source", bucket.alias("bucket")).agg(
            F.sum("size").alias("size"), F.count("*").alias("rows"))
        running = Window.partitionBy("source").orderBy("bucket")
        sums = sums.withColumn("total", F.sum("size").over(running))
        joined = sums.join(state.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        # The first bucket that no longer fits, and the words that stand before it.
        cut = joined.where("total > need").groupBy("source").agg(
            F.min(F.struct("bucket", (F.col("total") - F.col("size")).alias("before"), "rows")).alias("cut"))
        new = stored(state.join(cut.withColumnRenamed("source", "s"),
                                F.col("source").eqNullSafe(F.col("s")), "left")
                     .join(joined.groupBy(F.col("source").alias("t")).agg(F.max("total").alias("all")),
                           F.col("source").eqNullSafe(F.col("t")), "left")
                     .select("source",
                             F.when(F.col("cut").isNull(), F.col("need") - F.coalesce("all", F.lit(0)))
                             .otherwise(F.col("need") - F.col("cut.before")).alias("need"),
                             F.when(F.col("cut").isNull(), F.col("begin") + span)
                             .otherwise(F.col("cut.bucket") * width).alias("begin"),
                             F.coalesce("cut.rows", F.lit(0)).alias("rows")), "thresholds")
        state = new.drop("rows")
        if new.where("rows > 1").isEmpty():
            break
    return state.withColumnRenamed("begin", "until")


def _limits(rows: DataFrame, weights: tuple[float, ...], share: float, max_repeats: int) -> DataFrame:
    """What decides the copies of a source's documents, one row per source ``of``.

    ``rows`` has ``source``, ``size`` and ``hash``.
    """
    targets = stored(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")),
                                    weights, share, max_repeats), "source-targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    limits = targets.withColumn("whole", whole.cast("int")).withColumnRenamed("source", "of")
    needs = limits.select(F.col("of").alias("source"),
                          (F.col("target") - F.col("whole") * F.col("source_size")).alias("need"))
    free = rows
    for i in range(FILLINGS):
        reached = _threshold(free, needs)
        limits = stored(limits.join(
            reached.select(F.col("source").alias("reached"), F.col("until").alias(f"until_{i}"),
                           # The next filling takes documents of at most a quarter of the gap.
                           (F.col("need") / 4).alias(f"short_{i}")),
            F.col("of").eqNullSafe(F.col("reached"))).drop("reached"), "source-limits")
        release_unused(rows.sparkSession)
        needs = reached.select("source", "need")
        free = rows.join(limits, F.col("source").eqNullSafe(F.col("of"))) \
            .where(~_taken_again(i + 1) & (F.col("size") <= F.col(f"short_{i}"))).select(*rows.columns)
    return limits


def _taken_again(fillings: int = FILLINGS) -> Column:
    """Whether one more copy of a document is taken, by its ``hash`` and ``size``."""
    again = F.col("hash") < F.col("until_0")
    for i in range(1, fillings):
        again = again | (F.col("hash") < F.col(f"until_{i}")) & (F.col("size") <= F.col(f"short_{i - 1}"))
    return again & (F.col("size") > 0)


COPIES = "whole + cast(again AS int)"


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                max_repeats: int = MAX_REPEATS, seed: int = 1) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  The mix holds ``share`` times the words of all documents, dealt
    to the sources by weight (see ``source_targets``).

    Returns a row per input row: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` and ``copies``.  Equal rows are taken or left
    together; a document without words is only taken with its whole source.
    Reruns give the same mix.
    """
    rows = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                              position(seed).alias("hash")), "document-sizes")
    limits = _limits(rows, weights, share, max_repeats)
    return (rows.join(limits, F.col("source").eqNullSafe(F.col("of"))).withColumn("again", _taken_again())
            .select("doc_id", "source", "size", "source_size", "target", F.expr(COPIES).alias("copies")))


def take_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
             max_repeats: int = MAX_REPEATS, seed: int = 1) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with all their columns."""
    sized = docs.select(F.struct("*").alias("doc"), "source", word_count(F.col("text")).alias("size"),
                        position(seed).alias("hash"))
    limits = _limits(stored(sized.drop("doc"), "document-sizes"), weights, share, max_repeats)
    return (sized.join(limits, F.col("source").eqNullSafe(F.col("of"))).withColumn("again", _taken_again())
            .withColumn("copy", F.explode(F.expr(f"array_repeat(0, {COPIES})"))).select("doc.*"))


def run_mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents, in words taken per document."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
