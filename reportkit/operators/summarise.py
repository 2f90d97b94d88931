"""Aggregations: counts, class summaries, delimited value lists, ranks, estimates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportkit.operators.combine import null_safe_join


def count_by(df: DataFrame, by: Sequence[str], out: str = "rows") -> DataFrame:
    """Rows per key (NULL is a key like any other)."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(out))


def count_distinct_by(df: DataFrame, by: Sequence[str], col: str, out: str) -> DataFrame:
    """Distinct non-NULL values of ``col`` per key, in one grouped job for all keys."""
    return df.groupBy(*by).agg(F.count_distinct(col).alias(out))


def concat_distinct(df: DataFrame, by: Sequence[str], value: str, out: str,
                    sep: str = ",") -> DataFrame:
    """One ``sep``-joined string of each group's distinct non-NULL values, sorted.

    Values are compared and sorted as exact text (binary order); empty and
    blank strings are values.  A group with none gets empty text.  The set is
    built by partial aggregation, so repeats are dropped before the shuffle.
    """
    return df.groupBy(*by).agg(
        F.concat_ws(sep, F.array_sort(F.collect_set(value))).alias(out))


def class_summary(df: DataFrame, cls: str, value: str, stat_name: str, count_name: str,
                  totals: bool = True, level_col: str = "level") -> DataFrame:
    """Maximum of ``value`` and row count per class, optionally with an overall row.

    Class rows get ``level`` set to the class column's name; the overall row
    gets ``level = 'all'`` and a NULL class.  The overall row is
    computed from the per-class rows, so the input is aggregated only once.
    """
    per_class = df.groupBy(cls).agg(F.max(value).alias(stat_name),
                                    F.count(F.lit(1)).alias(count_name))
    rows = per_class.select(F.lit(cls).alias(level_col), cls, stat_name, count_name)
    if not totals:
        return rows
    overall = per_class.agg(F.max(stat_name).alias(stat_name),
                            F.sum(count_name).alias(count_name))
    overall = overall.select(F.lit("all").alias(level_col),
                             F.lit(None).cast(df.schema[cls].dataType).alias(cls),
                             stat_name, F.coalesce(F.col(count_name), F.lit(0)).alias(count_name))
    return rows.unionByName(overall)


def summary_by_classes(df: DataFrame, classes: Sequence[str], measures: Sequence[Column],
                       type_col: str = "type", each: str | None = None, sums: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``measures`` for every set of ``classes``, from none (the overall row) to all.

    ``type`` tells which classes a row is for: the last class counts 1, the one
    before it 2, then 4 and so on.  Classes outside the set are NULL, so it also
    tells a subtotal from a class whose value is NULL.  Every row of ``df`` is
    counted once per set: aggregate it first where rows repeat their classes.

    With ``each``, ``measures`` see one row per set, its classes and value of ``each``,
    with the columns ``sums`` summed, so that counting ``each`` counts distinct values.
    Deal the rows out by ``each`` first: then none of these copies is shuffled.
    """
    every = (1 << len(classes)) - 1
    if each:
        sets = F.array(*[F.struct(F.lit(kind).alias(type_col), *[
            (F.col(c) if kind >> place & 1 else F.lit(None).cast(df.schema[c].dataType)).alias(c)
            for place, c in zip(reversed(range(len(classes))), classes)]) for kind in range(every + 1)])
        once = (df.select(each, *sums, F.inline(sets)).groupBy(each, type_col, *classes)
                .agg(*[F.sum(c).alias(c) for c in sums]))
        return once.groupBy(type_col, *classes).agg(*measures)
    found = df.cube(*classes).agg((every - F.grouping_id()).cast("int").alias(type_col), *measures)
    return found.select(type_col, *[c for c in found.columns if c != type_col])


def top_by_count(df: DataFrame, key: str, out: str = "rows") -> DataFrame:
    """Keys with the most rows, all of them when several tie.

    The maximum is a scalar subquery over the per-key counts, so the plan is
    two aggregations and a filter: no sort of all keys, no single-task window.
    Nothing comes back when the input is empty.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(out))
    return counts.where(F.col(out) == counts.agg(F.max(out)).scalar())


def rank_by_count(counts: DataFrame, count_col: str, out: str = "rank") -> DataFrame:
    """Rank keys by a count, largest first, ties sharing a rank with gaps after.

    rank = 1 + number of keys with a strictly larger count.  Ranking every key
    in one ordered window would put all keys in one task; instead the ranks
    are computed over the histogram of counts (one row per distinct count
    value, a small table) and joined back on the count.
    """
    hist = counts.groupBy(count_col).agg(F.count(F.lit(1)).alias("__keys"))
    above = Window.orderBy(F.col(count_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(count_col,
                        (F.coalesce(F.sum("__keys").over(above), F.lit(0)) + 1)
                        .cast("int").alias(out))
    return counts.join(ranks, count_col)


def sketch_distinct(value: str, lg_k: int = 14) -> Column:
    """Aggregate: estimated distinct count from a DataSketches HLL sketch.

    With ``lg_k`` 14 the relative standard error is about 0.8%; small groups
    stay in the sketch's sparse mode (compact and close to exact), and the
    buffers shuffled per group are bounded whatever the data size.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k))


def distinct_estimate(df: DataFrame, by: Sequence[str], value: str, out: str,
                      lg_k: int = 14, exact_below: int = 100) -> DataFrame:
    """Estimated distinct ``value`` count per group, exact for small groups.

    A sketch per group (``sketch_distinct``) gives the estimate without
    shuffling the distinct pairs.  Groups whose estimate is below a safe
    margin over ``exact_below`` are recounted exactly from their own rows, so
    small counts are always exact.
    """
    est = df.groupBy(*by).agg(sketch_distinct(value, lg_k).alias("__est"))
    margin = 2 * exact_below
    small = est.where(F.col("__est") < margin).select(*by)
    small_rows = null_safe_join(df.select(*by, value), small, list(by), "left_semi")
    exact = small_rows.groupBy(*by).agg(F.count_distinct(value).alias("__exact"))
    return (null_safe_join(est, exact, list(by), "left")
            .select(*by, F.coalesce(F.col("__exact"), F.col("__est")).cast("bigint").alias(out)))


def exists_flag(cond: Column) -> Column:
    """Aggregate: does any row of the group satisfy ``cond``?"""
    return F.max(F.when(cond, F.lit(True)).otherwise(F.lit(False)))
