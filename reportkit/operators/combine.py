"""Joins and set operations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; keeps the left key columns.

    Spark plans ``<=>`` as an ordinary hash or sort-merge join key.
    """
    tmp = {k: f"__r_{k}" for k in keys}
    r = right.select(*[F.col(c).alias(tmp.get(c, c)) for c in right.columns])
    cond = [left[k].eqNullSafe(r[tmp[k]]) for k in keys]
    return left.join(r, cond, how).drop(*tmp.values())


def unmatched(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Left rows that have no partner on the right (an anti join)."""
    return left.join(right, on, "left_anti")


def with_match_flag(left: DataFrame, keys: DataFrame, on: Sequence[str],
                    flag: str) -> DataFrame:
    """Add a boolean ``flag``: does the row's key occur in ``keys``?

    ``keys`` is reduced to distinct values first, so the join never repeats a
    left row however often a key occurs on the right.
    """
    marks = keys.select(*on).distinct().withColumn(flag, F.lit(True))
    return (left.join(marks, list(on), "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def match_merge(left: DataFrame, right: DataFrame, by: Sequence[str],
                left_flag: str = "in_left", right_flag: str = "in_right") -> DataFrame:
    """Merge two tables by key with a flag per input telling where each key came from.

    A full outer join on ``by``; NULL keys never match.  Each side must hold
    one row per key (aggregate first), as a merge by key would.
    """
    lf = left.withColumn(left_flag, F.lit(True))
    rf = right.withColumn(right_flag, F.lit(True))
    joined = lf.join(rf, list(by), "full_outer")
    return joined.withColumns({left_flag: F.coalesce(F.col(left_flag), F.lit(False)),
                               right_flag: F.coalesce(F.col(right_flag), F.lit(False))})


def stack_batches(dfs: Iterable[DataFrame], tag: str = "item", start: int = 0) -> DataFrame:
    """Positional union that keeps duplicates and numbers each input."""
    out = None
    for i, df in enumerate(dfs, start=start):
        tagged = df.withColumn(tag, F.lit(i))
        out = tagged if out is None else out.union(tagged)
    if out is None:
        raise ValueError("no inputs")
    return out


def append_rows(base: DataFrame, data: DataFrame) -> DataFrame:
    """Append rows matching columns by name."""
    return base.unionByName(data)


def compare_tables(original: DataFrame, converted: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """List the keys on which two versions of a result differ.

    Each side holds one row per key; NULL equals NULL, in keys and values alike.
    Returns the keys, ``difference`` (``original_only``, ``converted_only`` or
    ``changed``) and both values, ``original_<value>`` and ``converted_<value>``.
    Keys that agree give no row.
    """
    left = original.select(F.struct(*keys).alias("l"), F.col(value).alias("original"))
    right = converted.select(F.struct(*keys).alias("r"), F.col(value).alias("converted"))
    same = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    difference = (F.when(F.col("r").isNull(), F.lit("original_only")).when(F.col("l").isNull(), F.lit("converted_only"))
                  .when(~F.col("original").eqNullSafe(F.col("converted")), F.lit("changed")))
    key = F.coalesce("l", "r")
    return (left.join(right, same, "full_outer").withColumn("difference", difference)
            .where(F.col("difference").isNotNull())
            .select(*[key[k].alias(k) for k in keys], "difference", F.col("original").alias(f"original_{value}"),
                    F.col("converted").alias(f"converted_{value}")))
