"""Order-dependent operators: running totals, numbering, runs, first/last flags.

Running work over a customer's history is a window partitioned by customer.
When one customer holds a large share of all rows, that window is a single
task.  The ``bucket`` variants split each key's history into ordered buckets
(an hour, a day, a range of line numbers), run the window inside each
(key, bucket) partition, and add an offset carried from the key's earlier
buckets.  The offsets come from a per-(key, bucket) aggregate, so no task
ever holds a whole hot key.  Where a history has few different times or rows,
these are aggregated before the window instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_B = "__bucket"
GROUP_PARTS = 64    # that a group is dealt into where its rows need no order


def _cols(xs) -> list:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def _zero(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.lit("1970-01-01").cast(dtype)
    return F.lit(0).cast(dtype)


def _surrogates(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Add NULL-safe key columns: for each key its value with NULL replaced, and a NULL flag.

    Plain equality on these pairs matches NULL with NULL.  Partitioning a
    window, an aggregate and a join on the same surrogate columns lets the
    join reuse the window's shuffle instead of shuffling the rows again.
    Returns the frame and the surrogate names (value then flag, per key).
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols, names = {}, []
    for k in keys:
        v, z = f"__sv_{k}", f"__sz_{k}"
        cols[v] = F.coalesce(F.col(k), _zero(types[k]))
        cols[z] = F.col(k).isNull()
        names += [v, z]
    return df.withColumns(cols), names


def running_total_by_value(df: DataFrame, value: str, by: Sequence[str], order: str,
                           out: str, nulls: str = "skip") -> DataFrame:
    """As ``running_total`` over one order column that has far fewer values than rows.

    The rows are summed per key and order value, the window runs over those
    sums, and each row gets the total of its order value.  A key of any size
    thus puts at most one row per order value into a task's window.
    """
    b, keys = _surrogates(df, [*by, order])
    upto = (Window.partitionBy(*keys[:-2]).orderBy(F.col(keys[-1]).desc(), keys[-2])
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sums = b.groupBy(*keys).agg(F.sum(value).alias("__s"), F.count_if(F.col(value).isNull()).alias("__z"))
    total = F.sum("__s").over(upto)
    if nulls == "propagate":
        total = F.when(F.sum("__z").over(upto) == 0, total)
    return b.join(sums.select(*keys, total.alias(out)), keys).drop(*keys)


def number_counted_rows(df: DataFrame, by: Sequence[str], order: Sequence, out: str) -> DataFrame:
    """1-based position of each row within its ``by`` group, where ``order`` covers all other columns.

    Equal rows are counted first and expanded after the numbering, so the
    window only holds a group's different rows.
    """
    before = Window.partitionBy(*by).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, -1)
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    placed = counted.withColumn("__o", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    places = F.sequence(F.col("__o") + 1, F.col("__o") + F.col("__n")).cast("array<int>")
    return placed.withColumn(out, F.explode(places)).drop("__n", "__o")


def running_total(df: DataFrame, value: str, by: Sequence[str], order: Sequence,
                  out: str, bucket: Column | None = None, nulls: str = "skip") -> DataFrame:
    """Cumulative sum of ``value`` per ``by`` key in ``order``; rows tied in order share a value.

    ``nulls="skip"`` follows SQL ``SUM`` (NULL values ignored, NULL until a
    value appears); ``nulls="propagate"`` makes the total NULL from the first
    NULL value onwards.  ``bucket`` must be a function of the order columns
    that never decreases along the order (for example the day or hour of a
    time); when given, the work is split per (key, bucket) as described
    above.
    """
    if nulls not in ("skip", "propagate"):
        raise ValueError("nulls must be 'skip' or 'propagate'")
    v = F.col(value)
    is_null = F.when(v.isNull(), 1).otherwise(0)
    has_value = F.when(v.isNotNull(), 1).otherwise(0)
    order = _cols(order)
    if bucket is None:
        w = (Window.partitionBy(*by).orderBy(*order)
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
        total = F.sum(v).over(w)
        if nulls == "propagate":
            total = F.when(F.sum(is_null).over(w) == 0, total)
        return df.withColumn(out, total)

    b, keys = _surrogates(df.withColumn(_B, bucket), list(by) + [_B])
    by_keys, bucket_keys = keys[:-2], keys[-2:]
    w = (Window.partitionBy(*keys).orderBy(*order)
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    local = b.withColumns({"__s": F.sum(v).over(w), "__n": F.sum(has_value).over(w),
                           "__z": F.sum(is_null).over(w)})
    per_bucket = b.groupBy(*keys).agg(F.sum(v).alias("__ts"), F.sum(has_value).alias("__tn"),
                                      F.sum(is_null).alias("__tz"))
    before = (Window.partitionBy(*by_keys).orderBy(F.col(bucket_keys[1]).desc(), bucket_keys[0])
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_bucket.select(
        *keys,
        F.coalesce(F.sum("__ts").over(before), F.lit(0)).alias("__os"),
        F.coalesce(F.sum("__tn").over(before), F.lit(0)).alias("__on"),
        F.coalesce(F.sum("__tz").over(before), F.lit(0)).alias("__oz"))
    j = local.join(offsets, keys)
    total = F.coalesce(F.col("__s"), F.lit(0)) + F.col("__os")
    if nulls == "propagate":
        total = F.when(F.col("__z") + F.col("__oz") == 0, total)
    else:
        total = F.when(F.col("__n") + F.col("__on") > 0, total)
    return (j.withColumn(out, total)
            .drop(_B, *keys, "__s", "__n", "__z", "__os", "__on", "__oz"))


def running_count_if(df: DataFrame, condition: Column, by: Sequence[str], order: Sequence,
                     out: str, bucket: Column | None = None) -> DataFrame:
    """A counter that advances only on rows where ``condition`` holds.

    ``order`` should be unique within a key (ties would share one count).
    """
    flagged = df.withColumn("__hit", F.when(condition, F.lit(1)).otherwise(F.lit(0)))
    return running_total(flagged, "__hit", by, order, out, bucket=bucket).drop("__hit")


def number_rows(df: DataFrame, by: Sequence[str], order: Sequence, out: str,
                bucket: Column | None = None) -> DataFrame:
    """1-based position of each row within its ``by`` group in ``order``.

    ``bucket`` splits keys as in ``running_total``.
    """
    order = _cols(order)
    if bucket is None:
        return df.withColumn(out, F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    b, keys = _surrogates(df.withColumn(_B, bucket), list(by) + [_B])
    by_keys, bucket_keys = keys[:-2], keys[-2:]
    local = b.withColumn("__rn", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    sizes = b.groupBy(*keys).agg(F.count(F.lit(1)).alias("__c"))
    before = (Window.partitionBy(*by_keys).orderBy(F.col(bucket_keys[1]).desc(), bucket_keys[0])
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(*keys, F.coalesce(F.sum("__c").over(before), F.lit(0)).alias("__o"))
    j = local.join(offsets, keys)
    return (j.withColumn(out, (F.col("__rn") + F.col("__o")).cast("int"))
            .drop(_B, *keys, "__rn", "__o"))


def rank_rows(df: DataFrame, order: Sequence, out: str, by: Sequence[str] = ()) -> DataFrame:
    """Rank with gaps after ties."""
    return df.withColumn(out, F.rank().over(Window.partitionBy(*by).orderBy(*_cols(order))))


def number_keys(keys: DataFrame, key: str, out: str, start: int = 0) -> DataFrame:
    """Number the rows of a small key table in key order, starting at ``start``.

    The window has no partition, so ``keys`` must be bounded: one row per
    calendar day, per product, per batch.  Join the numbers back to the facts
    rather than numbering the facts.
    """
    return keys.withColumn(out, (F.row_number().over(Window.orderBy(key)) - 1 + start)
                           .cast("int"))


def last_in_group(df: DataFrame, value: str, by: Sequence[str], order: str,
                  out: str) -> DataFrame:
    """Put the value of each group's last row (largest ``order``) on every row.

    Each group is dealt into parts.  The last value is found per part, then per
    group, and joined back to the parts that exist, so no task sorts or joins a
    whole large group.  NULL group keys form one group.
    """
    b, keys = _surrogates(df, list(by))
    b = b.withColumn("__part", F.pmod(F.xxhash64(order), F.lit(GROUP_PARTS)))
    parts = b.groupBy(*keys, "__part").agg(F.max_by(value, order).alias("__v"), F.max(order).alias("__o"))
    last = parts.groupBy(*keys).agg(F.max_by("__v", "__o").alias(out), F.collect_list("__part").alias("__parts"))
    last = last.select(*keys, out, F.explode("__parts").alias("__part"))
    return b.join(last, [*keys, "__part"]).drop(*keys, "__part")


def next_on_or_after(df: DataFrame, events: DataFrame, by: str, day: str, out: str) -> DataFrame:
    """As-of join: add the earliest ``day`` of ``events`` that is not before the row's own ``day``.

    Both sides have the key ``by`` and the column ``day``.  Rows and events of a
    key are read together once, from the latest day back.  Repeated events are
    dropped first, so a key adds at most one row per day to its own; rows without
    a key or a day find nothing.
    """
    days = events.select(by, day).distinct().select(by, day, F.col(day).alias(out))
    both = df.withColumn("__row", F.lit(True)).unionByName(days.where(F.col(by).isNotNull() & F.col(day).isNotNull()),
                                                           allowMissingColumns=True)
    from_here = Window.partitionBy(by).orderBy(F.col(day).desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = F.when(F.col(by).isNotNull() & F.col(day).isNotNull(), F.min(out).over(from_here))
    return both.withColumn(out, found).where("__row").drop("__row")


def previous_day(df: DataFrame, by: str, day: str, out: str) -> DataFrame:
    """Add the latest earlier ``day`` among all rows of the same key.

    The days of a key are made distinct before they are ordered, so a key with
    very many rows orders at most one for each day.
    """
    days = df.select(by, day).where(F.col(by).isNotNull() & F.col(day).isNotNull()).distinct()
    earlier = days.withColumn(out, F.lag(day).over(Window.partitionBy(by).orderBy(day)))
    return df.join(earlier.where(F.col(out).isNotNull()), [by, day], "left").select(*df.columns, out)


def group_boundaries(df: DataFrame, by: Sequence[str], order: Sequence,
                     first: str = "is_first", last: str = "is_last") -> DataFrame:
    """Flag the first and last row of each group in ``order``.

    Both flags come from one numbering, so exactly one row of a group is first
    and one is last even when rows tie.
    """
    w = Window.partitionBy(*by).orderBy(*_cols(order))
    whole = Window.partitionBy(*by)
    rn = F.row_number().over(w)
    return (df.withColumns({"__rn": rn, "__cnt": F.count(F.lit(1)).over(whole)})
            .withColumns({first: F.col("__rn") == 1, last: F.col("__rn") == F.col("__cnt")})
            .drop("__rn", "__cnt"))


def integer_buckets(order_col: str, width: int) -> Column:
    """Cut a unique integer order column into ranges of ``width`` numbers.

    No range holds more than ``width`` rows, wherever the numbers lie.  There
    are few ranges as long as the numbers are not much sparser than that.
    """
    return F.col(order_col).cast("long") - F.pmod(F.col(order_col).cast("long"), F.lit(width))


def concat_runs(df: DataFrame, key: str, value: str, order_col: str, sep: str = ",",
                rows_per_bucket: int = 1_000_000, width: int | None = None) -> DataFrame:
    """Join ``value`` over each run of adjacent rows with equal ``key``, in order.

    Rows are ordered by the unique integer ``order_col``.  A run is a maximal
    stretch of consecutive rows with equal key (NULL equals NULL); a key that
    comes back after another key starts a new run.  Values are trimmed; NULL
    or empty ones are skipped; repeats are kept.  Returns ``key``,
    ``first_line`` (the run's smallest order value), ``lines`` and ``codes``
    (cut to ``width`` characters when given, as a fixed-width field would be).

    No task sees more than one bucket of rows: the previous row of a bucket's
    first row and the run a bucket starts in are carried over from a small
    per-bucket table, and each run's text is built from per-bucket pieces.
    """
    b = df.select(order_col, key, value).withColumn(_B, integer_buckets(order_col, rows_per_bucket))
    w = Window.partitionBy(_B).orderBy(order_col)
    local = b.withColumns({"__prev": F.lag(F.struct(F.col(key).alias("k"))).over(w)})
    last = b.groupBy(_B).agg(F.max_by(F.struct(F.col(key).alias("k")), F.col(order_col))
                             .alias("__last"))
    carry = last.select(_B, F.lag("__last").over(Window.orderBy(_B)).alias("__carry"))
    j = local.join(carry, _B, "left")
    prev = F.coalesce(F.col("__prev"), F.col("__carry"))
    starts = j.withColumn(
        "__start", F.when(prev.isNull() | ~F.col(key).eqNullSafe(prev.getField("k")),
                          F.col(order_col)))
    running = (Window.partitionBy(_B).orderBy(order_col)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    starts = starts.withColumn("__run_local", F.max("__start").over(running))
    bucket_max = starts.groupBy(_B).agg(F.max("__start").alias("__bmax"))
    carry_run = bucket_max.select(
        _B, F.max("__bmax").over(Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1))
        .alias("__carry_run"))
    runs = (starts.join(carry_run, _B, "left")
            .withColumn("__run", F.coalesce(F.col("__run_local"), F.col("__carry_run"))))
    clean = F.nullif(F.trim(F.col(value)), F.lit(""))
    pieces = runs.groupBy("__run", _B).agg(
        F.max(key).alias(key),
        F.count(F.lit(1)).alias("__n"),
        F.nullif(F.array_join(F.transform(
            F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("o"), clean.alias("v")))),
            lambda x: x.getField("v")), sep), F.lit("")).alias("__piece"))
    codes = F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct(F.col(_B).alias("b"), F.col("__piece").alias("p")))),
        lambda x: x.getField("p")), sep)
    if width is not None:
        codes = F.substring(codes, 1, width)
    return pieces.groupBy(F.col("__run").alias("first_line")).agg(
        F.max(key).alias(key),
        F.sum("__n").alias("lines"),
        codes.alias("codes"))
