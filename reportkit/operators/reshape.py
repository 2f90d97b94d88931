"""Long-to-wide and wide-to-long reshaping.

Pivots over a known list of values are conditional aggregations in one
grouped job; only ``pivot_dynamic`` reads the data to find its values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _default_name(value, measure: str) -> str:
    return f"{value}_{measure}"


def pivot_conditional(df: DataFrame, by: Sequence[str], id_col: str, values: Sequence,
                      measures: Sequence[str], carry: Sequence[str] = (),
                      fill=0, name: Callable[[object, str], str] | None = None) -> DataFrame:
    """Long to wide by conditional maximum, then fill absent cells with ``fill``.

    One row per ``by`` key; for each value v and measure m a column holding
    the largest non-NULL m among the key's rows with ``id_col == v``.
    ``carry`` columns are attributes that agree within a key (any one value
    is kept).  Column names default to ``lower(v)_m``.
    """
    name = name or (lambda v, m: f"{str(v).lower()}_{m}")
    aggs = [F.max(c).alias(c) for c in carry]
    types = {f.name: f.dataType for f in df.schema.fields}
    for v in values:
        for m in measures:
            cell = F.max(F.when(F.col(id_col) == F.lit(v), F.col(m)))
            if fill is not None:
                cell = F.coalesce(cell, F.lit(fill).cast(types[m]))
            aggs.append(cell.alias(name(v, m)))
    return df.groupBy(*by).agg(*aggs)


def pivot_static(df: DataFrame, by: Sequence[str], id_col: str, values: Sequence,
                 measures: Sequence[str], null_as_zero: bool = True,
                 name: Callable[[object, str], str] | None = None) -> DataFrame:
    """Sum several measures for listed values of ``id_col``.

    NULL measures count as 0 before summing; a key with no row for a value
    gets NULL.  Columns are named ``v_m`` for every measure count.
    """
    name = name or _default_name
    aggs = []
    for m in measures:
        x = F.coalesce(F.col(m), F.lit(0)) if null_as_zero else F.col(m)
        aggs.append(F.sum(x).alias(m))
    wide = df.groupBy(*by).pivot(id_col, list(values)).agg(*aggs)
    if len(measures) == 1:
        m = measures[0]
        return wide.select(*by, *[F.col(f"`{v}`").alias(name(v, m)) for v in values])
    return wide.select(*by, *[F.col(f"`{v}_{m}`").alias(name(v, m))
                              for v in values for m in measures])


def pivot_dynamic(df: DataFrame, by: Sequence[str], id_col: str, measures: Sequence[str],
                  order_by: str | None = None,
                  name: Callable[[object, str], str] | None = None) -> DataFrame:
    """Pivot over whatever non-NULL values ``id_col`` takes in the data.

    Values are discovered with one distinct job; each becomes columns, so they
    must not differ in letter case alone.  A cell takes the measure of the row first in
    ``order_by`` when given, else the largest value, so reruns agree.
    """
    name = name or _default_name
    values = [r[0] for r in df.where(F.col(id_col).isNotNull()).select(id_col).distinct().orderBy(id_col).collect()]
    aggs = []
    for v in values:
        hit = F.col(id_col) == F.lit(v)
        for m in measures:
            if order_by:
                cell = F.min_by(F.when(hit, F.col(m)), F.when(hit, F.col(order_by)))
            else:
                cell = F.max(F.when(hit, F.col(m)))
            aggs.append(cell.alias(name(v, m)))
    if not aggs:
        return df.select(*by).distinct()
    return df.groupBy(*by).agg(*aggs)


def transpose_long(df: DataFrame, ids: Sequence[str], measures: Sequence[str],
                   name_col: str = "measure", value_col: str = "value") -> DataFrame:
    """Wide to long: one row per input row and measure, NULL values kept."""
    return df.unpivot(list(ids), list(measures), name_col, value_col)


def transpose_wide(df: DataFrame, by: Sequence[str], id_col: str, values: Sequence,
                   measures: Sequence[str], carry: Sequence[str] = (), fill=0,
                   delim: str = "_") -> DataFrame:
    """Two-step transpose: long by measure, then wide on ``value<delim>measure`` names.

    A repeated cell keeps its largest non-NULL value; absent or all-NULL
    cells get ``fill``.
    """
    long = transpose_long(df.select(*by, *carry, id_col, *measures), [*by, *carry, id_col],
                          measures, "__measure", "__value")
    names = [f"{v}{delim}{m}" for v in values for m in measures]
    keyed = long.withColumn("__name", F.concat_ws(delim, F.col(id_col), F.col("__measure")))
    vtype = long.schema["__value"].dataType
    aggs = [F.max(c).alias(c) for c in carry]
    for n in names:
        cell = F.max(F.when(F.col("__name") == F.lit(n), F.col("__value")))
        if fill is not None:
            cell = F.coalesce(cell, F.lit(fill).cast(vtype))
        aggs.append(cell.alias(n))
    return keyed.groupBy(*by).agg(*aggs)
