"""Row-level operators: fills, recodes, tags and filters."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
TASK_ROWS = 500_000  # rows that a task may hold in memory at once


def tasks_for(table: DataFrame, copies: int = 1) -> int:
    """Tasks among which ``copies`` rows for each row of ``table`` are ``TASK_ROWS`` each.

    Beyond one they are at least the session's shuffle partitions, as a join deals fewer
    out again.  The table is counted, so give the stored table, not a long query on it.
    """
    tasks = table.count() * copies // TASK_ROWS + 1
    return max(tasks, int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))) if tasks > 1 else 1


def deal_out(df: DataFrame, tasks: int, *columns: str) -> DataFrame:
    """Deal rows by ``columns`` to ``tasks`` tasks, so that a larger table means more tasks, not larger ones.

    Grouping by these columns then needs no further shuffle, and no task gathers
    groups before it, which saves nothing where most rows are groups of their own.
    What one task can hold stays as the session places it.
    """
    return df.repartition(tasks, *columns) if tasks > 1 else df


def null_to_zero(df: DataFrame, all_numeric: bool = False) -> DataFrame:
    """Replace NULL with 0 of the column's own type in every integer column.

    With ``all_numeric`` the fill covers every numeric type (decimal, float,
    double too).  Types never change, NaN is left alone, text keeps its NULLs,
    and the result is the same when applied twice.  One projection, so the
    whole fill stays inside one code-generated stage.
    """
    kinds = (T.NumericType,) if all_numeric else INTEGRAL_TYPES
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, kinds):
            cols.append(F.coalesce(F.col(field.name), F.lit(0).cast(field.dataType))
                        .alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def recode(cases: Iterable[tuple[Column, object]], default=None) -> Column:
    """First matching branch wins; NULL when nothing matches and no default is given."""
    expr = None
    for cond, value in cases:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if expr is None:
        raise ValueError("recode needs at least one case")
    if default is not None:
        expr = expr.otherwise(default if isinstance(default, Column) else F.lit(default))
    return expr


def tag_rows(df: DataFrame, **constants) -> DataFrame:
    """Add constant columns (a batch number, a label, a sentinel)."""
    return df.withColumns({k: v if isinstance(v, Column) else F.lit(v)
                           for k, v in constants.items()})


def rename_drop(df: DataFrame, rename: dict[str, str] | None = None,
                drop: Iterable[str] = ()) -> DataFrame:
    """Rename several columns at once and drop others, in one projection.

    All renames read the input names, so ``{"a": "b", "b": "a"}`` swaps.
    """
    rename = rename or {}
    drop = set(drop)
    return df.select(*[F.col(c).alias(rename.get(c, c)) for c in df.columns if c not in drop])


def filter_in(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Rows whose ``col`` is one of ``values`` (NULL never matches)."""
    return df.where(F.col(col).isin(list(values)))


def filter_day(df: DataFrame, day_col: Column, day) -> DataFrame:
    """Rows whose datetime falls on one calendar day, at any clock time."""
    return df.where(day_col == F.lit(day).cast("date"))


def extract_since(df: DataFrame, day_col: Column, mark: Column,
                  inclusive: bool = True) -> DataFrame:
    """Incremental extract: rows on or after ``mark`` (strictly after when not inclusive).

    ``mark`` is usually a scalar subquery over a history table, so the
    extract stays one lazy plan; a NULL mark selects nothing.
    """
    return df.where(day_col >= mark if inclusive else day_col > mark)


def apply_steps(df: DataFrame, *steps: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply reusable table-to-table steps in order."""
    for step in steps:
        df = df.transform(step)
    return df


def apply_by_group(df: DataFrame, by: list[str], order_by: list[str], fn, schema) -> DataFrame:
    """Run a pandas function on each group, rows sorted by ``order_by``, with a declared
    output schema.

    For per-group logic no built-in expression or window can state.  Each group
    is one pandas frame in one task, so keep groups bounded (split a hot key
    first); prefer ``ordered.running_total`` and friends where they apply.
    """
    def sorted_fn(pdf):
        return fn(pdf.sort_values(order_by, kind="stable").reset_index(drop=True))

    return df.groupBy(*by).applyInPandas(sorted_fn, schema)


def with_pandas_api(df: DataFrame, fn, index_col: str | None = None) -> DataFrame:
    """Apply pandas-style code to a distributed frame and come back to a DataFrame.

    ``fn`` receives a pandas-on-Spark frame (distributed, not collected);
    ``index_col`` keeps a column as the index instead of a generated one.
    """
    psdf = df.pandas_api(index_col=index_col)
    out = fn(psdf)
    return out.to_spark(index_col=index_col)
