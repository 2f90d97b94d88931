"""A profile of every column of the report tables, which are chosen by name at run time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.operators import params
from reportkit.operators.combine import append_rows
from reportkit.session import read_table
from reportkit.sources import catalog

REPORT_TABLES = ["product_catalog", "subscribers", "holdings", "new_sales", "closings", "report_hist",
                 "subscriber_activity", "model_scores", "student_scores", "code_lines"]


def profile_table(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``: type, missing and distinct values, smallest and largest value.

    The table is read once for all its columns.  Values are compared in their own
    type, text by code point, and written as text afterwards.

    Each value becomes a row of its column's position and a field for its type, and
    equal ones are counted.  Such rows stay short however many columns there are.
    """
    kinds = sorted({kind for _, kind in table.dtypes})
    fields = {kind: f"as{i}" for i, kind in enumerate(kinds)}
    values = F.array(*[F.struct(F.lit(i).alias("position"), *[
        (F.col(f"`{c}`") if k == kind else F.lit(None).cast(k)).alias(fields[k]) for k in kinds])
        for i, (c, kind) in enumerate(table.dtypes)])
    counted = (table.select(F.inline(values)).groupBy("position", *fields.values())
               .agg(F.count(F.lit(1)).alias("n")))
    known = F.greatest(F.lit(False), *[F.col(f).isNotNull() for f in fields.values()])
    columns = counted.groupBy("position").agg(
        F.sum("n").alias("rows"), F.sum(F.when(~known, F.col("n")).otherwise(0)).alias("nulls"), F.count_if(known).alias("distinct"),
        *[f(c).alias(f"{label}_{c}") for c in fields.values() for label, f in (("min", F.min), ("max", F.max))])
    # One row also for an empty table, whose columns have no facts.
    facts = columns.agg(F.map_from_entries(F.collect_list(F.struct("position", F.struct("*")))).alias("facts"))

    def fact(position: int, label: str):
        return F.try_element_at("facts", F.lit(position))[label]

    return facts.select(F.inline(F.array(*[F.struct(
        F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.lit(kind.upper()).alias("data_type"),
        *[F.coalesce(fact(i, label), F.lit(0).cast("bigint")).alias(out) for label, out in (
            ("rows", "rows"), ("nulls", "nulls"), ("distinct", "distinct_values"))],
        *[fact(i, f"{label}_{fields[kind]}").cast("string").alias(f"{label}_value") for label in ("min", "max")])
        for i, (c, kind) in enumerate(table.dtypes)])))


def profile_tables(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Profile several tables; ``tables`` maps the name to report to the table or view to read."""
    profiles = [profile_table(params.table_rows(spark, source), name) for name, source in tables.items()]
    out = profiles[0]
    for profile in profiles[1:]:
        out = append_rows(out, profile)
    return out


def run_profile_report_tables(spark: SparkSession, data_dir: str, names: Sequence[str] = REPORT_TABLES) -> DataFrame:
    views = {name: f"profiled_{name}" for name in names}
    for name, view in views.items():
        catalog.register_view(read_table(spark, data_dir, name), view)
    profiles = profile_tables(spark, views)
    catalog.drop_tables(spark, views.values())
    return profiles


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Name and type of each column, by table.
_COLUMNS = {
    "product_catalog": "product_code INT, product_name STRING, product_category STRING, list_price INT, launched_on DATE",
    "subscribers": "cust_id BIGINT, first_name STRING, last_name STRING, location STRING, zip_code INT, signup_date DATE",
    "holdings": "cust_id BIGINT, product STRING, held_since DATE",
    "new_sales": "activity_date STRING, customer_id BIGINT, customer_zip INT, product_category STRING, product_code INT, "
                 "product_quantity INT, product_price INT, product_discount INT, product_price_net INT",
    "closings": "customer_id BIGINT, customer_location INT, product_category STRING, product_price_plan STRING, "
                "product_offer BIGINT, product_code INT, product_quantity INT, product_price INT, product_discount INT, "
                "product_price_net INT, activity_date STRING, closing_code STRING",
    "report_hist": "event_dt STRING, business STRING, service_type STRING, disposition STRING, offer STRING, id BIGINT",
    "subscriber_activity": "activity_dt STRING, activity STRING, account_id BIGINT, customer_id BIGINT, load_date DATE",
    "model_scores": "id BIGINT, score DECIMAL(3,2), score_file STRING",
    "student_scores": "student_id BIGINT, first STRING, last STRING, gender STRING, age INT, subject STRING, "
                      "attendance INT, score INT",
    "code_lines": "line_id BIGINT, grp BIGINT, soc STRING",
}

PROFILE_REPORT_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{table}', '{column}', {i}, '{kind}', count(*), count(*) - count({column}), count(DISTINCT {column}), "
    f"CAST(min({column}) AS VARCHAR), CAST(max({column}) AS VARCHAR) FROM {table}"
    for table, columns in _COLUMNS.items()
    for i, (column, kind) in enumerate((c.split(" ") for c in columns.split(", ")), 1))
