"""File ingestion and folder-per-value outputs.

Readers always take a declared schema: no inference pass over the input, and
a file with an unexpected layout cannot silently change column types.  Rows
that fail validation are written to a quarantine table with a reason instead
of being dropped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportkit.functions import text

# Stands for a missing field while reading; no text file holds this character.
NO_VALUE = "\x00"
# Blanks and line breaks inside fields stay, an empty field is NULL and a quoted empty one is empty text.
DELIMITED = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
             "nullValue": NO_VALUE, "multiLine": "true", "mode": "PERMISSIVE"}
FORMATS = ("csv", "tsv", "json", "parquet", "text", "avro", "orc")


def import_files(spark: SparkSession, path: str, fmt: str, schema: T.StructType | str | None,
                 header: bool = True, **options) -> DataFrame:
    """Load a folder of CSV, TSV, JSON-lines, Parquet, ORC, Avro or text files.

    TSV is CSV with a tab separator.  For delimited text, an empty field is
    NULL, a quoted empty one is empty text, and blanks and line breaks inside
    fields are kept as they are.  Because of the line breaks one task reads a
    whole delimited file, so deliver many files of moderate size.  Avro needs
    Spark's Avro module on the class path.
    """
    fmt = fmt.lower()
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt in ("csv", "tsv"):
        reader = (reader.format("csv").option("header", str(header).lower())
                  .option("sep", "\t" if fmt == "tsv" else ",")
                  .options(**DELIMITED))
    else:
        reader = reader.format(fmt)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", files: int | None = None) -> None:
    """Write a table as delimited text with a header; NULL becomes an empty field,
    empty text a quoted one."""
    out = df.repartition(files) if files else df
    (out.write.mode("overwrite").option("header", "true").option("sep", sep)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("nullValue", "").csv(path))


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet rows written to ``path`` so far; none before the first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def split_valid(df: DataFrame, checks: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid ones and quarantined ones with the failed checks as reason.

    ``checks`` maps a reason name to a condition that must hold for a valid
    row (NULL counts as failing).
    """
    failed = F.array_compact(F.array(*[
        F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()]))
    tagged = df.withColumn("__reasons", failed)
    valid = tagged.where(F.size("__reasons") == 0).drop("__reasons")
    bad = (tagged.where(F.size("__reasons") > 0)
           .withColumn("reason", F.concat_ws(",", "__reasons")).drop("__reasons"))
    return valid, bad


def split_by_value(df: DataFrame, col: str, path: str) -> DataFrame:
    """Write one dataset folder per exact value of ``col`` and report what each holds.

    Folder names are a digest of the value (see
    ``text.folder_key``): safe for any text, and values differing only in
    case or blanks never share a folder.  Each folder keeps the rows exactly
    as they were.  Returns ``col``, ``folder`` and ``rows`` per value, read
    back from what was written.
    """
    keyed = df.withColumn("__folder", text.folder_key(col)).hint("rebalance", "__folder")
    keyed.write.mode("overwrite").format("parquet").partitionBy("__folder").save(path)
    back = read_split(df.sparkSession, path, keyed.schema)
    return (back.groupBy(col, F.col("__folder").alias("folder"))
            .agg(F.count(F.lit(1)).alias("rows")))


def read_split(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read back every folder written by ``split_by_value`` (folder name as ``__folder``).

    With the written ``schema`` (including ``__folder``) nothing is inferred,
    and an empty split reads back as an empty table.
    """
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_in_order(df: DataFrame, path: str, order: list[Column], files: int) -> None:
    """Write ``files`` Parquet files that give all rows in ``order`` when read by file name.

    Each file takes a range of the order and is sorted on its own, so no task
    sorts more than its share.  Rows that are equal in ``order`` stay in one file.
    """
    df.repartitionByRange(files, *order).sortWithinPartitions(*order).write.parquet(path)


def read_in_order(spark: SparkSession, path: str, out: str = "position") -> DataFrame:
    """Read what ``write_in_order`` wrote, with each row's place in the order, from 1 on.

    A place is the row's number in its file after the rows of all earlier files,
    so rows can be read in parallel and in any order.
    """
    rows = spark.read.parquet(path).select(
        F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__row"), "*")
    # One row per file.
    earlier = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("__file").count().select("__file", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__start"))
    return (rows.join(F.broadcast(starts), "__file").withColumn(out, F.col("__start") + F.col("__row") + 1)
            .select(out, *rows.columns[2:]))
