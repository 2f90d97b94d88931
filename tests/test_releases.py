"""Tables that are replaced while they are read, and deliveries in order."""

import pytest
from pyspark.sql import functions as F

from reportkit.plans import accounts
from reportkit.session import new_run_dir, read_table
from tests.helpers import scale_dir


def test_delivery_is_sorted_by_file_name(spark):
    table = read_table(spark, scale_dir("sf0.001"), "subscriber_activity")
    path = new_run_dir(spark, "t_delivery")
    back = accounts.deliver_activity_in_order(table, path)
    assert [r.position for r in back.select("position").orderBy("position").collect()] == list(range(1, table.count() + 1))
    files = (spark.read.parquet(path).select(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"), "*")
             .collect())
    assert len({r.file for r in files}) == accounts.FEWEST_FILES
    keys = [tuple((r[c] is not None, r[c] if isinstance(r[c], int) else str(r[c]).encode()) for c in accounts.DELIVERY_ORDER)
            for r in sorted(files, key=lambda r: (r.file, r.row))]
    assert keys == sorted(keys)
    assert table.exceptAll(back.select(*table.columns)).isEmpty()
