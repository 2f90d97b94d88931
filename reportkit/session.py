"""Session helpers: building a session, reading input tables, and work folders.

Jobs that write tables put them under the shared folder the cluster names in
``spark.checkpoint.dir``; that folder is reachable from every executor and
survives the loss of any one of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "reportkit", extra: dict | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs are written for.

    Adaptive execution re-plans joins and partition counts at run time, skew
    join splitting handles hot customer keys, and ANSI mode keeps bad casts
    loud.  Shuffle partitions aim at about 256 MB each after adaptive
    coalescing; at 100 TB start ``shuffle_partitions`` high (see
    ``shuffle_partitions_for``) and let coalescing merge small ones.  On a
    cluster, leave ``master`` as None and let spark-submit decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 << 20,
                           cores: int = 1) -> int:
    """A starting shuffle partition count: input size over the target partition
    size, and at least two partitions per core."""
    return max(2 * cores, -(-input_bytes // target_bytes))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: jobs never fall back to a folder that
    only one machine can see.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for written tables")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/reportkit/{job}-{uuid.uuid4().hex[:12]}"


def new_database_name(job: str) -> str:
    """A catalog database name unique to one run of ``job``."""
    return f"rk_{job}_{uuid.uuid4().hex[:10]}"
