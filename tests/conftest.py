import tempfile

import pytest

from reportkit.session import build_session


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.ui.enabled": "false", "spark.driver.memory": "4g"}
    from pyspark import SparkConf
    if not SparkConf().get("spark.checkpoint.dir", None):
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="reportkit-tests-")
    session = build_session("local[4]", shuffle_partitions=8, extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
