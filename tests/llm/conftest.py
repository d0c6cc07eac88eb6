import os
import tempfile

import pytest
from pyspark.sql import SparkSession

ODD_TEXTS = [None, "", " ", "a", "word", "\n\n", "é 日本 \U0001f642", "x" * 30_000, "one two three four " * 40]


@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("OMP_NUM_THREADS", "1")
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def table(spark):
    """A documents frame from texts, with extra columns whose names the operators use themselves."""

    def make(texts, first=0):
        rows = [(first + i, t, "en", f"s{i % 3}", len(t or ""), "extra", i) for i, t in enumerate(texts)]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, n_chars long, kept string, node int").repartition(3)

    return make
