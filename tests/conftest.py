import os
import tempfile

import pytest

from trendline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "trendline-tests",
                            conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trendline-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="trendline-test-")


KEYWORDS = ["SEO", "digital marketing", "social media marketing", "content marketing",
            "email marketing"]
COLS = ["SEO", "digital_marketing", "social_media_marketing", "content_marketing",
        "email_marketing"]

# Raw trends covering all five leading-keyword branches, a tie, an exact copy,
# a null, an all-zero row, out-of-range scores and a repeated date.
H1_ROWS = [
    ("2026-01-04", 80, 40, 20, 10, 5),
    ("2026-01-05", 30, 60, 20, 10, 5),
    ("2026-01-06", 10, 20, 70, 30, 5),
    ("2026-01-07", 10, 20, 30, 90, 5),
    ("2026-01-08", 10, 20, 30, 40, 100),
    ("2026-01-09", 50, 40, 95, 10, 5),
    ("2026-01-10", 25, 25, 25, 25, 25),
    ("2026-01-10", 25, 25, 25, 25, 25),
    ("2026-01-11", None, 30, 20, 10, 5),
    ("2026-01-31", 0, 0, 0, 0, 0),
    ("2026-02-01", 120, 10, 10, 10, 10),
    ("2026-02-01", 60, 10, 150, 10, 10),
]
H1_SCHEMA = ("week string, SEO int, digital_marketing int, social_media_marketing int, "
             "content_marketing int, email_marketing int")


@pytest.fixture()
def h1(spark):
    """H1 raw trends with a single request id."""
    from pyspark.sql import functions as F

    return spark.createDataFrame(H1_ROWS, H1_SCHEMA).select(
        F.lit(1).cast("long").alias("fetch_id"), "*")
