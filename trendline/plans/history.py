"""Long histories put together from many requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.operators.cleaning import build_silver
from trendline.operators.rescale import long_history
from trendline.operators.reshape import to_long
from trendline.plans.common import SCORE_COLUMNS, TRACKED, raw_from_service
from trendline.sources.tables import read_table


def long_interest_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One comparable interest history per region, from the overlapping windows of all requests."""
    silver = build_silver(raw_from_service(spark, tables_dir), TRACKED).where(F.col("week").isNotNull())
    scores = to_long(silver, ["fetch_id", "week"], SCORE_COLUMNS, value="score")
    regions = read_table(spark, tables_dir, "fetch_requests").select("fetch_id", "geo")
    return long_history(scores.join(regions, "fetch_id").withColumnRenamed("fetch_id", "request"))
