"""Forecast daily counts from the weeks before."""

from __future__ import annotations

import datetime as _dt
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendline.functions.dates import utc_date
from trendline.keywords import KeywordSet
from trendline.operators.interest import keyword_day_counts
from trendline.operators.related import keyword_frame

# Weeks whose median gives the level, and weeks that show how weekdays differ.
LEVEL_WEEKS, WEEKDAY_WEEKS = 8, 40


def forecast_sessions(events: DataFrame, keywords: Sequence[str] | KeywordSet, cutoff: _dt.date,
                      days: int = 30) -> DataFrame:
    """``(date, keyword, expected_sessions)`` of the ``days`` after ``cutoff``, from searches up to it.

    The level is the median weekly mean of the last weeks, so that a short surge does not raise
    it, times how busy the weekday usually is.  A keyword nobody searched is expected to have 0.
    """
    first = cutoff - _dt.timedelta(days=7 * WEEKDAY_WEEKS - 1)
    # Copies may carry a later time, so the whole past is counted before it is cut to the last weeks.
    counts = keyword_day_counts(events.where(utc_date("ts") <= F.lit(cutoff)), keywords)
    names = keyword_frame(events.sparkSession, keywords).withColumnRenamed("source_keyword", "keyword")
    past = names.select("keyword", F.explode(F.sequence(F.lit(first), F.lit(cutoff))).alias("date"))
    daily = past.join(counts, ["date", "keyword"], "left").select(
        "keyword", F.coalesce("sessions", F.lit(0)).alias("n"), F.weekday("date").alias("weekday"),
        F.floor(F.datediff(F.lit(cutoff), "date") / 7).alias("week"))
    level = (daily.where(F.col("week") < LEVEL_WEEKS).groupBy("keyword", "week").agg(F.avg("n").alias("n"))
             .groupBy("keyword").agg(F.median("n").alias("level")))
    usual = daily.groupBy("keyword").agg(F.avg("n").alias("usual"))
    weekday = daily.groupBy("keyword", "weekday").agg(F.avg("n").alias("on_weekday"))
    after = F.sequence(F.lit(cutoff + _dt.timedelta(days=1)), F.lit(cutoff + _dt.timedelta(days=days)))
    return (names.select("keyword", F.explode(after).alias("date")).withColumn("weekday", F.weekday("date"))
            .join(level, "keyword").join(usual, "keyword").join(weekday, ["keyword", "weekday"])
            .select("date", "keyword", F.when(F.col("usual") > 0, F.col("level") * F.col("on_weekday") / F.col("usual"))
                    .otherwise(0.0).alias("expected_sessions")))
