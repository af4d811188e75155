"""How people search, from the raw log: spellings, companions, what comes next, where and when."""

from __future__ import annotations

import datetime as _dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendline.functions.dates import utc_date
from trendline.keywords import KeywordSet
from trendline.operators.interest import matching_searches
from trendline.operators.regions import regions_above
from trendline.operators.related import cooccurrence_counts, keyword_frame, session_terms

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Days of a week, and preceding weeks whose median is a weekday's usual count.
WEEK, WEEKS = 7, 8


def fold_spelling(text: Column) -> Column:
    """The text with A-Z in lower case and runs of hyphens and white space of any script as one
    space, none at the ends."""
    return F.trim(F.regexp_replace(F.translate(text, UPPER, LOWER), r"[-\p{IsWhite_Space}]+", " "))


def keyword_spellings(events: DataFrame, keywords: Sequence[str] | KeywordSet) -> DataFrame:
    """``(keyword, term, searches, share, exact)`` of every spelling of a keyword in the log."""
    known = keyword_frame(events.sparkSession, keywords).select(
        F.col("source_keyword").alias("keyword"), fold_spelling(F.col("source_keyword")).alias("folded"))
    found = (events.select("event_id", "term", fold_spelling(F.col("term")).alias("folded"))
             .join(F.broadcast(known), "folded").groupBy("keyword", "term")
             .agg(F.count_distinct("event_id").alias("searches")))
    totals = found.groupBy("keyword").agg(F.sum("searches").alias("total"))
    return found.join(F.broadcast(totals), "keyword").select(  # one row a keyword
        "keyword", "term", "searches", (F.col("searches") / F.col("total")).alias("share"),
        (F.col("term") == F.col("keyword")).alias("exact"))


def rising_queries(events: DataFrame, keywords: Sequence[str] | KeywordSet, now: tuple[_dt.date, _dt.date],
                   before: tuple[_dt.date, _dt.date]) -> DataFrame:
    """Queries that share more sessions with a keyword in one period than in another.

    Output ``(source_keyword, query, sessions_now, sessions_before, growth)``, growth in percent
    and null without earlier sessions.  A session counts in each period by its searches there.
    """
    day = utc_date("ts")
    period = F.when(day.between(*now), "now").when(day.between(*before), "before")
    pairs = session_terms(events.withColumn("period", period).where(F.col("period").isNotNull()), ["period"])
    counts = cooccurrence_counts(pairs, F.broadcast(keyword_frame(events.sparkSession, keywords)), ["period"])
    sides = [F.coalesce(F.sum(F.when(F.col("period") == p, F.col("sessions"))), F.lit(0)).alias(f"sessions_{p}")
             for p in ("now", "before")]
    gained = F.col("sessions_now") - F.col("sessions_before")
    return (counts.groupBy("source_keyword", "query").agg(*sides).where(gained > 0)
            .withColumn("growth", 100.0 * gained / F.nullif(F.col("sessions_before"), F.lit(0))))


def next_searches(events: DataFrame, keywords: Sequence[str] | KeywordSet) -> DataFrame:
    """``(keyword, next_query, times, share)``: what was searched directly after each keyword.

    Copies of a search count once, at their earliest ``ts``.  ``share`` is over all searches of
    the keyword, those that ended their session included.
    """
    searches = events.where(F.col("term").isNotNull()).groupBy("session_id", "event_id", "term").agg(
        F.min("ts").alias("ts"))
    in_turn = Window.partitionBy("session_id").orderBy("ts", "event_id", "term")
    pairs = searches.select("term", F.lead("term").over(in_turn).alias("next_query")).where(
        F.col("term").isin(list(KeywordSet.of(keywords))))
    counts = pairs.groupBy(F.col("term").alias("keyword"), "next_query").agg(F.count(F.lit(1)).alias("times"))
    totals = counts.groupBy("keyword").agg(F.sum("times").alias("total"))
    return counts.join(F.broadcast(totals), "keyword").where(F.col("next_query").isNotNull()).select(
        "keyword", "next_query", "times", (F.col("times") / F.col("total")).alias("share"))


def interest_by_region(events: DataFrame, keywords: Sequence[str] | KeywordSet, areas: DataFrame) -> DataFrame:
    """``(geo, name, keyword, searches, share, interest)`` of every region but the worldwide one.

    A region holds its own searches and those of all regions below it.  ``share`` is the keyword's
    part of the region's searches, ``interest`` that share against the largest among regions of
    the same parent.
    """
    names = list(KeywordSet.of(keywords))
    listed = areas.where(F.col("geo") != "")
    # The log is reduced to one row per search, region of the log and keyword before regions are added up.
    keyword = F.when(F.col("term").isin(names), F.col("term"))
    own = events.where(F.col("geo").isNotNull()).select("event_id", "geo", keyword.alias("keyword")).distinct()
    held = own.join(regions_above(areas), "geo").select("region", "event_id", "keyword").distinct()
    totals = held.groupBy("region").agg(F.count_distinct("event_id").alias("total"))
    counts = held.where(F.col("keyword").isNotNull()).groupBy("region", "keyword").agg(F.count(F.lit(1)).alias("n"))
    cells = (listed.select("geo", "name", "parent_geo", F.explode(F.array(*map(F.lit, names))).alias("keyword"))
             .join(totals.withColumnRenamed("region", "geo"), "geo", "left")
             .join(counts.withColumnRenamed("region", "geo"), ["geo", "keyword"], "left")
             .withColumn("searches", F.coalesce("n", F.lit(0).cast("long")))
             .withColumn("share", F.col("searches") / F.col("total")))
    leading = F.max("share").over(Window.partitionBy("parent_geo", "keyword"))
    return cells.select("geo", "name", "keyword", "searches", "share",
                        (100 * F.col("share") / F.nullif(leading, F.lit(0.0))).alias("interest"))


def interest_surges(events: DataFrame, keywords: Sequence[str] | KeywordSet, start: _dt.date, end: _dt.date,
                    times: float = 2, more: int = 10) -> DataFrame:
    """Unbroken runs of days on which a keyword was searched far more than usual.

    Usual is the median of the same weekday in the eight weeks before.  A day is high from
    ``times`` the usual count on, if that is at least ``more`` searches above it.  Output ``(geo,
    keyword, first_date, last_date, peak_date, searches, usual_searches)``; the empty ``geo`` is
    worldwide and counts every search.
    """
    regional = matching_searches(events.where(F.col("geo") != ""), keywords, scope=["geo"])
    everywhere = matching_searches(events, keywords).withColumn("geo", F.lit(""))
    counts = regional.unionByName(everywhere).groupBy("geo", F.col("term").alias("keyword"), "day").agg(
        F.count(F.lit(1)).alias("n"))
    days = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")
    every_day = counts.select("geo", "keyword").distinct().select("geo", "keyword", days, F.lit(0).cast("long").alias("n"))
    # One series has a row for each day of the range, so its windows are bounded.
    filled = counts.where(F.col("day").between(start, end)).unionByName(every_day).groupBy(
        "geo", "keyword", "day").agg(F.sum("n").alias("n"))
    in_turn = Window.partitionBy("geo", "keyword").orderBy("day")
    past = F.array_sort(F.array(*[F.lag("n", WEEK * i).over(in_turn) for i in range(1, WEEKS + 1)]))
    judged = filled.select("geo", "keyword", "day", "n", past.alias("past")).where(
        F.col("day") >= F.date_add(F.lit(start), WEEK * WEEKS)).withColumn(
        "usual", (F.element_at("past", WEEKS // 2) + F.element_at("past", WEEKS // 2 + 1)) / 2)
    high = judged.where((F.col("n") >= times * F.col("usual")) & (F.col("n") >= F.col("usual") + more))
    run = F.date_sub("day", F.row_number().over(in_turn))
    return (high.withColumn("run", run).groupBy("geo", "keyword", "run")
            .agg(F.min("day").alias("first_date"), F.max("day").alias("last_date"),
                 F.max_by("day", F.struct("n", -F.unix_date("day"))).alias("peak_date"),
                 F.sum("n").alias("searches"), F.sum("usual").alias("usual_searches")).drop("run"))
