"""Interest over time computed from a search log.

A day's interest in a keyword is the number of distinct searches whose term
equals the keyword exactly, scaled so that the largest cell of the series
(over all its dates and keywords) is 100: ``100 n / peak`` rounded half up.
Every date of the range is present; a keyword without searches on a date
scores 0.  A series with no matching search at all has no rows.

``scope`` columns split the log into separate series (one per region, say);
each scope is scaled against its own peak.
"""

from __future__ import annotations

import datetime as _dt
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from trendline.functions.dates import local_date, utc_date
from trendline.functions.scoring import interest_score
from trendline.keywords import KeywordSet


def _as_date(d) -> _dt.date:
    return d if isinstance(d, _dt.date) else _dt.date.fromisoformat(str(d))


def _instant(d: _dt.date, minutes_west: int) -> _dt.datetime:
    return (_dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc)
            + _dt.timedelta(minutes=minutes_west))


def _copies(events: DataFrame, keywords: Sequence[str] | KeywordSet, start=None, end=None,
            tz_offset_min: int = 0, where: Column | None = None) -> DataFrame:
    """Rows of the log that search a keyword.

    The term list and the time range become Parquet filters, so non-matching row groups
    are skipped.
    """
    ev = events.where(F.col("term").isin(list(KeywordSet.of(keywords).keywords)))
    if where is not None:
        ev = ev.where(where)
    if start is not None:
        ev = ev.where(F.col("ts") >= F.lit(_instant(_as_date(start), tz_offset_min)))
    if end is not None:
        ev = ev.where(F.col("ts") < F.lit(_instant(_as_date(end) + _dt.timedelta(days=1),
                                                    tz_offset_min)))
    return ev


def matching_searches(events: DataFrame, keywords: Sequence[str] | KeywordSet,
                      start=None, end=None, tz_offset_min: int = 0,
                      scope: Sequence[str] = (), where: Column | None = None) -> DataFrame:
    """Searches for the keywords, with their day: ``(event_id, scope..., term, day)``.

    Copies of a search (same ``event_id``, keyword and scope) count once, at their earliest
    ``ts``; an id found under two keywords is a search for each.
    """
    searches = _copies(events, keywords, start, end, tz_offset_min, where).groupBy(
        "event_id", *scope, "term").agg(F.min("ts").alias("ts"))
    day = utc_date("ts") if not tz_offset_min else local_date("ts", tz_offset_min)
    return searches.select("event_id", *scope, "term", day.alias("day"))


def _standard_names(events: DataFrame, ts: str, term: str, event_key: str,
                    session: str = "session_id") -> DataFrame:
    """Rename the log's columns to the names the operators use."""
    mapping = {src: dst for src, dst in ((ts, "ts"), (term, "term"), (event_key, "event_id"),
                                         (session, "session_id")) if src != dst}
    return events.withColumnsRenamed(mapping) if mapping else events


def interest_over_time(events: DataFrame, keywords: Sequence[str] | KeywordSet, start, end,
                       where: Column | None = None, tz_offset_min: int = 0, as_of=None,
                       scope: Sequence[str] = (), ts: str = "ts", term: str = "term",
                       event_key: str = "event_id") -> DataFrame:
    """Daily 0-100 interest per keyword from ``start`` to ``end`` (inclusive).

    Output ``(scope..., date, <keyword columns, spaced spelling>, isPartial)``;
    ``isPartial`` is true on and after ``as_of`` (false when it is omitted).
    ``where`` narrows the searches (category, region, search type).
    ``tz_offset_min`` gives days at a fixed offset, in minutes west of UTC.
    ``ts``, ``term`` and ``event_key`` name the log's columns.
    """
    events = _standard_names(events, ts, term, event_key)
    kws = KeywordSet.of(keywords)
    start, end = _as_date(start), _as_date(end)
    scope = list(scope)
    hits = matching_searches(events, kws, start, end, tz_offset_min, scope, where)
    counts = hits.groupBy(*scope, "day").agg(
        *[F.count_if(F.col("term") == F.lit(k)).alias(f"_n{i}") for i, k in enumerate(kws)])
    days = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")
    zeros = [F.lit(0).cast("long").alias(f"_n{i}") for i in range(len(kws))]
    if scope:
        spine = counts.select(*scope).distinct().select(*scope, days, *zeros)
    else:
        spine = events.sparkSession.range(1).select(days, *zeros)
    # Every date of the range gets a row: the spine adds zero counts, and the sum
    # per (scope, day) keeps the real counts (a union and one aggregation; null
    # scope values group like any other).
    filled = counts.unionByName(spine).groupBy(*scope, "day").agg(
        *[F.sum(f"_n{i}").alias(f"_n{i}") for i in range(len(kws))])
    ns = [F.col(f"_n{i}") for i in range(len(kws))]
    # One series is bounded by the date range, so its peak is a window over it.
    peak = F.max(F.greatest(*ns) if len(ns) > 1 else ns[0]).over(Window.partitionBy(*scope))
    scored = filled.select(*scope, "day", *[n.alias(f"_n{i}") for i, n in enumerate(ns)],
                           peak.alias("_peak")).where(F.col("_peak") > 0)
    partial = (F.col("day") >= F.lit(_as_date(as_of))) if as_of is not None else F.lit(False)
    return scored.select(
        *scope,
        F.col("day").alias("date"),
        *[interest_score(f"_n{i}", "_peak").alias(k) for i, k in enumerate(kws)],
        partial.alias("isPartial"),
    )


def keyword_day_counts(events: DataFrame, keywords: Sequence[str] | KeywordSet,
                       ts: str = "ts", term: str = "term", event_key: str = "event_id",
                       session: str = "session_id") -> DataFrame:
    """Searches and sessions per UTC day for each keyword (unscored), whole log.

    Output ``(date, keyword, searches, sessions)``, only cells with a search.  Copies of a
    search count once, on the day of their earliest ``ts``; its sessions are those of all
    copies that carry that ``ts``.
    """
    copies = _copies(_standard_names(events, ts, term, event_key, session), keywords).select(
        "event_id", "term", "ts", "session_id").distinct()
    by_time = Window.partitionBy("event_id", "term").orderBy(F.col("ts").asc_nulls_last())
    earliest = copies.select("term", "ts", "session_id", F.rank().over(by_time).alias("place"),
                             F.row_number().over(by_time).alias("copy")).where(F.col("place") == 1)
    return (earliest.groupBy(utc_date("ts").alias("date"), F.col("term").alias("keyword"))
            .agg(F.count_if(F.col("copy") == 1).alias("searches"),
                 F.count_distinct("session_id").alias("sessions")))


def approx_sessions_per_keyword_day(events: DataFrame, keywords: Sequence[str] | KeywordSet,
                                    lg_config_k: int = 12, ts: str = "ts", term: str = "term",
                                    session: str = "session_id") -> DataFrame:
    """Distinct sessions per UTC day and keyword, estimated with HLL sketches.

    Each task ships one small, mergeable sketch per cell instead of every
    distinct session id, so the shuffle stops growing with the number of
    sessions.  While a cell is small the sketch keeps exact hash coupons, so
    small counts come out (almost always) exact; with ``lg_config_k=12`` the
    relative standard error of large counts is about 1.6%.
    """
    kws = KeywordSet.of(keywords)
    events = _standard_names(events, ts, term, "event_id", session)
    sketches = (events.where(F.col("term").isin(list(kws.keywords)))
                .groupBy(utc_date("ts").alias("date"), F.col("term").alias("keyword"))
                .agg(F.hll_sketch_agg("session_id", lg_config_k).alias("sketch")))
    return sketches.select("date", "keyword",
                           F.hll_sketch_estimate("sketch").cast("long").alias("sessions"))
