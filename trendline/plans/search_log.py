"""Queries computed from the raw search log (``search_events``).

The tracked keywords come from ``tracked_keywords``.  A search matches a
keyword only when its term equals the keyword exactly (case, spaces and
Unicode form included).  Copies of a search (same ``event_id`` and keyword)
count once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.keywords import KeywordSet
from trendline.operators import interest as I
from trendline.operators.analytics import keyword_summary
from trendline.operators.cleaning import build_silver
from trendline.operators.dedupe import dedupe_search_events as first_deliveries
from trendline.operators.quality import EVENT_LOG_RULES, quality_report
from trendline.operators.related import related_queries as score_related_queries, top_related
from trendline.operators.reshape import drop_optional, name_time_column, normalize_names, to_long
from trendline.plans.common import tracked_keywords
from trendline.session import new_workspace
from trendline.sources.files import write_parquet
from trendline.sources.tables import read_table

SERIES_START, SERIES_END = _dt.date(2025, 1, 1), _dt.date(2026, 6, 30)


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_events")


def keyword_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches and sessions per UTC day and keyword over the whole log."""
    return I.keyword_day_counts(_events(spark, tables_dir), tracked_keywords(spark, tables_dir))


def approx_sessions_per_keyword_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct sessions per UTC day and keyword (HLL sketches, about 1.6% error)."""
    return I.approx_sessions_per_keyword_day(_events(spark, tables_dir),
                                             tracked_keywords(spark, tables_dir))


def related_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Related queries of each keyword scored from session co-occurrence."""
    return score_related_queries(_events(spark, tables_dir), tracked_keywords(spark, tables_dir))


def related_queries_by_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Related queries per region, from sessions searched in that region."""
    events = _events(spark, tables_dir).where(F.col("geo").isNotNull())
    return score_related_queries(events, tracked_keywords(spark, tables_dir), scope=["geo"])


def top_related_from_sessions(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ten best-scored session-derived related queries of each keyword."""
    return top_related(related_queries(spark, tables_dir), n, group=("source_keyword",))


def interest_over_time(spark: SparkSession, tables_dir: str, start=SERIES_START,
                       end=SERIES_END) -> DataFrame:
    """Daily 0-100 interest of the tracked keywords, whole range, from the log."""
    return I.interest_over_time(_events(spark, tables_dir), tracked_keywords(spark, tables_dir),
                                start, end)


def interest_over_time_by_geo(spark: SparkSession, tables_dir: str, start=SERIES_START,
                              end=SERIES_END) -> DataFrame:
    """Daily 0-100 interest per region (each region scaled to its own peak)."""
    events = _events(spark, tables_dir).where(F.col("geo").isNotNull())
    return I.interest_over_time(events, tracked_keywords(spark, tables_dir), start, end,
                                scope=["geo"])


def series_to_wide(series: DataFrame, kws: KeywordSet) -> DataFrame:
    """The service-shaped series as raw trends: no partial flag, ``week``, underscores."""
    return normalize_names(name_time_column(drop_optional(series, ["isPartial"]), "date", "week"), kws)


def events_keyword_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which keyword drew the most interest, and each keyword's share, from the log
    through the cleaned daily series."""
    kws = tracked_keywords(spark, tables_dir)
    series = I.interest_over_time(_events(spark, tables_dir), kws, SERIES_START, SERIES_END)
    silver = build_silver(series_to_wide(series, kws), kws, keys=())
    return keyword_summary(silver, kws.columns, keep_empty=False)


def interest_long_from_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-derived daily series as ``(date, keyword, interest)`` rows."""
    kws = tracked_keywords(spark, tables_dir)
    series = normalize_names(interest_over_time(spark, tables_dir), kws)
    return to_long(series, ["date"], kws.columns)


def events_silver_by_geo(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Silver rows of every region's log-derived series, stored partitioned by region."""
    kws = tracked_keywords(spark, tables_dir)
    silver = build_silver(series_to_wide(interest_over_time_by_geo(spark, tables_dir), kws),
                          kws, keys=("geo",))
    out = out or new_workspace(spark, "events_silver_by_geo")
    keyed = silver.withColumn("region", F.concat(F.lit("g_"), F.col("geo")))
    # Regions that are gone from the log must not stay behind.
    write_parquet(keyed, out, partition_by=["region"], replace_all=True)
    return spark.read.schema(keyed.schema).parquet(out).select(*silver.columns)


def dedupe_search_events(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The log with each search once (first delivery), stored as Parquet."""
    out = out or new_workspace(spark, "dedupe_search_events")
    write_parquet(first_deliveries(_events(spark, tables_dir)), out)
    return spark.read.parquet(out)


def events_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The project's kinds of quality check applied to the raw search log."""
    return quality_report({"events": _events(spark, tables_dir)}, EVENT_LOG_RULES)


FIRST_MATCHING_CTE = """kw AS (SELECT position, keyword FROM tracked_keywords),
copies AS (
    SELECT event_id, session_id, term, ts, min(ts) OVER (PARTITION BY event_id, term) AS first_ts
    FROM search_events WHERE term IN (SELECT keyword FROM kw)),
f AS (SELECT DISTINCT event_id, term, first_ts AS ts FROM copies)"""

KEYWORD_DAY_COUNTS_SQL = f"""
WITH {FIRST_MATCHING_CTE}
SELECT CAST(first_ts AT TIME ZONE 'UTC' AS DATE) AS date, term AS keyword,
       CAST(count(DISTINCT event_id) AS BIGINT) AS searches,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions
FROM copies WHERE ts = first_ts GROUP BY ALL
"""


def related_sql(by_geo: bool) -> str:
    g = "geo, " if by_geo else ""
    cond = " AND geo IS NOT NULL" if by_geo else ""
    using = "(geo, session_id)" if by_geo else "(session_id)"
    part = "PARTITION BY geo, source_keyword" if by_geo else "PARTITION BY source_keyword"
    return f"""
WITH p AS (SELECT DISTINCT {g}session_id, term FROM search_events WHERE term IS NOT NULL{cond}),
k AS (SELECT {g}session_id, term AS kw FROM p WHERE term IN (SELECT keyword FROM tracked_keywords)),
c AS (SELECT {"k.geo, " if by_geo else ""}k.kw AS source_keyword, p.term AS query, count(*) AS n
      FROM k JOIN p USING {using} WHERE p.term <> k.kw GROUP BY ALL),
s AS (SELECT *, max(n) OVER ({part}) AS peak FROM c)
SELECT {g}query, CAST((200 * n + peak) // (2 * peak) AS INTEGER) AS value, source_keyword FROM s
"""


RELATED_QUERIES_SQL = related_sql(False)
RELATED_QUERIES_BY_GEO_SQL = related_sql(True)

TOP_RELATED_FROM_SESSIONS_SQL = f"""
WITH r AS ({RELATED_QUERIES_SQL})
SELECT source_keyword, CAST(rank AS INTEGER) AS rank, query, value FROM (
    SELECT *, row_number() OVER (PARTITION BY source_keyword ORDER BY value DESC, query) AS rank
    FROM r) x
WHERE rank <= 10
"""

SERIES_CTE = f"""{FIRST_MATCHING_CTE},
spine AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS day),
d AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, term FROM f),
cnt AS (SELECT day, term AS keyword, count(*) AS n FROM d GROUP BY ALL),
grid AS (SELECT spine.day, kw.keyword, coalesce(cnt.n, 0) AS n
         FROM spine CROSS JOIN kw LEFT JOIN cnt ON cnt.day = spine.day AND cnt.keyword = kw.keyword),
pk AS (SELECT max(n) AS peak FROM grid),
sc AS (SELECT day, replace(keyword, ' ', '_') AS keyword,
              CAST((200 * n + peak) // (2 * peak) AS INTEGER) AS score
       FROM grid, pk WHERE peak > 0)"""

EVENTS_KEYWORD_RANKING_SQL = f"""
WITH {SERIES_CTE},
t AS (SELECT keyword, CAST(avg(score) AS DOUBLE) AS avg_interest, CAST(sum(score) AS BIGINT) AS total_interest
      FROM sc GROUP BY keyword)
SELECT keyword, avg_interest, total_interest,
       CAST(total_interest AS DOUBLE) / nullif(sum(total_interest) OVER (), 0) AS share,
       CAST(row_number() OVER (ORDER BY avg_interest DESC NULLS LAST, keyword) AS INTEGER) AS rank
FROM t
"""

INTEREST_LONG_FROM_EVENTS_SQL = f"""
WITH {SERIES_CTE}
SELECT day AS date, keyword, score AS interest FROM sc
"""

DEDUPE_SEARCH_EVENTS_SQL = """
SELECT event_id, session_id, ts, received_at, term, geo, category_id, search_type FROM (
    SELECT *, row_number() OVER (
        PARTITION BY event_id
        ORDER BY received_at NULLS FIRST, ts NULLS FIRST, session_id NULLS FIRST, term NULLS FIRST,
                 geo NULLS FIRST, category_id NULLS FIRST, search_type NULLS FIRST) AS rn
    FROM search_events) x
WHERE rn = 1
"""

EVENTS_QUALITY_REPORT_SQL = """
WITH s AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE term IS NULL) AS nulls,
           count(DISTINCT (event_id, session_id, ts, received_at, term, geo, category_id, search_type)) AS d,
           count(DISTINCT event_id) AS ids
    FROM search_events)
SELECT 'events' AS layer, 'events_rows_nonzero' AS check_name, CAST(n AS BIGINT) AS observed, n > 0 AS passed FROM s
UNION ALL SELECT 'events', 'events_has_term', CAST(1 AS BIGINT), true FROM s
UNION ALL SELECT 'events', 'events_term_no_nulls', CAST(nulls AS BIGINT), nulls = 0 FROM s
UNION ALL SELECT 'events', 'events_no_duplicate_rows', CAST(n - d AS BIGINT), n - d = 0 FROM s
UNION ALL SELECT 'events', 'events_event_id_unique', CAST(n - ids AS BIGINT), n - ids = 0 FROM s
"""


def interest_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged request's daily series rebuilt from the search log (long form)."""
    from trendline.operators.request_scope import interest_per_request as rebuild

    return rebuild(_events(spark, tables_dir), read_table(spark, tables_dir, "fetch_requests"),
                   read_table(spark, tables_dir, "geo_areas"))


def related_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Related-query scores of every logged request, rebuilt from its sessions."""
    from trendline.operators.related import related_per_request as rebuild

    return rebuild(_events(spark, tables_dir), read_table(spark, tables_dir, "fetch_requests"),
                   read_table(spark, tables_dir, "geo_areas"))


REQUEST_WINDOWS_CTE = """above AS (
    SELECT geo, geo AS region FROM geo_areas
    UNION
    SELECT a.geo, g.parent_geo FROM above a JOIN geo_areas g ON g.geo = a.region WHERE g.parent_geo IS NOT NULL),
req AS (
    SELECT fetch_id, geo, category_id, tz_offset_min, keywords,
           CASE search_type WHEN '' THEN 'web' WHEN 'youtube' THEN 'video'
                            WHEN 'froogle' THEN 'shopping' ELSE search_type END AS type_key,
           CAST((requested_at AT TIME ZONE 'UTC') - to_minutes(tz_offset_min) AS DATE) AS end_day,
           CAST(regexp_extract(timeframe, '^today ([0-9]+)-m$', 1) AS INTEGER) * 30 AS days
    FROM fetch_requests
    WHERE regexp_matches(timeframe, '^today ([0-9]+)-m$') AND tz_offset_min BETWEEN -840 AND 840)"""

SEARCH_IN_REQUEST = """(r.geo = '' OR e.geo = r.geo OR (e.geo, r.geo) IN (SELECT (geo, region) FROM above))
         AND (r.category_id = 0 OR e.category_id = r.category_id)
         AND e.search_type = r.type_key
         AND CAST((e.ts AT TIME ZONE 'UTC') - to_minutes(r.tz_offset_min) AS DATE)
             BETWEEN r.end_day - (r.days - 1) AND r.end_day"""

INTEREST_PER_REQUEST_SQL = f"""
WITH RECURSIVE {REQUEST_WINDOWS_CTE},
rk AS (SELECT fetch_id, generate_subscripts(keywords, 1) AS position, unnest(keywords) AS keyword,
              end_day, days FROM req),
f AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ts, geo, category_id, search_type, term) AS rn
        FROM search_events WHERE term IN (SELECT keyword FROM rk)) x
    WHERE rn = 1),
hit AS (
    SELECT r.fetch_id, e.term, CAST((e.ts AT TIME ZONE 'UTC') - to_minutes(r.tz_offset_min) AS DATE) AS day
    FROM req r JOIN f e ON {SEARCH_IN_REQUEST}
    WHERE e.term IN (SELECT keyword FROM rk WHERE rk.fetch_id = r.fetch_id)),
cnt AS (SELECT fetch_id, term, day, count(*) AS n FROM hit GROUP BY ALL),
spine AS (
    SELECT fetch_id, position, keyword, end_day,
           CAST(unnest(generate_series(end_day - (days - 1), end_day, INTERVAL 1 DAY)) AS DATE) AS day
    FROM rk),
g AS (SELECT s.*, coalesce(c.n, 0) AS n FROM spine s
      LEFT JOIN cnt c ON c.fetch_id = s.fetch_id AND c.term = s.keyword AND c.day = s.day),
pk AS (SELECT *, max(n) OVER (PARTITION BY fetch_id) AS peak FROM g)
SELECT fetch_id, day AS date, CAST(position AS INTEGER) AS position, keyword,
       CAST((200 * n + peak) // (2 * peak) AS INTEGER) AS interest, day = end_day AS is_partial
FROM pk WHERE peak > 0
"""

RELATED_PER_REQUEST_SQL = f"""
WITH RECURSIVE {REQUEST_WINDOWS_CTE},
p AS (SELECT DISTINCT r.fetch_id, e.session_id, e.term
      FROM req r JOIN search_events e ON {SEARCH_IN_REQUEST}
      WHERE e.term IS NOT NULL),
rk AS (SELECT DISTINCT fetch_id, unnest(keywords) AS kw FROM req),
k AS (SELECT p.fetch_id, p.session_id, p.term AS kw FROM p JOIN rk ON rk.fetch_id = p.fetch_id AND rk.kw = p.term),
c AS (SELECT k.fetch_id, k.kw AS source_keyword, p.term AS query, count(*) AS n
      FROM k JOIN p ON p.fetch_id = k.fetch_id AND p.session_id = k.session_id
      WHERE p.term <> k.kw GROUP BY ALL),
s AS (SELECT *, max(n) OVER (PARTITION BY fetch_id, source_keyword) AS peak FROM c)
SELECT fetch_id, query, CAST((200 * n + peak) // (2 * peak) AS INTEGER) AS value, source_keyword FROM s
"""


def replica_vs_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request, day and keyword: the delivered score next to the score rebuilt
    from the log, and their absolute difference.

    Delivered rows are matched on their parsed date; copies of a delivered row
    count once, and a request day delivered with two different scores gives one
    row per delivered score.
    """
    from trendline.functions.dates import parse_date_text

    kws = tracked_keywords(spark, tables_dir)
    delivered = read_table(spark, tables_dir, "trend_rows")
    cols = [c.lower() for c in kws.columns]
    long = (delivered.select("fetch_id", parse_date_text("date").alias("date"), *cols)
            .where(F.col("date").isNotNull()).distinct()
            .unpivot(["fetch_id", "date"], cols, "column", "published"))
    names = F.create_map(*[x for k in kws for x in (F.lit(k.replace(" ", "_").lower()), F.lit(k))])
    published = long.select("fetch_id", "date", names[F.col("column")].alias("keyword"), "published")
    replica = interest_per_request(spark, tables_dir).select(
        "fetch_id", "date", "keyword", F.col("interest").alias("replica"))
    return (published.join(replica, ["fetch_id", "date", "keyword"], "full")
            .select("fetch_id", "date", "keyword", "published", "replica",
                    F.abs(F.col("published") - F.col("replica")).alias("abs_diff")))
