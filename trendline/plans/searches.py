"""How people search: spellings, companions, next searches, regions, surges and a forecast.

All are computed from the raw search log (``search_events``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.operators import behaviour as B
from trendline.operators import topics
from trendline.operators.cleaning import build_silver
from trendline.operators.forecast import forecast_sessions
from trendline.operators.quality import REFRESH_RULES, quality_report
from trendline.plans import search_log
from trendline.plans.common import tracked_keywords
from trendline.session import new_workspace
from trendline.sources.files import write_if_not_empty, write_parquet
from trendline.sources.tables import read_table

LOG_START, LOG_END = _dt.date(2025, 1, 1), _dt.date(2026, 6, 30)
# First and last day of the two periods that rising queries compare.
NOW = _dt.date(2026, 4, 2), _dt.date(2026, 6, 30)
BEFORE = _dt.date(2026, 1, 2), _dt.date(2026, 4, 1)
# Last day that the forecast may know.
FORECAST_CUTOFF = _dt.date(2026, 5, 31)
REFRESHED_SCHEMA = ("geo string, raw_trends bigint, raw_related bigint, silver bigint, gold bigint, "
                    "failed_checks array<string>")


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_events")


def keyword_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How people type each tracked keyword, and how often."""
    return B.keyword_spellings(_log(spark, tables_dir), tracked_keywords(spark, tables_dir))


def rising_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companion queries that gained sessions in the last 90 days against the 90 days before."""
    return B.rising_queries(_log(spark, tables_dir), tracked_keywords(spark, tables_dir), NOW, BEFORE)


def next_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What people search right after each keyword in the same session."""
    return B.next_searches(_log(spark, tables_dir), tracked_keywords(spark, tables_dir))


def interest_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each keyword's share of a region's searches, scored against the leading region of its level."""
    return B.interest_by_region(_log(spark, tables_dir), tracked_keywords(spark, tables_dir),
                                read_table(spark, tables_dir, "geo_areas"))


def interest_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a keyword was searched far more than usual, worldwide and per region."""
    return B.interest_surges(_log(spark, tables_dir), tracked_keywords(spark, tables_dir), LOG_START, LOG_END)


def keyword_forecast(spark: SparkSession, tables_dir: str, cutoff: _dt.date = FORECAST_CUTOFF) -> DataFrame:
    """Sessions expected to search each keyword on each of the 30 days after the cutoff."""
    return forecast_sessions(_log(spark, tables_dir), tracked_keywords(spark, tables_dir), cutoff)


def query_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics of queries that people search together, to plan content by."""
    return topics.query_topics(_log(spark, tables_dir))


def refresh_from_search_log(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Refresh all layers of every region from the log alone; report their rows and failed checks.

    Without any search for a keyword there is nothing to report, and the earlier layers stay.
    """
    kws = tracked_keywords(spark, tables_dir)
    out = out or new_workspace(spark, "refresh_from_search_log")
    series = search_log.series_to_wide(search_log.interest_over_time_by_geo(spark, tables_dir), kws)
    steps = {"raw_trends": lambda: series, "raw_related": lambda: search_log.related_queries_by_geo(spark, tables_dir),
             "silver": lambda: build_silver(layers["raw_trends"], kws, keys=("geo",)), "gold": lambda: layers["silver"]}
    layers = {}
    for name, rows in steps.items():  # each reads what was stored before it; an error ends the run
        rows = rows()
        if not write_if_not_empty(rows, lambda found: write_parquet(found, f"{out}/{name}")):
            if name == "raw_trends":
                return spark.createDataFrame([], REFRESHED_SCHEMA)
            write_parquet(rows, f"{out}/{name}")
        layers[name] = spark.read.schema(rows.schema).parquet(f"{out}/{name}")
    regions = layers["raw_trends"].select("geo").distinct()
    report = quality_report({"raw": layers["raw_trends"], "silver": layers["silver"], "gold": layers["gold"]},
                            REFRESH_RULES, by=["geo"], domain=regions)
    result = report.groupBy("geo").agg(
        F.sort_array(F.collect_list(F.when(~F.col("passed"), F.col("check_name")))).alias("failed_checks"))
    for name, rows in layers.items():
        result = result.join(rows.groupBy("geo").agg(F.count(F.lit(1)).alias(name)), "geo", "left")
    return result.select("geo", *[F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in layers], "failed_checks")


# White space of any script; DuckDB's \\s knows only that of ASCII.
_SPACES = r"[-\\t-\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+".replace("\\\\", "\\")
_ASCII = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"


def _folded_sql(text: str) -> str:
    return f"trim(regexp_replace(translate({text}, {_ASCII}), '{_SPACES}', ' ', 'g'), ' ')"


KEYWORD_SPELLINGS_SQL = f"""
WITH s AS (SELECT k.keyword, e.term, count(DISTINCT e.event_id) AS n
           FROM search_events e JOIN tracked_keywords k ON {_folded_sql('e.term')} = {_folded_sql('k.keyword')}
           GROUP BY ALL)
SELECT keyword, term, CAST(n AS BIGINT) AS searches, n / sum(n) OVER (PARTITION BY keyword) AS share,
       term = keyword AS exact
FROM s
"""

RISING_QUERIES_SQL = f"""
WITH e AS (
    SELECT DISTINCT session_id, term, CAST(ts AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '{NOW[0]}' AND DATE '{NOW[1]}' AS now
    FROM search_events
    WHERE term IS NOT NULL AND CAST(ts AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '{BEFORE[0]}' AND DATE '{NOW[1]}'),
n AS (SELECT k.term AS source_keyword, q.term AS query, count(*) FILTER (WHERE k.now) AS sessions_now,
             count(*) FILTER (WHERE NOT k.now) AS sessions_before
      FROM e k JOIN e q ON q.session_id = k.session_id AND q.now = k.now AND q.term <> k.term
      WHERE k.term IN (SELECT keyword FROM tracked_keywords) GROUP BY ALL)
SELECT source_keyword, query, CAST(sessions_now AS BIGINT) AS sessions_now,
       CAST(sessions_before AS BIGINT) AS sessions_before,
       100.0::DOUBLE * (sessions_now - sessions_before) / nullif(sessions_before, 0) AS growth
FROM n WHERE sessions_now > sessions_before
"""

NEXT_SEARCHES_SQL = """
WITH s AS (SELECT session_id, event_id, term, min(ts) AS ts FROM search_events WHERE term IS NOT NULL GROUP BY ALL),
n AS (SELECT term, lead(term) OVER (PARTITION BY session_id ORDER BY ts, event_id, term) AS next_query FROM s),
k AS (SELECT *, count(*) OVER (PARTITION BY term) AS total FROM n WHERE term IN (SELECT keyword FROM tracked_keywords))
SELECT term AS keyword, next_query, CAST(count(*) AS BIGINT) AS times, count(*)::DOUBLE / max(total) AS share
FROM k WHERE next_query IS NOT NULL GROUP BY term, next_query
"""

INTEREST_BY_REGION_SQL = """
WITH RECURSIVE above AS (
    SELECT geo, geo AS region FROM geo_areas
    UNION
    SELECT a.geo, g.parent_geo FROM above a JOIN geo_areas g ON g.geo = a.region WHERE g.parent_geo IS NOT NULL),
e AS (SELECT a.region, s.event_id, s.term FROM search_events s JOIN above a USING (geo)),
t AS (SELECT region, count(DISTINCT event_id) AS total FROM e GROUP BY region),
n AS (SELECT region, term, count(DISTINCT event_id) AS n FROM e GROUP BY region, term),
r AS (SELECT g.geo, g.name, g.parent_geo, k.keyword, coalesce(n.n, 0) AS searches, coalesce(n.n, 0) / t.total AS share
      FROM geo_areas g CROSS JOIN tracked_keywords k LEFT JOIN t ON t.region = g.geo
      LEFT JOIN n ON n.region = g.geo AND n.term = k.keyword WHERE g.geo <> '')
SELECT geo, name, keyword, CAST(searches AS BIGINT) AS searches, share,
       100 * share / nullif(max(share) OVER (PARTITION BY parent_geo, keyword), 0) AS interest
FROM r
"""

INTEREST_SURGES_SQL = f"""
WITH e AS (SELECT event_id, term, geo, CAST(min(ts) AT TIME ZONE 'UTC' AS DATE) AS day FROM search_events
           WHERE geo <> '' AND term IN (SELECT keyword FROM tracked_keywords) GROUP BY ALL
           UNION ALL
           SELECT event_id, term, '', CAST(min(ts) AT TIME ZONE 'UTC' AS DATE) FROM search_events
           WHERE term IN (SELECT keyword FROM tracked_keywords) GROUP BY ALL),
n AS (SELECT geo, term, day, count(*) AS n FROM e GROUP BY ALL),
d AS (SELECT k.geo, k.term, CAST(x.day AS DATE) AS day, coalesce(n.n, 0) AS n
      FROM (SELECT DISTINCT geo, term FROM n) k
      CROSS JOIN (SELECT unnest(generate_series(DATE '{LOG_START}', DATE '{LOG_END}', INTERVAL 1 DAY)) AS day) x
      LEFT JOIN n ON n.geo = k.geo AND n.term = k.term AND n.day = x.day),
u AS (SELECT *, list_sort([{", ".join(f"lag(n, {7 * i}) OVER (PARTITION BY geo, term ORDER BY day)" for i in range(1, 9))}]) AS past
      FROM d),
h AS (SELECT *, (past[4] + past[5]) / 2 AS usual FROM u WHERE day >= DATE '{LOG_START}' + 56),
i AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY geo, term ORDER BY day) AS INTEGER) AS run
      FROM h WHERE n >= 2 * usual AND n >= usual + 10)
SELECT geo, term AS keyword, min(day) AS first_date, max(day) AS last_date, arg_max(day, (n, -epoch(day))) AS peak_date,
       CAST(sum(n) AS BIGINT) AS searches, sum(usual) AS usual_searches
FROM i GROUP BY geo, term, run
"""

QUERY_TOPICS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT session_id, term FROM search_events WHERE term IS NOT NULL),
n AS (SELECT term, count(*) AS n FROM e GROUP BY term),
m AS (SELECT x.term AS a, y.term AS b, count(*) AS n FROM e x JOIN e y USING (session_id) WHERE x.term <> y.term GROUP BY ALL),
links AS MATERIALIZED (SELECT a, b FROM m JOIN n x ON x.term = a JOIN n y ON y.term = b
                       WHERE m.n >= 5 AND 20 * m.n >= x.n + y.n - m.n),
reached AS (SELECT a AS term, a AS other FROM links UNION SELECT r.term, l.b FROM reached r JOIN links l ON l.a = r.other)
SELECT r.term AS query, arg_min(r.other, (-o.n, r.other)) AS topic, CAST(max(t.n) AS BIGINT) AS sessions,
       count(*) AS topic_size
FROM reached r JOIN n o ON o.term = r.other JOIN n t ON t.term = r.term GROUP BY r.term
"""
