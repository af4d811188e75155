"""Dashboard queries over the raw trends (every delivered row, copies, nulls and
out-of-range scores included, as the dashboard reads the raw layer)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from trendline.functions.dates import parse_date_text
from trendline.operators.analytics import keyword_peaks_and_means, keyword_summary, kpi_summary
from trendline.operators.related import top_related
from trendline.operators.reshape import filter_dates, to_long
from trendline.plans.common import RAW_TRENDS_CTE, SCORE_COLUMNS, parsed_date_sql, raw_from_service
from trendline.sources.tables import read_table

KPI_START, KPI_END = _dt.date(2025, 4, 1), _dt.date(2025, 6, 30)
LONG_START, LONG_END = _dt.date(2025, 1, 1), _dt.date(2026, 6, 30)


def dashboard_kpis(spark: SparkSession, tables_dir: str, start=KPI_START, end=KPI_END,
                   focus: str = "SEO") -> DataFrame:
    """Days tracked, peak and rounded mean of the focus keyword, and the keyword
    with the highest mean, over raw rows whose parsed date is in ``[start, end]``."""
    raw = raw_from_service(spark, tables_dir).withColumn("week", parse_date_text("week"))
    return kpi_summary(filter_dates(raw, "week", start, end), focus, SCORE_COLUMNS)


def interest_long_form(spark: SparkSession, tables_dir: str, start=LONG_START, end=LONG_END,
                       keywords=tuple(SCORE_COLUMNS)) -> DataFrame:
    """Raw rows in ``[start, end]`` as ``(fetch_id, week, keyword, interest)``, one row
    per row and chosen keyword, null scores kept."""
    raw = raw_from_service(spark, tables_dir).withColumn("week", parse_date_text("week"))
    return to_long(filter_dates(raw, "week", start, end), ["fetch_id", "week"], list(keywords))


def keyword_mean_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keywords ranked by mean interest over all raw rows."""
    return keyword_summary(raw_from_service(spark, tables_dir), SCORE_COLUMNS).select(
        "keyword", "avg_interest", "rank")


def keyword_share_of_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each keyword's total interest and its share of the five keywords' total."""
    return keyword_summary(raw_from_service(spark, tables_dir), SCORE_COLUMNS).select(
        "keyword", "total_interest", "share")


def keyword_peak_and_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each keyword's peak score and rounded mean over all raw rows."""
    return keyword_peaks_and_means(raw_from_service(spark, tables_dir), SCORE_COLUMNS)


def keyword_summary_in_range(spark: SparkSession, tables_dir: str, start=KPI_START, end=KPI_END) -> DataFrame:
    """Mean, rank, peak, total and share of each keyword over raw rows dated in ``[start, end]``."""
    raw = raw_from_service(spark, tables_dir).withColumn("week", parse_date_text("week"))
    chosen = filter_dates(raw, "week", start, end)
    peaks = keyword_peaks_and_means(chosen, SCORE_COLUMNS).select("keyword", "peak_interest")
    return keyword_summary(chosen, SCORE_COLUMNS).join(peaks, "keyword").select(
        "keyword", "avg_interest", "rank", "peak_interest", "total_interest", "share")


def related_for_keyword(spark: SparkSession, tables_dir: str, keyword: str = "SEO", n: int = 10) -> DataFrame:
    """The first ``n`` related queries of one keyword in each region's latest delivered lists."""
    related = read_table(spark, tables_dir, "related_rows")
    requests = read_table(spark, tables_dir, "fetch_requests").select("fetch_id", "geo", "requested_at")
    latest = (requests.join(related.select("fetch_id"), "fetch_id", "left_semi").groupBy("geo")
              .agg(F.max(F.struct("requested_at", "fetch_id")).alias("last"))
              .select("geo", F.col("last.fetch_id").alias("fetch_id")))
    return top_related(related.join(latest, "fetch_id"), n, ("geo",), keyword)


def _per_keyword_union(template: str) -> str:
    return "\n    UNION ALL ".join(template.format(kw=c, col=f'"{c}"') for c in SCORE_COLUMNS)


DASHBOARD_KPIS_SQL = f"""
WITH {RAW_TRENDS_CTE},
r AS (SELECT * FROM raw WHERE {parsed_date_sql('week')} BETWEEN DATE '2025-04-01' AND DATE '2025-06-30'),
m AS (SELECT {', '.join(f'avg("{c}") AS "m_{c}"' for c in SCORE_COLUMNS)} FROM r),
best AS (
    SELECT keyword FROM (
    {_per_keyword_union("SELECT '{kw}' AS keyword, \"m_{kw}\" AS mean, " + "0 AS pos FROM m")}
    ) t
    WHERE mean IS NOT NULL
    ORDER BY mean DESC, CASE keyword {' '.join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(SCORE_COLUMNS))} END
    LIMIT 1)
SELECT CAST(count(*) AS BIGINT) AS days_tracked,
       CAST(max("SEO") AS INTEGER) AS peak_focus,
       CAST(round_even(CAST(avg("SEO") AS DECIMAL(38, 6)), 1) AS DOUBLE) AS avg_focus,
       (SELECT keyword FROM best) AS top_keyword
FROM r
"""

INTEREST_LONG_FORM_SQL = f"""
WITH {RAW_TRENDS_CTE},
r AS (SELECT *, {parsed_date_sql('week')} AS pweek FROM raw)
SELECT fetch_id, pweek AS week, keyword, CAST(interest AS INTEGER) AS interest FROM (
    {_per_keyword_union("SELECT fetch_id, pweek, '{kw}' AS keyword, {col} AS interest FROM r")}
) t
WHERE pweek BETWEEN DATE '2025-01-01' AND DATE '2026-06-30'
"""

KEYWORD_MEAN_RANKING_SQL = f"""
WITH {RAW_TRENDS_CTE},
m AS (
    {_per_keyword_union("SELECT '{kw}' AS keyword, CAST(avg({col}) AS DOUBLE) AS avg_interest FROM raw")})
SELECT keyword, avg_interest,
       CAST(row_number() OVER (ORDER BY avg_interest DESC NULLS LAST, keyword) AS INTEGER) AS rank
FROM m
"""

KEYWORD_SHARE_OF_TOTAL_SQL = f"""
WITH {RAW_TRENDS_CTE},
t AS (
    {_per_keyword_union("SELECT '{kw}' AS keyword, CAST(coalesce(sum({col}), 0) AS BIGINT) AS total_interest FROM raw")})
SELECT keyword, total_interest,
       CAST(total_interest AS DOUBLE) / nullif(sum(total_interest) OVER (), 0) AS share
FROM t
"""

KEYWORD_PEAK_AND_MEAN_SQL = f"""
WITH {RAW_TRENDS_CTE}
    {_per_keyword_union("SELECT '{kw}' AS keyword, CAST(max({col}) AS INTEGER) AS peak_interest, CAST(round_even(CAST(avg({col}) AS DECIMAL(38, 6)), 1) AS DOUBLE) AS avg_interest FROM raw")}
"""

KEYWORD_SUMMARY_IN_RANGE_SQL = f"""
WITH {RAW_TRENDS_CTE},
r AS (SELECT * FROM raw WHERE {parsed_date_sql('week')} BETWEEN DATE '2025-04-01' AND DATE '2025-06-30'),
t AS (
    {_per_keyword_union("SELECT '{kw}' AS keyword, CAST(avg({col}) AS DOUBLE) AS avg_interest, CAST(max({col}) AS INTEGER) AS peak_interest, CAST(coalesce(sum({col}), 0) AS BIGINT) AS total_interest FROM r")})
SELECT keyword, avg_interest,
       CAST(row_number() OVER (ORDER BY avg_interest DESC NULLS LAST, keyword) AS INTEGER) AS rank,
       peak_interest, total_interest,
       CAST(total_interest AS DOUBLE) / nullif(sum(total_interest) OVER (), 0) AS share
FROM t
"""

RELATED_FOR_KEYWORD_SQL = """
WITH last AS (
    SELECT geo, fetch_id FROM fetch_requests
    WHERE fetch_id IN (SELECT fetch_id FROM related_rows)
    QUALIFY row_number() OVER (PARTITION BY geo ORDER BY requested_at DESC, fetch_id DESC) = 1)
SELECT geo, CAST(row_number() OVER (PARTITION BY geo ORDER BY value DESC NULLS LAST, query NULLS LAST) AS INTEGER) AS rank,
       query, value
FROM related_rows JOIN last USING (fetch_id)
WHERE source_keyword = 'SEO'
QUALIFY rank <= 10
"""
