"""Per-request queries: the history of what each daily fetch delivered and showed.

Every figure is an aggregation grouped by ``fetch_id``; a request that holds
most of the rows still reduces inside each task before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.functions.dates import parse_date_text
from trendline.operators.analytics import keyword_summary, kpi_summary
from trendline.operators.cleaning import build_silver
from trendline.operators.quality import REFRESH_RULES, quality_report, quality_summary
from trendline.operators.related import top_related
from trendline.plans.common import (
    RAW_TRENDS_CTE,
    SCORE_COLUMNS,
    TRACKED,
    parsed_date_sql,
    raw_from_service,
)
from trendline.sources.tables import read_table


def kpis_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard figures of every request's series."""
    return kpi_summary(raw_from_service(spark, tables_dir), "SEO", SCORE_COLUMNS,
                       by=["fetch_id"],
                       names=("days_tracked", "peak_SEO", "avg_SEO", "top_keyword"))


def keyword_summary_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keywords of every request's series: mean, total, share and rank."""
    return keyword_summary(raw_from_service(spark, tables_dir), SCORE_COLUMNS, by=["fetch_id"])


def top_related_queries(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` related queries of each request and keyword list, by value."""
    related = read_table(spark, tables_dir, "related_rows")
    return top_related(related, n, group=("fetch_id", "source_keyword"))


def request_date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last parsed date, row count and unparseable dates per request."""
    rows = read_table(spark, tables_dir, "trend_rows").select(
        "fetch_id", parse_date_text("date").alias("week"))
    return rows.groupBy("fetch_id").agg(
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("week").isNull()).alias("bad_dates"),
    )


def fetch_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: delivered trend rows, delivered related rows and silver rows."""
    requests = read_table(spark, tables_dir, "fetch_requests").select("fetch_id", "geo", "status")
    trend = read_table(spark, tables_dir, "trend_rows")
    related = read_table(spark, tables_dir, "related_rows")
    silver = build_silver(raw_from_service(spark, tables_dir), TRACKED)
    per = {
        "trend_rows": trend.groupBy("fetch_id").count(),
        "related_rows": related.groupBy("fetch_id").count(),
        "silver_rows": silver.groupBy("fetch_id").count(),
    }
    out = requests
    for name, counts in per.items():
        out = out.join(counts.withColumnRenamed("count", name), "fetch_id", "left")
    return out.select("fetch_id", "geo", "status",
                      *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in per])


def _request_layers(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Each request's raw, silver and gold rows, as one refresh of it would leave them."""
    raw = raw_from_service(spark, tables_dir)
    silver = build_silver(raw, TRACKED)
    return {"raw": raw, "silver": silver, "gold": silver}


def quality_report_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen refresh checks on every request's own rows."""
    requests = read_table(spark, tables_dir, "fetch_requests").select("fetch_id")
    return quality_report(_request_layers(spark, tables_dir), REFRESH_RULES, by=["fetch_id"],
                          domain=requests)


def quality_scorecard_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scorecard row per request."""
    return quality_summary(quality_report_per_request(spark, tables_dir), by=["fetch_id"])


def _union(template: str) -> str:
    return "\n    UNION ALL ".join(template.format(kw=c, col=f'"{c}"', pos=i)
                                  for i, c in enumerate(SCORE_COLUMNS))


KPIS_PER_REQUEST_SQL = f"""
WITH {RAW_TRENDS_CTE},
means AS (
    {_union("SELECT fetch_id, '{kw}' AS keyword, {pos} AS pos, avg({col}) AS mean FROM raw GROUP BY fetch_id")}),
top AS (
    SELECT fetch_id, keyword FROM (
        SELECT fetch_id, keyword, row_number() OVER (PARTITION BY fetch_id ORDER BY mean DESC, pos) AS rn
        FROM means WHERE mean IS NOT NULL) x
    WHERE rn = 1),
k AS (
    SELECT fetch_id, CAST(count(*) AS BIGINT) AS days_tracked, CAST(max("SEO") AS INTEGER) AS peak_SEO,
           CAST(round_even(CAST(avg("SEO") AS DECIMAL(38, 6)), 1) AS DOUBLE) AS avg_SEO
    FROM raw GROUP BY fetch_id)
SELECT k.fetch_id, k.days_tracked, k.peak_SEO, k.avg_SEO, top.keyword AS top_keyword
FROM k LEFT JOIN top USING (fetch_id)
"""

KEYWORD_SUMMARY_PER_REQUEST_SQL = f"""
WITH {RAW_TRENDS_CTE},
t AS (
    {_union("SELECT fetch_id, '{kw}' AS keyword, CAST(avg({col}) AS DOUBLE) AS avg_interest, CAST(coalesce(sum({col}), 0) AS BIGINT) AS total_interest FROM raw GROUP BY fetch_id")})
SELECT fetch_id, keyword, avg_interest, total_interest,
       CAST(total_interest AS DOUBLE) / nullif(sum(total_interest) OVER (PARTITION BY fetch_id), 0) AS share,
       CAST(row_number() OVER (PARTITION BY fetch_id ORDER BY avg_interest DESC NULLS LAST, keyword) AS INTEGER) AS rank
FROM t
"""

TOP_RELATED_QUERIES_SQL = """
SELECT fetch_id, source_keyword, CAST(rank AS INTEGER) AS rank, query, value FROM (
    SELECT fetch_id, source_keyword, query, value,
           row_number() OVER (PARTITION BY fetch_id, source_keyword
                              ORDER BY value DESC NULLS LAST, query ASC NULLS LAST) AS rank
    FROM related_rows) x
WHERE rank <= 10
"""

REQUEST_DATE_BOUNDS_SQL = f"""
SELECT fetch_id, min(d) AS first_week, max(d) AS last_week, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE d IS NULL) AS BIGINT) AS bad_dates
FROM (SELECT fetch_id, {parsed_date_sql('date')} AS d FROM trend_rows) x
GROUP BY fetch_id
"""

SILVER_KEYS_CTE = f"""silver AS (
    SELECT DISTINCT fetch_id, week, "SEO", digital_marketing, social_media_marketing,
           content_marketing, email_marketing
    FROM raw
    WHERE week IS NOT NULL AND "SEO" IS NOT NULL AND digital_marketing IS NOT NULL
      AND social_media_marketing IS NOT NULL AND content_marketing IS NOT NULL
      AND email_marketing IS NOT NULL)"""

FETCH_STAGE_COUNTS_SQL = f"""
WITH {RAW_TRENDS_CTE},
{SILVER_KEYS_CTE},
t AS (SELECT fetch_id, count(*) AS n FROM trend_rows GROUP BY fetch_id),
r AS (SELECT fetch_id, count(*) AS n FROM related_rows GROUP BY fetch_id),
s AS (SELECT fetch_id, count(*) AS n FROM silver GROUP BY fetch_id)
SELECT q.fetch_id, q.geo, q.status,
       CAST(coalesce(t.n, 0) AS BIGINT) AS trend_rows,
       CAST(coalesce(r.n, 0) AS BIGINT) AS related_rows,
       CAST(coalesce(s.n, 0) AS BIGINT) AS silver_rows
FROM fetch_requests q LEFT JOIN t USING (fetch_id) LEFT JOIN r USING (fetch_id)
     LEFT JOIN s USING (fetch_id)
"""


def refresh_checks_sql(per_request: bool) -> str:
    """Reference SQL of the fifteen refresh checks, over the whole input or per request."""
    key = "fetch_id, " if per_request else ""
    group = "GROUP BY fetch_id" if per_request else ""
    sel_key = "d.fetch_id, " if per_request else ""
    domain = ("(SELECT fetch_id FROM fetch_requests) d" if per_request
              else "(SELECT 1 AS one) d")
    join = "USING (fetch_id)" if per_request else "ON TRUE"
    total = ('"SEO" + digital_marketing + social_media_marketing + content_marketing '
             '+ email_marketing')
    checks = [
        ("raw", "raw_rows_nonzero", "coalesce(raw_rows, 0)", "> 0"),
        ("raw", "raw_rows_over_50", "coalesce(raw_rows, 0)", "> 50"),
        ("raw", "raw_has_SEO", "1", "= 1"),
        ("raw", "raw_has_week", "1", "= 1"),
        ("raw", "raw_SEO_no_nulls", "coalesce(raw_nulls, 0)", "= 0"),
        ("silver", "silver_rows_nonzero", "coalesce(silver_rows, 0)", "> 0"),
        ("silver", "silver_has_day_of_week", "1", "= 1"),
        ("silver", "silver_has_top_keyword", "1", "= 1"),
        ("silver", "silver_has_total_interest", "1", "= 1"),
        ("silver", "silver_SEO_no_nulls", "0", "= 0"),
        ("silver", "silver_SEO_in_range", "coalesce(silver_out, 0)", "= 0"),
        ("gold", "gold_rows_nonzero", "coalesce(silver_rows, 0)", "> 0"),
        ("gold", "gold_matches_silver", "coalesce(silver_rows, 0)", "= coalesce(silver_rows, 0)"),
        ("gold", "gold_no_duplicates", "coalesce(gold_dups, 0)", "= 0"),
        ("gold", "gold_total_interest_positive", "coalesce(gold_nonpos, 0)", "= 0"),
    ]
    rows = "\n    UNION ALL ".join(
        f"SELECT {sel_key}'{layer}' AS layer, '{name}' AS check_name, "
        f"CAST({obs} AS BIGINT) AS observed, ({obs}) {cond} AS passed FROM {domain} LEFT JOIN stats {join}"
        for layer, name, obs, cond in checks)
    return f"""
WITH {RAW_TRENDS_CTE},
{SILVER_KEYS_CTE},
gold AS (SELECT fetch_id, {parsed_date_sql('week')} AS pweek, "SEO", digital_marketing,
                social_media_marketing, content_marketing, email_marketing FROM silver),
rs AS (SELECT {key}count(*) AS raw_rows, count(*) FILTER (WHERE "SEO" IS NULL) AS raw_nulls FROM raw {group}),
ss AS (SELECT {key}count(*) AS silver_rows,
              count(*) FILTER (WHERE "SEO" < 0 OR "SEO" > 100) AS silver_out,
              count(*) FILTER (WHERE {total} <= 0) AS gold_nonpos
       FROM silver {group}),
gs AS (SELECT {key}count(*) - count(DISTINCT (fetch_id, pweek, "SEO", digital_marketing, social_media_marketing,
              content_marketing, email_marketing)) AS gold_dups FROM gold {group}),
stats AS (SELECT * FROM rs {"FULL JOIN ss USING (fetch_id) FULL JOIN gs USING (fetch_id)" if per_request else ", ss, gs"})
    {rows}
"""


QUALITY_REPORT_PER_REQUEST_SQL = refresh_checks_sql(per_request=True)

QUALITY_SCORECARD_PER_REQUEST_SQL = f"""
WITH report AS ({QUALITY_REPORT_PER_REQUEST_SQL})
SELECT fetch_id, CAST(count(*) AS INTEGER) AS total_checks,
       CAST(count(*) FILTER (WHERE passed) AS INTEGER) AS passed_checks,
       CAST(count(*) FILTER (WHERE NOT passed) AS INTEGER) AS failed_checks,
       CAST(count(*) FILTER (WHERE passed) AS VARCHAR) || '/' || CAST(count(*) AS VARCHAR) AS score,
       coalesce(list_sort(list(check_name) FILTER (WHERE NOT passed)), []) AS failed_names
FROM report GROUP BY fetch_id
"""
