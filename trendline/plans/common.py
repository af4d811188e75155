"""Shared pieces of the ready-made queries: table loading and reference-SQL fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendline.keywords import KeywordSet
from trendline.operators.reshape import raw_trends
from trendline.sources.tables import read_table

TRACKED = KeywordSet()
SCORE_COLUMNS = TRACKED.columns


def raw_from_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered interest row in the raw-trends shape (``seo`` read as ``SEO``)."""
    return raw_trends(read_table(spark, tables_dir, "trend_rows"), TRACKED)


def tracked_keywords(spark: SparkSession, tables_dir: str) -> KeywordSet:
    return KeywordSet.from_table(read_table(spark, tables_dir, "tracked_keywords"))


# DuckDB fragments used by the reference SQL of the queries.
RAW_TRENDS_CTE = """raw AS (
    SELECT fetch_id, date AS week, seo AS "SEO", digital_marketing, social_media_marketing,
           content_marketing, email_marketing
    FROM trend_rows)"""


def parsed_date_sql(expr: str) -> str:
    """DuckDB expression parsing date text strictly (trimmed, YYYY-M-D, real date)."""
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END")
