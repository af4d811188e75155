"""Input tables: one Parquet dataset per table name inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of the input tables the jobs read.
TABLE_COLUMNS: dict[str, tuple[str, ...]] = {
    "search_events": ("event_id", "session_id", "ts", "received_at", "term", "geo",
                      "category_id", "search_type"),
    "fetch_requests": ("fetch_id", "requested_at", "keywords", "timeframe", "geo",
                       "category_id", "search_type", "host_language", "tz_offset_min",
                       "status"),
    "trend_rows": ("fetch_id", "date", "seo", "digital_marketing", "social_media_marketing",
                   "content_marketing", "email_marketing", "is_partial"),
    "related_rows": ("fetch_id", "source_keyword", "query", "value"),
    "tracked_keywords": ("position", "keyword", "column_name", "added_on"),
    "geo_areas": ("geo", "name", "parent_geo"),
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table; later projections and filters reach the Parquet reader."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def load_tables(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, tables_dir, n) for n in names}
