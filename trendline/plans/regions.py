"""Per-region queries: what each region's layers hold after its latest refresh.

A daily refresh overwrites a region's series, so a region's current series is
the one of its latest request that returned rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.operators.analytics import keyword_summary, kpi_summary
from trendline.operators.cleaning import build_silver
from trendline.operators.reshape import raw_trends
from trendline.plans.common import RAW_TRENDS_CTE, SCORE_COLUMNS, TRACKED
from trendline.session import new_workspace
from trendline.sources.files import publish_table, read_gold
from trendline.sources.tables import read_table


def latest_requests_with_rows(requests: DataFrame, trend_rows: DataFrame) -> DataFrame:
    """Per geo, the request with the latest ``requested_at`` among those that
    delivered at least one row (ties to the larger ``fetch_id``): ``(geo, fetch_id)``.

    An aggregation, not a window, so a region with very many requests still
    reduces inside each task first.
    """
    delivered = requests.join(trend_rows.select("fetch_id"), "fetch_id", "left_semi")
    return delivered.groupBy("geo").agg(
        F.max_by("fetch_id", F.struct("requested_at", "fetch_id")).alias("fetch_id"))


def current_series(requests: DataFrame, trend_rows: DataFrame) -> DataFrame:
    """Every delivered row of each region's current request, raw shape plus ``geo``."""
    latest = latest_requests_with_rows(requests, trend_rows)
    raw = raw_trends(trend_rows, TRACKED)
    return raw.join(latest, "fetch_id").select("geo", "fetch_id", "week", *SCORE_COLUMNS)


def current_series_by_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's current raw series: ``(geo, fetch_id, week, <scores>)``."""
    return current_series(read_table(spark, tables_dir, "fetch_requests"),
                          read_table(spark, tables_dir, "trend_rows"))


def kpis_by_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard figures of every region's current series, with the region's name."""
    series = current_series_by_geo(spark, tables_dir)
    kpis = kpi_summary(series, "SEO", SCORE_COLUMNS, by=["geo"],
                       names=("days_tracked", "peak_SEO", "avg_SEO", "top_keyword"))
    names = read_table(spark, tables_dir, "geo_areas").select("geo", F.col("name").alias("geo_name"))
    return kpis.join(names, "geo", "left").select(
        "geo", "geo_name", "days_tracked", "peak_SEO", "avg_SEO", "top_keyword")


def keyword_share_by_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each keyword's total and share of the regional total, per region."""
    return keyword_summary(current_series_by_geo(spark, tables_dir), SCORE_COLUMNS,
                           by=["geo"]).select("geo", "keyword", "total_interest", "share")


def region_gold(series: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Silver/gold rows of each region's current series (``geo`` first)."""
    return build_silver(series, TRACKED, at=at, keys=("geo", "fetch_id"))


def write_region_gold(gold: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Publish gold partitioned by region, replacing only the regions present.

    The folder key is ``region=g_<geo>``, so the worldwide code (the empty
    string) gets its own folder instead of the null partition.
    """
    keyed = gold.withColumn("region", F.concat(F.lit("g_"), F.col("geo")))
    publish_table(keyed, path, fmt, partition_by=["region"])


def gold_current_by_geo(spark: SparkSession, tables_dir: str, out: str | None = None,
                        fmt: str = "parquet") -> DataFrame:
    """Build and publish each region's gold rows; return the published rows."""
    out = out or new_workspace(spark, "gold_by_geo")
    gold = region_gold(current_series_by_geo(spark, tables_dir))
    write_region_gold(gold, out, fmt)
    return read_gold(spark, out, fmt, gold.schema).select(*gold.columns)


LATEST_REQUEST_CTE = """latest AS (
    SELECT geo, fetch_id FROM (
        SELECT geo, fetch_id,
               row_number() OVER (PARTITION BY geo ORDER BY requested_at DESC, fetch_id DESC) AS rn
        FROM fetch_requests WHERE fetch_id IN (SELECT fetch_id FROM trend_rows)) x
    WHERE rn = 1),
series AS (
    SELECT l.geo, r.fetch_id, r.week, r."SEO", r.digital_marketing, r.social_media_marketing,
           r.content_marketing, r.email_marketing
    FROM raw r JOIN latest l USING (fetch_id))"""


def _union(template: str) -> str:
    return "\n    UNION ALL ".join(template.format(kw=c, col=f'"{c}"', pos=i)
                                  for i, c in enumerate(SCORE_COLUMNS))


CURRENT_SERIES_BY_GEO_SQL = f"""
WITH {RAW_TRENDS_CTE},
{LATEST_REQUEST_CTE}
SELECT * FROM series
"""

KPIS_BY_GEO_SQL = f"""
WITH {RAW_TRENDS_CTE},
{LATEST_REQUEST_CTE},
means AS (
    {_union("SELECT geo, '{kw}' AS keyword, {pos} AS pos, avg({col}) AS mean FROM series GROUP BY geo")}),
top AS (
    SELECT geo, keyword FROM (
        SELECT geo, keyword, row_number() OVER (PARTITION BY geo ORDER BY mean DESC, pos) AS rn
        FROM means WHERE mean IS NOT NULL) x
    WHERE rn = 1),
k AS (
    SELECT geo, CAST(count(*) AS BIGINT) AS days_tracked, CAST(max("SEO") AS INTEGER) AS peak_SEO,
           CAST(round_even(CAST(avg("SEO") AS DECIMAL(38, 6)), 1) AS DOUBLE) AS avg_SEO
    FROM series GROUP BY geo)
SELECT k.geo, g.name AS geo_name, k.days_tracked, k.peak_SEO, k.avg_SEO, top.keyword AS top_keyword
FROM k LEFT JOIN geo_areas g ON g.geo = k.geo LEFT JOIN top ON top.geo = k.geo
"""

KEYWORD_SHARE_BY_GEO_SQL = f"""
WITH {RAW_TRENDS_CTE},
{LATEST_REQUEST_CTE},
t AS (
    {_union("SELECT geo, '{kw}' AS keyword, CAST(coalesce(sum({col}), 0) AS BIGINT) AS total_interest FROM series GROUP BY geo")})
SELECT geo, keyword, total_interest,
       CAST(total_interest AS DOUBLE) / nullif(sum(total_interest) OVER (PARTITION BY geo), 0) AS share
FROM t
"""
