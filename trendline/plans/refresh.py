"""Queries over the stored layers of the daily refresh.

Each query runs the stages it needs into a fresh folder under the session's
shared folder (``spark.checkpoint.dir``) and returns what it stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.operators.analytics import preview
from trendline.operators.cleaning import build_silver as clean_to_silver, find_faults
from trendline.operators.history import refresh_history as replay_requests
from trendline.operators.profile import profile_columns
from trendline.operators.quality import REFRESH_RULES, quality_report as evaluate, quality_summary
from trendline.operators.related import stack_related
from trendline.plans import layers as L
from trendline.plans.common import RAW_TRENDS_CTE, SCORE_COLUMNS, TRACKED, parsed_date_sql, raw_from_service
from trendline.plans.requests import SILVER_KEYS_CTE, refresh_checks_sql
from trendline.session import new_workspace
from trendline.sources.files import write_if_not_empty, write_parquet
from trendline.sources.tables import read_table


def _paths(spark: SparkSession, name: str) -> L.LayerPaths:
    return L.LayerPaths(new_workspace(spark, name))


def land_raw_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every request's series as raw trends CSV; return the landed rows."""
    paths = _paths(spark, "land_raw_trends")
    result = L.land_raw_trends(read_table(spark, tables_dir, "trend_rows"),
                               read_table(spark, tables_dir, "fetch_requests"), paths, TRACKED)
    return result.data


def land_raw_related(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the returned related lists of every request as raw related CSV."""
    paths = _paths(spark, "land_raw_related")
    return L.land_raw_related(read_table(spark, tables_dir, "related_rows"), paths).data


def load_raw_trends_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land raw trends, then read them with the declared schema, week parsed to a date."""
    paths = _paths(spark, "load_raw_trends")
    L.land_raw_trends(read_table(spark, tables_dir, "trend_rows"), None, paths, TRACKED)
    return L.load_raw_trends(spark, paths.raw_trends, TRACKED, parse_week=True)


def load_raw_related(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land raw related queries, then read them back as the dashboard loads them."""
    paths = _paths(spark, "load_raw_related")
    L.land_raw_related(read_table(spark, tables_dir, "related_rows"), paths)
    return L.load_raw_related(spark, paths.raw_related)


def _land_and_silver(spark: SparkSession, tables_dir: str, name: str,
                     rule: str = "adjacent") -> L.LayerPaths:
    paths = _paths(spark, name)
    L.land_raw_trends(read_table(spark, tables_dir, "trend_rows"), None, paths, TRACKED)
    L.write_silver(spark, paths, TRACKED, rule=rule)
    return paths


def build_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land raw trends, clean them into silver Parquet, and return silver."""
    paths = _land_and_silver(spark, tables_dir, "build_silver")
    return spark.read.parquet(paths.silver)


def build_silver_max_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows whose leading keyword is the row maximum (ties to the earlier keyword)."""
    return clean_to_silver(raw_from_service(spark, tables_dir), TRACKED, rule="max")


def publish_gold(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Land, build silver, publish gold; return gold as read back.

    Raises when the published row count differs from silver's.
    """
    paths = _paths(spark, "publish_gold")
    L.land_raw_trends(read_table(spark, tables_dir, "trend_rows"), None, paths, TRACKED)
    silver = L.write_silver(spark, paths, TRACKED)
    gold = L.publish_gold(spark, paths, fmt)
    if gold.rows != silver.rows:
        raise RuntimeError(f"gold holds {gold.rows} rows but silver {silver.rows}")
    return gold.data


def _refreshed(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet"):
    paths = _land_and_silver(spark, tables_dir, name)
    L.publish_gold(spark, paths, fmt)
    return paths


def stored_layers(spark: SparkSession, paths: L.LayerPaths, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The raw, silver and gold layers as stored."""
    from trendline.sources.files import read_gold

    return {
        "raw": L.landed_raw_trends(spark, paths.raw_trends, TRACKED),
        "silver": spark.read.parquet(paths.silver),
        "gold": read_gold(spark, paths.gold, fmt),
    }


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh, then run the fifteen checks on the stored raw, silver and gold layers."""
    paths = _refreshed(spark, tables_dir, "quality_report")
    return evaluate(stored_layers(spark, paths), REFRESH_RULES)


def quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scorecard row for the fifteen checks."""
    return quality_summary(quality_report(spark, tables_dir))


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole refresh and return each stage's row count."""
    paths = _paths(spark, "daily_refresh")
    return L.daily_refresh(read_table(spark, tables_dir, "trend_rows"),
                           read_table(spark, tables_dir, "related_rows"),
                           read_table(spark, tables_dir, "fetch_requests"), paths, TRACKED)


def refresh_without_related(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh, then refresh again without related lists: each layer's rows, and whether it was renewed."""
    paths = _paths(spark, "refresh_without_related")
    trends, requests = read_table(spark, tables_dir, "trend_rows"), read_table(spark, tables_dir, "fetch_requests")
    L.daily_refresh(trends, read_table(spark, tables_dir, "related_rows"), requests, paths, TRACKED)
    return L.refresh_layers(trends, None, requests, paths, TRACKED)


def stack_related_lists(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Store the related lists that came as one table, and report for each requested list whether it did.

    When no list came at all, the earlier table stays.
    """
    stacked, report = stack_related(read_table(spark, tables_dir, "fetch_requests"),
                                    read_table(spark, tables_dir, "related_rows"))
    out = out or new_workspace(spark, "stack_related_lists")
    write_if_not_empty(stacked, lambda rows: write_parquet(rows, f"{out}/stacked"))
    return report


def profile_raw_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land both raw tables, read the files back as text, and find each column's type and figures."""
    paths = _paths(spark, "profile_raw_layer")
    L.land_raw(read_table(spark, tables_dir, "trend_rows"), read_table(spark, tables_dir, "related_rows"), None,
               paths, TRACKED)
    tables = {"raw_trends": L.raw_trends_landings(spark, paths.raw_trends, TRACKED),
              "raw_related": L.raw_related_landings(spark, paths.raw_related)}
    trends, related = (profile_columns(landings.read_text()).select(F.lit(name).alias("table_name"), "*")
                       for name, landings in tables.items())
    return trends.unionByName(related)


def refresh_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whose data each layer of a region held after every logged request."""
    return replay_requests(read_table(spark, tables_dir, "fetch_requests"), read_table(spark, tables_dir, "trend_rows"),
                           read_table(spark, tables_dir, "related_rows"),
                           clean_to_silver(raw_from_service(spark, tables_dir), TRACKED))


def quarantine_series_rows(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Store fit series rows and rows set aside as two tables; return both with the reasons."""
    judged = find_faults(read_table(spark, tables_dir, "trend_rows").withColumnRenamed("seo", "SEO"),
                         read_table(spark, tables_dir, "fetch_requests"), SCORE_COLUMNS)
    out = out or new_workspace(spark, "quarantine_series_rows")
    # One write for both, so that they always belong together.
    write_parquet(judged.withColumn("fit", F.size("reasons") == 0), out, partition_by=["fit"], replace_all=True)
    return spark.read.schema(judged.schema).parquet(out).select(*judged.columns)


def gold_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five gold rows by week (nulls last), fetch_id and the scores."""
    paths = _refreshed(spark, tables_dir, "gold_preview")
    from trendline.sources.files import read_gold

    gold = read_gold(spark, paths.gold)
    order = [F.col("week").asc_nulls_last(), F.col("fetch_id")] + [F.col(c) for c in SCORE_COLUMNS]
    return preview(gold, order, 5)


LAND_RAW_TRENDS_SQL = f"WITH {RAW_TRENDS_CTE} SELECT * FROM raw"

LAND_RAW_RELATED_SQL = "SELECT query, value, source_keyword, fetch_id FROM related_rows"

LOAD_RAW_RELATED_SQL = LAND_RAW_RELATED_SQL

LOAD_RAW_TRENDS_TYPED_SQL = f"""
WITH {RAW_TRENDS_CTE}
SELECT fetch_id, {parsed_date_sql('week')} AS week, "SEO", digital_marketing,
       social_media_marketing, content_marketing, email_marketing
FROM raw
"""

QUALITY_REPORT_SQL = refresh_checks_sql(per_request=False)

QUALITY_SCORECARD_SQL = f"""
WITH report AS ({QUALITY_REPORT_SQL})
SELECT CAST(count(*) AS INTEGER) AS total_checks,
       CAST(count(*) FILTER (WHERE passed) AS INTEGER) AS passed_checks,
       CAST(count(*) FILTER (WHERE NOT passed) AS INTEGER) AS failed_checks,
       CAST(count(*) FILTER (WHERE passed) AS VARCHAR) || '/' || CAST(count(*) AS VARCHAR) AS score,
       coalesce(list_sort(list(check_name) FILTER (WHERE NOT passed)), []) AS failed_names
FROM report
"""

DAILY_REFRESH_SQL = f"""
WITH {RAW_TRENDS_CTE},
{SILVER_KEYS_CTE}
SELECT 'raw_trends' AS stage, CAST(count(*) AS BIGINT) AS row_count FROM trend_rows
UNION ALL SELECT 'raw_related', CAST(count(*) AS BIGINT) FROM related_rows
UNION ALL SELECT 'silver', CAST(count(*) AS BIGINT) FROM silver
UNION ALL SELECT 'gold', CAST(count(*) AS BIGINT) FROM silver
"""

REFRESH_WITHOUT_RELATED_SQL = f"""
WITH counts AS ({DAILY_REFRESH_SQL})
SELECT stage, row_count, stage <> 'raw_related' AS replaced FROM counts
"""

STACK_RELATED_LISTS_SQL = """
WITH asked AS (SELECT DISTINCT fetch_id, unnest(keywords) AS source_keyword FROM fetch_requests),
n AS (SELECT fetch_id, source_keyword, count(*) AS n FROM related_rows GROUP BY ALL)
SELECT fetch_id, source_keyword, n.n IS NOT NULL AS returned, CAST(coalesce(n.n, 0) AS BIGINT) AS row_count
FROM asked LEFT JOIN n USING (fetch_id, source_keyword) WHERE source_keyword IS NOT NULL
"""

_TEXT_COLUMNS = [("raw_trends", "fetch_id", "fetch_id", "trend_rows"), ("raw_trends", "week", "date", "trend_rows"),
                 *(("raw_trends", c, c.lower(), "trend_rows") for c in SCORE_COLUMNS),
                 *(("raw_related", c, c, "related_rows") for c in ("query", "value", "source_keyword", "fetch_id"))]

PROFILE_RAW_LAYER_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{name}' AS column_name, CAST({column} AS VARCHAR) AS v FROM {source}"
    for table, name, column, source in _TEXT_COLUMNS) + """)
SELECT table_name, column_name,
       CASE WHEN bool_and(regexp_full_match(v, '-?[0-9]+')) FILTER (WHERE v <> '') THEN 'integer'
            WHEN bool_and(regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(v AS DATE) IS NOT NULL)
                 FILTER (WHERE v <> '') THEN 'date' ELSE 'text' END AS inferred_type,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE v IS NULL OR v = '') AS BIGINT) AS empty_count,
       CAST(count(DISTINCT v) FILTER (WHERE v <> '') AS BIGINT) AS distinct_count
FROM v GROUP BY ALL
"""

REFRESH_HISTORY_SQL = f"""
WITH {RAW_TRENDS_CTE},
{SILVER_KEYS_CTE},
t AS (SELECT fetch_id, count(*) AS n FROM trend_rows GROUP BY fetch_id),
r AS (SELECT fetch_id, count(*) AS n FROM related_rows GROUP BY fetch_id),
s AS (SELECT fetch_id, count(*) AS n FROM silver GROUP BY fetch_id),
held AS (
    SELECT q.fetch_id, q.geo, q.status,
           (SELECT p.fetch_id FROM fetch_requests p JOIN t ON t.fetch_id = p.fetch_id
            WHERE p.geo = q.geo AND (p.requested_at, p.fetch_id) <= (q.requested_at, q.fetch_id)
            ORDER BY p.requested_at DESC, p.fetch_id DESC LIMIT 1) AS trends_from,
           (SELECT p.fetch_id FROM fetch_requests p JOIN r ON r.fetch_id = p.fetch_id
            WHERE p.geo = q.geo AND (p.requested_at, p.fetch_id) <= (q.requested_at, q.fetch_id)
            ORDER BY p.requested_at DESC, p.fetch_id DESC LIMIT 1) AS related_from
    FROM fetch_requests q)
SELECT h.fetch_id, h.geo, h.status, h.trends_from, h.related_from,
       CAST(coalesce(t.n, 0) AS BIGINT) AS raw_trends, CAST(coalesce(r.n, 0) AS BIGINT) AS raw_related,
       CAST(coalesce(s.n, 0) AS BIGINT) AS silver, CAST(coalesce(s.n, 0) AS BIGINT) AS gold
FROM held h LEFT JOIN t ON t.fetch_id = h.trends_from LEFT JOIN r ON r.fetch_id = h.related_from
     LEFT JOIN s ON s.fetch_id = h.trends_from
"""

_SCORES = ", ".join(f'"{c}"' for c in SCORE_COLUMNS)
_RENAMED_SCORES = ", ".join(f'{c.lower()} AS "{c}"' for c in SCORE_COLUMNS)

QUARANTINE_SERIES_ROWS_SQL = f"""
WITH d AS (SELECT DISTINCT fetch_id, date, {_RENAMED_SCORES}, is_partial, {parsed_date_sql('date')} AS day
           FROM trend_rows),
n AS (SELECT *, count(*) OVER (PARTITION BY fetch_id, day) AS same_day FROM d)
SELECT fetch_id, date, {_SCORES}, is_partial, list_filter([
           CASE WHEN day IS NULL THEN 'bad_date' END,
           CASE WHEN {" OR ".join(f'"{c}" IS NULL' for c in SCORE_COLUMNS)} THEN 'missing_score' END,
           CASE WHEN day IS NOT NULL AND same_day > 1 THEN 'repeated_date' END,
           CASE WHEN {" OR ".join(f'"{c}" NOT BETWEEN 0 AND 100' for c in SCORE_COLUMNS)} THEN 'score_out_of_range' END,
           CASE WHEN fetch_id NOT IN (SELECT fetch_id FROM fetch_requests) THEN 'unknown_request' END],
           lambda x: x IS NOT NULL) AS reasons
FROM n
"""
