"""The raw -> silver -> gold layers of the daily refresh.

Layout under a root folder:

* ``raw/trends``   headered CSV, one folder per run, and an index of its requests
* ``raw/related``  the same for related queries
* ``silver``       Parquet
* ``gold``         the published table (Parquet, or Delta where installed)

Of each request the latest landing counts, so a request that returned nothing
keeps its earlier rows, and a rerun replaces rather than appends.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid
from dataclasses import dataclass, field
from collections.abc import Callable
from typing import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trendline.keywords import KeywordSet
from trendline.operators.cleaning import build_silver
from trendline.operators.reshape import raw_trends
from trendline.sources.files import publish_table, read_gold, read_parquet, write_parquet
from trendline.sources.landings import Landings


def raw_trends_schema(keywords: Sequence[str] | KeywordSet | None = None,
                      week_type: str = "string") -> str:
    """Declared columns of the landed raw trends."""
    kws = KeywordSet.of(keywords)
    scores = ", ".join(f"`{c}` int" for c in kws.columns)
    return f"fetch_id bigint, week {week_type}, {scores}"


RAW_RELATED_SCHEMA = "query string, value int, source_keyword string, fetch_id bigint"

log = logging.getLogger("trendline.refresh")


@dataclass
class LayerPaths:
    root: str

    @property
    def raw_trends(self) -> str:
        return f"{self.root}/raw/trends"

    @property
    def raw_related(self) -> str:
        return f"{self.root}/raw/related"

    @property
    def skipped(self) -> str:
        return f"{self.root}/raw/skipped"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"


@dataclass
class StageResult:
    """What a stage wrote: row count, requests skipped, and how to read its layer back."""

    rows: int
    read: Callable[[], DataFrame]
    skipped: DataFrame | None = None
    extra: dict = field(default_factory=dict)

    @property
    def data(self) -> DataFrame:
        """The layer as read back."""
        return self.read()


def _count_while_writing(df: DataFrame, name: str, write) -> int:
    """Write ``df`` and return its row count, observed during the same job."""
    obs = Observation(name)
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get.get("rows", 0))


def _store_skipped(requests: DataFrame | None, rows: DataFrame, paths: LayerPaths, table: str) -> DataFrame | None:
    """Store the requests that delivered no rows in a folder of this run, and log where."""
    if requests is None:
        return None
    path = f"{paths.skipped}/{table}-{uuid.uuid4().hex[:12]}"
    skipped = requests_without_rows(requests, rows)
    count = _count_while_writing(skipped, f"skipped_{table}", lambda d: d.write.parquet(path))
    log.info("raw %s: skipped %d requests without rows, listed in %s", table, count, path)
    return requests.sparkSession.read.schema(skipped.schema).parquet(path)


def requests_without_rows(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """Requests that delivered no rows: ``(fetch_id, status)``."""
    return (requests.select("fetch_id", "status")
            .join(rows.select("fetch_id"), "fetch_id", "left_anti"))


def land_raw_trends(trend_rows: DataFrame, requests: DataFrame | None, paths: LayerPaths,
                    keywords: Sequence[str] | KeywordSet | None = None) -> StageResult:
    """Land every request's interest series as raw trends CSV.

    Rows are kept as delivered (copies, repeated dates, malformed date text,
    nulls, scores above 100); the partial flag is dropped and the date column is
    called ``week``.  Returns the landed rows as read back and the requests that
    were skipped because they returned nothing.
    """
    spark = trend_rows.sparkSession
    raw = raw_trends(trend_rows, keywords)
    rows = raw_trends_landings(spark, paths.raw_trends, keywords).add(raw)
    skipped = _store_skipped(requests, trend_rows, paths, "trends")
    log.info("raw trends: landed %d rows under %s", rows, paths.raw_trends)
    return StageResult(rows, lambda: load_raw_trends(spark, paths.raw_trends, keywords), skipped)


def raw_trends_landings(spark: SparkSession, path: str,
                        keywords: Sequence[str] | KeywordSet | None = None) -> Landings:
    return Landings(spark, path, raw_trends_schema(keywords))


def raw_related_landings(spark: SparkSession, path: str) -> Landings:
    return Landings(spark, path, RAW_RELATED_SCHEMA)


def load_raw_trends(spark: SparkSession, path: str,
                    keywords: Sequence[str] | KeywordSet | None = None,
                    parse_week: bool = False) -> DataFrame:
    """Read landed raw trends with their declared columns.

    ``week`` stays text, or with ``parse_week`` is parsed strictly to a date
    (unparseable text gives null; the row stays).
    """
    from trendline.functions.dates import parse_date_text

    kws = KeywordSet.of(keywords)
    df = raw_trends_landings(spark, path, kws).read()
    week = parse_date_text("week") if parse_week else F.col("week")
    return df.select("fetch_id", week.alias("week"), *[F.col(f"`{c}`") for c in kws.columns])


def landed_raw_trends(spark: SparkSession, path: str,
                      keywords: Sequence[str] | KeywordSet | None = None) -> DataFrame:
    """Landed raw trends with the columns they have, so that checks can find one missing."""
    return raw_trends_landings(spark, path, keywords).read_present()


def land_raw_related(related_rows: DataFrame, paths: LayerPaths,
                     requests: DataFrame | None = None) -> StageResult:
    """Land the returned related-query lists of every request as raw related CSV.

    Each row keeps ``query``, ``value``, ``source_keyword`` (spaced spelling)
    and ``fetch_id`` exactly as delivered.
    """
    spark = related_rows.sparkSession
    rel = related_rows.select("query", "value", "source_keyword", "fetch_id")
    rows = raw_related_landings(spark, paths.raw_related).add(rel)
    skipped = _store_skipped(requests, related_rows, paths, "related")
    log.info("raw related: landed %d rows under %s", rows, paths.raw_related)
    return StageResult(rows, lambda: load_raw_related(spark, paths.raw_related), skipped)


def load_raw_related(spark: SparkSession, path: str) -> DataFrame:
    """Read landed raw related queries back with every text intact."""
    return raw_related_landings(spark, path).read()


def land_raw(trend_rows: DataFrame, related_rows: DataFrame | None, requests: DataFrame | None,
             paths: LayerPaths, keywords: Sequence[str] | KeywordSet | None = None
             ) -> tuple[StageResult, StageResult | None]:
    """Land both raw tables: trends first, then related queries if any came back.

    Related lists are optional (``None`` when they could not be fetched); the
    trends are landed before they are touched, so a related failure never undoes
    the trends landing.
    """
    trends = land_raw_trends(trend_rows, requests, paths, keywords)
    related = land_raw_related(related_rows, paths, requests) if related_rows is not None else None
    return trends, related


def write_silver(spark: SparkSession, paths: LayerPaths,
                 keywords: Sequence[str] | KeywordSet | None = None, rule: str = "adjacent",
                 at: _dt.datetime | None = None, files: int | None = None) -> StageResult:
    """Read the landed raw trends, clean them and replace silver (Parquet).

    Reports the raw and the clean row counts.
    """
    landed = load_raw_trends(spark, paths.raw_trends, keywords)
    raw_obs = Observation("raw_in")
    raw = landed.observe(raw_obs, F.count(F.lit(1)).alias("rows"))
    silver = build_silver(raw, keywords, rule=rule, at=at)
    rows = _count_while_writing(silver, "silver",
                                lambda d: write_parquet(d, paths.silver, files=files))
    # When no row is clean, Spark can cut the observed part out of the plan.
    raw_rows = int(raw_obs.get.get("rows", 0)) if rows else landed.count()
    log.info("silver: %d raw rows read, %d clean rows written to %s", raw_rows, rows, paths.silver)
    return StageResult(rows, lambda: read_parquet(spark, paths.silver), extra={"raw_rows": raw_rows})


def publish_gold(spark: SparkSession, paths: LayerPaths, fmt: str = "parquet") -> StageResult:
    """Publish silver unchanged as gold, replacing the previous gold; read it back."""
    silver = read_parquet(spark, paths.silver)
    rows = _count_while_writing(silver, "gold", lambda d: publish_table(d, paths.gold, fmt))
    log.info("gold: published %d rows to %s (%s)", rows, paths.gold, fmt)
    return StageResult(rows, lambda: read_gold(spark, paths.gold, fmt))


STAGES = ("raw_trends", "raw_related", "silver", "gold")


def refresh_layers(trend_rows: DataFrame, related_rows: DataFrame | None, requests: DataFrame | None,
                   paths: LayerPaths, keywords: Sequence[str] | KeywordSet | None = None,
                   fmt: str = "parquet", at: _dt.datetime | None = None) -> DataFrame:
    """Land raw data, build silver and publish gold, in order.

    A failing stage raises and stops the run, leaving later layers as they were.  Returns
    ``(stage, row_count, replaced)`` for every layer: the rows it holds after the run, and
    whether the run wrote it.  Without related lists (``None``) the earlier ones stay.
    """
    spark = trend_rows.sparkSession
    trends, related = land_raw(trend_rows, related_rows, requests, paths, keywords)
    if related is None:
        log.warning("the related lists are missing; the earlier ones stay")
    silver = write_silver(spark, paths, keywords, at=at)
    gold = publish_gold(spark, paths, fmt)
    return spark.createDataFrame([
        ("raw_trends", raw_trends_landings(spark, paths.raw_trends, keywords).row_count(), trends.rows > 0),
        ("raw_related", raw_related_landings(spark, paths.raw_related).row_count(), bool(related and related.rows)),
        ("silver", silver.rows, True), ("gold", gold.rows, True)], "stage string, row_count bigint, replaced boolean")


def daily_refresh(trend_rows: DataFrame, related_rows: DataFrame | None, requests: DataFrame | None,
                  paths: LayerPaths, keywords: Sequence[str] | KeywordSet | None = None,
                  fmt: str = "parquet", at: _dt.datetime | None = None) -> DataFrame:
    """Run :func:`refresh_layers` and return ``(stage, row_count)``."""
    return refresh_layers(trend_rows, related_rows, requests, paths, keywords, fmt, at).drop("replaced")
