import os

import pytest
from pyspark.sql import functions as F

from trendline.operators.quality import REFRESH_RULES, quality_report
from trendline.plans import layers as L, refresh
from trendline.sources.files import read_csv_typed, write_csv, write_if_not_empty

RELATED_SCHEMA = "query string, value int, source_keyword string, fetch_id bigint"


def _related(spark):
    rows = [
        ("seo audit", 40, "SEO", 1),
        ('what is "seo", really', 40, "SEO", 1),
        ("line\nbreak, with comma", None, "SEO", 1),
        ("", 5, "SEO", 2),
        (None, 4, "SEO", 2),
        ("NA", 3, "email marketing", 2),
        ("  trailing and leading  ", 2, "email marketing", 2),
        ("SEO-Тест 検索", 1, "email marketing", 3),
    ]
    return spark.createDataFrame(rows, RELATED_SCHEMA)


def test_related_csv_round_trip_keeps_every_text(spark, scratch):
    paths = L.LayerPaths(scratch)
    df = _related(spark)
    result = L.land_raw_related(df, paths)
    assert result.rows == 8
    assert sorted(map(tuple, result.data.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def _trends(spark, fetch_ids, week="2026-01-01"):
    rows = [(f, week, 1, 2, None, 4, 159, False) for f in fetch_ids]
    return spark.createDataFrame(rows, "fetch_id long, date string, seo int, digital_marketing int, "
                                       "social_media_marketing int, content_marketing int, "
                                       "email_marketing int, is_partial boolean")


def test_landing_replaces_only_requests_with_rows(spark, scratch):
    paths = L.LayerPaths(scratch)
    L.land_raw_trends(_trends(spark, [1, 2], " 2026-01-01"), None, paths)
    requests = spark.createDataFrame([(2, "ok"), (3, "empty")], "fetch_id long, status string")
    second = L.land_raw_trends(_trends(spark, [2], "2026-01-02"), requests, paths)
    got = sorted((r.fetch_id, r.week) for r in second.data.collect())
    # request 1 keeps its earlier landing, request 2 is replaced, nothing is appended twice
    assert got == [(1, " 2026-01-01"), (2, "2026-01-02")]
    assert [r.fetch_id for r in second.skipped.collect()] == [3]
    row = second.data.where("fetch_id = 2").first()
    assert (row.SEO, row.social_media_marketing, row.email_marketing) == (1, None, 159)


def test_typed_read_rejects_mismatched_header(spark, scratch):
    path = os.path.join(scratch, "raw")
    write_csv(_trends(spark, [1]).select("fetch_id", F.col("date").alias("week"), F.col("seo").alias("seo")),
              path, ["fetch_id"])
    with pytest.raises(ValueError):
        read_csv_typed(spark, path, "fetch_id bigint, week string, SEO int", ["fetch_id"])
    ok = read_csv_typed(spark, path, "fetch_id bigint, week string, seo int", ["fetch_id"])
    assert ok.count() == 1


def test_write_if_not_empty_keeps_old_output(spark, scratch):
    path = os.path.join(scratch, "out")
    sink = lambda d: d.write.mode("overwrite").parquet(path)
    assert write_if_not_empty(spark.range(3), sink) is True
    assert write_if_not_empty(spark.range(0), sink) is False
    assert spark.read.parquet(path).count() == 3


def test_refresh_twice_equals_once(spark, scratch, h1):
    paths = L.LayerPaths(scratch)
    trend = h1.select("fetch_id", F.col("week").alias("date"), F.col("SEO").alias("seo"),
                      "digital_marketing", "social_media_marketing", "content_marketing",
                      "email_marketing", F.lit(False).alias("is_partial"))
    related = _related(spark)
    requests = spark.createDataFrame([(1, "ok"), (2, "ok"), (3, "ok")], "fetch_id long, status string")
    first = {r.stage: r.row_count for r in L.daily_refresh(trend, related, requests, paths).collect()}
    gold1 = sorted(map(tuple, spark.read.parquet(paths.gold).drop("loaded_at").collect()), key=str)
    second = {r.stage: r.row_count for r in L.daily_refresh(trend, related, requests, paths).collect()}
    gold2 = sorted(map(tuple, spark.read.parquet(paths.gold).drop("loaded_at").collect()), key=str)
    assert first == second == {"raw_trends": 12, "raw_related": 8, "silver": 10, "gold": 10}
    assert gold1 == gold2
    assert L.load_raw_trends(spark, paths.raw_trends).count() == 12


def test_failed_stage_stops_the_refresh(spark, scratch, h1):
    paths = L.LayerPaths(scratch)
    trend = h1.select("fetch_id", F.col("week").alias("date"), F.col("SEO").alias("seo"),
                      "digital_marketing", "social_media_marketing", "content_marketing",
                      "email_marketing", F.lit(False).alias("is_partial"))
    broken_related = spark.createDataFrame([(1, "x")], "fetch_id long, other string")
    with pytest.raises(Exception):
        L.daily_refresh(trend, broken_related, None, paths)
    assert os.path.isdir(paths.raw_trends.replace("file:", ""))
    assert not os.path.exists(paths.silver.replace("file:", ""))


def test_region_gold_replaces_only_regions_present(spark, scratch):
    from trendline.plans.regions import region_gold, write_region_gold
    from trendline.sources.files import read_gold

    def series(rows):
        return spark.createDataFrame(rows, "geo string, fetch_id long, week string, SEO int, "
                                           "digital_marketing int, social_media_marketing int, "
                                           "content_marketing int, email_marketing int")

    out = os.path.join(scratch, "gold")
    write_region_gold(region_gold(series([("", 1, "2026-01-01", 1, 2, 3, 4, 5),
                                          ("US", 2, "2026-01-01", 5, 4, 3, 2, 1)])), out)
    write_region_gold(region_gold(series([("US", 3, "2026-01-02", 9, 9, 9, 9, 9)])), out)
    got = sorted((r.geo, r.fetch_id) for r in read_gold(spark, out).collect())
    # the worldwide region (empty code) keeps its rows; US is replaced
    assert got == [("", 1), ("US", 3)]


def test_related_landing_keeps_requests_without_lists(spark, scratch):
    paths = L.LayerPaths(scratch)
    L.land_raw_related(_related(spark), paths)
    again = spark.createDataFrame([("only one", 7, "SEO", 3)], RELATED_SCHEMA)
    result = L.land_raw_related(again, paths)
    got = sorted((r.fetch_id, r.query) for r in result.data.collect() if r.fetch_id != 2)
    assert got == [(1, "line\nbreak, with comma"), (1, "seo audit"), (1, 'what is "seo", really'),
                   (3, "only one")]
    assert result.data.where("fetch_id = 2").count() == 4


def test_quality_report_finds_a_missing_raw_column(spark, scratch):
    paths = L.LayerPaths(scratch)
    L.daily_refresh(_trends(spark, [1, 2]), None, None, paths)
    L.raw_trends_landings(spark, paths.raw_trends).add(L.load_raw_trends(spark, paths.raw_trends).drop("SEO"))
    report = {r.check_name: r for r in quality_report(refresh.stored_layers(spark, paths), REFRESH_RULES).collect()}
    assert (report["raw_has_SEO"].observed, report["raw_has_SEO"].passed) == (0, False)
    assert report["raw_has_week"].passed


def test_refresh_without_related_lists(spark, scratch):
    requests = spark.createDataFrame([(1, "ok"), (3, "empty")], "fetch_id long, status string")
    paths = L.LayerPaths(scratch)
    counts = dict(map(tuple, L.daily_refresh(_trends(spark, [1]), None, requests, paths).collect()))
    assert counts["raw_trends"] == 1 and counts["raw_related"] == 0
    listed = spark.read.parquet(f"{paths.skipped}/*")
    assert [tuple(r) for r in listed.collect()] == [(3, "empty")]
