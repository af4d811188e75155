"""Landing, replaying and profiling on small tables made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from trendline.operators.history import refresh_history
from trendline.operators.profile import profile_columns
from trendline.plans import layers, refresh, regions
from trendline.sources.files import read_csv_typed, write_csv
from trendline.sources.landings import Landings

UTC = dt.timezone.utc
TREND = ("fetch_id long, date string, seo int, digital_marketing int, social_media_marketing int, "
         "content_marketing int, email_marketing int, is_partial boolean")
RELATED = "fetch_id long, source_keyword string, query string, value int"
REQUEST = "fetch_id long, requested_at timestamp, keywords array<string>, geo string, status string"


def _requests(spark, rows):
    return spark.createDataFrame([(i, dt.datetime(2026, 1, day, 6, tzinfo=UTC), ["SEO", "email marketing"], geo, status)
                                  for i, day, geo, status in rows], REQUEST)


def _tables(spark, folder, trends=(), related=(), requests=()):
    spark.createDataFrame(list(trends), TREND).write.parquet(os.path.join(folder, "trend_rows.parquet"))
    spark.createDataFrame(list(related), RELATED).write.parquet(os.path.join(folder, "related_rows.parquet"))
    _requests(spark, list(requests)).write.parquet(os.path.join(folder, "fetch_requests.parquet"))
    return folder


SERIES = [(1, "2026-01-01", 9, 8, 7, 6, 5, False)] * 2 + [(1, "not a date", 9, 8, 7, 6, None, False)]


def test_one_wrong_header_among_many_files_is_an_error(spark, scratch):
    rows = spark.range(40).select("id", F.lit("x").alias("SEO"))
    write_csv(rows.repartition(8), f"{scratch}/good")
    write_csv(rows.withColumnRenamed("SEO", "seo").coalesce(1), f"{scratch}/bad")
    assert read_csv_typed(spark, f"{scratch}/good", "id long, SEO string").count() == 40
    with pytest.raises(ValueError, match="seo"):
        read_csv_typed(spark, [f"{scratch}/good", f"{scratch}/bad"], "id long, SEO string")


def test_only_listed_landings_count(spark, scratch):
    landed = Landings(spark, scratch, "fetch_id long, name string")
    assert landed.read().count() == landed.row_count() == 0
    assert landed.add(spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "fetch_id long, name string")) == 3
    # A run that stopped before it was listed changes nothing, and the next run takes its place.
    write_csv(spark.createDataFrame([(1, "half")], "fetch_id long, name string"), f"{scratch}/rows/landing=2")
    assert sorted(r.name for r in landed.read().collect()) == ["a", "b", "c"]
    assert landed.add(spark.createDataFrame([(2, "d\n\"e\"")], "fetch_id long, name string")) == 1
    assert sorted(r.name for r in landed.read().collect()) == ["a", "b", 'd\n"e"'] and landed.row_count() == 3
    assert landed.add(spark.createDataFrame([], "fetch_id long, name string")) == 0
    assert landed.row_count() == 3


@pytest.mark.parametrize("query,rows", [("land_raw_trends", 0), ("load_raw_trends_typed", 0), ("land_raw_related", 0),
                                        ("build_silver", 0), ("publish_gold", 0), ("quality_report", 15),
                                        ("daily_refresh", 4), ("profile_raw_layer", 11), ("stack_related_lists", 0)])
def test_refresh_of_empty_tables(spark, scratch, query, rows):
    assert getattr(refresh, query)(spark, _tables(spark, scratch)).count() == rows


def test_an_empty_refresh_keeps_what_was_landed(spark, scratch):
    tables = _tables(spark, f"{scratch}/tables", SERIES, [(1, "SEO", "audit", 100)], [(1, 1, "US", "ok")])
    trends, related = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("trend_rows", "related_rows"))
    paths = layers.LayerPaths(f"{scratch}/layers")
    want = [("raw_trends", 3, True), ("raw_related", 1, True), ("silver", 1, True), ("gold", 1, True)]
    assert [tuple(r) for r in layers.refresh_layers(trends, related, None, paths).collect()] == want
    again = layers.refresh_layers(trends.limit(0), related.limit(0), None, paths).collect()
    assert [tuple(r) for r in again] == [("raw_trends", 3, False), ("raw_related", 1, False), *want[2:]]
    assert [tuple(r) for r in layers.refresh_layers(trends, None, None, paths).collect()] == [
        want[0], ("raw_related", 1, False), *want[2:]]
    assert regions.gold_current_by_geo(spark, tables).count() == 1


def test_history_carries_layers_over_days_and_failures(spark):
    requests = _requests(spark, [(1, 1, "US", "empty"), (2, 2, "US", "ok"), (3, 2, "US", "related_failed"), (4, 5, "US", "error"),
                                 (5, 6, "US", "ok"), (6, 6, "DE", "error"), (7, 7, "DE", "ok")])
    trends = spark.createDataFrame([(2,), (2,), (3,), (5,), (7,)], "fetch_id long")
    related = spark.createDataFrame([(2,), (5,), (5,)], "fetch_id long")
    silver = spark.createDataFrame([(2,), (3,), (7,)], "fetch_id long")
    got = {r.fetch_id: tuple(r)[3:] for r in refresh_history(requests, trends, related, silver).collect()}
    assert got == {1: (None, None, 0, 0, 0, 0), 2: (2, 2, 2, 1, 1, 1), 3: (3, 2, 1, 1, 1, 1), 4: (3, 2, 1, 1, 1, 1),
                   5: (5, 5, 1, 2, 0, 0), 6: (None, None, 0, 0, 0, 0), 7: (7, None, 1, 0, 1, 1)}


def test_profile_looks_at_every_value(spark, scratch):
    days = [("2026-01-%02d" % d, str(-d), "NA") for d in range(1, 29)] + [(None, "", 'a "b", c\nd'), ("", "7", "null")]
    table = spark.createDataFrame(days, "good string, number string, free string")
    got = {r.column_name: tuple(r)[1:] for r in profile_columns(table.withColumn("none", F.lit(None).cast("string"))).collect()}
    assert got == {"good": ("date", 30, 2, 28), "number": ("integer", 30, 1, 29), "free": ("text", 30, 0, 3),
                   "none": ("text", 30, 30, 0)}
    for odd in ("2026-02-30", "2026-1-05", " 2026-01-05", "2026-01-05\n"):
        mixed = table.select("good").unionByName(spark.createDataFrame([(odd,)], "good string"))
        assert profile_columns(mixed).first().inferred_type == "text"
    landed = {(r.table_name, r.column_name): r.inferred_type for r in refresh.profile_raw_layer(
        spark, _tables(spark, scratch, SERIES, [(1, "SEO", 'a "b", c\nd', 100)])).collect()}
    assert landed["raw_trends", "week"] == "text" and landed["raw_related", "value"] == "integer"


def test_stacked_lists(spark, scratch):
    requests = [(1, 1, "US", "ok"), (2, 2, "US", "error")]
    some = _tables(spark, f"{scratch}/some", (), [(1, "SEO", None, 1), (1, "SEO", None, 1), (1, "seo", "x", 1), (9, "SEO", "x", 1)],
                   requests)
    out = f"{scratch}/out"
    got = {tuple(r) for r in refresh.stack_related_lists(spark, some, out).collect()}
    missing = {(1, "email marketing", False, 0), (2, "SEO", False, 0), (2, "email marketing", False, 0)}
    assert got == {(1, "SEO", True, 2)} | missing
    assert spark.read.parquet(f"{out}/stacked").count() == 2
    none = refresh.stack_related_lists(spark, _tables(spark, f"{scratch}/none", (), (), requests), out)
    assert {tuple(r) for r in none.collect()} == {(1, "SEO", False, 0)} | missing
    assert spark.read.parquet(f"{out}/stacked").count() == 2  # no list came, so the earlier table stays


def test_quarantine(spark, scratch):
    rows = [(1, "2026-01-01", 1, 2, 3, 4, 5, False), (1, "2026-01-01", 1, 2, 3, 4, 5, False),  # equal rows count once
            (1, "2026-01-02", 1, 2, 3, 4, 5, False), (1, " 2026-1-2", 1, 2, 3, 4, 5, True),
            (1, "x", None, 2, 3, 4, 101, False), (2, "2026-01-01", 0, 0, 0, 0, 0, False)]
    tables = _tables(spark, scratch, rows, (), [(1, 1, "US", "ok")])
    got = {(r.fetch_id, r.date): r.reasons for r in refresh.quarantine_series_rows(spark, tables, f"{scratch}/out").collect()}
    assert got == {(1, "2026-01-01"): [], (1, "2026-01-02"): ["repeated_date"], (1, " 2026-1-2"): ["repeated_date"],
                   (1, "x"): ["bad_date", "missing_score", "score_out_of_range"], (2, "2026-01-01"): ["unknown_request"]}
    assert spark.read.parquet(f"{scratch}/out/fit=true").count() == 1
