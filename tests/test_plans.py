"""Physical-plan properties: no Python on the data path, filters and column
pruning reach the Parquet scan, per-group limits run before the shuffle."""

import contextlib
import io

import pytest

from trendline.operators.interest import interest_over_time
from trendline.plans import dashboard, regions, requests, search_log


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


QUERIES = [
    search_log.keyword_day_counts, search_log.related_queries, search_log.events_keyword_ranking,
    search_log.approx_sessions_per_keyword_day, search_log.interest_per_request,
    search_log.related_per_request, dashboard.dashboard_kpis, dashboard.keyword_mean_ranking,
    requests.quality_report_per_request, requests.top_related_queries, regions.kpis_by_geo,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_on_the_data_path(spark, data_dir, query):
    plan = plan_of(query(spark, f"{data_dir}/sf0.01"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_keyword_filter_and_pruning_reach_the_scan(spark, data_dir):
    plan = plan_of(search_log.keyword_day_counts(spark, f"{data_dir}/sf0.01"))
    assert "PushedFilters: [In(term, [" in plan
    scan_schema = [l for l in plan.splitlines() if l.startswith("ReadSchema")][0]
    assert "geo" not in scan_schema and "received_at" not in scan_schema


def test_time_range_reaches_the_scan(spark, data_dir):
    events = spark.read.parquet(f"{data_dir}/sf0.01/search_events.parquet")
    plan = plan_of(interest_over_time(events, ["SEO"], "2025-03-01", "2025-03-31"))
    assert "GreaterThanOrEqual(ts," in plan and "LessThan(ts," in plan


def test_raw_trends_scan_skips_the_partial_flag(spark, data_dir):
    plan = plan_of(dashboard.keyword_mean_ranking(spark, f"{data_dir}/sf0.01"))
    scan_schema = [l for l in plan.splitlines() if l.startswith("ReadSchema")][0]
    assert "is_partial" not in scan_schema and "fetch_id" not in scan_schema


def test_distinct_log_rows_are_counted_in_small_parts(spark, data_dir):
    plan = plan_of(search_log.events_quality_report(spark, f"{data_dir}/sf0.01"))
    assert "REBALANCE_PARTITIONS_BY_COL" in plan
