import datetime as dt


from trendline.operators.cleaning import build_silver
from trendline.operators.quality import (
    EVENT_LOG_RULES,
    REFRESH_RULES,
    check_between,
    check_not_null,
    check_row_count,
    quality_report,
    quality_summary,
)
from tests.conftest import KEYWORDS


def _layers(raw):
    silver = build_silver(raw, KEYWORDS, at=dt.datetime(2026, 1, 1))
    return {"raw": raw, "silver": silver, "gold": silver}


def test_h1_scores_11_of_15(spark, h1):
    report = quality_report(_layers(h1), REFRESH_RULES)
    got = {r.check_name: (r.layer, r.observed, r.passed) for r in report.collect()}
    assert len(got) == 15
    failed = sorted(k for k, v in got.items() if not v[2])
    assert failed == ["gold_total_interest_positive", "raw_SEO_no_nulls", "raw_rows_over_50",
                      "silver_SEO_in_range"]
    assert got["raw_rows_nonzero"] == ("raw", 12, True)
    assert got["gold_matches_silver"] == ("gold", 10, True)
    card = quality_summary(report).first()
    assert (card.total_checks, card.passed_checks, card.failed_checks, card.score) == (15, 11, 4, "11/15")
    assert card.failed_names == failed


def test_row_threshold_50_then_51(spark):
    rule = {"raw": [check_row_count(50)]}
    for n, passed in ((50, False), (51, True)):
        df = spark.range(n)
        r = quality_report({"raw": df}, rule).first()
        assert (r.check_name, r.observed, r.passed) == ("raw_rows_over_50", n, passed)


def test_range_check_lets_bounds_and_nulls_pass(spark):
    df = spark.createDataFrame([(0,), (100,), (None,)], "SEO int")
    r = quality_report({"silver": df}, {"silver": [check_between("SEO", 0, 100)]}).first()
    assert (r.observed, r.passed) == (0, True)


def test_missing_column_fails_without_raising(spark, h1):
    raw = h1.drop("SEO")
    got = {r.check_name: (r.observed, r.passed) for r in
           quality_report({"raw": raw}, {"raw": REFRESH_RULES["raw"]}).collect()}
    assert got["raw_has_SEO"] == (0, False)
    assert got["raw_SEO_no_nulls"] == (0, False)
    assert got["raw_has_week"] == (1, True)


def test_not_null_counts_nan_for_floats(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    r = quality_report({"l": df}, {"l": [check_not_null("x")]}).first()
    assert (r.observed, r.passed) == (2, False)


def test_per_group_report_includes_groups_without_rows(spark, h1):
    domain = spark.createDataFrame([(1,), (2,)], "fetch_id long")
    report = quality_report(_layers(h1), REFRESH_RULES, by=["fetch_id"], domain=domain)
    empty = {r.check_name: (r.observed, r.passed) for r in report.where("fetch_id = 2").collect()}
    assert len(empty) == 15
    assert {k for k, v in empty.items() if not v[1]} == {
        "raw_rows_nonzero", "raw_rows_over_50", "silver_rows_nonzero", "gold_rows_nonzero"}
    assert empty["gold_matches_silver"] == (0, True)
    cards = {r.fetch_id: r.score for r in quality_summary(report, by=["fetch_id"]).collect()}
    assert cards == {1: "11/15", 2: "11/15"}


def test_event_log_checks(spark):
    rows = [(1, "a"), (1, "a"), (2, None), (3, "b")]
    df = spark.createDataFrame(rows, "event_id long, term string")
    got = {r.check_name: (r.observed, r.passed) for r in quality_report({"events": df}, EVENT_LOG_RULES).collect()}
    assert got == {
        "events_rows_nonzero": (4, True),
        "events_has_term": (1, True),
        "events_term_no_nulls": (1, False),
        "events_no_duplicate_rows": (1, False),
        "events_event_id_unique": (1, False),
    }


def test_duplicate_check_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(None, 1), (None, 1), (None, 2)], "week date, x int")
    from trendline.operators.quality import check_unique_rows
    r = quality_report({"gold": df}, {"gold": [check_unique_rows()]}).first()
    assert (r.observed, r.passed) == (1, False)


def test_column_presence_only_needs_no_scan(spark, h1):
    from trendline.operators.quality import check_has_column
    got = {r.check_name: (r.observed, r.passed) for r in
           quality_report({"raw": h1}, {"raw": [check_has_column("week"), check_has_column("Week")]}).collect()}
    assert got == {"raw_has_week": (1, True), "raw_has_Week": (0, False)}
