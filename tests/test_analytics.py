import datetime as dt

import pytest
from pyspark.sql import functions as F

from trendline.operators.analytics import (
    date_bounds,
    keyword_peaks_and_means,
    keyword_summary,
    kpi_summary,
    preview,
    rank_keywords,
    rounded_mean,
    stage_counts,
)
from trendline.operators.cleaning import build_silver
from trendline.operators.reshape import (
    drop_optional,
    filter_dates,
    name_time_column,
    normalize_names,
    select_keywords,
    to_long,
    with_parsed_week,
)
from tests.conftest import COLS, KEYWORDS

AT = dt.datetime(2026, 2, 2, 6, 0, tzinfo=dt.timezone.utc)


def test_build_silver_on_h1(spark, h1):
    silver = build_silver(h1, KEYWORDS, at=AT)
    rows = {(r.week, r.SEO): r for r in silver.collect()}
    assert len(rows) == 10
    expected = {
        (dt.date(2026, 1, 4), 80): (1, 1, "SEO", 155),
        (dt.date(2026, 1, 5), 30): (2, 1, "digital_marketing", 125),
        (dt.date(2026, 1, 6), 10): (3, 1, "social_media_marketing", 135),
        (dt.date(2026, 1, 7), 10): (4, 1, "content_marketing", 155),
        (dt.date(2026, 1, 8), 10): (5, 1, "email_marketing", 200),
        (dt.date(2026, 1, 9), 50): (6, 1, "SEO", 200),
        (dt.date(2026, 1, 10), 25): (7, 1, "SEO", 125),
        (dt.date(2026, 1, 31), 0): (7, 1, "SEO", 0),
        (dt.date(2026, 2, 1), 120): (1, 2, "SEO", 160),
        (dt.date(2026, 2, 1), 60): (1, 2, "SEO", 240),
    }
    for key, (dow, month, top, total) in expected.items():
        r = rows[key]
        assert (r.day_of_week, r.month, r.top_keyword, r.total_interest) == (dow, month, top, total)
    assert len({r.loaded_at for r in rows.values()}) == 1
    assert silver.columns == ["fetch_id", "week", *COLS, "day_of_week", "month", "top_keyword",
                              "total_interest", "loaded_at"]


def test_build_silver_max_rule_on_h1(spark, h1):
    silver = build_silver(h1, KEYWORDS, rule="max", at=AT)
    tops = {(r.week, r.SEO): r.top_keyword for r in silver.collect()}
    assert tops[(dt.date(2026, 1, 9), 50)] == "social_media_marketing"
    assert tops[(dt.date(2026, 2, 1), 60)] == "social_media_marketing"
    assert tops[(dt.date(2026, 1, 10), 25)] == "SEO"


def test_unparseable_week_survives_cleaning(spark):
    raw = spark.createDataFrame([(1, "not-a-date", 1, 2, 3, 4, 5)],
                                "fetch_id long, week string, " + ", ".join(f"{c} int" for c in COLS))
    r = build_silver(raw, KEYWORDS).first()
    assert (r.week, r.day_of_week, r.month, r.total_interest) == (None, None, None, 15)


def test_analytics_on_h1(spark, h1):
    summary = {r.keyword: r for r in keyword_summary(h1, COLS).collect()}
    expected = {
        "social_media_marketing": (41.25, 495, 0.293769, 1),
        "SEO": (38.181818, 420, 0.249258, 2),
        "digital_marketing": (25.0, 300, 0.178042, 3),
        "content_marketing": (22.5, 270, 0.160237, 4),
        "email_marketing": (16.666667, 200, 0.118694, 5),
    }
    for k, (avg, total, share, rank) in expected.items():
        r = summary[k]
        assert r.avg_interest == pytest.approx(avg, abs=1e-6)
        assert r.total_interest == total
        assert r.share == pytest.approx(share, abs=1e-6)
        assert r.rank == rank
    ordered = [r.keyword for r in rank_keywords(h1, COLS).collect()]
    assert ordered == list(expected)
    kpi = kpi_summary(h1, "SEO", COLS).first()
    assert tuple(kpi) == (12, 120, 38.2, "social_media_marketing")
    assert to_long(h1, ["fetch_id", "week"], COLS).count() == 60
    assert to_long(h1, ["fetch_id", "week"], COLS).where(F.col("interest").isNull()).count() == 1


def test_date_range_figures(spark, h1):
    parsed = with_parsed_week(h1)
    r = filter_dates(parsed, "week", "2026-01-05", "2026-01-08")
    kpi = kpi_summary(r, "SEO", COLS).first()
    assert (kpi.days_tracked, kpi.peak_focus, kpi.avg_focus) == (4, 30, 15.0)
    totals = {x.keyword: x.total_interest for x in keyword_summary(r, COLS).collect()}
    assert [totals[c] for c in COLS] == [60, 120, 150, 170, 115]
    b = date_bounds(parsed, "week").first()
    assert (b.first_date, b.last_date) == (dt.date(2026, 1, 4), dt.date(2026, 2, 1))


def test_empty_range_gives_zero_count_and_null_figures(spark, h1):
    empty = filter_dates(with_parsed_week(h1), "week", "2030-01-01", "2030-12-31")
    kpi = kpi_summary(empty, "SEO", COLS).first()
    assert tuple(kpi) == (0, None, None, None)
    for r in keyword_summary(empty, COLS).collect():
        assert r.total_interest == 0 and r.share is None and r.avg_interest is None


def test_all_zero_scores_give_null_shares(spark):
    df = spark.createDataFrame([(0, 0, 0, 0, 0)] * 3, ", ".join(f"{c} int" for c in COLS))
    rows = keyword_summary(df, COLS).collect()
    assert all(r.total_interest == 0 and r.share is None for r in rows)


def test_rounded_mean_sends_halves_to_even(spark):
    df = spark.createDataFrame([(70,), (70,), (70,), (71,)], "SEO int")
    assert rounded_mean(df, "SEO").first()[0] == 70.2
    peaks = {r.keyword: r for r in keyword_peaks_and_means(df, ["SEO"]).collect()}
    assert (peaks["SEO"].peak_interest, peaks["SEO"].avg_interest) == (71, 70.2)


def test_empty_keyword_list_is_an_error(spark, h1):
    with pytest.raises(ValueError):
        to_long(h1, ["week"], [])
    with pytest.raises(ValueError):
        select_keywords(h1, ["week"], [])
    with pytest.raises(ValueError):
        keyword_summary(h1, [])


def test_reshaping_helpers(spark):
    df = spark.createDataFrame([("2026-01-01", 1, 2, True)],
                               "date string, SEO int, `digital marketing` int, isPartial boolean")
    assert drop_optional(df, ["isPartial", "absent"]).columns == ["date", "SEO", "digital marketing"]
    named = name_time_column(df.select("SEO", "date"), "date", "week")
    assert named.columns == ["week", "SEO"]
    assert normalize_names(df, KEYWORDS).columns == ["date", "SEO", "digital_marketing", "isPartial"]


def test_stage_counts_and_preview(spark, h1):
    counts = {r.stage: r.row_count for r in stage_counts({"raw": h1, "clean": build_silver(h1)}).collect()}
    assert counts == {"raw": 12, "clean": 10}
    top = preview(with_parsed_week(h1), [F.col("week").asc_nulls_last(), "SEO"], 2).collect()
    assert [r.week for r in top] == [dt.date(2026, 1, 4), dt.date(2026, 1, 5)]


def test_column_steps_compose_to_silver(spark, h1):
    from trendline.operators.cleaning import (
        add_day_of_week, add_loaded_at, add_month, add_top_keyword, add_total_interest, parse_date)
    from trendline.operators.reshape import drop_incomplete
    from trendline.operators.analytics import deduplicate

    steps = (h1.transform(deduplicate).transform(drop_incomplete).transform(parse_date)
             .transform(add_day_of_week).transform(add_month)
             .transform(lambda d: add_top_keyword(d, COLS))
             .transform(lambda d: add_total_interest(d, COLS))
             .transform(lambda d: add_loaded_at(d, AT)))
    composed = sorted(tuple(r) for r in steps.drop("loaded_at").collect())
    direct = sorted(tuple(r) for r in build_silver(h1, KEYWORDS, at=AT).drop("loaded_at").collect())
    assert composed == direct
