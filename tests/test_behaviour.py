"""How people search, on small logs made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from trendline.functions.dates import utc_date
from trendline.operators import behaviour
from trendline.operators.forecast import forecast_sessions
from trendline.operators.interest import keyword_day_counts
from trendline.plans import searches

UTC = dt.timezone.utc
SCHEMA = ("event_id long, session_id long, ts timestamp, received_at timestamp, term string, "
          "geo string, category_id int, search_type string")


def _log(spark, rows):
    """Rows of ``(event, session, day of 2026, term, geo)``."""
    def at(day):
        return dt.datetime(2026, 1, 1, 12, tzinfo=UTC) + dt.timedelta(days=day)

    return spark.createDataFrame([(e, s, at(d), at(d), term, geo, 0, "web") for e, s, d, term, geo in rows], SCHEMA)


def test_spellings(spark):
    typed = ["SEO", "seo", " SEO", "SEO ", "\tseo　", "se o", "SEO tips", None, "", "social-media  marketing",
             "Social Media - Marketing", "e-mail marketing", "SEO"]
    log = _log(spark, [(i, i, 0, term, "US") for i, term in enumerate(typed)] + [(0, 0, 1, "SEO", "US")])
    got = {(r.keyword, r.term): (r.searches, r.exact) for r in behaviour.keyword_spellings(
        log, ["SEO", "social media marketing", "email marketing"]).collect()}
    assert got == {("SEO", "SEO"): (2, True), **{("SEO", typed[i]): (1, False) for i in (1, 2, 3, 4)},
                   ("social media marketing", typed[9]): (1, False), ("social media marketing", typed[10]): (1, False)}


def test_rising_queries(spark):
    now, before = (dt.date(2026, 2, 1), dt.date(2026, 2, 28)), (dt.date(2026, 1, 4), dt.date(2026, 1, 31))
    log = _log(spark, [(1, 1, 35, "SEO", "US"), (2, 1, 35, "audit", "US"), (3, 2, 36, "SEO", "US"), (4, 2, 36, "audit", "US"),
                       (5, 3, 5, "SEO", "US"), (6, 3, 5, "audit", "US"), (7, 4, 40, "SEO", "US"), (8, 4, 40, "new", "US"),
                       (9, 5, 30, "SEO", "US"), (10, 5, 31, "split", "US"), (11, 6, 0, "SEO", "US"), (12, 6, 0, "new", "US")])
    got = {tuple(r) for r in behaviour.rising_queries(log, ["SEO"], now, before).collect()}
    assert got == {("SEO", "audit", 2, 1, 100.0), ("SEO", "new", 1, 0, None)}


def test_next_searches(spark):
    log = _log(spark, [(1, 1, 0, "SEO", "US"), (2, 1, 1, "SEO", "US"), (3, 1, 2, "tools", "US"), (3, 1, 1, "tools", "US"),
                       (4, 1, 3, None, "US"), (5, 2, 0, "SEO", "US"), (6, 2, 0, "", "US")])
    got = {(r.next_query, r.times, round(r.share, 3)) for r in behaviour.next_searches(log, ["SEO"]).collect()}
    assert got == {("SEO", 1, 0.333), ("tools", 1, 0.333), ("", 1, 0.333)}


def test_interest_by_region(spark):
    areas = spark.createDataFrame([("", "World", None), ("US", "States", None), ("CA", "California", "US"),
                                   ("LA", "Los Angeles", "CA"), ("DE", "Germany", None), ("FR", "France", None)],
                                  "geo string, name string, parent_geo string")
    log = _log(spark, [(1, 1, 0, "SEO", "LA"), (1, 1, 0, "SEO", "CA"), (2, 1, 0, None, "US"), (3, 1, 0, "x", "DE"),
                       (4, 1, 0, "SEO", "DE"), (5, 1, 0, "y", "DE"), (6, 1, 0, "z", "DE"), (7, 1, 0, "SEO", None)])
    got = {r.geo: (r.searches, r.share, r.interest) for r in behaviour.interest_by_region(log, ["SEO"], areas).collect()}
    assert got == {"US": (1, 0.5, 100.0), "CA": (1, 1.0, 100.0), "LA": (1, 1.0, 100.0), "DE": (1, 0.25, 50.0),
                   "FR": (0, None, None)}


def test_surges(spark):
    rows, event = [], 0
    for day in range(80):
        for _ in range({70: 15, 71: 40, 72: 40, 74: 15}.get(day, 2)):
            event += 1
            rows.append((event, event, day, "SEO", "US"))
    got = behaviour.interest_surges(_log(spark, rows), ["SEO"], dt.date(2026, 1, 1), dt.date(2026, 3, 21)).collect()
    first = dt.date(2026, 1, 1)
    want = {(70, 72, 71, 95, 6.0), (74, 74, 74, 15, 2.0)}
    assert {(r.geo, (r.first_date - first).days, (r.last_date - first).days, (r.peak_date - first).days, r.searches,
             r.usual_searches) for r in got} == {(geo, *w) for geo in ("", "US") for w in want}


def test_forecast_knows_only_the_past_and_is_close(spark, data_dir):
    events = spark.read.parquet(f"{data_dir}/sf0.1/search_events.parquet")
    cutoff, names = dt.date(2026, 5, 31), ["SEO", "digital marketing", "nobody searched this"]
    expected = {(r.date, r.keyword): r.expected_sessions for r in forecast_sessions(events, names, cutoff).collect()}
    past = events.where(utc_date("ts") <= F.lit(cutoff))
    again = {(r.date, r.keyword): r.expected_sessions
             for r in forecast_sessions(past.unionByName(past.limit(1000)), names, cutoff).collect()}
    assert len(expected) == 90 and again == pytest.approx(expected)
    actual = {(r.date, r.keyword): r.sessions for r in keyword_day_counts(events, names).collect()}
    for name in names:
        total = sum(actual.get(k, 0) for k in expected if k[1] == name)
        off = sum(abs(v - actual.get(k, 0)) for k, v in expected.items() if k[1] == name)
        assert off <= total / 5 + 6 * total ** 0.5


def test_refresh_from_the_log(spark, scratch):
    def tables(name, rows):
        _log(spark, rows).write.parquet(os.path.join(scratch, name, "search_events.parquet"))
        spark.createDataFrame([(1, "SEO"), (2, "digital marketing"), (3, "social media marketing"), (4, "content marketing"),
                               (5, "email marketing")], "position int, keyword string") \
            .write.parquet(os.path.join(scratch, name, "tracked_keywords.parquet"))
        return os.path.join(scratch, name)

    out = os.path.join(scratch, "layers")
    some = tables("some", [(1, 1, 0, "SEO", "US"), (2, 1, 0, "audit", "US"), (3, 2, 0, "SEO", "DE"), (4, 3, 0, "x", "FR")])
    for _ in range(2):  # a rerun appends nothing
        got = {r.geo: r for r in searches.refresh_from_search_log(spark, some, out).collect()}
        assert {g: (r.raw_trends, r.raw_related, r.silver, r.gold) for g, r in got.items()} == {
            "US": (546, 1, 546, 546), "DE": (546, 0, 546, 546)}
        assert got["US"].failed_checks == ["gold_total_interest_positive"]
    assert searches.refresh_from_search_log(spark, tables("none", [(1, 1, 0, "x", "US")]), out).count() == 0
    assert spark.read.parquet(f"{out}/gold").count() == 2 * 546
