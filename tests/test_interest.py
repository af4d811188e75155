import datetime as dt
from trendline.operators.interest import (
    approx_sessions_per_keyword_day,
    interest_over_time,
    keyword_day_counts,
)

UTC = dt.timezone.utc
SCHEMA = ("event_id long, session_id long, ts timestamp, received_at timestamp, term string, "
          "geo string, category_id int, search_type string")


def _t(day, hour=12):
    return dt.datetime(2025, 1, day, hour, tzinfo=UTC)


def _log(spark):
    # Invented searches: copies of one search, a late copy, odd spellings, a null term.
    rows = [
        (1, 10, _t(1), _t(1), "SEO", "US", 0, "web"),
        (1, 10, _t(1), _t(5), "SEO", "US", 0, "web"),       # later copy
        (1, 10, _t(1), _t(1), "SEO", "US", 0, "web"),       # exact copy
        (2, 11, _t(1), _t(1), "SEO", "DE", 0, "web"),
        (3, 11, _t(2), _t(2), "email marketing", "DE", 0, "web"),
        (4, 12, _t(2), _t(3), "seo", "US", 0, "web"),
        (5, 12, _t(3, 23), _t(3, 23), " SEO", "US", 0, "web"),
        (6, 13, _t(3, 2), _t(4), "SEO", None, 0, "web"),
        (7, 13, _t(3, 2), _t(4), None, None, 0, "web"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_interest_over_time_scores_and_spine(spark):
    out = interest_over_time(_log(spark), ["SEO", "email marketing"], "2025-01-01", "2025-01-04",
                             as_of="2025-01-04")
    got = {r.date: (r["SEO"], r["email marketing"], r.isPartial) for r in out.collect()}
    # counts: day1 SEO 2, day2 email 1, day3 SEO 1, day4 nothing; peak 2
    assert got == {
        dt.date(2025, 1, 1): (100, 0, False),
        dt.date(2025, 1, 2): (0, 50, False),
        dt.date(2025, 1, 3): (50, 0, False),
        dt.date(2025, 1, 4): (0, 0, True),
    }


def test_interest_over_time_without_matches_has_no_rows(spark):
    assert interest_over_time(_log(spark), ["nothing"], "2025-01-01", "2025-01-04").count() == 0


def test_interest_over_time_per_scope_and_offset(spark):
    out = interest_over_time(_log(spark), ["SEO"], "2025-01-01", "2025-01-03", scope=["geo"],
                             tz_offset_min=360)
    got = {(r.geo, r.date): r["SEO"] for r in out.collect()}
    # at UTC-6 the 02:00 UTC search of Jan 3 falls on Jan 2; null geo is its own scope
    assert got[("US", dt.date(2025, 1, 1))] == 100
    assert got[("DE", dt.date(2025, 1, 1))] == 100
    assert got[(None, dt.date(2025, 1, 2))] == 100
    assert got[(None, dt.date(2025, 1, 3))] == 0


def test_keyword_day_counts_counts_each_search_once(spark):
    got = {(r.date, r.keyword): (r.searches, r.sessions)
           for r in keyword_day_counts(_log(spark), ["SEO", "email marketing"]).collect()}
    assert got == {
        (dt.date(2025, 1, 1), "SEO"): (2, 2),
        (dt.date(2025, 1, 2), "email marketing"): (1, 1),
        (dt.date(2025, 1, 3), "SEO"): (1, 1),
    }


def test_one_id_under_two_keywords_and_sessions_of_the_earliest_copies(spark):
    # Invented searches: event 1 is reused for another keyword and delivered from several sessions.
    rows = [
        (1, 10, _t(2), _t(2), "SEO", "US", 0, "web"),
        (1, 11, _t(2), _t(3), "SEO", "US", 0, "web"),               # same time, other session
        (1, 12, _t(3), _t(3), "SEO", "US", 0, "web"),               # later copy
        (1, 10, _t(4), _t(4), "email marketing", "US", 0, "web"),   # same id, other keyword
        (2, 10, _t(2), _t(2), "SEO", "US", 0, "web"),
    ]
    events = spark.createDataFrame(rows, SCHEMA)
    got = {(r.date.day, r.keyword): (r.searches, r.sessions)
           for r in keyword_day_counts(events, ["SEO", "email marketing"]).collect()}
    assert got == {(2, "SEO"): (2, 2), (4, "email marketing"): (1, 1)}
    series = interest_over_time(events, ["SEO", "email marketing"], "2025-01-02", "2025-01-04").collect()
    assert {(r.date.day, r["SEO"], r["email marketing"]) for r in series} == {(2, 100, 0), (3, 0, 0), (4, 0, 50)}


def test_approx_sessions_within_error(spark, data_dir):
    events = spark.read.parquet(f"{data_dir}/sf0.01/search_events.parquet")
    kws = ["SEO", "digital marketing", "social media marketing", "content marketing", "email marketing"]
    exact = {(r.date, r.keyword): r.sessions for r in keyword_day_counts(events, kws).collect()}
    approx = {(r.date, r.keyword): r.sessions
              for r in approx_sessions_per_keyword_day(events, kws).collect()}
    assert set(exact) == set(approx)
    errors = [abs(approx[k] - v) / v for k, v in exact.items()]
    assert all(e <= 0.15 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(v > 0 for v in approx.values())


def test_replica_vs_published_lines_up_delivered_and_rebuilt(spark, data_dir):
    from trendline.plans.search_log import interest_per_request, replica_vs_published

    d = f"{data_dir}/sf0.01"
    out = replica_vs_published(spark, d)
    rebuilt = interest_per_request(spark, d)
    assert out.where("replica IS NOT NULL").select("fetch_id", "date", "keyword").distinct().count() \
        == rebuilt.count()
    bad = out.where("published IS NOT NULL AND replica IS NOT NULL AND abs_diff != abs(published - replica)")
    assert bad.count() == 0
    assert out.where("published IS NOT NULL").count() > 0


def test_ranking_from_the_log_is_empty_without_matches(spark, scratch):
    from trendline.plans.search_log import events_keyword_ranking

    # A made-up table folder whose log never searches a tracked keyword.
    import os
    _log(spark).where("term IS NULL OR term != 'SEO'").where("term IS NULL OR term != 'email marketing'") \
        .write.parquet(os.path.join(scratch, "search_events.parquet"))
    spark.createDataFrame([(1, "SEO", "SEO", dt.date(2024, 11, 4))],
                          "position int, keyword string, column_name string, added_on date") \
        .write.parquet(os.path.join(scratch, "tracked_keywords.parquet"))
    assert events_keyword_ranking(spark, scratch).count() == 0


def test_log_operators_accept_other_column_names(spark):
    renamed = _log(spark).withColumnsRenamed({"ts": "made_at", "term": "query", "event_id": "id"})
    a = {tuple(r) for r in keyword_day_counts(renamed, ["SEO"], ts="made_at", term="query",
                                              event_key="id").collect()}
    b = {tuple(r) for r in keyword_day_counts(_log(spark), ["SEO"]).collect()}
    assert a == b and a
    s1 = interest_over_time(renamed, ["SEO"], "2025-01-01", "2025-01-04", ts="made_at",
                            term="query", event_key="id").collect()
    s2 = interest_over_time(_log(spark), ["SEO"], "2025-01-01", "2025-01-04").collect()
    assert sorted(map(tuple, s1)) == sorted(map(tuple, s2))
