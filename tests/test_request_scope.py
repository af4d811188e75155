"""Per-request rebuilds on hand-built requests and searches, against brute-force SQL."""

import datetime as dt
import os

import pytest
from trendline.plans import search_log
from tests.oracle import assert_same

UTC = dt.timezone.utc
KW = ["SEO", "email marketing"]


def _ts(day, hour):
    return dt.datetime(2025, 3, day, hour, 30, tzinfo=UTC)


def _tables(spark, folder, more=()):
    # Made-up requests: worldwide, a country, a sub-region, a category, image search,
    # a month-long window and two requests with the same scope.
    requests = [
        (1, _ts(10, 6), KW, "today 3-m", "", 0, "", "en-US", 360, "ok"),
        (2, _ts(10, 6), KW, "today 3-m", "US", 0, "", "en-US", 360, "ok"),
        (3, _ts(10, 6), KW, "today 3-m", "US-CA", 0, "", "en-US", 360, "ok"),
        (4, _ts(10, 6), KW, "today 1-m", "US", 12, "", "en-US", 0, "ok"),
        (5, _ts(9, 6), ["SEO"], "today 3-m", "", 0, "images", "en-US", 360, "ok"),
        (6, _ts(10, 7), KW, "today 3-m", "US", 0, "", "en-US", 360, "ok"),
        (8, _ts(10, 7), KW, "today 3-m", "AMER", 0, "", "en-US", 360, "ok"),
    ] + list(more)
    # A made-up hierarchy of four levels, whose codes do not tell what contains what.
    spark.createDataFrame([("", "Worldwide", None), ("AMER", "Americas", None), ("US", "United States", "AMER"),
                           ("US-CA", "California", "US"), ("US-NY", "New York", "US"), ("SFO", "San Francisco", "US-CA"),
                           ("DE", "Germany", None)], "geo string, name string, parent_geo string") \
        .write.parquet(os.path.join(folder, "geo_areas.parquet"))
    spark.createDataFrame(requests, "fetch_id long, requested_at timestamp, keywords array<string>, "
                          "timeframe string, geo string, category_id int, search_type string, "
                          "host_language string, tz_offset_min int, status string") \
        .write.parquet(os.path.join(folder, "fetch_requests.parquet"))
    # Made-up searches: sessions on one day, sessions across midnight (at UTC-6 and
    # at UTC), mixed regions, categories and types, copies, a null term, late days.
    rows = []
    eid = 0

    def add(session, day, hour, term, geo="US", cat=0, typ="web", copies=1):
        nonlocal eid
        eid += 1
        for _ in range(copies):
            rows.append((eid, session, _ts(day, hour), _ts(day, hour), term, geo, cat, typ))

    add(1, 1, 10, "SEO"); add(1, 1, 11, "seo tools"); add(1, 1, 12, "email marketing", copies=2)
    add(2, 2, 23, "SEO", geo="US-CA"); add(2, 3, 1, "seo audit", geo="US-CA")      # spans UTC midnight
    add(3, 4, 4, "SEO", cat=12); add(3, 4, 7, "newsletter", cat=12)                # spans UTC-6 midnight
    add(4, 5, 10, "email marketing", geo="DE"); add(4, 5, 10, "newsletter", geo="DE")
    add(5, 6, 10, "SEO", typ="images"); add(5, 6, 11, "seo logo", typ="images")
    add(6, 7, 10, "SEO", geo=None); add(6, 7, 10, None, geo=None); add(6, 7, 11, "seo tools", geo=None)
    add(7, 8, 10, "SEO", geo="US-NY", cat=12); add(7, 8, 10, "seo tools", geo="US-NY", cat=7)
    add(8, 10, 5, "SEO"); add(8, 10, 6, "email marketing")                          # request day
    add(10, 9, 10, "SEO", geo="SFO"); add(10, 9, 11, "seo audit", geo="SFO")         # three levels down
    add(9, 11, 10, "SEO"); add(9, 11, 10, "seo tools")                              # after the window
    spark.createDataFrame(rows, "event_id long, session_id long, ts timestamp, received_at timestamp, "
                          "term string, geo string, category_id int, search_type string") \
        .write.parquet(os.path.join(folder, "search_events.parquet"))


def test_related_per_request_matches_enumeration(spark, scratch):
    _tables(spark, scratch)
    df = search_log.related_per_request(spark, scratch)
    assert df.count() > 0
    assert_same(df, scratch, search_log.RELATED_PER_REQUEST_SQL)


def test_interest_per_request_matches_enumeration(spark, scratch):
    _tables(spark, scratch)
    df = search_log.interest_per_request(spark, scratch)
    assert_same(df, scratch, search_log.INTEREST_PER_REQUEST_SQL)
    days = {r.fetch_id: r[1] for r in df.groupBy("fetch_id").count().collect()}
    assert days[4] == 30 * 2


@pytest.mark.parametrize("timeframe,offset", [("now 7-d", 360), ("today 3-m", 900)])
def test_unsupported_requests_are_named_and_not_dropped(spark, scratch, timeframe, offset):
    _tables(spark, scratch, [(7, _ts(10, 6), KW, timeframe, "", 0, "", "en-US", offset, "ok")])
    for query in (search_log.interest_per_request, search_log.related_per_request):
        with pytest.raises(Exception, match="request 7"):
            query(spark, scratch).collect()
