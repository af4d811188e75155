import datetime as dt

from pyspark.sql import functions as F

from trendline.functions import (
    best_by_value,
    leading_keyword_adjacent,
    leading_keyword_max,
    local_date,
    parse_date_text,
    rank_among,
    utc_date,
)
from tests.conftest import COLS


def test_parse_date_text_is_strict(spark):
    texts = ["2025-03-04", " 2025-03-04", "2025-3-4\t", "2025-1-7", "2025-02-30", "31/01/2025",
             "not-a-date", "", None, "12025-01-01", "2025-001-01", "2024-02-29", "２０２５-01-01"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_date_text("t")).collect()]
    assert got == [dt.date(2025, 3, 4), dt.date(2025, 3, 4), dt.date(2025, 3, 4),
                   dt.date(2025, 1, 7), None, None, None, None, None, None, None,
                   dt.date(2024, 2, 29), None]


def test_utc_and_local_dates(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 5, 1, 3, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    row = df.select(utc_date("ts"), local_date("ts", 360), local_date("ts", -600)).first()
    assert row[0] == dt.date(2025, 5, 1)
    assert row[1] == dt.date(2025, 4, 30)  # UTC-6
    assert row[2] == dt.date(2025, 5, 1)   # UTC+10


def test_leading_keyword_neighbour_rule_is_not_row_max(spark):
    df = spark.createDataFrame([(50, 40, 95, 10, 5), (10, 20, 30, 40, 100), (25, 25, 25, 25, 25),
                                (30, None, 20, 10, 5)], ", ".join(f"{c} int" for c in COLS))
    got = df.select(leading_keyword_adjacent(COLS), leading_keyword_max(COLS)).collect()
    assert [tuple(r) for r in got] == [
        ("SEO", "social_media_marketing"),
        ("email_marketing", "email_marketing"),
        ("SEO", "SEO"),
        ("social_media_marketing", "SEO"),
    ]


def test_best_and_rank_handle_nulls_and_ties(spark):
    df = spark.createDataFrame([(1.0, 3.0, 3.0, None)], "a double, b double, c double, d double")
    vals = [F.col(c) for c in "abcd"]
    names = ["zeta", "beta", "alpha", "gamma"]
    row = df.select(best_by_value(vals, names), *rank_among(list("abcd"), names)).first()
    assert row[0] == "beta"          # tie of 3.0 goes to the earlier name in order
    assert list(row[1:]) == [3, 2, 1, 4]  # ranks: ties by name, null last
