"""Property tests on generated wide tables."""

from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st

from trendline.operators.analytics import deduplicate, keyword_summary
from trendline.operators.cleaning import build_silver
from tests.conftest import COLS, KEYWORDS

score = st.one_of(st.none(), st.integers(min_value=0, max_value=159))
row = st.tuples(st.sampled_from(["2026-01-01", "2026-01-02", " 2026-01-02", "bad", ""]),
                score, score, score, score, score)
rows = st.lists(row, min_size=0, max_size=25)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
SCHEMA = "week string, " + ", ".join(f"{c} int" for c in COLS)


@SETTINGS
@given(rows)
def test_deduplicate_is_idempotent(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    once = sorted(map(tuple, deduplicate(df).collect()), key=str)
    twice = sorted(map(tuple, deduplicate(deduplicate(df)).collect()), key=str)
    assert once == twice


@SETTINGS
@given(rows)
def test_shares_sum_to_one_or_are_null(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    shares = [r.share for r in keyword_summary(df, COLS).collect()]
    if all(s is None for s in shares):
        return
    assert abs(sum(shares) - 1.0) < 1e-9


@SETTINGS
@given(rows)
def test_daily_totals_and_keyword_totals_agree_on_complete_rows(spark, data):
    df = spark.createDataFrame(data, SCHEMA).select("*").withColumnRenamed("week", "week")
    from pyspark.sql import functions as F
    silver = build_silver(df.withColumn("fetch_id", F.lit(1).cast("long")), KEYWORDS)
    daily = silver.agg(F.coalesce(F.sum("total_interest"), F.lit(0))).first()[0]
    per_keyword = sum(r.total_interest for r in keyword_summary(silver, COLS).collect())
    assert daily == per_keyword
