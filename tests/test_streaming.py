"""Streaming jobs: results equal the batch answer, and a restart after a stop
neither loses nor double-counts anything."""

import datetime as dt
import os


from trendline.operators.interest import keyword_day_counts
from trendline.streaming import jobs

UTC = dt.timezone.utc
SCHEMA = jobs.EVENT_SCHEMA
KWS = ["SEO", "email marketing"]


def _t(day, hour=12):
    return dt.datetime(2025, 1, day, hour, tzinfo=UTC)


# Invented searches in arrival order, split into three deliveries.  Event 1 is
# delivered again two days later; event 5 arrives three days after it was made.
DELIVERIES = [
    [(1, 10, _t(1), _t(1), "SEO", "US", 0, "web"), (2, 10, _t(1), _t(1), "seo tools", "US", 0, "web"),
     (3, 11, _t(1), _t(1), "email marketing", "DE", 0, "web"), (3, 11, _t(1), _t(1), "email marketing", "DE", 0, "web")],
    [(4, 11, _t(2), _t(2), "newsletter", "DE", 0, "web"), (6, 12, _t(3), _t(3), "SEO", None, 0, "web"),
     (1, 10, _t(1), _t(3), "SEO", "US", 0, "web"), (7, 12, _t(3), _t(3), None, None, 0, "web")],
    [(5, 10, _t(1), _t(4), "newsletter", "US", 0, "web"), (8, 13, _t(4), _t(4), "SEO", "US", 0, "web"),
     (9, 13, _t(4), _t(4), "email marketing", "US", 0, "web")],
]


def _deliver(spark, landing, i):
    spark.createDataFrame(DELIVERIES[i], SCHEMA).coalesce(1).write.parquet(f"{landing}/d{i}")


def _run(spark, scratch, start, upto):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    for i in range(upto):
        if not os.path.exists(f"{landing}/d{i}"):
            _deliver(spark, landing, i)
    stream = jobs.log_stream(spark, f"{landing}/d*", files_per_batch=1)
    start(stream, out, ckpt).awaitTermination()
    return out


def _all_rows(spark):
    return spark.createDataFrame([r for d in DELIVERIES for r in d], SCHEMA)


def test_dedupe_stream_restart(spark, scratch):
    start = lambda s, o, c: jobs.start_dedupe_stream(s, o, c, available_now=True)
    _run(spark, scratch, start, 2)
    out = _run(spark, scratch, start, 3)
    table = jobs.dedupe_table(spark, out)
    rows = {r.event_id: r for r in table.collect()}
    assert table.count() == len(rows) == 9
    assert rows[1].received_at.day == 1  # the later copy was dropped


def test_interest_counts_stream_restart(spark, scratch):
    start = lambda s, o, c: jobs.start_interest_counts_stream(s, KWS, o, c, available_now=True)
    _run(spark, scratch, start, 1)
    _run(spark, scratch, start, 2)
    out = _run(spark, scratch, start, 3)
    got = {(r.date, r.keyword): r.searches for r in jobs.interest_counts_table(spark, out).collect()}
    want = {(r.date, r.keyword): r.searches for r in keyword_day_counts(_all_rows(spark), KWS).collect()}
    assert got == want


def test_late_earlier_copy_moves_a_search(spark, scratch):
    # Invented searches: event 1 turns out to be 40 days older, event 2 is also found under another keyword.
    old = dt.datetime(2024, 11, 25, 12, tzinfo=UTC)
    deliveries = [[(1, 10, _t(4), _t(4), "SEO", "US", 0, "web"), (2, 10, _t(4), _t(4), "SEO", "US", 0, "web")],
                  [(1, 10, old, _t(5), "SEO", "US", 0, "web"), (2, 10, _t(5), _t(5), "SEO", "US", 0, "web"),
                   (2, 10, _t(5), _t(5), "email marketing", "US", 0, "web")],
                  [(2, 10, _t(3), _t(6), "SEO", "US", 0, "web")]]
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    for i, rows in enumerate(deliveries):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{landing}/d{i}")
        jobs.start_interest_counts_stream(jobs.log_stream(spark, f"{landing}/d*"), KWS, out, ckpt,
                                          available_now=True).awaitTermination()
    got = {(r.date, r.keyword): r.searches for r in jobs.interest_counts_table(spark, out).collect()}
    assert got == {(old.date(), "SEO"): 1, (_t(3).date(), "SEO"): 1, (_t(5).date(), "email marketing"): 1}


def test_related_counts_stream_restart(spark, scratch):
    start = lambda s, o, c: jobs.start_related_counts_stream(s, KWS, o, c, available_now=True)
    _run(spark, scratch, start, 2)
    out = _run(spark, scratch, start, 3)
    got = {(r.source_keyword, r.query): r.sessions for r in jobs.related_counts_table(spark, out).collect()}
    pairs = {(r[1], r[4]) for d in DELIVERIES for r in d if r[4] is not None}
    want = {}
    for s, k in pairs:
        if k in KWS:
            for s2, q in pairs:
                if s2 == s and q != k:
                    want[(k, q)] = want.get((k, q), 0) + 1
    assert got == want
    # the late "newsletter" search joined session 10 after its keyword was counted
    assert got[("SEO", "newsletter")] == 1


def _state_operators(spark, scratch, start):
    _deliver(spark, f"{scratch}/landing", 0)
    query = start(jobs.log_stream(spark, f"{scratch}/landing/d*"), KWS, f"{scratch}/out", f"{scratch}/ckpt",
                  available_now=True)
    query.awaitTermination()
    return {s["operatorName"] for p in query.recentProgress for s in p["stateOperators"]}


def test_interest_counts_call_no_python_for_each_search(spark, scratch):
    assert _state_operators(spark, scratch, jobs.start_interest_counts_stream) == {"stateStoreSave"}


def test_related_counts_call_no_python_for_each_session(spark, scratch):
    assert _state_operators(spark, scratch, jobs.start_related_counts_stream) == {"stateStoreSave"}


def test_dedupe_remembers_ids_alone(spark, scratch):
    start = lambda s, _, o, c, available_now: jobs.start_dedupe_stream(s, o, c, available_now)
    assert _state_operators(spark, scratch, start) == {"dedupe"}


def test_dedupe_keeps_the_first_copy_of_a_batch_whole(spark, scratch):
    # Invented searches: copies of event 1 arrive in one batch, latest first, and another one, older still, afterwards.
    first = (1, 10, _t(1), _t(2), None, "US", 0, "web")
    deliveries = [[(1, 10, _t(1), _t(3), "SEO", "DE", 1, "web"), first], [(1, 10, _t(1), _t(1), "SEO", "FR", 0, "web")]]
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    for i, rows in enumerate(deliveries):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{landing}/d{i}")
        jobs.start_dedupe_stream(jobs.log_stream(spark, f"{landing}/d*"), out, ckpt, available_now=True).awaitTermination()
    kept = jobs.dedupe_table(spark, out)
    assert kept.exceptAll(spark.createDataFrame([first], SCHEMA)).count() == 0 and kept.count() == 1
