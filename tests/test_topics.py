"""Topics of queries, on small session lists made up for the tests."""

import itertools
import random

from trendline.operators.topics import linked_terms, possible_links, query_topics


def _brute_force(held):
    sessions = {}
    for session, term in held:
        sessions.setdefault(term, set()).add(session)
    return {(a, b) for a, b in itertools.combinations(sorted(sessions), 2)
            if len(sessions[a] & sessions[b]) >= 5
            and 20 * len(sessions[a] & sessions[b]) >= len(sessions[a] | sessions[b])}


def test_links_equal_brute_force_with_crowded_sessions(spark):
    pick = random.Random(3)
    terms = [f"t{i}" for i in range(60)]
    held = {(s, t) for s in range(3) for t in terms}  # these sessions hold every term
    for s in range(3, 900):
        group = pick.randrange(12)
        held |= {(s, terms[group * 5 + pick.randrange(5)]) for _ in range(pick.randrange(1, 4))}
        held |= {(s, terms[int(60 * pick.random() ** 4)])}
    want = _brute_force(held)
    got = [tuple(r) for r in linked_terms(spark.createDataFrame(sorted(held), "session long, term string")).collect()]
    assert len(got) == len(set(got)) and set(got) == want and 20 < len(want) < 1500


def test_common_terms_are_not_checked_against_rare_ones(spark):
    # "all" is in every session and each rare term in five of them, too few for a link with it.
    paired = spark.createDataFrame([(s, t) for s in range(380) for t in ("all", f"rare{s // 5}")],
                                   "session long, term string")
    terms = spark.createDataFrame([("all", 399, 9, 19)] + [(f"rare{i}", 5, 99, 0) for i in range(76)],
                                  "term string, n long, cut long, aside long")
    assert possible_links(paired, terms, 5, 20).count() == 0
    terms = terms.replace(399, 100, subset=["n"])
    assert possible_links(paired, terms, 5, 20).count() == 76


def test_topics(spark):
    rows = [(s, t) for s in range(5) for t in ("a", "b")] + [(s, t) for s in range(10, 15) for t in ("b", "")]
    rows += [(s, t) for s in range(20, 24) for t in ("x", "y")] + [(1, "a"), (30, None), (31, "alone")]
    rows += [(s, t) for s in range(40, 45) for t in ("É", "e")]
    got = {tuple(r) for r in query_topics(spark.createDataFrame(rows, "session_id long, term string")).collect()}
    assert got == {("a", "b", 5, 3), ("b", "b", 10, 3), ("", "b", 5, 3), ("e", "e", 5, 2), ("É", "e", 5, 2)}
    assert query_topics(spark.createDataFrame([], "session_id long, term string")).count() == 0
