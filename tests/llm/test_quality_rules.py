"""Quality votes against brute force, and the label model against votes of known accuracy."""

import re
from collections import Counter

import numpy as np
import pytest

from trendline.llm import quality_rules
from trendline.llm.quality_rules import RULES, judge_quality, label_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = ("The keeper of the light went down to the water and looked for the boat that was due by noon. "
         "It was not there, so she sat on the wall and read from an old book with a torn cover.\n")


def base_counts(text):
    """Counts of a text, word by word."""
    words, seen, repeated_lines = WORD.findall(text), set(), 0
    windows = list(zip(*(words[i:] for i in range(5))))
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    for line in text.split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(covered))


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    made = [" ".join(rng.choice(PROSE.split(), 60)) + "." for _ in range(40)]
    return [None, "", " \n\t", "one", "漢字 é x\x1cy z", PROSE * 2, PROSE * 5000, "a b c d e a b c d e",
            "spam " * 300, "BUY NOW!! " * 50, "x| y| #z $$ " * 30, "a\nb\n\na\n a\nb", *made]


def test_base_counts_match_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, "v", 1.0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, votes string, quality double")
    got = {r.doc_id: r for r in judge_quality(docs).collect()}
    for i, text in enumerate(texts):
        r, want = got[i], base_counts(text or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.base_failed and r.kept)
    assert all(got[i].kept for i in range(12, len(texts)))


def test_junk_is_dropped_and_prose_kept(spark):
    rng = np.random.default_rng(4)
    words = sorted(set(PROSE.lower().replace(".", "").replace(",", "").split()))

    def text(change=str):
        return " ".join(change(w) for w in rng.choice(words, 80, replace=True))

    rows = [(i, text(), True) for i in range(200)]
    rows += [(i, text(lambda w: w + "&&&"), False) for i in range(200, 220)]
    rows += [(i, text(lambda w: w.upper() + "!!"), False) for i in range(220, 240)]
    rows += [(i, text(lambda w: w + " |"), False) for i in range(240, 260)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    got = {r.doc_id: r.kept for r in judge_quality(docs).collect()}
    assert got == {i: good for i, _, good in rows}


def test_rows_without_id_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, PROSE), (1, PROSE), (1, PROSE)], "doc_id long, text string")
    assert [r.kept for r in judge_quality(docs).collect()] == [True] * 3
    assert judge_quality(docs.limit(0)).count() == 0


def test_label_model_finds_known_accuracies():
    rng = np.random.default_rng(5)
    truth = rng.random(60_000) < 0.7
    right = np.array([0.95, 0.9, 0.85, 0.8, 0.9, 0.75])
    votes = np.where(rng.random((len(truth), len(right))) < right, 1, -1) * np.where(truth, 1, -1)[:, None]
    votes[rng.random(votes.shape) < 0.3] = 0  # rules also abstain
    patterns, place, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    good = label_model(patterns, counts.astype(float))[place.ravel()]
    assert abs(good.mean() - 0.7) < 0.03
    assert ((good > 0.5) == truth).mean() > 0.93
    for low in (0.0, 0.2, 0.6, 0.8):  # probabilities mean what they say
        some = (good >= low) & (good < low + 0.2)
        if some.sum() > 1000:
            assert abs(good[some].mean() - truth[some].mean()) < 0.05


def test_each_measure_has_a_rule():
    assert len(quality_rules.measure(PROSE)[1]) == len(quality_rules.measure(None)[1]) == len(RULES)
