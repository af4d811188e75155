"""Hard negatives against a full comparison of small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendline.llm import hard_negatives
from trendline.llm.hard_negatives import Codes, whole

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score double"


def brute_force(rows):
    known = [(i, label, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)) for i, v, label in rows
             if i is not None and label is not None and v is not None and None not in v and np.isfinite(v).all()]
    size = max(len(v) for _, _, v in known)
    known = [(i, label, np.pad(v, (0, size - len(v)))) for i, label, v in known]
    out = []
    for anchor, label, v in known:
        if anchor % 10:
            continue
        scored = sorted((-int(v @ w), i, other) for i, other, w in known)
        for s, positive, _ in [x for x in scored if x[2] == label and x[1] != anchor][:5]:
            reach = [x for x in scored if x[2] != label and 80 * -s <= 100 * -x[0] <= 100 * -s][:5]
            out += [(anchor, positive, rank, i, -s, -t) for rank, (t, i, _) in enumerate(reach, 1)]
    return sorted(out)


def mined(spark, rows):
    table = spark.createDataFrame([(*r, "x", 0.0) for r in rows], SCHEMA)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    return sorted(tuple(r) for r in found.collect())


def vectors(kind, rng):
    if kind == "clustered":
        centres = rng.standard_normal((6, 24))
        return centres[rng.integers(0, 6, 300)] + 0.3 * rng.standard_normal((300, 24))
    if kind == "equal":
        return np.tile(rng.standard_normal(24), (300, 1))
    return rng.standard_normal((300, 70)) * rng.choice([1, 100], (300, 1))


@pytest.mark.parametrize("kind", ["clustered", "equal", "spread"])
def test_finds_what_a_full_comparison_finds(spark, monkeypatch, kind):
    monkeypatch.setattr(hard_negatives, "LEAST_ROWS", 40)  # several groups of rows
    rng = np.random.default_rng(1)
    rows = [(i, v.tolist(), int(rng.integers(0, 4))) for i, v in enumerate(vectors(kind, rng))]
    want = brute_force(rows)
    assert want and mined(spark, rows) == want


def test_rows_that_take_no_part(spark):
    v = [1.0, 0.5, 0.25]
    rows = [(0, v, 1), (1, v, 1), (2, v, 2), (3, v, None), (4, None, 2), (5, [1.0, None, 0.0], 2), (None, v, 2),
            (6, [float("nan")] * 3, 2), (7, [float("inf"), 0.0, 0.0], 2), (8, [1.0, 0.5], 2), (9, [], 1), (10, v, 3)]
    assert mined(spark, rows) == brute_force(rows)
    assert mined(spark, []) == []


def test_intervals_hold_every_score():
    rng = np.random.default_rng(2)
    rows = Codes(np.arange(500), np.zeros(500, int), rng.standard_normal((500, 100)) * rng.random((500, 1)) * 9)
    for _ in range(20):
        anchor = whole(rng.standard_normal(100) * 3)
        low, high = rows.bounds(anchor)
        score = rows.vectors @ anchor
        assert (low <= score).all() and (score <= high).all()
        assert (high - low).mean() < 2 * np.linalg.norm(anchor) * rows.norm.mean()
