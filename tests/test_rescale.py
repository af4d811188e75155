"""Levels of a long history against a direct least-squares solution over made-up windows."""

import datetime as dt

import numpy as np
import pytest

from trendline.operators.rescale import long_history

SCHEMA = "request long, geo string, week date, keyword string, score int"


def _day(n):
    return dt.date(2025, 1, 1) + dt.timedelta(days=n)


def _windows(starts, geo, first_id, rng, length=20):
    """Noisy scores of two keywords over overlapping windows, each scaled to its own peak."""
    rows = []
    for request, start in enumerate(starts, first_id):
        days = np.arange(start, start + length)
        truth = np.stack([30 + 25 * np.sin(days / 15), 8 + days / 10], 1) * rng.uniform(0.9, 1.1, (length, 2))
        for day, scores in zip(days, np.rint(100 * truth / truth.max())):
            rows += [(request, geo, _day(int(day)), k, int(s)) for k, s in zip("ab", scores)]
    return rows


def _solved(rows):
    """Direct solution of the same problem: levels of each connected part, largest 100."""
    rows = [r for r in rows if r[4]]
    requests = sorted({r[0] for r in rows})
    cells = sorted({r[1:4] for r in rows})
    matrix = np.zeros((len(rows), len(requests) + len(cells)))
    for i, r in enumerate(rows):
        matrix[i, [requests.index(r[0]), len(requests) + cells.index(r[1:4])]] = 1
    level = np.linalg.lstsq(matrix, np.log([r[4] for r in rows]), rcond=None)[0][len(requests):]
    part = {c: c for c in cells}
    for _ in cells:  # the smallest cell that requests connect
        for request in requests:
            own = [r[1:4] for r in rows if r[0] == request]
            part |= dict.fromkeys(own, min(part[c] for c in own))
    out = {}
    for name in set(part.values()):
        own = [i for i, c in enumerate(cells) if part[c] == name]
        for i in own:
            out[cells[i]] = 100 * np.exp(level[i] - level[own].max()), min(cells[j][1] for j in own)
    return out


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    rows = _windows(range(0, 120, 8), "US", 1, rng) + _windows([0, 10, 60, 75], "DE", 50, rng)  # DE has a gap
    rows += rows[:7]  # repeated dates count each time
    return [*rows, (90, "FR", _day(0), "a", 0), (91, "IT", _day(0), "a", 40), (92, "IT", _day(0), "b", 7)]


def test_levels_equal_a_direct_solution(spark, rows):
    got = {(r.geo, r.week, r.keyword): (r.interest, r.stretch_start)
           for r in long_history(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = _solved(rows)
    assert got.keys() == want.keys()
    assert all(got[c][0] == pytest.approx(want[c][0], rel=1e-3) and got[c][1] == want[c][1] for c in want)
    assert got["IT", _day(0), "a"] == got["IT", _day(0), "b"] == (pytest.approx(100), _day(0))


def test_scaling_one_request_changes_nothing(spark, rows):
    changed = [(*r[:4], 3 * r[4]) if r[0] == 5 else r for r in rows]
    one, other = ({tuple(r)[:3]: r.interest for r in long_history(spark.createDataFrame(x, SCHEMA)).collect()}
                  for x in (rows, changed))
    assert one == pytest.approx(other, rel=1e-3)


def test_no_scores(spark):
    assert long_history(spark.createDataFrame([], SCHEMA)).count() == 0
