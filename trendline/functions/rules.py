"""Row-wise rules over the keyword columns of a wide table."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendline.functions.columns import col_of



def leading_keyword_adjacent(cols: Sequence[str]) -> Column:
    """The first keyword whose score is at least the next keyword's, else the last.

    This compares neighbours only, so it is not always the row maximum: scores
    50, 40, 95, 10, 5 lead with the first keyword.  A null comparison falls
    through to the next branch.
    """
    cols = list(cols)
    expr = F.lit(cols[-1])
    for left, right in reversed(list(zip(cols[:-1], cols[1:]))):
        expr = F.when(col_of(left) >= col_of(right), F.lit(left)).otherwise(expr)
    return expr


def best_by_value(values: Sequence[Column], names: Sequence[str]) -> Column:
    """Name of the largest non-null value; ties go to the earlier name; null if all null.

    ``greatest`` skips null arguments, so each candidate is a struct of
    ``(value, -position, name)`` present only when its value is not null.
    """
    candidates = [
        F.when(v.isNotNull(), F.struct(v.alias("v"), F.lit(-i).alias("p"), F.lit(n).alias("n")))
        for i, (v, n) in enumerate(zip(values, names))
    ]
    best = F.greatest(*candidates) if len(candidates) > 1 else candidates[0]
    return best.getField("n")


def leading_keyword_max(cols: Sequence[str]) -> Column:
    """The keyword with the row's largest score; ties go to the earlier keyword."""
    cols = list(cols)
    return best_by_value([col_of(c) for c in cols], cols)


def row_total(cols: Sequence[str]) -> Column:
    """Sum of the keyword scores of a row; null if any score is null."""
    cols = list(cols)
    total = col_of(cols[0])
    for c in cols[1:]:
        total = total + col_of(c)
    return total


def rank_sql(values: Sequence[str], names: Sequence[str]) -> list[str]:
    """SQL expressions ranking value columns within one row: highest first, nulls
    last, ties by name (compared by character code).  One rank per value."""
    ranks = []
    for i, (vi, ni) in enumerate(zip(values, names)):
        a = f"`{vi}`"
        terms = []
        for j, (vj, nj) in enumerate(zip(values, names)):
            if i == j:
                continue
            b = f"`{vj}`"
            first = "true" if nj < ni else "false"
            ahead = (f"({b} IS NOT NULL AND ({a} IS NULL OR {b} > {a} OR ({b} = {a} AND {first})))"
                     f" OR ({b} IS NULL AND {a} IS NULL AND {first})")
            terms.append(f"CASE WHEN {ahead} THEN 1 ELSE 0 END")
        ranks.append(f"CAST(1 + {' + '.join(terms) or '0'} AS INT)")
    return ranks


def rank_among(values: Sequence[str], names: Sequence[str]) -> list[Column]:
    """Rank of each value column within one row: highest first, nulls last, ties by name.

    ``values`` are column names and ``names`` the labels compared (by character
    code) to break ties.  Returns one 1-based rank per value, computed without a
    window, so a group's keywords are ranked inside the group's single
    aggregate row.
    """
    return [F.expr(r) for r in rank_sql(values, names)]
