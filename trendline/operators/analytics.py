"""Dashboard analytics over a wide interest table.

Each figure is an aggregate over a whole table, or per group when ``by`` is
given (per request, per region).  All keyword figures of a group come out of
one aggregate row, and rankings and shares are computed inside that row, so a
group never needs a window or a second shuffle however large it is.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendline.functions.columns import col_of
from trendline.functions.rules import best_by_value, rank_sql
from trendline.operators.reshape import _sql_literal, to_rows_sql



def _cols(cols: Sequence[str]) -> list[str]:
    cols = list(cols)
    if not cols:
        raise ValueError("at least one keyword column is required")
    return cols


def stage_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each named stage as ``(stage, row_count)``."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("stage"), "row_count") for name, df in stages.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def deduplicate(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep one of each set of rows equal in every column (or in ``subset``).

    Runs as a partial aggregation, so repeated rows collapse before the shuffle.
    """
    return df.dropDuplicates(list(subset) if subset else None)


def date_bounds(df: DataFrame, date: str, by: Sequence[str] = ()) -> DataFrame:
    """First and last date, per group when ``by`` is given."""
    aggs = [F.min(col_of(date)).alias("first_date"), F.max(col_of(date)).alias("last_date")]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def peak_interest(df: DataFrame, kw: str) -> DataFrame:
    """Largest score of one keyword (null over no rows)."""
    return df.agg(F.max(col_of(kw)).alias("peak_interest"))


def rounded_mean_expr(c: Column) -> Column:
    """Mean rounded to one decimal, exact halves to the even digit (70.25 -> 70.2)."""
    return F.bround(F.avg(c), 1)


def rounded_mean(df: DataFrame, kw: str) -> DataFrame:
    return df.agg(rounded_mean_expr(col_of(kw)).alias("avg_interest"))


def _group_agg(df: DataFrame, by: Sequence[str], aggs: list[Column]) -> DataFrame:
    return df.groupBy(*[col_of(b) for b in by]).agg(*aggs) if by else df.agg(*aggs)


def keyword_summary(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
                    keep_empty: bool = True) -> DataFrame:
    """Per group and keyword: mean, total, share of the group total and rank.

    ``avg_interest`` skips nulls (null when a keyword has no score);
    ``total_interest`` is 0 rather than null over no scores; ``share`` is null when
    the group total is 0; ``rank`` orders by mean descending, nulls last, ties by
    keyword name.  Over no rows at all the keywords still get rows (zero totals),
    unless ``keep_empty`` is false.
    """
    cols = _cols(cols)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.avg(col_of(c)).alias(f"_avg{i}"))
        aggs.append(F.coalesce(F.sum(col_of(c)), F.lit(0)).cast("long").alias(f"_tot{i}"))
    wide = _group_agg(df, by, aggs)
    if not keep_empty:
        wide = wide.where(F.col("_rows") > 0)
    n = len(cols)
    grand = " + ".join(f"_tot{i}" for i in range(n))
    ranks = rank_sql([f"_avg{i}" for i in range(n)], cols)
    rows = [
        {
            "keyword": _sql_literal(c),
            "avg_interest": f"CAST(_avg{i} AS DOUBLE)",
            "total_interest": f"_tot{i}",
            "share": f"CAST(try_divide(_tot{i}, {grand}) AS DOUBLE)",
            "rank": ranks[i],
        }
        for i, c in enumerate(cols)
    ]
    return to_rows_sql(wide, list(by), rows)


def keyword_means(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``(keyword, avg_interest)`` per keyword, nulls skipped."""
    return keyword_summary(df, cols, by).select(*by, "keyword", "avg_interest")


def keyword_totals(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``(keyword, total_interest)`` per keyword; 0 when a keyword has no score."""
    return keyword_summary(df, cols, by).select(*by, "keyword", "total_interest")


def keyword_shares(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Each keyword's total and its share of the keywords' grand total."""
    return keyword_summary(df, cols, by).select(*by, "keyword", "total_interest", "share")


def rank_keywords(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Keywords by mean interest, highest first (nulls last, ties by name)."""
    return (keyword_summary(df, cols, by).select(*by, "keyword", "avg_interest", "rank")
            .orderBy(*by, "rank"))


def keyword_peaks_and_means(df: DataFrame, cols: Sequence[str],
                            by: Sequence[str] = ()) -> DataFrame:
    """Per keyword: largest score and mean rounded half-to-even to one decimal."""
    cols = _cols(cols)
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(F.max(col_of(c)).alias(f"_max{i}"))
        aggs.append(rounded_mean_expr(col_of(c)).alias(f"_avg{i}"))
    wide = _group_agg(df, by, aggs)
    rows = [{"keyword": _sql_literal(c), "peak_interest": f"CAST(_max{i} AS INT)",
             "avg_interest": f"CAST(_avg{i} AS DOUBLE)"} for i, c in enumerate(cols)]
    return to_rows_sql(wide, list(by), rows)


def kpi_summary(df: DataFrame, focus: str, cols: Sequence[str], by: Sequence[str] = (),
                names: tuple[str, str, str, str] = ("days_tracked", "peak_focus",
                                                   "avg_focus", "top_keyword")) -> DataFrame:
    """The dashboard's key figures: row count, peak and rounded mean of ``focus``,
    and the keyword with the highest mean (ties to the earlier keyword, null when
    every mean is null).  Over no rows: count 0 and null figures.
    """
    cols = _cols(cols)
    if focus not in cols:
        raise ValueError(f"focus {focus!r} is not one of the keyword columns")
    days, peak, avg, top = names
    means = [F.avg(col_of(c)) for c in cols]
    aggs = [
        F.count(F.lit(1)).alias(days),
        F.max(col_of(focus)).cast("int").alias(peak),
        rounded_mean_expr(col_of(focus)).cast("double").alias(avg),
        best_by_value(means, cols).alias(top),
    ]
    return _group_agg(df, by, aggs)


def preview(df: DataFrame, order_by: Sequence[Column | str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a fixed order (a top-n sort, no full sort)."""
    return df.orderBy(*order_by).limit(n)
