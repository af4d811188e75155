"""Projections, filters and reshaping of wide interest tables."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendline.functions.columns import col_of
from trendline.functions.dates import parse_date_text
from trendline.keywords import KeywordSet, column_name



def drop_optional(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop columns that may be absent (a missing column is ignored); rows stay."""
    return df.drop(*cols)


def name_time_column(df: DataFrame, src: str = "date", dst: str = "week") -> DataFrame:
    """Make the time column the first column, renamed from ``src`` to ``dst``."""
    rest = [col_of(c) for c in df.columns if c != src]
    return df.select(col_of(src).alias(dst), *rest)


def normalize_names(df: DataFrame, keywords: Sequence[str] | KeywordSet) -> DataFrame:
    """Rename keyword columns from the spaced spelling to the underscore spelling."""
    kws = KeywordSet.of(keywords)
    mapping = {k: column_name(k) for k in kws if k in df.columns and k != column_name(k)}
    return df.withColumnsRenamed(mapping) if mapping else df


def tag_source(df: DataFrame, keyword: str, col: str = "source_keyword") -> DataFrame:
    """Tag every related-query row with the keyword its list belongs to."""
    return df.withColumn(col, F.lit(keyword))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding a null (or NaN) in any column, or in ``subset``."""
    return df.dropna("any", subset=list(subset) if subset else None)


def filter_dates(df: DataFrame, date: str, start=None, end=None) -> DataFrame:
    """Keep rows whose date lies in ``[start, end]``; a missing bound is open.

    Rows with a null date fall outside every range.
    """
    c = col_of(date)
    cond = c.isNotNull()
    if start is not None:
        cond = cond & (c >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (c <= F.lit(end).cast("date"))
    return df.filter(cond)


def select_keywords(df: DataFrame, id_cols: Sequence[str], selected: Sequence[str]) -> DataFrame:
    """Keep the identifying columns and a non-empty subset of keyword columns."""
    if not selected:
        raise ValueError("select at least one keyword")
    return df.select(*[col_of(c) for c in id_cols], *[col_of(c) for c in selected])


def to_long(df: DataFrame, id_cols: Sequence[str], cols: Sequence[str],
            name: str = "keyword", value: str = "interest") -> DataFrame:
    """Wide to long: one row per input row and keyword column; null scores stay."""
    if not cols:
        raise ValueError("select at least one keyword")
    return df.unpivot([col_of(c) for c in id_cols], [col_of(c) for c in cols], name, value)


def related_for(df: DataFrame, keyword: str) -> DataFrame:
    """Related rows of one keyword (exact spelling), as ``(query, value)``."""
    return df.filter(F.col("source_keyword") == F.lit(keyword)).select("query", "value")


def raw_trends(trend_rows: DataFrame, keywords: Sequence[str] | KeywordSet | None = None,
               keep: Sequence[str] = ("fetch_id",)) -> DataFrame:
    """Interest rows as the service returned them, in the raw-trends shape.

    The partial flag is dropped (partial rows stay), the date column is called
    ``week`` and keeps its text unchanged, and each keyword column takes its
    underscore spelling with the case of the keyword (``seo`` becomes ``SEO``).
    """
    kws = KeywordSet.of(keywords)
    return trend_rows.select(
        *[col_of(c) for c in keep],
        F.col("date").alias("week"),
        *[col_of(c.lower()).alias(c) for c in kws.columns],
    )


def with_parsed_week(df: DataFrame, src: str = "week", dst: str = "week") -> DataFrame:
    """Replace (or add) the week column by its strictly parsed date."""
    return df.withColumn(dst, parse_date_text(col_of(src)))


def to_rows(df: DataFrame, keep: Sequence[str], rows: Sequence[dict[str, Column]]) -> DataFrame:
    """Turn each input row into ``len(rows)`` output rows.

    ``rows`` lists, per output row, the column expressions to emit; ``keep``
    columns are repeated on every output row.  Runs as a generator inside the
    same stage, with no shuffle.
    """
    structs = [F.struct(*[expr.alias(name) for name, expr in r.items()]) for r in rows]
    return df.select(*[col_of(c) for c in keep], F.inline(F.array(*structs)))


def _sql_literal(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(value)


def to_rows_sql(df: DataFrame, keep: Sequence[str], rows: Sequence[dict[str, str]]) -> DataFrame:
    """``to_rows`` with each output column given as a SQL expression string.

    The whole fan-out is one projection built in a single call.
    """
    structs = ", ".join(
        "named_struct(" + ", ".join(f"{_sql_literal(name)}, {expr}" for name, expr in r.items()) + ")"
        for r in rows)
    return df.selectExpr(*[f"`{c}`" for c in keep], f"inline(array({structs}))")
