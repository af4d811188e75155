"""Raw-to-silver cleaning of a wide interest table."""

from __future__ import annotations

import datetime as _dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendline.functions.columns import col_of
from trendline.functions.dates import parse_date_text
from trendline.functions.rules import leading_keyword_adjacent, leading_keyword_max, row_total
from trendline.keywords import KeywordSet



def load_time(at: _dt.datetime | None = None) -> Column:
    """One load timestamp for the whole query (``current_timestamp`` is fixed per
    query), or a given instant for repeatable runs."""
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


def parse_date(df: DataFrame, date: str = "week") -> DataFrame:
    """Replace the date column by its strictly parsed date (null when unparseable)."""
    return df.withColumn(date, parse_date_text(col_of(date)))


def add_day_of_week(df: DataFrame, date: str = "week", name: str = "day_of_week") -> DataFrame:
    """Day of week of the date, Sunday 1 to Saturday 7."""
    return df.withColumn(name, F.dayofweek(col_of(date)))


def add_month(df: DataFrame, date: str = "week", name: str = "month") -> DataFrame:
    """Month of the date, 1 to 12."""
    return df.withColumn(name, F.month(col_of(date)))


def add_total_interest(df: DataFrame, cols: Sequence[str], name: str = "total_interest") -> DataFrame:
    """Sum of the keyword scores of each row; null if any score is null."""
    return df.withColumn(name, row_total(cols).cast("int"))


def add_loaded_at(df: DataFrame, at: _dt.datetime | None = None, name: str = "loaded_at") -> DataFrame:
    """One load timestamp for every row of the run."""
    return df.withColumn(name, load_time(at))


def add_top_keyword(df: DataFrame, cols: Sequence[str], rule: str = "adjacent",
                    name: str = "top_keyword") -> DataFrame:
    """Leading keyword of each row by the neighbour rule (default) or the row maximum."""
    if rule == "adjacent":
        return df.withColumn(name, leading_keyword_adjacent(cols))
    if rule == "max":
        return df.withColumn(name, leading_keyword_max(cols))
    raise ValueError(f"unknown leading-keyword rule {rule!r}")


def build_silver(raw: DataFrame, keywords: Sequence[str] | KeywordSet | None = None,
                 rule: str = "adjacent", at: _dt.datetime | None = None,
                 date: str = "week", keys: Sequence[str] = ("fetch_id",)) -> DataFrame:
    """Clean raw trends into silver rows.

    In this order: rows equal in the key, date text and every score are kept
    once; rows with a null anywhere are removed; the date text is parsed (an
    unparseable date stays as a null week); then calendar fields, the leading
    keyword, the daily total and the load time are added.  Out-of-range scores
    stay.  Output: ``keys, week, <scores>, day_of_week, month, top_keyword,
    total_interest, loaded_at``.
    """
    if rule not in ("adjacent", "max"):
        raise ValueError(f"unknown leading-keyword rule {rule!r}")
    kws = KeywordSet.of(keywords)
    cols = kws.columns
    base = [*keys, date, *cols]
    clean = raw.select(*[col_of(c) for c in base]).dropDuplicates().dropna("any")
    week = parse_date_text(col_of(date))
    return clean.select(
        *[col_of(k) for k in keys],
        week.alias("week"),
        *[col_of(c) for c in cols],
        F.dayofweek(week).alias("day_of_week"),
        F.month(week).alias("month"),
        (leading_keyword_adjacent(cols) if rule == "adjacent" else leading_keyword_max(cols))
        .alias("top_keyword"),
        row_total(cols).cast("int").alias("total_interest"),
        load_time(at).alias("loaded_at"),
    )


def find_faults(series: DataFrame, requests: DataFrame, cols: Sequence[str], date: str = "date") -> DataFrame:
    """Delivered series rows, equal ones once, with ``reasons`` why each is unfit for analysis.

    Reasons, in order of name: ``bad_date`` (the text does not parse), ``missing_score``,
    ``repeated_date`` (the request has another row of that day), ``score_out_of_range`` (not 0 to
    100) and ``unknown_request``.  A fit row has an empty list.
    """
    rows = series.dropDuplicates().withColumn("_day", parse_date_text(col_of(date)))
    same_day = F.count(F.lit(1)).over(Window.partitionBy("fetch_id", "_day"))
    known = requests.select(F.col("fetch_id").alias("_known")).distinct()
    rows = rows.withColumn("_same_day", same_day).join(known, F.col("fetch_id") == F.col("_known"), "left")
    scores = [col_of(c) for c in cols]
    reasons = {
        "bad_date": F.col("_day").isNull(),
        "missing_score": F.greatest(*[s.isNull() for s in scores]),
        "repeated_date": F.col("_day").isNotNull() & (F.col("_same_day") > 1),
        "score_out_of_range": F.greatest(*[F.coalesce(~s.between(0, 100), F.lit(False)) for s in scores]),
        "unknown_request": F.col("_known").isNull(),
    }
    found = F.array_compact(F.array(*[F.when(test, name) for name, test in reasons.items()]))
    return rows.select(*[col_of(c) for c in series.columns], found.alias("reasons"))
