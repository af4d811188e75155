"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from trendline.functions.dates import parse_date_text, utc_date, local_date
from trendline.functions.rules import (
    leading_keyword_adjacent,
    leading_keyword_max,
    row_total,
    best_by_value,
    rank_among,
)

__all__ = [
    "parse_date_text", "utc_date", "local_date",
    "leading_keyword_adjacent", "leading_keyword_max", "row_total",
    "best_by_value", "rank_among",
]
