"""The ordered keyword set that the interest series and related lists are about.

Keywords have two spellings: with spaces (as requested and as tagged on related
lists) and with underscores (as wide-table column names).  Order matters: the
neighbour rule for the leading keyword compares each keyword with the next one,
and ties in the dashboard go to the earlier keyword.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame

# The five tracked keywords, in tracking order, spelled with spaces.
TRACKED_KEYWORDS: tuple[str, ...] = (
    "SEO",
    "digital marketing",
    "social media marketing",
    "content marketing",
    "email marketing",
)

# Column names that the pipeline derives and that keyword columns must not shadow.
RESERVED_COLUMNS = frozenset(
    {"fetch_id", "week", "date", "day_of_week", "month", "top_keyword",
     "total_interest", "loaded_at", "geo", "is_partial", "isPartial"}
)


def column_name(keyword: str) -> str:
    """Column spelling of a keyword: spaces become underscores, case is kept."""
    return keyword.replace(" ", "_")


@dataclass(frozen=True)
class KeywordSet:
    """An ordered, non-empty list of keywords."""

    keywords: tuple[str, ...] = TRACKED_KEYWORDS

    def __post_init__(self):
        if not self.keywords:
            raise ValueError("at least one keyword is required")
        cols = [column_name(k) for k in self.keywords]
        lowered = [c.lower() for c in cols]
        if len(set(lowered)) != len(lowered):
            raise ValueError(f"keywords collide as column names: {list(self.keywords)}")
        clash = sorted(set(lowered) & {c.lower() for c in RESERVED_COLUMNS})
        if clash:
            raise ValueError(f"keywords collide with derived columns: {clash}")

    @classmethod
    def of(cls, keywords: Sequence[str] | "KeywordSet" | None) -> "KeywordSet":
        if keywords is None:
            return cls()
        if isinstance(keywords, KeywordSet):
            return keywords
        return cls(tuple(keywords))

    @classmethod
    def from_table(cls, tracked: DataFrame) -> "KeywordSet":
        """Read the keyword list from a ``tracked_keywords`` table, ordered by position.

        The list is plan metadata (it decides the wide table's columns), so it is
        brought to the driver.
        """
        rows = tracked.select("position", "keyword").orderBy("position").collect()
        return cls(tuple(r["keyword"] for r in rows))

    @property
    def columns(self) -> list[str]:
        return [column_name(k) for k in self.keywords]

    def __len__(self) -> int:
        return len(self.keywords)

    def __iter__(self):
        return iter(self.keywords)
