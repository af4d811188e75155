"""Column references."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(name: str) -> Column:
    """Reference a column by its exact name, spaces and dots included."""
    return F.col(f"`{name}`")
