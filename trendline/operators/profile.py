"""Profile the columns of tables that come without declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(table: DataFrame) -> DataFrame:
    """One row per text column: ``column_name, inferred_type, row_count, empty_count, distinct_count``.

    Every value counts for the type: ``integer`` if all are digits with an optional minus sign,
    ``date`` if all are real dates written ``YYYY-MM-DD``, else ``text``, also without any value.
    Null and the empty string are empty.  Equal values are counted together before the shuffle,
    so the cost follows the distinct values.
    """
    value = F.col("value")
    columns = [c for c in table.columns]
    long = table.select([F.col(f"`{c}`").cast("string").alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "value")
    counted = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    filled = F.coalesce(value != "", F.lit(False))
    day = value.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date(value, "yyyy-MM-dd").isNotNull()

    def every(test):
        return F.coalesce(F.every(F.when(filled, F.coalesce(test, F.lit(False)))), F.lit(False))

    figures = counted.groupBy("column_name").agg(
        F.when(every(value.rlike(r"\A-?[0-9]+\z")), "integer").when(every(day), "date").otherwise("text").alias("type"),
        F.sum("n").alias("rows"), F.sum(F.when(~filled, F.col("n")).otherwise(0)).alias("empty"),
        F.count_if(filled).alias("different"))
    # A table without rows still has its columns.
    named = table.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    zero = F.lit(0).cast("long")
    return named.join(figures, "column_name", "left").select(
        "column_name", F.coalesce("type", F.lit("text")).alias("inferred_type"), F.coalesce("rows", zero).alias("row_count"),
        F.coalesce("empty", zero).alias("empty_count"), F.coalesce("different", zero).alias("distinct_count"))
