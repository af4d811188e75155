"""What a region's layers held after each refresh, from the ordered log of requests."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER = ("requested_at", "fetch_id")


def carry_forward(log: DataFrame, cols: Sequence[str], by: str = "geo", order: Sequence[str] = ORDER) -> DataFrame:
    """Fill the nulls of ``cols`` with the value of the latest earlier row of the same ``by`` key.

    Each day of a key is filled on its own; a table of every day's last values, one row a day,
    carries them over to the days after.  So no task holds a key's whole history.
    """
    day = F.unix_date(F.col(order[0]).cast("date")).alias("_day")
    log = log.withColumn("_day", day)
    within = Window.partitionBy(by, "_day").orderBy(*order)
    before = Window.partitionBy(by).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    last = log.groupBy(by, "_day").agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), F.struct(*order))).alias(c) for c in cols])
    carried = last.select(F.col(by).alias("_key"), F.col("_day").alias("_on"),
                          *[F.last(c, ignorenulls=True).over(before).alias(f"_{c}") for c in cols])
    filled = log.join(carried, F.col(by).eqNullSafe(F.col("_key")) & F.col("_day").eqNullSafe(F.col("_on")))
    others = [F.col(c) for c in log.columns if c not in (*cols, "_day")]
    return filled.select(*others, *[
        F.coalesce(F.last(c, ignorenulls=True).over(within), F.col(f"_{c}")).alias(c) for c in cols])


def refresh_history(requests: DataFrame, trends: DataFrame, related: DataFrame, silver: DataFrame) -> DataFrame:
    """One row per request: whose rows each layer of its region held after it, and how many.

    A request with series rows replaces raw trends, silver and gold; one with related rows
    replaces the raw related queries.  Otherwise the earlier ones stay.
    """
    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("fetch_id").agg(F.count(F.lit(1)).alias(name))

    log = (requests.select("fetch_id", "geo", "status", "requested_at")
           .join(counted(trends, "n_trends"), "fetch_id", "left")
           .join(counted(related, "n_related"), "fetch_id", "left")
           .join(counted(silver, "n_silver"), "fetch_id", "left")
           .select("fetch_id", "geo", "status", "requested_at",
                   F.when(F.col("n_trends") > 0, F.struct(
                       "fetch_id", "n_trends", F.coalesce("n_silver", F.lit(0)).alias("n_silver"))).alias("trends"),
                   F.when(F.col("n_related") > 0, F.struct("fetch_id", "n_related")).alias("related")))
    held = carry_forward(log, ["trends", "related"])

    def figure(column: str):
        return F.coalesce(F.col(column), F.lit(0).cast("long"))

    return held.select(
        "fetch_id", "geo", "status", F.col("trends.fetch_id").alias("trends_from"),
        F.col("related.fetch_id").alias("related_from"), figure("trends.n_trends").alias("raw_trends"),
        figure("related.n_related").alias("raw_related"), figure("trends.n_silver").alias("silver"),
        figure("trends.n_silver").alias("gold"))
