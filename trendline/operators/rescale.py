"""Join series that were each scaled to their own peak into one comparable history.

Every request has a factor and every cell (a date and keyword of a region) a level, and a
score is about their product.  The levels are found by least squares on logarithms.  With the
cells eliminated, one equation per request is left; these are solved by conjugate gradients,
each step of which spreads values from requests to cells and back in one pass over the scores.
The same pass finds which requests are connected through shared cells.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendline.session import shared_dir

CELL = ("geo", "week", "keyword")
# Requests up to which their values (about 30 bytes each) are broadcast to the scores.
BROADCAST_REQUESTS = 1_000_000
# Remaining mean error of a request's logarithms at which the search ends, and most steps.
PRECISION, MOST_STEPS = 1e-6, 2000


def _stored(df: DataFrame) -> DataFrame:
    """Written once to the shared folder, so that plans stay short and lost work is not redone."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def _spread(scores: DataFrame, requests: DataFrame, small: bool) -> DataFrame:
    """Add to each request how far its direction is from that of its cells (``pull``), and the
    smallest stretch name within reach (``reached``)."""
    cell = Window.partitionBy(*CELL)
    values = requests.select("request", "direction", "stretch")
    met = scores.join(F.broadcast(values) if small else values, "request").select(
        "request", (F.col("direction") - F.avg("direction").over(cell)).alias("off"),
        F.min("stretch").over(cell).alias("near"))
    return requests.join(met.groupBy("request").agg(F.sum("off").alias("pull"), F.min("near").alias("reached")), "request")


def long_history(scores: DataFrame) -> DataFrame:
    """Comparable levels of all cells: ``(geo, week, keyword, interest, stretch_start)``.

    ``scores`` has ``request, geo, week, keyword, score``; a request belongs to one region, and
    only positive scores count, repeated ones each time.  Requests that share a cell, directly or
    through others, form a stretch.  Its levels are scaled so that the largest is 100, and
    ``stretch_start`` is its earliest week; different stretches are not comparable.
    """
    scores = (scores.where(F.col("score") > 0).select("request", *CELL, F.log("score").alias("y"))
              .repartition(*CELL).sortWithinPartitions(*CELL).persist())
    mean = F.avg("y").over(Window.partitionBy(*CELL))
    # The unknown is each request's logarithmic factor; error is what its equation is still off by.
    start = scores.select("request", (F.col("y") - mean).alias("off")).groupBy("request").agg(
        F.count(F.lit(1)).alias("n"), F.sum("off").alias("error"))
    state = _stored(start.select("request", "n", "error", F.lit(0.0).alias("factor"),
                                 (F.col("error") / F.col("n")).alias("direction"), F.col("request").alias("stretch")))
    small = state.count() <= BROADCAST_REQUESTS
    for _ in range(MOST_STEPS):
        state = _stored(_spread(scores, state, small))
        sums = state.agg(
            F.sum(F.col("error") ** 2 / F.col("n")).alias("ee"), F.sum(F.col("direction") * F.col("pull")).alias("dp"),
            F.sum(F.col("error") * F.col("pull") / F.col("n")).alias("ep"), F.sum(F.col("pull") ** 2 / F.col("n")).alias("pp"),
            F.max(F.abs(F.col("error") / F.col("n"))).alias("worst"),
            F.count_if(F.col("reached") < F.col("stretch")).alias("joined")).first()
        done = (sums.worst or 0) <= PRECISION
        if done and not sums.joined:
            break
        step = 0.0 if done or not sums.dp else sums.ee / sums.dp
        left = sums.ee - 2 * step * sums.ep + step ** 2 * sums.pp
        keep = 0.0 if done or not sums.ee else max(left, 0.0) / sums.ee
        error = F.col("error") - step * F.col("pull")
        state = state.select(
            "request", "n", error.alias("error"), (F.col("factor") + step * F.col("direction")).alias("factor"),
            (error / F.col("n") + keep * F.col("direction")).alias("direction"), F.col("reached").alias("stretch"))
    else:
        raise RuntimeError(f"no solution within {MOST_STEPS} steps; mean error {sums.worst}")
    found = state.select("request", "factor", "stretch")
    levels = scores.join(F.broadcast(found) if small else found, "request").groupBy(*CELL).agg(
        F.avg(F.col("y") - F.col("factor")).alias("level"), F.min("stretch").alias("stretch"))
    levels = _stored(levels)
    scores.unpersist()
    tops = levels.groupBy("stretch").agg(F.max("level").alias("top"), F.min("week").alias("stretch_start"))
    return levels.join(tops, "stretch").select(
        *CELL, F.exp(F.col("level") - F.col("top") + math.log(100)).alias("interest"), "stretch_start")
