"""Exact document deduplication that keeps frequent texts out of the shuffle.

A Misra-Gries style summary of the text digests names the few that may be frequent.
Their exact counts and surviving rows are then verified and broadcast, so that their
copies are settled where they are read; all other digests are grouped by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from trendline.session import stored

# Summary sizes: at most FREQUENT digests are broadcast (about 100 bytes each), chosen
# among TRACKED counters per task.  Any digest on more than 4 / TRACKED of all rows is found.
FREQUENT, TRACKED = 5_000, 10_000


def normalised_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of the text with every run of ASCII white space as one space."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.sha2(plain, 256)


def frequent_winners(digests: DataFrame) -> DataFrame:
    """Verified frequent digests: ``digest, hot_keep, hot_size``; at most ``FREQUENT`` rows.

    ``digests`` has the columns ``id`` and ``digest``.  The summary only proposes digests;
    count and smallest id come from all rows.
    """
    top = digests.agg(F.expr(f"approx_top_k(digest, {FREQUENT}, {TRACKED})").alias("top"))
    proposed = (top.select(F.explode("top").alias("t")).filter("t.count > 1")
                .select(F.col("t.item").alias("digest")))
    return (digests.join(F.broadcast(proposed), "digest", "left_semi")
            .groupBy("digest").agg(F.min("id").alias("hot_keep"), F.count("*").alias("hot_size"))
            .filter("hot_size > 1"))


def _settled(rows: DataFrame, winners: DataFrame, dropped_too: bool) -> DataFrame:
    """Add ``keep_id, group_size, kept`` to rows with ``id`` and ``digest``."""
    tagged = rows.join(F.broadcast(winners), "digest", "left")
    beaten = F.coalesce(~F.col("id").eqNullSafe(F.col("hot_keep")) & F.col("hot_keep").isNotNull(),
                        F.lit(False))
    group = Window.partitionBy("digest")
    rest = (tagged.filter(~beaten)
            .withColumn("keep_id", F.min("id").over(group))
            .withColumn("group_size", F.coalesce("hot_size", F.count("*").over(group)))
            .withColumn("kept", F.row_number().over(group.orderBy(F.col("id").asc_nulls_last())) == 1))
    if not dropped_too:
        return rest.filter("kept").drop("hot_keep", "hot_size")
    copies = (tagged.filter(beaten).withColumn("keep_id", F.col("hot_keep"))
              .withColumn("group_size", F.col("hot_size")).withColumn("kept", F.lit(False)))
    return rest.unionByName(copies).drop("hot_keep", "hot_size")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its group of equal texts and whether it stays.

    Columns: the id, ``keep_id`` (id of the row that stays), ``group_size``, ``kept`` and
    ``text_sha256``.  Texts are equal when they differ only in runs of ASCII white space.
    A null text counts as empty.  Of equal texts the smallest id stays, a null id only when
    the group has no other; of rows repeating that id, exactly one stays.
    """
    digests = stored(docs.select(F.col(id_col).alias("id"),
                                 normalised_digest(F.col(text_col)).alias("digest")))
    return _settled(digests, frequent_winners(digests), dropped_too=True).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept",
        F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that :func:`exact_duplicates` keeps, with all their columns.

    Copies of frequent texts are removed before the shuffle.
    """
    rows = docs.select(F.col(id_col).alias("id"), normalised_digest(F.col(text_col)).alias("digest"),
                       F.struct("*").alias("row"))
    winners = frequent_winners(stored(rows.select("id", "digest")))
    return _settled(rows, winners, dropped_too=False).select("row.*")
