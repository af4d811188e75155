"""Topics: queries that people search together, directly or through other queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendline.operators.components import connected_components
from trendline.operators.related import session_terms
from trendline.session import stored


def _enough(both: Column, either: Column, least: int, one_in: int) -> Column:
    """Whether terms that ``both`` sessions share are linked; ``either`` adds up the sessions of each."""
    return (both >= least) & (one_in * both >= either - both)


def possible_links(paired: DataFrame, terms: DataFrame, least: int, one_in: int) -> DataFrame:
    """Pairs of terms (``a``, ``b``) that can be linked once the sessions set aside are counted too.

    ``paired`` has the ``(session, term)`` rows to pair within, ``terms`` each ``term`` with its
    sessions ``n``, from which size on they are set aside (``cut``) and how many are (``aside``).
    ``met`` counts the sessions of a pair so far.  What is left to count lies in the sessions set
    aside of ``term``, one of the two; ``other`` is the other one.
    """
    met = (paired.withColumnRenamed("term", "a").join(paired.withColumnRenamed("term", "b"), "session")
           .where(F.col("a") < F.col("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("met")))
    a, b = (terms.select(*[F.col(c).alias(f"{c}_{side}") for c in terms.columns]) for side in "ab")
    first = F.col("cut_a") <= F.col("cut_b")
    # Two terms share no more sessions than the rarer one has, so a very common term has few partners.
    most = F.least(F.col("met") + F.when(first, F.col("aside_a")).otherwise(F.col("aside_b")), "n_a", "n_b")
    return (met.join(a, F.col("a") == F.col("term_a")).join(b, F.col("b") == F.col("term_b"))
            .where(_enough(most, F.col("n_a") + F.col("n_b"), least, one_in))
            .select("a", "b", "n_a", "n_b", "met", F.when(first, F.col("a")).otherwise(F.col("b")).alias("term"),
                    F.when(first, F.col("b")).otherwise(F.col("a")).alias("other")))


def linked_terms(held: DataFrame, least: int = 5, one_in: int = 20) -> DataFrame:
    """Pairs of terms (``a``, ``b``) that at least ``least`` sessions hold, and one in ``one_in`` of those holding either.

    ``held`` has distinct rows ``(session, term)``.  A linked term shares too many sessions with
    its partner for all of them to be among its few largest, so these are set aside before terms
    are paired: a session with very many terms is never paired within.  What the sessions set
    aside add is counted afterwards, for pairs that can still be linked.
    """
    totals = held.groupBy("term").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    held = held.join(totals, "term")
    sizes = held.groupBy("session").agg(F.count(F.lit(1)).alias("size"))
    held = stored(held.join(sizes, "session"))

    # From which session size on a term's sessions are too few to hold a whole link.
    largest_first = Window.partitionBy("term").orderBy(F.desc("size"))
    needed = F.greatest(F.lit(least), F.ceil(F.col("n") / one_in))
    aside = (held.groupBy("term", "n", "size").agg(F.count(F.lit(1)).alias("sessions"))
             .withColumn("aside", F.sum("sessions").over(largest_first)).where(F.col("aside") < needed)
             .groupBy("term").agg(F.min("size").alias("cut"), F.max("aside").alias("aside")))
    terms = totals.join(aside, "term", "left").select(
        "term", "n", F.coalesce("cut", F.lit(2 ** 62)).alias("cut"), F.coalesce("aside", F.lit(0)).alias("aside"))
    cut = held.select("session", "term", "size").join(terms.select("term", "cut"), "term")
    paired = cut.where(F.col("size") < F.col("cut")).select("session", "term")

    maybe = stored(possible_links(paired, terms, least, one_in))
    left = cut.where(F.col("size") >= F.col("cut")).select("session", "term")
    others = held.select("session", F.col("term").alias("other"))
    more = (maybe.select("a", "b", "term", "other").join(left, "term").join(others, ["session", "other"])
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("more")))
    return (maybe.join(more, ["a", "b"], "left")
            .where(_enough(F.col("met") + F.coalesce("more", F.lit(0)), F.col("n_a") + F.col("n_b"), least, one_in))
            .select("a", "b"))


def query_topics(events: DataFrame) -> DataFrame:
    """``(query, topic, sessions, topic_size)`` of every term that is linked to another.

    Terms linked directly or through others form a topic, named after its term with the most
    sessions, the first in character order among equals.
    """
    held = stored(session_terms(events))
    members = connected_components(linked_terms(held))
    counts = held.groupBy(F.col("term").alias("node")).agg(F.count(F.lit(1)).alias("sessions"))
    members = stored(members.join(counts, "node"))
    topics = members.groupBy("component").agg(
        F.min_by("node", F.struct(-F.col("sessions"), F.col("node"))).alias("topic"),
        F.count(F.lit(1)).alias("topic_size"))
    return members.join(topics, "component").select(F.col("node").alias("query"), "topic", "sessions", "topic_size")
