"""Find and remove documents that contain passages of a benchmark.

A benchmark item's windows of ten words are looked up in the documents by a
prefix-filtered join: five-word shingles are ordered by how rare they are in the corpus,
and a window is only considered where its rarest shingle, which any occurrence must hold,
stands.  The shingles at both ends of the window, at their exact positions, then prove
the whole window, as together they cover each of its words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from trendline.llm.common import same_document, text_key, word_count, words
from trendline.session import stored

WINDOW, SHINGLE = 10, 5
# Benchmark shingles are broadcast up to this many rows (about 100 bytes each); a larger
# benchmark is joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def _shingles(words_: Column, size: int) -> Column:
    """Every run of ``size`` words as one text, in order of position."""
    # The words are bound once as a lambda variable, so that they are not extracted per shingle.
    return F.transform(F.array(words_), lambda w: F.when(
        F.size(w) >= size,
        F.transform(F.sequence(F.lit(1), F.size(w) - (size - 1)),
                    lambda i: F.array_join(F.slice(w, i, size), " ")))
        .otherwise(F.array().cast("array<string>")))[0]


def benchmark_windows(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct windows of all items: ``item, window (id), m (words), s (shingle words), shingles``.

    An item of fewer than ten words, but not none, is one window.
    """
    w = F.col("words")
    size = F.least(F.size(w), F.lit(WINDOW))
    windows = (benchmark.select(F.col(item_col).cast("string").alias("item"), words(F.col(text_col)).alias("words"))
               .filter(F.size(w) > 0)
               .select("item", F.explode(F.transform(F.sequence(F.lit(1), F.size(w) - size + 1),
                                                     lambda i: F.slice(w, i, size))).alias("words"))
               .distinct())
    m = F.size("words")
    s = F.least(m, F.lit(SHINGLE))
    return windows.select(
        "item", F.array_join("words", " ").alias("window"), m.alias("m"), s.alias("s"),
        F.transform(F.sequence(F.lit(1), m - s + 1),
                    lambda i: F.array_join(F.slice("words", i, s), " ")).alias("shingles"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text",
                   broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Every occurrence of a benchmark window: ``id, text_key, item, start, m`` (words from 0)."""
    return hits_and_word_counts(docs, benchmark, id_col, text_col, item_col, item_text_col, broadcast_rows)[0]


def hits_and_word_counts(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text",
                         broadcast_rows: int = BROADCAST_ROWS) -> tuple[DataFrame, DataFrame]:
    """The rows of :func:`benchmark_hits` and those of :func:`word_counts`, from the same pass over the texts."""
    windows = stored(benchmark_windows(benchmark, item_col, item_text_col))
    tokens = windows.select("s", F.explode("shingles").alias("shingle")).distinct()
    sizes = {r["s"]: r["n"] for r in tokens.groupBy("s").agg(F.count("*").alias("n")).collect()}
    base = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"),
                       words(F.col(text_col)).alias("words"))
    wanted = tokens.select("shingle", F.lit(True).alias("wanted"))
    if sum(sizes.values()) <= broadcast_rows:
        wanted = F.broadcast(wanted)
    # One pass per shingle length; lengths below five only exist for items that short.  The first pass
    # also keeps a row for each document, with a text that no shingle can be and its number of words.
    first, *others = sorted(sizes, reverse=True) or [SHINGLE]
    itself = F.concat(F.lit(" "), F.col("text_key").cast("string"))
    found = [base.select("id", "text_key", F.size("words").alias("n_words"), F.posexplode(
                 F.concat(_shingles(F.col("words"), first), F.array(itself))).alias("pos", "shingle"))
             .join(wanted, "shingle", "left").filter(F.col("wanted") | F.col("shingle").startswith(" "))]
    found += [base.select("id", "text_key", F.lit(0).alias("n_words"),
                          F.posexplode(_shingles(F.col("words"), s)).alias("pos", "shingle"))
              .join(wanted, "shingle", "left_semi") for s in others]
    kept = stored(reduce(DataFrame.unionByName, [f.select("id", "text_key", "n_words", "pos", "shingle")
                                                 for f in found]))
    counts = kept.filter(F.col("shingle").startswith(" ")).select(
        "id", "text_key", F.col("n_words").cast("long").alias("n_words"))
    postings = kept.filter(~F.col("shingle").startswith(" ")).select("id", "text_key", "pos", "shingle").distinct()

    rarity = postings.groupBy("shingle").agg(F.count("*").alias("n"))
    tokens_of = windows.select("*", F.posexplode("shingles").alias("offset", "shingle"))
    # The rarest shingle of each window; a window with a shingle that no document has cannot occur.
    prefix = (tokens_of.join(rarity, "shingle", "left")
              .groupBy("item", "window", "m", "s")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "shingle")).alias("rarest"),
                   F.first(F.element_at("shingles", 1)).alias("head"),
                   F.first(F.element_at("shingles", -1)).alias("tail"))
              .filter("rarest.n > 0")
              .select("item", "m", "s", "head", "tail", F.col("rarest.offset").alias("offset"),
                      F.col("rarest.shingle").alias("shingle")))
    start = F.col("pos") - F.col("offset")
    maybe = postings.join(prefix, "shingle").filter(start >= 0).select(
        "id", "text_key", "item", start.alias("start"), "m", "s", "head", "tail")
    ends = {"head": F.col("start"), "tail": F.col("start") + F.col("m") - F.col("s")}
    for end, at in ends.items():
        maybe = maybe.withColumn("at", at)
        there = postings.select(F.col("id").alias("p_id"), F.col("text_key").alias("p_key"), "pos", "shingle")
        maybe = maybe.join(there, maybe["id"].eqNullSafe(there["p_id"]) & (maybe["text_key"] == there["p_key"])
                           & (maybe["at"] == there["pos"]) & (maybe[end] == there["shingle"]), "left_semi")
    return maybe.select("id", "text_key", "item", "start", "m"), counts


def word_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, text_key, n_words`` of every document; null has no words."""
    return docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"),
                       word_count(F.col(text_col)).alias("n_words"))


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text",
                  broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """One row per document: how much of it stands in a benchmark.

    Columns: the id, ``n_words``, ``n_hit`` (words inside any occurrence), ``n_items``,
    ``items_sha256`` (of the item ids, sorted as texts and joined by commas) and
    ``contaminated``.  Null and empty texts have no words.  Repeated rows each get a row;
    an empty benchmark leaves every document clean.
    """
    hits, base = hits_and_word_counts(docs, benchmark, id_col, text_col, item_col, item_text_col, broadcast_rows)
    hits = stored(hits)
    spans = hits.groupBy("id", "text_key", "start").agg(F.max(F.col("start") + F.col("m")).alias("end"))
    before = (Window.partitionBy("id", "text_key").orderBy("start")
              .rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    covered = (spans.withColumn("fresh", F.greatest(fresh, F.lit(0)))
               .groupBy("id", "text_key").agg(F.sum("fresh").alias("n_hit")))
    items = (hits.select("id", "text_key", "item").distinct().groupBy("id", "text_key")
             .agg(F.count("*").alias("n_items"),
                  F.array_join(F.sort_array(F.collect_list("item")), ",").alias("items")))
    found = covered.join(items, same_document(covered, items)).select(
        covered["id"], covered["text_key"], "n_hit", "n_items", "items")
    return base.join(found, same_document(base, found), "left").select(
        base["id"].alias(id_col), "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce("items", F.lit("")), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The documents without any benchmark window, with all their columns."""
    hits = benchmark_hits(docs, benchmark, id_col, text_col).select("id", "text_key").distinct()
    rows = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"),
                       F.struct("*").alias("row"))
    return rows.join(hits, same_document(rows, hits), "left_anti").select("row.*")
