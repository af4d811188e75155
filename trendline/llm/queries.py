"""The corpus operators applied to a folder of tables; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from trendline.llm import (bpe, decontaminate, exact_dedup, hard_negatives, jaccard_join, licences, line_dedup,
                           lm_score, quality_rules, repeats, token_alignment, toxicity, warc)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which copy stays."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and of which items."""
    return decontaminate.contamination(_table(spark, tables_dir, "documents"),
                                       _table(spark, tables_dir, "benchmark"))


def tokenizer_file() -> str:
    """The 50k byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the text they decode to."""
    return bpe.encode_texts(_table(spark, tables_dir, "documents"), tokenizer_file()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def licence_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licence notices stand in each document."""
    return licences.licence_report(_table(spark, tables_dir, "documents"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages as written to WARC archives and read back through the merged capture index."""
    return warc.archive_round_trip(_table(spark, tables_dir, "pages"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones."""
    return toxicity.toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other."""
    return jaccard_join.near_duplicates(_table(spark, tables_dir, "documents"))


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without blocks of lines that stand in an earlier document."""
    return line_dedup.drop_common_lines(_table(spark, tables_dir, "documents"))


def quality_by_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more each document reads like those labelled good than like the whole corpus."""
    good = _table(spark, tables_dir, "labels").filter("quality = 1")
    return lm_score.cross_entropy_difference(_table(spark, tables_dir, "documents"), good)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats passages of earlier ones, and a digest of the rest."""
    return repeats.drop_repeats(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_by_quality_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are worth keeping, by the votes of simple quality rules."""
    return quality_rules.judge_quality(_table(spark, tables_dir, "documents"))


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth vector and each of its nearest of the same label, the nearest of other labels.

    Every seventh vector takes part under the next label, as a share of wrong labels to mine among.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(_table(spark, tables_dir, "embeddings").withColumn("label", label),
                                         F.col("vec_id") % 100 == 0)


def token_link_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers split each document differently, and how usual these differences are."""
    piece_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligned = token_alignment.align_tokens(_table(spark, tables_dir, "documents"), tokenizer_file(), piece_file)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
