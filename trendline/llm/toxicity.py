"""Score texts for toxicity by weak supervision.

Many simple voters, each a word or a beginning that words share, say whether they see toxic
language.  A generative label model estimates, on a bounded sample of labelled rows, how
often each voter fires on toxic and on clean texts, and how far voters merely repeat each
other.  A linear classifier then learns from the model's posterior labels and scores all
texts.  Only the text is an input of the score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType

from trendline.llm.common import map_batches, word_list

# Words that always vote, whatever the labelled rows show.
LEXICON = ("clown disgusting dumb fool garbage hate idiot jerk loser moron pathetic scum "
           "stupid trash ugly worthless").split()
# Lengths in bytes of the word beginnings that may become voters.
BEGINNINGS = (4, 5, 6, 7, 8)
# Bounds of the training: labelled rows read, voters kept, rows that a voter must fire on.
LABELLED_ROWS, VOTERS, LEAST_ROWS = 30_000, 400, 5
# How far a given label is trusted next to the voters.
LABEL_ACCURACY = 0.95


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the ids, never used for training; a null id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def voter_names(found: list[bytes]) -> set[bytes]:
    """All voters that could fire on a text.

    These are its words, the beginnings of its words (ending in ``*``) and the beginnings
    that two or three different words have in common (``*2``, ``*3``).
    """
    distinct = set(found)
    names = set(distinct)
    for n in BEGINNINGS:
        for start, count in Counter([w[:n] for w in distinct if len(w) >= n]).items():
            names.add(start + b"*")
            if count > 1:
                names.add(start + b"*2")
                if count > 2:
                    names.add(start + b"*3")
    return names


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str,
                    label_col: str, rows: int = LABELLED_ROWS) -> DataFrame:
    """About ``rows`` labelled texts at most, chosen by a hash of the id: ``text, label``."""
    usable = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).filter(
        F.col("id").isNotNull() & F.col("label").isin(0, 1) & ~held_out(F.col("id")))
    share = min(1.0, rows / max(1, usable.count()))
    chosen = usable.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000)).distinct()
    # The sample is bounded, so it may be broadcast.
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), "id").select("text", "label"))


def choose_voters(sample: DataFrame) -> list[bytes]:
    """The voters most tied to toxic texts, by log-likelihood ratio, and the lexicon."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (Counter(), Counter())
            for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
                counts[label].update(voter_names(word_list(text.as_py())))
            names = [*counts[0], *(n for n in counts[1] if n not in counts[0])]
            yield pa.RecordBatch.from_arrays([
                pa.array(names, pa.binary()), pa.array([counts[1][n] for n in names], pa.int64()),
                pa.array([counts[0][n] for n in names], pa.int64())], ["voter", "toxic", "clean"])

    totals = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = max(1, totals.get(1, 0)), max(1, totals.get(0, 0))
    fired = (map_batches(sample, run, "voter binary, toxic long, clean long").groupBy("voter")
             .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    rate_1, rate_0 = (F.col("toxic") + 0.5) / toxic, (F.col("clean") + 0.5) / clean
    best = (fired.filter(F.col("toxic") >= LEAST_ROWS).withColumn("tie", F.col("toxic") * F.log(rate_1 / rate_0))
            .filter(rate_1 > 3 * rate_0).orderBy(F.desc("tie"), "voter").limit(VOTERS).collect())
    return sorted({bytes(r["voter"]) for r in best} | {w.encode() for w in LEXICON})


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each row is toxic, given which voters fire (rows x voters) and its label.

    Expectation maximisation over voters that are independent given the truth, except that a
    voter counts the less, the more its deviations go along with those of others.
    """
    prior = np.clip(labels.mean(), 0.01, 0.99)
    trust = np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY)) * (2 * labels - 1)
    posterior = np.where(labels == 1, LABEL_ACCURACY, 1 - LABEL_ACCURACY)
    for _ in range(rounds):
        on_toxic = (posterior @ votes + 0.5) / (posterior.sum() + 1)
        on_clean = ((1 - posterior) @ votes + 0.5) / ((1 - posterior).sum() + 1)
        off = votes - np.outer(posterior, on_toxic) - np.outer(1 - posterior, on_clean)
        spread = np.sqrt((off ** 2).sum(0)) + 1e-9
        together = np.abs(off.T @ off) / np.outer(spread, spread)
        weight = 1 / np.maximum(1, np.where(together > 0.1, together, 0).sum(0))
        fires, silent = np.log(on_toxic / on_clean), np.log((1 - on_toxic) / (1 - on_clean))
        evidence = votes @ (weight * (fires - silent)) + (weight * silent).sum()
        posterior = 1 / (1 + np.exp(-np.clip(evidence + trust + np.log(prior / (1 - prior)), -30, 30)))
    return posterior


def linear_classifier(votes: np.ndarray, target: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Logistic regression weights (bias last) for soft targets, by Newton's method."""
    x = np.hstack([votes, np.ones((len(votes), 1))])
    ridge = np.diag([0.1] * votes.shape[1] + [1e-3])
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (guess * (1 - guess))) @ x + ridge,
                               x.T @ (target - guess) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> tuple[dict[bytes, float], float]:
    """Weight of each voter and the bias; without labelled rows the lexicon decides alone."""
    sample = labelled_sample(docs, labels, id_col, text_col, label_col)
    voters = choose_voters(sample)
    place = {v: i for i, v in enumerate(voters)}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fired = [sorted(place[v] for v in voter_names(word_list(t.as_py())) & place.keys())
                     for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(fired, pa.list_(pa.int32())), batch.column("label")],
                                             ["fired", "label"])

    rows = map_batches(sample, run, "fired array<int>, label int").collect()  # at most the sample's bound
    truth = np.array([r["label"] for r in rows], float)
    if len(np.unique(truth)) < 2:
        return {w.encode(): 4.0 for w in LEXICON}, -2.0
    votes = np.zeros((len(rows), len(voters)))
    for i, r in enumerate(rows):
        votes[i, r["fired"]] = 1
    weights = linear_classifier(votes, label_model(votes, truth))
    return {v: float(w) for v, w in zip(voters, weights)}, float(weights[-1])


def score_texts(rows: DataFrame, model: tuple[dict[bytes, float], float]) -> DataFrame:
    """Add ``score`` (0 to 1) to rows that have a ``text`` column."""
    weights, bias = model
    schema = StructType([*rows.schema.fields]).add("score", DoubleType())
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [bias + sum(weights[v] for v in voter_names(word_list(t.as_py())) & weights.keys())
                    for t in batch.column("text")]
            scores = 1 / (1 + np.exp(-np.clip(np.array(sums, float), -700, 700)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=arrow_schema.names)

    return map_batches(rows, run, schema)


def toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``held_out``, ``score`` and ``predicted`` (1 from 0.5 on).

    Null and empty texts fire no voter and get the score of such a text; repeated rows each
    get a row.  ``labels`` has the id and ``toxic`` (0 or 1, others are ignored).
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scored = score_texts(rows, train(docs, labels, id_col, text_col))
    return scored.select(F.col("id").alias(id_col), held_out(F.col("id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that score below 0.5, with all their columns."""
    rows = docs.select(F.col(text_col).alias("text"), F.struct("*").alias("row"))
    return score_texts(rows, train(docs, labels, id_col, text_col)).filter("score < 0.5").select("row.*")
