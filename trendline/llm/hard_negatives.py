"""Mine hard negatives: rows of another label that score almost as high as a positive.

Vectors are rotated at random and kept as one sign bit a dimension, next to their alignment
(the part of the vector along its code) and the length of the residual.  An anchor, cut to a
few bits a dimension, is compared with a code by counting bits.  What neither holds is bounded
by the Cauchy-Schwarz inequality, so each estimate comes with an interval that surely holds the
score.  Only rows whose interval reaches the scores looked for are scored, in whole numbers.

Rows are dealt into groups, and all anchors pass every group in a stream; a task holds one
group of rows and one anchor at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from trendline.llm.common import map_batches
from trendline.session import stored

# Bits a dimension of an anchor, and the fewest and most rows of a group.
ANCHOR_BITS, LEAST_ROWS, MOST_ROWS = 6, 4096, 1 << 19
# Share of the rows from which it is cheaper to score all than to pick some out.
DENSE = 0.25


@lru_cache(maxsize=1)
def rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every process."""
    return np.linalg.qr(np.random.default_rng(7).standard_normal((size, size)))[0]


def whole(vectors: np.ndarray) -> np.ndarray:
    """Whole-number components: 256 times the value, rounded down."""
    return np.floor(256 * vectors.astype(np.float64))


class Codes:
    """One-bit codes of the rows of a group, with what is needed to bound and to give scores."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], whole(vectors)[order]
        size = self.vectors.shape[1]
        turned = self.vectors @ rotation(size)
        self.bits = _words(turned >= 0)
        self.ones = np.bitwise_count(self.bits).sum(1, dtype=np.int64)
        self.aligned = np.abs(turned).sum(1) / math.sqrt(size)
        squares = (self.vectors ** 2).sum(1)
        self.residual = np.sqrt(np.maximum(squares - self.aligned ** 2, 0))
        self.norm = np.sqrt(squares)
        # Sums below 2^53 are exact in floating point; beyond, 64-bit integers are slower.
        self.largest = np.abs(self.vectors).max(initial=0)

    def bounds(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of each row."""
        size = len(anchor)
        turned, norm = anchor @ rotation(size), math.sqrt((anchor ** 2).sum())
        low = turned.min()
        step = (turned.max() - low) / (2 ** ANCHOR_BITS - 1) or 1.0
        level = np.rint((turned - low) / step).astype(np.int64)
        # The sum of levels where the code is positive, plane by plane of their bits.
        positive = np.zeros(len(self.ids), np.int64)
        for bit in range(ANCHOR_BITS):
            plane = _words((level[None] >> bit & 1).astype(bool))
            positive += np.bitwise_count(self.bits & plane).sum(1, dtype=np.int64) << bit
        along = (low * (2 * self.ones - size) + step * (2 * positive - level.sum())) / math.sqrt(size)
        off = math.sqrt(((turned - low - step * level) ** 2).sum())  # at most this is lost by cutting
        nearest = np.maximum(np.abs(along) - off, 0)
        slack = self.aligned * off + self.residual * np.sqrt(np.maximum(norm ** 2 - nearest ** 2, 0))
        slack += 1e-9 * norm * self.norm + 1e-6  # rounding
        return self.aligned * along - slack, self.aligned * along + slack

    def scores(self, anchor: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the chosen rows and their whole-number scores."""
        at = np.flatnonzero(chosen)
        exact = self.largest * np.abs(anchor).max(initial=0) * len(anchor) < 2 ** 53
        rows, anchor = (self.vectors, anchor) if exact else (self.vectors.astype(np.int64), anchor.astype(np.int64))
        values = (rows @ anchor)[at] if len(at) > DENSE * len(chosen) else rows[at] @ anchor
        return at, values.astype(np.int64)


def _words(signs: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    packed = np.packbits(signs, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def _first(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties by smaller id; ids are in order."""
    if len(scores) > 4 * count:
        least = np.partition(scores, len(scores) - count)[len(scores) - count]
        above, ties = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        place = np.sort(np.concatenate([above, ties[:count - len(above)]]))
    else:
        place = np.arange(len(scores))
    return place[np.argsort(-scores[place], kind="stable")][:count]


def nearest_positives(rows: Codes, anchor_id: int, label: int, anchor: np.ndarray, count: int) -> Iterator[tuple]:
    """The best other rows of the anchor's label: ``(id, score)``."""
    low, high = rows.bounds(anchor)
    able = (rows.labels == label) & (rows.ids != anchor_id)
    if able.sum() > count:  # as many rows as are wanted surely score this much
        able &= high >= np.partition(low[able], -count)[-count]
    at, scores = rows.scores(anchor, able)
    for i in _first(rows.ids[at], scores, count):
        yield int(rows.ids[at[i]]), int(scores[i])


def nearest_negatives(rows: Codes, label: int, anchor: np.ndarray, positives: list[tuple[int, int]], count: int,
                      percent: int) -> Iterator[tuple]:
    """For each positive, the best rows of other labels within reach of it: ``(positive, its score, id, score)``."""
    wanted = [(p, s) for p, s in positives if percent * s <= 100 * s]  # a negative score has none within reach
    if not wanted:
        return
    low, high = rows.bounds(anchor)
    least, most = min(s for _, s in wanted), max(s for _, s in wanted)
    at, scores = rows.scores(anchor, (rows.labels != label) & (high >= least * percent / 100 - 1) & (low <= most + 1))
    for positive, score in wanted:
        reach = np.flatnonzero((scores <= score) & (scores >= -(-percent * score // 100)))
        for i in _first(rows.ids[at[reach]], scores[reach], count):
            yield positive, score, int(rows.ids[at[reach[i]]]), int(scores[reach[i]])


def _past_all_groups(rows: DataFrame, anchors: DataFrame, groups: int, find, schema: str, names: list[str]) -> DataFrame:
    """Let every anchor pass every group of rows; ``find(codes, anchor)`` gives tuples of ``names``."""
    dealt = rows.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups))).withColumn(
        "positives", F.lit(None).cast(anchors.schema["positives"].dataType)).withColumn("asks", F.lit(False))
    asking = anchors.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    both = dealt.unionByName(asking.withColumn("asks", F.lit(True)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def stretches() -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
            for batch in batches:
                keys = list(zip(batch.column("group").to_pylist(), batch.column("asks").to_pylist()))
                at = 0
                for key, same in groupby(keys):
                    size = len(list(same))
                    yield key, batch.slice(at, size)
                    at += size

        types, codes, held = [pa.int64()] * len(names), None, None
        for (group, asks), found in groupby(stretches(), lambda x: x[0]):
            parts = (part for _, part in found)
            if not asks:
                codes, held = Codes(*(np.concatenate(x) for x in zip(*map(_arrays, parts)))), group
                continue
            for part in parts if held == group else ():
                out = [(anchor_id, *row) for anchor_id, label, vector, positives in
                       zip(*_arrays(part), part.column("positives").to_pylist())
                       for row in find(codes, int(anchor_id), int(label), whole(vector), positives)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * len(names), types)], names)

    # A group's rows come before the anchors that ask it.
    return map_batches(both.repartition(groups, "group").sortWithinPartitions("group", "asks"), run, schema)


def _arrays(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors (one row each)."""
    vectors = part.column("vector").flatten().to_numpy(zero_copy_only=False)
    return (part.column("id").to_numpy(), part.column("label").to_numpy(),
            vectors.reshape(part.num_rows, len(vectors) // max(1, part.num_rows)))


def hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """For each anchor and each of its positives, the best negatives: ``anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score``.

    ``anchors`` says which rows are anchors.  Components become whole numbers, 256 times the
    value rounded down, and a score is the inner product with the anchor; it must fit 64 bits.
    An anchor's positives are its best other rows of the same label.  A negative has another
    label and scores at most as high as the positive, and at least ``percent`` percent of that.
    Higher scores come first, ties by smaller id.

    Rows without id or label, or with a vector that is null or has a null or non-finite
    component, take no part.  Shorter vectors count as filled up with zeros.  Rows that repeat an
    id each take part as others' positives and negatives, but only one of them is an anchor.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x.cast("double"))
                      & (F.abs(x.cast("double")) != float("inf")))
    rows = vectors.withColumn("is_anchor", F.coalesce(anchors, F.lit(False))).filter(
        F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).alias("vector"), "is_anchor")
    extent = rows.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("most"),
                      F.min(F.size("vector")).alias("least")).first()
    if extent["most"] != extent["least"]:
        kind = rows.schema["vector"].dataType.elementType
        rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(
            F.lit(0).cast(kind), F.lit(extent["most"]) - F.size("vector"))))
    # More groups mean more copies of the anchors, fewer mean fewer tasks.
    groups = max(1, -(-extent["rows"] // min(MOST_ROWS, max(LEAST_ROWS, extent["rows"] // 256))))
    asking = rows.filter("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select(
        "id", "r.label", "r.vector")
    rows = rows.drop("is_anchor")

    near = _past_all_groups(
        rows, asking.withColumn("positives", F.lit(None).cast("array<struct<id: long, score: long>>")), groups,
        lambda codes, anchor_id, label, vector, _: nearest_positives(codes, anchor_id, label, vector, positives),
        "anchor_id long, positive_id long, score long", ["anchor_id", "positive_id", "score"])
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    chosen = (near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= positives)
              .groupBy(F.col("anchor_id").alias("id"))
              .agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), "score")).alias("positives")))

    found = _past_all_groups(
        rows, stored(asking.join(chosen, "id")), groups,
        lambda codes, _, label, vector, known: nearest_negatives(
            codes, label, vector, [(p["id"], p["score"]) for p in known], negatives, percent),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
        ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
