"""Join documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Chosen-path join: every set picks some of its shingles by a shared random order, and sets
that picked the same one meet and are compared.  So many shingles are picked that a pair at
the threshold meets with the target recall.  Sets that picked a very common shingle are dealt
into blocks, and every block is compared with every other, each pair of blocks on its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import blake2b
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendline.llm.common import map_batches
from trendline.llm.shingles import mixed, shingle_sets
from trendline.operators.components import connected_components
from trendline.session import stored

SHINGLE, SIMILAR, RECALL = 5, 0.8, 0.998
# About how many sets of one path a task holds for each of two blocks, and how many it compares at once.
BLOCK, AT_ONCE = 2_000, 400


def picked(tokens: np.ndarray, mean: float) -> np.ndarray:
    """The paths of a set: each shingle is picked with probability ``mean / size``.

    The order of picking is the same for all sets, so that similar sets pick the same.
    """
    order = mixed(tokens.astype(np.uint64))
    return order[(order >> np.uint64(11)).astype(float) * len(tokens) < mean * 2.0 ** 53].view(np.int64)


def shingle_rows(docs: DataFrame, id_col: str, text_col: str, mean: float | None = None) -> DataFrame:
    """``id``, two fingerprints ``m1, m2`` of the shingle set (null without words), and the set.

    The set is ``tokens``, or only the ``paths`` it picks when ``mean`` is given.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    last, kind = ("tokens array<int>", pa.int32()) if mean is None else ("paths array<long>", pa.int64())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column("text").to_pylist(), SHINGLE)
            marks = [np.frombuffer(blake2b(s.tobytes(), digest_size=16).digest(), np.int64) if len(s) else
                     (None, None) for s in sets]
            kept = sets if mean is None else [picked(s, mean) for s in sets]
            ends = np.cumsum([0] + [len(k) for k in kept]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array([a for a, _ in marks], pa.int64()),
                pa.array([b for _, b in marks], pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(kept), kind))],
                ["id", "m1", "m2", last.split()[0]])

    return map_batches(rows, run, f"id {rows.schema['id'].dataType.simpleString()}, m1 long, m2 long, {last}")


def common_numbers(left: list[np.ndarray], right: list[np.ndarray] | None = None) -> np.ndarray:
    """Matrix: how many numbers each left set has in common with each right one, or with each left one."""
    sets, first = (left, 0) if right is None else (left + right, len(left))
    n = len(sets)
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    place = np.cumsum(shared) - 1
    row, column = np.repeat(np.arange(n), [len(s) for s in sets])[shared[column]], place[column[shared[column]]]
    common = np.zeros((len(left), n - first), np.float32)
    width = min(int(shared.sum()), max(1, 4_000_000 // n)) or 1
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, (start, start + width))
        block = np.zeros((n, width), np.float32)
        block[row[a:b], column[a:b] - start] = 1
        common += block[:len(left)] @ block[first:].T
    return common


def _linked(found: np.ndarray) -> np.ndarray:
    """For each row of a similarity matrix, the first row it is connected to."""
    root = np.full(len(found), -1)
    for i in range(len(found)):
        if root[i] < 0:
            root[i], todo = i, [i]
            while todo:
                new = np.flatnonzero(found[todo.pop()] & (root < 0))
                root[new] = i
                todo += new.tolist()
    return root


def new_links(sets: list[np.ndarray], path: int, split: int | None, mean: float, threshold: float) -> np.ndarray:
    """Square matrix: which sets that picked ``path`` are similar and did not meet on a smaller path.

    ``sets`` are sorted, distinct numbers.  With ``split``, only sets before that place are
    compared with those from there on.
    """
    sizes = np.array([len(s) for s in sets])
    found = np.zeros((len(sets), len(sets)), bool)

    @cache
    def smaller_paths(i: int) -> np.ndarray:
        paths = picked(sets[i], mean)
        return paths[paths < path]

    def parts(start: int, stop: int) -> list[np.ndarray]:
        by_size = start + np.argsort(sizes[start:stop], kind="stable")
        return [by_size[i:i + AT_ONCE] for i in range(0, len(by_size), AT_ONCE)]

    lower = parts(0, len(sets) if split is None else split)
    upper = lower if split is None else parts(split, len(sets))
    for k, a in enumerate(lower):
        for b in upper[k:] if split is None else upper:
            if min(sizes[a[-1]], sizes[b[-1]]) < threshold * max(sizes[a[0]], sizes[b[0]]) - 1e-4:
                continue  # all sets of one part are too small for the other
            same = a is b
            common = common_numbers([sets[i] for i in a], None if same else [sets[i] for i in b])
            near = common >= threshold * (sizes[a][:, None] + sizes[b][None, :] - common) - 1e-4
            if same:
                np.fill_diagonal(near, False)
            if near.any():
                near &= common_numbers([smaller_paths(i) for i in a],
                                       None if same else [smaller_paths(i) for i in b]) == 0
                found[np.ix_(a, b)] = near
                found[np.ix_(b, a)] = near.T
    return found


def compare_buckets(rows: DataFrame, mean: float, threshold: float) -> DataFrame:
    """``node, root, links`` for the members of every bucket that are similar to others.

    ``rows`` has ``bucket, path, side, node, tokens``.  Members of side 0 are compared with each
    other, those of side 1 with those of side 2.  ``root`` stands for the members a node is
    connected to; ``links`` counts the similar ones that it did not meet on a smaller path, so
    that over all buckets each similar pair counts once.
    """
    node_type = rows.schema["node"].dataType.simpleString()
    schema = f"node {node_type}, root {node_type}, links long"
    kinds = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compared(path: int, members: list[tuple]) -> Iterator[tuple]:
            # A node that is there twice, as its document row is repeated, counts once.
            members = sorted({(side, node): tokens for side, node, tokens in members}.items(), key=lambda m: m[0])
            split = sum(side < 2 for (side, _), _ in members) if members[-1][0][0] else None
            found = new_links([tokens for _, tokens in members], path, split, mean, threshold)
            if found.any():
                links, root = found.sum(1).tolist(), _linked(found)
                yield from ((node, members[root[i]][0][1], links[i])
                            for i, ((_, node), _) in enumerate(members) if links[i])

        def buckets() -> Iterator[tuple]:
            current, members = None, []
            for batch in batches:
                column = batch.column("tokens")
                ends, flat = column.offsets.to_numpy(), column.values.to_numpy()
                keys = zip(*(batch.column(c).to_pylist() for c in ("bucket", "path", "side", "node")))
                for i, (bucket, path, side, node) in enumerate(keys):
                    if (bucket, path) != current:
                        yield from compared(current[1], members) if members else ()
                        current, members = (bucket, path), []
                    members.append((side, node, flat[ends[i]:ends[i + 1]].copy()))
            yield from compared(current[1], members) if members else ()

        found = buckets()
        while part := list(islice(found, 5_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), kinds)], schema=kinds)

    together = (rows.select("bucket", "path", "side", "node", "tokens")
                .repartition("bucket").sortWithinPartitions("bucket", "path"))
    return map_batches(together, run, schema)


def similar_pairs(paths: DataFrame, sets: DataFrame, mean: float, threshold: float = SIMILAR) -> DataFrame:
    """``node, root, links`` rows as in :func:`compare_buckets`, from all pairs of sets that share a path.

    ``paths`` has the ``path``s that every ``node`` picked with ``mean``, and ``sets`` the ``tokens`` of each.
    """
    members = paths.groupBy("path").agg(F.count("*").alias("members")).filter("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK)
    rows = (stored(paths.join(members, "path")).join(sets, "node")
            .withColumn("block", F.pmod(F.xxhash64("node", "path"), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))))
    side = F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1).otherwise(2)
    bucket = F.xxhash64("path", F.least("block", "other"), F.greatest("block", "other"))
    return stored(compare_buckets(rows.withColumn("side", side).withColumn("bucket", bucket), mean, threshold))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = SIMILAR, recall: float = RECALL) -> DataFrame:
    """One row per document: the id, ``class_id``, ``n_links`` and ``n_copies``.

    ``class_id`` is the smallest id of all documents connected by similar pairs, ``n_copies``
    the number of documents with the same shingles (itself included) and ``n_links`` the
    number of other shingle sets found similar to its own.  A text without words is similar
    to nothing; a document without id has no class and no links.
    """
    # Similar sets have at least ``threshold`` of the larger one in common.
    mean = -math.log(1 - recall) / threshold
    marks = stored(shingle_rows(docs, id_col, text_col, mean))
    groups = stored(marks.filter("m1 is not null and id is not null").groupBy("m1", "m2")
                    .agg(F.min("id").alias("node"), F.count("*").alias("n_copies")))
    chosen = groups.select(F.col("node").alias("id"), "m1", "m2")
    paths = (marks.join(chosen, ["id", "m1", "m2"], "left_semi")
             .select(F.col("id").alias("node"), F.explode("paths").alias("path")).distinct())
    sets = (shingle_rows(docs, id_col, text_col).join(chosen, ["id", "m1", "m2"], "left_semi")
            .select(F.col("id").alias("node"), "tokens"))
    found = similar_pairs(paths, sets, mean, threshold)
    classes = connected_components(found.select("node", "root"))
    links = found.groupBy("node").agg(F.sum("links").alias("n_links"))
    known = groups.join(classes, "node", "left").join(links, "node", "left")
    return marks.join(known, ["m1", "m2"], "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "node", "id")).alias("class_id"),
        F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("id").isNull(), 1).otherwise(F.coalesce("n_copies", F.lit(1))).cast("long").alias("n_copies"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with the smallest id of their class, with all their columns.

    Documents without an id stay, as do all rows that repeat the smallest id.
    """
    dropped = near_duplicates(docs, id_col, text_col).filter(F.col(id_col) != F.col("class_id")).select(id_col)
    rows = docs.select(F.col(id_col).alias("id"), F.struct("*").alias("row"))
    return rows.join(dropped.select(F.col(id_col).alias("id")).distinct(), "id", "left_anti").select("row.*")
