"""Remove blocks of lines that a document has in common with an earlier one.

Blocks are found through their runs: the shortest runs of neighbouring lines that reach the
size of a block, one from each line on and one up to each line.  Every line of a common block
stands in such a run that the block contains, so a run that an earlier document has, too,
marks lines to delete, wherever it stands in either.  The number of runs grows with the
lines, and no two documents are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from trendline.llm.common import map_batches, text_key
from trendline.session import stored

# A common block is deleted when its lines have at least this many characters.
BLOCK_CHARS = 30
# Odd factor by which the place of a line counts in the key of a run, modulo 2 ** 64.
FACTOR = 0x9E3779B97F4A7C13


def _powers(factor: int, n: int) -> np.ndarray:
    """The powers of a factor from 0 to n, modulo 2 ** 64."""
    return np.append(np.uint64(1), np.multiply.accumulate(np.full(n, factor, np.uint64)))


def line_runs(hashes: np.ndarray, sizes: np.ndarray, n_lines: np.ndarray,
              least: int = BLOCK_CHARS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document number, first line, end and key of each run in documents that lie one after the other.

    Equal keys mean equal lines.
    """
    n = len(sizes)
    place, size = np.arange(n + 1), np.append(0, np.cumsum(sizes, dtype=np.int64))
    end, start = np.searchsorted(size, size + least), np.searchsorted(size, size - least, "right") - 1
    onward, back = end <= n, start >= 0
    start, end = np.divmod(np.unique(np.append(place[onward] * (n + 1) + end[onward],
                                               start[back] * (n + 1) + place[back])), n + 1)
    doc = np.repeat(np.arange(len(n_lines)), n_lines)
    inside = doc[start] == doc[end - 1]
    start, end = start[inside], end[inside]
    total = np.append(np.uint64(0), np.cumsum(hashes.view(np.uint64) * _powers(FACTOR, n)[:n], dtype=np.uint64))
    key = (total[end] - total[start]) * _powers(pow(FACTOR, -1, 2 ** 64), n)[start]
    doc = doc[start]
    first = (np.cumsum(n_lines) - n_lines)[doc]
    return doc, start - first, end - first, key.view(np.int64)


def covered(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The lines in at least one of the runs."""
    return np.flatnonzero(np.cumsum(np.bincount(starts, minlength=ends.max() + 1) - np.bincount(ends)) > 0)


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``n_lines``, ``n_removed`` and the remaining ``text``.

    Deleted are all lines in blocks of ``BLOCK_CHARS`` characters or more, spaces around lines not
    counted, that a document with a smaller id has, too.  Null is the empty text, which has no
    lines.  A document without id keeps its text.  Rows that repeat an id and its text are one
    document.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, "\n"))
    base = docs.select(F.col(id_col).alias("id"), text_key(text).alias("text_key"), lines.alias("lines"))
    hashed = stored(base.filter("id is not null").select(
        F.struct("id", "text_key").alias("doc"), F.transform("lines", lambda x: F.xxhash64(x)).alias("hashes"),
        F.transform("lines", lambda x: F.length(F.trim(x))).alias("sizes")))
    kind = hashed.schema["doc"].dataType.simpleString()

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, sizes = batch.column("hashes"), batch.column("sizes")
            doc, start, end, key = line_runs(hashes.flatten().to_numpy(), sizes.flatten().to_numpy(),
                                             hashes.value_lengths().to_numpy())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(doc)), pa.array(start, pa.int32()), pa.array(end, pa.int32()),
                 pa.array(key)], ["doc", "start", "end", "key"])

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = [covered(starts.values.to_numpy(), ends.values.to_numpy())
                   for starts, ends in zip(batch.column("starts"), batch.column("ends"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(cut, pa.list_(pa.int32()))],
                                             ["doc", "cut"])

    runs = map_batches(hashed, find, f"doc {kind}, start int, end int, key long")
    first = runs.groupBy("key").agg(F.min("doc").alias("owner"), F.max("doc").alias("other")).filter("owner != other")
    shared = (runs.join(first.select("key", "owner"), "key").filter("doc != owner")
              .groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("runs"))
              .select("doc", F.col("runs.start").alias("starts"), F.col("runs.end").alias("ends")))
    cuts = map_batches(shared, mark, f"doc {kind}, cut array<int>").select("doc.id", "doc.text_key", "cut")
    joined = base.join(cuts, ["id", "text_key"], "left")
    kept = F.when(F.col("cut").isNull(), F.col("lines")).otherwise(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("cut")),
        lambda i: F.element_at("lines", i + 1)))
    return joined.select(F.col("id").alias(id_col), F.size("lines").cast("long").alias("n_lines"),
                         F.coalesce(F.size("cut"), F.lit(0)).cast("long").alias("n_removed"),
                         F.array_join(kept, "\n").alias("text"))
