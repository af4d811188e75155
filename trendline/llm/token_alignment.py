"""Align the tokens of two tokenizers over the same texts.

Each text is tokenised whole by a byte-level BPE vocabulary (A) and by a SentencePiece model
(B).  Two tokens that overlap do so in one stretch of bytes, and each stretch ends where a token
of either side does.  So the links of a text are read off at those ends, all at once.

How common a link between two tokens is comes from the whole corpus: documents are packed
into parts, the parts' counts are added up by an ordinary grouping, and each part is given
the totals of the links that it holds.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from trendline.llm.bpe import PIECES, BytePairCodec
from trendline.llm.common import map_batches
from trendline.session import stored

# Texts that a Python worker remembers at most, as some pages are repeated very often, and how many
# characters such a text has at most (about 70 kB with its alignment).  Those not seen of late are
# forgotten first.  Links (distinct ones of each document) in a part.
REMEMBERED, REMEMBERED_CHARS, PART_LINKS = 1_000, 10_000, 1_000_000
NO_TOKENS = (0, 0, 0, "", b"", b"")


class TokenAligner(dict):
    """Tokenises texts both ways and aligns the tokens; as a dict it remembers the alignments of texts."""

    def __init__(self, byte_file: str, piece_file: str):
        import sentencepiece
        import tiktoken

        super().__init__()
        self.earlier: dict[str, tuple[int, int, int, str, bytes, bytes]] = {}
        codec = BytePairCodec(byte_file)
        if any(later <= earlier for earlier, later in zip(codec.joined, codec.joined[1:])):
            raise ValueError(f"{byte_file} does not number its tokens in the order of merging")
        special = set(codec.special.values())
        self.byte_tokens = tiktoken.Encoding("bytes", pat_str=PIECES, special_tokens={}, mergeable_ranks={
            token: i for i, token in codec.bytes_of.items() if i not in special})
        self.piece_tokens = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        pieces = self.piece_tokens
        self.bytes_b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
                        else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(len(pieces))]
        self.length_a = np.array([len(codec.bytes_of.get(i, b"")) for i in range(max(codec.bytes_of) + 1)])
        self.length_b = np.array([len(t) for t in self.bytes_b])
        # Each id as text, followed by what separates it from the next one.
        ids = range(max(len(self.length_a), len(self.length_b)))
        self.written = np.array([[f"{i}{mark}".encode() for i in ids] for mark in ",|;"])

    def __missing__(self, text: str) -> tuple[int, int, int, str, bytes, bytes]:
        if len(self) >= REMEMBERED // 2:  # the other half are earlier ones
            self.earlier = dict(self)
            self.clear()
        found = self[text] = self.earlier.get(text) or self._align(text)
        return found

    def align(self, text: str | None) -> tuple[int, int, int, str, bytes, bytes]:
        """Numbers of A tokens, B tokens and groups; the groups; distinct links and how often each occurs."""
        if not text:
            return NO_TOKENS
        return self[text] if len(text) <= REMEMBERED_CHARS else self._align(text)

    def _align(self, text: str) -> tuple[int, int, int, str, bytes, bytes]:
        spaced = " " + text
        a, b = self.byte_tokens.encode_ordinary(spaced), self.piece_tokens.encode(text)
        whole = spaced.encode()
        if self.byte_tokens.decode_bytes(a) != whole or b"".join(map(self.bytes_b.__getitem__, b)) != whole:
            return NO_TOKENS
        a, b = np.array(a, np.int32), np.array(b, np.int32)
        size_a, size_b = self.length_a[a], self.length_b[b]
        last_a, last_b = np.cumsum(size_a) - 1, np.cumsum(size_b) - 1
        ends_a, ends_b = np.zeros((2, len(whole)), bool)
        ends_a[last_a] = ends_b[last_b] = True
        ends = np.flatnonzero(ends_a | ends_b)
        links = np.repeat(a, size_a)[ends].astype(np.int64) << 32 | np.repeat(b, size_b)[ends]
        pairs, times = np.unique(links, return_counts=True)
        return (len(a), len(b), int(np.count_nonzero(ends_a & ends_b)), self._groups(a, b, ends_b[last_a], ends_a[last_b]),
                pairs.tobytes(), times.astype(np.int32).tobytes())

    def _groups(self, a: np.ndarray, b: np.ndarray, closes_a: np.ndarray, closes_b: np.ndarray) -> str:
        """The groups as text, from both sides' tokens and whether each is the last of its group."""
        written = np.concatenate([self.written[closes_a.astype(int), a], self.written[closes_b * 2, b]])
        group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
        order = np.argsort(np.concatenate([group_a * 2, group_b * 2 + 1]), kind="stable")
        return written[order].tobytes().translate(None, b"\0")[:-1].decode()


@lru_cache(maxsize=1)
def aligner(byte_file: str, piece_file: str) -> TokenAligner:
    """The aligner of two tokenizer files, loaded once per Python process."""
    return TokenAligner(byte_file, piece_file)


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``n_a``, ``n_b``, ``n_groups``, ``groups``, ``pairs`` and ``times``.

    A tokenises a space and the text, B the text, to which it adds that space itself; names of
    special tokens are plain text.  Groups are the stretches between neighbouring ends that both
    share, written as ``a1,a2|b1;a3|b2,b3``.  ``pairs`` holds each distinct link, two tokens whose
    bytes overlap, as a 64-bit integer (A's id in the upper half), ``times`` how often it occurs
    (32 bits), both little-endian.

    Texts that are null, empty or that one of the tokenizers does not reproduce byte by byte have
    no tokens: all numbers are 0 and the rest is empty.  Repeated rows each get a row.  Both
    files must be readable by every executor.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_file, piece_file)
        for batch in batches:
            for part in (batch.slice(i, 100) for i in range(0, batch.num_rows, 100)):
                found = zip(*(both.align(text.as_py()) for text in part.column("text")))
                types = pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary()
                yield pa.RecordBatch.from_arrays([part.column("id"), *map(pa.array, found, types)],
                                                 ["id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"])

    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, run, f"id {kind}, n_a long, n_b long, n_groups long, groups string, pairs binary, "
                                  "times binary").withColumnRenamed("id", id_col)


def _pack(aligned: DataFrame) -> DataFrame:
    """Documents in parts, each with its distinct links (``pair``) and the number of documents that have one."""
    others = [c for c in aligned.columns if c not in ("pairs", "times")]
    rows = aligned.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), "pairs", "times")
    kind = rows.schema["row"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def part() -> pa.RecordBatch:
            known, place, held = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
            number = int.from_bytes(os.urandom(8), "little", signed=True)
            return pa.RecordBatch.from_arrays([
                pa.array([number]), pa.ListArray.from_arrays([0, len(pairs)], pa.concat_arrays(held_rows)),
                pa.array([[len(p) for p in pairs]], pa.list_(pa.int32())), pa.array([place.astype(np.int32).tobytes()]),
                pa.array([b"".join(times)]), pa.array([known], pa.list_(pa.int64())),
                pa.array([held], pa.list_(pa.int64()))], ["part", "rows", "sizes", "place", "times", "pairs", "held"])

        held_rows, pairs, times, size = [], [], [], 0
        for batch in batches:
            # Copied, as a slice would keep the links of the whole batch in memory until its part is full.
            rows_of_batch = batch.column("row").take(pa.array(range(batch.num_rows)))
            for i in range(batch.num_rows):
                held_rows.append(rows_of_batch.slice(i, 1))
                pairs.append(np.frombuffer(batch.column("pairs")[i].as_py(), np.int64))
                times.append(batch.column("times")[i].as_py())
                size += len(pairs[-1])
                if size >= PART_LINKS:
                    yield part()
                    held_rows, pairs, times, size = [], [], [], 0
        if pairs:
            yield part()

    return map_batches(rows, run, f"part long, rows array<{kind}>, sizes array<int>, place binary, times binary, "
                                  "pairs array<long>, held array<long>")


def rate_links(aligned: DataFrame) -> DataFrame:
    """How usual each document's links are, measured on all documents.

    ``aligned`` has the columns ``pairs`` and ``times`` of :func:`align_tokens`; its others are
    kept.  A link's count is the number of rows that hold it.  Adds ``n_links``, ``n_best`` (links
    that no other of the same A token has a higher count than) and ``count_sum`` (counts added up
    over all links), 0 for documents without links.
    """
    # Stored, as the numbers of the parts must not change when a lost executor's work is redone.
    parts = stored(_pack(aligned))
    listed = parts.select("part", F.inline(F.arrays_zip("pairs", "held")).alias("pair", "held"))
    # A token has at most as many partners as the other vocabulary has tokens.
    same_token = Window.partitionBy(F.shiftright("pair", 32))
    totals = (listed.groupBy("pair").agg(F.sum("held").alias("total"))
              .withColumn("best", F.col("total") == F.max("total").over(same_token)))
    found = (listed.select("part", "pair").join(totals, "pair").groupBy("part")
             .agg(F.collect_list(F.struct("pair", "total", "best")).alias("found")))
    row_type = parts.schema["rows"].dataType.elementType
    schema = row_type.add("n_links", "long").add("n_best", "long").add("count_sum", "long")
    names = to_arrow_schema(schema).names

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part = {name: batch.column(name).slice(i, 1) for name in batch.schema.names}
                rows, sizes = part["rows"].flatten(), part["sizes"].flatten().to_numpy()
                pair, total, best = (np.asarray(x) for x in part["found"].flatten().flatten()) \
                    if part["found"].null_count == 0 else (np.zeros(0, np.int64),) * 3
                order = np.argsort(pair)
                place = np.frombuffer(part["place"][0].as_py(), np.int32)
                times = np.frombuffer(part["times"][0].as_py(), np.int32).astype(np.int64)
                ends = np.cumsum(sizes, dtype=np.int64)
                sums = [np.append(0, np.cumsum(times * value))[[ends, ends - sizes]]
                        for value in (1, best[order][place].astype(np.int64), total[order][place])]
                yield pa.RecordBatch.from_arrays([*rows.flatten(), *(pa.array(s[0] - s[1]) for s in sums)], names)

    return map_batches(parts.drop("pairs", "held").join(found, "part", "left"), run, schema)
