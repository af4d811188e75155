"""Byte-level BPE encoding and decoding of whole texts, split at forced boundaries.

Two neighbouring bytes that no vocabulary token holds side by side can never be merged,
so a piece of text may be cut between them.  The short fragments left are encoded on
their own, remembered, and their token ids concatenated; a very long piece without such
a cut is merged through a heap, in time close to its length.
"""

from __future__ import annotations

import heapq
import json
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from trendline.llm.common import map_batches

# How byte-level BPE vocabularies pre-split text before merging.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# The same split, several times as fast, for texts of ASCII and Latin letters only.
LATIN = re.compile(r"[\x00-\x7F\xC0-\xD6\xD8-\xF6\xF8-\u024F]*")
LATIN_PIECES = (r"'(?:[stmd]|re|ve|ll)| ?[A-Za-z\x80-\u024F]+| ?[0-9]+"
                r"| ?[^\t-\r A-Za-z0-9\x80-\u024F]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
# Encoded pieces remembered by each Python worker (about 200 bytes each), and the text
# length from which pieces are streamed instead of listed.
REMEMBERED, LONG_TEXT = 500_000, 2_000_000


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files, to the byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairCodec(dict):
    """Encodes and decodes texts; as a dict it remembers piece -> ids (little-endian uint32)."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, pre = spec["model"], spec["pre_tokenizer"] or {}
        added = spec.get("added_tokens") or []
        if (model["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space")
                or spec.get("normalizer") or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        to_byte = _byte_characters()
        vocab = model["vocab"]
        self.pieces, self.latin_pieces = regex.compile(PIECES), re.compile(LATIN_PIECES)
        self.bytes_of = {i: bytes(to_byte[c] for c in token) for token, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in added}
        self.bytes_of.update({i: t.encode() for t, i in self.special.items()})
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) \
            if self.special else None
        self.id_of_byte = [vocab[c] for c, _ in sorted(to_byte.items(), key=lambda x: x[1])]
        # Pair of ids -> its place in the order of joins; joined[place] is the id it gives.
        self.merges, self.joined = {}, []
        for place, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[left], vocab[right]] = place
            self.joined.append(vocab[left + right])
        self.joinable = {pair for token in self.bytes_of.values() for pair in zip(token, token[1:])}

    def fragments(self, piece: bytes) -> list[bytes]:
        """Cut a piece between bytes that stand side by side in no token."""
        joinable = self.joinable
        cuts = [i for i, pair in enumerate(zip(piece, piece[1:]), 1) if pair not in joinable]
        return [piece[a:b] for a, b in zip([0, *cuts], [*cuts, len(piece)])] if cuts else [piece]

    def merge(self, fragment: bytes) -> list[int]:
        """Token ids of a fragment: always join the pair that the vocabulary ranks first."""
        ids = [self.id_of_byte[b] for b in fragment]
        if len(ids) > 64:
            return self._merge_long(ids)
        find, never = self.merges.get, len(self.joined)
        places = [find(pair, never) for pair in zip(ids, ids[1:])]
        while places and (first := min(places)) < never:
            i = places.index(first)
            ids[i:i + 2] = [self.joined[first]]
            del places[i]
            if i:
                places[i - 1] = find((ids[i - 1], ids[i]), never)
            if i < len(places):
                places[i] = find((ids[i], ids[i + 1]), never)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same joins for a long fragment, over linked positions and a heap of pairs."""
        find, end = self.merges.get, len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(place, i, *pair) for i, pair in enumerate(zip(ids, ids[1:]))
                if (place := find(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            place, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= end or ids[j] != right:
                continue
            ids[i], ids[j] = self.joined[place], -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
            for a, b in ((before[i], i), (i, k)):
                if a >= 0 and b < end and (place := find((ids[a], ids[b]))) is not None:
                    heapq.heappush(heap, (place, a, ids[a], ids[b]))
        return [i for i in ids if i >= 0]

    def __missing__(self, piece: str) -> bytes:
        ids = [i for part in self.fragments(piece.encode()) for i in self.merge(part)]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= 64 and len(self) < REMEMBERED:
            self[piece] = packed
        return packed

    def _plain(self, text: str) -> bytes:
        pieces = self.latin_pieces if LATIN.fullmatch(text) else self.pieces
        if len(text) < LONG_TEXT:
            return b"".join(map(self.__getitem__, pieces.findall(text)))
        found = (m.group() for m in pieces.finditer(text))
        return b"".join(iter(lambda: b"".join(map(self.__getitem__, islice(found, 100_000))), b""))

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if not self.specials or not self.specials.search(text):
            return self._plain(text)
        out, at = [], 0
        for m in self.specials.finditer(text):
            out += [self._plain(text[at:m.start()]), self.special[m.group()].to_bytes(4, "little")]
            at = m.end()
        return b"".join([*out, self._plain(text[at:])])

    def decode(self, ids: bytes) -> str:
        """The text of packed token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def codec(path: str) -> BytePairCodec:
    """The codec of a tokenizer file, loaded once per Python process."""
    return BytePairCodec(path)


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``n_tokens``, ``ids`` and ``decoded``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers, ``decoded`` the
    text they decode to.  ``tokenizer_file`` must be readable by every executor.  A null or
    empty text has no tokens and decodes to the empty text; repeated rows each get a row.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, ids binary, decoded string"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(tokenizer_file)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = [bpe.encode(text.as_py()) for text in part.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.string())],
                    ["id", "ids", "decoded"])

    return map_batches(rows, run, schema).select(
        F.col("id").alias(id_col), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")
