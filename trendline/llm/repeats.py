"""Remove passages of 50 bytes or more that an earlier document already has.

Texts are cut into overlapping segments at content-defined places, so that equal 50-byte
strings always fall into segments of the same bucket, wherever they stand.  Each bucket is
indexed by a run-length compressed Burrows-Wheeler transform that is sampled where
intervals of equal 50-byte strings end.  Streaming the segments through it tells for each
of their strings which document has it first.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from trendline.llm.common import map_batches
from trendline.llm.shingles import mixed, powers
from trendline.session import stored

MATCH = 50
# Length of the strings whose smallest hash within a match decides on its bucket.
KEY = 32
# Strings that start in one segment, bytes of text cut up at once, and bytes of text a part and a bucket.
STARTS, SLICE_BYTES, PART_BYTES, BUCKET_BYTES = 64, 1 << 16, 8 << 20, 32 << 20
# Bytes of segments that are indexed at once; only segments of the same key can share a match.
INDEX_BYTES = 2 << 20
BASE = 0x9E3779B97F4A7C15
FIELDS = {"key": np.int64, "mark": np.int64, "doc": np.int64, "start": np.int64, "length": np.int32}


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _window_keys(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the smallest hash within a match changes, and its value from there on."""
    first, key = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for at in range(0, len(text) - MATCH + 1, SLICE_BYTES):
        part = text[at:at + SLICE_BYTES + MATCH - 1]
        eight = np.empty(len(part) - 7, np.uint64)  # the eight bytes from each place on, as one number
        for i in range(8):
            eight[i::8] = np.frombuffer(part, "<u8", (len(part) - i) // 8, i)
        hashes = np.zeros(len(part) - KEY + 1, np.uint64)
        for i, factor in enumerate(powers(BASE, KEY // 8 + 1)[1:]):
            hashes += eight[8 * i:8 * i + len(hashes)] * factor
        least = _smallest(mixed(hashes), MATCH - KEY + 1)
        new = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        first.append(new + at)
        key.append(least[new])
    return np.concatenate(first), np.concatenate(key)


def segments(text: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
    """Segments of texts that stand one after the other: ``key`` (equal for equal matches),
    ``row`` (number of the text), ``start, length``."""
    first, key = _window_keys(text)
    begin = np.cumsum(sizes, dtype=np.int64) - sizes
    start = np.sort(np.concatenate([first, begin[sizes >= MATCH]]))
    start = start[np.diff(start, prepend=-1) > 0]
    key = mixed(key[np.searchsorted(first, start, "right") - 1])
    row = np.searchsorted(begin, start, "right") - 1
    runs = np.minimum(np.append(start[1:], len(text)), (begin + sizes)[row] - MATCH + 1) - start
    whole = runs > 0  # others would reach into the next text
    start, key, row, runs = start[whole], key[whole], row[whole], runs[whole]
    # Repetitive text can have one key for long; such runs are cut.
    pieces = -(-runs // STARTS)
    within = (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STARTS
    return {"key": np.repeat(key, pieces), "row": np.repeat(row, pieces), "start": np.repeat(start, pieces) + within,
            "length": (np.minimum(np.repeat(runs, pieces) - within, STARTS) + MATCH - 1).astype(np.int32)}


def _blocks(length: np.ndarray, size: int = 1 << 19) -> Iterator[slice]:
    """Neighbouring rows of about ``size`` bytes, so that eight-byte temporaries stay small."""
    block = np.cumsum(length, dtype=np.int64) // size
    edges = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1], [True]])) if len(length) else []
    yield from map(slice, edges, edges[1:])


def fingerprints(text: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each of the strings that stand one after the other in ``text``."""
    factors, ends = powers(BASE, int(length.max(initial=0))), np.cumsum(length, dtype=np.int64)
    out = np.zeros(len(length), np.uint64)
    for rows in _blocks(length):
        begins = ends[rows] - length[rows]
        within = np.arange(begins[0], ends[rows][-1]) - np.repeat(begins, length[rows])
        terms = (text[begins[0]:ends[rows][-1]].astype(np.uint64) + np.uint64(1)) * factors[within]
        out[rows] = np.add.reduceat(terms, begins - begins[0])
    return mixed(out)


def gather(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The values of all ranges, one after the other."""
    out, at = np.empty(int(length.sum()), data.dtype), 0
    for rows in _blocks(length):
        begin = np.cumsum(length[rows], dtype=np.int64) - length[rows]
        found = data[np.repeat(start[rows] - begin, length[rows]) + np.arange(int(length[rows].sum()))]
        out[at:at + len(found)] = found
        at += len(found)
    return out


def first_holders(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Number of each row's segment text, and which rows stand in the first document that has it."""
    order = np.lexsort((rows["doc"], rows["length"], rows["mark"], rows["key"]))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for name in ("length", "mark", "key"):
        values = rows[name][order]
        new[1:] |= values[1:] != values[:-1]
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    return number, rows["doc"] == rows["doc"][order][new][number]


class RunIndex:
    """Run-length compressed Burrows-Wheeler transform of distinct segments."""

    def __init__(self, text: np.ndarray, length: np.ndarray, doc: np.ndarray):
        count = len(length)
        ends = np.cumsum(length + 1, dtype=np.int64) - 1
        symbols = np.zeros(int(ends[-1]) + 1, np.int64)
        inside = np.ones(len(symbols), bool)
        inside[ends] = False
        # Every segment ends in a symbol of its own, smaller than all bytes.
        symbols[ends], symbols[inside] = np.arange(count), text.astype(np.int64) + count
        rank, known, matched = symbols, 1, None
        while known <= length.max():
            step = known if known * 2 <= MATCH or known >= MATCH else MATCH - known
            after = np.concatenate([rank[step:], np.zeros(step, np.int64)])
            _, rank = np.unique(rank * (int(rank.max()) + 1) + after, return_inverse=True)
            known += step
            if known == MATCH:
                matched = rank
        order = np.empty(len(rank), np.int64)
        order[rank] = np.arange(len(rank))
        before = np.where(symbols[order - 1] < count, -1, symbols[order - 1] - count)
        self.run_start = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
        run_symbol = before[self.run_start]
        run_length = np.diff(np.append(self.run_start, len(before)))
        # Where the first row of each run goes when its symbol is put in front.
        by_symbol = np.argsort(run_symbol, kind="stable")
        self.run_goes_to = np.empty(len(run_length), np.int64)
        self.run_goes_to[by_symbol] = np.cumsum(run_length[by_symbol]) - run_length[by_symbol]
        # Samples: the first document at the end of each interval of rows that share a match.
        shared = matched[order]
        interval = np.flatnonzero(np.concatenate([[True], shared[1:] != shared[:-1]]))
        self.interval_end = np.append(interval[1:], len(order))
        self.first_doc = np.minimum.reduceat(np.repeat(doc, length + 1)[order], interval)

    def stream(self, length: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Read all segments backwards; for each start of a match: segments, start, first document."""
        segment, row = np.arange(len(length)), np.arange(len(length))
        for read in range(1, int(length.max()) + 1):
            on = length[segment] >= read
            segment, row = segment[on], row[on]
            run = np.searchsorted(self.run_start, row, "right") - 1
            row = self.run_goes_to[run] + row - self.run_start[run]
            if read >= MATCH:
                yield segment, length[segment] - read, self.first_doc[np.searchsorted(self.interval_end, row, "right")]


def repeated_ranges(rows: dict[str, np.ndarray], text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row numbers, and begin and end within its document, of all bytes that an earlier document has.

    ``text`` holds the segments' bytes one after the other.
    """
    number, first = first_holders(rows)
    late = np.flatnonzero(~first)
    yield late, rows["start"][late], rows["start"][late] + rows["length"][late]
    holder = np.full(int(number.max(initial=-1)) + 1, np.iinfo(np.int64).max)
    np.minimum.at(holder, number, rows["doc"])
    # One row for each distinct text.  It can only share a match with another of its key, and
    # this matters only where different documents had the two first.
    one = np.unique(number, return_index=True)[1]
    one = one[np.argsort(rows["key"][one], kind="stable")]
    key, doc = rows["key"][one], holder[number[one]]
    begin = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[:len(key)])
    if not len(begin):
        return
    several = np.minimum.reduceat(doc, begin) != np.maximum.reduceat(doc, begin)
    chosen = one[np.repeat(several, np.diff(np.append(begin, len(key))))]
    if not len(chosen):
        return
    length = rows["length"][chosen].astype(np.int64)
    offset = np.cumsum(rows["length"], dtype=np.int64) - rows["length"]
    index = RunIndex(gather(text, offset[chosen], length), length, holder[number[chosen]])
    place = np.full(len(holder), -1)
    place[number[chosen]] = np.arange(len(chosen))
    # All rows of the first holder; others were given out above.
    users = np.flatnonzero(first & (place[number] >= 0))
    users = users[np.argsort(place[number[users]], kind="stable")]
    used = np.bincount(place[number[users]], minlength=len(chosen))
    begins = np.cumsum(used) - used
    for segment, at, doc in index.stream(length):
        hit = doc < holder[number[chosen[segment]]]
        segment, at = segment[hit], at[hit]
        row = gather(users, begins[segment], used[segment])
        start = rows["start"][row] + np.repeat(at, used[segment])
        yield row, start, start + MATCH


def _key_slices(key: np.ndarray, length: np.ndarray) -> Iterator[np.ndarray]:
    """Row numbers in slices of whole keys, each of about ``INDEX_BYTES`` unless one key has more."""
    order = np.argsort(key, kind="stable")
    begins = np.flatnonzero(np.concatenate([[True], key[order][1:] != key[order][:-1]])[:len(key)])
    before = (np.cumsum(length[order], dtype=np.int64) - length[order])[begins]
    new = np.flatnonzero(np.diff(before // INDEX_BYTES, prepend=-1))
    yield from np.split(order, begins[new][1:]) if len(order) else ()


def _merged(row: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join overlapping and touching ranges of the same row."""
    order = np.lexsort((begin, row))
    row, begin, end = row[order], begin[order], end[order]
    shift = row * (int(end.max(initial=0)) + 2)  # keeps the rows apart in one running maximum
    reach = np.maximum.accumulate(end + shift)
    new = np.concatenate([[True], (begin + shift)[1:] > reach[:-1]])[:len(row)]
    last = np.append(np.flatnonzero(new)[1:], len(row)) - 1 if len(row) else np.zeros(0, int)
    return row[new], begin[new], (reach - shift)[last]


def _packed(array: np.ndarray) -> bytes:
    return zstandard.compress(array.tobytes(), 3)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _batch(rows: list[tuple], schema: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.values())], list(schema))


def pack(docs: DataFrame) -> DataFrame:
    """Whole texts (``id, text``) in compressed parts of some megabytes, each under a random number."""
    id_type = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def part() -> pa.RecordBatch:
            number = int.from_bytes(os.urandom(8), "little", signed=True)
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.ListArray.from_arrays([0, len(ids)], pa.concat_arrays(ids)),
                 pa.array([[len(t) for t in texts]], pa.list_(pa.int32())),
                 pa.array([zstandard.compress(b"".join(texts), 3)])], ["part", "ids", "sizes", "text"])

        ids, texts, size = [], [], 0
        for batch in batches:
            for i, text in enumerate(batch.column("text")):
                ids.append(batch.column("id").slice(i, 1))
                texts.append(text.as_py().encode())
                size += len(texts[-1])
                if size >= PART_BYTES:
                    yield part()
                    ids, texts, size = [], [], 0
        if texts:
            yield part()

    return map_batches(docs, run, f"part long, ids array<{id_type}>, sizes array<int>, text binary")


def _cut_part(part: dict) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """The text of a part, its document ids, and its segments; texts without id have none."""
    text = _unpacked(part["text"], np.uint8)
    known = np.array([i is not None for i in part["ids"]], bool)
    found = segments(text, np.array(part["sizes"], np.int64))
    use = known[found["row"]]
    return text, np.array([int(i or 0) for i in part["ids"]], np.int64), {n: v[use] for n, v in found.items()}


def _bucket(key: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each key; it grows with the key."""
    return ((key >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _by_bucket(bucket: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each bucket of a sorted list and where it stands."""
    edges = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]])) if len(bucket) else []
    for a, b in zip(edges, edges[1:]):
        yield int(bucket[a]), slice(a, b)


def shared_keys(parts: DataFrame, buckets: int) -> DataFrame:
    """For each ``part`` and ``bucket``, one bit a distinct key in order: may several documents have it?

    Keys are compared by 32 bits within a bucket, so a few are marked that only one document has.
    """
    listed = {"bucket": pa.int64(), "part": pa.int64(), "n": pa.int32(), "keys": pa.binary(), "several": pa.binary()}
    marked = {"part": pa.int64(), "bucket": pa.int64(), "n": pa.int32(), "bits": pa.binary()}

    def list_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _rows(batches):
            found = _cut_part(part)[2]
            order = np.argsort(found["key"], kind="stable")  # rows stay in order within a key
            key, row = found["key"][order], found["row"][order]
            begin = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[:len(key)])
            several = row[begin] != row[np.append(begin[1:], len(key))[:len(begin)] - 1]
            key = key[begin]
            yield _batch([(bucket, part["part"], at.stop - at.start, key[at].astype(np.uint32).tobytes(),
                           np.packbits(several[at]).tobytes()) for bucket, at in _by_bucket(_bucket(key, buckets))], listed)

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(_rows(batches), itemgetter("bucket")):
            rows = list(group)
            key = np.concatenate([np.frombuffer(r["keys"], np.uint32) for r in rows])
            several = np.concatenate([np.unpackbits(np.frombuffer(r["several"], np.uint8), count=r["n"]) for r in rows])
            _, number, count = np.unique(key, return_inverse=True, return_counts=True)
            shared = np.split(several | (count[number] > 1), np.cumsum([r["n"] for r in rows])[:-1])
            yield _batch([(r["part"], r["bucket"], r["n"], np.packbits(s).tobytes()) for r, s in zip(rows, shared)], marked)

    keys = map_batches(parts, list_keys, "bucket long, part long, n int, keys binary, several binary")
    return map_batches(keys.repartition("bucket").sortWithinPartitions("bucket"), mark,
                       "part long, bucket long, n int, bits binary")


def cut_up(parts: DataFrame, shared: DataFrame, buckets: int) -> DataFrame:
    """Compressed segments whose key several documents may have, by ``bucket`` and ``part``.

    Of equal segments in a part only the first holder's are listed.  A later holder needs no
    search: all its bytes there are repeated, which ``late`` says.
    """
    schema = {"bucket": pa.int64(), "part": pa.int64(), **dict.fromkeys([*FIELDS, "text", "late"], pa.binary())}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _rows(batches):
            if not part["shared"]:
                continue
            text, ids, rows = _cut_part(part)
            bits = np.concatenate([np.unpackbits(np.frombuffer(s["bits"], np.uint8), count=s["n"])
                                   for s in sorted(part["shared"], key=itemgetter("bucket"))]).astype(bool)
            use = np.flatnonzero(bits[np.unique(rows["key"], return_inverse=True)[1]])
            use = use[np.argsort(rows["key"][use], kind="stable")]
            rows = {name: values[use] for name, values in rows.items()}
            rows["doc"] = ids[rows["row"]]
            strings = gather(text, rows["start"], rows["length"])
            rows["mark"] = fingerprints(strings, rows["length"])
            _, first = first_holders(rows)
            ends = np.cumsum(rows["length"], dtype=np.int64)
            out = []
            for bucket, at in _by_bucket(_bucket(rows["key"], buckets)):
                sent = first[at]
                own = strings[ends[at.start] - rows["length"][at.start]:ends[at.stop - 1]]
                late = np.stack([rows["start"][at][~sent], (rows["start"] + rows["length"])[at][~sent]])
                out.append((bucket, part["part"], *(_packed(rows[name][at][sent].astype(kind)) for name, kind in FIELDS.items()),
                            _packed(own[np.repeat(sent, rows["length"][at])]), _packed(late)))
            yield _batch(out, schema)

    marked = shared.groupBy("part").agg(F.collect_list(F.struct("bucket", "n", "bits")).alias("shared"))
    return map_batches(parts.join(marked, "part", "left"), run, "bucket long, part long, " + ", ".join(
        f"{name} binary" for name in [*FIELDS, "text", "late"]))


def find_repeats(cut: DataFrame) -> DataFrame:
    """Begins and ends of the repeated bytes of each ``part``, found bucket by bucket."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(_rows(batches), itemgetter("bucket")):
            parts = list(group)
            lists = {name: [_unpacked(p[name], kind) for p in parts] for name, kind in FIELDS.items()}
            source = np.repeat(np.arange(len(parts)), [len(x) for x in lists["doc"]])
            rows = {name: np.concatenate(x) for name, x in lists.items()}
            text = np.concatenate([_unpacked(p["text"], np.uint8) for p in parts])
            offset, found = np.cumsum(rows["length"], dtype=np.int64) - rows["length"], []
            for chosen in _key_slices(rows["key"], rows["length"]):
                some = {name: values[chosen] for name, values in rows.items()}
                own = gather(text, offset[chosen], some["length"])
                for row, begin, end in repeated_ranges(some, own):
                    found.append(_merged(chosen[row], begin, end))
            row, begin, end = _merged(*(np.concatenate(x) for x in zip(*found))) if found else (np.zeros(0, np.int64),) * 3
            edges = np.searchsorted(source[row], np.arange(len(parts) + 1))
            yield _batch([(p["part"], _packed(np.concatenate(
                [np.stack([begin[a:b], end[a:b]]), _unpacked(p["late"], np.int64).reshape(2, -1)], axis=1)))
                for p, a, b in zip(parts, edges, edges[1:])], {"part": pa.int64(), "cuts": pa.binary()})

    return map_batches(cut.repartition("bucket").sortWithinPartitions("bucket"), run, "part long, cuts binary")


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes.

    Every byte covered by a 50-byte string that also starts in a document with a smaller id is
    removed; ids are whole numbers.  Texts are taken as UTF-8, null as empty.  A document
    without id is kept whole and no other is compared with it.  Rows that repeat an id are
    never earlier than each other.
    """
    # Stored, as the numbers of the parts must not change when a lost executor's work is redone.
    parts = stored(pack(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))))
    size = parts.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    buckets = max(1, -(-size // BUCKET_BYTES))
    cuts = find_repeats(cut_up(parts, shared_keys(parts, buckets), buckets)).groupBy("part").agg(
        F.collect_list("cuts").alias("cuts"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, part in enumerate(_rows([batch])):
                data, sizes = zstandard.decompress(part["text"]), np.array(part["sizes"], np.int64)
                borders = np.cumsum(np.append(0, sizes))
                found = np.concatenate([np.zeros((2, 0), np.int64), *(
                    _unpacked(c, np.int64).reshape(2, -1) for c in part["cuts"] or [])], axis=1)
                row, begin, end = _merged(np.searchsorted(borders[:-1], found[0], "right") - 1, *found)
                edges = np.searchsorted(row, np.arange(len(sizes) + 1))
                kept = []
                for at, stop, a, b in zip(borders, borders[1:], edges, edges[1:]):
                    pieces = zip([at, *end[a:b]], [*begin[a:b], stop])
                    kept.append(b"".join(data[x:y] for x, y in pieces))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids").slice(i, 1).flatten(), pa.array(sizes),
                     pa.array(sizes - np.array([len(k) for k in kept], np.int64)),
                     pa.array(np.diff(edges).astype(np.int64)), pa.array(kept, pa.binary())],
                    [id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(parts.join(cuts, "part", "left"), run,
                       f"`{id_col}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
