"""Write web pages as WARC archives, read them back and merge their capture indexes.

Each writing task fills its own archives in the shared folder, so a repeated task never
touches another's files; only archives named in the returned list count.  Reading an
archive gives a run of captures sorted by URL key and time.  The runs are dealt out by
ranges of that order, and a loser tree merges the runs of each range into one history.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendline.llm.common import map_batches
from trendline.session import new_workspace, stored

# Payloads from this size on are stored once; equal ones refer to the stored capture.
SHARED_BYTES = 1000
# A new archive is begun beyond this size.
ARCHIVE_BYTES = 512 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = ("url_key string, captured_at string, page_id {id}, payload_bytes long, payload_digest string, "
           "record_type string, refers_to {id}, archive string, offset long")


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels from the last to the first, then the path; null gives ``-``.

    Scheme, ``www``, port and fragment do not tell captures apart.
    """
    plain = F.lower(F.regexp_replace(url, r"(?i)^\s*[a-z][a-z0-9+.-]*://(www\d*\.)?|#.*$", ""))
    host = F.regexp_replace(F.regexp_extract(plain, r"^[^/?]*", 0), r":\d+$", "")
    path = F.regexp_extract(plain, r"^[^/?]*(.*)$", 1)
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"),
                               F.when(path == "", "/").otherwise(path)), F.lit("-"))


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a location every executor reaches."""
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def record(page: dict) -> bytes:
    """One compressed WARC record; a revisit has the HTTP head only."""
    payload = page["html"].encode() if page["refers_to"] is None else b""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {page['payload_bytes']}\r\n\r\n".encode()
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m.group()):02X}", page["url"] or "")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if page['refers_to'] is None else 'revisit'}",
             f"WARC-Record-ID: <urn:capture:{page['page_id']}>", f"WARC-Date: {page['captured_at']}",
             f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha1:{page['payload_digest']}",
             f"X-URL-Key: {page['url_key'].encode('unicode_escape').decode()}"]
    if page["refers_to"] is not None:
        lines += [f"WARC-Refers-To: <urn:capture:{page['refers_to']}>", f"WARC-Profile: {REVISIT}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(head) + len(payload)}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + head + payload + b"\r\n\r\n", 3, mtime=0)


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content of every record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        content = stream.read(int(headers["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"{headers['WARC-Record-ID']} ends too early or too late")
        yield headers, content


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", captured_at: Column | None = None) -> DataFrame:
    """Write every page as a WARC record under ``folder``; returns the archives' paths.

    Of pages with equal payloads of at least ``SHARED_BYTES`` bytes, the largest id holds the
    payload and the others refer to it.  A null page is an empty payload.  Ids must be unique.
    """
    when = F.current_timestamp() if captured_at is None else captured_at
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), html.alias("html"),
                        F.date_format(F.to_utc_timestamp(when, F.current_timezone()),
                                      "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured_at"),
                        F.octet_length(html).cast("long").alias("payload_bytes"),
                        F.sha1(html).alias("payload_digest"), url_key(F.col(url_col)).alias("url_key"))
    holders = (rows.filter(F.col("payload_bytes") >= SHARED_BYTES).groupBy("payload_digest")
               .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    rows = rows.join(holders, "payload_digest", "left").withColumn("refers_to", refers).drop("holder")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _open(folder)
        system.create_dir(base, recursive=True)
        out, size, names = None, 0, []
        for batch in batches:
            for i in range(batch.num_rows):
                if out is None or size > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out, size = system.open_output_stream(f"{base}/{names[-1]}", compression=None), 0
                size += out.write(data := record(batch.slice(i, 1).to_pylist()[0])) or len(data)
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{n}" for n in names], pa.string())], ["archive"])

    return stored(map_batches(rows, run, "archive string"))


def read_captures(archives: DataFrame, id_type: str = "bigint") -> DataFrame:
    """One row per record of the archives, each archive's rows sorted by URL key, time and id.

    The digest and size of a stored payload are taken from the payload itself.
    """
    schema = CAPTURE.format(id=id_type)
    number = id_type in ("bigint", "int", "smallint", "tinyint")

    def capture_id(uri: str | None):
        text = uri and uri.removeprefix("<urn:capture:").removesuffix(">")
        return None if text in (None, "None") else int(text) if number else text

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (x.as_py() for batch in batches for x in batch.column("archive")):
            system, path = _open(name)
            found = []
            with system.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for i, (head, content) in enumerate(read_records(stream)):
                    http, _, payload = content.partition(b"\r\n\r\n")
                    stored_here = head["WARC-Type"] == "response"
                    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    if stored_here and (hashlib.sha1(payload).hexdigest(), len(payload)) != (digest, size):
                        raise ValueError(f"{head['WARC-Record-ID']} in {name} is damaged")
                    found.append((head["X-URL-Key"].encode().decode("unicode_escape"), head["WARC-Date"],
                                  capture_id(head["WARC-Record-ID"]), size, digest, head["WARC-Type"],
                                  capture_id(head.get("WARC-Refers-To")), name, i))
            found.sort(key=_order)
            for i in range(0, len(found), 10_000):
                yield _batch(found[i:i + 10_000], pa_schema)

    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    return map_batches(archives, run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def _order(row: tuple) -> tuple:
    """URL key, capture time, then id with null first."""
    return row[0], row[1], row[2] is not None, row[2]


def merge_runs(runs: list[Iterator], key) -> Iterator:
    """Merge sorted runs with a loser tree: each step replays one path of past losers."""
    k = len(runs)
    done = (1,)
    heads = [next(run, None) for run in runs]
    keys = [done if h is None else (0, key(h)) for h in heads]
    losers = [-1] * k

    def climb(run: int) -> int:
        """Send a run up from its leaf; the smaller key goes on, the other stays as loser."""
        node = (run + k) // 2
        while node:
            other = losers[node]
            if other < 0:
                losers[node] = run
                return -1
            if (keys[other], other) < (keys[run], run):
                losers[node], run = run, other
            node //= 2
        return run

    winner = -1
    for run in range(k):
        winner = max(winner, climb(run))
    while k and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        keys[winner] = done if heads[winner] is None else (0, key(heads[winner]))
        winner = climb(winner)


def capture_history(captures: DataFrame) -> DataFrame:
    """All captures in one order of URL key, time and id, from the sorted runs of the archives.

    A range of the order, not a URL, makes up a partition, so the history of one much
    captured URL is split as well.
    """
    ranged = captures.repartitionByRange("url_key", "captured_at", "page_id")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, schema = {}, None
        for batch in batches:
            schema = batch.schema
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                runs.setdefault(row[7], []).append(row)
        merged, part = merge_runs([iter(r) for r in runs.values()], _order), []
        for row in merged:
            part.append(row)
            if len(part) == 10_000:
                yield _batch(part, schema)
                part = []
        if part:
            yield _batch(part, schema)

    # Rows of an archive keep their order here even where the shuffle did not.
    runs = ranged.sortWithinPartitions("archive", "url_key", "captured_at", "page_id")
    return map_batches(runs, run, captures.schema)


def archive_round_trip(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                       html_col: str = "html") -> DataFrame:
    """Write the pages as WARC archives and return what they hold, in the order of the merged index.

    Columns: the id, ``payload_bytes``, ``payload_digest`` (hex SHA-1), ``record_type``,
    ``refers_to``, ``url_key``, ``captured_at`` and ``archive``.
    """
    folder = new_workspace(pages.sparkSession, "warc")
    archives = write_archives(pages, folder, id_col, url_col, html_col)
    captures = read_captures(archives, pages.schema[id_col].dataType.simpleString())
    return capture_history(captures).select(
        F.col("page_id").alias(id_col), "payload_bytes", "payload_digest", "record_type", "refers_to",
        "url_key", "captured_at", "archive")
