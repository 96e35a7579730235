"""Write web pages to WARC archives and read such archives as a table of record chunks.

Archives are written and read by Spark's own text source, so they can lie wherever Spark reads and writes.
A record's parts and the records themselves are separated by the same two line ends, which is all that the
source needs to know. A page whose payload equals another's is written as a revisit of it.

The reader streams each archive line by line and gives a record as rows of its id and chunk number. Each
chunk carries the payload's digest so far, so that a record is never held whole, only its longest line.
Payloads above a mebibyte are written in segments, each a record of its own, as the format provides for. So
no line of an archive written here is longer than that, and the reader gives the segments as one record again.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import join_hot

BREAK = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
CHUNK_BYTES = 1 << 20
SEGMENT_BYTES = 1 << 20
CHUNKS = (
    "record_id string, record_type string, refers_to string, target_uri string, payload_bytes long, "
    "payload_digest string, chunk_no int, digest_so_far string, last boolean, data binary"
)


def sha1_base32(text: Column) -> Column:
    """SHA-1 of a text in base 32, as archives write digests."""
    digits, letters = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    code = F.sha1(text)
    parts = [F.lpad(F.conv(F.substring(code, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), digits, letters)


def page_urn(column: str) -> Column:
    """The record id of a page."""
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("none")), F.lit(">"))


def page_of(column: str) -> Column:
    """The page of a record id; null for another kind of record."""
    return F.expr(f"try_cast(regexp_extract({column}, '<urn:page:(-?[0-9]+)>', 1) as long)")


def segments(text: Column) -> Column:
    """A text cut after every ``SEGMENT_BYTES`` of its bytes in UTF-8; one part at least."""
    cut = F.transform(
        F.sequence(F.lit(0), ((F.octet_length(text) - 1) / SEGMENT_BYTES).cast("int")),
        lambda i: F.substring(text.cast("binary"), i * SEGMENT_BYTES + 1, F.lit(SEGMENT_BYTES)).cast("string"),
    )
    return F.when(F.octet_length(text) > SEGMENT_BYTES, cut).otherwise(F.array(text))


def record(i: Column, part: Column) -> Column:
    """The record of a page's segment ``i``, counted from 0: the page's own one or one that continues it."""
    again, size = F.col("again"), F.col("size")
    parted, start, end = size > SEGMENT_BYTES, i == 0, (i + 1) * SEGMENT_BYTES >= size
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'")
    number = F.when(parted, F.concat(F.lit("WARC-Segment-Number: "), i + 1))
    page = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.0"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), page_urn("page_id")),
        F.when(again, F.concat(F.lit("WARC-Refers-To: "), page_urn("original"))),
        F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("about:blank")), "[\r\n]+", " ")),
        date,
        number,
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.concat(F.lit("X-Payload-Length: "), F.col("n")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.lit(len(HTTP + BREAK)) + F.octet_length(part)),
    )
    more = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.0"),
        F.lit("WARC-Type: continuation"),
        F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), F.uuid(), F.lit(">")),
        F.concat(F.lit("WARC-Segment-Origin-ID: "), page_urn("page_id")),
        date,
        number,
        F.when(end, F.concat(F.lit("WARC-Segment-Total-Length: "), F.lit(len(HTTP + BREAK)) + size)),
        F.concat(F.lit("Content-Length: "), F.octet_length(part)),
    )
    return F.when(start, F.concat_ws(BREAK, page, F.lit(HTTP), part)).otherwise(F.concat_ws(BREAK, more, part))


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to gzip archives in ``folder``.

    The payload is the html in UTF-8, empty for null. Of pages with equal payloads of at least
    ``revisit_bytes``, that with the largest ``page_id`` is written in full and the others refer to it.
    """
    text = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), text.alias("html"))
    rows = rows.withColumns({"digest": sha1_base32(F.col("html")), "n": F.octet_length("html").cast("long")})
    first = (
        rows.where(F.col("n") >= revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1").select("digest", "original")
    )
    again = F.coalesce(F.col("original") != F.col("page_id"), F.col("original").isNotNull())
    body = F.when(again, "").otherwise(F.col("html"))
    joined = join_hot(rows, first, "digest", "page_id").select(
        "page_id", "url", "digest", "n", "original", again.alias("again"), F.octet_length(body).alias("size"), segments(body).alias("parts")
    )
    records = joined.select("*", F.posexplode("parts").alias("i", "part")).select(record(F.col("i"), F.col("part")).alias("value"))
    records.write.option("maxRecordsPerFile", 0).option("lineSep", BREAK).option("compression", "gzip").text(folder)


def _field(headers: dict[str, str], name: str) -> str | None:
    return headers.get(name.lower())


class _Payload:
    """Collects the payload of a record and hands it on in chunks."""

    def __init__(self, headers: dict[str, str], with_data: bool):
        self.headers, self.with_data = headers, with_data
        self.digest, self.size, self.chunk, self.held, self.held_bytes = hashlib.sha1(), 0, 0, [], 0
        self.kind = _field(headers, "WARC-Type")
        self.goes_on = _field(headers, "WARC-Segment-Number") is not None

    def continued(self, headers: dict[str, str]) -> _Payload:
        """The same payload, ready for the segment that ``headers`` announce."""
        if _field(headers, "WARC-Segment-Origin-ID") != _field(self.headers, "WARC-Record-ID"):
            raise ValueError(f"the next segment of {_field(self.headers, 'WARC-Record-ID')} is missing")
        self.goes_on = _field(headers, "WARC-Segment-Total-Length") is None
        return self

    def add(self, data: bytes) -> Iterator[tuple]:
        for i in range(0, len(data), CHUNK_BYTES):
            part = data[i : i + CHUNK_BYTES]
            if self.held_bytes + len(part) > CHUNK_BYTES:
                yield self.row(False)
            self.digest.update(part)
            self.size += len(part)
            self.held_bytes += len(part)
            if self.with_data:
                self.held.append(part)

    def row(self, last: bool) -> tuple:
        code = base64.b32encode(self.digest.digest()).decode()
        declared = (_field(self.headers, "WARC-Payload-Digest") or "").removeprefix("sha1:")
        size, digest = self.size, code
        if self.kind == "revisit":
            size, digest = int(_field(self.headers, "X-Payload-Length") or 0), declared
        elif last and declared and declared != code:
            raise ValueError(f"payload of {_field(self.headers, 'WARC-Record-ID')} does not match its digest")
        found = (
            _field(self.headers, "WARC-Record-ID"), self.kind, _field(self.headers, "WARC-Refers-To"), _field(self.headers, "WARC-Target-URI"),
            size if last else None, digest if last else None, self.chunk, code, last, b"".join(self.held) if self.with_data else None,
        )
        self.chunk, self.held, self.held_bytes = self.chunk + 1, [], 0
        return found


def _chunks(with_data: bool):
    names = [c.split()[0] for c in CHUNKS.split(", ")]
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.int32(), pa.string(), pa.bool_(), pa.binary()]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        headers: dict[str, str] | None = None
        payload, left, http = None, 0, False
        parted: _Payload | None = None  # a payload of which more segments follow
        for batch in batches:
            lines, rows, i = batch["value"].to_pylist(), [], 0
            ends = np.cumsum([len(x) + 1 for x in lines])
            while i < len(lines):
                line = lines[i]
                if headers is not None:  # fields of the record, up to an empty line
                    if line not in (b"\r", b""):
                        name, _, value = line.decode("utf-8", "replace").partition(":")
                        headers[name.strip().lower()] = value.strip()
                        i += 1
                        continue
                    left = int(_field(headers, "Content-Length") or 0)
                    http = (_field(headers, "Content-Type") or "").startswith("application/http")
                    payload = parted.continued(headers) if parted else _Payload(headers, with_data)
                    parted, headers = None, None
                    i += 1
                elif payload is None:
                    if line.startswith(b"WARC/"):
                        headers = {}
                    elif line not in (b"\r", b""):
                        raise ValueError(f"no record starts with {line[:60]!r}")
                    i += 1
                elif http:  # fields of the response that precede the payload
                    left -= len(line) + 1
                    http = line not in (b"\r", b"") and left > 0
                    i += 1
                elif left:
                    before = int(ends[i]) - len(line) - 1
                    j = int(np.searchsorted(ends, before + left))
                    body = b"\n".join(lines[i : j + 1]) + b"\n"
                    rows += payload.add(body[:left])
                    left -= min(left, len(body))
                    i = j + 1
                if payload is not None and not http and not left:
                    if payload.goes_on:
                        parted = payload
                    else:
                        rows.append(payload.row(True))
                    payload = None
            yield packed(rows)
        if payload is not None or headers is not None or parted is not None:
            raise ValueError("an archive ends within a record")

    return run


def read_archives(spark: SparkSession, folder: str, with_data: bool = True) -> DataFrame:
    """The records of gzip archives in ``folder``, in chunks of up to a mebibyte.

    Rows are numbered by ``chunk_no`` within a ``record_id``. The last of a record has the size and the
    digest of its payload; for a revisit these are of the payload that it refers to. ``data`` is null
    unless asked for. An archive that is cut off, or a payload that differs from its digest, is an error.
    """
    lines = spark.read.option("lineSep", "\n").text(folder).select(F.col("value").cast("binary").alias("value"))
    return lines.mapInArrow(_chunks(with_data), CHUNKS)


def page_records(chunks: DataFrame) -> DataFrame:
    """One row per page of archives written here, from their chunks.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``, the
    ``page_id`` of the record that holds a revisit's payload.
    """
    return chunks.where("last").select(
        page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_of("refers_to").alias("refers_to")
    )
