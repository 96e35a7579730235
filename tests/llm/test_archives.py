import base64
import datetime as dt
import gzip
import hashlib
from pathlib import Path

import pytest

from ledgerlens.llm.archives import page_records, read_archives, write_archives

ROWS = [(1, "http://a/", "<p>é\r\n\r\nWARC/1.0\r\nx\n\n"), (2, None, None), (3, "u", ""), (4, "http://b/\r\nX: y", "same"), (9, "c", "same"), (7, "d", "same"), (5, "e", "\n"), (6, "f", "a\r"), (8, "g", "z" * 3_000_000 + "\n" + "y" * 10)]


def digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


@pytest.mark.parametrize("least", [0, 5])
def test_round_trip(spark, scratch, least):
    write_archives(spark.createDataFrame(ROWS, "page_id long, url string, html string").repartition(3), f"{scratch}/a", least)
    chunks = read_archives(spark, f"{scratch}/a").collect()
    largest = {}
    for i, _, html in ROWS:
        body = (html or "").encode()
        if len(body) >= least:
            largest[body] = max(i, largest.get(body, i))
    found = {r.page_id: r for r in page_records(read_archives(spark, f"{scratch}/a", with_data=False)).collect()}
    assert len(found) == len(ROWS)
    for i, _, html in ROWS:
        body, r = (html or "").encode(), found[i]
        original = largest.get(body, i)
        assert (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) == (len(body), digest(body), *(("response", None) if original == i else ("revisit", original)))
        if original == i:
            parts = sorted((c.chunk_no, bytes(c.data), c.digest_so_far) for c in chunks if c.record_id == f"<urn:page:{i}>")
            assert b"".join(p for _, p, _ in parts) == body and len(parts) == max(1, -(-len(body) // (1 << 20)))
            assert all(d == digest(b"".join(p for _, p, _ in parts[: n + 1])) for n, (_, _, d) in enumerate(parts))


def test_archives_follow_the_format(spark, scratch):
    write_archives(spark.createDataFrame(ROWS[:1], "page_id long, url string, html string").coalesce(1), f"{scratch}/a")
    data = b"".join(gzip.decompress(p.read_bytes()) for p in Path(f"{scratch}/a").glob("part-*"))
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    size = int(fields["Content-Length"])
    assert data.startswith(b"WARC/1.0\r\n") and rest[size:] == b"\r\n\r\n"
    assert rest[:size].partition(b"\r\n\r\n")[2] == ROWS[0][2].encode()


def test_a_long_line_is_written_and_read_in_pieces(spark, scratch):
    body = "é" + "0123456789é" * 500_000
    rows = [(1, "a", "short"), (2, "b", body), (3, "c", body), (4, "d", "\n" * (1 << 20)), (5, "e", "x" * (1 << 21))]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), f"{scratch}/a")
    lines = b"".join(gzip.decompress(p.read_bytes()) for p in Path(f"{scratch}/a").glob("part-*")).split(b"\n")
    assert max(map(len, lines)) <= (1 << 20) + 1
    chunks = read_archives(spark, f"{scratch}/a")
    pages = {r.page_id: r for r in page_records(chunks).collect()}
    assert {i: r.payload_bytes for i, r in pages.items()} == {i: len(html.encode()) for i, _, html in rows}
    assert all(pages[i].payload_digest == digest(html.encode()) for i, _, html in rows) and pages[2].refers_to == 3
    parts = sorted(chunks.where("record_id = '<urn:page:3>'").select("chunk_no", "data").collect())
    assert [n for n, _ in parts] == list(range(len(parts))) and b"".join(bytes(d) for _, d in parts) == body.encode()
    assert max(len(d) for _, d in parts) <= 1 << 20


def test_no_pages_and_repeated_ones(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/a")
    assert read_archives(spark, f"{scratch}/a").collect() == []
    write_archives(spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, "b", "x")], "page_id long, url string, html string"), f"{scratch}/b")
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in page_records(read_archives(spark, f"{scratch}/b")).collect()) == [(0, "revisit", 1), (1, "response", None), (1, "response", None)]


def test_dates_are_in_utc(spark, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        write_archives(spark.createDataFrame(ROWS[:1], "page_id long, url string, html string"), f"{scratch}/a")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    text = b"".join(gzip.decompress(p.read_bytes()) for p in Path(f"{scratch}/a").glob("*.gz")).decode()
    written = dt.datetime.fromisoformat(text.split("WARC-Date: ")[1].split("\r\n")[0])
    assert abs(dt.datetime.now(dt.UTC) - written) < dt.timedelta(minutes=10)
