"""Web archives: a round trip through segments, chunks and revisits, and damaged archives."""

import gzip
import hashlib
import random

from tallyrank.llm.web_archives import read_archives, write_archives

PAGES = "page_id long, url string, html string, digest string"


def _read(spark, path):
    return {(r.page_id, r.url): r for r in read_archives(spark, str(path)).collect()}


def test_pages_come_back_whole(spark, tmp_path):
    dice = random.Random(1)
    same = "é" * 60
    pages = [(1, "http://a", same), (2, "http://b", same), (3, "http://c", same), (4, "u", "short"), (5, "u", "short"),
             (6, None, None), (7, "two\r\nlines", ""), (None, "none", "x" * 500), (8, "w", "WARC/1.1\r\n" * 900),
             (9, "l", "".join(dice.choices("\r\n0aé WARC/1.", k=60_000))), (10, "r", "one"), (10, "r2", "another")]
    df = spark.createDataFrame([(*p, "clash") for p in pages], PAGES).repartition(3)
    write_archives(df, f"{tmp_path}/out", segment_bytes=700)
    found = _read(spark, f"{tmp_path}/out")
    assert len(found) == len(pages) and all(r.intact for r in found.values())
    for page_id, url, html in pages:
        body = (html or "").encode()
        row = found[page_id, url and url.replace("\r\n", " ")]
        assert (row.payload_bytes, row.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        revisit = page_id in (2, 3)
        assert (row.record_type, row.refers_to) == (("revisit", 1) if revisit else ("response", None))
        assert row.payload == (None if revisit else body)


def test_repeated_rows_and_no_rows(spark, tmp_path):
    twice = spark.createDataFrame([(1, "u", "y" * 3000, "")] * 2, PAGES)
    write_archives(twice, f"{tmp_path}/twice", segment_bytes=1000)
    rows = read_archives(spark, f"{tmp_path}/twice").collect()
    assert [(r.payload, r.record_type, r.intact) for r in rows] == [(b"y" * 3000, "response", True)] * 2
    write_archives(twice.limit(0), f"{tmp_path}/none")
    assert read_archives(spark, f"{tmp_path}/none").count() == 0


def test_a_lost_segment_is_noticed(spark, tmp_path):
    write_archives(spark.createDataFrame([(1, "u", "z" * 5000, "")], PAGES).coalesce(1), f"{tmp_path}/out", 1000)
    records = b""
    for file in (tmp_path / "out").glob("part-*"):
        records += gzip.decompress(file.read_bytes())
    parts = records.split(b"WARC/1.1\r\n")
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "a.warc").write_bytes(b"WARC/1.1\r\n".join(parts[:3] + parts[4:]))
    (row,) = read_archives(spark, f"{tmp_path}/damaged").collect()
    assert row.page_id == 1 and not row.intact


def test_archives_of_others(spark, tmp_path):
    block = b"HTTP/1.1 200 OK\r\nContent-Length: 5\r\n\r\nhello"  # made up for the test, without chunks
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(record % (len(block), block) + record % (len(block), block[:-2]))
    rows = read_archives(spark, str(tmp_path)).orderBy("intact").collect()
    assert [(r.page_id, r.payload, r.intact) for r in rows][1] == (None, b"hello", True)
    assert not rows[0].intact
