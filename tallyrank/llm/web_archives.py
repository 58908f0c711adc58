"""Web pages as WARC archives: written in segments, read back whole.

A page is a response record: an HTTP response whose body has chunked transfer
framing.  A record longer than a segment continues in further records, which
name the first one and carry their number.  A page whose body another page
already has is a revisit record that refers to that page instead of repeating it.

Archives are written and read by Spark's text source, so they lie wherever Spark
can write, and large ones are read by many tasks.  Records are told apart by the
version line that each begins with; bodies are framed so that they never hold one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.tables import corpus_table
from tallyrank.session import run_folder

#: Bytes of a record's block, beyond which it continues in another record.
SEGMENT_BYTES = 16 << 10
#: Bytes of a body in one chunk of its transfer framing.
CHUNK_BYTES = 8 << 10
#: Bodies shorter than this are kept even if another page has the same.
REVISIT_BYTES = 100

_VERSION = b"WARC/1.1\r\n"
_END = "\r\n\r\n"
_PAGE = "urn:page:"


def _frames(body: bytes, size: int) -> Iterator[bytes]:
    """``body`` in chunks of at most ``size`` bytes; none holds a record's version line."""
    cuts = {*range(0, len(body), size), *(m.start() + 4 for m in re.finditer(re.escape(_VERSION), body)), len(body)}
    starts = sorted(cuts)
    for start, end in zip(starts, starts[1:]):
        yield b"%x\r\n%b\r\n" % (end - start, body[start:end])
    yield b"0\r\n\r\n"


def _unframed(framed: bytes) -> bytes | None:
    """The body of a chunked transfer; None if its framing is broken or it ends early."""
    parts, at = [], 0
    while True:
        line = framed.find(b"\r\n", at)
        size = re.fullmatch(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?", framed[at:line]) if line >= 0 else None
        if size is None:
            return None
        length, at = int(size[1], 16), line + 2
        if not length:
            return b"".join(parts)
        if framed[at + length:at + length + 2] != b"\r\n":
            return None
        parts.append(framed[at:at + length])
        at += length + 2


def _record(kind: str, record_id: str, block: bytes, **fields: object) -> bytes:
    named = "".join(f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items() if value is not None)
    head = f"WARC-Type: {kind}\r\nWARC-Record-ID: <{record_id}>\r\n{named}Content-Length: {len(block)}{_END}"
    return _VERSION + head.encode() + block


def _page_records(page_id: int | None, row: int, url: str | None, body: bytes, digest: str, original: int | None,
                  date: str, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page; ``row`` tells rows with the same ``page_id`` apart."""
    record_id = f"{_PAGE}{'' if page_id is None else page_id}#{row}"
    common = {"Date": date, "Target_URI": None if url is None else re.sub(r"[\r\n]+", " ", url),
              "Payload_Digest": f"sha256:{digest}"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if original is not None:
        yield _record("revisit", record_id, head + b"Content-Length: %d\r\n\r\n" % len(body), **common,
                      Refers_To=f"<{_PAGE}{original}>",
                      Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        return
    block = head + b"Transfer-Encoding: chunked\r\n\r\n" + b"".join(_frames(body, CHUNK_BYTES))
    if len(block) <= segment_bytes:
        yield _record("response", record_id, block, **common)
        return
    last = (len(block) - 1) // segment_bytes
    for i in range(last + 1):
        part = block[i * segment_bytes:(i + 1) * segment_bytes]
        if i == 0:
            yield _record("response", record_id, part, **common, Segment_Number=1)
        else:
            yield _record("continuation", f"{record_id}/{i + 1}", part, Date=date, Segment_Origin_ID=f"<{record_id}>",
                          Segment_Number=i + 1, Segment_Total_Length=len(block) if i == last else None)


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES,
                   revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write ``pages(page_id, url, html)`` as gzipped WARC files in the new folder ``path``.

    The body is the whole html in UTF-8, nothing if null.  Of equal bodies of at
    least ``revisit_bytes`` bytes, the page with the smallest ``page_id`` keeps its
    own; rows that share that ``page_id`` all do.  A null ``page_id`` or url is left
    out of the record.  Other columns are not written.
    """
    body = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), body.alias("html"),
                        F.sha2(body.cast("binary"), 256).alias("digest"))
    long_ones = rows.where(F.octet_length("html") >= revisit_bytes).select("page_id", "digest")
    # only digests that several pages have meet the pages again
    shared = long_ones.groupBy("digest").agg(F.min("page_id").alias("original"), F.max("page_id").alias("_last"))
    revisits = (long_ones.join(shared.where("_last > original").drop("_last"), "digest")
                .where("page_id > original").distinct())
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                page_id, digest, url, html, original, row = (c[r].as_py() for c in batch.columns)
                found = list(_page_records(page_id, row, url, html.encode(), digest, original, date, segment_bytes))
                yield pa.record_batch([pa.array(found, pa.binary())], ["value"])

    with_originals = rows.join(revisits, ["page_id", "digest"], "left").withColumn(
        "_row", F.monotonically_increasing_id())
    written = with_originals.select("page_id", "digest", "url", "html", "original", "_row").mapInArrow(
        records, "value binary")
    (written.select(F.col("value").cast("string")).write.option("lineSep", _END).option("compression", "gzip")
     .text(path))


_PARSED = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()),
                     ("refers_to", pa.string()), ("digest", pa.string()), ("segment", pa.int32()),
                     ("total", pa.int64()), ("block", pa.binary()), ("sound", pa.bool_())])


def _parsed_record(raw: bytes) -> tuple:
    head, _, rest = raw.partition(_END.encode())
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n"):
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    length = int(fields.get("content-length", "0"))

    def named(name: str) -> str | None:
        value = fields.get(f"warc-{name}")
        return value and value.removeprefix("<").removesuffix(">")

    number, total, digest = named("segment-number"), named("segment-total-length"), named("payload-digest")
    return (named("segment-origin-id") or named("record-id"), named("type"), named("target-uri"), named("refers-to"),
            digest and digest.partition(":")[2], number and int(number), total and int(total),
            rest[:length], rest[length:] == _END.encode())


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The pages of the archives in ``path``: ``page_id, url, record_type,
    refers_to, payload, payload_bytes, payload_digest, intact``.

    Continuation records are joined to the record they continue by their numbers.
    ``intact`` is false for a page with a missing or shortened record or a body that
    is not the one its digest was taken of; its payload is what could be read, or
    null.  ``payload`` is null for revisits, whose length and digest are those they
    were recorded with, and ``refers_to`` is the page that has it.
    """
    # no part of the version line begins like the line itself, so the reader can't step over one
    lines = spark.read.option("lineSep", _VERSION.decode()).text(path)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = [_parsed_record(raw) for raw in batch.column(0).to_pylist() if raw.strip()]
            yield pa.record_batch([pa.array(c, t.type) for c, t in zip(zip(*parsed), _PARSED)] if parsed else
                                  [pa.array([], t.type) for t in _PARSED], schema=_PARSED)

    records = lines.select(F.col("value").cast("binary")).mapInArrow(
        parse, "record_id string, record_type string, url string, refers_to string, digest string, segment int, "
               "total long, block binary, sound boolean")
    part = F.struct("segment", "block", "total", "sound")
    names = ["record_id", "record_type", "url", "refers_to", "digest"]
    whole = records.where("segment is null").select(*names, F.array(part).alias("parts"))
    first = F.col("record_type") != "continuation"
    joined = records.where("segment is not null").groupBy("record_id").agg(
        *[F.max(F.when(first, F.col(c))).alias(c) for c in names[1:]], F.sort_array(F.collect_list(part)).alias("parts"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([_page(r) for r in batch.to_pylist()], _PAGES)

    return whole.unionByName(joined).mapInArrow(
        decode, "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, "
                "payload_digest string, intact boolean")


_PAGES = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                    ("refers_to", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("intact", pa.bool_())])


def _page_of(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix(_PAGE).partition("#")[0]
    return int(number) if re.fullmatch(r"-?\d+", number) else None


def _page(record: dict) -> dict:
    """A page from the records that it was cut into."""
    parts = record["parts"]
    block = b"".join(p["block"] for p in parts)
    complete = all(p["sound"] for p in parts) and (parts[0]["segment"] is None or (
        [p["segment"] for p in parts] == list(range(1, len(parts) + 1)) and parts[-1]["total"] == len(block)))
    head, _, body = block.partition(_END.encode())
    length = re.search(rb"(?im)^content-length:\s*(\d+)", head)
    page = {"page_id": _page_of(record["record_id"]), "url": record["url"], "record_type": record["record_type"],
            "refers_to": _page_of(record["refers_to"]), "payload_digest": record["digest"], "payload": None}
    if record["record_type"] == "revisit":
        return page | {"payload_bytes": length and int(length[1]), "intact": complete}
    if re.search(rb"(?im)^transfer-encoding:\s*chunked", head):
        body = _unframed(body)
    digest = None if body is None else hashlib.sha256(body).hexdigest()
    return page | {"payload": body, "payload_bytes": None if body is None else len(body), "payload_digest": digest,
                   "intact": complete and digest is not None and record["digest"] in (None, digest)}


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive ``pages`` and describe what the archives hold of each page."""
    path = run_folder(spark, "web-archives")
    write_archives(corpus_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).drop("payload")
