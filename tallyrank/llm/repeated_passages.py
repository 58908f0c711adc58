"""Removing passages that repeat across documents.

Every window of consecutive words gets a rolling (Rabin-Karp) hash.  Spark
brings equal hashes together; all windows but the earliest of each hash are
repeated, and overlapping ones merge into maximal intervals to remove.

Windows travel in packed blocks, about nine bytes each.  They are dealt to
buckets by the smallest five-word hash inside them: equal windows meet in one
bucket, and neighbouring windows mostly share it, so their places are kept as
runs.  Repeats inside a block are settled before the shuffle, so a window that
a third of all documents hold reaches its bucket once for each block.  Where a
phrase recurs in very many different windows, its bucket is split further by
the windows' own hashes; the windows are counted first to find such buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.tables import corpus_table, written
from tallyrank.llm.words import as_bytes, hash_sequences, hash_words, mix, runs

#: Text bytes of one block, and those whose windows share a bucket on average.
BLOCK_BYTES = BUCKET_BYTES = 16 << 20
#: Windows above which a bucket is split; an average one has about a third.
BUCKET_WINDOWS = 8 << 20


def _anchors(words: np.ndarray, window: int) -> np.ndarray:
    """For each window, the smallest hash of five consecutive words (fewer in short windows)."""
    length = min(5, window)
    least, span, wanted = hash_sequences(words, length), 1, window - length + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return least


def _planes(values: np.ndarray) -> bytes:
    """Numbers byte by byte, so that the bytes they share compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _numbers(planes: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(size, -1).T).view(kind).ravel()


def _repeats(keys: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Marks windows for which an equal one lies earlier."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    shared = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
    shared = shared[np.lexsort((starts[shared], docs[shared], keys[shared]))]
    opens = np.concatenate(([True], keys[shared[1:]] != keys[shared[:-1]])) if len(shared) else np.empty(0, bool)
    first = shared[opens][np.cumsum(opens) - 1]
    marks = np.zeros(len(keys), dtype=bool)
    marks[shared] = (docs[shared] != docs[first]) | (starts[shared] != starts[first])
    return marks


def _run_edges(*values: np.ndarray) -> np.ndarray:
    """Where a new run begins: any of the values changes."""
    change = np.zeros(len(values[0]), dtype=bool)
    change[:1] = True
    for v in values:
        change[1:] |= v[1:] != v[:-1]
    return np.flatnonzero(change)


def _windows(ids: np.ndarray, texts: list[bytes], window: int, buckets: int) -> tuple[np.ndarray, ...]:
    """Hash, bucket, document and start of each window of a block, and whether it repeats an earlier one there."""
    keys, deals, docs, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int32)], [ids[:0]], [np.empty(0, np.uint32)]
    for low, high in runs(texts):
        words, bounds = hash_words(texts[low:high], fold_case=False)
        if len(words) < window:
            continue
        first = np.arange(len(words) - window + 1)
        text = np.searchsorted(bounds, first, side="right") - 1
        inside = first + window <= bounds[text + 1]
        keys.append(hash_sequences(words, window)[inside])
        deals.append((mix(_anchors(words, window)[inside]) % np.uint64(buckets)).astype(np.int32))
        docs.append(ids[low + text[inside]])
        starts.append((first - bounds[text])[inside].astype(np.uint32))
    keys, deals, docs, starts = (np.concatenate(x) for x in (keys, deals, docs, starts))
    known = _repeats(keys, docs, starts) if len(keys) else np.empty(0, bool)
    return keys, deals, docs, starts, known


def _block_rows(ids: np.ndarray, texts: list[bytes], window: int, parts: np.ndarray) -> Iterator[dict]:
    """The windows of one block, packed by bucket; known repeats come without their hashes.

    ``parts`` says into how many each bucket is split.
    """
    keys, deals, docs, starts, known = _windows(ids, texts, window, len(parts))
    if not len(keys):
        return
    own_part = np.where(known, 0, mix(keys) % parts[deals].astype(np.uint64)).astype(np.int64)
    deals = ((np.cumsum(parts) - parts)[deals] + own_part).astype(np.int32)
    edges = _run_edges(deals, docs, known, starts - np.arange(len(starts), dtype=np.uint32))
    lengths = np.diff(np.append(edges, len(keys)))
    for repeated in (False, True):
        own = np.flatnonzero(known[edges] == repeated)
        own = own[np.argsort(deals[edges[own]], kind="stable")]
        cuts = np.flatnonzero(np.diff(deals[edges[own]])) + 1
        for part in np.split(own, cuts) if len(own) else []:
            at = np.repeat(edges[part] - np.concatenate(([0], np.cumsum(lengths[part])[:-1])), lengths[part])
            yield {"bucket": int(deals[edges[part[0]]]), "docs": _planes(docs[edges[part]]),
                   "starts": _planes(starts[edges[part]]), "lengths": _planes(lengths[part].astype(np.uint32)),
                   "hashes": None if repeated else keys[at + np.arange(len(at))].tobytes()}


_BLOCK = pa.schema([("bucket", pa.int32()), ("docs", pa.binary()), ("starts", pa.binary()),
                    ("lengths", pa.binary()), ("hashes", pa.binary())])
_RUNS = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("length", pa.int32())])


def _repeated_runs(table: pa.Table) -> pa.Table:
    """Runs of repeated windows among all blocks of one bucket."""
    found = []
    keys, docs, starts = [], [], []
    for row in table.to_pylist():
        own = [_numbers(row["docs"], np.int64), _numbers(row["starts"], np.uint32),
               _numbers(row["lengths"], np.uint32).astype(np.int64)]
        if row["hashes"] is None:
            found.append(own)
            continue
        keys.append(np.frombuffer(row["hashes"], dtype=np.uint64))
        docs.append(np.repeat(own[0], own[2]))
        offsets = np.arange(len(keys[-1])) - np.repeat(np.cumsum(own[2]) - own[2], own[2])
        starts.append((np.repeat(own[1], own[2]) + offsets).astype(np.uint32))
    if keys:
        keys, docs, starts = (np.concatenate(x) for x in (keys, docs, starts))
        repeated = _repeats(keys, docs, starts)
        docs, starts = docs[repeated], starts[repeated]
        if len(docs):
            edges = _run_edges(docs, starts - np.arange(len(starts), dtype=np.uint32))
            found.append([docs[edges], starts[edges], np.diff(np.append(edges, len(docs)))])
    columns = [np.concatenate([f[i] for f in found]) if found else [] for i in range(3)]
    return pa.table([pa.array(c, t) for c, t in zip(columns, _RUNS.types)], schema=_RUNS)


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, found in zip(as_bytes(batch.column("text")), batch.column("runs").to_pylist()):
            words = text.split()
            removed, intervals = 0, []
            if found:
                change = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(change, [r["start"] for r in found], 1)
                np.add.at(change, [r["start"] + r["length"] + window - 1 for r in found], -1)
                covered = np.cumsum(change) > 0
                edges = np.flatnonzero(np.diff(np.concatenate(([False], covered)).astype(np.int8))).tolist()
                intervals = list(zip(edges[::2], edges[1::2]))
                removed = int(covered.sum())
                ends = [0, *edges, len(words)]
                words = [w for a, b in zip(ends[::2], ends[1::2]) for w in words[a:b]]
            rows.append((len(words) + removed, removed, [{"first": a, "last": b} for a, b in intervals], b" ".join(words)))
        n, removed, intervals, kept = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(intervals, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
             pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "removed", "kept_text"])


def without_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove words covered by a window that also starts earlier in the corpus.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words are
    runs of characters other than ASCII white space.  A window is ``window``
    consecutive words of one document; earlier means a smaller ``doc_id``, or a
    smaller start in the same document.  Windows are judged on the input.

    Returns for every row ``doc_id, n_words, n_removed, removed`` (maximal
    intervals of words: first, and last exclusive) and ``kept_text`` (the other
    words, joined by one space).  Null texts have no words.  Rows that repeat a
    ``doc_id`` are not earlier than each other; a row without one is returned
    whole and takes no part in the comparison.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES

    def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
        for batch in batches:
            batch = batch.sort_by("doc_id")
            ids, own = batch.column("doc_id").to_numpy(), as_bytes(batch.column("text"))
            for low, high in runs(own, BLOCK_BYTES):
                yield ids[low:high], own[low:high]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for ids, own in text_blocks(batches):
            _, deals, _, _, known = _windows(ids, own, window, buckets)
            total += np.bincount(deals[~known], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held])], ["bucket", "n"])

    named = texts.where("doc_id is not null")
    parts, most = np.ones(buckets, dtype=np.int64), BUCKET_WINDOWS
    for row in (named.mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
                .where(F.col("n") > most).collect()):
        parts[row.bucket] = -(-row.n // most)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, own in text_blocks(batches):
            for row in _block_rows(ids, own, window, parts):
                yield pa.RecordBatch.from_pylist([row], _BLOCK)

    blocks = named.mapInArrow(
        pack, "bucket int, docs binary, starts binary, lengths binary, hashes binary")
    repeated = blocks.groupBy("bucket").applyInArrow(_repeated_runs, "doc_id long, start int, length int")
    by_document = written(repeated.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("runs")),
                          "repeated-runs")
    return texts.join(by_document, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        lambda batches: _cut(batches, window),
        "doc_id long, n_words long, n_removed long, removed array<struct<first:int,last:int>>, kept_text string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` without passages of 20 words that stand earlier in the table."""
    cut = without_repeated_passages(corpus_table(spark, data_dir, "documents"), window=20)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
