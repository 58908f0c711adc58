"""Removing lines that recur in many documents.

Distinct lines are known by 128-bit hashes.  They are dealt to shards, and each
shard gets a minimal perfect hash: a function that gives every line of the
shard its own place in plain arrays of fingerprints, document counts and
newest documents, at about three bits a line beside the arrays.  Documents
probe these arrays; no line's text is ever moved or joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.tables import corpus_table, written
from tallyrank.llm.words import FOLD_CASE, as_bytes, mix

#: Lines in one shard, and probes sent to one copy of it, on average.
SHARD_LINES = 500_000

_BLANK = b" \t\n\r\x0b\x0c"


class PerfectHash:
    """A minimal perfect hash of 128-bit keys, given as two arrays of halves.

    Keys that have a bit of the first level to themselves are placed there; the
    others go on to the next level with a new hash (Limasset et al., "Fast and
    scalable minimal perfect hashing for massive key sets").
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks, base = [], 0
        for bits in levels:
            self.ranks.append(base + np.cumsum(bits, dtype=np.int64) - 1)
            base = int(self.ranks[-1][-1]) + 1

    @staticmethod
    def _spots(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(high + mix(low + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        levels = []
        while len(high):
            size = 2 * len(high)
            spots = cls._spots(high, low, len(levels), size)
            alone = np.bincount(spots, minlength=size) == 1
            levels.append(alone)
            left = ~alone[spots]
            high, low = high[left], low[left]
        return cls(levels)

    def places(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The place of each key; any place or -1 for a key the hash was not made of."""
        found = np.full(len(high), -1, dtype=np.int64)
        open_keys = np.arange(len(high))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            spots = self._spots(high[open_keys], low[open_keys], level, len(bits))
            hit = bits[spots]
            found[open_keys[hit]] = ranks[spots[hit]]
            open_keys = open_keys[~hit]
        return found


def line_keys(text: bytes, least_length: int) -> list[bytes | None]:
    """A 128-bit hash for each line; None for lines of fewer characters once stripped."""
    keys = []
    for line in text.split(b"\n"):
        line = line.strip(_BLANK)
        long = len(line) >= least_length and (line.isascii() or len(line.decode()) >= least_length)
        keys.append(xxhash.xxh3_128_digest(line.translate(FOLD_CASE)) if long else None)
    return keys


def _halves(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.frombuffer(b"".join(keys), dtype=np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


_INDEX = pa.schema([("shard", pa.int32()), ("n_probes", pa.int64()), ("sizes", pa.list_(pa.int64())),
                    ("levels", pa.list_(pa.binary())), ("fingerprints", pa.binary()), ("counts", pa.binary()),
                    ("newest", pa.binary())])
_INDEX_COLUMNS = ("shard int, n_probes long, sizes array<long>, levels array<binary>, fingerprints binary, "
                  "counts binary, newest binary")


def _index_shard(lines: pa.Table) -> pa.Table:
    """The perfect hash and the arrays of one shard, as one row."""
    high, low, n, newest = (lines.column(c).to_numpy() for c in ("high", "low", "n", "newest"))
    high, low = high.view(np.uint64), low.view(np.uint64)
    lookup = PerfectHash.of(high, low)
    order = np.argsort(lookup.places(high, low))
    return pa.Table.from_pylist([{
        "shard": lines.column("shard")[0].as_py(), "n_probes": int(n.sum()),
        "sizes": [len(bits) for bits in lookup.levels],
        "levels": [np.packbits(bits).tobytes() for bits in lookup.levels],
        "fingerprints": low[order].tobytes(), "counts": np.minimum(n[order], 2**32 - 1).astype(np.uint32).tobytes(),
        "newest": newest[order].tobytes()}], _INDEX)


def _probe(batches: Iterator[pa.RecordBatch], least_documents: int) -> Iterator[pa.RecordBatch]:
    """Lines to drop: rows follow the index row of their shard."""
    lookup = None
    for batch in batches:
        index_rows = np.flatnonzero(batch.column("fingerprints").is_valid().to_numpy(zero_copy_only=False))
        edges = [0, *index_rows.tolist(), batch.num_rows]
        for first, last in zip(edges[:-1], edges[1:]):
            if first in index_rows:
                row = batch.slice(first, 1).to_pylist()[0]
                lookup = PerfectHash([np.unpackbits(np.frombuffer(bits, np.uint8), count=size).astype(bool)
                                      for bits, size in zip(row["levels"], row["sizes"])])
                fingerprints = np.frombuffer(row["fingerprints"], np.uint64)
                counts = np.frombuffer(row["counts"], np.uint32)
                newest = np.frombuffer(row["newest"], np.int64)
                first += 1
            if first < last:
                own = batch.slice(first, last - first)
                high, low = (own.column(c).to_numpy().view(np.uint64) for c in ("high", "low"))
                places = lookup.places(high, low)
                known = (places >= 0) & (fingerprints[places] == low)
                drop = known & (counts[places] >= least_documents) & (newest[places] != own.column("doc_id").to_numpy())
                yield own.select(["doc_id", "high", "low"]).filter(pa.array(drop))


def without_repeated_lines(docs: DataFrame, least_documents: int = 3, least_length: int = 20) -> DataFrame:
    """Drop lines found in many documents from all of them but the newest.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Lines end
    at a newline.  They are compared without the ASCII white space at both ends
    and with A-Z in lower case; only lines of at least ``least_length``
    characters, found in at least ``least_documents`` documents, are dropped,
    and the document with the largest ``doc_id`` keeps its own.

    Returns for every row ``doc_id, n_lines, n_dropped, kept_text``.  A null or
    empty text is one empty line.  Rows that repeat a ``doc_id`` count as further
    documents and share its fate.  A row without a ``doc_id`` is returned whole
    and not counted.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [set(line_keys(text, least_length)) - {None} for text in as_bytes(batch.column("text"))]
            high, low = _halves([key for each in own for key in each])
            ids = np.repeat(batch.column("doc_id").to_numpy(), [len(each) for each in own])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(high), pa.array(low)], ["doc_id", "high", "low"])

    lines = written(texts.where("doc_id is not null").mapInArrow(keys, "doc_id long, high long, low long"), "line-keys")
    shards = 1 + lines.count() // SHARD_LINES
    shard = F.pmod("high", F.lit(shards)).cast("int").alias("shard")
    index = written(lines.groupBy("high", "low").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("newest"))
                    .select("*", shard).groupBy("shard").applyInArrow(_index_shard, _INDEX_COLUMNS), "line-index")

    # a shard with a very frequent line is copied, and its probes are dealt to the copies
    copies = F.ceil(F.col("n_probes") / (2 * SHARD_LINES)).cast("int")
    arrays = index.select(F.explode(F.sequence(F.lit(0), copies - 1)).alias("copy"), "*").drop("n_probes")
    probes = lines.select("*", shard).join(index.select("shard", copies.alias("copies")), "shard").select(
        "shard", F.pmod(F.xxhash64("doc_id"), "copies").cast("int").alias("copy"), "doc_id", "high", "low")
    dealt = (arrays.unionByName(probes, allowMissingColumns=True).repartition("shard", "copy")
             .sortWithinPartitions("shard", "copy", F.col("fingerprints").isNull()))
    dropped = dealt.mapInArrow(lambda rows: _probe(rows, least_documents), "doc_id long, high long, low long")
    by_document = dropped.groupBy("doc_id").agg(F.collect_set(F.struct("high", "low")).alias("dropped"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_lines, n_dropped, kept = [], [], []
            for text, found in zip(as_bytes(batch.column("text")), batch.column("dropped").to_pylist()):
                n_lines.append(text.count(b"\n") + 1)
                if found:
                    drop = {np.array([x["high"], x["low"]]).tobytes() for x in found}
                    own = [line for line, key in zip(text.split(b"\n"), line_keys(text, least_length)) if key not in drop]
                    n_dropped.append(n_lines[-1] - len(own))
                    text = b"\n".join(own)
                else:
                    n_dropped.append(0)
                kept.append(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_lines", "n_dropped", "kept_text"])

    return texts.join(by_document, "doc_id", "left").select("doc_id", "text", "dropped").mapInArrow(
        cut, "doc_id long, n_lines long, n_dropped long, kept_text string")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` without lines of 20 characters that three documents hold."""
    cut = without_repeated_lines(corpus_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
