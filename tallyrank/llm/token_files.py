"""Tokenised corpora as files of token ids with Elias-Fano boundaries.

A file row is a block: the ids of many documents one after another, and where
each document ends.  The ends rise, so they are stored as an Elias-Fano
sequence: the low bits of each number in full, the high bits in unary.  That
takes about two bits and the low bits for a document, and a select structure
finds any boundary without reading the others.
"""

from __future__ import annotations

import itertools
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyrank.llm.tables import corpus_table
from tallyrank.llm.words import BASE, INVERSE, as_bytes, mix, powers, size_runs
from tallyrank.session import run_folder

#: Text bytes encoded for one block.
BLOCK_BYTES = 1 << 20
#: Every how many-th one bit the select structure remembers.
SAMPLE = 256
#: Distinct words after which a process forgets the older ones; each takes about 30 bytes.
REMEMBERED = 1_000_000
#: Bytes of a word, beyond which it is not remembered.
LONGEST = 100

# what a byte is: an ASCII letter, another visible ASCII character, ASCII white space, or, for a space before
# it, the beginning of a word, which no byte is that a wide space may begin with
_LETTER, _SIGN, _WHITE, _BEGINS = 1, 2, 4, 8
_BYTES = np.arange(256)
_LETTERS = np.isin(_BYTES | 32, np.arange(97, 123)) & (_BYTES < 128)
_KINDS = (_LETTER * _LETTERS + _SIGN * (~_LETTERS & (_BYTES > 32) & (_BYTES < 127))
          + _WHITE * np.isin(_BYTES, [32, *range(9, 14)])
          + _BEGINS * ~np.isin(_BYTES, [*range(33), 0xC2, 0xE1, 0xE2, 0xE3])).astype(np.uint8)
# two random 64-bit values for each byte, for two hashes of a word
_BYTE_VALUES = np.random.default_rng(2).integers(1, 2**63, (2, 256)).astype(np.uint64)


class EliasFano:
    """A rising sequence of numbers in near-minimal space."""

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes, samples: bytes):
        self.n, self.low_bits, self.low, self.high, self.samples = n, low_bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.uint64)
        n = len(values)
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits((values[:, None] >> shifts & np.uint64(1)).astype(np.uint8), bitorder="little")
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, dtype=np.uint8)
        bits[ones] = 1
        return cls(n, low_bits, low.tobytes(), np.packbits(bits, bitorder="little").tobytes(),
                   ones[::SAMPLE].astype(np.uint32).tobytes())

    def _low(self, first: int, last: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(last - first, dtype=np.int64)
        a, b = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8)[a // 8:b // 8 + 1], bitorder="little")[a % 8:][:b - a]
        return bits.reshape(-1, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, i: int) -> int:
        """The i-th number, from the bits after the nearest remembered one bit."""
        start = int(np.frombuffer(self.samples, np.uint32)[i // SAMPLE])
        skip, at = i % SAMPLE, start // 8
        data = np.frombuffer(self.high, np.uint8)
        seen = -int(np.unpackbits(data[at:at + 1], bitorder="little")[:start % 8].sum())
        while True:
            ones = np.flatnonzero(np.unpackbits(data[at:at + 64], bitorder="little"))
            if seen + len(ones) > skip:
                high = at * 8 + int(ones[skip - seen]) - i
                return (high << self.low_bits) + int(self._low(i, i + 1)[0])
            seen, at = seen + len(ones), at + 64

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        return ((ones - np.arange(self.n)) << self.low_bits) + self._low(0, self.n)


class WordEncoder:
    """Token ids of whole texts, remembering those of the words seen so far.

    Byte-level tokenizers cut texts before a space that a word follows, before any
    white space after a word, and after letters that a sign or digit follows.  So a
    text's ids are those of its words, each with its space, and its signs.
    All words of many texts are hashed and looked up with a few numpy calls; the
    library encodes only words that are new.  What is remembered lies in flat
    arrays: two hashes of the word, and where its ids begin and end.
    """

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        # the library cuts texts at special tokens before it looks at spaces
        special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(map(re.escape, special))) if special else None
        self.known = self.fresh = _Remembered.none(self.kind)

    def _encoded(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The library's ids of ``texts`` one after another, and how many each has."""
        ids, sizes = [np.empty(0, self.kind)], []
        for at in range(0, len(texts), 2_000):  # the library's results are large beside the ids
            found = [x.ids for x in self.tokenizer.encode_batch_fast(
                [t.decode("utf-8", "replace") for t in texts[at:at + 2_000]], add_special_tokens=False)]
            sizes += map(len, found)
            ids.append(np.fromiter(itertools.chain.from_iterable(found), self.kind))
        return np.concatenate(ids), np.array(sizes, dtype=np.int64)

    def _learn(self, words: _Remembered) -> None:
        """Remember ``words``; once there are too many, forget all but the latest."""
        self.fresh = self.fresh.with_others(words)
        if len(self.fresh.keys) > len(self.known.keys) // 4:
            full = len(self.known.keys) + len(self.fresh.keys) > REMEMBERED
            self.known, self.fresh = self.fresh if full else self.known.with_others(self.fresh), _Remembered.none(self.kind)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``texts`` one after another, and how many each text has."""
        joined = b"".join(texts)
        if self.special is not None and self.special.search(joined):
            return self._encoded(texts)
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        if not joined:
            return np.empty(0, self.kind), np.zeros(len(texts), np.int64)
        data = np.frombuffer(joined, np.uint8)
        begins = np.cumsum(sizes) - sizes
        kinds = _KINDS[data]
        starts = (data == 32) & np.append(kinds[1:] & _BEGINS > 0, False)
        starts[1:] |= (kinds[:-1] & _LETTER > 0) & (kinds[1:] & _SIGN > 0)
        starts[1:] |= (kinds[:-1] & (_LETTER | _SIGN) > 0) & (kinds[1:] & _WHITE > 0)
        starts[begins[sizes > 0]] = True
        starts = np.flatnonzero(starts)
        ends = np.append(starts[1:], len(data))

        keys, checks = (_hashes(data, starts, values) for values in _BYTE_VALUES)
        distinct, example, of = np.unique(keys, return_index=True, return_inverse=True)
        if (checks[example][of] != checks).any():  # two words with one hash
            return self._encoded(texts)
        checks = checks[example]
        new = ~(self.known.has(distinct, checks) | self.fresh.has(distinct, checks))
        long = ends[example] - starts[example] > LONGEST
        own_ids, own_sizes = self._encoded([joined[a:b] for a, b in zip(starts[example[new]], ends[example[new]])])
        own_first = np.cumsum(own_sizes) - own_sizes
        own = _Remembered(distinct[new], checks[new], own_first.astype(np.int32), own_sizes.astype(np.int32), own_ids)

        ids, first, count, before = [], np.empty(len(distinct), np.int64), np.empty(len(distinct), np.int64), 0
        for table in (self.known, self.fresh, own):
            here = table.has(distinct, checks)
            place = np.searchsorted(table.keys, distinct[here])
            first[here], count[here] = table.first[place] + before, table.count[place]
            ids.append(table.ids)
            before += len(table.ids)
        self._learn(own.only(~long[new]))
        sizes_of = count[of]
        ends_of = np.cumsum(sizes_of)
        taken = np.repeat(first[of] - ends_of + sizes_of, sizes_of) + np.arange(ends_of[-1])
        words_before = np.searchsorted(starts, np.append(begins, len(data)))
        return np.concatenate(ids)[taken], np.diff(np.append(0, ends_of)[words_before])


class _Remembered(NamedTuple):
    """Words by rising hash, with the places of their ids in ``ids``."""

    keys: np.ndarray
    checks: np.ndarray
    first: np.ndarray
    count: np.ndarray
    ids: np.ndarray

    @classmethod
    def none(cls, kind: np.dtype) -> _Remembered:
        hashes, places = np.empty(0, np.uint64), np.empty(0, np.int32)
        return cls(hashes, hashes, places, places, np.empty(0, kind))

    def has(self, keys: np.ndarray, checks: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys), bool)
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return (self.keys[place] == keys) & (self.checks[place] == checks)

    def only(self, chosen: np.ndarray) -> _Remembered:
        return _Remembered(self.keys[chosen], self.checks[chosen], self.first[chosen], self.count[chosen], self.ids)

    def with_others(self, other: _Remembered) -> _Remembered:
        """Both, which have no hash in common unless two words share it; then either stays."""
        keys = np.concatenate((self.keys, other.keys))
        order = np.argsort(keys, kind="stable")
        columns = (np.concatenate(pair)[order] for pair in (
            (self.checks, other.checks), (self.first, other.first + np.int32(len(self.ids))), (self.count, other.count)))
        return _Remembered(keys[order], *columns, np.concatenate((self.ids, other.ids)))


def _hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to the next."""
    sums = np.add.reduceat(values[data] * powers(BASE, len(data)), starts)
    return mix(sums * powers(INVERSE, len(data))[starts])


@lru_cache(maxsize=1)
def word_encoder(tokenizer: str) -> WordEncoder:
    """The encoder of this process, which later tasks find with its words."""
    return WordEncoder(tokenizer)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode ``docs(doc_id, text)`` and write the ids to ``path`` by rising ``doc_id``.

    ``tokenizer`` is the JSON text of a byte-level tokenizer.  ``end_id`` follows
    every document; a null or empty text is that id alone.  Documents without a
    ``doc_id`` come first, and rows that repeat one are written one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, written = word_encoder(shared.value), 0
        for batch in batches:
            texts = batch.column("text").fill_null("")
            for low, high in size_runs(pc.binary_length(texts).to_pylist(), BLOCK_BYTES):
                ids, sizes = encoder.encode(as_bytes(texts[low:high]))
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                ends = EliasFano.of(np.cumsum(sizes + 1))
                row = {"part": TaskContext.get().partitionId(), "first": written,
                       "doc_ids": batch.column("doc_id")[low:high].to_pylist(), "n_ids": int(ends.select(ends.n - 1)),
                       "id_bytes": encoder.kind.itemsize, "ids": ids.tobytes(),
                       "low_bits": ends.low_bits, "low": ends.low, "high": ends.high, "samples": ends.samples}
                written += row["n_ids"]
                yield pa.RecordBatch.from_pylist([row], _FILE)

    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(encode, FILE_COLUMNS).write.parquet(path)


FILE_COLUMNS = ("part int, first long, doc_ids array<long>, n_ids long, id_bytes int, ids binary, low_bits int, "
                "low binary, high binary, samples binary")
_FILE = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                   ("n_ids", pa.int64()), ("id_bytes", pa.int32()), ("ids", pa.binary()), ("low_bits", pa.int32()),
                   ("low", pa.binary()), ("high", pa.binary()), ("samples", pa.binary())])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32, ids`` of every document written to ``path``.

    ``start`` is the number of ids before the document in the whole corpus; the
    checksum is over its ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(FILE_COLUMNS).parquet(path)
    # one row for each part, of which there are as many as tasks wrote files
    before = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = len(row["doc_ids"])
                ends = EliasFano(n, row["low_bits"], row["low"], row["high"], row["samples"]).all()
                starts = np.concatenate(([0], ends[:-1]))
                ids = np.frombuffer(row["ids"], dtype=f"<u{row['id_bytes']}").astype("<i4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                lists = pa.ListArray.from_arrays(pa.array(np.append(starts, ends[-1:]), pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first"] + row["before"]),
                     pa.array(ends - starts), pa.array(sums, pa.int64()), lists],
                    ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    return blocks.join(F.broadcast(before), "part").mapInArrow(
        split, "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>")


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``documents`` as token ids and describe what the files hold.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        tokenizer = file.read()
    path = run_folder(spark, "token-files")
    write_token_files(corpus_table(spark, data_dir, "documents"), path, tokenizer)
    return read_token_files(spark, path).drop("ids")
