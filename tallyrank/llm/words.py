"""Words of many texts as arrays of 64-bit hashes.

Spark hands a task its texts in Arrow batches.  The functions here treat a
run of texts as one byte string and find and hash all its words with a few
numpy calls, so no Python object is made for a word.  A word is a run of
bytes other than ASCII white space (space, tab, newline, vertical tab, form
feed, carriage return), which in UTF-8 is the same as a run of characters
other than those.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; longer texts are handled alone.
RUN_BYTES = 1 << 20

FOLD_CASE = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
# one random 64-bit value for each byte; white space adds nothing to a hash
_BYTE_VALUES = np.where(WHITE_SPACE, 0, np.random.default_rng(1).integers(1, 2**63, 256)).astype(np.uint64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(n, RUN_BYTES + 1)
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if size <= 16 * RUN_BYTES:  # a longer table serves one very long text only
            _powers[base] = known
    return known[:n]


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 texts of an Arrow column; null becomes empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def runs(texts: list[bytes], limit: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive slices of ``texts`` with at most ``limit`` bytes, or one text."""
    return size_runs(map(len, texts), limit)


def size_runs(sizes: Iterable[int], limit: int) -> Iterator[tuple[int, int]]:
    """As ``runs``, of texts whose lengths are known before the texts are at hand."""
    start = total = end = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield start, i
            start, total = i, 0
        total, end = total + size + 1, i + 1
    if start < end:
        yield start, end


def hash_words(texts: list[bytes], fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin.

    The second array has one entry more than ``texts``: text ``i`` has the
    words ``bounds[i]:bounds[i + 1]``.
    """
    joined = b" ".join(texts) + b" "
    if fold_case:
        joined = joined.translate(FOLD_CASE)
    data = np.frombuffer(joined, dtype=np.uint8)
    blank = WHITE_SPACE[data]
    starts = np.flatnonzero(~blank & np.concatenate(([True], blank[:-1])))
    ends = np.cumsum([len(t) + 1 for t in texts])
    bounds = np.concatenate(([0], np.searchsorted(starts, ends))).astype(np.int64)
    if not len(starts):
        return np.empty(0, dtype=np.uint64), bounds
    values = _BYTE_VALUES[data] * powers(BASE, len(data))
    sums = np.add.reduceat(values, starts)
    return mix(sums * powers(INVERSE, len(data))[starts]), bounds


def hash_sequences(words: np.ndarray, length: int) -> np.ndarray:
    """Rolling (Rabin-Karp) hashes of every ``length`` consecutive words."""
    if len(words) < length:
        return np.empty(0, dtype=np.uint64)
    weights = powers(BASE, len(words))
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(words * weights, dtype=np.uint64)))
    first = np.arange(len(words) - length + 1)
    return mix((sums[length:] - sums[:-length]) * powers(INVERSE, len(words))[first] + np.uint64(length))


def pack_numbers(values: np.ndarray) -> bytes:
    """64-bit numbers compressed byte by byte, so that the bytes they share cost little."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack_numbers(packed: bytes) -> np.ndarray:
    """The numbers of ``pack_numbers``, unsigned."""
    n = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 8 * n, "zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.uint64).ravel()
