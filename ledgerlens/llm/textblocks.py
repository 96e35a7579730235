"""Words and word shingles of whole texts, hashed with numpy straight from Arrow's buffers.

Texts are taken as UTF-8 bytes. A word is a maximal run of bytes outside ``[\\x20\\x09-\\x0D]``, so
no Python string is made per word. All hashes are 64 bits wide and depend only on the bytes, which
keeps them equal across tasks and runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
LONG_WORD = 256
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 2**64)
_ORDER = np.random.default_rng(21).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_powers: list[np.ndarray] = []


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def powers(n: int) -> list[np.ndarray]:
    """``base**i`` and its inverse modulo 2**64 for ``i < n``, kept for the next call."""
    global _powers
    if not _powers or len(_powers[0]) < n:
        made = []
        for base in (_BASE, _UNBASE):
            steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        _powers = made
    return _powers


def bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each row starts (one more entry than rows)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[
        column.offset : column.offset + len(column) + 1
    ].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows of about ``most`` bytes, one row at least: first row, end row, bytes, offsets."""
    data, at = bytes_of(column)
    first = 0
    while first < len(at) - 1:
        end = max(first + 1, int(np.searchsorted(at, at[first] + most, side="right")) - 1)
        yield first, end, data[at[first] : at[end]], at[first : end + 1] - at[first]
        first = end


def word_bounds(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words of a block, and the first word of each row (and the end)."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~SPACE[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = at[(at > 0) & (at < len(data))]
    opens[edges] = inside[1:-1][edges]
    closes[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, at)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word.

    It is a polynomial modulo 2**64, which some pairs of texts of 1,024 bytes and more share by their pattern. So
    words over ``LONG_WORD`` bytes take a cryptographic hash.
    """
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * up[: len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        hashes[i] = int.from_bytes(hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest(), "little")
    return hashes


def shingle_sets(data: np.ndarray, at: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed shingles of every row, sorted within it, and where each row's set starts.

    A row with fewer words than a shingle has all its words as its only shingle; a row without
    words has none.
    """
    starts, ends, first = word_bounds(data, at)
    hashes = word_hashes(data, starts, ends)
    counts = np.diff(first)
    sizes = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    row = np.repeat(np.arange(len(counts)), sizes)
    begin = first[:-1][row] + np.arange(bounds[-1]) - bounds[:-1][row]
    left = first[1:][row] - begin
    total = np.zeros(len(begin), dtype=np.uint64)
    for i in range(words):
        here = np.flatnonzero(left > i) if i else slice(None)
        total[here] += hashes[begin[here] + i] * _ORDER[i]
    shingles = mixed(total)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        shingles[a:b].sort()
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[bounds[:-1][sizes > 0]] = True
    kept = np.concatenate([[0], np.cumsum(new)])
    return shingles[new], kept[bounds]
