"""Word and shingle hashes of whole texts, computed on Arrow buffers.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.  Words get a
polynomial hash from prefix sums over the bytes, so a block of texts costs a fixed number of
array operations and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_BLOCK = 1 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest block seen."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, bounds)`` of runs of whole texts of about a megabyte; null is empty."""
    column = column.fill_null("").cast(pa.large_binary())
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + _BLOCK, "right")) - 1)
        yield row, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def word_spans(
    data: np.ndarray, bounds: np.ndarray, gaps: np.ndarray = _SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, word bounds)``: byte spans of the words, and where each text's words begin.
    ``gaps`` tells for each of the 256 bytes whether it separates words."""
    filled = np.zeros(len(data) + 2, dtype=bool)
    filled[1:-1] = ~gaps[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    starts = np.flatnonzero(filled[1:] & (~filled[:-1] | edge))
    ends = np.flatnonzero(filled[:-1] & (~filled[1:] | edge))
    return starts, ends, np.searchsorted(starts, bounds)


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which the hash of any span of ``data`` follows."""
    _Powers.reach(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * _Powers.up[: len(data)], out=total[1:])
    return total


def span_hashes(total: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all spans of ``length`` bytes."""
    return mixed((total[length:] - total[:-length]) * _Powers.down[: len(total) - length])


def spans_hashes(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans from ``starts`` to ``ends``."""
    return mixed((total[ends] - total[starts]) * _Powers.down[starts])


def word_hashes(data: np.ndarray, bounds: np.ndarray, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """``(hash of each word, word bounds of each text)``."""
    starts, ends, word_bounds = word_spans(data, bounds, gaps)
    total = byte_sums(_LOWER[data])
    return spans_hashes(total, starts, ends), word_bounds


def joined_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for every run of ``n`` consecutive words."""
    rows = max(0, len(hashes) - n + 1)
    out = np.full(rows, n, dtype=np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + hashes[k : k + rows]
    return mixed(out)


def shingle_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``n``-word shingles.

    A text with fewer words has its whole sequence as its one shingle; a text without words
    or a null has none.
    """
    for _, data, bounds in text_blocks(column):
        hashes, at = word_hashes(data, bounds)
        runs = joined_hashes(hashes, n)
        for start, stop in zip(at[:-1], at[1:]):
            if stop - start >= n:
                yield np.unique(runs[start : stop - n + 1])
            else:
                yield joined_hashes(hashes[start:stop], stop - start) if stop > start else runs[:0]
