"""Hashes of all words of a text column at once, straight from the Arrow buffers.

A word is a maximal run of bytes that are no separators. Its hash is a polynomial over random
64-bit codes of its bytes, read off one running sum, so that no word becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII character that is neither a letter nor a digit.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

_PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
_STEPS = _RANDOM.integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Bijective mixing of 64-bit values: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class _Powers:
    """Powers of the odd base and of its inverse modulo 2**64, as many as were asked for."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            inverse = pow(_BASE, -1, 1 << 64)
            steps = np.full(n, _BASE, np.uint64), np.full(n, inverse, np.uint64)
            for x in steps:
                x[0] = 1
            self.up, self.down = (np.cumprod(x, dtype=np.uint64) for x in steps)
        return self.up, self.down


_POWERS = _Powers()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the n + 1 offsets of the texts in them (null: empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_hashes(column: pa.Array, separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, starts, offsets): for each word its hash (A-Z count as a-z) and the byte where it starts, and for
    text i the words offsets[i] to offsets[i + 1]. Memory beyond the result is bounded by the longest word."""
    data, bounds = text_bytes(column)
    parts = np.zeros(256, bool)
    parts[list(separators)] = True
    n = len(data)
    within = ~parts[data]
    first = within.copy()  # a word starts where the byte before is a separator or another text's
    first[1:] &= ~within[:-1]
    edges = bounds[:-1][bounds[:-1] < n]
    first[edges] = within[edges]
    starts = np.flatnonzero(first)
    last = within.copy()
    last[:-1] &= ~within[1:] | first[1:]
    ends = np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _PIECE, "right")))
        a, b = int(starts[i]), int(ends[j - 1])
        up, down = _POWERS.upto(b - a + 1)
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_CODES[data[a:b]] * up[: b - a], out=total[1:])
        hashes[i:j] = mixed((total[ends[i:j] - a] - total[starts[i:j] - a]) * down[starts[i:j] - a])
        i = j
    return hashes, starts, np.searchsorted(starts, bounds)


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """For each text its set of shingles of ``width`` words as sorted distinct hashes. A shorter text with words has one
    element, the hash of its whole sequence; a text without words has none."""
    words, _, offsets = word_hashes(column)
    steps = _STEPS[:width]
    reach = max(0, len(words) - width + 1)
    shingles = mixed(sum((words[k : k + reach] * step for k, step in enumerate(steps)), np.zeros(reach, np.uint64)))
    out = []
    for i, j in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        if j - i >= width:
            x = np.sort(shingles[i : j - width + 1])
            out.append(x[np.append(True, x[1:] != x[:-1])])
        else:
            x = words[i:j]
            out.append(mixed((x * steps[: len(x)]).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(x))) if len(x) else x)
    return out


def small_batches(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts hold at most ``most`` bytes, a longer text alone."""
    for batch in batches:
        _, bounds = text_bytes(batch[column])
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + most, "right")) - 1)
            yield batch.slice(i, j - i)
            i = j
