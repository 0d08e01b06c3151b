"""Vectorised word work on UTF-8 text columns inside Arrow tasks.

A word is a run of bytes other than space and 0x09-0x0D.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4_000_000
SPACES = b" \t\n\x0b\x0c\r"
_SPACE = np.zeros(256, bool)
_SPACE[list(SPACES)] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a fixed bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(seed: int, fold_case: bool = False) -> np.ndarray:
    """One pseudo-random 64-bit value per byte; with fold_case, A-Z share those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(2 * seed + 1))
    if fold_case:
        values[65:91] = values[97:123]
    return values


_LETTERS = {fold: np.where(_SPACE, np.uint64(0), byte_values(11, fold)) for fold in (False, True)}
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def powers_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        grown = np.full(max(n, 2 * len(_powers)), _BASE)
        grown[0] = 1
        _powers = np.cumprod(grown)
    return _powers


@dataclass
class Texts:
    """The bytes of several texts and where each begins and ends."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def texts_of(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """Cut a string column into runs of whole texts of about slice_bytes; null counts as empty.

    Yields the row number of the first text of each run, and the run.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, Texts(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def word_starts(texts: Texts) -> np.ndarray:
    """Byte positions at which words start."""
    if len(texts.data) == 0:
        return np.zeros(0, np.int64)
    space = _SPACE[texts.data]
    fresh = np.empty(len(space), bool)
    fresh[0], fresh[1:] = True, space[:-1]
    fresh[texts.bounds[texts.bounds < len(space)]] = True
    return np.flatnonzero(fresh & ~space)


def word_counts(texts: Texts) -> np.ndarray:
    """Number of words of each text."""
    return np.diff(np.searchsorted(word_starts(texts), texts.bounds))


def word_hashes(texts: Texts, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, and the word bounds of each text in them."""
    starts = word_starts(texts)
    bounds = np.searchsorted(starts, texts.bounds)
    if len(starts) == 0:
        return np.zeros(0, np.uint64), bounds
    spans = np.diff(np.append(starts, len(texts.data)))
    within = np.arange(starts[0], len(texts.data), dtype=np.int64) - np.repeat(starts, spans)
    values = _LETTERS[fold_case][texts.data[starts[0] :]]
    values *= powers_to(int(spans.max()))[within]
    return mix(np.add.reduceat(values, starts - starts[0])), bounds


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of the n-word runs of one text; a shorter text is one run."""
    n = min(n, len(hashes))
    if n == 0:
        return np.zeros(0, np.uint64)
    count = len(hashes) - n + 1
    runs = np.full(count, np.uint64(n))
    for k in range(n):
        runs = runs * _BASE + hashes[k : k + count]
    return np.unique(mix(runs))
