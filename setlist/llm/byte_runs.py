"""Runs of bytes between separators in whole Arrow text columns, with 64-bit hashes of any byte range.

Works on the column's UTF-8 buffer with NumPy, so no Python string is made per run. Separators are
ASCII bytes, which never occur inside a longer UTF-8 character.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from setlist.llm.words import mix, text_bytes

CHUNK = 1 << 20  # bytes hashed at a time; bounds the working arrays
_FACTOR = 0xD1342543DE82EF95
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_VALUES = np.random.default_rng(20260214).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = _VALUES.copy()
_LOWER[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]
_powers: list[np.ndarray] = []


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is true for the bytes of the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


def range_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What ``range_hashes`` needs to hash any range of ``values``, which are bytes or 64-bit hashes."""
    if not _powers or len(_powers[0]) <= len(values):
        _powers.clear()
        for factor in (_FACTOR, _INVERSE):
            steps = np.full(max(len(values) + 1, CHUNK * 2), factor, np.uint64)
            steps[0] = 1
            _powers.append(np.multiply.accumulate(steps))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((_VALUES[values] if values.dtype == np.uint8 else values) * _powers[0][: len(values)], out=sums[1:])
    return sums, _powers[1][: len(sums)]


def range_hashes(sums: tuple[np.ndarray, np.ndarray], starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Hashes of the ranges from ``starts`` to ``ends``; equal ranges hash alike wherever they are."""
    return mix((sums[0][ends] - sums[0][starts]) * sums[1][starts])


def runs(column: pa.Array, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every maximal run of bytes that are not separators, in order: its hash (ASCII capitals as small
    letters), the bytes where it starts and ends, and the index of its text. Null texts have none."""
    data, offsets = text_bytes(column)
    found = []
    low = 0
    while low < len(data):
        high = min(low + CHUNK, len(data))
        text_end = int(offsets[np.searchsorted(offsets, high)])
        while high < text_end and not separators[data[high]]:
            high += 1
        part = data[low:high]
        inside = ~separators[part]
        cuts = offsets[np.searchsorted(offsets, low, "right") : np.searchsorted(offsets, high)] - low
        opens, closes = inside.copy(), inside.copy()
        before, after = ~inside[:-1], ~inside[1:]
        before[cuts - 1] = True
        after[cuts - 1] = True
        opens[1:] &= before
        closes[:-1] &= after
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        found.append((range_hashes(range_sums(_LOWER[part]), starts, ends), starts + low, ends + low))
        low = high
    if not found:
        found.append((np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)))
    hashes, starts, ends = (np.concatenate(parts) for parts in zip(*found))
    return hashes, starts, ends, np.searchsorted(offsets, starts, "right") - 1
