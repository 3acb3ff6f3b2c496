"""Words of whole Arrow text columns as 64-bit hashes, computed on the raw UTF-8 bytes.

A word is a maximal run of bytes other than space and ``\\t \\n \\v \\f \\r``; ASCII letters count
in lower case. Hashing works on the column's byte buffer with a handful of NumPy passes, so no
Python string is made per word. Null texts have no words.

A word ``b0 b1 ...`` hashes to ``mix(T[b0] + T[b1]*P + T[b2]*P^2 + ...)`` modulo 2^64, with a fixed
random table ``T`` and an odd ``P``. Running sums over the buffer give every word at once; dividing
by ``P^start`` (``P`` is invertible modulo 2^64) removes the word's place in the buffer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

CHUNK = 1 << 20  # bytes hashed at a time; bounds the working arrays to some tens of MB
_FACTOR = 0x9E3779B97F4A7C15 & ~0x7 | 0x5
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _byte_table() -> np.ndarray:
    table = np.random.default_rng(20260101).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    table[_SPACE] = 0
    return table


_TABLE = _byte_table()
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def bytes_spread(values: np.ndarray) -> bytes:
    """The first bytes of all 64-bit values, then their second bytes, and so on. Of ascending hashes in one range, or of
    small counts, the first bytes hardly change, so the shuffle's compression takes them away."""
    return np.ascontiguousarray(values.astype(">u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def bytes_joined(packed: bytes) -> np.ndarray:
    """The values that ``bytes_spread`` packed."""
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(">u8").ravel().astype(np.uint64)


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """``P^i`` and ``P^-i`` for ``i < size``, kept for the usual chunk size."""
    room = max(CHUNK + (1 << 16), size)
    if room not in _powers:
        both = []
        for factor in (_FACTOR, _INVERSE):
            steps = np.full(room, factor, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        if size > CHUNK + (1 << 16):
            return both[0], both[1]
        _powers[room] = (both[0], both[1])
    return _powers[room]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets of the texts in them (one more than
    there are texts). A null text has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_string(column.type) and not pa.types.is_binary(column.type):
        column = column.cast(pa.string())
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) else b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def _word_edges(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; a word never crosses the start of a text."""
    space = _SPACE[data]
    opens = ~space
    closes = opens.copy()
    inner = text_starts[(text_starts > 0) & (text_starts < len(data))]
    before, after = space[:-1].copy(), space[1:].copy()
    before[inner - 1] = True
    after[inner - 1] = True
    opens[1:] &= before
    closes[:-1] &= after
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def _chunks(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about ``CHUNK`` bytes that end at white space or between texts."""
    start = 0
    while start < len(data):
        end = start + CHUNK
        if end < len(data):
            text_end = offsets[np.searchsorted(offsets, end)]
            while end < text_end:
                spaces = np.flatnonzero(_SPACE[data[end : min(end + 4096, text_end)]])
                if len(spaces):
                    end += int(spaces[0])
                    break
                end = min(end + 4096, int(text_end))
        yield start, min(end, len(data))
        start = end


def byte_hashes(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, Callable]]:
    """For each chunk of the column: start and end of its words, the index of each word's text, and
    a function that hashes byte ranges given by their starts and ends."""
    data, offsets = text_bytes(column)
    for low, high in _chunks(data, offsets):
        part = data[low:high]
        near = offsets[np.searchsorted(offsets, low) : np.searchsorted(offsets, high, "right")] - low
        opens, closes = _word_edges(part, near)
        power, inverse = _power_table(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_TABLE[part] * power[: len(part)], out=sums[1:])

        def hashes(starts: np.ndarray, ends: np.ndarray, sums=sums, inverse=inverse) -> np.ndarray:
            return mix((sums[ends] - sums[starts]) * inverse[starts])

        yield opens, closes, np.searchsorted(offsets, opens + low, "right") - 1, hashes


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the offsets of the texts in them."""
    found = [(hashes(opens, closes), texts) for opens, closes, texts, hashes in byte_hashes(column)]
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(column) + 1, np.int64)
    texts = np.concatenate([t for _, t in found])
    return np.concatenate([h for h, _ in found]), np.searchsorted(texts, np.arange(len(column) + 1))


def count_words(column: pa.Array) -> np.ndarray:
    """Number of words of each text."""
    data, offsets = text_bytes(column)
    starts = [_word_edges(data[a:b], offsets[np.searchsorted(offsets, a) : np.searchsorted(offsets, b, "right")] - a)[0] + a for a, b in _chunks(data, offsets)]
    return np.diff(np.searchsorted(np.concatenate(starts), offsets)) if starts else np.zeros(len(offsets) - 1, np.int64)


def slices(batch: pa.RecordBatch, text: str, most_bytes: int = 8 << 20, most_rows: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``most_bytes`` of text each (one row at least) and
    at most ``most_rows`` rows, which bounds the memory that work on the words needs."""
    _, offsets = text_bytes(batch.column(text))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1)
        end = min(end, start + most_rows, batch.num_rows)
        yield batch.slice(start, end - start)
        start = end
