"""Which keys are frequent over all blocks of a corpus, without bringing the keys to one place.

Every block of documents sends its distinct keys, cut to 32 bits, to hash ranges. A range adds up the
counts and answers each block with two bits per key: whether the total reaches ``least``, and whether
it reaches ``most``. Keys of a range that share their 32 bits are counted together, so totals may be too
high and never too low: the answer serves to leave keys out, not to count them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ASKED = "range long, block long, keys binary, counts binary"
ANSWERED = "block long, range long, frequent binary, hot binary"
_SHIFT = np.uint64(32)


def in_ranges(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Hash range of each 64-bit key; ascending keys have ascending ranges."""
    return ((keys >> _SHIFT) * np.uint64(ranges) >> _SHIFT).astype(np.int64)


def _short(keys: np.ndarray, ranges: int) -> np.ndarray:
    """The 32 bits below those that tell the range."""
    return (keys * np.uint64(ranges) >> _SHIFT).astype(np.uint32)


def ask(keys: np.ndarray, counts: np.ndarray, ranges: int, block: int, least: int) -> pa.Table:
    """One row per hash range with the distinct ascending ``keys`` of a block. Counts beyond ``least``
    are sent as powers of two."""
    at = in_ranges(keys, ranges)
    cuts = np.searchsorted(at, np.arange(ranges + 1))
    used = np.flatnonzero(np.diff(cuts))
    sent = np.where(counts <= least, counts, least + np.log2(np.maximum(counts, 1) / least)).astype(np.uint8)
    packed = [[x[cuts[k] : cuts[k + 1]].tobytes() for k in used] for x in (_short(keys, ranges), sent)]
    return pa.table([pa.array(used, pa.int64()), pa.array([block] * len(used), pa.int64()), *(pa.array(c, pa.binary()) for c in packed)], ["range", "block", "keys", "counts"])


def answer(asked: DataFrame, least: int, most: int) -> DataFrame:
    """For every asked row, which of its keys reach ``least`` and ``most`` over all blocks."""

    def run(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x.as_py(), np.uint32) for x in table.column("keys")]
        counts = np.frombuffer(b"".join(x.as_py() for x in table.column("counts")), np.uint8).astype(float)
        counts = np.where(counts <= least, counts, least * 2.0 ** np.maximum(counts - least, 0))
        _, inverse = np.unique(np.concatenate(parts), return_inverse=True)
        totals = np.bincount(inverse, counts)[inverse]
        cuts = np.cumsum([0, *map(len, parts)])
        bits = [[np.packbits(totals[a:b] >= bound).tobytes() for a, b in zip(cuts, cuts[1:])] for bound in (least, most)]
        return pa.table({"block": table.column("block"), "range": table.column("range"), "frequent": pa.array(bits[0], pa.binary()), "hot": pa.array(bits[1], pa.binary())})

    return asked.groupBy("range").applyInArrow(run, ANSWERED)


def answered(answers: pa.Table, keys: np.ndarray, ranges: int, column: str) -> np.ndarray:
    """The answers to a block, in the order of its distinct ascending ``keys``."""
    bits = dict(zip(answers.column("range").to_pylist(), answers.column(column).to_pylist()))
    sizes = np.bincount(in_ranges(keys, ranges), minlength=ranges)
    parts = [np.unpackbits(np.frombuffer(bits[k], np.uint8), count=sizes[k]) for k in np.flatnonzero(sizes)]
    return np.concatenate(parts).astype(bool) if parts else np.zeros(0, bool)
