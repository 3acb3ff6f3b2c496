"""Removal of passages that an earlier document already holds, found by sorting suffixes.

Every byte inside a string of ``length`` bytes that also starts in a document with a smaller id goes.
Strings are compared by a distributed merge sort of suffixes:

1. **Which suffixes to sort.** Each string is looked up at its anchor, the run of ``_GRAM`` bytes with
   the smallest hash in it. Neighbouring strings mostly share their anchor, and equal strings have equal
   anchors, so one suffix per anchor stands for all of them. Suffixes whose anchor no other document
   has are left out before anything is sent.
2. **Sorted runs.** A block of documents sorts its suffixes, each with the bytes before the anchor
   that its strings need, merges equal ones, and sends them to the anchor's hash range front-coded: only
   what a suffix does not share with the one before it.
3. **Merge.** A range merges its runs with a loser tree that compares two suffixes only beyond the
   prefix they are known to share with the last one put out. The common prefix lengths, which the merge
   yields on the way, tell which strings are equal after the anchor; among those, equal bytes before it
   decide. The smallest document id of each string goes back to the blocks.

An anchor that very many documents hold would bring all its surroundings to one range. Its strings are sent
one by one instead, each to the range of its own hash.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlist.llm import recurrence
from setlist.llm.byte_runs import range_hashes, range_sums
from setlist.llm.words import mix, text_bytes

_GRAM = 16  # bytes of an anchor
_BLOCK = 8 << 20  # text bytes sorted together
_CHUNK = 1 << 16  # string starts looked at together; a place in them takes 16 bits
_NONE = np.uint32(0xFFFFFFFF)
_HOT = 4096  # documents with an anchor beyond which its strings are sent one by one
_RUN = "range long, block long, shared binary, sizes binary, rest binary, before_sizes binary, before binary, docs binary"
_MASKS = "block long, range long, masks binary"


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and place of every anchor, and the first and last start of the strings it stands for."""
    width = length - _GRAM + 1
    found = []
    for low in range(0, len(data), _CHUNK - length):
        part = np.ascontiguousarray(data[low : low + _CHUNK - 1])
        if len(part) < length:
            break
        eights = np.ndarray(len(part) - 7, "<u8", part, strides=(1,)).copy()  # the eight bytes from each place on
        grams = eights[:-8] * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(32)
        grams += eights[8:]
        grams *= np.uint64(0xBF58476D1CE4E5B9)
        ranked = (grams >> np.uint64(32)).astype(np.uint32)
        ranked &= np.uint32(0xFFFF0000)
        ranked |= np.arange(len(grams), dtype=np.uint32)
        least, span = ranked, 1
        while span < width:  # smallest value of ever wider windows
            step = min(span, width - span)
            least = np.minimum(least[: len(least) - step], least[step:])
            span += step
        place = least & np.uint32(0xFFFF)
        for end in (offsets[np.searchsorted(offsets, low, "right") : np.searchsorted(offsets, low + len(part))] - low).tolist():
            place[max(end - length + 1, 0) : end] = _NONE  # these strings would cross into the next text
        edges = np.flatnonzero(np.r_[True, place[1:] != place[:-1], True])
        used = place[edges[:-1]] != _NONE
        at, first, last = place[edges[:-1]][used].astype(np.int64), edges[:-1][used], edges[1:][used] - 1
        found.append((mix(grams[at]), at + low, first + low, last + low))
    if not found:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _string_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.empty(len(starts), np.uint64)
    for low in range(0, len(data), _CHUNK):
        here = (starts >= low) & (starts < low + _CHUNK)
        hashes[here] = range_hashes(range_sums(data[low : low + _CHUNK + length]), starts[here] - low, starts[here] - low + length)
    return hashes


class _Suffixes:
    """The suffixes of one block that take part, sorted by range and content, equal ones merged."""

    def __init__(self, data, offsets, ids, found, frequent, hot, ranges, length):
        key, at, first, last = (x[frequent] for x in found)
        hot = hot[frequent]
        self.range = recurrence.in_ranges(key, ranges)
        if hot.any():  # one entry for each string of a hot anchor, sent by the string's own hash
            counts = (last - first + 1)[hot]
            single = np.repeat(first[hot], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            at = np.r_[at[~hot], np.repeat(at[hot], counts)]
            self.range = np.r_[self.range[~hot], recurrence.in_ranges(_string_hashes(data, single, length), ranges)]
            first, last = np.r_[first[~hot], single], np.r_[last[~hot], single]
        self.at, self.first, self.last = at, first, last
        doc = ids[np.searchsorted(offsets, at, "right") - 1]
        before = length - _GRAM
        sizes = np.stack([last + length - at, at - first], 1)  # bytes from the anchor on, and before it
        padded = np.r_[np.zeros(before, np.uint8), data, np.zeros(length, np.uint8)]
        around = np.lib.stride_tricks.sliding_window_view(padded, before + length)[at]
        rows = np.empty((len(at), 4 + length + 2 + before), np.uint8)  # compared byte by byte
        rows[:, :4] = self.range.astype(">u4").view(np.uint8).reshape(-1, 4)
        rows[:, 4:-before - 2] = around[:, before:] * (np.arange(length) < sizes[:, :1])
        rows[:, -before - 2:-before] = sizes
        rows[:, -before:] = around[:, before - 1 :: -1] * (np.arange(before) < sizes[:, 1:])
        order = np.argsort(rows.view(f"S{rows.shape[1]}").ravel(), kind="stable")
        rows, self.range, doc = rows[order], self.range[order], doc[order]
        new = np.ones(len(order), bool)
        new[1:] = (rows[1:] != rows[:-1]).any(1)
        self.entry = np.empty(len(order), np.int64)  # merged entry of each suffix
        self.entry[order] = np.cumsum(new) - 1
        self.doc = np.empty(len(order), np.int64)
        self.doc[order] = doc
        self.least = np.minimum.reduceat(doc, np.flatnonzero(new)) if len(order) else doc
        rows, self.range = rows[new], self.range[new]
        self.after, self.sizes = rows[:, 4:-before - 2], rows[:, -before - 2]
        self.before, self.before_sizes = rows[:, -before:], rows[:, -before - 1]

    def runs(self, block: int) -> pa.Table:
        """One front-coded run per range."""
        differs = np.ones(self.after.shape, bool)
        differs[1:] = self.after[1:] != self.after[:-1]
        shared = np.where(differs.any(1), differs.argmax(1), self.after.shape[1])
        starts = np.flatnonzero(np.r_[True, self.range[1:] != self.range[:-1]]) if len(self.range) else np.zeros(0, np.int64)
        shared[starts] = 0
        shared[1:] = np.minimum(shared[1:], np.minimum(self.sizes[1:], self.sizes[:-1]))
        place = np.arange(self.after.shape[1])
        rest = self.after[(place >= shared[:, None]) & (place < self.sizes[:, None])]
        before = self.before[np.arange(self.before.shape[1]) < self.before_sizes[:, None]]
        rest_cuts = np.r_[0, np.cumsum(self.sizes - shared)]
        before_cuts = np.r_[0, np.cumsum(self.before_sizes, dtype=np.int64)]
        rows = []
        for a, b in zip(starts, np.r_[starts[1:], len(self.range)]):
            parts = (shared[a:b].astype(np.uint8), self.sizes[a:b], rest[rest_cuts[a] : rest_cuts[b]], self.before_sizes[a:b], before[before_cuts[a] : before_cuts[b]], self.least[a:b])
            rows.append((int(self.range[a]), block, *(x.tobytes() for x in parts)))
        kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 6]
        names = ["range", "block", "shared", "sizes", "rest", "before_sizes", "before", "docs"]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 8, kinds)], names)


def decode(shared: np.ndarray, sizes: np.ndarray, rest: np.ndarray) -> list[bytes]:
    """The suffixes of a front-coded run."""
    rest, at, last, found = rest.tobytes(), 0, b"", []
    for known, size in zip(shared.tolist(), sizes.tolist()):
        end = at + size - known
        last = last[:known] + rest[at:end]
        found.append(last)
        at = end
    return found


def merge(runs: list[list[bytes]], shared: list[list[int]]) -> tuple[list[int], list[int]]:
    """Merge sorted runs of strings: for each string put out, its run, and how many bytes it shares
    with the one before.

    ``shared`` holds the bytes that each string shares with its predecessor in the run. Every contender in
    the loser tree knows how much it shares with the last string put out; of two, the one that shares more
    is smaller, and bytes are compared only where both share the same, from there on.
    """
    count = 1 << max(len(runs) - 1, 0).bit_length()
    current: list[bytes | None] = [run[0] if run else None for run in runs] + [None] * (count - len(runs))
    known = [0] * count
    place = [0] * len(runs)
    losers = [0] * count

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        x, y = current[a], current[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        h = known[a]
        if h != known[b]:
            return (a, b) if h > known[b] else (b, a)
        if x == y:
            known[max(a, b)] = len(x)
            return (a, b) if a < b else (b, a)
        end = min(len(x), len(y))
        while h < end and x[h] == y[h]:
            h += 1
        if x[h:] < y[h:]:
            known[b] = h
            return a, b
        known[a] = h
        return b, a

    winners = list(range(count))
    node = count
    while node > 1:
        half = node // 2
        played = [play(winners[2 * k], winners[2 * k + 1]) for k in range(half)]
        losers[half:node] = [loser for _, loser in played]
        winners = [winner for winner, _ in played]
        node = half
    winner = winners[0]
    order, common = [], []
    while current[winner] is not None:
        order.append(winner)
        common.append(known[winner])
        place[winner] += 1
        run = runs[winner]
        if place[winner] < len(run):
            current[winner], known[winner] = run[place[winner]], shared[winner][place[winner]]
        else:
            current[winner] = None
        node = (winner + count) // 2
        while node:
            other = losers[node]
            x = current[winner]
            y = current[other]
            if y is not None and (x is None or known[other] >= known[winner]):
                winner, losers[node] = play(winner, other)
            node //= 2
    return order, common


def _earlier(common: np.ndarray, before: np.ndarray, sizes: np.ndarray, before_sizes: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """For suffixes in merged order: bit ``j`` tells that the string starting ``j`` bytes before the
    anchor also starts in a document with a smaller id."""
    masks = np.zeros(len(docs), np.uint64)
    left = np.zeros(len(docs), np.uint64)
    for j in range(length - _GRAM + 1):
        if j:
            left = left * np.uint64(0x9E3779B97F4A7C15) + before[j - 1] + np.uint64(1)
        apart = np.r_[common < length - j, True]  # no string is alone that shares enough with a neighbour
        here = np.flatnonzero((before_sizes >= j) & (sizes >= length - j) & ~(apart[:-1] & apart[1:]))
        if not len(here):
            continue
        same_after = np.cumsum(apart)[here].astype(np.uint64)
        key = (left[here] ^ left[here] >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + same_after * np.uint64(0x94D049BB133111EB)
        order = np.argsort(key)
        new = np.flatnonzero(np.r_[True, key[order][1:] != key[order][:-1]])
        least = np.minimum.reduceat(docs[here][order], new)
        least = np.repeat(least, np.diff(np.r_[new, len(order)]))
        hit = order[least < docs[here][order]]
        masks[here[hit]] |= np.uint64(1) << np.uint64(j)
    return masks


def remove_repeated(documents: DataFrame, length: int = 50) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept)`` for every row of ``documents``.

    ``kept`` is the text without the bytes of every string of ``length`` bytes that also starts in a document with
    a smaller ``doc_id``; it is binary, as a cut may fall inside a character. ``n_spans`` counts the
    removed runs. Strings never cross documents and are judged on the texts as given. Null texts are
    empty; a null ``doc_id`` counts as the largest; rows with the same ``doc_id`` don't affect each other.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = -(-size // _BLOCK) or 1
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(ranges)))

    def read(table: pa.Table):
        # Blocks are read three times and must cut alike, in whatever order their rows arrive.
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        data, offsets = text_bytes(table.column("text"))
        ids = table.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()
        return table.column("doc_id"), data, offsets, ids, anchors(data, offsets, length)

    def ask(table: pa.Table) -> pa.Table:
        _, _, offsets, _, (key, at, _, _) = read(table)
        doc = np.searchsorted(offsets, at, "right") - 1
        order = np.lexsort((doc, key))
        key, doc = key[order], doc[order]
        key = key[np.r_[True, (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])]] if len(key) else key
        return recurrence.ask(*np.unique(key, return_counts=True), ranges, table.column("block")[0].as_py(), 2)

    def suffixes(answers: pa.Table, table: pa.Table):
        doc_ids, data, offsets, ids, found = read(table)
        keys, inverse = np.unique(found[0], return_inverse=True)
        frequent, hot = (recurrence.answered(answers, keys, ranges, name)[inverse] for name in ("frequent", "hot"))
        return doc_ids, data, offsets, _Suffixes(data, offsets, ids, found, frequent, hot, ranges, length)

    def send(answers: pa.Table, table: pa.Table) -> pa.Table:
        return suffixes(answers, table)[3].runs(table.column("block")[0].as_py())

    def compare(table: pa.Table) -> pa.Table:
        columns = {name: [np.frombuffer(x.as_py(), np.int64 if name == "docs" else np.uint8) for x in table.column(name)] for name in _RUN.replace(" binary", "").replace(" long", "").split(", ")[2:]}
        strings = [decode(*parts) for parts in zip(columns["shared"], columns["sizes"], columns["rest"])]
        order, common = merge(strings, [x.tolist() for x in columns["shared"]])
        place = np.argsort(order, kind="stable")  # in merged order, of each suffix, run after run
        merged = np.empty(len(order), np.int64)
        merged[place] = np.arange(len(order))
        sizes, before_sizes, docs = (np.concatenate(columns[name])[merged] for name in ("sizes", "before_sizes", "docs"))
        before = np.zeros((len(order), length - _GRAM), np.uint8)
        before[np.arange(length - _GRAM) < np.concatenate(columns["before_sizes"])[:, None]] = np.concatenate(columns["before"])
        before = np.ascontiguousarray(before[merged].T)
        masks = _earlier(np.array(common), before, sizes, before_sizes, docs, length)[place]
        cuts = np.cumsum([0, *map(len, strings)])
        packed = pa.array([masks[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
        return pa.table({"block": table.column("block"), "range": table.column("range"), "masks": packed})

    def finish(replies: pa.Table, table: pa.Table) -> pa.Table:
        found = replies.filter(replies.column("masks").is_valid()).sort_by("range").column("masks")
        doc_ids, data, offsets, sent = suffixes(replies.filter(replies.column("frequent").is_valid()), table)
        masks = np.frombuffer(b"".join(x.as_py() for x in found), np.uint64)[sent.entry]
        later = sent.doc > sent.least[sent.entry]  # an earlier document of the block has all of them
        change = np.bincount(sent.first[later], minlength=len(data) + 1) - np.bincount(sent.last[later] + length, minlength=len(data) + 1)
        for j in range(length - _GRAM + 1):
            starts = sent.at[~later & (masks >> np.uint64(j) & np.uint64(1) > 0)] - j
            if len(starts):
                np.add.at(change, starts, 1)
                np.add.at(change, starts + length, -1)
        gone = np.cumsum(change[:-1]) > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        edges = offsets[:-1][offsets[:-1] < len(data)]
        opens[edges] = gone[edges]
        removed, spans = (np.diff(np.r_[0, np.cumsum(x)][offsets]) for x in (gone, opens))
        kept = [data[a:b][~gone[a:b]].tobytes() if n else data[a:b].tobytes() for a, b, n in zip(offsets, offsets[1:], removed)]
        return pa.table({
            "doc_id": doc_ids, "n_bytes": np.diff(offsets), "n_removed": removed, "n_spans": spans,
            "kept_sha256": [hashlib.sha256(x).hexdigest() for x in kept], "kept": pa.array(kept, pa.binary()),
        })

    answers = recurrence.answer(blocks.groupBy("block").applyInArrow(ask, recurrence.ASKED), 2, _HOT)
    sent = answers.groupBy("block").cogroup(blocks.groupBy("block")).applyInArrow(send, _RUN)
    masks = sent.groupBy("range").applyInArrow(compare, _MASKS)
    replies = answers.unionByName(masks, allowMissingColumns=True)
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return replies.groupBy("block").cogroup(blocks.groupBy("block")).applyInArrow(finish, schema)
