"""Benchmark decontamination by pigeonhole edit matching.

A text that holds a test item with at most ``e`` character edits holds at least one of any ``e + 1``
pieces of that item unchanged. So each item is split into its error budget plus one pieces, an
Aho-Corasick automaton finds all pieces in one pass over each text, and only around those hits does
Myers' bit-parallel algorithm compute the edit distance of the whole item. The result is exact for
the given budget. Both sides are compared in lower case with white space runs as one space.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLANK = re.compile(r"\s+")


def normalise(text: str | None) -> str:
    return _BLANK.sub(" ", (text or "").lower()).strip()


def pieces(item: str, budget: int) -> Iterator[tuple[int, str]]:
    """``budget + 1`` pieces of nearly equal length, with their offsets in the item."""
    cuts = [len(item) * k // (budget + 1) for k in range(budget + 2)]
    return ((a, item[a:b]) for a, b in zip(cuts, cuts[1:]))


def best_match(item: str, text: str) -> tuple[int, int]:
    """Smallest edit distance of ``item`` to any part of ``text``, and where that part ends (Myers
    1999). One Python integer holds a whole column, so items may have any length."""
    places: dict[str, int] = {}
    for k, letter in enumerate(item):
        places[letter] = places.get(letter, 0) | 1 << k
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = full, 0, len(item)
    best, end = distance, 0
    for at, letter in enumerate(text, 1):
        same = places.get(letter, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        more, less = down | (~(diagonal | up) & full), up & diagonal
        distance += bool(more & last) - bool(less & last)
        more, less = (more << 1) & full, (less << 1) & full
        up, down = less | (~(diagonal | more) & full), more & diagonal
        if distance < best:
            best, end = distance, at
    return best, end


def _apart(text: str, start: int, end: int) -> bool:
    """Whether no word of ``text`` goes on across ``start`` or ``end``."""
    inside = lambda at: 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()
    return not inside(start) and not inside(end)


class Matcher:
    """Finds a block of test items in texts."""

    def __init__(self, items: list[tuple[int, str]], error_share: float, short: int):
        import ahocorasick

        self.items, self.budgets, self.short = dict(items), {}, short
        owners: dict[str, list[tuple[int, int]]] = {}
        for key, item in items:
            self.budgets[key] = budget = int(len(item) * error_share)
            for offset, piece in pieces(item, budget):
                owners.setdefault(piece, []).append((key, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, places in owners.items():
            self.automaton.add_word(piece, (len(piece), places))
        if owners:
            self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, tuple[int, int, int]]:
        """Items found: ``item -> (edits, start, end)`` of the best place in the normalised text."""
        windows: dict[int, list[list[int]]] = {}
        if len(self.automaton):
            for end, (size, places) in self.automaton.iter(text):
                for key, offset in places:
                    budget = self.budgets[key]
                    low = max(0, end + 1 - size - offset - budget)
                    high = end + 1 - size - offset + len(self.items[key]) + budget
                    spans = windows.setdefault(key, [])
                    if len(self.items[key]) < self.short:
                        spans.append([low, high])
                    elif spans and low <= spans[-1][1]:
                        spans[-1][0], spans[-1][1] = min(spans[-1][0], low), max(spans[-1][1], high)
                    else:
                        spans.append([low, high])
        found = {}
        for key, spans in windows.items():
            item, places = self.items[key], []
            for low, high in spans:
                edits, end = best_match(item, text[low:high])
                if edits <= self.budgets[key]:
                    places.append((edits, low + end))
            for edits, end in sorted(places):
                _, length = best_match(item[::-1], text[max(0, end - len(item) - edits) : end][::-1])
                if len(item) >= self.short or _apart(text, end - length, end):
                    found[key] = (edits, end - length, end)
                    break
        return found


def find_items(documents: DataFrame, items: DataFrame, error_share: float = 0.05, least_letters: int = 16, short: int = 50, block_letters: int = 4_000_000) -> DataFrame:
    """``(doc_id, item_id, edits, start, end)``: the test items that each document holds.

    An item may differ by ``error_share`` of its length in edits. Items with fewer than ``short`` letters count only
    between word boundaries. Those with fewer than ``least_letters``, a word or two, say nothing about a leak and
    are not looked for. ``start``
    and ``end`` are letters of the normalised text. Null and empty texts hold nothing; repeated rows
    give repeated results. Items are matched in blocks of ``block_letters`` letters, which bounds each
    automaton; every block reads all documents.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, item_id long, edits int, start int, end int"
    found = spark.createDataFrame([], schema)
    for block in _blocks(items, least_letters, block_letters):
        shared = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(shared.value, error_share, short)
            for batch in batches:
                rows = [
                    (doc, item, *place)
                    for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                    for item, place in matcher.find(normalise(text.as_py())).items()
                ]
                columns = list(zip(*rows)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()))],
                    ["doc_id", "item_id", "edits", "start", "end"],
                )

        found = found.unionByName(texts.mapInArrow(run, schema))
    return found


def _blocks(items: DataFrame, least_letters: int, block_letters: int) -> Iterator[list[tuple[int, str]]]:
    """Normalised items, read one partition at a time, in lists of bounded size."""
    block, letters = [], 0
    for row in items.select("item_id", "text").where(F.col("item_id").isNotNull()).toLocalIterator():
        item = normalise(row["text"])
        if len(item) >= least_letters:
            if letters and letters + len(item) > block_letters:
                yield block
                block, letters = [], 0
            block.append((row["item_id"], item))
            letters += len(item)
    if block:
        yield block


def drop_leaks(documents: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents, with all their columns, that hold none of the test items. Documents with a null
    doc_id stay."""
    leaks = find_items(documents, items, **options).select("doc_id").distinct()
    return documents.join(leaks, "doc_id", "left_anti").select(documents.columns)
