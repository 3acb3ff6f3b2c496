"""Ranked search by words over all documents, with bit-sliced Bloom signatures.

Documents are put into groups of similar length. A group's signature has one bit row per Bloom position
and one bit column per document. A document enters each of its terms with a tag per doubling of the
term's count, so the rows of a term and tag, combined with AND, mark every document that holds the
term that often, and a few that don't. The weights that the marks allow, added up over an item's terms,
bound its score of every document from above. Documents are scored exactly in the order of their bounds until
no bound can reach the ``k``-th best exact score.

Scores are integers in the manner of BM25: a term of weight ``w`` that occurs ``tf`` times adds
``w * (10^9 tf div (1000 tf + 8 m))``, where ``m`` is 25 plus 75 times the document's length relative to the mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from setlist.llm.byte_runs import byte_set, runs
from setlist.llm.words import mix, slices

_NOT_TERM = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
_BITS, _PROBES = 10, 4  # signature rows per entered term of the longest document, rows per term and tag
_BATCH = 16  # documents scored exactly between two looks at the bounds
_ITEM_BYTES = 4 << 20  # text of the items that are sent to the executors at a time


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of all texts in order (runs of ASCII letters and digits and of all other
    characters from U+0080 on, only A-Z in lower case), and the index of each term's text."""
    hashes, _, _, texts = runs(column, _NOT_TERM)
    return hashes, texts


def _share(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    return 10**9 * tf // (1000 * tf + 8 * m)


def _rows(term: np.ndarray, tag: int, probe: int, height: int) -> np.ndarray:
    salt = (tag * 0xD6E8FEB86659FD93 + (probe + 1) * 0xA0761D6478BD642F) % (1 << 64)
    return (mix(term + np.uint64(salt)) % np.uint64(height)).astype(np.int64)


class Group:
    """Documents of similar length: their terms with counts, and the signature over them."""

    def __init__(self, hashes: np.ndarray, docs: np.ndarray, count: int):
        order = np.lexsort((hashes, docs))
        hashes, docs = hashes[order], docs[order]
        first = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])])
        self.terms, self.docs = hashes[first], docs[first]
        self.tf = np.diff(np.r_[first, len(hashes)])
        self.cuts = np.searchsorted(self.docs, np.arange(count + 1))
        self.tags = int(self.tf.max()).bit_length()
        entered = np.bincount(self.docs, np.floor(np.log2(self.tf)) + 1, count)
        self.height = int(entered.max()) * _BITS
        marks = np.zeros((self.height, -(-count // 8) * 8), bool)
        for tag in range(self.tags):
            often = self.tf >= 1 << tag
            for probe in range(_PROBES):
                marks[_rows(self.terms[often], tag, probe, self.height), self.docs[often]] = True
        self.slices = np.packbits(marks, axis=1)

    def bounds(self, vocabulary: np.ndarray, weights: np.ndarray, m: np.ndarray) -> np.ndarray:
        """For each term of the vocabulary and each document, the most that the term can add."""
        found = np.zeros((len(vocabulary), len(m)), np.int64)
        alive = np.arange(len(vocabulary))
        there = np.full((len(vocabulary), self.slices.shape[1]), 255, np.uint8)
        for tag in range(self.tags):
            for probe in range(_PROBES):
                there &= self.slices[_rows(vocabulary[alive], tag, probe, self.height)]
            some = there.any(1)
            alive, there = alive[some], there[some]
            if not len(alive):
                break
            term, doc = np.nonzero(np.unpackbits(there, axis=1, count=len(m)))
            found[alive[term], doc] = _share(np.int64((2 << tag) - 1), m[doc])
        return found * weights[:, None]

    def score(self, doc: int, asked: np.ndarray, weights: np.ndarray, m: int) -> int:
        """Exact score of one document for the distinct terms of an item."""
        own = self.terms[self.cuts[doc] : self.cuts[doc + 1]]
        place = np.minimum(np.searchsorted(own, asked), len(own) - 1)
        held = own[place] == asked
        return int((weights[held] * _share(self.tf[self.cuts[doc] + place[held]], m)).sum())


def _best(group: Group, m: np.ndarray, ids: np.ndarray, items: list, vocabulary: np.ndarray, weights: np.ndarray, best: list[list], k: int) -> None:
    """Bring each item's ``k`` best documents up to date with one group."""
    bounds = group.bounds(vocabulary, weights, m)
    for (places, repeats), kept in zip(items, best):
        most = repeats @ bounds[places]
        order = np.argsort(-most)
        for start in range(0, len(order), _BATCH):
            near = order[start : start + _BATCH]
            least = -kept[k - 1][0] if len(kept) == k else 1
            near = near[most[near] >= least]
            if not len(near):
                break
            scored = [(-group.score(d, vocabulary[places], weights[places] * repeats, m[d]), int(ids[d])) for d in near]
            kept[:] = sorted(kept + [x for x in scored if x[0] < 0])[:k]


def search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents of every item with a score above 0.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. All whole texts count. Equal scores
    rank by ``doc_id``. Null and empty texts have no terms: such documents are never found and such items
    find nothing. Documents without an id count in the statistics but are not returned; repeated
    documents rank one by one; repeated rows of an item count once. Items are sent to the executors in parts of bounded
    size, and each part takes one pass over the documents.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    asked = items.select("item_id", F.col("text").cast("string")).where(F.length("text") > 0).distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // _ITEM_BYTES) or 1
    found = [_search_part(texts, asked.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part), k) for part in range(parts)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _search_part(texts: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    rows = asked.toArrow()
    hashes, owner = terms(rows.column("text").combine_chunks())
    vocabulary, place = np.unique(hashes, return_inverse=True)
    items = [np.unique(place[owner == n], return_counts=True) for n in range(rows.num_rows)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, docs, total = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            for part in slices(batch, "text"):
                found, texts = terms(part.column("text"))
                docs, total = docs + len(np.unique(texts)), total + len(found)
                if len(vocabulary):
                    at = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
                    known = vocabulary[at] == found
                    pairs = np.unique(texts[known] * len(vocabulary) + at[known])
                    held += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
        values = np.r_[docs, total, held]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values)) - 2), pa.array(values)], ["term", "n"])

    counted = {r["term"]: r["n"] for r in texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator()}
    docs, total = counted.get(-2, 0), counted.get(-1, 0)
    weights = np.array([floor(1000 * log((2 * docs + 2) / (2 * counted.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list] = [[] for _ in items]
        for batch in batches:
            for part in slices(batch.filter(batch.column("doc_id").is_valid()), "text"):
                found, owner = terms(part.column("text"))
                sizes = np.bincount(owner, minlength=part.num_rows)
                ids = part.column("doc_id").to_numpy()
                lengths = np.frexp(sizes)[1]  # documents of a group differ in length by less than a factor of 2
                for length in np.unique(lengths[sizes > 0]):
                    chosen = np.flatnonzero(lengths == length)
                    inner = np.full(part.num_rows, -1)
                    inner[chosen] = np.arange(len(chosen))
                    here = inner[owner] >= 0
                    m = 25 + np.array([75 * int(n) * docs // total for n in sizes[chosen]], np.int64)
                    _best(Group(found[here], inner[owner[here]], len(chosen)), m, ids[chosen], items, vocabulary, weights, best, k)
        flat = [(n, doc, -score) for n, kept in enumerate(best) for score, doc in kept]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*flat) if flat else [[]] * 3)], ["item", "doc_id", "score"])

    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = texts.mapInArrow(run, "item long, doc_id long, score long").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = texts.sparkSession.createDataFrame(pa.table({"item": pa.array(range(rows.num_rows), pa.int64()), "item_id": rows.column("item_id")}))
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
