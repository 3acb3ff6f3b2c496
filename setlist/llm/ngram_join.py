"""Near-duplicate documents by an exact, size-aware Jaccard join of their word n-grams.

A document's set holds its distinct runs of five words, as 64-bit hashes. Two documents link when the
Jaccard similarity of their sets reaches the threshold; linked documents form components.

1. **Shared n-grams.** Each task packs its documents' n-grams into one array per hash range. Ranges are
   merged to learn which n-grams occur in more than one document, and the answer goes back to the
   documents. A document can only link if enough of its n-grams are shared, which few are.
2. **Small sets** list all subsets of the sizes that a link needs. Sets with a common subset of enough
   elements link without a further check, and linking each to the smallest one connects them all.
3. **Large sets** scan inverted lists: documents that share one of their rarest n-grams (enough of them
   that no link can be missed) are compared by counting common n-grams over whole lists. Long lists are
   split into tiles, and each tile returns a spanning forest of its links, never all pairs.

The set size between the two ways is the one with the least estimated cost. Equal sets are joined
first, so copies cost one comparison in total.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlist.llm.words import bytes_joined, bytes_spread, mix, slices, word_hashes
from setlist.operators.components import connected
from setlist.session import work_folder

_RANGE_BYTES = 12 << 20  # text whose n-grams one hash range holds, on average
_TILE = 1024  # documents of a list compared at a time
_MOST_SMALL = 12  # largest set size for which subsets are considered
_PACKED = "range long, block long, grams binary, docs binary, ids binary, sizes binary"


def document_grams(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text, ascending, with the index of their text. A text of fewer than
    ``n`` words has one n-gram, all its words; a text without words has none."""
    words, starts = word_hashes(column)
    lengths = np.diff(starts)
    texts = np.repeat(np.arange(len(lengths)), lengths)
    grams = np.zeros(len(words), np.uint64)
    for k in range(n):
        factor = np.uint64(pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) | 1)
        there = np.arange(len(words)) + k < starts[1:][texts]
        shifted = np.zeros(len(words), np.uint64)
        shifted[: len(words) - k] = words[k:]
        grams += np.where(there, shifted * factor, np.uint64(k + 1))
    place = np.arange(len(words)) - starts[:-1][texts]
    valid = (place == 0) | (place + n <= lengths[texts])
    grams, texts = mix(grams[valid]), texts[valid]
    order = np.lexsort((grams, texts))
    grams, texts = grams[order], texts[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (texts[1:] != texts[:-1])
    return grams[new], texts[new]


def _pack(documents: DataFrame, n: int, ranges: int) -> DataFrame:
    """N-grams by hash range, and for each block of documents its ids, set sizes and the n-grams it
    already knows to be shared. An n-gram goes to its range once per block, however common it is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", most_rows=1 << 16):
                block += 1
                grams, docs = document_grams(part.column("text"), n)
                sizes = np.bincount(docs, minlength=part.num_rows).astype(np.int32)
                order = np.argsort(grams, kind="stable")
                grams, docs = grams[order], docs[order].astype(np.uint16)
                first = np.ones(len(grams), bool)
                first[1:] = grams[1:] != grams[:-1]
                shared_here = np.zeros(len(grams), bool)
                shared_here[:-1] = ~first[1:]
                shared_here |= ~first
                ids = part.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
                rows = [(-block, block, bytes_spread(grams[shared_here]), docs[shared_here].tobytes(), ids.tobytes(), sizes.tobytes())]
                grams, docs, known = grams[first], docs[first], shared_here[first]
                at = ((grams >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
                cuts = np.searchsorted(at, np.arange(ranges + 1))
                for k in np.flatnonzero(np.diff(cuts)):
                    here = slice(cuts[k], cuts[k + 1])
                    rows.append((int(k), block, bytes_spread(grams[here]), docs[here].tobytes(), None, np.packbits(known[here]).tobytes()))
                yield _batch(rows)

    return documents.mapInArrow(run, _PACKED)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.binary())
    names = ["range", "block", "grams", "docs", "ids", "sizes"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, types)], names)


def _answer(table: pa.Table) -> pa.Table:
    """For one range: the n-grams that several blocks hold, sent back to each of them. What a block
    already knew is passed on as it is."""
    if table.column("ids")[0].is_valid:
        return table
    blocks = table.column("block").to_numpy()
    grams = [bytes_joined(x.as_py()) for x in table.column("grams")]
    docs = [np.frombuffer(x.as_py(), np.uint16) for x in table.column("docs")]
    known = np.concatenate([np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=len(g)).astype(bool) for x, g in zip(table.column("sizes"), grams)])
    owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    every, docs = np.concatenate(grams), np.concatenate(docs)
    order = np.argsort(every)
    ranked = every[order]
    same = ranked[1:] == ranked[:-1]
    shared = np.zeros(len(every), bool)
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    shared &= ~known
    rows = []
    cuts = np.searchsorted(owner[shared], np.arange(len(grams) + 1))
    every, docs = every[shared], docs[shared]
    for k in np.flatnonzero(np.diff(cuts)):
        rows.append((0, int(blocks[k]), bytes_spread(every[cuts[k] : cuts[k + 1]]), docs[cuts[k] : cuts[k + 1]].tobytes(), None, None))
    return pa.Table.from_batches([_batch(rows)])


def _survivors(percent: int):
    """For one block of documents: set sizes, and the shared n-grams of those that can link."""

    def run(table: pa.Table) -> pa.Table:
        head = next(row for row in table.to_pylist() if row["ids"] is not None)
        ids, sizes = np.frombuffer(head["ids"], np.int64), np.frombuffer(head["sizes"], np.int32)
        grams = np.concatenate([bytes_joined(x.as_py()) for x in table.column("grams")])
        docs = np.concatenate([np.frombuffer(x.as_py(), np.uint16) for x in table.column("docs")])
        enough = np.bincount(docs, minlength=len(ids)) * 100 >= percent * sizes
        kept = enough[docs]
        grams, docs = grams[kept], docs[kept]
        order = np.lexsort((grams, docs))
        grams = grams[order].view(np.int64)
        cuts = np.searchsorted(docs[order], np.arange(len(ids) + 1))
        shared = [grams[cuts[k] : cuts[k + 1]] if enough[k] and sizes[k] else None for k in range(len(ids))]
        return pa.table({"doc_id": ids, "size": sizes.astype(np.int64), "grams": pa.array(shared, pa.list_(pa.int64()))})

    return run


def _subset_cost(size: int, percent: int) -> int:
    return sum(comb(size, k) for k in range(ceil(size * percent / 100), size + 1))


def _subsets(percent: int):
    """All subsets of the shared n-grams of each document that are large enough for a link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (row["doc_id"], row["size"], k, hash(subset))
                for row in batch.to_pylist()
                for k in range(-(-row["size"] * percent // 100), len(row["grams"]) + 1)
                for subset in combinations(sorted(row["grams"]), k)
            ]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "size", "common", "subset"])

    return run


def _tile_links(percent: int):
    """Links among the documents of one tile pair, as a spanning forest."""

    def run(table: pa.Table) -> pa.Table:
        grams = table.column("grams").combine_chunks()
        lengths = np.diff(grams.offsets.to_numpy())
        doc, size, side = (table.column(c).to_numpy() for c in ("doc_id", "size", "side"))
        _, gram = np.unique(grams.flatten().to_numpy(), return_inverse=True)
        owner = np.repeat(np.arange(len(doc)), lengths)
        order = np.argsort(gram, kind="stable")
        gram, owner = gram[order], owner[order]
        common = np.zeros((len(doc), len(doc)), np.float32)
        width = max(1, 8_000_000 // max(len(doc), 1))
        for low in range(0, int(gram[-1]) + 1 if len(gram) else 0, width):  # inverted lists of some n-grams at a time
            a, b = np.searchsorted(gram, [low, low + width])
            lists = np.zeros((len(doc), min(width, int(gram[-1]) + 1 - low)), np.float32)
            lists[owner[a:b], gram[a:b] - low] = 1
            common += lists @ lists.T
        linked = common * 100 >= percent * (size[:, None] + size[None, :] - common)
        linked &= (side[:, None] != side[None, :]) | (side.min() == side.max())
        np.fill_diagonal(linked, False)
        left, right = [], []
        unseen = np.ones(len(doc), bool)
        for root in range(len(doc)):  # breadth-first: each document is linked once
            if not unseen[root]:
                continue
            unseen[root] = False
            front = [root]
            while front:
                at = front.pop()
                near = np.flatnonzero(linked[at] & unseen)
                unseen[near] = False
                front += near.tolist()
                left += [doc[at]] * len(near)
                right += doc[near].tolist()
        return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})

    return run


def near_duplicates(documents: DataFrame, percent: int = 80, n: int = 5) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document.

    Documents link when ``100 * common >= percent * union`` of their distinct ``n``-word runs;
    ``component_id`` is the smallest doc_id reachable by links, its own if there is none. Texts that
    are null or blank have no n-grams and link with nothing. Rows with a null doc_id are left out, and
    rows that repeat a doc_id give a row each. ``documents`` must give the same rows when read again, as
    stored tables do.
    """
    spark = documents.sparkSession
    folder = work_folder(spark, "ngrams")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    letters = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    answers = _pack(texts, n, -(-letters // _RANGE_BYTES) or 1).groupBy("range").applyInArrow(_answer, _PACKED)
    answers.groupBy("block").applyInArrow(_survivors(percent), "doc_id long, size long, grams array<long>").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    # Equal sets: all their n-grams are shared and equal.
    shared = sets.where("grams IS NOT NULL")
    whole = F.when(F.size("grams") == F.col("size"), F.md5(F.to_json("grams").cast("binary"))).otherwise(F.col("doc_id").cast("string"))
    keyed = shared.withColumn("key", whole)
    first = keyed.groupBy("key").agg(F.min("doc_id").alias("first"))
    copies = keyed.select("doc_id", "key").join(first, "key").where("doc_id != first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    different = shared.dropDuplicates(["doc_id"]).join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")

    # Among different sets, count again: order n-grams by rarity and drop those left in one set only.
    entries = different.select("doc_id", "size", F.explode("grams").alias("gram"))
    counts = entries.groupBy("gram").agg(F.count(F.lit(1)).alias("lists")).where("lists > 1")
    ranked = entries.join(counts, "gram").groupBy("doc_id", "size").agg(F.sort_array(F.collect_list(F.struct("lists", "gram"))).alias("ranked"))
    ranked.where(F.size("ranked") * 100 >= F.col("size") * percent).write.parquet(f"{folder}/ranked")
    ranked = spark.read.parquet(f"{folder}/ranked")
    needed = F.ceil(F.col("size") * percent / 100).cast("int")
    rarest = F.slice("ranked", F.lit(1), F.size("ranked") - needed + 1)
    plain = ranked.select("doc_id", "size", F.col("ranked.gram").alias("grams"), rarest.alias("rarest"))

    small = _boundary(plain, percent)
    subsets = plain.where(F.col("size") * percent <= small * 100).select("doc_id", "size", "grams").mapInArrow(_subsets(percent), "doc_id long, size long, common long, subset long")
    least = subsets.groupBy("common", "subset").agg(F.min(F.struct("size", "doc_id")).alias("least"))
    by_subset = (
        subsets.join(least, ["common", "subset"])
        .where(F.col("common") * (100 + percent) >= (F.col("size") + F.col("least.size")) * percent)
        .select(F.col("least.doc_id").alias("a"), F.col("doc_id").alias("b")).where("a != b")
    )

    lists = plain.where(F.col("size") > small).select("doc_id", F.explode("rarest.gram").alias("gram"))
    heads = lists.groupBy("gram").agg(F.min("doc_id").alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = lists.join(heads, "gram").select("head", "doc_id").distinct()
    tiles = members.groupBy("head").agg(F.ceil(F.count(F.lit(1)) / _TILE).cast("int").alias("tiles"))
    side = F.pmod(F.xxhash64("doc_id"), F.col("tiles")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda k: F.struct(F.least(k, F.col("side")).alias("i"), F.greatest(k, F.col("side")).alias("j")))
    tiled = members.join(tiles, "head").withColumn("side", side).select("head", "doc_id", "side", F.explode(others).alias("tile"))
    by_list = (
        tiled.join(plain.select("doc_id", "size", "grams"), "doc_id")
        .groupBy("head", "tile").applyInArrow(_tile_links(percent), "a long, b long")
    )
    parts = connected(copies.unionByName(by_subset).unionByName(by_list))
    return (
        sets.join(parts, sets["doc_id"] == parts["node"], "left")
        .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
    )


def _boundary(sets: DataFrame, percent: int) -> int:
    """The set size up to which listing subsets costs less than scanning inverted lists."""
    scanned = F.aggregate("rarest.lists", F.lit(0).cast("long"), lambda total, n: total + n)
    most = _MOST_SMALL * 100 // percent
    costs = {r["size"]: r for r in sets.where(F.col("size") <= most).groupBy("size").agg(F.count(F.lit(1)).alias("sets"), F.sum(scanned * F.col("size")).alias("scanned")).collect()}

    def cost(small: int) -> int:
        listed = sum(r["sets"] * _subset_cost(size, percent) for size, r in costs.items() if size * percent <= small * 100)
        return listed + sum(r["scanned"] for size, r in costs.items() if size > small)

    return min(range(_MOST_SMALL + 1), key=cost)


def keep_first(documents: DataFrame, **options) -> DataFrame:
    """The documents, with all their columns, that are the first of their component."""
    first = near_duplicates(documents, **options).where("doc_id != component_id").select("doc_id").distinct()
    return documents.join(first, "doc_id", "left_anti").select(documents.columns)
