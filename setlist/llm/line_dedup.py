"""Removal of repeated and nearly repeated lines by an exact set-similarity join.

A line counts as the set of its lower-case words. Two lines match when the Jaccard similarity of their
sets reaches a threshold, and of matching lines only the first (by document, then by place) stays.

1. **Rarity.** Word hashes are counted over all texts in a table of fixed size, which orders the words.
   The order only decides how many pairs are looked at, so shared places in the table do no harm.
2. **Prefixes.** Matching sets share a word among their few rarest, the *prefix*. Lines with equal sets
   are settled at once; the prefix words of the others go to lists, one for each word.
3. **Candidates.** Within a list, the length filter drops pairs of too different size, the positional
   filter those whose remaining words cannot reach the needed overlap, and a bitmap of word parities (64,
   for long lines 128) most others. One match settles a line, so each first meets the earliest candidates of each list only.
4. **Verification** compares the words of both lines. Lines without a match that had further candidates
   then meet all of them.

The lists of very common words could outgrow a task. Their lines meet the first line of the list, and
those still without a match are joined with the whole list by Spark, which splits it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setlist.llm.words import mix, slices, word_hashes
from setlist.session import work_folder

_PART = 1 << 16  # places of the rarity table that are summed together
_PARTS = 64
_COMMON = 20_000  # words counted more often have lists that Spark joins
_LIST_WORDS = 400_000  # prefix words that one task compares, on average
_BLOCK = 256  # earlier lines of a list that are looked at in one go
_LONG = 64  # lines with more words have 128 parities
_TRIED = 2  # candidates of each list that a line meets first
_MOST_SENT = 500_000  # documents whose line numbers, or words, may be broadcast
_NO_ID = -(1 << 63)  # stands for a null doc_id, which comes first

_PAIR = "a_doc_id long, a_line int, b_doc_id long, b_line int"


def _lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All lines in lower case, the row of each and its number in the text."""
    parts = pc.split_pattern(pc.utf8_lower(texts), "\n")
    rows = pc.list_parent_indices(parts).to_numpy()
    return parts.flatten(), rows, np.arange(len(rows)) - np.searchsorted(rows, rows)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of a task's texts by place in the rarity table."""
    counts = np.zeros(_PARTS * _PART, np.int64)
    for batch in batches:
        for some in slices(batch, "text"):
            words, _ = word_hashes(pc.utf8_lower(some.column("text")))
            counts += np.bincount((words >> np.uint64(42)).astype(np.int64), minlength=len(counts))
    for part, own in enumerate(counts.reshape(_PARTS, _PART)):
        at = np.flatnonzero(own)
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "places": [at.astype(np.uint16).tobytes()], "counts": [own[at].astype(np.uint32).tobytes()]})


def _sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rarity classes of each part of the table: 0 for a single word, then eight for each doubling."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for row in batch.to_pylist():
            total = totals.setdefault(row["part"], np.zeros(_PART, np.int64))
            total[np.frombuffer(row["places"], np.uint16)] += np.frombuffer(row["counts"], np.uint32)
    for part, total in totals.items():
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "classes": [_rarity_class(total).tobytes()]})


def _rarity_class(count: np.ndarray) -> np.ndarray:
    return np.where(count > 1, np.minimum(8 * np.log2(np.maximum(count, 1)), 255), 0).astype(np.uint8)


def _rarity(texts: DataFrame) -> np.ndarray:
    """The rarity class of every place of the table, counted over all texts."""
    counted = texts.select("text").mapInArrow(_count, "part int, places binary, counts binary")
    classes = np.zeros((_PARTS, _PART), np.uint8)
    for row in counted.repartition(8, "part").mapInArrow(_sum, "part int, classes binary").collect():
        classes[row["part"]] = np.frombuffer(row["classes"], np.uint8)
    return classes.ravel()


def _word_sets(lines: pa.Array, rarity: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words of every line, rarest first, and the index of their line. The upper eight bits
    of a word are its rarity class, the others its hash."""
    words, starts = word_hashes(lines)
    owner = np.repeat(np.arange(len(lines), dtype=np.uint16 if len(lines) <= 1 << 16 else np.int64), np.diff(starts))
    ranked = words >> np.uint64(8)
    if rarity is not None:
        ranked |= rarity[(words >> np.uint64(42)).astype(np.int64)].astype(np.uint64) << np.uint64(56)
    order = np.argsort(ranked)
    order = order[np.argsort(owner[order], kind="stable")]
    ranked, owner = ranked[order], owner[order].astype(np.int64)
    new = np.ones(len(ranked), bool)
    new[1:] = (ranked[1:] != ranked[:-1]) | (owner[1:] != owner[:-1])
    return ranked[new], owner[new]


def _prefixes(rarity, threshold: float, least_words: int):
    """For each line with enough words: two hashes of its set, its size, its word parities, and its
    prefix words with their places. ``bits`` has the parities by six bits of the hash; ``upper`` those of
    the words whose seventh bit is set, so that both together give 128 parities. Words that occur once in all texts are left out of the prefix,
    and lines so short that one word more makes them too different have none: only equal sets match them."""
    common = int(_rarity_class(np.array([_COMMON]))[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, "text"):
                lines, rows, numbers = _lines(some.column("text"))
                words, owner = _word_sets(lines, rarity.value)
                sizes = np.bincount(owner, minlength=len(lines))
                kept = sizes[owner] >= least_words
                words, owner = words[kept], owner[kept]
                if not len(words):
                    continue
                own = np.flatnonzero(sizes >= max(least_words, 1))
                starts = np.searchsorted(owner, own)
                size = sizes[own]
                at = np.arange(len(owner)) - np.repeat(starts, size)
                kind = (words >> np.uint64(56)).astype(np.int64)
                first = (at < np.repeat(size - np.ceil(size * threshold - 1e-9).astype(np.int64) + 1, size)) & (kind > 0)
                first &= np.repeat(size >= (size + 1) * threshold - 1e-9, size)
                cuts = np.concatenate([[0], np.cumsum(np.add.reduceat(first.astype(np.int64), starts))])
                word = (words[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
                packed = at[first] << 33 | (kind[first] >= common).astype(np.int64) << 32 | word
                parity = np.uint64(1) << (words & np.uint64(63))
                upper = np.bitwise_xor.reduceat(np.where(words & np.uint64(64), parity, np.uint64(0)), starts)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": some.column("doc_id").take(pa.array(rows[own])),
                    "line": pa.array(numbers[own], pa.int32()),
                    "set_a": np.add.reduceat(mix(words), starts).view(np.int64),
                    "set_b": np.add.reduceat(mix(words ^ np.uint64(0x5555555555555555)), starts).view(np.int64),
                    "size": pa.array(size, pa.int32()),
                    "bits": np.bitwise_xor.reduceat(parity, starts).view(np.int64),
                    "upper": np.where(size > _LONG, upper, np.uint64(0)).view(np.int64),
                    "prefix": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(packed)),
                })

    return run


def _first_candidates(threshold: float):
    """For the lists of a task: the earliest candidates of each line, as pairs, and a row without
    ``a`` for each line and word with more of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        entries = pa.Table.from_batches(batches)
        word, doc, line, size, at, bits, upper = (entries.column(c).to_numpy() for c in ("word", "doc_id", "line", "size", "at", "bits", "upper"))
        order = np.lexsort((line, doc, word))
        word, doc, line, size, at, bits, upper = (x[order] for x in (word, doc, line, size, at, bits, upper))
        begin = np.searchsorted(word, word)
        place = np.arange(len(word)) - begin
        seen = np.zeros(len(word), np.int64)
        waiting, low = np.arange(len(word)), 0

        def rows(a: np.ndarray | None, b: np.ndarray) -> pa.RecordBatch:
            none = pa.nulls(len(b), pa.int64())
            return pa.RecordBatch.from_arrays(
                [none if a is None else pa.array(doc[a]), none.cast(pa.int32()) if a is None else pa.array(line[a], pa.int32()),
                 pa.array(doc[b]), pa.array(line[b], pa.int32()), pa.array(word[b]) if a is None else none],
                ["a_doc_id", "a_line", "b_doc_id", "b_line", "word"],
            )

        while len(waiting := waiting[(place[waiting] > low) & (seen[waiting] <= _TRIED)]):
            for some in np.array_split(waiting, -(-len(waiting) // (1 << 14))):
                earlier = np.minimum(place[some] - low, _BLOCK)
                b = np.repeat(some, earlier)
                a = begin[b] + low + np.arange(len(b)) - np.repeat(np.cumsum(earlier) - earlier, earlier)
                both = size[a] + size[b]
                left = np.minimum(size[a] - at[a], size[b] - at[b])
                good = left * (1 + threshold) >= both * threshold - 1e-6
                good &= (doc[a] != doc[b]) | (line[a] != line[b])
                a, b, both = a[good], b[good], both[good]
                high = np.where(np.minimum(size[a], size[b]) > _LONG, upper[a] ^ upper[b], 0)
                apart = np.bitwise_count((bits[a] ^ bits[b] ^ high).view(np.uint64)).astype(np.int64) + np.bitwise_count(high.view(np.uint64))
                good = apart * (1 + threshold) <= both * (1 - threshold) + 1e-6
                a, b = a[good], b[good]
                nth = seen[b] + np.arange(len(b)) - np.searchsorted(b, b)
                lines, found = np.unique(b, return_counts=True)
                seen[lines] += found
                yield rows(a[nth < _TRIED], b[nth < _TRIED])
            low += _BLOCK
        yield rows(None, np.flatnonzero(seen > _TRIED))

    return run


def repeated_lines(documents: DataFrame, threshold: float = 0.8, least_words: int = 1) -> DataFrame:
    """``(doc_id, line)``: the lines, counted from 0, that match an earlier line of any document.

    All lines but blank ones take part; a higher ``least_words`` spares those with fewer distinct words.
    A line in a script without spaces is one word, so its exact copies match. Null texts have no lines. Rows that repeat a doc_id
    are one document whose lines share numbers; a null doc_id comes first. ``documents`` must give the
    same rows when read again, as stored tables do.
    """
    spark = documents.sparkSession
    folder = work_folder(spark, "lines")
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.col("text").cast("string").alias("text"))
    rarity = spark.sparkContext.broadcast(_rarity(texts))

    schema = "doc_id long, line int, set_a long, set_b long, size int, bits long, upper long, prefix array<long>"
    texts.mapInArrow(_prefixes(rarity, threshold, least_words), schema).write.parquet(f"{folder}/starts")
    starts = spark.read.parquet(f"{folder}/starts")

    # Lines with equal sets: all but the first go at once, so only different sets are compared.
    line = F.struct("doc_id", "line", "size", "bits", "upper", "prefix")
    starts.groupBy("set_a", "set_b").agg(F.min(line).alias("first")).select("set_a", "set_b", "first.*").write.parquet(f"{folder}/different")
    different = spark.read.parquet(f"{folder}/different")
    first = different.select("set_a", "set_b", F.col("doc_id").alias("first_doc"), F.col("line").alias("first_line"))
    copies = starts.join(first, ["set_a", "set_b"]).where("doc_id != first_doc OR line != first_line").select("doc_id", "line")

    packed = F.col("packed")
    entries = different.select("doc_id", "line", "size", "bits", "upper", F.explode("prefix").alias("packed")).select(
        packed.bitwiseAND(0xFFFFFFFF).alias("word"), "doc_id", "line", "size", F.shiftright(packed, 33).cast("int").alias("at"), "bits", "upper",
        (packed.bitwiseAND(1 << 32) != 0).alias("common"),
    )
    tasks = -(-(different.agg(F.sum(F.size("prefix"))).first()[0] or 0) // _LIST_WORDS) or 1
    listed = entries.where("NOT common").drop("common").repartition(tasks, "word").mapInArrow(_first_candidates(threshold), f"{_PAIR}, word long")
    crowded = entries.where("common")
    heads = crowded.groupBy("word").agg(F.min(F.struct("doc_id", "line", "size", "bits", "upper", "at")).alias("a"))
    with_head = crowded.alias("b").join(heads, "word").where(_may_match("a", "b", threshold)).select(*_pair("a", "b"), F.lit(None).cast("long").alias("word"))
    no_a = [F.lit(None).cast("long").alias("a_doc_id"), F.lit(None).cast("int").alias("a_line")]
    unread = crowded.select(*no_a, F.col("doc_id").alias("b_doc_id"), F.col("line").alias("b_line"), "word")
    listed.unionByName(with_head).unionByName(unread).write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")

    pairs = candidates.where("word IS NULL").drop("word").distinct()
    _verified(texts, pairs, threshold, f"{folder}/tried").write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")

    # Lines that met only some of their candidates, without a match: now all of them.
    waiting = candidates.where("word IS NOT NULL").select(F.col("b_doc_id").alias("doc_id"), F.col("b_line").alias("line"), "word")
    waiting.join(found, ["doc_id", "line"], "left_anti").write.parquet(f"{folder}/waiting")
    waiting = spark.read.parquet(f"{folder}/waiting")
    words = waiting.select("word").distinct()
    if words.count() <= _MOST_SENT:
        words = F.broadcast(words)
    entries = entries.join(words, "word", "left_semi")
    probes = entries.join(waiting, ["doc_id", "line", "word"], "left_semi")
    rest = probes.alias("b").join(entries.alias("a"), (F.col("a.word") == F.col("b.word")) & _may_match("a", "b", threshold)).select(*_pair("a", "b")).distinct()
    more = _verified(texts, rest, threshold, f"{folder}/rest")
    every = copies.unionByName(found).unionByName(more).distinct()
    return every.select(F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id"), "line")


def _pair(a: str, b: str) -> list[Column]:
    return [F.col(f"{side}.{name}").alias(f"{as_}_{name}") for side, as_ in ((a, "a"), (b, "b")) for name in ("doc_id", "line")]


def _may_match(a: str, b: str, threshold: float) -> Column:
    """Whether ``a`` comes first and passes the length, positional and bitmap filters. Of the common
    prefix words, the first has enough words after it on both sides."""
    left = F.least(F.col(f"{a}.size") - F.col(f"{a}.at"), F.col(f"{b}.size") - F.col(f"{b}.at"))
    both = F.col(f"{a}.size") + F.col(f"{b}.size")
    long = F.least(F.col(f"{a}.size"), F.col(f"{b}.size")) > _LONG
    high = F.when(long, F.col(f"{a}.upper").bitwiseXOR(F.col(f"{b}.upper"))).otherwise(0)
    apart = F.bit_count(F.col(f"{a}.bits").bitwiseXOR(F.col(f"{b}.bits")).bitwiseXOR(high)) + F.bit_count(high)
    earlier = (F.col(f"{a}.doc_id") < F.col(f"{b}.doc_id")) | ((F.col(f"{a}.doc_id") == F.col(f"{b}.doc_id")) & (F.col(f"{a}.line") < F.col(f"{b}.line")))
    return earlier & (left * (1 + threshold) >= both * threshold - 1e-6) & (apart * (1 + threshold) <= both * (1 - threshold) + 1e-6)


def _wanted_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each text whose numbers are asked for."""
    for batch in batches:
        for some in slices(batch, "text"):
            lines, rows, _ = _lines(some.column("text"))
            wanted = some.column("numbers")
            row, number = pc.list_parent_indices(wanted).to_numpy(), wanted.flatten().to_numpy()
            at = np.searchsorted(rows, row) + number
            there = at < np.searchsorted(rows, row, "right")  # rows that repeat a doc_id can be shorter
            yield pa.RecordBatch.from_arrays(
                [some.column("doc_id").take(pa.array(row[there])), pa.array(number[there], pa.int32()), lines.take(pa.array(at[there]))], ["doc_id", "line", "body"]
            )


def _similar(threshold: float):
    """The later lines of the pairs whose word sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, "a_body"):
                (a, of_a), (b, of_b) = _word_sets(some.column("a_body")), _word_sets(some.column("b_body"))
                words, pair = np.concatenate([a, b]), np.concatenate([of_a, of_b])
                order = np.lexsort((words, pair))
                words, pair = words[order], pair[order]
                same = (words[1:] == words[:-1]) & (pair[1:] == pair[:-1])
                n = some.num_rows
                common, both = np.bincount(pair[1:][same], minlength=n), np.bincount(pair, minlength=n)
                yield some.select(["doc_id", "line"]).filter(pa.array(common >= (both - common) * threshold - 1e-9))

    return run


def _verified(texts: DataFrame, pairs: DataFrame, threshold: float, path: str) -> DataFrame:
    """The later lines of the pairs that match. The number of documents they lie in decides whether
    the wanted line numbers are sent to the texts or both are shuffled."""
    spark = texts.sparkSession
    pairs.write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    wanted = pairs.select(F.col("a_doc_id").alias("doc_id"), F.col("a_line").alias("n")).unionByName(pairs.select(F.col("b_doc_id").alias("doc_id"), F.col("b_line").alias("n")))
    wanted = wanted.groupBy("doc_id").agg(F.collect_set("n").alias("numbers"))
    if wanted.count() <= _MOST_SENT:
        wanted = F.broadcast(wanted)
    texts.join(wanted, "doc_id").select("doc_id", "text", "numbers").mapInArrow(_wanted_lines, "doc_id long, line int, body string").write.parquet(f"{path}/lines")
    lines = spark.read.parquet(f"{path}/lines")
    a, b = (lines.select(*[F.col(c).alias(f"{side}_{c}") for c in lines.columns]) for side in "ab")
    both = pairs.join(a, ["a_doc_id", "a_line"]).join(b, ["b_doc_id", "b_line"])
    both = both.select(F.col("b_doc_id").alias("doc_id"), F.col("b_line").alias("line"), "a_body", "b_body")
    return both.mapInArrow(_similar(threshold), "doc_id long, line int").distinct()


def drop_repeated(documents: DataFrame, **options) -> DataFrame:
    """The documents, with all their columns, without the lines that :func:`repeated_lines` reports.
    Every document stays, even if no line is left of it."""
    lines = repeated_lines(documents, **options).groupBy("doc_id").agg(F.collect_set("line").alias("numbers"))
    numbers = F.col("found.numbers")
    kept = F.filter(F.split("given.text", "\n"), lambda _, n: ~F.array_contains(numbers, n))
    text = F.when(numbers.isNull(), F.col("given.text")).otherwise(F.array_join(kept, "\n"))
    joined = documents.alias("given").join(lines.alias("found"), F.col("given.doc_id").eqNullSafe(F.col("found.doc_id")), "left")
    return joined.select(*[text.alias("text") if c == "text" else F.col(f"given.`{c}`") for c in documents.columns])
