"""Language-model scores of texts, with pair counts held in a log-frequency Bloom filter.

Single words are counted exactly. Pairs of neighbouring words enter a Bloom filter by the logarithm of
their count: a pair of level ``q`` is inserted with each of the tags ``1 .. q``, and a reader probes tag
after tag until one is missing (Talbot and Osborne 2007). The filter answers with the lower end of the
level, so smoothed probabilities

    ``P(w | h) = PAIR_SHARE * count(h, w) / count(h) + (1 - PAIR_SHARE) * P(w)``

add up to one at most; ``P(w)`` is the smoothed share of the word itself, and all there is for a word
after one that training lacks.

Every pair is stored, however rare, so the filter grows with the corpus and is never held in one place.
It lies in segments, one per hash range, next to the exact counts of the words of that range. Blocks of
documents send the words and pairs they hold to the ranges by a shuffle and get counts and levels back, so
any table can be scored, whether the model has seen its texts or not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlist.llm.words import bytes_joined, bytes_spread, count_words, mix, slices, word_hashes
from setlist.session import work_folder

PAIR_SHARE = 0.6  # of a word's probability that its pair with the word before decides
_STEP = 1.3  # ratio of neighbouring count levels
_BITS, _PROBES = 12, 6  # per insertion
_BLOCK = 8 << 20  # text bytes that are worked on together
_END = np.uint64(0)  # the token after each text; also what the first word follows


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with one end token after each text, and the offsets of the texts in them."""
    words, starts = word_hashes(column)
    return np.insert(words, starts[1:], _END), starts + np.arange(len(starts))


def neighbours(sequence: np.ndarray) -> np.ndarray:
    """A hash of each token and the one before it. The first token follows an end."""
    before = np.concatenate([[_END], sequence[:-1]])
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + sequence)


def _cuts(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each hash range starts in ascending keys."""
    return np.searchsorted((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), np.arange(ranges + 1, dtype=np.uint64))


_ASKED = "range long, block long, words binary, pairs binary"
_COUNTED = f"{_ASKED}, word_counts binary, pair_counts binary"


def _packed(block: int, ranges: int, words: np.ndarray, pairs: np.ndarray, **counts: np.ndarray) -> pa.RecordBatch:
    """One row per hash range with its words and pairs, which are given in ascending order, and with
    their ``word_counts`` and ``pair_counts`` if those are given too."""
    of_words, of_pairs = _cuts(words, ranges), _cuts(pairs, ranges)
    used = np.flatnonzero(np.diff(of_words) + np.diff(of_pairs))
    columns = {"range": pa.array(used, pa.int64()), "block": pa.array(np.full(len(used), block), pa.int64())}
    for name, values in {"words": words, "pairs": pairs, **counts}.items():
        cuts = of_words if name.startswith("word") else of_pairs
        columns[name] = pa.array([bytes_spread(values[cuts[k] : cuts[k + 1]]) for k in used], pa.binary())
    return pa.RecordBatch.from_pydict(columns)


def _unpacked(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all rows end to end, and where each row starts in them."""
    rows = [bytes_joined(x.as_py()) for x in column]
    return np.concatenate([np.zeros(0, np.uint64), *rows]), np.cumsum([0, *map(len, rows)])


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, and their total counts."""
    distinct, inverse = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(inverse, counts, len(distinct)).astype(np.int64)


def levels(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(counts) / np.log(_STEP) + 1e-9).astype(np.int64)


def _places(pairs: np.ndarray, tag: np.ndarray | int, probe: int, size: int) -> np.ndarray:
    salt = np.atleast_1d(np.asarray(tag, np.uint64)) * np.uint64(0xD6E8FEB86659FD93) + np.array([probe + 1], np.uint64) * np.uint64(0xA0761D6478BD642F)
    return (mix(pairs + salt) % np.uint64(size)).astype(np.int64)


def segment(pairs: np.ndarray, level: np.ndarray) -> bytes:
    """The log-frequency Bloom filter of one hash range."""
    bits = np.zeros(-(-int(level.sum()) * _BITS // 8) * 8, bool)
    repeated = np.repeat(pairs, level)
    tags = np.arange(len(repeated)) - np.repeat(np.cumsum(level) - level, level) + 1
    for probe in range(_PROBES):
        bits[_places(repeated, tags, probe, len(bits))] = True
    return np.packbits(bits, bitorder="little").tobytes()


def stored_levels(bits: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Level of each pair in a segment, 0 if it is not stored. Errors are upward and rare."""
    found = np.zeros(len(pairs), np.uint8)
    alive, tag = np.arange(len(pairs) if len(bits) else 0), 1
    while len(alive):
        for probe in range(_PROBES):
            place = _places(pairs[alive], tag, probe, len(bits) * 8)
            alive = alive[bits[place >> 3] >> (place & 7).astype(np.uint8) & 1 > 0]
        found[alive] = tag
        tag += 1
    return found


@dataclass
class LanguageModel:
    tokens: int  # in training
    distinct: int
    ranges: int  # hash ranges of words and pairs
    segments: DataFrame  # ``(range, words, counts, bits)``


def learn(texts: DataFrame) -> LanguageModel:
    """Count the words and pairs of all rows of ``texts`` (column ``text``; null counts as empty). Counts
    and filter are stored in the session's checkpoint folder."""
    texts = texts.select(F.col("text").cast("string"))
    spark = texts.sparkSession

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = int(count_words(batch.column("text")).sum()) + batch.num_rows
            yield pa.RecordBatch.from_arrays([pa.array([words]), pa.array([batch.column("text").nbytes])], ["n", "bytes"])

    total, size = texts.mapInArrow(sizes, "n long, bytes long").agg(F.sum("n"), F.sum("bytes")).first()
    ranges = -(-(size or 0) // _BLOCK) or 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _BLOCK):
                sequence, _ = tokens(part.column("text"))
                (words, word_counts), (pairs, pair_counts) = (np.unique(x, return_counts=True) for x in (sequence, neighbours(sequence)))
                yield _packed(0, ranges, words, pairs, word_counts=word_counts, pair_counts=pair_counts)

    def build(table: pa.Table) -> pa.Table:
        packed = {name: _unpacked(table.column(name))[0] for name in ("words", "pairs", "word_counts", "pair_counts")}
        words, counts = _summed(packed["words"], packed["word_counts"])
        pairs, pair_counts = _summed(packed["pairs"], packed["pair_counts"])
        columns = [bytes_spread(words), bytes_spread(counts), segment(pairs, levels(pair_counts))]
        return pa.table([table.column("range")[:1], [len(words)], *(pa.array([x], pa.binary()) for x in columns)], names=["range", "distinct", "words", "counts", "bits"])

    folder = work_folder(spark, "word-pairs")
    stored = "range long, distinct long, words binary, counts binary, bits binary"
    texts.mapInArrow(count, _COUNTED).groupBy("range").applyInArrow(build, stored).write.parquet(folder)
    built = spark.read.parquet(folder)
    return LanguageModel(total or 0, built.agg(F.sum("distinct")).first()[0] or 0, ranges, built.drop("distinct"))


def score(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, n_tokens, n_known, base_score, score)`` for every document, whole texts read.

    Scores are log10 probabilities of the text with its end. ``base_score`` uses exact single word
    counts with 0.1 added to each; ``score`` is the pair model. A text scores the same in every table.
    Null texts are empty; repeated rows give repeated results.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(-(-size // _BLOCK) or 1)))
    # Many more documents than the model was learned from: several parts of a range share its segment.
    parts = max(1, size // _BLOCK // model.ranges)
    ranges, total, distinct = model.ranges * parts, model.tokens, model.distinct
    each_part = F.explode(F.sequence(F.col("range") * parts, F.col("range") * parts + parts - 1))
    segments = model.segments.select(each_part.alias("range"), "words", "counts", "bits")

    def ask(table: pa.Table) -> pa.Table:
        sequence, _ = tokens(table.column("text"))
        return pa.Table.from_batches([_packed(table.column("block")[0].as_py(), ranges, np.unique(sequence), np.unique(neighbours(sequence)))])

    def answer(asked: pa.Table, stored: pa.Table) -> pa.Table:
        (words, word_cuts), (pairs, pair_cuts) = _unpacked(asked.column("words")), _unpacked(asked.column("pairs"))
        known, counts = _unpacked(stored.column("words"))[0], _unpacked(stored.column("counts"))[0]
        found = np.zeros(len(words), np.uint64)
        if len(known):
            at = np.minimum(np.searchsorted(known, words), len(known) - 1)
            found = np.where(known[at] == words, counts[at], found)
        bits = stored.column("bits")[0].as_py() if stored.num_rows else b""
        level = stored_levels(np.frombuffer(bits, np.uint8), pairs)
        columns = [
            pa.array([bytes_spread(found[a:b]) for a, b in zip(word_cuts, word_cuts[1:])], pa.binary()),
            pa.array([level[a:b].tobytes() for a, b in zip(pair_cuts, pair_cuts[1:])], pa.binary()),
        ]
        return pa.table([asked.column("range"), asked.column("block"), *columns], names=["range", "block", "counts", "levels"])

    def evaluate(answers: pa.Table, table: pa.Table) -> pa.Table:
        answers = answers.sort_by("range")  # ranges ascend with the keys, so answers follow the distinct keys
        sequence, starts = tokens(table.column("text"))
        count = _unpacked(answers.column("counts"))[0].astype(np.int64)[np.unique(sequence, return_inverse=True)[1]]
        level = np.frombuffer(b"".join(answers.column("levels").to_pylist()), np.uint8)[np.unique(neighbours(sequence), return_inverse=True)[1]]
        before = np.concatenate([[count[starts[1] - 1]], count[:-1]])
        single = (count + 0.1) / (total + 0.1 * (distinct + 1))
        pair = np.where(level > 0, np.minimum(_STEP ** (level - 1) / np.maximum(before, 1), 1), 0)
        chance = np.where(before > 0, PAIR_SHARE * pair + (1 - PAIR_SHARE) * single, single)
        sums = [np.add.reduceat(x, starts[:-1]) for x in (np.log10(single), np.log10(chance), (count > 0).astype(np.int64))]
        return pa.table({"doc_id": table.column("doc_id"), "n_tokens": np.diff(starts), "n_known": sums[2], "base_score": sums[0], "score": sums[1]})

    asked = blocks.groupBy("block").applyInArrow(ask, _ASKED)
    answers = asked.groupBy("range").cogroup(segments.groupBy("range")).applyInArrow(answer, "range long, block long, counts binary, levels binary")
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    return answers.groupBy("block").cogroup(blocks.groupBy("block")).applyInArrow(evaluate, schema)
