"""Phrases whose words occur together far more often than apart, counted by prefix-free parsing.

1. **Parse.** Texts are cut into pieces at punctuation and pieces into chunks: a new chunk starts at every word
   whose hash is a trigger, so copied text falls into the same chunks wherever it stands. A chunk also holds the
   ``LONGEST - 1`` words after it, so that no phrase is lost at its end; it counts only the phrases that
   start in its own words, so none is counted twice.
2. **Dictionary.** Equal chunks are merged and keep how often the parse used them. Phrases are looked up in
   each distinct chunk once, weighted by that number.
3. **Counts.** Blocks of the dictionary first learn which of their phrases can be frequent at all
   (``recurrence``). Only those are spelled out and counted exactly, as text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from setlist.llm import recurrence
from setlist.llm.byte_runs import byte_set, range_hashes, range_sums, runs
from setlist.llm.words import mix, slices, text_bytes
from setlist.session import materialize

LONGEST = 3  # words of a phrase
_TRIGGER = 12  # one word in so many starts a chunk
_BLOCK = 5 << 20  # text bytes whose chunks are worked on together
_PARTS = 32  # of a language, ranked apart before the final ranking
_PUNCTUATION = byte_set((0x0A, 0x0D), *((ord(c), ord(c)) for c in ".,;:!?"))
_SPACE = byte_set((0x09, 0x09), (0x20, 0x20))
_CHUNKS = "block long, lang string, chunk string, own int, uses long"
_PHRASES = "lang string, phrase string, words int, n long"


def parse(texts: pa.Array, langs: pa.Array, blocks: int) -> pa.RecordBatch:
    """The distinct chunks of the texts: language, words joined by spaces in lower case, how many of them are
    the chunk's own, and how often the parse uses it."""
    data, _ = text_bytes(texts)
    hashes, starts, ends, owner = runs(texts, _PUNCTUATION | _SPACE)
    if not len(hashes):
        return pa.RecordBatch.from_pylist([], pa.schema([("block", pa.int64()), ("lang", pa.string()), ("chunk", pa.string()), ("own", pa.int32()), ("uses", pa.int64())]))
    data = data.copy()
    data[(data >= ord("A")) & (data <= ord("Z"))] += 32
    # Words, each with one space before it, end to end.
    lengths = ends - starts + 1
    word_ends = np.cumsum(lengths)
    take = np.repeat(starts - 1 - (word_ends - lengths), lengths) + np.arange(word_ends[-1])
    line = data[take]
    line[word_ends - lengths] = 0x20

    breaks = np.searchsorted(np.flatnonzero(_PUNCTUATION[data]), starts)
    piece = np.r_[True, (breaks[1:] != breaks[:-1]) | (owner[1:] != owner[:-1])]
    piece_end = np.r_[np.flatnonzero(piece)[1:], len(starts)][np.cumsum(piece) - 1]
    first = np.flatnonzero(piece | (hashes % np.uint64(_TRIGGER) == 0))
    after = np.r_[first[1:], len(starts)]
    last = np.minimum(after + LONGEST - 1, piece_end[first]) - 1

    names, lang = np.unique(langs.fill_null("und").to_numpy(zero_copy_only=False).astype(object), return_inverse=True)
    key = range_hashes(range_sums(hashes), first, last + 1)  # of the words, whatever lay between them
    _, kept, uses = np.unique(mix(key * np.uint64(0x9E3779B97F4A7C15) + lang[owner[first]].astype(np.uint64)) ^ (after - first).astype(np.uint64), return_index=True, return_counts=True)
    text, begin, end = line.tobytes(), (word_ends - lengths)[first[kept]] + 1, word_ends[last[kept]]
    columns = [
        pa.array((key[kept] % np.uint64(blocks)).astype(np.int64)),
        pa.array(names[lang[owner[first[kept]]]], pa.string()),
        pa.array([text[a:b] for a, b in zip(begin.tolist(), end.tolist())], pa.binary()).cast(pa.string()),
        pa.array((after - first)[kept], pa.int32()),
        pa.array(uses, pa.int64()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["block", "lang", "chunk", "own", "uses"])


class Dictionary:
    """The distinct chunks of a block, and all phrases that start in their own words."""

    def __init__(self, table: pa.Table):
        chunks = table.group_by(["lang", "chunk", "own"]).aggregate([("uses", "sum")])
        text = chunks.column("chunk").combine_chunks()
        self.data, _ = text_bytes(text)
        self.langs = chunks.column("lang").to_numpy()
        hashes, self.starts, self.ends, chunk = runs(text, _SPACE)
        uses = chunks.column("uses_sum").to_numpy()
        seeds = {name: zlib.crc32(name.encode()) for name in set(self.langs)}
        seed = np.array([seeds[name] for name in self.langs], np.uint64)
        place = np.arange(len(hashes)) - np.searchsorted(chunk, np.arange(len(uses)))[chunk]
        own = np.flatnonzero(place < chunks.column("own").to_numpy()[chunk])
        self.totals = (self.langs, np.bincount(chunk[own], minlength=len(uses)) * uses)
        key, found = mix(seed[chunk] + np.uint64(1)), []
        for words in range(1, LONGEST + 1):
            own = own[own + words <= len(chunk)]
            own = own[chunk[own + words - 1] == chunk[own]]
            key[own] = mix(key[own] * np.uint64(0x9E3779B97F4A7C15) + hashes[own + words - 1])
            found.append((key[own], own, np.full(len(own), words)))
        keys, first, words = (np.concatenate(x) for x in zip(*found))
        self.keys, index, inverse = np.unique(keys, return_index=True, return_inverse=True)
        self.counts = np.bincount(inverse, uses[chunk[first]], len(self.keys)).astype(np.int64)
        self.first, self.words, self.chunk = first[index], words[index], chunk[first[index]]

    def spelled(self, chosen: np.ndarray) -> pa.Table:
        """The chosen phrases with their counts, and the number of words of each language."""
        text, first, words = self.data.tobytes(), self.first[chosen], self.words[chosen]
        phrases = [text[a:b] for a, b in zip(self.starts[first].tolist(), self.ends[first + words - 1].tolist())]
        names, lang = np.unique(self.totals[0].astype(object), return_inverse=True)
        return pa.table({
            "lang": pa.array([*self.langs[self.chunk[chosen]], *names], pa.string()),
            "phrase": pa.array([*phrases, *[None] * len(names)], pa.binary()).cast(pa.string()),
            "words": pa.array([*words, *[0] * len(names)], pa.int32()),
            "n": pa.array([*self.counts[chosen], *np.bincount(lang, self.totals[1]).astype(np.int64)], pa.int64()),
        })


def frequent_phrases(documents: DataFrame, least: int = 10) -> DataFrame:
    """``(lang, phrase, words, n)``: how often each phrase of one to ``LONGEST`` words occurs, if at least ``least``
    times. The row with a null phrase holds the number of all words of its language."""
    texts = documents.select(F.col("text").cast("string"), F.col("lang").cast("string"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // _BLOCK) or 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield parse(part.column("text"), part.column("lang"), blocks)

    def ask(table: pa.Table) -> pa.Table:
        found = Dictionary(table)
        return recurrence.ask(found.keys, found.counts, blocks, table.column("block")[0].as_py(), least)

    def spell(answers: pa.Table, table: pa.Table) -> pa.Table:
        found = Dictionary(table)
        return found.spelled(np.flatnonzero(recurrence.answered(answers, found.keys, blocks, "frequent")))

    chunks = texts.mapInArrow(cut, _CHUNKS)
    answers = recurrence.answer(chunks.groupBy("block").applyInArrow(ask, recurrence.ASKED), least, least)
    phrases = answers.groupBy("block").cogroup(chunks.groupBy("block")).applyInArrow(spell, _PHRASES)
    return phrases.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | F.col("phrase").isNull())


def collocations(documents: DataFrame, least: int = 10, cover: int = 50, most: int = 2000) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``most`` strongest phrases of every language.

    ``documents`` has ``text`` and ``lang`` (null counts as ``und``, a null text as empty). A phrase of two or more
    words that occurs ``a >= least`` times is cut after each of its words into parts that occur ``l`` and ``r`` times;
    its score is the lowest ``floor(10^6 * a * a / (l * r))``. Phrases inside a longer one that occurs at least
    ``cover`` percent as often are left out. Repeated rows count each time.
    """
    counted = materialize(frequent_phrases(documents, least))
    known = counted.where("phrase is not null")
    word = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(word, start, size), " ")
    cuts = known.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": part(F.lit(1), F.col("cut")), "right": part(F.col("cut") + 1, F.col("words") - F.col("cut"))})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("cast(1000000 as decimal(7,0)) * cast(a as decimal(15,0)) * cast(a as decimal(15,0)) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    spans = F.expr("flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1), start -> array_join(slice(split(phrase, ' '), start, size), ' '))))")
    covering = known.where("words > 2").select("lang", F.explode(spans).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = scored.join(covering, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * cover, F.lit(True)))
    ranked = kept.select("lang", "phrase", "a", "best.l", "best.r", "best.score").withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(_PARTS)))
    for keys in (["lang", "part"], ["lang"]):  # first within parts, so that a large language is not ranked in one task
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    totals = counted.where("phrase is null").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
