"""Mixing sources to target weights by a multivariate-hypergeometric splitting tree.

Each source's documents lie in a fixed random order and are cut into blocks of about equal words. The
mix needs a quota of blocks from every source: for a target of 1.4 times the source's size, every
block once and four tenths of the blocks once more. A binary tree deals the quotas to output shards:
at each node the blocks that go left are a multivariate-hypergeometric draw, so every shard holds a
random mix while the totals stay exact. Shards take disjoint runs of each source's blocks, whose rows
are then shuffled locally.

The driver handles a few numbers per source. Tasks deal the tree's parts and choose among the long documents of
a source, of which there are fewer than ``LONG_SHARE``. Documents are placed by joins, and one source holding
most rows is spread over many groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setlist.llm.words import count_words
from setlist.session import materialize

LONG_SHARE = 64
_GROUPS = 1 << 12  # groups that the random order of a source is cut into
_PART = 256  # shards that are dealt together
_PIECES = 8  # pieces that a shard is written in


def document_sizes(documents: DataFrame) -> DataFrame:
    """``(doc_id, source, size)``: words of the whole text, 0 for a null or blank one. Rows that
    repeat a doc_id within a source count as one document with all their words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = pa.array(count_words(batch.column("text")), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("source"), size], ["doc_id", "source", "size"])

    columns = documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string"))
    return columns.mapInArrow(run, "doc_id long, source string, size long").groupBy("doc_id", "source").agg(F.sum("size").alias("size"))


def fill_targets(sizes: np.ndarray, weights: np.ndarray, total: float, most_repeats: float = 2.0) -> np.ndarray:
    """Words to take from each source: ``total`` shared by weight, none above ``most_repeats`` times
    the source's size; what a full source leaves is shared again among the others."""
    room = most_repeats * sizes.astype(float)
    targets = np.zeros(len(sizes))
    open_ = room > 0
    while open_.any():
        left = total - targets[~open_].sum()
        share = left * weights / weights[open_].sum()
        over = open_ & (share > room)
        if not over.any():
            targets[open_] = share[open_]
            break
        targets[over] = room[over]
        open_ &= ~over
    return targets


def deal_blocks(quotas: np.ndarray, shards: int, seed: int, low: int = 0, high: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(shard, first, end)`` for the shards from ``low`` to ``high``: the run of each source's blocks that the shard
    takes. Runs add up to ``quotas``; the blocks of two shards differ by one at most.

    A splitting tree halves the shards at each node and draws the left half's blocks from all sources together,
    without replacement. Each node has its own random state, so parts of the tree can be dealt apart."""
    high = shards if high is None else high
    each, over = divmod(int(quotas.sum()), shards)
    nodes = [(0, shards, np.zeros(len(quotas), np.int64), quotas.astype(np.int64))]
    while nodes:
        start, end, first, blocks = nodes.pop()
        if end <= low or start >= high:
            continue
        if end - start == 1:
            yield start, first, first + blocks
            continue
        middle = (start + end) // 2
        room = (middle - start) * each + min(middle, over) - min(start, over)
        left = np.random.default_rng([seed, start, end]).multivariate_hypergeometric(blocks, room, method="marginals")
        nodes += [(middle, end, first + left, blocks - left), (start, middle, first, left)]


def _dealt_blocks(spark: SparkSession, names: list[str | None], quotas: np.ndarray, shards: int, seed: int) -> DataFrame:
    """``(source, shard, block)`` of every block in the mix; each task deals some parts of the splitting tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.column("id").to_pylist():
                for shard, first, end in deal_blocks(quotas, shards, seed, part * _PART, min(shards, (part + 1) * _PART)):
                    taken = np.flatnonzero(end > first)
                    columns = [pa.array([names[k] for k in taken], pa.string()), pa.array(first[taken]), pa.array(end[taken] - 1), pa.array(np.full(len(taken), shard, np.int32))]
                    yield pa.RecordBatch.from_arrays(columns, ["source", "first", "last", "shard"])

    runs = spark.range(-(-shards // _PART)).mapInArrow(run, "source string, first long, last long, shard int")
    return runs.select("source", "shard", F.explode(F.sequence("first", "last")).alias("block"))


def _pick_long(sizes: list[int], extra: float, rest: float) -> list[bool]:
    """Which long documents to take once more, so that the ``rest`` words of the short ones can make
    up the difference to ``extra``."""
    share = extra * sum(sizes) / max(sum(sizes) + rest, 1)
    taken, picked = 0, [False] * len(sizes)
    for k, size in enumerate(sizes):
        if taken + size / 2 <= share and taken + size <= extra:
            taken, picked[k] = taken + size, True
    while taken + rest < extra:
        gains = [(abs(extra - taken - size) if taken + size > extra else max(0, extra - taken - size - rest), k) for k, size in enumerate(sizes) if not picked[k]]
        if not gains or min(gains)[0] >= extra - taken - rest:
            break
        k = min(gains)[1]
        taken, picked[k] = taken + sizes[k], True
    return picked


def _long_again(rows: pd.DataFrame) -> pd.DataFrame:
    """The long documents of one source that the mix takes once more."""
    rows = rows.sort_values(["rank", "doc_id"])
    rest = float(rows["source_size"].iloc[0] - rows["size"].sum())
    return rows[_pick_long(rows["size"].tolist(), float(rows["extra"].iloc[0]), rest)][["source", "doc_id", "size"]]


def place(
    documents: DataFrame,
    weigh: Callable[[list[str | None]], list[float]],
    share: float = 1.5,
    most_repeats: float = 2.0,
    block_words: int = 250_000,
    shard_words: int = 32_000_000,
    seed: int = 11,
) -> DataFrame:
    """Every place a document gets in the mix, and the documents it leaves out.

    ``weigh`` gives the weights of the sources, listed by code point with null last. The mix holds
    ``share`` times the words of all documents. Returns ``doc_id, source, size, source_size, target,
    copy, shard``: one row per copy taken, or one with null ``copy`` and ``shard``. Documents are taken
    whole, so a source misses its target by half a short document at most, unless it has too few to
    choose from. Documents without words are taken once. An empty table gives no rows; the same input
    gives the same result. Further columns of ``documents`` are not read.
    """
    spark = documents.sparkSession
    sizes = materialize(document_sizes(documents).withColumn("rank", F.xxhash64(F.col("doc_id").cast("string"), F.lit(seed))))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    known = sorted(((r["source"], r["source_size"]) for r in totals.collect()), key=lambda r: (r[0] is None, r[0] or ""))
    names, words = [name for name, _ in known], np.array([size for _, size in known], np.int64)
    target = fill_targets(words, np.asarray(weigh(names), float), share * words.sum(), most_repeats)
    whole = np.floor(np.divide(target, words, out=np.zeros(len(words)), where=words > 0) + 1e-9).astype(np.int64)
    extra = np.maximum(target - whole * words, 0)

    blocks = np.maximum(1, -(-words // block_words))
    more_blocks = np.where(extra > 0, np.maximum(1, np.ceil(extra / block_words)), 0).astype(np.int64)
    plan = spark.createDataFrame(
        [tuple(x) for x in zip(names, words.tolist(), target.tolist(), whole.tolist(), extra.tolist(), blocks.tolist(), more_blocks.tolist())],
        "source string, source_size long, target double, whole long, extra double, blocks long, more_blocks long",
    )
    shards = max(1, int(np.ceil(target.sum() / shard_words)))
    dealt = _dealt_blocks(spark, names, whole * blocks + more_blocks, shards, seed)

    # Long documents would overshoot a target if chance alone chose them: settle them first.
    of_source = F.col("d.source").eqNullSafe(F.col("t.source"))
    sized = (
        sizes.alias("d").join(plan.alias("t"), of_source)
        .select("d.*", *[f"t.{name}" for name in plan.columns[1:]], (F.col("size") * LONG_SHARE > F.col("source_size")).alias("long"))
    )
    chosen = materialize(sized.where("long").groupBy("source").applyInPandas(_long_again, "source string, doc_id long, size long"))
    settled = chosen.groupBy("source").agg(F.sum("size").alias("settled"))

    # Words of short documents before each one in its source's random order: by group, then by row.
    grouped = sized.withColumn("group", F.pmod("rank", F.lit(_GROUPS))).withColumn("short", F.when(F.col("long"), 0).otherwise(F.col("size")))
    groups = grouped.groupBy("source", "group").agg(F.sum("short").alias("words"))
    groups = groups.withColumn("before", F.sum("words").over(Window.partitionBy("source").orderBy("group")) - F.col("words"))
    within = Window.partitionBy("source", "group").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    lined = (
        grouped.withColumn("within", F.sum("short").over(within) - F.col("short")).alias("d")
        .join(groups.alias("t"), of_source & (F.col("d.group") == F.col("t.group")))
        .select("d.*", (F.col("before") + F.col("within")).alias("start")).alias("d")
        .join(settled.alias("t"), of_source, "left")
        .select("d.*", (F.col("extra") - F.coalesce("settled", F.lit(0))).alias("short_extra")).alias("d")
        .join(chosen.alias("t"), of_source & F.col("d.doc_id").eqNullSafe(F.col("t.doc_id")), "left")
        .select("d.*", F.col("t.size").isNotNull().alias("again"))
    )
    once_more = F.when(F.col("long"), F.col("again")).otherwise((F.col("size") > 0) & (F.col("start") + F.col("size") / 2 <= F.col("short_extra")))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.col("whole") + once_more.cast("long"))
    in_whole = F.col("copy") < F.col("whole")
    room = F.greatest(F.when(in_whole, F.col("blocks")).otherwise(F.col("more_blocks")), F.lit(1))
    along = F.when(F.col("long"), F.pmod("rank", room)).otherwise(F.least(F.floor(F.col("start") / block_words), room - 1))
    columns = ["doc_id", "source", "size", "source_size", "target", "copy"]
    return (
        lined.select("*", F.explode_outer(F.when(copies > 0, F.sequence(F.lit(0).cast("long"), copies - 1))).alias("copy"))
        .withColumn("block", F.when(in_whole, F.col("copy")).otherwise(F.col("whole")) * F.col("blocks") + along)
        .alias("d")
        .join(dealt.alias("t"), of_source & (F.col("d.block") == F.col("t.block")), "left")
        .select(*[f"d.{c}" for c in columns], F.when(F.col("copy").isNotNull(), F.coalesce("shard", F.lit(0))).alias("shard"))
    )


def mix(documents: DataFrame, placed: DataFrame, seed: int = 11) -> DataFrame:
    """The mixed documents: the rows of ``documents`` once per copy, with ``copy``, ``shard`` and ``position``, a
    random key. Rows come shuffled: each partition holds whole pieces of shards, ordered by ``position``.
    Columns of ``documents`` with these names are replaced."""
    given = documents.drop("copy", "shard", "position")
    taken = placed.where(F.col("copy").isNotNull()).select("doc_id", "source", "copy", "shard")
    same = [F.col(f"given.{c}").eqNullSafe(F.col(f"taken.{c}")) for c in ("doc_id", "source")]
    return (
        given.alias("given").join(taken.alias("taken"), same)
        .select(*[F.col(f"given.`{c}`") for c in given.columns], "taken.copy", "taken.shard")
        .withColumn("position", F.xxhash64(F.col("doc_id").cast("string"), "copy", F.lit(seed + 1)))
        .repartition("shard", F.pmod("position", F.lit(_PIECES)))
        .sortWithinPartitions("shard", "position")
    )
