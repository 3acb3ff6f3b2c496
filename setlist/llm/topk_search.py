"""Exact top-k inner-product search by distributed histogram selection.

For a block of queries, every candidate is scored against every query. The first pass keeps only
score histograms; summed over all tasks they tell in which bin each query's k-th best score lies. That
bin is divided again until it holds a single score, the exact threshold. A last pass keeps the
candidates above the threshold and, among those that tie with it, the smallest ids. So no task and no
machine ever holds or sorts the scores of a query, however many candidates tie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BINS = 256
_SCORED = 2_000_000  # scores held at a time


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _scored(batches: Iterator[pa.RecordBatch], queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and ``[row, query]`` scores of a few candidates at a time."""
    step = max(1, _SCORED // max(len(queries), 1))
    for batch in batches:
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        vectors = _matrix(batch.column("vector"), queries.shape[1])
        for start in range(0, len(ids), step):
            yield ids[start : start + step], vectors[start : start + step] @ queries.T


def search(vectors: DataFrame, queries: DataFrame, k: int = 5, block: int = 2_000) -> DataFrame:
    """The ``k`` best candidates of each query: ``query_id, rank, vec_id, score``.

    Both inputs hold ``id`` (long) and ``vector`` (array of whole numbers, stored as any numeric type).
    Scores are inner products, exact while they stay below 2^53. Ties go to the smaller id; a candidate
    with the query's own id is left out. With fewer than ``k`` candidates all are returned. Vectors of
    different lengths are never compared; rows with a null id or vector take no part; repeated rows
    are candidates of their own. Queries are answered in blocks of about ``block``, which bounds what is
    broadcast; each block reads all candidates.
    """
    spark = vectors.sparkSession
    usable = F.col("id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0)
    vectors = vectors.select("id", F.col("vector").cast("array<double>")).where(usable)
    queries = queries.select("id", F.col("vector").cast("array<double>")).where(usable)
    found = None
    for size, count in sorted((r["size"], r["count"]) for r in queries.groupBy(F.size("vector").alias("size")).count().collect()):
        candidates = vectors.where(F.size("vector") == size)
        blocks = -(-count // block)
        for part in range(blocks):
            mine = queries.where((F.size("vector") == size) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == part)).toPandas()
            if len(mine):
                best = _search_block(spark, candidates, mine["id"].to_numpy(np.int64), np.stack(mine["vector"]).astype(np.float64), k)
                found = best if found is None else found.unionByName(best)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    best = Window.partitionBy("query", "query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search_block(spark, candidates: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """Rows ``query, query_id, vec_id, score`` that include the ``k`` best of each query and few more."""
    shared = spark.sparkContext.broadcast((ids, queries))
    reach = np.sqrt((queries**2).sum(1)) * (candidates.select(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).first()[0] or 0.0) ** 0.5
    low, high = -np.ceil(reach) - 1, np.ceil(reach) + 1  # every score lies in [low, high)
    above = np.zeros(len(ids), np.int64)  # scores of at least high
    while (high - low > 1).any():
        width = np.maximum(np.ceil((high - low) / _BINS), 1)

        def histogram(batches: Iterator[pa.RecordBatch], low=low, high=high, width=width) -> Iterator[pa.RecordBatch]:
            own, q = shared.value
            counts = np.zeros((len(own), _BINS), np.int64)
            for rows, scores in _scored(batches, q):
                inside = (scores >= low) & (scores < high) & (rows[:, None] != own[None, :])
                row, query = np.nonzero(inside)
                bins = ((scores[row, query] - low[query]) // width[query]).astype(np.int64)
                counts += np.bincount(query * _BINS + bins, minlength=counts.size).reshape(counts.shape)
            query, bins = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(bins), pa.array(counts[query, bins])], ["query", "bin", "n"])

        sums = candidates.mapInArrow(histogram, "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        from_top = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin")))
        at = sums.withColumn("reached", from_top).groupBy("query").agg(
            F.max(F.when(F.col("reached") + F.element_at(F.lit(above.tolist()), (F.col("query") + 1).cast("int")) >= k, F.struct("bin", (F.col("reached") - F.col("n")).alias("over")))).alias("at")
        )
        new_low, new_high = low.copy(), low + 1  # fewer than k candidates: the lowest score is the threshold
        for row in at.where("at IS NOT NULL").toLocalIterator():
            query, place = row["query"], row["at"]
            new_low[query] = low[query] + place["bin"] * width[query]
            new_high[query] = min(new_low[query] + width[query], high[query])
            above[query] += place["over"]
        low, high = new_low, new_high

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, q = shared.value
        ties: list[tuple[np.ndarray, np.ndarray]] = []
        for rows, scores in _scored(batches, q):
            other = rows[:, None] != own[None, :]
            row, query = np.nonzero((scores > low) & other)
            yield _rows(query, own[query], rows[row], scores[row, query])
            row, query = np.nonzero((scores == low) & other)
            ties = [_smallest(np.concatenate([*[t[0] for t in ties], query]), np.concatenate([*[t[1] for t in ties], rows[row]]), k)]
        for query, rows in ties:
            yield _rows(query, own[query], rows, low[query])

    return candidates.mapInArrow(keep, "query long, query_id long, vec_id long, score long")


def _smallest(query: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` smallest ids of each query."""
    order = np.lexsort((ids, query))
    query, ids = query[order], ids[order]
    first = np.searchsorted(query, query)
    kept = np.arange(len(query)) - first < k
    return query[kept], ids[kept]


def _rows(query: np.ndarray, query_id: np.ndarray, vec_id: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(c.astype(np.int64)) for c in (query, query_id, vec_id, score)]
    return pa.RecordBatch.from_arrays(columns, ["query", "query_id", "vec_id", "score"])
