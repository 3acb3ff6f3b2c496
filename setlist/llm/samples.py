"""Bounded samples of labelled rows, for fitting models whose size must not follow the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``most`` labelled documents.

    The rows with the smallest hashes of their id are taken, so a rerun takes the same ones. Only
    the chosen ids, at most ``most``, are broadcast to the scan of the texts. Rows whose label is
    null are left out; of an id labelled twice, the larger label counts.
    """
    chosen = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64(F.col("doc_id").cast("string")), "doc_id")
        .limit(most)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
