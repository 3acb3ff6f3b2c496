"""From raw documents to a training mix, in stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents that it keeps; the last returns the
mixed rows with the shard and place of each copy. ``run`` applies all stages to the documents of a
folder and stores what each returns, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setlist.llm import decontaminate, line_dedup, mixing, ngram_join, quality
from setlist.llm.queries import read, source_weights
from setlist.session import work_folder


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.learn(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    return quality.keep_good(docs, model)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier line of any document."""
    return line_dedup.drop_repeated(docs).withColumn("n_chars", F.length("text").cast("long"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return ngram_join.keep_first(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_leaks(docs, read(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights."""
    return mixing.mix(docs, mixing.place(docs, source_weights))


STAGES = [
    ("quality", good_quality),
    ("lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs, folder = read(spark, sf_dir, "documents"), work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
