"""The corpus operators applied to the standard tables, each as a function of (spark, folder).

``folder`` holds ``documents``, ``labels``, ``embeddings``, ``pages``, ``benchmark`` and
``conversations`` as ``<name>.parquet``. Every query covers the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setlist.llm import (
    chat, collocations, decontaminate, line_dedup, lm_scoring, mixing, ngram_join, passage_dedup, quality, signature_search, topk_search,
    toxicity, warc,
)
from setlist.session import work_folder


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out(key: str, parts: int) -> Column:
    """Whether a row belongs to the part kept out of learning: one in ``parts``, by its id's CRC-32."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fifth."""
    documents = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").where(~held_out("doc_id", 5))
    scored = toxicity.score(documents, toxicity.learn(documents, labels))
    return scored.select(
        "doc_id",
        held_out("doc_id", 5).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality grade of every document and its chance of being good; ``keep`` selects."""
    documents = read(spark, folder, "documents")
    graded = quality.grade(documents, quality.learn(documents, read(spark, folder, "labels")))
    return graded.withColumn("keep", F.col("tail_probability") >= 0.5)


def source_weights(sources: list[str | None]) -> list[float]:
    """Weights 5, 2, 1, repeating, for the sources in order."""
    return [(5.0, 2.0, 1.0)[k % 3] for k in range(len(sources))]


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, and into which shards."""
    placed = mixing.place(read(spark, folder, "documents"), source_weights)
    return (
        placed.groupBy("doc_id", "source", "size", "source_size", "target")
        .agg(F.count("copy").alias("copies"), F.array_sort(F.collect_list("shard")).alias("shards"))
        .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "shards")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding with all others, components scaled
    by 256 and rounded down. Vectors with null or non-finite components take no part."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read(spark, folder, "embeddings").where(finite).select(F.col("vec_id").alias("id"), scaled.alias("vector"))
    return topk_search.search(vectors, vectors.where(F.col("id") % 50 == 0), k=5)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with their edits and place."""
    return decontaminate.find_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered from the view of each of its speakers."""
    return chat.rotate(read(spark, folder, "conversations"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the numbers of the lines that repeat an earlier line."""
    documents = read(spark, folder, "documents")
    lines = line_dedup.repeated_lines(documents).groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("removed_lines"))
    none = F.array().cast("array<int>")
    return documents.select("doc_id").join(lines, "doc_id", "left").withColumn("removed_lines", F.coalesce("removed_lines", none))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near duplicates of every document: five-word shingles, similarity 0.8 or more."""
    return ngram_join.near_duplicates(read(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, learned from all but the held-out tenth."""
    documents = read(spark, folder, "documents")
    model = lm_scoring.learn(documents.where(~held_out("doc_id", 10)))
    return lm_scoring.score(documents, model).select(
        "doc_id", held_out("doc_id", 10).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives, found again through the capture index and read back."""
    pages, archive = read(spark, folder, "pages"), work_folder(spark, "warc")
    warc.write(pages, archive)
    records = warc.read(warc.find(spark, archive, warc.key_of(pages)), archive, payloads=False).drop("payload")
    stored = records.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("stored_bytes"))
    return records.join(stored, "refers_to", "left").select(
        "page_id", F.coalesce("payload_bytes", "stored_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier documents hold."""
    return passage_dedup.remove_repeated(read(spark, folder, "documents")).drop("kept")


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return signature_search.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"), k=10)


def frequent_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return collocations.collocations(read(spark, folder, "documents"))
