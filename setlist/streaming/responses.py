"""Continuous extraction of track rows from landing search responses.

Responses are read as a file stream. Each micro-batch is flattened first and then freed of copies, so no raw body is
shuffled. What has been extracted before is looked up in the written tracks themselves: copies of a response share
their ``fetched_at``, and the output is partitioned by that day, so a repeated landing meets its first landing
in one known partition, however much later it arrives. There is no time limit and no state besides the
output. A micro-batch that is repeated after a failure adds nothing either. Malformed bodies are kept apart in the
same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from setlist.operators.flatten import track_columns, unnest_items
from setlist.schemas import SEARCH_RESPONSES, TRACK_HITS
from setlist.sources.responses import malformed_bodies

DAY = T.StructField("fetched_on", T.DateType(), True)
TRACKS = T.StructType([*TRACK_HITS.fields, DAY])
QUARANTINE = T.StructType([T.StructField("response_id", T.LongType()), T.StructField("body", T.StringType()), DAY])


def landing_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SEARCH_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def track_rows(responses: DataFrame) -> DataFrame:
    """Track rows of each usable track response, once, with the day it was fetched."""
    return (
        unnest_items(responses, "track", "fetched_at")
        .select("response_id", "position", *track_columns(F.col("item")), F.to_date("fetched_at").alias("fetched_on"))
        .distinct()
    )


def quarantined(responses: DataFrame) -> DataFrame:
    """Malformed bodies, once, with the day they were fetched."""
    return malformed_bodies(responses, "fetched_at").select("response_id", "body", F.to_date("fetched_at").alias("fetched_on")).distinct()


def append_unseen(rows: DataFrame, days: list, path: str, schema: T.StructType) -> None:
    """Append the rows of responses that the table at ``path`` lacks. ``days`` lists the ``fetched_on`` of all rows; only these
    partitions are read, and only their ids."""
    spark = rows.sparkSession
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    stored = spark.read.schema(schema).parquet(path).where(F.col("fetched_on").isin(days)).select("response_id").distinct()
    unseen = rows.join(stored, "response_id", "left_anti").hint("rebalance", "fetched_on")  # few files a day, not one of every task
    unseen.write.mode("append").partitionBy("fetched_on").parquet(path)


def start_track_extraction(
    spark: SparkSession,
    landing: str,
    out: str,
    quarantine: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the extraction; ``available_now`` processes what has landed and stops, otherwise the query keeps
    running."""

    def extract(landed: DataFrame, batch_id: int) -> None:
        answered = landed.where((F.col("http_status") == 200) & F.col("body").isNotNull())
        days = [row[0] for row in answered.select(F.to_date("fetched_at")).distinct().collect()]  # one per calendar day
        if days:
            append_unseen(track_rows(landed), days, out, TRACKS)
            append_unseen(quarantined(landed), days, quarantine, QUARANTINE)

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    source = landing_stream(spark, landing, max_files_per_trigger)
    return source.writeStream.foreachBatch(extract).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def run_track_extraction(spark: SparkSession, landing: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything landed under ``landing`` and return the appended track rows."""
    start_track_extraction(
        spark, landing, f"{out}/tracks", f"{out}/quarantine", f"{out}/_checkpoint", max_files_per_trigger
    ).awaitTermination()
    return spark.read.schema(TRACKS).parquet(f"{out}/tracks").drop("fetched_on")
