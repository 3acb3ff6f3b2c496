"""Day-by-day extraction of track rows from landed responses, resumable after a stop.

A run takes the responses landed after the last completed day (up to an optional end
day) whose ids no earlier run processed, flattens the usable track responses, and writes:

1. the track rows, partitioned by landing day, replacing only the days of this run;
2. the processed response ids, partitioned the same way;
3. the last completed day.

Because each write replaces whole day partitions, a run stopped before step 3 is simply
redone by the next run: the same days are rewritten with the same rows, so nothing is lost
or repeated. A response landed twice counts once, on the first day it lands; a late
response counts on its landing day, not its fetch day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from setlist.operators.flatten import track_hits
from setlist.plans.extract import HITS_CTES
from setlist.session import materialize, work_folder
from setlist.sources.store import ParquetStore
from setlist.sources.tables import read_table

PROGRESS = T.StructType([T.StructField("last_day", T.DateType(), True)])
PROCESSED = T.StructType(
    [
        T.StructField("response_id", T.LongType(), True),
        T.StructField("landing_day", T.DateType(), True),
        T.StructField("run", T.IntegerType(), True),
    ]
)


def _write_days(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("landing_day", "run")
        .parquet(path)
    )


def last_completed_day(store: ParquetStore) -> dt.date | None:
    return store.read_or_empty("progress", PROGRESS).agg(F.max("last_day")).first()[0]


def extract_landed_tracks(
    store: ParquetStore, responses: DataFrame, through_day: dt.date | None = None
) -> dt.date | None:
    """Process every landing day from the last processed one on, up to ``through_day`` (all landed
    days when None). Returns the new last processed day.

    More responses may land on a day that a run has already seen, so that day is read again and the
    processed ids decide what is new. Each run writes partitions of its own; a run that stopped
    before recording its ids is repeated under the same number and replaces what it had written."""
    done = last_completed_day(store)
    day = F.to_date("landed_at")
    window = responses
    if done is not None:
        window = window.filter(day >= F.lit(done))
    if through_day is not None:
        window = window.filter(day <= F.lit(through_day))
    earlier = store.read_or_empty("processed", PROCESSED)
    run = F.lit((earlier.agg(F.max("run")).first()[0] or 0) + 1)
    processed = earlier.select("response_id")
    # The ids this run takes, with their first landing day in the window: small, and fixed
    # on shared storage before the processed table is rewritten. Bodies are not copied.
    taken = materialize(
        window.groupBy("response_id")
        .agg(F.min(day).alias("landing_day"))
        .join(processed, "response_id", "left_anti")
    )
    last = taken.agg(F.max("landing_day")).first()[0]
    if last is None:
        return done
    tracks = track_hits(window, landing_day=True).join(taken.select("response_id"), "response_id", "left_semi")
    _write_days(tracks.withColumn("run", run), store.path("tracks"))
    _write_days(taken.withColumn("run", run), store.path("processed"))
    end = through_day if through_day is not None and through_day > last else last
    store.spark.createDataFrame([(end,)], PROGRESS).write.mode("overwrite").parquet(store.path("progress"))
    return end


def landing_days(responses: DataFrame) -> list[dt.date]:
    """The distinct UTC landing dates (one value per calendar day, so bounded)."""
    return sorted(r[0] for r in responses.select(F.to_date("landed_at")).distinct().collect())


def late_response_increment(
    spark: SparkSession, folder: str, root: str | None = None, runs: int = 4
) -> DataFrame:
    """Extract track rows in ``runs`` successive runs, each resuming after the last
    completed day; every extracted row with the landing day of the run that took it."""
    store = ParquetStore(spark, root or work_folder(spark, "landed-tracks"))
    responses = read_table(spark, folder, "search_responses")
    days = landing_days(responses)
    if days:
        ends = sorted({days[min(len(days) - 1, (len(days) * (i + 1)) // runs - 1)] for i in range(runs)})
        for end in ends:
            extract_landed_tracks(store, responses, end)
    if not store.exists("tracks"):
        return spark.createDataFrame([], "response_id bigint, position int, track_name string, landing_day date")
    return store.read("tracks").select("response_id", "position", "track_name", "landing_day")


# ---------------------------------------------------------------- results stated in SQL
# DuckDB SQL stating what the query above returns (tables registered as views): every
# track row once, on the first day its response landed.

LATE_RESPONSE_INCREMENT_SQL = f"""WITH {HITS_CTES}
SELECT response_id, position, track_name, landing_day FROM track_hits"""
