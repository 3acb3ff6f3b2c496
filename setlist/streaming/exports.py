"""Artist star load from export files that arrive as a stream, insert-only.

A batch may be spread over files, so arriving rows wait in a pending table until their batch is closed: by the
arrival of a batch that is ``close_after`` batches later, or after ``max_wait`` without further rows. Closed
batches go through the incremental loader in ascending order, within the stream. Rows of a batch that was loaded
before are kept in a table of their own, ``late_exports``. A replayed micro-batch adds copies, which the
loader collapses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from setlist.operators.star import stage_exports
from setlist.plans.artist_star import load_export_batches
from setlist.schemas import ARTIST_EXPORTS
from setlist.session import materialize
from setlist.sources.store import ParquetStore

PENDING = "pending_exports"
LATE = "late_exports"
ARRIVED = T.StructType([*ARTIST_EXPORTS.fields, T.StructField("arrived_at", T.TimestampType(), True)])


def closed_batches(pending: DataFrame, close_after: int | None, max_wait: str | None) -> DataFrame:
    """The pending batches that no further rows are expected for; one row per batch."""
    batches = pending.groupBy("export_batch").agg(F.max("arrived_at").alias("last_arrival"))
    closed = F.lit(False)
    if close_after is not None:
        newest = pending.agg(F.max("export_batch")).first()[0]
        closed = F.col("export_batch") <= (newest or 0) - close_after
    if max_wait is not None:
        closed = closed | (F.col("last_arrival") <= F.current_timestamp() - F.expr(f"interval {max_wait}"))
    return batches.where(closed).select("export_batch")


def apply_arrived(
    store: ParquetStore, arrived: DataFrame | None, complete: bool = False, close_after: int | None = None, max_wait: str | None = None
) -> None:
    """Add ``arrived`` export rows to the pending table and apply the batches that are closed; with ``complete``,
    all of them."""
    columns = ARTIST_EXPORTS.fieldNames()
    store.create(PENDING, ARRIVED)
    if arrived is not None:
        store.append(PENDING, arrived.select(*columns, F.current_timestamp().alias("arrived_at")))
    pending = store.read(PENDING)
    batches = pending.select("export_batch").distinct() if complete else closed_batches(pending, close_after, max_wait)
    batches = materialize(batches)
    if batches.isEmpty():
        return
    ready = pending.join(batches, "export_batch", "left_semi")
    loaded = store.read("batch_log").select("export_batch").distinct()
    late = materialize(ready.join(loaded, "export_batch", "left_semi").select(*columns))
    load_export_batches(store, stage_exports(ready), on_change="ignore")
    store.create(LATE, ARTIST_EXPORTS)
    store.append(LATE, late)
    store.replace(PENDING, pending.join(batches, "export_batch", "left_anti"))


def start_star_stream(
    store: ParquetStore,
    landing: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
    close_after: int | None = 1,
    max_wait: str | None = "1 day",
    every: str = "1 minute",
) -> StreamingQuery:
    """Start loading the export files under ``landing`` as they arrive. Set ``close_after`` to the number of batches that
    files may overlap by. A query that keeps running looks at the waiting batches every ``every``, also when
    nothing arrives."""
    reader = store.spark.readStream.schema(ARTIST_EXPORTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    source = reader.parquet(landing)
    if not available_now:
        clock = store.spark.readStream.format("rate").load()
        nothing = [F.lit(None).cast(field.dataType).alias(field.name) for field in ARTIST_EXPORTS]
        source = source.unionByName(clock.select(*nothing))

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_arrived(store, batch.where("export_batch is not null"), close_after=close_after, max_wait=max_wait)

    trigger = {"availableNow": True} if available_now else {"processingTime": every}
    return source.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def run_star_stream(
    store: ParquetStore,
    landing: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 1,
    landing_complete: bool = True,
    close_after: int | None = None,
) -> DataFrame:
    """Take every export file under ``landing``, loading batches as they close, and with ``landing_complete`` those still
    open at the end. Without ``close_after`` nothing closes before, and files may come in any order.
    Returns the facts appended by batches."""
    start_star_stream(store, landing, checkpoint, max_files_per_trigger, close_after=close_after, max_wait=None).awaitTermination()
    if landing_complete:
        apply_arrived(store, None, complete=True)
    return store.read("fact").filter(F.col("export_batch").isNotNull()).select(
        "artist_id", "popularity", "genre_id", "export_batch"
    )
