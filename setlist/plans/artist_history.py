"""Artist history: a dimension that keeps every version of an artist with its period.

An artist's state in an export batch is its staged row with the greatest row number. A version starts where
the state differs from the one before. The store keeps all states, so a batch that arrives late is put in
its place: only the artists it carries are versioned anew, and any order of loads gives the same history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from setlist.plans.artist_star import INCREMENTAL_TABLES, STAGE_CTE, pending_batches, staged_exports
from setlist.session import work_folder
from setlist.sources.store import ParquetStore

VALUES = ["artist_name", "popularity", "genres"]
_S, _I = T.StringType(), T.IntegerType()


def _schema(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields.items()])


HISTORY_TABLES = {
    "states": _schema(artist_id=_S, export_batch=_I, artist_name=_S, popularity=_I, genres=_S),
    "history": _schema(artist_id=_S, version=_I, artist_name=_S, popularity=_I, genres=_S, valid_from=_I, valid_to=_I),
    "batch_log": INCREMENTAL_TABLES["batch_log"],
}


def batch_states(stage: DataFrame) -> DataFrame:
    """One row per artist and batch: the values of the staged row with the greatest ``row_no``. Rows are
    reduced before the shuffle, so an artist with many rows sends few."""
    last = F.max(F.struct("row_no", *VALUES)).alias("last")
    return stage.groupBy("artist_id", "export_batch").agg(last).select("artist_id", "export_batch", *[f"last.{c}" for c in VALUES])


def versions(states: DataFrame) -> DataFrame:
    """The periods without change of each artist; ``valid_to`` is null for the last."""
    by_batch = Window.partitionBy("artist_id").orderBy("export_batch")
    by_start = Window.partitionBy("artist_id").orderBy("valid_from")
    values = F.struct(*VALUES)
    starts = states.withColumn("changed", ~values.eqNullSafe(F.lag(values).over(by_batch))).where("changed")
    return starts.withColumnRenamed("export_batch", "valid_from").select(
        "artist_id", F.row_number().over(by_start).alias("version"), *VALUES, "valid_from",
        (F.lead("valid_from").over(by_start) - 1).alias("valid_to"),
    )


def load_history(store: ParquetStore, stage: DataFrame) -> None:
    """Add the staged batches that the store has not loaded. The history is replaced in one step and batches
    are logged last, so a rerun changes nothing and completes a load that stopped."""
    for name, schema in HISTORY_TABLES.items():
        store.create(name, schema)
    pending = pending_batches(store, stage)
    if pending.isEmpty():
        return
    store.append("states", batch_states(pending))
    carried = pending.select("artist_id").distinct()
    known = store.read("states").join(carried, "artist_id", "left_semi").distinct()
    others = store.read("history").join(carried, "artist_id", "left_anti")
    store.replace("history", others.unionByName(versions(known)))
    store.append("batch_log", pending.select("export_batch").distinct().withColumn("loaded_at", F.localtimestamp()))


def artist_history_build(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The history of all staged exports, loaded into an empty store."""
    store = ParquetStore(spark, root or work_folder(spark, "artist-history"))
    load_history(store, staged_exports(spark, folder))
    return store.read("history")


# DuckDB SQL stating what the query above returns (tables registered as views).
ARTIST_HISTORY_BUILD_SQL = f"""WITH {STAGE_CTE},
states AS (
    SELECT * FROM stage QUALIFY row_number() OVER (PARTITION BY artist_id, export_batch ORDER BY row_no DESC) = 1
),
starts AS (
    SELECT * FROM (
        SELECT *, lag((artist_name, popularity, genres)) OVER (PARTITION BY artist_id ORDER BY export_batch) AS before FROM states
    ) WHERE before IS NULL OR before <> (artist_name, popularity, genres)
)
SELECT artist_id, CAST(row_number() OVER w AS INTEGER) AS version, artist_name, popularity, genres, export_batch AS valid_from,
       CAST(lead(export_batch) OVER w - 1 AS INTEGER) AS valid_to
FROM starts WINDOW w AS (PARTITION BY artist_id ORDER BY export_batch)"""
