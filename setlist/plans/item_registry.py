"""Registry of every catalog item ever found: one summary per item that takes in new responses.

A summary holds what later responses can be merged into: the latest appearance with its name, the first and last
sight, and a count of responses. A log of the responses taken in keeps repeated landings from
counting twice. The log is written before the registry and carries the number of the load; responses of a
load that never reached the registry are taken in again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from setlist.operators.keys import max_key
from setlist.plans.extract import RESPONSE_STATES_CTE
from setlist.session import materialize, work_folder
from setlist.sources.responses import named_items
from setlist.sources.store import ParquetStore
from setlist.sources.tables import read_table

_S, _L, _TS = T.StringType(), T.LongType(), T.TimestampNTZType()
LATEST = T.StructType([T.StructField("fetched_at", _TS), T.StructField("response_id", _L), T.StructField("name", _S)])
REGISTRY_TABLES = {
    "items": T.StructType(
        [T.StructField("kind", _S), T.StructField("item_id", _S), T.StructField("latest", LATEST), T.StructField("first_seen", _TS),
         T.StructField("responses", _L), T.StructField("load", _L)]
    ),
    "response_log": T.StructType([T.StructField("response_id", _L), T.StructField("load", _L)]),
}


def item_summaries(responses: DataFrame) -> DataFrame:
    """A summary of each item with an id; copies of a response count once, as does an item listed
    twice in one response (its first place names it)."""
    appearances = (
        named_items(responses)
        .where(F.col("item_id") != "")
        .groupBy("kind", "item_id", "response_id", "fetched_at")
        .agg(F.min(F.struct("position", "name")).getField("name").alias("name"))
    )
    return appearances.groupBy("kind", "item_id").agg(
        F.max(F.struct("fetched_at", "response_id", "name")).alias("latest"),
        F.min("fetched_at").alias("first_seen"),
        F.count(F.lit(1)).alias("responses"),
    )


def register_items(store: ParquetStore, responses: DataFrame) -> None:
    """Take in the responses that the registry has not seen. Any order and repetition of landings gives the
    same registry."""
    for name, schema in REGISTRY_TABLES.items():
        store.create(name, schema)
    items = store.read("items")
    done = max_key(items, "load")
    if max_key(store.read("response_log"), "load") > done:  # left by a load that stopped
        store.replace("response_log", store.read("response_log").where(F.col("load") <= done))
    seen = store.read("response_log").select("response_id").distinct()
    fresh = materialize(item_summaries(responses.join(seen, "response_id", "left_anti")))
    if fresh.isEmpty():
        return
    taken = responses.select("response_id").distinct().join(seen, "response_id", "left_anti")
    store.append("response_log", taken.withColumn("load", F.lit(done + 1).cast("long")))
    merged = items.drop("load").unionByName(fresh).groupBy("kind", "item_id").agg(
        F.max("latest").alias("latest"), F.min("first_seen").alias("first_seen"), F.sum("responses").alias("responses")
    )
    store.replace("items", merged.withColumn("load", F.lit(done + 1).cast("long")))


def registered_items(store: ParquetStore) -> DataFrame:
    """``(kind, item_id, name, first_seen, last_seen, responses)`` of every known item."""
    return store.read("items").select(
        "kind", "item_id", "latest.name", "first_seen", F.col("latest.fetched_at").alias("last_seen"), "responses"
    )


def catalog_item_registry(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The registry of all items in the landed responses, built in an empty store."""
    store = ParquetStore(spark, root or work_folder(spark, "item-registry"))
    register_items(store, read_table(spark, folder, "search_responses"))
    return registered_items(store)


# DuckDB SQL stating what the query above returns (tables registered as views).
CATALOG_ITEM_REGISTRY_SQL = f"""WITH {RESPONSE_STATES_CTE},
slots AS (
    SELECT response_id, kind, fetched_at, page, unnest(range(CAST(coalesce(json_array_length(page, '$.items'), 0) AS BIGINT))) AS i
    FROM states WHERE state = 'ok'
),
found AS (
    SELECT response_id, kind, fetched_at, i, json_extract_string(page, '$.items[' || i || '].id') AS item_id,
           coalesce(json_extract_string(page, '$.items[' || i || '].name'), '') AS name
    FROM slots
)
SELECT kind, item_id, arg_max(name, (fetched_at, response_id, -i)) AS name, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(DISTINCT response_id) AS responses
FROM found WHERE item_id <> '' GROUP BY kind, item_id"""
