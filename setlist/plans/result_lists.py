"""Current result list of every search, joined from its landed pages.

Pages of one search overlap and were fetched at different times. Each page speaks for the ranks it was asked for, so
a later page that comes back shorter clears the ranks it leaves empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setlist.functions import filled, text_or_empty
from setlist.plans.extract import RESPONSE_STATES_CTE
from setlist.sources.responses import named_pages
from setlist.sources.tables import read_table

SEARCH = ["query_text", "kind", "market"]


def result_lists(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per search and rank that holds an item: ``query_text, kind, market, rank, item_id, item_name,
    response_id, seen_at``. Rows are reduced per search and rank before they are shuffled, so a popular search
    sends one row per rank and task, however often it was asked."""
    asked = requests.select("request_id", *SEARCH, "page_offset", "page_limit")
    place = F.sequence(F.lit(0), F.col("page_limit") - 1)
    ranks = F.transform(place, lambda p: F.struct((F.col("page_offset") + p + 1).alias("rank"), F.get("page.items", p).alias("item")))
    covered = (
        named_pages(responses, "response_id", "request_id", "fetched_at")
        .join(asked, "request_id")
        # The outer form keeps Catalyst from moving the filter below it, where it would parse each body twice.
        .select(*SEARCH, "fetched_at", "response_id", F.explode_outer(F.when(F.col("page").isNotNull() & (F.col("page_limit") > 0), ranks)).alias("at"))
        .where("at is not null")
    )
    latest = covered.groupBy(*SEARCH, "at.rank").agg(F.max(F.struct("fetched_at", "response_id", "at.item")).alias("seen"))
    listed = latest.where(filled("seen.item.id")).groupBy(*SEARCH, F.col("seen.item.id").alias("item_id")).agg(F.min(F.struct("rank", "seen")).alias("first"))
    return listed.select(
        *SEARCH, "first.rank", "item_id", text_or_empty(F.col("first.seen.item.name")).alias("item_name"),
        "first.seen.response_id", F.col("first.seen.fetched_at").alias("seen_at"),
    )


def search_result_lists(spark: SparkSession, folder: str) -> DataFrame:
    """The current result list of every logged search."""
    return result_lists(read_table(spark, folder, "search_requests"), read_table(spark, folder, "search_responses"))


# DuckDB SQL stating what the query above returns (tables registered as views).
SEARCH_RESULT_LISTS_SQL = f"""WITH {RESPONSE_STATES_CTE},
asked AS (SELECT DISTINCT request_id, query_text, kind, market, page_offset, page_limit FROM search_requests),
covered AS (
    SELECT a.query_text, a.kind, a.market, s.fetched_at, s.response_id, s.page, a.page_offset, unnest(range(a.page_limit)) AS p
    FROM states s JOIN asked a USING (request_id) WHERE s.state = 'ok'
),
latest AS (
    SELECT *, CAST(page_offset + p + 1 AS INTEGER) AS rank, json_extract_string(page, '$.items[' || p || '].id') AS item_id,
           coalesce(json_extract_string(page, '$.items[' || p || '].name'), '') AS item_name
    FROM covered
    QUALIFY row_number() OVER (PARTITION BY query_text, kind, market, page_offset + p ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT query_text, kind, market, rank, item_id, item_name, response_id, fetched_at AS seen_at
FROM latest WHERE item_id <> ''
QUALIFY row_number() OVER (PARTITION BY query_text, kind, market, item_id ORDER BY rank) = 1"""
