"""The fetch job over a request log, with the landed responses of each request as the API."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setlist.plans.extract import RESPONSES_ONCE_CTE
from setlist.session import work_folder
from setlist.sources.fetch import hand_on_pages, land_fetch
from setlist.sources.responses import announces_next
from setlist.sources.store import ParquetStore
from setlist.sources.tables import read_table


def with_landed_answers(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Requests with ``answers``: their landed responses in the order they were fetched, copies once."""
    answer = F.struct("fetched_at", "response_id", "http_status", "body")
    landed = responses.groupBy("request_id").agg(F.array_sort(F.collect_set(answer)).alias("answers"))
    return requests.join(landed, "request_id", "left")


def replay(request: Any, attempt: int) -> tuple[int, str | None] | None:
    """A transport that gives the landed answers of a request one after the other."""
    answers = request.answers
    if answers is None or attempt > len(answers):
        return None
    return int(answers[attempt - 1]["http_status"]), answers[attempt - 1]["body"]


def search_fetch_replay(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Send every logged request to a transport that replays its landed responses, retry until one has
    status 200, and land every answer. Announced further pages join the request log as new requests.

    One row per attempt: ``request_id, attempt, http_status, body, next_offset``; the offset is that of the next page
    if the response names one."""
    store = ParquetStore(spark, root or work_folder(spark, "search-fetch"))
    requests = read_table(spark, folder, "search_requests")
    store.overwrite("requests", requests)
    asked = with_landed_answers(requests, read_table(spark, folder, "search_responses"))
    landed = land_fetch(store, asked, replay, max_attempts=None, retry=lambda status: status != 200, wait=lambda *_: 0)
    hand_on_pages(store, landed)
    following = F.when(announces_next(F.col("kind"), F.col("http_status"), F.col("body")), F.col("page_offset") + F.col("page_limit"))
    return landed.join(requests.select("request_id", "page_offset", "page_limit"), "request_id").select(
        "request_id", "attempt", "http_status", "body", following.alias("next_offset")
    )


# DuckDB SQL stating what the query above returns (tables registered as views).
SEARCH_FETCH_REPLAY_SQL = f"""WITH {RESPONSES_ONCE_CTE},
attempts AS (
    SELECT *, row_number() OVER w AS attempt, coalesce(sum(CAST(http_status = 200 AS INTEGER)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS answered
    FROM responses_once WINDOW w AS (PARTITION BY request_id ORDER BY fetched_at, response_id)
)
SELECT q.request_id, CAST(coalesce(a.attempt, 1) AS INTEGER) AS attempt, a.http_status, a.body,
       CASE WHEN a.http_status = 200 AND json_valid(a.body) AND json_type(json_extract(a.body, '$.' || q.kind || 's')) = 'OBJECT'
                 AND json_extract_string(a.body, '$.' || q.kind || 's.next') IS NOT NULL
            THEN q.page_offset + q.page_limit END AS next_offset
FROM search_requests q LEFT JOIN (SELECT * FROM attempts WHERE answered = 0) a USING (request_id)"""
