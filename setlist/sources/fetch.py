"""Fetching search responses from the catalog API on the executors, and landing them.

Requests are spread over the tasks and sent by ``mapInArrow``, so the calls run in parallel. A task holds a few
megabytes of answers at a time, however many it fetches. The caller
supplies the transport, a picklable function that takes a request (its columns plus ``url``) and the
number of the attempt, carries its own authentication, and returns ``(status, body)``, or None when no
answer can be had.

Calls have side effects and cost quota, so their results are written once (:func:`land_fetch`) and read
from there; a lazily recomputed fetch would send everything again. Every attempt lands with its
status. Ids of a fetch lie above all ids landed before, in a range of their own for each task, so an id never
names two different answers, whether a request is fetched again or a task is.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from types import SimpleNamespace
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from setlist.operators.keys import dense_keys, max_key
from setlist.operators.requests import DEFAULT_SEARCH_BASE, next_page_requests, search_url
from setlist.schemas import SEARCH_REQUESTS, SEARCH_RESPONSES
from setlist.session import materialize
from setlist.sources.store import ParquetStore

Transport = Callable[[Any, int], tuple[int, str | None] | None]
RETRYABLE = (429, 500, 502, 503, 504)
FETCHED = T.StructType([*SEARCH_RESPONSES.fields, T.StructField("attempt", T.IntegerType(), True)])
_ARROW_FETCHED = pa.schema([
    ("response_id", pa.int64()), ("request_id", pa.int64()), ("query_text", pa.string()), ("kind", pa.string()), ("http_status", pa.int32()),
    ("fetched_at", pa.timestamp("us")), ("landed_at", pa.timestamp("us")), ("body", pa.string()), ("attempt", pa.int32()),
])
_TASK_IDS = 33  # bits for the ids of one task
_MOST_HELD = 4 << 20  # characters of answers that a task gathers before it hands them on
_ROW_SIZE = 200  # what a row without body counts


def backoff(attempt: int, status: int) -> float:
    """Seconds to wait before the next attempt: 1, 2, 4, ... up to a minute; longer after status 429."""
    return min(60.0, 2.0 ** (attempt - 1) * (4 if status == 429 else 1))


def bearer_transport(token: str, timeout: float = 30.0) -> Transport:
    """An HTTP GET transport sending ``Authorization: Bearer <token>``."""

    def send(request: Any, attempt: int) -> tuple[int, str | None]:
        call = urllib.request.Request(request.url, headers={"Authorization": f"Bearer {token}"})
        try:
            with urllib.request.urlopen(call, timeout=timeout) as reply:
                return reply.status, reply.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", errors="replace") if err.fp else None
            return err.code, body
        except (urllib.error.URLError, TimeoutError) as err:
            return 503, json.dumps({"error": {"status": 503, "message": str(err)}})

    return send


def fetch_responses(
    requests: DataFrame,
    transport: Transport,
    base: str = DEFAULT_SEARCH_BASE,
    partitions: int | None = None,
    max_attempts: int | None = 3,
    retry: Callable[[int], bool] = RETRYABLE.__contains__,
    wait: Callable[[int, int], float] = backoff,
    last_id: int = 0,
) -> DataFrame:
    """Send every request; one row per attempt, shaped like ``search_responses`` plus ``attempt`` (from 1).

    A request is sent again while ``retry`` accepts its status, up to ``max_attempts`` times (None: as long as
    the transport answers). A request that gets no answer at all gives one row with null status
    and body. Ids start above ``last_id``. The result must be written before it is used twice: see
    :func:`land_fetch`.
    """
    columns = [F.col(c) for c in ("query_text", "kind", "page_offset", "page_limit", "market")]
    urls = requests.withColumn("url", search_url(*columns, base))
    if partitions:
        urls = urls.repartition(partitions)

    def send(request: SimpleNamespace) -> Iterator[tuple[int | None, str | None, int]]:
        attempt = 1
        while True:
            answer = transport(request, attempt)
            if answer is None and attempt > 1:
                return
            status, body = answer or (None, None)
            yield status, body, attempt
            if answer is None or not retry(status) or attempt == max_attempts:
                return
            time.sleep(wait(attempt, status))
            attempt += 1

    def send_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        response_id = last_id + (TaskContext.get().partitionId() << _TASK_IDS)
        landed, size = [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                request = SimpleNamespace(**batch.slice(row, 1).to_pylist()[0])
                for status, body, attempt in send(request):
                    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                    response_id += 1
                    landed.append((response_id, request.request_id, request.query_text, request.kind, status, now, now, body, attempt))
                    size += len(body or "") + _ROW_SIZE
                    if size > _MOST_HELD:
                        yield _as_batch(landed)
                        landed, size = [], 0
        yield _as_batch(landed)

    return urls.mapInArrow(send_all, FETCHED)


def _as_batch(landed: list[tuple]) -> pa.RecordBatch:
    columns = zip(*landed) if landed else [[]] * len(_ARROW_FETCHED)
    return pa.RecordBatch.from_arrays([pa.array(list(values), field.type) for values, field in zip(columns, _ARROW_FETCHED)], schema=_ARROW_FETCHED)


def land_fetch(store: ParquetStore, requests: DataFrame, transport: Transport, **options: Any) -> DataFrame:
    """Fetch ``requests`` once, append the answers to the store's ``responses`` and return those rows.
    ``options`` are those of :func:`fetch_responses`."""
    store.create("responses", FETCHED)
    last_id = max_key(store.read("responses"), "response_id")
    store.append("responses", fetch_responses(requests, transport, last_id=last_id, **options))
    return store.read("responses").where(F.col("response_id") > last_id)


def hand_on_pages(store: ParquetStore, responses: DataFrame) -> DataFrame:
    """Append the further pages that ``responses`` announce to the store's ``requests``, unless they are
    there already, under new request ids; returns the appended requests."""
    asked = store.read("requests")
    further = next_page_requests(asked, responses).withColumn("requested_at", F.localtimestamp())
    order = ["query_text", "kind", "market", "page_offset", "page_limit"]
    fresh = materialize(dense_keys(further, order, "request_id", max_key(asked, "request_id")).select(*SEARCH_REQUESTS.fieldNames()))
    store.append("requests", fresh)
    return fresh


def fetch_all_pages(store: ParquetStore, requests: DataFrame, transport: Transport, max_pages: int = 50, **options: Any) -> DataFrame:
    """Fetch ``requests`` and page after page what they announce, ``max_pages`` deep at most; the landed
    responses of all pages. The request log and the responses are kept in the store."""
    store.create("requests", SEARCH_REQUESTS)
    store.append("requests", requests.select(*SEARCH_REQUESTS.fieldNames()))
    store.create("responses", FETCHED)
    before = max_key(store.read("responses"), "response_id")
    for _ in range(max_pages):
        requests = hand_on_pages(store, land_fetch(store, requests, transport, **options))
        if requests.isEmpty():
            break
    return store.read("responses").where(F.col("response_id") > before)
