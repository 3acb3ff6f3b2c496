"""Fetching through in-process stand-ins for the catalog API, made up for the tests."""

import json
import os

import pytest
from pyspark.sql import functions as F

from setlist.plans import fetching
from setlist.sources.fetch import backoff, fetch_all_pages, land_fetch
from setlist.sources.responses import classify_responses
from setlist.sources.store import ParquetStore
from tests.fixtures import page
from tests.oracle import assert_same_rows, duckdb_rows

REQUESTS = "request_id bigint, query_text string, kind string, page_offset int, page_limit int, market string, requested_at timestamp_ntz"
QUICK = {"wait": lambda attempt, status: 0}


@pytest.fixture()
def requests(spark):
    return spark.createDataFrame(
        [(1, "night and", "artist", 0, 20, None, None), (2, "rate limited", "track", 20, 20, "DE", None), (3, "gone", "show", 0, 10, None, None)], REQUESTS
    )


def api(request, attempt):
    """The second query is rate limited twice, the third gets no answer; three pages each."""
    if "gone" in request.url:
        return None
    if "rate+limited" in request.url and attempt < 3:
        return 429, json.dumps({"error": {"status": 429}})
    following = "more" if request.page_offset < 40 else None
    return 200, page(request.kind, [{"id": f"{request.kind}-{request.page_offset}"}], next_url=following)


def test_every_attempt_lands_with_its_status(spark, requests, scratch):
    landed = land_fetch(ParquetStore(spark, scratch), requests, api, partitions=2, **QUICK)
    got = sorted((r["request_id"], r["attempt"], r["http_status"]) for r in landed.collect())
    assert got == [(1, 1, 200), (2, 1, 429), (2, 2, 429), (2, 3, 200), (3, 1, None)]
    assert landed.where("http_status is null and body is not null").count() == 0


def test_attempts_are_limited(spark, requests, scratch):
    landed = land_fetch(ParquetStore(spark, scratch), requests, api, max_attempts=2, **QUICK)
    assert sorted(r["http_status"] for r in landed.where("request_id = 2").collect()) == [429, 429]


def test_a_second_fetch_takes_new_ids(spark, requests, scratch):
    store = ParquetStore(spark, scratch)
    first = {r["response_id"] for r in land_fetch(store, requests, api, partitions=3, **QUICK).collect()}
    second = {r["response_id"] for r in land_fetch(store, requests, api, partitions=3, **QUICK).collect()}
    assert len(first) == len(second) == 5 and not first & second
    assert classify_responses(store.read("responses").where("http_status = 200")).count() == 4


def test_announced_pages_are_fetched_in_turn(spark, requests, scratch):
    store = ParquetStore(spark, scratch)
    landed = fetch_all_pages(store, requests, api, **QUICK).where("http_status = 200")
    ids = sorted(r[0] for r in landed.select(F.regexp_extract("body", r'"id": "([a-z]+-\d+)"', 1)).collect())
    assert ids == ["artist-0", "artist-20", "artist-40", "track-20", "track-40"]
    assert store.read("requests").select("request_id").distinct().count() == store.read("requests").count() == 6


def test_waits_grow_and_are_longer_when_rate_limited():
    assert [backoff(n, 500) for n in (1, 2, 3, 20)] == [1, 2, 4, 60]
    assert backoff(1, 429) == 4


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_replay_equals_its_sql(spark, data_root, scratch, dataset):
    folder = os.path.join(data_root, dataset)
    assert_same_rows(fetching.search_fetch_replay(spark, folder, scratch), duckdb_rows(fetching.SEARCH_FETCH_REPLAY_SQL, folder))
    requests = ParquetStore(spark, scratch).read("requests")
    assert requests.count() == requests.select("request_id").distinct().count() > spark.read.parquet(f"{folder}/search_requests.parquet").count()


def test_a_task_hands_on_answers_as_it_goes(spark, scratch):
    class Body(str):
        alive = 0

        def __del__(self):
            Body.alive -= 1

    def count_held(request, attempt):
        Body.alive += 1
        return Body.alive, Body("x" * 1_000_000)  # the status tells how many answers the task holds

    asked = spark.range(40).selectExpr("id AS request_id", "'q' AS query_text", "'track' AS kind", "0 AS page_offset", "20 AS page_limit", "'DE' AS market")
    landed = land_fetch(ParquetStore(spark, scratch), asked, count_held, partitions=1, **QUICK)
    assert landed.count() == 40 and landed.agg(F.max("http_status")).first()[0] <= 10
