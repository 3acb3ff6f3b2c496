import json

from setlist.operators.requests import next_page_requests, request_outcomes, request_urls
from tests.fixtures import responses

REQUESTS_DDL = "request_id bigint, query_text string, kind string, page_offset int, page_limit int, market string, requested_at timestamp_ntz"


def page_with_next(kind, next_url):
    return json.dumps({kind + "s": {"items": [], "total": 50, "next": next_url}})


def test_follow_ups_skip_pages_already_asked_for_null_market_included(spark):
    requests = spark.createDataFrame(
        [
            (1, "night", "artist", 0, 20, None, None),
            (2, "night", "artist", 20, 20, None, None),  # already asks for the next page
            (3, "Night ", "track", 0, 10, "DE", None),
            (4, "night", "album", 0, 20, None, None),
        ],
        REQUESTS_DDL,
    )
    landed = responses(
        spark,
        [
            (11, "artist", 200, page_with_next("artist", "n"), 0, 1),
            (13, "track", 200, page_with_next("track", "n"), 0, 3),
            (14, "album", 200, page_with_next("album", None), 0, 4),
        ],
    )
    got = sorted(map(tuple, next_page_requests(requests, landed).collect()))
    assert got == [("Night ", "track", "DE", 10, 10)]


def test_outcomes_pick_the_latest_usable_attempt(spark):
    requests = spark.createDataFrame([(1, "q", "artist", 0, 20, None, None), (2, "q", "artist", 20, 20, None, None)], REQUESTS_DDL)
    ok = page_with_next("artist", None)
    landed = responses(spark, [(10, "artist", 200, ok, 0, 1), (11, "artist", 429, None, 1, 1), (11, "artist", 429, None, 1, 1)])
    got = {r["request_id"]: tuple(r)[1:] for r in request_outcomes(requests, landed).collect()}
    assert got == {1: (2, 10, 429, True), 2: (0, None, None, False)}


def test_urls_encode_the_query_once_and_add_the_market_when_present(spark):
    requests = spark.createDataFrame([(1, "100% a&b", "track", 20, 10, "JP", None), (2, "", "show", 0, 20, None, None)], REQUESTS_DDL)
    got = dict(map(tuple, request_urls(requests, "https://h/s").collect()))
    assert got == {
        1: "https://h/s?q=100%25+a%26b&type=track&offset=20&limit=10&market=JP",
        2: "https://h/s?q=&type=show&offset=0&limit=20",
    }
