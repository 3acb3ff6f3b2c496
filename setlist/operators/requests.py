"""Search-request bookkeeping: request URLs, outcomes of attempts, follow-up pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlist.functions import form_encode
from setlist.sources.responses import page_outlines, rows_where

DEFAULT_SEARCH_BASE = "https://api.example-music.test/v1/search"


def search_url(
    query: F.Column,
    kind: F.Column,
    offset: F.Column,
    limit: F.Column,
    market: F.Column,
    base: str = DEFAULT_SEARCH_BASE,
) -> F.Column:
    """``base?q=<form-encoded query>&type=<kind>&offset=<n>&limit=<n>[&market=<m>]``. The
    query is encoded exactly once, as logged; the market part only when it is not null."""
    url = F.concat(
        F.lit(base + "?q="),
        form_encode(query),
        F.lit("&type="),
        kind,
        F.lit("&offset="),
        offset.cast("string"),
        F.lit("&limit="),
        limit.cast("string"),
    )
    return F.when(market.isNull(), url).otherwise(F.concat(url, F.lit("&market="), market))


def request_urls(requests: DataFrame, base: str = DEFAULT_SEARCH_BASE) -> DataFrame:
    """``(request_id, url)`` for every logged request."""
    return requests.select(
        "request_id",
        search_url(
            F.col("query_text"), F.col("kind"), F.col("page_offset"), F.col("page_limit"), F.col("market"), base
        ).alias("url"),
    )


def request_outcomes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per request: ``attempts`` (distinct responses), ``answer_id`` (the usable response
    fetched last, ties to the greatest id), ``last_status`` (status of the response fetched
    last) and ``answered``. Requests without any response are kept."""
    outlines = page_outlines(responses).select(
        "response_id", "request_id", "http_status", "fetched_at", "state"
    ).distinct()
    latest = F.struct("fetched_at", "response_id", "http_status")
    per_request = outlines.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max(F.when(F.col("state") == "ok", F.struct("fetched_at", "response_id"))).getField(
            "response_id"
        ).alias("answer_id"),
        F.max(latest).getField("http_status").alias("last_status"),
    )
    return (
        requests.select("request_id")
        .join(per_request, "request_id", "left")
        .select(
            "request_id",
            F.coalesce("attempts", F.lit(0)).cast("int").alias("attempts"),
            "answer_id",
            "last_status",
            F.col("answer_id").isNotNull().alias("answered"),
        )
    )


def next_page_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Follow-up requests for usable responses that announce a further page, unless the
    request log already asks for that page (a null market equals a null market)."""
    announced = rows_where(
        page_outlines(responses),
        (F.col("state") == "ok") & F.col("next").isNotNull(),
        [F.col("request_id")],
    ).distinct()
    asked = requests.select("query_text", "kind", "market", "page_offset", "page_limit").distinct()
    followups = (
        requests.join(announced, "request_id", "inner")
        .select(
            "query_text",
            "kind",
            "market",
            (F.col("page_offset") + F.col("page_limit")).alias("page_offset"),
            "page_limit",
        )
        .distinct()
    )
    condition = [
        followups["query_text"] == asked["query_text"],
        followups["kind"] == asked["kind"],
        followups["market"].eqNullSafe(asked["market"]),
        followups["page_offset"] == asked["page_offset"],
        followups["page_limit"] == asked["page_limit"],
    ]
    return followups.join(asked, condition, "left_anti")
