"""Flattening parsed search responses into flat entity rows.

Each flattener keeps one row per non-null element of ``<kind>s.items`` of a usable
response, with ``position`` the element's 0-based index (null elements counted, so
positions may skip). Missing and null values take the same default. Copies of a response
collapse on ``(response_id, position)`` after extraction, with map-side partial
deduplication before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlist.functions import (
    first_element_field,
    list_to_text,
    pluck_field,
    text_or_empty,
    url_value,
)
from setlist.sources.responses import kind_pages, page_outlines, rows_where


def unnest_items(responses: DataFrame, kind: str, *more: str) -> DataFrame:
    """One row per non-null item of each usable response of ``kind``:
    ``response_id, landed_at, position, item``, with ``more`` columns of the response first. Result order is kept
    as data.

    The outer form of ``posexplode`` keeps Catalyst from inferring a filter on the parsed
    list below the projection (which would parse each body twice); unusable pages and empty
    lists yield a null item, removed with the null items above the generator."""
    return (
        kind_pages(responses, kind)
        .select(*more, "response_id", "landed_at", F.posexplode_outer("page.items").alias("position", "item"))
        .filter(F.col("item").isNotNull())
    )


def _one_per_position(df: DataFrame, landing_day: bool = False) -> DataFrame:
    """Collapse copies of a response. Copies of a response id carry identical content, so
    whole rows are compared: a hash aggregate with no aggregate buffer, partially applied
    before the shuffle (``dropDuplicates`` on a key would keep ``first`` of each string
    column, which needs a sort-based aggregate). With ``landing_day``, each row keeps the
    first UTC landing date among the copies."""
    if landing_day:
        keys = [c for c in df.columns if c != "landing_day"]
        return df.groupBy(*keys).agg(F.min("landing_day").alias("landing_day"))
    return df.distinct()


def _day(landing_day: bool) -> list[F.Column]:
    return [F.to_date("landed_at").alias("landing_day")] if landing_day else []


def artist_hits(responses: DataFrame, landing_day: bool = False) -> DataFrame:
    """Artist rows: name, id, href, popularity (null when absent) and genres joined by ', '."""
    item = F.col("item")
    return _one_per_position(
        unnest_items(responses, "artist").select(
            "response_id",
            "position",
            text_or_empty(item.getField("name")).alias("artist_name"),
            text_or_empty(item.getField("id")).alias("id"),
            text_or_empty(item.getField("href")).alias("href"),
            item.getField("popularity").alias("popularity"),
            list_to_text(item.getField("genres")).alias("genres"),
            *_day(landing_day),
        ),
        landing_day,
    )


def album_hits(responses: DataFrame, url_provider: str = "web", landing_day: bool = False) -> DataFrame:
    """Album rows: title, the first credited artist's name, release date as given, web URL."""
    item = F.col("item")
    return _one_per_position(
        unnest_items(responses, "album").select(
            "response_id",
            "position",
            text_or_empty(item.getField("name")).alias("album_name"),
            text_or_empty(first_element_field(item.getField("artists"), "name")).alias(
                "artist_name"
            ),
            text_or_empty(item.getField("release_date")).alias("release_date"),
            url_value(item.getField("external_urls"), url_provider).alias("album_url"),
            *_day(landing_day),
        ),
        landing_day,
    )


def playlist_hits(responses: DataFrame, url_provider: str = "web", landing_day: bool = False) -> DataFrame:
    """Playlist rows: title, owner display name, track count (0 when absent), web URL."""
    item = F.col("item")
    return _one_per_position(
        unnest_items(responses, "playlist").select(
            "response_id",
            "position",
            text_or_empty(item.getField("name")).alias("playlist_name"),
            text_or_empty(item.getField("owner").getField("display_name")).alias("owner_name"),
            F.coalesce(item.getField("tracks").getField("total"), F.lit(0)).alias("total_track"),
            url_value(item.getField("external_urls"), url_provider).alias("playlist_url"),
            *_day(landing_day),
        ),
        landing_day,
    )


def track_columns(item: F.Column, url_provider: str = "web") -> list[F.Column]:
    """The flat track columns of a parsed track item."""
    album = item.getField("album")
    return [
        text_or_empty(item.getField("name")).alias("track_name"),
        pluck_field(item.getField("artists"), "name").alias("artist_names"),
        text_or_empty(album.getField("name")).alias("album_name"),
        list_to_text(item.getField("available_markets")).alias("available_markets"),
        text_or_empty(album.getField("release_date")).alias("release_date"),
        F.coalesce(album.getField("total_tracks"), F.lit(0)).alias("total_tracks"),
        F.coalesce(item.getField("duration_ms"), F.lit(0)).alias("duration_ms"),
        F.coalesce(item.getField("popularity"), F.lit(0)).alias("popularity"),
        text_or_empty(item.getField("preview_url")).alias("preview_url"),
        url_value(item.getField("external_urls"), url_provider).alias("track_url"),
    ]


def track_hits(responses: DataFrame, url_provider: str = "web", landing_day: bool = False) -> DataFrame:
    """Track rows: all credited names in order, album fields, joined markets, duration,
    popularity (numbers 0 when absent), preview and web URLs."""
    return _one_per_position(
        unnest_items(responses, "track").select(
            "response_id", "position", *track_columns(F.col("item"), url_provider), *_day(landing_day)
        ),
        landing_day,
    )


def track_credit_bridge(responses: DataFrame) -> DataFrame:
    """Bridge from tracks to credited artists: one row per credit of every track item with
    an id: ``track_id, credit_position, artist_id, artist_name``. The same track seen in
    several responses gives its credits once."""
    item = F.col("item")
    return (
        unnest_items(responses, "track")
        .filter(F.coalesce(item.getField("id"), F.lit("")) != "")
        .select(
            item.getField("id").alias("track_id"),
            F.posexplode(item.getField("artists")).alias("credit_position", "credit"),
        )
        .select(
            "track_id",
            "credit_position",
            text_or_empty(F.col("credit").getField("id")).alias("artist_id"),
            text_or_empty(F.col("credit").getField("name")).alias("artist_name"),
        )
        .distinct()
    )


def response_items(responses: DataFrame) -> DataFrame:
    """One row per non-null item of every usable response, all kinds:
    ``response_id, kind, position, item_id`` ('' for an item without id)."""
    return _one_per_position(
        page_outlines(responses)
        .select("response_id", "kind", F.posexplode_outer("item_ids").alias("position", "item_id"))
        .filter(F.col("item_id").isNotNull())
    )


def page_summary(responses: DataFrame, kind: str) -> DataFrame:
    """One row per usable response of ``kind``, without unnesting: ``response_id,
    item_count`` (0 when items are absent), ``null_items`` and the server's ``total``."""
    items = F.col("page.items")
    return rows_where(
        kind_pages(responses, kind),
        F.col("page").isNotNull(),
        [
            F.col("response_id"),
            F.coalesce(F.size(items), F.lit(0)).cast("int").alias("item_count"),
            F.coalesce(F.size(F.filter(items, lambda x: x.isNull())), F.lit(0)).cast("int").alias("null_items"),
            F.col("page.total").alias("total"),
        ],
    ).distinct()


def show_summary(responses: DataFrame) -> DataFrame:
    """Summary of each usable show response (items carried, null items, server total)."""
    return page_summary(responses, "show")


def episode_summary(responses: DataFrame) -> DataFrame:
    """Summary of each usable episode response (items carried, null items, server total)."""
    return page_summary(responses, "episode")
