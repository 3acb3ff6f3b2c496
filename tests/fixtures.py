"""Small invented inputs: search responses built from Python values, export rows and a
stored star. All names and ids are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from setlist.schemas import ARTIST_EXPORTS, SEARCH_RESPONSES

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def page(kind: str, items, total=None, next_url=None) -> str:
    return json.dumps(
        {kind + "s": {"href": "h", "items": items, "total": len(items or []) if total is None else total,
                      "next": next_url, "offset": 0, "limit": 20, "previous": None}},
        ensure_ascii=False,
    )


def responses(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (response_id, kind, status, body[, day offset[, request_id]])."""
    out = []
    for r in rows:
        rid, kind, status, body = r[:4]
        day = r[4] if len(r) > 4 else 0
        req = r[5] if len(r) > 5 else rid
        landed = T0 + dt.timedelta(days=day)
        out.append((rid, req, "q", kind, status, landed - dt.timedelta(minutes=5), landed, body))
    return spark.createDataFrame(out, SEARCH_RESPONSES)


def artist(name, aid, popularity, genres, href="h"):
    return {"name": name, "id": aid, "href": href, "popularity": popularity, "genres": genres,
            "external_urls": {"web": "w/" + aid}}


def album(name, first_artist, date):
    return {"name": name, "artists": [{"name": first_artist, "id": "x"}], "release_date": date,
            "external_urls": {"web": "w"}}


def playlist(name, owner):
    return {"name": name, "owner": None if owner is None else {"display_name": owner},
            "tracks": {"total": 10}, "external_urls": {"web": "w"}}


def track(name, credits, preview=True, tid=None):
    return {"name": name, "id": tid or name, "artists": [{"name": c, "id": "id-" + c} for c in credits],
            "album": {"name": name + " album", "release_date": "2020-01-01", "total_tracks": 9},
            "available_markets": ["DE", "FR"], "duration_ms": 1000, "popularity": 5,
            "preview_url": "p" if preview else None, "external_urls": {"web": "w"}}


# The small catalog: four artists, five albums, five playlists, three tracks.
ARTISTS = [
    artist("Nova Trio", "a1", 80, ["ambient", "jazz"]),
    artist("Écho Park", "a2", 55, ["ambient", "jazz"]),
    artist("Lone Pine", "a3", 30, ["folk"]),
    artist("No Tags", "a4", 10, []),
]
ALBUMS = [
    album("First Light", "Nova Trio", "1999-05-17"),
    album("Live", "Nova Trio", "2001-03"),
    album("Live", "Écho Park", "2004"),
    album("Orphan", "No Tags", "2010-01-01"),
    album("Undated", "Nova Trio", None),
]
PLAYLISTS = [
    playlist("Nova Trio", "user1"),
    playlist("Nova Trio", "user2"),
    playlist("LONE PINE", "user3"),
    playlist("Écho Park", "Platform"),
    playlist("Road Mix", None),
]
TRACKS = [
    track("Dawn", ["Nova Trio"]),
    track("Duet", ["Nova Trio", "Écho Park"], preview=False),
    track('Say "Hi", Again', ["O'Hare"]),
]


def catalog_responses(spark: SparkSession) -> DataFrame:
    return responses(
        spark,
        [
            (1, "artist", 200, page("artist", ARTISTS)),
            (2, "album", 200, page("album", ALBUMS)),
            (3, "playlist", 200, page("playlist", PLAYLISTS)),
            (4, "track", 200, page("track", TRACKS)),
        ],
    )


def exports(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (batch, row_no, name, id, popularity text, genres)."""
    return spark.createDataFrame(
        [(b, n, name, aid, "h", pop, genres, T0 + dt.timedelta(days=b)) for b, n, name, aid, pop, genres in rows],
        ARTIST_EXPORTS,
    )
