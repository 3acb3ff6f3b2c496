"""Cleaning and catalog joins over the flat entity rows of the landed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from setlist.operators import clean, joins
from setlist.plans import extract
from setlist.plans.extract import HITS_CTES


def clean_artists(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clean_artists(extract.artist_hits(spark, folder))


def clean_albums(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clean_albums(extract.album_hits(spark, folder))


def clean_playlists(spark: SparkSession, folder: str, excluded_owner: str = "Platform") -> DataFrame:
    return clean.clean_playlists(extract.playlist_hits(spark, folder), excluded_owner)


def clean_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clean_tracks(extract.track_hits(spark, folder))


def artist_albums(spark: SparkSession, folder: str) -> DataFrame:
    return joins.artist_albums(clean_artists(spark, folder), clean_albums(spark, folder))


def artist_playlists(spark: SparkSession, folder: str) -> DataFrame:
    return joins.artist_playlists(clean_artists(spark, folder), clean_playlists(spark, folder))


def artist_tracks_text(spark: SparkSession, folder: str) -> DataFrame:
    return joins.artist_tracks_text(clean_artists(spark, folder), clean_tracks(spark, folder))


def artist_tracks_credited(spark: SparkSession, folder: str) -> DataFrame:
    return joins.artist_tracks_credited(clean_artists(spark, folder), clean_tracks(spark, folder))


def playlist_artist_loose_match(spark: SparkSession, folder: str) -> DataFrame:
    return joins.playlist_artist_loose_match(clean_artists(spark, folder), clean_playlists(spark, folder))


def artist_album_extract(spark: SparkSession, folder: str) -> DataFrame:
    return joins.artist_album_extract(clean_artists(spark, folder), clean_albums(spark, folder))


def wide_catalog(spark: SparkSession, folder: str, track_match: str = "credited") -> DataFrame:
    return joins.wide_catalog(
        clean_artists(spark, folder),
        clean_albums(spark, folder),
        clean_playlists(spark, folder),
        clean_tracks(spark, folder),
        track_match,
    )


# ---------------------------------------------------------------- results stated in SQL
# DuckDB SQL stating what the queries above return (tables registered as views).

CLEAN_CTES = f"""{HITS_CTES},
clean_artists AS (
    SELECT DISTINCT artist_name, id AS artist_id, popularity AS artist_popularity, genres
    FROM artist_hits
    WHERE coalesce(artist_name, '') <> '' AND coalesce(id, '') <> '' AND coalesce(genres, '') <> ''
      AND popularity IS NOT NULL
),
clean_albums AS (
    SELECT DISTINCT album_name, artist_name AS album_artist_name, substr(release_date, 1, 4) AS album_release_year
    FROM album_hits
    WHERE coalesce(album_name, '') <> '' AND coalesce(artist_name, '') <> '' AND coalesce(release_date, '') <> ''
),
clean_playlists AS (
    SELECT DISTINCT playlist_name, owner_name, total_track AS playlist_tracks
    FROM playlist_hits
    WHERE owner_name <> 'Platform' AND coalesce(playlist_name, '') <> '' AND coalesce(owner_name, '') <> ''
),
clean_tracks AS (
    SELECT DISTINCT track_name, artist_names, album_name AS track_album_name, available_markets,
           total_tracks AS album_tracks, duration_ms, popularity AS track_popularity,
           substr(release_date, 1, 4) AS track_release_year
    FROM track_hits
    WHERE coalesce(track_name, '') <> '' AND coalesce(album_name, '') <> ''
      AND coalesce(available_markets, '') <> '' AND coalesce(substr(release_date, 1, 4), '') <> ''
)"""

CLEAN_ARTISTS_SQL = f"WITH {CLEAN_CTES}\nSELECT * FROM clean_artists"
CLEAN_ALBUMS_SQL = f"WITH {CLEAN_CTES}\nSELECT * FROM clean_albums"
CLEAN_PLAYLISTS_SQL = f"WITH {CLEAN_CTES}\nSELECT * FROM clean_playlists"
CLEAN_TRACKS_SQL = f"WITH {CLEAN_CTES}\nSELECT * FROM clean_tracks"

ARTIST_ALBUMS_SQL = f"""WITH {CLEAN_CTES}
SELECT a.*, b.* FROM clean_artists a LEFT JOIN clean_albums b ON a.artist_name = b.album_artist_name"""

ARTIST_PLAYLISTS_SQL = f"""WITH {CLEAN_CTES}
SELECT a.*, p.* FROM clean_artists a LEFT JOIN clean_playlists p ON a.artist_name = p.playlist_name"""

ARTIST_TRACKS_TEXT_SQL = f"""WITH {CLEAN_CTES}
SELECT a.*, t.* FROM clean_artists a
LEFT JOIN clean_tracks t ON a.artist_name = array_to_string(t.artist_names, ', ')"""

ARTIST_TRACKS_CREDITED_SQL = f"""WITH {CLEAN_CTES}
SELECT a.*, t.* FROM clean_artists a
LEFT JOIN clean_tracks t ON list_contains(t.artist_names, a.artist_name)"""

ARTIST_ALBUM_EXTRACT_SQL = f"""WITH {CLEAN_CTES}
SELECT a.*, b.* FROM clean_artists a JOIN clean_albums b ON a.artist_name = b.album_artist_name"""

WIDE_CATALOG_SQL = f"""WITH {CLEAN_CTES}
SELECT a.*, b.*, p.*, t.*
FROM clean_artists a
LEFT JOIN clean_albums b ON a.artist_name = b.album_artist_name
LEFT JOIN clean_playlists p ON a.artist_name = p.playlist_name
LEFT JOIN clean_tracks t ON list_contains(t.artist_names, a.artist_name)"""
