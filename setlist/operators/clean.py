"""Cleaning the flat entity rows.

Cleaning is narrow (projection and filter) up to the final ``distinct``, which Spark runs
as a partial aggregation before the shuffle, so repeated hits of the same entity are
collapsed map-side. Text is never trimmed, case-changed or normalized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlist.functions import filled, release_year


def one_per_row(df: DataFrame, day: str | None = None) -> DataFrame:
    """Distinct rows; with ``day``, one row per distinct other columns keeping the earliest day."""
    if day is None:
        return df.distinct()
    keys = [c for c in df.columns if c != day]
    return df.groupBy(*keys).agg(F.min(day).alias(day))


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows whose given columns (all by default) are present; '' counts as missing."""
    cols = columns if columns is not None else df.columns
    condition = F.lit(True)
    for c in cols:
        condition = condition & filled(c)
    return df.filter(condition)


def exclude_value(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose column differs from ``value`` (case-sensitive); nulls are removed too."""
    return df.filter(F.col(column) != F.lit(value))


def clean_artists(hits: DataFrame, day: str | None = None) -> DataFrame:
    """Artists with a name, id, genres and popularity; href dropped; one row per distinct
    cleaned row (so two popularity values or two genre orders give two rows)."""
    return (
        drop_incomplete(hits, ["artist_name", "id", "genres", "popularity"])
        .select(
            "artist_name",
            F.col("id").alias("artist_id"),
            F.col("popularity").alias("artist_popularity"),
            "genres",
            *([day] if day else []),
        )
        .transform(lambda df: one_per_row(df, day))
    )


def clean_albums(hits: DataFrame, day: str | None = None) -> DataFrame:
    """Albums with a title, first artist and release date; the date becomes its year text."""
    return (
        drop_incomplete(hits, ["album_name", "artist_name", "release_date"])
        .select(
            "album_name",
            F.col("artist_name").alias("album_artist_name"),
            release_year("release_date").alias("album_release_year"),
            *([day] if day else []),
        )
        .transform(lambda df: one_per_row(df, day))
    )


def clean_playlists(hits: DataFrame, excluded_owner: str = "Platform", day: str | None = None) -> DataFrame:
    """Playlists with a title and owner, without those of ``excluded_owner`` (exact match)."""
    return (
        drop_incomplete(exclude_value(hits, "owner_name", excluded_owner), ["playlist_name", "owner_name"])
        .select(
            "playlist_name",
            "owner_name",
            F.col("total_track").alias("playlist_tracks"),
            *([day] if day else []),
        )
        .transform(lambda df: one_per_row(df, day))
    )


def clean_tracks(hits: DataFrame, day: str | None = None) -> DataFrame:
    """Tracks with the year derived and both URLs and the date dropped *before* the
    completeness check, so a track without preview survives. An empty credit list does not
    remove a track."""
    return (
        hits.select(
            "track_name",
            "artist_names",
            F.col("album_name").alias("track_album_name"),
            "available_markets",
            F.col("total_tracks").alias("album_tracks"),
            "duration_ms",
            F.col("popularity").alias("track_popularity"),
            release_year("release_date").alias("track_release_year"),
            *([day] if day else []),
        )
        .transform(
            lambda df: drop_incomplete(
                df, ["track_name", "track_album_name", "available_markets", "track_release_year"]
            )
        )
        .transform(lambda df: one_per_row(df, day))
    )
