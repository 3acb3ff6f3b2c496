"""Songs: the tracks that are one song, released as single, on albums or with guests.

Tracks of the same name that share an artist are versions of one song, also through a chain of such pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setlist.functions import filled
from setlist.operators.components import connected
from setlist.plans.extract import HITS_CTES
from setlist.plans.track_star import found_tracks, latest_tracks
from setlist.session import materialize
from setlist.sources.tables import read_table


def songs(tracks: DataFrame) -> DataFrame:
    """``(track_id, song_id, versions, first_year)`` of described tracks (``track_id, track_name, release_year, artists``).

    All tracks of one name and artist are linked to the smallest of them, never to each other, so links grow with
    the credits even where an artist has thousands of tracks of one name."""
    ids = F.array_distinct(F.transform("artists", lambda credit: credit.getField("id")))
    credits = tracks.where(filled("track_name")).select("track_id", "track_name", F.explode(ids).alias("artist_id")).where(filled("artist_id"))
    first = credits.groupBy("track_name", "artist_id").agg(F.min("track_id").alias("a"))
    links = credits.join(first, ["track_name", "artist_id"]).select("a", F.col("track_id").alias("b"))
    found = connected(links).select(F.col("node").alias("track_id"), F.col("component").alias("song_id"))
    placed = tracks.join(found, "track_id", "left").select("track_id", F.coalesce("song_id", "track_id").alias("song_id"), "release_year")
    whole = placed.groupBy("song_id").agg(F.count(F.lit(1)).alias("versions"), F.min("release_year").alias("first_year"))
    return placed.select("track_id", "song_id").join(whole, "song_id").select("track_id", "song_id", "versions", "first_year")


def song_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The song of every track ever found, each track described by its latest item."""
    described = latest_tracks(found_tracks(read_table(spark, folder, "search_responses")))
    return songs(materialize(described.select("track_id", "track_name", "release_year", "artists")))


# DuckDB SQL stating what the query above returns (tables registered as views).
SONG_VERSIONS_SQL = f"""WITH RECURSIVE {HITS_CTES},
latest AS MATERIALIZED (
    SELECT json_extract_string(item, '$.id') AS track_id, track_name, substr(release_date, 1, 4) AS year, item
    FROM track_hits h JOIN (SELECT response_id, fetched_at FROM responses_once) USING (response_id)
    WHERE coalesce(json_extract_string(item, '$.id'), '') <> ''
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(item, '$.id') ORDER BY fetched_at DESC, response_id DESC, position) = 1
),
credits AS MATERIALIZED (
    SELECT DISTINCT track_id, track_name, json_extract_string(credit, '$.id') AS artist_id
    FROM (SELECT track_id, track_name, unnest(CAST(json_extract(item, '$.artists') AS JSON[])) AS credit FROM latest WHERE track_name <> '')
    WHERE coalesce(json_extract_string(credit, '$.id'), '') <> ''
),
links AS MATERIALIZED (SELECT DISTINCT a.track_id AS a, b.track_id AS b FROM credits a JOIN credits b USING (track_name, artist_id)),
reached(a, b) AS (SELECT track_id, track_id FROM latest UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a)
SELECT a AS track_id, min(b) AS song_id, count(*) AS versions,
       min(CASE WHEN regexp_full_match(year, '[0-9]{{4}}') THEN CAST(year AS INTEGER) END) AS first_year
FROM reached JOIN latest ON track_id = b GROUP BY a"""
