"""Track star: tracks with their albums and artists, and one fact per track and credited artist.

A track is described by its latest item in the search results. The store keeps that item with the time and
place it was found at, so older responses that land later don't replace it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from setlist.functions import filled, release_year
from setlist.operators.flatten import unnest_items
from setlist.operators.keys import dense_keys, max_key
from setlist.plans.extract import HITS_CTES
from setlist.schemas import CREDIT, DIM_ALBUM
from setlist.session import work_folder
from setlist.sources.store import ParquetStore
from setlist.sources.tables import read_table

_SEEN = T.StructType([T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("response_id", T.LongType()), T.StructField("place", T.IntegerType())])
_FIELDS = {
    "track_name": T.StringType(), "album_name": T.StringType(), "release_year": T.IntegerType(), "duration_ms": T.IntegerType(),
    "popularity": T.IntegerType(), "artists": T.ArrayType(CREDIT),
}
DIM_TRACK = T.StructType([T.StructField("track_id", T.StringType()), T.StructField("seen", _SEEN), *(T.StructField(n, t) for n, t in _FIELDS.items())])
FACT_COLUMNS = ["track_id", "artist_id", "album_id", "release_year", "duration_ms", "popularity"]


def latest_tracks(tracks: DataFrame) -> DataFrame:
    """One row per track: the one seen last, then in the response with the greatest id, then first on the page."""
    latest = F.max_by(F.struct(*_FIELDS), "seen").alias("item")
    return tracks.groupBy("track_id").agg(F.max("seen").alias("seen"), latest).select("track_id", "seen", "item.*")


def found_tracks(responses: DataFrame) -> DataFrame:
    """Every track item with an id, shaped like the track dimension."""
    item = F.col("item")
    album = item.getField("album")
    year = release_year(album.getField("release_date"))
    return unnest_items(responses, "track", "fetched_at").where(filled(item.getField("id"))).select(
        item.getField("id").alias("track_id"),
        F.struct("fetched_at", "response_id", (-F.col("position")).alias("place")).alias("seen"),
        item.getField("name").alias("track_name"),
        F.nullif(album.getField("name"), F.lit("")).alias("album_name"),
        F.when(year.rlike(r"\A[0-9]{4}\z"), year.cast("int")).alias("release_year"),
        F.coalesce(item.getField("duration_ms"), F.lit(0)).alias("duration_ms"),
        F.coalesce(item.getField("popularity"), F.lit(0)).alias("popularity"),
        item.getField("artists").alias("artists"),
    )


def load_tracks(store: ParquetStore, responses: DataFrame) -> None:
    """Bring the star up to date with ``responses``. Albums keep their keys; new ones are numbered on in the order of
    their names. The dimensions are written before the fact, and a rerun changes nothing."""
    store.create("dim_track", DIM_TRACK)
    store.create("dim_album", DIM_ALBUM)
    store.replace("dim_track", latest_tracks(store.read("dim_track").unionByName(latest_tracks(found_tracks(responses)))))
    tracks, albums = store.read("dim_track"), store.read("dim_album")
    names = tracks.where("album_name is not null").select("album_name").distinct().join(albums, "album_name", "left_anti")
    store.append("dim_album", dense_keys(names, ["album_name"], "album_id", max_key(albums, "album_id")).select("album_id", "album_name"))

    credited = F.filter("artists", lambda credit: filled(credit.getField("id")))
    credits = tracks.select(F.explode(credited).alias("credit")).select("credit.id", "credit.name")
    store.overwrite("dim_artist", credits.groupBy(F.col("id").alias("artist_id")).agg(F.max("name").alias("artist_name")))
    ids = F.array_distinct(F.transform(credited, lambda credit: credit.getField("id")))
    facts = tracks.withColumn("artist_id", F.explode_outer(ids)).join(store.read("dim_album"), "album_name", "left")
    store.overwrite("fact", facts.select(*FACT_COLUMNS))


def track_star_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the track star from all landed responses into an empty store; its facts."""
    store = ParquetStore(spark, root or work_folder(spark, "track-star"))
    load_tracks(store, read_table(spark, folder, "search_responses"))
    return store.read("fact")


# DuckDB SQL stating what the query above returns (tables registered as views).
TRACK_STAR_LOAD_SQL = f"""WITH {HITS_CTES},
latest AS (
    SELECT json_extract_string(item, '$.id') AS track_id, h.*
    FROM track_hits h JOIN (SELECT response_id, fetched_at FROM responses_once) USING (response_id)
    WHERE coalesce(json_extract_string(item, '$.id'), '') <> ''
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(item, '$.id') ORDER BY fetched_at DESC, response_id DESC, position) = 1
),
albums AS (
    SELECT album_name, row_number() OVER (ORDER BY album_name) AS album_id FROM (SELECT DISTINCT album_name FROM latest WHERE album_name <> '')
),
credits AS (
    SELECT DISTINCT track_id, json_extract_string(credit, '$.id') AS artist_id
    FROM (SELECT track_id, unnest(CAST(json_extract(item, '$.artists') AS JSON[])) AS credit FROM latest)
    WHERE coalesce(json_extract_string(credit, '$.id'), '') <> ''
)
SELECT track_id, artist_id, CAST(album_id AS BIGINT) AS album_id,
       CASE WHEN regexp_full_match(substr(release_date, 1, 4), '[0-9]{{4}}') THEN CAST(substr(release_date, 1, 4) AS INTEGER) END AS release_year,
       duration_ms, popularity
FROM latest LEFT JOIN credits USING (track_id) LEFT JOIN albums USING (album_name)"""
