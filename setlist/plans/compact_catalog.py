"""The catalog in compact form: every clean row once, linked to the artist names it matches.

The wide catalog repeats each artist's albums for each of its playlists and tracks, so its size follows the product
of the matches. Here a name lists the numbers of its rows, so size follows their sum, and :func:`expand`
gives the wide rows of the names that are asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setlist.operators.joins import ALBUM_COLUMNS, ARTIST_COLUMNS, PLAYLIST_COLUMNS, TRACK_COLUMNS
from setlist.operators.keys import dense_keys
from setlist.plans import catalog
from setlist.plans.catalog import CLEAN_CTES
from setlist.session import work_folder
from setlist.sources.store import ParquetStore

# Each clean table with its columns and, as SQL, the names that its rows match.
TABLES = {
    "artists": (ARTIST_COLUMNS, "array(artist_name)"),
    "albums": (ALBUM_COLUMNS, "array(album_artist_name)"),
    "playlists": (PLAYLIST_COLUMNS, "array(playlist_name)"),
    "tracks": (TRACK_COLUMNS, "array_distinct(artist_names)"),
}


def write_compact_catalog(store: ParquetStore, artists: DataFrame, albums: DataFrame, playlists: DataFrame, tracks: DataFrame) -> None:
    """Replace the four numbered tables and the ``links``. Rows are numbered in the order of their columns, so a rerun
    writes the same tables."""
    for name, df in (("artists", artists), ("albums", albums), ("playlists", playlists), ("tracks", tracks)):
        columns, _ = TABLES[name]
        store.overwrite(name, dense_keys(df.select(*columns).distinct(), columns, "number").select("number", *columns))
    links = None
    for name, (_, names) in TABLES.items():
        matched = store.read(name).select(F.explode(F.expr(names)).alias("artist_name"), "number")
        lists = matched.groupBy("artist_name").agg(F.array_sort(F.collect_list("number")).alias(name))
        links = lists if links is None else links.join(lists, "artist_name", "left")
    empty = F.array().cast("array<bigint>")
    store.overwrite("links", links.select("artist_name", *[F.coalesce(name, empty).alias(name) for name in TABLES]))


def expand(store: ParquetStore, links: DataFrame | None = None) -> DataFrame:
    """The wide catalog of the given ``links`` (all by default): every combination of an artist, album, playlist and
    track of a name, with nulls for a kind without match."""
    rows = store.read("links") if links is None else links
    for name in TABLES:
        rows = rows.withColumn("number", F.explode_outer(name)).drop(name)
        rows = rows.join(store.read(name).drop("artist_name"), "number", "left").drop("number")
    return rows.select(*ARTIST_COLUMNS, *ALBUM_COLUMNS, *PLAYLIST_COLUMNS, *TRACK_COLUMNS)


def compact_catalog_write(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the compact catalog of the landed responses; its links per artist name."""
    store = ParquetStore(spark, root or work_folder(spark, "compact-catalog"))
    clean = (catalog.clean_artists, catalog.clean_albums, catalog.clean_playlists, catalog.clean_tracks)
    write_compact_catalog(store, *(rows(spark, folder) for rows in clean))
    return store.read("links")


# DuckDB SQL stating what the query above returns (tables registered as views).
_NAMES = {"artists": "[artist_name]", "albums": "[album_artist_name]", "playlists": "[playlist_name]", "tracks": "list_distinct(artist_names)"}
_NUMBERED = ",\n".join(
    f"{name} AS (SELECT row_number() OVER (ORDER BY {', '.join(columns)}) AS number, {_NAMES[name]} AS names FROM (SELECT DISTINCT {', '.join(columns)} FROM clean_{name}))"
    for name, (columns, _) in TABLES.items()
)
_LISTS = ",\n".join(
    f"linked_{name} AS (SELECT artist_name, list(number ORDER BY number) AS {name} FROM (SELECT unnest(names) AS artist_name, number FROM {name}) GROUP BY artist_name)"
    for name in TABLES
)
COMPACT_CATALOG_WRITE_SQL = f"""WITH {CLEAN_CTES},
{_NUMBERED},
{_LISTS}
SELECT artist_name, artists, coalesce(albums, []) AS albums, coalesce(playlists, []) AS playlists, coalesce(tracks, []) AS tracks
FROM linked_artists LEFT JOIN linked_albums USING (artist_name) LEFT JOIN linked_playlists USING (artist_name)
     LEFT JOIN linked_tracks USING (artist_name)"""
