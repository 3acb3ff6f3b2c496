"""File-writing catalog jobs: extraction to entity files, cleaning to clean tables, the
wide catalog and the artist-album extract.

Each job replaces its output folders, so a rerun leaves the same rows, and reports what
it wrote by reading the written files back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from setlist import schemas
from setlist.operators import clean, flatten, joins
from setlist.plans import catalog
from setlist.plans.catalog import ARTIST_ALBUM_EXTRACT_SQL, CLEAN_CTES, WIDE_CATALOG_SQL
from setlist.plans.extract import HITS_CTES, STATES_CTES
from setlist.session import work_folder
from setlist.sources import csv
from setlist.sources.responses import malformed_bodies
from setlist.sources.tables import read_table

ENTITY_SCHEMAS = {
    "artists": schemas.ARTIST_HITS,
    "albums": schemas.ALBUM_HITS,
    "playlists": schemas.PLAYLIST_HITS,
    "tracks": schemas.TRACK_HITS,
    "shows": schemas.RESPONSE_SUMMARY,
    "episodes": schemas.RESPONSE_SUMMARY,
}
FLATTENERS = {
    "artists": flatten.artist_hits,
    "albums": flatten.album_hits,
    "playlists": flatten.playlist_hits,
    "tracks": flatten.track_hits,
    "shows": flatten.show_summary,
    "episodes": flatten.episode_summary,
}
WIDE_SCHEMA_COLUMNS = joins.ARTIST_COLUMNS + joins.ALBUM_COLUMNS + joins.PLAYLIST_COLUMNS + joins.TRACK_COLUMNS


def _counts(parts: dict[str, DataFrame], label: str = "entity", measure: str = "rows") -> DataFrame:
    frames = [
        df.agg(F.count(F.lit(1)).alias(measure)).select(F.lit(name).alias(label), measure)
        for name, df in parts.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def extract_entities(responses: DataFrame, out: str) -> DataFrame:
    """Write the six entity files (UTF-8 CSV, header, fixed column order, lists as JSON)
    and the quarantine of malformed bodies (Parquet) under ``out``; row counts per output."""
    for entity, flattener in FLATTENERS.items():
        columns = [f.name for f in ENTITY_SCHEMAS[entity].fields]
        csv.write_entity_csv(flattener(responses), f"{out}/{entity}", columns)
    malformed_bodies(responses).write.mode("overwrite").parquet(f"{out}/quarantine")
    spark = responses.sparkSession
    written = {e: read_entity_files(spark, out, e) for e in FLATTENERS}
    written["quarantine"] = spark.read.parquet(f"{out}/quarantine")
    return _counts(written)


def read_entity_files(spark: SparkSession, out: str, entity: str) -> DataFrame:
    """An entity output written by :func:`extract_entities`, with its declared schema."""
    return csv.read_entity_csv(spark, f"{out}/{entity}", ENTITY_SCHEMAS[entity])


def clean_entities(spark: SparkSession, entities: str, out: str, excluded_owner: str = "Platform") -> DataFrame:
    """Read the four flat entity files under ``entities``, clean them and write the four
    clean tables (Parquet) under ``out``; row counts per table."""
    cleaners = {
        "artists": clean.clean_artists,
        "albums": clean.clean_albums,
        "playlists": lambda df: clean.clean_playlists(df, excluded_owner),
        "tracks": clean.clean_tracks,
    }
    for entity, cleaner in cleaners.items():
        cleaner(read_entity_files(spark, entities, entity)).write.mode("overwrite").parquet(f"{out}/{entity}")
    return _counts({e: spark.read.parquet(f"{out}/{e}") for e in cleaners})


def write_csv_and_read_back(df: DataFrame, path: str, schema_columns: list[str], compression: str = "none") -> DataFrame:
    """Replace ``path`` with ``df`` as CSV and return the rows read back with ``df``'s schema."""
    csv.write_entity_csv(df, path, schema_columns, compression)
    types = dict((f.name, f) for f in df.schema.fields)
    schema = T.StructType([types[c] for c in schema_columns])
    return csv.read_entity_csv(df.sparkSession, path, schema)


def artist_album_extract_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean artists paired with their clean albums (seven columns), not written."""
    return catalog.artist_album_extract(spark, folder)


def write_artist_album_extract(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Replace the extract folder ``path`` with the artist-album extract; the written rows."""
    rows = artist_album_extract_rows(spark, folder)
    return write_csv_and_read_back(rows, path, joins.ARTIST_COLUMNS + joins.ALBUM_COLUMNS)


# ---------------------------------------------------------------- jobs over a data folder


def catalog_extract(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Parse all landed responses and write six entity files plus the quarantine."""
    out = root or work_folder(spark, "catalog-extract")
    return extract_entities(read_table(spark, folder, "search_responses"), out)


def catalog_clean(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Extract the flat entity files, then clean them into four clean tables."""
    out = root or work_folder(spark, "catalog-clean")
    extract_entities(read_table(spark, folder, "search_responses"), f"{out}/entities")
    return clean_entities(spark, f"{out}/entities", f"{out}/clean")


def wide_catalog_write(
    spark: SparkSession, folder: str, root: str | None = None, track_match: str = "credited"
) -> DataFrame:
    """Write the wide catalog (18 columns, lists as JSON) and return the written rows.

    An artist's rows are all combinations of its matches, so they repeat the same texts; the files are gzipped."""
    out = root or work_folder(spark, "wide-catalog")
    rows = catalog.wide_catalog(spark, folder, track_match)
    return write_csv_and_read_back(rows, f"{out}/wide_catalog", WIDE_SCHEMA_COLUMNS, "gzip")


def artist_album_extract_write(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the artist-album extract and return the written rows."""
    out = root or work_folder(spark, "artist-album-extract")
    return write_artist_album_extract(spark, folder, f"{out}/extract")


def entity_csv_roundtrip(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the flat artist rows as an entity CSV file and read it back as text."""
    out = root or work_folder(spark, "entity-csv")
    columns = [f.name for f in schemas.ARTIST_HITS.fields]
    hits = flatten.artist_hits(read_table(spark, folder, "search_responses"))
    csv.write_entity_csv(hits, f"{out}/artists", columns)
    return csv.read_csv_text(spark, f"{out}/artists", columns)


# ---------------------------------------------------------------- results stated in SQL
# DuckDB SQL stating what the jobs above report (tables registered as views).

CATALOG_EXTRACT_SQL = f"""WITH {HITS_CTES},
{STATES_CTES}
SELECT 'artists' AS entity, count(*) AS rows FROM artist_hits
UNION ALL SELECT 'albums', count(*) FROM album_hits
UNION ALL SELECT 'playlists', count(*) FROM playlist_hits
UNION ALL SELECT 'tracks', count(*) FROM track_hits
UNION ALL SELECT 'shows', count(*) FROM states WHERE kind = 'show' AND state = 'ok'
UNION ALL SELECT 'episodes', count(*) FROM states WHERE kind = 'episode' AND state = 'ok'
UNION ALL SELECT 'quarantine', count(*) FROM states WHERE state = 'malformed'"""

CATALOG_CLEAN_SQL = f"""WITH {CLEAN_CTES}
SELECT 'artists' AS entity, count(*) AS rows FROM clean_artists
UNION ALL SELECT 'albums', count(*) FROM clean_albums
UNION ALL SELECT 'playlists', count(*) FROM clean_playlists
UNION ALL SELECT 'tracks', count(*) FROM clean_tracks"""

WIDE_CATALOG_WRITE_SQL = WIDE_CATALOG_SQL
ARTIST_ALBUM_EXTRACT_WRITE_SQL = ARTIST_ALBUM_EXTRACT_SQL

ENTITY_CSV_ROUNDTRIP_SQL = f"""WITH {HITS_CTES}
SELECT CAST(response_id AS VARCHAR), CAST(position AS VARCHAR), nullif(artist_name, ''), nullif(id, ''),
       nullif(href, ''), CAST(popularity AS VARCHAR), nullif(genres, '')
FROM artist_hits"""
