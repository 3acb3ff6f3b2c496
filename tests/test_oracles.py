"""Each query over the landed tables equals its DuckDB statement."""

import os

import pytest

from setlist.plans import album_star, artist_star, catalog, catalog_jobs, checks, extract, landing
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (extract.artist_hits, extract.ARTIST_HITS_SQL),
    (extract.album_hits, extract.ALBUM_HITS_SQL),
    (extract.playlist_hits, extract.PLAYLIST_HITS_SQL),
    (extract.track_hits, extract.TRACK_HITS_SQL),
    (extract.show_summary, extract.SHOW_SUMMARY_SQL),
    (extract.episode_summary, extract.EPISODE_SUMMARY_SQL),
    (extract.response_items, extract.RESPONSE_ITEMS_SQL),
    (extract.response_states, extract.RESPONSE_PARSE_SQL),
    (extract.track_credit_bridge, extract.TRACK_CREDIT_BRIDGE_SQL),
    (catalog.clean_artists, catalog.CLEAN_ARTISTS_SQL),
    (catalog.clean_albums, catalog.CLEAN_ALBUMS_SQL),
    (catalog.clean_playlists, catalog.CLEAN_PLAYLISTS_SQL),
    (catalog.clean_tracks, catalog.CLEAN_TRACKS_SQL),
    (catalog.artist_albums, catalog.ARTIST_ALBUMS_SQL),
    (catalog.artist_playlists, catalog.ARTIST_PLAYLISTS_SQL),
    (catalog.artist_tracks_text, catalog.ARTIST_TRACKS_TEXT_SQL),
    (catalog.artist_tracks_credited, catalog.ARTIST_TRACKS_CREDITED_SQL),
    (catalog_jobs.catalog_extract, catalog_jobs.CATALOG_EXTRACT_SQL),
    (catalog_jobs.catalog_clean, catalog_jobs.CATALOG_CLEAN_SQL),
    (catalog_jobs.wide_catalog_write, catalog_jobs.WIDE_CATALOG_WRITE_SQL),
    (catalog_jobs.artist_album_extract_write, catalog_jobs.ARTIST_ALBUM_EXTRACT_WRITE_SQL),
    (catalog_jobs.entity_csv_roundtrip, catalog_jobs.ENTITY_CSV_ROUNDTRIP_SQL),
    (checks.request_urls, checks.REQUEST_URLS_SQL),
    (checks.request_outcomes, checks.REQUEST_OUTCOMES_SQL),
    (checks.next_page_requests, checks.NEXT_PAGE_REQUESTS_SQL),
    (checks.constraint_check, checks.CONSTRAINT_CHECK_SQL),
    (checks.foreign_key_check, checks.FOREIGN_KEY_CHECK_SQL),
    (checks.catalog_quality_report, checks.CATALOG_QUALITY_REPORT_SQL),
    (artist_star.artist_star_build, artist_star.ARTIST_STAR_BUILD_SQL),
    (artist_star.artist_star_refresh, artist_star.ARTIST_STAR_REFRESH_SQL),
    (artist_star.star_parquet_write, artist_star.ARTIST_STAR_BUILD_SQL),
    (artist_star.ensure_star_tables, artist_star.ENSURE_STAR_TABLES_SQL),
    (artist_star.artist_star_increment, artist_star.ARTIST_STAR_INCREMENT_SQL),
    (artist_star.artist_star_replace, artist_star.ARTIST_STAR_REPLACE_SQL),
    (artist_star.artist_stage_load, artist_star.ARTIST_STAGE_LOAD_SQL),
    (artist_star.artist_dimension_load, artist_star.ARTIST_DIMENSION_LOAD_SQL),
    (artist_star.genre_dimension_load, artist_star.GENRE_DIMENSION_LOAD_SQL),
    (artist_star.artist_fact_load, artist_star.ARTIST_FACT_LOAD_SQL),
    (artist_star.registry_delta, artist_star.REGISTRY_DELTA_SQL),
    (artist_star.dimension_delete, artist_star.DIMENSION_DELETE_SQL),
    (artist_star.dimension_upsert, artist_star.DIMENSION_UPSERT_SQL),
    (artist_star.changed_artists, artist_star.CHANGED_ARTISTS_SQL),
    (album_star.album_star_load, album_star.ALBUM_STAR_LOAD_SQL),
    (album_star.album_dimension_load, album_star.ALBUM_DIMENSION_LOAD_SQL),
    (album_star.album_fact_load, album_star.ALBUM_FACT_LOAD_SQL),
    (album_star.album_star_increment, album_star.ALBUM_STAR_INCREMENT_SQL),
    (album_star.genre_release_report, album_star.GENRE_RELEASE_REPORT_SQL),
    (landing.late_response_increment, landing.LATE_RESPONSE_INCREMENT_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_equals_its_sql(spark, data_root, dataset, query, sql):
    folder = os.path.join(data_root, dataset)
    assert_same_rows(query(spark, folder), duckdb_rows(sql, folder))
