"""Quality and bookkeeping jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from setlist.operators import quality, requests
from setlist.plans import extract
from setlist.sources.tables import read_table

# Declared constraints of the stored artist star.
STAR_UNIQUE = {"artist_members": ["artist_id"], "genre_members": ["genre_id", "genres"]}
STAR_NOT_NULL = {
    "artist_members": ["artist_id", "artist_name"],
    "genre_members": ["genres"],
    "artist_facts": ["artist_id", "popularity", "genre_id"],
}
STAR_MAX_LENGTH = {
    "artist_members": ["artist_id", "artist_name"],
    "genre_members": ["genres"],
    "artist_facts": ["artist_id"],
}


def _star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in ("genre_members", "artist_members", "artist_facts")}


def constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the stored star's unique, not-null and length constraints."""
    return quality.check_constraints(_star(spark, folder), STAR_UNIQUE, STAR_NOT_NULL, STAR_MAX_LENGTH)


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan artist and genre keys of the stored fact."""
    star = _star(spark, folder)
    return quality.check_foreign_keys(
        star["artist_facts"],
        {"artist_id": star["artist_members"], "genre_id": star["genre_members"]},
    )


def catalog_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and over-long text per column of the four flat entity outputs."""
    return quality.text_profile(
        {
            "artists": extract.artist_hits(spark, folder),
            "albums": extract.album_hits(spark, folder),
            "playlists": extract.playlist_hits(spark, folder),
            "tracks": extract.track_hits(spark, folder),
        }
    )


def request_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The search URL of every logged request."""
    return requests.request_urls(read_table(spark, folder, "search_requests"))


def request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts and answering response of every logged request."""
    return requests.request_outcomes(
        read_table(spark, folder, "search_requests"), read_table(spark, folder, "search_responses")
    )


def next_page_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Follow-up page requests that the request log does not hold yet."""
    return requests.next_page_requests(
        read_table(spark, folder, "search_requests"), read_table(spark, folder, "search_responses")
    )


# ---------------------------------------------------------------- results stated in SQL
# DuckDB SQL stating what the queries above return (tables registered as views).


def _unique_sql(table: str, column: str) -> str:
    return f"""SELECT '{table}', 'unique', '{column}', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (
    SELECT count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1)"""


def _count_sql(table: str, rule: str, column: str, condition: str) -> str:
    return f"SELECT '{table}', '{rule}', '{column}', CAST(count(*) AS BIGINT) FROM {table} WHERE {condition}"


CONSTRAINT_CHECK_SQL = "\nUNION ALL\n".join(
    [_unique_sql(t, c) for t, cols in STAR_UNIQUE.items() for c in cols]
    + [_count_sql(t, "not_null", c, f"{c} IS NULL") for t, cols in STAR_NOT_NULL.items() for c in cols]
    + [_count_sql(t, "max_length", c, f"length({c}) > 255") for t, cols in STAR_MAX_LENGTH.items() for c in cols]
)

FOREIGN_KEY_CHECK_SQL = """SELECT 'artist_id' AS column_name, artist_id AS orphan_key, count(*) AS orphan_rows
FROM artist_facts
WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artist_members WHERE artist_id IS NOT NULL)
GROUP BY artist_id
UNION ALL
SELECT 'genre_id', CAST(genre_id AS VARCHAR), count(*)
FROM artist_facts
WHERE genre_id IS NOT NULL AND genre_id NOT IN (SELECT genre_id FROM genre_members WHERE genre_id IS NOT NULL)
GROUP BY genre_id"""


def _profile_sql(entity: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"""SELECT '{entity}', '{c}', count(*), count(*) FILTER (WHERE coalesce({c}, '') = ''),
       count(*) FILTER (WHERE length({c}) > 255) FROM {entity[:-1]}_hits"""
        for c in columns
    )


CATALOG_QUALITY_REPORT_SQL = f"""WITH {extract.HITS_CTES}
""" + "\nUNION ALL\n".join(
    [
        _profile_sql("artists", ["artist_name", "id", "href", "genres"]),
        _profile_sql("albums", ["album_name", "artist_name", "release_date", "album_url"]),
        _profile_sql("playlists", ["playlist_name", "owner_name", "playlist_url"]),
        _profile_sql(
            "tracks",
            ["track_name", "album_name", "available_markets", "release_date", "preview_url", "track_url"],
        ),
    ]
)

REQUEST_URLS_SQL = """SELECT request_id,
       'https://api.example-music.test/v1/search?q='
       || replace(replace(replace(url_encode(query_text), '%20', '+'), '%2A', '*'), '~', '%7E')
       || '&type=' || kind || '&offset=' || CAST(page_offset AS VARCHAR) || '&limit=' || CAST(page_limit AS VARCHAR)
       || CASE WHEN market IS NULL THEN '' ELSE '&market=' || market END AS url
FROM search_requests"""

REQUEST_OUTCOMES_SQL = f"""WITH {extract.RESPONSE_STATES_CTE},
per_request AS (
    SELECT request_id,
           count(*) AS attempts,
           arg_max(response_id, (fetched_at, response_id)) FILTER (WHERE state = 'ok') AS answer_id,
           arg_max(http_status, (fetched_at, response_id)) AS last_status
    FROM states GROUP BY request_id
)
SELECT q.request_id, CAST(coalesce(p.attempts, 0) AS INTEGER) AS attempts, p.answer_id, p.last_status,
       p.answer_id IS NOT NULL AS answered
FROM search_requests q LEFT JOIN per_request p ON q.request_id = p.request_id"""

NEXT_PAGE_REQUESTS_SQL = f"""WITH {extract.RESPONSE_STATES_CTE},
followups AS (
    SELECT DISTINCT q.query_text, q.kind, q.market, q.page_offset + q.page_limit AS page_offset, q.page_limit
    FROM search_requests q
    JOIN (SELECT DISTINCT request_id FROM states
          WHERE state = 'ok' AND json_extract_string(page, '$.next') IS NOT NULL) s
      ON q.request_id = s.request_id
)
SELECT * FROM followups f
WHERE NOT EXISTS (
    SELECT 1 FROM search_requests q
    WHERE q.query_text = f.query_text AND q.kind = f.kind AND q.market IS NOT DISTINCT FROM f.market
      AND q.page_offset = f.page_offset AND q.page_limit = f.page_limit
)"""
