"""Extraction: landed search responses to flat entity rows and response bookkeeping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from setlist.operators import flatten
from setlist.session import work_folder
from setlist.sources.responses import classify_responses, malformed_bodies
from setlist.sources.tables import read_table


def responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_responses")


def artist_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Flat artist rows of every usable artist response."""
    return flatten.artist_hits(responses(spark, folder))


def album_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Flat album rows of every usable album response."""
    return flatten.album_hits(responses(spark, folder))


def playlist_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Flat playlist rows of every usable playlist response."""
    return flatten.playlist_hits(responses(spark, folder))


def track_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Flat track rows of every usable track response."""
    return flatten.track_hits(responses(spark, folder))


def show_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per usable show response."""
    return flatten.show_summary(responses(spark, folder))


def episode_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per usable episode response."""
    return flatten.episode_summary(responses(spark, folder))


def response_items(spark: SparkSession, folder: str) -> DataFrame:
    """Item ids and positions of every usable response, all kinds."""
    return flatten.response_items(responses(spark, folder))


def track_credit_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Track-to-credited-artist bridge rows."""
    return flatten.track_credit_bridge(responses(spark, folder))


def response_states(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Classification of every landed response as ok, error, empty or malformed; malformed
    200 bodies are written to a quarantine table (``response_id, body``) under ``root``."""
    landed = responses(spark, folder)
    quarantine = f"{root or work_folder(spark, 'response-parse')}/quarantine"
    malformed_bodies(landed).write.mode("overwrite").parquet(quarantine)
    return classify_responses(landed)


# ---------------------------------------------------------------- results stated in SQL
# DuckDB SQL stating what the queries above return, over the landed tables registered as
# views under their names. Tests compare each query with its statement.


def _items_cte(kind: str) -> str:
    """Usable pages of one kind and their non-null items with 0-based positions."""
    return f"""pages_{kind} AS (
    SELECT response_id, landed_at, page FROM (
        SELECT response_id, landed_at,
               CASE WHEN json_valid(body) THEN json_extract(body, '$.{kind}s') END AS page
        FROM responses_once
        WHERE kind = '{kind}' AND http_status = 200 AND body IS NOT NULL
    ) WHERE json_type(page) = 'OBJECT'
),
slots_{kind} AS (
    SELECT response_id, landed_at, page,
           unnest(range(CAST(coalesce(json_array_length(page, '$.items'), 0) AS BIGINT))) AS i
    FROM pages_{kind}
),
items_{kind} AS (
    SELECT response_id, landed_at, CAST(i AS INTEGER) AS position,
           json_extract(page, '$.items[' || i || ']') AS item
    FROM slots_{kind}
    WHERE json_type(json_extract(page, '$.items[' || i || ']')) <> 'NULL'
)"""


RESPONSES_ONCE_CTE = """responses_once AS (
    SELECT * FROM search_responses
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY landed_at) = 1
)"""

# Flat rows of the four entity kinds, each with the landing day of its response.
HITS_CTES = ",\n".join(
    [RESPONSES_ONCE_CTE]
    + [_items_cte(k) for k in ("artist", "album", "playlist", "track")]
    + [
        """artist_hits AS (
    SELECT response_id, position,
           coalesce(json_extract_string(item, '$.name'), '') AS artist_name,
           coalesce(json_extract_string(item, '$.id'), '') AS id,
           coalesce(json_extract_string(item, '$.href'), '') AS href,
           CAST(json_extract(item, '$.popularity') AS INTEGER) AS popularity,
           coalesce(array_to_string(CAST(json_extract(item, '$.genres') AS VARCHAR[]), ', '), '') AS genres,
           CAST(landed_at AS DATE) AS landing_day
    FROM items_artist
)""",
        """album_hits AS (
    SELECT response_id, position,
           coalesce(json_extract_string(item, '$.name'), '') AS album_name,
           coalesce(json_extract_string(item, '$.artists[0].name'), '') AS artist_name,
           coalesce(json_extract_string(item, '$.release_date'), '') AS release_date,
           coalesce(json_extract_string(item, '$.external_urls.web'), '') AS album_url,
           CAST(landed_at AS DATE) AS landing_day
    FROM items_album
)""",
        """playlist_hits AS (
    SELECT response_id, position,
           coalesce(json_extract_string(item, '$.name'), '') AS playlist_name,
           coalesce(json_extract_string(item, '$.owner.display_name'), '') AS owner_name,
           coalesce(CAST(json_extract(item, '$.tracks.total') AS INTEGER), 0) AS total_track,
           coalesce(json_extract_string(item, '$.external_urls.web'), '') AS playlist_url,
           CAST(landed_at AS DATE) AS landing_day
    FROM items_playlist
)""",
        """track_hits AS (
    SELECT response_id, position,
           coalesce(json_extract_string(item, '$.name'), '') AS track_name,
           coalesce(list_transform(CAST(json_extract(item, '$.artists') AS JSON[]),
                                   lambda x: coalesce(json_extract_string(x, '$.name'), '')),
                    CAST([] AS VARCHAR[])) AS artist_names,
           coalesce(json_extract_string(item, '$.album.name'), '') AS album_name,
           coalesce(array_to_string(CAST(json_extract(item, '$.available_markets') AS VARCHAR[]), ', '), '')
               AS available_markets,
           coalesce(json_extract_string(item, '$.album.release_date'), '') AS release_date,
           coalesce(CAST(json_extract(item, '$.album.total_tracks') AS INTEGER), 0) AS total_tracks,
           coalesce(CAST(json_extract(item, '$.duration_ms') AS INTEGER), 0) AS duration_ms,
           coalesce(CAST(json_extract(item, '$.popularity') AS INTEGER), 0) AS popularity,
           coalesce(json_extract_string(item, '$.preview_url'), '') AS preview_url,
           coalesce(json_extract_string(item, '$.external_urls.web'), '') AS track_url,
           item,
           CAST(landed_at AS DATE) AS landing_day
    FROM items_track
)""",
    ]
)

ARTIST_HITS_SQL = f"""WITH {HITS_CTES}
SELECT response_id, position, artist_name, id, href, popularity, genres FROM artist_hits"""

ALBUM_HITS_SQL = f"""WITH {HITS_CTES}
SELECT response_id, position, album_name, artist_name, release_date, album_url FROM album_hits"""

PLAYLIST_HITS_SQL = f"""WITH {HITS_CTES}
SELECT response_id, position, playlist_name, owner_name, total_track, playlist_url FROM playlist_hits"""

TRACK_HITS_SQL = f"""WITH {HITS_CTES}
SELECT response_id, position, track_name, artist_names, album_name, available_markets, release_date,
       total_tracks, duration_ms, popularity, preview_url, track_url
FROM track_hits"""


def _summary_sql(kind: str) -> str:
    return f"""WITH {RESPONSES_ONCE_CTE},
{_items_cte(kind)}
SELECT response_id,
       CAST(coalesce(json_array_length(page, '$.items'), 0) AS INTEGER) AS item_count,
       CAST(coalesce(len(list_filter(CAST(json_extract(page, '$.items') AS JSON[]),
                                     lambda x: x IS NULL OR json_type(x) = 'NULL')), 0) AS INTEGER) AS null_items,
       CAST(json_extract(page, '$.total') AS INTEGER) AS total
FROM pages_{kind}"""


SHOW_SUMMARY_SQL = _summary_sql("show")
EPISODE_SUMMARY_SQL = _summary_sql("episode")

# Classification of every response; the page is the object under <kind>s when present.
STATES_CTES = """outlined AS (
    SELECT response_id, request_id, kind, http_status, fetched_at, query_text,
           CASE WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body)
                THEN json_extract(body, '$.' || kind || 's') END AS page,
           body
    FROM responses_once
),
states AS (
    SELECT response_id, request_id, kind, http_status, fetched_at, query_text, page,
           CASE WHEN http_status <> 200 THEN 'error'
                WHEN body IS NULL THEN 'empty'
                WHEN json_type(page) = 'OBJECT' THEN 'ok'
                ELSE 'malformed' END AS state
    FROM outlined
)"""

RESPONSE_STATES_CTE = f"{RESPONSES_ONCE_CTE},\n{STATES_CTES}"

RESPONSE_PARSE_SQL = f"""WITH {RESPONSE_STATES_CTE}
SELECT response_id, request_id, kind, http_status, state,
       CASE WHEN state = 'ok' THEN CAST(json_extract(page, '$.total') AS INTEGER) END AS total,
       CASE WHEN state = 'ok' THEN CAST(coalesce(json_array_length(page, '$.items'), 0) AS INTEGER) END
           AS item_count
FROM states"""

RESPONSE_ITEMS_SQL = f"""WITH {RESPONSE_STATES_CTE},
slots AS (
    SELECT response_id, kind, page,
           unnest(range(CAST(coalesce(json_array_length(page, '$.items'), 0) AS BIGINT))) AS i
    FROM states WHERE state = 'ok'
)
SELECT response_id, kind, CAST(i AS INTEGER) AS position,
       coalesce(json_extract_string(page, '$.items[' || i || '].id'), '') AS item_id
FROM slots
WHERE json_type(json_extract(page, '$.items[' || i || ']')) <> 'NULL'"""

TRACK_CREDIT_BRIDGE_SQL = f"""WITH {HITS_CTES},
credited AS (
    SELECT json_extract_string(item, '$.id') AS track_id,
           CAST(json_extract(item, '$.artists') AS JSON[]) AS credits
    FROM track_hits
    WHERE coalesce(json_extract_string(item, '$.id'), '') <> ''
),
slots AS (
    SELECT track_id, credits, unnest(range(CAST(coalesce(len(credits), 0) AS BIGINT))) AS i FROM credited
)
SELECT DISTINCT track_id, CAST(i AS INTEGER) AS credit_position,
       coalesce(json_extract_string(credits[i + 1], '$.id'), '') AS artist_id,
       coalesce(json_extract_string(credits[i + 1], '$.name'), '') AS artist_name
FROM slots"""
