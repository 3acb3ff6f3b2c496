"""Declared schemas: search responses, flat entities and star tables.

Bodies are parsed against these schemas rather than inferred, so a parse needs no extra
pass over the data and only the declared fields are materialized.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()


def _f(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


URLS = T.MapType(S, S)
CREDIT = T.StructType([_f("name", S), _f("id", S)])

ARTIST_ITEM = T.StructType(
    [
        _f("name", S),
        _f("id", S),
        _f("href", S),
        _f("popularity", I),
        _f("genres", T.ArrayType(S)),
        _f("external_urls", URLS),
    ]
)
ALBUM_ITEM = T.StructType(
    [
        _f("name", S),
        _f("id", S),
        _f("artists", T.ArrayType(CREDIT)),
        _f("release_date", S),
        _f("total_tracks", I),
        _f("external_urls", URLS),
    ]
)
PLAYLIST_ITEM = T.StructType(
    [
        _f("name", S),
        _f("id", S),
        _f("owner", T.StructType([_f("display_name", S), _f("id", S)])),
        _f("tracks", T.StructType([_f("total", I)])),
        _f("external_urls", URLS),
    ]
)
TRACK_ITEM = T.StructType(
    [
        _f("name", S),
        _f("id", S),
        _f("artists", T.ArrayType(CREDIT)),
        _f(
            "album",
            T.StructType([_f("name", S), _f("release_date", S), _f("total_tracks", I)]),
        ),
        _f("available_markets", T.ArrayType(S)),
        _f("duration_ms", I),
        _f("popularity", I),
        _f("preview_url", S),
        _f("external_urls", URLS),
    ]
)
SHOW_ITEM = T.StructType(
    [_f("id", S), _f("name", S), _f("publisher", S), _f("total_episodes", I)]
)
EPISODE_ITEM = T.StructType(
    [_f("id", S), _f("name", S), _f("release_date", S), _f("duration_ms", I)]
)

ITEM_SCHEMAS: dict[str, T.StructType] = {
    "artist": ARTIST_ITEM,
    "album": ALBUM_ITEM,
    "playlist": PLAYLIST_ITEM,
    "track": TRACK_ITEM,
    "show": SHOW_ITEM,
    "episode": EPISODE_ITEM,
}
KINDS = tuple(ITEM_SCHEMAS)

CORRUPT_COLUMN = "_corrupt_record"


def page_schema(item: T.StructType) -> T.StructType:
    """One page of search results: ``{href, items, limit, next, offset, previous, total}``."""
    return T.StructType(
        [
            _f("href", S),
            _f("items", T.ArrayType(item)),
            _f("limit", I),
            _f("next", S),
            _f("offset", I),
            _f("previous", S),
            _f("total", I),
        ]
    )


def body_schema(kinds: tuple[str, ...] = KINDS) -> T.StructType:
    """A response body ``{"<kind>s": page}`` for the given kinds, plus the corrupt-record column."""
    fields = [_f(kind + "s", page_schema(ITEM_SCHEMAS[kind])) for kind in kinds]
    return T.StructType(fields + [_f(CORRUPT_COLUMN, S)])


# Raw tables as landed.
SEARCH_REQUESTS = T.StructType(
    [
        _f("request_id", L),
        _f("query_text", S),
        _f("kind", S),
        _f("page_offset", I),
        _f("page_limit", I),
        _f("market", S),
        _f("requested_at", T.TimestampNTZType()),
    ]
)
SEARCH_RESPONSES = T.StructType(
    [
        _f("response_id", L),
        _f("request_id", L),
        _f("query_text", S),
        _f("kind", S),
        _f("http_status", I),
        _f("fetched_at", T.TimestampNTZType()),
        _f("landed_at", T.TimestampNTZType()),
        _f("body", S),
    ]
)
ARTIST_EXPORTS = T.StructType(
    [
        _f("export_batch", I),
        _f("row_no", I),
        _f("artist_name", S),
        _f("id", S),
        _f("href", S),
        _f("popularity", S),
        _f("genres", S),
        _f("exported_at", T.TimestampNTZType()),
    ]
)

# Flat entities, one row per search hit (the extraction outputs).
ARTIST_HITS = T.StructType(
    [
        _f("response_id", L),
        _f("position", I),
        _f("artist_name", S),
        _f("id", S),
        _f("href", S),
        _f("popularity", I),
        _f("genres", S),
    ]
)
ALBUM_HITS = T.StructType(
    [
        _f("response_id", L),
        _f("position", I),
        _f("album_name", S),
        _f("artist_name", S),
        _f("release_date", S),
        _f("album_url", S),
    ]
)
PLAYLIST_HITS = T.StructType(
    [
        _f("response_id", L),
        _f("position", I),
        _f("playlist_name", S),
        _f("owner_name", S),
        _f("total_track", I),
        _f("playlist_url", S),
    ]
)
TRACK_HITS = T.StructType(
    [
        _f("response_id", L),
        _f("position", I),
        _f("track_name", S),
        _f("artist_names", T.ArrayType(S)),
        _f("album_name", S),
        _f("available_markets", S),
        _f("release_date", S),
        _f("total_tracks", I),
        _f("duration_ms", I),
        _f("popularity", I),
        _f("preview_url", S),
        _f("track_url", S),
    ]
)
RESPONSE_SUMMARY = T.StructType(
    [_f("response_id", L), _f("item_count", I), _f("null_items", I), _f("total", I)]
)

# Star tables.
STAGE = T.StructType(
    [_f("artist_name", S), _f("artist_id", S), _f("popularity", I), _f("genres", S)]
)
DIM_ARTIST = T.StructType([_f("artist_id", S), _f("artist_name", S)])
DIM_GENRE = T.StructType([_f("genre_id", L), _f("genres", S)])
DIM_ALBUM = T.StructType([_f("album_id", L), _f("album_name", S)])
ARTIST_FACT = T.StructType([_f("artist_id", S), _f("popularity", I), _f("genre_id", L)])
ALBUM_FACT = T.StructType(
    [
        _f("artist_id", S),
        _f("popularity", I),
        _f("genre_id", L),
        _f("album_id", L),
        _f("release_year", I),
    ]
)
REGISTRY_ARTIST = T.StructType([_f("artist_id", S)])
REGISTRY_GENRE = T.StructType([_f("genre_id", L)])

ARTIST_STAR_TABLES: dict[str, T.StructType] = {
    "stage": STAGE,
    "dim_artist": DIM_ARTIST,
    "dim_genre": DIM_GENRE,
    "registry_artist": REGISTRY_ARTIST,
    "registry_genre": REGISTRY_GENRE,
    "fact": ARTIST_FACT,
}
