from pyspark.sql import functions as F

from setlist.operators import flatten
from setlist.sources.responses import classify_responses, malformed_bodies
from tests.fixtures import ALBUMS, ARTISTS, PLAYLISTS, TRACKS, catalog_responses, page, responses


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_artist_hits_defaults_and_positions(spark):
    items = [
        {"name": "A", "id": "a", "href": "h", "popularity": 3, "genres": ["x", "y"]},
        None,
        {"id": "b", "popularity": None},
        {"name": "  spaced ", "id": "c", "genres": []},
    ]
    df = responses(spark, [(1, "artist", 200, page("artist", items)), (1, "artist", 200, page("artist", items))])
    got = rows(flatten.artist_hits(df), "position", "artist_name", "id", "href", "popularity", "genres")
    assert got == [(0, "A", "a", "h", 3, "x, y"), (2, "", "b", "", None, ""), (3, "  spaced ", "c", "", None, "")]


def test_only_usable_responses_are_flattened(spark):
    good = page("artist", [{"name": "A", "id": "a"}])
    df = responses(
        spark,
        [
            (1, "artist", 200, good),
            (2, "artist", 429, good),
            (3, "artist", 200, None),
            (4, "artist", 200, good[:-5]),  # truncated body, made up for the test
            (5, "artist", 200, '{"error": {"status": 500}}'),
            (6, "album", 200, good),  # body of another kind
            (7, "artist", 200, '{"artists": null}'),
        ],
    )
    assert rows(flatten.artist_hits(df), "response_id") == [(1,)]
    states = dict((r["response_id"], r["state"]) for r in classify_responses(df).collect())
    assert states == {1: "ok", 2: "error", 3: "empty", 4: "malformed", 5: "malformed", 6: "malformed", 7: "malformed"}
    assert rows(malformed_bodies(df), "response_id") == [(4,), (5,), (6,), (7,)]


def test_album_hits_take_first_artist_and_keep_partial_dates(spark):
    items = ALBUMS + [{"name": "Solo", "artists": []}, {"name": "Nobody"}]
    got = rows(flatten.album_hits(responses(spark, [(1, "album", 200, page("album", items))])),
               "album_name", "artist_name", "release_date", "album_url")
    assert ("Live", "Nova Trio", "2001-03", "w") in got
    assert ("Undated", "Nova Trio", "", "w") in got
    assert ("Solo", "", "", "") in got and ("Nobody", "", "", "") in got


def test_playlist_hits_null_owner_and_missing_tracks(spark):
    items = PLAYLISTS + [{"name": "No tracks", "owner": {"id": "o"}}]
    got = rows(flatten.playlist_hits(responses(spark, [(1, "playlist", 200, page("playlist", items))])),
               "playlist_name", "owner_name", "total_track")
    assert ("Road Mix", "", 10) in got
    assert ("No tracks", "", 0) in got


def test_track_hits_all_credits_and_numeric_defaults(spark):
    items = TRACKS + [{"name": "Bare", "album": None, "artists": [{"id": "z"}]}]
    df = flatten.track_hits(responses(spark, [(1, "track", 200, page("track", items))]))
    by_name = {r["track_name"]: r for r in df.collect()}
    assert by_name["Duet"]["artist_names"] == ["Nova Trio", "Écho Park"]
    assert by_name["Duet"]["preview_url"] == ""
    assert by_name["Dawn"]["available_markets"] == "DE, FR"
    bare = by_name["Bare"]
    assert (bare["artist_names"], bare["total_tracks"], bare["duration_ms"], bare["popularity"]) == ([""], 0, 0, 0)


def test_summaries_count_items_and_nulls_without_unnesting(spark):
    df = responses(
        spark,
        [
            (1, "show", 200, page("show", [None, None], total=40)),
            (2, "episode", 200, page("episode", [], total=7)),
            (3, "show", 200, '{"shows": {"total": 3}}'),
        ],
    )
    assert rows(flatten.show_summary(df), "response_id", "item_count", "null_items", "total") == [
        (1, 2, 2, 40), (3, 0, 0, 3)
    ]
    assert rows(flatten.episode_summary(df), "response_id", "item_count", "null_items", "total") == [(2, 0, 0, 7)]


def test_response_items_all_kinds(spark):
    df = responses(
        spark,
        [
            (1, "show", 200, page("show", [None, {"id": "s1"}])),
            (2, "artist", 200, page("artist", [{"name": "no id"}])),
            (3, "episode", 200, page("episode", [])),
        ],
    )
    assert rows(flatten.response_items(df), "response_id", "kind", "position", "item_id") == [
        (1, "show", 1, "s1"), (2, "artist", 0, "")
    ]


def test_track_credit_bridge_collapses_repeated_tracks(spark):
    items = [TRACKS[1], {"name": "no id", "artists": [{"name": "X"}]}, {"id": "t9", "artists": []}]
    df = responses(spark, [(1, "track", 200, page("track", items)), (2, "track", 200, page("track", items))])
    assert rows(flatten.track_credit_bridge(df), "track_id", "credit_position", "artist_id", "artist_name") == [
        ("Duet", 0, "id-Nova Trio", "Nova Trio"), ("Duet", 1, "id-Écho Park", "Écho Park")
    ]


def test_landing_day_is_first_landing(spark):
    body = page("artist", ARTISTS[:1])
    df = responses(spark, [(1, "artist", 200, body, 3), (1, "artist", 200, body, 1)])
    got = flatten.artist_hits(df, landing_day=True).select(F.col("landing_day").cast("string")).collect()
    assert [r[0] for r in got] == ["2026-01-02"]


def test_catalog_fixture_flattens(spark):
    df = catalog_responses(spark)
    assert flatten.artist_hits(df).count() == len(ARTISTS)
    assert flatten.album_hits(df).count() == len(ALBUMS)
    assert flatten.playlist_hits(df).count() == len(PLAYLISTS)
    assert flatten.track_hits(df).count() == len(TRACKS)


def test_response_files_are_parsed_with_a_corrupt_record_column(spark, tmp_path):
    lines = [page("artist", [{"name": "A", "id": "a"}]), '{"artists": {"items": [', page("track", [])]
    (tmp_path / "landed.json").write_text("\n".join(lines) + "\n", encoding="utf-8")
    from setlist.sources.responses import read_response_files

    df = read_response_files(spark, str(tmp_path), ("artist", "track")).cache()
    got = sorted((r["artists"] is not None, r["tracks"] is not None, r["_corrupt_record"] is not None) for r in df.collect())
    assert got == [(False, False, True), (False, True, False), (True, False, False)]
