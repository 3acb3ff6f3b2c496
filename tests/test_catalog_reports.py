"""Result lists, songs, genre trend and name audit: against SQL, and on small invented inputs."""

import datetime as dt
import os

import pytest

from setlist.operators.star import stage_exports
from setlist.plans import genre_trend, name_audit, result_lists, song_versions, track_star
from tests.fixtures import exports, page, responses
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (result_lists.search_result_lists, result_lists.SEARCH_RESULT_LISTS_SQL),
    (song_versions.song_versions, song_versions.SONG_VERSIONS_SQL),
    (genre_trend.genre_popularity_trend, genre_trend.GENRE_POPULARITY_TREND_SQL),
    (name_audit.name_match_audit, name_audit.NAME_MATCH_AUDIT_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_equals_its_sql(spark, data_root, dataset, query, sql):
    folder = os.path.join(data_root, dataset)
    assert_same_rows(query(spark, folder), duckdb_rows(sql, folder))


def item(item_id, name="n", *credits):
    return {"id": item_id, "name": name, "artists": [{"id": i, "name": n} for i, n in credits]}


def test_a_later_page_speaks_for_all_its_ranks(spark):
    requests = [(1, "q", "show", None, 0, 3), (2, "q", "show", None, 2, 3), (3, "q", "show", None, 1, 2), (4, "q", "show", "DE", 0, 3), (5, "q", "show", None, 0, 9)]
    asked = spark.createDataFrame(requests, "request_id long, query_text string, kind string, market string, page_offset int, page_limit int")
    landed = responses(spark, [
        (11, "show", 200, page("show", [item("a"), item("b"), item("c"), item("beyond")]), 0, 1),
        (12, "show", 200, page("show", [item("d"), None, item("a")]), 1, 2),
        (13, "show", 200, page("show", [item("e", None)]), 2, 3),  # shorter than asked: rank 3 is empty now
        (13, "show", 200, page("show", [item("e", None)]), 2, 3),
        (14, "show", 200, page("show", None), 3, 4),
        (15, "show", 200, '{"shows": ', 4, 5),
    ])
    got = result_lists.result_lists(asked, landed).select("market", "rank", "item_id", "item_name", "response_id").collect()
    assert sorted(map(tuple, got)) == [(None, 1, "a", "n", 11), (None, 2, "e", "", 13)]


def test_songs_reach_through_chains_of_shared_artists(spark):
    a, b, c = ("a", "A"), ("b", "B"), ("c", "C")
    tracks = [item("t3", "Dawn", a), item("t2", "Dawn", a, b), item("t1", "Dawn", b, c), item("t4", "dawn", a), item("t5", "Dawn", ("d", "D")), item("t6", "", a), item("t7", "", a), item("t8", "Dawn")]
    described = track_star.latest_tracks(track_star.found_tracks(responses(spark, [(1, "track", 200, page("track", tracks))])))
    got = {r["track_id"]: (r["song_id"], r["versions"]) for r in song_versions.songs(described).collect()}
    assert got == {t: ("t1", 3) for t in ("t1", "t2", "t3")} | {t: (t, 1) for t in ("t4", "t5", "t6", "t7", "t8")}


def test_artists_count_in_months_without_exports(spark):
    # Batch n is exported n days after the first of January.
    rows = [(1, 1, "A", "a", "10", "jazz, folk, jazz"), (2, 1, "B", "b", "30", "jazz"), (95, 1, "A", "a", "16", "jazz")]
    got = genre_trend.genre_trend(stage_exports(exports(spark, rows), "exported_at")).collect()
    month = lambda m: dt.date(2026, m, 1)
    assert sorted(map(tuple, got), key=str) == sorted([
        (month(1), "jazz", 2, 20.0, None), (month(2), "jazz", 2, 20.0, 0.0), (month(3), "jazz", 2, 20.0, 0.0), (month(4), "jazz", 2, 23.0, 3.0),
        (month(1), "folk", 1, 10.0, None), (month(2), "folk", 1, 10.0, 0.0), (month(3), "folk", 1, 10.0, 0.0),
    ], key=str)


def test_audit_tells_wrong_from_missed_matches(spark):
    artists = spark.createDataFrame([("a1", "Nova"), ("a2", "Nova"), ("a3", "Reed"), ("a3", "Reed B"), ("a4", "Idle")], "artist_id string, artist_name string")
    found = responses(spark, [
        (1, "album", 200, page("album", [item("x", "n", ("a1", "Nova"), ("a3", "Reed")), item("y", "n", ("a3", "Old Reed"))])),
        (2, "track", 200, page("track", [item("x", "n", ("a1", "Nova"), ("a3", "Reed")), item("z", "n", ("a9", "Reed B"), ("a3", None))])),
    ])
    got = {r[0]: tuple(r[1:]) for r in name_audit.audit_names(artists, name_audit.item_credits(found)).collect()}
    assert got == {"a1": (1, 0, 0, 1, 0, 0), "a2": (1, 1, 0, 1, 1, 0), "a3": (0, 0, 1, 2, 1, 0), "a4": (0,) * 6}
