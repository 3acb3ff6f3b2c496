import collections

from setlist.operators import clean, flatten
from tests.fixtures import catalog_responses, page, responses, playlist


def cleaned(spark):
    df = catalog_responses(spark)
    return (
        clean.clean_artists(flatten.artist_hits(df)),
        clean.clean_albums(flatten.album_hits(df)),
        clean.clean_playlists(flatten.playlist_hits(df)),
        clean.clean_tracks(flatten.track_hits(df)),
    )


def test_cleaning_counts(spark):
    artists, albums, playlists, tracks = cleaned(spark)
    assert [d.count() for d in (artists, albums, playlists, tracks)] == [3, 4, 3, 3]
    assert {r["album_release_year"] for r in albums.collect()} == {"1999", "2001", "2004", "2010"}
    # the track without preview survives cleaning
    assert "Duet" in {r["track_name"] for r in tracks.collect()}


def test_clean_playlists_exclusion_is_case_sensitive(spark):
    df = responses(spark, [(1, "playlist", 200, page("playlist", [playlist("A", "platform"), playlist("B", "Platform")]))])
    assert [r["playlist_name"] for r in clean.clean_playlists(flatten.playlist_hits(df)).collect()] == ["A"]


def test_clean_rows_collapse_exact_repeats_only(spark):
    items = [
        {"name": "X", "id": "x", "popularity": 1, "genres": ["b", "a"]},
        {"name": "X", "id": "x", "popularity": 1, "genres": ["b", "a"]},
        {"name": "X", "id": "x", "popularity": 2, "genres": ["a", "b"]},
        {"name": "X", "id": "x", "popularity": 2, "genres": ["b", "a"]},
    ]
    df = responses(spark, [(1, "artist", 200, page("artist", items))])
    assert clean.clean_artists(flatten.artist_hits(df)).count() == 3
