"""History, repair, registry and track star: reruns, stopped runs and orders of landing."""

import os
import random

import pytest

from setlist.operators.star import stage_exports
from setlist.plans import artist_history, artist_star, item_registry, star_repair, track_star
from setlist.sources.store import ParquetStore
from tests.fixtures import exports, page, responses
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (artist_history.artist_history_build, artist_history.ARTIST_HISTORY_BUILD_SQL),
    (star_repair.artist_star_repair, star_repair.ARTIST_STAR_REPAIR_SQL),
    (item_registry.catalog_item_registry, item_registry.CATALOG_ITEM_REGISTRY_SQL),
    (track_star.track_star_load, track_star.TRACK_STAR_LOAD_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_equals_its_sql(spark, data_root, dataset, query, sql):
    folder = os.path.join(data_root, dataset)
    assert_same_rows(query(spark, folder), duckdb_rows(sql, folder))


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


EXPORTS = [
    (1, 1, "Nova", "a1", "10", "jazz"), (1, 2, "Nova", "a1", "11", "jazz"), (2, 1, "Nova", "a1", "11", "jazz"), (3, 1, "Nova B", "a1", "11", "jazz"),
    (5, 1, "Nova", "a1", "11", "jazz"), (2, 2, "Reed", "a2", "5", "folk"), (4, 1, "Reed", "a2", None, "folk"),
]
HISTORY = [
    ("a1", 1, "Nova", 11, "jazz", 1, 2), ("a1", 2, "Nova B", 11, "jazz", 3, 4), ("a1", 3, "Nova", 11, "jazz", 5, None), ("a2", 1, "Reed", 5, "folk", 2, None),
]


@pytest.mark.parametrize("loads", [[(1, 2, 3, 4, 5)], [(1,), (2,), (3,), (4, 5)], [(5, 1), (3,), (2, 4)]])
def test_history_is_the_same_in_any_order_of_loads(spark, scratch, loads):
    store = ParquetStore(spark, scratch)
    for batches in loads:
        stage = stage_exports(exports(spark, [r for r in EXPORTS if r[0] in batches]))
        artist_history.load_history(store, stage)
        artist_history.load_history(store, stage)  # changes nothing
    assert rows(store.read("history")) == HISTORY


@pytest.fixture()
def broken_star(spark, scratch):
    store = ParquetStore(spark, scratch)
    stamp = "timestamp_ntz'2026-01-01 00:00:00'"
    table = lambda data, schema: spark.createDataFrame(data, schema).selectExpr("*", f"{stamp} as loaded_at")
    artist_star.seed_store(
        store,
        table([(1, "jazz"), (2, "folk"), (5, "jazz"), (6, None), (7, None)], "genre_id bigint, genres string"),
        table([("a", "A"), ("a", "B"), ("b", None), ("c", "C")], "artist_id string, artist_name string"),
        table([("a", 1, 1), ("a", 1, 5), ("a", 1, 5), ("b", None, 6), ("c", 2, None), ("x", 1, 1), ("a", 3, 9)], "artist_id string, popularity int, genre_id bigint"),
    )
    return store


def test_repair_merges_repoints_and_sets_orphans_aside(broken_star):
    tables = {"dim_genre": [(1, "jazz"), (2, "folk"), (6, None), (7, None)], "dim_artist": [("a", "B"), ("b", None), ("c", "C")],
              "fact": [("a", 1, 1), ("b", None, 6), ("c", 2, None)], "orphan_facts": [("a", 3, 9, 1), ("x", 1, 1, 1)]}
    for _ in range(2):
        star_repair.repair_star(broken_star)
        assert {name: rows(broken_star.read(name)) for name in tables} == tables


def test_a_stopped_repair_is_completed(broken_star, monkeypatch):
    replace = ParquetStore.replace

    def stop(self, name, df):
        if name.startswith("dim_"):
            raise RuntimeError("stopped for the test")
        replace(self, name, df)

    monkeypatch.setattr(ParquetStore, "replace", stop)
    with pytest.raises(RuntimeError):
        star_repair.repair_star(broken_star)
    monkeypatch.setattr(ParquetStore, "replace", replace)
    star_repair.repair_star(broken_star)
    assert rows(broken_star.read("fact")) == [("a", 1, 1), ("b", None, 6), ("c", 2, None)]
    assert rows(broken_star.read("orphan_facts"), "artist_id") == [("a",), ("x",)]


def item(name, item_id="i1", **more):
    return {"id": item_id, "name": name, **more}


LANDED = [
    (1, "track", 200, page("track", [item("Old"), item("Other", "i2"), item("Older")]), 0),
    (2, "track", 200, page("track", [item(None), None, item("x", "")]), 2),
    (3, "artist", 200, page("artist", [item("Same id")]), 1),
    (4, "track", 200, page("track", [item("Middle")]), 1),
    (5, "track", 503, None, 3),
]


@pytest.mark.parametrize("seed", range(3))
def test_registry_is_the_same_in_any_order_of_landings(spark, scratch, seed, monkeypatch):
    rng = random.Random(seed)
    landed = LANDED + LANDED[:2]
    rng.shuffle(landed)
    store = ParquetStore(spark, scratch)
    if seed:  # a load that stops after its log was written
        with monkeypatch.context() as patch:
            patch.setattr(ParquetStore, "replace", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                item_registry.register_items(store, responses(spark, LANDED[:1]))
    for part in (landed[:3], landed[3:], landed):
        item_registry.register_items(store, responses(spark, part))
    assert rows(item_registry.registered_items(store), "kind", "item_id", "name", "responses") == [
        ("artist", "i1", "Same id", 1), ("track", "i1", "", 3), ("track", "i2", "Other", 1),
    ]


def test_tracks_follow_their_latest_item(spark, scratch):
    credit = lambda *ids: [{"id": i, "name": f"N{i}"} for i in ids]
    new = (2, "track", 200, page("track", [item("New", artists=credit("p", "q", "p", ""), album={"name": "B", "release_date": "2001-05"})]), 5)
    old = (1, "track", 200, page("track", [item("Old", artists=credit("z"), album={"name": "A", "release_date": "19xx"}), item("Alone", "i2", album={"name": "C"})]), 1)
    store = ParquetStore(spark, scratch)
    for landed in ([new], [old], [old, new]):
        track_star.load_tracks(store, responses(spark, landed))
    assert rows(store.read("fact")) == [("i1", "p", 1, 2001, 0, 0), ("i1", "q", 1, 2001, 0, 0), ("i2", None, 2, None, 0, 0)]
    assert rows(store.read("dim_album")) == [(1, "B"), (2, "C")]
    assert rows(store.read("dim_artist")) == [("p", "Np"), ("q", "Nq")]
