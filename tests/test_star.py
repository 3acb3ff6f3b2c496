from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from setlist.operators import star
from setlist.operators.keys import dense_keys
from setlist.plans import artist_star
from setlist.sources.store import ParquetStore
from tests.fixtures import exports

BATCH_1 = [
    (1, 1, "Nova Trio", "a1", "80", "ambient, jazz"),
    (1, 2, "Écho Park", "a2", " 55", "ambient, jazz"),
    (1, 3, "Lone Pine", "a3", "30 ", "folk"),
    (1, 4, "No Tags", "a4", "10", None),
    (1, 5, "Bad Number", "a9", "42.0", "folk"),
]
BATCH_2 = [
    (2, 1, "Nova Quartet", "a1", "85", "ambient, jazz"),
    (2, 2, "Reed", "a5", "20", "folk"),
    (2, 3, "Brass", "a6", "40", "blues"),
    (2, 4, "Brass", "a6", "40", "blues"),
]


def table(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_build_from_empty_dimensions(spark):
    built = artist_star.build_star(star.stage_exports(exports(spark, BATCH_1)))
    assert table(built["dim_genre"], "genre_id", "genres") == [(1, "ambient, jazz"), (2, "folk")]
    assert table(built["fact"], "artist_id", "popularity", "genre_id") == [("a1", 80, 1), ("a2", 55, 1), ("a3", 30, 2)]
    assert table(built["dim_artist"], "artist_id") == [("a1",), ("a2",), ("a3",)]


def seeded(spark, scratch):
    built = artist_star.build_star(star.stage_exports(exports(spark, BATCH_1)))
    stamp = F.localtimestamp().alias("loaded_at")
    store = ParquetStore(spark, scratch)
    artist_star.seed_store(
        store,
        built["dim_genre"].select("genre_id", "genres", stamp),
        built["dim_artist"].select("artist_id", "artist_name", stamp),
        built["fact"].select("artist_id", "popularity", "genre_id", stamp),
    )
    return store


def snapshot(store):
    return {
        "dim_genre": table(store.read("dim_genre"), "genre_id", "genres"),
        "dim_artist": table(store.read("dim_artist"), "artist_id", "artist_name"),
        "fact": table(store.read("fact"), "artist_id", "popularity", "genre_id"),
        "registry_artist": table(store.read("registry_artist"), "artist_id"),
    }


def test_insert_only_batch(spark, scratch):
    store = seeded(spark, scratch)
    artist_star.load_export_batches(store, star.stage_exports(exports(spark, BATCH_2)))
    after = snapshot(store)
    assert after["dim_genre"] == [(1, "ambient, jazz"), (2, "folk"), (3, "blues")]
    assert ("a1", "Nova Trio") in after["dim_artist"] and ("a1", "Nova Quartet") not in after["dim_artist"]
    assert [m for m in after["dim_artist"] if m[0] == "a6"] == [("a6", "Brass")]
    assert after["fact"] == [("a1", 80, 1), ("a2", 55, 1), ("a3", 30, 2), ("a5", 20, 2), ("a6", 40, 3)]
    # the same batch again, and its rows under a later batch number, change nothing
    artist_star.load_export_batches(store, star.stage_exports(exports(spark, BATCH_2)))
    again = [(3,) + r[1:] for r in BATCH_2]
    artist_star.load_export_batches(store, star.stage_exports(exports(spark, again)))
    assert snapshot(store) == after


def test_replace_batch_swaps_member_and_facts(spark, scratch):
    store = seeded(spark, scratch)
    artist_star.load_export_batches(store, star.stage_exports(exports(spark, BATCH_2)), on_change="replace")
    after = snapshot(store)
    assert [m for m in after["dim_artist"] if m[0] == "a1"] == [("a1", "Nova Quartet")]
    assert after["fact"] == [("a1", 85, 1), ("a2", 55, 1), ("a3", 30, 2), ("a5", 20, 2), ("a6", 40, 3)]
    artist_star.load_export_batches(store, star.stage_exports(exports(spark, BATCH_2)), on_change="replace")
    assert snapshot(store) == after


def test_batches_at_once_equal_batches_one_by_one(spark, scratch):
    rows = BATCH_2 + [
        (3, 1, "Reed II", "a5", "21", "folk"),
        (3, 2, "Horn", "a7", "50", "blues, jazz"),
        (3, 3, "Alpha", "a8", "60", "afro"),
        (4, 1, "Brass", "a6", "41", "blues"),
    ]
    for mode in ("ignore", "replace"):
        together = seeded(spark, f"{scratch}/{mode}-together")
        artist_star.load_export_batches(together, star.stage_exports(exports(spark, rows)), on_change=mode)
        one_by_one = seeded(spark, f"{scratch}/{mode}-single")
        for batch in (2, 3, 4):
            part = [r for r in rows if r[0] == batch]
            artist_star.load_export_batches(one_by_one, star.stage_exports(exports(spark, part)), on_change=mode)
        assert snapshot(together) == snapshot(one_by_one), mode


def test_run_stopped_between_writes_completes_on_rerun(spark, scratch):
    store = seeded(spark, f"{scratch}/stopped")
    stage = star.stage_exports(exports(spark, BATCH_2))
    # a run that wrote the new genre members and stopped
    artist_star.append_new_genres(store, artist_star.pending_batches(store, stage))
    artist_star.load_export_batches(store, stage)
    complete = seeded(spark, f"{scratch}/complete")
    artist_star.load_export_batches(complete, stage)
    assert snapshot(store) == snapshot(complete)


def test_dense_keys_equal_global_row_number(spark):
    words = ["b", "a", "é", "B", "ab", "z", "", "Ω", "a b"] * 3
    df = spark.createDataFrame([(w,) for w in set(words)], "w string")
    expected = df.withColumn("k", F.row_number().over(Window.orderBy("w")) + 10)
    for parts in (1, 3, 8):
        got = dense_keys(df, ["w"], "k", base=10, partitions=parts)
        assert table(got, "w", "k") == table(expected, "w", "k")


@settings(max_examples=5, deadline=None)
@given(st.sets(st.text(min_size=0, max_size=6), min_size=1, max_size=40), st.integers(1, 6))
def test_dense_keys_are_dense_and_ordered(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "w string")
    got = sorted((r["w"].encode("utf-8"), r["k"]) for r in dense_keys(df, ["w"], "k", partitions=parts).collect())
    assert [k for _, k in got] == list(range(1, len(values) + 1))


def test_typed_stage_reasons(spark):
    rows = [
        (1, 1, "A", "a", " 7 ", "g"),
        (1, 2, "B", "b", "n/a", "g"),
        (1, 3, "C", "c", None, "g"),
        (1, 4, "D" * 256, "d", "5", "g"),
        (1, 5, "E", "e", "", "g"),
    ]
    got = table(star.typed_stage(exports(spark, rows)), "row_no", "popularity", "reject_reason")
    assert got == [(1, 7, None), (2, None, "popularity"), (3, None, None), (4, 5, "too_long"), (5, None, None)]


def test_changed_artists_reports_name_and_popularity_changes(spark):
    stage = star.stage_exports(exports(spark, BATCH_1[:3] + BATCH_2[:1] + [(3, 1, "Écho Park", "a2", "55", "x")]))
    members = spark.createDataFrame([("a1", "Nova Trio"), ("a2", "Écho Park"), ("a3", "Lone Pine")], "artist_id string, artist_name string")
    facts = spark.createDataFrame([("a1", 80), ("a2", None), ("a3", 30)], "artist_id string, popularity int")
    got = table(star.changed_artists(stage, members, facts), "artist_id", "new_name", "stored_popularity", "new_popularity")
    assert got == [("a1", "Nova Quartet", 80, 85), ("a2", "Écho Park", None, 55)]
