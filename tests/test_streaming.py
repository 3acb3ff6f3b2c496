import time

from pyspark.sql import functions as F

from setlist.operators import star
from setlist.operators.flatten import track_hits
from setlist.plans import artist_star
from setlist.sources.store import ParquetStore
from setlist.streaming.exports import run_star_stream, start_star_stream
from setlist.streaming.responses import TRACKS as TRACKS_SCHEMA
from setlist.streaming.responses import append_unseen, run_track_extraction, track_rows
from tests.fixtures import TRACKS, exports, page, responses
from tests.test_star import BATCH_1, BATCH_2


def landed(spark, rows):
    """Responses whose copies keep the time they were fetched at, however late they land."""
    fetched = F.lit("2026-01-01 11:00:00").cast("timestamp_ntz")
    return responses(spark, rows).withColumn("fetched_at", fetched)


def test_track_stream_drops_repeated_landings_and_survives_restart(spark, scratch):
    body = page("track", TRACKS)
    late = (4, "track", 200, page("track", TRACKS[1:2]), 56)  # fetched before, lands eight weeks on
    days = [
        [(1, "track", 200, body, 0), (2, "track", 200, body[:40], 0)],  # truncated body, made up for the test
        [(3, "track", 200, page("track", TRACKS[:1]), 2), (1, "track", 200, body, 2)],
        [(1, "track", 200, body, 60), (2, "track", 200, body[:40], 60), late],
    ]
    landing = f"{scratch}/landing"
    for rows in days[:2]:
        landed(spark, rows).write.mode("append").parquet(landing)
    out = f"{scratch}/out"
    first = run_track_extraction(spark, landing, out, max_files_per_trigger=1)
    assert first.count() == len(TRACKS) + 1
    landed(spark, days[2]).write.mode("append").parquet(landing)
    again = run_track_extraction(spark, landing, out, max_files_per_trigger=1)
    everything = responses(spark, [r for d in days for r in d])
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, track_hits(everything).collect()), key=str)
    assert [r["response_id"] for r in spark.read.parquet(f"{out}/quarantine").collect()] == [2]


def test_star_stream_applies_whole_batches_once(spark, scratch):
    landing = f"{scratch}/landing"
    exports(spark, BATCH_1).write.mode("append").parquet(landing)
    exports(spark, BATCH_2).write.mode("append").parquet(landing)
    exports(spark, BATCH_2).write.mode("append").parquet(landing)  # a later copy of a loaded batch
    store = ParquetStore(spark, f"{scratch}/store")
    artist_star.seed_store(
        store,
        spark.createDataFrame([], "genre_id bigint, genres string, loaded_at timestamp_ntz"),
        spark.createDataFrame([], "artist_id string, artist_name string, loaded_at timestamp_ntz"),
        spark.createDataFrame([], "artist_id string, popularity int, genre_id bigint, loaded_at timestamp_ntz"),
    )
    streamed = sorted(map(tuple, run_star_stream(store, landing, f"{scratch}/ckpt").collect()))
    batch = ParquetStore(spark, f"{scratch}/batch")
    artist_star.seed_store(
        batch,
        spark.createDataFrame([], "genre_id bigint, genres string, loaded_at timestamp_ntz"),
        spark.createDataFrame([], "artist_id string, artist_name string, loaded_at timestamp_ntz"),
        spark.createDataFrame([], "artist_id string, popularity int, genre_id bigint, loaded_at timestamp_ntz"),
    )
    artist_star.load_export_batches(batch, star.stage_exports(exports(spark, BATCH_1 + BATCH_2)))
    expected = sorted(
        map(tuple, batch.read("fact").select("artist_id", "popularity", "genre_id", "export_batch").collect())
    )
    assert streamed == expected
    # restarting the stream over the same files adds nothing
    assert sorted(map(tuple, run_star_stream(store, landing, f"{scratch}/ckpt").collect())) == expected


def test_a_batch_split_over_arrivals_is_applied_as_one_unit(spark, scratch):
    from setlist.streaming.exports import apply_arrived

    def empty_store(root):
        store = ParquetStore(spark, root)
        artist_star.seed_store(
            store,
            spark.createDataFrame([], "genre_id bigint, genres string, loaded_at timestamp_ntz"),
            spark.createDataFrame([], "artist_id string, artist_name string, loaded_at timestamp_ntz"),
            spark.createDataFrame([], "artist_id string, popularity int, genre_id bigint, loaded_at timestamp_ntz"),
        )
        return store

    split = empty_store(f"{scratch}/split")
    apply_arrived(split, exports(spark, BATCH_1[:2]))
    apply_arrived(split, exports(spark, BATCH_1[2:] + BATCH_2[:1]))
    apply_arrived(split, exports(spark, BATCH_2[1:]))
    apply_arrived(split, None, complete=True)
    whole = empty_store(f"{scratch}/whole")
    artist_star.load_export_batches(whole, star.stage_exports(exports(spark, BATCH_1 + BATCH_2)))
    for name in ("dim_genre", "dim_artist", "fact"):
        drop = ["loaded_at"]
        assert sorted(map(tuple, split.read(name).drop(*drop).collect()), key=str) == sorted(
            map(tuple, whole.read(name).drop(*drop).collect()), key=str
        ), name


def test_star_stream_does_not_depend_on_the_files(spark, scratch):
    def loaded(name, files, per_trigger):
        store = ParquetStore(spark, f"{scratch}/{name}")
        artist_star.seed_store(
            store,
            spark.createDataFrame([], "genre_id bigint, genres string, loaded_at timestamp_ntz"),
            spark.createDataFrame([], "artist_id string, artist_name string, loaded_at timestamp_ntz"),
            spark.createDataFrame([], "artist_id string, popularity int, genre_id bigint, loaded_at timestamp_ntz"),
        )
        for rows in files:
            exports(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}-landing")
        return sorted(map(tuple, run_star_stream(store, f"{scratch}/{name}-landing", f"{scratch}/{name}-ckpt", per_trigger).collect()), key=str)

    everything = BATCH_1 + BATCH_2
    whole = loaded("whole", [everything], 1)
    assert whole == loaded("single", [[row] for row in reversed(everything)], 2)


def test_a_running_star_stream_loads_batches_by_itself(spark, scratch):
    store = ParquetStore(spark, f"{scratch}/store")
    artist_star.seed_store(
        store,
        spark.createDataFrame([], "genre_id bigint, genres string, loaded_at timestamp_ntz"),
        spark.createDataFrame([], "artist_id string, artist_name string, loaded_at timestamp_ntz"),
        spark.createDataFrame([], "artist_id string, popularity int, genre_id bigint, loaded_at timestamp_ntz"),
    )
    landing = f"{scratch}/landing"
    exports(spark, BATCH_1).write.mode("append").parquet(landing)
    exports(spark, BATCH_2).write.mode("append").parquet(landing)

    def wait_for(batches):
        for _ in range(120):
            if {r[0] for r in store.read("batch_log").select("export_batch").collect()} == batches:
                return True
            time.sleep(0.5)

    options = {"available_now": False, "every": "1 second"}
    query = start_star_stream(store, landing, f"{scratch}/ckpt", max_wait=None, **options)
    try:
        assert wait_for({1})  # closed by the arrival of batch 2, which stays open
    finally:
        query.stop()
    query = start_star_stream(store, landing, f"{scratch}/ckpt", max_wait="1 second", **options)
    try:
        assert wait_for({1, 2})  # closed by waiting
    finally:
        query.stop()
    assert {r["export_batch"] for r in store.read("fact").collect()} == {1, 2}


def test_a_day_of_tracks_is_appended_as_one_file(spark, scratch):
    rows = track_rows(landed(spark, [(n, "track", 200, page("track", TRACKS), 0) for n in range(50)]))
    day = rows.first()["fetched_on"]
    append_unseen(rows.repartition(6, "response_id"), [day], scratch, TRACKS_SCHEMA)
    written = spark.read.parquet(scratch).where("fetched_on is not null")
    assert written.count() == 50 * len(TRACKS)
    assert written.select(F.input_file_name().alias("file")).distinct().count() == 1
