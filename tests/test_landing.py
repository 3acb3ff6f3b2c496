import datetime as dt

from setlist.operators.flatten import track_hits
from setlist.plans import landing
from setlist.sources.store import ParquetStore
from tests.fixtures import TRACKS, page, responses


def landed(spark):
    body = lambda i: page("track", [TRACKS[i % 3]])
    return responses(
        spark,
        [
            (1, "track", 200, body(0), 0),
            (2, "track", 200, body(1), 1),
            (2, "track", 200, body(1), 1),
            (3, "track", 200, body(2), 4),
            (4, "track", 500, None, 2),
            (5, "track", 200, body(0), 5),
        ],
    )


def rows(store):
    return sorted((r["response_id"], r["position"], str(r["landing_day"])) for r in store.read("tracks").collect())


def test_runs_resume_without_loss_or_repeats(spark, scratch):
    df = landed(spark)
    store = ParquetStore(spark, scratch)
    assert landing.extract_landed_tracks(store, df, dt.date(2026, 1, 2)) == dt.date(2026, 1, 2)
    assert landing.extract_landed_tracks(store, df, dt.date(2026, 1, 2)) == dt.date(2026, 1, 2)
    landing.extract_landed_tracks(store, df)
    expected = [(1, 0, "2026-01-01"), (2, 0, "2026-01-02"), (3, 0, "2026-01-05"), (5, 0, "2026-01-06")]
    assert rows(store) == expected
    # a run stopped before recording its last day is redone with the same rows
    store.spark.createDataFrame([(dt.date(2026, 1, 2),)], landing.PROGRESS).write.mode("overwrite").parquet(
        store.path("progress")
    )
    landing.extract_landed_tracks(store, df)
    assert rows(store) == expected
    assert sorted(r[:2] for r in rows(store)) == sorted(
        (r["response_id"], r["position"]) for r in track_hits(df).collect()
    )


def test_more_rows_of_a_day_already_run_are_taken(spark, scratch):
    df = landed(spark)
    store = ParquetStore(spark, scratch)
    noon = df.filter("response_id = 1")
    landing.extract_landed_tracks(store, noon)
    evening = responses(spark, [(1, "track", 200, page("track", [TRACKS[0]]), 0), (9, "track", 200, page("track", [TRACKS[1]]), 0)])
    landing.extract_landed_tracks(store, evening)
    landing.extract_landed_tracks(store, evening)
    assert rows(store) == [(1, 0, "2026-01-01"), (9, 0, "2026-01-01")]
