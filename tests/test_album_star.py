from pyspark.sql import functions as F

from setlist.operators import flatten
from setlist.plans import album_star
from setlist.sources.store import ParquetStore
from tests.fixtures import ALBUMS, ARTISTS, album, artist, page, responses


def counts(store):
    return {n: store.read(n).count() for n in ("dim_artist", "dim_genre", "dim_album", "fact")}


def test_days_at_once_equal_days_one_by_one(spark, scratch):
    df = responses(
        spark,
        [
            (1, "album", 200, page("album", ALBUMS[:2]), 0),
            (2, "artist", 200, page("artist", ARTISTS[:1]), 1),
            (3, "artist", 200, page("artist", [artist("Écho Park", "a2", 55, ["folk"])]), 2),
            (4, "album", 200, page("album", [album("Live", "Écho Park", "2004"), album("B-Sides", "Nova Trio", "2003")]), 3),
            (4, "album", 200, page("album", [album("Live", "Écho Park", "2004"), album("B-Sides", "Nova Trio", "2003")]), 3),
        ],
    )
    staged = album_star.extract_by_first_day(df)
    together = ParquetStore(spark, f"{scratch}/together")
    album_star.load_album_stage(together, staged)
    single = ParquetStore(spark, f"{scratch}/single")
    for day in sorted({r[0] for r in staged.select("landing_day").distinct().collect()}):
        album_star.load_album_stage(single, staged.filter(F.col("landing_day") == F.lit(day)))
    for name in ("dim_artist", "dim_genre", "dim_album", "fact"):
        assert sorted(map(tuple, together.read(name).collect())) == sorted(map(tuple, single.read(name).collect())), name
    days = sorted((r["album_id"], str(r["landing_day"])) for r in together.read("fact").collect())
    # "Live" keeps its key when another artist's album of that title arrives later
    assert days == [(1, "2026-01-02"), (2, "2026-01-02"), (2, "2026-01-04"), (3, "2026-01-04")]


def test_album_members_and_keys_are_those_of_the_fact(spark, scratch):
    landed = responses(spark, [
        (1, "artist", 200, page("artist", [artist("Nova", "a1", 80, ["jazz"])])),
        (2, "album", 200, page("album", [album("Bad", "Nova", "19xx"), album("Good", "Nova", "1999-01"), album("Also", "Nova", "2001")])),
    ])
    landed.write.parquet(f"{scratch}/search_responses.parquet")
    members = {tuple(r) for r in album_star.album_dimension_load(spark, scratch).collect()}
    assert members == {(1, "Also"), (2, "Good")}
    assert {r["album_id"] for r in album_star.album_fact_load(spark, scratch).collect()} == {1, 2}


def test_a_day_needs_only_its_own_responses(spark, scratch):
    days = [
        [(1, "album", 200, page("album", ALBUMS[:2]), 0), (5, "artist", 200, page("artist", [artist("Quiet", "a7", 5, ["folk"])]), 0)],
        [(2, "artist", 200, page("artist", ARTISTS[:1]), 1), (1, "album", 200, page("album", ALBUMS[:2]), 1)],
        [(3, "artist", 200, page("artist", [artist("Écho Park", "a2", 55, ["folk"])]), 2)],
        [(4, "album", 200, page("album", [album("Live", "Écho Park", "2004"), album("B-Sides", "Nova Trio", "2003")]), 3)],
    ]
    together, single = ParquetStore(spark, f"{scratch}/together"), ParquetStore(spark, f"{scratch}/single")
    album_star.load_landing_days(together, responses(spark, [r for day in days for r in day]))
    for day in days:
        album_star.load_landing_days(single, responses(spark, day))
        album_star.load_landing_days(single, responses(spark, day))  # a rerun adds nothing
    for name in ("dim_artist", "dim_genre", "dim_album", "fact"):
        assert sorted(map(tuple, together.read(name).collect())) == sorted(map(tuple, single.read(name).collect())), name
    assert single.read("fact").count() == 4
