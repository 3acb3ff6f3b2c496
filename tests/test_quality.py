from setlist.operators import quality
from setlist.plans.checks import STAR_MAX_LENGTH, STAR_NOT_NULL, STAR_UNIQUE


def star_tables(spark):
    # invented stored star with planted violations
    return {
        "artist_members": spark.createDataFrame(
            [("a1", "Ann"), ("a1", "Ann B"), ("a2", None), ("a3", "x" * 256), (None, "ghost")],
            "artist_id string, artist_name string",
        ),
        "genre_members": spark.createDataFrame(
            [(1, "jazz"), (2, "jazz"), (3, None), (3, "folk")], "genre_id bigint, genres string"
        ),
        "artist_facts": spark.createDataFrame(
            [("a1", 5, 1), ("a9", 3, 1), ("a9", 3, 1), ("a2", None, 7), ("a3", 1, None)],
            "artist_id string, popularity int, genre_id bigint",
        ),
    }


def test_planted_constraint_violations_are_counted(spark):
    got = {
        (r["table_name"], r["rule"], r["column_name"]): r["violations"]
        for r in quality.check_constraints(star_tables(spark), STAR_UNIQUE, STAR_NOT_NULL, STAR_MAX_LENGTH).collect()
    }
    assert len(got) == 13
    assert got[("artist_members", "unique", "artist_id")] == 2
    assert got[("genre_members", "unique", "genre_id")] == 2
    assert got[("genre_members", "unique", "genres")] == 2
    assert got[("artist_members", "not_null", "artist_id")] == 1
    assert got[("artist_members", "not_null", "artist_name")] == 1
    assert got[("artist_members", "max_length", "artist_name")] == 1
    assert got[("artist_facts", "not_null", "popularity")] == 1
    assert got[("artist_facts", "not_null", "genre_id")] == 1
    assert got[("artist_facts", "max_length", "artist_id")] == 0


def test_orphan_fact_keys_are_listed_with_their_rows(spark):
    tables = star_tables(spark)
    got = sorted(
        map(
            tuple,
            quality.check_foreign_keys(
                tables["artist_facts"],
                {"artist_id": tables["artist_members"], "genre_id": tables["genre_members"]},
            ).collect(),
        )
    )
    assert got == [("artist_id", "a9", 2), ("genre_id", "7", 1)]


def test_text_profile_counts_empty_and_long_values(spark):
    df = spark.createDataFrame([("", "a"), (None, "b" * 300), ("  ", "c")], "name string, genres string")
    got = {r["column_name"]: tuple(r)[2:] for r in quality.text_profile({"artists": df}).collect()}
    assert got == {"name": (3, 2, 0), "genres": (3, 0, 1)}
