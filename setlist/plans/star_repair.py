"""Repair of a stored artist star: members stored twice, facts that repeat or have no member.

The repaired fact refers to keys that the old dimensions hold too. It is therefore written before them, and a
repair that stops at any point loses nothing and is completed by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from setlist.operators.star import artist_members, genre_key_lookup
from setlist.plans.artist_star import seeded_store
from setlist.schemas import ARTIST_FACT
from setlist.sources.store import ParquetStore

FACT_KEYS = ["artist_id", "popularity", "genre_id"]
ORPHANS = T.StructType([*ARTIST_FACT.fields, T.StructField("stored_rows", T.LongType(), True)])


def merged_genre_keys(members: DataFrame) -> DataFrame:
    """``(genre_id, merged_id)``: the smallest key that holds the same genre string; a member without a
    string keeps its own."""
    smallest = genre_key_lookup(members.where("genres is not null")).withColumnRenamed("genre_id", "merged_id")
    return members.join(smallest, "genres", "left").select("genre_id", F.coalesce("merged_id", "genre_id").alias("merged_id"))


def split_facts(facts: DataFrame, artists: DataFrame, genres: DataFrame) -> DataFrame:
    """Distinct facts with ``stored_rows``, their ``merged_id``, and whether a key has no member. Equal facts are merged
    before the joins, so an artist with many rows is joined once per distinct fact."""
    distinct = facts.groupBy(*FACT_KEYS).agg(F.count(F.lit(1)).alias("stored_rows"))
    known = artists.select("artist_id").distinct().withColumn("known", F.lit(True))
    joined = distinct.join(known, "artist_id", "left").join(merged_genre_keys(genres).distinct(), "genre_id", "left")
    orphan = F.col("known").isNull() | (F.col("genre_id").isNotNull() & F.col("merged_id").isNull())
    return joined.withColumn("orphan", orphan).drop("known")


def repair_star(store: ParquetStore) -> None:
    """Merge genre members with equal strings under their smallest key and artist members with equal ids under
    their greatest name, point the facts at them, merge equal facts, and move facts without a member
    to the table ``orphan_facts``. A further repair changes nothing."""
    artists, genres, facts = (store.read(name) for name in ("dim_artist", "dim_genre", "fact"))
    store.create("orphan_facts", ORPHANS)
    split = split_facts(facts, artists, genres)

    known = store.read("orphan_facts")
    orphans = split.where("orphan").select(*ORPHANS.fieldNames())
    store.append("orphan_facts", orphans.join(known, [orphans[c].eqNullSafe(known[c]) for c in FACT_KEYS], "left_anti"))
    kept = split.where("not orphan").select("artist_id", "popularity", F.col("merged_id").alias("genre_id")).distinct()
    store.replace("fact", kept)
    store.replace("dim_artist", artist_members(artists))
    merged = merged_genre_keys(genres).where("genre_id = merged_id").select("genre_id")
    store.replace("dim_genre", genres.join(merged, "genre_id", "left_semi").select("genre_id", "genres").distinct())


def artist_star_repair(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Repair the stored star; its facts with the names and genres of their members."""
    store = seeded_store(spark, folder, root)
    repair_star(store)
    return (
        store.read("fact")
        .join(store.read("dim_artist"), "artist_id")
        .join(store.read("dim_genre"), "genre_id", "left")
        .select("artist_id", "artist_name", "popularity", "genre_id", "genres")
    )


# DuckDB SQL stating what the query above returns (tables registered as views).
ARTIST_STAR_REPAIR_SQL = """WITH merged AS (
    SELECT genre_id, genres, CASE WHEN genres IS NULL THEN genre_id ELSE min(genre_id) OVER (PARTITION BY genres) END AS merged_id
    FROM genre_members
),
names AS (SELECT artist_id, max(artist_name) AS artist_name FROM artist_members GROUP BY artist_id)
SELECT DISTINCT f.artist_id, n.artist_name, f.popularity, m.merged_id AS genre_id, m.genres
FROM artist_facts f JOIN names n USING (artist_id) LEFT JOIN merged m ON f.genre_id = m.genre_id
WHERE f.genre_id IS NULL OR m.genre_id IS NOT NULL"""
