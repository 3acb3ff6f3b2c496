"""Audit of matching by artist name against the artist ids that search results carry.

The catalog attaches albums and tracks to artists by name. Artists can share a name or change it, so some matches
are wrong and some are missed. The audit counts both for each artist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setlist.functions import filled
from setlist.operators.flatten import unnest_items
from setlist.plans.catalog import CLEAN_CTES, clean_artists
from setlist.session import materialize
from setlist.sources.tables import read_table

KINDS = ["album", "track"]


def item_credits(responses: DataFrame) -> DataFrame:
    """``(kind, item_id, ids, names)``: all artist ids and names that any item of an album (its first credit) or a
    track (every credit) names. Credits without an id or a name are left out."""

    def credits(kind: str) -> DataFrame:
        artists = F.col("item.artists")
        counted = F.slice(artists, 1, 1) if kind == "album" else artists
        return (
            unnest_items(responses, kind).where(filled("item.id"))
            .select(F.lit(kind).alias("kind"), F.col("item.id").alias("item_id"), F.explode(counted).alias("credit"))
            .select("kind", "item_id", "credit.id", "credit.name")
        )

    found = credits("album").unionByName(credits("track")).where(filled("id") & filled("name"))
    return found.groupBy("kind", "item_id").agg(F.collect_set("id").alias("ids"), F.collect_set("name").alias("names"))


def audit_names(artists: DataFrame, items: DataFrame) -> DataFrame:
    """One row per ``artist_id`` of ``artists`` with the albums and tracks that match by name, those of them that belong
    to others, and those that only the id finds.

    Artists with the same names share one count, so a name that many artists bear is joined with its items once."""
    named = artists.groupBy("artist_id").agg(F.array_sort(F.collect_set("artist_name")).alias("known_as"))

    def counts(suffix: str, which: Column) -> list[Column]:
        return [F.count_if(which & (F.col("kind") == k)).alias(f"{k}s_{suffix}") for k in KINDS]

    by_name = (
        named.select("known_as").distinct().withColumn("name", F.explode("known_as"))
        .join(items.select("kind", "item_id", F.explode("names").alias("name")), "name")
        .select("known_as", "kind", "item_id").distinct()
        .groupBy("known_as").agg(*counts("by_name", F.lit(True)))
    )
    also_named = F.arrays_overlap("names", "known_as")
    by_id = (
        items.select("kind", "names", F.explode("ids").alias("artist_id")).join(named, "artist_id")
        .groupBy("artist_id").agg(*counts("right", also_named), *counts("missed", ~also_named))
    )
    joined = named.join(by_name, "known_as", "left").join(by_id, "artist_id", "left").na.fill(0)
    return joined.select(
        "artist_id",
        *[c for k in KINDS for c in (f"{k}s_by_name", (F.col(f"{k}s_by_name") - F.col(f"{k}s_right")).alias(f"{k}s_wrong"), f"{k}s_missed")],
    )


def name_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of every clean artist."""
    return audit_names(clean_artists(spark, folder), materialize(item_credits(read_table(spark, folder, "search_responses"))))


# DuckDB SQL stating what the query above returns (tables registered as views).
NAME_MATCH_AUDIT_SQL = f"""WITH {CLEAN_CTES},
credits AS (
    SELECT 'album' AS kind, json_extract_string(item, '$.id') AS item_id, json_extract(item, '$.artists[0]') AS credit FROM items_album
    UNION ALL
    SELECT 'track', json_extract_string(item, '$.id'), unnest(CAST(json_extract(item, '$.artists') AS JSON[])) FROM items_track
),
found AS MATERIALIZED (
    SELECT DISTINCT kind, item_id, json_extract_string(credit, '$.id') AS artist_id, json_extract_string(credit, '$.name') AS artist_name
    FROM credits
    WHERE item_id <> '' AND json_extract_string(credit, '$.id') <> '' AND json_extract_string(credit, '$.name') <> ''
),
matches AS (
    SELECT artist_id, kind, item_id, bool_or(by_name) AS by_name, bool_or(NOT by_name) AS by_id
    FROM (
        SELECT a.artist_id, kind, item_id, true AS by_name FROM clean_artists a JOIN found f USING (artist_name)
        UNION ALL SELECT artist_id, kind, item_id, false FROM found
    ) GROUP BY ALL
)
SELECT artist_id,
       count(*) FILTER (kind = 'album' AND by_name), count(*) FILTER (kind = 'album' AND by_name AND NOT by_id),
       count(*) FILTER (kind = 'album' AND NOT by_name),
       count(*) FILTER (kind = 'track' AND by_name), count(*) FILTER (kind = 'track' AND by_name AND NOT by_id),
       count(*) FILTER (kind = 'track' AND NOT by_name)
FROM (SELECT DISTINCT artist_id FROM clean_artists) LEFT JOIN matches USING (artist_id) GROUP BY artist_id"""
