"""Jobs write what they return: quarantines and appended members and facts."""

import os

from pyspark.sql import functions as F

from setlist.plans import artist_star, extract
from setlist.sources.store import ParquetStore
from setlist.sources.tables import read_table


def test_response_parse_quarantines_malformed_bodies(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    states = extract.response_states(spark, folder, scratch)
    malformed = {r["response_id"] for r in states.filter(F.col("state") == "malformed").collect()}
    quarantined = spark.read.parquet(f"{scratch}/quarantine")
    assert {r["response_id"] for r in quarantined.collect()} == malformed
    assert quarantined.filter(F.col("body").isNull()).count() == 0


def test_dimension_and_fact_loads_append_their_deltas(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    stored = {n: read_table(spark, folder, n).count() for n in ("artist_members", "genre_members", "artist_facts")}

    members = artist_star.artist_dimension_load(spark, folder, f"{scratch}/a").count()
    assert ParquetStore(spark, f"{scratch}/a").read("dim_artist").count() == stored["artist_members"] + members

    genres = artist_star.genre_dimension_load(spark, folder, f"{scratch}/g").count()
    assert ParquetStore(spark, f"{scratch}/g").read("dim_genre").count() == stored["genre_members"] + genres

    facts = artist_star.artist_fact_load(spark, folder, f"{scratch}/f").count()
    store = ParquetStore(spark, f"{scratch}/f")
    assert store.read("fact").count() == stored["artist_facts"] + facts
    assert store.read("dim_genre").count() == stored["genre_members"] + genres


def test_ensure_star_tables_twice_changes_nothing(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    first = {r["table_name"]: (r["existed"], r["row_count"]) for r in artist_star.ensure_star_tables(spark, folder, scratch).collect()}
    second = {r["table_name"]: (r["existed"], r["row_count"]) for r in artist_star.ensure_star_tables(spark, folder, scratch).collect()}
    assert {t for t, (existed, _) in first.items() if not existed} == {"stage", "registry_artist", "registry_genre"}
    assert all(existed for existed, _ in second.values())
    assert {t: n for t, (_, n) in second.items()} == {t: n for t, (_, n) in first.items()}


def test_refresh_rerun_writes_identical_tables(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    store = ParquetStore(spark, scratch)
    artist_star.artist_star_refresh(spark, folder, scratch).collect()
    first = {n: sorted(map(tuple, store.read(n).collect()), key=str) for n in artist_star.WRITE_ORDER}
    artist_star.artist_star_refresh(spark, folder, scratch).collect()
    assert {n: sorted(map(tuple, store.read(n).collect()), key=str) for n in artist_star.WRITE_ORDER} == first


def test_extract_rerun_replaces_outputs_with_same_rows(spark, data_root, scratch):
    from setlist.plans import catalog_jobs

    folder = os.path.join(data_root, "odd")
    first = sorted(map(tuple, catalog_jobs.catalog_extract(spark, folder, scratch).collect()))
    tracks = sorted(map(str, catalog_jobs.read_entity_files(spark, scratch, "tracks").collect()))
    assert sorted(map(tuple, catalog_jobs.catalog_extract(spark, folder, scratch).collect())) == first
    assert sorted(map(str, catalog_jobs.read_entity_files(spark, scratch, "tracks").collect())) == tracks


def test_wide_catalog_files_take_little_room(spark, data_root, scratch):
    from setlist.plans import catalog_jobs

    rows = catalog_jobs.wide_catalog_write(spark, os.path.join(data_root, "sf0.001"), scratch)
    files = [path.removeprefix("file://") for path in rows.inputFiles()]
    text = rows.select(F.sum(F.length(F.concat_ws(",", *rows.columns)))).first()[0]
    assert sum(map(os.path.getsize, files)) < text / 2
