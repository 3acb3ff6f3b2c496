"""Artist star schema: stage, artist and genre dimensions, key registries and the fact.

Three ways to load it:

- :func:`build_star` builds it in memory from empty dimensions;
- :func:`refresh_star` rebuilds and overwrites all six stored tables;
- :func:`load_export_batches` applies export batches onto a stored star, insert-only or
  replacing the members and facts of every artist a batch carries (type 1).

The incremental load is set-based: any number of pending batches is applied in one pass
whose result equals applying them one at a time in ascending order. A new genre string is
keyed at the first batch that carries it, in order of (batch, string); an artist without
facts takes the facts of its first batch (insert-only) or of its last batch (replace).
Deltas are always computed against the table they are appended to, dimensions are written
before facts, and a batch is logged last, so rerunning a loaded batch adds nothing and a run
stopped between writes completes on rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from setlist.operators import star
from setlist.operators.keys import dense_keys, max_key
from setlist.schemas import ARTIST_STAR_TABLES
from setlist.session import materialize, work_folder
from setlist.sources.store import ParquetStore
from setlist.sources.tables import read_table

BATCH = T.StructField("export_batch", T.IntegerType(), True)
LOADED = T.StructField("loaded_at", T.TimestampNTZType(), True)

# Tables of a store that is loaded incrementally; each row records when and from which
# export batch it was loaded (null for rows that predate the incremental loads).
INCREMENTAL_TABLES: dict[str, T.StructType] = {
    "dim_genre": T.StructType(list(ARTIST_STAR_TABLES["dim_genre"].fields) + [LOADED, BATCH]),
    "dim_artist": T.StructType(list(ARTIST_STAR_TABLES["dim_artist"].fields) + [LOADED, BATCH]),
    "fact": T.StructType(list(ARTIST_STAR_TABLES["fact"].fields) + [LOADED, BATCH]),
    "registry_artist": T.StructType([T.StructField("artist_id", T.StringType(), True), BATCH]),
    "batch_log": T.StructType([BATCH, LOADED]),
}


def exports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "artist_exports")


def staged_exports(spark: SparkSession, folder: str, *more: str) -> DataFrame:
    return star.stage_exports(exports(spark, folder), *more)


# ---------------------------------------------------------------- build and refresh


def build_star(stage: DataFrame) -> dict[str, DataFrame]:
    """The artist star from empty dimensions: ``dim_artist``, ``dim_genre`` (ids 1, 2, ...
    in code-point order of the strings), registries and ``fact``."""
    dim_genre = star.genre_members(stage)
    dim_artist = star.artist_members(stage)
    return {
        "stage": stage.select("artist_name", "artist_id", "popularity", "genres"),
        "dim_artist": dim_artist,
        "dim_genre": dim_genre,
        "registry_artist": dim_artist.select("artist_id").distinct(),
        "registry_genre": dim_genre.select("genre_id").distinct().orderBy("genre_id"),
        "fact": star.artist_facts(stage, dim_genre),
    }


# Dimensions and registries are written before the fact that refers to them.
WRITE_ORDER = ["stage", "dim_artist", "dim_genre", "registry_artist", "registry_genre", "fact"]


def table_counts(store: ParquetStore, names: list[str]) -> DataFrame:
    """``(table_name, row_count)`` of stored tables, counted from the written files."""
    parts = [
        store.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in names
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def refresh_star(stage: DataFrame, store: ParquetStore) -> DataFrame:
    """Rebuild the star and overwrite its six tables; returns the written row counts.

    Registries and the fact are derived from the dimensions as written, so every key in
    them has its member; no table is computed from the table it replaces."""
    tables = build_star(stage)
    store.overwrite("stage", tables["stage"])
    store.overwrite("dim_artist", tables["dim_artist"])
    store.overwrite("dim_genre", tables["dim_genre"])
    store.overwrite("registry_artist", store.read("dim_artist").select("artist_id").distinct())
    store.overwrite("registry_genre", store.read("dim_genre").select("genre_id").distinct().orderBy("genre_id"))
    store.overwrite("fact", star.artist_facts(stage, store.read("dim_genre")))
    return table_counts(store, WRITE_ORDER)


def write_star_parquet(stage: DataFrame, store: ParquetStore) -> DataFrame:
    """Store ``dim_artist``, ``dim_genre`` and ``fact`` as Parquet, replacing earlier copies,
    and return the fact read back from its written table."""
    tables = build_star(stage)
    store.overwrite("dim_artist", tables["dim_artist"])
    store.overwrite("dim_genre", tables["dim_genre"])
    store.overwrite("fact", star.artist_facts(stage, store.read("dim_genre")))
    return store.read("fact")


def ensure_tables(store: ParquetStore, schemas: dict[str, T.StructType]) -> DataFrame:
    """Create each missing table empty with its schema; existing tables are left as they
    are. Returns ``(table_name, existed, row_count)`` after the run."""
    existed = {name: store.create(name, schema) for name, schema in schemas.items()}
    parts = [
        store.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(existed[name]).alias("existed"), "row_count"
        )
        for name in schemas
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------- incremental loads


def seed_store(
    store: ParquetStore,
    genre_members: DataFrame,
    artist_members: DataFrame,
    artist_facts: DataFrame,
) -> None:
    """Write a stored star (as left by earlier loads) into ``store`` as its starting state."""
    no_batch = F.lit(None).cast("int").alias("export_batch")
    store.overwrite("dim_genre", genre_members.select("genre_id", "genres", "loaded_at", no_batch))
    store.overwrite("dim_artist", artist_members.select("artist_id", "artist_name", "loaded_at", no_batch))
    store.overwrite(
        "fact", artist_facts.select("artist_id", "popularity", "genre_id", "loaded_at", no_batch)
    )
    store.overwrite("registry_artist", artist_members.select("artist_id", no_batch).distinct())
    store.create("batch_log", INCREMENTAL_TABLES["batch_log"])


def pending_batches(store: ParquetStore, stage: DataFrame) -> DataFrame:
    """Staged rows of the batches the store has not logged as loaded, computed once."""
    loaded = store.read_or_empty("batch_log", INCREMENTAL_TABLES["batch_log"]).select("export_batch")
    return materialize(stage.join(loaded.distinct(), "export_batch", "left_anti"))


def append_new_genres(store: ParquetStore, pending: DataFrame) -> None:
    """Append genre strings the dimension lacks, keyed after the current maximum in order of
    (first batch carrying the string, string)."""
    dim_genre = store.read("dim_genre")
    strings = (
        pending.groupBy("genres")
        .agg(F.min("export_batch").alias("export_batch"))
        .join(dim_genre.select("genres").distinct(), "genres", "left_anti")
    )
    base = max_key(dim_genre, "genre_id")
    keyed = dense_keys(strings, ["export_batch", "genres"], "genre_id", base)
    store.append(
        "dim_genre", keyed.select("genre_id", "genres", F.localtimestamp().alias("loaded_at"), "export_batch")
    )


def _members_with_batch(rows: DataFrame) -> DataFrame:
    return rows.groupBy("artist_id").agg(
        F.max("artist_name").alias("artist_name"), F.max("export_batch").alias("export_batch")
    )


def _facts_with_batch(rows: DataFrame, genre_members: DataFrame) -> DataFrame:
    keys = star.genre_key_lookup(genre_members)
    return (
        rows.select("artist_id", "popularity", "genres", "export_batch")
        .distinct()
        .join(keys, "genres", "inner")
        .select(
            "artist_id",
            "popularity",
            "genre_id",
            F.localtimestamp().alias("loaded_at"),
            "export_batch",
        )
    )


def load_export_batches(store: ParquetStore, stage: DataFrame, on_change: str = "ignore") -> DataFrame:
    """Apply the staged export batches the store has not loaded yet, in ascending order.

    ``on_change='ignore'`` is insert-only: unseen artists become members named by their
    greatest name in their first batch, and artists without facts get the distinct facts of
    their first batch. ``on_change='replace'`` replaces the member and all facts of every
    artist a batch carries by those of its last batch. Genre strings are only ever added.
    Returns the staged rows that were applied.
    """
    if on_change not in ("ignore", "replace"):
        raise ValueError("on_change must be 'ignore' or 'replace'")
    pending = pending_batches(store, stage)
    if pending.isEmpty():
        return pending

    append_new_genres(store, pending)

    if on_change == "ignore":
        members = store.read("dim_artist").select("artist_id").distinct()
        first_rows = star.first_batch_rows(pending)
        new_members = _members_with_batch(first_rows.join(members, "artist_id", "left_anti"))
        # A delta that is only appended needs no checkpoint: the appended files appear at
        # job commit, after every task of the same job has read the table.
        store.append(
            "dim_artist",
            new_members.select("artist_id", "artist_name", F.localtimestamp().alias("loaded_at"), "export_batch"),
        )
        with_facts = store.read("fact").select("artist_id").distinct()
        facts = _facts_with_batch(
            first_rows.join(with_facts, "artist_id", "left_anti"), store.read("dim_genre")
        )
        store.append("fact", facts)
    else:
        last_rows = star.latest_batch_rows(pending)
        incoming = _members_with_batch(last_rows).select(
            "artist_id", "artist_name", F.localtimestamp().alias("loaded_at"), "export_batch"
        )
        kept = star.delete_members(store.read("dim_artist"), incoming)
        store.replace("dim_artist", kept.unionByName(incoming))
        facts = _facts_with_batch(last_rows, store.read("dim_genre"))
        kept_facts = star.delete_members(store.read("fact"), incoming)
        store.replace("fact", kept_facts.unionByName(facts))

    delta = star.registry_delta(pending, store.read("registry_artist"))
    store.append("registry_artist", delta)
    store.append(
        "batch_log",
        pending.select("export_batch").distinct().select(
            "export_batch", F.localtimestamp().alias("loaded_at")
        ),
    )
    return pending


def seeded_store(spark: SparkSession, folder: str, root: str | None = None) -> ParquetStore:
    """A store under ``root`` (a fresh work folder by default) seeded with the stored star
    tables ``genre_members``, ``artist_members`` and ``artist_facts`` of ``folder``."""
    store = ParquetStore(spark, root or work_folder(spark, "artist-star"))
    seed_store(
        store,
        read_table(spark, folder, "genre_members"),
        read_table(spark, folder, "artist_members"),
        read_table(spark, folder, "artist_facts"),
    )
    return store


# ---------------------------------------------------------------- jobs over a data folder


def artist_star_build(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged artist's popularity and genre key, from empty dimensions."""
    return build_star(staged_exports(spark, folder))["fact"]


def artist_star_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Overwrite the six star tables under ``root`` and report their row counts."""
    store = ParquetStore(spark, root or work_folder(spark, "artist-star-refresh"))
    return refresh_star(staged_exports(spark, folder), store)


def star_parquet_write(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the star as Parquet tables under ``root`` and read the fact back."""
    store = ParquetStore(spark, root or work_folder(spark, "artist-star-parquet"))
    return write_star_parquet(staged_exports(spark, folder), store)


def ensure_star_tables(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Create the star tables missing from a store holding the stored dimensions and fact."""
    store = ParquetStore(spark, root or work_folder(spark, "artist-star-ensure"))
    if not store.exists("dim_genre"):
        store.overwrite("dim_genre", read_table(spark, folder, "genre_members"))
        store.overwrite("dim_artist", read_table(spark, folder, "artist_members"))
        store.overwrite("fact", read_table(spark, folder, "artist_facts"))
    return ensure_tables(store, ARTIST_STAR_TABLES)


def artist_star_increment(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load all export batches insert-only onto the stored star; the appended facts."""
    store = seeded_store(spark, folder, root)
    load_export_batches(store, staged_exports(spark, folder), on_change="ignore")
    return store.read("fact").filter(F.col("export_batch").isNotNull()).select(
        "artist_id", "popularity", "genre_id", "export_batch"
    )


def artist_star_replace(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load all export batches with type 1 replacement; the fact table afterwards."""
    store = seeded_store(spark, folder, root)
    load_export_batches(store, staged_exports(spark, folder), on_change="replace")
    return store.read("fact").select("artist_id", "popularity", "genre_id")


def artist_stage_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Bulk-load the exports into a typed stage and a rejects table; every row with its
    ``reject_reason`` (null when accepted), read back from the two written tables."""
    store = ParquetStore(spark, root or work_folder(spark, "artist-stage"))
    typed = star.typed_stage(exports(spark, folder))
    store.overwrite("stage", typed.filter(F.col("reject_reason").isNull()))
    store.overwrite("rejects", typed.filter(F.col("reject_reason").isNotNull()))
    return store.read("stage").unionByName(store.read("rejects"))


def _with_load_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"loaded_at": F.localtimestamp(), "export_batch": F.lit(None).cast("int")}
    )


def artist_dimension_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Artist members to add (staged ids not yet stored, one member each), appended to a
    store seeded with the stored star; returns the appended members."""
    store = seeded_store(spark, folder, root)
    new = materialize(star.new_artist_members(staged_exports(spark, folder), store.read("dim_artist")))
    store.append("dim_artist", _with_load_columns(new).select(*INCREMENTAL_TABLES["dim_artist"].fieldNames()))
    return new


def genre_dimension_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Genre members to add, keyed after the stored maximum, appended to a store seeded with
    the stored star; returns the appended members."""
    store = seeded_store(spark, folder, root)
    stored = store.read("dim_genre")
    new = materialize(star.new_genre_members(staged_exports(spark, folder), stored, max_key(stored, "genre_id")))
    store.append("dim_genre", _with_load_columns(new).select(*INCREMENTAL_TABLES["dim_genre"].fieldNames()))
    return new


def artist_fact_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Fact rows to add for staged artists without stored facts, the whole exports taken as
    one batch: new genre members are appended first, then the facts, with genres looked up
    among stored and new members. Returns the appended facts."""
    store = seeded_store(spark, folder, root)
    stage = staged_exports(spark, folder)
    stored = store.read("dim_genre")
    new_genres = materialize(star.new_genre_members(stage, stored, max_key(stored, "genre_id")))
    store.append("dim_genre", _with_load_columns(new_genres).select(*INCREMENTAL_TABLES["dim_genre"].fieldNames()))
    facts = materialize(star.new_artist_facts(stage, store.read("dim_genre"), store.read("fact")))
    store.append("fact", _with_load_columns(facts).select(*INCREMENTAL_TABLES["fact"].fieldNames()))
    return facts


def registry_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, the ids neither the stored registry nor an earlier batch has seen."""
    return star.registry_delta(staged_exports(spark, folder), read_table(spark, folder, "artist_members"))


def dimension_delete(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stored members minus those whose id the staged exports carry, written as a complete
    new copy of the dimension before it replaces the stored one."""
    store = ParquetStore(spark, root or work_folder(spark, "artist-dim-delete"))
    store.overwrite("dim_artist", read_table(spark, folder, "artist_members"))
    keys = staged_exports(spark, folder).select("artist_id")
    store.replace("dim_artist", star.delete_members(store.read("dim_artist"), keys))
    return store.read("dim_artist").select("artist_id", "artist_name", "loaded_at")


def dimension_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Type 1 update of the stored artist members by the latest staged version of each
    artist, written as a complete new copy before it replaces the stored dimension."""
    store = ParquetStore(spark, root or work_folder(spark, "artist-dim-upsert"))
    store.overwrite("dim_artist", read_table(spark, folder, "artist_members").select("artist_id", "artist_name"))
    incoming = star.incoming_members(staged_exports(spark, folder))
    store.replace("dim_artist", star.upsert_members(store.read("dim_artist"), incoming))
    return store.read("dim_artist")


def changed_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Stored artists whose latest export shows another name or popularity."""
    return star.changed_artists(
        staged_exports(spark, folder),
        read_table(spark, folder, "artist_members"),
        read_table(spark, folder, "artist_facts"),
    )


# ---------------------------------------------------------------- results stated in SQL
# DuckDB SQL stating what the queries above return (tables registered as views).

STAGE_CTE = r"""stage AS (
    SELECT export_batch, row_no, artist_name, id AS artist_id,
           CAST(regexp_extract(popularity, '^\s*([0-9]{1,3})\s*$', 1) AS INTEGER) AS popularity, genres
    FROM artist_exports
    WHERE coalesce(artist_name, '') <> '' AND coalesce(id, '') <> '' AND coalesce(genres, '') <> ''
      AND regexp_matches(coalesce(popularity, ''), '^\s*[0-9]{1,3}\s*$')
)"""

BUILD_CTES = f"""{STAGE_CTE},
built_genres AS (
    SELECT CAST(row_number() OVER (ORDER BY genres) AS BIGINT) AS genre_id, genres
    FROM (SELECT DISTINCT genres FROM stage)
),
built_facts AS (
    SELECT DISTINCT s.artist_id, s.popularity, g.genre_id FROM stage s JOIN built_genres g USING (genres)
)"""

ARTIST_STAR_BUILD_SQL = f"WITH {BUILD_CTES}\nSELECT * FROM built_facts"

ARTIST_STAR_REFRESH_SQL = f"""WITH {BUILD_CTES}
SELECT 'stage' AS table_name, count(*) AS row_count FROM stage
UNION ALL SELECT 'dim_artist', count(DISTINCT artist_id) FROM stage
UNION ALL SELECT 'dim_genre', count(*) FROM built_genres
UNION ALL SELECT 'registry_artist', count(DISTINCT artist_id) FROM stage
UNION ALL SELECT 'registry_genre', count(*) FROM built_genres
UNION ALL SELECT 'fact', count(*) FROM built_facts"""

ENSURE_STAR_TABLES_SQL = """SELECT 'stage' AS table_name, false AS existed, CAST(0 AS BIGINT) AS row_count
UNION ALL SELECT 'dim_artist', true, count(*) FROM artist_members
UNION ALL SELECT 'dim_genre', true, count(*) FROM genre_members
UNION ALL SELECT 'registry_artist', false, 0
UNION ALL SELECT 'registry_genre', false, 0
UNION ALL SELECT 'fact', true, count(*) FROM artist_facts"""

ARTIST_STAGE_LOAD_SQL = r"""SELECT export_batch, row_no, artist_name, id AS artist_id,
       CAST(nullif(regexp_extract(popularity, '^\s*([0-9]{1,3})\s*$', 1), '') AS INTEGER) AS popularity,
       genres,
       CASE WHEN popularity IS NOT NULL AND NOT regexp_matches(popularity, '^\s*$')
                 AND NOT regexp_matches(popularity, '^\s*[0-9]{1,3}\s*$') THEN 'popularity'
            WHEN length(artist_name) > 255 OR length(id) > 255 OR length(genres) > 255 THEN 'too_long'
       END AS reject_reason
FROM artist_exports"""

STORED_KEYS_CTES = f"""{STAGE_CTE},
stored_artists AS (SELECT DISTINCT artist_id FROM artist_members WHERE artist_id IS NOT NULL),
new_genre_strings AS (
    SELECT genres, min(export_batch) AS first_batch FROM stage
    WHERE genres NOT IN (SELECT genres FROM genre_members WHERE genres IS NOT NULL)
    GROUP BY genres
)"""

ARTIST_DIMENSION_LOAD_SQL = f"""WITH {STORED_KEYS_CTES}
SELECT artist_id, max(artist_name) AS artist_name FROM stage
WHERE artist_id NOT IN (SELECT artist_id FROM stored_artists)
GROUP BY artist_id"""

NEW_GENRES_SELECT = """SELECT CAST((SELECT coalesce(max(genre_id), 0) FROM genre_members)
            + row_number() OVER (ORDER BY genres) AS BIGINT) AS genre_id, genres
FROM new_genre_strings"""

GENRE_DIMENSION_LOAD_SQL = f"WITH {STORED_KEYS_CTES}\n{NEW_GENRES_SELECT}"

ARTIST_FACT_LOAD_SQL = f"""WITH {STORED_KEYS_CTES},
new_genres AS ({NEW_GENRES_SELECT}),
genre_keys AS (
    SELECT genres, min(genre_id) AS genre_id
    FROM (SELECT genre_id, genres FROM genre_members UNION ALL SELECT genre_id, genres FROM new_genres)
    GROUP BY genres
)
SELECT DISTINCT s.artist_id, s.popularity, k.genre_id
FROM stage s JOIN genre_keys k USING (genres)
WHERE s.artist_id NOT IN (SELECT artist_id FROM artist_facts)"""

REGISTRY_DELTA_SQL = f"""WITH {STORED_KEYS_CTES}
SELECT artist_id, min(export_batch) AS export_batch FROM stage
WHERE artist_id NOT IN (SELECT artist_id FROM stored_artists)
GROUP BY artist_id"""

DIMENSION_DELETE_SQL = f"""WITH {STAGE_CTE}
SELECT artist_id, artist_name, loaded_at FROM artist_members
WHERE artist_id NOT IN (SELECT artist_id FROM stage)"""

LATEST_CTES = f"""{STAGE_CTE},
last_batch AS (SELECT artist_id, max(export_batch) AS export_batch FROM stage GROUP BY artist_id),
latest_rows AS (SELECT s.* FROM stage s JOIN last_batch l USING (artist_id, export_batch))"""

DIMENSION_UPSERT_SQL = f"""WITH {LATEST_CTES},
incoming AS (SELECT artist_id, max(artist_name) AS artist_name FROM latest_rows GROUP BY artist_id)
SELECT artist_id, artist_name FROM artist_members WHERE artist_id NOT IN (SELECT artist_id FROM incoming)
UNION ALL SELECT artist_id, artist_name FROM incoming"""

CHANGED_ARTISTS_SQL = f"""WITH {LATEST_CTES},
latest AS (
    SELECT artist_id, max(artist_name) AS new_name, max(popularity) AS new_popularity
    FROM latest_rows GROUP BY artist_id
),
names AS (SELECT artist_id, max(artist_name) AS stored_name FROM artist_members GROUP BY artist_id),
pops AS (SELECT artist_id, max(popularity) AS stored_popularity FROM artist_facts GROUP BY artist_id)
SELECT l.artist_id, n.stored_name, l.new_name, p.stored_popularity, l.new_popularity
FROM latest l JOIN names n USING (artist_id) LEFT JOIN pops p USING (artist_id)
WHERE l.new_name IS DISTINCT FROM n.stored_name OR l.new_popularity IS DISTINCT FROM p.stored_popularity"""

# Batches applied in ascending order: a new genre string is keyed at the first batch that
# carries it, in order of (batch, string), after the stored maximum.
INCREMENT_CTES = f"""{STORED_KEYS_CTES},
new_genres AS (
    SELECT CAST((SELECT coalesce(max(genre_id), 0) FROM genre_members)
                + row_number() OVER (ORDER BY first_batch, genres) AS BIGINT) AS genre_id, genres
    FROM new_genre_strings
),
genre_keys AS (
    SELECT genres, min(genre_id) AS genre_id
    FROM (SELECT genre_id, genres FROM genre_members UNION ALL SELECT genre_id, genres FROM new_genres)
    GROUP BY genres
)"""

ARTIST_STAR_INCREMENT_SQL = f"""WITH {INCREMENT_CTES},
first_batch AS (SELECT artist_id, min(export_batch) AS export_batch FROM stage GROUP BY artist_id),
first_rows AS (SELECT s.* FROM stage s JOIN first_batch f USING (artist_id, export_batch))
SELECT DISTINCT r.artist_id, r.popularity, k.genre_id, r.export_batch
FROM first_rows r JOIN genre_keys k USING (genres)
WHERE r.artist_id NOT IN (SELECT artist_id FROM artist_facts)"""

ARTIST_STAR_REPLACE_SQL = f"""WITH {INCREMENT_CTES},
last_batch AS (SELECT artist_id, max(export_batch) AS export_batch FROM stage GROUP BY artist_id),
last_rows AS (SELECT s.* FROM stage s JOIN last_batch l USING (artist_id, export_batch))
SELECT artist_id, popularity, genre_id FROM artist_facts WHERE artist_id NOT IN (SELECT artist_id FROM stage)
UNION ALL
SELECT DISTINCT r.artist_id, r.popularity, k.genre_id FROM last_rows r JOIN genre_keys k USING (genres)"""
