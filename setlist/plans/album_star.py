"""Album star schema: artist, genre and album dimensions and the album fact, loaded from
the artist-album extract.

The album's title alone identifies it, and a genre member is the whole genre string.
Stage rows whose year is not four digits are rejected with a reason. Loads append only
members and facts the store lacks, dimensions before the fact, so a rerun adds nothing.

The incremental load follows landing days: the stage of day D holds the extract rows
that first appear once the responses landed up to D are included. The store keeps the clean
artists and albums of earlier days, so a run reads only the responses of new days: new artists meet
all albums, and artists known before meet new albums only. A row's first day is the later of the
first days of its artist row and its album row, so any number of new days is loaded in one pass.
New keys continue after the stored maximum in order of (first day, natural key), which
equals loading the days one at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from setlist.operators import clean, joins, quality
from setlist.operators.flatten import album_hits, artist_hits
from setlist.operators.keys import dense_keys, max_key
from setlist.plans import catalog, catalog_jobs
from setlist.plans.catalog import CLEAN_CTES
from setlist.plans.extract import HITS_CTES
from setlist.session import materialize, work_folder
from setlist.sources.store import ParquetStore
from setlist.sources.tables import read_table

EXTRACT_COLUMNS = joins.ARTIST_COLUMNS + joins.ALBUM_COLUMNS
DAY = T.StructField("landing_day", T.DateType(), True)
_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields] + [DAY])


_EXTRACT_FIELDS = [
    ("artist_name", _S),
    ("artist_id", _S),
    ("artist_popularity", _I),
    ("genres", _S),
    ("album_name", _S),
    ("album_artist_name", _S),
    ("album_release_year", _S),
]
ALBUM_STAR_TABLES: dict[str, T.StructType] = {
    "stage": _schema(*_EXTRACT_FIELDS),
    "rejects": _schema(*_EXTRACT_FIELDS, ("reject_reason", _S)),
    "dim_artist": _schema(("artist_id", _S), ("artist_name", _S)),
    "dim_genre": _schema(("genre_id", _L), ("genres", _S)),
    "dim_album": _schema(("album_id", _L), ("album_name", _S)),
    "fact": _schema(
        ("artist_id", _S), ("popularity", _I), ("genre_id", _L), ("album_id", _L), ("release_year", _I)
    ),
}
FACT_COLUMNS = ["artist_id", "popularity", "genre_id", "album_id", "release_year"]


def _year_ok() -> F.Column:
    return F.coalesce(F.col("album_release_year").rlike("^[0-9]{4}$"), F.lit(False))


def _append_new_keys(
    store: ParquetStore, table: str, rows: DataFrame, natural: str, key: str
) -> None:
    """Append the natural keys ``table`` lacks, keyed after its maximum in order of
    (first day, natural key)."""
    dim = store.read(table)
    fresh = (
        rows.groupBy(natural)
        .agg(F.min("landing_day").alias("landing_day"))
        .join(dim.select(natural).distinct(), natural, "left_anti")
    )
    keyed = dense_keys(fresh, ["landing_day", natural], key, max_key(dim, key))
    store.append(table, keyed.select(key, natural, "landing_day"))


def key_lookup(dim: DataFrame, natural: str, key: str) -> DataFrame:
    """The smallest key of each natural key."""
    return dim.groupBy(natural).agg(F.min(key).alias(key))


def load_album_stage(store: ParquetStore, stage: DataFrame) -> DataFrame:
    """Apply extract rows (seven columns plus ``landing_day``); returns them as staged.

    The stage is replaced by these rows. Dimensions, fact and rejects only get what they lack, so a
    rerun changes nothing and a further batch adds exactly its new members, facts and rejects.
    Tables are created when missing and never emptied.
    """
    for name, schema in ALBUM_STAR_TABLES.items():
        store.create(name, schema)
    pending = materialize(stage.select(*EXTRACT_COLUMNS, "landing_day"))
    store.overwrite("stage", pending)
    rejected = pending.filter(~_year_ok()).select(
        *EXTRACT_COLUMNS, F.lit("release_year").alias("reject_reason"), "landing_day"
    )
    known_rejects = store.read("rejects").select(*EXTRACT_COLUMNS, "landing_day").distinct()
    repeated = [rejected[c].eqNullSafe(known_rejects[c]) for c in known_rejects.columns]
    store.append("rejects", rejected.join(known_rejects, repeated, "left_anti"))
    accepted = pending.filter(_year_ok())

    _append_new_keys(store, "dim_genre", accepted, "genres", "genre_id")
    _append_new_keys(
        store, "dim_album", accepted.select("album_name", "landing_day"), "album_name", "album_id"
    )
    known = store.read("dim_artist").select("artist_id").distinct()
    named = accepted.groupBy("artist_id", "landing_day").agg(F.max("artist_name").alias("artist_name"))
    first = named.groupBy("artist_id").agg(F.min(F.struct("landing_day", "artist_name")).alias("first"))
    new_artists = first.join(known, "artist_id", "left_anti").select("artist_id", "first.artist_name", "first.landing_day")
    store.append("dim_artist", new_artists)

    facts = (
        accepted.join(key_lookup(store.read("dim_genre"), "genres", "genre_id"), "genres")
        .join(key_lookup(store.read("dim_album"), "album_name", "album_id"), "album_name")
        .select(
            "artist_id",
            F.col("artist_popularity").alias("popularity"),
            "genre_id",
            "album_id",
            F.col("album_release_year").cast("int").alias("release_year"),
            "landing_day",
        )
        .groupBy(*FACT_COLUMNS)
        .agg(F.min("landing_day").alias("landing_day"))
    )
    stored = store.read("fact").select(*FACT_COLUMNS)
    condition = [facts[c].eqNullSafe(stored[c]) for c in FACT_COLUMNS]
    store.append("fact", facts.join(stored, condition, "left_anti"))
    return pending


def album_star_checks(store: ParquetStore) -> DataFrame:
    """Unique keys of the three dimensions and orphan keys of the fact, as violation counts
    ``(table_name, rule, column_name, violations)``."""
    tables = {n: store.read(n) for n in ("dim_artist", "dim_genre", "dim_album", "fact")}
    unique = quality.check_constraints(
        tables,
        {"dim_artist": ["artist_id"], "dim_genre": ["genre_id", "genres"], "dim_album": ["album_id", "album_name"]},
        {},
        {},
    )
    orphans = quality.check_foreign_keys(
        tables["fact"],
        {"artist_id": tables["dim_artist"], "genre_id": tables["dim_genre"], "album_id": tables["dim_album"]},
    )
    orphan_counts = orphans.groupBy("column_name").agg(F.sum("orphan_rows").alias("violations"))
    return unique.unionByName(
        orphan_counts.select(
            F.lit("fact").alias("table_name"), F.lit("foreign_key").alias("rule"), "column_name",
            F.col("violations").cast("long"),
        )
    )


def require_integrity(store: ParquetStore) -> None:
    """Write the album star checks to the store's ``checks`` table and fail the load when a
    dimension key repeats or a fact key has no member."""
    store.overwrite("checks", album_star_checks(store))
    failed = store.read("checks").filter(F.col("violations") > 0).collect()
    if failed:
        raise ValueError(f"album star integrity violated: {[tuple(r) for r in failed]}")


def clean_by_day(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean artists and clean albums with the landing day on which each first appears."""
    artists = clean.clean_artists(artist_hits(responses, landing_day=True), day="landing_day")
    albums = clean.clean_albums(album_hits(responses, landing_day=True), day="landing_day")
    return artists, albums


def pair_by_name(artists: DataFrame, albums: DataFrame) -> DataFrame:
    """Extract rows of artists and their albums, with the later of the two landing days."""
    a = artists.withColumnRenamed("landing_day", "_artist_day")
    b = albums.withColumnRenamed("landing_day", "_album_day")
    return a.join(b, a["artist_name"] == b["album_artist_name"], "inner").select(
        *EXTRACT_COLUMNS, F.greatest("_artist_day", "_album_day").alias("landing_day")
    )


def extract_by_first_day(responses: DataFrame) -> DataFrame:
    """Artist-album extract rows with the landing day on which each first appears."""
    return pair_by_name(*clean_by_day(responses))


CLEAN_TABLES = {
    "clean_artists": _schema(*_EXTRACT_FIELDS[:4]),
    "clean_albums": _schema(*_EXTRACT_FIELDS[4:]),
    "day_log": T.StructType([DAY]),
}


def load_landing_days(store: ParquetStore, responses: DataFrame) -> DataFrame:
    """Load the landing days that the store has not logged; returns the staged extract rows.

    Only responses of these days are read. The star is loaded before the clean rows are stored and the days logged,
    so a run that stopped is completed by the next one."""
    for name, schema in CLEAN_TABLES.items():
        store.create(name, schema)
    day = F.to_date("landed_at")
    days = responses.select(day.alias("landing_day")).distinct()
    new_days = sorted(r[0] for r in days.join(store.read("day_log"), "landing_day", "left_anti").collect())  # one per calendar day
    if not new_days:
        return load_album_stage(store, store.spark.createDataFrame([], _schema(*_EXTRACT_FIELDS)))
    first, last = (F.lit(d).cast("timestamp_ntz") for d in (new_days[0], new_days[-1]))
    landed = responses.where((F.col("landed_at") >= first) & (F.col("landed_at") < last + F.expr("interval 1 day")) & day.isin(new_days))
    known, fresh = [], []
    for name, rows in zip(("clean_artists", "clean_albums"), clean_by_day(landed)):
        stored = store.read(name)
        columns = [c for c in stored.columns if c != "landing_day"]
        known.append(stored)
        fresh.append(materialize(rows.join(stored.select(columns), columns, "left_anti").select(stored.columns)))
    staged = pair_by_name(fresh[0], known[1].unionByName(fresh[1])).unionByName(pair_by_name(known[0], fresh[1]))
    pending = load_album_stage(store, staged)
    store.append("clean_artists", fresh[0])
    store.append("clean_albums", fresh[1])
    store.append("day_log", store.spark.createDataFrame([(d,) for d in new_days], CLEAN_TABLES["day_log"]))
    return pending


# ---------------------------------------------------------------- jobs over a data folder


def _extract_stage(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """The extract written by the extract job, read back as the album stage."""
    return catalog_jobs.write_artist_album_extract(spark, folder, f"{root}/extract")


def album_star_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stage the extract and load the album star into an empty store; row counts per table."""
    root = root or work_folder(spark, "album-star")
    stage = _extract_stage(spark, folder, root).withColumn("landing_day", F.lit(None).cast("date"))
    store = ParquetStore(spark, f"{root}/store")
    load_album_stage(store, stage)
    require_integrity(store)
    names = ["stage", "rejects", "dim_artist", "dim_genre", "dim_album", "fact"]
    parts = [
        store.read(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def album_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    """Album members of the extract rows with a four-digit year: one per distinct title, ids 1, 2, ...
    by title, the same members and keys as those of the album fact."""
    extract = catalog_jobs.artist_album_extract_rows(spark, folder).filter(_year_ok())
    titles = extract.select("album_name").distinct()
    return dense_keys(titles, ["album_name"], "album_id").select("album_id", "album_name")


def album_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Album facts of the extract rows with a four-digit year, dimensions built from them."""
    kept = materialize(catalog_jobs.artist_album_extract_rows(spark, folder).filter(_year_ok()))  # bodies are parsed once
    genres = dense_keys(kept.select("genres").distinct(), ["genres"], "genre_id")
    albums = dense_keys(kept.select("album_name").distinct(), ["album_name"], "album_id")
    return (
        kept.join(genres, "genres")
        .join(albums, "album_name")
        .select(
            "artist_id",
            F.col("artist_popularity").alias("popularity"),
            "genre_id",
            "album_id",
            F.col("album_release_year").cast("int").alias("release_year"),
        )
        .distinct()
    )


def album_star_increment(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the album star landing day by landing day into an empty store; every appended
    fact with its landing day."""
    store = ParquetStore(spark, root or work_folder(spark, "album-star-increment"))
    load_landing_days(store, read_table(spark, folder, "search_responses"))
    require_integrity(store)
    return store.read("fact").select(*FACT_COLUMNS, "landing_day")


def genre_release_report(spark: SparkSession, folder: str) -> DataFrame:
    """Artists, albums and mean artist popularity for each single genre and release year. An artist
    counts once in a group, with its greatest popularity; equal titles of two artists are two albums."""
    genre = F.explode(F.array_distinct(F.array_remove(F.split("genres", ", "), "")))
    rows = catalog.artist_album_extract(spark, folder).where(F.col("album_release_year").rlike(r"\A[0-9]{4}\z"))
    albums = (
        rows.select(genre.alias("genre"), F.col("album_release_year").cast("int").alias("release_year"), "artist_id", "album_name", "artist_popularity")
        .groupBy("genre", "release_year", "artist_id", "album_name").agg(F.max("artist_popularity").alias("popularity"))
    )
    artists = albums.groupBy("genre", "release_year", "artist_id").agg(F.count(F.lit(1)).alias("albums"), F.max("popularity").alias("popularity"))
    return artists.groupBy("genre", "release_year").agg(
        F.count(F.lit(1)).alias("artists"), F.sum("albums").alias("albums"), F.avg("popularity").alias("avg_popularity")
    )


# ---------------------------------------------------------------- results stated in SQL
# DuckDB SQL stating what the queries above return (tables registered as views).


EXTRACT_CTES = f"""{CLEAN_CTES},
extract AS (
    SELECT a.*, b.* FROM clean_artists a JOIN clean_albums b ON a.artist_name = b.album_artist_name
),
accepted AS (SELECT * FROM extract WHERE regexp_full_match(album_release_year, '[0-9]{{4}}'))"""

ALBUM_STAR_LOAD_SQL = f"""WITH {EXTRACT_CTES}
SELECT 'stage' AS table_name, count(*) AS row_count FROM extract
UNION ALL SELECT 'rejects', count(*) FROM extract WHERE NOT regexp_full_match(album_release_year, '[0-9]{{4}}')
UNION ALL SELECT 'dim_artist', count(DISTINCT artist_id) FROM accepted
UNION ALL SELECT 'dim_genre', count(DISTINCT genres) FROM accepted
UNION ALL SELECT 'dim_album', count(DISTINCT album_name) FROM accepted
UNION ALL SELECT 'fact', count(*) FROM (
    SELECT DISTINCT artist_id, artist_popularity, genres, album_name, album_release_year FROM accepted)"""

ALBUM_DIMENSION_LOAD_SQL = f"""WITH {EXTRACT_CTES}
SELECT CAST(row_number() OVER (ORDER BY album_name) AS BIGINT) AS album_id, album_name
FROM (SELECT DISTINCT album_name FROM accepted)"""

ALBUM_FACT_LOAD_SQL = f"""WITH {EXTRACT_CTES},
genre_keys AS (SELECT genres, row_number() OVER (ORDER BY genres) AS genre_id FROM (SELECT DISTINCT genres FROM accepted)),
album_keys AS (SELECT album_name, row_number() OVER (ORDER BY album_name) AS album_id
               FROM (SELECT DISTINCT album_name FROM accepted))
SELECT DISTINCT artist_id, artist_popularity AS popularity, CAST(genre_id AS BIGINT) AS genre_id,
       CAST(album_id AS BIGINT) AS album_id, CAST(album_release_year AS INTEGER) AS release_year
FROM accepted JOIN genre_keys USING (genres) JOIN album_keys USING (album_name)"""

# Each extract row counts from the later of the first landing days of its artist row and its
# album row; keys continue in order of (first day, natural key).
ALBUM_STAR_INCREMENT_SQL = f"""WITH {HITS_CTES},
artists_by_day AS (
    SELECT artist_name, id AS artist_id, popularity AS artist_popularity, genres, min(landing_day) AS day
    FROM artist_hits
    WHERE coalesce(artist_name, '') <> '' AND coalesce(id, '') <> '' AND coalesce(genres, '') <> ''
      AND popularity IS NOT NULL
    GROUP BY ALL
),
albums_by_day AS (
    SELECT album_name, artist_name AS album_artist_name, substr(release_date, 1, 4) AS album_release_year,
           min(landing_day) AS day
    FROM album_hits
    WHERE coalesce(album_name, '') <> '' AND coalesce(artist_name, '') <> '' AND coalesce(release_date, '') <> ''
    GROUP BY ALL
),
accepted AS (
    SELECT a.artist_id, a.artist_popularity, a.genres, b.album_name, b.album_release_year,
           greatest(a.day, b.day) AS day
    FROM artists_by_day a JOIN albums_by_day b ON a.artist_name = b.album_artist_name
    WHERE regexp_full_match(b.album_release_year, '[0-9]{{4}}')
),
genre_keys AS (
    SELECT genres, row_number() OVER (ORDER BY first_day, genres) AS genre_id
    FROM (SELECT genres, min(day) AS first_day FROM accepted GROUP BY genres)
),
album_keys AS (
    SELECT album_name, row_number() OVER (ORDER BY first_day, album_name) AS album_id
    FROM (SELECT album_name, min(day) AS first_day FROM accepted GROUP BY album_name)
)
SELECT artist_id, artist_popularity AS popularity, CAST(genre_id AS BIGINT) AS genre_id,
       CAST(album_id AS BIGINT) AS album_id, CAST(album_release_year AS INTEGER) AS release_year,
       min(day) AS landing_day
FROM accepted JOIN genre_keys USING (genres) JOIN album_keys USING (album_name)
GROUP BY ALL"""

GENRE_RELEASE_REPORT_SQL = f"""WITH {EXTRACT_CTES},
by_genre AS (SELECT DISTINCT unnest(string_split(genres, ', ')) AS genre, CAST(album_release_year AS INTEGER) AS release_year,
                    artist_id, album_name, artist_popularity FROM accepted),
popular AS (SELECT genre, release_year, avg(popularity) AS avg_popularity
            FROM (SELECT genre, release_year, artist_id, max(artist_popularity) AS popularity FROM by_genre GROUP BY ALL)
            GROUP BY ALL)
SELECT genre, release_year, count(DISTINCT artist_id) AS artists, count(DISTINCT (artist_id, album_name)) AS albums,
       any_value(avg_popularity) AS avg_popularity
FROM by_genre JOIN popular USING (genre, release_year) WHERE genre <> '' GROUP BY genre, release_year"""
