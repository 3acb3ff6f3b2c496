"""Star-schema operators over staged artist rows: dimensions, facts, registries, changes.

Members are keyed by natural key (artist id, genre string, album title), one member per
key. Wherever a grouping could meet a hot key (one artist can fill a large share of the
exports), rows are first reduced to distinct values, which Spark does map-side before the
shuffle, so a hot key reaches the reducer as a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlist.functions import filled, popularity_from_text
from setlist.operators.keys import dense_keys

STAGE_COLUMNS = ["export_batch", "row_no", "artist_name", "artist_id", "popularity", "genres"]


def stage_exports(exports: DataFrame, *more: str) -> DataFrame:
    """Export rows usable by the star: name, id and genres present and non-empty, and a
    popularity that is one to three digits once trimmed. Repeats are kept.

    Columns: ``export_batch, row_no, artist_name, artist_id, popularity, genres`` and ``more`` of the exports'.
    """
    popularity = popularity_from_text("popularity")
    return exports.filter(
        filled("artist_name") & filled("id") & filled("genres") & popularity.isNotNull()
    ).select(
        "export_batch",
        "row_no",
        "artist_name",
        F.col("id").alias("artist_id"),
        popularity.alias("popularity"),
        "genres",
        *more,
    )


def typed_stage(exports: DataFrame, max_length: int = 255) -> DataFrame:
    """Every export row typed for the stage table, with ``reject_reason``:

    - 'popularity' when the trimmed text is neither empty nor one to three digits;
    - else 'too_long' when name, id or genres exceed ``max_length`` characters;
    - else null (accepted; an empty or null popularity is accepted as null).
    """
    text = F.col("popularity")
    popularity = popularity_from_text(text)
    blank = text.isNull() | (F.regexp_replace(text, r"(?U)^\s+|\s+$", "") == "")
    too_long = F.lit(False)
    for c in ["artist_name", "id", "genres"]:
        too_long = too_long | F.coalesce(F.length(c) > max_length, F.lit(False))
    reason = (
        F.when(popularity.isNull() & ~blank, F.lit("popularity"))
        .when(too_long, F.lit("too_long"))
    )
    return exports.select(
        "export_batch",
        "row_no",
        "artist_name",
        F.col("id").alias("artist_id"),
        popularity.alias("popularity"),
        "genres",
        reason.alias("reject_reason"),
    )


def artist_members(stage: DataFrame) -> DataFrame:
    """One member per artist id, named by its greatest name (code-point order)."""
    return stage.groupBy("artist_id").agg(F.max("artist_name").alias("artist_name"))


def genre_members(stage: DataFrame, base: int = 0) -> DataFrame:
    """One member per distinct genre string; ids base + 1, 2, ... in code-point order."""
    strings = stage.select("genres").distinct()
    return dense_keys(strings, ["genres"], "genre_id", base).select("genre_id", "genres")


def genre_key_lookup(members: DataFrame) -> DataFrame:
    """Key of each genre string: the smallest id when a string is stored twice."""
    return members.groupBy("genres").agg(F.min("genre_id").alias("genre_id"))


def artist_facts(stage: DataFrame, genre_keys: DataFrame) -> DataFrame:
    """Distinct ``(artist_id, popularity, genre_id)`` of the staged rows."""
    distinct_rows = stage.select("artist_id", "popularity", "genres").distinct()
    return (
        distinct_rows.join(genre_key_lookup(genre_keys), "genres", "inner")
        .select("artist_id", "popularity", "genre_id")
        .distinct()
    )


def new_artist_members(stage: DataFrame, stored: DataFrame) -> DataFrame:
    """Staged ids with no stored member, one member each named by its greatest name."""
    return artist_members(stage).join(stored.select("artist_id").distinct(), "artist_id", "left_anti")


def new_genre_members(stage: DataFrame, stored: DataFrame, base: int) -> DataFrame:
    """Staged genre strings not stored (exact comparison), keyed base + 1, 2, ... in
    code-point order of the strings."""
    strings = stage.select("genres").distinct().join(
        stored.select("genres").distinct(), "genres", "left_anti"
    )
    return dense_keys(strings, ["genres"], "genre_id", base).select("genre_id", "genres")


def new_artist_facts(stage: DataFrame, genre_keys: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """Fact rows of staged ids that have no stored fact yet."""
    with_facts = stored_facts.select("artist_id").distinct()
    rows = stage.select("artist_id", "popularity", "genres").distinct()
    return artist_facts(rows.join(with_facts, "artist_id", "left_anti"), genre_keys)


def registry_delta(stage: DataFrame, registry: DataFrame) -> DataFrame:
    """Ids not in the registry, each with the first export batch whose stage holds it."""
    first_seen = stage.groupBy("artist_id").agg(F.min("export_batch").alias("export_batch"))
    return first_seen.join(registry.select("artist_id").distinct(), "artist_id", "left_anti")


def delete_members(members: DataFrame, key_set: DataFrame, key: str = "artist_id") -> DataFrame:
    """Stored members whose key is not in ``key_set``, stored repeats kept."""
    return members.join(key_set.select(key).distinct(), key, "left_anti")


def _batch_rows(stage: DataFrame, which: F.Column) -> DataFrame:
    """Distinct staged values of each id's batch chosen by ``which``. Rows are reduced to distinct values per batch
    before they meet the chosen batches, so an artist that fills the exports sends few."""
    rows = stage.select("artist_id", "export_batch", "artist_name", "popularity", "genres").distinct()
    return rows.join(stage.groupBy("artist_id").agg(which.alias("export_batch")), ["artist_id", "export_batch"])


def latest_batch_rows(stage: DataFrame) -> DataFrame:
    """The distinct staged values of each id's largest export batch."""
    return _batch_rows(stage, F.max("export_batch"))


def first_batch_rows(stage: DataFrame) -> DataFrame:
    """The distinct staged values of each id's smallest export batch."""
    return _batch_rows(stage, F.min("export_batch"))


def incoming_members(stage: DataFrame) -> DataFrame:
    """One member per staged id, named by the greatest name among the rows of its largest
    export batch."""
    return artist_members(latest_batch_rows(stage))


def upsert_members(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Type 1 update: stored rows of ids with no incoming member (repeats kept), plus every
    incoming member."""
    kept = delete_members(stored.select("artist_id", "artist_name"), incoming)
    return kept.unionByName(incoming.select("artist_id", "artist_name"))


def changed_artists(stage: DataFrame, stored_members: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """Stored artists whose latest export differs in name or popularity from the store.

    New values come from the rows of each id's largest batch (greatest name, greatest
    popularity); stored values are the greatest stored name and the greatest non-null
    stored popularity. A null stored popularity differs from any number.
    """
    latest = latest_batch_rows(stage).groupBy("artist_id").agg(
        F.max("artist_name").alias("new_name"), F.max("popularity").alias("new_popularity")
    )
    names = stored_members.groupBy("artist_id").agg(F.max("artist_name").alias("stored_name"))
    popularity = stored_facts.groupBy("artist_id").agg(
        F.max("popularity").alias("stored_popularity")
    )
    joined = latest.join(names, "artist_id", "inner").join(popularity, "artist_id", "left")
    differs = ~F.col("new_name").eqNullSafe(F.col("stored_name")) | ~F.col(
        "new_popularity"
    ).eqNullSafe(F.col("stored_popularity"))
    return joined.filter(differs).select(
        "artist_id", "stored_name", "new_name", "stored_popularity", "new_popularity"
    )
