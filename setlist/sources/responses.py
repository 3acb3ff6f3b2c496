"""Parsing landed search responses against declared schemas.

A response is *usable* when its HTTP status is 200 and its body parses as JSON holding an
object under ``<kind>s``. Parsing is a narrow, per-row ``from_json`` with a declared
schema, so it runs inside whole-stage code generation next to the scan, and only the
declared fields are converted. Copies of a response (the same ``response_id`` landed twice)
are collapsed *after* extraction, so the shuffle that removes them carries the extracted
columns rather than the raw bodies. Copies carry identical content, so whole extracted rows
are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from setlist.functions.text import from_json_whole
from setlist.schemas import CORRUPT_COLUMN, ITEM_SCHEMAS, KINDS, body_schema, page_schema

# Items reduced to their id: enough to count items, find null ones and list ids, for every kind.
_ID_ITEM = T.StructType([T.StructField("id", T.StringType(), True)])
_OUTLINE_SCHEMA = T.StructType([T.StructField(kind + "s", page_schema(_ID_ITEM), True) for kind in KINDS])


def parse_body(body: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """A body parsed against the declared schema of the given kinds; null unless it is one JSON value."""
    declared = [field for field in body_schema(kinds) if field.name != CORRUPT_COLUMN]
    return from_json_whole(body, T.StructType(declared))


def kind_pages(responses: DataFrame, kind: str) -> DataFrame:
    """Responses of one kind with status 200 and a body, with ``page`` parsed with the schema
    of that kind (null when the body is not usable). The kind and status filters are pushed
    to the Parquet scan. Copies of a response are not yet collapsed."""
    if kind not in ITEM_SCHEMAS:
        raise ValueError(f"unknown kind {kind!r}; expected one of {KINDS}")
    page = parse_body(F.col("body"), (kind,)).getField(kind + "s")
    return responses.filter(
        (F.col("kind") == kind) & (F.col("http_status") == 200) & F.col("body").isNotNull()
    ).select(
        "response_id",
        "request_id",
        "query_text",
        "kind",
        "fetched_at",
        "landed_at",
        page.alias("page"),
    )


_NAMED_SCHEMA = T.StructType(
    [T.StructField(k + "s", page_schema(T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())]))) for k in KINDS]
)


def named_pages(responses: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of every response with status 200 and a body, all kinds, and its ``page`` with the ids and names of
    the items; null when the body is not usable. Copies of a response are not yet collapsed."""
    page = F.coalesce(*[F.when(F.col("_kind") == k, F.col("_body").getField(k + "s")) for k in KINDS])
    return (
        responses.where((F.col("http_status") == 200) & F.col("body").isNotNull())
        .select(*columns, F.col("kind").alias("_kind"), from_json_whole("body", _NAMED_SCHEMA).alias("_body"))
        .select(*columns, page.alias("page"))
    )


def named_items(responses: DataFrame) -> DataFrame:
    """One row per non-null item of every usable response, all kinds, copies of a response included:
    ``response_id, kind, fetched_at, position, item_id, name`` ('' for a missing id or name)."""
    return (
        named_pages(responses, "response_id", "kind", "fetched_at")
        .select("response_id", "kind", "fetched_at", F.posexplode_outer("page.items").alias("position", "item"))
        .where("item is not null")
        .select(
            "response_id", "kind", "fetched_at", "position",
            *(F.coalesce(F.col("item").getField(field), F.lit("")).alias(name) for field, name in (("id", "item_id"), ("name", "name"))),
        )
    )


def usable(kind: Column, http_status: Column, body: Column) -> Column:
    """Whether a response has status 200 and a body that holds an object under its kind."""
    outline = from_json_whole(body, _OUTLINE_SCHEMA)
    page = F.coalesce(*[F.when(kind == k, outline.getField(k + "s")) for k in KINDS])
    return F.coalesce((http_status == 200) & page.isNotNull(), F.lit(False))


def announces_next(kind: Column, http_status: Column, body: Column) -> Column:
    """Whether a response is usable and names a next page."""
    outline = from_json_whole(body, _OUTLINE_SCHEMA)
    following = F.coalesce(*[F.when(kind == k, outline.getField(k + "s").getField("next")) for k in KINDS])
    return F.coalesce((http_status == 200) & following.isNotNull(), F.lit(False))


def rows_where(df: DataFrame, keep: Column, columns: list[Column]) -> DataFrame:
    """``columns`` of the rows where ``keep`` holds, parsing each body once.

    Catalyst pushes a filter on a column computed from a parsed body below the projection
    that computes it and inlines the parse into the filter, so every body would be parsed
    once for the filter and again for the projection. An outer generator is a barrier to
    that pushdown: the selected values are wrapped in a one-element array (null when
    ``keep`` fails), unnested, and the marker filtered above the generator.
    """
    wrapped = F.when(keep, F.array(F.struct(F.lit(True).alias("_keep"), *columns)))
    return df.select(F.inline_outer(wrapped)).filter(F.col("_keep")).drop("_keep")


def usable_pages(responses: DataFrame, kind: str) -> DataFrame:
    """Usable responses of one kind, with their result page parsed as ``page``."""
    pages = kind_pages(responses, kind)
    return rows_where(pages, F.col("page").isNotNull(), [F.col(c) for c in pages.columns])


def page_outlines(responses: DataFrame) -> DataFrame:
    """One row per response copy with its classification and page outline.

    Columns: the response's own columns except the body, plus ``state`` ('ok', 'error',
    'empty' or 'malformed'), ``total``, ``item_count``, ``next`` and ``item_ids`` (the items'
    ids in order, '' for an item without id, null for a null item). Outline fields are null
    unless the state is 'ok'.
    """
    usable_body = (F.col("http_status") == 200) & F.col("body").isNotNull()
    outlined = responses.select(
        "response_id",
        "request_id",
        "query_text",
        "kind",
        "http_status",
        "fetched_at",
        "landed_at",
        F.col("body").isNull().alias("_no_body"),
        F.when(usable_body, from_json_whole("body", _OUTLINE_SCHEMA)).alias("_outline"),
    )
    outline = F.col("_outline")
    parsed = outlined.select(
        *[c for c in outlined.columns if c != "_outline"],
        F.coalesce(*[F.when(F.col("kind") == k, outline.getField(k + "s")) for k in KINDS]).alias("_page"),
    )
    page = F.col("_page")
    ok = page.isNotNull()
    items = page.getField("items")
    state = (
        F.when(F.col("http_status") != 200, F.lit("error"))
        .when(F.col("_no_body"), F.lit("empty"))
        .when(ok, F.lit("ok"))
        .otherwise(F.lit("malformed"))
    )
    item_ids = F.transform(
        items, lambda x: F.when(x.isNotNull(), F.coalesce(x.getField("id"), F.lit("")))
    )
    return parsed.select(
        "response_id",
        "request_id",
        "query_text",
        "kind",
        "http_status",
        "fetched_at",
        "landed_at",
        state.alias("state"),
        F.when(ok, page.getField("total")).alias("total"),
        F.when(ok, F.coalesce(F.size(items), F.lit(0))).cast("int").alias("item_count"),
        F.when(ok, page.getField("next")).alias("next"),
        F.when(ok, item_ids).alias("item_ids"),
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """One row per response: ``response_id, request_id, kind, http_status, state, total,
    item_count``. Copies of a response collapse to one."""
    return (
        page_outlines(responses)
        .select("response_id", "request_id", "kind", "http_status", "state", "total", "item_count")
        .distinct()
    )


def malformed_bodies(responses: DataFrame, *more: str) -> DataFrame:
    """Quarantine: ``(response_id, body)`` and ``more`` columns of each 200 response whose body is present but does
    not parse as JSON with an object under ``<kind>s``. Copies collapse to one."""
    page = F.coalesce(
        *[F.when(F.col("kind") == k, from_json_whole("body", _OUTLINE_SCHEMA).getField(k + "s")) for k in KINDS]
    )
    return (
        responses.filter((F.col("http_status") == 200) & F.col("body").isNotNull())
        .filter(page.isNull())
        .select("response_id", "body", *more)
        .distinct()
    )


def read_response_files(spark: SparkSession, path: str, kinds: tuple[str, ...] = KINDS) -> DataFrame:
    """Response bodies landed as JSON files (one body per line) under ``path``, parsed with
    the declared schema of ``kinds``; a line that does not parse keeps its text in
    ``_corrupt_record`` and has null pages, ready for quarantine."""
    return (
        spark.read.schema(body_schema(kinds))
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .json(path)
    )
