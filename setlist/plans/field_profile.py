"""Profile of the fields in landed response bodies, to notice new fields and changed types of the API.

Bodies are read as VARIANT values, which hold any JSON, and unnested in one pass, so fields that no schema
declares show up too. Values are counted per response before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from setlist.plans.extract import RESPONSE_STATES_CTE
from setlist.schemas import KINDS, body_schema
from setlist.session import materialize
from setlist.sources.responses import usable
from setlist.sources.tables import read_table


def declared_paths(schema: T.DataType, path: str = "") -> list[str]:
    """The paths of a schema as patterns: keys joined by '.', '[]' for list elements, any key of a map."""
    if isinstance(schema, T.StructType):
        inner = [(f"{path}\\.{f.name}" if path else f.name, f.dataType) for f in schema]
    elif isinstance(schema, T.ArrayType):
        inner = [(path + r"\[\]", schema.elementType)]
    elif isinstance(schema, T.MapType):
        inner = [(path + r"\..*", schema.valueType)]
    else:
        return []
    return [p for name, kind in inner for p in (name, *declared_paths(kind, name))]


def _declared(kind: F.Column, path: F.Column) -> F.Column:
    known = [F.when(kind == k, path.rlike(r"\A(" + "|".join(declared_paths(body_schema((k,)))) + r")\z")) for k in KINDS]
    return F.coalesce(*known, F.lit(False))


def _opened(values: DataFrame) -> DataFrame:
    """``values`` with each object and list opened: it stays without its ``value``, and the values it holds are added. Only
    objects and lists have a ``value``. They are told apart by casts, as ``schema_of_variant`` would walk through all they hold."""
    values.createOrReplaceTempView("setlist_profile_values")
    return values.sparkSession.sql(
        """SELECT response, path, type, IF(type IN ('OBJECT', 'ARRAY'), inner_value, NULL) AS value
           FROM (
               SELECT response, inner_value,
                      CASE WHEN NOT opened THEN type
                           WHEN try_cast(inner_value AS MAP<STRING, VARIANT>) IS NOT NULL THEN 'OBJECT'
                           WHEN try_cast(inner_value AS ARRAY<VARIANT>) IS NOT NULL THEN 'ARRAY'
                           ELSE schema_of_variant(inner_value) END AS type,
                      CASE WHEN NOT opened THEN path WHEN key IS NULL THEN concat(path, '[]')
                           WHEN path = '' THEN key ELSE concat(path, '.', key) END AS path
               FROM setlist_profile_values,
                    LATERAL explode(IF(value IS NULL, array(false), array(false, true))) AS s(opened),
                    LATERAL variant_explode_outer(IF(opened, value, NULL)) AS t(pos, key, inner_value)
               WHERE NOT opened OR pos IS NOT NULL
           )"""
    )


def field_profile(responses: DataFrame, levels: int = 8) -> DataFrame:
    """``(kind, path, json_type, occurrences, responses, first_seen, last_seen, declared)`` of every field and type in the
    usable bodies. Copies of a response count once. One pass opens ``levels`` levels of nesting; only what lies deeper
    takes further passes."""
    closed = (
        responses.where(usable(F.col("kind"), F.col("http_status"), F.col("body")))
        .select(F.struct("kind", "response_id", "fetched_at").alias("response"), "body").distinct()
        # Values already counted, or the whole body, have no type.
        .select("response", F.lit("").alias("path"), F.lit(None).cast("string").alias("type"), F.try_parse_json("body").alias("value"))
    )
    kept = F.col("type").isin("OBJECT", "ARRAY", "STRING", "BOOLEAN")
    json_type = F.when(F.col("type") == "VOID", "null").when(kept, F.lower("type")).when(F.col("type").isNotNull(), "number")
    counts = None
    while True:
        values = closed
        for _ in range(levels):
            values = _opened(values)
        found = values.groupBy("response", "path", json_type.alias("json_type"), F.col("value").isNotNull().alias("deeper"))
        here = materialize(found.agg(F.count(F.lit(1)).alias("n"))).where("json_type IS NOT NULL")
        by_response = here.drop("deeper")
        if counts is not None:  # keys with dots can give values of different depth the same path
            by_response = counts.unionByName(by_response).groupBy("response", "path", "json_type").agg(F.sum("n").alias("n"))
        counts = by_response
        if here.where("deeper").isEmpty():
            break
        closed = materialize(values.where("value IS NOT NULL").withColumn("type", F.lit(None).cast("string")))
    return counts.select("response.*", "path", "json_type", "n").groupBy("kind", "path", "json_type").agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("responses"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
    ).withColumn("declared", _declared(F.col("kind"), F.col("path")))


def response_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The fields and types of all landed responses."""
    return field_profile(read_table(spark, folder, "search_responses"))


# DuckDB SQL stating what the query above returns (tables registered as views).
_PATTERNS = " ".join(f"WHEN '{k}' THEN '{'|'.join(declared_paths(body_schema((k,))))}'" for k in KINDS)
RESPONSE_FIELD_PROFILE_SQL = f"""WITH {RESPONSE_STATES_CTE},
found AS (
    SELECT s.kind, s.response_id, s.fetched_at, t.type, substr(regexp_replace(replace(t.fullkey, '"', ''), '\\[[0-9]+\\]', '[]', 'g'), 3) AS path
    FROM states s JOIN responses_once r USING (response_id), json_tree(r.body) t WHERE s.state = 'ok' AND t.fullkey <> '$'
)
SELECT kind, path,
       CASE WHEN type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(type) WHEN type = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type,
       count(*) AS occurrences, count(DISTINCT response_id) AS responses, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       regexp_full_match(path, CASE kind {_PATTERNS} END) AS declared
FROM found GROUP BY ALL"""
