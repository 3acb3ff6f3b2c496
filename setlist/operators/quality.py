"""Data-quality checks: declared constraints, foreign keys and text profiles.

Each check is a handful of aggregations that Spark runs with partial aggregation before
the shuffle; results are small tables of violation counts, never the offending rows
gathered in one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VIOLATIONS_SCHEMA = "table_name string, rule string, column_name string, violations bigint"


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_constraints(
    tables: dict[str, DataFrame],
    unique: dict[str, list[str]],
    not_null: dict[str, list[str]],
    max_length: dict[str, list[str]],
    limit: int = 255,
) -> DataFrame:
    """Violation counts, one row per (table, rule, column), zero counts included.

    - ``unique``: rows whose non-null value occurs on more than one row (all count);
    - ``not_null``: rows where the column is null;
    - ``max_length``: rows whose text has more than ``limit`` characters (code points).
    """
    parts = []
    for table, columns in unique.items():
        for c in columns:
            counted = (
                tables[table]
                .filter(F.col(c).isNotNull())
                .groupBy(c)
                .agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1)
            )
            parts.append(
                counted.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations")).select(
                    F.lit(table).alias("table_name"),
                    F.lit("unique").alias("rule"),
                    F.lit(c).alias("column_name"),
                    "violations",
                )
            )
    for table in sorted(set(not_null) | set(max_length)):
        checks = [("not_null", c, F.col(c).isNull()) for c in not_null.get(table, [])]
        checks += [("max_length", c, F.length(c) > limit) for c in max_length.get(table, [])]
        counts = tables[table].agg(
            *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_{i}") for i, (_, _, cond) in enumerate(checks)]
        )
        # one aggregation pass per table, unpivoted to one row per rule and column
        rows = F.array(
            *[
                F.struct(
                    F.lit(rule).alias("rule"),
                    F.lit(c).alias("column_name"),
                    F.col(f"_{i}").cast("long").alias("violations"),
                )
                for i, (rule, c, _) in enumerate(checks)
            ]
        )
        parts.append(
            counts.select(F.lit(table).alias("table_name"), F.inline(rows)).select(
                "table_name", "rule", "column_name", "violations"
            )
        )
    return _union(parts)


def check_foreign_keys(fact: DataFrame, references: dict[str, DataFrame]) -> DataFrame:
    """Orphan keys of ``fact``: for each column named in ``references`` (column -> dimension
    holding that column), each non-null value with no dimension member, as text, with the
    number of fact rows carrying it. ``(column_name, orphan_key, orphan_rows)``."""
    parts = []
    for column, dimension in references.items():
        members = dimension.select(column).filter(F.col(column).isNotNull()).distinct()
        orphans = (
            fact.select(column)
            .filter(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("orphan_rows"))
            .join(members, column, "left_anti")
        )
        parts.append(
            orphans.select(
                F.lit(column).alias("column_name"),
                F.col(column).cast("string").alias("orphan_key"),
                "orphan_rows",
            )
        )
    return _union(parts)


def text_profile(entities: dict[str, DataFrame], limit: int = 255) -> DataFrame:
    """Per entity and string column (list columns excluded): ``total_rows``, ``empty_rows``
    (null or '', white space is content) and ``too_long`` (more than ``limit`` code points).
    One aggregation pass per entity."""
    parts = []
    for entity, df in entities.items():
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        aggs = [F.count(F.lit(1)).alias("_total")]
        for i, c in enumerate(columns):
            aggs.append(F.count_if(F.coalesce(F.col(c), F.lit("")) == "").alias(f"_e{i}"))
            aggs.append(F.count_if(F.coalesce(F.length(c) > limit, F.lit(False))).alias(f"_l{i}"))
        counts = df.agg(*aggs)
        rows = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"_e{i}").cast("long").alias("empty_rows"),
                    F.col(f"_l{i}").cast("long").alias("too_long"),
                )
                for i, c in enumerate(columns)
            ]
        )
        parts.append(
            counts.select(F.lit(entity).alias("entity"), F.col("_total").cast("long").alias("total_rows"), F.inline(rows))
            .select("entity", "column_name", "total_rows", "empty_rows", "too_long")
        )
    return _union(parts)
