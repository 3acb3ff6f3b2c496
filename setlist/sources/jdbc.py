"""Relational databases over JDBC: parallel range reads and batched writes.

Reads split the table into ``num_partitions`` ranges of a numeric or date column (bounds
are read from the database when not given), or into caller-given predicates for other
keys, so each executor reads its own slice. Writes go out in batches of ``batch_size``
rows per round trip from every partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple:
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds", properties=properties
    ).first()
    return bounds["lo"], bounds["hi"]


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
    bounds: tuple | None = None,
    predicates: list[str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """A database table as a DataFrame, read in parallel slices."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if partition_column:
        lo, hi = bounds or column_bounds(spark, url, table, partition_column, props)
        if lo is not None:
            return spark.read.jdbc(
                url, table, column=partition_column, lowerBound=lo, upperBound=hi,
                numPartitions=num_partitions, properties=props,
            )
    return spark.read.jdbc(url, table, properties=props)


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    properties: dict | None = None,
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Append to or overwrite a database table in batches; ``num_partitions`` caps the
    number of concurrent connections."""
    out = df.coalesce(num_partitions) if num_partitions else df
    props = {"batchsize": str(batch_size), **(properties or {})}
    out.write.jdbc(url, table, mode=mode, properties=props)


def read_star(spark: SparkSession, url: str, properties: dict | None = None, num_partitions: int = 8) -> dict[str, DataFrame]:
    """The stored artist star (``genre_members`` in genre-id ranges, the artist tables whole
    or by caller predicates)."""
    return {
        "genre_members": read_table(spark, url, "genre_members", properties, "genre_id", num_partitions),
        "artist_members": read_table(spark, url, "artist_members", properties),
        "artist_facts": read_table(spark, url, "artist_facts", properties),
    }
