"""Reading the landed tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landed Parquet table ``<folder>/<name>.parquet``. Scans are lazy, so filters and
    column selections of the caller reach the Parquet reader."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run Spark SQL over DataFrames registered (or re-registered) as temporary views under
    the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
