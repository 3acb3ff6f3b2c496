"""Small relational helpers the jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame


def preview_rows(df: DataFrame, order: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a stated order, so a preview is repeatable. Spark plans
    ``orderBy`` followed by ``limit`` as a top-k per partition, never a full sort."""
    return df.orderBy(*order).limit(n)
