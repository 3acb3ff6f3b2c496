"""Credit lists stored in single text cells, read back as real lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlist.functions import parse_list_cell


def parse_credit_cells(cells: DataFrame, column: str, rejects: str) -> DataFrame:
    """Parse the list cell ``column`` (JSON or legacy single-quoted list text) into
    ``artist_names``; cells that are present but do not parse are written to ``rejects``
    and give a null list."""
    parsed = cells.withColumn("artist_names", parse_list_cell(column))
    parsed.filter(F.col(column).isNotNull() & F.col("artist_names").isNull()).write.mode(
        "overwrite"
    ).parquet(rejects)
    return parsed.drop(column)
