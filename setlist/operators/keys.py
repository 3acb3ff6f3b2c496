"""Dense surrogate keys without funnelling rows through one partition.

``row_number() OVER (ORDER BY k)`` with no partitioning moves every row into a single
task. Instead the distinct rows are range-partitioned on the order, sorted within each
partition and checkpointed, which fixes both the partitioning and the order on shared
storage. A row's key is then ``base + (rows in earlier partitions) + (index within its
partition) + 1``. The per-partition counts are one row per partition, so the table of
offsets is bounded by the partition count and is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from setlist.session import materialize

_PARTITION_SHIFT = 33  # monotonically_increasing_id() keeps the partition index above bit 33


def dense_keys(
    df: DataFrame,
    order: list[str],
    key: str,
    base: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Attach ``key`` = base + 1, 2, ... in ascending order of ``order`` (code-point order
    for text). ``df`` must hold distinct rows; ties in ``order`` get distinct keys in an
    unspecified order.

    Without ``partitions`` the range partitioning is sized by AQE, which may merge
    neighbouring ranges; merged partitions stay contiguous and in order, so the offsets hold.
    """
    ranged_rows = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = materialize(ranged_rows.sortWithinPartitions(*order))
    indexed = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row"),
    )
    counts = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (
            F.coalesce(
                F.sum("_rows").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            )
        ).alias("_offset"),
    )
    local_index = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), _PARTITION_SHIFT)
    return (
        indexed.join(F.broadcast(offsets), "_part")
        .withColumn(key, (F.lit(base) + F.col("_offset") + local_index + 1).cast("long"))
        .drop("_part", "_row", "_offset")
    )


def max_key(df: DataFrame, key: str) -> int:
    """Largest stored key, 0 for an empty table. One scalar aggregate."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0
