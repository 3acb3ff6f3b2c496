"""Session-level helpers: where materialized intermediates go, and how they are cut."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs in this package cut long lineages with reliable checkpoints there, so an
    executor lost after a write does not force a recomputation from the raw tables.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if directory is None:
        directory = spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints "
            "in the session configuration"
        )
    return directory


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and return a DataFrame over it.

    Used before a table is written from a plan that reads the same table, and for
    deltas that are used by several writes, so that each is computed exactly once.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared checkpoint folder, used by
    jobs that are called without an explicit output location."""
    import uuid

    return f"{checkpoint_root(spark).rstrip('/')}/setlist-{job}-{uuid.uuid4().hex}"
