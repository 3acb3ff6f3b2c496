"""A star store: a folder of Parquet tables, one sub-folder per table.

Tables are appended to with Spark's append mode. A replacement is written to a new folder,
``<table>@<version>``, and counts once Spark has marked that folder complete; readers take the latest
complete version. A run that stops while it writes leaves the earlier version in place, and executors
that still read it keep their files. Earlier versions are not deleted here.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class ParquetStore:
    """Named Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _latest(self, name: str) -> int:
        """Number of the latest complete version, 0 if the table was never replaced."""
        jvm = self.spark.sparkContext._jvm
        marks = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}@*/_SUCCESS")
        files = marks.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
        return max((int(f.getPath().getParent().getName().rpartition("@")[2]) for f in files or []), default=0)

    def path(self, name: str) -> str:
        """The folder that holds the table now."""
        version = self._latest(name)
        return f"{self.root}/{name}@{version}" if version else f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
        except AnalysisException:
            return False
        return True

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(name))

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace the table with ``df``."""
        df.write.mode("overwrite").parquet(f"{self.root}/{name}@{self._latest(name) + 1}")

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace the table with ``df``, which may read the table itself: the old files stay."""
        self.overwrite(name, df)

    def create(self, name: str, schema: T.StructType) -> bool:
        """Create the table empty with ``schema`` unless it exists; never touches an
        existing table. Returns whether it existed before."""
        if self.exists(name):
            return True
        self.overwrite(name, self.spark.createDataFrame([], schema))
        return False

    def read_or_empty(self, name: str, schema: T.StructType) -> DataFrame:
        if self.exists(name):
            return self.read(name)
        return self.spark.createDataFrame([], schema)
