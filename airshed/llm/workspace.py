"""Tables that a job stores between its steps.

They cut lineage, so a lost executor costs one step and not the whole job, and
they let adaptive execution see the real size of both sides of the next join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.storage import new_work_dir


class Workspace:
    """A folder under the session's checkpoint folder that holds one run's tables."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.spark = spark
        self.root = new_work_dir(spark, purpose)
        self._steps: list[tuple[DataFrame, str]] = []
        self._count = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the stored table."""
        self._count += 1
        path = f"{self.root}/step-{self._count}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._steps.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete stored tables that no later step reads."""
        for table, path in [s for s in self._steps if any(s[0] is t for t in tables)]:
            self._delete(path)
            self._steps = [s for s in self._steps if s[1] != path]

    def result(self, df: DataFrame) -> DataFrame:
        """Store ``df``, delete the steps before it and return the stored result."""
        path = f"{self.root}/result"
        df.write.parquet(path)
        self.drop(*(table for table, _ in self._steps))
        return self.spark.read.schema(df.schema).parquet(path)

    def _delete(self, path: str) -> None:
        jvm_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        jvm_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(jvm_path, True)
