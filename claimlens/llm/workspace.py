"""Intermediate tables in the shared folder of a session.

A job that reads a table several times writes it once with ``keep``: the plan
stays short, and a lost executor costs a re-read instead of a recomputation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from claimlens.session import work_root


class Workspace:
    """A fresh folder for one run below ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"
        self._made: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write df and return it as read back."""
        path = f"{self.path}/{name}"
        df.write.parquet(path)
        self._made.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this workspace wrote and no later step reads."""
        path = f"{self.path}/{name}"
        if path in self._made:
            jvm = self.spark.sparkContext._jvm
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
            self._made.discard(path)


def partitions(spark: SparkSession) -> int:
    """How many ways this session splits a shuffle."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
