"""Intermediate tables of the text jobs, written once to shared storage.

A written table cuts lineage: when an executor is lost, readers go on from the
files instead of computing everything before them again. Tables lie under the
folder named by `spark.checkpoint.dir`, which all executors share.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from haulwise.session import output_root


class Workspace:
    """A new folder of its own for the intermediate tables of one run."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{output_root(spark)}/{job}-{uuid.uuid4().hex}"
        self._written = 0

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write `df` as table `name` of this run and return the written rows."""
        self._written += 1
        path = self.path(f"{self._written:03d}-{name}")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
