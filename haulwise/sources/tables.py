"""Reading the company's tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from haulwise.schema import SCHEMAS
from haulwise.session import sync_checkpoint_dir


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table stored as Parquet at `{path}/{name}.parquet` with its declared schema.

    The declared schema is given to the reader, so no schema inference runs and
    Catalyst can prune columns and push filters into the Parquet scan.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(f"{path.rstrip('/')}/{name}.parquet")


def read_text_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read rows of one table from comma-separated text files with a header, every column as text.

    `broken_line` holds the line where it has too many or too few columns, else null.
    """
    text = StructType([StructField(c, StringType()) for c in [*SCHEMAS[name].fieldNames(), "broken_line"]])
    return (spark.read.schema(text).option("header", True).option("enforceSchema", False).option("escape", '"')
            .option("columnPruning", False).option("columnNameOfCorruptRecord", "broken_line").csv(path))


class Tables:
    """Lazy access to the tables of one folder: `Tables(spark, path).trip` is a DataFrame."""

    def __init__(self, spark: SparkSession, path: str):
        sync_checkpoint_dir(spark)
        self.spark, self.path = spark, path
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.path, name)
        return self._frames[name]

    def as_dict(self, names: list[str] | None = None) -> dict[str, DataFrame]:
        return {n: self[n] for n in (names or list(SCHEMAS))}
