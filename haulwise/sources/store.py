"""A versioned table store on shared storage.

Parquet folders cannot be updated in place, and a job must never overwrite its
input, so each write of a table goes to a new version folder
`{root}/{table}/v=00000N`. Readers take the newest version that holds Spark's
`_SUCCESS` marker, so a half-written version (an executor or the driver lost
mid-write) is never read, and replacing a table "as a whole" is just writing
the next version. Nothing is ever deleted.

File system calls go through Hadoop's FileSystem API, so the same code works on
HDFS, object stores and local disk.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from haulwise.session import output_root

_VERSION = re.compile(r"^v=(\d+)$")
_NUMBERED = re.compile(r"^part=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.getFileStatus(jpath).isDirectory())


def content_label(spark: SparkSession, path: str, *settings: object) -> str:
    """A label of one batch: the names, sizes and times of the table's files at `path`, and the job's settings.

    The same files give the same label, and new or changed files another one.
    """
    fs, jpath = _fs(spark, path)
    found, files = fs.listFiles(jpath, True), []
    while found.hasNext():
        status = found.next()
        files.append((status.getPath().getName(), status.getLen(), status.getModificationTime()))
    return hashlib.sha1(repr((sorted(files), settings)).encode()).hexdigest()[:16]


def committed(spark: SparkSession, path: str) -> bool:
    """True when Spark finished writing the folder (it holds `_SUCCESS`)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def stored_copy(df: DataFrame) -> DataFrame:
    """The rows of `df`, written to a folder of their own and read back.

    For loops whose rounds join the rows of earlier rounds. A checkpoint keeps
    the planner's estimate of its size, and joins multiply estimates, so after
    some dozen rounds the estimates themselves fill the driver's memory. Files
    have a size that is known.
    """
    path = f"{output_root(df.sparkSession)}/haulwise/copies/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _versions(self, table: str) -> list[int]:
        found = []
        for name in list_dirs(self.spark, f"{self.root}/{table}"):
            m = _VERSION.match(name)
            if m:
                found.append(int(m.group(1)))
        return sorted(found)

    def current_path(self, table: str) -> str | None:
        for version in reversed(self._versions(table)):
            path = f"{self.root}/{table}/v={version:06d}"
            if committed(self.spark, path):
                return path
        return None

    def exists(self, table: str) -> bool:
        return self.current_path(table) is not None

    def read(self, table: str) -> DataFrame:
        path = self.current_path(table)
        if path is None:
            raise FileNotFoundError(f"no committed version of {table} under {self.root}")
        return self.spark.read.parquet(path)

    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write `df` as the next version of `table` and return the written rows."""
        versions = self._versions(table)
        path = f"{self.root}/{table}/v={(versions[-1] + 1 if versions else 1):06d}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Write the stored rows plus `df` as the next version (the input version stays)."""
        if self.exists(table):
            df = self.read(table).unionByName(df, allowMissingColumns=True)
        return self.write(table, df)

    def add_part(self, table: str, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Append rows without copying stored ones: `df` becomes a new part `{table}/part=<label>`.

        With a `batch` label the append is idempotent: when that batch already
        has a committed part, nothing is written and that part is returned; an
        attempt left half-written by a failure (no `_SUCCESS` marker) is never
        read, and the retry writes beside it. Without a label the part gets the
        next number.
        """
        base = f"{self.root}/{table}"
        names = list_dirs(self.spark, base)
        if batch is None:
            numbers = [int(m.group(1)) for m in map(_NUMBERED.match, names) if m]
            label = f"{(max(numbers) + 1 if numbers else 1):06d}"
        else:
            label = batch
            done = [n for n in names if _label(n) == label and committed(self.spark, f"{base}/{n}")]
            if done:
                return self.spark.read.parquet(f"{base}/{min(done)}")
            if f"part={label}" in names:
                label = f"{label}~{uuid.uuid4().hex}"
        path = f"{base}/part={label}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def has_parts(self, table: str) -> bool:
        """True when any part of `table` is committed."""
        base = f"{self.root}/{table}"
        return any(_label(n) is not None and committed(self.spark, f"{base}/{n}") for n in list_dirs(self.spark, base))

    def has_part(self, table: str, batch: str) -> bool:
        """True when `batch` already has a committed part of `table`."""
        return self.read_part(table, batch) is not None

    def read_part(self, table: str, batch: str) -> DataFrame | None:
        """The committed part of `table` that `batch` has written, if any."""
        base = f"{self.root}/{table}"
        done = [n for n in list_dirs(self.spark, base) if _label(n) == batch and committed(self.spark, f"{base}/{n}")]
        return self.spark.read.parquet(f"{base}/{min(done)}") if done else None

    def read_parts(self, table: str, schema=None) -> DataFrame:
        """Every committed part of `table`, one committed attempt per batch label."""
        base = f"{self.root}/{table}"
        chosen: dict[str, str] = {}
        for name in sorted(list_dirs(self.spark, base)):
            label = _label(name)
            if label is not None and label not in chosen and committed(self.spark, f"{base}/{name}"):
                chosen[label] = f"{base}/{name}"
        if not chosen:
            raise FileNotFoundError(f"no committed part of {table} under {self.root}")
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(*chosen.values())


def _label(name: str) -> str | None:
    """The batch label of a part folder `part=<label>` or `part=<label>~<attempt>`."""
    if not name.startswith("part="):
        return None
    return name[len("part="):].split("~", 1)[0]
