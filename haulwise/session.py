"""Spark session settings the jobs rely on, and the shared output folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall-clock arithmetic, ANSI semantics, and
# adaptive execution so that shuffle partition counts, join strategies and
# skewed partitions are re-planned from runtime statistics.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "haulwise",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the job settings; `extra` overrides or adds settings."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(JOB_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sync_checkpoint_dir(spark: SparkSession) -> None:
    """Point Spark's lineage checkpoints at the folder named by `spark.checkpoint.dir`, when set.

    `DataFrame.checkpoint()` writes to the context's checkpoint folder, which a
    session configured at runtime may not have; this reads the session setting
    and never invents a folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


def output_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`, where jobs write their tables.

    Jobs never invent a machine-local folder: on a cluster this setting must name
    storage that every executor and the driver can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    return root.rstrip("/")
