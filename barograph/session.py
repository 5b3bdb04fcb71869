"""Spark session configuration and the shared directory for intermediate results."""

import os
import re
import secrets
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

# A task holds several off-heap copies of a batch, which adds up at Spark's default of 64 MB each.
SMALL_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024 * 1024)
}
_STAGING_DEFAULTS = {
    **SMALL_ARROW_BATCH_CONF,
    # A write's shuffle files are never reused, so delete them without waiting for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_SQL_DEFAULTS = {
    **SMALL_ARROW_BATCH_CONF,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike INT96, this encoding has the statistics that time filters need to skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("barograph").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return _apply_defaults(builder.getOrCreate())


def _is_local(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def _apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply tuning defaults for this workload without overriding existing session settings."""
    cores = spark.sparkContext.defaultParallelism
    defaults = _SQL_DEFAULTS | get_listing_defaults(spark)
    if _is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(max(8, cores))
    set_missing_conf(spark, defaults)
    return spark


def get_listing_defaults(spark: SparkSession) -> dict[str, str]:
    """Return default settings for file listing and scanning.

    Spark would otherwise start one listing task per directory, and the curated layout has many.
    """
    num_tasks = max(32, 4 * spark.sparkContext.defaultParallelism)
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks),
        # Forecasts compress about 30x, so even a small input split is enough work for a task.
        # At the default 4 MB, a scan would also start a task for every 32 files, however small.
        "spark.sql.files.openCostInBytes": "256k",
    }


def set_missing_conf(spark: SparkSession, settings: dict[str, str]) -> list[str]:
    """Apply the settings that aren't already set on the session and return their keys."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


@contextmanager
def borrowing(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply settings with `set_missing_conf`, unsetting them when the block exits."""
    applied_keys = set_missing_conf(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path that has no scheme with the cluster's default file system, as Spark does."""
    if not re.match(r"\w+:/", path):
        default_fs = spark.sql("SET fs.defaultFS").first().value
        if default_fs.startswith("file:"):
            path = f"file:{os.path.abspath(path)}"
        else:
            path = f"{default_fs.rstrip('/')}/{path.lstrip('/')}"
    return path.rstrip("/")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise ValueError(
                f"Set {SHARED_DIR_CONF_KEY} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="barograph-"))
        return sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid4().hex}"


def get_writer_options() -> dict[str, str]:
    """Return the Hadoop options for a single write."""
    return {
        # Writes to the same path share the `_temporary/0` directory by default, so an append would
        # commit the completed tasks of an earlier, killed job along with its own.
        "mapreduce.job.application.attempt.id": str(1 + secrets.randbelow(2**31 - 2)),
        # Parquet has its own checksums; on a mounted disk Hadoop's would double the file count.
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Like `checkpoint`, but write Parquet so that downstream steps can prune wide columns."""
    return through_parquet(df, new_temp_path(df.sparkSession, prefix))


def through_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to `path`, which must not exist yet, and read it back."""
    spark = df.sparkSession
    with borrowing(spark, _STAGING_DEFAULTS):
        df.write.options(**get_writer_options()).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """A temporary directory for intermediate tables, under the shared directory by default.

    It is deleted on `release` or when its `with` block exits. Barograph deletes nothing else.
    """

    def __init__(
        self, spark: SparkSession, prefix: str, parent_dir: str | None = None
    ) -> None:
        self._spark = spark
        self._folder = f"{parent_dir or get_shared_dir(spark)}/{prefix}-{uuid4().hex}"

    def new_path(self) -> str:
        """Return a unique path inside the directory."""
        return f"{self._folder}/{uuid4().hex}"

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet. The result is readable until the directory is released."""
        return through_parquet(df, self.new_path())

    def release(self) -> None:
        """Delete the directory and its contents."""
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self.release()
