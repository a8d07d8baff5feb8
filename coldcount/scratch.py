"""Shared scratch storage that survives executor loss."""

import contextlib
import functools
import tempfile
import threading
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from coldcount.session import with_setting
from coldcount.sources import filesystem

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_lock = threading.Lock()


@functools.cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="coldcount-", ignore_cleanup_errors=True)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only local sessions may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_SETTING} to a folder that every executor can reach."
        )
    with _lock:
        return _get_local_scratch_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that later jobs don't recompute it."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_scratch_root(spark))
    return df.checkpoint()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` as a scratch Parquet table that is deleted when Spark exits.

    Unlike a checkpoint, it is compressed, has size statistics and supports column pruning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    filesystem.remove_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(filesystem.escape_glob(path))


def eager_shuffle_cleanup(spark: SparkSession) -> contextlib.AbstractContextManager:
    """Make Spark delete shuffle files after each action instead of waiting for garbage collection."""
    return with_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true")


@contextlib.contextmanager
def working_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique scratch directory path and delete the directory on exit."""
    path = new_scratch_path(spark, prefix)
    try:
        yield path
    finally:
        filesystem.remove(spark, path)
