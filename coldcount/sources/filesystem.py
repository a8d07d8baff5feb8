"""Hadoop FileSystem helpers that work with any storage Spark supports."""

import hashlib
import re
from collections.abc import Iterable

from pyspark.sql import SparkSession

_FILE_NUMBER_PATTERN = r"^part-\d+-|[-.]c\d+\..*"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, including its scheme, as Spark reports it."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_matching_names(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted names under `directory` that match a glob. Intended for small listings."""
    fs, glob_path = _resolve(spark, f"{escape_glob(directory)}/{pattern}")
    return sorted(
        status.getPath().getName() for status in fs.globStatus(glob_path) or ()
    )


def get_partition_versions(
    spark: SparkSession, table_path: str, partition_col: str
) -> dict[str, str]:
    """Map each partition value to a version string that changes when the partition is rewritten.

    Spark includes the write job's ID in every file name, so one file per partition is enough.
    """
    fs, glob_path = _resolve(spark, f"{escape_glob(table_path)}/{partition_col}=*")
    versions = {}
    for partition_dir in (
        status.getPath() for status in fs.globStatus(glob_path) or ()
    ):
        names = (file.getPath().getName() for file in fs.listStatus(partition_dir))
        if name := next(
            (name for name in names if not name.startswith(("_", "."))), None
        ):
            versions[partition_dir.getName().partition("=")[2]] = re.sub(
                _FILE_NUMBER_PATTERN, "", name
            )
    return versions


def fingerprint_folders(
    spark: SparkSession, root: str, names: Iterable[str]
) -> list[str]:
    """Hash the file names, sizes and modification times in each named directory under `root`."""
    fs, root_path = _resolve(spark, root)
    path_class = spark._jvm.org.apache.hadoop.fs.Path

    def compute_fingerprint(name: str) -> str:
        directory = path_class(root_path, name)
        files = fs.listStatus(directory) if fs.exists(directory) else ()
        metadata = (
            (f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files
        )
        return hashlib.sha256(repr(sorted(metadata)).encode()).hexdigest()

    return list(map(compute_fingerprint, names))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path, True).close()


def publish(spark: SparkSession, staging_path: str, target_path: str) -> None:
    """Rename `staging_path` to `target_path`, which must not already exist."""
    fs, source = _resolve(spark, staging_path)
    _, destination = _resolve(spark, target_path)
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"Could not publish {staging_path} as {target_path}.")


def remove(spark: SparkSession, working_dir: str) -> None:
    """Recursively delete a working directory created by this run."""
    fs, hadoop_path = _resolve(spark, working_dir)
    fs.delete(hadoop_path, True)


def remove_at_exit(spark: SparkSession, working_dir: str) -> None:
    """Mark a working directory created by this run for deletion when the application exits."""
    fs, hadoop_path = _resolve(spark, working_dir)
    fs.deleteOnExit(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob characters in `path`, since Spark's readers treat paths as patterns."""
    return re.sub(r"[*?\[\]{}]", r"\\\g<0>", path)
