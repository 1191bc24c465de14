"""Versioned job outputs, stored under one path as ``v000001``, ``v000002`` and so on.

Each run writes a new folder and then commits it with a marker file; readers only see committed
versions. A failed run therefore leaves the previous output readable. Nothing is ever overwritten
or deleted, so a mistyped output path cannot cause data loss.
"""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from secondbite.cluster import map_concurrently

_FINISHED_MARKER = "_FINISHED"
_FOLDER_NAME = re.compile(r"v([0-9]{6,})(?:-(.+))?")


class Version(NamedTuple):
    """The versioned output folder of a single run."""

    number: int
    label: str
    folder: str


@contextmanager
def new_version(spark: SparkSession, path: str, label: str = "") -> Iterator[Version]:
    """Yield the next version to write to, and commit it if the block exits without an error."""
    next_number = 1 + max(
        (version.number for version in _all_versions(spark, path)), default=0
    )
    suffix = f"-{label}" if label else ""
    version = Version(next_number, label, f"{path}/v{next_number:06d}{suffix}")
    yield version
    create_marker(spark, f"{version.folder}/{_FINISHED_MARKER}")


def finished_versions(spark: SparkSession, path: str) -> Iterator[Version]:
    """Yield the committed versions, newest first."""
    for version in sorted(_all_versions(spark, path), reverse=True):
        if exists(spark, f"{version.folder}/{_FINISHED_MARKER}"):
            yield version


def has_version(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has a committed version."""
    return any(finished_versions(spark, path))


def current_folder(spark: SparkSession, path: str) -> str:
    """Return the latest committed version's folder, or ``path`` itself if there is none."""
    return next((version.folder for version in finished_versions(spark, path)), path)


def write_report(
    spark: SparkSession, path: str, tables: Mapping[str, DataFrame], label: str = ""
) -> str:
    """Atomically write multiple Parquet tables as one version and return its folder."""
    with new_version(spark, path, label) as version:
        map_concurrently(
            spark,
            lambda name: tables[name].write.parquet(f"{version.folder}/{name}"),
            tables,
        )
    return version.folder


def read_report(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table from the latest report at ``path``."""
    return spark.read.parquet(f"{current_folder(spark, path)}/{name}")


def partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """List the partition values of ``column`` from a table's directory names."""
    prefix = f"{column}="
    return [
        name.removeprefix(prefix)
        for name in _list_dir(spark, folder)
        if name.startswith(prefix)
    ]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI on the file system that Spark would use."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _all_versions(spark: SparkSession, path: str) -> list[Version]:
    matches = filter(None, map(_FOLDER_NAME.fullmatch, _list_dir(spark, path)))
    return [
        Version(int(match[1]), match[2] or "", f"{path}/{match[0]}")
        for match in matches
    ]


def _list_dir(spark: SparkSession, path: str) -> list[str]:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop FileSystem and Path for ``path``, supporting any scheme Spark can read."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
