"""Publishing and scanning stored tables.

A warehouse is a folder with one sub-folder per layer (``raw``, ``intermediate``, ``marts``,
``audit``, ``exports``) and one Parquet table per model.  Tables are always addressed by path, so a
new application finds the tables an earlier one wrote.

Every publication of a table is a new version in a folder of its own.  It counts once a marker file
stands in that folder, which is written last, so rows can be checked as stored before anyone reads
them.  Readers get the newest version that has one.  A result that was read before stays
readable while later runs publish, and a run that fails leaves the earlier version in force.

The marker holds the version's signature, which says what it was built from (``cleanmart.plans.lineage``), so
a run can tell whether a stored table is up to date.  A version that broke its contract has a marker of its own.

An application removes versions that it wrote itself once it has replaced them, unless it has read them for a
caller, who may still hold the result.  Versions of earlier applications stay: ``superseded_versions`` lists
them for the operator of the warehouse, who knows when the last reader is done.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from cleanmart.session import path_join
from cleanmart.sources.catalog import with_comments

VERSION = "version-"
MARKER = "_PUBLISHED"
REJECTED = "_REJECTED"

COMPRESSION = "zstd"
"""Codec of stored tables: hashed keys, half of a fact's bytes, take half the room that they need with snappy."""

_written: set[str] = set()
_in_use: set[str] = set()
"""Versions that this application wrote, and those it has read for a caller."""


def table_path(target: str, layer: str, name: str) -> str:
    return path_join(target, layer, name)


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def _versions(spark: SparkSession, target: str, layer: str, name: str) -> list[str]:
    """The folders of all versions, the newest first."""
    path = table_path(target, layer, name)
    fs, p = _file_system(spark, path)
    if not fs.exists(p):
        return []
    versions = sorted((f.getPath().getName() for f in fs.listStatus(p)), reverse=True)
    return [path_join(path, v) for v in versions if v.startswith(VERSION)]


def current_version(spark: SparkSession, target: str, layer: str, name: str) -> str | None:
    """The folder of the table's newest committed version, if it has one."""
    return next((v for v in _versions(spark, target, layer, name) if path_exists(spark, path_join(v, MARKER))), None)


def _signature(spark: SparkSession, version: str, marker: str) -> str | None:
    """What stands in a version's marker; None if it has no such marker."""
    fs, p = _file_system(spark, path_join(version, marker))
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def is_current(spark: SparkSession, target: str, layer: str, name: str, signature: str) -> bool:
    """Whether the version in force was built from what ``signature`` says."""
    version = current_version(spark, target, layer, name)
    return version is not None and _signature(spark, version, MARKER) == signature


def was_rejected(spark: SparkSession, target: str, layer: str, name: str, signature: str) -> bool:
    """Whether a version built from the same has broken the table's contract before."""
    return any(_signature(spark, v, REJECTED) == signature for v in _versions(spark, target, layer, name))


def superseded_versions(spark: SparkSession, target: str, layer: str, name: str) -> list[str]:
    """Versions older than the one in force, the newest first: no new reader gets them."""
    versions, current = _versions(spark, target, layer, name), current_version(spark, target, layer, name)
    return versions[versions.index(current) + 1 :] if current else []


def write_version(
    df: DataFrame,
    target: str,
    layer: str,
    name: str,
    order_by: list | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as a version of ``<target>/<layer>/<name>`` that no reader sees yet; returns its folder.

    ``order_by`` stores the rows range-partitioned and sorted, so the parts read back in order.
    ``partition_by`` lays the version out in partition folders.
    """
    path = path_join(table_path(target, layer, name), f"{VERSION}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    writer = with_comments(df.orderBy(*order_by) if order_by else df, name).write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _written.add(path)
    writer.parquet(path, compression=COMPRESSION)
    return path


def _mark(spark: SparkSession, path: str, marker: str, signature: str) -> None:
    fs, p = _file_system(spark, path_join(path, marker))
    stream = fs.create(p)
    stream.write(bytearray(signature.encode()))
    stream.close()


def commit_version(spark: SparkSession, path: str, signature: str = "") -> None:
    """Put a written version in force; drop those before it that this application wrote and nobody reads."""
    _mark(spark, path, MARKER, signature)
    table = path.rpartition("/")[0] + "/"
    for old in [v for v in _written - _in_use if v.startswith(table) and v < path]:
        fs, p = _file_system(spark, old)
        fs.delete(p, True)
        _written.discard(old)


def reject_version(spark: SparkSession, path: str, signature: str = "") -> None:
    """Note that a written version broke its contract."""
    _mark(spark, path, REJECTED, signature)


def publish_table(
    df: DataFrame,
    target: str,
    layer: str,
    name: str,
    order_by: list | None = None,
    partition_by: list[str] | None = None,
    signature: str = "",
) -> str:
    """Store ``df`` as the table's new version, in force at once; returns the version's folder."""
    path = write_version(df, target, layer, name, order_by, partition_by)
    commit_version(df.sparkSession, path, signature)
    return path


def table_exists(spark: SparkSession, target: str, layer: str, name: str) -> bool:
    return current_version(spark, target, layer, name) is not None


def read_version(spark: SparkSession, version: str) -> DataFrame:
    """Read a version's files; they stay for as long as this application runs."""
    _in_use.add(version)
    return spark.read.parquet(version)


def scan_table(spark: SparkSession, target: str, layer: str, name: str, lasting: bool = True) -> DataFrame:
    """Read a stored table's newest version, including one written by another application.

    Unless the result is ``lasting``, it may only be used until the table's next publication.
    """
    version = current_version(spark, target, layer, name)
    if version is None:
        raise FileNotFoundError(f"no committed version of {table_path(target, layer, name)}")
    return read_version(spark, version) if lasting else spark.read.parquet(version)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _file_system(spark, path)
    fs.mkdirs(p)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder.  Only for folders that the caller has made itself in the same run."""
    fs, p = _file_system(spark, path)
    fs.delete(p, True)


def write_once(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` to the folder ``path`` unless that exists; it appears there only when complete.

    The files are written beside it first and then moved.  A run that stops before leaves them there, where
    no reader looks.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        return
    new = path_join(path.rpartition("/")[0], f"_new-{uuid.uuid4().hex}")
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(new, compression=COMPRESSION)
    fs, source = _file_system(spark, new)
    if not fs.rename(source, _file_system(spark, path)[1]):
        raise OSError(f"could not move {new} to {path}")
