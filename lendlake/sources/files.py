"""Folders on any file system that Spark reaches: local disk, HDFS or an object store."""

from __future__ import annotations

import posixpath
import time
import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, location: str):
    """The Hadoop path of ``location`` and the file system that holds it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def exists(spark: SparkSession, location: str) -> bool:
    path, files = _path(spark, location)
    return files.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """True for a folder, False for a file; raises ``FileNotFoundError`` if nothing is there."""
    path, files = _path(spark, location)
    if not files.exists(path):
        raise FileNotFoundError(location)
    return files.getFileStatus(path).isDirectory()


def listing(spark: SparkSession, location: str) -> list[tuple[str, int, int]]:
    """(name, size, time of last change in ms) of everything directly inside a folder, by name; empty if it is missing."""
    path, files = _path(spark, location)
    if not files.exists(path):
        return []
    return sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in files.listStatus(path))


def status(spark: SparkSession, location: str) -> tuple[int, int]:
    """Size and time of last change in ms of one file."""
    path, files = _path(spark, location)
    found = files.getFileStatus(path)
    return found.getLen(), found.getModificationTime()


def new_version(home: str) -> str:
    """A folder inside ``home`` for one more save; later ones have later names."""
    return posixpath.join(home, f"version-{time.time_ns()}-{uuid.uuid4().hex[:8]}")


def versions(spark: SparkSession, home: str) -> list[str]:
    """Folders of all complete saves inside ``home``, oldest first."""
    folders = [posixpath.join(home, name) for name, _, _ in listing(spark, home) if name.startswith("version-")]
    return [f for f in folders if exists(spark, posixpath.join(f, "_SUCCESS"))]


def remove(spark: SparkSession, folder: str) -> None:
    """Removes a folder with all that is in it; for folders that the same run has written."""
    path, files = _path(spark, folder)
    files.delete(path, True)
