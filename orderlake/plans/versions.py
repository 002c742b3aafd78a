"""Versioned folders: publish a new whole version instead of overwriting the old one.

A table or model that is "replaced" gets a new folder ``<root>/<prefix><number>-<token>`` for
every write attempt; it counts as published once its ``_SUCCESS`` marker exists. Readers take
the published version with the highest number. Nothing is overwritten or deleted in place, so
a reader never sees a half-written version, a retried attempt cannot clobber another one, and
data from earlier runs is left for housekeeping to remove.

All calls go through Hadoop's ``FileSystem`` API of the session, so local disks, HDFS and
object stores behave alike.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    _, fs, folder = _fs(spark, path)
    return fs.exists(folder)


def new_version_path(root: str, prefix: str, number: int) -> str:
    """A fresh folder for one write attempt of version ``number``."""
    return f"{root.rstrip('/')}/{prefix}{number:020d}-{uuid.uuid4().hex[:12]}"


def _number(name: str, prefix: str) -> int | None:
    if not name.startswith(prefix):
        return None
    digits = name[len(prefix):].split("-", 1)[0]
    return int(digits) if digits.isdigit() else None


def _attempts(spark: SparkSession, root: str, prefix: str) -> list[tuple[int, str]]:
    """(number, path) of every version folder, published or not, oldest first, from one listing."""
    _, fs, base = _fs(spark, root)
    if not fs.exists(base):
        return []
    folders = [s.getPath() for s in fs.listStatus(base) if s.isDirectory()]
    numbered = [(_number(f.getName(), prefix), f.toString()) for f in folders]
    return sorted((number, path) for number, path in numbered if number is not None)


def _is_published(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/{MARKER}")


def published(spark: SparkSession, root: str, prefix: str) -> list[tuple[int, str]]:
    """(number, path) of every published version under ``root``, oldest first."""
    return [(number, path) for number, path in _attempts(spark, root, prefix) if _is_published(spark, path)]


def _last_published(spark: SparkSession, attempts: list[tuple[int, str]]) -> tuple[int, str] | None:
    return next((a for a in reversed(attempts) if _is_published(spark, a[1])), None)


def newest(spark: SparkSession, root: str, prefix: str) -> tuple[int, str] | None:
    """(number, path) of the newest published version, if any; older ones are not looked at."""
    return _last_published(spark, _attempts(spark, root, prefix))


def next_number(spark: SparkSession, root: str, prefix: str) -> int:
    """The number that follows the newest published version's, or 0."""
    last = newest(spark, root, prefix)
    return last[0] + 1 if last else 0


def batch_tag(batch: DataFrame, batch_id: int) -> str:
    """Name of a micro-batch that no other query, and no other checkpoint, gives to its batches."""
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"
    return f"{query.replace('-', '')}.{batch_id}"


def new_batch_path(spark: SparkSession, root: str, prefix: str, tag: str) -> str | None:
    """A fresh folder for a micro-batch's version, or none if the batch is published already.

    Versions are numbered on from the last published one, so they keep growing when a table gets
    a new checkpoint, whose batch ids start at zero again.
    """
    attempts = _attempts(spark, root, prefix)
    if any(f"-{tag}-" in path.rsplit("/", 1)[-1] and _is_published(spark, path) for _, path in attempts):
        return None
    last = _last_published(spark, attempts)
    number = last[0] + 1 if last else 0
    return f"{root.rstrip('/')}/{prefix}{number:020d}-{tag}-{uuid.uuid4().hex[:12]}"


def latest(spark: SparkSession, root: str, prefix: str) -> str:
    """Path of the newest published version under ``root``."""
    last = newest(spark, root, prefix)
    if last is None:
        raise FileNotFoundError(f"no published version under {root}")
    return last[1]


def mark_published(spark: SparkSession, path: str) -> None:
    """Write the marker that publishes a version whose writer does not write one itself."""
    jvm, fs, folder = _fs(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(folder, MARKER), False).close()


def remove(spark: SparkSession, path: str) -> None:
    """Remove a version folder; only for versions written earlier in the same run."""
    jvm, fs, folder = _fs(spark, path)
    fs.delete(folder, True)
