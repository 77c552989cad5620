"""Tables that are replaced as a whole without readers ever seeing a half-written state.

A table root holds immutable version folders and, in ``_commits/``, one empty marker per
finished version. A write puts the data in a new version folder first and creates its
marker last; readers take the newest committed version. A run that stops before its
marker leaves the previous version current, and a rerun simply writes another version.
Replacing a table therefore never deletes anything: old versions stay in place for readers
still using them. A job can discard versions that it wrote itself; others are their owner's.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    fs, commits = _fs(spark, f"{root.rstrip('/')}/{COMMITS}")
    if not fs.exists(commits):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(commits))


def current_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def current_path(spark: SparkSession, root: str) -> str | None:
    version = current_version(spark, root)
    return None if version is None else f"{root.rstrip('/')}/{version}"


def read_current(spark: SparkSession, root: str) -> DataFrame:
    path = current_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(path)


def write_draft(df: DataFrame, root: str) -> str:
    """Writes ``df`` as a new version folder that readers do not see before ``commit``; returns the folder."""
    folder = f"{root.rstrip('/')}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(folder)
    return folder


def _marker(folder: str) -> str:
    root, version = folder.rsplit("/", 1)
    return f"{root}/{COMMITS}/{version}"


def commit(spark: SparkSession, folder: str) -> None:
    """Makes a written version the current one."""
    fs, marker = _fs(spark, _marker(folder))
    fs.create(marker, False).close()


def withdraw(spark: SparkSession, folder: str) -> None:
    """Takes back the commit of a version that the caller wrote in this run; its data stays."""
    fs, marker = _fs(spark, _marker(folder))
    fs.delete(marker, False)


def discard(spark: SparkSession, folder: str) -> None:
    """Deletes a version that the caller wrote in this run; readers lose sight of it before its data goes."""
    withdraw(spark, folder)
    fs, data = _fs(spark, folder)
    fs.delete(data, True)


def write_version(df: DataFrame, root: str) -> str:
    """Writes ``df`` as a new version folder and commits it; returns the version folder.

    Every attempt writes a fresh folder and nothing is ever deleted or overwritten. Versions are
    ordered by the time of writing, so a repeated stream batch simply commits its full report again.
    """
    folder = write_draft(df, root)
    commit(df.sparkSession, folder)
    return folder


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    fs, path = _fs(spark, folder)
    return [str(status.getPath().getName()) for status in fs.listStatus(path)] if fs.exists(path) else []


def read_marker(spark: SparkSession, root: str, version: str) -> str:
    """Text in a version's marker; empty for versions that are plain folders."""
    fs, marker = _fs(spark, f"{root.rstrip('/')}/{COMMITS}/{version}")
    stream = fs.open(marker)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def commit_after(spark: SparkSession, root: str, before: str | None, text: str) -> bool:
    """Commits a version that its marker's text describes, as the next one after ``before``.

    Returns False, and commits nothing, if another writer has taken that place. This needs storage that does not
    rename a file onto an existing one, such as HDFS; elsewhere, let one writer at a time change a table.
    """
    commits = f"{root.rstrip('/')}/{COMMITS}"
    fs, marker = _fs(spark, f"{commits}/v-{int(before[2:22]) + 1 if before else 0:020d}")
    _, draft = _fs(spark, f"{root.rstrip('/')}/_drafts/{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(text.encode())
    stream.close()
    fs.mkdirs(marker.getParent())
    if current_version(spark, root) == before and not fs.exists(marker) and fs.rename(draft, marker):
        return True
    fs.delete(draft, False)
    return False


def append_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Adds a stream's batch to the table at ``root``; a batch that was added before is left alone."""
    fs, marker = _fs(df.sparkSession, f"{root.rstrip('/')}/{COMMITS}/batch-{batch_id:012d}")
    if fs.exists(marker):
        return
    folder = write_draft(df, root)
    stream = fs.create(marker, False)
    stream.writeBytes(folder.rsplit("/", 1)[1])
    stream.close()


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """All batches added to the table at ``root``."""
    root = root.rstrip("/")
    folders = [row.value for row in spark.read.text(f"{root}/{COMMITS}/batch-*").collect()]
    if not folders:
        raise FileNotFoundError(f"no batch under {root}")
    return spark.read.parquet(*[f"{root}/{folder}" for folder in sorted(folders)])
