"""Versioned result tables in the cluster's shared storage.

Plain Parquet has no ``MERGE``, and reading a table while overwriting it
deletes the input mid-job.  So every stored table is a folder of immutable
versions, ``<table>/version=000000123``; a version counts once Spark's
``_SUCCESS`` marker is in it, and readers take the highest complete one.
Writing a new version and reading it back also cuts the lineage of the job
that produced it.

The store lives under ``spark.checkpoint.dir``, the shared folder the
cluster names for checkpoints.  Only a local session without that setting
gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_VERSION_PREFIX = "version="

# Folders written by this process.  Only these are ever removed.
_written: set[str] = set()


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def store_root(spark: SparkSession) -> str:
    """Shared folder for stored tables and stream checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs locally, a fresh folder in the warehouse is set; on a cluster an
    unset value is an error, since a machine-local folder would not be shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for stored tables")
        root = f"{spark.conf.get('spark.sql.warehouse.dir')}/macropanel-store-{uuid.uuid4().hex}"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    return root.rstrip("/")


def scope_name(source: str | None) -> str:
    """Store folder name for tables derived from one source folder.

    Tables built from different landed collections never mix: each source
    path gets its own readable, hash-suffixed folder.
    """
    if not source:
        return "default"
    base = re.sub(r"[^A-Za-z0-9_.-]+", "_", source.rstrip("/").split("/")[-1]) or "root"
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:10]
    return f"{base}-{digest}"


def table_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Folder of a named stored table under :func:`store_root`.

    ``source`` is the landed folder the table is derived from.
    """
    return f"{store_root(spark)}/tables/{scope_name(source)}/{name}"


def list_versions(spark: SparkSession, folder: str) -> list[int]:
    """Complete version numbers of a stored table, ascending."""
    fs, p, jvm = _jvm_fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(_VERSION_PREFIX):
            success = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(success):
                out.append(int(name[len(_VERSION_PREFIX):]))
    return sorted(out)


def version_path(folder: str, version: int) -> str:
    """Folder of one version of a stored table."""
    return f"{folder.rstrip('/')}/{_VERSION_PREFIX}{version:09d}"


def has_version(spark: SparkSession, folder: str, version: int) -> bool:
    """True when version ``version`` of the table is complete."""
    return version in list_versions(spark, folder)


def read_latest(spark: SparkSession, folder: str, schema=None) -> DataFrame | None:
    """Highest complete version of a stored table, or None when there is none."""
    versions = list_versions(spark, folder)
    if not versions:
        if schema is None:
            return None
        return spark.createDataFrame([], schema)
    return spark.read.parquet(version_path(folder, versions[-1]))


def write_version(
    df: DataFrame, folder: str, version: int | None = None, partition_by: list[str] | None = None
) -> DataFrame:
    """Writes ``df`` as a new version and returns the stored table.

    ``version`` defaults to one above the highest complete version.  Writing
    an explicit version that already exists is a no-op, so a replayed batch
    cannot change the table.
    """
    spark = df.sparkSession
    versions = list_versions(spark, folder)
    if version is None:
        version = (versions[-1] + 1) if versions else 0
    path = version_path(folder, version)
    if version not in versions:
        if partition_by:
            # Adaptive execution splits skewed and merges small partitions
            # of a rebalance, so each folder gets files of a sensible size.
            df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        else:
            df.write.mode("overwrite").parquet(path)
        _written.add(path)
    return spark.read.parquet(path)


def write_new(df: DataFrame, path: str) -> None:
    """Writes a table to a fresh folder that this process may remove again."""
    df.write.parquet(path)
    _written.add(path)


def remove_written(spark: SparkSession, paths: list[str]) -> None:
    """Removes those of ``paths`` that this process has written itself."""
    for path in _written.intersection(paths):
        fs, p, _ = _jvm_fs(spark, path)
        fs.delete(p, True)
        _written.discard(path)


def remove_superseded(spark: SparkSession, folder: str, keep: int = 2) -> None:
    """Removes versions of a table that this process wrote and later ones replace.

    The newest ``keep`` stay: a reader that began before the last write still
    finds the version it reads.
    """
    remove_written(spark, [version_path(folder, v) for v in list_versions(spark, folder)[:-keep]])


def read_history(spark: SparkSession, folder: str) -> DataFrame | None:
    """Rows of a table that grows by one version per batch, or None when there are none.

    These are the last compacted copy and all batches written after it.
    """
    compacted = list_versions(spark, _compacted(folder))[-1:]
    later = [v for v in list_versions(spark, folder) if not compacted or v > compacted[0]]
    paths = [version_path(_compacted(folder), v) for v in compacted] + [version_path(folder, v) for v in later]
    return spark.read.parquet(*paths) if paths else None


def compact_history(spark: SparkSession, folder: str, newest: Callable[[DataFrame], DataFrame]) -> None:
    """Writes one copy of a table that grows by batches, reduced by ``newest``.

    Meant for a schedule of its own: batches can go on landing meanwhile, and
    readers start from the copy once it is complete.  What the copy before it
    held already is then removed, as far as this process wrote it.
    """
    versions = list_versions(spark, folder)
    if versions:
        before = list_versions(spark, _compacted(folder))
        write_version(newest(read_history(spark, folder)), _compacted(folder), versions[-1])
        remove_written(spark, [version_path(folder, v) for v in versions if before and v <= before[-1]])
        remove_superseded(spark, _compacted(folder))


def _compacted(folder: str) -> str:
    return f"{folder.rstrip('/')}/compacted"


def replace_snapshot(
    df: DataFrame, name: str, source: str | None = None, partition_by: list[str] | None = None
) -> DataFrame:
    """Replaces the stored table ``name`` with ``df`` and returns what was stored.

    ``partition_by`` writes one folder per value, so readers filtering on
    those columns skip the other folders.  The replaced version stays for
    readers that still use it; older ones of this process are removed.
    """
    spark = df.sparkSession
    folder = table_dir(spark, name, source)
    stored = write_version(df, folder, partition_by=partition_by)
    remove_superseded(spark, folder)
    return stored


def write_csv_export(df: DataFrame, name: str, vintage: str, source: str | None = None) -> str:
    """Writes a CSV export with a header and no index, labelled by vintage.

    Returns the folder written: ``<store>/exports/<scope>/<name>/vintage=<label>``.
    """
    spark = df.sparkSession
    path = f"{store_root(spark)}/exports/{scope_name(source)}/{name}/vintage={vintage}"
    df.write.mode("overwrite").options(
        header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)
    return path
