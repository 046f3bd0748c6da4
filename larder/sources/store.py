"""Versioned Parquet tables: write to a fresh folder, publish on commit.

A table lives under a root folder as ``v=<sequence>-<id>/`` sub-folders.  A
version is visible only once its write committed (the ``_SUCCESS`` marker of
the Parquet committer), so readers never see a half-written table and a writer
never overwrites the version it reads.  Nothing is ever deleted.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system that Spark knows."""
    fs, p = _fs(spark, path)
    return fs.getFileStatus(p).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Paths of the files directly inside a folder (names only travel to the driver)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p)
                  if s.isFile() and s.getPath().getName().endswith(suffix))


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(str(status.getPath().toString()))
    return sorted(out, key=lambda s: s.rsplit("/", 1)[-1])


def latest_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    path = latest_version(spark, root)
    return spark.read.parquet(path) if path else None


def new_version_path(root: str) -> str:
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file, without its end; only that line is read."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


RELEASES = "releases"


def release_together(spark: SparkSession, root: str, tables: dict[str, str]) -> None:
    """Make stored tables (name -> path) the visible ones under ``root``, all at once.

    The names and paths go into one small file that appears by a rename, so a reader
    sees all of the previous tables or all of the new ones, never a mix.  Tables that
    ``tables`` does not name keep their paths.
    """
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}.json"
    fs, draft = _fs(spark, f"{root}/{RELEASES}/_{name}")
    out = fs.create(draft, False)
    out.write(bytearray(json.dumps(released_tables(spark, root) | tables).encode()))
    out.close()
    if not fs.rename(draft, _fs(spark, f"{root}/{RELEASES}/{name}")[1]):
        raise RuntimeError(f"the release of {sorted(tables)} under {root} could not be made visible")


def released_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Name -> path of the tables visible under ``root``."""
    releases = [f for f in list_files(spark, f"{root}/{RELEASES}", ".json") if not f.rsplit("/", 1)[-1].startswith("_")]
    return json.loads(first_line(spark, releases[-1])) if releases else {}


def read_released(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    path = released_tables(spark, root).get(name)
    return spark.read.parquet(path) if path else None


def publish_version(df: DataFrame, root: str, layout_by: list[str] | None = None,
                    bloom_columns: list[str] | None = None, sort_by: list[str] | None = None,
                    partition_by: str | None = None) -> str:
    """Write ``df`` as a new committed version under ``root`` and return its path.

    ``layout_by`` range-partitions and sorts the rows on those columns so that
    Parquet min/max statistics let key lookups skip most files and row groups.
    ``sort_by`` only sorts within the existing partitions (no extra shuffle),
    for results that are already partitioned by those columns.  ``partition_by``
    gives every value of a column a folder of its own; name it first in
    ``layout_by``, so that a task writes into few folders.
    """
    out = df
    if layout_by:
        out = out.repartitionByRange(*[F.col(c) for c in layout_by]).sortWithinPartitions(*layout_by)
    elif sort_by:
        out = out.sortWithinPartitions(*sort_by)
    writer = out.write.mode("errorifexists")
    for c in bloom_columns or []:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    path = new_version_path(root)
    writer.parquet(path)
    return path


def publish_partitions(df: DataFrame, root: str, part_col: str, sort_by: list[str], dealt: bool = False) -> str:
    """Write ``df`` split by ``part_col`` as one new committed generation under ``root``.

    A generation holds only the partitions present in ``df``; the newest
    committed generation that holds a partition is that partition's current
    content (see ``latest_partition_paths``).  Rows are first dealt to tasks by
    ranges of ``part_col`` and ``sort_by``, so a task writes into few partitions
    and a large partition is shared by several tasks.  ``dealt`` says that they already are.
    """
    path = new_version_path(root)
    order = [part_col, *sort_by]
    (df if dealt else df.repartitionByRange(*order)).sortWithinPartitions(*order).write.mode("errorifexists").partitionBy(part_col).parquet(path)
    return path


def latest_partition_paths(spark: SparkSession, root: str, part_col: str) -> dict[str, str]:
    """Partition value -> folder of its newest committed generation."""
    latest: dict[str, str] = {}
    prefix = f"{part_col}="
    for generation in committed_versions(spark, root):
        fs, p = _fs(spark, generation)
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(prefix):
                latest[name[len(prefix):]] = str(status.getPath().toString())
    return latest


def read_latest_partitions(spark: SparkSession, root: str, part_col: str, schema=None) -> DataFrame | None:
    """The current content of a partitioned table: every partition from its newest generation."""
    paths = list(latest_partition_paths(spark, root, part_col).values())
    if not paths:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*paths)
