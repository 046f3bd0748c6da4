"""Loading CSV extracts whose quoted fields run over several lines.

A line break inside quotes belongs to its field, so only reading a file from its start
tells where a record ends: Spark gives each file to one task and the files to many.
Values stay as they are, character by character; all columns are text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions import ntz_literal
from larder.session import scratch_path
from larder.sources import store
from larder.sources.csv_extracts import NULL_TOKEN, snake_case
from larder.sources.raw import LOAD_COLUMN

REPORT = "file_name string, rows_read bigint, rows_stored bigint, status string, uploaded_at timestamp_ntz"


def read_multiline_csv(spark: SparkSession, paths: list[str], columns: list[str], bad_record: str | None = None) -> DataFrame:
    """All records of CSV files with a header, as text columns in the given order.

    Empty text and the text NULL are null.  With ``bad_record``, records that do not
    have exactly these columns show their text in a column of that name; without it
    they stop the job.
    """
    fields = [T.StructField(c, T.StringType()) for c in [*columns, *([bad_record] if bad_record else [])]]
    reader = (spark.read.schema(T.StructType(fields)).option("header", True).option("multiLine", True).option("lineSep", "\n")
              .option("escape", '"').option("nullValue", NULL_TOKEN).option("emptyValue", "")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("mode", "PERMISSIVE" if bad_record else "FAILFAST"))
    if bad_record:
        reader = reader.option("columnNameOfCorruptRecord", bad_record)
    return reader.csv(paths).withColumns({c: F.nullif(F.col(c), F.lit("")) for c in columns})


def load_multiline_extracts(spark: SparkSession, csv_dir: str, target: str, columns: list[str],
                            loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load every ``*.csv`` of a folder into the raw table ``target`` and report each file.

    ``columns`` are the header names that a file must have, in order (``customerID``
    becomes ``customer_id``).  Files count as loaded a second apart, in the order of
    their names, the first at ``loaded_at``: each has one load time, and of two files
    the later one is newer.  A file with another header, or with a record that does not
    parse, is skipped and reported as failed.  If the stored rows of any file are not as
    many as the records in it, the load fails and the table keeps its previous rows.
    """
    start = loaded_at or dt.datetime.now().replace(microsecond=0)
    files = store.list_files(spark, csv_dir, ".csv")
    times = {path: start + dt.timedelta(seconds=n) for n, path in enumerate(files)}
    headers = {path: [c.strip('"') for c in store.first_line(spark, path).lstrip("﻿").rstrip("\r").split(",")] for path in files}
    matching = [path for path in files if headers[path] == columns]
    names = [snake_case(c) for c in columns]
    counts, stored = {}, {}
    if matching:
        records = read_multiline_csv(spark, matching, names, bad_record="_bad").withColumn("_file", F.col("_metadata.file_name"))
        staged = scratch_path(spark, "multiline-extracts")
        records.write.parquet(staged)
        records = spark.read.parquet(staged)
        # one row per file
        by_file = records.groupBy("_file").agg(F.count(F.lit(1)).alias("n"), F.count("_bad").alias("bad")).collect()
        counts = {r["_file"]: r["n"] for r in by_file}
        bad = {r["_file"] for r in by_file if r["bad"]}
        good = [(_name(path), times[path]) for path in matching if _name(path) not in bad]
        loads = spark.createDataFrame(good, f"_file string, {LOAD_COLUMN} timestamp_ntz")
        version = store.publish_version(records.join(F.broadcast(loads), "_file").select(*names, LOAD_COLUMN), f"{target}/versions")
        in_table = {r[0]: r[1] for r in spark.read.parquet(version).groupBy(LOAD_COLUMN).count().collect()}
        stored = {name: in_table.get(at, 0) for name, at in good}
        sources = read_multiline_csv(spark, [p for p in matching if _name(p) in stored], names) if stored else None
        found = {r[0]: r[1] for r in sources.groupBy("_metadata.file_name").count().collect()} if stored else {}
        if wrong := [name for name, n in stored.items() if n != found.get(name, 0)]:
            raise RuntimeError(f"load stopped: stored and source counts differ for {wrong}")
        store.release_together(spark, target, {"table": version})
    rows = [(_name(p), counts.get(_name(p)), stored.get(_name(p)), "loaded" if _name(p) in stored else "failed", times[p]) for p in files]
    return spark.createDataFrame(rows, REPORT)


def _name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def read_loaded(spark: SparkSession, target: str) -> DataFrame | None:
    """The rows that the last complete load left in ``target``."""
    return store.read_released(spark, target, "table")
