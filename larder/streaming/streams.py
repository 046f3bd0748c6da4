"""Stream sources over raw landing folders and a helper to run a query to the end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from larder.sources.raw import read_raw
from larder.sources.store import is_folder


def raw_stream(spark: SparkSession, raw_dir: str, table: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one raw table, ``<table>.parquet`` in ``raw_dir``: one file, or a folder as files land in it."""
    schema = read_raw(spark, raw_dir, table).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{raw_dir}/{table}.parquet"
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(raw_dir)  # a stream's path must be a folder


def landing_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a folder that receives one Parquet file (or folder of files) per load."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``.

    A restarted run with the same checkpoint resumes after the last committed
    micro-batch, so no load is applied twice or lost.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
