"""Deal documents into shards of nearly equal bytes by range partitioning.

Splitters come from a sample of keys drawn in proportion to size, so ranges
between quantiles of the sample hold about equal bytes.  The ranges are then
measured; overfull ones are sampled again and subdivided.  Running sums inside
the ranges turn them into shards whose sizes differ by about one document.

The key puts equal texts next to each other in hash order, and tells them apart
by document id, so even a text that makes up a third of the corpus is divided.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.session import scratch_path

RANGES_PER_SHARD = 8
SAMPLES_PER_RANGE = 50
ROWS_PER_RANGE = 2_000_000
OVERFULL = 1.5  # times the mean size of a range


def _in_range(bounds: list[int]) -> Column:
    """Number of the range that a key lies in; ``bounds`` are the first keys of all but the first."""
    edges = np.array(bounds, np.int64)

    @F.pandas_udf("int")
    def find(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, key.to_numpy(), side="right").astype(np.int32))

    return find("key")


def _splitters(rows: DataFrame, total: int, ranges: int, salt: int) -> list[int]:
    """Quantiles of a sample of keys in which a row's chance grows with its size."""
    wanted = ranges * SAMPLES_PER_RANGE
    chance = F.pmod(F.xxhash64("key", "doc_id", F.lit(salt)), F.lit(1 << 30)) / float(1 << 30)
    expected = F.col("size") * (wanted / max(total, 1))
    drawn = rows.where(chance < expected).select("key", F.greatest(expected, F.lit(1.0)).alias("weight")).toPandas()
    if drawn.empty:
        return []
    drawn = drawn.sort_values("key")
    at = np.searchsorted(drawn["weight"].cumsum(), drawn["weight"].sum() * np.arange(1, ranges) / ranges)
    return sorted(set(drawn["key"].to_numpy()[at].tolist()))


def shard_documents(docs: DataFrame, shards: int = 40, *, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Give every document a shard from 0 to ``shards - 1`` and a slot in it.

    A document's size is its text's UTF-8 bytes plus 16 for its entry; a null
    text counts as empty.  Other columns are ignored, repeated rows each get a
    slot, and an empty table gives no rows.

    Result: doc_id, size, text_crc32, shard, slot (gapless from 0 in each shard).
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    path = scratch_path(spark, "document-sizes")
    low = (1 << 24) - 1
    docs.select(
        F.col(id_column).alias("doc_id"), (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64(F.col(id_column)).bitwiseAND(F.lit(low))).alias("key"),
    ).write.parquet(path)
    rows = spark.read.parquet(path)
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    ranges = max(shards * RANGES_PER_SHARD, count // ROWS_PER_RANGE)

    def measured(bounds: list[int]) -> dict:
        sizes = rows.groupBy(_in_range(bounds).alias("range")).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
        return {r["range"]: r for r in sizes.collect()}  # one row per range

    bounds = _splitters(rows, total, ranges, 0)
    sizes = measured(bounds)
    for again in range(1, 10):
        overfull = [r for r in sizes.values() if r["n"] > 1 and r["size"] > OVERFULL * total / ranges]
        held = rows.where(_in_range(bounds).isin([r["range"] for r in overfull])) if overfull else None
        more = _splitters(held, sum(r["size"] for r in overfull), 4 * len(overfull), again) if overfull else []
        if not set(more) - set(bounds):
            break
        bounds = sorted({*bounds, *more})
        sizes = measured(bounds)

    before, start = {}, (0, 0)
    for k in sorted(sizes):
        before[k] = start
        start = (start[0] + sizes[k]["size"], start[1] + sizes[k]["n"])
    offsets = spark.createDataFrame([(k, *v) for k, v in before.items()], "range int, bytes_before bigint, rows_before bigint")
    inside = Window.partitionBy("range").orderBy("key", "doc_id", "text_crc32")
    middle = F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    path = scratch_path(spark, "document-shards")
    (
        rows.withColumn("range", _in_range(bounds)).join(F.broadcast(offsets), "range")
        .withColumn("shard", F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int"))
        .withColumn("place", F.col("rows_before") + F.row_number().over(inside) - 1)
        .select("doc_id", "size", "text_crc32", "shard", "place").write.parquet(path)
    )
    placed = spark.read.parquet(path)
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))  # one row per shard
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deal ``documents`` into 40 shards of nearly equal bytes."""
    return shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
