"""Store the loads of the raw tables and prove that the stored rows are the same rows.

A digest adds up two 64-bit hashes of every row, so it depends neither on the order of
the rows nor on their files, but on every value, its column and how often a row occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from larder.operators.checks import union_all
from larder.plans.inputs import RawWarehouse
from larder.session import scratch_path
from larder.sources import store
from larder.sources.raw import LOAD_COLUMN, RAW_TABLES


def contents_digest(columns: list[str]) -> Column:
    """Aggregate: number of rows and the sums of their hashes, as text."""
    # Hashes skip nulls; the flags keep (null, 'x') and ('x', null) apart.
    values = [*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns]]
    sums = [F.coalesce(F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")), F.lit(0)).cast("string") for seed in (1, 2)]
    return F.concat_ws("/", F.count(F.lit(1)).cast("string"), *sums)


def load_digests(rows: DataFrame, name: str) -> DataFrame:
    """Row count and digest of every load in ``rows``."""
    return rows.groupBy(LOAD_COLUMN).agg(F.count(F.lit(1)).alias("row_count"), contents_digest(sorted(rows.columns)).alias(name))


def store_verified(rows: DataFrame, root: str) -> DataFrame:
    """Store a table under ``root`` and return each load's digest before and after.

    The new copy becomes visible only if every load reads back unchanged and the rows
    that went into the files are those that the digests were taken from.  Otherwise the
    job stops and the previous copy stays.
    """
    spark, columns = rows.sparkSession, sorted(rows.columns)
    digests = scratch_path(spark, "load-digests")
    load_digests(rows, "source_digest").write.parquet(digests)
    source = spark.read.parquet(digests)
    written = Observation()
    path = store.publish_version(rows.observe(written, contents_digest(columns).alias("digest")), f"{root}/versions")
    stored = load_digests(spark.read.parquet(path), "stored_digest")
    report = scratch_path(spark, "load-report")
    source.join(stored.withColumnRenamed("row_count", "stored_count"), LOAD_COLUMN, "full").write.parquet(report)
    report = spark.read.parquet(report)
    if report.where("not source_digest <=> stored_digest").count() or written.get["digest"] != _added_up(source):
        raise RuntimeError(f"load of {root} stopped: the stored rows differ from their source")
    store.release_together(spark, root, {"table": path})
    return report.select(LOAD_COLUMN, "row_count", "source_digest", "stored_digest")


def _added_up(digests: DataFrame) -> str:
    """The digest of all loads together."""
    parts = F.split("source_digest", "/")
    sums = digests.agg(*[F.coalesce(F.sum(parts[k].cast("decimal(38,0)")), F.lit(0)).cast("string") for k in range(3)]).first()
    return "/".join(sums)


def verify_load_contents(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Store all raw tables under ``root``; one row per table and load with both digests."""
    root = root or scratch_path(spark, "verified-raw")
    w = RawWarehouse(spark, raw_dir)
    return union_all([store_verified(w.raw(table), f"{root}/{table}").select(
        F.lit(table).alias("table_name"), LOAD_COLUMN, "row_count", "source_digest", "stored_digest") for table in RAW_TABLES])
