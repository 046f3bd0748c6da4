"""Per-load feed statistics computed as each raw table's loads stream in."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.checks import union_all
from larder.plans.quality import RELATIONSHIPS
from larder.session import deal_evenly, keep_tasks_small, scratch_path
from larder.sources import store
from larder.sources.raw import LOAD_COLUMN, RAW_TABLES, TABLE_KEYS, read_raw
from larder.streaming.streams import raw_stream, run_to_end


def first_loads(spark: SparkSession, raw_dir: str, table: str, key: str, as_text: bool) -> DataFrame:
    """When each parent key first landed."""
    k = F.col(key).cast("string") if as_text else F.col(key)
    rows = read_raw(spark, raw_dir, table).select(k.alias("_parent"), LOAD_COLUMN)
    return deal_evenly(rows, "_parent").groupBy("_parent").agg(F.min(LOAD_COLUMN).alias("_parent_first"))


def key_statistics(batch: DataFrame, table: str, parents: list[tuple[str, DataFrame]]) -> DataFrame:
    """Rows, and rows with an orphan reference, per load and key in one micro-batch.

    A reference is an orphan when no parent row with that key was loaded at or
    before the child's load; null references are not counted.
    """
    flagged, orphan = batch, F.lit(False)
    for i, (col, first) in enumerate(parents):
        f = first.select(F.col("_parent").alias(f"_p{i}"), F.col("_parent_first").alias(f"_pf{i}"))
        flagged = flagged.join(f, F.col(col) == F.col(f"_p{i}"), "left")
        orphan = orphan | (F.col(col).isNotNull() & (F.col(f"_p{i}").isNull() | (F.col(f"_pf{i}") > F.col(LOAD_COLUMN))))
    return flagged.groupBy(LOAD_COLUMN, *TABLE_KEYS[table]).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(orphan).alias("orphans"))


def load_statistics(counts: DataFrame, table: str) -> DataFrame:
    """One row per load from the key statistics of all micro-batches."""
    keys = TABLE_KEYS[table]
    by_key = deal_evenly(counts, LOAD_COLUMN, *keys).groupBy(LOAD_COLUMN, *keys).agg(F.sum("n").alias("n"), F.sum("orphans").alias("orphans"))
    filled = reduce(and_, [F.col(k).isNotNull() for k in keys])
    return by_key.groupBy(LOAD_COLUMN).agg(
        F.sum("n").alias("row_count"),
        (F.sum("n") - F.count_if(filled)).alias("repeated_keys"),
        F.sum("orphans").alias("orphan_refs"),
    ).select(F.lit(table).alias("table_name"), LOAD_COLUMN, "row_count", "repeated_keys", "orphan_refs")


def load_quality_by_batch(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Null keys aside, how each load of each table looks as it arrives: rows, repeats, orphans.

    Statistics are kept per micro-batch and key, and a replayed micro-batch replaces
    its earlier result, so a load that arrives in several batches still has one row.
    """
    out_dir = out_dir or scratch_path(spark, "load-quality")
    frames = []
    for table in RAW_TABLES:
        parents = []
        for child, ccol, parent, pcol in RELATIONSHIPS:
            if child == table:
                parents.append((ccol, first_loads(spark, raw_dir, parent, pcol, as_text=(child == "employees"))))
        root = f"{out_dir}/stats/{table}"

        def apply(batch: DataFrame, epoch_id: int, table=table, parents=parents, root=root) -> None:
            keep_tasks_small(batch)
            counts = key_statistics(batch, table, parents).withColumn("_batch", F.lit(epoch_id))
            store.publish_partitions(counts, root, "_batch", [LOAD_COLUMN, *TABLE_KEYS[table]])

        run_to_end(raw_stream(spark, raw_dir, table).writeStream.foreachBatch(apply),
                   f"{out_dir}/checkpoints/{table}")
        counts = store.read_latest_partitions(spark, root, "_batch")
        if counts is not None:
            frames.append(load_statistics(counts, table))
    if not frames:
        return spark.createDataFrame([], f"table_name string, {LOAD_COLUMN} timestamp_ntz, row_count bigint, "
                                         "repeated_keys bigint, orphan_refs bigint")
    return union_all(frames)
