"""Row numbers over whole tables without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row into one
task.  Here the rows are range-partitioned on the sort order, numbered inside
each partition, and shifted by the row counts of the partitions before them.
Only one small row per partition (and group) meets on the driver side of the
plan; the rows themselves never leave their partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.session import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def global_row_number(df: DataFrame, order_by: list[Column], name: str = "row_number",
                      group_by: list[str] | None = None) -> DataFrame:
    """Add ``name`` = 1..n in ``order_by`` order, restarting for each ``group_by`` value.

    ``order_by`` must make the order total (end it with a unique key), so the
    numbering is repeatable.  Null group values form one group.
    """
    groups = list(group_by or [])
    sort_exprs = [F.col(g).asc_nulls_first() for g in groups] + list(order_by)
    checkpoint_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(*sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .withColumn("_mid", F.monotonically_increasing_id())
        # Reliable checkpoint: fixes the ids and cuts the lineage, so a lost
        # executor cannot make the counts and the rows disagree.
        .checkpoint(eager=True)
    )
    pid = F.shiftright(F.col("_mid"), _POSITION_BITS)
    pos = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    stats = ranged.groupBy(pid.alias("_pid"), *groups).agg(
        F.min(pos).alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    stats = stats.select("_pid", *[F.col(g).alias(f"_g_{g}") for g in groups], "_first", "_before")
    if not groups:
        # One row per partition: bounded by the partition count.
        stats = F.broadcast(stats)
    cond = F.col("_pid") == F.col("_spid")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    numbered = (
        ranged.withColumn("_spid", pid)
        .join(stats, cond, "inner")
        .withColumn(name, (F.col("_before") + (pos - F.col("_first")) + 1).cast("bigint"))
    )
    return numbered.drop("_mid", "_spid", "_pid", "_first", "_before", *[f"_g_{g}" for g in groups])


def top_n(df: DataFrame, order_by: list[Column], n: int) -> DataFrame:
    """The first n rows in order: a distributed take-ordered (partial top-n per task)."""
    return df.orderBy(*order_by).limit(n)


def top_n_per_group(df: DataFrame, group_by: list[str], order_by: list[Column], n: int,
                    name: str = "position") -> DataFrame:
    """Positions 1..n within each group.

    ``row_number() <= n`` lets Spark keep only n rows per group in each task
    before the shuffle, so a large group costs at most n rows per task.
    """
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w).cast("bigint")).where(F.col(name) <= n)
