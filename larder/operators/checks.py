"""Data-quality checks.

A check returns the violating rows, or is counted inside one aggregate per
table.  A predicate that evaluates to null passes; only the not-null check
catches nulls.  ``summarise`` turns a list of counted checks into report rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.session import deal_evenly

REPLACEMENT_CHARACTER = "�"


@dataclass(frozen=True)
class RowCheck:
    """A per-row rule: ``violation`` is true on a failing row (null passes)."""
    check_name: str
    column_name: str
    violation: Column


def not_null(col: str) -> RowCheck:
    return RowCheck("not_null", col, F.col(col).isNull())


def in_range(col: str, lo, hi, as_date: bool = False) -> RowCheck:
    c = F.col(col).cast("date") if as_date else F.col(col)
    return RowCheck("range", col, ~c.between(F.lit(lo), F.lit(hi)))


def accepted_values(col: str, values: list) -> RowCheck:
    return RowCheck("accepted_values", col, ~F.col(col).isin(values))


def expression(name: str, col: str, predicate: Column) -> RowCheck:
    return RowCheck(name, col, ~predicate)


def has_encoding_error(col: str):
    """True when a value holds U+FFFD, or bytes that are not valid UTF-8 (shown as U+FFFD)."""
    return F.make_valid_utf8(F.col(col)).contains(REPLACEMENT_CHARACTER)


def encoding(col: str) -> RowCheck:
    return RowCheck("encoding", col, has_encoding_error(col))


def count_row_checks(df: DataFrame, table_name: str, checks: list[RowCheck], **figures: Column) -> DataFrame:
    """All row rules of one table counted in a single pass, one report row per rule.

    ``figures`` are aggregates over the same rows, worked out in that pass and added to every report row.
    """
    counts = df.agg(*[F.count_if(c.violation).alias(f"_c{i}") for i, c in enumerate(checks)],
                    *[figure.alias(name) for name, figure in figures.items()])
    entries = [
        F.struct(F.lit(c.check_name).alias("check_name"), F.lit(c.column_name).alias("column_name"),
                 F.col(f"_c{i}").cast("bigint").alias("failures"))
        for i, c in enumerate(checks)
    ]
    return counts.select(F.lit(table_name).alias("table_name"), F.inline(F.array(*entries)), *figures)


def duplicate_groups(df: DataFrame, cols: list[str], skip_nulls: bool = True) -> DataFrame:
    """Each repeated value (or tuple) with its count; nulls group together unless skipped.

    Nearly every row is a group of its own, so grouping before the shuffle would only fill
    memory: the rows are dealt first, in tasks of equal size.
    """
    src = df
    if skip_nulls and len(cols) == 1:
        src = df.where(F.col(cols[0]).isNotNull())
    return deal_evenly(src.select(*cols), *cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def orphans(child: DataFrame, child_col: Column, parent: DataFrame, parent_col: Column) -> DataFrame:
    """Child rows whose non-null reference has no parent (a left anti join)."""
    keyed = child.withColumn("_ref", child_col).where(F.col("_ref").isNotNull())
    parents = parent.select(parent_col.alias("_parent_ref"))
    return keyed.join(parents, F.col("_ref") == F.col("_parent_ref"), "left_anti")


def property_mismatches(child: DataFrame, child_id: str, child_col: str, parent: DataFrame,
                        parent_id: str, parent_col: str) -> DataFrame:
    """Rows whose copied attribute differs from the parent's; nulls and missing parents pass."""
    p = parent.select(F.col(parent_id).alias("_pid"), F.col(parent_col).alias("reference_value"))
    joined = child.join(p, F.col(child_id) == F.col("_pid"), "inner")
    return joined.where(F.col(child_col) != F.col("reference_value"))


def single_count(df: DataFrame, table_name: str, check_name: str, column_name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(table_name).alias("table_name"), F.lit(check_name).alias("check_name"),
        F.lit(column_name).alias("column_name"), "failures")


def with_status(report: DataFrame) -> DataFrame:
    return report.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
