"""Month spines and month arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_start(col: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c.cast("date"), "month")


def month_bounds(df: DataFrame, ts_col: str) -> tuple[Column, Column]:
    """First and last month of a column as scalar subqueries (evaluated once, no join)."""
    months = df.select(month_start(ts_col).alias("_m"))
    return months.select(F.min("_m")).scalar(), months.select(F.max("_m")).scalar()


def month_sequence(lo: Column, hi: Column) -> Column:
    """Array of month starts from lo to hi, both included; null when a bound is null."""
    return F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))


def month_spine(df: DataFrame, ts_col: str, include_last: bool = True) -> DataFrame:
    """One row per calendar month from the first to the last month of ``ts_col``."""
    months = df.select(month_start(ts_col).alias("_m")).where(F.col("_m").isNotNull())
    bounds = months.agg(F.min("_m").alias("_lo"), F.max("_m").alias("_hi"))
    spine = bounds.select(F.explode(month_sequence(F.col("_lo"), F.col("_hi"))).alias("month_start"))
    if not include_last:
        spine = spine.where(F.col("month_start") < months.select(F.max("_m")).scalar())
    return spine


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from one month start to another."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def last_complete_month(df: DataFrame, ts_col: str = "order_date") -> Column:
    """First day of the last calendar month fully covered by ``ts_col`` (a scalar subquery)."""
    latest = df.select(F.max(F.col(ts_col).cast("date")).alias("_d"))
    return latest.select(F.when(F.last_day("_d") == F.col("_d"), F.trunc("_d", "month"))
                         .otherwise(F.add_months(F.trunc("_d", "month"), -1))).scalar()
