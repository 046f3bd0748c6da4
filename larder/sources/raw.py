"""The raw landing area: seven tables, one per extract, stamped ``uploaded_at``.

A load holds new and changed records only; the same key can therefore appear
in many loads, and a load may repeat a row exactly.  The current state of a key
is its row from the latest load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions import ntz_literal
from larder.session import deal_to_enough_tasks

LOAD_COLUMN = "uploaded_at"

# Natural key of every raw table.
TABLE_KEYS: dict[str, list[str]] = {
    "categories": ["category_id"],
    "shippers": ["shipper_id"],
    "employees": ["employee_id"],
    "customers": ["customer_id"],
    "products": ["product_id"],
    "order_headers": ["order_id"],
    "order_details": ["order_id", "product_id"],
}

RAW_TABLES = list(TABLE_KEYS)


def table_path(base: str, table: str) -> str:
    return f"{base.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Scan one raw table stored as Parquet under ``base``."""
    return spark.read.parquet(table_path(base, table))


def key_text(table: str) -> F.Column:
    """The key of a row as text; order lines join their two ids with '_'."""
    keys = TABLE_KEYS[table]
    if len(keys) == 1:
        return F.col(keys[0]).cast("string")
    return F.concat_ws("_", *[F.col(k).cast("string") for k in keys])


def latest_rows(df: DataFrame, keys: list[str], load_col: str = LOAD_COLUMN, enough_tasks: bool = False, in_ranges: bool = False) -> DataFrame:
    """Current rows: per key, the row of the latest load (exact repeats once).

    The rows are dealt by the first key column and sorted only after that, in parts whose
    size adaptive execution bounds; sorting them as scanned would take memory for whole
    file splits.  Joins on that column need no further shuffle: order lines stay with
    their order.  With ``enough_tasks`` the rows are counted first, so that no task gets
    more of them as the table grows; such a join may then need another shuffle.
    With ``in_ranges`` they are dealt by ranges of the first key column, ready to be stored so.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(load_col).desc())
    if in_ranges:
        dealt = df.repartitionByRange(keys[0])
    else:
        dealt = deal_to_enough_tasks(df, keys[0]) if enough_tasks else df.repartition(keys[0])
    return dealt.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def rows_until(df: DataFrame, instant: dt.datetime, load_col: str = LOAD_COLUMN) -> DataFrame:
    """Only the rows that were loaded by an instant, that instant included."""
    return df.where(F.col(load_col) <= ntz_literal(instant))


def current_raw(spark: SparkSession, base: str, table: str) -> DataFrame:
    return latest_rows(read_raw(spark, base, table), TABLE_KEYS[table])
