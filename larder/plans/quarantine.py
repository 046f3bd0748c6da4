"""Split the current raw rows into accepted and rejected ones.

Each run judges all current rows anew, so a row that was rejected for a missing parent
is accepted by the first run after the parent arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.checks import union_all
from larder.plans.inputs import RawWarehouse
from larder.plans.quality import RELATIONSHIPS, row_checks
from larder.session import scratch_path
from larder.sources import store
from larder.sources.raw import RAW_TABLES, key_text

# Names of the rules behind the declared checks.
RULES = {"not_null": "null", "range": "range", "accepted_values": "range", "expression": "sequence", "encoding": "encoding"}


def with_broken_rules(w: RawWarehouse, table: str) -> DataFrame:
    """The current rows of a table with the list of rules they break, as 'column:rule'."""
    rows = w.current(table)
    columns = rows.columns
    broken: list[Column] = [F.when(check.violation, F.lit(f"{check.column_name}:{RULES[check.check_name]}")) for check in row_checks(table)]
    for n, (_, column, parent, key) in enumerate(r for r in RELATIONSHIPS if r[0] == table):
        # a parent's current rows are unique by key, so no row is doubled
        parent_key = F.col(key).cast(rows.schema[column].dataType)
        rows = rows.join(w.current(parent).select(parent_key.alias(f"_parent{n}")), F.col(column) == F.col(f"_parent{n}"), "left")
        broken.append(F.when(F.col(column).isNotNull() & F.col(f"_parent{n}").isNull(), F.lit(f"{column}:reference")))
    rules = F.array_sort(F.array_distinct(F.filter(F.array(*broken), lambda rule: rule.isNotNull())))
    return rows.select(*columns, (rules if broken else F.array().cast("array<string>")).alias("broken_rules"))


def split_rows(w: RawWarehouse, table: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Store a table's accepted and rejected rows apart, in one pass, and return both.

    Both parts become visible together, so a reader never misses a row or sees it twice.
    """
    judged = with_broken_rules(w, table).withColumn("accepted", F.size("broken_rules") == 0)
    path = store.publish_version(judged, root, partition_by="accepted")
    stored = w.spark.read.schema(judged.schema).parquet(path)
    return stored.where("accepted").drop("accepted", "broken_rules"), stored.where("not accepted").drop("accepted")


def quarantine_invalid_rows(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Split all raw tables under ``root`` and list the rejected rows with every rule they break."""
    root = root or scratch_path(spark, "quarantine")
    w = RawWarehouse(spark, raw_dir)
    return union_all([split_rows(w, table, f"{root}/{table}")[1].select(
        F.lit(table).alias("table_name"), key_text(table).alias("row_key"), "broken_rules") for table in RAW_TABLES])


# Takes the listings of single faults by name.
QUARANTINE_INVALID_ROWS = """
SELECT table_name, row_key, list_sort(list(DISTINCT rule)) AS broken_rules FROM (
  SELECT table_name, row_key, column_name || ':null' AS rule FROM ({null_required_columns})
  UNION ALL SELECT split_part(relationship, '.', 1), child_key, split_part(relationship, '.', 2) || ':reference' FROM ({orphan_references})
  UNION ALL SELECT table_name, row_key, column_name || ':range' FROM ({out_of_range_values})
  UNION ALL SELECT 'order_headers', CAST(order_id AS VARCHAR), replace(rule, '_before_order', '_date:sequence') FROM ({order_date_sequence_violations})
  UNION ALL SELECT table_name, row_key, column_name || ':encoding' FROM ({encoding_errors}))
GROUP BY ALL
"""
