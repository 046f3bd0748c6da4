"""Jobs over a raw landing folder: histories, staging models and marts.

Each job takes ``(spark, raw_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.plans.inputs import RawWarehouse


def _history(table: str):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        return RawWarehouse(spark, raw_dir).history(table)
    job.__name__ = f"history_{table}"
    job.__doc__ = f"Type-2 history of {table}: every version of each key with its validity."
    return job


history_categories = _history("categories")
history_shippers = _history("shippers")
history_employees = _history("employees")
history_customers = _history("customers")
history_products = _history("products")
history_orders = _history("order_headers")
history_order_details = _history("order_details")


def _staging(table: str, name: str):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        return RawWarehouse(spark, raw_dir, enough_tasks=True).stg(table)
    job.__name__ = name
    job.__doc__ = f"Staging model {name} over the current rows of {table}."
    return job


stg_categories = _staging("categories", "stg_categories")
stg_customers = _staging("customers", "stg_customers")
stg_employees = _staging("employees", "stg_employees")
stg_order_details = _staging("order_details", "stg_order_details")
stg_orders = _staging("order_headers", "stg_orders")
stg_products = _staging("products", "stg_products")
stg_shippers = _staging("shippers", "stg_shippers")


def fct_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales fact: one row per current order line."""
    return RawWarehouse(spark, raw_dir).fct_sales()


def dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer dimension: one row per current customer."""
    return RawWarehouse(spark, raw_dir, reuse={"fct_sales"}).dim_customer()


def dim_monthly_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly acquisition cohorts per customer country on a gap-free month grid."""
    return RawWarehouse(spark, raw_dir, reuse={"fct_sales", "customer_stats", "dim_customer"}).dim_monthly_cohorts()
