"""Staging models: current rows of each raw table, renamed and cleaned.

Each function takes the *current* rows of its table (for example
``current_versions(history)`` or ``latest_rows(raw, keys)``) and returns a lazy
DataFrame; the warehouse refresh publishes them as views over the histories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.binary import decode_hex_text
from larder.functions.phones import dialling_code, to_e164
from larder.functions.text import local_and_clean, transliterate
from larder.operators.ranking import global_row_number


def stg_categories(current: DataFrame) -> DataFrame:
    return current.select(
        "category_id", "category_name", "description",
        decode_hex_text("picture").alias("picture"),
    )


def stg_customers(current: DataFrame) -> DataFrame:
    """Customers with a gap-free numeric id (ascending customer_id), cleaned text and E.164 phones."""
    numbered = global_row_number(current, [F.col("customer_id").asc()], name="customer_id_numeric")
    return numbered.select(
        "customer_id",
        "customer_id_numeric",
        *local_and_clean(numbered, {
            "company_name": ("company_name_local", "company_name_clean"),
            "contact_name": ("contact_name_local", "contact_name_clean"),
        }),
        "contact_title",
        *local_and_clean(numbered, {
            "address": ("address_local", "address_clean"),
            "city": ("city_local", "city_clean"),
        }),
        "region", "postal_code", "country", "phone",
        to_e164("phone", dialling_code("country")).alias("phone_e164"),
        "fax",
    )


def stg_employees(current: DataFrame) -> DataFrame:
    return current.select(
        "employee_id",
        *local_and_clean(current, {
            "first_name": ("first_name_local", "first_name_clean"),
            "last_name": ("last_name_local", "last_name_clean"),
        }),
        "birth_date", "hire_date",
        *local_and_clean(current, {
            "address": ("address_local", "address_clean"),
            "city": ("city_local", "city_clean"),
        }),
        "region", "postal_code", "country", "home_phone", "extension",
        decode_hex_text("photo").alias("photo"),
        "photo_path",
    )


def stg_order_details(current: DataFrame) -> DataFrame:
    return current.select("order_id", "product_id", "unit_price", "quantity", "discount")


def fulfilment_columns() -> list:
    """shipped_bool, processing_time (days) and delayed_bool; the last two null when a date is."""
    return [
        F.col("shipped_date").isNotNull().alias("shipped_bool"),
        F.datediff(F.col("shipped_date").cast("date"), F.col("order_date").cast("date"))
        .cast("int").alias("processing_time"),
        (F.col("shipped_date") > F.col("required_date")).alias("delayed_bool"),
    ]


def stg_orders(current: DataFrame) -> DataFrame:
    """Orders with the shipping fields renamed to customer fields and fulfilment measures."""
    return current.select(
        "order_id", "customer_id", "employee_id", "order_date", "required_date", "shipped_date",
        "ship_via", "freight",
        F.col("ship_name").alias("customer_company_name_local"),
        transliterate("ship_name").alias("customer_company_name_cleaned"),
        *local_and_clean(current, {
            "ship_address": ("customer_address_local", "customer_address_clean"),
            "ship_city": ("customer_city_local", "customer_city_clean"),
        }),
        F.col("ship_region").alias("customer_region"),
        F.col("ship_postal_code").alias("customer_postal_code"),
        F.col("ship_country").alias("customer_country"),
        *fulfilment_columns(),
    )


ORDER_COLUMNS_OF_SALES = ["order_id", "customer_id", "order_date", "ship_name", "ship_country"]


def orders_of_sales(current: DataFrame) -> DataFrame:
    """The columns of ``stg_orders`` that the sales fact shows, from ``ORDER_COLUMNS_OF_SALES`` alone."""
    return current.select("order_id", "customer_id", transliterate("ship_name").alias("customer_company_name_cleaned"),
                          F.col("ship_country").alias("customer_country"), "order_date")


def inventory_columns() -> list:
    return [
        F.col("discontinued").eqNullSafe(F.lit(1)).alias("discontinued_bool"),
        (F.col("units_in_stock") < F.col("units_on_order")).alias("backorders_bool"),
        (F.col("units_in_stock") < F.col("reorder_level")).alias("reorder_necessary_bool"),
    ]


def stg_products(current: DataFrame) -> DataFrame:
    return current.select(
        "product_id",
        *local_and_clean(current, {"product_name": ("product_name_local", "product_name_clean")}),
        "category_id", "quantity_per_unit", "unit_price", "units_in_stock", "units_on_order",
        "reorder_level",
        *inventory_columns(),
    )


def stg_shippers(current: DataFrame) -> DataFrame:
    return current.select(
        "shipper_id",
        *local_and_clean(current, {"company_name": ("company_name_local", "company_name_clean")}),
        "phone",
    )


STAGING_MODELS = {
    "categories": ("stg_categories", stg_categories),
    "customers": ("stg_customers", stg_customers),
    "employees": ("stg_employees", stg_employees),
    "order_details": ("stg_order_details", stg_order_details),
    "order_headers": ("stg_orders", stg_orders),
    "products": ("stg_products", stg_products),
    "shippers": ("stg_shippers", stg_shippers),
}
