"""Questions answered from the type-2 histories: state as of an instant, point-in-time
joins, change logs and late arrivals; plus the management chain of employees."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.money import TOTAL_TYPE, line_amount, total
from larder.operators.history import as_of, as_of_join
from larder.plans.inputs import RawWarehouse
from larder.sources.raw import LOAD_COLUMN

CUSTOMER_ATTRIBUTES = ["company_name", "contact_name", "contact_title", "address", "city", "region",
                       "postal_code", "country", "phone", "fax"]


def customers_as_of(spark: SparkSession, raw_dir: str,
                    instant: dt.datetime = dt.datetime(1998, 1, 1)) -> DataFrame:
    """Every customer as it stood at ``instant``; customers first loaded later are absent."""
    history = RawWarehouse(spark, raw_dir).history("customers")
    return as_of(history, instant).select("customer_id", *CUSTOMER_ATTRIBUTES, "valid_from")


def sales_with_customer_as_of_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each current order line with the customer's name, city and country when the order was placed."""
    w = RawWarehouse(spark, raw_dir)
    lines = w.current("order_details").select("order_id", "product_id")
    orders = w.current("order_headers").select(F.col("order_id").alias("_oid"), "customer_id", "order_date")
    facts = lines.join(orders, F.col("order_id") == F.col("_oid"), "left").drop("_oid")
    joined = as_of_join(facts, w.history("customers"), "customer_id", "customer_id", "order_date",
                        ["company_name", "city", "country"], prefix="_c_")
    return joined.select(
        "order_id", "product_id", "customer_id", "order_date",
        F.col("_h_from").alias("customer_valid_from"),
        F.col("_c_company_name").alias("company_name"), F.col("_c_city").alias("city"),
        F.col("_c_country").alias("country"))


def order_price_vs_catalogue_at_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each current order line's price against the catalogue price valid when it was ordered.

    The catalogue price at order time comes from the product history (the
    version whose validity covers the order date), so a negotiated discount
    shows as a gap while a later catalogue rise does not.  The current
    catalogue price is shown beside it.
    """
    w = RawWarehouse(spark, raw_dir)
    lines = w.current("order_details").select("order_id", "product_id", F.col("unit_price").alias("line_unit_price"))
    orders = w.current("order_headers").select(F.col("order_id").alias("_oid"), "order_date")
    facts = lines.join(orders, F.col("order_id") == F.col("_oid"), "left").drop("_oid")
    at_order = as_of_join(facts, w.history("products"), "product_id", "product_id", "order_date",
                          ["unit_price"], prefix="_at_")
    current = w.current("products").select(F.col("product_id").alias("_pid"),
                                            F.col("unit_price").alias("current_catalogue_price"))
    out = at_order.join(current, F.col("product_id") == F.col("_pid"), "left")
    return out.select(
        "order_id", "product_id", "order_date", "line_unit_price",
        F.col("_at_unit_price").alias("catalogue_price_at_order"), "current_catalogue_price",
        (F.col("line_unit_price") - F.col("_at_unit_price")).alias("gap_at_order"))


def catalogue_price_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every change of a product's catalogue price between consecutive versions."""
    history = RawWarehouse(spark, raw_dir).history("products")
    w = Window.partitionBy("product_id").orderBy("valid_from")
    versions = history.select("product_id", F.col("valid_from").alias("changed_at"),
                              F.lag("unit_price").over(w).alias("old_price"),
                              F.col("unit_price").alias("new_price"))
    changed = versions.where(F.col("old_price").isNotNull() & F.col("new_price").isNotNull()
                             & (F.col("old_price") != F.col("new_price")))
    return changed.select("product_id", "changed_at", "old_price", "new_price",
                          (F.col("new_price") / F.col("old_price")).alias("change_ratio"))


def customer_change_log(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Column-level changes between consecutive customer versions (null vs value counts)."""
    history = RawWarehouse(spark, raw_dir).history("customers")
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    prev = history.select("customer_id", "valid_from", F.row_number().over(w).alias("_n"),
                          *CUSTOMER_ATTRIBUTES,
                          *[F.lag(c).over(w).alias(f"_old_{c}") for c in CUSTOMER_ATTRIBUTES])
    changes = F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_old_{c}")),
               F.struct(F.lit(c).alias("column_name"), F.col(f"_old_{c}").alias("old_value"),
                        F.col(c).alias("new_value")))
        for c in CUSTOMER_ATTRIBUTES
    ])
    return (prev.where(F.col("_n") > 1)
            .select("customer_id", F.col("valid_from").alias("changed_at"),
                    F.explode(F.filter(changes, lambda x: x.isNotNull())).alias("_c"))
            .select("customer_id", "changed_at", "_c.column_name", "_c.old_value", "_c.new_value"))


def late_arriving_orders(spark: SparkSession, raw_dir: str, threshold_days: int = 14) -> DataFrame:
    """Orders whose first load came more than ``threshold_days`` days after the order date.

    Instants are compared, so an order loaded two hours after the last of these
    days is late; ``days_late`` counts whole days.
    """
    raw = RawWarehouse(spark, raw_dir).raw("order_headers")
    w = Window.partitionBy("order_id").orderBy(F.col(LOAD_COLUMN).asc())
    first = raw.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    out = first.where(F.col("order_date").isNotNull()).select(
        "order_id", "order_date", F.col(LOAD_COLUMN).alias("first_loaded_at"),
        F.datediff(F.col(LOAD_COLUMN).cast("date"), F.col("order_date").cast("date")).cast("int").alias("days_late"))
    return out.where(F.col("first_loaded_at") > F.col("order_date") + F.make_dt_interval(F.lit(threshold_days)))


def employee_reporting_chain(spark: SparkSession, raw_dir: str, max_steps: int | None = None) -> DataFrame:
    """Depth, top manager and path of every current employee, following reports_to.

    The chain is extended one step per round by a join with the manager
    edges until no chain can grow; a chain that would revisit an employee
    stops and is flagged as a cycle.  The edges table has one row per
    employee, so each round is a plain equi-join.
    """
    w = RawWarehouse(spark, raw_dir)
    cur = w.current("employees").select("employee_id", "reports_to")
    ids = cur.select(F.col("employee_id").alias("_mid"), F.col("employee_id").cast("string").alias("_mtext"))
    edges = cur.join(ids, F.col("reports_to") == F.col("_mtext"), "left").select(
        "employee_id", F.col("_mid").alias("manager_id"))
    state = edges.select("employee_id", "manager_id", F.array("employee_id").alias("path"),
                         F.col("manager_id").alias("_next"), F.lit(False).alias("cycle"))
    step_edges = edges.select(F.col("employee_id").alias("_e"), F.col("manager_id").alias("_m"))
    rounds = 0
    while state.where(F.col("_next").isNotNull()).limit(1).count() > 0:
        if max_steps is not None and rounds >= max_steps:
            break
        seen = F.array_contains("path", F.col("_next"))
        grows = F.col("_next").isNotNull() & ~seen
        state = state.join(step_edges, F.col("_next") == F.col("_e"), "left").select(
            "employee_id", "manager_id",
            F.when(grows, F.concat("path", F.array(F.col("_next")))).otherwise(F.col("path")).alias("path"),
            F.when(grows, F.col("_m")).alias("_next"),
            (F.col("cycle") | (F.col("_next").isNotNull() & seen)).alias("cycle"),
        )
        rounds += 1
        if rounds % 8 == 0:
            state = state.checkpoint()
    return state.select(
        "employee_id", "manager_id", (F.size("path") - 1).cast("int").alias("depth"),
        F.element_at("path", -1).alias("top_id"), "path", "cycle")


def regional_sales_as_recorded(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Yearly sales by the customer's place when ordering, beside the same sales by its place today.

    Amounts are summed per customer and order date before they meet the customer
    history, so a customer with very many lines costs few joined rows.
    """
    w = RawWarehouse(spark, raw_dir)
    amounts = w.current("order_details").groupBy("order_id").agg(
        F.sum(line_amount("unit_price", "quantity", "discount")).alias("amount"))
    orders = w.current("order_headers").where("order_date is not null").select("order_id", "customer_id", "order_date")
    sales = orders.join(amounts, "order_id").groupBy("customer_id", "order_date").agg(total("amount").alias("amount"))
    today = w.current("customers").select("customer_id", F.col("country").alias("today_country"), F.col("region").alias("today_region"))
    placed = as_of_join(sales, w.history("customers"), "customer_id", "customer_id", "order_date",
                        ["country", "region"], prefix="recorded_").join(today, "customer_id", "left")
    none = F.lit(None).cast(TOTAL_TYPE)
    booked = placed.select(F.year("order_date").alias("order_year"), F.inline(F.array(*[
        F.struct(F.col(f"{way}_country").alias("country"), F.col(f"{way}_region").alias("region"),
                 (F.col("amount") if way == "recorded" else none).alias("recorded"),
                 (F.col("amount") if way == "today" else none).alias("today"))
        for way in ("recorded", "today")])))
    zero = F.lit(0).cast(TOTAL_TYPE)
    return booked.groupBy("order_year", "country", "region").agg(
        F.coalesce(total("recorded"), zero).alias("revenue_as_recorded"),
        F.coalesce(total("today"), zero).alias("revenue_today"))
