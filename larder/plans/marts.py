"""The three marts: sales fact, customer dimension and monthly acquisition cohorts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.money import TOTAL_TYPE, line_amount, total
from larder.operators.calendar import month_bounds, month_sequence, month_start
from larder.operators.ranking import top_n

NEW_CUSTOMER = "new customer"
RETURNING_CUSTOMER = "returning customer"
DATE_ERROR = "Error! order date before first order date?!"


def enrich_order_lines(lines: DataFrame, orders: DataFrame, products: DataFrame,
                       categories: DataFrame) -> DataFrame:
    """Left-join each order line to its order, product and category.

    Orphan lines survive with null columns.  The product and category tables
    are dimension-sized; adaptive execution broadcasts them when their measured
    size is small and splits the hot product's partition otherwise.
    """
    o = orders.select("order_id", "customer_id", "customer_company_name_cleaned",
                      "customer_country", "order_date")
    p = products.select("product_id", "category_id", F.col("unit_price").alias("unit_price_products"))
    c = categories.select("category_id", "category_name")
    return (
        lines.select("order_id", "product_id", F.col("unit_price").alias("unit_price_orderdetails"),
                     "quantity", "discount")
        .join(o, "order_id", "left")
        .join(p, "product_id", "left")
        .join(c, "category_id", "left")
    )


def first_order_dates(lines: DataFrame, customer: str = "customer_id") -> DataFrame:
    """Earliest order date per customer (null ids form one group).

    A grouped aggregate, not a window: partial aggregation keeps a customer
    with a large share of all orders from landing in one task.
    """
    return lines.groupBy(customer).agg(F.min("order_date").alias("date_of_first_order"))


def new_or_returning(order_date: str = "order_date", first: str = "date_of_first_order"):
    return (
        F.when(F.col(order_date) == F.col(first), F.lit(NEW_CUSTOMER))
        .when(F.col(order_date) > F.col(first), F.lit(RETURNING_CUSTOMER))
        .otherwise(F.lit(DATE_ERROR))
    )


FCT_SALES_COLUMNS = [
    "order_id", "product_id", "category_name", "customer_id", "customer_company_name_cleaned",
    "customer_country", "order_date", "date_of_first_order", "new_customer_bool",
    "elapsed_time_since_first_purchase_for_customer", "unit_price_orderdetails",
    "unit_price_products", "quantity", "discount", "total_amount_od", "total_amount_p",
]


def fct_sales(lines: DataFrame, orders: DataFrame, products: DataFrame,
              categories: DataFrame) -> DataFrame:
    """One row per current order line with customer timing and revenue at both prices.

    ``lines``, ``orders``, ``products`` and ``categories`` are the staging
    models (stg_order_details, stg_orders, stg_products, stg_categories).
    """
    return fact_of_lines(enrich_order_lines(lines, orders, products, categories))


def fact_of_lines(sales: DataFrame) -> DataFrame:
    """The sales fact from order lines that know their order, product and category."""
    return sales_columns(sales.join(first_dates_by_order(sales), "order_id", "left").withColumn(
        "date_of_first_order", F.when(F.col("customer_id").isNull(), first_date_without_customer(sales)).otherwise(F.col("date_of_first_order"))))


def first_dates_by_order(lines: DataFrame) -> DataFrame:
    """For each order with a customer, the date of that customer's first order.

    Only the orders are dealt by customer, so the lines can stay with their order.  Both
    sides of the join need the same columns, so Spark scans and shuffles them once.
    Grouped by order at the end: reports that don't read the date then run without it.
    """
    orders = lines.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id", "order_date").distinct()
    return orders.join(first_order_dates(orders), "customer_id").groupBy("order_id").agg(F.min("date_of_first_order").alias("date_of_first_order"))


def first_date_without_customer(lines: DataFrame) -> Column:
    """The earliest order date of all lines that name no customer.

    Lines without a date can't change it; leaving them out lets Spark reuse what it has
    shuffled for the customers' first orders.
    """
    return lines.where(F.col("customer_id").isNull() & F.col("order_date").isNotNull()).select(F.min("order_date")).scalar()


def sales_with_first_orders(lines: DataFrame) -> DataFrame:
    """The fact's rows from stored order lines, which are dealt by customer to find the first order's date."""
    # A plain key, unique on the right: reports that don't read the first order's date
    # then run without this join, so Spark reads the lines and orders once.
    base = lines.withColumn("_customer", F.coalesce("customer_id", F.lit("\0")))
    return sales_columns(base.join(first_order_dates(base, "_customer"), "_customer", "left"))


def sales_columns(lines: DataFrame) -> DataFrame:
    """Customer timing and revenue at both prices of lines that know the first order's date."""
    return lines.select(
        "order_id", "product_id", "category_name", "customer_id", "customer_company_name_cleaned",
        "customer_country", "order_date", "date_of_first_order",
        new_or_returning().alias("new_customer_bool"),
        F.datediff(F.col("order_date").cast("date"), F.col("date_of_first_order").cast("date"))
        .cast("int").alias("elapsed_time_since_first_purchase_for_customer"),
        "unit_price_orderdetails", "unit_price_products", "quantity", "discount",
        line_amount("unit_price_orderdetails", "quantity", "discount").alias("total_amount_od"),
        line_amount("unit_price_products", "quantity", "discount").alias("total_amount_p"),
    )


def order_totals(sales: DataFrame) -> DataFrame:
    """Revenue of each order at both prices, with its customer and first-order date."""
    return sales.groupBy("customer_id", "order_id", "date_of_first_order").agg(
        total("total_amount_od").alias("total_amount_od"),
        total("total_amount_p").alias("total_amount_p"),
        F.count(F.lit(1)).alias("line_count"),
    )


def customer_order_stats(totals: DataFrame) -> DataFrame:
    """Largest order and total revenue per customer, for both prices."""
    return totals.groupBy("customer_id").agg(
        F.min("date_of_first_order").alias("date_of_first_order"),
        F.max("total_amount_od").cast(TOTAL_TYPE).alias("max_amount_od"),
        F.max("total_amount_p").cast(TOTAL_TYPE).alias("max_amount_p"),
        total("total_amount_od").alias("revenue_od"),
        total("total_amount_p").alias("revenue_p"),
    )


def top_customers_by(stats: DataFrame, revenue: str, n: int = 10) -> DataFrame:
    """The n customers with the highest non-null revenue; ties to the smaller id."""
    ranked = stats.where(F.col("customer_id").isNotNull() & F.col(revenue).isNotNull())
    return top_n(ranked, [F.col(revenue).desc(), F.col("customer_id").asc()], n)


def flag_top_customers(customers: DataFrame, stats: DataFrame, revenue: str, flag: str,
                       n: int = 10) -> DataFrame:
    """True for the top n by revenue, false (never null) for everyone else."""
    top = top_customers_by(stats, revenue, n).select(
        F.col("customer_id").alias("_top_id"), F.lit(True).alias("_is_top"))
    # At most n rows: a proven bound for the broadcast.
    out = customers.join(F.broadcast(top), F.col("customer_id") == F.col("_top_id"), "left")
    return out.withColumn(flag, F.coalesce(F.col("_is_top"), F.lit(False))).drop("_top_id", "_is_top")


def customer_order_counts(orders: DataFrame) -> DataFrame:
    """Order headers per customer, orders without lines included."""
    return (orders.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("number_of_orders")))


DIM_CUSTOMER_COLUMNS = [
    "customer_id", "customer_id_numeric", "company_name_clean", "contact_name_clean",
    "contact_title", "address_clean", "city_clean", "region", "postal_code", "country", "phone",
    "fax", "date_of_first_order", "max_amount_od", "max_amount_p",
    "top_10_customer_by_revenue_od", "top_10_customer_by_revenue_p", "number_of_orders",
]


def dim_customer(customers: DataFrame, orders: DataFrame, sales: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """One row per current customer (``customers`` is stg_customers, ``orders`` stg_orders).

    ``stats`` is customer_order_stats of the fact, where it is already stored.
    """
    stats = stats or customer_order_stats(order_totals(sales))
    dim = customers.join(
        stats.select("customer_id", "date_of_first_order", "max_amount_od", "max_amount_p"),
        "customer_id", "left")
    dim = flag_top_customers(dim, stats, "revenue_od", "top_10_customer_by_revenue_od")
    dim = flag_top_customers(dim, stats, "revenue_p", "top_10_customer_by_revenue_p")
    dim = dim.join(customer_order_counts(orders), "customer_id", "left")
    dim = dim.withColumn("number_of_orders", F.coalesce(F.col("number_of_orders"), F.lit(0)).cast("bigint"))
    return dim.select(*DIM_CUSTOMER_COLUMNS)


def customer_revenue(sales: DataFrame) -> DataFrame:
    """Lifetime totals per customer_id (null id one group)."""
    return sales.groupBy("customer_id").agg(
        total("total_amount_od").alias("total_customer_amount_od"),
        total("total_amount_p").alias("total_customer_amount_p"),
    )


def customer_lifetime_revenue(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Totals per numeric customer id; fact rows of unknown customers form the null group."""
    per_customer = customer_revenue(sales)
    ids = customers.select("customer_id", "customer_id_numeric")
    joined = per_customer.join(ids, "customer_id", "left")
    return joined.groupBy("customer_id_numeric").agg(
        total("total_customer_amount_od").alias("total_customer_amount_od"),
        total("total_customer_amount_p").alias("total_customer_amount_p"),
    )


def cohort_members(dim: DataFrame) -> DataFrame:
    """Customers with a first order, tagged with their acquisition month and own country."""
    return dim.where(F.col("date_of_first_order").isNotNull()).select(
        month_start("date_of_first_order").alias("cohort_month"),
        F.col("country").alias("cohort_country"),
        "customer_id", "customer_id_numeric",
    )


def month_country_grid(dim: DataFrame, sales: DataFrame) -> DataFrame:
    """Every month of a fact order date (first to last, both included) for every country.

    The month bounds are scalar subqueries, so the grid is each distinct
    country expanded by a month sequence: no join is needed to build it.
    """
    lo, hi = month_bounds(sales, "order_date")
    countries = dim.select(F.col("country").alias("cohort_country")).distinct()
    return countries.select(F.explode(month_sequence(lo, hi)).alias("cohort_month"), "cohort_country")


def dim_monthly_cohorts(dim: DataFrame, sales: DataFrame, with_member_ids: bool = True, stats: DataFrame | None = None) -> DataFrame:
    """Acquisition cohorts per month and customer country on a gap-free grid.

    Revenue is the members' lifetime revenue booked to the month they were
    acquired; it is summed per customer first and never derived from the
    member arrays.  ``stats`` is customer_order_stats of the fact, where it is already
    stored: its few rows then give the revenue, instead of all lines.
    """
    amounts = sales if stats is None else stats.select(
        "customer_id", F.col("revenue_od").alias("total_amount_od"), F.col("revenue_p").alias("total_amount_p"))
    members = cohort_members(dim).join(customer_revenue(amounts), "customer_id", "left")
    aggs = [
        F.count("customer_id_numeric").alias("customer_count"),
        F.sum("total_customer_amount_od").alias("_od"),
        F.sum("total_customer_amount_p").alias("_p"),
    ]
    if with_member_ids:
        aggs.append(F.sort_array(F.collect_list("customer_id_numeric")).alias("_ids"))
    cohorts = members.groupBy("cohort_month", "cohort_country").agg(*aggs)
    grid = month_country_grid(dim, sales)
    out = grid.join(cohorts, ["cohort_month", "cohort_country"], "left")
    cols = [
        "cohort_month", "cohort_country",
        F.coalesce(F.col("customer_count"), F.lit(0)).cast("bigint").alias("customer_count"),
    ]
    if with_member_ids:
        cols.append(F.coalesce(F.col("_ids"), F.array().cast("array<bigint>")).alias("customer_ids"))
    cols += [
        F.coalesce(F.col("_od"), F.lit(0)).cast(TOTAL_TYPE).alias("total_cohort_amount_od"),
        F.coalesce(F.col("_p"), F.lit(0)).cast(TOTAL_TYPE).alias("total_cohort_amount_p"),
    ]
    return out.select(*cols).orderBy(F.col("cohort_month").asc(), F.col("cohort_country").asc_nulls_last())
