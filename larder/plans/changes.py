"""How figures that were reported once have changed since, by late orders and corrections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.money import TOTAL_TYPE, line_amount
from larder.operators.calendar import month_start
from larder.plans.inputs import RawWarehouse
from larder.plans.marts import FCT_SALES_COLUMNS

CLOSING_LAG = dt.timedelta(days=7)
EARLIER_REPORT, LATER_REPORT = dt.datetime(1999, 6, 30), dt.datetime(1999, 9, 30)


def monthly_revenue_restatement(spark: SparkSession, raw_dir: str, lag: dt.timedelta = CLOSING_LAG) -> DataFrame:
    """Revenue of each order month as known when the month closed, and as known now.

    A month closes ``lag`` after its last day.  Every version of an order names its own
    month, and so the instant at which it counts for that month: the versions of orders
    and lines valid then are picked in one join of both histories, together with the
    current ones.  An order that moved to another month counts in each as it stood.
    """
    w = RawWarehouse(spark, raw_dir)
    start = month_start("order_date")
    closing = F.add_months(start, 1).cast("timestamp_ntz") + F.lit(lag)
    orders = w.history("order_headers").where("order_date is not null").select(
        "order_id", start.alias("month_start"), closing.alias("closed_at"), "valid_from", "valid_to")

    def valid(at: str) -> Column:
        return (F.col("valid_from") <= F.col(at)) & (F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to")))

    orders = orders.select("order_id", "month_start", "closed_at", valid("closed_at").alias("closed"), F.col("valid_to").isNull().alias("now"))
    lines = w.history("order_details").select(
        F.col("order_id").alias("line_order"), line_amount("unit_price", "quantity", "discount").alias("amount"), "valid_from", "valid_to")
    both = orders.where("closed or now").join(lines, F.col("order_id") == F.col("line_order")).select(
        "month_start", "closed_at", "order_id", "amount", (F.col("closed") & valid("closed_at")).alias("closed"),
        (F.col("now") & F.col("valid_to").isNull()).alias("now")).where("closed or now")
    # by order first, so that counting distinct orders needs no second copy of the rows
    by_order = both.groupBy("month_start", "closed_at", "order_id").agg(
        *[F.sum(F.when(F.col(state), F.col("amount"))).alias(f"revenue_{state}") for state in ("closed", "now")],
        *[F.max(state).cast("int").alias(f"has_{state}") for state in ("closed", "now")])

    def revenue(state: str) -> Column:
        return F.coalesce(F.sum(f"revenue_{state}"), F.lit(0)).cast(TOTAL_TYPE)

    months = by_order.groupBy("month_start", "closed_at").agg(
        revenue("closed").alias("revenue_at_close"), revenue("now").alias("revenue_now"),
        F.sum("has_closed").alias("orders_at_close"), F.sum("has_now").alias("orders_now"))
    return months.select("month_start", "closed_at", "revenue_at_close", "revenue_now",
                         (F.col("revenue_now") - F.col("revenue_at_close")).cast(TOTAL_TYPE).alias("restatement"), "orders_at_close", "orders_now")


def sales_fact_changes(spark: SparkSession, raw_dir: str, earlier: dt.datetime = EARLIER_REPORT,
                       later: dt.datetime = LATER_REPORT) -> DataFrame:
    """Lines that the sales fact gained or changed between two reports, with the columns that differ.

    Each fact is built from the loads that had arrived by its instant.
    """
    keys = ["order_id", "product_id"]
    values = [c for c in FCT_SALES_COLUMNS if c not in keys]
    before, after = (RawWarehouse(spark, raw_dir, until=at).fct_sales() for at in (earlier, later))
    before = before.select("order_id", F.col("product_id").alias("product_before"), F.struct(*values).alias("before"))
    # Equal products, but not as a key of the join: the lines of both facts then stay with their order.
    same_product = (F.col("a.product_id") <= F.col("b.product_before")) & (F.col("a.product_id") >= F.col("b.product_before"))
    both = after.select(*keys, F.struct(*values).alias("after")).alias("a").join(
        before.alias("b"), (F.col("a.order_id") == F.col("b.order_id")) & same_product, "left").select("a.*", "before")
    differing = F.filter(F.array(*[F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in sorted(values)]),
                         lambda name: name.isNotNull())
    added = F.col("before").isNull()
    changed = both.withColumn("changed_columns", F.when(added, F.array().cast("array<string>")).otherwise(differing)).where(
        added | (F.size("changed_columns") > 0))
    return changed.select(
        *keys, F.when(added, "added").otherwise("altered").alias("change"), "changed_columns",
        *[F.col(f"{state}.total_amount_{price}").alias(f"amount_{price}_{state}") for price in ("od", "p") for state in ("before", "after")])


CAUSES = ["no order", "no customer id", "unknown customer", "no dated order", "no country", "allocated"]


def cohort_revenue_gap(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Where the revenue of the sales fact goes: into a cohort, or the reason why it reaches none."""
    w = RawWarehouse(spark, raw_dir, reuse={"fct_sales"})
    # by customer and order first: the joins then carry one row per order, not per line
    sales = w.fct_sales().groupBy("order_id", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount_od").alias("od"), F.sum("total_amount_p").alias("p"))
    orders = w.current("order_headers").select("order_id", F.lit(True).alias("has_order"))
    customers = w.dim_customer().select("customer_id", F.lit(True).alias("known"), "date_of_first_order", "country")
    joined = sales.join(orders, "order_id", "left").join(customers, "customer_id", "left")
    missing = ["has_order", "customer_id", "known", "date_of_first_order", "country"]
    cause = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(name)) for c, name in zip(missing, CAUSES, strict=False)], F.lit(CAUSES[-1]))

    def revenue(price: str) -> Column:
        return F.coalesce(F.sum(price), F.lit(0)).cast(TOTAL_TYPE).alias(f"revenue_{price}")

    found = joined.withColumn("cause", cause).groupBy("cause", "customer_id").agg(F.sum("n").alias("n"), F.sum("od").alias("od"), F.sum("p").alias("p"))
    all_causes = spark.createDataFrame([(name,) for name in CAUSES], "cause string")
    return all_causes.join(found, "cause", "left").groupBy("cause").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("line_count"), F.count("customer_id").alias("customer_count"), revenue("od"), revenue("p"))


COHORT_REVENUE_GAP = """
WITH f AS ({fct_sales}), d AS ({dim_customer}),
g AS (SELECT f.*, CASE WHEN order_id NOT IN (SELECT order_id FROM order_headers) THEN 'no order' WHEN f.customer_id IS NULL THEN 'no customer id'
                       WHEN d.customer_id IS NULL THEN 'unknown customer' WHEN d.date_of_first_order IS NULL THEN 'no dated order'
                       WHEN d.country IS NULL THEN 'no country' ELSE 'allocated' END AS cause
      FROM f LEFT JOIN d ON f.customer_id = d.customer_id)
SELECT cause, count(g.order_id) AS line_count, count(DISTINCT customer_id) AS customer_count,
       CAST(coalesce(sum(total_amount_od), 0) AS DECIMAL(28, 2)) AS revenue_od, CAST(coalesce(sum(total_amount_p), 0) AS DECIMAL(28, 2)) AS revenue_p
FROM (VALUES ('no order'), ('no customer id'), ('unknown customer'), ('no dated order'), ('no country'), ('allocated')) c (cause)
LEFT JOIN g USING (cause) GROUP BY cause
"""

MONTHLY_REVENUE_RESTATEMENT = """
WITH o AS (SELECT *, lead(uploaded_at) OVER (PARTITION BY order_id ORDER BY uploaded_at) AS until
           FROM (SELECT DISTINCT order_id, order_date, uploaded_at FROM order_headers)),
l AS (SELECT *, lead(uploaded_at) OVER (PARTITION BY order_id, product_id ORDER BY uploaded_at) AS until,
             CAST(round(CAST(unit_price AS DECIMAL(16, 6)) * CAST(quantity AS DECIMAL(11, 0)) * (1 - CAST(discount AS DECIMAL(8, 6))), 2)
                  AS DECIMAL(18, 2)) AS amount
      FROM (SELECT DISTINCT * FROM order_details)),
m AS (SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS month_start FROM o WHERE order_date IS NOT NULL),
c AS (SELECT month_start, CAST(month_start + INTERVAL 1 MONTH + INTERVAL 7 DAY AS TIMESTAMP) AS closed_at FROM m),
closed AS (SELECT c.month_start, count(DISTINCT o.order_id) AS n, sum(l.amount) AS revenue
           FROM c JOIN o ON date_trunc('month', o.order_date) = c.month_start AND o.uploaded_at <= closed_at AND (o.until IS NULL OR o.until > closed_at)
           JOIN l ON l.order_id = o.order_id AND l.uploaded_at <= closed_at AND (l.until IS NULL OR l.until > closed_at) GROUP BY ALL),
latest AS (SELECT c.month_start, count(DISTINCT o.order_id) AS n, sum(l.amount) AS revenue
           FROM c JOIN o ON date_trunc('month', o.order_date) = c.month_start AND o.until IS NULL
           JOIN l ON l.order_id = o.order_id AND l.until IS NULL GROUP BY ALL)
SELECT month_start, closed_at, CAST(coalesce(closed.revenue, 0) AS DECIMAL(28, 2)) AS revenue_at_close,
       CAST(coalesce(latest.revenue, 0) AS DECIMAL(28, 2)) AS revenue_now,
       CAST(coalesce(latest.revenue, 0) - coalesce(closed.revenue, 0) AS DECIMAL(28, 2)) AS restatement,
       coalesce(closed.n, 0) AS orders_at_close, coalesce(latest.n, 0) AS orders_now
FROM c LEFT JOIN closed USING (month_start) LEFT JOIN latest USING (month_start) WHERE closed.n > 0 OR latest.n > 0
"""
