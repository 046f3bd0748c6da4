"""Sales analyses built on the sales fact, the staging models and the current raw rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions import ntz_literal
from larder.functions.money import TOTAL_TYPE, total
from larder.functions.phones import dialling_code, to_e164
from larder.operators.calendar import last_complete_month, month_spine, month_start, months_between_starts
from larder.operators.checks import union_all
from larder.operators.ranking import global_row_number, top_n, top_n_per_group
from larder.plans import marts
from larder.plans.inputs import RawWarehouse
from larder.sources.raw import LOAD_COLUMN, RAW_TABLES, key_text


def _w(spark, raw_dir) -> RawWarehouse:
    return RawWarehouse(spark, raw_dir)


def customer_revenue_totals(fct: DataFrame) -> DataFrame:
    """Revenue per non-null customer_id at both prices."""
    return fct.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        total("total_amount_od").alias("revenue_od"), total("total_amount_p").alias("revenue_p"))


def customer_revenue_rank(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every customer of the fact ranked by revenue, once per price source."""
    # read three times below, so computed once
    stats = customer_revenue_totals(_w(spark, raw_dir).fct_sales()).checkpoint(eager=True)
    out = stats
    for suffix in ["od", "p"]:
        rev = f"revenue_{suffix}"
        ranked = global_row_number(
            stats.where(F.col(rev).isNotNull()).select("customer_id", rev),
            [F.col(rev).desc(), F.col("customer_id").asc()], name=f"rank_{suffix}",
        ).select(F.col("customer_id").alias(f"_id_{suffix}"), f"rank_{suffix}")
        out = out.join(ranked, F.col("customer_id") == F.col(f"_id_{suffix}"), "left").drop(f"_id_{suffix}")
    return out.select("customer_id", "revenue_od", "revenue_p", "rank_od", "rank_p")


def top_customers(spark: SparkSession, raw_dir: str, n: int = 10) -> DataFrame:
    """The n customers with the highest revenue, per price source."""
    # read twice below, so computed once
    stats = customer_revenue_totals(_w(spark, raw_dir).fct_sales()).checkpoint(eager=True)
    frames = []
    for suffix in ["od", "p"]:
        rev = f"revenue_{suffix}"
        order = [F.col(rev).desc(), F.col("customer_id").asc()]
        best = top_n(stats.where(F.col(rev).isNotNull()), order, n)
        # at most n rows, so numbering them in one partition is bounded
        frames.append(best.select(
            F.lit(suffix).alias("price_source"),
            F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"),
            "customer_id", F.col(rev).alias("revenue")))
    return union_all(frames)


def order_revenue_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.order_totals(_w(spark, raw_dir).fct_sales())


def customer_lifetime_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _w(spark, raw_dir)
    return marts.customer_lifetime_revenue(w.fct_sales(), w.stg("customers"))


def sales_month_spine(spark: SparkSession, raw_dir: str) -> DataFrame:
    return month_spine(_w(spark, raw_dir).fct_sales(), "order_date")


def cohort_member_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per cohort member (array repeats once) with its lifetime totals."""
    w = RawWarehouse(spark, raw_dir, reuse={"fct_sales", "dim_customer"})
    cohorts = w.dim_monthly_cohorts()
    lifetime = marts.customer_lifetime_revenue(w.fct_sales(), w.stg("customers")).where(
        F.col("customer_id_numeric").isNotNull())
    members = cohorts.select("cohort_month", "cohort_country",
                             F.explode(F.array_distinct("customer_ids")).alias("customer_id_numeric"))
    out = members.join(lifetime, "customer_id_numeric", "left")
    return out.select(
        "cohort_month", "cohort_country", "customer_id_numeric",
        F.coalesce("total_customer_amount_od", F.lit(0)).cast(TOTAL_TYPE).alias("total_customer_amount_od"),
        F.coalesce("total_customer_amount_p", F.lit(0)).cast(TOTAL_TYPE).alias("total_customer_amount_p"),
    )


# (table, phone column, country column or fixed country) for every phone number held.
PHONE_SOURCES = [
    ("customers", "phone", ("column", "country")),
    ("customers", "fax", ("column", "country")),
    ("employees", "home_phone", ("column", "country")),
    ("shippers", "phone", ("fixed", "USA")),
]


def phone_numbers_e164(spark: SparkSession, raw_dir: str) -> DataFrame:
    """International form of every phone and fax number of customers, employees and shippers."""
    w = _w(spark, raw_dir)
    frames = []
    for table in ["customers", "employees", "shippers"]:
        sources = [(c, country) for t, c, country in PHONE_SOURCES if t == table]
        entries = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"),
                     dialling_code(F.col(country[1]) if country[0] == "column" else F.lit(country[1]))
                     .alias("dialling_code"))
            for c, country in sources
        ])
        frames.append(w.current(table).select(
            F.lit(table).alias("table_name"), key_text(table).alias("row_key"), F.inline(entries)))
    out = union_all(frames)
    return out.select("table_name", "column_name", "row_key", "raw_value", "dialling_code",
                      to_e164("raw_value", F.col("dialling_code")).alias("e164"))


def _dated(fct: DataFrame) -> DataFrame:
    return fct.where(F.col("order_date").isNotNull())


def monthly_sales_by_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    fct = _dated(_w(spark, raw_dir).fct_sales())
    return fct.groupBy(month_start("order_date").alias("month_start"), "customer_country").agg(
        total("total_amount_od").alias("revenue_od"), total("total_amount_p").alias("revenue_p"),
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"))


def monthly_sales_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    fct = _dated(_w(spark, raw_dir).fct_sales())
    return fct.groupBy(month_start("order_date").alias("month_start"), "category_name").agg(
        total("total_amount_od").alias("revenue_od"), total("total_amount_p").alias("revenue_p"),
        F.sum("quantity").cast("bigint").alias("units"))


def top_products_by_category(spark: SparkSession, raw_dir: str, n: int = 5) -> DataFrame:
    """The n best-selling products of each category by line-price revenue."""
    fct = _w(spark, raw_dir).fct_sales()
    per_product = fct.groupBy("category_name", "product_id").agg(total("total_amount_od").alias("revenue_od"))
    ranked = top_n_per_group(per_product.where(F.col("revenue_od").isNotNull()), ["category_name"],
                             [F.col("revenue_od").desc(), F.col("product_id").asc()], n)
    return ranked.select("category_name", "position", "product_id", "revenue_od")


def shipper_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    orders = _w(spark, raw_dir).stg("order_headers").where(F.col("order_date").isNotNull())
    return orders.groupBy("ship_via", F.year("order_date").alias("order_year")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("shipped_bool")).alias("shipped"),
        F.try_divide(F.count_if(F.col("delayed_bool")).cast("double"),
                     F.count("delayed_bool").cast("double")).alias("late_share"),
        F.avg("processing_time").alias("mean_processing_days"),
        F.sum("freight").alias("freight_total"),
    )


def employee_sales_by_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _w(spark, raw_dir)
    fct = w.fct_sales().select("order_id", "order_date", "total_amount_od")
    orders = w.current("order_headers").select(F.col("order_id").alias("_oid"), "employee_id")
    employees = w.current("employees").select(F.col("employee_id").alias("_eid"), "last_name")
    per = (fct.join(orders, F.col("order_id") == F.col("_oid"), "left")
           .groupBy("employee_id", F.year("order_date").alias("order_year"))
           .agg(F.count_distinct("order_id").alias("order_count"), total("total_amount_od").alias("revenue_od")))
    out = per.join(employees, F.col("employee_id") == F.col("_eid"), "left")
    return out.select("employee_id", "order_year", "last_name", "order_count", "revenue_od")


def customer_order_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Days since the customer's previous (strictly earlier) order date, per order.

    The window runs over distinct (customer, date) pairs, which are at most one
    per calendar day for even the busiest customer; the orders join back on both.
    """
    orders = _w(spark, raw_dir).current("order_headers").where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    ).select("order_id", "customer_id", "order_date")
    days = orders.select("customer_id", "order_date").distinct()
    days = days.withColumn("previous_order_date", F.lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")))
    out = orders.join(days, ["customer_id", "order_date"], "inner")
    return out.select(
        "order_id", "customer_id", "order_date", "previous_order_date",
        F.datediff(F.col("order_date").cast("date"), F.col("previous_order_date").cast("date"))
        .cast("int").alias("days_since_previous"))


def cohort_retention_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Active customers of each acquisition cohort by months since acquisition."""
    fct = _w(spark, raw_dir).fct_sales().where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    active = fct.select("customer_id", month_start("order_date").alias("order_month")).distinct()
    cohort = active.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    matrix = (active.join(cohort, "customer_id")
              .groupBy("cohort_month", months_between_starts(F.col("order_month"), F.col("cohort_month"))
                       .alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    return matrix.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "active_customers", "cohort_size")


def customer_rfm(spark: SparkSession, raw_dir: str, reference_date: dt.date = dt.date(2000, 1, 1)) -> DataFrame:
    """Recency (days), frequency (orders) and monetary value before a reference date."""
    r = F.lit(reference_date)
    fct = _w(spark, raw_dir).fct_sales().where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
        & (F.col("order_date") < ntz_literal(reference_date)))
    return fct.groupBy("customer_id").agg(
        F.datediff(r, F.max("order_date").cast("date")).cast("int").alias("recency_days"),
        F.count_distinct("order_id").alias("frequency"),
        total("total_amount_od").alias("monetary"))


def reorder_alerts(spark: SparkSession, raw_dir: str) -> DataFrame:
    products = _w(spark, raw_dir).stg("products")
    return products.where(F.col("reorder_necessary_bool") & ~F.col("discontinued_bool")).select(
        "product_id", F.col("product_name_local").alias("product_name"), "units_in_stock",
        "units_on_order", "reorder_level",
        (F.col("reorder_level") - F.col("units_in_stock") - F.col("units_on_order")).alias("shortfall"))


def orders_without_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _w(spark, raw_dir)
    lines = w.current("order_details").select("order_id")
    return w.current("order_headers").join(lines, "order_id", "left_anti").select(
        "order_id", "customer_id", "order_date")


def customers_without_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    w = _w(spark, raw_dir)
    # Distinct first: the anti-join cannot split a customer with very many orders.
    orders = w.current("order_headers").select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    first = w.raw("customers").groupBy("customer_id").agg(F.min(LOAD_COLUMN).alias("first_loaded_at"))
    lonely = w.current("customers").join(orders, "customer_id", "left_anti")
    return lonely.join(first, "customer_id", "left").select(
        "customer_id", "company_name", "country", "first_loaded_at")


def product_pair_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders in which two distinct products were bought together.

    Pairs are formed within each order, so the work grows with the sum of
    squared order sizes, which is also the size of the answer; the counts are
    combined map-side before the shuffle on the pair.
    """
    lines = _w(spark, raw_dir).current("order_details").select("order_id", "product_id")
    a = lines.select("order_id", F.col("product_id").alias("product_a"))
    b = lines.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))


def new_vs_returning_revenue_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    fct = _dated(_w(spark, raw_dir).fct_sales())
    return fct.groupBy(month_start("order_date").alias("month_start"), "new_customer_bool").agg(
        F.count(F.lit(1)).alias("line_count"), total("total_amount_od").alias("revenue_od"),
        total("total_amount_p").alias("revenue_p"))


def yearly_revenue_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    fct = _dated(_w(spark, raw_dir).fct_sales())
    yearly = fct.groupBy(F.year("order_date").alias("order_year"), "customer_country").agg(
        total("total_amount_od").alias("revenue_od"))
    prev = yearly.select((F.col("order_year") + 1).alias("_year"), F.col("customer_country").alias("_country"),
                         F.col("revenue_od").alias("previous_revenue_od"))
    out = yearly.join(prev, (F.col("order_year") == F.col("_year"))
                      & F.col("customer_country").eqNullSafe(F.col("_country")), "left")
    growth = F.when(F.col("previous_revenue_od") != 0,
                    F.col("revenue_od").cast("double") / F.col("previous_revenue_od").cast("double") - 1)
    return out.select("order_year", "customer_country", "revenue_od", "previous_revenue_od",
                      growth.alias("growth"))


def price_source_gap_by_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    fct = _w(spark, raw_dir).fct_sales()
    per = fct.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), total("total_amount_od").alias("revenue_od"),
        total("total_amount_p").alias("revenue_p"),
        F.count_if(F.col("unit_price_orderdetails") != F.col("unit_price_products")).alias("mismatched_lines"))
    return per.select("product_id", "lines", "revenue_od", "revenue_p",
                      (F.col("revenue_p") - F.col("revenue_od")).cast(TOTAL_TYPE).alias("gap"),
                      "mismatched_lines")


def approx_distinct_customers_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct ordering customers per month (1% relative error)."""
    orders = _w(spark, raw_dir).current("order_headers").where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    return orders.groupBy(month_start("order_date").alias("month_start")).agg(
        F.approx_count_distinct("customer_id", rsd=0.01).alias("approx_customers"))


def approx_order_value_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of order value per shipping country."""
    fct = _w(spark, raw_dir).fct_sales()
    orders = fct.groupBy("order_id", "customer_country").agg(total("total_amount_od").alias("order_value"))
    orders = orders.where(F.col("order_value").isNotNull())
    q = F.percentile_approx("order_value", [0.25, 0.5, 0.75, 0.99], 10000)
    per = orders.groupBy("customer_country").agg(q.alias("_q"), F.count(F.lit(1)).alias("orders"))
    return per.select("customer_country", *[F.col("_q")[i].cast(TOTAL_TYPE).alias(n)
                                            for i, n in enumerate(["p25", "p50", "p75", "p99"])], "orders")


def column_value_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Frequency of every non-null value of every text column of the current raw tables."""
    w = _w(spark, raw_dir)
    frames = []
    for table in RAW_TABLES:
        cur = w.current(table)
        text_cols = [f.name for f in cur.schema.fields if f.dataType.simpleString() == "string"]
        if not text_cols:
            continue
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in text_cols])
        frames.append(cur.select(F.lit(table).alias("table_name"), F.inline(pairs)))
    values = union_all(frames).where(F.col("value").isNotNull())
    counts = values.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("value_count"))
    ranked = global_row_number(counts, [F.col("value_count").desc(), F.col("value").asc()],
                               name="rank_in_column", group_by=["table_name", "column_name"])
    return ranked.select("table_name", "column_name", "value", "value_count", "rank_in_column")


def table_preview(spark: SparkSession, raw_dir: str, n: int = 5) -> DataFrame:
    """The first n current orders by order id."""
    return top_n(_w(spark, raw_dir).current("order_headers").drop(LOAD_COLUMN), [F.col("order_id").asc()], n)


COVER_MONTHS = 3


def stock_cover_by_product(spark: SparkSession, raw_dir: str, months: int = COVER_MONTHS) -> DataFrame:
    """How many months each current product's stock lasts at its recent rate of sale.

    The rate is the units sold per month over the last ``months`` complete
    months (months without sales count as zero); a product that did not sell
    in that window has no cover figure.
    """
    w = _w(spark, raw_dir)
    fct = w.fct_sales()
    last = last_complete_month(fct)
    recent = fct.where(F.col("order_date").isNotNull()).withColumn("_m", month_start("order_date")).where(
        (F.col("_m") <= last) & (F.col("_m") > F.add_months(last, -months)))
    rate = recent.groupBy("product_id").agg(
        (F.coalesce(F.sum("quantity"), F.lit(0)).cast("double") / F.lit(float(months))).alias("avg_monthly_units"))
    products = w.stg("products")
    out = products.join(rate, "product_id", "left").withColumn(
        "avg_monthly_units", F.coalesce("avg_monthly_units", F.lit(0.0)))
    return out.select(
        "product_id", F.col("product_name_local").alias("product_name"), "units_in_stock", "units_on_order",
        "avg_monthly_units",
        F.when(F.col("avg_monthly_units") > 0, F.col("units_in_stock") / F.col("avg_monthly_units"))
        .alias("months_of_cover"),
        F.col("reorder_necessary_bool").alias("needs_reorder"))


def order_fulfilment_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per order month: orders, share shipped, share delivered late, mean processing days, freight."""
    orders = _w(spark, raw_dir).stg("order_headers").where(F.col("order_date").isNotNull())
    return orders.groupBy(month_start("order_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("orders"),
        (F.count_if(F.col("shipped_bool")) / F.count(F.lit(1))).alias("shipped_share"),
        F.try_divide(F.count_if(F.col("delayed_bool")).cast("double"),
                     F.count("delayed_bool").cast("double")).alias("late_share"),
        F.avg("processing_time").alias("mean_processing_days"),
        F.sum("freight").alias("freight_total"),
    )


def dim_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One numbered row per country, whatever its case and outer blanks, with its customers and orders."""
    w = _w(spark, raw_dir)
    values = union_all([
        w.current("customers").select(F.col("country").alias("value"), F.lit(1).alias("customers"), F.lit(0).alias("orders")),
        w.current("employees").select(F.col("country").alias("value"), F.lit(0).alias("customers"), F.lit(0).alias("orders")),
        w.current("order_headers").select(F.col("ship_country").alias("value"), F.lit(0).alias("customers"), F.lit(1).alias("orders")),
    ])
    countries = values.withColumn("country_key", F.lower(F.trim("value"))).where("country_key <> ''").groupBy("country_key").agg(
        F.sort_array(F.collect_set("value")).alias("spellings"),
        F.sum("customers").alias("customer_count"), F.sum("orders").alias("order_count"))
    return global_row_number(countries, [F.col("country_key").asc()], name="country_id").select(
        "country_id", "country_key", "spellings", dialling_code("country_key").alias("dialling_code"),
        "customer_count", "order_count")
