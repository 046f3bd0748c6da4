"""The sales fact stored for its readers: reports on some months, and lookups by several keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.money import TOTAL_TYPE
from larder.operators.calendar import month_start
from larder.plans.inputs import RawWarehouse
from larder.session import scratch_path
from larder.sources import store

MONTH = "order_month"
LOOKUP_KEYS = ["order_id", "product_id", "customer_id"]


def publish_by_month(sales: DataFrame, root: str) -> str:
    """Store the fact in one folder per order month; lines without a date get their own.

    The new version replaces the old one as a whole: nothing is added to a month, and a
    month without lines disappears.  Adaptive execution splits large months over several
    tasks; each file is sorted by order, but the files of a month overlap in their orders.
    """
    by_month = sales.withColumn(MONTH, month_start("order_date")).hint("rebalance", MONTH)
    return store.publish_version(by_month, root, sort_by=[MONTH, "order_id"], partition_by=MONTH)


def month_contents(published: DataFrame) -> DataFrame:
    """What each month of the published fact holds."""
    def revenue(amount: str) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)

    by_order = published.groupBy(F.col(MONTH).cast("date").alias("month_start"), "order_id").agg(
        F.count(F.lit(1)).alias("n"), revenue("total_amount_od").alias("od"), revenue("total_amount_p").alias("p"))
    return by_order.groupBy("month_start").agg(F.sum("n").alias("line_count"), F.count("order_id").alias("order_count"),
                                               revenue("od").alias("revenue_od"), revenue("p").alias("revenue_p"))


def publish_sales_by_month(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Publish the fact by month under ``root`` and list the months as stored."""
    root = root or scratch_path(spark, "sales-by-month")
    return month_contents(spark.read.parquet(publish_by_month(RawWarehouse(spark, raw_dir).fct_sales(), root)))


SALES_BY_MONTH = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       CAST(coalesce(sum(total_amount_od), 0) AS DECIMAL(28, 2)) AS revenue_od, CAST(coalesce(sum(total_amount_p), 0) AS DECIMAL(28, 2)) AS revenue_p
FROM ({fct_sales}) GROUP BY ALL
"""


def _as_number(key: str, rows: DataFrame) -> Column:
    """A number that orders a column's values: themselves, or the first seven bytes of texts."""
    if rows.schema[key].dataType.typeName() != "string":
        return F.col(key).cast("double")
    return F.conv(F.rpad(F.hex(F.substring(F.encode(F.col(key), "UTF-8"), 1, 7)), 14, "0"), 16, 10).cast("double")


def _bounds_below(bounds: str, number: Column, most: int) -> Column:
    """How many of at most ``most`` bounds are below the number; plain comparisons, which Spark compiles."""
    return sum((F.coalesce((F.get(bounds, F.lit(k)) < number).cast("int"), F.lit(0)) for k in range(most)), F.lit(0))


def publish_for_lookups(sales: DataFrame, root: str, files: int = 64, keys: list[str] = LOOKUP_KEYS) -> str:
    """Store the fact so that a lookup by any of ``keys`` skips most of its files.

    The lines are split into equal parts by the first key, each part by the second, and
    so on; every last part is one file.  With three keys and 64 files, a file covers
    about a quarter of each key's values.  ``files`` should grow with the fact, so that
    a file suits one task.
    """
    rows, parts = sales.withColumn("_place", F.lit(0)), 1
    for n, key in enumerate(keys):
        splits = max(1, round((files / parts) ** (1 / (len(keys) - n))))
        number = _as_number(key, sales)
        cuts = F.percentile_approx(number, [k / splits for k in range(1, splits)] or [1.0], 10_000)
        bounds = rows.groupBy(F.col("_place").alias("_part")).agg(cuts.alias("_bounds"))  # a row for each part so far
        range_ = _bounds_below("_bounds", number, splits - 1)
        rows = rows.join(F.broadcast(bounds), F.col("_place") == F.col("_part")).withColumn("_place", F.col("_place") * splits + range_)
        rows, parts = rows.drop("_part", "_bounds"), parts * splits
    laid_out = rows.repartitionById(parts, F.col("_place").cast("int")).sortWithinPartitions(*keys)
    return store.publish_version(laid_out.drop("_place"), root)


def file_contents(published: DataFrame, keys: list[str] = LOOKUP_KEYS) -> DataFrame:
    """Lines and the smallest and largest keys of every stored file."""
    return published.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(
        F.count(F.lit(1)).alias("line_count"), *[edge(key).alias(f"{name}_{key}") for key in keys for name, edge in (("min", F.min), ("max", F.max))])


def publish_sales_for_lookups(spark: SparkSession, raw_dir: str, root: str | None = None, files: int = 64) -> DataFrame:
    """Publish the fact for lookups by order, customer and product, and list its files."""
    root = root or scratch_path(spark, "sales-for-lookups")
    sales = RawWarehouse(spark, raw_dir, reuse={"order_lines"}).fct_sales()
    return file_contents(spark.read.parquet(publish_for_lookups(sales, root, files)))
