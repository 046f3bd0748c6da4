"""Streams of order lines: exact-repeat removal, daily revenue and the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.money import line_amount, total
from larder.plans import marts, staging
from larder.plans.inputs import RawWarehouse
from larder.session import scratch_path
from larder.sources import store
from larder.sources.raw import LOAD_COLUMN, TABLE_KEYS, latest_rows
from larder.streaming.streams import raw_stream, run_to_end

LINE_KEYS = TABLE_KEYS["order_details"]
# Order columns the fact needs, for batches that arrive before any order has.
ORDER_COLUMNS = ("order_id bigint, customer_id string, customer_company_name_cleaned string, "
                 "customer_country string, order_date timestamp_ntz")


def stream_dedup_order_lines(spark: SparkSession, raw_dir: str, sink: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Each distinct order-line row once, however often a load re-sends it.

    Rows equal in order and product id and load time are copies, so the state
    is keyed on those three columns.  No watermark is set: a copy may arrive
    in any later batch, and nothing is dropped for lateness.  The file sink
    commits each batch exactly once.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    sink = sink or scratch_path(spark, "dedup-lines")
    checkpoint = checkpoint or scratch_path(spark, "dedup-lines-checkpoint")
    lines = raw_stream(spark, raw_dir, "order_details").dropDuplicates([*LINE_KEYS, LOAD_COLUMN])
    run_to_end(lines.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return spark.read.parquet(sink)


ORDER_RANGE = 1_000_000  # order ids per state range
NO_RANGE = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for rows without an order id


def order_range(width: int = ORDER_RANGE) -> F.Column:
    """State range of a row: order ids rise with the order date, so one load touches few ranges."""
    return F.floor(F.col("order_id") / F.lit(width)).cast("bigint")


def upsert_latest(state_root: str, batch: DataFrame, keys: list[str], width: int = ORDER_RANGE) -> set[str]:
    """Fold a batch into the latest-row-per-key state, rewriting only the order-id ranges it touches.

    The touched range numbers (a handful of values) are the only thing brought
    to the driver; each touched range is read from its newest generation,
    merged with the batch and published in one new committed generation.
    Returns the touched ranges.
    """
    ranged = batch.withColumn("_range", order_range(width))
    touched = {NO_RANGE if r[0] is None else str(r[0]) for r in ranged.select("_range").distinct().collect()}
    previous = read_state(batch.sparkSession, state_root, batch.schema, touched)
    rows = ranged if previous is None else previous.withColumn("_range", order_range(width)).unionByName(ranged)
    store.publish_partitions(latest_rows(rows, keys, in_ranges=True), state_root, "_range", keys, dealt=True)
    return touched


def read_state(spark: SparkSession, state_root: str, schema, ranges: set[str] | None = None) -> DataFrame | None:
    """The current content of all order-id ranges or of some; None while they hold nothing."""
    current = store.latest_partition_paths(spark, state_root, "_range")
    paths = [path for name, path in sorted(current.items()) if ranges is None or name in ranges]
    return spark.read.schema(schema).parquet(*paths) if paths else None


def daily_revenue(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue at the line price per order day and shipping country of current lines."""
    fct_lines = lines.select("order_id", "unit_price", "quantity", "discount")
    o = orders.select("order_id", F.col("ship_country").alias("customer_country"), "order_date")
    joined = fct_lines.join(o, "order_id", "left").where(F.col("order_date").isNotNull())
    return joined.groupBy(F.col("order_date").cast("date").alias("order_day"), "customer_country").agg(
        total(line_amount("unit_price", "quantity", "discount")).alias("revenue_od"))


def stream_daily_revenue_by_country(spark: SparkSession, raw_dir: str, state_root: str | None = None,
                                    checkpoint: str | None = None) -> DataFrame:
    """Daily revenue per shipping country as order lines stream in, late lines included.

    The stream keeps the latest version of every line; the revenue is read
    from that state joined with the current orders, so a line that lands
    after later days still counts in its own day.
    """
    state_root = state_root or scratch_path(spark, "current-lines")
    checkpoint = checkpoint or scratch_path(spark, "current-lines-checkpoint")
    stream = raw_stream(spark, raw_dir, "order_details")
    run_to_end(stream.writeStream.foreachBatch(
        lambda batch, _: upsert_latest(state_root, batch, LINE_KEYS)), checkpoint)
    orders = RawWarehouse(spark, raw_dir).current("order_headers")
    return daily_revenue(read_state(spark, state_root, stream.schema), orders)


def refresh_fact(spark: SparkSession, roots: dict[str, str], schemas: dict, ranges: set[str], products: DataFrame,
                 categories: DataFrame) -> None:
    """Join the current lines and orders of some order-id ranges again and publish them.

    A line and its order share a range, so no other row can change.
    """
    lines = read_state(spark, roots["order_details"], schemas["order_details"], ranges)
    if lines is None:
        return
    orders = read_state(spark, roots["order_headers"], schemas["order_headers"], ranges)
    stg_orders = spark.createDataFrame([], ORDER_COLUMNS) if orders is None else staging.orders_of_sales(orders)
    rows = marts.enrich_order_lines(staging.stg_order_details(lines), stg_orders, products, categories)
    store.publish_partitions(rows.withColumn("_range", order_range()), roots["sales"], "_range", LINE_KEYS)


def _roots(out_dir: str) -> dict[str, str]:
    return {name: f"{out_dir}/state/{name}" for name in ("order_headers", "order_details", "sales")}


def maintain_sales_fact(line_stream: DataFrame, order_stream: DataFrame, products: DataFrame,
                        categories: DataFrame, out_dir: str) -> None:
    """Run the order stream, then the order-line stream, folding each batch into the joined lines.

    Each micro-batch updates the latest-row state of its table and joins only the
    order-id ranges it touches again.  Orders come first, so that lines which arrived
    together with them are joined once; of orders, only what the fact shows is kept.  A line that lands before its order appears with
    null order columns and is completed when the order's batch arrives.  Both streams
    keep their progress in checkpoints under ``out_dir``, so a later call resumes with
    the loads that arrived since.
    """
    roots = _roots(out_dir)
    order_stream = order_stream.select(*staging.ORDER_COLUMNS_OF_SALES, LOAD_COLUMN)
    schemas = {"order_details": line_stream.schema, "order_headers": order_stream.schema}

    def on_batch(table: str):
        def apply(batch: DataFrame, epoch_id: int) -> None:
            touched = upsert_latest(roots[table], batch, TABLE_KEYS[table])
            refresh_fact(batch.sparkSession, roots, schemas, touched, products, categories)
        return apply

    for table, stream in [("order_headers", order_stream), ("order_details", line_stream)]:
        run_to_end(stream.writeStream.foreachBatch(on_batch(table)), f"{out_dir}/checkpoints/{table}")


def read_sales_fact(spark: SparkSession, out_dir: str) -> DataFrame:
    """The sales fact over the joined lines.

    First-order dates are taken from the stored lines here, not kept with them: an order
    that moves to another customer may change the dates of both, in any range.
    """
    return marts.sales_with_first_orders(store.read_latest_partitions(spark, _roots(out_dir)["sales"], "_range"))


def stream_sales_fact(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """The sales fact maintained from the streams of order lines and order headers."""
    out_dir = out_dir or scratch_path(spark, "stream-fact")
    w = RawWarehouse(spark, raw_dir)
    maintain_sales_fact(raw_stream(spark, raw_dir, "order_details"), raw_stream(spark, raw_dir, "order_headers"),
                        w.stg("products"), w.stg("categories"), out_dir)
    return read_sales_fact(spark, out_dir)
