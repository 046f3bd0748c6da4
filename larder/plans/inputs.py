"""Lazy access to one raw landing area and the models derived from it.

``RawWarehouse`` reads the seven raw tables from a folder and hands out their
current rows, histories, staging models and marts as lazy DataFrames.  Results
that cost a job to build (the numbered customers) are built once per instance.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from larder.operators.history import build_history
from larder.plans import marts, staging
from larder.session import stored
from larder.sources.raw import TABLE_KEYS, latest_rows, read_raw, rows_until

HISTORY_ID = {"order_details": "id"}


class RawWarehouse:
    """Raw tables and derived models of one landing folder.

    With ``reuse=True`` (or a set of names such as ``{"fct_sales"}``) the
    current rows (``current:<table>``) and the marts are written once to the
    session's checkpoint folder the first time they are needed (with them the customers'
    order figures, ``customer_stats``; joined ``order_lines`` only when named), so a job that
    runs many checks over them reads them back instead of recomputing scans
    and shuffles for every check.  They are Parquet, so each check loads only its
    columns, and a lost executor costs a re-read, not a recomputation.  With ``until``, only
    loads up to that instant count, as if the later ones had not arrived.  With
    ``enough_tasks``, current rows are picked by as many tasks as their number asks for,
    which suits jobs that don't join order lines with their orders.
    """

    def __init__(self, spark: SparkSession, raw_dir: str, reuse: bool | set[str] = False, until: dt.datetime | None = None,
                 enough_tasks: bool = False):
        self.spark = spark
        self.raw_dir = raw_dir
        self.reuse = reuse
        self.until = until
        self.enough_tasks = enough_tasks
        self._memo: dict[str, DataFrame] = {}

    def _is_stored(self, name: str) -> bool:
        return self.reuse is True or bool(self.reuse and name in self.reuse)

    def _cached(self, name, build, shared: bool = False):
        if name not in self._memo:
            df = build()
            if shared and self._is_stored(name):
                df = stored(df, name.replace(":", "-"))
            self._memo[name] = df
        return self._memo[name]

    def raw(self, table: str) -> DataFrame:
        rows = read_raw(self.spark, self.raw_dir, table)
        return rows if self.until is None else rows_until(rows, self.until)

    def current(self, table: str) -> DataFrame:
        """Per key, the row of the latest load; exact repeats once."""
        return self._cached(f"current:{table}", lambda: latest_rows(
            self.raw(table), TABLE_KEYS[table], enough_tasks=self.enough_tasks), shared=True)

    def history(self, table: str) -> DataFrame:
        return build_history(self.raw(table), TABLE_KEYS[table], id_col=HISTORY_ID.get(table))

    def stg(self, table: str) -> DataFrame:
        _, model = staging.STAGING_MODELS[table]
        if table == "customers":
            return self._cached("stg_customers", lambda: model(self.current(table)))
        return model(self.current(table))

    def order_lines(self) -> DataFrame:
        """Current order lines with their order, product and category."""
        return self._cached("order_lines", lambda: marts.enrich_order_lines(
            self.stg("order_details"), self.stg("order_headers"), self.stg("products"),
            self.stg("categories")), shared=self.reuse is not True)

    def fct_sales(self) -> DataFrame:
        return self._cached("fct_sales", lambda: marts.fact_of_lines(self.order_lines()), shared=True)

    def customer_stats(self) -> DataFrame:
        """Largest order and total revenue per customer."""
        return self._cached("customer_stats", lambda: marts.customer_order_stats(
            marts.order_totals(self.fct_sales())), shared=True)

    def dim_customer(self) -> DataFrame:
        return self._cached("dim_customer", lambda: marts.dim_customer(
            self.stg("customers"), self.stg("order_headers"), self.fct_sales(), self.customer_stats()), shared=True)

    def dim_monthly_cohorts(self, with_member_ids: bool = True) -> DataFrame:
        return self._cached(f"dim_monthly_cohorts:{with_member_ids}", lambda: marts.dim_monthly_cohorts(
            self.dim_customer(), self.fct_sales(), with_member_ids,
            self.customer_stats() if self._is_stored("customer_stats") else None), shared=True)
