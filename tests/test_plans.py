"""The heavy queries stay in the JVM and never funnel whole tables into one task."""

import re

import pytest

from larder.plans import analytics, changes, core_jobs, quality
from larder.plans.inputs import RawWarehouse
from tests.conftest import data_dir

BANNED = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [core_jobs.fct_sales, core_jobs.dim_customer, core_jobs.dim_monthly_cohorts,
                                 core_jobs.stg_customers, analytics.customer_revenue_rank,
                                 analytics.column_value_counts, analytics.customer_order_gaps,
                                 core_jobs.history_order_details])
def test_no_python_no_pairs_no_single_partition(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.01")))
    for word in BANNED:
        assert word not in plan, word
    # Only already-aggregated rows (such as one count per partition) may meet in one partition.
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate" in lines[i + 1], lines[i + 1]


def test_scan_prunes_columns(spark):
    df = analytics.orders_without_lines(spark, data_dir("sf0.01"))
    plan = plan_text(df)
    assert "ship_address" not in plan


def test_fact_reads_only_needed_columns(spark):
    plan = plan_text(core_jobs.fct_sales(spark, data_dir("sf0.01")))
    schemas = [line[line.index("ReadSchema"):] for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas
    for unused in ["ship_address", "ship_city", "ship_postal_code", "freight", "quantity_per_unit", "picture"]:
        assert not any(unused in s for s in schemas), unused


def test_the_fact_is_built_from_stored_lines_alone(spark):
    sales = RawWarehouse(spark, data_dir("sf0.001"), reuse={"order_lines"}).fct_sales()
    assert "Window" not in plan_text(sales) and "uploaded_at" not in plan_text(sales)


def test_customers_figures_are_summed_from_the_fact_once(spark):
    w = RawWarehouse(spark, data_dir("sf0.001"), reuse={"fct_sales", "customer_stats"})
    assert "total_amount_od" not in plan_text(w.dim_customer())


@pytest.mark.parametrize("job", [core_jobs.fct_sales, changes.sales_fact_changes])
def test_order_lines_are_dealt_by_order_only(spark, job):
    plan = spark._jvm.PythonSQLUtils.explainString(job(spark, data_dir("sf0.001"))._jdf.queryExecution(), "formatted")
    dealt = [by for columns, by in re.findall(r"\) Exchange.*\nInput \[\d+\]: \[(.*)\]\nArguments: (.*)", plan) if "quantity#" in columns]
    assert dealt
    assert all(re.match(r"hashpartitioning\(order_id#\w+, \d+\)", by) for by in dealt), dealt


def scans(df, table: str) -> set[str]:
    """Filters and columns of a plan's scans of one table; Spark shares those that are equal."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return set(re.findall(rf"Location: .*{table}.*\n((?:PushedFilters: .*\n)?ReadSchema: .*)", plan))


@pytest.mark.parametrize("table", ["order_headers", "order_details"])
def test_first_orders_take_one_more_scan(spark, table):
    assert len(scans(core_jobs.fct_sales(spark, data_dir("sf0.001")), table)) == 2


def test_cohort_revenue_comes_from_the_customers_figures(spark):
    w = RawWarehouse(spark, data_dir("sf0.001"), reuse={"fct_sales", "customer_stats", "dim_customer"})
    found = scans(w.dim_monthly_cohorts(), "larder-fct_sales")
    assert found and not any("total_amount" in columns for columns in found)


def test_mart_report_needs_no_second_pass_over_the_fact(spark):
    assert not scans(quality.mart_quality_report(spark, data_dir("sf0.001")), "larder-fct_sales")


def test_cohorts_sum_up_the_fact_once(spark):
    assert not any("total_amount" in columns for columns in scans(core_jobs.dim_monthly_cohorts(spark, data_dir("sf0.001")), "larder-fct_sales"))
