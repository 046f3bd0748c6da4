from larder.plans import analytics, core_jobs
from larder.session import deal_to_enough_tasks
from tests.conftest import data_dir


def assert_sorted_only_after_the_shuffle(df) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    below = plan[plan.rindex("REPARTITION_BY_COL"):]
    assert "Sort" not in below and "WindowGroupLimit" not in below


def test_preview_sorts_no_whole_file_split(spark):
    assert_sorted_only_after_the_shuffle(analytics.table_preview(spark, data_dir("sf0.001")))


def test_staged_orders_sort_no_whole_file_split(spark):
    assert_sorted_only_after_the_shuffle(core_jobs.stg_orders(spark, data_dir("sf0.001")))


def test_large_tables_are_dealt_to_more_tasks_than_usual(spark):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = spark.range(1000)
    assert deal_to_enough_tasks(rows, "id", rows_per_task=1).rdd.getNumPartitions() == 1000 > usual
    plan = deal_to_enough_tasks(rows, "id")._jdf.queryExecution().sparkPlan().toString()
    assert "REPARTITION_BY_COL" in plan
