import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.plans import load_contents, published_sales, quarantine
from larder.plans.changes import monthly_revenue_restatement, sales_fact_changes
from larder.plans.inputs import RawWarehouse
from larder.plans.mismatch_causes import shipping_mismatch_causes
from larder.sources import store
from tests.conftest import data_dir
from tests.warehouse_fixture import LOAD, ROWS, d, order, write_raw

LATER = dt.datetime(1997, 6, 2, 2, 0, 0)


def with_rows(spark, folder, **more):
    return write_raw(spark, str(folder), ROWS | {table: ROWS[table] + rows for table, rows in more.items()})


def test_months_are_replaced_and_read_alone(spark, tmp_path):
    sales = RawWarehouse(spark, write_raw(spark, str(tmp_path / "raw"))).fct_sales()
    root = str(tmp_path / "sales")
    published_sales.publish_by_month(sales, root)
    published_sales.publish_by_month(sales, root)
    published = store.read_latest(spark, root)
    assert published.count() == 6 and set(sales.columns) < set(published.columns)
    one = published.where(F.col("order_month") == dt.date(1997, 3, 1))
    assert len(one.inputFiles()) >= 1 and one.count() == 2
    assert "PartitionFilters: [isnotnull(order_month" in one._jdf.queryExecution().executedPlan().toString()
    published_sales.publish_by_month(sales.where("order_date < '1997-03-01' or order_date is null"), root)
    months = published_sales.month_contents(store.read_latest(spark, root)).collect()
    assert [r.month_start for r in months] == [dt.date(1997, 1, 1)] and months[0].line_count == 4


def test_months_are_dealt_without_working_out_the_fact_twice(spark, tmp_path, monkeypatch):
    # Dealing rows by ranges first samples them, for which Spark works out the whole fact once more.
    made = {}
    monkeypatch.setattr(store, "publish_version", lambda df, root, **layout: made.update(layout, plan=df._jdf.queryExecution().executedPlan().toString()))
    published_sales.publish_by_month(RawWarehouse(spark, data_dir("sf0.001")).fct_sales(), str(tmp_path))
    assert "layout_by" not in made and "REBALANCE_PARTITIONS_BY_COL" in made["plan"]


def test_lines_of_odd_orders_are_published_once(spark, tmp_path):
    undated = (*order(8, "A", d(1997, 1, 1), "Germany")[:3], None, *order(8, "A", d(1997, 1, 1), "Germany")[4:])
    raw = with_rows(spark, tmp_path / "raw", order_headers=[order(7, None, d(1997, 3, 5), "Germany"), undated],
                    order_details=[(7, 1, None, 1, 0.0, LOAD), (7, 1, None, 1, 0.0, LOAD), (8, 1, 10.0, 1, 0.0, LOAD), (77, 1, 10.0, 1, 0.0, LOAD)])
    months = {str(r.month_start): (r.line_count, r.order_count, str(r.revenue_od)) for r in
              published_sales.publish_sales_by_month(spark, raw, str(tmp_path / "sales")).collect()}
    assert months == {"1997-01-01": (4, 3, "37.73"), "1997-03-01": (3, 3, "67.50"), "None": (2, 2, "20.00")}


def test_each_lookup_reads_at_most_half_of_the_files(spark, tmp_path):
    sales = RawWarehouse(spark, data_dir("sf0.01")).fct_sales()
    files = published_sales.file_contents(spark.read.parquet(published_sales.publish_for_lookups(sales, str(tmp_path)))).collect()
    assert 32 <= len(files) <= 128 and sum(f.line_count for f in files) == sales.count()
    for key in published_sales.LOOKUP_KEYS:
        values = [r[0] for r in sales.select(key).where(F.col(key).isNotNull()).distinct().collect()]
        read = sum(f[f"min_{key}"] <= v <= f[f"max_{key}"] for v in values for f in files if f[f"min_{key}"] is not None)
        assert read / len(values) <= len(files) / 2, key


def test_a_moved_order_counts_in_both_months_as_it_stood(spark, tmp_path):
    # Order 4 (10.00) moves from January to March after January closed and before March did.
    moved = (*order(4, "B", d(1997, 3, 20), "Germany")[:-1], dt.datetime(1997, 4, 7, 12))
    late_line = (1, 1, 8.0, 3, 0.0, LATER)  # was 2 x 8.00
    early = {t: [(*r[:-1], dt.datetime(1997, 2, 3)) if r[0] in (1, 2, 4) else r for r in ROWS[t]] for t in ("order_headers", "order_details")}
    raw = write_raw(spark, str(tmp_path / "raw"), ROWS | {"order_headers": early["order_headers"] + [moved], "order_details": early["order_details"] + [late_line]})
    found = {str(r.month_start): (r.orders_at_close, float(r.revenue_at_close), r.orders_now, float(r.revenue_now)) for r in
             monthly_revenue_restatement(spark, raw).collect()}
    assert found["1997-01-01"] == (3, 37.73, 2, 35.73)
    assert found["1997-03-01"] == (3, 77.5, 3, 77.5)


def test_changes_between_two_reports(spark, tmp_path):
    raw = with_rows(spark, tmp_path / "raw", order_details=[(1, 1, 8.0, 3, 0.0, LATER), (5, 2, 1.0, 1, 0.0, LATER), (6, 1, 1.0, 1, 0.0, dt.datetime(1998, 1, 5))])
    found = {(r.order_id, r.product_id): tuple(r)[2:6] for r in sales_fact_changes(spark, raw, LOAD, LATER).collect()}
    assert {k: (v[0], v[1]) for k, v in found.items()} == {
        (1, 1): ("altered", ["quantity", "total_amount_od", "total_amount_p"]), (5, 2): ("added", [])}
    assert tuple(map(float, found[1, 1][2:])) == (16.0, 24.0) and found[5, 2][2] is None


@pytest.mark.parametrize(("shipped", "cause"), [
    ("STRASSE a", "format"), ("A,  Straße", "format"), ("Alter Weg 7", "earlier record"), ("7 alter WEG", "earlier record"),
    ("Strase B", "typo"), ("Strasse", "typo"), ("Somewhere else", "unexplained")])
def test_causes_of_a_differing_address(spark, tmp_path, shipped, cause):
    # Made-up addresses: the customer lives in 'Straße A' and lived in 'Alter Weg 7'.
    old = list(ROWS["customers"][0])
    old[4], old[-1] = "Alter Weg 7", dt.datetime(1996, 1, 1)
    sent = list(order(9, "A", d(1997, 3, 5), "Germany"))
    sent[9] = shipped
    raw = with_rows(spark, tmp_path / "raw", customers=[tuple(old)], order_headers=[tuple(sent)])
    assert [tuple(r) for r in shipping_mismatch_causes(spark, raw).where("order_id = 9").collect()] == [("address", 9, "A", cause)]


def test_digests_tell_rows_apart_but_not_their_order(spark):
    def digest(rows):
        return spark.createDataFrame(rows, "a string, b string").repartition(3).agg(load_contents.contents_digest(["a", "b"])).first()[0]

    rows = [("x", None), ("y", "z"), ("y", "z")]
    assert digest(rows) == digest(rows[::-1])
    for other in ([(None, "x"), *rows[1:]], [("x", ""), *rows[1:]], [("x", "z"), ("y", None), ("y", "z")], rows[:2], [*rows, rows[0]], [rows[0], rows[0], rows[1]]):
        assert digest(other) != digest(rows)


def test_an_altered_copy_is_not_shown(spark, tmp_path, monkeypatch):
    rows, root = RawWarehouse(spark, write_raw(spark, str(tmp_path / "raw"))).raw("shippers"), str(tmp_path / "stored")
    report = load_contents.store_verified(rows, root).collect()
    assert [(r.row_count, r.source_digest == r.stored_digest) for r in report] == [(1, True)]
    before, publish = store.released_tables(spark, root), store.publish_version
    monkeypatch.setattr(store, "publish_version", lambda df, path: publish(df.withColumn("phone", F.lit("1")), path))
    with pytest.raises(RuntimeError, match="differ"):
        load_contents.store_verified(rows, root)
    assert store.released_tables(spark, root) == before


def test_rejected_rows_return_with_their_parent(spark, tmp_path):
    line = (77, 1, 1.0, 1, 0.0, LOAD)
    raw = with_rows(spark, tmp_path / "raw", order_details=[line])
    accepted, rejected = quarantine.split_rows(RawWarehouse(spark, raw), "order_details", str(tmp_path / "split"))
    assert accepted.count() == 6 and [(r.order_id, r.broken_rules) for r in rejected.collect()] == [(77, ["order_id:reference"])]
    raw = with_rows(spark, tmp_path / "raw2", order_details=[line], order_headers=[order(77, "A", d(1997, 3, 5), "Germany")])
    accepted, rejected = quarantine.split_rows(RawWarehouse(spark, raw), "order_details", str(tmp_path / "split"))
    assert accepted.count() == 7 and rejected.count() == 0 and accepted.columns == RawWarehouse(spark, raw).raw("order_details").columns
