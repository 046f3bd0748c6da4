"""Queries whose result SQL cannot state: checked by brute force, accuracy bounds or held-out error."""

import bisect

from pyspark.sql import functions as F

from larder.plans import analytics, history_reports
from larder.plans.inputs import RawWarehouse
from tests.conftest import data_dir
from tests.warehouse_fixture import ROWS, write_raw


def chains_by_hand(rows):
    ids = {r[0] for r in rows}
    manager = {}
    for emp, reports_to in rows:
        match = [i for i in ids if reports_to is not None and str(i) == reports_to]
        manager[emp] = match[0] if match else None
    out = {}
    for emp in ids:
        path, cycle, nxt = [emp], False, manager[emp]
        while nxt is not None:
            if nxt in path:
                cycle = True
                break
            path.append(nxt)
            nxt = manager[nxt]
        out[emp] = (manager[emp], len(path) - 1, path[-1], path, cycle)
    return out


def chain_rows(df):
    return {r.employee_id: (r.manager_id, r.depth, r.top_id, list(r.path), r.cycle) for r in df.collect()}


def test_reporting_chain_matches_brute_force(spark):
    folder = data_dir("sf0.01")
    current = RawWarehouse(spark, folder).current("employees").select("employee_id", "reports_to").collect()
    assert chain_rows(history_reports.employee_reporting_chain(spark, folder)) == chains_by_hand(
        [(r.employee_id, r.reports_to) for r in current])


def test_reporting_chain_with_cycle_and_dangling_manager(spark, tmp_path):
    # made-up staff: 1 heads, 2 and 3 report to each other, 4 names a missing manager, 5 has a padded id
    base = ROWS["employees"][0]
    staff = [(1, None), (2, "3"), (3, "2"), (4, "99"), (5, " 1"), (6, "5")]
    rows = dict(ROWS)
    rows["employees"] = [(e,) + base[1:16] + (r,) + base[17:] for e, r in staff]
    folder = write_raw(spark, str(tmp_path / "raw"), rows)
    got = chain_rows(history_reports.employee_reporting_chain(spark, folder))
    assert got == chains_by_hand(staff)
    assert got[2] == (3, 1, 3, [2, 3], True) and got[4] == (None, 0, 4, [4], False)


def test_approx_distinct_customers_within_bounds(spark):
    folder = data_dir("sf0.1")
    approx = {r.month_start: r.approx_customers
              for r in analytics.approx_distinct_customers_by_month(spark, folder).collect()}
    orders = RawWarehouse(spark, folder).current("order_headers").where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    exact = {r.m: r.n for r in orders.groupBy(F.trunc(F.col("order_date").cast("date"), "month").alias("m"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[m] - exact[m]) / exact[m] for m in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_quantiles_rank_within_one_percent(spark):
    folder = data_dir("sf0.01")
    got = {r.customer_country: r for r in analytics.approx_order_value_quantiles(spark, folder).collect()}
    fct = RawWarehouse(spark, folder).fct_sales()
    orders = fct.groupBy("order_id", "customer_country").agg(F.sum("total_amount_od").alias("v")).where("v IS NOT NULL")
    values = {}
    for r in orders.collect():
        values.setdefault(r.customer_country, []).append(r.v)
    assert set(got) == set(values)
    for country, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[country].orders == n
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            value = getattr(got[country], name)
            lo, hi = bisect.bisect_left(vs, value), bisect.bisect_right(vs, value)
            target = q * n
            assert lo <= hi and (lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1), (country, name)
