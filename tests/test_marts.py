import datetime as dt
from decimal import Decimal

import pytest

from larder.plans.inputs import RawWarehouse
from tests.warehouse_fixture import LOAD, ROWS, d, order, write_raw


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    folder = write_raw(spark, str(tmp_path_factory.mktemp("raw")))
    return RawWarehouse(spark, folder)


def test_fct_sales_hand_worked(warehouse):
    rows = {(r.order_id, r.product_id): r for r in warehouse.fct_sales().collect()}
    expected = {
        (1, 1): ("new customer", 0, "16.00", "20.00"), (1, 2): ("new customer", 0, "1.73", "1.73"),
        (2, 1): ("new customer", 0, "10.00", "10.00"), (3, 1): ("returning customer", 44, "45.00", "45.00"),
        (4, 2): ("new customer", 0, "10.00", "11.50"), (5, 1): ("new customer", 0, "22.50", "22.50"),
    }
    assert set(rows) == set(expected)
    for key, (label, days, od, p) in expected.items():
        r = rows[key]
        assert (r.new_customer_bool, r.elapsed_time_since_first_purchase_for_customer) == (label, days)
        assert (r.total_amount_od, r.total_amount_p) == (Decimal(od), Decimal(p))
    assert rows[(1, 1)].category_name == "Drinks"
    assert rows[(1, 1)].customer_company_name_cleaned == "Firma A"


def test_dim_customer_hand_worked(warehouse):
    rows = {r.customer_id: r for r in warehouse.dim_customer().collect()}
    assert rows["A"].customer_id_numeric == 1 and rows["D"].customer_id_numeric == 4
    assert rows["A"].date_of_first_order == dt.datetime(1997, 1, 20)
    assert (rows["A"].max_amount_od, rows["A"].max_amount_p) == (Decimal("45.00"), Decimal("45.00"))
    assert (rows["B"].max_amount_od, rows["B"].max_amount_p) == (Decimal("10.00"), Decimal("11.50"))
    assert rows["D"].max_amount_od is None and rows["D"].date_of_first_order is None
    assert [rows[c].top_10_customer_by_revenue_od for c in "ABCD"] == [True, True, True, False]
    assert [rows[c].top_10_customer_by_revenue_p for c in "ABCD"] == [True, True, True, False]
    assert [rows[c].number_of_orders for c in "ABCD"] == [3, 2, 1, 0]
    assert rows["A"].city_clean == "Muenchen" and rows["A"].address_clean == "Strasse A"


def test_dim_monthly_cohorts_hand_worked(warehouse):
    rows = {(r.cohort_month, r.cohort_country): r for r in warehouse.dim_monthly_cohorts().collect()}
    assert len(rows) == 6
    jan_de = rows[(dt.date(1997, 1, 1), "Germany")]
    assert (jan_de.customer_count, jan_de.customer_ids) == (2, [1, 2])
    assert (jan_de.total_cohort_amount_od, jan_de.total_cohort_amount_p) == (Decimal("82.73"), Decimal("88.23"))
    mar_fr = rows[(dt.date(1997, 3, 1), "France")]
    assert (mar_fr.customer_count, mar_fr.customer_ids, mar_fr.total_cohort_amount_od) == (1, [3], Decimal("22.50"))
    empty = rows[(dt.date(1997, 2, 1), "France")]
    assert (empty.customer_count, empty.customer_ids, empty.total_cohort_amount_od) == (0, [], Decimal("0.00"))


def test_cohort_revenue_reconciles_with_fact(warehouse):
    cohorts = warehouse.dim_monthly_cohorts().collect()
    fact = warehouse.fct_sales().collect()
    assert sum(r.total_cohort_amount_od for r in cohorts) == sum(r.total_amount_od for r in fact)


def test_staging_flags_and_picture(warehouse):
    cat = warehouse.stg("categories").first()
    assert bytes(cat.picture) == b"AB"
    products = {r.product_id: r for r in warehouse.stg("products").collect()}
    assert products[1].reorder_necessary_bool is True and products[2].reorder_necessary_bool is False
    assert products[1].discontinued_bool is False
    customers = {r.customer_id: r for r in warehouse.stg("customers").collect()}
    assert customers["A"].phone_e164 == "+49300074321"
    assert customers["C"].phone_e164 == "+33300074321"


def test_month_spine_with_and_without_last_month(warehouse):
    from larder.operators.calendar import month_spine

    full = sorted(r.month_start for r in month_spine(warehouse.fct_sales(), "order_date").collect())
    assert full == [dt.date(1997, 1, 1), dt.date(1997, 2, 1), dt.date(1997, 3, 1)]
    short = sorted(r.month_start for r in month_spine(warehouse.fct_sales(), "order_date", include_last=False).collect())
    assert short == full[:-1]


def test_first_orders_of_lines_without_customer_order_or_date(spark, tmp_path):
    undated = (*order(9, "C", d(1997, 1, 1), "France")[:3], None, *order(9, "C", d(1997, 1, 1), "France")[4:])
    orders = [order(7, None, d(1997, 2, 1), "France"), order(8, None, d(1997, 1, 5), "France"), undated,
              (10, None, *undated[2:])]
    lines = [(order_id, 1, 10.0, 1, 0.0, LOAD) for order_id in (7, 7, 8, 9, 10, 77)]  # one line comes twice, one has no order
    raw = write_raw(spark, str(tmp_path), ROWS | {"order_headers": ROWS["order_headers"] + orders, "order_details": ROWS["order_details"] + lines})
    found = {r.order_id: (r.date_of_first_order, r.new_customer_bool) for r in RawWarehouse(spark, raw).fct_sales().where("order_id > 6").collect()}
    error = "Error! order date before first order date?!"
    assert found == {7: (d(1997, 1, 5), "returning customer"), 8: (d(1997, 1, 5), "new customer"), 9: (d(1997, 3, 10), error),
                     10: (d(1997, 1, 5), error), 77: (d(1997, 1, 5), error)}


@pytest.mark.parametrize("reuse", [False, {"fct_sales", "customer_stats"}])
def test_cohort_revenue_of_repeated_and_unpriced_lines(spark, tmp_path, reuse):
    lines = [(5, 2, None, 1, 0.0, LOAD), (5, 1, 10.0, 3, 0.25, LOAD), (77, 1, 10.0, 1, 0.0, LOAD)]
    raw = write_raw(spark, str(tmp_path), ROWS | {"order_details": ROWS["order_details"] + lines})
    rows = {(r.cohort_month, r.cohort_country): r for r in RawWarehouse(spark, raw, reuse=reuse).dim_monthly_cohorts().collect()}
    france = rows[dt.date(1997, 3, 1), "France"]
    assert (france.customer_ids, france.total_cohort_amount_od, france.total_cohort_amount_p) == ([3], Decimal("22.50"), Decimal("23.65"))
