"""Every query with a plain-SQL formulation returns the same rows as DuckDB on the same tables."""

import pytest

from larder.plans import analytics, changes, core_jobs, duckdb_sql, history_reports, published_sales, quality, quarantine
from larder.streaming import feed_quality, history_stream, line_streams
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = {
    "history_categories": (core_jobs.history_categories, duckdb_sql.HISTORY_CATEGORIES),
    "history_shippers": (core_jobs.history_shippers, duckdb_sql.HISTORY_SHIPPERS),
    "history_employees": (core_jobs.history_employees, duckdb_sql.HISTORY_EMPLOYEES),
    "history_customers": (core_jobs.history_customers, duckdb_sql.HISTORY_CUSTOMERS),
    "history_products": (core_jobs.history_products, duckdb_sql.HISTORY_PRODUCTS),
    "history_orders": (core_jobs.history_orders, duckdb_sql.HISTORY_ORDERS),
    "history_order_details": (core_jobs.history_order_details, duckdb_sql.HISTORY_ORDER_DETAILS),
    "stg_categories": (core_jobs.stg_categories, duckdb_sql.STG_CATEGORIES),
    "stg_customers": (core_jobs.stg_customers, duckdb_sql.STG_CUSTOMERS),
    "stg_employees": (core_jobs.stg_employees, duckdb_sql.STG_EMPLOYEES),
    "stg_order_details": (core_jobs.stg_order_details, duckdb_sql.STG_ORDER_DETAILS),
    "stg_orders": (core_jobs.stg_orders, duckdb_sql.STG_ORDERS),
    "stg_products": (core_jobs.stg_products, duckdb_sql.STG_PRODUCTS),
    "stg_shippers": (core_jobs.stg_shippers, duckdb_sql.STG_SHIPPERS),
    "fct_sales": (core_jobs.fct_sales, duckdb_sql.FCT_SALES),
    "dim_customer": (core_jobs.dim_customer, duckdb_sql.DIM_CUSTOMER),
    "dim_monthly_cohorts": (core_jobs.dim_monthly_cohorts, duckdb_sql.DIM_MONTHLY_COHORTS),
    "customers_as_of": (history_reports.customers_as_of, duckdb_sql.CUSTOMERS_AS_OF),
    "sales_with_customer_as_of_order": (history_reports.sales_with_customer_as_of_order,
                                        duckdb_sql.SALES_WITH_CUSTOMER_AS_OF_ORDER),
    "catalogue_price_changes": (history_reports.catalogue_price_changes, duckdb_sql.CATALOGUE_PRICE_CHANGES),
    "customer_change_log": (history_reports.customer_change_log, duckdb_sql.CUSTOMER_CHANGE_LOG),
    "late_arriving_orders": (history_reports.late_arriving_orders, duckdb_sql.LATE_ARRIVING_ORDERS),
    "order_price_vs_catalogue_at_order": (history_reports.order_price_vs_catalogue_at_order,
                                          duckdb_sql.ORDER_PRICE_VS_CATALOGUE_AT_ORDER),
    "regional_sales_as_recorded": (history_reports.regional_sales_as_recorded, duckdb_sql.REGIONAL_SALES_AS_RECORDED),
    "dim_country": (analytics.dim_country, duckdb_sql.DIM_COUNTRY),
    "employee_reporting_chain": (history_reports.employee_reporting_chain, duckdb_sql.EMPLOYEE_REPORTING_CHAIN),
    "source_quality_report": (quality.source_quality_report, duckdb_sql.SOURCE_QUALITY_REPORT),
    "mart_quality_report": (quality.mart_quality_report, duckdb_sql.MART_QUALITY_REPORT),
    "null_required_columns": (quality.null_required_columns, duckdb_sql.NULL_REQUIRED_COLUMNS),
    "duplicate_keys": (quality.duplicate_keys, duckdb_sql.DUPLICATE_KEYS),
    "orphan_references": (quality.orphan_references, duckdb_sql.ORPHAN_REFERENCES),
    "out_of_range_values": (quality.out_of_range_values, duckdb_sql.OUT_OF_RANGE_VALUES),
    "order_date_sequence_violations": (quality.order_date_sequence_violations,
                                       duckdb_sql.ORDER_DATE_SEQUENCE_VIOLATIONS),
    "order_price_mismatches": (quality.order_price_mismatches, duckdb_sql.ORDER_PRICE_MISMATCHES),
    "shipping_address_mismatches": (quality.shipping_address_mismatches, duckdb_sql.SHIPPING_ADDRESS_MISMATCHES),
    "mismatch_summary": (quality.mismatch_summary, duckdb_sql.MISMATCH_SUMMARY),
    "encoding_errors": (quality.encoding_errors, duckdb_sql.ENCODING_ERRORS),
    "fact_amount_violations": (quality.fact_amount_violations, duckdb_sql.FACT_AMOUNT_VIOLATIONS),
    "load_volume_by_batch": (quality.load_volume_by_batch, duckdb_sql.LOAD_VOLUME_BY_BATCH),
    "cohort_grid_row_count": (quality.cohort_grid_row_count, duckdb_sql.COHORT_GRID_ROW_COUNT),
    "customer_revenue_rank": (analytics.customer_revenue_rank, duckdb_sql.CUSTOMER_REVENUE_RANK),
    "top_customers": (analytics.top_customers, duckdb_sql.TOP_CUSTOMERS),
    "order_revenue_totals": (analytics.order_revenue_totals, duckdb_sql.ORDER_REVENUE_TOTALS),
    "customer_lifetime_revenue": (analytics.customer_lifetime_revenue, duckdb_sql.CUSTOMER_LIFETIME_REVENUE),
    "sales_month_spine": (analytics.sales_month_spine, duckdb_sql.SALES_MONTH_SPINE),
    "cohort_member_revenue": (analytics.cohort_member_revenue, duckdb_sql.COHORT_MEMBER_REVENUE),
    "phone_numbers_e164": (analytics.phone_numbers_e164, duckdb_sql.PHONE_NUMBERS_E164),
    "monthly_sales_by_country": (analytics.monthly_sales_by_country, duckdb_sql.MONTHLY_SALES_BY_COUNTRY),
    "monthly_sales_by_category": (analytics.monthly_sales_by_category, duckdb_sql.MONTHLY_SALES_BY_CATEGORY),
    "top_products_by_category": (analytics.top_products_by_category, duckdb_sql.TOP_PRODUCTS_BY_CATEGORY),
    "shipper_performance": (analytics.shipper_performance, duckdb_sql.SHIPPER_PERFORMANCE),
    "employee_sales_by_year": (analytics.employee_sales_by_year, duckdb_sql.EMPLOYEE_SALES_BY_YEAR),
    "customer_order_gaps": (analytics.customer_order_gaps, duckdb_sql.CUSTOMER_ORDER_GAPS),
    "cohort_retention_matrix": (analytics.cohort_retention_matrix, duckdb_sql.COHORT_RETENTION_MATRIX),
    "customer_rfm": (analytics.customer_rfm, duckdb_sql.CUSTOMER_RFM),
    "reorder_alerts": (analytics.reorder_alerts, duckdb_sql.REORDER_ALERTS),
    "orders_without_lines": (analytics.orders_without_lines, duckdb_sql.ORDERS_WITHOUT_LINES),
    "customers_without_orders": (analytics.customers_without_orders, duckdb_sql.CUSTOMERS_WITHOUT_ORDERS),
    "product_pair_counts": (analytics.product_pair_counts, duckdb_sql.PRODUCT_PAIR_COUNTS),
    "new_vs_returning_revenue_by_month": (analytics.new_vs_returning_revenue_by_month,
                                          duckdb_sql.NEW_VS_RETURNING_REVENUE_BY_MONTH),
    "yearly_revenue_growth": (analytics.yearly_revenue_growth, duckdb_sql.YEARLY_REVENUE_GROWTH),
    "price_source_gap_by_product": (analytics.price_source_gap_by_product, duckdb_sql.PRICE_SOURCE_GAP_BY_PRODUCT),
    "column_value_counts": (analytics.column_value_counts, duckdb_sql.COLUMN_VALUE_COUNTS),
    "table_preview": (analytics.table_preview, duckdb_sql.TABLE_PREVIEW),
    "stock_cover_by_product": (analytics.stock_cover_by_product, duckdb_sql.STOCK_COVER_BY_PRODUCT),
    "order_fulfilment_by_month": (analytics.order_fulfilment_by_month, duckdb_sql.ORDER_FULFILMENT_BY_MONTH),
    "stream_order_history": (history_stream.stream_order_history, duckdb_sql.STREAM_ORDER_HISTORY),
    "stream_sales_fact": (line_streams.stream_sales_fact, duckdb_sql.STREAM_SALES_FACT),
    "stream_daily_revenue_by_country": (line_streams.stream_daily_revenue_by_country,
                                        duckdb_sql.STREAM_DAILY_REVENUE_BY_COUNTRY),
    "stream_dedup_order_lines": (line_streams.stream_dedup_order_lines, duckdb_sql.STREAM_DEDUP_ORDER_LINES),
    "monthly_revenue_restatement": (changes.monthly_revenue_restatement, changes.MONTHLY_REVENUE_RESTATEMENT),
    "cohort_revenue_gap": (changes.cohort_revenue_gap, changes.COHORT_REVENUE_GAP.format(
        fct_sales=duckdb_sql.FCT_SALES, dim_customer=duckdb_sql.DIM_CUSTOMER)),
    "publish_sales_by_month": (published_sales.publish_sales_by_month, published_sales.SALES_BY_MONTH.format(fct_sales=duckdb_sql.FCT_SALES)),
    "quarantine_invalid_rows": (quarantine.quarantine_invalid_rows, quarantine.QUARANTINE_INVALID_ROWS.format(
        null_required_columns=duckdb_sql.NULL_REQUIRED_COLUMNS, orphan_references=duckdb_sql.ORPHAN_REFERENCES,
        out_of_range_values=duckdb_sql.OUT_OF_RANGE_VALUES, order_date_sequence_violations=duckdb_sql.ORDER_DATE_SEQUENCE_VIOLATIONS,
        encoding_errors=duckdb_sql.ENCODING_ERRORS)),
    "load_quality_by_batch": (feed_quality.load_quality_by_batch, duckdb_sql.LOAD_QUALITY_BY_BATCH),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_sf001(spark, name):
    job, sql = CASES[name]
    folder = data_dir("sf0.01")
    assert_same(job(spark, folder), folder, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_tables(spark, name):
    """Nulls, repeated rows and repeated keys: the small copy of the tables built to break things."""
    job, sql = CASES[name]
    folder = data_dir("odd")
    assert_same(job(spark, folder), folder, sql)
