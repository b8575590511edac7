"""Each job against an independent DuckDB statement of its result, at sf0.01 and on the odd
tables (NULLs, repeated rows, repeated keys)."""

import pytest

from martkit import jobs
from martkit.operators import star_sql
from martkit.plans import buying_sql, history_sql, profiling_sql, reports_sql, warehouse_sql
from tests.helpers import assert_matches_sql

CASES = [
    ("parse_mixed_dates", jobs.parse_mixed_dates, star_sql.PARSE_MIXED_DATES_SQL, False),
    ("dim_customers", jobs.dim_customers, star_sql.DIM_CUSTOMERS_SQL, False),
    ("dim_products", jobs.dim_products, star_sql.DIM_PRODUCTS_SQL, False),
    ("clean_orders", jobs.clean_orders, star_sql.CLEAN_ORDERS_SQL, False),
    ("dim_date", jobs.dim_date, star_sql.DIM_DATE_SQL, False),
    ("fact_orders", jobs.fact_orders, star_sql.FACT_ORDERS_SQL, False),
    ("dropped_orders", jobs.dropped_orders, star_sql.DROPPED_ORDERS_SQL, False),
    ("modal_quantity_imputation", jobs.modal_quantity_imputation, star_sql.MODAL_QUANTITY_IMPUTATION_SQL, False),
    ("monthly_revenue_by_category", jobs.monthly_revenue_by_category, reports_sql.MONTHLY_REVENUE_BY_CATEGORY_SQL, True),
    ("revenue_by_state", jobs.revenue_by_state, reports_sql.REVENUE_BY_STATE_SQL, True),
    ("top_customers_by_lifetime_value", jobs.top_customers_by_lifetime_value, reports_sql.TOP_CUSTOMERS_BY_LIFETIME_VALUE_SQL, True),
    ("imputed_rows_summary", jobs.imputed_rows_summary, reports_sql.IMPUTED_ROWS_SUMMARY_SQL, False),
    ("customer_lifetime_summary", jobs.customer_lifetime_summary, reports_sql.CUSTOMER_LIFETIME_SUMMARY_SQL, False),
    ("category_state_revenue", jobs.category_state_revenue, reports_sql.CATEGORY_STATE_REVENUE_SQL, False),
    ("revenue_by_weekday", jobs.revenue_by_weekday, reports_sql.REVENUE_BY_WEEKDAY_SQL, False),
    ("top_products_per_category", jobs.top_products_per_category, reports_sql.TOP_PRODUCTS_PER_CATEGORY_SQL, False),
    ("signup_cohort_revenue", jobs.signup_cohort_revenue, reports_sql.SIGNUP_COHORT_REVENUE_SQL, False),
    ("imputed_share_by_category", jobs.imputed_share_by_category, reports_sql.IMPUTED_SHARE_BY_CATEGORY_SQL, False),
    ("price_drift_report", jobs.price_drift_report, reports_sql.PRICE_DRIFT_REPORT_SQL, False),
    ("revenue_reconciliation", jobs.revenue_reconciliation, reports_sql.REVENUE_RECONCILIATION_SQL, False),
    ("warehouse_revenue_by_state", jobs.warehouse_revenue_by_state, reports_sql.WAREHOUSE_REVENUE_BY_STATE_SQL, True),
    ("warehouse_top_customers", jobs.warehouse_top_customers, reports_sql.WAREHOUSE_TOP_CUSTOMERS_SQL, True),
    ("repeat_purchase_rate", jobs.repeat_purchase_rate, reports_sql.REPEAT_PURCHASE_RATE_SQL, False),
    ("product_price_history", jobs.product_price_history, reports_sql.PRODUCT_PRICE_HISTORY_SQL, False),
    ("raw_intake_summary", jobs.raw_intake_summary, profiling_sql.RAW_INTAKE_SUMMARY_SQL, False),
    ("quality_report_by_file", jobs.quality_report_by_file, profiling_sql.QUALITY_REPORT_BY_FILE_SQL, False),
    ("dedup_conflicts", jobs.dedup_conflicts, profiling_sql.DEDUP_CONFLICTS_SQL, False),
    ("late_arrival_report", jobs.late_arrival_report, profiling_sql.LATE_ARRIVAL_REPORT_SQL, False),
    ("check_unique_key", jobs.check_unique_key, profiling_sql.CHECK_UNIQUE_KEY_SQL, False),
    ("check_value_range", jobs.check_value_range, profiling_sql.CHECK_VALUE_RANGE_SQL, False),
    ("check_referential_integrity", jobs.check_referential_integrity, profiling_sql.CHECK_REFERENTIAL_INTEGRITY_SQL, False),
    ("orphan_orders", jobs.orphan_orders, profiling_sql.ORPHAN_ORDERS_SQL, False),
    ("fact_change_report", jobs.fact_change_report, profiling_sql.FACT_CHANGE_REPORT_SQL, False),
    ("load_summary_by_month", jobs.load_summary_by_month, profiling_sql.LOAD_SUMMARY_BY_MONTH_SQL, False),
    ("customer_change_report", jobs.customer_change_report, profiling_sql.CUSTOMER_CHANGE_REPORT_SQL, False),
    ("customer_snapshot_as_of", jobs.customer_snapshot_as_of, profiling_sql.CUSTOMER_SNAPSHOT_AS_OF_SQL, False),
    ("late_customer_arrivals", jobs.late_customer_arrivals, profiling_sql.LATE_CUSTOMER_ARRIVALS_SQL, False),
    ("merge_dim_customers", jobs.merge_dim_customers, warehouse_sql.MERGE_DIM_CUSTOMERS_SQL, False),
    ("merge_dim_products", jobs.merge_dim_products, warehouse_sql.MERGE_DIM_PRODUCTS_SQL, False),
    ("merge_dim_date", jobs.merge_dim_date, warehouse_sql.MERGE_DIM_DATE_SQL, False),
    ("merge_fact_orders", jobs.merge_fact_orders, warehouse_sql.MERGE_FACT_ORDERS_SQL, False),
    ("warehouse_load", jobs.warehouse_load, warehouse_sql.WAREHOUSE_LOAD_SQL, True),
    ("warehouse_load_restart", jobs.warehouse_load_restart, warehouse_sql.WAREHOUSE_LOAD_RESTART_SQL, True),
    ("merge_repeat_check", jobs.merge_repeat_check, warehouse_sql.MERGE_REPEAT_CHECK_SQL, True),
    ("end_to_end_refresh", jobs.end_to_end_refresh, warehouse_sql.END_TO_END_REFRESH_SQL, True),
    ("staged_typed_scan", jobs.staged_typed_scan, warehouse_sql.STAGED_TYPED_SCAN_SQL, False),
    ("zone_copy", jobs.zone_copy, warehouse_sql.ZONE_COPY_SQL, False),
    ("quality_suite", jobs.quality_suite, profiling_sql.QUALITY_SUITE_SQL, True),
    ("raw_to_star_publish", jobs.raw_to_star_publish, profiling_sql.QUALITY_SUITE_SQL, True),
    ("gated_publish_strict", jobs.gated_publish_strict, profiling_sql.GATED_PUBLISH_STRICT_SQL, True),
    ("check_null_fraction", jobs.check_null_fraction, profiling_sql.CHECK_NULL_FRACTION_SQL, False),
    ("varchar_length_check", jobs.varchar_length_check, profiling_sql.VARCHAR_LENGTH_CHECK_SQL, False),
    ("etl_run_summary", jobs.etl_run_summary, profiling_sql.ETL_RUN_SUMMARY_SQL, False),
    ("dedup_by_key", jobs.dedup_by_key, profiling_sql.DEDUP_BY_KEY_SQL, False),
    ("flag_present", jobs.flag_present, profiling_sql.FLAG_PRESENT_SQL, False),
    ("cast_numeric", jobs.cast_numeric, profiling_sql.CAST_NUMERIC_SQL, False),
    ("impute_and_flag", jobs.impute_and_flag, profiling_sql.IMPUTE_AND_FLAG_SQL, False),
    ("derive_line_total", jobs.derive_line_total, profiling_sql.DERIVE_LINE_TOTAL_SQL, False),
    ("date_key", jobs.date_key_of_orders, profiling_sql.DATE_KEY_SQL, False),
    ("category_spelling_variants", jobs.category_spelling_variants, profiling_sql.CATEGORY_SPELLING_VARIANTS_SQL, False),
    ("column_profile", jobs.column_profile, profiling_sql.COLUMN_PROFILE_SQL, False),
    ("csv_round_trip", jobs.csv_round_trip, profiling_sql.CSV_ROUND_TRIP_SQL, False),
    ("load_audit_timestamp", jobs.load_audit_timestamp, profiling_sql.LOAD_AUDIT_TIMESTAMP_SQL, False),
    ("star_tables_create", jobs.star_tables_create, warehouse_sql.STAR_TABLES_CREATE_SQL, False),
    ("backfill_monthly_loads", jobs.backfill_monthly_loads, warehouse_sql.BACKFILL_MONTHLY_LOADS_SQL, False),
    ("products_bought_together", jobs.products_bought_together, buying_sql.PRODUCTS_BOUGHT_TOGETHER_SQL, False),
    ("customer_value_scores", jobs.customer_value_scores, buying_sql.CUSTOMER_VALUE_SCORES_SQL, False),
    ("dashboard_sales_cube", jobs.dashboard_sales_cube, buying_sql.DASHBOARD_SALES_CUBE_SQL, False),
    ("revenue_by_category_and_cohort_share", jobs.revenue_by_category_and_cohort_share, buying_sql.REVENUE_BY_CATEGORY_AND_COHORT_SHARE_SQL, False),
    ("repeat_within_90_days", jobs.repeat_within_90_days, buying_sql.REPEAT_WITHIN_90_DAYS_SQL, False),
    ("customer_history", jobs.customer_history, buying_sql.CUSTOMER_HISTORY_SQL, False),
    ("orders_as_of_order_date", jobs.orders_as_of_order_date, buying_sql.ORDERS_AS_OF_ORDER_DATE_SQL, False),
    ("revenue_restatements", jobs.revenue_restatements, history_sql.REVENUE_RESTATEMENTS_SQL, False),
    ("price_change_effect", jobs.price_change_effect, history_sql.PRICE_CHANGE_EFFECT_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sf001(spark, sf001, name, job, sql, ordered):
    assert_matches_sql(job(spark, sf001), sf001, sql, ordered)


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_odd(spark, odd, name, job, sql, ordered):
    assert_matches_sql(job(spark, odd), odd, sql, ordered)
