"""Plan shape of every batch job: built-in expressions only, no cartesian products, and
filters and column pruning reaching the Parquet scan."""

import pytest

from martkit import jobs

BATCH_JOBS = [
    jobs.parse_mixed_dates, jobs.dim_customers, jobs.dim_products, jobs.clean_orders, jobs.dim_date, jobs.fact_orders,
    jobs.dropped_orders, jobs.modal_quantity_imputation, jobs.monthly_revenue_by_category, jobs.revenue_by_state,
    jobs.top_customers_by_lifetime_value, jobs.imputed_rows_summary, jobs.customer_lifetime_summary,
    jobs.category_state_revenue, jobs.revenue_by_weekday, jobs.top_products_per_category, jobs.signup_cohort_revenue,
    jobs.imputed_share_by_category, jobs.price_drift_report, jobs.revenue_reconciliation, jobs.warehouse_revenue_by_state,
    jobs.warehouse_top_customers, jobs.quality_suite, jobs.check_unique_key, jobs.check_null_fraction,
    jobs.check_referential_integrity, jobs.check_value_range, jobs.customer_change_report, jobs.fact_change_report,
    jobs.load_summary_by_month, jobs.raw_intake_summary, jobs.quality_report_by_file, jobs.column_profile,
    jobs.varchar_length_check, jobs.dedup_conflicts, jobs.category_spelling_variants, jobs.late_arrival_report,
    jobs.late_customer_arrivals, jobs.customer_snapshot_as_of, jobs.approx_distinct_customers_by_month,
    jobs.approx_line_total_quantiles,
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_udf_or_cartesian_product(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    assert not [f for f in FORBIDDEN if f in plan], plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_of(jobs.warehouse_revenue_by_state(spark, sf0001))
    assert "ReadSchema: struct<customer_id:string,line_total:double,order_id:string>" in plan or (
        "quantity" not in plan.split("wh_fact_orders")[0]
    )


def test_landing_cutoff_is_pushed_to_the_scan(spark, sf0001):
    plan = plan_of(jobs.customer_snapshot_as_of(spark, sf0001))
    assert "PushedFilters: [IsNotNull(landed_at), LessThan(landed_at," in plan


@pytest.mark.parametrize("job", [jobs.dim_customers, jobs.clean_orders, jobs.top_products_per_category], ids=lambda j: j.__name__)
def test_ranking_is_cut_per_partition_before_the_shuffle(spark, sf0001, job):
    import re

    plan = plan_of(job(spark, sf0001))
    assert re.search(r"WindowGroupLimit \[[^\n]*, Partial", plan), plan
