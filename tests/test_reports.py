from pyspark.sql import functions as F

from martkit.operators.star import build_star
from martkit.plans import reports
from tests.fixtures import example_raw

FACT_SCHEMA = (
    "order_id string, customer_id string, product_id string, date_key int, quantity int,"
    " unit_price_at_order double, line_total double, quantity_was_imputed boolean"
)


def star(spark):
    return build_star(*example_raw(spark))


def test_monthly_revenue_by_category(spark):
    s = star(spark)
    rows = [tuple(r) for r in reports.monthly_revenue_by_category(s.fact_orders, s.dim_date, s.dim_products).collect()]
    assert rows == [(2024, 1, "Home", 20.0, 1), (2024, 1, "Books", 2.5, 1), (2024, 4, "Home", 27.0, 1), (2024, 4, "Books", 10.0, 1)]


def test_revenue_by_state(spark):
    s = star(spark)
    rows = [tuple(r) for r in reports.revenue_by_state(s.fact_orders, s.dim_customers).collect()]
    assert rows == [("CA", 3, 49.5, 24.75), ("TX", 1, 10.0, 10.0)]


def test_top_customers(spark):
    s = star(spark)
    rows = [tuple(r) for r in reports.top_customers_by_lifetime_value(s.fact_orders, s.dim_customers).collect()]
    assert rows == [
        ("C2", "Bo", "Ray", "CA", 27.0, 1, 27.0),
        ("C1", "Ada", "Ito", "CA", 22.5, 2, 11.25),
        ("C3", "Cy", "Oak", "TX", 10.0, 1, 10.0),
    ]


def test_top_customers_ties_go_to_smaller_ids(spark):
    fact = spark.createDataFrame(
        [(f"O{i}", f"C{i:02d}", "P1", 20240101, 1, 5.0, 5.0, False) for i in range(21)], FACT_SCHEMA
    )
    dim = spark.createDataFrame([(f"C{i:02d}", "F", "L", "CA") for i in range(21)], "customer_id string, first_name string, last_name string, state string")
    ids = [r["customer_id"] for r in reports.top_customers_by_lifetime_value(fact, dim).collect()]
    assert ids == [f"C{i:02d}" for i in range(20)]


def test_top_customers_plan_is_a_bounded_top_k(spark):
    s = star(spark)
    plan = reports.top_customers_by_lifetime_value(s.fact_orders, s.dim_customers)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_imputed_rows_summary(spark):
    s = star(spark)
    assert tuple(reports.imputed_rows_summary(s.fact_orders).first()) == (4, 1, 25.0)
    empty = spark.createDataFrame([], FACT_SCHEMA)
    assert tuple(reports.imputed_rows_summary(empty).first()) == (0, 0, None)


def test_ratio_rounds_half_up_on_exact_decimals(spark):
    # 1.005 per customer is exactly representable as a decimal sum but not as a double.
    fact = spark.createDataFrame(
        [("O1", "C1", "P1", 20240101, 1, 0.67, 0.67, False), ("O2", "C2", "P1", 20240101, 1, 1.34, 1.34, False)], FACT_SCHEMA
    )
    dim = spark.createDataFrame([("C1", "CA"), ("C2", "CA")], "customer_id string, state string")
    assert reports.revenue_by_state(fact, dim).first()["revenue_per_customer"] == 1.01


def test_revenue_adds_up_to_the_fact_total(spark, sf0001):
    from martkit import jobs

    s = jobs.star_from(spark, sf0001)
    total = s.fact_orders.agg(F.sum(F.col("line_total").cast("decimal(18,2)"))).first()[0]
    monthly = reports.monthly_revenue_by_category(s.fact_orders, s.dim_date, s.dim_products).agg(F.sum("revenue")).first()[0]
    rec = reports.revenue_reconciliation(s.fact_orders, s.dim_date, s.dim_products, s.dim_customers).first()
    assert round(monthly, 2) == round(float(total), 2) == rec["fact_revenue"]
    assert rec["category_revenue"] == rec["fact_revenue"]


def test_null_state_is_its_own_group_and_sorted_last_on_null_revenue(spark):
    fact = spark.createDataFrame(
        [("O1", "C1", "P1", 20240101, 1, None, None, False), ("O2", "C2", "P1", 20240101, 1, 3.0, 3.0, False)], FACT_SCHEMA
    )
    dim = spark.createDataFrame([("C1", None), ("C2", "ca")], "customer_id string, state string")
    rows = [tuple(r) for r in reports.revenue_by_state(fact, dim).collect()]
    assert rows == [("ca", 1, 3.0, 3.0), (None, 1, None, None)]


def test_date_attributes_from_keys_equal_the_date_dimension_join(spark, sf0001):
    from martkit import jobs

    s = jobs.star_from(spark, sf0001)
    for with_dim, without in (
        (reports.monthly_revenue_by_category(s.fact_orders, s.dim_date, s.dim_products), reports.monthly_revenue_by_category(s.fact_orders, None, s.dim_products)),
        (reports.revenue_by_weekday(s.fact_orders, s.dim_date), reports.revenue_by_weekday(s.fact_orders, None)),
        (
            reports.revenue_reconciliation(s.fact_orders, s.dim_date, s.dim_products, s.dim_customers),
            reports.revenue_reconciliation(s.fact_orders, None, s.dim_products, s.dim_customers),
        ),
    ):
        assert sorted(map(tuple, with_dim.collect())) == sorted(map(tuple, without.collect()))
