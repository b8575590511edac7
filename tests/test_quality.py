import math

import pytest
from pyspark.sql import functions as F

from martkit.operators.quality import (
    DataQualityError,
    SuiteThresholds,
    key_profile,
    null_fraction_report,
    orphan_profile,
    quality_suite,
    raise_on_failure,
    value_range_report,
)
from martkit.operators.star import build_star
from tests.fixtures import example_raw


def test_rows_beyond_the_dimension_are_orphans(spark):
    shelf = spark.range(0, 40).select(F.format_string("G%d", "id").alias("product_id"))
    sold = spark.range(0, 100).select(F.format_string("G%d", F.col("id") % 50).alias("product_id"))
    sold = sold.unionByName(spark.createDataFrame([(None,)], "product_id string"))
    r = orphan_profile(sold, "product_id", shelf, "product_id").first()
    assert (r["fact_rows"], r["orphan_rows"]) == (101, 21)


def test_null_fact_key_is_orphan_even_if_dimension_has_null_key(spark):
    dim = spark.createDataFrame([(None,), ("C1",)], "customer_id string")
    fact = spark.createDataFrame([("O1", None)], "order_id string, customer_id string")
    assert orphan_profile(fact, "customer_id", dim, "customer_id").first()["orphan_rows"] == 1


@pytest.mark.parametrize(
    "keys,surplus",
    [([None, "a"], 0), ([None, None], 1), (["a", "a", "a"], 2), (["C1", "C1"], 1)],
)
def test_key_surplus_counts_null_as_one_key(spark, keys, surplus):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    r = key_profile(df, "k").first()
    assert r["row_count"] - r["distinct_keys"] == surplus


def test_null_fraction_against_allowance(spark):
    df = spark.createDataFrame([(1,), (None,), (3,), (4,)], "q int")
    assert null_fraction_report([("t", df)], 0.25).first()["passed"] is True
    assert null_fraction_report([("t", df)], 0.24).first()["passed"] is False
    empty = spark.createDataFrame([], "q int")
    r = null_fraction_report([("t", empty)]).first()
    assert (r["null_fraction"], r["passed"]) == (0.0, True)


def test_nan_is_not_null(spark):
    df = spark.createDataFrame([(float("nan"),)], "x double")
    assert null_fraction_report([("t", df)]).first()["nulls"] == 0


def test_value_range_null_passes_nan_fails(spark):
    ok = spark.createDataFrame([(1.0,), (100.0,), (None,)], "quantity double")
    assert value_range_report(ok, [("quantity", 1, 100)]).first()["out_of_range"] == 0
    bad = spark.createDataFrame([(0.0,), (101.0,), (float("nan"),), (5.0,)], "quantity double")
    r = value_range_report(bad, [("quantity", 1, 100)]).first()
    assert r["out_of_range"] == 3 and r["passed"] is False
    assert math.isnan(r["max_value"])


def test_range_bounds_are_inclusive(spark):
    steps = spark.range(-3, 9).toDF("step")
    found = value_range_report(steps, [("step", -3, 8), ("step", -2, 8), ("step", 0, 5)]).collect()
    assert sorted((r["out_of_range"], r["passed"]) for r in found) == [(0, True), (1, False), (6, False)]


def test_suite_on_example_passes_all_nine(spark):
    star = build_star(*example_raw(spark))
    rows = quality_suite(star.dim_customers, star.dim_products, star.fact_orders).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, 10))
    assert all(r["passed"] for r in rows)
    assert rows[0]["row_count"] == 4 and rows[2]["row_count"] == 4
    raise_on_failure(rows)


def test_suite_reports_every_failure_and_gate_names_the_first(spark):
    star = build_star(*example_raw(spark))
    strict = SuiteThresholds(quantity_range=(1, 2), line_total_range=(0, 5))
    rows = quality_suite(star.dim_customers, star.dim_products, star.fact_orders, strict).orderBy("position").collect()
    assert [r["position"] for r in rows if not r["passed"]] == [8, 9]
    assert rows[7]["observed"] == 2.0
    with pytest.raises(DataQualityError, match="fact_orders_quantity_range"):
        raise_on_failure(rows)


def test_suite_on_empty_star(spark):
    e = spark.createDataFrame([], "customer_id string")
    p = spark.createDataFrame([], "product_id string")
    f = spark.createDataFrame(
        [], "order_id string, customer_id string, product_id string, date_key int, quantity int, line_total double"
    )
    rows = quality_suite(e, p, f).collect()
    assert all(r["passed"] for r in rows) and len(rows) == 9
