
from pyspark.sql import functions as F

from martkit.operators import approx


def fact(spark, n=30000):
    return spark.range(n).select(
        F.concat(F.lit("O"), F.col("id").cast("string")).alias("order_id"),
        F.concat(F.lit("C"), (F.col("id") % 7919).cast("string")).alias("customer_id"),
        # A skewed product mix: product P0 takes a third of the rows.
        F.when(F.col("id") % 3 == 0, F.lit("P0")).otherwise(F.concat(F.lit("P"), (F.col("id") % 501).cast("string"))).alias("product_id"),
        (20240101 + (F.col("id") % 3) * 100).cast("int").alias("date_key"),
        ((F.col("id") * 7919) % 100003 / 100.0).alias("line_total"),
    )


def test_distinct_customers_within_five_percent(spark):
    f = fact(spark)
    est = {r["order_month"]: (r["customers_estimate"], r["orders"]) for r in approx.distinct_customers_by_month(f).collect()}
    exact = {
        r["m"]: (r["c"], r["n"])
        for r in f.groupBy((F.col("date_key") / 100).cast("int").alias("m")).agg(F.count_distinct("customer_id").alias("c"), F.count("*").alias("n")).collect()
    }
    for m, (c, n) in exact.items():
        assert est[m][1] == n
        assert abs(est[m][0] - c) <= max(0.05 * c, 5)


def test_quantiles_are_actual_values_within_one_percent_rank(spark):
    f = fact(spark)
    products = f.select("product_id").distinct().select("product_id", F.when(F.col("product_id") < "P3", "a").otherwise("b").alias("category"))
    got = approx.line_total_quantiles(f, products).collect()
    joined = f.join(products, "product_id")
    for r in got:
        vals = sorted(x[0] for x in joined.where(F.col("category") == r["category"]).select("line_total").collect())
        n = len(vals)
        assert r["row_count"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in set(vals)
            lo = vals.index(v)
            hi = n - 1 - vals[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n


def test_frequent_items_are_exact_above_the_threshold(spark):
    f = fact(spark)
    got = {r["product_id"]: r["count_estimate"] for r in approx.frequent_items(f, "product_id", 0.005).collect()}
    exact = {r["product_id"]: r["count"] for r in f.groupBy("product_id").count().collect()}
    n = f.count()
    assert got == {p: c for p, c in exact.items() if c >= 0.005 * n}
    assert got["P0"] == 10000
