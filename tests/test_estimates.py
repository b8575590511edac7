"""The estimating and generating jobs over the whole tables, against exact computations."""

from pyspark.sql import functions as F

from martkit import jobs
from martkit.functions.dates import parse_mixed_date


def test_distinct_customers_per_month_within_bounds(spark, sf001):
    est = {r["order_month"]: (r["customers_estimate"], r["orders"]) for r in jobs.approx_distinct_customers_by_month(spark, sf001).collect()}
    fact = jobs.fact_orders(spark, sf001)
    month = (F.col("date_key") / 100).cast("int")
    exact = fact.groupBy(month.alias("m")).agg(F.count_distinct("customer_id").alias("c"), F.count("*").alias("n")).collect()
    assert len(est) == len(exact)
    for r in exact:
        got, orders = est[r["m"]]
        assert orders == r["n"]
        assert abs(got - r["c"]) <= (5 if r["c"] < 100 else 0.05 * r["c"])


def test_line_total_quantiles_within_one_percent_rank(spark, sf001):
    got = {r["category"]: r for r in jobs.approx_line_total_quantiles(spark, sf001).collect()}
    fact = jobs.fact_orders(spark, sf001).where(F.col("line_total").isNotNull())
    joined = fact.join(jobs.dim_products(spark, sf001), "product_id")
    values = {}
    for r in joined.select("category", "line_total").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(got) == set(values)
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cat]["row_count"] == n
        for q, v in ((0.5, got[cat]["p50"]), (0.9, got[cat]["p90"]), (0.99, got[cat]["p99"])):
            lo = vals.index(v)
            hi = n - 1 - vals[::-1].index(v)
            assert lo - 0.01 * n <= q * n <= hi + 1 + 0.01 * n


def test_top_products_meet_the_thresholds(spark, sf001):
    got = {r["product_id"]: r["count_estimate"] for r in jobs.approx_top_products(spark, sf001).collect()}
    fact = jobs.fact_orders(spark, sf001)
    n = fact.count()
    exact = {r["product_id"]: r["count"] for r in fact.groupBy("product_id").count().collect()}
    assert all(p in got for p, c in exact.items() if c >= 0.005 * n)
    assert all(exact[p] >= 0.004 * n and abs(c - exact[p]) <= 0.001 * n for p, c in got.items())


def test_generated_tables_at_the_landed_scale(spark, sf001):
    n_customers = jobs._raw(spark, sf001, "raw_customers").select("customer_id").distinct().count()
    customers = jobs.generate_customers(spark, sf001)
    assert customers.select("customer_id").distinct().count() == n_customers
    assert customers.count() == n_customers + (n_customers // 40 if n_customers > 200 else 5)
    orders = jobs.generate_orders(spark, sf001)
    n_orders = jobs._raw(spark, sf001, "raw_orders").select("order_id").distinct().count()
    assert orders.count() == n_orders + n_orders // 100
    assert orders.join(customers, "customer_id", "left_anti").count() == 0


def test_injected_defects_round_trip(spark, sf001):
    clean = jobs.clean_orders(spark, sf001)
    dirty = jobs.inject_defects(spark, sf001)
    rows = clean.count()
    assert dirty.count() == rows + round(0.01 * rows)
    assert abs(dirty.where(F.col("quantity").isNull()).count() / dirty.count() - 0.01) < 0.01
    back = dirty.join(clean.select("order_id", F.col("order_date").alias("d")), "order_id")
    assert back.where(parse_mixed_date("order_date") != F.col("d")).count() == 0


def test_manifest_counts_every_published_row(spark, sf001):
    manifest = {r["table_name"]: r for r in jobs.processed_zone_manifest(spark, sf001).collect()}
    counts = {r["table_name"]: r["row_count"] for r in jobs.etl_run_summary(spark, sf001).collect()}
    assert set(manifest) == set(counts)
    for name, r in manifest.items():
        assert r["row_count"] == counts[name] and r["data_files"] >= 1


def test_schema_discovery_lists_header_columns(spark, sf001):
    rows = jobs.raw_schema_discovery(spark, sf001).collect()
    by_table = {}
    for r in rows:
        by_table.setdefault(r["table_name"], []).append((r["position"], r["column_name"], r["data_type"]))
    for table, cols in by_table.items():
        expected = spark.read.parquet(f"{sf001}/{table}.parquet").columns
        assert [c for _, c, _ in sorted(cols)] == expected
    quantity = {c: t for _, c, t in by_table["raw_orders"]}["quantity"]
    assert quantity not in ("date", "boolean")
