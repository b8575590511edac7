import datetime as dt

from pyspark.sql import functions as F

from martkit.functions.dates import parse_mixed_date
from martkit.operators import generate


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_customers_shape_and_repeats(spark):
    df = generate.generate_customers(spark, 200, seed=7)
    assert df.count() == 205
    assert df.select("customer_id").distinct().count() == 200
    assert df.distinct().count() == 200
    assert all(isinstance(v, str) or v is None for r in df.collect() for v in r)


def test_output_depends_only_on_seed_and_n(spark):
    a = generate.generate_customers(spark, 300, seed=3)
    b = generate.generate_customers(spark, 300, seed=3).repartition(5)
    assert rows(a) == rows(b)
    assert rows(a) != rows(generate.generate_customers(spark, 300, seed=4))


def test_rates_at_scale(spark):
    df = generate.generate_customers(spark, 20000, seed=11)
    n = df.count()
    assert n == 20000 + 500
    null_share = df.where(F.col("email").isNull()).count() / n
    assert abs(null_share - 0.03) < 0.01
    signup = parse_mixed_date("signup_date")
    r = df.agg(F.min(signup).alias("lo"), F.max(signup).alias("hi"), F.count_if(signup.isNull()).alias("bad")).first()
    assert r["bad"] == 0 and r["lo"] >= dt.date(2023, 1, 1) and r["hi"] <= dt.date(2023, 1, 1) + dt.timedelta(days=900)
    layouts = df.select(F.when(F.col("signup_date").contains("/"), "us").when(F.col("signup_date").rlike("^[0-9]{4}"), "iso").otherwise("eu").alias("l")).groupBy("l").count().collect()
    assert all(abs(r["count"] / n - 1 / 3) < 0.01 for r in layouts)


def test_products_prices_and_categories(spark):
    df = generate.generate_products(spark, 10000, seed=5)
    prices = df.select(F.col("unit_price").cast("double").alias("p"))
    r = prices.agg(F.min("p"), F.max("p")).first()
    assert 5.0 <= r[0] and r[1] <= 250.0
    assert df.where(~F.col("unit_price").rlike(r"^[0-9]+\.[0-9]{2}$")).count() == 0
    assert set(x[0] for x in df.select("category").distinct().collect()) == set(generate.CATEGORIES)


def test_orders_reference_existing_rows_and_carry_the_price(spark):
    customers = generate.generate_customers(spark, 200, seed=1)
    products = generate.generate_products(spark, 80, seed=1)
    orders = generate.generate_orders(spark, customers, products, 3000, seed=1)
    assert orders.count() == 3030
    assert orders.join(customers, "customer_id", "left_anti").count() == 0
    joined = orders.join(products, "product_id")
    assert joined.where(F.col("unit_price") != F.col("unit_price_at_order")).count() == 0
    assert orders.where(parse_mixed_date("order_date").isNull()).count() == 0


def test_inject_defects(spark):
    clean = spark.range(20000).select(
        F.concat(F.lit("O"), F.col("id").cast("string")).alias("order_id"),
        (F.col("id") % 5 + 1).cast("int").alias("quantity"),
        F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 400).cast("int")).alias("order_date"),
        (F.col("id") * 1.25 + 1e7).alias("unit_price_at_order"),
    )
    dirty = generate.inject_defects(clean, {"quantity": 0.01}, ["order_date"], 0.01, seed=9)
    assert dirty.count() == 20000 + 200
    assert dirty.distinct().count() == 20000
    assert all(t == "string" for _, t in dirty.dtypes)
    assert abs(dirty.where(F.col("quantity").isNull()).count() / 20200 - 0.01) < 0.01
    assert dirty.where(F.col("unit_price_at_order").contains("E")).count() == 0
    back = dirty.join(clean.select("order_id", F.col("order_date").alias("d")), "order_id")
    assert back.where(parse_mixed_date("order_date") != F.col("d")).count() == 0
    again = generate.inject_defects(clean.repartition(3), {"quantity": 0.01}, ["order_date"], 0.01, seed=9)
    assert rows(dirty) == rows(again)
