"""Synthetic raw tables at any scale, for tests and load trials.

Every value is a function of ``(seed, row id, column)`` through a 64-bit hash, so output
depends only on the parameters, never on partitioning or on which executor computes a row.
Rows are produced by ``spark.range`` and stay distributed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.dates import DEFAULT_DATE_LAYOUTS

# Invented name pools and the state codes customers live in.
FIRST_NAMES = ["Ada", "Bram", "Cleo", "Dario", "Elin", "Femi", "Greta", "Hugo", "Ines", "Jonas"]
LAST_NAMES = ["Alvarez", "Brandt", "Costa", "Dubois", "Eriksen", "Fischer", "Gallo", "Haas", "Ito", "Jensen"]
STATES = ["AZ", "CO", "ID", "MT", "NM", "NV", "OR", "UT", "WA", "WY"]
# The six product categories.
CATEGORIES = ["Electronics", "Home & Kitchen", "Grocery", "Apparel", "Sports", "Books"]

# Text layouts a source system writes dates in, chosen with equal probability.
LAYOUTS = DEFAULT_DATE_LAYOUTS
CHOICE_BUCKETS = 65_536
SCALE = 1_000_000  # resolution of the uniform draws


def draw(seed: int, column: str, *parts: Column) -> Column:
    """A uniform non-negative integer hash of (seed, column, parts)."""
    return F.abs(F.xxhash64(F.lit(seed), F.lit(column), *parts) % F.lit(2**62))


def uniform(seed: int, column: str, *parts: Column) -> Column:
    """A uniform draw in [0, 1)."""
    return (draw(seed, column, *parts) % SCALE) / F.lit(float(SCALE))


def choice(options: Sequence[str], seed: int, column: str, *parts: Column) -> Column:
    """One of ``options`` with equal probability."""
    idx = (draw(seed, column, *parts) % len(options)).cast("int") + 1
    return F.element_at(F.array(*[F.lit(o) for o in options]), idx)


def render_date(d: Column, seed: int, column: str, *parts: Column) -> Column:
    """A date as text in one of the three layouts, each with probability 1/3."""
    pick = (draw(seed, column, *parts) % len(LAYOUTS)).cast("int")
    out = F.date_format(d, LAYOUTS[0])
    for i, layout in enumerate(LAYOUTS[1:], start=1):
        out = F.when(pick == i, F.date_format(d, layout)).otherwise(out)
    return out


def repeated_id(j: Column, n: int, k: int, offset: int) -> Column:
    """The j-th of ``k`` distinct ids below ``n``; no step exceeds 2 * n."""
    return ((F.lit(offset) + j * F.lit(n // k)) % F.lit(n)).cast("bigint")


def _ids(spark: SparkSession, n: int, repeats: int, seed: int) -> DataFrame:
    """Row ids 0..n-1 plus ``repeats`` distinct ones again (exact repeated rows): ids evenly
    spread from a seeded offset, computed on the executors as offset + j * (n // k)."""
    base = spark.range(n).select(F.col("id"))
    k = min(repeats, n)
    if k <= 0:
        return base
    offset = (seed * 2654435761) % n
    again = spark.range(k).select(repeated_id(F.col("id"), n, k, offset).alias("id"))
    return base.unionByName(again)


def generate_customers(spark: SparkSession, n: int = 200, seed: int = 42, email_null_rate: float = 0.03) -> DataFrame:
    """Raw customers: (customer_id, first_name, last_name, email, state, signup_date), all text.
    Ids C<1000+i>; email NULL at ``email_null_rate``; signup 2023-01-01 plus 0-900 days in a
    random layout; then 5 rows (n/40 for n > 200) repeated unchanged."""
    repeats = 5 if n <= 200 else n // 40
    i = F.col("id")
    signup = F.date_add(F.lit("2023-01-01").cast("date"), (draw(seed, "signup_date", i) % 901).cast("int"))
    return _ids(spark, n, repeats, seed).select(
        F.concat(F.lit("C"), (i + 1000).cast("string")).alias("customer_id"),
        choice(FIRST_NAMES, seed, "first_name", i).alias("first_name"),
        choice(LAST_NAMES, seed, "last_name", i).alias("last_name"),
        F.when(uniform(seed, "email", i) < email_null_rate, F.lit(None).cast("string"))
        .otherwise(F.concat(F.lit("user"), i.cast("string"), F.lit("@example.com")))
        .alias("email"),
        choice(STATES, seed, "state", i).alias("state"),
        render_date(signup, seed, "signup_layout", i).alias("signup_date"),
    )


def generate_products(spark: SparkSession, n: int = 80, seed: int = 42) -> DataFrame:
    """Raw products: (product_id, product_name, category, unit_price), all text. Ids P<500+i>;
    a uniform category; name '<category> Item <i>'; price uniform in [5, 250], two decimals."""
    i = F.col("id")
    category = choice(CATEGORIES, seed, "category", i)
    cents = F.lit(500) + (draw(seed, "unit_price", i) % 24501)
    return spark.range(n).select(
        F.concat(F.lit("P"), (i + 500).cast("string")).alias("product_id"),
        F.concat(category, F.lit(" Item "), i.cast("string")).alias("product_name"),
        category.alias("category"),
        (cents.cast("decimal(12,0)") / 100).cast("decimal(10,2)").cast("string").alias("unit_price"),
    )


def generate_orders(
    spark: SparkSession,
    customers: DataFrame,
    products: DataFrame,
    n: int = 3000,
    seed: int = 42,
    quantity_null_rate: float = 0.01,
) -> DataFrame:
    """Raw orders referencing the generated customers and products:
    (order_id, customer_id, product_id, quantity, order_date, unit_price_at_order), all text.
    Ids O<100000+i>; customer and product uniform over the existing ids; quantity 1-5, NULL at
    ``quantity_null_rate``; date 2024-01-01 plus 0-500 days in a random layout; the product's
    price text; then n/100 rows repeated unchanged."""
    customer_count = customers.select("customer_id").distinct().count()
    product_count = products.select("product_id").distinct().count()
    i = F.col("id")
    order_date = F.date_add(F.lit("2024-01-01").cast("date"), (draw(seed, "order_date", i) % 501).cast("int"))
    orders = _ids(spark, n, n // 100, seed).select(
        i,
        F.concat(F.lit("C"), (draw(seed, "customer", i) % customer_count + 1000).cast("string")).alias("customer_id"),
        F.concat(F.lit("P"), (draw(seed, "product", i) % product_count + 500).cast("string")).alias("product_id"),
        F.when(uniform(seed, "quantity_null", i) < quantity_null_rate, F.lit(None).cast("string"))
        .otherwise((draw(seed, "quantity", i) % 5 + 1).cast("string"))
        .alias("quantity"),
        render_date(order_date, seed, "order_layout", i).alias("order_date"),
    )
    prices = products.select("product_id", F.col("unit_price").alias("unit_price_at_order"))
    return orders.join(prices, "product_id").select(
        F.concat(F.lit("O"), (F.col("id") + 100000).cast("string")).alias("order_id"),
        "customer_id",
        "product_id",
        "quantity",
        "order_date",
        "unit_price_at_order",
    )


def _plain_text(c: Column, type_name: str) -> Column:
    """A value as text; numbers in plain decimal form (no exponent), dates as yyyy-MM-dd."""
    if type_name in ("double", "float") or type_name.startswith("decimal"):
        text = c.cast("decimal(38,12)").cast("string")
        return F.when(text.contains("."), F.regexp_replace(text, r"\.?0+$", "")).otherwise(text)
    return c.cast("string")


def inject_defects(
    df: DataFrame,
    null_rates: Mapping[str, float],
    date_columns: Sequence[str] = (),
    repeat_fraction: float = 0.0,
    seed: int = 42,
) -> DataFrame:
    """Dirty copy of a clean table, every column as text: each value of a column in
    ``null_rates`` set to NULL at its rate, each date column written in a random one of the
    three layouts, and round(repeat_fraction * rows) rows appended again unchanged.

    Draws hash the seed with the row's own values, so the result does not depend on
    partitioning. Repeated rows are the rows with the smallest such hash: a range-partitioned
    sort ranks them, and only per-partition counts reach the driver."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    row = F.struct(*[F.col(c) for c in df.columns])
    out = []
    for c in df.columns:
        if c in date_columns:
            value = render_date(F.col(c).cast("date"), seed, f"layout:{c}", row)
        else:
            value = _plain_text(F.col(c), types[c])
        rate = null_rates.get(c, 0.0)
        if rate > 0:
            value = F.when(uniform(seed, f"null:{c}", row) < rate, F.lit(None).cast("string")).otherwise(value)
        out.append(value.alias(c))
    dirty = df.select(*out, draw(seed, "repeat", row).alias("_h"))
    if repeat_fraction <= 0:
        return dirty.drop("_h")
    total = df.count()
    k = int(round(repeat_fraction * total))
    return dirty.drop("_h").unionByName(smallest_by(dirty, "_h", k).drop("_h"))


def smallest_by(df: DataFrame, column: str, k: int) -> DataFrame:
    """``k`` rows, chosen by the pseudo-random whole numbers in ``column``.

    Rows fall into 65,536 buckets by that number. Whole buckets are taken in order while they
    fit; only rows of the next one are ranked. The buckets depend on the rows alone, so the
    count and the choice agree however the rows are partitioned."""
    if k <= 0:
        return df.limit(0)
    bucket = F.pmod(F.col(column), F.lit(CHOICE_BUCKETS))
    counts = df.groupBy(bucket.alias("b")).agg(F.count("*").alias("n")).orderBy("b").collect()
    taken, last = 0, CHOICE_BUCKETS
    for r in counts:
        if taken + r["n"] > k:
            last = r["b"]
            break
        taken += r["n"]
    rank = F.row_number().over(Window.partitionBy(bucket).orderBy(*df.columns))
    rest = df.where(bucket == last).withColumn("_rank", rank).where(F.col("_rank") <= k - taken).drop("_rank")
    return df.where(bucket < last).unionByName(rest)
