"""Records as they were: versions of customers, what was known when an order was placed, how reported
revenue kept changing, and what changes of list prices did to sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.dates import date_from_key, month_key, parse_mixed_date
from martkit.functions.money import cents, strict_cast
from martkit.operators.cleaning import type_orders
from martkit.operators.dedup import survivor_order

# Days compared on each side of a price change.
PRICE_DAYS = 28
VERSIONED = ("first_name", "last_name", "email", "state", "signup_date")


def one_per_landing(raw: DataFrame, key: str) -> DataFrame:
    """One copy for each key and landing time: the one that would survive cleaning."""
    first = Window.partitionBy(key, "landed_at").orderBy(*survivor_order(raw, key))
    return raw.withColumn("_place", F.row_number().over(first)).where("_place = 1").drop("_place")


def customer_history(raw_customers: DataFrame) -> DataFrame:
    """Every version of each customer: (customer_id, version, attributes, has_valid_email, valid_from,
    valid_to, is_current).

    A copy opens a version if it is the customer's first or differs from the copy landed before it;
    a return to earlier values is a new version. The current versions are the customer dimension.
    Repeated copies go before rows are grouped by customer."""
    copies = one_per_landing(raw_customers, "customer_id").withColumn("signup_date", parse_mixed_date("signup_date"))
    landings = Window.partitionBy("customer_id").orderBy("landed_at")
    values = F.struct(*VERSIONED)
    before = F.lag(values).over(landings)
    opened = copies.withColumn("_opens", before.isNull() | ~values.eqNullSafe(before)).where("_opens")
    until = F.lead("landed_at").over(landings)
    return opened.select(
        "customer_id",
        F.row_number().over(landings).alias("version"),
        *VERSIONED,
        F.col("email").isNotNull().alias("has_valid_email"),
        F.col("landed_at").alias("valid_from"),
        until.alias("valid_to"),
        until.isNull().alias("is_current"),
    )


def known_on(days: DataFrame, raw: DataFrame, key: str, value: str) -> DataFrame:
    """``days`` (``key``, ``date_key``) with ``value`` as of the end of each day, and ``late``.

    The latest copy landed by then counts, or else the first to land, which is late. An id without
    any copy has no value and is late."""
    copies = one_per_landing(raw, key).groupBy(key).agg(F.sort_array(F.collect_list(F.struct("landed_at", value))).alias("copies"))
    end = F.date_add(date_from_key("date_key"), 1).cast("timestamp_ntz")
    landed = F.filter("copies", lambda c: c["landed_at"] < end)
    joined = days.join(copies, key, "left").withColumn("_landed", landed)
    late = F.coalesce(F.size("_landed"), F.lit(0)) <= 0
    return joined.select(key, "date_key", F.when(late, F.get("copies", F.lit(0))).otherwise(F.element_at("_landed", -1))[value].alias(value), late.alias("late"))


def orders_as_of_order_date(fact: DataFrame, raw_customers: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Each order with the customer's state and the product's category and list price known on its
    order date.

    Records are looked up once for each customer and day with orders (and each product and day),
    so that a busy customer's orders are spread over days wherever they are joined."""
    customers = known_on(fact.select("customer_id", "date_key").distinct(), raw_customers, "customer_id", "state")
    listed = raw_products.withColumn("listing", F.struct("category", "unit_price"))
    listed = listed.select("product_id", "landed_at", "source_file", "product_name", "category", "unit_price", "listing")
    products = known_on(fact.select("product_id", "date_key").distinct(), listed, "product_id", "listing")
    customers = customers.withColumnsRenamed({"state": "customer_state", "late": "customer_late"})
    products = products.withColumnRenamed("late", "product_late")
    joined = fact.join(customers, ["customer_id", "date_key"], "left").join(products, ["product_id", "date_key"], "left")
    return joined.select(
        "order_id",
        date_from_key("date_key").alias("order_date"),
        "customer_id",
        "product_id",
        "customer_state",
        "listing.category",
        strict_cast("listing.unit_price", "double", "unit_price").alias("list_price"),
        "line_total",
        F.coalesce("customer_late", F.lit(True)).alias("customer_late"),
        F.coalesce("product_late", F.lit(True)).alias("product_late"),
    )


def revenue_restatements(raw_orders: DataFrame) -> DataFrame:
    """(as_of_month, order_month, orders, revenue, revenue_change): the revenue of each order month as
    it stood at the end of every landing month since its first order.

    The star is not built again for each month. An order's copy counts from the month it landed in
    until a later one replaces it, so each copy adds to one month and takes off in another; these
    changes are summed to a table of months by months, and only that is added up over time."""
    landed = F.trunc("landed_at", "month")
    last = raw_orders.agg(F.max(landed)).scalar()
    dated = raw_orders.withColumn("parsed_date", parse_mixed_date("order_date")).where("parsed_date IS NOT NULL")
    latest = Window.partitionBy("order_id", landed).orderBy(*survivor_order(dated.drop("parsed_date"), "order_id"))
    copies = dated.withColumn("_place", F.row_number().over(latest)).where("_place = 1").withColumn("since", landed)
    until = F.lead("since").over(Window.partitionBy("order_id").orderBy("since"))
    known = type_orders(copies, also=["since"]).select(
        F.trunc("order_date", "month").alias("ordered"), "since", until.alias("until"), F.coalesce(cents("line_total"), F.lit(0)).alias("total")
    )
    change = F.array(
        F.struct(F.col("since").alias("as_of"), F.lit(1).alias("orders"), F.col("total").alias("revenue")),
        F.struct(F.col("until").alias("as_of"), F.lit(-1).alias("orders"), (-F.col("total")).alias("revenue")),
    )
    changes = known.select("ordered", F.inline(change)).where("as_of IS NOT NULL").groupBy("ordered", "as_of")
    changes = changes.agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    # A month without changes repeats the figures of the month before it.
    following = F.lead("as_of").over(Window.partitionBy("ordered").orderBy("as_of"))
    so_far = Window.partitionBy("ordered").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    stood = changes.select(
        "ordered", "as_of", F.sum("orders").over(so_far).alias("orders"), F.sum("revenue").over(so_far).alias("total"), "revenue",
        F.coalesce(F.add_months(following, -1), F.lit(last)).alias("through"),
    )
    each = F.explode(F.sequence("as_of", "through", F.expr("INTERVAL 1 MONTH"))).alias("month")
    return stood.select("*", each).select(
        month_key("month").alias("as_of_month"),
        month_key("ordered").alias("order_month"),
        "orders",
        F.col("total").cast("double").alias("revenue"),
        F.when(F.col("month") == F.col("as_of"), F.col("revenue").cast("double")).otherwise(0.0).alias("revenue_change"),
    )


def sales_by_day(fact: DataFrame) -> DataFrame:
    """(product_id, day, orders, units) of the facts."""
    daily = fact.groupBy("product_id", "date_key").agg(F.count("*").alias("orders"), F.sum("quantity").alias("units"))
    return daily.select("product_id", date_from_key("date_key").alias("day"), "orders", "units")


def price_change_effect(raw_products: DataFrame, daily: DataFrame, days: int = PRICE_DAYS) -> DataFrame:
    """Orders and units of a product in the four weeks before and after each change of its list price.

    ``complete`` tells whether sales are known for all of those days. ``daily`` comes from
    ``sales_by_day`` and is read twice, so store it first. A best seller has no more rows in it than
    the calendar has days, and each change meets only the days it is compared on."""
    known = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    price = strict_cast("unit_price", "double", "unit_price")
    listed = one_per_landing(raw_products, "product_id").where("unit_price IS NOT NULL").withColumn("new_price", price)
    before = F.lag("new_price").over(Window.partitionBy("product_id").orderBy("landed_at"))
    changes = listed.withColumn("old_price", before).where("old_price != new_price")
    changes = changes.select("product_id", F.col("landed_at").alias("changed_at"), "old_price", "new_price")
    shift = F.explode(F.sequence(F.lit(-days), F.lit(days - 1))).alias("shift")
    compared = changes.select("*", shift).withColumn("day", F.date_add(F.to_date("changed_at"), F.col("shift")))
    day = F.to_date("changed_at")
    complete = (F.date_sub(day, days) >= F.lit(known["first"])) & (F.date_add(day, days - 1) <= F.lit(known["last"]))

    def total(what: str, side: Column) -> Column:
        return F.coalesce(F.sum(F.when(side, F.col(what))), F.lit(0)).cast("bigint")

    earlier, later = F.col("shift") < 0, F.col("shift") >= 0
    return (
        compared.join(daily, ["product_id", "day"], "left")
        .groupBy("product_id", "changed_at", "old_price", "new_price")
        .agg(
            total("orders", earlier).alias("orders_before"),
            total("units", earlier).alias("units_before"),
            total("orders", later).alias("orders_after"),
            total("units", later).alias("units_after"),
        )
        .withColumn("complete", F.coalesce(complete, F.lit(False)))
    )
