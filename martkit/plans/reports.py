"""Revenue and customer reports over a star (the published one or the warehouse's).

Every report first aggregates the fact table on the keys it joins by, then joins those
partial results to the dimensions. The fact never moves whole through a join, and a hot key
(a guest-checkout account, a best-selling product) is combined map-side before any shuffle.

Order counts are sums of per-group order counts. That equals the number of distinct orders
because ``order_id`` is the fact's key (quality rule 3 refuses to publish a fact with a
repeated key, and the warehouse keeps it unique).

Money: every line total is taken to the cent and summed as a decimal, then returned as double;
ratios are rounded half up on the exact decimal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.dates import calendar_attributes, date_from_key, month_key
from martkit.functions.money import cents, ratio_half_up


def _rev(c: str = "line_total"):
    return F.sum(cents(c))


def _fact_by(fact: DataFrame, *keys: str) -> DataFrame:
    """Partial aggregate of the fact per key tuple: revenue in cents, orders and rows."""
    return fact.groupBy(*keys).agg(
        _rev().alias("rev"),
        F.count("order_id").alias("orders"),
        F.count("*").alias("rows"),
        F.count_if(F.col("quantity_was_imputed")).alias("imputed"),
    )


def _dates(dim_date: DataFrame, *cols: str) -> DataFrame:
    # The date dimension holds at most one row per calendar day of the data, so it is small
    # by construction and safe to broadcast.
    return F.broadcast(dim_date.select("date_key", *cols))


def _with_dates(pre: DataFrame, dim_date: DataFrame | None, *cols: str) -> DataFrame:
    """Date attributes for a pre-aggregate keyed by date_key: joined from ``dim_date``, or,
    when None, computed from the key itself. None means the date dimension is the one built
    from these facts (one row per fact date), so the join would keep every row; computing the
    attributes spares a second pass over the facts."""
    if dim_date is not None:
        return pre.join(_dates(dim_date, *cols), "date_key")
    attrs = calendar_attributes(date_from_key("date_key"))
    return pre.where(F.col("date_key").isNotNull()).withColumns({c: attrs[c] for c in cols})


def monthly_revenue_by_category(fact: DataFrame, dim_date: DataFrame | None, dim_products: DataFrame) -> DataFrame:
    """(year, month, category, revenue, order_count), by year, month, revenue descending
    (NULL last), then category. Facts without a date or product row are left out."""
    pre = _fact_by(fact, "date_key", "product_id")
    joined = _with_dates(pre, dim_date, "year", "month").join(
        dim_products.select("product_id", "category"), "product_id"
    )
    out = joined.groupBy("year", "month", "category").agg(
        F.sum("rev").cast("double").alias("revenue"), F.sum("orders").alias("order_count")
    )
    return out.select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        "category",
        "revenue",
        F.col("order_count").cast("bigint"),
    ).orderBy("year", "month", F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_last())


def revenue_by_state(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """(state, order_count, revenue, revenue_per_customer), by revenue descending (NULL last),
    then state. Only buying customers count; a NULL state is its own group."""
    pre = _fact_by(fact, "customer_id")
    joined = pre.join(dim_customers.select("customer_id", "state"), "customer_id")
    out = joined.groupBy("state").agg(
        F.sum("orders").alias("order_count"),
        F.sum("rev").alias("rev"),
        # One row per customer by now, so no distinct count is needed.
        F.count("customer_id").alias("customers"),
    )
    return out.select(
        "state",
        F.col("order_count").cast("bigint"),
        F.col("rev").cast("double").alias("revenue"),
        ratio_half_up(F.col("rev"), F.col("customers")).alias("revenue_per_customer"),
    ).orderBy(F.col("revenue").desc_nulls_last(), F.col("state").asc_nulls_last())


def top_customers_by_lifetime_value(fact: DataFrame, dim_customers: DataFrame, k: int = 20) -> DataFrame:
    """The k biggest spenders: (customer_id, first_name, last_name, state, lifetime_value,
    total_orders, avg_order_value), ranked by spend (NULL last), ties to the smaller id."""
    pre = _fact_by(fact, "customer_id")
    joined = pre.join(dim_customers.select("customer_id", "first_name", "last_name", "state"), "customer_id")
    return joined.select(
        "customer_id",
        "first_name",
        "last_name",
        "state",
        F.col("rev").cast("double").alias("lifetime_value"),
        F.col("orders").cast("bigint").alias("total_orders"),
        ratio_half_up(F.col("rev"), F.col("orders")).alias("avg_order_value"),
        F.col("rev").alias("_rev"),
    ).orderBy(F.col("_rev").desc_nulls_last(), F.col("customer_id").asc_nulls_last()).limit(k).drop("_rev")


def imputed_rows_summary(fact: DataFrame) -> DataFrame:
    """(total_rows, imputed_rows, imputed_pct); (0, 0, NULL) for an empty fact."""
    agg = fact.agg(F.count("*").alias("total_rows"), F.count_if(F.col("quantity_was_imputed")).alias("imputed_rows"))
    return agg.select(
        F.col("total_rows").cast("bigint"),
        F.col("imputed_rows").cast("bigint"),
        ratio_half_up(F.col("imputed_rows") * 100, F.col("total_rows")).alias("imputed_pct"),
    )


def customer_lifetime_summary(fact: DataFrame) -> DataFrame:
    """(customer_id, orders, lifetime_value, first_order, last_order, imputed_orders) for every
    customer id with orders, with no dimension join (unknown ids appear too)."""
    out = fact.groupBy("customer_id").agg(
        F.count("order_id").alias("orders"),
        _rev().alias("rev"),
        F.min("date_key").alias("first_key"),
        F.max("date_key").alias("last_key"),
        F.count_if(F.col("quantity_was_imputed")).alias("imputed_orders"),
    )
    return out.select(
        "customer_id",
        F.col("orders").cast("bigint"),
        F.col("rev").cast("double").alias("lifetime_value"),
        date_from_key("first_key").alias("first_order"),
        date_from_key("last_key").alias("last_order"),
        F.col("imputed_orders").cast("bigint"),
    )


def category_state_revenue(fact: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """(category, state, revenue, order_count, customers) for every pair present."""
    pre = _fact_by(fact, "customer_id", "product_id")
    joined = pre.join(dim_products.select("product_id", "category"), "product_id").join(
        dim_customers.select("customer_id", "state"), "customer_id"
    )
    out = joined.groupBy("category", "state").agg(
        F.sum("rev").cast("double").alias("revenue"),
        F.sum("orders").alias("order_count"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return out.select(
        "category", "state", "revenue", F.col("order_count").cast("bigint"), F.col("customers").cast("bigint")
    )


def revenue_by_weekday(fact: DataFrame, dim_date: DataFrame | None) -> DataFrame:
    """(year, quarter, day_of_week, revenue, order_count, days) per weekday of each quarter."""
    pre = _fact_by(fact, "date_key")
    joined = _with_dates(pre, dim_date, "date", "year", "quarter", "day_of_week")
    out = joined.groupBy("year", "quarter", "day_of_week").agg(
        F.sum("rev").cast("double").alias("revenue"),
        F.sum("orders").alias("order_count"),
        F.count("date").alias("days"),
    )
    return out.select(
        F.col("year").cast("int"),
        F.col("quarter").cast("int"),
        "day_of_week",
        "revenue",
        F.col("order_count").cast("bigint"),
        F.col("days").cast("bigint"),
    )


def top_products_per_category(fact: DataFrame, dim_products: DataFrame, k: int = 5) -> DataFrame:
    """(category, rank, product_id, product_name, revenue, units): the k highest-revenue
    products of each category (NULL revenue last, ties to the smaller product id)."""
    pre = fact.groupBy("product_id").agg(_rev().alias("rev"), F.sum("quantity").alias("units"))
    joined = pre.join(dim_products.select("product_id", "product_name", "category"), "product_id")
    # row_number with a rank filter lets Spark keep only the top k per category within each
    # partition before the shuffle, so a large category never lands whole in one task.
    w = Window.partitionBy("category").orderBy(F.col("rev").desc_nulls_last(), F.col("product_id").asc_nulls_last())
    ranked = joined.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "category",
        F.col("rank").cast("int"),
        "product_id",
        "product_name",
        F.col("rev").cast("double").alias("revenue"),
        F.col("units").cast("bigint"),
    )


def signup_cohort_revenue(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """(cohort, order_month, customers, revenue): revenue per signup-month cohort and order
    month. A missing signup date is a NULL cohort of its own."""
    pre = fact.withColumn("order_month", (F.col("date_key") / 100).cast("int")).groupBy(
        "customer_id", "order_month"
    ).agg(_rev().alias("rev"))
    cohorts = dim_customers.select("customer_id", month_key("signup_date").alias("cohort"))
    out = pre.join(cohorts, "customer_id").groupBy("cohort", "order_month").agg(
        F.count("customer_id").alias("customers"), F.sum("rev").cast("double").alias("revenue")
    )
    return out.select(
        F.col("cohort").cast("int"), F.col("order_month").cast("int"), F.col("customers").cast("bigint"), "revenue"
    )


def imputed_share_by_category(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """(category, total_rows, imputed_rows, imputed_pct) per category as stored."""
    pre = _fact_by(fact, "product_id")
    out = pre.join(dim_products.select("product_id", "category"), "product_id").groupBy("category").agg(
        F.sum("rows").alias("total_rows"), F.sum("imputed").alias("imputed_rows")
    )
    return out.select(
        "category",
        F.col("total_rows").cast("bigint"),
        F.col("imputed_rows").cast("bigint"),
        ratio_half_up(F.col("imputed_rows") * 100, F.col("total_rows")).alias("imputed_pct"),
    )


def price_drift_report(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """(category, row_count, below_list, above_list, avg_ratio): order prices against the
    product's current list price, over rows where both prices are known."""
    pre = (
        fact.where(F.col("unit_price_at_order").isNotNull())
        .groupBy("product_id", "unit_price_at_order")
        .agg(F.count("*").alias("n"))
    )
    joined = pre.join(
        dim_products.where(F.col("unit_price").isNotNull()).select("product_id", "category", "unit_price"), "product_id"
    )
    paid, listed, n = F.col("unit_price_at_order"), F.col("unit_price"), F.col("n")
    positive = listed > 0
    out = joined.groupBy("category").agg(
        F.sum(n).alias("row_count"),
        F.sum(F.when(paid < listed, n).otherwise(0)).alias("below_list"),
        F.sum(F.when(paid > listed, n).otherwise(0)).alias("above_list"),
        F.sum(F.when(positive, n * (paid / listed))).alias("ratio_sum"),
        F.sum(F.when(positive, n)).alias("ratio_rows"),
    )
    return out.select(
        "category",
        F.col("row_count").cast("bigint"),
        F.col("below_list").cast("bigint"),
        F.col("above_list").cast("bigint"),
        F.try_divide(F.col("ratio_sum"), F.col("ratio_rows")).cast("double").alias("avg_ratio"),
    )


def revenue_reconciliation(
    fact: DataFrame, dim_date: DataFrame | None, dim_products: DataFrame, dim_customers: DataFrame
) -> DataFrame:
    """One row reconciling report revenue with the fact total: (fact_revenue,
    category_revenue, state_revenue, unmatched_product_rows, unmatched_customer_rows,
    null_total_rows). The three partial aggregates are stacked and folded in one job."""
    by_date_product = fact.groupBy("date_key", "product_id").agg(_rev().alias("rev"), F.count("*").alias("rows"))
    if dim_date is not None:
        date_keys = F.broadcast(dim_date.select("date_key").distinct().withColumn("date_ok", F.lit(True)))
        with_dates = by_date_product.join(date_keys, "date_key", "left")
    else:
        with_dates = by_date_product.withColumn("date_ok", F.when(F.col("date_key").isNotNull(), F.lit(True)))
    product_keys = dim_products.select("product_id").distinct().withColumn("product_ok", F.lit(True))
    cat = (
        with_dates.join(product_keys, "product_id", "left")
        .select(
            F.lit("category").alias("part"),
            "rev",
            "rows",
            (F.col("date_ok").isNotNull() & F.col("product_ok").isNotNull()).alias("matched"),
            F.col("product_ok").isNull().alias("unmatched"),
            F.lit(0).cast("bigint").alias("null_totals"),
        )
    )
    customer_keys = dim_customers.select("customer_id").distinct().withColumn("customer_ok", F.lit(True))
    state = (
        fact.groupBy("customer_id")
        .agg(_rev().alias("rev"), F.count("*").alias("rows"))
        .join(customer_keys, "customer_id", "left")
        .select(
            F.lit("state").alias("part"),
            "rev",
            "rows",
            F.col("customer_ok").isNotNull().alias("matched"),
            F.col("customer_ok").isNull().alias("unmatched"),
            F.lit(0).cast("bigint").alias("null_totals"),
        )
    )
    total = fact.agg(
        _rev().alias("rev"), F.count("*").alias("rows"), F.count_if(F.col("line_total").isNull()).alias("null_totals")
    ).select(
        F.lit("fact").alias("part"),
        "rev",
        "rows",
        F.lit(True).alias("matched"),
        F.lit(False).alias("unmatched"),
        F.col("null_totals").cast("bigint"),
    )
    parts = cat.unionByName(state).unionByName(total)
    part = F.col("part")

    def rev_of(name: str):
        return F.sum(F.when((part == name) & F.col("matched"), F.col("rev"))).cast("double")

    def rows_of(name: str):
        return F.coalesce(F.sum(F.when((part == name) & F.col("unmatched"), F.col("rows"))), F.lit(0)).cast("bigint")

    return parts.agg(
        rev_of("fact").alias("fact_revenue"),
        rev_of("category").alias("category_revenue"),
        rev_of("state").alias("state_revenue"),
        rows_of("category").alias("unmatched_product_rows"),
        rows_of("state").alias("unmatched_customer_rows"),
        F.coalesce(F.sum("null_totals"), F.lit(0)).cast("bigint").alias("null_total_rows"),
    )


def repeat_purchase_rate(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """(cohort, buyers, repeat_buyers, repeat_pct) per signup-month cohort (yyyyMM of the
    signup date, NULL a group of its own): customers with at least one order, those with two
    or more distinct orders, and their share in percent, rounded half up to 2 places."""
    per_customer = fact.groupBy("customer_id").agg(F.count("order_id").alias("orders"))
    cohorts = dim_customers.select("customer_id", month_key("signup_date").alias("cohort"))
    out = per_customer.join(cohorts, "customer_id").groupBy("cohort").agg(
        F.count_if(F.col("orders") >= 1).alias("buyers"), F.count_if(F.col("orders") >= 2).alias("repeat_buyers")
    )
    return out.select(
        F.col("cohort").cast("int"),
        F.col("buyers").cast("bigint"),
        F.col("repeat_buyers").cast("bigint"),
        ratio_half_up(F.col("repeat_buyers") * 100, F.col("buyers")).alias("repeat_pct"),
    )
