"""Profiles of landed data: what arrives, how dirty it is, and how late.

Every profile is a handful of grouped aggregates. Wide profiles stack (column, value) pairs
and aggregate once, so repeated values combine map-side instead of one distinct count per
column; per-file and per-key counts are pre-aggregated before they meet another table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.contracts import STAR_BY_NAME
from martkit.functions.dates import DEFAULT_DATE_LAYOUTS, epoch_micros, month_key, parse_mixed_date

# White space in the Unicode sense (spaces, tabs, no-break spaces, ...).
BLANK_PATTERN = r"(?U)^\s*$"
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"
DAY_MICROS = 86_400_000_000


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def intake_summary(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """(table_name, row_count, distinct_rows, exact_repeats, distinct_keys, null_keys) per
    raw table; the key is the first column. Rows compare exactly, NULL equal to NULL."""
    parts = []
    for name, df in tables:
        key = df.columns[0]
        per_row = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
        per_key = per_row.groupBy(key).agg(F.sum("_n").alias("_rows"), F.count("*").alias("_versions"))
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("_rows"), F.lit(0)).alias("row_count"),
                F.coalesce(F.sum("_versions"), F.lit(0)).alias("distinct_rows"),
                F.count(key).alias("distinct_keys"),
                F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_rows"))), F.lit(0)).alias("null_keys"),
            ).select(
                F.lit(name).alias("table_name"),
                F.col("row_count").cast("bigint"),
                F.col("distinct_rows").cast("bigint"),
                (F.col("row_count") - F.col("distinct_rows")).cast("bigint").alias("exact_repeats"),
                F.col("distinct_keys").cast("bigint"),
                F.col("null_keys").cast("bigint"),
            )
        )
    return _union(parts)


def file_quality(
    raw_orders: DataFrame,
    raw_customers: DataFrame,
    raw_products: DataFrame,
    layouts: Sequence[str] = DEFAULT_DATE_LAYOUTS,
) -> DataFrame:
    """Defects per landed orders file: (source_file, row_count, repeated_rows, null_quantity,
    bad_date, null_price, unknown_customer, unknown_product, first_landed, last_landed).

    Ids are counted per (file, id) before they meet the customer and product keys, so a
    guest account holding a tenth of all orders is one row per file in that join."""
    per_row = raw_orders.groupBy(*raw_orders.columns).agg(F.count("*").alias("n"))
    n = F.col("n")
    bad = parse_mixed_date("order_date", layouts).isNull()
    per_file = per_row.groupBy("source_file").agg(
        F.sum(n).alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.sum(F.when(F.col("quantity").isNull(), n).otherwise(0)).alias("null_quantity"),
        F.sum(F.when(bad, n).otherwise(0)).alias("bad_date"),
        F.sum(F.when(F.col("unit_price_at_order").isNull(), n).otherwise(0)).alias("null_price"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )

    def unknown(id_col: str, known: DataFrame, alias: str) -> DataFrame:
        keys = known.select(F.col(id_col).alias("_id")).where(F.col("_id").isNotNull()).distinct()
        per_id = per_row.groupBy("source_file", F.col(id_col).alias("_id")).agg(F.sum("n").alias("n"))
        flagged = per_id.join(keys.withColumn("_known", F.lit(True)), "_id", "left")
        return flagged.groupBy("source_file").agg(
            F.sum(F.when(F.col("_known").isNull(), F.col("n")).otherwise(0)).alias(alias)
        )

    out = per_file.join(unknown("customer_id", raw_customers, "unknown_customer"), "source_file", "left").join(
        unknown("product_id", raw_products, "unknown_product"), "source_file", "left"
    )
    return out.select(
        "source_file",
        F.col("row_count").cast("bigint"),
        (F.col("row_count") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.col("null_quantity").cast("bigint"),
        F.col("bad_date").cast("bigint"),
        F.col("null_price").cast("bigint"),
        F.coalesce(F.col("unknown_customer"), F.lit(0)).cast("bigint").alias("unknown_customer"),
        F.coalesce(F.col("unknown_product"), F.lit(0)).cast("bigint").alias("unknown_product"),
        "first_landed",
        "last_landed",
    )


def column_profile(tables: Sequence[tuple[str, DataFrame]], skip: Sequence[str] = ("landed_at",)) -> DataFrame:
    """(table_name, column_name, nulls, distinct_values, min_length, max_length, blank_values)
    for every column. Values are stacked as (column, value) pairs and counted once; lengths
    are in Unicode code points; blank means empty or only white space."""
    parts = []
    for name, df in tables:
        cols = [c for c in df.columns if c not in skip]
        stack = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in cols)
        pairs = df.selectExpr(f"stack({len(cols)}, {stack}) AS (column_name, value)")
        per_value = pairs.groupBy("column_name", "value").agg(F.count("*").alias("n"))
        v, n = F.col("value"), F.col("n")
        parts.append(
            per_value.groupBy("column_name").agg(
                F.coalesce(F.sum(F.when(v.isNull(), n)), F.lit(0)).cast("bigint").alias("nulls"),
                F.count(v).cast("bigint").alias("distinct_values"),
                F.min(F.char_length(v)).cast("int").alias("min_length"),
                F.max(F.char_length(v)).cast("int").alias("max_length"),
                F.coalesce(F.sum(F.when(v.isNotNull() & v.rlike(BLANK_PATTERN), n)), F.lit(0)).cast("bigint").alias("blank_values"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return _union(parts)


def varchar_lengths(star: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, limit_chars, max_length, over_limit, passed) for every text
    column with a warehouse length limit; one aggregate per table."""
    parts = []
    for name, df in star.items():
        limited = [(c.name, c.max_chars) for c in STAR_BY_NAME[name].columns if c.max_chars and c.name in df.columns]
        if not limited:
            continue
        agg = df.agg(
            *[
                e
                for i, (c, lim) in enumerate(limited)
                for e in (F.max(F.char_length(c)).alias(f"mx{i}"), F.count_if(F.char_length(c) > lim).alias(f"ov{i}"))
            ]
        )
        stack = ", ".join(f"'{c}', {lim}, mx{i}, ov{i}" for i, (c, lim) in enumerate(limited))
        parts.append(
            agg.selectExpr(f"'{name}' AS table_name", f"stack({len(limited)}, {stack}) AS (column_name, limit_chars, max_length, over_limit)")
        )
    out = _union(parts)
    return out.select(
        "table_name",
        "column_name",
        F.col("limit_chars").cast("int"),
        F.col("max_length").cast("int"),
        F.col("over_limit").cast("bigint"),
        (F.col("over_limit") == 0).alias("passed"),
    )


def dedup_conflicts(tables: Sequence[tuple[str, DataFrame, str]], ignore: Sequence[str] = ("landed_at", "source_file")) -> DataFrame:
    """(table_name, key_value, row_count, versions): keys whose copies disagree on any column
    other than the landing columns (NULL equal to NULL)."""
    parts = []
    for name, df, key in tables:
        version_cols = [c for c in df.columns if c not in ignore]
        per_version = df.groupBy(*version_cols).agg(F.count("*").alias("n"))
        per_key = per_version.groupBy(key).agg(F.sum("n").alias("row_count"), F.count("*").alias("versions"))
        parts.append(
            per_key.where(F.col("versions") >= 2).select(
                F.lit(name).alias("table_name"),
                F.col(key).cast("string").alias("key_value"),
                F.col("row_count").cast("bigint"),
                F.col("versions").cast("bigint"),
            )
        )
    return _union(parts)


def category_spelling_variants(dim_products: DataFrame) -> DataFrame:
    """(normalised, variants, products, main_spelling): categories that differ only in case
    or surrounding white space. The main spelling has most products, ties to the smaller text."""
    normalised = F.lower(F.regexp_replace("category", EDGE_SPACE_PATTERN, ""))
    per_spelling = (
        dim_products.where(F.col("category").isNotNull())
        .groupBy(normalised.alias("normalised"), "category")
        .agg(F.count("*").alias("n"))
    )
    per_group = per_spelling.groupBy("normalised").agg(
        F.count("*").alias("variants"),
        F.sum("n").alias("products"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("category").alias("spelling"))).alias("main"),
    )
    return per_group.where(F.col("variants") >= 2).select(
        "normalised",
        F.col("variants").cast("bigint"),
        F.col("products").cast("bigint"),
        F.col("main.spelling").alias("main_spelling"),
    )


def orphan_orders(fact: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """(order_id, customer_id, product_id, missing_customer, missing_product) for fact rows
    whose customer or product has no dimension row; NULL ids never match.

    Orphan ids are found among distinct fact ids first; only that set meets the fact again,
    so the join is small whatever the skew of the ids."""

    def missing(col: str, dim: DataFrame, flag: str) -> DataFrame:
        keys = dim.select(F.col(col).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        ids = fact.select(F.col(col).alias("_id")).distinct()
        return ids.join(keys, ids["_id"] == keys["_k"], "left_anti").withColumn(flag, F.lit(True))

    mc = missing("customer_id", dim_customers, "missing_customer")
    mp = missing("product_id", dim_products, "missing_product")
    flagged = fact.join(mc, fact["customer_id"].eqNullSafe(mc["_id"]), "left").drop("_id")
    flagged = flagged.join(mp, flagged["product_id"].eqNullSafe(mp["_id"]), "left").drop("_id")
    return flagged.where(F.col("missing_customer").isNotNull() | F.col("missing_product").isNotNull()).select(
        "order_id",
        "customer_id",
        "product_id",
        F.coalesce(F.col("missing_customer"), F.lit(False)).alias("missing_customer"),
        F.coalesce(F.col("missing_product"), F.lit(False)).alias("missing_product"),
    )


def late_arrivals(raw_orders: DataFrame, layouts: Sequence[str] = DEFAULT_DATE_LAYOUTS) -> DataFrame:
    """(landed_month, row_count, late_rows, very_late_rows, max_lag_days, early_rows) over raw
    order rows whose date parses; lag is the landing date minus the order date, in days."""
    parsed = parse_mixed_date("order_date", layouts)
    lag = F.datediff(F.to_date("landed_at"), parsed)
    rows = raw_orders.where(parsed.isNotNull()).select(month_key(F.to_date("landed_at")).alias("landed_month"), lag.alias("lag"))
    return rows.groupBy("landed_month").agg(
        F.count("*").cast("bigint").alias("row_count"),
        F.count_if(F.col("lag") > 2).cast("bigint").alias("late_rows"),
        F.count_if(F.col("lag") > 30).cast("bigint").alias("very_late_rows"),
        F.max("lag").cast("int").alias("max_lag_days"),
        F.count_if(F.col("lag") < 0).cast("bigint").alias("early_rows"),
    )


def late_customer_arrivals(fact: DataFrame, raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """(order_id, customer_id, order_landed, customer_landed, wait_days) for orders that landed
    before their customer's first record (or whose customer never landed).

    Customers are first screened by their earliest order landing, an aggregate; only orders of
    the few customers that can qualify are then joined, so a customer holding a large share of
    the orders never forms a hot join key unless it is itself late."""
    order_landed = raw_orders.groupBy("order_id").agg(F.min("landed_at").alias("order_landed"))
    orders = fact.select("order_id", "customer_id").join(order_landed, "order_id")
    customer_landed = raw_customers.groupBy("customer_id").agg(F.min("landed_at").alias("customer_landed"))
    earliest = orders.groupBy("customer_id").agg(F.min("order_landed").alias("earliest_order"))
    candidates = earliest.join(customer_landed, "customer_id", "left").where(
        F.col("customer_landed").isNull() | (F.col("customer_landed") > F.col("earliest_order"))
    ).select("customer_id", "customer_landed")
    screened = candidates.withColumnRenamed("customer_id", "_cid")
    joined = orders.join(screened, orders["customer_id"].eqNullSafe(screened["_cid"])).drop("_cid")
    late = joined.where(F.col("customer_landed").isNull() | (F.col("customer_landed") > F.col("order_landed")))
    wait = ((epoch_micros("customer_landed") - epoch_micros("order_landed")) / F.lit(DAY_MICROS)).cast("int")
    return late.select("order_id", "customer_id", "order_landed", "customer_landed", wait.alias("wait_days"))


def product_price_history(raw_products: DataFrame, dim_products: DataFrame) -> DataFrame:
    """(product_id, copies, price_versions, lowest_price, highest_price, latest_price) per
    landed product: how often its list price was re-sent with a new value. The latest price is
    the one the product dimension keeps (its surviving copy)."""
    price = F.col("unit_price").cast("double")
    history = raw_products.groupBy("product_id").agg(
        F.count("*").cast("bigint").alias("copies"),
        F.count_distinct("unit_price").cast("bigint").alias("price_versions"),
        F.min(price).alias("lowest_price"),
        F.max(price).alias("highest_price"),
    )
    latest = dim_products.select(F.col("product_id").alias("_pid"), F.col("unit_price").alias("latest_price"))
    return history.join(latest, history["product_id"].eqNullSafe(latest["_pid"]), "left").drop("_pid")
