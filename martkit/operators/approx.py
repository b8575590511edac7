"""Approximate summaries built from mergeable sketches.

Sketches are computed per group key with map-side partial aggregation, merged across keys
after a join, and only then turned into estimates. Memory per sketch is bounded by its size
parameter, not by the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL sketch size: 2^14 buckets, about 0.8% relative standard error.
HLL_LG_K = 14
# KLL sketch size: about 0.1% normalised rank error per quantile.
KLL_K = 4000
# Items that a frequency summary keeps: counts are within 0.03% of all rows.
TRACKED_ITEMS = 10_000


def distinct_customers_by_month(fact: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """(order_month, customers_estimate, orders): estimated distinct buying customers and the
    exact row count per order month."""
    month = (F.col("date_key") / 100).cast("int").alias("order_month")
    per_month = fact.groupBy(month).agg(
        F.hll_sketch_agg("customer_id", lg_k).alias("sketch"), F.count("*").alias("orders")
    )
    return per_month.select(
        "order_month",
        F.hll_sketch_estimate("sketch").cast("bigint").alias("customers_estimate"),
        F.col("orders").cast("bigint"),
    )


def quantiles_by(
    values: DataFrame,
    partial_key: str,
    groups: DataFrame,
    group: str,
    value: str,
    quantiles: Sequence[float],
    k: int = KLL_K,
) -> DataFrame:
    """Estimated quantiles of ``value`` per ``group``, where ``groups`` maps ``partial_key``
    to ``group``. A KLL sketch is built per partial key (e.g. per product), the sketches are
    joined to the group mapping and merged per group. Returned values are actual values."""
    sketches = values.where(F.col(value).isNotNull()).groupBy(partial_key).agg(
        F.kll_sketch_agg_double(F.col(value).cast("double"), k).alias("sketch")
    )
    merged = sketches.join(groups.select(partial_key, group), partial_key).groupBy(group).agg(
        F.kll_merge_agg_double("sketch", k).alias("sketch")
    )
    return merged.select(
        group,
        F.kll_sketch_get_n_double("sketch").cast("bigint").alias("row_count"),
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(float(q))).alias(f"p{round(q * 100)}") for q in quantiles],
    )


def line_total_quantiles(fact: DataFrame, dim_products: DataFrame, k: int = KLL_K) -> DataFrame:
    """(category, row_count, p50, p90, p99) of non-NULL line totals per product category."""
    return quantiles_by(fact, "product_id", dim_products, "category", "line_total", (0.5, 0.9, 0.99), k)


def frequent_items(df: DataFrame, item: str, min_share: float, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """(item, count_estimate) for items that make up at least ``min_share`` of all rows.

    One summary of bounded size counts the rows and the ``tracked`` most frequent items. It never
    counts an item too low, and too high by at most about ``3 / tracked`` of all rows, so
    no frequent item is missed. Counts are exact while there are fewer distinct items."""
    # Room for twice as many items as can reach the share, as some estimates are too high.
    most = 2 * math.ceil(1 / min_share)
    summary = df.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(`{item}`, {most}, {tracked})").alias("top"))
    return (
        summary.select("n", F.inline("top"))
        .where(F.col("count") >= F.lit(min_share) * F.col("n"))
        .select(F.col("item").alias(item), F.col("count").alias("count_estimate"))
    )
