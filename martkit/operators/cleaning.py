"""Cleaning of the three landed raw tables.

* Customers: one row per id (latest landing wins), signup date parsed, email presence flagged.
* Products: one row per id (latest landing wins), list price as a number.
* Orders: one row per id (a copy whose date parses wins, then the latest landing), date
  parsed, a missing quantity imputed and flagged, line total computed, undated orders dropped.

Text attributes are copied unchanged: no trimming, case folding or Unicode normalisation.
Malformed numbers fail the job instead of being mistaken for missing values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions.dates import DEFAULT_DATE_LAYOUTS, parse_mixed_date
from martkit.functions.money import strict_cast
from martkit.operators.dedup import keep_first_per_key, survivor_order, survivor_terms

LANDING = ("landed_at", "source_file")


def _business(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in LANDING]


def dedup_latest(df: DataFrame, key: str) -> DataFrame:
    """One row per key by the landing-order survivor rule."""
    return keep_first_per_key(df, key, survivor_order(df, key))


def clean_customers(raw: DataFrame, layouts: Sequence[str] = DEFAULT_DATE_LAYOUTS) -> DataFrame:
    """(customer_id, first_name, last_name, email, state, signup_date date, has_valid_email).

    A bad signup date becomes NULL and the row stays; ``has_valid_email`` tests presence only."""
    kept = dedup_latest(raw, "customer_id")
    out = [c for c in _business(raw)]
    return kept.select(
        *[parse_mixed_date(c, layouts).alias(c) if c == "signup_date" else F.col(c) for c in out],
        F.col("email").isNotNull().alias("has_valid_email"),
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """(product_id, product_name, category, unit_price double). A price that is not a number
    fails the job."""
    kept = dedup_latest(raw, "product_id")
    return kept.select(
        *[
            strict_cast("unit_price", "double", "unit_price").alias(c) if c == "unit_price" else F.col(c)
            for c in _business(raw)
        ]
    )


def dedup_orders(raw: DataFrame, layouts: Sequence[str] = DEFAULT_DATE_LAYOUTS) -> DataFrame:
    """One raw row per order_id, with ``parsed_date`` added: copies whose date parses win,
    then the latest landing, the smallest source file and the other columns in order."""
    with_date = raw.withColumn("parsed_date", parse_mixed_date("order_date", layouts))
    order = survivor_order(with_date.drop("parsed_date"), "order_id", preferred=[F.col("parsed_date").isNull().asc()])
    return keep_first_per_key(with_date, "order_id", order)


def order_terms(with_date: DataFrame):
    """The order survivor ranking as aggregate terms: a copy whose date parses first, then
    the landing-order ranking."""
    return survivor_terms(with_date.drop("parsed_date"), "order_id", preferred=[("__no_date", F.col("parsed_date").isNull())])


def type_orders(survivors: DataFrame, fill: Column | None = None, also: Sequence[str] = ()) -> DataFrame:
    """Typed order rows from deduplicated raw orders (all dates kept, NULL ones included), with the
    columns named in ``also`` as they are."""
    quantity = strict_cast("quantity", "int", "quantity")
    price = strict_cast("unit_price_at_order", "double", "unit_price_at_order")
    imputed = F.col("quantity").isNull()
    filled = F.coalesce(quantity, (fill if fill is not None else F.lit(1)).cast("int"))
    return survivors.select(
        "order_id",
        "customer_id",
        "product_id",
        filled.alias("quantity"),
        F.col("parsed_date").alias("order_date"),
        price.alias("unit_price_at_order"),
        (filled * price).alias("line_total"),
        imputed.alias("quantity_was_imputed"),
        *also,
    )


def clean_orders(raw: DataFrame, layouts: Sequence[str] = DEFAULT_DATE_LAYOUTS, fill_quantity: int = 1) -> DataFrame:
    """(order_id, customer_id, product_id, quantity int, order_date date, unit_price_at_order
    double, line_total double, quantity_was_imputed boolean), one row per dated order.

    Deduplication runs before the date filter, but prefers a copy whose date parses, so an
    order is dropped only when none of its copies has a usable date."""
    typed = type_orders(dedup_orders(raw, layouts), F.lit(fill_quantity))
    return typed.where(F.col("order_date").isNotNull())


def dropped_orders(raw: DataFrame, layouts: Sequence[str] = DEFAULT_DATE_LAYOUTS) -> DataFrame:
    """(order_id, raw_order_date, copies): orders that cleaning drops because no copy has a
    parseable date. ``raw_order_date`` is the surviving copy's text; ``copies`` counts raw rows."""
    with_date = raw.withColumn("parsed_date", parse_mixed_date("order_date", layouts))
    ranked = F.struct(*[col.alias(name) for name, col in order_terms(with_date)])
    per_order = with_date.groupBy("order_id").agg(F.min(ranked).alias("kept"), F.count("*").alias("copies"))
    return per_order.where(F.col("kept.__no_date")).select(
        "order_id", F.col("kept.order_date").alias("raw_order_date"), F.col("copies").cast("bigint")
    )


def modal_quantity_orders(raw: DataFrame, layouts: Sequence[str] = DEFAULT_DATE_LAYOUTS) -> DataFrame:
    """Clean orders where a missing quantity is filled with the product's most frequent
    observed quantity (ties to the smaller value), or 1 for a product with none.

    (order_id, product_id, quantity, quantity_was_imputed, line_total)."""
    dated = clean_orders(raw, layouts)
    observed = dated.where(~F.col("quantity_was_imputed"))
    # Frequency per (product, quantity) is combined map-side; the mode per product is a min
    # over (-frequency, quantity), again an aggregate rather than a sort of the group.
    freq = observed.groupBy("product_id", "quantity").agg(F.count("*").alias("n"))
    mode = freq.groupBy("product_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("quantity").alias("q"))).alias("m")
    ).select("product_id", F.col("m.q").alias("modal_quantity"))
    imputed = dated.where(F.col("quantity_was_imputed")).join(mode, "product_id", "left")
    fill = F.coalesce(F.col("modal_quantity"), F.lit(1))
    fixed = imputed.select(
        "order_id",
        "product_id",
        fill.alias("quantity"),
        F.col("quantity_was_imputed"),
        (fill * F.col("unit_price_at_order")).alias("line_total"),
    )
    kept = dated.where(~F.col("quantity_was_imputed")).select(
        "order_id", "product_id", "quantity", "quantity_was_imputed", "line_total"
    )
    return kept.unionByName(fixed)
