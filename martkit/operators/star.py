"""The star schema: date dimension, order facts, and the whole build from raw tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.dates import DEFAULT_DATE_LAYOUTS, calendar_attributes, date_key
from martkit.operators.cleaning import clean_customers, clean_orders, clean_products

STAR_TABLES = ("dim_customers", "dim_products", "dim_date", "fact_orders")


def build_dim_date(orders: DataFrame) -> DataFrame:
    """The calendar of the orders: one row for each date on which any was placed, with its key
    and calendar attributes (the weekday is the full English name)."""
    days = orders.groupBy("order_date").agg(date_key("order_date").alias("date_key"))
    return days.select("date_key", *[c.alias(name) for name, c in calendar_attributes(F.col("order_date")).items()])


def build_fact_orders(orders: DataFrame) -> DataFrame:
    """Cleaned orders with the date replaced by its integer key. No dimension join is made,
    so ids without a dimension row are kept (the quality suite reports them)."""
    return orders.select(
        "order_id",
        "customer_id",
        "product_id",
        date_key("order_date").alias("date_key"),
        "quantity",
        "unit_price_at_order",
        "line_total",
        "quantity_was_imputed",
    )


@dataclass
class Star:
    dim_customers: DataFrame
    dim_products: DataFrame
    dim_date: DataFrame
    fact_orders: DataFrame
    orders: DataFrame | None = None  # the cleaned orders that dim_date and fact_orders share

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAR_TABLES}

    def _cached(self) -> list[DataFrame]:
        shared = [self.orders] if self.orders is not None else [self.dim_date, self.fact_orders]
        return [self.dim_customers, self.dim_products, *shared]

    def persist(self, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Star:
        """Cache the star so that checks, counts and writes share one computation. The cleaned
        orders are cached once for both the date dimension and the facts."""
        for df in self._cached():
            df.persist(level)
        return self

    def unpersist(self) -> None:
        for df in self._cached():
            df.unpersist()


def build_star(
    raw_customers: DataFrame,
    raw_products: DataFrame,
    raw_orders: DataFrame,
    layouts: Sequence[str] = DEFAULT_DATE_LAYOUTS,
) -> Star:
    """The four star tables from the three raw tables. The cleaned orders feed both the
    date dimension and the facts; ``Star.persist`` caches them once for both."""
    orders = clean_orders(raw_orders, layouts)
    return Star(
        dim_customers=clean_customers(raw_customers, layouts),
        dim_products=clean_products(raw_products),
        dim_date=build_dim_date(orders),
        fact_orders=build_fact_orders(orders),
        orders=orders,
    )
