"""Data quality rules evaluated as aggregates.

Each rule family compiles to one aggregate per table, and a suite stacks the results into one
report DataFrame, so a whole suite is a single Spark job over the (persisted) star instead of
one action per rule. Rules never raise; ``raise_on_failure`` turns a report into the gate.

NULL semantics: a key check treats NULL as one key value; a foreign-key check counts a NULL id
as an orphan; a range check lets NULL pass and counts NaN as out of range.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

class DataQualityError(Exception):
    """Raised by the publish gate when a rule fails."""


def key_profile(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """(row_count, distinct_keys): rows and distinct key values, NULL counting as one value.
    Duplicates are combined map-side by the grouping, so the shuffle carries distinct keys."""
    keys = [key] if isinstance(key, str) else list(key)
    per_key = df.groupBy(*keys).agg(F.count("*").alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count("*").cast("bigint").alias("distinct_keys"),
    )


def orphan_profile(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """(fact_rows, orphan_rows): fact rows whose ``fact_key`` equals no ``dim_key`` value.
    The fact is first counted per key value, so only distinct ids meet the dimension; a NULL
    id never matches and is counted."""
    per_id = fact.groupBy(F.col(fact_key).alias("_id")).agg(F.count("*").alias("n"))
    keys = dim.select(F.col(dim_key).alias("_id")).where(F.col("_id").isNotNull()).distinct()
    matched = per_id.join(keys.withColumn("_hit", F.lit(True)), "_id", "left")
    return matched.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("fact_rows"),
        F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
    )


def out_of_range(column: str, lower: float, upper: float):
    """Aggregate: rows whose value is below ``lower`` or above ``upper`` (NULL passes, NaN fails)."""
    c = F.col(column)
    return F.count_if((c < F.lit(lower)) | (c > F.lit(upper)) | F.isnan(c.cast("double")))


@dataclass(frozen=True)
class SuiteThresholds:
    """Thresholds of the nine-rule suite; defaults are the production values."""

    null_allowance: float = 0.0
    quantity_range: tuple[float, float] = (1, 100)
    line_total_range: tuple[float, float] = (0, 100000)


SUITE_RULES = (
    (1, "dim_customers_no_duplicates"),
    (2, "dim_products_no_duplicates"),
    (3, "fact_orders_no_duplicates"),
    (4, "fact_orders_quantity_nulls"),
    (5, "fact_orders_date_key_nulls"),
    (6, "fact_orders_to_dim_customers_referential_integrity"),
    (7, "fact_orders_to_dim_products_referential_integrity"),
    (8, "fact_orders_quantity_range"),
    (9, "fact_orders_line_total_range"),
)
REPORT_SCHEMA = "position int, check_name string, passed boolean, observed double, row_count bigint"


def suite_measures(
    dim_customers: DataFrame, dim_products: DataFrame, fact_orders: DataFrame, thresholds: SuiteThresholds
) -> DataFrame:
    """The suite's measures as five single-row aggregates stacked into one DataFrame of
    (part, a, b, c, d, e, f): one job computes every rule, each table's pass done once."""
    qlo, qhi = thresholds.quantity_range
    llo, lhi = thresholds.line_total_range
    per_order = fact_orders.groupBy("order_id").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("quantity").isNull()).alias("q_null"),
        F.count_if(F.col("date_key").isNull()).alias("d_null"),
        out_of_range("quantity", qlo, qhi).alias("q_out"),
        out_of_range("line_total", llo, lhi).alias("l_out"),
    )
    zero = F.lit(0).cast("bigint")

    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    fact = per_order.agg(
        F.lit("fact").alias("part"),
        total("n").alias("a"),
        F.count("*").cast("bigint").alias("b"),
        total("q_null").alias("c"),
        total("d_null").alias("d"),
        total("q_out").alias("e"),
        total("l_out").alias("f"),
    )

    def keys(name: str, df: DataFrame, key: str) -> DataFrame:
        return key_profile(df, key).select(F.lit(name), "row_count", "distinct_keys", zero, zero, zero, zero)

    def orphans(name: str, col: str, dim: DataFrame) -> DataFrame:
        return orphan_profile(fact_orders, col, dim, col).select(F.lit(name), "fact_rows", "orphan_rows", zero, zero, zero, zero)

    return (
        fact.union(keys("customers", dim_customers, "customer_id"))
        .union(keys("products", dim_products, "product_id"))
        .union(orphans("customer_links", "customer_id", dim_customers))
        .union(orphans("product_links", "product_id", dim_products))
    )


def suite_report_rows(measures: dict, thresholds: SuiteThresholds) -> list[tuple]:
    """The nine report rows from the collected measures."""
    fact, cust, prod = measures["fact"], measures["customers"], measures["products"]
    rows_f = fact["a"]

    def frac(n: int) -> float:
        return n / rows_f if rows_f else 0.0

    observed = {
        1: (float(cust["a"] - cust["b"]), cust["a"]),
        2: (float(prod["a"] - prod["b"]), prod["a"]),
        3: (float(rows_f - fact["b"]), rows_f),
        4: (frac(fact["c"]), rows_f),
        5: (frac(fact["d"]), rows_f),
        6: (float(measures["customer_links"]["b"]), measures["customer_links"]["a"]),
        7: (float(measures["product_links"]["b"]), measures["product_links"]["a"]),
        8: (float(fact["e"]), rows_f),
        9: (float(fact["f"]), rows_f),
    }
    out = []
    for position, name in SUITE_RULES:
        value, row_count = observed[position]
        passed = value <= thresholds.null_allowance if position in (4, 5) else value == 0
        out.append((position, name, bool(passed), value, int(row_count)))
    return out


def quality_suite(
    dim_customers: DataFrame,
    dim_products: DataFrame,
    fact_orders: DataFrame,
    thresholds: SuiteThresholds = SuiteThresholds(),
) -> DataFrame:
    """The nine rules in order: (position, check_name, passed, observed, row_count).

    1-3 key uniqueness (observed = rows - distinct keys, NULL one key), 4-5 NULL fraction of
    quantity and date_key (0 for an empty table), 6-7 orphan facts against customers and
    products (a NULL id is an orphan), 8-9 quantity in [1, 100] and line_total in
    [0, 100000] (NULL passes, NaN fails). All rules are always evaluated, in one Spark job;
    the nine-row report is built from its five result rows."""
    collected = suite_measures(dim_customers, dim_products, fact_orders, thresholds).collect()
    measures = {r["part"]: r.asDict() for r in collected}
    rows = suite_report_rows(measures, thresholds)
    return fact_orders.sparkSession.createDataFrame(rows, REPORT_SCHEMA)


def raise_on_failure(report_rows: Sequence) -> None:
    """Raise ``DataQualityError`` naming the first failing rule in position order."""
    for r in sorted(report_rows, key=lambda r: r["position"]):
        if not r["passed"]:
            raise DataQualityError(
                f"quality rule {r['position']} {r['check_name']} failed: observed {r['observed']} "
                f"over {r['row_count']} rows"
            )


def unique_key_report(tables: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """(table_name, key_column, row_count, distinct_keys, surplus, passed) per (name, df, key)."""
    parts = [
        key_profile(df, key).select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "*")
        for name, df, key in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    surplus = F.col("row_count") - F.col("distinct_keys")
    return out.select(
        "table_name", "key_column", "row_count", "distinct_keys", surplus.alias("surplus"), (surplus == 0).alias("passed")
    )


def null_fraction_report(tables: Sequence[tuple[str, DataFrame]], allowance: float = 0.0) -> DataFrame:
    """(table_name, column_name, nulls, row_count, null_fraction, passed) for every column.
    One aggregate per table; NaN is not NULL."""
    parts = []
    for name, df in tables:
        agg = df.agg(F.count("*").alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
        stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(df.columns))
        parts.append(
            agg.selectExpr(f"'{name}' AS table_name", f"stack({len(df.columns)}, {stack}) AS (column_name, nulls)", "_rows AS row_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    frac = F.coalesce(F.try_divide(F.col("nulls").cast("double"), F.col("row_count").cast("double")), F.lit(0.0))
    return out.select(
        "table_name",
        "column_name",
        F.col("nulls").cast("bigint"),
        F.col("row_count").cast("bigint"),
        frac.alias("null_fraction"),
        (frac <= F.lit(float(allowance))).alias("passed"),
    )


def referential_report(relations: Sequence[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """(relation, fact_rows, orphan_rows, passed) per (relation, fact, fact_key, dim, dim_key)."""
    parts = [
        orphan_profile(fact, fk, dim, dk).select(F.lit(rel).alias("relation"), "fact_rows", "orphan_rows")
        for rel, fact, fk, dim, dk in relations
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out.withColumn("passed", F.col("orphan_rows") == 0)


def value_range_report(df: DataFrame, bounds: Sequence[tuple[str, float, float]]) -> DataFrame:
    """(column_name, lower, upper, out_of_range, min_value, max_value, passed) per bounded
    column, all from one aggregate."""
    aggs = []
    for i, (c, lo, hi) in enumerate(bounds):
        aggs += [
            out_of_range(c, lo, hi).alias(f"o{i}"),
            F.min(F.col(c).cast("double")).alias(f"mn{i}"),
            F.max(F.col(c).cast("double")).alias(f"mx{i}"),
        ]
    agg = df.agg(*aggs)
    stack = ", ".join(
        f"'{c}', CAST({float(lo)!r} AS DOUBLE), CAST({float(hi)!r} AS DOUBLE), o{i}, mn{i}, mx{i}"
        for i, (c, lo, hi) in enumerate(bounds)
    )
    out = agg.selectExpr(f"stack({len(bounds)}, {stack}) AS (column_name, lower, upper, out_of_range, min_value, max_value)")
    return out.select(
        "column_name",
        "lower",
        "upper",
        F.col("out_of_range").cast("bigint"),
        "min_value",
        "max_value",
        (F.col("out_of_range") == 0).alias("passed"),
    )
