"""Streaming upserts: keep a keyed table current as raw rows arrive.

The survivor of each key is kept in streaming state by a ``min`` aggregate over the ranking
struct, the same rule the batch cleaning uses, so the final table equals the batch result
whatever order rows arrive in. Each micro-batch emits the keys whose survivor changed, and
``foreachBatch`` merges them into the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martkit.contracts import DIM_CUSTOMERS, FACT_ORDERS
from martkit.functions.dates import parse_mixed_date
from martkit.functions.money import cents
from martkit.operators.cleaning import order_terms, type_orders
from martkit.operators.dedup import keep_min_per_key, survivor_terms
from martkit.operators.star import build_fact_orders
from martkit.plans.warehouse import PARTS, Warehouse, stage_merge, writing_parts

FACT_PART = PARTS["fact_orders"]
FACT_COLUMNS = [c for c in FACT_ORDERS.data_columns]
CUSTOMER_COLUMNS = [c for c in DIM_CUSTOMERS.data_columns]
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def survivors(stream: DataFrame, key: str) -> DataFrame:
    """Streaming survivor per key: emits a key's current best row whenever it changes."""
    return keep_min_per_key(stream, key, survivor_terms(stream, key))


def order_survivors(raw_orders: DataFrame) -> DataFrame:
    """Streaming survivor per order_id, copies with a parseable date first, with ``parsed_date``."""
    with_date = raw_orders.withColumn("parsed_date", parse_mixed_date("order_date"))
    return keep_min_per_key(with_date, "order_id", order_terms(with_date))


def facts_of(survivor_rows: DataFrame) -> DataFrame:
    """Fact rows of survivors whose date parses (an undated survivor is never published)."""
    typed = type_orders(survivor_rows.where(F.col("parsed_date").isNotNull()))
    return build_fact_orders(typed)


def customers_of(survivor_rows: DataFrame) -> DataFrame:
    return survivor_rows.select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "state",
        parse_mixed_date("signup_date").alias("signup_date"),
        F.col("email").isNotNull().alias("has_valid_email"),
    )


def ensure_table(warehouse: Warehouse, table: str, schema: str) -> None:
    if not warehouse.exists(table):
        spark = warehouse.spark
        warehouse.commit(table, spark.createDataFrame([], schema))


def upsert_batch(warehouse: Warehouse, table: str, key: str, rows: DataFrame, part: str) -> None:
    """Merge changed rows into ``table``: matched keys take the new row, others are kept. Only the
    parts (an SQL expression over a row) that hold changed rows are written."""
    attributes = [c for c in warehouse.read(table).columns if c != key]
    rows.persist()
    try:
        with writing_parts(rows.sparkSession), writing_parts(warehouse.spark):
            stage_merge(warehouse, table, rows, key, attributes, part).commit()
    finally:
        rows.unpersist()


def run_stream(
    updates: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, name: str, mode: str = "update"
) -> StreamingQuery:
    """Process everything that has landed, in micro-batches, then stop. State lies in RocksDB, on the
    executors' disks: one row for each order ever seen would fill their memory."""
    conf = updates.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        # A query takes its settings when it starts.
        return (
            updates.writeStream.queryName(name)
            .outputMode(mode)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(handle)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        conf.set(STATE_STORE, before) if before else conf.unset(STATE_STORE)


FACT_SCHEMA = (
    "order_id string, customer_id string, product_id string, date_key int, quantity int,"
    " unit_price_at_order double, line_total double, quantity_was_imputed boolean"
)
CUSTOMER_SCHEMA = (
    "customer_id string, first_name string, last_name string, email string, state string,"
    " signup_date date, has_valid_email boolean"
)
DAILY_SCHEMA = "order_date date, orders bigint, revenue double, imputed_rows bigint"


def ingest_orders(raw_orders: DataFrame, warehouse: Warehouse, checkpoint: str, table: str = "fact_orders") -> StreamingQuery:
    """Maintain the order fact table from a raw order stream by upsert on order_id."""
    ensure_table(warehouse, table, FACT_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(warehouse, table, "order_id", facts_of(batch), FACT_PART)

    return run_stream(order_survivors(raw_orders), handle, checkpoint, f"ingest_orders_{warehouse.database}")


def upsert_customers(raw_customers: DataFrame, warehouse: Warehouse, checkpoint: str, table: str = "dim_customers") -> StreamingQuery:
    """Keep the customer dimension current from a raw customer stream (latest landing wins)."""
    ensure_table(warehouse, table, CUSTOMER_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(warehouse, table, "customer_id", customers_of(batch), "date_format(signup_date, 'yyyyMM')")

    return run_stream(survivors(raw_customers, "customer_id"), handle, checkpoint, f"upsert_customers_{warehouse.database}")


def daily_totals(fact: DataFrame) -> DataFrame:
    """(order_date, orders, revenue, imputed_rows) per order date of a fact table."""
    d = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    return fact.groupBy(d.alias("order_date")).agg(
        F.count("order_id").cast("bigint").alias("orders"),
        F.sum(cents("line_total")).cast("double").alias("revenue"),
        F.count_if(F.col("quantity_was_imputed")).cast("bigint").alias("imputed_rows"),
    )


def daily_revenue(
    raw_orders: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    fact_table: str = "fact_orders",
    daily_table: str = "daily_revenue",
) -> StreamingQuery:
    """Maintain revenue per order date as orders arrive. Each batch upserts changed orders into the
    fact table, then adds up all dates anew from it. That reads a few columns once and moves a row
    for each date, where finding the dates that changed orders have left would move all facts. A
    batch that runs again after a stop comes to the same totals."""
    ensure_table(warehouse, fact_table, FACT_SCHEMA)
    ensure_table(warehouse, daily_table, DAILY_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(warehouse, fact_table, "order_id", facts_of(batch), FACT_PART)
        warehouse.commit(daily_table, daily_totals(warehouse.read(fact_table)))

    return run_stream(order_survivors(raw_orders), handle, checkpoint, f"daily_revenue_{warehouse.database}")
