import os

import pytest
from pyspark.sql import functions as F

from martkit.operators.quality import SuiteThresholds
from martkit.plans import pipeline
from martkit.plans.publish import GateRefused
from martkit.plans.warehouse import Warehouse, load_star
from martkit.operators.merge import MergeKeyError
from martkit.operators.star import build_star
from tests.fixtures import example_raw, write_example_folder


def files_under(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            p = os.path.join(root, n)
            with open(p, "rb") as f:
                out[os.path.relpath(p, path)] = f.read()
    return out


def test_publish_writes_four_tables(spark, scratch):
    folder = write_example_folder(spark, f"{scratch}/in")
    result = pipeline.raw_to_star_publish(spark, folder, f"{scratch}/out")
    assert all(r["passed"] for r in result.report.collect())
    assert sorted(os.listdir(f"{scratch}/out")) == ["dim_customers", "dim_date", "dim_products", "fact_orders"]
    assert spark.read.parquet(f"{scratch}/out/fact_orders").count() == 4


def test_failed_gate_writes_nothing_and_keeps_old_output(spark, scratch):
    folder = write_example_folder(spark, f"{scratch}/in")
    pipeline.raw_to_star_publish(spark, folder, f"{scratch}/out")
    before = files_under(f"{scratch}/out")
    strict = SuiteThresholds(quantity_range=(1, 2))
    with pytest.raises(GateRefused, match="fact_orders_quantity_range") as refused:
        pipeline.raw_to_star_publish(spark, folder, f"{scratch}/out", thresholds=strict)
    assert files_under(f"{scratch}/out") == before
    assert [r["position"] for r in refused.value.report.collect() if not r["passed"]] == [8]


def test_csv_input_reads_by_header_name(spark, scratch):
    c, p, o = example_raw(spark)
    from martkit.sources.csv_files import write_csv

    for name, df in (("raw_customers", c), ("raw_products", p), ("raw_orders", o)):
        # Columns written in another order must bind by name.
        write_csv(df.select(*reversed(df.columns)), f"{scratch}/csv/{name}")
    result = pipeline.raw_to_star_publish(spark, f"{scratch}/csv", f"{scratch}/out", fmt="csv")
    assert all(r["passed"] for r in result.report.collect())
    assert spark.read.parquet(f"{scratch}/out/fact_orders").count() == 4


def warehouse(spark, scratch, name):
    wh = Warehouse(spark, f"test_{name}", f"{scratch}/wh", prefix="wh_")
    wh.create_tables()
    return wh


def test_load_inserts_then_repeats_as_updates(spark, scratch):
    wh = warehouse(spark, scratch, "load")
    star = build_star(*example_raw(spark)).tables()
    first = load_star(wh, star, "2025-12-01 00:00:00")
    assert first == [("wh_dim_customers", 4, 0), ("wh_dim_products", 2, 0), ("wh_dim_date", 2, 0), ("wh_fact_orders", 4, 0)]
    snapshot = sorted(tuple(r) for r in wh.read("fact_orders").collect())
    second = load_star(wh, star, "2025-12-02 00:00:00")
    assert second == [("wh_dim_customers", 0, 4), ("wh_dim_products", 0, 2), ("wh_dim_date", 0, 0), ("wh_fact_orders", 0, 4)]
    assert sorted(tuple(r) for r in wh.read("fact_orders").collect()) == snapshot


def test_stopped_load_is_completed_by_a_rerun(spark, scratch):
    star = build_star(*example_raw(spark)).tables()
    whole = warehouse(spark, scratch + "/a", "whole")
    load_star(whole, star, "2025-12-01 00:00:00")
    stopped = warehouse(spark, scratch + "/b", "stopped")
    load_star(stopped, star, "2025-12-01 00:00:00", tables=("dim_customers", "dim_products"))
    rerun = load_star(stopped, star, "2025-12-01 00:00:00")
    assert rerun[0] == ("wh_dim_customers", 0, 4) and rerun[3] == ("wh_fact_orders", 4, 0)
    for t in ("dim_customers", "dim_products", "dim_date", "fact_orders"):
        assert sorted(map(tuple, whole.read(t).collect())) == sorted(map(tuple, stopped.read(t).collect()))


def test_load_refuses_long_text_before_any_change(spark, scratch):
    wh = warehouse(spark, scratch, "long")
    c, p, o = example_raw(spark)
    star = build_star(c, p, o).tables()
    star["dim_customers"] = build_star(c, p, o).dim_customers.withColumn("state", F.lit("TOO LONG"))
    with pytest.raises(MergeKeyError, match="state longer than 2"):
        load_star(wh, star, "2025-12-01 00:00:00")
    assert wh.read("dim_customers").count() == 0


def test_backfill_loads_month_by_month_and_resumes(spark, scratch):
    import datetime as dt

    from tests.fixtures import RAW_CUSTOMERS_SCHEMA, RAW_ORDERS_SCHEMA, RAW_PRODUCTS_SCHEMA

    jan, feb, mar = dt.datetime(2024, 1, 10), dt.datetime(2024, 2, 10), dt.datetime(2024, 3, 10)
    customers = spark.createDataFrame(
        [("C1", "A", "B", None, "CA", "2023-01-01", jan, "c1"), ("C2", "C", "D", None, "TX", "2023-01-01", feb, "c2")],
        RAW_CUSTOMERS_SCHEMA,
    )
    products = spark.createDataFrame([("P1", "Lamp", "Home", "10.00", jan, "p1")], RAW_PRODUCTS_SCHEMA)
    orders = spark.createDataFrame(
        [
            ("O1", "C1", "P1", "1", "2024-01-09", "10.00", jan, "o1"),
            ("O2", "C2", "P1", "2", "bad", "10.00", feb, "o2"),  # undated until March
            ("O2", "C2", "P1", "3", "2024-02-09", "10.00", mar, "o3"),
            ("O1", "C1", "P1", "4", "2024-01-09", "10.00", mar, "o3"),  # re-sent with a new quantity
        ],
        RAW_ORDERS_SCHEMA,
    )
    raw = {"raw_customers": customers, "raw_products": products, "raw_orders": orders}
    wh = warehouse(spark, scratch, "backfill")
    assert pipeline.backfill_monthly(spark, raw, wh, stop_after=1) == ["202401"]
    assert pipeline.backfill_monthly(spark, raw, wh) == ["202402", "202403"]
    got = {r["order_id"]: (r["quantity"], r["loaded_at"]) for r in wh.read("fact_orders").collect()}
    assert got == {"O1": (4, dt.datetime(2024, 2, 1)), "O2": (3, dt.datetime(2024, 4, 1))}
    assert pipeline.backfill_monthly(spark, raw, wh) == []


def test_daily_replay_loads_each_landing_day(spark, scratch):
    import datetime as dt

    from tests.fixtures import RAW_CUSTOMERS_SCHEMA, RAW_ORDERS_SCHEMA, RAW_PRODUCTS_SCHEMA

    d1, d2 = dt.datetime(2024, 1, 10, 9), dt.datetime(2024, 1, 11, 9)
    customers = spark.createDataFrame([("C1", "A", "B", None, "CA", "2023-01-01", d1, "c1")], RAW_CUSTOMERS_SCHEMA)
    products = spark.createDataFrame([("P1", "Lamp", "Home", "10.00", d1, "p1")], RAW_PRODUCTS_SCHEMA)
    orders = spark.createDataFrame(
        [("O1", "C1", "P1", "1", "2024-01-09", "10.00", d1, "o1"), ("O2", "C1", "P1", "2", "2024-01-10", "10.00", d2, "o2")],
        RAW_ORDERS_SCHEMA,
    )
    raw = {"raw_customers": customers, "raw_products": products, "raw_orders": orders}
    wh = warehouse(spark, scratch, "daily")
    assert pipeline.incremental_daily(spark, raw, wh) == ["20240110", "20240111"]
    got = {r["order_id"]: r["loaded_at"] for r in wh.read("fact_orders").collect()}
    assert got == {"O1": dt.datetime(2024, 1, 11), "O2": dt.datetime(2024, 1, 12)}


def test_owned_date_table_grows_by_append_only(spark, scratch):
    wh = warehouse(spark, scratch, "append")
    star = build_star(*example_raw(spark)).tables()
    load_star(wh, star, "2025-12-01 00:00:00")
    location = wh.location("dim_date")
    assert wh.owns("dim_date")
    again = load_star(wh, star, "2025-12-02 00:00:00")
    assert again[2] == ("wh_dim_date", 0, 0)
    assert wh.location("dim_date") == location
    assert wh.read("dim_date").count() == 2
