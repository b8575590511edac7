"""Merges that write only changed parts, recorded states, undoing and clean-up."""

import datetime as dt
import os

import pytest

from martkit.operators.merge import MergeKeyError, mark_possible
from martkit.plans import pipeline, warehouse
from martkit.plans.warehouse import LOAD_ORDER, Warehouse, load_star
from tests.fixtures import RAW_CUSTOMERS_SCHEMA, RAW_ORDERS_SCHEMA, RAW_PRODUCTS_SCHEMA

MONTHS = [dt.datetime(2024, m, 10) for m in range(1, 7)]


def order(number, month, date, quantity="1"):
    return (f"O{number}", "C1", "P1", quantity, date, "10.00", MONTHS[month - 1], f"f{month}")


def raw(spark, orders):
    return {
        "raw_customers": spark.createDataFrame([("C1", "A", "B", None, "CA", "2023-01-01", MONTHS[0], "c")], RAW_CUSTOMERS_SCHEMA),
        "raw_products": spark.createDataFrame([("P1", "Lamp", "Home", "10.00", MONTHS[0], "p")], RAW_PRODUCTS_SCHEMA),
        "raw_orders": spark.createDataFrame(orders, RAW_ORDERS_SCHEMA),
    }


def load(spark, wh, orders, load_ts):
    return load_star(wh, pipeline.star_of(raw(spark, orders)).tables(), load_ts)


def made(spark, scratch, name):
    wh = Warehouse(spark, f"parts_{name}", f"{scratch}/wh")
    wh.create_tables()
    return wh


def rows(df):
    return sorted(tuple(r) for r in df.collect())


FIRST = [order(1, 1, "2024-01-05"), order(2, 1, "2024-02-05"), order(3, 1, "2024-03-05"), order(4, 1, "2024-03-06")]


def test_untouched_months_keep_their_files_and_moved_orders_leave_theirs(spark, scratch):
    wh = made(spark, scratch, "moved")
    load(spark, wh, FIRST, "2024-02-01 00:00:00")
    before = wh.folders("fact_orders")
    assert sorted(before) == ["202401", "202402", "202403"]
    # Order 2 moves to January, order 1 is re-sent as it was, and order 5 opens a new month.
    counts = load(spark, wh, [order(2, 2, "2024-01-20"), order(1, 2, "2024-01-05"), order(5, 2, "2024-05-01")], "2024-03-01 00:00:00")
    assert counts[3] == ("fact_orders", 1, 2)
    after = wh.folders("fact_orders")
    assert sorted(after) == ["202401", "202403", "202405"]
    assert after["202403"] == before["202403"] and after["202401"] != before["202401"]
    assert [(r["order_id"], r["date_key"], r["loaded_at"].month) for r in wh.read("fact_orders").orderBy("order_id").collect()] == [
        ("O1", 20240105, 2), ("O2", 20240120, 2), ("O3", 20240305, 2), ("O4", 20240306, 2), ("O5", 20240501, 3)
    ]


def test_a_load_without_changes_writes_nothing(spark, scratch):
    wh = made(spark, scratch, "same")
    load(spark, wh, FIRST, "2024-02-01 00:00:00")
    places, files = [wh.location(t) for t in LOAD_ORDER], sum(len(f) for _, _, f in os.walk(wh.root))
    assert load(spark, wh, FIRST[:2], "2024-03-01 00:00:00") == [
        ("dim_customers", 0, 1), ("dim_products", 0, 1), ("dim_date", 0, 0), ("fact_orders", 0, 2)
    ]
    assert [wh.location(t) for t in LOAD_ORDER] == places
    assert sum(len(f) for _, _, f in os.walk(wh.root)) == files


def test_a_stopped_merge_leaves_every_table_whole(spark, scratch, monkeypatch):
    wh = made(spark, scratch, "stopped")
    load(spark, wh, FIRST, "2024-02-01 00:00:00")
    before = {t: rows(wh.read(t)) for t in LOAD_ORDER}
    staged = warehouse.stage_star_merge

    def stops(wh, table, *args):
        result = staged(wh, table, *args)
        if table == "fact_orders":
            raise RuntimeError("stopped for the test")
        return result

    monkeypatch.setattr(warehouse, "stage_star_merge", stops)
    change = [order(1, 2, "2024-04-01", "7"), order(9, 2, "2024-01-07")]
    with pytest.raises(RuntimeError, match="stopped for the test"):
        load(spark, wh, change, "2024-03-01 00:00:00")
    assert {t: rows(wh.read(t)) for t in LOAD_ORDER} == before
    monkeypatch.setattr(warehouse, "stage_star_merge", staged)
    assert load(spark, wh, change, "2024-03-01 00:00:00")[3] == ("fact_orders", 1, 1)
    assert wh.read("fact_orders").count() == 5


def test_repeated_keys_change_nothing(spark, scratch):
    wh = made(spark, scratch, "repeated")
    star = pipeline.star_of(raw(spark, FIRST)).tables()
    star["fact_orders"] = star["fact_orders"].unionByName(star["fact_orders"])
    with pytest.raises(MergeKeyError):
        load_star(wh, star, "2024-02-01 00:00:00")
    assert wh.read("dim_customers").count() == 0 and wh.states() == {}


def test_undo_restores_every_table_and_can_be_repeated(spark, scratch):
    wh = made(spark, scratch, "undone")
    load(spark, wh, FIRST, "2024-02-01 00:00:00")
    before = {t: rows(wh.read(t)) for t in LOAD_ORDER}
    load(spark, wh, [order(1, 2, "2024-01-05", "9"), order(6, 2, "2024-06-01")], "2024-03-01 00:00:00")
    assert rows(wh.read("fact_orders")) != before["fact_orders"]
    assert wh.undo("2024-03-01 00:00:00") and not wh.undo("2024-03-01 00:00:00")
    assert {t: rows(wh.read(t)) for t in LOAD_ORDER} == before
    assert wh.undo("2024-02-01 00:00:00") and wh.read("fact_orders").count() == 0


def test_replay_keeps_the_latest_states_only(spark, scratch):
    wh = made(spark, scratch, "kept")
    orders = [order(m, m, f"2024-0{m}-05") for m in range(1, 7)] + [order(1, 4, "2024-01-05", "3")]
    landed = raw(spark, orders)
    assert pipeline.replay_loads(spark, landed, wh, keep=3, stop_after=4) == ["202401", "202402", "202403", "202404"]
    assert pipeline.replay_loads(spark, landed, wh, keep=3) == ["202405", "202406"]
    facts = pipeline.summarise_states(wh).where("table_name = 'fact_orders'").orderBy("load_time").collect()
    assert [(r["load_time"].month, r["row_count"], r["revenue"]) for r in facts] == [(5, 4, 60.0), (6, 5, 70.0), (7, 6, 80.0)]
    # January was written by the first and the fourth load; only the latter's folder is left.
    folders = [f for f in os.listdir(f"{wh.root}/fact_orders") if f.startswith("part=202401")]
    assert [f"{wh.root}/fact_orders/{f}" for f in folders] == [wh.folders("fact_orders")["202401"].removeprefix("file:")]


def test_files_that_two_states_share_are_not_compared(spark, scratch):
    wh = made(spark, scratch, "shared")
    load(spark, wh, FIRST, "2024-02-01 00:00:00")
    before = pipeline.table_files(wh)
    assert pipeline.compare_versions(spark, before, wh).inputFiles() == []
    load(spark, wh, [order(2, 2, "2024-02-06")], "2024-03-01 00:00:00")
    changed = pipeline.compare_versions(spark, before, wh)
    assert {r["table_name"]: r["rows_changed"] for r in changed.collect()}["fact_orders"] == 1
    assert not any("202403" in f for f in changed.inputFiles())


def test_few_changes_leave_the_other_rows_of_a_large_table_in_place(spark, scratch, monkeypatch):
    many = [order(n, 1, f"2024-0{1 + n % 3}-05") for n in range(60)]
    # Order 2 moves to January, order 4 changes, order 1 is re-sent as it was, and order 99 is new.
    few = [order(2, 2, "2024-01-20"), order(4, 2, "2024-02-05", "7"), order(1, 2, "2024-02-05"), order(99, 2, "2024-05-01")]
    monkeypatch.setattr(warehouse, "LARGE_TABLE", 1)
    wh = made(spark, scratch, "sparing")
    load(spark, wh, many, "2024-02-01 00:00:00")
    assert load(spark, wh, few, "2024-03-01 00:00:00")[3] == ("fact_orders", 1, 3)
    assert load(spark, wh, [order(100, 3, "2024-05-02")], "2024-04-01 00:00:00")[3] == ("fact_orders", 1, 0)
    expected = {f"O{n}": (20240005 + 100 * (1 + n % 3), 1, 2) for n in range(60)}
    expected |= {"O2": (20240120, 1, 2), "O4": (20240205, 7, 2), "O99": (20240501, 1, 3), "O100": (20240502, 1, 4)}
    facts = wh.read("fact_orders").collect()
    assert len(facts) == 62 and {r["order_id"]: (r["date_key"], r["quantity"], r["loaded_at"].month) for r in facts} == expected


def test_only_the_row_that_differs_gives_way_among_repeated_keys(spark, scratch, monkeypatch):
    wanted = [("O1", 1, 5), ("O1", 2, 5), ("O2", 1, 7)]
    for name, limit in (("plain", 1000), ("large", 1)):
        monkeypatch.setattr(warehouse, "LARGE_TABLE", limit)
        wh = Warehouse(spark, f"parts_twice_{name}", f"{scratch}/{name}")
        kept = [("O1", 1, 5), ("O1", 2, 4), ("O2", 1, 7), *[(f"K{n}", 1, 0) for n in range(20)]]
        wh.commit("t", spark.createDataFrame(kept, "id string, first int, value int"))
        source = spark.createDataFrame([("O1", 5)], "id string, value int")
        warehouse.stage_merge(wh, "t", source, "id", ["value"], "first").commit()
        assert rows(wh.read("t").where("id LIKE 'O%'").select("id", "first", "value")) == wanted


def test_no_key_is_overlooked_and_most_others_are(spark):
    keys = spark.range(0, 100_000, 50).selectExpr("concat('O', id) AS k")
    marked = mark_possible(spark.range(100_000).selectExpr("concat('O', id) AS k", "id"), keys, "k", 2000)
    assert marked.where("id % 50 = 0 AND NOT _possible").count() == 0
    assert marked.where("id % 50 <> 0 AND _possible").count() < 10_000


def test_orders_of_a_load_are_cleaned_once(spark, scratch, monkeypatch):
    wh, star = made(spark, scratch, "once"), pipeline.star_of(raw(spark, FIRST))
    held, staged = [], warehouse.stage_star_merge

    def watched(*args):
        held.append(star.orders.storageLevel.useMemory)
        return staged(*args)

    monkeypatch.setattr(warehouse, "stage_star_merge", watched)
    assert load_star(wh, star, "2024-02-01 00:00:00")[3] == ("fact_orders", 4, 0)
    assert held == [True] * 4 and not star.orders.storageLevel.useMemory
