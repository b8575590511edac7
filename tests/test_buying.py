"""Buying, history and quarantine reports over small made-up orders."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martkit.operators.ranking import values_at
from martkit.plans import buying, history
from tests.fixtures import RAW_CUSTOMERS_SCHEMA, RAW_ORDERS_SCHEMA, RAW_PRODUCTS_SCHEMA

FACT_SCHEMA = (
    "order_id string, customer_id string, product_id string, date_key int, quantity int,"
    " unit_price_at_order double, line_total double, quantity_was_imputed boolean"
)


def facts(spark, rows):
    """Orders of (customer, product, date key, line total)."""
    return spark.createDataFrame([(f"O{i}", c, p, d, 1, t, t, False) for i, (c, p, d, t) in enumerate(rows)], FACT_SCHEMA)


@pytest.mark.parametrize("slot", [3, 200])
def test_a_guest_account_that_bought_every_product(spark, slot, monkeypatch):
    monkeypatch.setattr(buying, "SLOT_PRODUCTS", slot)
    products = [f"P{i:02d}" for i in range(30)]
    baskets = {"guest": set(products), "C1": {"P01", "P02"}, "C2": {"P01", "P02", "P05"}, "C3": {"P09"}}
    bought = spark.createDataFrame([(c, p) for c, ps in baskets.items() for p in ps], "customer_id string, product_id string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in buying.products_bought_together(bought, "0.5").collect()}
    want = {}
    for a in products:
        for b in products:
            shared = sum({a, b} <= s for s in baskets.values())
            if a < b and shared >= 2:
                of = [sum(x in s for s in baskets.values()) for x in (a, b)]
                want[a, b, shared] = (*of, shared * 4 / (of[0] * of[1]))
    assert got == want and len(want) == 3


def test_scores_of_ties_and_unknown_revenue(spark):
    orders = [("C1", 20240101, 5.0), ("C2", 20240101, 5.0), ("C3", 20240103, None), ("C4", 20240104, -2.0), ("C5", 20240105, 9.0), ("C5", 20240105, 9.0)]
    spending = buying.customer_spending(facts(spark, [(c, "P1", d, t) for c, d, t in orders]))
    got = {r["customer_id"]: tuple(r)[1:] for r in buying.customer_value_scores(spending).collect()}
    assert got == {
        "C1": (4, 1, 5.0, 1, 1, 3),
        "C2": (4, 1, 5.0, 1, 1, 3),
        "C3": (2, 1, None, 3, 1, 1),
        "C4": (1, 1, -2.0, 4, 1, 2),
        "C5": (0, 2, 18.0, 5, 5, 5),
    }
    assert buying.customer_value_scores(spending.limit(0)).count() == 0


@settings(max_examples=12, deadline=None)
@given(values=st.lists(st.integers(-(10**6), 10**6) | st.integers(-3, 3) | st.integers(-(2**61), 2**61), min_size=1, max_size=40))
def test_order_statistics_match_a_sort(spark, values):
    ranks = sorted({1, len(values), (len(values) + 1) // 2})
    assert values_at(spark.createDataFrame([(v,) for v in values], "v long"), "v", ranks) == [sorted(values)[r - 1] for r in ranks]


def test_cube_tells_an_unknown_state_from_a_subtotal(spark):
    fact = facts(spark, [("C1", "P1", 20240101, 1.0), ("C1", "P2", 20240102, 2.0), ("C2", "P1", 20240201, None)])
    products = spark.createDataFrame([("P1", "Home"), ("P2", None)], "product_id string, category string")
    customers = spark.createDataFrame([("C1", None), ("C2", "CA")], "customer_id string, state string")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in buying.dashboard_sales_cube(fact, products, customers).collect()}
    assert got["total", None, None, None] == (3, 2, 3.0)
    assert got["state", None, None, None] == (2, 1, 3.0) and got["state", None, None, "CA"] == (1, 1, None)
    assert got["category", None, None, None] == (1, 1, 2.0)
    assert len({level for level, *_ in got}) == 8


def test_cube_multiplies_cells_without_customers(spark):
    rows = [(f"C{i % 5}", f"P{i % 3}", 20240101 + 100 * (i % 4), 1.0) for i in range(24)]
    products = [(f"P{i}", "Home" if i else "Toys") for i in range(3)]
    customers = [(f"C{i}", "CA" if i % 2 else "TX") for i in range(5)]
    cube = buying.dashboard_sales_cube(
        facts(spark, rows), spark.createDataFrame(products, "product_id string, category string"), spark.createDataFrame(customers, "customer_id string, state string")
    )
    bought = [(f"2024-{d // 100 % 100:02d}", dict(products)[p], dict(customers)[c], c) for c, p, d, _ in rows]
    for r in cube.collect():
        at = [i for i, name in enumerate(buying.CUBE_DIMENSIONS) if name in r["level"]]
        assert r["customers"] == len({b[3] for b in bought if all(b[i][-2:] == str(r[i + 1])[-2:] for i in at)})
    above = cube._jdf.queryExecution().optimizedPlan().toString().split("Generate explode")[0]
    assert "customer_id" not in above


def test_history_reopens_earlier_values_and_ends_in_the_dimension(spark):
    days = [dt.datetime(2024, 1, d) for d in (1, 2, 3, 4)]
    rows = [("C1", "A", "B", None, state, "2023-01-01", day, "f") for day, state in zip(days, ("CA", "CA", "TX", "CA"))]
    got = history.customer_history(spark.createDataFrame(rows * 2, RAW_CUSTOMERS_SCHEMA)).orderBy("version").collect()
    assert [(r["version"], r["state"], r["valid_from"], r["valid_to"], r["is_current"]) for r in got] == [
        (1, "CA", days[0], days[2], False), (2, "TX", days[2], days[3], False), (3, "CA", days[3], None, True)
    ]


def test_records_known_on_the_order_date(spark):
    at = lambda *a: dt.datetime(2024, 1, *a)
    customers = [("C1", "A", "B", None, s, None, t, "f") for s, t in (("CA", at(5)), ("TX", at(6, 23, 59)), ("NY", at(8)))]
    products = [("P1", "Lamp", None, "2.50", at(1), "f")]
    fact = facts(spark, [("C1", "P1", d, 1.0) for d in (20240104, 20240105, 20240106, 20240109)] + [("C9", "P9", 20240101, 1.0)])
    got = history.orders_as_of_order_date(
        fact, spark.createDataFrame(customers, RAW_CUSTOMERS_SCHEMA), spark.createDataFrame(products, RAW_PRODUCTS_SCHEMA)
    )
    assert [tuple(r)[4:7] + tuple(r)[8:] for r in got.orderBy("order_id").collect()] == [
        ("CA", None, 2.5, True, False),
        ("CA", None, 2.5, False, False),
        ("TX", None, 2.5, False, False),
        ("NY", None, 2.5, False, False),
        (None, None, None, True, True),
    ]


def test_restated_revenue_moves_with_a_corrected_date(spark):
    at = lambda month, day: dt.datetime(2024, month, day)
    rows = [
        ("O1", "C1", "P1", "2", "2024-01-05", "1.50", at(1, 6), "f"),
        ("O1", "C1", "P1", "2", "2024-02-05", "1.50", at(3, 1), "f"),  # moved to February
        ("O1", "C1", "P1", "9", "soon", "1.50", at(4, 1), "f"),  # no date, so the copy before it stays
        ("O2", "C1", "P1", "1", "2024-02-01", None, at(3, 31), "f"),
    ]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in history.revenue_restatements(spark.createDataFrame(rows, RAW_ORDERS_SCHEMA)).collect()}
    assert got == {
        (202401, 202401): (1, 3.0, 3.0),
        (202402, 202401): (1, 3.0, 0.0),
        (202403, 202401): (0, 0.0, -3.0),
        (202404, 202401): (0, 0.0, 0.0),
        (202403, 202402): (2, 3.0, 3.0),
        (202404, 202402): (2, 3.0, 0.0),
    }


def test_sales_around_a_price_change(spark):
    at = lambda month, day: dt.datetime(2024, month, day, 12)
    prices = [("5.00", at(1, 1)), ("5.0", at(1, 20)), (None, at(1, 25)), ("6.00", at(2, 1)), ("5.00", at(5, 1))]
    products = spark.createDataFrame([("P1", "Lamp", None, p, t, "f") for p, t in prices] * 2, RAW_PRODUCTS_SCHEMA)
    days = [20240103, 20240104, 20240131, 20240201, 20240228, 20240229]
    daily = history.sales_by_day(facts(spark, [("C1", "P1", d, 1.0) for d in days]))
    got = [tuple(r) for r in history.price_change_effect(products, daily).orderBy("changed_at").collect()]
    assert got == [("P1", at(2, 1), 5.0, 6.0, 2, 2, 2, 2, True), ("P1", at(5, 1), 6.0, 5.0, 0, 0, 0, 0, False)]
    assert [r["complete"] for r in history.price_change_effect(products, daily.limit(0)).collect()] == [False, False]
