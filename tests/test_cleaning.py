import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from martkit.functions.dates import date_key, parse_mixed_date
from martkit.operators import cleaning
from martkit.operators.star import build_star
from tests.fixtures import RAW_CUSTOMERS_SCHEMA, RAW_ORDERS_SCHEMA, RAW_PRODUCTS_SCHEMA, T0, example_raw


def parse_all(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    return [r[0] for r in df.select(parse_mixed_date("d")).collect()]


def test_every_layout_reads_each_day_of_a_leap_february(spark):
    days = [dt.date(2028, 2, d) for d in range(1, 30)]
    for layout in ("%Y-%m-%d", "%m/%d/%Y", "%d-%m-%Y"):
        assert parse_all(spark, [d.strftime(layout) for d in days]) == days


def test_separator_decides_field_order(spark):
    assert parse_all(spark, ["05/01/2024", "05-01-2024", "2024-02-29"]) == [
        dt.date(2024, 5, 1),
        dt.date(2024, 1, 5),
        dt.date(2024, 2, 29),
    ]


@pytest.mark.parametrize(
    "text",
    ["2024-1-5", "1/5/2024", "15/01/2024", "15-01-24", "2024-02-30", "2024-01-15 10:00:00", " 2024-03-05", "", "N/A"],
)
def test_malformed_dates_are_null(spark, text):
    assert parse_all(spark, [text]) == [None]


def test_date_key(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 15),)], "d date")
    assert df.select(date_key("d")).first()[0] == 20240115


def test_every_customer_has_one_row_whatever_was_sent(spark):
    sent = [(f"N{i % 7}", f"First{i % 2}", "Last", None, None, None, T0 + dt.timedelta(hours=i // 7), f"drop-{i}") for i in range(30)]
    got = cleaning.clean_customers(spark.createDataFrame(sent, RAW_CUSTOMERS_SCHEMA)).collect()
    # The last copies of N0 and N1 are the 29th and 30th rows sent.
    assert {r["customer_id"]: r["first_name"] for r in got} == {f"N{i % 7}": f"First{i % 2}" for i in range(30)}
    assert len(got) == 7


def test_email_flag_tells_whether_one_was_sent(spark):
    emails = {"N1": "kim@example.org", "N2": None, "N3": "no at sign"}
    raw = spark.createDataFrame([(k, "Kim", "Lee", e, "WA", None, T0, "drop") for k, e in emails.items()], RAW_CUSTOMERS_SCHEMA)
    got = {r["customer_id"]: r["has_valid_email"] for r in cleaning.clean_customers(raw).collect()}
    assert got == {k: e is not None for k, e in emails.items()}


def test_latest_landing_wins_then_smaller_file(spark):
    later = T0 + dt.timedelta(days=1)
    raw = spark.createDataFrame(
        [
            ("C1", "Old", "X", "o@x.com", "CA", "2024-01-01", T0, "a"),
            ("C1", "New", "X", None, "ca", "2024-01-01", later, "b"),
            ("C1", "Tie", "X", None, "ca", "2024-01-01", later, "c"),
            ("C2", "Zed", "Y", None, "NY", None, T0, "b"),
            ("C2", "Amy", "Y", None, "NY", None, T0, "b"),
        ],
        RAW_CUSTOMERS_SCHEMA,
    )
    got = {r["customer_id"]: (r["first_name"], r["email"], r["state"]) for r in cleaning.clean_customers(raw).collect()}
    # Overwrites even with NULL: the newest copy wins whole.
    assert got["C1"] == ("New", None, "ca")
    assert got["C2"][0] == "Amy"


def test_null_customer_id_is_one_key(spark):
    raw = spark.createDataFrame(
        [(None, "A", "B", None, None, None, T0, "f"), (None, "C", "D", None, None, None, T0, "f")], RAW_CUSTOMERS_SCHEMA
    )
    assert cleaning.clean_customers(raw).count() == 1


def test_order_copy_with_parseable_date_survives(spark):
    later = T0 + dt.timedelta(days=3)
    raw = spark.createDataFrame(
        [("O1", "C1", "P1", "2", "2024-01-15", "10.00", T0, "a"), ("O1", "C1", "P1", "5", "bad", "10.00", later, "b")],
        RAW_ORDERS_SCHEMA,
    )
    rows = cleaning.clean_orders(raw).collect()
    assert [(r["order_id"], r["quantity"], r["order_date"]) for r in rows] == [("O1", 2, dt.date(2024, 1, 15))]


def test_only_missing_quantities_are_filled(spark):
    quantities = {"A": "12", "B": None, "C": "1"}
    rows = [(k, "N3", "G5", q, "31-12-2023", "0.75", T0, "drop") for k, q in quantities.items()]
    got = {r["order_id"]: r for r in cleaning.clean_orders(spark.createDataFrame(rows, RAW_ORDERS_SCHEMA), fill_quantity=4).collect()}
    assert {k: (r["quantity"], r["line_total"]) for k, r in got.items()} == {"A": (12, 9.0), "B": (4, 3.0), "C": (1, 0.75)}
    assert [k for k, r in got.items() if r["quantity_was_imputed"]] == ["B"]


def test_columns_that_are_typed_already_clean_like_text(spark):
    rows = [("O7", "N1", "G4", "6", "03/09/2022", "1.25"), ("O8", "N2", "G4", None, "09-03-2022", "0.40")]
    text = spark.createDataFrame([(*r, T0, "drop") for r in rows], RAW_ORDERS_SCHEMA)
    typed = text.withColumns({"quantity": F.col("quantity").cast("int"), "unit_price_at_order": F.col("unit_price_at_order").cast("double")})
    assert sorted(cleaning.clean_orders(typed).collect()) == sorted(cleaning.clean_orders(text).collect())
    assert sorted(r["line_total"] for r in cleaning.clean_orders(typed).collect()) == [0.4, 7.5]


@pytest.mark.parametrize("quantity", ["abc", "2.0"])
def test_malformed_quantity_fails_instead_of_imputing(spark, quantity):
    raw = spark.createDataFrame([("O1", "C1", "P1", quantity, "2024-01-01", "10.0", T0, "f")], RAW_ORDERS_SCHEMA)
    with pytest.raises(PySparkException):
        cleaning.clean_orders(raw).collect()


def test_malformed_price_fails(spark):
    raw = spark.createDataFrame([("P1", "Lamp", "Home", "ten", T0, "f")], RAW_PRODUCTS_SCHEMA)
    with pytest.raises(PySparkException):
        cleaning.clean_products(raw).collect()


def test_zero_and_negative_quantities_are_kept(spark):
    raw = spark.createDataFrame(
        [("O1", "C1", "P1", "0", "2024-01-01", "1.0", T0, "f"), ("O2", "C1", "P1", "-2", "2024-01-01", "1.0", T0, "f")],
        RAW_ORDERS_SCHEMA,
    )
    assert sorted(r["quantity"] for r in cleaning.clean_orders(raw).collect()) == [-2, 0]


def test_example_star(spark):
    star = build_star(*example_raw(spark))
    customers = {r["customer_id"]: r for r in star.dim_customers.collect()}
    assert sorted(customers) == ["C1", "C2", "C3", "C4"]
    assert [c for c, r in customers.items() if not r["has_valid_email"]] == ["C2"]
    assert customers["C4"]["signup_date"] is None
    assert customers["C3"]["signup_date"] == dt.date(2023, 3, 7)
    dates = {r["date_key"]: (r["day_of_week"], r["quarter"]) for r in star.dim_date.collect()}
    assert dates == {20240115: ("Monday", 1), 20240403: ("Wednesday", 2)}
    facts = {r["order_id"]: (r["line_total"], r["quantity_was_imputed"]) for r in star.fact_orders.collect()}
    assert facts == {"O1": (20.0, False), "O2": (2.5, True), "O3": (27.0, False), "O4": (10.0, False)}


def test_dropped_orders_lists_undated_survivors(spark):
    _, _, orders = example_raw(spark)
    rows = [tuple(r) for r in cleaning.dropped_orders(orders).collect()]
    assert rows == [("O5", "2024-02-30", 1)]


def test_modal_quantity_fill(spark):
    raw = spark.createDataFrame(
        [
            ("O1", "C1", "P1", "3", "2024-01-01", "2.0", T0, "f"),
            ("O2", "C1", "P1", "3", "2024-01-01", "2.0", T0, "f"),
            ("O3", "C1", "P1", "2", "2024-01-01", "2.0", T0, "f"),
            ("O4", "C1", "P1", None, "2024-01-01", "2.0", T0, "f"),
            ("O5", "C1", "P9", None, "2024-01-01", "2.0", T0, "f"),
        ],
        RAW_ORDERS_SCHEMA,
    )
    got = {r["order_id"]: (r["quantity"], r["line_total"]) for r in cleaning.modal_quantity_orders(raw).collect()}
    assert got["O4"] == (3, 6.0)
    assert got["O5"] == (1, 2.0)
    assert got["O3"] == (2, 4.0)


def test_dedup_does_not_depend_on_partitioning(spark):
    _, _, orders = example_raw(spark)
    a = sorted(tuple(r) for r in cleaning.clean_orders(orders.repartition(1)).collect())
    b = sorted(tuple(r) for r in cleaning.clean_orders(orders.repartition(7, F.rand(3))).collect())
    assert a == b
