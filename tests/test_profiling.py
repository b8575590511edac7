import datetime as dt

from martkit.operators.star import build_star
from martkit.plans import profiling
from tests.fixtures import RAW_ORDERS_SCHEMA, RAW_PRODUCTS_SCHEMA, T0, example_raw


def test_intake_summary(spark):
    c, p, o = example_raw(spark)
    got = {r["table_name"]: tuple(r)[1:] for r in profiling.intake_summary([("c", c), ("o", o)]).collect()}
    assert got["c"] == (5, 4, 1, 4, 0)
    assert got["o"] == (6, 5, 1, 5, 0)


def test_file_quality(spark):
    c, p, o = example_raw(spark)
    extra = spark.createDataFrame([("O9", "C404", "P404", None, None, None, T0, "f2.csv")], RAW_ORDERS_SCHEMA)
    got = {r["source_file"]: r for r in profiling.file_quality(o.unionByName(extra), c, p).collect()}
    f1, f2 = got["f1.csv"], got["f2.csv"]
    assert (f1["row_count"], f1["repeated_rows"], f1["null_quantity"], f1["bad_date"]) == (6, 1, 1, 1)
    assert (f2["unknown_customer"], f2["unknown_product"], f2["null_price"], f2["bad_date"]) == (1, 1, 1, 1)


def test_column_profile_blanks_and_lengths(spark):
    df = spark.createDataFrame([("ab",), ("  ",), ("",), (None,), ("ab",), ("北京",)], "v string")
    r = profiling.column_profile([("t", df)]).first()
    assert (r["nulls"], r["distinct_values"], r["min_length"], r["max_length"], r["blank_values"]) == (1, 4, 0, 2, 2)


def test_varchar_lengths(spark):
    s = build_star(*example_raw(spark))
    rows = {(r["table_name"], r["column_name"]): r for r in profiling.varchar_lengths(s.tables()).collect()}
    assert len(rows) == 12
    assert rows[("dim_customers", "state")]["max_length"] == 2 and rows[("dim_customers", "state")]["passed"]


def test_dedup_conflicts_ignore_exact_repeats(spark):
    later = T0 + dt.timedelta(days=1)
    raw = spark.createDataFrame(
        [("P1", "Lamp", "Home", "1.00", T0, "a"), ("P1", "Lamp", "Home", "1.00", later, "b"), ("P2", "Pen", "Home", "1.00", T0, "a"), ("P2", "Pen", "Home", "2.00", later, "b")],
        RAW_PRODUCTS_SCHEMA,
    )
    assert [tuple(r) for r in profiling.dedup_conflicts([("raw_products", raw, "product_id")]).collect()] == [("raw_products", "P2", 2, 2)]


def test_category_spelling_variants(spark):
    dim = spark.createDataFrame(
        [("P1", "Home"), ("P2", "Home"), ("P3", " home"), ("P4", "HOME "), ("P5", "Books"), ("P6", None)], "product_id string, category string"
    )
    assert [tuple(r) for r in profiling.category_spelling_variants(dim).collect()] == [("home", 3, 4, "Home")]


def test_orphan_orders(spark):
    fact = spark.createDataFrame(
        [("O1", "C1", "P1"), ("O2", "C9", "P1"), ("O3", None, "P9")], "order_id string, customer_id string, product_id string"
    )
    cust = spark.createDataFrame([("C1",), (None,)], "customer_id string")
    prod = spark.createDataFrame([("P1",)], "product_id string")
    got = sorted(tuple(r) for r in profiling.orphan_orders(fact, cust, prod).collect())
    assert got == [("O2", "C9", "P1", True, False), ("O3", None, "P9", True, True)]


def test_late_arrivals(spark):
    raw = spark.createDataFrame(
        [
            ("O1", "C1", "P1", "1", "2024-01-01", "1", dt.datetime(2024, 1, 2), "a"),
            ("O2", "C1", "P1", "1", "2024-01-01", "1", dt.datetime(2024, 1, 5), "a"),
            ("O3", "C1", "P1", "1", "2023-11-01", "1", dt.datetime(2024, 1, 5), "a"),
            ("O4", "C1", "P1", "1", "bad", "1", dt.datetime(2024, 1, 5), "a"),
        ],
        RAW_ORDERS_SCHEMA,
    )
    assert [tuple(r) for r in profiling.late_arrivals(raw).collect()] == [(202401, 3, 2, 1, 65, 0)]
