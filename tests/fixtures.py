"""Small inputs built by the tests. Names, emails and ids are made up for the tests."""

from __future__ import annotations

from datetime import datetime

RAW_CUSTOMERS_SCHEMA = (
    "customer_id string, first_name string, last_name string, email string, state string,"
    " signup_date string, landed_at timestamp_ntz, source_file string"
)
RAW_PRODUCTS_SCHEMA = "product_id string, product_name string, category string, unit_price string, landed_at timestamp_ntz, source_file string"
RAW_ORDERS_SCHEMA = (
    "order_id string, customer_id string, product_id string, quantity string, order_date string,"
    " unit_price_at_order string, landed_at timestamp_ntz, source_file string"
)

T0 = datetime(2024, 5, 1, 8, 0, 0)


def landed(rows, ts=T0, file="f1.csv"):
    return [tuple(r) + (ts, file) for r in rows]


# The worked end-to-end example: one exact repeat, a missing email, a malformed email, an
# unparseable signup date, a missing quantity, three date layouts and an impossible date.
EXAMPLE_CUSTOMERS = landed(
    [
        ("C1", "Ada", "Ito", "a@example.com", "CA", "2023-03-05"),
        ("C1", "Ada", "Ito", "a@example.com", "CA", "2023-03-05"),
        ("C2", "Bo", "Ray", None, "CA", "03/06/2023"),
        ("C3", "Cy", "Oak", "not-an-email", "TX", "07-03-2023"),
        ("C4", "Di", "Fox", "d@example.com", "NY", "someday"),
    ]
)
EXAMPLE_PRODUCTS = landed([("P1", "Lamp", "Home", "10.00"), ("P2", "Novel", "Books", "2.50")])
EXAMPLE_ORDERS = landed(
    [
        ("O1", "C1", "P1", "2", "2024-01-15", "10.00"),
        ("O1", "C1", "P1", "2", "2024-01-15", "10.00"),
        ("O2", "C1", "P2", None, "01/15/2024", "2.50"),
        ("O3", "C2", "P1", "3", "03-04-2024", "9.00"),
        ("O4", "C3", "P2", "4", "04/03/2024", "2.50"),
        ("O5", "C3", "P1", "1", "2024-02-30", "10.00"),
    ]
)


def example_raw(spark):
    return (
        spark.createDataFrame(EXAMPLE_CUSTOMERS, RAW_CUSTOMERS_SCHEMA),
        spark.createDataFrame(EXAMPLE_PRODUCTS, RAW_PRODUCTS_SCHEMA),
        spark.createDataFrame(EXAMPLE_ORDERS, RAW_ORDERS_SCHEMA),
    )


def write_example_folder(spark, folder: str) -> str:
    """The example as a folder of raw Parquet tables, like a landing folder."""
    c, p, o = example_raw(spark)
    c.write.parquet(f"{folder}/raw_customers.parquet")
    p.write.parquet(f"{folder}/raw_products.parquet")
    o.write.parquet(f"{folder}/raw_orders.parquet")
    return folder
