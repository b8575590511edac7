import datetime as dt
import os


from martkit.contracts import FACT_ORDERS
from martkit.plans.pipeline import csv_round_trip
from martkit.sources.csv_files import FILE_ROWS, infer_csv_schema, read_csv_text, write_csv
from martkit.sources.staging import staged_scan
from martkit.sources.zones import copy_dataset, dataset_manifest

T = dt.datetime(2024, 5, 1, 8, 30, 15, 123456)
# Made-up names with commas, quotes, edge spaces, accents and non-Latin letters.
TRICKY = [
    ("C1", 'Smith, "Jr."', "  Ødegård ", "line\none", "北京", None, T, "f.csv"),
    ("C2", "", " ", "é", "ÀÉÎ", "2024-01-01", T, "f.csv"),
    ("C2", "", " ", "é", "ÀÉÎ", "2024-01-01", T, "f.csv"),
]
SCHEMA = (
    "customer_id string, first_name string, last_name string, email string, state string,"
    " signup_date string, landed_at timestamp_ntz, source_file string"
)


def test_csv_round_trip_keeps_text_exactly(spark, scratch):
    df = spark.createDataFrame(TRICKY, SCHEMA)
    out = csv_round_trip(spark, {"raw_customers": df}, scratch).first()
    assert (out["rows_written"], out["rows_read"], out["mismatches"]) == (3, 3, 0)
    back = read_csv_text(spark, f"{scratch}/raw_customers")
    assert back.columns == df.columns
    assert "  Ødegård " in [r["last_name"] for r in back.collect()]


def test_csv_reads_by_header_name_not_position(spark, scratch):
    df = spark.createDataFrame([("a", "b")], "x string, y string")
    write_csv(df.select("y", "x"), scratch)
    assert tuple(read_csv_text(spark, scratch, ["x", "y"]).first()) == ("a", "b")


def test_schema_inference_never_calls_digits_a_date(spark, scratch):
    df = spark.createDataFrame([("1", "2024-01-01"), (None, "01/02/2024")], "q string, d string")
    write_csv(df, scratch)
    types = {c: t for _, c, t in infer_csv_schema(spark, scratch)}
    assert types["q"] in ("int", "bigint") and types["d"] == "string"


def test_zone_copy_replaces_destination(spark, scratch):
    src, dst = f"{scratch}/src", f"{scratch}/dst"
    spark.createDataFrame([("old",)], "v string").write.parquet(dst)
    spark.createDataFrame([(" a ",), (" a ",), ("B",)], "v string").write.parquet(src)
    back = copy_dataset(spark, src, dst)
    assert sorted(r["v"] for r in back.collect()) == [" a ", " a ", "B"]


def test_manifest_counts_data_files_only(spark, scratch):
    path = f"{scratch}/t"
    spark.range(10).repartition(3).write.parquet(path)
    open(os.path.join(path, ".hidden"), "w").close()
    open(os.path.join(path, "_notes"), "w").write("x")
    r = dataset_manifest(spark, path, "t").first()
    assert (r["table_name"], r["data_files"], r["row_count"]) == ("t", 3, 10)


def test_staged_scan_binds_fields_by_name(spark, scratch):
    fact = spark.createDataFrame(
        [(True, 2.5, "O1", 20240101, "C1", "P1", 1, 2.5, "extra")],
        "quantity_was_imputed boolean, line_total double, order_id string, date_key bigint, customer_id string,"
        " product_id string, quantity long, unit_price_at_order double, junk string",
    )
    fact.write.parquet(f"{scratch}/fact_orders")
    out = staged_scan(spark, f"{scratch}/fact_orders", FACT_ORDERS)
    assert out.columns == FACT_ORDERS.data_columns
    assert dict(out.dtypes)["date_key"] == "int" and dict(out.dtypes)["quantity"] == "int"
    assert out.first()["order_id"] == "O1"


def test_large_tables_become_several_csv_files(spark, scratch):
    write_csv(spark.range(FILE_ROWS + 1).coalesce(1), f"{scratch}/large")
    back = read_csv_text(spark, f"{scratch}/large")
    assert len(back.inputFiles()) == 2
    assert back.distinct().count() == FILE_ROWS + 1
