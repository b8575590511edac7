"""Late files, stopped streams, reordered CSV headers, and counts that must hold at any size."""

import datetime as dt
import gzip

import pytest
from pyspark.sql import functions as F

from martkit import jobs
from martkit.operators.generate import repeated_id, smallest_by
from martkit.plans import pipeline
from martkit.sources.csv_files import read_csv_text


def order(number, day, date="2024-01-01", price="5.00"):
    return (f"O{number}", "C1", "P1", "1", date, price, dt.datetime(2024, 1, day, 9), f"d{day}")


@pytest.mark.parametrize("multi_line", [True, False])
def test_csv_columns_follow_each_file(spark, scratch, multi_line):
    for name, text in (("a b.csv", "x,y\nx1,y1\n"), ("b.csv", "y,x\ny2,x2\n"), ("c.csv", "x,y\nx3,\n")):
        with open(f"{scratch}/{name}", "w") as f:
            f.write(text)
    got = read_csv_text(spark, scratch, ["x", "y"], multi_line=multi_line).collect()
    assert sorted(tuple(r) for r in got) == [("x1", "y1"), ("x2", "y2"), ("x3", None)]


def test_csv_headers_of_compressed_and_empty_files(spark, scratch):
    with gzip.open(f"{scratch}/a.csv.gz", "wt") as f:
        f.write("y,x\ny1,x1\n")
    for name, text in (("50% off.csv", "x,y,z\nx2,y2,z2\n"), ("empty.csv", "")):
        with open(f"{scratch}/{name}", "w") as f:
            f.write(text)
    got = read_csv_text(spark, scratch)
    assert sorted(tuple(r[c] for c in "xyz") for r in got.collect()) == [("x1", "y1", None), ("x2", "y2", "z2")]


@pytest.mark.parametrize("partitions", [8, 200])
def test_repeats_are_exact_for_any_partitioning(spark, partitions):
    rows = spark.range(0, 50_000, 1, partitions).select("id", F.abs(F.xxhash64("id") % F.lit(2**62)).alias("h"))
    chosen = smallest_by(rows, "h", 3287)
    assert chosen.count() == 3287 == chosen.distinct().count()


def test_repeated_ids_fit_at_a_trillion_rows(spark):
    n, k = 10**12, 10**10
    ends = spark.createDataFrame([(0,), (1,), (k - 1,)], "j long").select(repeated_id(F.col("j"), n, k, n - 1).alias("id"))
    assert [r["id"] for r in ends.collect()] == [n - 1, 99, n - 101]


def test_comparing_versions_sees_lost_and_doubled_rows(spark, sf0001):
    wh, _ = jobs._warehouse(spark, sf0001, "versions-test")
    before = pipeline.table_files(wh)
    products, dates = wh.read("dim_products"), wh.read("dim_date")
    wh.commit("dim_products", products.where(F.col("product_id") != products.agg(F.min("product_id")).first()[0]))
    wh.commit("dim_date", dates.unionByName(dates.limit(1)))
    got = {r["table_name"]: r["rows_changed"] for r in pipeline.compare_versions(spark, before, wh).collect()}
    assert sorted(got.values()) == [0, 0, 1, 1]


def test_declaring_tables_reads_the_earlier_load(spark, sf0001):
    assert jobs.star_tables_create(spark, sf0001).count() == 29
    with pytest.raises(Exception):
        jobs.star_tables_create(spark, f"{sf0001}/missing").count()
