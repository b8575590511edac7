"""The transform program: its exit codes and what it writes. Rows are made up for the tests."""

import os

from pyspark.sql import functions as F

from martkit.transform import main
from tests.fixtures import example_raw, write_example_folder


def test_publishes_and_exits_with_zero(spark, scratch):
    folder = write_example_folder(spark, f"{scratch}/in")
    assert main(["--input", folder, "--output", f"{scratch}/out", "--job-name", "nightly"]) == 0
    assert spark.read.parquet(f"{scratch}/out/fact_orders").count() == 4


def test_refusal_exits_with_one_and_writes_nothing(spark, scratch, capsys):
    folder = write_example_folder(spark, f"{scratch}/in")
    orders = example_raw(spark)[2].withColumn("quantity", F.lit("-5"))
    orders.write.mode("overwrite").parquet(next(f"{folder}/{n}" for n in os.listdir(folder) if n.startswith("raw_orders")))
    assert main(["--input", folder, "--output", f"{scratch}/out", "--job-name", "nightly"]) == 1
    assert "nightly: " in capsys.readouterr().err
    assert not os.path.exists(f"{scratch}/out/fact_orders")
