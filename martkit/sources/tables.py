"""Readers for the landed raw tables and the warehouse tables kept as Parquet.

A folder holds one Parquet dataset per table, named ``<table>.parquet``. Raw tables are read
by column name with every business column as text, as the landing files deliver them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.contracts import LANDING_COLUMNS, RAW_COLUMNS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def as_raw_text(df: DataFrame, table: str) -> DataFrame:
    """Select a raw table's columns by name: business columns as text, then the landing
    columns when present. Extra columns are ignored; column order in the source does not matter."""
    cols = [F.col(c).cast("string").alias(c) for c in RAW_COLUMNS[table]]
    cols += [F.col(c) for c in LANDING_COLUMNS if c in df.columns]
    return df.select(*cols)


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One landed raw table (``raw_customers``, ``raw_products`` or ``raw_orders``)."""
    return as_raw_text(read_table(spark, folder, table), table)


def read_warehouse(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A warehouse table as an earlier load left it (``wh_dim_customers`` ...)."""
    return read_table(spark, folder, table)
