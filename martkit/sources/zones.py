"""Zones: named storage locations holding datasets (the raw zone, the processed zone).

A copy replaces its destination, so files left from an earlier copy never survive. A manifest
lists the data files of a dataset as a table, the way Spark itself sees them: empty files and
names beginning with ``_`` or ``.`` are not data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def copy_dataset(
    spark: SparkSession, source: str, destination: str, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Copy a dataset to another location, replacing whatever was there. Returns the copy as
    read back from the destination."""
    opts = options or {}
    spark.read.format(fmt).options(**opts).load(source).write.mode("overwrite").format(fmt).options(
        **opts
    ).save(destination)
    return spark.read.format(fmt).options(**opts).load(destination)


def data_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per non-empty data file under ``root``: (path, length). Only metadata is read."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .where(F.col("length") > 0)
        .select("path", "length")
    )


def dataset_manifest(spark: SparkSession, root: str, name: str) -> DataFrame:
    """(table_name, data_files, row_count) of a Parquet dataset: the data files holding its
    rows and the number of rows. Uses the reader's per-file metadata column, so no data
    column is decoded and no file path leaves the cluster."""
    per_file = spark.read.parquet(root).groupBy(F.col("_metadata.file_path").alias("file")).count()
    return per_file.agg(
        F.count("*").alias("data_files"), F.coalesce(F.sum("count"), F.lit(0)).alias("row_count")
    ).select(F.lit(name).alias("table_name"), F.col("data_files").cast("bigint"), F.col("row_count").cast("bigint"))
