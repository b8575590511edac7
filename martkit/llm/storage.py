"""Intermediate results kept as written tables, and joins against sides of a checked size."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.workspace import run_folder

# Narrow key tables of at most this many rows are broadcast (about 32 MB as a hash relation).
BROADCAST_ROWS = 1_000_000
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder that holds a Parquet dataset per table."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query that runs inside as soon as it ends. Otherwise they
    stay until the driver's next garbage collection, and a job of many steps fills the disks."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` into the cluster's shared folder and read it back.

    This cuts the lineage, fixes the rows of plans that are not deterministic, and survives
    the loss of executors."""
    path = run_folder(df.sparkSession, job)
    with shuffles_released(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str, job: str) -> DataFrame:
    """Like ``stored``, but hashed into buckets of ``key`` (as many as the session has shuffle
    partitions), so that joins on ``key`` move only their other side."""
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"{job.replace('-', '_')}_{uuid.uuid4().hex}"
    written = df.repartition(buckets, key).write.format("parquet").option("compression", "zstd")
    with shuffles_released(spark):
        written.option("path", run_folder(spark, job)).bucketBy(buckets, key).saveAsTable(name)
    return spark.table(name)


def keys_side(keys: DataFrame) -> DataFrame:
    """Mark a stored table of keys for broadcast if its row count is within the bound; a
    larger one is joined by shuffling."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys
