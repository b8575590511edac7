"""Typed staging: read a published table by field name and cast each field to its warehouse type.

Fields are bound by name, never by position, so a file with reordered or extra fields yields
the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.contracts import TableContract


def typed_select(df: DataFrame, contract: TableContract, overrides: dict[str, str] | None = None) -> DataFrame:
    """The contract's data columns, by name, cast to their warehouse types."""
    types = {c.name: c.spark_type for c in contract.columns}
    types.update(overrides or {})
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in contract.data_columns])


def staged_scan(spark: SparkSession, path: str, contract: TableContract) -> DataFrame:
    """Read a staged Parquet table, picking the contract's fields by name with warehouse types."""
    return typed_select(spark.read.parquet(path), contract)
