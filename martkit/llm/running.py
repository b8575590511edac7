"""Running totals over a global order, without moving a whole group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.storage import stored


def running_total(df: DataFrame, by: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over the rows of the same ``by`` columns up
    to and including this one, in the order of ``order`` (NULLs last).

    Rows are range-partitioned on the group and the order, so a large group spans many
    partitions. Each partition sums its own rows; the totals of the partitions before it are
    added. The partitioned rows are written once, because range boundaries are sampled anew
    each time a plan runs. Rows that tie in ``order`` may trade places; the set of totals
    stays the same. An empty table stays empty."""
    ranged = stored(
        df.repartitionByRange(*[F.col(c).asc_nulls_last() for c in [*by, *order]]).withColumn(
            "_part", F.spark_partition_id()
        ),
        "running-total",
    )
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        ranged.groupBy(*by, "_part")
        .agg(F.sum(value).alias("_sum"))
        .select(
            *[F.col(c).alias(f"_{c}") for c in by],
            F.col("_part").alias("_p"),
            F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"),
        )
    )
    match = F.col("_part") == F.col("_p")
    for c in by:
        match &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    so_far = (
        Window.partitionBy("_part", *by)
        .orderBy(*[F.col(c).asc_nulls_last() for c in order])
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranged.join(before, match)
        .withColumn(name, F.sum(value).over(so_far) + F.col("_before"))
        .select(*df.columns, name)
    )
