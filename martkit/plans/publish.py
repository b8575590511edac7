"""The gated publish: build the star, check it, and write it only if every rule passes.

The star is persisted once, so the rows the nine rules check are the rows written, and the
four writes do not recompute the cleaning. On a failed rule nothing is written and the
earlier contents of the output location stay as they were.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.quality import DataQualityError, SuiteThresholds, quality_suite, raise_on_failure
from martkit.operators.star import STAR_TABLES, Star

log = logging.getLogger(__name__)

class GateRefused(DataQualityError):
    """The gate refused to publish; ``report`` holds the nine-rule report."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


@dataclass
class PublishResult:
    report: DataFrame
    locations: dict[str, str]


def gated_publish(
    spark: SparkSession,
    star: Star,
    output: str,
    thresholds: SuiteThresholds = SuiteThresholds(),
    job_name: str = "star-publish",
) -> PublishResult:
    """Check the star and, if every rule passes, replace ``output/<table>`` for the four tables.

    Raises ``GateRefused`` (carrying the report) naming the first failing rule otherwise."""
    star.persist()
    try:
        report = quality_suite(star.dim_customers, star.dim_products, star.fact_orders, thresholds)
        rows = report.collect()
        try:
            raise_on_failure(rows)
        except DataQualityError as e:
            log.error("%s: publish refused: %s", job_name, e)
            raise GateRefused(f"{job_name}: {e}", report) from None
        locations = {}
        for name in STAR_TABLES:
            path = f"{output.rstrip('/')}/{name}"
            star.tables()[name].write.mode("overwrite").parquet(path)
            locations[name] = path
        log.info("%s: published %s", job_name, ", ".join(locations))
        return PublishResult(report, locations)
    finally:
        star.unpersist()


def read_published(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{output.rstrip('/')}/{name}") for name in STAR_TABLES}


def star_row_counts(star: Star) -> DataFrame:
    """(table_name, row_count) of the four star tables, in one job."""
    parts = [df.agg(F.count("*").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in star.tables().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out.select("table_name", F.col("row_count").cast("bigint"))
