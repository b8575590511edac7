"""The transform job as a program: raw tables in, four checked star tables out.

Exits with 1, and writes nothing, when a quality rule fails."""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from martkit.operators.quality import DataQualityError
from martkit.plans.pipeline import raw_to_star_publish


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Build, check and publish the star tables.")
    parser.add_argument("--input", required=True, help="folder of the raw tables")
    parser.add_argument("--output", required=True, help="folder for the star tables")
    parser.add_argument("--job-name", default="raw-to-star", help="name of the job in its messages")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet", help="format of the raw tables")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    try:
        raw_to_star_publish(spark, args.input, args.output, args.job_name, fmt=args.format)
    except DataQualityError as refusal:
        print(f"{args.job_name}: {refusal}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
