"""The end-to-end flows: the transform job, the local run, the warehouse load and its replays.

Each flow takes its locations as arguments. Only small results reach the driver: the nine-row
quality report, per-table counts and load counts.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.contracts import FACT_ORDERS, RAW_COLUMNS, RAW_KEYS
from martkit.functions.money import exact_sum
from martkit.operators.quality import SuiteThresholds
from martkit.operators.star import Star, build_star
from martkit.plans.publish import PublishResult, gated_publish, read_published, star_row_counts
from martkit.plans.warehouse import LOAD_ORDER, Warehouse, load_report, load_star
from martkit.sources.csv_files import infer_csv_schema, read_csv_text, write_csv
from martkit.sources.staging import staged_scan
from martkit.sources.tables import as_raw_text, read_raw

log = logging.getLogger(__name__)


def read_raw_input(spark: SparkSession, input_location: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The three raw tables from ``input_location``: ``<table>.parquet`` datasets, or header
    CSV under ``<table>/`` read by header name with every column as text."""
    if fmt == "csv":
        return {t: as_raw_text(read_csv_text(spark, f"{input_location}/{t}"), t) for t in RAW_COLUMNS}
    return {t: read_raw(spark, input_location, t) for t in RAW_COLUMNS}


def star_of(raw: dict[str, DataFrame]) -> Star:
    return build_star(raw["raw_customers"], raw["raw_products"], raw["raw_orders"])


def raw_to_star_publish(
    spark: SparkSession,
    input_location: str,
    output_location: str,
    job_name: str = "raw-to-star",
    thresholds: SuiteThresholds = SuiteThresholds(),
    fmt: str = "parquet",
) -> PublishResult:
    """The transform job: raw tables in, four checked star tables out (or nothing and an error)."""
    star = star_of(read_raw_input(spark, input_location, fmt))
    return gated_publish(spark, star, output_location, thresholds, job_name)


def discover_raw_schemas(spark: SparkSession, raw: dict[str, DataFrame], scratch: str) -> DataFrame:
    """(table_name, position, column_name, data_type) inferred from each raw table's CSV form.
    A diagnostic: the transform never uses inferred types."""
    rows = []
    for name, df in raw.items():
        path = f"{scratch}/{name}"
        write_csv(df, path)
        rows += [(name, pos, col, typ) for pos, col, typ in infer_csv_schema(spark, path)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def local_run(
    spark: SparkSession, input_location: str, output_location: str, scratch: str, job_name: str = "local-run"
) -> DataFrame:
    """The local run: report inferred raw schemas, count the star tables, then gated publish.
    Returns (table_name, row_count)."""
    raw = read_raw_input(spark, input_location)
    for r in discover_raw_schemas(spark, raw, scratch).collect():
        log.info("%s: %s.%s (%d) inferred as %s", job_name, r[0], r[2], r[1], r[3])
    star = star_of(raw).persist()
    counts = spark.createDataFrame([tuple(r) for r in star_row_counts(star).collect()], "table_name string, row_count bigint")
    gated_publish(spark, star, output_location, job_name=job_name)
    return counts


def warehouse_over(spark: SparkSession, database: str, root: str, existing: dict[str, str]) -> Warehouse:
    """A warehouse whose tables start as existing Parquet data (``star name -> path``)."""
    wh = Warehouse(spark, database, root, prefix="wh_")
    for table, path in existing.items():
        wh.adopt(table, path)
    return wh


def load_published(
    spark: SparkSession, warehouse: Warehouse, published: str, load_ts: datetime | str, tables: Sequence[str] = LOAD_ORDER
) -> list[tuple[str, int, int]]:
    """Merge a published star (the processed zone) into the warehouse."""
    return load_star(warehouse, read_published(spark, published), load_ts, tables)


def warehouse_load(
    spark: SparkSession,
    warehouse: Warehouse,
    input_location: str,
    processed: str,
    load_ts: datetime | str,
    tables: Sequence[str] = LOAD_ORDER,
) -> DataFrame:
    """Transform and gated publish into ``processed``, then merge the published tables into
    the warehouse. Returns (table_name, inserted, updated) in load order."""
    raw_to_star_publish(spark, input_location, processed)
    return load_report(spark, load_published(spark, warehouse, processed, load_ts, tables))


def table_files(warehouse: Warehouse) -> dict[str, list[str]]:
    """The data files of each star table as it stands. Files are never changed once written, so
    they still hold this state after later loads."""
    return {name: warehouse.read(name).inputFiles() for name in LOAD_ORDER}


def compare_versions(spark: SparkSession, before: dict[str, list[str]], warehouse: Warehouse) -> DataFrame:
    """(table_name, rows_changed): rows by which each table differs from its earlier files,
    new or changed ones as well as lost ones, all in one job. Files are never changed once
    written, so those that both states share are left out."""
    parts = []
    for name in LOAD_ORDER:
        now = warehouse.read(name)
        files = [set(before[name]), set(now.inputFiles())]
        old, new = (
            spark.read.schema(now.schema).parquet(*sorted(own)) if own else spark.createDataFrame([], now.schema)
            for own in (files[0] - files[1], files[1] - files[0])
        )
        sides = [a.exceptAll(b).agg(F.count("*").alias("n")) for a, b in ((new, old), (old, new))]
        changed = sides[0].union(sides[1]).agg(F.max("n").alias("rows_changed"))
        parts.append(changed.select(F.lit(warehouse.name(name)).alias("table_name"), "rows_changed"))
    return reduce(DataFrame.union, parts)


def period_starts(spark: SparkSession, raw_orders: DataFrame, period: str = "month") -> list[datetime]:
    """First instant of every landing period ("month" or "day") holding landed orders,
    oldest first. One row per period reaches the driver: a short list."""
    day = F.to_date("landed_at")
    start = F.trunc(day, "month") if period == "month" else day
    periods = raw_orders.select(start.alias("p")).where(F.col("p").isNotNull()).distinct()
    return [datetime(r["p"].year, r["p"].month, r["p"].day) for r in periods.orderBy("p").collect()]


def _next_month(d: datetime) -> datetime:
    return datetime(d.year + (d.month == 12), d.month % 12 + 1, 1)


def _period_end(start: datetime, period: str) -> datetime:
    return _next_month(start) if period == "month" else start + timedelta(days=1)


def _period_label(start: datetime, period: str) -> str:
    return f"{start:%Y%m}" if period == "month" else f"{start:%Y%m%d}"


REPLAY_PROGRESS = "martkit.replay.completed_{period}"


def replay_loads(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    warehouse: Warehouse,
    period: str = "month",
    stop_after: int | None = None,
    keep: int | None = None,
) -> list[str]:
    """Replay one warehouse load per landing period of the orders ("month" or "day"), oldest
    first: the star of the raw rows landed before the period's end, loaded at that end.

    Each load takes the rows that no earlier load took. Later rows win over those in the
    warehouse, as they would among the copies of one key, and an order re-sent without a usable
    date changes nothing, so the tables come out as if loaded at once from all rows.

    Progress is recorded on the fact table after all four tables of a period are committed,
    so a rerun resumes at the first period not completed. Returns the periods loaded by this
    call. ``stop_after`` stops after that many periods (as a stopped run would). With ``keep``,
    only the states after the latest so many loads stay on disk."""
    progress = REPLAY_PROGRESS.format(period=period)
    done = warehouse.get_property("fact_orders", progress)
    previous_cutoff = None
    loaded = []
    for start in period_starts(spark, raw["raw_orders"], period):
        label = _period_label(start, period)
        cutoff = _period_end(start, period)
        if done is not None and label <= done:
            previous_cutoff = cutoff
            continue
        if stop_after is not None and len(loaded) >= stop_after:
            break
        load_star(warehouse, star_of(landed_between(raw, previous_cutoff, cutoff)), cutoff, progress={progress: label})
        if keep is not None:
            warehouse.clean_up(keep)
        loaded.append(label)
        previous_cutoff = cutoff
    return loaded


def summarise_states(warehouse: Warehouse) -> DataFrame:
    """(load_time, table_name, row_count, revenue) of every table after each load whose state is
    kept; revenue for the facts only."""
    parts = []
    for load_ts in warehouse.states():
        for name in LOAD_ORDER:
            revenue = exact_sum("line_total") if name == "fact_orders" else F.lit(None).cast("double")
            counts = warehouse.read_state(load_ts, name).agg(F.count("*").alias("row_count"), revenue.alias("revenue"))
            load_time = F.lit(load_ts).cast("timestamp_ntz").alias("load_time")
            parts.append(counts.select(load_time, F.lit(name).alias("table_name"), "row_count", "revenue"))
    return reduce(DataFrame.union, parts)


def backfill_monthly(
    spark: SparkSession, raw: dict[str, DataFrame], warehouse: Warehouse, stop_after: int | None = None
) -> list[str]:
    """One warehouse load per landing month, as a scheduled monthly load would have run."""
    return replay_loads(spark, raw, warehouse, "month", stop_after)


def incremental_daily(
    spark: SparkSession, raw: dict[str, DataFrame], warehouse: Warehouse, stop_after: int | None = None, keep: int | None = 3
) -> list[str]:
    """One warehouse load per landing day, as incremental loading would run."""
    return replay_loads(spark, raw, warehouse, "day", stop_after, keep)


def landed_between(raw: dict[str, DataFrame], since: datetime | None, cutoff: datetime) -> dict[str, DataFrame]:
    """The raw rows landed at or after ``since`` (None for no limit) and before ``cutoff``."""
    limits = [F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") if t else None for t in (since, cutoff)]
    landed = F.col("landed_at") < limits[1]
    landed = landed if since is None else landed & (F.col("landed_at") >= limits[0])
    return {table: df.where(landed) for table, df in raw.items()}


def publish_fact_and_stage(spark: SparkSession, fact: DataFrame, location: str) -> DataFrame:
    """Publish the fact table as Parquet and read it back by field name with warehouse types."""
    fact.write.mode("overwrite").parquet(location)
    return staged_scan(spark, location, FACT_ORDERS)


def csv_round_trip(spark: SparkSession, raw: dict[str, DataFrame], scratch: str) -> DataFrame:
    """(table_name, rows_written, rows_read, mismatches) for each raw table written as header
    CSV and read back as text. Rows are compared as multisets; an empty string read back as
    NULL counts as equal."""
    parts = []
    for name, df in raw.items():
        path = f"{scratch}/{name}"
        write_csv(df, path)
        back = read_csv_text(spark, path, df.columns)

        def as_text(d: DataFrame) -> DataFrame:
            cols = []
            for f in df.schema.fields:
                c = F.col(f.name)
                if f.dataType.typeName() in ("timestamp", "timestamp_ntz"):
                    c = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS") if d is df else c
                c = c.cast("string")
                cols.append(F.when(c == "", None).otherwise(c).alias(f.name))
            return d.select(*cols)

        tagged = as_text(df).withColumn("_w", F.lit(1)).withColumn("_r", F.lit(0)).unionByName(
            as_text(back).withColumn("_w", F.lit(0)).withColumn("_r", F.lit(1))
        )
        per_row = tagged.groupBy(*df.columns).agg(F.sum("_w").alias("w"), F.sum("_r").alias("r"))
        parts.append(
            per_row.agg(
                F.coalesce(F.sum("w"), F.lit(0)).cast("bigint").alias("rows_written"),
                F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("rows_read"),
                F.coalesce(F.sum(F.greatest(F.col("w") - F.col("r"), F.lit(0))), F.lit(0)).cast("bigint").alias("mismatches"),
            ).select(F.lit(name).alias("table_name"), "rows_written", "rows_read", "mismatches")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out
