"""Jobs: one function per job, each taking ``(spark, folder)``.

``folder`` holds the landed raw tables (``raw_customers``, ``raw_products``, ``raw_orders``)
and the earlier warehouse load (``wh_dim_customers``, ``wh_dim_products``, ``wh_dim_date``,
``wh_fact_orders``), one Parquet dataset each. Jobs that write put their output in a fresh
run folder under the cluster's shared folder (``spark.checkpoint.dir``) unless given one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.contracts import RAW_COLUMNS, RAW_KEYS, STAR_BY_NAME
from martkit.functions.dates import parse_mixed_date
from martkit.operators import approx, cleaning, generate, quality
from martkit.operators.merge import change_report, check_source_keys
from martkit.operators.quality import SuiteThresholds
from martkit.operators.star import Star, build_dim_date, build_fact_orders, build_star
from martkit.plans import buying, history, pipeline, profiling, reports
from martkit.plans.publish import GateRefused
from martkit.plans.warehouse import Warehouse, load_report, merge_into
from martkit.sources.staging import typed_select
from martkit.sources.tables import read_raw, read_warehouse, table_path
from martkit.sources.zones import copy_dataset, dataset_manifest
from martkit.workspace import run_folder

# Load time of the warehouse jobs' merges.
DEFAULT_LOAD_TIME = datetime(2025, 12, 1, 0, 0, 0)


def _raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_raw(spark, folder, table)


def star_from(spark: SparkSession, folder: str) -> Star:
    """The star built from the folder's three raw tables."""
    return build_star(
        _raw(spark, folder, "raw_customers"), _raw(spark, folder, "raw_products"), _raw(spark, folder, "raw_orders")
    )


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return build_fact_orders(cleaning.clean_orders(_raw(spark, folder, "raw_orders")))


def _dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_customers(_raw(spark, folder, "raw_customers"))


def _dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_products(_raw(spark, folder, "raw_products"))


def _kept(spark: SparkSession, df: DataFrame, job: str, table: str) -> DataFrame:
    """``df`` written as a table of its own in a fresh run folder, and read back."""
    path = f"{run_folder(spark, job)}/{table}"
    df.write.parquet(path)
    return spark.read.parquet(path)


# ---- cleaning and the star -------------------------------------------------------------


def parse_mixed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw date text of orders and customers with its parsed date (or NULL)."""
    texts = (
        _raw(spark, folder, "raw_orders")
        .select(F.col("order_date").alias("raw_text"))
        .union(_raw(spark, folder, "raw_customers").select(F.col("signup_date").alias("raw_text")))
        .where(F.col("raw_text").isNotNull())
        .distinct()
    )
    return texts.select("raw_text", parse_mixed_date("raw_text").alias("parsed"))


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension: latest landed record per customer id."""
    return _dim_customers(spark, folder)


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension: latest landed record per product id, numeric price."""
    return _dim_products(spark, folder)


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned, deduplicated, dated orders with imputed quantities and line totals."""
    return cleaning.clean_orders(_raw(spark, folder, "raw_orders"))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The date dimension over the distinct dates of cleaned orders."""
    return build_dim_date(cleaning.clean_orders(_raw(spark, folder, "raw_orders")))


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The order facts: cleaned orders keyed by integer date."""
    return _fact(spark, folder)


def dropped_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders the cleaning drops because no copy carries a parseable date, kept in a review
    table so they can be corrected and re-sent."""
    review = f"{run_folder(spark, 'dropped-orders')}/review/dropped_orders"
    cleaning.dropped_orders(_raw(spark, folder, "raw_orders")).write.parquet(review)
    return spark.read.parquet(review)


def modal_quantity_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned orders with missing quantities filled by the product's most common quantity."""
    return cleaning.modal_quantity_orders(_raw(spark, folder, "raw_orders"))


# ---- reports ---------------------------------------------------------------------------


# Reports over the star built from raw tables pass no date dimension: it holds exactly the
# facts' dates, so the reports compute date attributes from the key instead of joining.


def monthly_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and distinct orders per calendar month and product category."""
    return reports.monthly_revenue_by_category(_fact(spark, folder), None, _dim_products(spark, folder))


def revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders, revenue and revenue per buying customer for each customer state."""
    return reports.revenue_by_state(_fact(spark, folder), _dim_customers(spark, folder))


def top_customers_by_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 customers with the largest total spend."""
    return reports.top_customers_by_lifetime_value(_fact(spark, folder), _dim_customers(spark, folder))


def imputed_rows_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How many fact rows carry an imputed quantity, as a count and a percentage."""
    return reports.imputed_rows_summary(_fact(spark, folder))


def customer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Spend, orders and first and last order date per customer id with orders."""
    return reports.customer_lifetime_summary(_fact(spark, folder))


def category_state_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and buying customers per product category and customer state."""
    return reports.category_state_revenue(_fact(spark, folder), _dim_products(spark, folder), _dim_customers(spark, folder))


def revenue_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and order days per quarter and weekday name."""
    return reports.revenue_by_weekday(_fact(spark, folder), None)


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest-revenue products of each category."""
    return reports.top_products_per_category(_fact(spark, folder), _dim_products(spark, folder))


def signup_cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and buying customers per signup-month cohort and order month."""
    return reports.signup_cohort_revenue(_fact(spark, folder), _dim_customers(spark, folder))


def imputed_share_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Share of fact rows with an imputed quantity per product category."""
    return reports.imputed_share_by_category(_fact(spark, folder), _dim_products(spark, folder))


def price_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Order prices against the product's current list price, per category."""
    return reports.price_drift_report(_fact(spark, folder), _dim_products(spark, folder))


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report revenue reconciled with the fact total, with unmatched fact rows."""
    return reports.revenue_reconciliation(_fact(spark, folder), None, _dim_products(spark, folder), _dim_customers(spark, folder))


def warehouse_revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """The state report straight over the existing warehouse tables."""
    return reports.revenue_by_state(read_warehouse(spark, folder, "wh_fact_orders"), read_warehouse(spark, folder, "wh_dim_customers"))


def warehouse_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The top-20 lifetime value report straight over the existing warehouse tables."""
    return reports.top_customers_by_lifetime_value(
        read_warehouse(spark, folder, "wh_fact_orders"), read_warehouse(spark, folder, "wh_dim_customers")
    )


# ---- quality ---------------------------------------------------------------------------


def quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The nine quality rules on the star built from the raw tables."""
    s = star_from(spark, folder)
    return quality.quality_suite(s.dim_customers, s.dim_products, s.fact_orders)


def check_unique_key(spark: SparkSession, folder: str) -> DataFrame:
    """Key uniqueness of the raw tables and the keyed star tables."""
    s = star_from(spark, folder)
    tables = [(t, _raw(spark, folder, t), RAW_KEYS[t]) for t in RAW_COLUMNS]
    tables += [
        ("dim_customers", s.dim_customers, "customer_id"),
        ("dim_products", s.dim_products, "product_id"),
        ("dim_date", s.dim_date, "date_key"),
        ("fact_orders", s.fact_orders, "order_id"),
    ]
    return quality.unique_key_report(tables)


def check_null_fraction(spark: SparkSession, folder: str, allowance: float = 0.0) -> DataFrame:
    """NULL fraction of every star column against an allowance."""
    return quality.null_fraction_report(list(star_from(spark, folder).tables().items()), allowance)


def check_referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan fact rows per foreign key, for the star and the existing warehouse."""
    s = star_from(spark, folder)
    wh = {t: read_warehouse(spark, folder, f"wh_{t}") for t in ("fact_orders", "dim_customers", "dim_products", "dim_date")}
    rels = []
    for prefix, fact, dims in (
        ("", s.fact_orders, s.tables()),
        ("wh_", wh["fact_orders"], wh),
    ):
        for col, dim in (("customer_id", "dim_customers"), ("product_id", "dim_products"), ("date_key", "dim_date")):
            rels.append((f"{prefix}fact_orders.{col}", fact, col, dims[dim], col))
    return quality.referential_report(rels)


def check_value_range(spark: SparkSession, folder: str) -> DataFrame:
    """Fact values outside their allowed inclusive ranges."""
    return quality.value_range_report(_fact(spark, folder), [("quantity", 1, 100), ("line_total", 0, 100000)])


# ---- publish, zones and files ----------------------------------------------------------

WAREHOUSE_TABLES = {t: f"wh_{t}" for t in ("dim_customers", "dim_products", "dim_date", "fact_orders")}


def raw_to_star_publish(spark: SparkSession, folder: str) -> DataFrame:
    """The transform job into a fresh processed zone; returns the nine-rule report."""
    out = run_folder(spark, "raw-to-star")
    return pipeline.raw_to_star_publish(spark, folder, f"{out}/processed", job_name="raw_to_star_publish").report


def etl_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The local run: inferred raw schemas (logged), star row counts, gated publish."""
    out = run_folder(spark, "etl-run")
    return pipeline.local_run(spark, folder, f"{out}/processed", f"{out}/csv", job_name="etl_run_summary")


def gated_publish_strict(spark: SparkSession, folder: str) -> DataFrame:
    """The gated publish with quantity in [1, 5] and line_total in [0, 1000]: the report of a
    refused publish (the library raises; this job returns what the gate saw)."""
    out = run_folder(spark, "strict-publish")
    strict = SuiteThresholds(quantity_range=(1, 5), line_total_range=(0, 1000))
    try:
        return pipeline.raw_to_star_publish(spark, folder, f"{out}/processed", "gated_publish_strict", strict).report
    except GateRefused as refused:
        return refused.report


def processed_zone_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Data files and rows of each published star table."""
    out = f"{run_folder(spark, 'manifest')}/processed"
    result = pipeline.raw_to_star_publish(spark, folder, out, job_name="processed_zone_manifest")
    parts = [dataset_manifest(spark, path, name) for name, path in result.locations.items()]
    manifest = parts[0]
    for p in parts[1:]:
        manifest = manifest.union(p)
    return manifest


def staged_typed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table published as Parquet and read back by field name with warehouse types."""
    out = run_folder(spark, "staged-scan")
    return pipeline.publish_fact_and_stage(spark, _fact(spark, folder), f"{out}/fact_orders")


def zone_copy(spark: SparkSession, folder: str) -> DataFrame:
    """raw_orders copied into a raw zone, replacing the destination; read back."""
    dest = f"{run_folder(spark, 'zone-copy')}/raw/raw_orders"
    return copy_dataset(spark, table_path(folder, "raw_orders"), dest)


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw table written as header CSV and read back as text, with mismatch counts."""
    raw = {t: _table_all(spark, folder, t) for t in RAW_COLUMNS}
    return pipeline.csv_round_trip(spark, raw, run_folder(spark, "csv-round-trip"))


def raw_schema_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Column types Spark infers from each raw table's CSV form (a diagnostic)."""
    raw = {t: _table_all(spark, folder, t) for t in RAW_COLUMNS}
    return pipeline.discover_raw_schemas(spark, raw, run_folder(spark, "schema-discovery"))


def _table_all(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


# ---- warehouse -------------------------------------------------------------------------


def _warehouse(spark: SparkSession, folder: str, job: str) -> tuple[Warehouse, str]:
    """A warehouse starting from the folder's earlier load, in a fresh run folder."""
    root = run_folder(spark, job)
    database = "martkit_" + root.rsplit("-", 1)[-1]
    existing = {t: table_path(folder, name) for t, name in WAREHOUSE_TABLES.items()}
    return pipeline.warehouse_over(spark, database, root, existing), root


def _merge_job(spark: SparkSession, folder: str, table: str, source: DataFrame) -> DataFrame:
    wh, _ = _warehouse(spark, folder, f"merge-{table}")
    typed = stage_one(wh, table, source).persist()
    try:
        check_source_keys(typed, STAR_KEYS[table], table)
        merge_into(wh, table, typed, DEFAULT_LOAD_TIME)
    finally:
        typed.unpersist()
    return wh.read(table)


STAR_KEYS = {"dim_customers": "customer_id", "dim_products": "product_id", "dim_date": "date_key", "fact_orders": "order_id"}


def stage_one(wh: Warehouse, table: str, source: DataFrame) -> DataFrame:
    """A star table by field name, cast to the types of its warehouse table."""
    contract = STAR_BY_NAME[table]
    types = {f.name: f.dataType.simpleString() for f in wh.read(table).schema.fields if f.name in contract.data_columns}
    return typed_select(source, contract, types)


def merge_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the cleaned customers into the warehouse customer table."""
    return _merge_job(spark, folder, "dim_customers", _dim_customers(spark, folder))


def merge_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the cleaned products into the warehouse product table."""
    return _merge_job(spark, folder, "dim_products", _dim_products(spark, folder))


def merge_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Insert unseen dates into the warehouse date table."""
    return _merge_job(spark, folder, "dim_date", dim_date(spark, folder))


def merge_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the order facts into the warehouse fact table."""
    return _merge_job(spark, folder, "fact_orders", _fact(spark, folder))


def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Transform, gated publish, then merge customers, products, dates and facts."""
    wh, root = _warehouse(spark, folder, "warehouse-load")
    return pipeline.warehouse_load(spark, wh, folder, f"{root}/processed", DEFAULT_LOAD_TIME)


def warehouse_load_restart(spark: SparkSession, folder: str) -> DataFrame:
    """A load stopped after the dimension merges of customers and products, then rerun whole;
    returns what the rerun did."""
    wh, root = _warehouse(spark, folder, "load-restart")
    processed = f"{root}/processed"
    pipeline.raw_to_star_publish(spark, folder, processed)
    pipeline.load_published(spark, wh, processed, DEFAULT_LOAD_TIME, tables=("dim_customers", "dim_products"))
    return load_report(spark, pipeline.load_published(spark, wh, processed, DEFAULT_LOAD_TIME))


def merge_repeat_check(spark: SparkSession, folder: str) -> DataFrame:
    """The load run twice (the second later); what the second run did and changed."""
    wh, root = _warehouse(spark, folder, "repeat-check")
    processed = f"{root}/processed"
    pipeline.raw_to_star_publish(spark, folder, processed)
    pipeline.load_published(spark, wh, processed, DEFAULT_LOAD_TIME)
    before = pipeline.table_files(wh)
    second = load_report(spark, pipeline.load_published(spark, wh, processed, datetime(2025, 12, 2, 0, 0, 0)))
    changed = pipeline.compare_versions(spark, before, wh)
    counts = {r["table_name"]: r["rows_changed"] for r in changed.collect()}
    rows = [(r["table_name"], r["inserted"], r["updated"], int(counts[r["table_name"]])) for r in second.collect()]
    return spark.createDataFrame(rows, "table_name string, inserted bigint, updated bigint, rows_changed bigint")


def end_to_end_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Gated publish, warehouse load, then monthly revenue by category over the warehouse."""
    wh, root = _warehouse(spark, folder, "refresh")
    pipeline.warehouse_load(spark, wh, folder, f"{root}/processed", DEFAULT_LOAD_TIME).collect()
    return reports.monthly_revenue_by_category(wh.read("fact_orders"), wh.read("dim_date"), wh.read("dim_products"))


def backfill_monthly_loads(spark: SparkSession, folder: str) -> DataFrame:
    """One warehouse load per landing month from the earlier warehouse state; the fact table
    after the last month."""
    wh, _ = _warehouse(spark, folder, "backfill")
    raw = {t: _raw(spark, folder, t) for t in RAW_COLUMNS}
    pipeline.backfill_monthly(spark, raw, wh)
    return wh.read("fact_orders")


def incremental_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """One warehouse load per landing day from the earlier warehouse state, each of the rows landed
    since the one before; the fact table after the last day."""
    wh, _ = _warehouse(spark, folder, "daily-loads")
    pipeline.incremental_daily(spark, {t: _raw(spark, folder, t) for t in RAW_COLUMNS}, wh)
    return wh.read("fact_orders")


def warehouse_version_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly loads of which only the latest three states stay on disk: the rows and revenue of
    each table, read from each state itself."""
    wh, _ = _warehouse(spark, folder, "cleaned-loads")
    pipeline.replay_loads(spark, {t: _raw(spark, folder, t) for t in RAW_COLUMNS}, wh, "month", keep=3)
    return pipeline.summarise_states(wh)


CUSTOMER_ATTRIBUTES = ["first_name", "last_name", "email", "state", "signup_date", "has_valid_email"]
FACT_ATTRIBUTES = ["customer_id", "product_id", "date_key", "quantity", "unit_price_at_order", "line_total", "quantity_was_imputed"]


def customer_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per warehouse customer and attribute, what the upsert will change."""
    rep = change_report(_dim_customers(spark, folder), read_warehouse(spark, folder, "wh_dim_customers"), "customer_id", CUSTOMER_ATTRIBUTES)
    stacked = ", ".join(
        f"'{a}', CAST(_t_{a} AS STRING), CAST(_s_{a} AS STRING), _d_{a}" for a in CUSTOMER_ATTRIBUTES
    )
    return (
        rep.where(F.col("status") == "changed")
        .selectExpr("customer_id", f"stack({len(CUSTOMER_ATTRIBUTES)}, {stacked}) AS (attribute, old_value, new_value, differs)")
        .where("differs")
        .drop("differs")
    )


def fact_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every order classified as new, changed, unchanged or target_only."""
    rep = change_report(_fact(spark, folder), read_warehouse(spark, folder, "wh_fact_orders"), "order_id", FACT_ATTRIBUTES)
    return rep.select(
        "order_id", "status", "changed_columns", F.coalesce(F.col("_d_date_key") & (F.col("status") == "changed"), F.lit(False)).alias("date_moved")
    )


def load_summary_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per order month after the merge: inserted, updated, changed and untouched orders."""
    rep = change_report(_fact(spark, folder), read_warehouse(spark, folder, "wh_fact_orders"), "order_id", FACT_ATTRIBUTES)
    month = (F.when(F.col("status") == "target_only", F.col("_t_date_key")).otherwise(F.col("_s_date_key")) / 100).cast("int")
    s = F.col("status")
    return (
        rep.groupBy(month.alias("order_month"))
        .agg(
            F.count_if(s == "new").alias("inserted"),
            F.count_if(s.isin("changed", "unchanged")).alias("updated"),
            F.count_if(s == "changed").alias("changed"),
            F.count_if(s == "target_only").alias("untouched"),
        )
    )


# ---- profiling -------------------------------------------------------------------------

def _raw_tables(spark: SparkSession, folder: str) -> list[tuple[str, DataFrame]]:
    return [(t, _table_all(spark, folder, t)) for t in RAW_COLUMNS]


def raw_intake_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, exact repeats and keys of each raw table as it lands."""
    return profiling.intake_summary(_raw_tables(spark, folder))


def quality_report_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Defects per landed orders file."""
    return profiling.file_quality(
        _raw(spark, folder, "raw_orders"), _raw(spark, folder, "raw_customers"), _raw(spark, folder, "raw_products")
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs, distinct values, lengths and blanks of every raw column."""
    return profiling.column_profile(_raw_tables(spark, folder))


def varchar_length_check(spark: SparkSession, folder: str) -> DataFrame:
    """Star text values longer than the warehouse column limits."""
    return profiling.varchar_lengths(star_from(spark, folder).tables())


def dedup_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw keys whose copies disagree, with the number of versions."""
    return profiling.dedup_conflicts([(t, _table_all(spark, folder, t), RAW_KEYS[t]) for t in RAW_COLUMNS])


def category_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Categories differing only in case or surrounding white space."""
    return profiling.category_spelling_variants(_dim_products(spark, folder))


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows without a customer or product row, written to a quarantine table."""
    quarantine = f"{run_folder(spark, 'orphans')}/quarantine/orphan_orders"
    profiling.orphan_orders(_fact(spark, folder), _dim_customers(spark, folder), _dim_products(spark, folder)).write.parquet(quarantine)
    return spark.read.parquet(quarantine)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """How late orders land after their order date, per landing month."""
    return profiling.late_arrivals(_raw(spark, folder, "raw_orders"))


def late_customer_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that landed before their customer's first record."""
    return profiling.late_customer_arrivals(_fact(spark, folder), _raw(spark, folder, "raw_orders"), _raw(spark, folder, "raw_customers"))


SNAPSHOT_CUTOFF = datetime(2024, 10, 1, 0, 0, 0)


def customer_snapshot_as_of(spark: SparkSession, folder: str, cutoff: datetime = SNAPSHOT_CUTOFF) -> DataFrame:
    """The customer dimension as files landed before the cut-off would have built it."""
    raw = _raw(spark, folder, "raw_customers")
    landed = raw.where(F.col("landed_at") < F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz"))
    return cleaning.clean_customers(landed)


def star_tables_create(spark: SparkSession, folder: str) -> DataFrame:
    """Declare the four typed star tables in the namespace that holds the earlier load. Only
    absent tables are created, so a second call changes nothing, and the earlier tables keep
    their rows."""
    root = run_folder(spark, "star-tables")
    wh = Warehouse(spark, "martkit_" + root.rsplit("-", 1)[-1], root)
    earlier = Warehouse(spark, wh.database, root, prefix="wh_")
    for table in WAREHOUSE_TABLES:
        earlier.adopt(table, table_path(folder, f"wh_{table}"))
    files = pipeline.table_files(earlier)
    for warehouse in (wh, wh, earlier):
        warehouse.create_tables()
    changed = pipeline.compare_versions(spark, files, earlier).where("rows_changed > 0").collect()
    if changed:
        raise RuntimeError(f"declaring tables changed rows of {changed[0]['table_name']}")
    return wh.declared_columns()


# ---- approximate summaries and synthetic data ------------------------------------------

def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buying customers per order month, from HLL sketches."""
    return approx.distinct_customers_by_month(_fact(spark, folder))


def approx_line_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and upper percentiles of line totals per category, from KLL sketches."""
    return approx.line_total_quantiles(_fact(spark, folder), _dim_products(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products with at least 0.5% of the order rows."""
    return approx.frequent_items(_fact(spark, folder), "product_id", 0.005)


GENERATOR_SEED = 42


def generate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Synthetic raw customers, as many as the landed table has distinct customers."""
    n = _raw(spark, folder, "raw_customers").select("customer_id").distinct().count()
    return generate.generate_customers(spark, n, GENERATOR_SEED)


def generate_products(spark: SparkSession, folder: str) -> DataFrame:
    """Synthetic raw products, as many as the landed table has distinct products."""
    n = _raw(spark, folder, "raw_products").select("product_id").distinct().count()
    return generate.generate_products(spark, n, GENERATOR_SEED)


def generate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Synthetic raw orders over synthetic customers and products, at the landed scale."""
    customers = generate_customers(spark, folder)
    products = generate_products(spark, folder)
    n = _raw(spark, folder, "raw_orders").select("order_id").distinct().count()
    return generate.generate_orders(spark, customers, products, n, GENERATOR_SEED)


def inject_defects(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned orders made dirty again: 1% NULL quantities, mixed date layouts, 1% repeats."""
    clean = cleaning.clean_orders(_raw(spark, folder, "raw_orders")).drop("line_total", "quantity_was_imputed")
    return generate.inject_defects(clean, {"quantity": 0.01}, ["order_date"], 0.01, GENERATOR_SEED)


# ---- single cleaning and loading steps, over whole tables -------------------------------

def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The surviving raw copy of every order id, before any typing."""
    return cleaning.dedup_orders(_raw(spark, folder, "raw_orders")).drop("parsed_date")


def flag_present(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's email and whether one is present (its syntax is not checked)."""
    return _dim_customers(spark, folder).select("customer_id", "email", "has_valid_email")


def cast_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's landed price text beside the number it reads as."""
    raw = _dedup_products_raw(spark, folder)
    return raw.select("product_id", F.col("unit_price").alias("unit_price_text")).join(
        _dim_products(spark, folder).select("product_id", "unit_price"), "product_id"
    )


def _dedup_products_raw(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.dedup_latest(_raw(spark, folder, "raw_products"), "product_id")


def impute_and_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Each dated order's quantity after imputation, with the imputation flag."""
    return cleaning.clean_orders(_raw(spark, folder, "raw_orders")).select("order_id", "quantity", "quantity_was_imputed")


def derive_line_total(spark: SparkSession, folder: str) -> DataFrame:
    """Each dated order's quantity, price and their unrounded product."""
    return cleaning.clean_orders(_raw(spark, folder, "raw_orders")).select(
        "order_id", "quantity", "unit_price_at_order", "line_total"
    )


def date_key_of_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order date with its integer yyyyMMdd key."""
    return dim_date(spark, folder).select("date", "date_key")


def load_audit_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """After a warehouse load: per table, rows first loaded by this load (stamped with its load
    time) and rows kept from earlier loads (their first-load time unchanged)."""
    wh, root = _warehouse(spark, folder, "audit")
    pipeline.warehouse_load(spark, wh, folder, f"{root}/processed", DEFAULT_LOAD_TIME).collect()
    stamp = F.lit(DEFAULT_LOAD_TIME.isoformat(sep=" ")).cast("timestamp_ntz")
    parts = [
        wh.read(t)
        .agg(F.count_if(F.col("loaded_at") == stamp).alias("stamped_now"), F.count_if(F.col("loaded_at") < stamp).alias("kept_earlier"))
        .select(F.lit(wh.name(t)).alias("table_name"), "stamped_now", "kept_earlier")
        for t in ("dim_customers", "dim_products", "fact_orders")
    ]
    return parts[0].union(parts[1]).union(parts[2])


# ---- further reports ---------------------------------------------------------------------

def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each signup cohort's buyers who ordered more than once."""
    return reports.repeat_purchase_rate(_fact(spark, folder), _dim_customers(spark, folder))


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Landed price versions and price range of every product."""
    return profiling.product_price_history(_raw(spark, folder, "raw_products"), _dim_products(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that at least 1% of all buyers bought both of."""
    purchases = _fact(spark, folder).select("customer_id", "product_id").distinct()
    return buying.products_bought_together(_kept(spark, purchases, "bought-together", "purchases"))


def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every buyer scored from 1 to 5 on how recently, how often and for how much they bought."""
    spending = buying.customer_spending(_fact(spark, folder))
    return buying.customer_value_scores(_kept(spark, spending, "value-scores", "spending"))


def dashboard_sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and customers for every mix of month, category and state, kept as a table
    for dashboards."""
    cube = buying.dashboard_sales_cube(_fact(spark, folder), _dim_products(spark, folder), _dim_customers(spark, folder))
    return _kept(spark, cube, "sales-cube", "dashboard_sales_cube")


def revenue_by_category_and_cohort_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each category's revenue that comes from each signup year."""
    return buying.revenue_by_category_and_cohort_share(_fact(spark, folder), _dim_products(spark, folder), _dim_customers(spark, folder))


def repeat_within_90_days(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each signup cohort's buyers who ordered again within 90 days."""
    return buying.repeat_within_90_days(_fact(spark, folder), _dim_customers(spark, folder))


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each customer with the time it held, kept as a table."""
    return _kept(spark, history.customer_history(_raw(spark, folder, "raw_customers")), "customer-history", "customer_history")


def orders_as_of_order_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with the customer state, category and list price known on its order date."""
    fact = _kept(spark, _fact(spark, folder), "orders-as-of", "fact_orders")
    return history.orders_as_of_order_date(fact, _raw(spark, folder, "raw_customers"), _raw(spark, folder, "raw_products"))


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's reported revenue kept changing as late and corrected orders came in."""
    return history.revenue_restatements(_raw(spark, folder, "raw_orders"))


def price_change_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and units of a product in the four weeks before and after each change of its price."""
    daily = _kept(spark, history.sales_by_day(_fact(spark, folder)), "price-changes", "sales_by_day")
    return history.price_change_effect(_raw(spark, folder, "raw_products"), daily)
