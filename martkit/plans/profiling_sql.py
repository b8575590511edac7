"""Reference SQL (DuckDB dialect) for the quality checks, profiles and change reports, over
views named after the raw and warehouse tables."""

from martkit.operators.star_sql import PARSE_DATE_SQL, STAR_CTES

RAW_INTAKE_SUMMARY_SQL = """
SELECT table_name, row_count, distinct_rows, row_count - distinct_rows AS exact_repeats, distinct_keys, null_keys FROM (
  SELECT 'raw_customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
    (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM raw_customers)) AS distinct_rows,
    CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_keys, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_keys
  FROM raw_customers
  UNION ALL
  SELECT 'raw_products', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_products)),
    count(DISTINCT product_id), count(*) FILTER (WHERE product_id IS NULL) FROM raw_products
  UNION ALL
  SELECT 'raw_orders', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders)),
    count(DISTINCT order_id), count(*) FILTER (WHERE order_id IS NULL) FROM raw_orders)"""

QUALITY_REPORT_BY_FILE_SQL = f"""
WITH per_file AS (
  SELECT source_file, CAST(count(*) AS BIGINT) AS row_count,
    CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS null_quantity,
    CAST(count(*) FILTER (WHERE {PARSE_DATE_SQL.format(c="order_date")} IS NULL) AS BIGINT) AS bad_date,
    CAST(count(*) FILTER (WHERE unit_price_at_order IS NULL) AS BIGINT) AS null_price,
    CAST(count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)) AS BIGINT) AS unknown_customer,
    CAST(count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL)) AS BIGINT) AS unknown_product,
    min(landed_at) AS first_landed, max(landed_at) AS last_landed
  FROM raw_orders GROUP BY source_file),
distinct_per_file AS (SELECT source_file, count(*) AS d FROM (SELECT DISTINCT * FROM raw_orders) GROUP BY source_file)
SELECT p.source_file, p.row_count, CAST(p.row_count - d.d AS BIGINT) AS repeated_rows, p.null_quantity, p.bad_date,
  p.null_price, p.unknown_customer, p.unknown_product, p.first_landed, p.last_landed
FROM per_file p JOIN distinct_per_file d ON p.source_file IS NOT DISTINCT FROM d.source_file"""

DEDUP_CONFLICTS_SQL = """
SELECT * FROM (
  SELECT 'raw_customers' AS table_name, customer_id AS key_value, CAST(count(*) AS BIGINT) AS row_count,
    CAST(count(DISTINCT (customer_id, first_name, last_name, email, state, signup_date)) AS BIGINT) AS versions
  FROM raw_customers GROUP BY customer_id
  UNION ALL
  SELECT 'raw_products', product_id, count(*), count(DISTINCT (product_id, product_name, category, unit_price))
  FROM raw_products GROUP BY product_id
  UNION ALL
  SELECT 'raw_orders', order_id, count(*),
    count(DISTINCT (order_id, customer_id, product_id, quantity, order_date, unit_price_at_order))
  FROM raw_orders GROUP BY order_id)
WHERE versions >= 2"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH rows AS (
  SELECT CAST(year(landed_at) * 100 + month(landed_at) AS INTEGER) AS landed_month,
    datediff('day', {PARSE_DATE_SQL.format(c="order_date")}, CAST(landed_at AS DATE)) AS lag
  FROM raw_orders WHERE {PARSE_DATE_SQL.format(c="order_date")} IS NOT NULL)
SELECT landed_month, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE lag > 2) AS BIGINT) AS late_rows,
  CAST(count(*) FILTER (WHERE lag > 30) AS BIGINT) AS very_late_rows,
  CAST(max(lag) AS INTEGER) AS max_lag_days,
  CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS early_rows
FROM rows GROUP BY landed_month"""

CHECK_UNIQUE_KEY_SQL = f"""WITH {STAR_CTES},
stats AS (
  SELECT 'raw_customers' AS table_name, 'customer_id' AS key_column, count(*) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM raw_customers)) AS distinct_keys FROM raw_customers
  UNION ALL SELECT 'raw_products', 'product_id', count(*), (SELECT count(*) FROM (SELECT DISTINCT product_id FROM raw_products)) FROM raw_products
  UNION ALL SELECT 'raw_orders', 'order_id', count(*), (SELECT count(*) FROM (SELECT DISTINCT order_id FROM raw_orders)) FROM raw_orders
  UNION ALL SELECT 'dim_customers', 'customer_id', count(*), (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM dim_customers)) FROM dim_customers
  UNION ALL SELECT 'dim_products', 'product_id', count(*), (SELECT count(*) FROM (SELECT DISTINCT product_id FROM dim_products)) FROM dim_products
  UNION ALL SELECT 'dim_date', 'date_key', count(*), (SELECT count(*) FROM (SELECT DISTINCT date_key FROM dim_date)) FROM dim_date
  UNION ALL SELECT 'fact_orders', 'order_id', count(*), (SELECT count(*) FROM (SELECT DISTINCT order_id FROM fact_orders)) FROM fact_orders)
SELECT table_name, key_column, CAST(row_count AS BIGINT) AS row_count, CAST(distinct_keys AS BIGINT) AS distinct_keys,
  CAST(row_count - distinct_keys AS BIGINT) AS surplus, row_count = distinct_keys AS passed
FROM stats"""

CHECK_VALUE_RANGE_SQL = f"""WITH {STAR_CTES}
SELECT 'quantity' AS column_name, 1.0 AS lower, 100.0 AS upper,
  CAST(count(*) FILTER (WHERE quantity < 1 OR quantity > 100) AS BIGINT) AS out_of_range,
  CAST(min(quantity) AS DOUBLE) AS min_value, CAST(max(quantity) AS DOUBLE) AS max_value,
  count(*) FILTER (WHERE quantity < 1 OR quantity > 100) = 0 AS passed
FROM fact_orders
UNION ALL
SELECT 'line_total', 0.0, 100000.0,
  CAST(count(*) FILTER (WHERE line_total < 0 OR line_total > 100000 OR isnan(line_total)) AS BIGINT),
  min(line_total), max(line_total),
  count(*) FILTER (WHERE line_total < 0 OR line_total > 100000 OR isnan(line_total)) = 0
FROM fact_orders"""


def _orphans(relation: str, fact: str, col: str, dim: str) -> str:
    return f"""SELECT '{relation}' AS relation, CAST(count(*) AS BIGINT) AS fact_rows,
  CAST(count(*) FILTER (WHERE {col} IS NULL OR {col} NOT IN (SELECT {col} FROM {dim} WHERE {col} IS NOT NULL)) AS BIGINT) AS orphan_rows
FROM {fact}"""


CHECK_REFERENTIAL_INTEGRITY_SQL = f"""WITH {STAR_CTES},
rel AS (
  {_orphans("fact_orders.customer_id", "fact_orders", "customer_id", "dim_customers")}
  UNION ALL {_orphans("fact_orders.product_id", "fact_orders", "product_id", "dim_products")}
  UNION ALL {_orphans("fact_orders.date_key", "fact_orders", "date_key", "dim_date")}
  UNION ALL {_orphans("wh_fact_orders.customer_id", "wh_fact_orders", "customer_id", "wh_dim_customers")}
  UNION ALL {_orphans("wh_fact_orders.product_id", "wh_fact_orders", "product_id", "wh_dim_products")}
  UNION ALL {_orphans("wh_fact_orders.date_key", "wh_fact_orders", "date_key", "wh_dim_date")})
SELECT relation, fact_rows, orphan_rows, orphan_rows = 0 AS passed FROM rel"""

ORPHAN_ORDERS_SQL = f"""WITH {STAR_CTES}
SELECT order_id, customer_id, product_id,
  customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL) AS missing_customer,
  product_id IS NULL OR product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL) AS missing_product
FROM fact_orders
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)
   OR product_id IS NULL OR product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL)"""

_FACT_ATTRS = ["customer_id", "product_id", "date_key", "quantity", "unit_price_at_order", "line_total", "quantity_was_imputed"]
_DIFFS = " + ".join(f"CASE WHEN s.{a} IS DISTINCT FROM t.{a} THEN 1 ELSE 0 END" for a in _FACT_ATTRS)

FACT_CHANGE_REPORT_SQL = f"""WITH {STAR_CTES},
j AS (
  SELECT COALESCE(s.order_id, t.order_id) AS order_id, s.order_id IS NOT NULL AS in_s, t.order_id IS NOT NULL AS in_t,
    ({_DIFFS}) AS n, s.date_key IS DISTINCT FROM t.date_key AS moved
  FROM fact_orders s FULL OUTER JOIN wh_fact_orders t ON s.order_id = t.order_id)
SELECT order_id,
  CASE WHEN NOT in_t THEN 'new' WHEN NOT in_s THEN 'target_only' WHEN n > 0 THEN 'changed' ELSE 'unchanged' END AS status,
  CAST(CASE WHEN in_s AND in_t THEN n ELSE 0 END AS INTEGER) AS changed_columns,
  in_s AND in_t AND moved AS date_moved
FROM j"""

LOAD_SUMMARY_BY_MONTH_SQL = f"""WITH {STAR_CTES},
j AS (
  SELECT s.order_id IS NOT NULL AS in_s, t.order_id IS NOT NULL AS in_t, ({_DIFFS}) AS n,
    CAST(COALESCE(s.date_key, t.date_key) // 100 AS INTEGER) AS order_month
  FROM fact_orders s FULL OUTER JOIN wh_fact_orders t ON s.order_id = t.order_id)
SELECT order_month,
  CAST(count(*) FILTER (WHERE in_s AND NOT in_t) AS BIGINT) AS inserted,
  CAST(count(*) FILTER (WHERE in_s AND in_t) AS BIGINT) AS updated,
  CAST(count(*) FILTER (WHERE in_s AND in_t AND n > 0) AS BIGINT) AS changed,
  CAST(count(*) FILTER (WHERE in_t AND NOT in_s) AS BIGINT) AS untouched
FROM j GROUP BY order_month"""

_CUSTOMER_ATTRS = [
    ("first_name", "{x}.first_name"),
    ("last_name", "{x}.last_name"),
    ("email", "{x}.email"),
    ("state", "{x}.state"),
    ("signup_date", "strftime({x}.signup_date, '%Y-%m-%d')"),
    ("has_valid_email", "CAST({x}.has_valid_email AS VARCHAR)"),
]

CUSTOMER_CHANGE_REPORT_SQL = f"""WITH {STAR_CTES}
""" + "\nUNION ALL\n".join(
    f"""SELECT s.customer_id, '{a}' AS attribute, {e.format(x="t")} AS old_value, {e.format(x="s")} AS new_value
FROM dim_customers s JOIN wh_dim_customers t ON s.customer_id = t.customer_id
WHERE {e.format(x="s")} IS DISTINCT FROM {e.format(x="t")}"""
    for a, e in _CUSTOMER_ATTRS
)

CUSTOMER_SNAPSHOT_AS_OF_SQL = f"""WITH {STAR_CTES.replace("FROM raw_customers)", "FROM raw_customers WHERE landed_at < TIMESTAMP '2024-10-01 00:00:00')", 1)}
SELECT * FROM dim_customers"""

LATE_CUSTOMER_ARRIVALS_SQL = f"""WITH {STAR_CTES},
ol AS (SELECT order_id, min(landed_at) AS order_landed FROM raw_orders GROUP BY order_id),
cl AS (SELECT customer_id, min(landed_at) AS customer_landed FROM raw_customers GROUP BY customer_id)
SELECT f.order_id, f.customer_id, ol.order_landed, cl.customer_landed,
  CAST(CASE WHEN cl.customer_landed IS NOT NULL THEN
    (epoch_us(cl.customer_landed) - epoch_us(ol.order_landed)) // 86400000000 END AS INTEGER) AS wait_days
FROM fact_orders f JOIN ol ON f.order_id = ol.order_id LEFT JOIN cl ON f.customer_id = cl.customer_id
WHERE cl.customer_landed IS NULL OR cl.customer_landed > ol.order_landed"""


def _suite(q_hi: int, l_hi: int) -> str:
    def frac(c: str) -> str:
        return f"CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / count(*) END"

    def orph(col: str, dim: str) -> str:
        return f"CAST(count(*) FILTER (WHERE {col} IS NULL OR {col} NOT IN (SELECT {col} FROM {dim} WHERE {col} IS NOT NULL)) AS DOUBLE)"

    return f"""WITH {STAR_CTES},
m AS (
  SELECT 1 AS position, 'dim_customers_no_duplicates' AS check_name,
    CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM dim_customers)) AS DOUBLE) AS observed, count(*) AS row_count FROM dim_customers
  UNION ALL SELECT 2, 'dim_products_no_duplicates',
    CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_id FROM dim_products)) AS DOUBLE), count(*) FROM dim_products
  UNION ALL SELECT 3, 'fact_orders_no_duplicates',
    CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM fact_orders)) AS DOUBLE), count(*) FROM fact_orders
  UNION ALL SELECT 4, 'fact_orders_quantity_nulls', {frac("quantity")}, count(*) FROM fact_orders
  UNION ALL SELECT 5, 'fact_orders_date_key_nulls', {frac("date_key")}, count(*) FROM fact_orders
  UNION ALL SELECT 6, 'fact_orders_to_dim_customers_referential_integrity', {orph("customer_id", "dim_customers")}, count(*) FROM fact_orders
  UNION ALL SELECT 7, 'fact_orders_to_dim_products_referential_integrity', {orph("product_id", "dim_products")}, count(*) FROM fact_orders
  UNION ALL SELECT 8, 'fact_orders_quantity_range',
    CAST(count(*) FILTER (WHERE quantity < 1 OR quantity > {q_hi}) AS DOUBLE), count(*) FROM fact_orders
  UNION ALL SELECT 9, 'fact_orders_line_total_range',
    CAST(count(*) FILTER (WHERE line_total < 0 OR line_total > {l_hi} OR isnan(line_total)) AS DOUBLE), count(*) FROM fact_orders)
SELECT CAST(position AS INTEGER) AS position, check_name,
  CASE WHEN position IN (4, 5) THEN observed <= 0.0 ELSE observed = 0 END AS passed,
  observed, CAST(row_count AS BIGINT) AS row_count
FROM m ORDER BY position"""


QUALITY_SUITE_SQL = _suite(100, 100000)
GATED_PUBLISH_STRICT_SQL = _suite(5, 1000)

_STAR_COLUMNS = {
    "dim_customers": ["customer_id", "first_name", "last_name", "email", "state", "signup_date", "has_valid_email"],
    "dim_products": ["product_id", "product_name", "category", "unit_price"],
    "dim_date": ["date_key", "date", "year", "month", "day", "quarter", "day_of_week"],
    "fact_orders": ["order_id", "customer_id", "product_id", "date_key", "quantity", "unit_price_at_order", "line_total", "quantity_was_imputed"],
}

CHECK_NULL_FRACTION_SQL = f"""WITH {STAR_CTES},
n AS (""" + "\n  UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
    f"CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t, cols in _STAR_COLUMNS.items()
    for c in cols
) + """)
SELECT table_name, column_name, nulls, row_count,
  CASE WHEN row_count = 0 THEN 0.0 ELSE CAST(nulls AS DOUBLE) / row_count END AS null_fraction,
  (CASE WHEN row_count = 0 THEN 0.0 ELSE CAST(nulls AS DOUBLE) / row_count END) <= 0.0 AS passed
FROM n"""

_LIMITS = [
    ("dim_customers", "customer_id", 20), ("dim_customers", "first_name", 100), ("dim_customers", "last_name", 100),
    ("dim_customers", "email", 255), ("dim_customers", "state", 2), ("dim_products", "product_id", 20),
    ("dim_products", "product_name", 255), ("dim_products", "category", 100), ("dim_date", "day_of_week", 10),
    ("fact_orders", "order_id", 20), ("fact_orders", "customer_id", 20), ("fact_orders", "product_id", 20),
]

VARCHAR_LENGTH_CHECK_SQL = f"""WITH {STAR_CTES}
""" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {n} AS limit_chars, CAST(max(length({c})) AS INTEGER) AS max_length, "
    f"CAST(count(*) FILTER (WHERE length({c}) > {n}) AS BIGINT) AS over_limit, count(*) FILTER (WHERE length({c}) > {n}) = 0 AS passed FROM {t}"
    for t, c, n in _LIMITS
)

ETL_RUN_SUMMARY_SQL = f"""WITH {STAR_CTES}
SELECT 'dim_customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_customers
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_orders', count(*) FROM fact_orders"""

DEDUP_BY_KEY_SQL = f"""WITH {STAR_CTES}
SELECT order_id, customer_id, product_id, quantity, order_date, unit_price_at_order, landed_at, source_file
FROM orders_ranked WHERE rn = 1"""
FLAG_PRESENT_SQL = f"WITH {STAR_CTES} SELECT customer_id, email, has_valid_email FROM dim_customers"
CAST_NUMERIC_SQL = f"""WITH {STAR_CTES}
SELECT r.product_id, r.unit_price AS unit_price_text, p.unit_price FROM prod_ranked r JOIN dim_products p ON r.product_id = p.product_id
WHERE r.rn = 1"""
IMPUTE_AND_FLAG_SQL = f"WITH {STAR_CTES} SELECT order_id, quantity, quantity_was_imputed FROM clean_orders"
DERIVE_LINE_TOTAL_SQL = f"WITH {STAR_CTES} SELECT order_id, quantity, unit_price_at_order, line_total FROM clean_orders"
DATE_KEY_SQL = f"WITH {STAR_CTES} SELECT date, date_key FROM dim_date"

STREAMING_ORDER_INGEST_SQL = f"WITH {STAR_CTES} SELECT * FROM fact_orders"
STREAMING_CUSTOMER_UPSERT_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_customers"
STREAMING_DAILY_REVENUE_SQL = f"""WITH {STAR_CTES}
SELECT order_date, CAST(count(*) AS BIGINT) AS orders, CAST(sum(CAST(line_total AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
  CAST(count(*) FILTER (WHERE quantity_was_imputed) AS BIGINT) AS imputed_rows
FROM clean_orders GROUP BY order_date"""
STREAMING_QUALITY_MONITOR_SQL = f"""
WITH r AS (SELECT *, CAST(landed_at AS DATE) AS landed_day, {PARSE_DATE_SQL.format(c="order_date")} AS parsed FROM raw_orders),
d AS (SELECT landed_day, count(*) AS n FROM (SELECT DISTINCT * FROM r) GROUP BY landed_day)
SELECT r.landed_day, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) - max(d.n) AS BIGINT) AS repeated_rows,
  CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS null_quantity,
  CAST(count(*) FILTER (WHERE parsed IS NULL) AS BIGINT) AS bad_date,
  CAST(count(*) FILTER (WHERE unit_price_at_order IS NULL) AS BIGINT) AS null_price,
  CAST(count(*) FILTER (WHERE datediff('day', parsed, r.landed_day) > 2) AS BIGINT) AS late_rows
FROM r JOIN d ON r.landed_day = d.landed_day GROUP BY r.landed_day"""

CATEGORY_SPELLING_VARIANTS_SQL = f"""WITH {STAR_CTES},
s AS (SELECT lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS normalised, category, count(*) AS n
      FROM dim_products WHERE category IS NOT NULL GROUP BY 1, 2),
g AS (SELECT normalised, count(*) AS variants, sum(n) AS products,
        arg_min(category, struct_pack(a := -n, b := category)) AS main_spelling FROM s GROUP BY normalised)
SELECT normalised, CAST(variants AS BIGINT) AS variants, CAST(products AS BIGINT) AS products, main_spelling
FROM g WHERE variants >= 2"""

_RAW_PROFILE_COLUMNS = {
    "raw_customers": ["customer_id", "first_name", "last_name", "email", "state", "signup_date", "source_file"],
    "raw_products": ["product_id", "product_name", "category", "unit_price", "source_file"],
    "raw_orders": ["order_id", "customer_id", "product_id", "quantity", "order_date", "unit_price_at_order", "source_file"],
}

COLUMN_PROFILE_SQL = "\nUNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls,
  CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values, CAST(min(length({c})) AS INTEGER) AS min_length,
  CAST(max(length({c})) AS INTEGER) AS max_length,
  CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND regexp_full_match({c}, '\\s*')) AS BIGINT) AS blank_values
FROM {t}"""
    for t, cols in _RAW_PROFILE_COLUMNS.items()
    for c in cols
)

CSV_ROUND_TRIP_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read, "
    f"CAST(0 AS BIGINT) AS mismatches FROM {t}"
    for t in ("raw_customers", "raw_products", "raw_orders")
)

LOAD_AUDIT_TIMESTAMP_SQL = f"""WITH {STAR_CTES}
SELECT 'wh_dim_customers' AS table_name,
  CAST((SELECT count(*) FROM dim_customers WHERE customer_id NOT IN (SELECT customer_id FROM wh_dim_customers)) AS BIGINT) AS stamped_now,
  CAST((SELECT count(*) FROM wh_dim_customers WHERE loaded_at < TIMESTAMP '2025-12-01') AS BIGINT) AS kept_earlier
UNION ALL SELECT 'wh_dim_products',
  (SELECT count(*) FROM dim_products WHERE product_id NOT IN (SELECT product_id FROM wh_dim_products)),
  (SELECT count(*) FROM wh_dim_products WHERE loaded_at < TIMESTAMP '2025-12-01')
UNION ALL SELECT 'wh_fact_orders',
  (SELECT count(*) FROM fact_orders WHERE order_id NOT IN (SELECT order_id FROM wh_fact_orders)),
  (SELECT count(*) FROM wh_fact_orders WHERE loaded_at < TIMESTAMP '2025-12-01')"""
