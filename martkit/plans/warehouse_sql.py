"""Reference SQL (DuckDB dialect) for the warehouse merges and loads, over views named after
the raw and warehouse tables. The load time is 2025-12-01 00:00:00."""

from martkit.operators.star_sql import STAR_CTES

LOAD_TIME = "TIMESTAMP '2025-12-01 00:00:00'"


def _upsert(source: str, target: str, key: str, attrs: list[str]) -> str:
    cols = ",\n    ".join(f"CASE WHEN s.{key} IS NOT NULL THEN s.{a} ELSE t.{a} END AS {a}" for a in attrs)
    return f"""SELECT COALESCE(s.{key}, t.{key}) AS {key},
    {cols},
    CASE WHEN t.{key} IS NOT NULL THEN t.loaded_at ELSE {LOAD_TIME} END AS loaded_at
FROM {source} s FULL OUTER JOIN {target} t ON s.{key} = t.{key}"""


CUSTOMER_ATTRS = ["first_name", "last_name", "email", "state", "signup_date", "has_valid_email"]
PRODUCT_ATTRS = ["product_name", "category", "unit_price"]
FACT_ATTRS = ["customer_id", "product_id", "date_key", "quantity", "unit_price_at_order", "line_total", "quantity_was_imputed"]

MERGED_CTES = f"""{STAR_CTES},
m_customers AS ({_upsert("dim_customers", "wh_dim_customers", "customer_id", CUSTOMER_ATTRS)}),
m_products AS ({_upsert("dim_products", "wh_dim_products", "product_id", PRODUCT_ATTRS)}),
m_dates AS (
    SELECT * FROM wh_dim_date
    UNION ALL
    SELECT CAST(date_key AS BIGINT), date, year, month, day, quarter, day_of_week FROM dim_date
    WHERE date_key NOT IN (SELECT date_key FROM wh_dim_date)),
m_facts AS ({_upsert("fact_orders", "wh_fact_orders", "order_id", FACT_ATTRS).replace("s.date_key ELSE", "CAST(s.date_key AS BIGINT) ELSE")})"""

MERGE_DIM_CUSTOMERS_SQL = f"WITH {MERGED_CTES} SELECT * FROM m_customers"
MERGE_DIM_PRODUCTS_SQL = f"WITH {MERGED_CTES} SELECT * FROM m_products"
MERGE_DIM_DATE_SQL = f"WITH {MERGED_CTES} SELECT * FROM m_dates"
MERGE_FACT_ORDERS_SQL = f"WITH {MERGED_CTES} SELECT * FROM m_facts"


def _counts(table: str, source: str, target: str, key: str, updates: bool = True) -> str:
    updated = f"count(*) FILTER (WHERE t.{key} IS NOT NULL)" if updates else "0"
    return f"""SELECT '{table}' AS table_name, CAST(count(*) FILTER (WHERE t.{key} IS NULL) AS BIGINT) AS inserted,
    CAST({updated} AS BIGINT) AS updated
FROM {source} s LEFT JOIN {target} t ON s.{key} = t.{key}"""


WAREHOUSE_LOAD_SQL = f"""WITH {STAR_CTES}
{_counts("wh_dim_customers", "dim_customers", "wh_dim_customers", "customer_id")}
UNION ALL {_counts("wh_dim_products", "dim_products", "wh_dim_products", "product_id")}
UNION ALL {_counts("wh_dim_date", "dim_date", "wh_dim_date", "date_key", updates=False)}
UNION ALL {_counts("wh_fact_orders", "fact_orders", "wh_fact_orders", "order_id")}"""

WAREHOUSE_LOAD_RESTART_SQL = f"""WITH {STAR_CTES}
SELECT 'wh_dim_customers' AS table_name, CAST(0 AS BIGINT) AS inserted, CAST(count(*) AS BIGINT) AS updated FROM dim_customers
UNION ALL SELECT 'wh_dim_products', 0, count(*) FROM dim_products
UNION ALL {_counts("wh_dim_date", "dim_date", "wh_dim_date", "date_key", updates=False)}
UNION ALL {_counts("wh_fact_orders", "fact_orders", "wh_fact_orders", "order_id")}"""

MERGE_REPEAT_CHECK_SQL = f"""WITH {STAR_CTES}
SELECT 'wh_dim_customers' AS table_name, CAST(0 AS BIGINT) AS inserted, CAST(count(*) AS BIGINT) AS updated,
    CAST(0 AS BIGINT) AS rows_changed FROM dim_customers
UNION ALL SELECT 'wh_dim_products', 0, count(*), 0 FROM dim_products
UNION ALL SELECT 'wh_dim_date', 0, 0, 0
UNION ALL SELECT 'wh_fact_orders', 0, count(*), 0 FROM fact_orders"""

END_TO_END_REFRESH_SQL = f"""WITH {MERGED_CTES},
sales AS (
    SELECT date_key // 100 AS yyyymm, category, sum(CAST(line_total AS DECIMAL(18,2))) AS total, count(order_id) AS n
    FROM m_facts JOIN m_products USING (product_id)
    WHERE date_key IN (SELECT date_key FROM m_dates)
    GROUP BY ALL)
SELECT yyyymm // 100 AS year, yyyymm % 100 AS month, category, CAST(total AS DOUBLE) AS revenue, n AS order_count
FROM sales ORDER BY yyyymm, total DESC NULLS LAST, category NULLS LAST"""

STAGED_TYPED_SCAN_SQL = f"WITH {STAR_CTES} SELECT * FROM fact_orders"
ZONE_COPY_SQL = "SELECT * FROM raw_orders"

# Monthly replay: values of one load from all rows; an order new to the warehouse is first
# loaded at the first day of the month after its first copy with a parseable date landed.
BACKFILL_MONTHLY_LOADS_SQL = f"""WITH {MERGED_CTES},
first_ok AS (SELECT order_id, min(landed_at) AS landed FROM orders_parsed WHERE parsed_date IS NOT NULL GROUP BY order_id)
SELECT m.order_id, m.customer_id, m.product_id, m.date_key, m.quantity, m.unit_price_at_order, m.line_total,
    m.quantity_was_imputed,
    CASE WHEN t.order_id IS NOT NULL THEN t.loaded_at
         ELSE CAST(date_trunc('month', f.landed) + INTERVAL 1 MONTH AS TIMESTAMP) END AS loaded_at
FROM m_facts m LEFT JOIN wh_fact_orders t ON m.order_id = t.order_id LEFT JOIN first_ok f ON m.order_id = f.order_id"""

_DECLARED = [
    ("dim_customers", ["customer_id varchar(20)", "first_name varchar(100)", "last_name varchar(100)", "email varchar(255)",
                       "state varchar(2)", "signup_date date", "has_valid_email boolean", "loaded_at timestamp_ntz"]),
    ("dim_products", ["product_id varchar(20)", "product_name varchar(255)", "category varchar(100)", "unit_price double",
                      "loaded_at timestamp_ntz"]),
    ("dim_date", ["date_key int", "date date", "year int", "month int", "day int", "quarter int", "day_of_week varchar(10)"]),
    ("fact_orders", ["order_id varchar(20)", "customer_id varchar(20)", "product_id varchar(20)", "date_key int", "quantity int",
                     "unit_price_at_order double", "line_total double", "quantity_was_imputed boolean", "loaded_at timestamp_ntz"]),
]

STAR_TABLES_CREATE_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{t}', {i}, '{c.split()[0]}', '{c.split()[1]}')" for t, cols in _DECLARED for i, c in enumerate(cols, start=1)
) + ") AS d(table_name, position, column_name, data_type)"
