"""Reference SQL (DuckDB dialect) for the reports, over views named after the raw and
warehouse tables. Money is summed in cents as integers; a ratio is rounded half up with
integer arithmetic, ``(2 * cents + n) // (2 * n)``, valid for non-negative amounts."""

from martkit.operators.star_sql import STAR_CTES

def _half_up(cents: str, n: str) -> str:
    return f"CAST(((2 * CAST({cents} AS HUGEINT) + ({n})) // (2 * ({n}))) AS DOUBLE) / 100"


MONTHLY_REVENUE_BY_CATEGORY_SQL = f"""WITH {STAR_CTES},
sales AS (
    SELECT date_key // 100 AS yyyymm, category, sum(CAST(line_total AS DECIMAL(18,2))) AS total, count(order_id) AS n
    FROM fact_orders JOIN dim_products USING (product_id)
    WHERE date_key IN (SELECT date_key FROM dim_date)
    GROUP BY ALL)
SELECT yyyymm // 100 AS year, yyyymm % 100 AS month, category, CAST(total AS DOUBLE) AS revenue, n AS order_count
FROM sales ORDER BY yyyymm, total DESC NULLS LAST, category NULLS LAST"""


def _spend(fact: str, ctes: str = "") -> str:
    """What each customer spent, and in how many orders."""
    return f"""WITH {ctes}{"," if ctes else ""}
spend AS (
    SELECT customer_id, sum(CAST(line_total AS DECIMAL(18,2))) AS total, count(order_id) AS n
    FROM {fact} GROUP BY customer_id)"""


def _state_sql(spend: str, dim: str) -> str:
    return f"""{spend}
SELECT state, CAST(sum(n) AS BIGINT) AS order_count, CAST(sum(total) AS DOUBLE) AS revenue,
    {_half_up("100 * sum(total)", "count(*)")} AS revenue_per_customer
FROM spend JOIN {dim} USING (customer_id)
GROUP BY state ORDER BY sum(total) DESC NULLS LAST, state NULLS LAST"""


def _top_sql(spend: str, dim: str) -> str:
    return f"""{spend}
SELECT customer_id, first_name, last_name, state, CAST(total AS DOUBLE) AS lifetime_value,
    n AS total_orders, {_half_up("100 * total", "n")} AS avg_order_value
FROM spend JOIN {dim} USING (customer_id)
ORDER BY total DESC NULLS LAST, customer_id LIMIT 20"""


REVENUE_BY_STATE_SQL = _state_sql(_spend("fact_orders", STAR_CTES), "dim_customers")
WAREHOUSE_REVENUE_BY_STATE_SQL = _state_sql(_spend("wh_fact_orders"), "wh_dim_customers")
TOP_CUSTOMERS_BY_LIFETIME_VALUE_SQL = _top_sql(_spend("fact_orders", STAR_CTES), "dim_customers")
WAREHOUSE_TOP_CUSTOMERS_SQL = _top_sql(_spend("wh_fact_orders"), "wh_dim_customers")

IMPUTED_ROWS_SUMMARY_SQL = f"""WITH {STAR_CTES}
SELECT CAST(count(*) AS BIGINT) AS total_rows,
    CAST(count(*) FILTER (WHERE quantity_was_imputed) AS BIGINT) AS imputed_rows,
    CASE WHEN count(*) > 0 THEN {_half_up("100 * 100 * count(*) FILTER (WHERE quantity_was_imputed)", "count(*)")} END AS imputed_pct
FROM fact_orders"""

CUSTOMER_LIFETIME_SUMMARY_SQL = f"""WITH {STAR_CTES}
SELECT customer_id, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
    CAST(sum(CAST(line_total AS DECIMAL(18,2))) AS DOUBLE) AS lifetime_value,
    CAST(strptime(CAST(min(date_key) AS VARCHAR), '%Y%m%d') AS DATE) AS first_order,
    CAST(strptime(CAST(max(date_key) AS VARCHAR), '%Y%m%d') AS DATE) AS last_order,
    CAST(count(*) FILTER (WHERE quantity_was_imputed) AS BIGINT) AS imputed_orders
FROM fact_orders GROUP BY customer_id"""

CATEGORY_STATE_REVENUE_SQL = f"""WITH {STAR_CTES}
SELECT p.category, c.state, CAST(sum(CAST(f.line_total AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
    CAST(count(DISTINCT f.order_id) AS BIGINT) AS order_count,
    CAST(count(DISTINCT f.customer_id) AS BIGINT) AS customers
FROM fact_orders f JOIN dim_products p ON f.product_id = p.product_id
JOIN dim_customers c ON f.customer_id = c.customer_id
GROUP BY p.category, c.state"""

REVENUE_BY_WEEKDAY_SQL = f"""WITH {STAR_CTES}
SELECT d.year, d.quarter, d.day_of_week, CAST(sum(CAST(f.line_total AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
    CAST(count(DISTINCT f.order_id) AS BIGINT) AS order_count, CAST(count(DISTINCT d.date) AS BIGINT) AS days
FROM fact_orders f JOIN dim_date d ON f.date_key = d.date_key
GROUP BY d.year, d.quarter, d.day_of_week"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""WITH {STAR_CTES},
per_product AS (
    SELECT p.category, p.product_id, p.product_name,
        sum(CAST(f.line_total AS DECIMAL(18,2))) AS rev, sum(f.quantity) AS units
    FROM fact_orders f JOIN dim_products p ON f.product_id = p.product_id
    GROUP BY p.category, p.product_id, p.product_name),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY rev DESC NULLS LAST, product_id) AS rank
    FROM per_product)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, product_name, CAST(rev AS DOUBLE) AS revenue,
    CAST(units AS BIGINT) AS units
FROM ranked WHERE rank <= 5"""

SIGNUP_COHORT_REVENUE_SQL = f"""WITH {STAR_CTES}
SELECT CAST(year(c.signup_date) * 100 + month(c.signup_date) AS INTEGER) AS cohort,
    CAST(f.date_key // 100 AS INTEGER) AS order_month,
    CAST(count(DISTINCT f.customer_id) AS BIGINT) AS customers,
    CAST(sum(CAST(f.line_total AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM fact_orders f JOIN dim_customers c ON f.customer_id = c.customer_id
GROUP BY 1, 2"""

IMPUTED_SHARE_BY_CATEGORY_SQL = f"""WITH {STAR_CTES}
SELECT p.category, CAST(count(*) AS BIGINT) AS total_rows,
    CAST(count(*) FILTER (WHERE f.quantity_was_imputed) AS BIGINT) AS imputed_rows,
    {_half_up("100 * 100 * count(*) FILTER (WHERE f.quantity_was_imputed)", "count(*)")} AS imputed_pct
FROM fact_orders f JOIN dim_products p ON f.product_id = p.product_id
GROUP BY p.category"""

PRICE_DRIFT_REPORT_SQL = f"""WITH {STAR_CTES}
SELECT p.category, CAST(count(*) AS BIGINT) AS row_count,
    CAST(count(*) FILTER (WHERE f.unit_price_at_order < p.unit_price) AS BIGINT) AS below_list,
    CAST(count(*) FILTER (WHERE f.unit_price_at_order > p.unit_price) AS BIGINT) AS above_list,
    avg(f.unit_price_at_order / p.unit_price) FILTER (WHERE p.unit_price > 0) AS avg_ratio
FROM fact_orders f JOIN dim_products p ON f.product_id = p.product_id
WHERE f.unit_price_at_order IS NOT NULL AND p.unit_price IS NOT NULL
GROUP BY p.category"""

REVENUE_RECONCILIATION_SQL = f"""WITH {STAR_CTES}
SELECT
    CAST(sum(CAST(line_total AS DECIMAL(18,2))) AS DOUBLE) AS fact_revenue,
    CAST(sum(CAST(line_total AS DECIMAL(18,2))) FILTER (WHERE date_key IN (SELECT date_key FROM dim_date)
        AND product_id IN (SELECT product_id FROM dim_products)) AS DOUBLE) AS category_revenue,
    CAST(sum(CAST(line_total AS DECIMAL(18,2))) FILTER (WHERE customer_id IN (SELECT customer_id FROM dim_customers)) AS DOUBLE) AS state_revenue,
    CAST(count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL)) AS BIGINT) AS unmatched_product_rows,
    CAST(count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)) AS BIGINT) AS unmatched_customer_rows,
    CAST(count(*) FILTER (WHERE line_total IS NULL) AS BIGINT) AS null_total_rows
FROM fact_orders"""

REPEAT_PURCHASE_RATE_SQL = f"""WITH {STAR_CTES},
per_customer AS (SELECT customer_id, count(DISTINCT order_id) AS orders FROM fact_orders GROUP BY customer_id)
SELECT CAST(year(c.signup_date) * 100 + month(c.signup_date) AS INTEGER) AS cohort,
    CAST(count(*) FILTER (WHERE p.orders >= 1) AS BIGINT) AS buyers,
    CAST(count(*) FILTER (WHERE p.orders >= 2) AS BIGINT) AS repeat_buyers,
    {_half_up("100 * 100 * count(*) FILTER (WHERE p.orders >= 2)", "count(*) FILTER (WHERE p.orders >= 1)")} AS repeat_pct
FROM per_customer p JOIN dim_customers c ON p.customer_id = c.customer_id
GROUP BY 1"""

PRODUCT_PRICE_HISTORY_SQL = f"""WITH {STAR_CTES},
history AS (
    SELECT product_id, CAST(count(*) AS BIGINT) AS copies,
        CAST(count(DISTINCT unit_price) AS BIGINT) AS price_versions,
        min(CAST(unit_price AS DOUBLE)) AS lowest_price,
        max(CAST(unit_price AS DOUBLE)) AS highest_price
    FROM raw_products GROUP BY product_id)
SELECT h.*, p.unit_price AS latest_price
FROM history h LEFT JOIN dim_products p ON h.product_id IS NOT DISTINCT FROM p.product_id"""
