"""Reference SQL (DuckDB dialect) for the buying and history reports, over views named after the
raw tables."""

from martkit.operators.star_sql import PARSE_DATE_SQL, STAR_CTES

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH {STAR_CTES},
b AS (SELECT DISTINCT customer_id, product_id FROM fact_orders),
n AS (SELECT count(DISTINCT customer_id) AS n FROM fact_orders),
p AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY product_id),
common AS (SELECT b.* FROM b JOIN p USING (product_id), n WHERE 100 * p.buyers >= n.n),
pairs AS (
    SELECT x.product_id AS a, y.product_id AS b, count(*) AS shared
    FROM common x JOIN common y ON x.customer_id = y.customer_id AND x.product_id < y.product_id
    GROUP BY ALL)
SELECT a, b, shared, pa.buyers, pb.buyers, shared * n.n / (CAST(pa.buyers AS DOUBLE) * pb.buyers)
FROM pairs JOIN p pa ON a = pa.product_id JOIN p pb ON b = pb.product_id, n WHERE 100 * shared >= n.n"""

CUSTOMER_VALUE_SCORES_SQL = f"""WITH {STAR_CTES},
c AS (
    SELECT customer_id, max(CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE)) AS last_order,
        count(*) AS orders, sum(CAST(line_total AS DECIMAL(18,2))) AS revenue
    FROM fact_orders GROUP BY customer_id),
worse AS (
    SELECT *, count(*) OVER () AS n,
        rank() OVER (ORDER BY last_order) - 1 AS r,
        rank() OVER (ORDER BY orders) - 1 AS f,
        rank() OVER (ORDER BY revenue NULLS FIRST) - 1 AS m
    FROM c)
SELECT customer_id, CAST((SELECT max(last_order) FROM c) - last_order AS INTEGER), orders, CAST(revenue AS DOUBLE),
    CAST(1 + 5 * r // n AS INTEGER), CAST(1 + 5 * f // n AS INTEGER), CAST(1 + 5 * m // n AS INTEGER)
FROM worse"""

DASHBOARD_SALES_CUBE_SQL = f"""WITH {STAR_CTES},
j AS (
    SELECT date_key // 100 AS order_month, category, state, order_id, customer_id, line_total
    FROM fact_orders JOIN dim_products USING (product_id) JOIN dim_customers USING (customer_id))
SELECT CASE WHEN grouping(order_month, category, state) = 7 THEN 'total' ELSE concat_ws(',',
        CASE WHEN grouping(order_month) = 0 THEN 'order_month' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
        CASE WHEN grouping(state) = 0 THEN 'state' END) END AS level,
    order_month, category, state, count(DISTINCT order_id), count(DISTINCT customer_id),
    CAST(sum(CAST(line_total AS DECIMAL(18,2))) AS DOUBLE)
FROM j GROUP BY CUBE (order_month, category, state) HAVING count(*) > 0"""

REVENUE_BY_CATEGORY_AND_COHORT_SHARE_SQL = f"""WITH {STAR_CTES},
c AS (
    SELECT category, year(signup_date) AS signup_year, CAST(sum(CAST(line_total AS DECIMAL(18,2))) AS DOUBLE) AS revenue
    FROM fact_orders JOIN dim_products USING (product_id) JOIN dim_customers USING (customer_id) GROUP BY ALL)
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY category), 0) FROM c"""

REPEAT_WITHIN_90_DAYS_SQL = f"""WITH {STAR_CTES},
o AS (
    SELECT customer_id, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d,
        row_number() OVER (PARTITION BY customer_id ORDER BY date_key) AS k
    FROM fact_orders),
b AS (SELECT customer_id, coalesce(max(d) FILTER (k = 2) - max(d) FILTER (k = 1) <= 90, false) AS again FROM o GROUP BY customer_id)
SELECT year(signup_date) * 100 + month(signup_date), count(*), count(*) FILTER (again), count(*) FILTER (again) / count(*)
FROM b JOIN dim_customers USING (customer_id) GROUP BY 1"""

CUSTOMER_HISTORY_SQL = f"""WITH copies AS (
    SELECT customer_id, first_name, last_name, email, state, {PARSE_DATE_SQL.format(c="signup_date")} AS signup_date, landed_at
    FROM raw_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id, landed_at ORDER BY source_file NULLS LAST, first_name NULLS LAST,
        last_name NULLS LAST, email NULLS LAST, state NULLS LAST, raw_customers.signup_date NULLS LAST) = 1),
marked AS (
    SELECT *, row_number() OVER w = 1 OR first_name IS DISTINCT FROM lag(first_name) OVER w
        OR last_name IS DISTINCT FROM lag(last_name) OVER w OR email IS DISTINCT FROM lag(email) OVER w
        OR state IS DISTINCT FROM lag(state) OVER w OR signup_date IS DISTINCT FROM lag(signup_date) OVER w AS opens
    FROM copies WINDOW w AS (PARTITION BY customer_id ORDER BY landed_at))
SELECT customer_id, CAST(row_number() OVER w AS INTEGER), first_name, last_name, email, state, signup_date, email IS NOT NULL,
    landed_at, lead(landed_at) OVER w, lead(landed_at) OVER w IS NULL
FROM marked WHERE opens WINDOW w AS (PARTITION BY customer_id ORDER BY landed_at)"""


def _as_of(name: str, key: str, columns: str) -> str:
    """The record of each order's customer or product: landed by the end of the day first, then the
    latest of those, or the earliest of the others."""
    return f"""{name} AS (
    SELECT o.order_id, {columns}, r.landed_at IS NULL OR r.landed_at >= o.order_date + INTERVAL 1 DAY AS late
    FROM clean_orders o LEFT JOIN raw_{name} r USING ({key})
    QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY r.landed_at >= o.order_date + INTERVAL 1 DAY,
        CASE WHEN r.landed_at < o.order_date + INTERVAL 1 DAY THEN -epoch_us(r.landed_at) ELSE epoch_us(r.landed_at) END,
        r.source_file NULLS LAST, {"first_name NULLS LAST, last_name NULLS LAST, email NULLS LAST, state NULLS LAST"
        if name == "customers" else "product_name NULLS LAST, category NULLS LAST, unit_price NULLS LAST"}) = 1)"""


ORDERS_AS_OF_ORDER_DATE_SQL = f"""WITH {STAR_CTES},
{_as_of("customers", "customer_id", "r.state")},
{_as_of("products", "product_id", "r.category, r.unit_price")}
SELECT o.order_id, o.order_date, o.customer_id, o.product_id, c.state, p.category, CAST(p.unit_price AS DOUBLE), o.line_total, c.late, p.late
FROM clean_orders o JOIN customers c USING (order_id) JOIN products p USING (order_id)"""
