"""Reference SQL (DuckDB dialect) of restated revenue and price changes, over views named after the
tables. Restatements are stated the long way: the facts are built again for every month."""

from martkit.operators.star_sql import PARSE_DATE_SQL, STAR_CTES

REVENUE_RESTATEMENTS_SQL = f"""WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(landed_at)), date_trunc('month', max(landed_at)), INTERVAL 1 MONTH)) AS m
    FROM raw_orders),
parsed AS (SELECT *, {PARSE_DATE_SQL.format(c="order_date")} AS parsed_date FROM raw_orders),
known AS (
    SELECT m, parsed_date, coalesce(CAST(quantity AS INTEGER), 1) * CAST(unit_price_at_order AS DOUBLE) AS total
    FROM months JOIN parsed ON landed_at < m + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY m, order_id ORDER BY parsed_date IS NULL, landed_at DESC NULLS LAST,
        source_file NULLS LAST, customer_id NULLS LAST, product_id NULLS LAST, quantity NULLS LAST, order_date NULLS LAST,
        unit_price_at_order NULLS LAST) = 1),
cells AS (
    SELECT m, year(parsed_date) * 100 + month(parsed_date) AS order_month, count(*) AS n, sum(CAST(total AS DECIMAL(18,2))) AS revenue
    FROM known WHERE parsed_date IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT months.m, f.order_month, coalesce(n, 0) AS n, coalesce(revenue, 0) AS revenue
    FROM months JOIN (SELECT order_month, min(m) AS first FROM cells GROUP BY 1) f ON months.m >= f.first
    LEFT JOIN cells ON cells.m = months.m AND cells.order_month = f.order_month)
SELECT year(m) * 100 + month(m), order_month, n, CAST(revenue AS DOUBLE),
    CAST(revenue - coalesce(lag(revenue) OVER (PARTITION BY order_month ORDER BY m), 0) AS DOUBLE)
FROM grid"""

PRICE_CHANGE_EFFECT_SQL = f"""WITH {STAR_CTES},
copies AS (
    SELECT * FROM raw_products
    QUALIFY row_number() OVER (PARTITION BY product_id, landed_at ORDER BY source_file NULLS LAST, product_name NULLS LAST,
        category NULLS LAST, unit_price NULLS LAST) = 1),
prices AS (
    SELECT product_id, landed_at, CAST(unit_price AS DOUBLE) AS new_price,
        lag(CAST(unit_price AS DOUBLE)) OVER (PARTITION BY product_id ORDER BY landed_at) AS old_price
    FROM copies WHERE unit_price IS NOT NULL),
changes AS (SELECT *, CAST(landed_at AS DATE) AS c FROM prices WHERE old_price <> new_price),
ends AS (SELECT min(order_date) AS first, max(order_date) AS last FROM clean_orders)
SELECT p.product_id, p.landed_at, p.old_price, p.new_price,
    count(o.order_id) FILTER (o.order_date < c), coalesce(sum(o.quantity) FILTER (o.order_date < c), 0),
    count(o.order_id) FILTER (o.order_date >= c), coalesce(sum(o.quantity) FILTER (o.order_date >= c), 0),
    coalesce(c - 28 >= any_value(ends.first) AND c + 27 <= any_value(ends.last), false)
FROM changes p CROSS JOIN ends
LEFT JOIN clean_orders o ON o.product_id = p.product_id AND o.order_date BETWEEN c - 28 AND c + 27
GROUP BY p.product_id, p.landed_at, p.old_price, p.new_price, c"""
