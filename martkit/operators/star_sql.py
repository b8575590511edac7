"""Reference SQL (DuckDB dialect) for the cleaned star, over views named after the raw tables.

Used by the tests as an independent statement of what cleaning returns. Each constant is a
complete query; ``STAR_CTES`` is the shared WITH-list that defines the star tables.
"""

# A text parses only when it matches a layout in full; the regular expressions make DuckDB's
# lenient strptime as strict as Spark's parser.
PARSE_DATE_SQL = """COALESCE(
    CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END,
    CASE WHEN regexp_full_match({c}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN CAST(try_strptime({c}, '%d-%m-%Y') AS DATE) END)"""

STAR_CTES = f"""
cust_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC NULLS LAST,
        source_file ASC NULLS LAST, first_name ASC NULLS LAST, last_name ASC NULLS LAST,
        email ASC NULLS LAST, state ASC NULLS LAST, signup_date ASC NULLS LAST) AS rn
    FROM raw_customers),
dim_customers AS (
    SELECT customer_id, first_name, last_name, email, state,
        {PARSE_DATE_SQL.format(c="signup_date")} AS signup_date,
        email IS NOT NULL AS has_valid_email
    FROM cust_ranked WHERE rn = 1),
prod_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY landed_at DESC NULLS LAST,
        source_file ASC NULLS LAST, product_name ASC NULLS LAST, category ASC NULLS LAST,
        unit_price ASC NULLS LAST) AS rn
    FROM raw_products),
dim_products AS (
    SELECT product_id, product_name, category, CAST(unit_price AS DOUBLE) AS unit_price
    FROM prod_ranked WHERE rn = 1),
orders_parsed AS (
    SELECT *, {PARSE_DATE_SQL.format(c="order_date")} AS parsed_date FROM raw_orders),
orders_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY parsed_date IS NULL,
        landed_at DESC NULLS LAST, source_file ASC NULLS LAST, customer_id ASC NULLS LAST,
        product_id ASC NULLS LAST, quantity ASC NULLS LAST, order_date ASC NULLS LAST,
        unit_price_at_order ASC NULLS LAST) AS rn
    FROM orders_parsed),
orders_typed AS (
    SELECT order_id, customer_id, product_id,
        CAST(COALESCE(CAST(quantity AS INTEGER), 1) AS INTEGER) AS quantity,
        parsed_date AS order_date,
        CAST(unit_price_at_order AS DOUBLE) AS unit_price_at_order,
        CAST(COALESCE(CAST(quantity AS INTEGER), 1) AS INTEGER) * CAST(unit_price_at_order AS DOUBLE) AS line_total,
        quantity IS NULL AS quantity_was_imputed
    FROM orders_ranked WHERE rn = 1),
clean_orders AS (SELECT * FROM orders_typed WHERE order_date IS NOT NULL),
dim_date AS (
    SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS date,
        CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
        CAST(day(d) AS INTEGER) AS day, CAST(quarter(d) AS INTEGER) AS quarter,
        dayname(d) AS day_of_week
    FROM (SELECT DISTINCT order_date AS d FROM clean_orders)),
fact_orders AS (
    SELECT order_id, customer_id, product_id,
        CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS INTEGER) AS date_key,
        quantity, unit_price_at_order, line_total, quantity_was_imputed
    FROM clean_orders)
"""

DIM_CUSTOMERS_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_products"
CLEAN_ORDERS_SQL = f"WITH {STAR_CTES} SELECT * FROM clean_orders"
DIM_DATE_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_date"
FACT_ORDERS_SQL = f"WITH {STAR_CTES} SELECT * FROM fact_orders"

DROPPED_ORDERS_SQL = f"""WITH {STAR_CTES}
SELECT r.order_id, r.order_date AS raw_order_date, c.copies
FROM orders_ranked r
JOIN (SELECT order_id, count(*) AS copies FROM raw_orders GROUP BY order_id) c
  ON r.order_id IS NOT DISTINCT FROM c.order_id
WHERE r.rn = 1 AND r.parsed_date IS NULL"""

PARSE_MIXED_DATES_SQL = f"""
SELECT raw_text, {PARSE_DATE_SQL.format(c="raw_text")} AS parsed
FROM (SELECT order_date AS raw_text FROM raw_orders UNION SELECT signup_date FROM raw_customers)
WHERE raw_text IS NOT NULL"""

MODAL_QUANTITY_IMPUTATION_SQL = f"""WITH {STAR_CTES},
freq AS (SELECT product_id, quantity, count(*) AS n FROM clean_orders
         WHERE NOT quantity_was_imputed GROUP BY product_id, quantity),
modal AS (SELECT product_id, quantity AS modal_quantity FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY n DESC, quantity) AS r FROM freq) WHERE r = 1)
SELECT o.order_id, o.product_id,
    CAST(CASE WHEN o.quantity_was_imputed THEN COALESCE(m.modal_quantity, 1) ELSE o.quantity END AS INTEGER) AS quantity,
    o.quantity_was_imputed,
    CASE WHEN o.quantity_was_imputed THEN COALESCE(m.modal_quantity, 1) * o.unit_price_at_order ELSE o.line_total END AS line_total
FROM clean_orders o LEFT JOIN modal m ON o.product_id = m.product_id"""
