"""Independent DuckDB statements of what the order reports return.

Each constant is one SQL query over the raw tables (``shoppers``,
``products``, ``order_headers``, ``order_lines``) registered as views. The
cleaning rules are restated as common table expressions, so each statement
checks the whole chain from raw rows to report. Money is summed as exact
decimals and rounded half away from zero, as the Spark jobs do.
"""

# Cleaned customers, products, orders and lines, restated in SQL.
CLEAN_ORDER_TABLES_CTE = r"""
WITH c_customers AS (
  SELECT k AS customer_id, customer_name, coalesce(email, 'unknown@example.com') AS email,
         registration_date, customer_type, city, state
  FROM (SELECT *, regexp_replace(customer_id, '^\s+|\s+$', '', 'g') AS k,
               row_number() OVER (PARTITION BY regexp_replace(customer_id, '^\s+|\s+$', '', 'g')
                                  ORDER BY file_row) AS rn
        FROM shoppers) WHERE rn = 1
),
c_products AS (
  SELECT k AS product_id,
         array_to_string(list_transform(
           regexp_extract_all(regexp_replace(product_name, '^\s+|\s+$', '', 'g'), '(\p{L}+|[^\p{L}]+)'),
           lambda r: upper(r[1]) || lower(r[2:])), '') AS product_name,
         category, subcategory, brand, cost_price, list_price, stock_qty
  FROM (SELECT *, regexp_replace(product_id, '^\s+|\s+$', '', 'g') AS k,
               row_number() OVER (PARTITION BY regexp_replace(product_id, '^\s+|\s+$', '', 'g')
                                  ORDER BY file_row) AS rn
        FROM products) WHERE rn = 1
),
c_orders AS (
  SELECT k AS order_id, coalesce(customer_id, 'GUEST') AS customer_id,
         coalesce(try_strptime(order_date, '%Y-%m-%d %H:%M:%S'), try_strptime(order_date, '%Y-%m-%d'),
                  try_strptime(order_date, '%m/%d/%Y %H:%M'), TIMESTAMP '1970-01-01 00:00:00') AS order_date,
         upper(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status, region_code
  FROM (SELECT *, regexp_replace(order_id, '^\s+|\s+$', '', 'g') AS k,
               row_number() OVER (PARTITION BY regexp_replace(order_id, '^\s+|\s+$', '', 'g')
                                  ORDER BY file_row) AS rn
        FROM order_headers) WHERE rn = 1
),
c_lines AS (
  SELECT k AS item_id, order_id, product_id, quantity, unit_price, discount_percent,
         CAST(quantity AS DECIMAL(18,0)) * CAST(unit_price AS DECIMAL(18,4))
           * (100 - CAST(discount_percent AS DECIMAL(18,4))) AS rev100
  FROM (SELECT *, regexp_replace(item_id, '^\s+|\s+$', '', 'g') AS k,
               row_number() OVER (PARTITION BY regexp_replace(item_id, '^\s+|\s+$', '', 'g')
                                  ORDER BY file_row) AS rn
        FROM order_lines) d
  WHERE rn = 1 AND order_id IN (SELECT order_id FROM c_orders)
)
"""


def _with(body: str) -> str:
    return CLEAN_ORDER_TABLES_CTE + body


CLEAN_SHOPPERS_SQL = _with("SELECT * FROM c_customers")
CLEAN_PRODUCTS_SQL = _with("SELECT * FROM c_products")
CLEAN_ORDER_HEADERS_SQL = _with("SELECT * FROM c_orders")
CLEAN_ORDER_LINES_SQL = _with(
    "SELECT item_id, order_id, product_id, quantity, unit_price, discount_percent FROM c_lines")

REVENUE_BY_CATEGORY_SQL = _with("""
SELECT p.category, CAST(round(sum(l.rev100) * 0.01, 2) AS DOUBLE) AS total_revenue
FROM c_lines l JOIN c_products p USING (product_id)
GROUP BY p.category ORDER BY total_revenue DESC
""")

TOP_CUSTOMERS_SQL = _with("""
SELECT * FROM (
  SELECT c.customer_id, c.customer_name, c.customer_type,
         CAST(round(sum(l.rev100) * 0.01, 2) AS DOUBLE) AS total_spend
  FROM c_lines l JOIN c_orders o USING (order_id) JOIN c_customers c ON c.customer_id = o.customer_id
  GROUP BY c.customer_id, c.customer_name, c.customer_type)
WHERE total_spend IS NOT NULL
ORDER BY total_spend DESC, customer_id LIMIT 10
""")

RECENT_MONTHLY_ORDERS_SQL = _with("""
SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS total_orders
FROM c_orders WHERE order_date >= TIMESTAMP '2025-01-01 00:00:00'
GROUP BY 1 ORDER BY 1 DESC
""")

NEVER_DELIVERED_CUSTOMERS_SQL = _with("""
SELECT c.customer_id, c.customer_name FROM c_customers c
WHERE c.customer_id IN (SELECT customer_id FROM c_orders)
  AND c.customer_id NOT IN (SELECT customer_id FROM c_orders WHERE status = 'DELIVERED')
""")

NET_RETURNED_PRODUCTS_SQL = _with("""
SELECT * FROM (
  SELECT p.product_id, p.product_name,
         CAST(coalesce(sum(CASE WHEN l.quantity > 0 THEN l.quantity END), 0) AS BIGINT) AS purchased_units,
         CAST(coalesce(sum(CASE WHEN l.quantity < 0 THEN -l.quantity END), 0) AS BIGINT) AS returned_units
  FROM c_lines l JOIN c_products p USING (product_id) GROUP BY p.product_id, p.product_name)
WHERE returned_units > purchased_units
""")

RETURN_RATE_BY_CATEGORY_SQL = _with("""
SELECT category, purchased_units, returned_units,
       CASE WHEN purchased_units = 0 THEN NULL
            ELSE round(returned_units / purchased_units, 4) END AS return_rate
FROM (
  SELECT p.category,
         CAST(coalesce(sum(CASE WHEN l.quantity > 0 THEN l.quantity END), 0) AS BIGINT) AS purchased_units,
         CAST(coalesce(sum(CASE WHEN l.quantity < 0 THEN -l.quantity END), 0) AS BIGINT) AS returned_units
  FROM c_lines l JOIN c_products p USING (product_id) GROUP BY p.category)
ORDER BY return_rate DESC NULLS LAST
""")

YEAR_OVER_YEAR_REVENUE_SQL = _with("""
, monthly AS (
  SELECT CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
         sum(l.rev100) * 0.01 AS rev
  FROM c_lines l JOIN c_orders o USING (order_id) GROUP BY 1, 2)
SELECT m.year, m.month, CAST(round(m.rev, 2) AS DOUBLE) AS revenue,
       CAST(round(p.rev, 2) AS DOUBLE) AS prev_year_revenue,
       CASE WHEN p.rev IS NULL OR p.rev = 0 THEN NULL
            ELSE round((CAST(m.rev AS DOUBLE) - CAST(p.rev AS DOUBLE)) / CAST(p.rev AS DOUBLE) * 100, 2) END
         AS growth_pct
FROM monthly m LEFT JOIN monthly p ON p.year = m.year - 1 AND p.month = m.month
ORDER BY 1, 2
""")

CATEGORY_SHIFT_SQL = _with("""
SELECT customer_id, first_category, latest_category,
       CASE WHEN first_category = latest_category THEN 'No' ELSE 'Yes' END AS changed
FROM (
  SELECT o.customer_id,
         arg_min(p.category, (o.order_date, l.item_id)) AS first_category,
         arg_max(p.category, (o.order_date, l.item_id)) AS latest_category
  FROM c_lines l JOIN c_orders o USING (order_id) JOIN c_products p USING (product_id)
  GROUP BY o.customer_id)
""")

REVENUE_PARETO_SQL = _with("""
, per AS (
  SELECT o.customer_id, sum(l.rev100) * 0.01 AS rev
  FROM c_lines l JOIN c_orders o USING (order_id) GROUP BY o.customer_id HAVING sum(l.rev100) IS NOT NULL)
SELECT customer_id, CAST(round(rev, 2) AS DOUBLE) AS revenue,
       CAST(round(cum, 2) AS DOUBLE) AS cumulative_revenue,
       round(CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) * 100, 2) AS cumulative_pct
FROM (SELECT customer_id, rev, sum(rev) OVER (ORDER BY rev DESC) AS cum, sum(rev) OVER () AS total FROM per)
ORDER BY rev DESC, customer_id
""")

COHORT_RETENTION_SQL = _with("""
, active AS (
  SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) AS m,
         strftime(order_date, '%Y-%m') AS ym FROM c_orders),
first AS (SELECT customer_id, min(m) AS cm, arg_min(ym, m) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY cohort_month)
SELECT f.cohort_month, CAST(a.m - f.cm AS INTEGER) AS month_offset, s.cohort_size,
       count(DISTINCT a.customer_id) AS active_customers,
       round(count(DISTINCT a.customer_id) / s.cohort_size * 100, 2) AS retention_pct
FROM active a JOIN first f USING (customer_id) JOIN sizes s USING (cohort_month)
WHERE a.m - f.cm BETWEEN 0 AND 3
GROUP BY f.cohort_month, a.m - f.cm, s.cohort_size ORDER BY 1, 2
""")

BOUGHT_TOGETHER_SQL = _with("""
, ml AS (SELECT l.order_id, l.product_id, p.product_name FROM c_lines l JOIN c_products p USING (product_id))
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS times_bought_together
FROM ml a JOIN ml b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 ORDER BY times_bought_together DESC, product_a, product_b LIMIT 10
""")

RUNNING_REVENUE_BY_REGION_SQL = _with("""
, daily AS (
  SELECT o.region_code, CAST(o.order_date AS DATE) AS order_day, sum(l.rev100) * 0.01 AS rev
  FROM c_lines l JOIN c_orders o USING (order_id) GROUP BY 1, 2)
SELECT region_code, order_day, CAST(round(rev, 2) AS DOUBLE) AS daily_revenue,
       CAST(round(sum(rev) OVER (PARTITION BY region_code ORDER BY order_day), 2) AS DOUBLE) AS running_revenue
FROM daily ORDER BY 1, 2
""")

RANK_PRODUCTS_IN_CATEGORY_SQL = _with("""
, per AS (
  SELECT p.category, p.product_id, p.product_name, sum(l.rev100) * 0.01 AS rev
  FROM c_lines l JOIN c_products p USING (product_id) GROUP BY 1, 2, 3)
SELECT category, product_id, product_name, CAST(round(rev, 2) AS DOUBLE) AS revenue,
       CAST(dense_rank() OVER (PARTITION BY category ORDER BY rev DESC NULLS LAST) AS INTEGER) AS category_rank
FROM per
""")

ORDER_GAPS_RISK_SQL = _with("""
, g AS (
  SELECT customer_id, order_id, order_date,
         lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS prev_order_date
  FROM c_orders),
g2 AS (
  SELECT *, CAST(coalesce(floor((epoch_us(order_date) - epoch_us(prev_order_date)) / 86400000000), 0) AS BIGINT)
              AS gap_days FROM g)
SELECT customer_id, order_id, order_date, prev_order_date, gap_days,
       avg(gap_days) OVER (PARTITION BY customer_id) AS avg_gap_days,
       CASE WHEN avg(gap_days) OVER (PARTITION BY customer_id) > 30 THEN 'At Risk' ELSE 'Active' END AS risk_status
FROM g2
""")

SPEND_SEGMENTS_SQL = _with("""
, monthly AS (
  SELECT o.customer_id, strftime(o.order_date, '%Y-%m') AS order_month, sum(l.rev100) * 0.01 AS spend
  FROM c_lines l JOIN c_orders o USING (order_id) GROUP BY 1, 2)
SELECT order_month,
       CASE WHEN spend > 10000 THEN 'High' WHEN spend >= 5000 AND spend <= 10000 THEN 'Medium' ELSE 'Low' END
         AS spend_tier,
       count(*) AS customers
FROM monthly GROUP BY 1, 2 ORDER BY 1, 2
""")

VALUE_QUARTILES_SQL = _with("""
, per AS (
  SELECT o.customer_id, sum(l.rev100) * 0.01 AS rev FROM c_lines l JOIN c_orders o USING (order_id)
  GROUP BY o.customer_id)
SELECT customer_id, CAST(round(rev, 2) AS DOUBLE) AS lifetime_value, CAST(q AS INTEGER) AS quartile,
       ['Platinum', 'Gold', 'Silver', 'Bronze'][q] AS tier
FROM (SELECT *, ntile(4) OVER (ORDER BY rev DESC NULLS LAST, customer_id) AS q FROM per)
""")

PERIOD_KPIS_SQL = _with("""
, per_order AS (
  SELECT o.order_id, o.customer_id, o.order_date, sum(l.rev100) * 0.01 AS rev
  FROM c_orders o JOIN c_lines l USING (order_id)
  WHERE o.order_date >= TIMESTAMP '2024-07-04 00:00:00' AND o.order_date < TIMESTAMP '2025-07-01 00:00:00'
  GROUP BY 1, 2, 3),
tagged AS (
  SELECT *, order_date >= TIMESTAMP '2025-01-01 00:00:00' AS cur FROM per_order),
agg AS (
  SELECT CAST(count(DISTINCT CASE WHEN cur THEN order_id END) AS DOUBLE) AS o_c,
         CAST(count(DISTINCT CASE WHEN NOT cur THEN order_id END) AS DOUBLE) AS o_p,
         coalesce(CAST(round(sum(CASE WHEN cur THEN rev END), 2) AS DOUBLE), 0.0) AS r_c,
         coalesce(CAST(round(sum(CASE WHEN NOT cur THEN rev END), 2) AS DOUBLE), 0.0) AS r_p,
         CAST(count(DISTINCT CASE WHEN cur THEN customer_id END) AS DOUBLE) AS u_c,
         CAST(count(DISTINCT CASE WHEN NOT cur THEN customer_id END) AS DOUBLE) AS u_p
  FROM tagged),
rows AS (
  SELECT 'Orders' AS metric, o_c AS current, o_p AS previous FROM agg
  UNION ALL SELECT 'Revenue', r_c, r_p FROM agg
  UNION ALL SELECT 'Unique Customers', u_c, u_p FROM agg)
SELECT metric, current, previous,
       CASE WHEN previous > 0 THEN round((current - previous) / previous * 100, 2) ELSE 0.0 END AS change_pct
FROM rows
""")

TOP_PRODUCTS_IN_PERIOD_SQL = _with("""
SELECT p.product_id, p.product_name, CAST(sum(l.quantity) AS BIGINT) AS volume
FROM c_lines l JOIN c_orders o USING (order_id) JOIN c_products p USING (product_id)
WHERE o.order_date >= TIMESTAMP '2025-01-01 00:00:00' AND o.order_date < TIMESTAMP '2025-07-01 00:00:00'
GROUP BY 1, 2 ORDER BY volume DESC, product_id LIMIT 3
""")

PRODUCT_PRICE_TIERS_SQL = _with("""
SELECT product_id, product_name, list_price,
       CASE WHEN list_price < 1000 THEN 'Budget' WHEN list_price <= 3000 THEN 'Mid-Range'
            WHEN list_price IS NOT NULL THEN 'Premium' END AS price_tier
FROM c_products
""")

DELIVERED_ORDER_STATS_SQL = _with("""
, per AS (
  SELECT o.order_id, sum(l.rev100) * 0.01 AS v FROM c_orders o JOIN c_lines l USING (order_id)
  WHERE o.status = 'DELIVERED' GROUP BY o.order_id)
SELECT count(*) AS orders, CAST(round(sum(v), 2) AS DOUBLE) AS total_value,
       CAST(round(avg(v), 2) AS DOUBLE) AS mean_value, CAST(min(v) AS DOUBLE) AS min_value,
       CAST(max(v) AS DOUBLE) AS max_value
FROM per
""")

ORDER_STATUS_PIVOT_SQL = _with("""
SELECT count(*) FILTER (WHERE status = 'DELIVERED') AS delivered,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'DELIVERED') AS not_delivered
FROM c_orders
""")

CATEGORY_PRICE_STATS_SQL = _with("""
SELECT category, count(*) AS products, round(avg(list_price), 2) AS mean_price,
       min(list_price) AS min_price, max(list_price) AS max_price
FROM c_products GROUP BY category
""")

CATEGORIES_ABOVE_PRICE_SQL = _with("""
SELECT category, round(avg(list_price), 2) AS mean_price FROM c_products
GROUP BY category HAVING avg(list_price) > 2000
""")

ORDERS_WITH_CUSTOMERS_SQL = _with("""
SELECT o.order_id, o.order_date, o.status, o.customer_id, c.customer_name, c.customer_type
FROM c_orders o JOIN c_customers c USING (customer_id)
""")

CUSTOMERS_WITH_ORDERS_SQL = _with("""
SELECT c.customer_id, c.customer_name, o.order_id, o.order_date, o.status
FROM c_customers c LEFT JOIN c_orders o USING (customer_id)
""")

ORDER_LINE_DETAIL_SQL = _with("""
SELECT l.item_id, l.order_id, o.order_date, o.status, o.customer_id, l.product_id, p.product_name, p.category,
       l.quantity, l.unit_price, l.discount_percent, CAST(l.rev100 * 0.01 AS DOUBLE) AS line_revenue
FROM c_lines l JOIN c_orders o USING (order_id) JOIN c_products p USING (product_id)
""")

RECONCILE_ORDERS_CUSTOMERS_SQL = _with("""
SELECT customer_id, NULL::VARCHAR AS order_id, 'customer_only' AS side FROM c_customers
WHERE customer_id NOT IN (SELECT customer_id FROM c_orders)
UNION ALL
SELECT customer_id, order_id, 'order_only' FROM c_orders
WHERE customer_id NOT IN (SELECT customer_id FROM c_customers)
""")

ADJUST_STOCK_SQL = _with("""
SELECT p.product_id, p.stock_qty, CAST(coalesce(u.units, 0) AS BIGINT) AS units_ordered,
       CAST(p.stock_qty - coalesce(u.units, 0) AS BIGINT) AS new_stock_qty
FROM c_products p LEFT JOIN (SELECT product_id, sum(quantity) AS units FROM c_lines GROUP BY 1) u USING (product_id)
""")

CASCADE_DELETE_ORDERS_SQL = _with("""
SELECT item_id, order_id, product_id, quantity, unit_price, discount_percent FROM c_lines
WHERE order_id NOT IN (SELECT order_id FROM c_orders WHERE status = 'CANCELLED')
""")

ORDER_LINES_BY_MONTH_EXPORT_SQL = _with("""
SELECT l.item_id, l.order_id, l.product_id, l.quantity, l.unit_price, l.discount_percent,
       CAST(l.rev100 * 0.01 AS DOUBLE) AS line_revenue, strftime(o.order_date, '%Y-%m') AS order_month
FROM c_lines l JOIN c_orders o USING (order_id)
""")

ORDER_QUALITY_REPORT_SQL = r"""
SELECT 'customers' AS dataset, 'duplicate_customer' AS issue,
       count(*) - count(DISTINCT regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) AS rows_affected FROM shoppers
UNION ALL SELECT 'customers', 'email_missing_at', count(*) FILTER (WHERE email IS NOT NULL AND NOT contains(email, '@'))
FROM shoppers
UNION ALL SELECT 'customers', 'null_email', count(*) FILTER (WHERE email IS NULL) FROM shoppers
UNION ALL SELECT 'products', 'messy_name', count(*) FILTER (WHERE product_name IS DISTINCT FROM array_to_string(
  list_transform(regexp_extract_all(regexp_replace(product_name, '^\s+|\s+$', '', 'g'), '(\p{L}+|[^\p{L}]+)'),
                 lambda r: upper(r[1]) || lower(r[2:])), '')) FROM products
UNION ALL SELECT 'orders', 'invalid_date', count(*) FILTER (WHERE coalesce(
  try_strptime(order_date, '%Y-%m-%d %H:%M:%S'), try_strptime(order_date, '%Y-%m-%d'),
  try_strptime(order_date, '%m/%d/%Y %H:%M')) IS NULL) FROM order_headers
UNION ALL SELECT 'orders', 'other_date_format', count(*) FILTER (WHERE
  try_strptime(order_date, '%Y-%m-%d %H:%M:%S') IS NULL AND try_strptime(order_date, '%Y-%m-%d') IS NULL
  AND try_strptime(order_date, '%m/%d/%Y %H:%M') IS NOT NULL) FROM order_headers
UNION ALL SELECT 'orders', 'null_customer', count(*) FILTER (WHERE customer_id IS NULL) FROM order_headers
UNION ALL SELECT 'order_items', 'negative_quantity', count(*) FILTER (WHERE quantity < 0) FROM order_lines
UNION ALL SELECT 'order_items', 'orphan_item', count(*) FROM order_lines
  WHERE order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
"""

ORDER_DUPLICATE_KEYS_SQL = """
SELECT 'customers' AS table_name, customer_id AS key_value, count(*) AS count FROM shoppers
WHERE customer_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'products', product_id, count(*) FROM products WHERE product_id IS NOT NULL
GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'orders', order_id, count(*) FROM order_headers WHERE order_id IS NOT NULL
GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'order_items', item_id, count(*) FROM order_lines WHERE item_id IS NOT NULL
GROUP BY 2 HAVING count(*) > 1
"""

ORDER_DUPLICATE_SUMMARY_SQL = r"""
SELECT table_name, rows_before, rows_after, rows_before - rows_after AS removed FROM (
  SELECT 'customers' AS table_name, count(*) AS rows_before,
         count(DISTINCT coalesce(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), chr(0))) AS rows_after FROM shoppers
  UNION ALL SELECT 'products', count(*),
         count(DISTINCT coalesce(regexp_replace(product_id, '^\s+|\s+$', '', 'g'), chr(0))) FROM products
  UNION ALL SELECT 'orders', count(*),
         count(DISTINCT coalesce(regexp_replace(order_id, '^\s+|\s+$', '', 'g'), chr(0))) FROM order_headers
  UNION ALL SELECT 'order_items', count(*),
         count(DISTINCT coalesce(regexp_replace(item_id, '^\s+|\s+$', '', 'g'), chr(0))) FROM order_lines)
"""

ORDER_LINE_SUMMARY_STATS_SQL = """
SELECT 'quantity' AS column_name, count(quantity) AS count, avg(quantity) AS mean, stddev_samp(quantity) AS std,
       CAST(min(quantity) AS DOUBLE) AS min, quantile_cont(quantity, 0.25) AS p25,
       quantile_cont(quantity, 0.5) AS p50, quantile_cont(quantity, 0.75) AS p75,
       CAST(max(quantity) AS DOUBLE) AS max FROM order_lines
UNION ALL
SELECT 'unit_price', count(unit_price), avg(unit_price), stddev_samp(unit_price), min(unit_price),
       quantile_cont(unit_price, 0.25), quantile_cont(unit_price, 0.5), quantile_cont(unit_price, 0.75),
       max(unit_price) FROM order_lines
UNION ALL
SELECT 'discount_percent', count(discount_percent), avg(discount_percent), stddev_samp(discount_percent),
       min(discount_percent), quantile_cont(discount_percent, 0.25), quantile_cont(discount_percent, 0.5),
       quantile_cont(discount_percent, 0.75), max(discount_percent) FROM order_lines
"""

ORDER_MISSING_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS total_rows, "
    f"count(*) FILTER (WHERE {col} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE {col} IS NULL{empty}) AS null_or_empty_count FROM {source}"
    for table, source, cols in (
        ("customers", "shoppers", [("customer_id", 1), ("customer_name", 1), ("email", 1), ("registration_date", 1),
                                   ("customer_type", 1), ("city", 1), ("state", 1)]),
        ("products", "products", [("product_id", 1), ("product_name", 1), ("category", 1), ("subcategory", 1),
                                  ("brand", 1), ("cost_price", 0), ("list_price", 0), ("stock_qty", 0)]),
        ("orders", "order_headers", [("order_id", 1), ("customer_id", 1), ("order_date", 1), ("status", 1),
                                     ("region_code", 1)]),
        ("order_items", "order_lines", [("item_id", 1), ("order_id", 1), ("product_id", 1), ("quantity", 0),
                                        ("unit_price", 0), ("discount_percent", 0)]))
    for col, is_text in cols
    for empty in [f" OR {col} = ''" if is_text else ""])

ORDER_VALIDATE_LOAD_SQL = _with("""
, v_customers AS (
  SELECT customer_id AS row_key, list_sort(list_filter([
      CASE WHEN customer_name IS NULL THEN 'not_null:customer_name' END,
      CASE WHEN registration_date IS NULL THEN 'not_null:registration_date' END,
      CASE WHEN customer_type IS NULL THEN 'not_null:customer_type' END,
      CASE WHEN (customer_type IN ('REGULAR', 'PREMIUM', 'VIP')) IS FALSE THEN 'check:customer_type' END],
      lambda x: x IS NOT NULL)) AS broken_rules
  FROM c_customers),
v_products AS (
  SELECT product_id AS row_key, list_sort(list_filter([
      CASE WHEN product_name IS NULL THEN 'not_null:product_name' END,
      CASE WHEN category IS NULL THEN 'not_null:category' END,
      CASE WHEN subcategory IS NULL THEN 'not_null:subcategory' END,
      CASE WHEN cost_price IS NULL THEN 'not_null:cost_price' END,
      CASE WHEN (cost_price >= 0) IS FALSE THEN 'check:cost_price' END],
      lambda x: x IS NOT NULL)) AS broken_rules
  FROM c_products),
v_orders AS (
  SELECT order_id AS row_key, list_sort(list_filter([
      CASE WHEN customer_id IS NULL THEN 'not_null:customer_id' END,
      CASE WHEN order_date IS NULL THEN 'not_null:order_date' END,
      CASE WHEN status IS NULL THEN 'not_null:status' END,
      CASE WHEN region_code IS NULL THEN 'not_null:region_code' END,
      CASE WHEN (status IN ('PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED')) IS FALSE
           THEN 'check:status' END],
      lambda x: x IS NOT NULL)) AS broken_rules
  FROM c_orders),
v_items AS (
  SELECT item_id AS row_key, list_sort(list_filter([
      CASE WHEN order_id IS NULL THEN 'not_null:order_id' END,
      CASE WHEN product_id IS NULL THEN 'not_null:product_id' END,
      CASE WHEN quantity IS NULL THEN 'not_null:quantity' END,
      CASE WHEN unit_price IS NULL THEN 'not_null:unit_price' END,
      CASE WHEN discount_percent IS NULL THEN 'not_null:discount_percent' END,
      CASE WHEN (unit_price >= 0) IS FALSE THEN 'check:unit_price' END,
      CASE WHEN (discount_percent BETWEEN 0 AND 100) IS FALSE THEN 'check:discount_percent' END,
      CASE WHEN order_id IS NOT NULL AND order_id NOT IN
                (SELECT row_key FROM v_orders WHERE len(broken_rules) = 0) THEN 'foreign_key:order_id' END,
      CASE WHEN product_id IS NOT NULL AND product_id NOT IN
                (SELECT row_key FROM v_products WHERE len(broken_rules) = 0) THEN 'foreign_key:product_id' END],
      lambda x: x IS NOT NULL)) AS broken_rules
  FROM c_lines)
SELECT 'customers' AS table_name, row_key, broken_rules, len(broken_rules) = 0 AS valid FROM v_customers
UNION ALL SELECT 'products', row_key, broken_rules, len(broken_rules) = 0 FROM v_products
UNION ALL SELECT 'orders', row_key, broken_rules, len(broken_rules) = 0 FROM v_orders
UNION ALL SELECT 'order_items', row_key, broken_rules, len(broken_rules) = 0 FROM v_items
""")
