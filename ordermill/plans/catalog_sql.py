"""Independent DuckDB statements of the catalogue jobs, over the raw ``listings`` view."""

CATALOG_CLEAN_SQL = r"""
WITH filled AS (
  SELECT product_id, coalesce(title, '0') AS title, coalesce(category, '0') AS category,
         coalesce(initial_price, 0) AS initial_price, coalesce(discount, 0) AS discount,
         coalesce(rating, 0) AS rating, coalesce(seller_name, '0') AS seller_name
  FROM listings WHERE product_id IS NOT NULL
),
priced AS (
  SELECT *, round_even(initial_price * (1 - discount / 100) * 100, 0) / 100 AS final_price,
         CAST(CASE WHEN round_even(rating, 0) = 0 THEN 1 ELSE round_even(rating, 0) END AS INTEGER) AS quantity
  FROM filled
)
SELECT product_id, title, category, initial_price, discount, rating, final_price, quantity,
       round_even(final_price * quantity * 100, 0) / 100 AS total_amount,
       trim(regexp_replace(seller_name, '[^\x20-\x7E]', '', 'g')) AS seller_name
FROM priced
"""

CATALOG_CATEGORY_TOTALS_SQL = f"""
SELECT category, CAST(sum(CAST(total_amount AS DECIMAL(38,10))) AS DOUBLE) AS total_amount
FROM ({CATALOG_CLEAN_SQL}) GROUP BY category
"""

PREMIUM_LISTINGS_SQL = """
SELECT product_id, title, category, initial_price FROM listings
WHERE product_id IS NOT NULL AND category = 'Apparel' AND initial_price > 2000
"""
