"""Independent DuckDB statements of what the ledger jobs return, over the raw ``ledger`` and
``ledger_changes`` tables registered as views."""

# The cleaned ledger master: text gaps filled with 'Unknown', repeated rows kept once.
CLEAN_LEDGER_CTE = """
WITH clean AS (
  SELECT DISTINCT Row_ID, coalesce(Order_ID, 'Unknown') AS Order_ID, coalesce(Order_Date, 'Unknown') AS Order_Date,
         coalesce(Ship_Date, 'Unknown') AS Ship_Date, coalesce(Ship_Mode, 'Unknown') AS Ship_Mode,
         coalesce(Customer_ID, 'Unknown') AS Customer_ID, coalesce(Customer_Name, 'Unknown') AS Customer_Name,
         coalesce(Segment, 'Unknown') AS Segment, coalesce(Country, 'Unknown') AS Country,
         coalesce(City, 'Unknown') AS City, coalesce(State, 'Unknown') AS State,
         coalesce(Postal_Code, 'Unknown') AS Postal_Code, coalesce(Region, 'Unknown') AS Region,
         coalesce(Product_ID, 'Unknown') AS Product_ID, coalesce(Category, 'Unknown') AS Category,
         coalesce(Sub_Category, 'Unknown') AS Sub_Category, coalesce(Product_Name, 'Unknown') AS Product_Name,
         Sales, Quantity, Discount, Profit
  FROM ledger
),
fact AS (
  SELECT DISTINCT Row_ID, Order_ID, Order_Date, Ship_Date, Ship_Mode, Customer_ID, Product_ID, Sales, Quantity,
         Discount, Profit, City, State, Country, Postal_Code, Region FROM ledger
),
dim_customers AS (
  SELECT Customer_ID, arg_max(Customer_Name, Row_ID) AS Customer_Name, arg_max(Segment, Row_ID) AS Segment
  FROM ledger GROUP BY Customer_ID
),
dim_products AS (
  SELECT Product_ID, arg_max(Category, Row_ID) AS Category, arg_max(Sub_Category, Row_ID) AS Sub_Category,
         arg_max(Product_Name, Row_ID) AS Product_Name
  FROM ledger GROUP BY Product_ID
),
totals AS (
  SELECT Customer_ID, sum(CAST(Sales AS DECIMAL(18,4))) AS total FROM fact GROUP BY Customer_ID
),
batch1 AS (
  SELECT DISTINCT * FROM ledger_changes WHERE batch_id = 1
),
applied AS (
  SELECT * FROM batch1 WHERE Row_ID IS NOT NULL
    AND Row_ID IN (SELECT Row_ID FROM batch1 WHERE Row_ID IS NOT NULL GROUP BY Row_ID HAVING count(*) = 1)
),
merged AS (
  SELECT c.Row_ID, c.Order_ID, c.Order_Date, c.Ship_Date, c.Ship_Mode, c.Customer_ID,
         CASE WHEN a.Row_ID IS NULL THEN c.Customer_Name ELSE a.Customer_Name END AS Customer_Name,
         CASE WHEN a.Row_ID IS NULL THEN c.Segment ELSE a.Segment END AS Segment,
         CASE WHEN a.Row_ID IS NULL THEN c.Country ELSE a.Country END AS Country,
         c.City,
         CASE WHEN a.Row_ID IS NULL THEN c.State ELSE a.State END AS State,
         c.Postal_Code, c.Region, c.Product_ID, c.Category, c.Sub_Category, c.Product_Name,
         c.Sales, c.Quantity, c.Discount, c.Profit
  FROM clean c LEFT JOIN applied a USING (Row_ID)
  UNION ALL
  SELECT Row_ID, Order_ID, NULL, NULL, NULL, NULL, Customer_Name, Segment, Country, NULL, State, NULL, NULL,
         NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
  FROM applied WHERE Row_ID NOT IN (SELECT Row_ID FROM clean)
)
"""


def _with(body: str) -> str:
    return CLEAN_LEDGER_CTE + body


LEDGER_CLEAN_STORE_SQL = _with("SELECT * FROM clean")
LEDGER_UPSERT_SQL = _with("SELECT * FROM merged")
LEDGER_UPSERT_AUDIT_SQL = _with("""
SELECT (SELECT count(*) FROM applied WHERE Row_ID IN (SELECT Row_ID FROM clean)) AS rows_updated,
       (SELECT count(*) FROM applied WHERE Row_ID NOT IN (SELECT Row_ID FROM clean)) AS rows_inserted,
       (SELECT count(*) FROM clean WHERE Row_ID NOT IN (SELECT Row_ID FROM applied)) AS rows_untouched,
       (SELECT count(*) FROM batch1) - (SELECT count(*) FROM applied) AS rows_quarantined,
       (SELECT count(*) FROM merged) AS final_count,
       (SELECT count(*) FROM (SELECT Row_ID FROM merged GROUP BY Row_ID HAVING count(*) > 1)) AS duplicate_keys
""")
LEDGER_STAR_CUSTOMERS_SQL = _with("SELECT * FROM dim_customers")
LEDGER_STAR_PRODUCTS_SQL = _with("SELECT * FROM dim_products")
LEDGER_STAR_FACT_SQL = _with("SELECT * FROM fact")
LEDGER_DUPLICATE_ROW_IDS_SQL = "SELECT Row_ID, count(*) AS count FROM ledger GROUP BY Row_ID HAVING count(*) > 1"
HIGH_VALUE_SALES_SQL = _with("""
SELECT Row_ID, Order_ID, CAST(strptime(Order_Date, '%m/%d/%Y') AS DATE) AS order_date, Customer_Name,
       Product_Name, Sales
FROM clean
WHERE Region = 'West' AND Category = 'Technology'
  AND CAST(try_strptime(Order_Date, '%m/%d/%Y') AS DATE) >= DATE '2024-01-01'
  AND CAST(Sales AS DECIMAL(18,4)) > 100
""")
REGION_CATEGORY_SUMMARY_SQL = _with("""
SELECT Region, Category, CAST(round(sum(round(CAST(Sales AS DECIMAL(18,4)), 2)), 2) AS DOUBLE) AS total_sales,
       CAST(sum(Quantity) AS BIGINT) AS total_quantity,
       CAST(round(avg(round(CAST(Profit AS DECIMAL(18,4)), 2)), 2) AS DOUBLE) AS avg_profit
FROM clean GROUP BY Region, Category ORDER BY Region, total_sales DESC
""")
LEDGER_MONTHLY_SALES_SQL = _with("""
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(round(sum(CAST(Sales AS DECIMAL(18,4))), 2) AS DOUBLE) AS total_sales
FROM (SELECT *, try_strptime(Order_Date, '%m/%d/%Y') AS d FROM fact) GROUP BY 1, 2 ORDER BY 1, 2
""")
LEDGER_CUSTOMER_SUMMARY_SQL = _with("""
SELECT f.Customer_ID, c.Customer_Name, c.Segment,
       CAST(round(sum(CAST(f.Sales AS DECIMAL(18,4))), 2) AS DOUBLE) AS cumulative_sales,
       count(DISTINCT f.Order_ID) AS total_orders, CAST(sum(f.Quantity) AS BIGINT) AS total_items
FROM fact f JOIN dim_customers c USING (Customer_ID)
GROUP BY 1, 2, 3 ORDER BY cumulative_sales DESC
""")
SINGLE_ORDER_CUSTOMERS_SQL = _with("""
SELECT f.Customer_ID, c.Customer_Name, min(f.Order_ID) AS Order_ID,
       CAST(round(sum(CAST(f.Sales AS DECIMAL(18,4))), 2) AS DOUBLE) AS total_sales
FROM fact f JOIN dim_customers c USING (Customer_ID)
GROUP BY 1, 2 HAVING count(DISTINCT f.Order_ID) = 1
""")
ABOVE_AVERAGE_SALES_ROWS_SQL = _with("""
SELECT Row_ID, Order_ID, Customer_ID, Sales FROM fact
WHERE CAST(Sales AS DECIMAL(18,4)) * (SELECT count(Sales) FROM fact)
      > (SELECT sum(CAST(Sales AS DECIMAL(18,4))) FROM fact)
ORDER BY Sales DESC
""")
ABOVE_AVERAGE_CUSTOMERS_SQL = _with("""
SELECT t.Customer_ID, c.Customer_Name, CAST(round(t.total, 2) AS DOUBLE) AS total_sales
FROM totals t JOIN dim_customers c USING (Customer_ID)
WHERE t.total * (SELECT count(total) FROM totals) > (SELECT sum(total) FROM totals)
""")
LARGEST_ORDER_PER_CUSTOMER_SQL = _with("""
SELECT Customer_ID, Order_ID, CAST(t AS DOUBLE) AS highest_order_sales FROM (
  SELECT Customer_ID, Order_ID, sum(CAST(Sales AS DECIMAL(18,4))) AS t,
         max(sum(CAST(Sales AS DECIMAL(18,4)))) OVER (PARTITION BY Customer_ID) AS best
  FROM fact GROUP BY 1, 2)
WHERE t = best ORDER BY highest_order_sales DESC
""")
RANK_LEDGER_CUSTOMERS_SQL = _with("""
SELECT t.Customer_ID, c.Customer_Name, CAST(round(t.total, 2) AS DOUBLE) AS total_sales,
       row_number() OVER (ORDER BY t.total DESC, t.Customer_ID) AS row_num,
       rank() OVER (ORDER BY t.total DESC) AS sales_rank
FROM totals t JOIN dim_customers c USING (Customer_ID)
""")
SEQUENCE_CUSTOMER_LINES_SQL = _with("""
SELECT Customer_ID, Row_ID, Order_ID, CAST(try_strptime(Order_Date, '%m/%d/%Y') AS DATE) AS order_date, Sales,
       CAST(row_number() OVER (PARTITION BY Customer_ID
                               ORDER BY try_strptime(Order_Date, '%m/%d/%Y') DESC, Order_ID, Row_ID) AS INTEGER)
         AS line_num
FROM fact
""")
TOP_RANKED_CUSTOMERS_SQL = _with("""
SELECT Customer_ID, CAST(round(total, 2) AS DOUBLE) AS total_sales, CAST(r AS INTEGER) AS customer_rank
FROM (SELECT *, rank() OVER (ORDER BY total DESC) AS r FROM totals WHERE total IS NOT NULL) WHERE r <= 3
""")
TOP_PRODUCTS_BY_SALES_SQL = _with("""
SELECT Product_Name, CAST(round(sum(CAST(Sales AS DECIMAL(18,4))), 2) AS DOUBLE) AS total_sales
FROM clean GROUP BY Product_Name ORDER BY total_sales DESC, Product_Name LIMIT 5
""")
TOP_SUBCATEGORIES_BY_PROFIT_SQL = _with("""
SELECT Category, Sub_Category, CAST(round(sum(CAST(Profit AS DECIMAL(18,4))), 2) AS DOUBLE) AS total_profit
FROM clean GROUP BY Category, Sub_Category ORDER BY total_profit DESC, Category, Sub_Category LIMIT 5
""")
EXTREME_CUSTOMERS_SQL = _with("""
, top AS (SELECT * FROM totals ORDER BY total DESC, Customer_ID LIMIT 5),
bottom AS (SELECT * FROM totals ORDER BY total ASC, Customer_ID LIMIT 5),
both_lists AS (
  SELECT 'top' AS list, Customer_ID, total, CAST(rank() OVER (ORDER BY total DESC) AS INTEGER) AS sales_rank FROM top
  UNION ALL
  SELECT 'bottom', Customer_ID, total, CAST(rank() OVER (ORDER BY total ASC) AS INTEGER) FROM bottom)
SELECT b.list, b.Customer_ID, c.Customer_Name, c.Segment, CAST(round(b.total, 2) AS DOUBLE) AS total_sales,
       b.sales_rank
FROM both_lists b JOIN dim_customers c USING (Customer_ID)
""")

LEDGER_STAR_INTEGRITY_SQL = _with("""
SELECT 'customers.primary_key' AS "check",
       (SELECT count(*) FROM (SELECT Customer_ID FROM dim_customers GROUP BY 1 HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'products.primary_key',
       (SELECT count(*) FROM (SELECT Product_ID FROM dim_products GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'fact.primary_key', (SELECT count(*) FROM (SELECT Row_ID FROM fact GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'fact.customer_foreign_key',
       (SELECT count(*) FROM fact WHERE Customer_ID IS NOT NULL
          AND Customer_ID NOT IN (SELECT Customer_ID FROM dim_customers WHERE Customer_ID IS NOT NULL))
UNION ALL SELECT 'fact.product_foreign_key',
       (SELECT count(*) FROM fact WHERE Product_ID IS NOT NULL
          AND Product_ID NOT IN (SELECT Product_ID FROM dim_products WHERE Product_ID IS NOT NULL))
""")

LEDGER_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in ('Sales', 'Discount', 'Profit') else ''}) AS null_count, "
    f"count(*) AS total_rows FROM ledger"
    for c in ("Row_ID", "Order_ID", "Order_Date", "Ship_Date", "Ship_Mode", "Customer_ID", "Customer_Name",
              "Segment", "Country", "City", "State", "Postal_Code", "Region", "Product_ID", "Category",
              "Sub_Category", "Product_Name", "Sales", "Quantity", "Discount", "Profit"))

LEDGER_SALES_LEVELS_SQL = """
WITH l AS (SELECT DISTINCT ON (Row_ID) * FROM ledger),
m AS (SELECT Order_ID, Region AS region, Category AS category, CASE WHEN isnan(Sales) THEN 0 ELSE Sales END AS s,
             strftime(try_strptime(Order_Date, '%-m/%-d/%Y'), '%Y-%m') AS month FROM l)
SELECT concat_ws(',', CASE WHEN grouping(region) = 0 THEN 'region' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
                 CASE WHEN grouping(month) = 0 THEN 'month' END) AS grouped_by,
       region, category, month, coalesce(sum(s), 0) AS total_sales, count(DISTINCT Order_ID) AS orders
FROM m GROUP BY CUBE (region, category, month)
"""
