"""Independent DuckDB statements of the user-feed jobs, over the raw ``user_txns`` view.

Store revenue has no statement: which copy of a repeated (user, day) row
survives is open, so its tests check bounds instead.
"""

USER_TXN_MISSING_AUDIT_SQL = """
SELECT count(*) FILTER (WHERE price IS NULL) AS null_prices, count(*) FILTER (WHERE email IS NULL) AS null_emails,
       count(*) FILTER (WHERE username IS NULL OR username = '') AS corrupt_usernames
FROM user_txns
"""

YOUNG_SEGMENT_TRANSACTIONS_SQL = """
SELECT user_id, transaction_date, region, product_category, age, price, store_id FROM user_txns
WHERE age BETWEEN 18 AND 30 AND region = 'North' AND product_category = 'Electronics'
"""

BUSY_CITIES_SQL = """
SELECT city, count(user_id) AS record_count FROM user_txns GROUP BY city HAVING count(user_id) > 100
ORDER BY record_count DESC
"""

USER_EVENT_TIMES_SQL = """
SELECT user_id, transaction_date, store_id, try_strptime(raw_timestamp, '%Y-%m-%d %H:%M:%S') AS event_time
FROM user_txns
"""
