"""Every query with a DuckDB statement agrees with it, at sf0.01 and on the odd copy of the tables."""

from __future__ import annotations

import pytest

from result_compare import compare, duckdb_over
from ordermill.plans import (catalog, catalog_sql, events, events_sql, invoices, invoices_sql, ledger, ledger_sql, orders, orders_sql,
                             streams, ticket_load, tickets, tickets_sql, user_txns, user_txns_sql)

RAW_TABLES = ["shoppers", "products", "order_headers", "order_lines", "agents", "tickets", "ledger",
              "ledger_changes", "invoices", "listings", "user_txns", "events"]

CASES = [
    (catalog.catalog_clean, catalog_sql.CATALOG_CLEAN_SQL),
    (catalog.catalog_category_totals, catalog_sql.CATALOG_CATEGORY_TOTALS_SQL),
    (catalog.premium_listings, catalog_sql.PREMIUM_LISTINGS_SQL),
    (user_txns.user_txn_missing_audit, user_txns_sql.USER_TXN_MISSING_AUDIT_SQL),
    (user_txns.young_segment_transactions, user_txns_sql.YOUNG_SEGMENT_TRANSACTIONS_SQL),
    (user_txns.busy_cities, user_txns_sql.BUSY_CITIES_SQL),
    (user_txns.user_event_times, user_txns_sql.USER_EVENT_TIMES_SQL),
    (invoices.invoice_clean_export, invoices_sql.INVOICE_CLEAN_EXPORT_SQL),
    (invoices.validated_invoice_copy, invoices_sql.VALIDATED_COPY_SQL),
    (ledger.ledger_clean_store, ledger_sql.LEDGER_CLEAN_STORE_SQL),
    (ledger.ledger_upsert, ledger_sql.LEDGER_UPSERT_SQL),
    (ledger.ledger_upsert_audit, ledger_sql.LEDGER_UPSERT_AUDIT_SQL),
    (ledger.ledger_star_customers, ledger_sql.LEDGER_STAR_CUSTOMERS_SQL),
    (ledger.ledger_star_products, ledger_sql.LEDGER_STAR_PRODUCTS_SQL),
    (ledger.ledger_star_fact, ledger_sql.LEDGER_STAR_FACT_SQL),
    (ledger.ledger_duplicate_row_ids, ledger_sql.LEDGER_DUPLICATE_ROW_IDS_SQL),
    (ledger.high_value_sales, ledger_sql.HIGH_VALUE_SALES_SQL),
    (ledger.region_category_summary, ledger_sql.REGION_CATEGORY_SUMMARY_SQL),
    (ledger.ledger_monthly_sales, ledger_sql.LEDGER_MONTHLY_SALES_SQL),
    (ledger.ledger_customer_summary, ledger_sql.LEDGER_CUSTOMER_SUMMARY_SQL),
    (ledger.single_order_customers, ledger_sql.SINGLE_ORDER_CUSTOMERS_SQL),
    (ledger.above_average_sales_rows, ledger_sql.ABOVE_AVERAGE_SALES_ROWS_SQL),
    (ledger.above_average_customers, ledger_sql.ABOVE_AVERAGE_CUSTOMERS_SQL),
    (ledger.largest_order_per_customer, ledger_sql.LARGEST_ORDER_PER_CUSTOMER_SQL),
    (ledger.rank_ledger_customers, ledger_sql.RANK_LEDGER_CUSTOMERS_SQL),
    (ledger.sequence_customer_lines, ledger_sql.SEQUENCE_CUSTOMER_LINES_SQL),
    (ledger.top_ranked_customers, ledger_sql.TOP_RANKED_CUSTOMERS_SQL),
    (ledger.top_products_by_sales, ledger_sql.TOP_PRODUCTS_BY_SALES_SQL),
    (ledger.top_subcategories_by_profit, ledger_sql.TOP_SUBCATEGORIES_BY_PROFIT_SQL),
    (ledger.extreme_customers, ledger_sql.EXTREME_CUSTOMERS_SQL),
    (ledger.ledger_star_integrity, ledger_sql.LEDGER_STAR_INTEGRITY_SQL),
    (ledger.ledger_null_profile, ledger_sql.LEDGER_NULL_PROFILE_SQL),
    (orders.clean_shoppers, orders_sql.CLEAN_SHOPPERS_SQL),
    (orders.clean_products, orders_sql.CLEAN_PRODUCTS_SQL),
    (orders.clean_order_headers, orders_sql.CLEAN_ORDER_HEADERS_SQL),
    (orders.clean_order_lines, orders_sql.CLEAN_ORDER_LINES_SQL),
    (orders.order_quality_report, orders_sql.ORDER_QUALITY_REPORT_SQL),
    (orders.order_duplicate_keys, orders_sql.ORDER_DUPLICATE_KEYS_SQL),
    (orders.order_duplicate_summary, orders_sql.ORDER_DUPLICATE_SUMMARY_SQL),
    (orders.order_missing_audit, orders_sql.ORDER_MISSING_AUDIT_SQL),
    (orders.order_validate_load, orders_sql.ORDER_VALIDATE_LOAD_SQL),
    (orders.revenue_by_category, orders_sql.REVENUE_BY_CATEGORY_SQL),
    (orders.top_customers, orders_sql.TOP_CUSTOMERS_SQL),
    (orders.recent_monthly_orders, orders_sql.RECENT_MONTHLY_ORDERS_SQL),
    (orders.never_delivered_customers, orders_sql.NEVER_DELIVERED_CUSTOMERS_SQL),
    (orders.net_returned_products, orders_sql.NET_RETURNED_PRODUCTS_SQL),
    (orders.return_rate_by_category, orders_sql.RETURN_RATE_BY_CATEGORY_SQL),
    (orders.year_over_year_revenue, orders_sql.YEAR_OVER_YEAR_REVENUE_SQL),
    (orders.category_shift, orders_sql.CATEGORY_SHIFT_SQL),
    (orders.revenue_pareto, orders_sql.REVENUE_PARETO_SQL),
    (orders.cohort_retention, orders_sql.COHORT_RETENTION_SQL),
    (orders.bought_together, orders_sql.BOUGHT_TOGETHER_SQL),
    (orders.running_revenue_by_region, orders_sql.RUNNING_REVENUE_BY_REGION_SQL),
    (orders.rank_products_in_category, orders_sql.RANK_PRODUCTS_IN_CATEGORY_SQL),
    (orders.order_gaps_risk, orders_sql.ORDER_GAPS_RISK_SQL),
    (orders.spend_segments, orders_sql.SPEND_SEGMENTS_SQL),
    (orders.value_quartiles, orders_sql.VALUE_QUARTILES_SQL),
    (orders.period_kpis, orders_sql.PERIOD_KPIS_SQL),
    (orders.top_products_in_period, orders_sql.TOP_PRODUCTS_IN_PERIOD_SQL),
    (orders.product_price_tiers, orders_sql.PRODUCT_PRICE_TIERS_SQL),
    (orders.order_line_summary_stats, orders_sql.ORDER_LINE_SUMMARY_STATS_SQL),
    (orders.order_lines_by_month_export, orders_sql.ORDER_LINES_BY_MONTH_EXPORT_SQL),
    (orders.delivered_order_stats, orders_sql.DELIVERED_ORDER_STATS_SQL),
    (orders.order_status_pivot, orders_sql.ORDER_STATUS_PIVOT_SQL),
    (orders.category_price_stats, orders_sql.CATEGORY_PRICE_STATS_SQL),
    (orders.categories_above_price, orders_sql.CATEGORIES_ABOVE_PRICE_SQL),
    (orders.orders_with_customers, orders_sql.ORDERS_WITH_CUSTOMERS_SQL),
    (orders.customers_with_orders, orders_sql.CUSTOMERS_WITH_ORDERS_SQL),
    (orders.order_line_detail, orders_sql.ORDER_LINE_DETAIL_SQL),
    (orders.reconcile_orders_customers, orders_sql.RECONCILE_ORDERS_CUSTOMERS_SQL),
    (orders.adjust_stock_job, orders_sql.ADJUST_STOCK_SQL),
    (orders.cascade_delete_orders, orders_sql.CASCADE_DELETE_ORDERS_SQL),
    (streams.order_stream_dedupe, orders_sql.CLEAN_ORDER_HEADERS_SQL),
    (tickets.ticket_bronze_load, tickets_sql.TICKET_BRONZE_LOAD_SQL),
    (tickets.ticket_resolution_minutes, tickets_sql.TICKET_RESOLUTION_MINUTES_SQL),
    (tickets.ticket_qualify, tickets_sql.TICKET_QUALIFY_SQL),
    (tickets.ticket_gold, tickets_sql.TICKET_GOLD_SQL),
    (tickets.team_lead_resolved_report, tickets_sql.TEAM_LEAD_RESOLVED_REPORT_SQL),
    (tickets.agent_daily_resolved_report, tickets_sql.AGENT_DAILY_RESOLVED_REPORT_SQL),
    (streams.ticket_stream_gold, tickets_sql.TICKET_STREAM_GOLD_SQL),
    (tickets.ticket_status_counts, tickets_sql.TICKET_STATUS_COUNTS_SQL),
    (tickets.ticket_stage_counts, tickets_sql.TICKET_STAGE_COUNTS_SQL),
    (streams.ticket_daily_intake, tickets_sql.TICKET_DAILY_INTAKE_SQL),
    (ticket_load.agent_ticket_overlaps, tickets_sql.AGENT_TICKET_OVERLAPS_SQL),
    (ledger.ledger_sales_levels, ledger_sql.LEDGER_SALES_LEVELS_SQL),
    (events.purchase_last_view, events_sql.PURCHASE_LAST_VIEW_SQL),
    (events.event_bursts, events_sql.EVENT_BURSTS_SQL),
    (streams.event_sessions, events_sql.EVENT_SESSIONS_SQL),
    (streams.click_purchases, events_sql.CLICK_PURCHASES_SQL),
]


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duckdb_over(sf001, RAW_TABLES)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duckdb_over(odd, RAW_TABLES)


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_agrees_with_duckdb_sf001(spark, sf001, duck_sf001, job, sql):
    assert compare(job(spark, sf001), duck_sf001, sql) == []


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_agrees_with_duckdb_odd(spark, odd, duck_odd, job, sql):
    assert compare(job(spark, odd), duck_odd, sql) == []
