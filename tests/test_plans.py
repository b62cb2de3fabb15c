"""Physical plan checks: native expressions only, no Cartesian products, pushdown and pruning."""

from __future__ import annotations

import contextlib
import io

import pytest

from ordermill.plans import catalog, events, ledger, orders, ticket_load, tickets, user_txns

LAZY_QUERIES = [
    orders.revenue_by_category, orders.top_customers, orders.recent_monthly_orders,
    orders.never_delivered_customers, orders.net_returned_products, orders.return_rate_by_category,
    orders.year_over_year_revenue, orders.category_shift, orders.cohort_retention, orders.bought_together,
    orders.running_revenue_by_region, orders.rank_products_in_category, orders.order_gaps_risk,
    orders.spend_segments, orders.period_kpis, orders.top_products_in_period, orders.delivered_order_stats,
    orders.order_line_detail, orders.reconcile_orders_customers, orders.order_quality_report,
    orders.order_validate_load, orders.cascade_delete_orders, orders.approx_line_revenue_quantiles,
    ledger.high_value_sales, ledger.region_category_summary, ledger.ledger_customer_summary,
    ledger.above_average_sales_rows, ledger.above_average_customers, ledger.largest_order_per_customer,
    ledger.top_ranked_customers, ledger.extreme_customers, ledger.ledger_upsert_audit,
    tickets.ticket_gold, tickets.ticket_stage_counts, tickets.team_lead_resolved_report,
    catalog.catalog_clean, user_txns.store_revenue, user_txns.busy_cities,
    events.purchase_last_view, events.event_bursts, events.event_properties, ticket_load.agent_ticket_overlaps,
    ledger.ledger_sales_levels,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", LAZY_QUERIES, ids=[j.__name__ for j in LAZY_QUERIES])
def test_no_python_and_no_cartesian(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                      "FlatMapGroupsInPandas"):
        assert forbidden not in text, forbidden


def test_filters_reach_the_scan(spark, sf001):
    text = plan_text(ledger.high_value_sales(spark, sf001))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed and "EqualTo(Region,West)" in pushed[0] and "EqualTo(Category,Technology)" in pushed[0]


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(orders.revenue_by_category(spark, sf001))
    scans = [line for line in text.splitlines() if "ReadSchema" in line]
    line_scan = [s for s in scans if "discount_percent" in s]
    assert line_scan and all("product_name" not in s for s in line_scan)
    product_scan = [s for s in scans if "category" in s]
    assert product_scan and all("stock_qty" not in s and "brand" not in s for s in product_scan)


def test_global_ranking_has_no_single_partition_window(spark, sf001):
    lines = plan_text(orders.value_quartiles(spark, sf001)).splitlines()
    row_windows = []
    for i, line in enumerate(lines):
        if line.endswith(") Window") and "customer_id" in lines[i + 1]:
            row_windows.append(lines[i + 2])
    assert row_windows
    # Windows over customer rows are partitioned by value range; only the
    # per-range table (one row per range) is ranked without a partition.
    assert all("windowspecdefinition(_range" in args for args in row_windows)


def test_pairs_of_products_have_tasks_of_their_own(spark, sf001):
    """Orders are dealt out again before their products are paired, and the pairs before they are added up."""
    text = plan_text(orders.bought_together(spark, sf001))
    dealt = [line for line in text.splitlines() if "REPARTITION_BY_NUM" in line]
    assert any("(order_id" in line for line in dealt) and any("(product_a" in line for line in dealt)
