import pytest

from emporium.plans import analytics
from emporium.plans.catalog import Warehouse

from compare import assert_same_rows, rows_of_duck

EXACT = ["monthly_revenue", "category_revenue", "seller_scorecard", "late_rate_by_state",
         "top_sellers_by_revenue", "top_products_per_category", "repeat_buyers", "customer_rfm",
         "cohort_retention", "payment_mix", "review_score_by_delay", "freight_ratio_by_route",
         "zip_centroids", "seller_customer_distance", "order_status_by_month",
         "daily_orders_running_total", "seller_monthly_rank", "category_pairs_in_orders",
         "purchase_gaps", "approx_top_products"]


@pytest.mark.parametrize("name", EXACT)
def test_report_matches_cross_check_sql(spark, sf001, duck, name):
    df = getattr(analytics, name)(Warehouse(spark, sf001))
    assert_same_rows(df, duck, getattr(analytics, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", EXACT)
def test_report_matches_cross_check_sql_on_odd_rows(spark, odd, duck_odd, name):
    df = getattr(analytics, name)(Warehouse(spark, odd))
    assert_same_rows(df, duck_odd, getattr(analytics, name.upper() + "_SQL"))


def test_distinct_buyers_estimate_within_five_percent(spark, sf001, duck):
    got = {r[0]: r[1] for r in analytics.approx_distinct_buyers_by_month(
        Warehouse(spark, sf001)).collect()}
    want = dict(rows_of_duck(duck, analytics.APPROX_DISTINCT_BUYERS_BY_MONTH_SQL))
    assert set(got) == set(want)
    for month, exact in want.items():
        assert abs(got[month] - exact) <= max(1, 0.05 * exact), month


def test_delivery_quantiles_are_observed_values_near_the_exact_rank(spark, sf001, duck):
    import math
    from emporium.plans.model_sql import with_models
    sql = with_models(
        "SELECT c.customer_state, o.delivery_days FROM silver_orders o LEFT JOIN "
        "silver_customers c ON o.customer_id = c.customer_id "
        "WHERE o.delivery_days IS NOT NULL", ["silver_orders", "silver_customers"])
    by_state = {}
    for state, days in duck.execute(sql).fetchall():
        by_state.setdefault(state, []).append(days)
    rows = analytics.approx_delivery_quantiles(Warehouse(spark, sf001)).collect()
    assert {r.customer_state for r in rows} == set(by_state)
    for r in rows:
        values = sorted(by_state[r.customer_state])
        n = len(values)
        assert r.orders == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (r.customer_state, q, got)
            assert min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)
