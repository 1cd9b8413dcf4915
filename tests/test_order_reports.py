import pytest

from emporium import jobs
from emporium.plans import freshness, late_delivery, order_reports

from compare import assert_same_rows

CASES = [
    ("order_history", order_reports.ORDER_HISTORY_SQL),
    ("payment_reconciliation", order_reports.PAYMENT_RECONCILIATION_SQL),
    ("order_stage_times", order_reports.ORDER_STAGE_TIMES_SQL),
    ("product_recommendations", order_reports.PRODUCT_RECOMMENDATIONS_SQL),
    ("order_features_at_purchase", late_delivery.ORDER_FEATURES_SQL),
    ("warehouse_freshness", freshness.WAREHOUSE_FRESHNESS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_cross_check_sql(spark, sf001, duck, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), duck, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_cross_check_sql_on_odd_rows(spark, odd, duck_odd, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd), duck_odd, sql)


def test_current_versions_are_the_newest_orders(spark, odd):
    current = jobs.order_history(spark, odd).where("is_current")
    columns = ["order_id", *order_reports.ORDER_VALUES]
    newest = jobs.bronze_orders(spark, odd).select(columns)
    assert current.count() == newest.count()
    assert current.select(columns).subtract(newest).isEmpty()


def test_late_deliveries_are_predicted_better_than_by_their_share(spark, sf001):
    import math
    scored = jobs.late_delivery_model(spark, sf001).where("is_late IS NOT NULL").collect()
    earlier = jobs.silver_orders(spark, sf001).where("is_delivered") \
        .selectExpr("avg(CAST(is_late AS INT))").first()[0]

    def loss(chance):
        return -sum(math.log(chance(r) if r.is_late else 1 - chance(r)) for r in scored) / len(scored)

    assert len(scored) > 100
    assert loss(lambda r: r.late_probability) < 0.8 * loss(lambda r: earlier)


def test_features_are_not_worked_out_again_to_score_recent_orders(spark, sf001):
    assert jobs.order_features_at_purchase(spark, sf001).inputFiles()
    assert not jobs.late_delivery_model(spark, sf001).inputFiles()
