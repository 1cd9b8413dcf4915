from collections import Counter, defaultdict

import numpy as np
import pytest

from emporium import jobs
from emporium.plans import cities, demand


def test_each_spelling_maps_to_the_most_frequent_of_its_city(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = Counter()
        for model, prefix in cities.PLACES:
            for r in getattr(jobs, model)(spark, folder).select(f"{prefix}_state", f"{prefix}_city").collect():
                rows[tuple(r)] += 1
        same = defaultdict(list)
        for (state, city), n in rows.items():
            if city != "Unknown" and cities.folded(city):
                same[state, cities.folded(city)].append((-n, city.encode(), city))
        want = {(state, city, -n, min(group)[2]) for (state, _), group in same.items() for n, _, city in group}
        found = jobs.unify_city_names(spark, folder).collect()
        assert len(found) == len(want) and {tuple(r) for r in found} == want


@pytest.mark.parametrize("name,plain", [
    ("São  Paulo", "saopaulo"), ("SAO-PAULO", "saopaulo"), ("D'Oeste ²", "doeste2"), ("  --", ""), ("ﬁ", "fi")])
def test_folded_names(name, plain):
    assert cities.folded(name) == plain


def test_forecasts_beat_the_last_months_value(spark, sf001):
    rows = jobs.category_demand_forecast(spark, sf001).orderBy("category", "month").collect()
    past = [(a, b) for a, b in zip(rows, rows[1:]) if a.category == b.category and b["items"] is not None]
    assert len(past) > 100
    assert sum(abs(b.forecast - b["items"]) for _, b in past) < 0.95 * sum(abs(a["items"] - b["items"]) for a, b in past)
    assert all(n == 3 for n in Counter(r.category for r in rows if r["items"] is None).values())
    assert all(r.forecast >= 0 for r in rows if r["items"] is None)


def test_monthly_items_count_every_dated_item_once(spark, odd, duck_odd):
    from emporium.plans.catalog import Warehouse
    from emporium.plans.model_sql import with_models
    found = demand.monthly_items(Warehouse(spark, odd)).groupBy().sum("items").first()[0]
    assert found == duck_odd.execute(with_models(
        "SELECT count(*) FROM silver_order_items i JOIN silver_orders o ON i.order_id = o.order_id "
        "WHERE order_purchase_timestamp IS NOT NULL", ["silver_order_items", "silver_orders"])).fetchone()[0]


def test_forecasts_learn_a_season_and_never_look_ahead():
    months = np.arange(96)
    counts = 100 + 50 * (months % 12 == 11) + np.random.default_rng(3).normal(0, 3, 96)
    found = demand.smoothed(counts, 0, 12)
    assert found[-1] > 125 and abs(found[-2] - 100) < 15
    changed = counts.copy()
    changed[60:] = 0
    assert np.array_equal(found[1:61], demand.smoothed(changed, 0, 12)[1:61])
    assert np.isnan(found[0])
