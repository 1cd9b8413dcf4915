"""Connected components against a brute-force union-find."""

from emporium import jobs
from emporium.operators import components
from emporium.operators.components import connected_components
from emporium.plans.model_sql import with_models


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_small_graph_with_a_long_chain_and_a_hub(spark):
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)]
    hub = [("h", f"x{i}") for i in range(50)]
    loops = [("z", "z"), ("q", "r"), ("r", "q")]
    edges = chain + hub + loops
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    want = _union_find([(a, b) for a, b in edges if a != b])
    assert got == want


def test_long_path_with_names_in_random_order(spark):
    import random
    names = list(range(1000))
    random.Random(5).shuffle(names)
    df = spark.createDataFrame(list(zip(names, names[1:])), "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {n: 0 for n in names}


def test_hub_seller_holding_a_third_of_edges_matches_union_find(spark):
    import random
    rnd = random.Random(11)
    edges = []
    for i in range(3000):
        shopper = f"c:{i:05d}"
        if i % 3 == 0:
            edges.append((shopper, "s:hub"))
        if rnd.random() < 0.5:
            edges.append((shopper, f"s:{rnd.randrange(400):04d}"))
    edges += edges[:200]
    df = spark.createDataFrame(edges, "src string, dst string").repartition(8)
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def test_buyer_seller_components_match_union_find(spark, sf001, duck):
    sql = with_models(
        "SELECT DISTINCT 'c:' || c.customer_unique_id, 's:' || i.seller_id "
        "FROM silver_order_items i JOIN silver_orders o ON i.order_id = o.order_id "
        "JOIN silver_customers c ON o.customer_id = c.customer_id "
        "WHERE i.seller_id <> 'Unknown'",
        ["silver_order_items", "silver_orders", "silver_customers"])
    want = _union_find(duck.execute(sql).fetchall())
    got = {r.node: r.component for r in jobs.buyer_seller_components(spark, sf001).collect()}
    assert got == want


def test_rounds_work_on_numbers_in_place_of_names(spark, monkeypatch):
    types = []
    label = components._components

    def watched(edges, src, dst):
        types.extend(edges.schema[c].dataType.typeName() for c in (src, dst))
        return label(edges, src, dst)

    monkeypatch.setattr(components, "_components", watched)
    df = spark.createDataFrame([("b", "é"), ("é", "Z"), ("c", "d"), (None, "c")], "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {"b": "Z", "é": "Z", "Z": "Z", "c": "c", "d": "c"}
    assert types == ["long", "long"]
