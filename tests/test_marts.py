import os
from decimal import Decimal

import pytest

from marketlens.operators import baskets, marts
from marketlens.plans import marts as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.seller_delivery_performance, marts.SELLER_DELIVERY_PERFORMANCE_SQL),
    (jobs.sales_mart, marts.SALES_MART_SQL),
    (jobs.delivery_routes, marts.DELIVERY_ROUTES_SQL),
    (jobs.bought_together, baskets.BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, root), root, sql, rel=1e-7)


def test_an_order_with_two_sellers_counts_for_both(spark):
    orders = spark.sql("""select * from values ('a', 'delivered', timestamp_ntz'2018-01-09', timestamp_ntz'2018-01-08'),
        ('b', 'delivered', null, timestamp_ntz'2018-01-08'), ('c', 'shipped', null, null)
        as t(order_id, order_status, order_delivered_customer_date, order_estimated_delivery_date)""")
    items = spark.sql("""select order_id, n order_item_id, seller_id, cast(price as decimal(10,2)) price from values
        ('a', 1, 's', 10), ('a', 2, 's', 5), ('a', 2, 's', 5), ('a', 3, 't', null), ('b', 1, 's', 1), ('c', 1, 'u', 9) as t(order_id, n, seller_id, price)""")
    reviews = spark.sql("select * from values ('r', 'a', 4), ('r', 'a', 4), ('q', 'a', 1), ('p', 'b', 9) as t(review_id, order_id, review_score)")
    rows = marts.seller_delivery_performance(orders, items, reviews).orderBy("seller_id").collect()
    assert [tuple(r) for r in rows] == [("s", 2, Decimal("16.00"), 50.0, 2.5), ("t", 1, Decimal("0.00"), 100.0, 2.5)]


def test_companions_of_a_product(spark):
    orders = {1: "AB", 2: "AB", 3: "AC", 4: "D", 5: "D"}
    items = spark.createDataFrame([(str(o), p) for o, products in orders.items() for p in products * 2 if o != 5], "order_id string, product_id string")
    rows = {(r.product_id, r.rank): r for r in baskets.bought_together(items).collect()}
    assert rows.keys() == {("A", 1), ("A", 2), ("B", 1), ("C", 1)}
    best = rows["A", 1]
    assert (best.companion_id, best.orders_together, round(best.share_percent, 2), round(best.lift, 2)) == ("B", 2, 66.67, 1.33)


def test_pairs_of_a_large_order_are_spread_over_tasks(spark):
    held = spark.range(700).selectExpr("'huge' as order_id", "cast(id as string) as product_id")
    held = held.union(spark.createDataFrame([("small", "1"), ("small", "2"), ("single", "3")], held.schema))
    pairs = baskets.product_pairs(held)
    assert pairs.count() == pairs.distinct().count() + 2 == 700 * 699 + 2
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = baskets.product_pairs(held).rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(sizes) < 700 * 699 / 3


def test_distances(spark):
    rows = spark.createDataFrame([(10.0, 20.0, 10.0, 20.0), (0.0, 0.0, 0.0, 180.0), (0.0, 0.0, 1.0, 0.0), (None, 0.0, 1.0, 0.0)], "a double, b double, c double, d double")
    got = [r[0] for r in rows.select(marts.great_circle_km("a", "b", "c", "d")).collect()]
    assert got[0] == 0 and got[3] is None
    assert got[1:3] == pytest.approx([20015.087, 111.195], abs=0.001)


def test_a_mart_can_be_written_again(spark, sf0001, tmp_path):
    first = jobs.sales_mart(spark, sf0001, str(tmp_path / "mart")).count()
    assert jobs.sales_mart(spark, sf0001, str(tmp_path / "mart")).count() == first
