import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.operators import kpi
from marketlens.plans import sales
from tests.oracle import assert_same

CASES = [
    (sales.revenue_daily, kpi.SOLD_REVENUE_BY_DATE_SQL),
    (sales.revenue_monthly, kpi.SOLD_REVENUE_BY_MONTH_SQL),
    (sales.revenue_yearly, kpi.SOLD_REVENUE_BY_YEAR_SQL),
    (sales.revenue_yoy, kpi.REVENUE_YEAR_OVER_YEAR_SQL),
    (sales.revenue_mom, kpi.REVENUE_MONTH_OVER_MONTH_SQL),
    (sales.top_products, kpi.TOP_PRODUCTS_SQL),
    (sales.top_categories, kpi.TOP_CATEGORIES_SQL),
    (sales.new_vs_returning, kpi.NEW_VS_RETURNING_SQL),
    (sales.average_cart, kpi.AVERAGE_CART_SQL),
    (sales.conversion_rate, kpi.CONVERSION_RATE_SQL),
    (sales.headline_metrics, kpi.HEADLINE_METRICS_SQL),
    (sales.rfm_segments, kpi.RFM_SEGMENTS_SQL),
    (sales.rfm_grid, kpi.RFM_GRID_SQL),
    (sales.cohort_retention, kpi.COHORT_RETENTION_SQL),
    (sales.retention_matrix, kpi.RETENTION_MATRIX_SQL),
    (sales.cohort_ltv, kpi.COHORT_LTV_SQL),
    (sales.new_vs_returning_people, kpi.NEW_VS_RETURNING_PEOPLE_SQL),
    (sales.revenue_yoy_calendar, kpi.REVENUE_YOY_CALENDAR_SQL),
    (sales.rfm_segments_people, kpi.RFM_SEGMENTS_PEOPLE_SQL),
    (sales.cohort_retention_people, kpi.COHORT_RETENTION_PEOPLE_SQL),
    (sales.cohort_ltv_people, kpi.COHORT_LTV_PEOPLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, job, sql):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, odd), odd, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_revenue_grains_agree(spark, sf001):
    daily = sales.revenue_daily(spark, sf001).agg(F.sum("revenue")).first()[0]
    monthly = sales.revenue_monthly(spark, sf001).agg(F.sum("revenue")).first()[0]
    yearly = sales.revenue_yearly(spark, sf001).agg(F.sum("revenue")).first()[0]
    assert daily == monthly == yearly


def test_dashboard_first_30_days(spark, sf001):
    first = [r.order_date for r in sales.revenue_daily_first_30(spark, sf001).collect()]
    all_dates = sorted(r.order_date for r in sales.revenue_daily(spark, sf001).collect())
    assert first == all_dates[:30]


def _orders(spark, rows):
    return spark.createDataFrame(
        rows,
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz",
    )


def test_cohort_size_from_smallest_offset(spark):
    orders = _orders(
        spark,
        [("o1", "c1", "canceled", dt.datetime(2017, 1, 5)), ("o2", "c1", "delivered", dt.datetime(2017, 3, 2))],
    )
    row = kpi.cohort_retention(orders).collect()
    assert [(r.cohort_month, r.period_number, r.customer_count, r.cohort_size, r.retention_rate) for r in row] == [
        (dt.date(2017, 1, 1), 2, 1, 1, 100.0)
    ]


def test_rfm_tiles_and_item_frequency(spark):
    orders = _orders(spark, [(f"o{i}", f"c{i}", "delivered", dt.datetime(2018, 1, 1 + i)) for i in range(7)])
    items = spark.createDataFrame(
        [(f"o{i}", 1, "p", "s", dt.datetime(2018, 1, 1), 10.0 + i, 1.0) for i in range(7)]
        + [("o0", 2, "p", "s", dt.datetime(2018, 1, 1), 1.0, 1.0), ("o0", 3, "p", "s", dt.datetime(2018, 1, 1), 1.0, 1.0)],
        "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date timestamp_ntz, "
        "price double, freight_value double",
    ).withColumn("price", F.col("price").cast("decimal(10,2)"))
    scores = {r.customer_id: r for r in kpi.rfm_scores(orders, items, dt.date(2019, 1, 1)).collect()}
    assert scores["c0"].frequency == 3
    tiles = sorted((r.m_score for r in scores.values()))
    assert sorted(tiles) == [1, 1, 2, 2, 3, 4, 5]


def test_yoy_compares_twelve_rows_back(spark):
    months = [dt.datetime(2017, m, 10) for m in range(1, 13) if m != 5] + [dt.datetime(2018, 1, 10), dt.datetime(2018, 2, 10), dt.datetime(2018, 3, 10)]
    orders = _orders(spark, [(f"o{i}", "c", "delivered", ts) for i, ts in enumerate(months)])
    items = spark.createDataFrame(
        [(f"o{i}", 1, "p", "s", ts, 10.0 * (i + 1), 0.0) for i, ts in enumerate(months)],
        "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date timestamp_ntz, "
        "price double, freight_value double",
    ).withColumn("price", F.col("price").cast("decimal(10,2)"))
    rows = kpi.revenue_yoy(orders, items).orderBy("year", "month").collect()
    assert len(rows) == 14
    assert rows[13].prev_year_revenue == rows[1].monthly_revenue
    assert all(r.prev_year_revenue is None for r in rows[:12])
