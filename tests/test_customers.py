import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.operators import customers as cust
from marketlens.plans import customers as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.customer_payment_rank, cust.CUSTOMER_PAYMENT_RANK_SQL),
    (jobs.payment_overview, cust.PAYMENT_OVERVIEW_SQL),
    (jobs.pareto_curve, cust.PARETO_CURVE_SQL),
    (jobs.rank_deciles, cust.RANK_DECILES_SQL),
    (jobs.spend_histogram, cust.SPEND_HISTOGRAM_SQL),
    (jobs.order_payment_details, cust.ORDER_PAYMENT_DETAILS_SQL),
    (jobs.payment_method_mix, cust.PAYMENT_METHOD_MIX_SQL),
    (jobs.customer_spend_summary, cust.CUSTOMER_SPEND_SUMMARY_SQL),
    (jobs.frequency_spend_correlation, cust.FREQUENCY_SPEND_CORRELATION_SQL),
    (jobs.payment_method_diversity, cust.PAYMENT_METHOD_DIVERSITY_SQL),
    (jobs.order_intervals, cust.ORDER_INTERVALS_SQL),
    (jobs.interval_overview, cust.INTERVAL_OVERVIEW_SQL),
    (jobs.repeat_customer_cadence, cust.REPEAT_CUSTOMER_CADENCE_SQL),
    (jobs.monthly_repeat_orders, cust.MONTHLY_REPEAT_ORDERS_SQL),
    (jobs.same_day_orders, cust.SAME_DAY_ORDERS_SQL),
    (jobs.purchase_regularity, cust.PURCHASE_REGULARITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, job, sql):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, odd), odd, sql, rel=1e-7)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql, rel=1e-7)


def test_ranks_share_and_skip(spark):
    ranked = spark.createDataFrame([("a", 100.0), ("b", 100.0), ("c", 50.0)], "customer_unique_id string, total_payment double")
    ranked = ranked.withColumn("total_payment", F.col("total_payment").cast("decimal(20,2)"))
    from marketlens.functions.ordering import with_rank_desc

    got = {r.customer_unique_id: r.payment_rank for r in with_rank_desc(ranked, "total_payment", "payment_rank").collect()}
    assert got == {"a": 1, "b": 1, "c": 3}


def test_pareto_two_people_within_80(spark):
    ranked = spark.createDataFrame([("a", 50.0), ("b", 30.0), ("c", 20.0)], "customer_unique_id string, total_payment double")
    ranked = ranked.withColumn("total_payment", F.col("total_payment").cast("decimal(20,2)"))
    rows = cust.pareto_curve(ranked).orderBy("position").collect()
    assert [r.cumulative_percent for r in rows] == [50.0, 80.0, 100.0]
    assert sum(r.within_share for r in rows) == 2


def test_details_count_an_order_paid_two_ways_twice(spark):
    payments = spark.createDataFrame(
        [("o1", 1, "voucher", 1, 30.0), ("o1", 2, "credit_card", 1, 70.0)],
        "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value double",
    ).withColumn("payment_value", F.col("payment_value").cast("decimal(10,2)"))
    orders = spark.createDataFrame([("o1", "c1", "delivered", dt.datetime(2018, 1, 1))], "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz")
    customers = spark.createDataFrame([("c1", "p1")], "customer_id string, customer_unique_id string")
    rows = cust.order_payment_details(payments, orders, customers).collect()
    assert len(rows) == 2 and all(r.customer_avg_payment == 50.0 for r in rows)


def test_gap_counts_elapsed_days(spark):
    orders = spark.createDataFrame(
        [("o1", "c1", "delivered", dt.datetime(2018, 1, 1, 23)), ("o2", "c2", "delivered", dt.datetime(2018, 1, 2, 1))],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz",
    )
    customers = spark.createDataFrame([("c1", "p1"), ("c2", "p1")], "customer_id string, customer_unique_id string")
    rows = {r.order_id: r.days_since_previous for r in cust.order_intervals(orders, customers).collect()}
    assert rows == {"o1": None, "o2": 0}
