import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.operators import audits, finance
from marketlens.plans import finance as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.order_reconciliation, finance.ORDER_RECONCILIATION_SQL),
    (jobs.payment_anomalies, finance.PAYMENT_ANOMALIES_SQL),
    (jobs.top_discrepancies, finance.TOP_DISCREPANCIES_SQL),
    (jobs.duplicate_item_keys, finance.DUPLICATE_ITEM_KEYS_SQL),
    (jobs.items_drop_repeated_keys, finance.ITEMS_DROP_REPEATED_KEYS_SQL),
    (jobs.payments_drop_repeated_keys, finance.PAYMENTS_DROP_REPEATED_KEYS_SQL),
    (jobs.financial_anomaly_report, finance.FINANCIAL_ANOMALY_REPORT_SQL),
    (jobs.drop_corrupt_orders, finance.DROP_CORRUPT_ORDERS_SQL),
    (jobs.flag_gift_orders, finance.FLAG_GIFT_ORDERS_SQL),
    (jobs.repair_payments, finance.REPAIR_PAYMENTS_SQL),
    (jobs.estimate_tax, finance.ESTIMATE_TAX_SQL),
    (jobs.flag_fragmented_payments, finance.FLAG_FRAGMENTED_PAYMENTS_SQL),
    (jobs.financial_cleaning, finance.FINANCIAL_CLEANING_SQL),
    (jobs.financial_cleaning_report, finance.FINANCIAL_CLEANING_REPORT_SQL),
    (jobs.product_anomalies, audits.PRODUCT_ANOMALIES_SQL),
    (jobs.repair_units, audits.REPAIR_UNITS_SQL),
    (jobs.review_anomalies, audits.REVIEW_ANOMALIES_SQL),
    (jobs.product_review_report, audits.PRODUCT_REVIEW_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, job, sql):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, odd), odd, sql)


ITEM_SCHEMA = (
    "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date timestamp_ntz, "
    "price decimal(10,2), freight_value decimal(10,2)"
)
PAY_SCHEMA = "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value decimal(10,2)"
ORDER_SCHEMA = "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz"


def _d(x):
    import decimal

    return decimal.Decimal(str(x))


def test_tolerance_boundary_and_missing_payment(spark):
    t = dt.datetime(2018, 1, 1)
    orders = spark.createDataFrame([(f"o{i}", "c", "delivered", t) for i in range(3)], ORDER_SCHEMA)
    items = spark.createDataFrame([(f"o{i}", 1, "p", "s", t, _d("90.00"), _d("10.00")) for i in range(3)], ITEM_SCHEMA)
    pays = spark.createDataFrame([("o0", 1, "boleto", 1, _d("100.01")), ("o1", 1, "boleto", 1, _d("100.02"))], PAY_SCHEMA)
    rows = {r.order_id: r for r in finance.order_reconciliation(orders, items, pays).collect()}
    assert not rows["o0"].anomaly_amount_mismatch
    assert rows["o1"].anomaly_amount_mismatch
    assert rows["o2"].anomaly_amount_mismatch and rows["o2"].anomaly_no_payment and rows["o2"].anomaly_delivered_no_payment


def test_fragmentation_threshold(spark):
    t = dt.datetime(2018, 1, 1)
    orders = spark.createDataFrame([("a", "c", "delivered", t), ("b", "c", "delivered", t)], ORDER_SCHEMA)
    pays = spark.createDataFrame(
        [("a", i, "voucher", 1, _d("1.00")) for i in range(10)] + [("b", i, "voucher", 1, _d("1.00")) for i in range(11)],
        PAY_SCHEMA,
    )
    got = {r.order_id: r.has_fragmented_vouchers for r in finance.flag_fragmented_payments(orders, pays).collect()}
    assert got == {"a": False, "b": True}


def test_corrupt_orders_and_gifts(spark):
    t = dt.datetime(2018, 1, 1)
    orders = spark.createDataFrame(
        [("s", "c", "shipped", t), ("x", "c", "canceled", t), ("d", "c", "delivered", t)], ORDER_SCHEMA
    )
    items = spark.createDataFrame([("d", 1, "p", "q", t, _d("1.00"), _d("1.00"))], ITEM_SCHEMA)
    pays = spark.createDataFrame([("s", 1, "boleto", 1, _d("5.00")), ("x", 1, "boleto", 1, _d("5.00"))], PAY_SCHEMA)
    for c in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"):
        orders = orders.withColumn(c, F.lit(None).cast("timestamp_ntz"))
    cleaned, _, repaired = finance.financial_cleaning(orders, items, pays)
    got = {r.order_id: r.is_gift_order for r in cleaned.collect()}
    assert got == {"x": False, "d": True}
    assert [r.order_id for r in repaired.collect()] == ["x"]


def test_unit_repairs(spark):
    products = spark.createDataFrame(
        [("a", "x", 1, 1, 1, 2000, 20, 20, 20), ("b", "x", 1, 1, 1, 60000, 1, 1, 1)],
        "product_id string, product_category_name string, product_name_lenght int, product_description_lenght int, "
        "product_photos_qty int, product_weight_g int, product_length_cm int, product_height_cm int, product_width_cm int",
    )
    rows = {r.product_id: r for r in audits.repair_units(products).collect()}
    assert rows["a"].product_weight_g == 2_000_000
    assert rows["b"].product_length_cm == 10 and rows["b"].density_g_per_cm3 == 60.0


def test_review_one_hour_boundary(spark):
    purchase = dt.datetime(2018, 1, 1, 12)
    orders = spark.createDataFrame([("o", "c", "delivered", purchase)], ORDER_SCHEMA).withColumn(
        "order_delivered_customer_date", F.lit(None).cast("timestamp_ntz")
    )
    reviews = spark.createDataFrame(
        [
            ("r1", "o", 5, None, None, purchase - dt.timedelta(minutes=60), None),
            ("r2", "o", 5, None, None, purchase - dt.timedelta(minutes=61), None),
            ("r3", "unknown", 1, "t", None, purchase, purchase),
        ],
        "review_id string, order_id string, review_score int, review_comment_title string, review_comment_message string, "
        "review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz",
    )
    rows = {r.review_id: r for r in audits.review_anomalies(reviews, orders).collect()}
    assert not rows["r1"].anomaly_review_before_purchase
    assert rows["r2"].anomaly_review_before_purchase
    assert rows["r3"].order_status is None and not rows["r3"].review_before_shipping and not rows["r3"].is_silent_review
