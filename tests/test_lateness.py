import os

from pyspark.sql import Observation
from pyspark.sql import functions as F

from marketlens.operators import lateness
from marketlens.plans import marts as jobs
from marketlens.sources.catalog import CUSTOMERS, ITEMS, ORDERS, SELLERS, load_catalog


def test_predictions_beat_the_usual_share(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = jobs.late_delivery_risk(spark, root)
    orders = load_catalog(spark, root)[ORDERS].dropDuplicates(["order_id"])
    start = orders.select(F.date_sub(F.to_date(F.max("order_purchase_timestamp")), 90)).first()[0]
    usual = orders.where(F.col("order_delivered_customer_date") < F.lit(start)).select(
        F.avg((F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).cast("int"))).first()[0]
    late = F.col("is_late").cast("int")
    n, different, error, usual_error = scored.select(
        F.count("*"), F.count_distinct("order_id"), F.avg((F.col("late_probability") - late) ** 2), F.avg((F.lit(usual) - late) ** 2)).first()
    assert n == different == orders.where(F.col("order_purchase_timestamp") >= F.lit(start)).count()
    assert error < 0.9 * usual_error


def test_later_deliveries_change_no_prediction(spark, sf0001):
    tables = load_catalog(spark, sf0001)
    orders, others = tables[ORDERS], [tables[t] for t in (ITEMS, CUSTOMERS, SELLERS)]
    start = orders.select(F.date_sub(F.to_date(F.max("order_purchase_timestamp")), 90)).first()[0]
    arrived = F.col("order_delivered_customer_date")
    before = orders.withColumn("order_delivered_customer_date", F.when(arrived < F.lit(start), arrived))
    a, b = ({r.order_id: r.late_probability for r in lateness.late_delivery_risk(o, *others).collect()} for o in (orders, before))
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-6 for k in a)
    unknown = orders.withColumn("order_delivered_customer_date", F.lit(None).cast("timestamp_ntz"))
    assert {tuple(r)[1:] for r in lateness.late_delivery_risk(unknown, *others).collect()} == {(None, 0.5)}
    assert lateness.late_delivery_risk(orders.where("false"), *others).count() == 0


def test_works_in_a_session_that_observed_metrics(spark, sf0001):
    rows = Observation()
    spark.range(3).observe(rows, F.count("id").alias("n")).collect()
    assert rows.get == {"n": 3}
    scored = jobs.late_delivery_risk(spark, sf0001).collect()
    assert scored and all(0 < r.late_probability < 1 for r in scored)
