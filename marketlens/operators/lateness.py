"""Which new orders will arrive late, learned from past deliveries."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expr import distinct_rows, flag, fractional_days_between
from marketlens.operators.kpi import unique_orders

DAYS_TO_SCORE = 90
FEATURES = ["promised_days", "log_promised_days", "item_count", "freight", "other_state"]


def _features(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """What is known of an order when it is placed; orders without items get zeros."""
    states = sellers.select("seller_id", "seller_state").dropDuplicates(["seller_id"])
    parcels = distinct_rows(items, "order_id").join(states, "seller_id", "left").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"), F.sum("freight_value").alias("freight"), F.min("seller_state").alias("_from"), F.max("seller_state").alias("_last"))
    homes = customers.select("customer_id", "customer_state").dropDuplicates(["customer_id"])
    promised = fractional_days_between("order_purchase_timestamp", "order_estimated_delivery_date")
    sales = unique_orders(orders, "customer_id", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")
    known = sales.join(parcels, "order_id", "left").join(homes, "customer_id", "left").withColumns({
        "promised_days": promised, "log_promised_days": F.log1p(F.greatest(promised, F.lit(0))),
        "other_state": flag((F.col("_from") != F.col("customer_state")) | (F.col("_last") != F.col("customer_state")))})
    is_late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    return known.select("order_id", "order_purchase_timestamp", "order_delivered_customer_date", is_late.alias("is_late"),
                        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])


def late_delivery_risk(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Whether each order of the last 90 days came late, if it came, and how likely that was by all deliveries before these days.

    A logistic regression is fitted by Spark over all past deliveries. Without any, every order gets a probability of one half.
    """
    latest = F.to_date(F.max("order_purchase_timestamp"))
    start = orders.agg(F.date_sub(latest, DAYS_TO_SCORE).cast("timestamp_ntz")).first()[0]
    known = _features(orders, items, customers, sellers)
    past = known.where(F.col("order_delivered_customer_date") < F.lit(start)).withColumn("label", F.col("is_late").cast("double")).where("label is not null")
    recent = known.where(F.col("order_purchase_timestamp") >= F.lit(start))
    if past.isEmpty():
        return recent.select("order_id", "is_late", F.lit(0.5).alias("late_probability"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(vectors.transform(past))
    # The model itself cannot be sent to tasks once the session has observed metrics: its training summary holds the session.
    score = sum((F.col(c) * F.lit(float(w)) for c, w in zip(FEATURES, model.coefficients)), F.lit(model.intercept))
    return recent.select("order_id", "is_late", (1 / (1 + F.exp(-score))).alias("late_probability"))
