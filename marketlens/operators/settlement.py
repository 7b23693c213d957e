"""What each seller is due from the payments of an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.expr import distinct_rows, money_sum, month_start
from marketlens.operators.kpi import unique_orders


def seller_settlement(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Split what was paid for each order among its sellers, in proportion to their prices and freight.

    Parts are whole cents that add up to the payment: each is rounded down, and the cents left over go to the largest fractions.
    A payment that no item explains gets a row without a seller. Items are summed per order and seller before the sellers of an
    order meet, so a row count per order is at most its number of sellers.
    """
    value = F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))
    due = distinct_rows(items, "order_id").groupBy("order_id", "seller_id").agg(money_sum(value, 21).alias("items_total"))
    paid = distinct_rows(payments, "order_id").groupBy("order_id").agg(money_sum("payment_value").alias("paid"))
    # Payments stand beside the sellers of their order as one more row.
    both = due.withColumn("paid", F.lit(None).cast("decimal(20,2)")).unionByName(
        paid.select("order_id", F.lit(None).cast("string").alias("seller_id"), F.lit(None).cast("decimal(21,2)").alias("items_total"), "paid"))
    of_order = Window.partitionBy("order_id")
    cents = lambda c: (F.coalesce(c, F.lit(0)) * 100).cast("decimal(19,0)")
    both = both.withColumns({"_whole": cents(F.sum("items_total").over(of_order)), "_paid": cents(F.max("paid").over(of_order))})
    both = both.where("seller_id is not null or _whole = 0")
    # With a negative total, both sides of the division change their sign.
    product = (cents(F.col("items_total")) * F.col("_paid") * F.signum("_whole").cast("decimal(1,0)")).cast("decimal(38,0)")
    both = both.withColumn("_product", product).withColumn("_divisor", F.when(F.col("_whole") != 0, F.abs("_whole")))
    both = both.withColumn("_cut", F.pmod("_product", "_divisor").cast("decimal(19,0)"))
    both = both.withColumn("_part", F.coalesce(F.expr("cast(_product - _cut as decimal(38,0)) div _divisor"), F.lit(0)))
    left_over = F.when(F.col("_whole") != 0, F.col("_paid") - F.sum("_part").over(of_order)).otherwise(0)
    place = F.row_number().over(of_order.orderBy(F.desc("_cut"), "seller_id"))
    both = both.withColumns({"_left": left_over, "_place": place})
    part = (F.col("_part") + F.when(F.col("_place") <= F.col("_left"), 1).otherwise(0)).cast("decimal(20,2)") / 100
    months = unique_orders(orders, "order_purchase_timestamp").select("order_id", month_start("order_purchase_timestamp").alias("purchase_month"))
    return both.join(months, "order_id", "left").select(
        "order_id", "seller_id", "purchase_month", "items_total", F.coalesce("paid", part).cast("decimal(20,2)").alias("paid_amount"))


def due_per_month(settlement: DataFrame) -> DataFrame:
    """Total due per seller and purchase month; payments without a seller form groups of their own."""
    return settlement.groupBy("seller_id", "purchase_month").agg(F.count(F.lit(1)).alias("order_count"), money_sum("paid_amount").alias("paid_amount"))


# ------------------------------------------------ reference SQL (DuckDB dialect)

SELLER_SETTLEMENT_SQL = """
WITH i AS (SELECT order_id, seller_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS t FROM (SELECT DISTINCT * FROM shop_order_items) GROUP BY 1, 2),
w AS (SELECT order_id, (sum(t) * 100)::HUGEINT AS w FROM i GROUP BY 1),
p AS (SELECT order_id, (sum(payment_value) * 100)::HUGEINT AS p FROM (SELECT DISTINCT * FROM shop_payments) GROUP BY 1),
x AS (SELECT i.order_id, seller_id, t, abs(w) AS w, CASE WHEN w = 0 THEN 0 ELSE coalesce(p, 0) END AS p,
             (t * 100)::HUGEINT * coalesce(p, 0) * sign(w)::HUGEINT AS x FROM i JOIN w USING (order_id) LEFT JOIN p USING (order_id)),
r AS (SELECT *, CASE WHEN w = 0 THEN 0 ELSE ((x % w) + w) % w END AS r FROM x),
f AS (SELECT *, CASE WHEN w = 0 THEN 0 ELSE (x - r) // w END AS f FROM r),
s AS (SELECT order_id, seller_id, t, f + CASE WHEN row_number() OVER (PARTITION BY order_id ORDER BY r DESC, seller_id)
             <= p - sum(f) OVER (PARTITION BY order_id) THEN 1 ELSE 0 END AS cents FROM f
      UNION ALL SELECT order_id, NULL, NULL, p FROM p LEFT JOIN w USING (order_id) WHERE coalesce(w, 0) = 0)
SELECT order_id, seller_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month,
       CAST(t AS DECIMAL(21,2)) AS items_total, CAST(cents AS DECIMAL(22,2)) / 100 AS paid_amount
FROM s LEFT JOIN (SELECT DISTINCT order_id, order_purchase_timestamp FROM shop_orders) USING (order_id)
"""
