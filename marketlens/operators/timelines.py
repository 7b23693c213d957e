"""How orders and addresses stood over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.expr import ratio_percent
from marketlens.operators.kpi import unique_orders

NEVER = "9999-12-31"


def order_backlog(orders: DataFrame) -> DataFrame:
    """For every day, the orders that wait for approval, for the carrier or for delivery at its end, and those overdue.

    An order adds one to a count on the day it enters a state and takes one off on the day it leaves. These changes are summed per day
    before the running totals, so the only window runs over calendar days.
    """
    dates = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"]
    ended = F.col("order_status").isin("canceled", "unavailable") | ((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNull())
    day = lambda c: F.coalesce(F.to_date(c), F.to_date(F.lit(NEVER)))
    bought, approved, handed_over, delivered, estimated = (day(c) for c in dates)
    # A later step also ends the states before it, whatever their own dates say.
    steps = unique_orders(orders, "order_status", *dates).where(~ended).select(
        bought.alias("bought"),
        F.greatest(bought, F.least(approved, handed_over, delivered)).alias("approved"),
        F.greatest(bought, F.least(handed_over, delivered)).alias("handed_over"),
        F.greatest(bought, delivered).alias("delivered"),
        F.least(F.greatest(bought, estimated), F.greatest(bought, delivered)).alias("late"))
    names = ["awaiting_approval", "awaiting_carrier", "in_transit", "overdue"]
    change = lambda date, *by: F.struct(F.col(date).alias("backlog_date"), *[F.lit(n).alias(c) for c, n in zip(names, by)])
    changes = steps.select(F.inline(F.array(
        change("bought", 1, 0, 0, 0), change("approved", -1, 1, 0, 0), change("handed_over", 0, -1, 1, 0), change("late", 0, 0, 0, 1), change("delivered", 0, 0, -1, -1))))
    per_day = changes.groupBy("backlog_date").agg(*[F.sum(c).alias(c) for c in names])
    days = steps.agg(F.min("bought").alias("a"), F.max("bought").alias("b")).where("a is not null").select(F.explode(F.sequence("a", "b")).alias("backlog_date"))
    so_far = Window.orderBy("backlog_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(per_day, "backlog_date", "left").select("backlog_date", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in names])


def customer_address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The successive addresses of every person, from their orders, with the time in which each was valid.

    Orders are compared within a person's day, and days with one another by their first and last address. A person with a large share
    of all orders is thus spread over tasks.
    """
    homes = customers.dropDuplicates(["customer_id"]).select(
        "customer_id", "customer_unique_id", F.struct("customer_zip_code_prefix", "customer_state").alias("address"))
    rows = unique_orders(orders, "customer_id", "order_purchase_timestamp").join(homes, "customer_id").select(
        "customer_unique_id", "order_id", F.col("order_purchase_timestamp").alias("at"), F.to_date("order_purchase_timestamp").alias("day"), "address")
    in_day = Window.partitionBy("customer_unique_id", "day").orderBy("at", "order_id")
    moved = lambda before: F.when(before != F.col("address"), 1).otherwise(0)
    rows = rows.withColumn("moved", moved(F.lag("address").over(in_day)))
    rows = rows.withColumns({"moves": F.sum("moved").over(in_day.rowsBetween(Window.unboundedPreceding, 0)), "first": F.row_number().over(in_day) == 1})
    order = F.struct("at", "order_id")
    days = rows.groupBy("customer_unique_id", "day").agg(
        F.min_by("address", order).alias("address"), F.max_by("address", order).alias("last"), F.sum("moved").alias("inner"))
    by_day = Window.partitionBy("customer_unique_id").orderBy("day")
    days = days.withColumn("before", F.lag("last").over(by_day))
    days = days.withColumn("opens", F.when(F.col("before").isNull(), 1).otherwise(moved(F.col("before"))))
    days = days.select("customer_unique_id", "day", "opens", (F.sum(F.col("opens") + F.col("inner")).over(by_day) - F.col("inner")).alias("number"))
    numbered = rows.join(days, ["customer_unique_id", "day"]).withColumn("number", (F.col("number") + F.col("moves")).cast("int"))
    starts = (F.col("moved") == 1) | (F.col("first") & (F.col("opens") == 1))
    # The first order of a period also ends the period before.
    none = F.lit(None)
    own = F.struct(F.col("number").alias("period_number"), "address", F.col("at").alias("valid_from"), none.cast("timestamp_ntz").alias("valid_to"), F.lit(1).alias("n"))
    ends = F.struct((F.col("number") - 1).alias("period_number"), F.when(F.lit(False), F.col("address")).alias("address"),
                    none.cast("timestamp_ntz").alias("valid_from"), F.col("at").alias("valid_to"), F.lit(0).alias("n"))
    parts = numbered.select("customer_unique_id", F.inline(F.when(starts & (F.col("number") > 1), F.array(own, ends)).otherwise(F.array(own))))
    periods = parts.groupBy("customer_unique_id", "period_number").agg(
        F.max("address").alias("address"), F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"), F.sum("n").alias("order_count"))
    return periods.select("customer_unique_id", "period_number", "address.*", "valid_from", "valid_to", "order_count")


def seller_track_record(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """For every order and each of its sellers, what was known of the seller just before the purchase.

    Past purchases, deliveries and reviews are events that add to running totals. These are summed within a seller's day and over the
    days before, so a seller with a large share of all orders is spread over tasks.
    """
    sales = unique_orders(orders, "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")
    parcels = items.select("order_id", "seller_id").distinct().join(sales, "order_id")
    bought, delivered = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    names = ["orders", "deliveries", "late", "points", "scores"]
    nothing = [F.lit(0)] * len(names)
    # At the same moment, questions (0) come before events (1) and so do not see them.
    row = lambda at, kind, *values: F.struct(at.alias("at"), F.lit(kind).alias("kind"), *[v.cast("long").alias(n) for n, v in zip(names, values)])
    one, none = F.lit(1), F.lit(0)
    is_late = F.when(delivered > F.col("order_estimated_delivery_date"), 1).otherwise(0)
    # What happened to an order counts only once the order itself does.
    known = F.array(row(bought, 0, *nothing), row(bought, 1, one, none, none, none, none))
    arrived = F.when(delivered.isNotNull(), F.array(row(F.greatest(bought, delivered), 1, none, one, is_late, none, none))).otherwise(F.array())
    rows = parcels.select("order_id", "seller_id", F.inline(F.concat(known, arrived)))
    valid = reviews.select("order_id", "review_id", "review_score", "review_creation_date").dropDuplicates(["order_id", "review_id"]).where("review_score between 1 and 5")
    rated = parcels.select("order_id", "seller_id", "order_purchase_timestamp").join(valid, "order_id").select(
        "order_id", "seller_id", F.inline(F.array(row(F.greatest(bought, F.col("review_creation_date")), 1, none, none, none, F.col("review_score"), one))))
    rows = rows.union(rated).withColumn("day", F.to_date("at"))
    in_day = Window.partitionBy("seller_id", "day").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    days_before = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("seller_id", "day").agg(*[F.sum(n).alias(n) for n in names])
    days = days.select("seller_id", "day", *[F.coalesce(F.sum(n).over(days_before), F.lit(0)).alias(f"{n}_before") for n in names])
    asked = rows.select("order_id", "seller_id", "day", "kind", *[F.sum(n).over(in_day).alias(n) for n in names]).where("kind = 0")
    total = {n: F.col(n) + F.col(f"{n}_before") for n in names}
    return asked.join(days, ["seller_id", "day"]).select(
        "order_id", "seller_id", total["orders"].alias("past_orders"), total["deliveries"].alias("past_deliveries"),
        ratio_percent(total["late"], total["deliveries"]).alias("late_percent"),
        F.try_divide(total["points"].cast("double"), total["scores"].cast("double")).alias("avg_review_score"))


# ------------------------------------------------ reference SQL (DuckDB dialect)

ORDER_BACKLOG_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE order_status NOT IN ('canceled', 'unavailable')
           AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL)),
d AS (SELECT CAST(unnest(generate_series(min(order_purchase_timestamp)::DATE, max(order_purchase_timestamp)::DATE, INTERVAL 1 DAY)) AS DATE) AS d FROM o),
s AS (SELECT d, order_estimated_delivery_date < d + 1 AS late,
             CASE WHEN order_delivered_customer_date < d + 1 THEN 'done' WHEN order_delivered_carrier_date < d + 1 THEN 'transit'
                  WHEN order_approved_at < d + 1 THEN 'carrier' WHEN order_id IS NOT NULL THEN 'approval' END AS state
      FROM d LEFT JOIN o ON order_purchase_timestamp < d + 1)
SELECT d AS backlog_date, count(*) FILTER (state = 'approval') AS awaiting_approval, count(*) FILTER (state = 'carrier') AS awaiting_carrier,
       count(*) FILTER (state = 'transit') AS in_transit, count(*) FILTER (late AND state <> 'done') AS overdue FROM s GROUP BY 1
"""

CUSTOMER_ADDRESS_HISTORY_SQL = """
WITH o AS (SELECT DISTINCT customer_unique_id AS c, order_id, order_purchase_timestamp AS t, customer_zip_code_prefix AS z, customer_state AS s
           FROM shop_orders JOIN shop_customers USING (customer_id)),
m AS (SELECT *, coalesce((lag(z) OVER w, lag(s) OVER w) = (z, s), false) AS same FROM o WINDOW w AS (PARTITION BY c ORDER BY t, order_id)),
n AS (SELECT *, count(*) FILTER (NOT same) OVER (PARTITION BY c ORDER BY t, order_id) AS n FROM m),
p AS (SELECT c, n, any_value(z) AS z, any_value(s) AS s, min(t) AS a, count(*) AS k FROM n GROUP BY 1, 2)
SELECT c AS customer_unique_id, CAST(n AS INT) AS period_number, z AS customer_zip_code_prefix, s AS customer_state, a AS valid_from,
       lead(a) OVER (PARTITION BY c ORDER BY n) AS valid_to, k AS order_count FROM p
"""

SELLER_TRACK_RECORD_SQL = """
WITH p AS (SELECT DISTINCT seller_id, o.order_id, order_purchase_timestamp AS t, order_delivered_customer_date AS d, order_estimated_delivery_date AS e
           FROM shop_order_items i JOIN shop_orders o ON i.order_id = o.order_id),
v AS (SELECT DISTINCT order_id, review_id, review_score AS score, review_creation_date AS c FROM shop_reviews WHERE review_score BETWEEN 1 AND 5),
s AS (SELECT q.order_id, q.seller_id, avg(score) AS score FROM p q JOIN p USING (seller_id) JOIN v ON v.order_id = p.order_id WHERE p.t < q.t AND c < q.t GROUP BY 1, 2),
n AS (SELECT q.order_id, q.seller_id, count(p.order_id) AS orders, count(*) FILTER (p.d < q.t) AS arrived, count(*) FILTER (p.d < q.t AND p.d > p.e) AS late
      FROM p q LEFT JOIN p ON p.seller_id = q.seller_id AND p.t < q.t GROUP BY 1, 2)
SELECT order_id, seller_id, orders AS past_orders, arrived AS past_deliveries, 100::DOUBLE * late / nullif(arrived, 0) AS late_percent, score AS avg_review_score
FROM n LEFT JOIN s USING (order_id, seller_id)
"""
