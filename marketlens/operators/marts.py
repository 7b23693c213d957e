"""Wide and per-seller tables for analysts.

Exactly repeated rows of every table count once. Items are de-duplicated on a partitioning by order, which the joins
with orders reuse; sellers are summed map-side, so a dominant seller does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expr import distinct_rows, flag, fractional_days_between, money_sum, ratio_percent
from marketlens.operators import geo
from marketlens.operators.cleaning import translate_categories
from marketlens.operators.kpi import unique_orders


def _is_late() -> Column:
    """Delivered to the customer after the estimated date."""
    return flag((F.col("order_status") == "delivered") & (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")))


def seller_delivery_performance(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: delivered orders, revenue, share of late deliveries and mean review score.

    An order with several sellers counts for each of them. Scores outside 1 to 5 are ignored.
    """
    delivered = unique_orders(orders, "order_status", "order_delivered_customer_date", "order_estimated_delivery_date").where(
        "order_status = 'delivered'").select("order_id", _is_late().alias("late"))
    valid = reviews.where("review_score between 1 and 5").select("order_id", "review_id", "review_score")
    scores = distinct_rows(valid, "order_id").groupBy("order_id").agg(F.sum("review_score").alias("points"), F.count("review_score").alias("reviews"))
    parcels = distinct_rows(items, "order_id").groupBy("order_id", "seller_id").agg(F.sum("price").alias("price"))
    return parcels.join(delivered, "order_id").join(scores, "order_id", "left").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(money_sum("price"), F.lit(0).cast("decimal(20,2)")).alias("revenue"),
        ratio_percent(F.count_if("late"), F.count(F.lit(1))).alias("late_percent"),
        F.try_divide(F.sum("points").cast("double"), F.sum("reviews").cast("double")).alias("avg_review_score"),
    )


def sales_mart(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, products: DataFrame,
               zip_ref: DataFrame, translation: DataFrame) -> DataFrame:
    """Every item of a known order with its order, buyer, seller, standardised cities and English category."""
    sales = unique_orders(orders, "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")
    sales = sales.select("order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("purchase_date"), "order_status", _is_late().alias("is_late"))
    buyers = geo.customer_city_standardize(customers.dropDuplicates(["customer_id"]), zip_ref).select(
        "customer_id", "customer_unique_id", "customer_state", F.col("standardized_city_name").alias("customer_city"))
    shops = geo.seller_city_standardize(sellers.dropDuplicates(["seller_id"]), zip_ref).select(
        "seller_id", "seller_state", F.col("standardized_city_name").alias("seller_city"))
    categories = translate_categories(products.dropDuplicates(["product_id"]), translation).select("product_id", "product_category_name_english")
    wide = distinct_rows(items, "order_id").join(sales, "order_id").join(buyers, "customer_id", "left")
    return wide.join(shops, "seller_id", "left").join(categories, "product_id", "left").select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value", "purchase_date", "order_status", "is_late",
        "customer_unique_id", "customer_state", "customer_city", "seller_state", "seller_city", "product_category_name_english")


EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Distance between two points in degrees, by the haversine formula, on which equal points are exactly 0 apart."""
    half = lambda a, b: F.sin((F.radians(b) - F.radians(a)) / 2)
    h = half(lat_a, lat_b) ** 2 + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lng_a, lng_b) ** 2
    # Rounding can lift opposite points just above 1; a missing coordinate gives no distance.
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def delivery_routes(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller state and customer state: delivered parcels, their mean distance, freight and delivery time, and the share of late ones.

    A parcel is everything that one seller sends for one order. ``customers`` and ``sellers`` come with the mean coordinates of
    their zip prefix.
    """
    delivered = unique_orders(orders, "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")
    delivered = delivered.where("order_status = 'delivered'").select(
        "order_id", "customer_id", _is_late().alias("late"), fractional_days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("days"))
    parcels = distinct_rows(items, "order_id").groupBy("order_id", "seller_id").agg(F.coalesce(F.sum("freight_value"), F.lit(0)).alias("freight"))
    place = lambda people, kind: people.dropDuplicates([f"{kind}_id"]).select(
        f"{kind}_id", f"{kind}_state", F.col("avg_latitude").alias(f"{kind}_lat"), F.col("avg_longitude").alias(f"{kind}_lng"))
    sent = parcels.join(delivered, "order_id").join(place(customers, "customer"), "customer_id").join(place(sellers, "seller"), "seller_id")
    parcel_count = F.count(F.lit(1))
    return sent.groupBy("seller_state", "customer_state").agg(
        parcel_count.alias("parcel_count"),
        F.avg(great_circle_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")).alias("avg_distance_km"),
        F.try_divide(F.sum("freight").cast("double"), parcel_count.cast("double")).alias("avg_freight"),
        F.avg("days").alias("avg_delivery_days"),
        ratio_percent(F.count_if("late"), parcel_count).alias("late_percent"))


# ------------------------------------------------ reference SQL (DuckDB dialect)

DELIVERY_ROUTES_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered'),
p AS (SELECT order_id, seller_id, coalesce(sum(freight_value), 0)::DOUBLE AS freight FROM (SELECT DISTINCT * FROM shop_order_items) GROUP BY 1, 2),
c AS (SELECT DISTINCT customer_id, customer_state, avg_latitude AS lat, avg_longitude AS lng FROM ({geo.CUSTOMERS_GEO_ENRICH_SQL})),
s AS (SELECT DISTINCT seller_id, seller_state, avg_latitude AS lat, avg_longitude AS lng FROM ({geo.SELLERS_GEO_ENRICH_SQL}))
SELECT seller_state, customer_state, count(*) AS parcel_count,
       avg(2 * 6371 * asin(sqrt(least(1, sin(radians(c.lat - s.lat) / 2) ^ 2
           + cos(radians(s.lat)) * cos(radians(c.lat)) * sin(radians(c.lng - s.lng) / 2) ^ 2))))
           FILTER (s.lat IS NOT NULL AND s.lng IS NOT NULL AND c.lat IS NOT NULL AND c.lng IS NOT NULL) AS avg_distance_km,
       avg(freight) AS avg_freight,
       avg(date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0::DOUBLE) AS avg_delivery_days,
       100.0::DOUBLE * count(*) FILTER (order_delivered_customer_date > order_estimated_delivery_date) / count(*) AS late_percent
FROM p JOIN o USING (order_id) JOIN c USING (customer_id) JOIN s USING (seller_id) GROUP BY 1, 2
"""

SELLER_DELIVERY_PERFORMANCE_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered'),
r AS (SELECT order_id, sum(review_score) AS points, count(*) AS n
      FROM (SELECT DISTINCT order_id, review_id, review_score FROM shop_reviews WHERE review_score BETWEEN 1 AND 5) GROUP BY 1),
p AS (SELECT order_id, seller_id, sum(price) AS price FROM (SELECT DISTINCT * FROM shop_order_items) GROUP BY 1, 2)
SELECT seller_id, count(*) AS order_count, CAST(coalesce(sum(price), 0) AS DECIMAL(20,2)) AS revenue,
       100.0::DOUBLE * count(*) FILTER (order_delivered_customer_date > order_estimated_delivery_date) / count(*) AS late_percent,
       sum(points)::DOUBLE / sum(n) AS avg_review_score
FROM p JOIN o USING (order_id) LEFT JOIN r USING (order_id) GROUP BY 1
"""

SALES_MART_SQL = f"""
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
       CAST(o.order_purchase_timestamp AS DATE) AS purchase_date, o.order_status,
       coalesce(o.order_status = 'delivered' AND o.order_delivered_customer_date > o.order_estimated_delivery_date, false) AS is_late,
       c.customer_unique_id, c.customer_state, c.standardized_city_name AS customer_city,
       s.seller_state, s.standardized_city_name AS seller_city, t.product_category_name_english
FROM (SELECT DISTINCT * FROM shop_order_items) i
JOIN (SELECT DISTINCT * FROM shop_orders) o USING (order_id)
LEFT JOIN (SELECT DISTINCT * FROM ({geo.CUSTOMER_CITY_STANDARDIZE_SQL})) c ON c.customer_id = o.customer_id
LEFT JOIN (SELECT DISTINCT * FROM ({geo.SELLER_CITY_STANDARDIZE_SQL})) s ON s.seller_id = i.seller_id
LEFT JOIN (SELECT DISTINCT * FROM shop_products) p ON p.product_id = i.product_id
LEFT JOIN shop_category_translation t ON t.product_category_name = p.product_category_name
"""
