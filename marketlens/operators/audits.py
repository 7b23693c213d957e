"""Product and review audits: sizes, densities, units, review timing and silence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expr import flag, fractional_days_between
from marketlens.operators.kpi import unique_orders

# Categories of goods without a physical size, by their catalogue name. The
# names are English while the catalogue column is Portuguese, so most never
# match; the list is an argument.
DIGITAL_CATEGORIES = (
    "cds_dvds_musicals",
    "dvds_blu_ray",
    "electronics",
    "audio",
    "telephony",
    "computers",
    "computers_accessories",
    "pc_gamer",
)

SIDES = ("product_length_cm", "product_height_cm", "product_width_cm")


def _volume(length, height, width):
    all_positive = (length > 0) & (height > 0) & (width > 0)
    return F.when(all_positive, length.cast("long") * height.cast("long") * width.cast("long"))


def _density(weight, volume):
    return F.when((weight > 0) & volume.isNotNull(), weight.cast("double") / volume.cast("double"))


def product_anomalies(products: DataFrame, digital: tuple[str, ...] = DIGITAL_CATEGORIES) -> DataFrame:
    """Volume, density and six flags per product; a comparison with a missing value is false."""
    length, height, width = (F.col(c) for c in SIDES)
    weight = F.col("product_weight_g")
    out = products.withColumn("volume_cm3", _volume(length, height, width))
    out = out.withColumn("density_g_per_cm3", _density(weight, F.col("volume_cm3")))
    is_digital = flag(F.col("product_category_name").isin(*digital))
    density = F.col("density_g_per_cm3")
    return out.select(
        "product_id",
        "product_category_name",
        "volume_cm3",
        "density_g_per_cm3",
        is_digital.alias("is_digital_product"),
        flag(~is_digital & (length.isNull() | height.isNull() | width.isNull())).alias("anomaly_missing_physical_dimensions"),
        flag(~is_digital & (weight == 0)).alias("anomaly_zero_weight_physical_product"),
        flag(density > 20).alias("anomaly_implausible_density"),
        flag((density < 0.001) & (weight > 100)).alias("anomaly_suspiciously_low_density"),
        flag(F.col("product_photos_qty").isNull() | (F.col("product_photos_qty") == 0)).alias("anomaly_no_photos"),
        F.col("product_category_name").isNull().alias("anomaly_missing_translation"),
    )


def repair_units(
    products: DataFrame,
    mm_density: float = 50_000,
    mm_max_length: int = 5,
    kg_density: float = 10,
    kg_min_weight: int = 1_000,
) -> DataFrame:
    """Sides that look like millimetres are multiplied by 10, weights that look like kilograms by 1000.

    Both suspicions are judged on the values before any correction; volume
    and density are recomputed after each correction.
    """
    length, height, width = (F.col(c) for c in SIDES)
    weight = F.col("product_weight_g")
    vol0 = _volume(length, height, width)
    dens0 = _density(weight, vol0)
    mm = flag((dens0 > mm_density) & (length > 0) & (length < mm_max_length))
    kg = flag((dens0 < kg_density) & (weight > kg_min_weight))
    staged = products.select(
        "product_id",
        weight.cast("long").alias("_w"),
        length.alias("_l"),
        height.alias("_h"),
        width.alias("_wd"),
        mm.alias("suspected_mm_units"),
        kg.alias("suspected_kg_weight"),
    )

    def fix_side(c: str):
        return F.when(F.col("suspected_mm_units"), F.col(c) * 10).otherwise(F.col(c)).cast("int")

    staged = staged.select(
        "product_id",
        F.when(F.col("suspected_kg_weight"), F.col("_w") * 1000).otherwise(F.col("_w")).alias("product_weight_g"),
        fix_side("_l").alias("product_length_cm"),
        fix_side("_h").alias("product_height_cm"),
        fix_side("_wd").alias("product_width_cm"),
        "suspected_mm_units",
        "suspected_kg_weight",
    )
    staged = staged.withColumn(
        "volume_cm3", _volume(F.col("product_length_cm"), F.col("product_height_cm"), F.col("product_width_cm"))
    )
    staged = staged.withColumn("density_g_per_cm3", _density(F.col("product_weight_g"), F.col("volume_cm3")))
    return staged.select(
        "product_id",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        "volume_cm3",
        "density_g_per_cm3",
        "suspected_mm_units",
        "suspected_kg_weight",
    )


def review_anomalies(reviews: DataFrame, orders: DataFrame, slow_days: float = 30) -> DataFrame:
    """Each review timed against its order, with six flags; unknown orders raise only review flags."""
    o = unique_orders(orders, "order_status", "order_purchase_timestamp", "order_delivered_customer_date")
    j = reviews.join(o, "order_id", "left")
    created = F.col("review_creation_date")
    answered = F.col("review_answer_timestamp")
    response = fractional_days_between(created, answered)
    status = F.col("order_status")
    return j.select(
        "review_id",
        "order_id",
        "review_score",
        "order_status",
        response.alias("response_days"),
        fractional_days_between(F.col("order_delivered_customer_date"), created).alias("days_after_delivery"),
        flag(created < F.col("order_purchase_timestamp") - F.expr("INTERVAL 1 HOUR")).alias("anomaly_review_before_purchase"),
        flag((status == "canceled") & (F.col("review_score") <= 2)).alias("anomaly_negative_review_after_cancellation"),
        (F.col("review_comment_title").isNull() & F.col("review_comment_message").isNull()).alias("is_silent_review"),
        answered.isNull().alias("no_seller_response"),
        flag(response > slow_days).alias("slow_seller_response"),
        flag(status.isin("created", "approved", "canceled")).alias("review_before_shipping"),
    )


PRODUCT_FLAGS = (
    "anomaly_missing_physical_dimensions",
    "anomaly_zero_weight_physical_product",
    "anomaly_implausible_density",
    "anomaly_suspiciously_low_density",
    "anomaly_no_photos",
    "anomaly_missing_translation",
    "is_digital_product",
)
UNIT_FLAGS = ("suspected_mm_units", "suspected_kg_weight")
REVIEW_FLAGS = (
    "anomaly_review_before_purchase",
    "anomaly_negative_review_after_cancellation",
    "is_silent_review",
    "no_seller_response",
    "slow_seller_response",
    "review_before_shipping",
)


def _flag_counts(df: DataFrame, entity: str, flags: tuple[str, ...], total: bool = True) -> DataFrame:
    aggs = ([F.count(F.lit(1)).alias("total")] if total else []) + [F.count_if(F.col(f)).alias(f) for f in flags]
    wide = df.agg(*aggs)
    names = (["total"] if total else []) + list(flags)
    return wide.select(
        F.lit(entity).alias("entity"),
        F.inline(F.array(*[F.struct(F.lit(n).alias("flag"), F.col(n).cast("long").alias("rows")) for n in names])),
    )


def product_review_report(products: DataFrame, reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Totals and flag counts of products (anomalies and unit suspicions) and reviews, long format."""
    p = _flag_counts(product_anomalies(products), "products", PRODUCT_FLAGS)
    u = _flag_counts(repair_units(products), "products", UNIT_FLAGS, total=False)
    r = _flag_counts(review_anomalies(reviews, orders), "reviews", REVIEW_FLAGS)
    return p.unionByName(u).unionByName(r)


# ------------------------------------------------ reference SQL (DuckDB dialect)

_DIGITAL_SQL = "('" + "', '".join(DIGITAL_CATEGORIES) + "')"

PRODUCT_ANOMALIES_SQL = f"""
WITH v AS (SELECT *, CASE WHEN product_length_cm > 0 AND product_height_cm > 0 AND product_width_cm > 0
                          THEN CAST(product_length_cm AS BIGINT) * product_height_cm * product_width_cm END AS volume_cm3,
                  COALESCE(product_category_name IN {_DIGITAL_SQL}, FALSE) AS is_digital_product
           FROM shop_products),
d AS (SELECT *, CASE WHEN product_weight_g > 0 AND volume_cm3 IS NOT NULL
                     THEN CAST(product_weight_g AS DOUBLE) / volume_cm3 END AS density_g_per_cm3 FROM v)
SELECT product_id, product_category_name, volume_cm3, density_g_per_cm3, is_digital_product,
       COALESCE(NOT is_digital_product AND (product_length_cm IS NULL OR product_height_cm IS NULL OR product_width_cm IS NULL), FALSE)
         AS anomaly_missing_physical_dimensions,
       COALESCE(NOT is_digital_product AND product_weight_g = 0, FALSE) AS anomaly_zero_weight_physical_product,
       COALESCE(density_g_per_cm3 > 20, FALSE) AS anomaly_implausible_density,
       COALESCE(density_g_per_cm3 < 0.001 AND product_weight_g > 100, FALSE) AS anomaly_suspiciously_low_density,
       COALESCE(product_photos_qty IS NULL OR product_photos_qty = 0, FALSE) AS anomaly_no_photos,
       product_category_name IS NULL AS anomaly_missing_translation
FROM d
"""

REPAIR_UNITS_SQL = """
WITH v AS (SELECT *, CASE WHEN product_length_cm > 0 AND product_height_cm > 0 AND product_width_cm > 0
                          THEN CAST(product_length_cm AS BIGINT) * product_height_cm * product_width_cm END AS vol0
           FROM shop_products),
d AS (SELECT *, CASE WHEN product_weight_g > 0 AND vol0 IS NOT NULL THEN CAST(product_weight_g AS DOUBLE) / vol0 END AS dens0 FROM v),
f AS (SELECT *, COALESCE(dens0 > 50000 AND product_length_cm > 0 AND product_length_cm < 5, FALSE) AS suspected_mm_units,
             COALESCE(dens0 < 10 AND product_weight_g > 1000, FALSE) AS suspected_kg_weight FROM d),
r AS (SELECT product_id,
             CAST(CASE WHEN suspected_kg_weight THEN CAST(product_weight_g AS BIGINT) * 1000 ELSE product_weight_g END AS BIGINT)
               AS product_weight_g,
             CAST(CASE WHEN suspected_mm_units THEN product_length_cm * 10 ELSE product_length_cm END AS INTEGER) AS product_length_cm,
             CAST(CASE WHEN suspected_mm_units THEN product_height_cm * 10 ELSE product_height_cm END AS INTEGER) AS product_height_cm,
             CAST(CASE WHEN suspected_mm_units THEN product_width_cm * 10 ELSE product_width_cm END AS INTEGER) AS product_width_cm,
             suspected_mm_units, suspected_kg_weight FROM f),
rv AS (SELECT *, CASE WHEN product_length_cm > 0 AND product_height_cm > 0 AND product_width_cm > 0
                      THEN CAST(product_length_cm AS BIGINT) * product_height_cm * product_width_cm END AS volume_cm3 FROM r)
SELECT product_id, product_weight_g, product_length_cm, product_height_cm, product_width_cm, volume_cm3,
       CASE WHEN product_weight_g > 0 AND volume_cm3 IS NOT NULL THEN CAST(product_weight_g AS DOUBLE) / volume_cm3 END
         AS density_g_per_cm3,
       suspected_mm_units, suspected_kg_weight
FROM rv
"""

REVIEW_ANOMALIES_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_status, order_purchase_timestamp, order_delivered_customer_date FROM shop_orders),
j AS (SELECT r.*, o.order_status, o.order_purchase_timestamp, o.order_delivered_customer_date,
             (EPOCH_US(r.review_answer_timestamp) - EPOCH_US(r.review_creation_date)) / 86400000000.0 AS response_days
      FROM shop_reviews r LEFT JOIN o ON o.order_id = r.order_id)
SELECT review_id, order_id, review_score, order_status, response_days,
       (EPOCH_US(review_creation_date) - EPOCH_US(order_delivered_customer_date)) / 86400000000.0 AS days_after_delivery,
       COALESCE(review_creation_date < order_purchase_timestamp - INTERVAL 1 HOUR, FALSE) AS anomaly_review_before_purchase,
       COALESCE(order_status = 'canceled' AND review_score <= 2, FALSE) AS anomaly_negative_review_after_cancellation,
       review_comment_title IS NULL AND review_comment_message IS NULL AS is_silent_review,
       review_answer_timestamp IS NULL AS no_seller_response,
       COALESCE(response_days > 30, FALSE) AS slow_seller_response,
       COALESCE(order_status IN ('created', 'approved', 'canceled'), FALSE) AS review_before_shipping
FROM j
"""

PRODUCT_REVIEW_REPORT_SQL = f"""
WITH p AS ({PRODUCT_ANOMALIES_SQL}), u AS ({REPAIR_UNITS_SQL}), r AS ({REVIEW_ANOMALIES_SQL})
SELECT 'products' AS entity, 'total' AS flag, (SELECT COUNT(*) FROM p) AS rows
{"".join(f" UNION ALL SELECT 'products', '{f}', (SELECT COUNT(*) FROM p WHERE {f})" for f in PRODUCT_FLAGS)}
{"".join(f" UNION ALL SELECT 'products', '{f}', (SELECT COUNT(*) FROM u WHERE {f})" for f in UNIT_FLAGS)}
UNION ALL SELECT 'reviews', 'total', (SELECT COUNT(*) FROM r)
{"".join(f" UNION ALL SELECT 'reviews', '{f}', (SELECT COUNT(*) FROM r WHERE {f})" for f in REVIEW_FLAGS)}
"""
