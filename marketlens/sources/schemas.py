"""Declared schemas of the nine raw tables and of the seven warehouse tables.

Raw tables are read with these schemas instead of inferring types, so a
malformed value becomes null rather than changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)
S = T.StringType()
I = T.IntegerType()
D = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", S),
        ("customer_id", S),
        ("order_status", S),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "shop_order_items": _schema(
        ("order_id", S),
        ("order_item_id", I),
        ("product_id", S),
        ("seller_id", S),
        ("shipping_limit_date", TS),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "shop_payments": _schema(
        ("order_id", S),
        ("payment_sequential", I),
        ("payment_type", S),
        ("payment_installments", I),
        ("payment_value", MONEY),
    ),
    "shop_reviews": _schema(
        ("review_id", S),
        ("order_id", S),
        ("review_score", I),
        ("review_comment_title", S),
        ("review_comment_message", S),
        ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
    ),
    "shop_customers": _schema(
        ("customer_id", S),
        ("customer_unique_id", S),
        ("customer_zip_code_prefix", I),
        ("customer_city", S),
        ("customer_state", S),
    ),
    "shop_sellers": _schema(
        ("seller_id", S),
        ("seller_zip_code_prefix", I),
        ("seller_city", S),
        ("seller_state", S),
    ),
    "shop_products": _schema(
        ("product_id", S),
        ("product_category_name", S),
        ("product_name_lenght", I),
        ("product_description_lenght", I),
        ("product_photos_qty", I),
        ("product_weight_g", I),
        ("product_length_cm", I),
        ("product_height_cm", I),
        ("product_width_cm", I),
    ),
    "shop_geolocation": _schema(
        ("geolocation_zip_code_prefix", I),
        ("geolocation_lat", D),
        ("geolocation_lng", D),
        ("geolocation_city", S),
        ("geolocation_state", S),
    ),
    "shop_category_translation": _schema(
        ("product_category_name", S),
        ("product_category_name_english", S),
    ),
}

COORD = T.DecimalType(9, 6)
SPREAD = T.DecimalType(9, 2)
B = T.BooleanType()

# Target schemas of the warehouse tables; columns are matched by name.
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "orders": _schema(
        *[(f.name, f.dataType) for f in RAW_SCHEMAS["shop_orders"].fields],
        ("is_gift_order", B),
        ("gift_reason", S),
        ("has_fragmented_vouchers", B),
    ),
    "order_items": _schema(
        *[(f.name, f.dataType) for f in RAW_SCHEMAS["shop_order_items"].fields],
        ("icms_value", MONEY),
        ("is_gift_item", B),
    ),
    "payments": _schema(
        *[(f.name, f.dataType) for f in RAW_SCHEMAS["shop_payments"].fields],
        ("is_free_voucher", B),
        ("anomaly_zero_amount", B),
        ("anomaly_zero_installments", B),
    ),
    "reviews": RAW_SCHEMAS["shop_reviews"],
    "customers": _schema(
        ("customer_id", S),
        ("customer_unique_id", S),
        ("customer_zip_code_prefix", I),
        ("customer_state", S),
        ("original_city_name", S),
        ("standardized_city_name", S),
        ("city_name_standardized", B),
        ("avg_latitude", COORD),
        ("avg_longitude", COORD),
        ("geo_coordinate_samples", I),
        ("geo_data_quality", S),
        ("lat_spread_km", SPREAD),
        ("lon_spread_km", SPREAD),
    ),
    "sellers": _schema(
        ("seller_id", S),
        ("seller_zip_code_prefix", I),
        ("seller_state", S),
        ("original_city_name", S),
        ("standardized_city_name", S),
        ("was_standardized", B),
        ("anomaly_numeric_city", B),
        ("anomaly_contains_slashes", B),
        ("anomaly_contains_commas", B),
        ("anomaly_contains_brasil", B),
        ("anomaly_too_short", B),
        ("avg_latitude", COORD),
        ("avg_longitude", COORD),
        ("geo_coordinate_samples", I),
        ("geo_data_quality", S),
        ("lat_spread_km", SPREAD),
        ("lon_spread_km", SPREAD),
    ),
    "products": _schema(
        ("product_id", S),
        ("product_category_name", S),
        ("product_category_name_english", S),
        ("product_name_length", I),
        ("product_description_length", I),
        ("product_photos_qty", I),
        ("product_weight_g", I),
        ("product_length_cm", I),
        ("product_height_cm", I),
        ("product_width_cm", I),
    ),
}
