"""Rows whose links lead nowhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expr import flag
from marketlens.sources.catalog import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, PRODUCTS, REVIEWS, SELLERS

# What tells the rows of one order apart.
ROW_IDS = {ORDERS: None, ITEMS: "order_item_id", PAYMENTS: "payment_sequential", REVIEWS: "review_id"}


def _missing(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` with a column that tells whether ``table`` lacks their ``key``."""
    known = table.select(key).distinct().withColumn("_found", F.lit(True))
    return rows.join(known, key, "left").withColumn(f"_no_{key}", F.col("_found").isNull()).drop("_found")


def with_reasons(catalog: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Orders, items, payments and reviews with the ``reasons`` why each row has to be set aside; none for a sound row.

    A row is set aside if a row it links to is missing or set aside itself: an order of an unknown customer takes its items,
    payments and reviews along. No row is lost or merged, also if it is repeated.
    """
    def reasons(*checks: tuple[Column, str]) -> Column:
        return F.array_compact(F.array(*[F.when(flag(check), F.lit(name)) for check, name in checks]))

    orders = _missing(catalog[ORDERS], catalog[CUSTOMERS], "customer_id")
    states = orders.groupBy("order_id").agg(F.max("_no_customer_id").alias("_orphan"))
    of_order = ((F.col("_orphan").isNull(), "order_missing"), (F.col("_orphan"), "order_quarantined"))
    items = _missing(_missing(catalog[ITEMS], catalog[PRODUCTS], "product_id"), catalog[SELLERS], "seller_id").join(states, "order_id", "left")
    out = {
        ORDERS: orders.withColumn("reasons", reasons((F.col("_no_customer_id"), "customer_missing"))),
        ITEMS: items.withColumn("reasons", reasons(*of_order, (F.col("_no_product_id"), "product_missing"), (F.col("_no_seller_id"), "seller_missing"))),
    }
    for name in (PAYMENTS, REVIEWS):
        out[name] = catalog[name].join(states, "order_id", "left").withColumn("reasons", reasons(*of_order))
    return {name: rows.select(*catalog[name].columns, "reasons") for name, rows in out.items()}


def quarantined_rows(checked: dict[str, DataFrame]) -> DataFrame:
    """One row per row that was set aside: its table, order, number within the order, and reasons."""
    out = None
    for name, rows in checked.items():
        row_id = F.col(ROW_IDS[name]) if ROW_IDS[name] else F.lit(None)
        part = rows.where("size(reasons) > 0").select(F.lit(name).alias("table_name"), "order_id", row_id.cast("string").alias("row_id"), "reasons")
        out = part if out is None else out.union(part)
    return out


# ------------------------------------------------ reference SQL (DuckDB dialect)

QUARANTINED_ROWS_SQL = """
WITH bad AS (SELECT DISTINCT order_id FROM shop_orders WHERE customer_id NOT IN (SELECT customer_id FROM shop_customers)),
r AS (SELECT 'shop_orders' AS t, order_id, NULL::VARCHAR AS row_id, NULL AS p, NULL AS s FROM shop_orders
      UNION ALL SELECT 'shop_order_items', order_id, order_item_id::VARCHAR, product_id, seller_id FROM shop_order_items
      UNION ALL SELECT 'shop_payments', order_id, payment_sequential::VARCHAR, NULL, NULL FROM shop_payments
      UNION ALL SELECT 'shop_reviews', order_id, review_id, NULL, NULL FROM shop_reviews),
q AS (SELECT t AS table_name, order_id, row_id, list_filter([
        CASE WHEN t = 'shop_orders' AND order_id IN (FROM bad) THEN 'customer_missing' END,
        CASE WHEN order_id NOT IN (SELECT order_id FROM shop_orders) THEN 'order_missing' END,
        CASE WHEN t <> 'shop_orders' AND order_id IN (FROM bad) THEN 'order_quarantined' END,
        CASE WHEN t = 'shop_order_items' AND p NOT IN (SELECT product_id FROM shop_products) THEN 'product_missing' END,
        CASE WHEN t = 'shop_order_items' AND s NOT IN (SELECT seller_id FROM shop_sellers) THEN 'seller_missing' END], lambda x: x IS NOT NULL) AS reasons FROM r)
SELECT * FROM q WHERE len(reasons) > 0
"""
