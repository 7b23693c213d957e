"""Financial reconciliation, repair and product/review audit reports over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import audits, finance
from marketlens.sources.catalog import ITEMS, ORDERS, PAYMENTS, PRODUCTS, REVIEWS, read_table


def _oip(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return read_table(spark, root, ORDERS), read_table(spark, root, ITEMS), read_table(spark, root, PAYMENTS)


def order_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return finance.order_reconciliation(*_oip(spark, root))


def payment_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return finance.payment_anomalies(read_table(spark, root, PAYMENTS))


def top_discrepancies(spark: SparkSession, root: str) -> DataFrame:
    return finance.top_discrepancies(order_reconciliation(spark, root))


def duplicate_item_keys(spark: SparkSession, root: str) -> DataFrame:
    return finance.duplicate_members(read_table(spark, root, ITEMS), finance.ITEM_KEY)


def items_drop_repeated_keys(spark: SparkSession, root: str) -> DataFrame:
    return finance.items_drop_repeated_keys(read_table(spark, root, ITEMS))


def payments_drop_repeated_keys(spark: SparkSession, root: str) -> DataFrame:
    return finance.payments_drop_repeated_keys(read_table(spark, root, PAYMENTS))


def financial_anomaly_report(spark: SparkSession, root: str) -> DataFrame:
    orders, items, payments = _oip(spark, root)
    return finance.financial_anomaly_report(finance.order_reconciliation(orders, items, payments), items, payments)


def drop_corrupt_orders(spark: SparkSession, root: str) -> DataFrame:
    """The payments that remain once shipped orders without items are removed."""
    return finance.drop_corrupt_orders(*_oip(spark, root))[1]


def orders_without_corrupt(spark: SparkSession, root: str) -> DataFrame:
    """The orders that remain once shipped orders without items are removed."""
    return finance.drop_corrupt_orders(*_oip(spark, root))[0]


def flag_gift_orders(spark: SparkSession, root: str) -> DataFrame:
    out = finance.flag_gift_orders(read_table(spark, root, ORDERS), read_table(spark, root, PAYMENTS))
    return out.select("order_id", "order_status", "is_gift_order", "gift_reason")


def repair_payments(spark: SparkSession, root: str) -> DataFrame:
    return finance.repair_payments(read_table(spark, root, PAYMENTS))


def estimate_tax(spark: SparkSession, root: str) -> DataFrame:
    return finance.estimate_tax(read_table(spark, root, ITEMS), read_table(spark, root, PAYMENTS))


def flag_fragmented_payments(spark: SparkSession, root: str) -> DataFrame:
    out = finance.flag_fragmented_payments(read_table(spark, root, ORDERS), read_table(spark, root, PAYMENTS))
    return out.select("order_id", "payment_rows", "has_fragmented_vouchers")


def financial_cleaning(spark: SparkSession, root: str) -> DataFrame:
    return finance.financial_cleaning(*_oip(spark, root))[0]


def financial_cleaning_report(spark: SparkSession, root: str) -> DataFrame:
    return finance.financial_cleaning_report(*_oip(spark, root))


def product_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return audits.product_anomalies(read_table(spark, root, PRODUCTS))


def repair_units(spark: SparkSession, root: str) -> DataFrame:
    return audits.repair_units(read_table(spark, root, PRODUCTS))


def review_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return audits.review_anomalies(read_table(spark, root, REVIEWS), read_table(spark, root, ORDERS))


def product_review_report(spark: SparkSession, root: str) -> DataFrame:
    return audits.product_review_report(
        read_table(spark, root, PRODUCTS), read_table(spark, root, REVIEWS), read_table(spark, root, ORDERS)
    )
