"""Data-quality profiling reports over a folder of marketplace tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import customers as cust
from marketlens.operators import quality
from marketlens.session import lasting_path
from marketlens.sources.catalog import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    load_catalog,
    read_table,
)
from marketlens.sources.documents import write_document


def missing_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_values(load_catalog(spark, root))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.column_profile(load_catalog(spark, root))


def column_profile_approx(spark: SparkSession, root: str) -> DataFrame:
    return quality.column_profile(load_catalog(spark, root), approx=True)


def date_columns(spark: SparkSession, root: str) -> DataFrame:
    return quality.date_columns(load_catalog(spark, root))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_rows(load_catalog(spark, root))


def duplicate_columns(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_columns(load_catalog(spark, root))


def date_consistency(spark: SparkSession, root: str) -> DataFrame:
    return quality.date_consistency(read_table(spark, root, ORDERS))


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    return quality.iqr_outliers(load_catalog(spark, root))


def iqr_outliers_approx(spark: SparkSession, root: str) -> DataFrame:
    return quality.iqr_outliers(load_catalog(spark, root), approx=True)


def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_summary(load_catalog(spark, root))


def cleaning_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return quality.cleaning_recommendations(load_catalog(spark, root))


def missing_by_status(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_by_group(read_table(spark, root, ORDERS), quality.MISSING_BY_STATUS_COLUMNS, "order_status")


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    parts = [
        quality.value_counts(read_table(spark, root, ORDERS), "order_status"),
        quality.value_counts(read_table(spark, root, PAYMENTS), "payment_type"),
        quality.value_counts(read_table(spark, root, REVIEWS), "review_score"),
        quality.value_counts(read_table(spark, root, CUSTOMERS), "customer_state", top=5),
        quality.value_counts(read_table(spark, root, SELLERS), "seller_state", top=5),
    ]
    return quality.union_all(parts)


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    orders, customers = read_table(spark, root, ORDERS), read_table(spark, root, CUSTOMERS)
    measures = {
        "price": (read_table(spark, root, ITEMS), "price"),
        "total_payment": (cust.person_totals(read_table(spark, root, PAYMENTS), orders, customers), "total_payment"),
        "days_since_previous": (cust.order_intervals(orders, customers), "days_since_previous"),
    }
    return quality.describe_measures(measures)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    products = read_table(spark, root, PRODUCTS)
    cols = [f.name for f in products.schema.fields if f.dataType.simpleString() == "int"]
    return quality.correlation_matrix(products, cols)


def cramers_v(spark: SparkSession, root: str) -> DataFrame:
    return quality.cramers_v(read_table(spark, root, PAYMENTS), "payment_type", "payment_installments")


def data_quality_report(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the data-quality report, as a table and as a document, below ``target`` and return its findings."""
    target = target or lasting_path(spark, "data-quality", root)
    return write_document(quality.data_quality_report(load_catalog(spark, root)), "column_name", "Data quality", target)
