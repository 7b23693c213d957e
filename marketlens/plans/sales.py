"""Sales and cohort reports over a folder of marketplace tables.

Each job takes the session and the folder holding the tables and returns the
report as a DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import kpi, trends
from marketlens.sources.catalog import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, TRANSLATION, read_table


def _orders_items(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, ORDERS), read_table(spark, root, ITEMS)


def revenue_daily(spark: SparkSession, root: str) -> DataFrame:
    return kpi.revenue_daily(*_orders_items(spark, root))


def revenue_daily_first_30(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's daily view: the first 30 dates ascending."""
    return kpi.revenue_daily(*_orders_items(spark, root), limit=30)


def revenue_monthly(spark: SparkSession, root: str) -> DataFrame:
    return kpi.revenue_monthly(*_orders_items(spark, root))


def revenue_yearly(spark: SparkSession, root: str) -> DataFrame:
    return kpi.revenue_yearly(*_orders_items(spark, root))


def revenue_yoy(spark: SparkSession, root: str) -> DataFrame:
    return kpi.revenue_yoy(*_orders_items(spark, root))


def revenue_yoy_calendar(spark: SparkSession, root: str) -> DataFrame:
    return kpi.revenue_yoy_calendar(*_orders_items(spark, root))


def revenue_mom(spark: SparkSession, root: str) -> DataFrame:
    return kpi.revenue_mom(*_orders_items(spark, root))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    return kpi.top_products(read_table(spark, root, ITEMS), read_table(spark, root, PRODUCTS), read_table(spark, root, TRANSLATION))


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    return kpi.top_categories(
        read_table(spark, root, ITEMS), read_table(spark, root, PRODUCTS), read_table(spark, root, TRANSLATION)
    )


def new_vs_returning(spark: SparkSession, root: str) -> DataFrame:
    return kpi.new_vs_returning(read_table(spark, root, ORDERS))


def new_vs_returning_people(spark: SparkSession, root: str) -> DataFrame:
    """The same split keyed by the person (customer_unique_id) instead of the per-order customer id."""
    return kpi.new_vs_returning(read_table(spark, root, ORDERS), "customer_unique_id", read_table(spark, root, CUSTOMERS))


def average_cart(spark: SparkSession, root: str) -> DataFrame:
    return kpi.average_cart(*_orders_items(spark, root))


def conversion_rate(spark: SparkSession, root: str) -> DataFrame:
    return kpi.conversion_rate(read_table(spark, root, ORDERS))


def headline_metrics(spark: SparkSession, root: str) -> DataFrame:
    return kpi.headline_metrics(*_orders_items(spark, root))


def rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    return kpi.rfm_segments(*_orders_items(spark, root))


def rfm_grid(spark: SparkSession, root: str) -> DataFrame:
    return kpi.rfm_grid(*_orders_items(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return kpi.cohort_retention(read_table(spark, root, ORDERS))


def retention_matrix(spark: SparkSession, root: str) -> DataFrame:
    return kpi.retention_matrix(kpi.cohort_retention(read_table(spark, root, ORDERS)))


def cohort_ltv(spark: SparkSession, root: str) -> DataFrame:
    return kpi.cohort_ltv(*_orders_items(spark, root))


def revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    return trends.revenue_forecast(*_orders_items(spark, root))


def customer_churn(spark: SparkSession, root: str) -> DataFrame:
    return trends.customer_churn(read_table(spark, root, ORDERS), read_table(spark, root, CUSTOMERS))


def rfm_segments_people(spark: SparkSession, root: str) -> DataFrame:
    """RFM top spenders keyed by the person (customer_unique_id)."""
    return kpi.rfm_segments(*_orders_items(spark, root), key="customer_unique_id", customers=read_table(spark, root, CUSTOMERS))


def cohort_retention_people(spark: SparkSession, root: str) -> DataFrame:
    """Cohort retention keyed by the person (customer_unique_id)."""
    return kpi.cohort_retention(read_table(spark, root, ORDERS), "customer_unique_id", read_table(spark, root, CUSTOMERS))


def cohort_ltv_people(spark: SparkSession, root: str) -> DataFrame:
    """Cohort lifetime value keyed by the person (customer_unique_id)."""
    return kpi.cohort_ltv(*_orders_items(spark, root), key="customer_unique_id", customers=read_table(spark, root, CUSTOMERS))
