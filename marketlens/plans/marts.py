"""Analyst tables over a folder of marketplace tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import baskets, comments, geo, lateness, marts, orphans, settlement, timelines
from marketlens.session import scratch_path
from marketlens.sources.catalog import CUSTOMERS, GEOLOCATION, ITEMS, ORDERS, PAYMENTS, PRODUCTS, REVIEWS, SELLERS, TRANSLATION, load_catalog, read_table
from marketlens.sources.warehouse import table_sink


def seller_delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    return marts.seller_delivery_performance(*(read_table(spark, root, t) for t in (ORDERS, ITEMS, REVIEWS)))


def sales_mart(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace the wide sales table at ``target`` (a new folder below the checkpoint root by default) and read it back."""
    orders, items, customers, sellers, products = (read_table(spark, root, t) for t in (ORDERS, ITEMS, CUSTOMERS, SELLERS, PRODUCTS))
    zip_ref = geo.zip_reference(read_table(spark, root, GEOLOCATION))
    table = marts.sales_mart(orders, items, customers, sellers, products, zip_ref, read_table(spark, root, TRANSLATION))
    path = target or scratch_path(spark, "sales-mart")
    table_sink(table, path)
    return spark.read.parquet(path)


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    return baskets.bought_together(read_table(spark, root, ITEMS))


def delivery_routes(spark: SparkSession, root: str) -> DataFrame:
    zip_ref = geo.zip_reference(read_table(spark, root, GEOLOCATION))
    customers = geo.customers_geo_enrich(read_table(spark, root, CUSTOMERS), zip_ref)
    sellers = geo.sellers_geo_enrich(read_table(spark, root, SELLERS), zip_ref)
    return marts.delivery_routes(read_table(spark, root, ORDERS), read_table(spark, root, ITEMS), customers, sellers)


def order_backlog(spark: SparkSession, root: str) -> DataFrame:
    return timelines.order_backlog(read_table(spark, root, ORDERS))


def customer_address_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace the address history at ``target`` (a new folder below the checkpoint root by default) and read it back."""
    path = target or scratch_path(spark, "address-history")
    table_sink(timelines.customer_address_history(read_table(spark, root, ORDERS), read_table(spark, root, CUSTOMERS)), path)
    return spark.read.parquet(path)


def seller_track_record(spark: SparkSession, root: str) -> DataFrame:
    return timelines.seller_track_record(*(read_table(spark, root, t) for t in (ORDERS, ITEMS, REVIEWS)))


def complaint_terms(spark: SparkSession, root: str) -> DataFrame:
    return comments.complaint_terms(read_table(spark, root, REVIEWS))


def seller_settlement(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace the tables ``orders`` and ``months`` below ``target`` (a new folder below the checkpoint root by default): what each
    seller is due per order, which is returned, and per month."""
    path = target or scratch_path(spark, "settlement")
    table_sink(settlement.seller_settlement(*(read_table(spark, root, t) for t in (ORDERS, ITEMS, PAYMENTS))), f"{path}/orders")
    per_order = spark.read.parquet(f"{path}/orders")
    table_sink(settlement.due_per_month(per_order), f"{path}/months")
    return per_order


def orphan_quarantine(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Split orders, items, payments and reviews into ``kept`` and ``quarantined`` tables below ``target`` (a new folder below the
    checkpoint root by default), and list the quarantined rows with their reasons."""
    path, quarantined = target or scratch_path(spark, "quarantine"), {}
    for name, rows in orphans.with_reasons(load_catalog(spark, root)).items():
        # The links of a table are looked up once; both parts come from the stored result.
        table_sink(rows, f"{path}/checked/{name}")
        checked = spark.read.parquet(f"{path}/checked/{name}")
        table_sink(checked.where("size(reasons) = 0").drop("reasons"), f"{path}/kept/{name}.parquet")
        table_sink(checked.where("size(reasons) > 0"), f"{path}/quarantined/{name}.parquet")
        quarantined[name] = spark.read.parquet(f"{path}/quarantined/{name}.parquet")
    return orphans.quarantined_rows(quarantined)


def late_delivery_risk(spark: SparkSession, root: str) -> DataFrame:
    return lateness.late_delivery_risk(*(read_table(spark, root, t) for t in (ORDERS, ITEMS, CUSTOMERS, SELLERS)))
