"""Zip reference, city standardisation and enrichment reports over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import geo
from marketlens.sources.catalog import CUSTOMERS, GEOLOCATION, SELLERS, read_table


def _ref(spark: SparkSession, root: str) -> DataFrame:
    return geo.zip_reference(read_table(spark, root, GEOLOCATION))


def zip_reference(spark: SparkSession, root: str) -> DataFrame:
    return _ref(spark, root)


def zip_reference_report(spark: SparkSession, root: str) -> DataFrame:
    return geo.zip_reference_report(_ref(spark, root))


def customer_city_standardize(spark: SparkSession, root: str) -> DataFrame:
    return geo.customer_city_standardize(read_table(spark, root, CUSTOMERS), _ref(spark, root))


def customers_geo_enrich(spark: SparkSession, root: str) -> DataFrame:
    return geo.customers_geo_enrich(read_table(spark, root, CUSTOMERS), _ref(spark, root))


def seller_city_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return geo.seller_city_anomalies(read_table(spark, root, SELLERS), _ref(spark, root))


def seller_city_standardize(spark: SparkSession, root: str) -> DataFrame:
    return geo.seller_city_standardize(read_table(spark, root, SELLERS), _ref(spark, root))


def sellers_geo_enrich(spark: SparkSession, root: str) -> DataFrame:
    return geo.sellers_geo_enrich(read_table(spark, root, SELLERS), _ref(spark, root))


def standardization_report(spark: SparkSession, root: str) -> DataFrame:
    ref = _ref(spark, root)
    return geo.standardization_report(
        geo.customer_city_standardize(read_table(spark, root, CUSTOMERS), ref),
        geo.seller_city_standardize(read_table(spark, root, SELLERS), ref),
    )


def seller_anomaly_report(spark: SparkSession, root: str) -> DataFrame:
    return geo.seller_anomaly_report(seller_city_anomalies(spark, root))


def geo_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    ref = _ref(spark, root)
    return geo.geo_coverage_report(
        geo.customers_geo_enrich(read_table(spark, root, CUSTOMERS), ref),
        geo.sellers_geo_enrich(read_table(spark, root, SELLERS), ref),
    )
