"""Cleaning reports and curated tables over a folder of marketplace tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import cleaning
from marketlens.sources.catalog import PRODUCTS, REVIEWS, TRANSLATION, load_catalog, read_table


def dedup_exact(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.dedup_exact(load_catalog(spark, root))


def products_clean(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.products_clean(read_table(spark, root, PRODUCTS), read_table(spark, root, TRANSLATION))[0]


def reviews_clean(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.reviews_clean(read_table(spark, root, REVIEWS))


def translate_categories(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.translate_categories(read_table(spark, root, PRODUCTS), read_table(spark, root, TRANSLATION))


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.cleaning_audit(
        read_table(spark, root, PRODUCTS), read_table(spark, root, REVIEWS), read_table(spark, root, TRANSLATION)
    )
