"""The nine marketplace tables and how to load them.

A catalog is a plain ``dict`` from table name to DataFrame. Parquet folders
are the curated form; ``marketlens.sources.csv_ingest`` turns raw CSV
exports into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDERS = "shop_orders"
ITEMS = "shop_order_items"
PAYMENTS = "shop_payments"
REVIEWS = "shop_reviews"
CUSTOMERS = "shop_customers"
SELLERS = "shop_sellers"
PRODUCTS = "shop_products"
GEOLOCATION = "shop_geolocation"
TRANSLATION = "shop_category_translation"

# Catalog order: the order tables are listed and reported in.
TABLES = (ORDERS, ITEMS, PAYMENTS, REVIEWS, CUSTOMERS, SELLERS, PRODUCTS, GEOLOCATION, TRANSLATION)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the catalog under ``root`` (``<root>/<name>.parquet``).

    Known tables are read with their declared schema, which saves opening
    every file footer to infer it; other tables take the schema of their files.
    """
    from marketlens.sources.schemas import RAW_SCHEMAS

    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def load_catalog(spark: SparkSession, root: str, names: tuple[str, ...] = TABLES) -> dict[str, DataFrame]:
    """The named tables under ``root``, lazily: nothing is read until a query runs."""
    return {name: read_table(spark, root, name) for name in names}


def register_views(catalog: dict[str, DataFrame]) -> None:
    """Expose every table of the catalog to ``spark.sql`` under its name."""
    for name, df in catalog.items():
        df.createOrReplaceTempView(name)


# Known spellings of columns in raw exports and their canonical names.
COLUMN_ALIASES = {
    "product_name_lenght": "product_name_length",
    "product_description_lenght": "product_description_length",
    "lat": "latitude",
    "lng": "longitude",
    "geolocation_lat": "latitude",
    "geolocation_lng": "longitude",
    "geolocation_zip_code_prefix": "zip_code_prefix",
    "geolocation_city": "city",
    "geolocation_state": "state",
}


def conform_columns(df: DataFrame, aliases: dict[str, str] | None = None, required: tuple[str, ...] = ()) -> DataFrame:
    """Rename known spellings to canonical names; fail when a required column is absent afterwards."""
    mapping = {k: v for k, v in (COLUMN_ALIASES if aliases is None else aliases).items() if k in df.columns}
    out = df.withColumnsRenamed(mapping) if mapping else df
    missing = [c for c in required if c not in out.columns]
    if missing:
        raise ValueError(f"required columns missing: {missing}")
    return out
