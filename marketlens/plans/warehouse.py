"""Warehouse jobs: constraint checks, the typed load and the restartable raw-to-warehouse flow."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import cleaning, customers, finance, geo, kpi, quality
from marketlens.operators.dashboards import dashboard_points
from marketlens.plans import discovery as discovery_jobs
from marketlens.plans import quality as quality_jobs
from marketlens.session import lasting_path
from marketlens.sources import sql as sql_source
from marketlens.sources.catalog import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    TABLES,
    TRANSLATION,
    load_catalog,
    read_table,
    table_path,
)
from marketlens.sources.releases import publish, read_release
from marketlens.sources.schemas import WAREHOUSE_SCHEMAS
from marketlens.sources.warehouse import PRIMARY_KEYS, constraint_check as check, table_sink, warehouse_load as load

LOG = logging.getLogger(__name__)


def constraint_check(spark: SparkSession, root: str) -> DataFrame:
    return check(load_catalog(spark, root, tuple(PRIMARY_KEYS)))


def curated_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The cleaned inputs of the seven warehouse tables, computed from the raw tables."""
    orders, items, payments = (read_table(spark, root, t) for t in (ORDERS, ITEMS, PAYMENTS))
    clean_orders, taxed_items, repaired = finance.financial_cleaning(orders, items, payments)
    zip_ref = geo.zip_reference(read_table(spark, root, GEOLOCATION))
    products, _ = cleaning.products_clean(read_table(spark, root, PRODUCTS), read_table(spark, root, TRANSLATION))
    return {
        "orders": clean_orders,
        "order_items": taxed_items,
        "payments": repaired,
        "reviews": cleaning.reviews_clean(read_table(spark, root, REVIEWS)),
        "customers": geo.customers_geo_enrich(read_table(spark, root, CUSTOMERS), zip_ref),
        "sellers": geo.sellers_geo_enrich(read_table(spark, root, SELLERS), zip_ref),
        "products": products,
    }


def warehouse_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Count constraint violations, then replace the curated tables in a warehouse folder.

    The default folder below the checkpoint root follows from ``root``, so a rerun replaces what an earlier run left.
    The counts are stored beside the tables as ``constraint_violations``.
    """
    target = target or lasting_path(spark, "warehouse", root)
    table_sink(constraint_check(spark, root), f"{target.rstrip('/')}/constraint_violations")
    return load(curated_tables(spark, root), target)


def sql_query(spark: SparkSession, root: str, text: str = sql_source.DASHBOARD_DAILY_SALES) -> DataFrame:
    """Run dashboard SQL text over the tables under ``root``."""
    return sql_source.run_sql(spark, load_catalog(spark, root), text)


MARKER = "stage string, inputs long, outputs array<struct<layer:string,table_name:string,fmt:string>>"


def input_version(spark: SparkSession, root: str) -> int:
    """A number that changes with the names, sizes and times of the input files; their content is not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([table_path(root, t) for t in TABLES])
    return files.agg(F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()[0] or 0


def _outputs_of(spark: SparkSession, marker: str, inputs: int) -> list | None:
    """What a stage wrote, if it was completed for these inputs."""
    try:
        rows = spark.read.schema(MARKER).parquet(marker).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return next((row.outputs for row in rows if row.inputs == inputs), None)


def raw_to_warehouse(spark: SparkSession, root: str, out_root: str | None = None, stop_after: str | None = None) -> DataFrame:
    """The whole batch flow, stage by stage, each stage's output written before the next reads it.

    Stages: profile (the data-quality document), clean (products and reviews),
    geography (zip reference, customers, sellers), finance (orders, items,
    payments), load (the seven warehouse tables), dashboards (all charts over
    the warehouse, published together), structure (the schema document), then
    exports (CSV exports of order intervals, payment ranks and payment
    details; the reconciliation, seller anomaly, standardised and
    de-duplicated tables; the removed product rows).

    The default output folder follows from ``root``. A stage records completion
    only after all its outputs are written; a rerun skips the stages that were
    completed for the same input files and overwrites the outputs of an
    interrupted one, so a stop at any point loses nothing and duplicates
    nothing, and changed inputs are processed anew. ``stop_after`` ends the run
    after the named stage. Returns the rows of every output written so far.
    """
    out = (out_root or lasting_path(spark, "raw-to-warehouse", root)).rstrip("/")
    raw, inputs = load_catalog(spark, root), input_version(spark, root)
    curated, wh = f"{out}/curated", f"{out}/warehouse"
    written: list[tuple[str, str, str]] = []

    def sink(table: DataFrame, layer: str, name: str, fmt: str = "parquet") -> None:
        table_sink(table, f"{out}/{layer}/{name}", fmt=fmt)
        written.append((layer, name, fmt))

    def stage_profile() -> None:
        quality_jobs.data_quality_report(spark, root, f"{out}/documents/data_quality")
        written.append(("documents", "data_quality/findings", "parquet"))

    def stage_clean() -> None:
        products, medians = cleaning.products_clean(raw[PRODUCTS], raw[TRANSLATION])
        sink(products, "curated", "products")
        sink(medians, "reports", "product_medians")
        sink(cleaning.reviews_clean(raw[REVIEWS]), "curated", "reviews")

    def stage_geography() -> None:
        sink(geo.zip_reference(raw[GEOLOCATION]), "curated", "zip_reference")
        zip_ref = spark.read.parquet(f"{curated}/zip_reference")
        sink(geo.customers_geo_enrich(raw[CUSTOMERS], zip_ref), "curated", "customers")
        sink(geo.sellers_geo_enrich(raw[SELLERS], zip_ref), "curated", "sellers")

    def stage_finance() -> None:
        tables = raw[ORDERS], raw[ITEMS], raw[PAYMENTS]
        for name, table in zip(("orders", "order_items", "payments"), finance.financial_cleaning(*tables)):
            sink(table, "curated", name)
        sink(finance.financial_cleaning_report(*tables), "reports", "financial_cleaning")

    def stage_load() -> None:
        tables = {name: spark.read.parquet(f"{curated}/{name}") for name in WAREHOUSE_SCHEMAS}
        sink(check({f"shop_{n}": t for n, t in tables.items()}), "reports", "constraint_check")
        load(tables, wh)
        written.extend(("warehouse", name, "parquet") for name in tables)

    def stage_dashboards() -> None:
        orders, items, products = (spark.read.parquet(f"{wh}/{n}") for n in ("orders", "order_items", "products"))
        publish(dashboard_points(orders, items, products, raw[TRANSLATION]), f"{out}/dashboards")
        sink(kpi.headline_metrics(orders, items), "reports", "headline_metrics")

    def stage_structure() -> None:
        discovery_jobs.schema_discovery_report(spark, root, f"{out}/documents/schema")
        written.append(("documents", "schema/findings", "parquet"))

    def stage_exports() -> None:
        orders, items, payments, people = raw[ORDERS], raw[ITEMS], raw[PAYMENTS], raw[CUSTOMERS]
        sink(customers.order_intervals(orders, people), "exports", "order_intervals", "csv")
        sink(customers.customer_payment_rank(payments, orders, people), "exports", "customer_payment_rank", "csv")
        sink(customers.order_payment_details(payments, orders, people), "exports", "order_payment_details", "csv")
        sink(finance.order_reconciliation(orders, items, payments), "curated", "order_reconciliation")
        zip_ref = spark.read.parquet(f"{curated}/zip_reference")
        sink(geo.seller_city_anomalies(raw[SELLERS], zip_ref), "curated", "seller_city_anomalies")
        sink(geo.customer_city_standardize(people, zip_ref), "curated", "customers_standardized")
        sink(geo.seller_city_standardize(raw[SELLERS], zip_ref), "curated", "sellers_standardized")
        sink(cleaning.translate_categories(raw[PRODUCTS], raw[TRANSLATION]), "curated", "products_translated")
        sink(cleaning.products_removed(raw[PRODUCTS]), "reports", "products_removed")
        for name, table in cleaning.deduplicated(raw).items():
            sink(table, "curated", f"deduplicated/{name}")

    stages = {
        "profile": stage_profile,
        "clean": stage_clean,
        "geography": stage_geography,
        "finance": stage_finance,
        "load": stage_load,
        "dashboards": stage_dashboards,
        "structure": stage_structure,
        "exports": stage_exports,
    }
    outputs = []
    for name, run in stages.items():
        marker = f"{out}/_stages/{name}"
        done = _outputs_of(spark, marker, inputs)
        if done is None:
            written.clear()
            run()
            done = list(written)
            spark.createDataFrame([(name, inputs, done)], MARKER).coalesce(1).write.mode("overwrite").parquet(marker)
        else:
            LOG.info("stage %s already complete", name)
        outputs += [tuple(entry) for entry in done]
        if name == stop_after:
            break
    return row_counts(spark, out, outputs)


def row_counts(spark: SparkSession, out: str, outputs: list[tuple[str, str, str]]) -> DataFrame:
    """Rows of every output, given by its layer, name and format; one that cannot be read is an error."""
    options = {"header": "true", "escape": '"', "multiLine": "true"}
    parts = []
    for layer, name, fmt in outputs:
        table = (spark.read.options(**options) if fmt == "csv" else spark.read).format(fmt).load(f"{out}/{layer}/{name}")
        parts.append(table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"))
    return quality.union_all(parts)


def dashboard_refresh(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Compute the points of all dashboards, publish them together below ``target`` and return them as published."""
    target = target or lasting_path(spark, "dashboards", root)
    publish(dashboard_points(*(read_table(spark, root, t) for t in (ORDERS, ITEMS, PRODUCTS, TRANSLATION))), target)
    return quality.union_all([points.select(F.lit(name).alias("dashboard"), "*") for name, points in read_release(spark, target).items()])
