"""Key, dependency and constraint discovery reports over a folder of marketplace tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import discovery, geo
from marketlens.session import lasting_path
from marketlens.sources.catalog import CUSTOMERS, GEOLOCATION, SELLERS, load_catalog, read_table
from marketlens.sources.documents import write_document


def _children(spark: SparkSession, root: str) -> dict[str, tuple[DataFrame, str]]:
    return {
        "customers": (read_table(spark, root, CUSTOMERS), "customer_zip_code_prefix"),
        "sellers": (read_table(spark, root, SELLERS), "seller_zip_code_prefix"),
    }


def _zip_ref(spark: SparkSession, root: str) -> DataFrame:
    return geo.zip_reference(read_table(spark, root, GEOLOCATION))


def repetitive_columns(spark: SparkSession, root: str) -> DataFrame:
    return discovery.repetitive_columns(load_catalog(spark, root))


def functional_dependencies(spark: SparkSession, root: str) -> DataFrame:
    return discovery.functional_dependencies(load_catalog(spark, root))


def splittable_columns(spark: SparkSession, root: str) -> DataFrame:
    return discovery.splittable_columns(load_catalog(spark, root))


def type_narrowing(spark: SparkSession, root: str) -> DataFrame:
    return discovery.type_narrowing(load_catalog(spark, root))


def hot_join_keys(spark: SparkSession, root: str) -> DataFrame:
    return discovery.hot_join_keys(_children(spark, root), _zip_ref(spark, root))


def column_selectivity(spark: SparkSession, root: str) -> DataFrame:
    return discovery.column_selectivity(load_catalog(spark, root))


def candidate_keys(spark: SparkSession, root: str) -> DataFrame:
    return discovery.candidate_keys(load_catalog(spark, root))


def foreign_key_discovery(spark: SparkSession, root: str) -> DataFrame:
    return discovery.foreign_key_discovery(load_catalog(spark, root))


def referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    return discovery.referential_integrity(_children(spark, root), _zip_ref(spark, root))


def infer_constraints(spark: SparkSession, root: str) -> DataFrame:
    return discovery.infer_constraints(load_catalog(spark, root))


def table_structure(spark: SparkSession, root: str) -> DataFrame:
    return discovery.table_structure(load_catalog(spark, root))


def schema_discovery_report(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write every schema finding of the catalog, as a table and as a document, below ``target`` and return them."""
    findings = discovery.schema_findings(load_catalog(spark, root), _zip_ref(spark, root), _children(spark, root))
    return write_document(findings, "subject", "Schema findings", target or lasting_path(spark, "schema-findings", root))
