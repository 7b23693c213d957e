import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators import discovery, quality
from marketlens.plans import discovery as jobs
from marketlens.sources.catalog import load_catalog
from tests.oracle import assert_same

CASES = [
    (jobs.repetitive_columns, discovery.REPETITIVE_COLUMNS_SQL),
    (jobs.functional_dependencies, discovery.FUNCTIONAL_DEPENDENCIES_SQL),
    (jobs.splittable_columns, discovery.SPLITTABLE_COLUMNS_SQL),
    (jobs.type_narrowing, discovery.TYPE_NARROWING_SQL),
    (jobs.hot_join_keys, discovery.HOT_JOIN_KEYS_SQL),
    (jobs.column_selectivity, discovery.COLUMN_SELECTIVITY_SQL),
    (jobs.candidate_keys, discovery.CANDIDATE_KEYS_SQL),
    (jobs.foreign_key_discovery, discovery.FOREIGN_KEY_DISCOVERY_SQL),
    (jobs.referential_integrity, discovery.REFERENTIAL_INTEGRITY_SQL),
    (jobs.infer_constraints, discovery.INFER_CONSTRAINTS_SQL),
    (jobs.table_structure, discovery.TABLE_STRUCTURE_SQL),
]


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, root):
    path = os.path.join(os.environ["TEST_DATA_DIR"], root)
    assert_same(job(spark, path), path, sql, rel=1e-7)


def test_dependency_example(spark):
    df = spark.createDataFrame([(1, "x"), (1, None), (2, "y")], "a int, b string")
    assert [(r.determinant, r.dependent) for r in discovery.functional_dependencies({"t": df}).collect()] == [("a", "b")]
    broken = df.unionByName(spark.createDataFrame([(3, None)], "a int, b string"))
    assert discovery.functional_dependencies({"t": broken}).count() == 0


def test_schema_report_sections_hold_every_finding(spark, sf001):
    report = jobs.schema_discovery_report(spark, sf001)
    counts = {r.section: r["count"] for r in report.groupBy("section").count().collect()}
    expected = {
        "table_structure": jobs.table_structure,
        "candidate_keys": jobs.candidate_keys,
        "functional_dependencies": jobs.functional_dependencies,
        "foreign_keys": jobs.foreign_key_discovery,
        "constraints": jobs.infer_constraints,
        "selectivity": jobs.column_selectivity,
        "type_narrowing": jobs.type_narrowing,
        "referential_integrity": jobs.referential_integrity,
        "hot_join_keys": jobs.hot_join_keys,
    }
    for section, job in expected.items():
        assert counts.get(section, 0) == job(spark, sf001).count(), section


def test_fact_keys_checked_against_data(spark, sf001):
    import duckdb

    from marketlens.sources.catalog import load_catalog

    got = {r.table_name: r for r in discovery.fact_table_keys(load_catalog(spark, sf001)).collect()}
    assert set(got) == {"shop_orders", "shop_order_items", "shop_reviews"}
    con = duckdb.connect()
    for t, r in got.items():
        cols = r.columns
        n, d = con.execute(
            f"SELECT (SELECT COUNT(*) FROM '{sf001}/{t}.parquet'), (SELECT COUNT(*) FROM (SELECT DISTINCT {cols} FROM '{sf001}/{t}.parquet'))"
        ).fetchall()[0]
        assert (r.rows, r.distinct_keys, r.holds) == (n, d, n == d)


def test_date_status_pairs(spark, sf001):
    from marketlens.sources.catalog import load_catalog

    pairs = {(r.table_name, r.date_column) for r in discovery.date_status_pairs(load_catalog(spark, sf001)).collect()}
    assert ("shop_orders", "order_purchase_timestamp") in pairs
    assert all(t == "shop_orders" for t, _ in pairs)


def test_findings_count_the_distinct_values_once(spark, sf0001, monkeypatch):
    profiled = []
    monkeypatch.setattr(discovery, "catalog_profile", lambda *args: profiled.append(args) or quality.catalog_profile(*args))
    catalog = load_catalog(spark, sf0001)
    zip_ref = spark.createDataFrame([(1037,)], "zip_code_prefix int")
    discovery.schema_findings(catalog, zip_ref, {"customers": (catalog["shop_customers"], "customer_zip_code_prefix")})
    assert len(profiled) == 1


def test_narrowing_is_the_same_with_a_profile(spark, sf0001):
    catalog = load_catalog(spark, sf0001)
    rows = lambda df: sorted(map(repr, df.collect()))
    assert rows(discovery.type_narrowing(catalog)) == rows(discovery.type_narrowing(catalog, profile=quality.catalog_profile(catalog)))
