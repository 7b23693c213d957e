import os
import pathlib
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from marketlens.plans import quality
from marketlens.plans import warehouse as jobs
from marketlens.sources import sql as sql_source
from marketlens.sources import warehouse
from marketlens.sources.schemas import WAREHOUSE_SCHEMAS
from tests.oracle import assert_same


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
def test_constraint_check_matches_sql(spark, root):
    path = os.path.join(os.environ["TEST_DATA_DIR"], root)
    assert_same(jobs.constraint_check(spark, path), path, warehouse.CONSTRAINT_CHECK_SQL)


def test_sql_query_matches_sql(spark, sf001):
    assert_same(jobs.sql_query(spark, sf001), sf001, sql_source.DASHBOARD_DAILY_SALES_SQL)


def test_warehouse_load_types_counts_and_rerun(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    target = tempfile.mkdtemp(prefix="wh-test-")
    curated = jobs.curated_tables(spark, root)
    first = {r.table_name: r.row_count for r in warehouse.warehouse_load(curated, target).collect()}
    second = {r.table_name: r.row_count for r in warehouse.warehouse_load(curated, target).collect()}
    assert first == second
    assert set(first) == set(WAREHOUSE_SCHEMAS)
    for name, schema in WAREHOUSE_SCHEMAS.items():
        written = spark.read.parquet(f"{target}/{name}")
        assert [f.name for f in written.schema.fields] == schema.names
        assert [f.dataType for f in written.schema.fields] == [f.dataType for f in schema.fields]
    reviews = spark.read.parquet(f"{target}/reviews")
    assert reviews.select("review_id").distinct().count() == reviews.count() == first["reviews"]
    assert first["order_items"] == curated["order_items"].count()
    assert first["orders"] == curated["orders"].count()
    payments = spark.read.parquet(f"{target}/payments")
    assert payments.filter(F.col("is_free_voucher").isNull()).count() == 0


def counts(rows):
    return {(r.layer, r.table_name): r.row_count for r in rows.collect()}


@pytest.fixture(scope="module")
def whole_run(spark, sf0001, tmp_path_factory):
    """The output folder and row counts of a run without a stop."""
    out = str(tmp_path_factory.mktemp("flow"))
    return out, counts(jobs.raw_to_warehouse(spark, sf0001, out))


def test_raw_to_warehouse_resumes_after_a_stop(spark, sf0001, tmp_path, whole_run):
    partial = counts(jobs.raw_to_warehouse(spark, sf0001, str(tmp_path), stop_after="geography"))
    assert ("warehouse", "orders") not in partial
    resumed = counts(jobs.raw_to_warehouse(spark, sf0001, str(tmp_path)))
    assert resumed == whole_run[1]
    assert ("warehouse", "orders") in resumed and ("documents", "schema/findings") in resumed
    assert counts(jobs.raw_to_warehouse(spark, sf0001, str(tmp_path))) == resumed


def test_exports_round_trip(spark, sf0001, whole_run):
    out, written = whole_run
    orders, people = spark.read.parquet(f"{sf0001}/shop_orders.parquet"), spark.read.parquet(f"{sf0001}/shop_customers.parquet")
    assert written["exports", "order_intervals"] == orders.join(people, "customer_id", "left_semi").select("order_id").distinct().count()
    ranks = spark.read.option("header", "true").csv(f"{out}/exports/customer_payment_rank")
    assert ranks.columns == ["customer_unique_id", "total_payment", "payment_rank"]
    assert spark.read.parquet(f"{out}/curated/deduplicated/shop_orders").count() == orders.distinct().count()


def test_changed_inputs_are_processed_anew(spark, sf0001, tmp_path):
    tables = [str(p) for p in pathlib.Path(sf0001).glob("shop_*.parquet")]
    for path in tables:
        shutil.copyfile(path, tmp_path / os.path.basename(path))
    rows = lambda: {(r.layer, r.table_name): r.row_count for r in jobs.raw_to_warehouse(spark, str(tmp_path), str(tmp_path / "out"), stop_after="clean").collect()}
    before = rows()
    spark.read.parquet(f"{sf0001}/shop_products.parquet").limit(0).toPandas().to_parquet(tmp_path / "shop_products.parquet")
    assert rows()["curated", "products"] == 0 < before["curated", "products"]


def test_documents_are_written(spark, sf0001, tmp_path):
    findings = quality.data_quality_report(spark, sf0001, str(tmp_path / "q"))
    text = "\n".join(r.value for r in spark.read.text(str(tmp_path / "q/document")).collect())
    assert text.startswith("# Data quality") and "## Missing Values" in text
    assert text.count("\n- ") == findings.count()
