import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators import quality
from marketlens.plans import quality as jobs
from marketlens.sources.catalog import load_catalog
from tests.oracle import assert_same, duck

CASES = [
    (jobs.missing_values, quality.MISSING_VALUES_SQL),
    (jobs.column_profile, quality.COLUMN_PROFILE_SQL),
    (jobs.duplicate_rows, quality.DUPLICATE_ROWS_SQL),
    (jobs.duplicate_columns, quality.DUPLICATE_COLUMNS_SQL),
    (jobs.date_consistency, quality.DATE_CONSISTENCY_SQL),
    (jobs.iqr_outliers, quality.IQR_OUTLIERS_SQL),
    (jobs.quality_summary, quality.QUALITY_SUMMARY_SQL),
    (jobs.cleaning_recommendations, quality.CLEANING_RECOMMENDATIONS_SQL),
    (jobs.missing_by_status, quality.MISSING_BY_STATUS_SQL),
    (jobs.value_counts, quality.VALUE_COUNTS_SQL),
    (jobs.describe_numeric, quality.DESCRIBE_NUMERIC_SQL),
    (jobs.correlation_matrix, quality.CORRELATION_MATRIX_SQL),
    (jobs.cramers_v, quality.CRAMERS_V_SQL),
]


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, root):
    path = os.path.join(os.environ["TEST_DATA_DIR"], root)
    assert_same(job(spark, path), path, sql, rel=1e-7)


def test_approx_profile_within_five_percent(spark, sf001):
    exact = {(r.table_name, r.column_name): r for r in jobs.column_profile(spark, sf001).collect()}
    approx = jobs.column_profile_approx(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.table_name, r.column_name)]
        assert (r.non_null_count, r.null_count, r.data_type) == (e.non_null_count, e.null_count, e.data_type)
        assert abs(r.distinct_count - e.distinct_count) <= 0.05 * e.distinct_count
        assert (r.distinct_count == 0) == (e.distinct_count == 0)


def test_approx_quartiles_have_rank_within_one_percent(spark, sf001):
    got = jobs.iqr_outliers_approx(spark, sf001).collect()
    cols, values = duck(sf001, quality.NUMERIC_VALUES_SQL)
    by_col = {}
    for t, c, v in values:
        by_col.setdefault((t, c), []).append(v)
    assert got
    for r in got:
        vals = sorted(by_col[(r.table_name, r.column_name)])
        n = len(vals)
        for q, p in ((r.q1, 0.25), (r.q3, 0.75)):
            below = sum(1 for v in vals if v < q)
            upto = sum(1 for v in vals if v <= q)
            assert below - 0.01 * n <= p * n <= upto + 0.01 * n
        assert r.outlier_count == sum(1 for v in vals if v < r.lower_fence or v > r.upper_fence)


def test_date_columns_samples_are_column_values(spark, sf001):
    catalog = load_catalog(spark, sf001)
    rows = jobs.date_columns(spark, sf001).collect()
    names = {(r.table_name, r.column_name) for r in rows}
    expected = {(t, f.name) for t, df in catalog.items() for f in df.schema.fields if "date" in f.name or "time" in f.name}
    assert names == expected
    for r in rows:
        col = catalog[r.table_name].select(F.col(r.column_name).cast("string").alias("v")).filter("v is not null")
        assert len(r.samples) == min(3, col.count())
        present = {x.v for x in col.filter(F.col("v").isin(r.samples)).collect()}
        assert set(r.samples) <= present


def test_severity_grades(spark):
    df = spark.createDataFrame([(i,) for i in range(100)], "i int")
    catalog = {
        f"t{k}": df.select(F.when(F.col("i") >= k, F.col("i")).alias("x")) for k in (5, 6, 20, 21, 50, 51)
    }
    got = {r.table_name: r.severity for r in quality.missing_values(catalog).collect()}
    assert got == {"t5": "LOW", "t6": "MEDIUM", "t20": "MEDIUM", "t21": "HIGH", "t50": "HIGH", "t51": "CRITICAL"}


def test_iqr_example(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "x int")
    r = quality.iqr_outlier_stats({"t": df}).collect()[0]
    assert (r.q1, r.q3, r.lower_fence, r.upper_fence, r.outlier_count) == (1.75, 4.75, -2.75, 9.25, 1)


def test_notebook_policy_grades(spark):
    df = spark.createDataFrame([(i,) for i in range(100)], "i int")
    catalog = {f"t{k}": df.select(F.when(F.col("i") >= k, F.col("i")).alias("x")) for k in (4, 10, 30, 60)}
    recs = quality.cleaning_recommendations(catalog, policy="notebook").filter("issue = 'missing'")
    got = {r.table_name: (r.action, r.priority) for r in recs.collect()}
    assert got == {
        "t4": ("impute", "LOW"),
        "t10": ("review", "MEDIUM"),
        "t30": ("impute_or_drop_rows", "MEDIUM"),
        "t60": ("drop_column", "HIGH"),
    }
