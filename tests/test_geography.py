import os

import pytest

from marketlens.operators import geo
from marketlens.plans import geography as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.zip_reference, geo.ZIP_REFERENCE_SQL),
    (jobs.zip_reference_report, geo.ZIP_REFERENCE_REPORT_SQL),
    (jobs.customer_city_standardize, geo.CUSTOMER_CITY_STANDARDIZE_SQL),
    (jobs.customers_geo_enrich, geo.CUSTOMERS_GEO_ENRICH_SQL),
    (jobs.seller_city_anomalies, geo.SELLER_CITY_ANOMALIES_SQL),
    (jobs.seller_city_standardize, geo.SELLER_CITY_STANDARDIZE_SQL),
    (jobs.sellers_geo_enrich, geo.SELLERS_GEO_ENRICH_SQL),
    (jobs.standardization_report, geo.STANDARDIZATION_REPORT_SQL),
    (jobs.seller_anomaly_report, geo.SELLER_ANOMALY_REPORT_SQL),
    (jobs.geo_coverage_report, geo.GEO_COVERAGE_REPORT_SQL),
]


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, root):
    path = os.path.join(os.environ["TEST_DATA_DIR"], root)
    assert_same(job(spark, path), path, sql, rel=1e-7)


def test_seller_rules_on_planted_names(spark):
    sellers = spark.createDataFrame(
        [("a", 1, "12345", "SP"), ("b", 1, "alfa / sp", "SP"), ("c", 1, "beta, brasil", "SP"), ("d", 1, "sp", "SP"), ("e", 1, None, "SP")],
        "seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string",
    )
    ref = spark.createDataFrame([(1, "SP", "gama")], "zip_code_prefix int, state string, canonical_city_name string")
    flags = {r.seller_id: r.total_anomaly_flags for r in geo.seller_city_anomalies(sellers, ref).collect()}
    assert flags == {"a": 2, "b": 3, "c": 3, "d": 2, "e": 1}
    std = {r.seller_id: r.standardized_city_name for r in geo.seller_city_standardize(sellers, ref).collect()}
    assert std == {"a": "gama", "b": "alfa", "c": "beta", "d": "gama", "e": "gama"}


def test_quality_tiers_and_ties(spark):
    rows = []
    for zip_code, n in [(1, 1), (2, 9), (3, 10), (4, 49), (5, 50)]:
        rows += [(zip_code, -23.0 + i * 1e-4, -46.0, "b" if i % 2 else "a", "SP") for i in range(n)]
    geoloc = spark.createDataFrame(
        rows, "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double, geolocation_city string, geolocation_state string"
    )
    ref = {r.zip_code_prefix: r for r in geo.zip_reference(geoloc).collect()}
    assert [ref[z].data_quality for z in range(1, 6)] == ["Low", "Low", "Medium", "Medium", "High"]
    assert ref[1].latitude_stddev == 0.0
    assert ref[3].canonical_city_name == "a"
