import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators import cleaning
from marketlens.plans import cleaning as jobs
from marketlens.sources.catalog import REVIEWS, read_table
from tests.oracle import assert_same

CASES = [
    (jobs.dedup_exact, cleaning.DEDUP_EXACT_SQL),
    (jobs.translate_categories, cleaning.TRANSLATE_CATEGORIES_SQL),
    (jobs.products_clean, cleaning.PRODUCTS_CLEAN_SQL),
    (jobs.cleaning_audit, cleaning.CLEANING_AUDIT_SQL),
]


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, root):
    path = os.path.join(os.environ["TEST_DATA_DIR"], root)
    assert_same(job(spark, path), path, sql)


@pytest.mark.parametrize("root", ["sf0.01", "odd"])
def test_reviews_clean_keeps_one_unchanged_row_per_id(spark, root):
    path = os.path.join(os.environ["TEST_DATA_DIR"], root)
    raw = read_table(spark, path, REVIEWS)
    cleaned = jobs.reviews_clean(spark, path)
    filled = raw.fillna({"review_comment_title": "no comment", "review_comment_message": "no comment"}).dropDuplicates()
    assert cleaned.count() == raw.select("review_id").distinct().count()
    assert cleaned.select("review_id").distinct().count() == cleaned.count()
    same = [cleaned[c].eqNullSafe(filled[c]) for c in cleaned.columns]
    assert cleaned.join(filled, same, "left_anti").count() == 0
    assert cleaned.filter(F.col("review_comment_title").isNull() | F.col("review_comment_message").isNull()).count() == 0


def test_dedup_is_idempotent(spark, sf001):
    from marketlens.sources.catalog import load_catalog

    once = cleaning.deduplicated(load_catalog(spark, sf001))
    again = cleaning.dedup_exact(once)
    assert again.filter(F.col("rows_removed") != 0).count() == 0


def test_group_median_only_for_category(spark):
    products = spark.createDataFrame(
        [
            ("a", "bebes", 1, 1, 1, 100, 1, 1, 1),
            ("b", "BEBES", 1, 1, 1, 200, 1, 1, 1),
            ("c", "bebes", 1, 1, 1, None, 1, 1, 1),
            ("d", "other", 1, 1, 1, None, 1, 1, 1),
        ],
        "product_id string, product_category_name string, product_name_lenght int, product_description_lenght int, "
        "product_photos_qty int, product_weight_g int, product_length_cm int, product_height_cm int, product_width_cm int",
    )
    translation = spark.createDataFrame([("bebes", "baby")], "product_category_name string, product_category_name_english string")
    cleaned, _ = cleaning.products_clean(products, translation)
    got = {r.product_id: r.product_weight_g for r in cleaned.collect()}
    assert got == {"a": 100.0, "b": 200.0, "c": 150.0, "d": None}


def test_conform_columns(spark):
    from marketlens.sources.catalog import conform_columns

    df = spark.createDataFrame([(1, 2.0, 3.0)], "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double")
    out = conform_columns(df, required=("zip_code_prefix", "latitude"))
    assert out.columns == ["zip_code_prefix", "latitude", "longitude"]
    with pytest.raises(ValueError):
        conform_columns(df, required=("city",))


def test_products_removed_records_blocked_and_repeated_rows(spark):
    schema = (
        "product_id string, product_category_name string, product_name_lenght int, product_description_lenght int, "
        "product_photos_qty int, product_weight_g int, product_length_cm int, product_height_cm int, product_width_cm int"
    )
    row = ("a", None, 1, 1, 1, 1, 1, 1, 1)
    products = spark.createDataFrame([row, row, row, ("b",) + row[1:], ("c",) + row[1:]], schema)
    got = {(r.product_id, r.reason): r.removed_copies for r in cleaning.products_removed(products, ["b"]).collect()}
    assert got == {("a", "exact_repeat"): 2, ("b", "blocked_id"): 1}
