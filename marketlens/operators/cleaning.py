"""Cleaning of the raw tables: exact repeats, products, reviews and the cleaning audit."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.stats import grouped_quantiles

NO_COMMENT = "no comment"
UNKNOWN_CATEGORY = "unknown"
GROUP_MEDIAN_CATEGORY = "bebes"
GROUP_MEDIAN_COLUMNS = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")
TABLE_MEDIAN_COLUMNS = ("product_name_length", "product_description_length")
PRODUCT_RENAMES = {"product_name_lenght": "product_name_length", "product_description_lenght": "product_description_length"}


def row_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Rows and distinct rows of one table in a single aggregation (nulls equal)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_before"), F.count(F.lit(1)).alias("rows_after")
    ).select(F.lit(table_name).alias("table_name"), "rows_before", "rows_after")


def dedup_exact(catalog: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows before and after removing exact repeats, and rows removed."""
    parts = [row_counts(df, name) for name, df in catalog.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))


def deduplicated(catalog: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table with one copy of every distinct row."""
    return {name: df.dropDuplicates() for name, df in catalog.items()}


def fill_constants(df: DataFrame, values: dict[str, str]) -> DataFrame:
    """Null cells of the named columns take constant values."""
    return df.fillna(values)


def translate_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Every product with the English name of its category (exact match), null when there is none."""
    names = translation.select("product_category_name", "product_category_name_english")
    return products.join(names, "product_category_name", "left").select(*products.columns, "product_category_name_english")


def _medians(products: DataFrame, category_value: str) -> DataFrame:
    """One row: the median of each size column over the category's rows and of each length column over all rows."""
    in_group = F.lower(F.col("product_category_name")) == category_value
    stacked = [
        F.struct(F.lit(c).alias("column_name"), F.when(in_group, F.col(c)).cast("double").alias("v"))
        for c in GROUP_MEDIAN_COLUMNS
    ] + [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in TABLE_MEDIAN_COLUMNS]
    long = products.select(F.inline(F.array(*stacked)))
    per_col = grouped_quantiles(long, "v", [0.5], ["median"], ["column_name"])
    wanted = [*GROUP_MEDIAN_COLUMNS, *TABLE_MEDIAN_COLUMNS]
    return per_col.agg(*[F.max(F.when(F.col("column_name") == c, F.col("median"))).alias(f"median_{c}") for c in wanted])


def products_clean(
    products: DataFrame,
    translation: DataFrame,
    blocklist: Iterable[str] = (),
    category_value: str = GROUP_MEDIAN_CATEGORY,
) -> tuple[DataFrame, DataFrame]:
    """Clean the catalogue; returns (products, medians used).

    Null category becomes 'unknown'; blocked ids go; the misspelt length
    columns are renamed; null sizes of the category's rows (any case) take the
    category median and null name and description lengths the table median;
    photo counts stay null; exact repeats are reduced to one; the English
    category is added. Medians interpolate and ignore nulls.
    """
    blocked = list(blocklist)
    p = products.fillna({"product_category_name": UNKNOWN_CATEGORY})
    if blocked:
        p = p.filter(~F.col("product_id").isin(*blocked))
    p = p.withColumnsRenamed(PRODUCT_RENAMES)
    medians = _medians(p, category_value)
    in_group = F.lower(F.col("product_category_name")) == category_value
    filled = p.crossJoin(F.broadcast(medians))
    fixes = {c: F.when(in_group & F.col(c).isNull(), F.col(f"median_{c}")).otherwise(F.col(c)).cast("double") for c in GROUP_MEDIAN_COLUMNS}
    fixes.update({c: F.coalesce(F.col(c).cast("double"), F.col(f"median_{c}")) for c in TABLE_MEDIAN_COLUMNS})
    cols = [
        "product_id",
        "product_category_name",
        "product_name_length",
        "product_description_length",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ]
    cleaned = filled.withColumns(fixes).select(*cols).dropDuplicates()
    return translate_categories(cleaned, translation), medians


def products_removed(products: DataFrame, blocklist: Iterable[str] = ()) -> DataFrame:
    """The product rows cleaning removes, with the reason and how many copies went.

    Blocked ids are removed whole; an exactly repeated row keeps one copy, so
    ``removed_copies`` is its count minus one.
    """
    blocked = list(blocklist)
    filled = products.fillna({"product_category_name": UNKNOWN_CATEGORY})
    parts = []
    if blocked:
        parts.append(
            filled.filter(F.col("product_id").isin(*blocked))
            .groupBy(*filled.columns)
            .agg(F.count(F.lit(1)).alias("removed_copies"))
            .withColumn("reason", F.lit("blocked_id"))
        )
        filled = filled.filter(~F.col("product_id").isin(*blocked))
    repeats = (
        filled.groupBy(*filled.columns)
        .agg((F.count(F.lit(1)) - 1).alias("removed_copies"))
        .filter(F.col("removed_copies") > 0)
        .withColumn("reason", F.lit("exact_repeat"))
    )
    parts.append(repeats)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reviews_clean(reviews: DataFrame) -> DataFrame:
    """Empty comments become 'no comment', exact repeats go, one row is kept per review id."""
    filled = reviews.fillna({"review_comment_title": NO_COMMENT, "review_comment_message": NO_COMMENT})
    return filled.dropDuplicates().dropDuplicates(["review_id"])


def cleaning_audit(
    products: DataFrame,
    reviews: DataFrame,
    translation: DataFrame,
    blocklist: Iterable[str] = (),
    products_name: str = "shop_products",
    reviews_name: str = "shop_reviews",
) -> DataFrame:
    """Rows and columns before and after, rows removed per step and the medians used, long format."""
    blocked = list(blocklist)
    cleaned, medians = products_clean(products, translation, blocked)
    filled = products.fillna({"product_category_name": UNKNOWN_CATEGORY})
    unblocked = filled.filter(~F.col("product_id").isin(*blocked)) if blocked else filled
    p_counts = (
        filled.agg(F.count(F.lit(1)).alias("raw"))
        .crossJoin(unblocked.agg(F.count(F.lit(1)).alias("kept")))
        .crossJoin(cleaned.agg(F.count(F.lit(1)).alias("clean")))
        .crossJoin(medians)
    )
    n_prod_cols = float(len(products.columns))
    n_clean_cols = float(len(cleaned.columns))
    null = F.lit(None).cast("double")
    prod_rows = [
        F.struct(F.lit("rows").alias("action"), F.col("raw").cast("double").alias("value_before"), F.col("clean").cast("double").alias("value_after")),
        F.struct(F.lit("columns").alias("action"), F.lit(n_prod_cols).alias("value_before"), F.lit(n_clean_cols).alias("value_after")),
        F.struct(F.lit("exact_repeats_removed").alias("action"), null.alias("value_before"), (F.col("kept") - F.col("clean")).cast("double").alias("value_after")),
        F.struct(F.lit("blocked_ids_removed").alias("action"), null.alias("value_before"), (F.col("raw") - F.col("kept")).cast("double").alias("value_after")),
    ] + [
        F.struct(F.lit(f"median_{c}").alias("action"), null.alias("value_before"), F.col(f"median_{c}").alias("value_after"))
        for c in GROUP_MEDIAN_COLUMNS
    ]
    p_out = p_counts.select(F.lit(products_name).alias("table_name"), F.inline(F.array(*prod_rows)))

    filled_r = reviews.fillna({"review_comment_title": NO_COMMENT, "review_comment_message": NO_COMMENT})
    distinct_r = filled_r.dropDuplicates()
    per_id = distinct_r.groupBy("review_id").agg(F.count(F.lit(1)).alias("_c"))
    r_counts = reviews.agg(F.count(F.lit(1)).alias("raw")).crossJoin(
        per_id.agg(F.coalesce(F.sum("_c"), F.lit(0)).alias("distinct"), F.count(F.lit(1)).alias("ids"))
    )
    n_rev_cols = float(len(reviews.columns))
    rev_rows = [
        F.struct(F.lit("rows").alias("action"), F.col("raw").cast("double").alias("value_before"), F.col("ids").cast("double").alias("value_after")),
        F.struct(F.lit("columns").alias("action"), F.lit(n_rev_cols).alias("value_before"), F.lit(n_rev_cols).alias("value_after")),
        F.struct(F.lit("exact_repeats_removed").alias("action"), null.alias("value_before"), (F.col("raw") - F.col("distinct")).cast("double").alias("value_after")),
        F.struct(F.lit("kept_one_per_review_id").alias("action"), null.alias("value_before"), (F.col("distinct") - F.col("ids")).cast("double").alias("value_after")),
    ]
    r_out = r_counts.select(F.lit(reviews_name).alias("table_name"), F.inline(F.array(*rev_rows)))
    return p_out.unionByName(r_out)


# ------------------------------------------------ reference SQL (DuckDB dialect)


def _dedup_sql(tables: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS rows_before, "
        f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_after, "
        f"(SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_removed"
        for t in tables
    )


DEDUP_EXACT_SQL = _dedup_sql(
    (
        "shop_orders",
        "shop_order_items",
        "shop_payments",
        "shop_reviews",
        "shop_customers",
        "shop_sellers",
        "shop_products",
        "shop_geolocation",
        "shop_category_translation",
    )
)

TRANSLATE_CATEGORIES_SQL = """
SELECT p.*, t.product_category_name_english
FROM shop_products p LEFT JOIN shop_category_translation t ON t.product_category_name = p.product_category_name
"""

PRODUCTS_CLEAN_SQL = """
WITH p AS (SELECT product_id, COALESCE(product_category_name, 'unknown') AS product_category_name,
                  product_name_lenght AS product_name_length, product_description_lenght AS product_description_length,
                  product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm
           FROM shop_products),
gm AS (SELECT QUANTILE_CONT(product_weight_g, 0.5) AS w, QUANTILE_CONT(product_length_cm, 0.5) AS l,
              QUANTILE_CONT(product_height_cm, 0.5) AS h, QUANTILE_CONT(product_width_cm, 0.5) AS wd
       FROM p WHERE lower(product_category_name) = 'bebes'),
tm AS (SELECT QUANTILE_CONT(product_name_length, 0.5) AS n, QUANTILE_CONT(product_description_length, 0.5) AS d FROM p),
f AS (SELECT DISTINCT p.product_id, p.product_category_name,
             COALESCE(CAST(p.product_name_length AS DOUBLE), tm.n) AS product_name_length,
             COALESCE(CAST(p.product_description_length AS DOUBLE), tm.d) AS product_description_length,
             p.product_photos_qty,
             CASE WHEN lower(p.product_category_name) = 'bebes' AND p.product_weight_g IS NULL THEN gm.w ELSE p.product_weight_g END::DOUBLE AS product_weight_g,
             CASE WHEN lower(p.product_category_name) = 'bebes' AND p.product_length_cm IS NULL THEN gm.l ELSE p.product_length_cm END::DOUBLE AS product_length_cm,
             CASE WHEN lower(p.product_category_name) = 'bebes' AND p.product_height_cm IS NULL THEN gm.h ELSE p.product_height_cm END::DOUBLE AS product_height_cm,
             CASE WHEN lower(p.product_category_name) = 'bebes' AND p.product_width_cm IS NULL THEN gm.wd ELSE p.product_width_cm END::DOUBLE AS product_width_cm
      FROM p, gm, tm)
SELECT f.*, t.product_category_name_english
FROM f LEFT JOIN shop_category_translation t ON t.product_category_name = f.product_category_name
"""

CLEANING_AUDIT_SQL = """
WITH p AS (SELECT product_id, COALESCE(product_category_name, 'unknown') AS product_category_name,
                  product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g,
                  product_length_cm, product_height_cm, product_width_cm FROM shop_products),
gm AS (SELECT QUANTILE_CONT(product_weight_g, 0.5) AS w, QUANTILE_CONT(product_length_cm, 0.5) AS l,
              QUANTILE_CONT(product_height_cm, 0.5) AS h, QUANTILE_CONT(product_width_cm, 0.5) AS wd
       FROM p WHERE lower(product_category_name) = 'bebes'),
tm AS (SELECT QUANTILE_CONT(product_name_lenght, 0.5) AS n, QUANTILE_CONT(product_description_lenght, 0.5) AS d FROM p),
f AS (SELECT DISTINCT p.product_id, p.product_category_name,
             COALESCE(CAST(p.product_name_lenght AS DOUBLE), tm.n), COALESCE(CAST(p.product_description_lenght AS DOUBLE), tm.d),
             p.product_photos_qty,
             CASE WHEN lower(p.product_category_name) = 'bebes' AND p.product_weight_g IS NULL THEN gm.w ELSE p.product_weight_g END::DOUBLE,
             CASE WHEN lower(p.product_category_name) = 'bebes' AND p.product_length_cm IS NULL THEN gm.l ELSE p.product_length_cm END::DOUBLE,
             CASE WHEN lower(p.product_category_name) = 'bebes' AND p.product_height_cm IS NULL THEN gm.h ELSE p.product_height_cm END::DOUBLE,
             CASE WHEN lower(p.product_category_name) = 'bebes' AND p.product_width_cm IS NULL THEN gm.wd ELSE p.product_width_cm END::DOUBLE
      FROM p, gm, tm),
r AS (SELECT COALESCE(review_comment_title, 'no comment') AS t, COALESCE(review_comment_message, 'no comment') AS m, *
            EXCLUDE (review_comment_title, review_comment_message) FROM shop_reviews),
rd AS (SELECT DISTINCT * FROM r)
SELECT 'shop_products' AS table_name, 'rows' AS action, (SELECT COUNT(*) FROM shop_products)::DOUBLE AS value_before,
       (SELECT COUNT(*) FROM f)::DOUBLE AS value_after
UNION ALL SELECT 'shop_products', 'columns', 9, 10
UNION ALL SELECT 'shop_products', 'exact_repeats_removed', NULL, ((SELECT COUNT(*) FROM p) - (SELECT COUNT(*) FROM f))::DOUBLE
UNION ALL SELECT 'shop_products', 'blocked_ids_removed', NULL, 0
UNION ALL SELECT 'shop_products', 'median_product_weight_g', NULL, (SELECT w FROM gm)
UNION ALL SELECT 'shop_products', 'median_product_length_cm', NULL, (SELECT l FROM gm)
UNION ALL SELECT 'shop_products', 'median_product_height_cm', NULL, (SELECT h FROM gm)
UNION ALL SELECT 'shop_products', 'median_product_width_cm', NULL, (SELECT wd FROM gm)
UNION ALL SELECT 'shop_reviews', 'rows', (SELECT COUNT(*) FROM shop_reviews)::DOUBLE, (SELECT COUNT(DISTINCT review_id) FROM rd)::DOUBLE
UNION ALL SELECT 'shop_reviews', 'columns', 7, 7
UNION ALL SELECT 'shop_reviews', 'exact_repeats_removed', NULL, ((SELECT COUNT(*) FROM shop_reviews) - (SELECT COUNT(*) FROM rd))::DOUBLE
UNION ALL SELECT 'shop_reviews', 'kept_one_per_review_id', NULL, ((SELECT COUNT(*) FROM rd) - (SELECT COUNT(DISTINCT review_id) FROM rd))::DOUBLE
"""
