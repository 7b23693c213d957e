"""Warehouse load: constraint checks, typed casts and table replacement.

The warehouse is a folder of Parquet tables (or catalog tables through
``saveAsTable``). Each load replaces whole tables with ``mode('overwrite')``,
so a rerun after a stop leaves the same tables instead of appending twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.quality import union_all
from marketlens.sources.schemas import WAREHOUSE_SCHEMAS

# Primary keys the warehouse declares, per raw table (payments have none).
PRIMARY_KEYS = {
    "shop_orders": ("order_id",),
    "shop_order_items": ("order_id", "order_item_id"),
    "shop_reviews": ("review_id",),
    "shop_customers": ("customer_id",),
    "shop_sellers": ("seller_id",),
    "shop_products": ("product_id",),
    "shop_payments": (),
}

# Longest text, in characters, each warehouse column accepts.
MAX_LENGTHS = {
    "order_id": 50,
    "customer_id": 50,
    "customer_unique_id": 50,
    "product_id": 50,
    "seller_id": 50,
    "review_id": 50,
    "customer_state": 2,
    "seller_state": 2,
    "order_status": 20,
    "payment_type": 20,
    "product_category_name": 100,
    "customer_city": 100,
    "seller_city": 100,
}

SCORE_RANGE = (1, 5)


def constraint_check(catalog: dict[str, DataFrame], keys: dict[str, tuple[str, ...]] = PRIMARY_KEYS) -> DataFrame:
    """Rows the warehouse would reject, one row per (table, rule, column), zero counts included."""
    parts = []
    for name, key in keys.items():
        if name not in catalog:
            continue
        df = catalog[name]
        aggs, rules = [], []
        if key:
            any_null = F.lit(False)
            for k in key:
                any_null = any_null | F.col(k).isNull()
            aggs.append(F.count_if(any_null).alias("_null_key"))
            rules.append(("null_key", ",".join(key), "_null_key"))
        if "review_score" in df.columns:
            lo, hi = SCORE_RANGE
            aggs.append(F.count_if((F.col("review_score") < lo) | (F.col("review_score") > hi)).alias("_score"))
            rules.append(("score_range", "review_score", "_score"))
        for c in df.columns:
            if c in MAX_LENGTHS:
                aggs.append(F.count_if(F.length(F.col(c)) > MAX_LENGTHS[c]).alias(f"_len_{c}"))
                rules.append(("too_long", c, f"_len_{c}"))
        wide = df.agg(*aggs)
        if key:
            not_null = F.lit(True)
            for k in key:
                not_null = not_null & F.col(k).isNotNull()
            repeated = (
                df.filter(not_null)
                .groupBy(*key)
                .agg(F.count(F.lit(1)).alias("_n"))
                .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("_repeated"))
            )
            wide = wide.crossJoin(repeated)
            rules.insert(1, ("repeated_key", ",".join(key), "_repeated"))
        rows = [F.struct(F.lit(r).alias("rule"), F.lit(c).alias("column_name"), F.col(v).cast("long").alias("violating_rows")) for r, c, v in rules]
        parts.append(wide.select(F.lit(name).alias("table_name"), F.inline(F.array(*rows))))
    return union_all(parts)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns matched by name and cast to the target types; missing ones null, extra ones dropped.

    0/1 integer flags become booleans, and fractional values are cast to the
    declared decimal precision.
    """
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f.name)
        source = df.schema[f.name].dataType
        if isinstance(f.dataType, T.BooleanType) and not isinstance(source, T.BooleanType):
            c = c.cast("int") != 0
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """Any one row of each key (the rows of a key are interchangeable for the load)."""
    return df.dropDuplicates([key])


def warehouse_load(curated: dict[str, DataFrame], target_root: str, fmt: str = "parquet") -> DataFrame:
    """Replace the seven warehouse tables under ``target_root`` and report the rows written.

    ``curated`` maps each warehouse table (orders, order_items, payments,
    reviews, customers, sellers, products) to its cleaned input. Reviews keep
    one row per review id; every other table keeps all its rows.
    """
    spark = next(iter(curated.values())).sparkSession
    counts = []
    for name, schema in WAREHOUSE_SCHEMAS.items():
        df = conform(curated[name], schema)
        if name == "reviews":
            df = one_row_per_key(df, "review_id")
        path = f"{target_root.rstrip('/')}/{name}"
        df.write.mode("overwrite").format(fmt).save(path)
        counts.append(spark.read.format(fmt).load(path).select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    return union_all([c.groupBy("table_name").agg(F.sum("row_count").cast("long").alias("row_count")) for c in counts])


def table_sink(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace a table or report at ``path`` (csv with a header, json or parquet)."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true").option("escape", '"')
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


CONSTRAINT_CHECK_SQL_TABLES = tuple(PRIMARY_KEYS)


def _constraint_sql() -> str:
    from marketlens.sources.schemas import RAW_SCHEMAS

    parts = []
    for t, key in PRIMARY_KEYS.items():
        cols = RAW_SCHEMAS[t].names
        if key:
            nulls = " OR ".join(f"{k} IS NULL" for k in key)
            kj = ",".join(key)
            notnull = " AND ".join(f"{k} IS NOT NULL" for k in key)
            parts.append(f"SELECT '{t}' AS table_name, 'null_key' AS rule, '{kj}' AS column_name, (SELECT COUNT(*) FROM {t} WHERE {nulls}) AS violating_rows")
            parts.append(
                f"SELECT '{t}', 'repeated_key', '{kj}', (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM {t} "
                f"WHERE {notnull} GROUP BY {', '.join(key)}) WHERE n > 1)"
            )
        if "review_score" in cols:
            parts.append(f"SELECT '{t}', 'score_range', 'review_score', (SELECT COUNT(*) FROM {t} WHERE review_score < 1 OR review_score > 5)")
        for c in cols:
            if c in MAX_LENGTHS:
                parts.append(f"SELECT '{t}', 'too_long', '{c}', (SELECT COUNT(*) FROM {t} WHERE length({c}) > {MAX_LENGTHS[c]})")
    return "\nUNION ALL\n".join(parts)


CONSTRAINT_CHECK_SQL = _constraint_sql()
