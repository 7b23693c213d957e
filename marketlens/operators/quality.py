"""Data-quality profiling of a catalog of tables.

Catalog-wide reports run one aggregation per table that computes every
column's statistics at once, then unpivot the single wide row into one row per
column, so the number of jobs does not grow with the number of columns.
Quantiles use the distributed exact helper in
:mod:`marketlens.functions.stats` (or Spark's bounded-memory
``percentile_approx`` in the approximate variants).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.expr import (
    FLOATING_TYPES,
    INTEGRAL_TYPES,
    is_numeric_type,
    nan_to_null,
    percent_of,
    ratio_percent,
    type_name,
    whole_days_between,
)
from marketlens.functions.ordering import with_position
from marketlens.functions.stats import describe, grouped_quantiles, pearson
from marketlens.operators.cleaning import row_counts


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _cell(f: T.StructField) -> Column:
    return nan_to_null(F.col(f.name), f.dataType)


def table_profile(df: DataFrame, table_name: str, approx: bool = False, rsd: float = 0.02, distinct: bool = True) -> DataFrame:
    """One row per column: type, table rows, non-null, null and distinct non-null counts.

    A floating NaN counts as missing. With ``approx`` the distinct count is a
    HyperLogLog++ estimate with relative standard deviation ``rsd``;
    without ``distinct`` it is null, which spares copying every row once per column.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = _cell(f)
        different = F.first(F.lit(None)) if not distinct else F.approx_count_distinct(c, rsd) if approx else F.count_distinct(c)
        aggs += [F.count(c).alias(f"_nn{i}"), different.alias(f"_d{i}")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(type_name(f.dataType)).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null_count"),
            F.col(f"_d{i}").cast("long").alias("distinct_count"),
        )
        for i, f in enumerate(fields)
    ]
    long = wide.select(F.col("_rows").alias("table_rows"), F.inline(F.array(*rows)))
    return long.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "data_type",
        "table_rows",
        "non_null_count",
        (F.col("table_rows") - F.col("non_null_count")).alias("null_count"),
        "distinct_count",
    )


def catalog_profile(catalog: dict[str, DataFrame], approx: bool = False, distinct: bool = True) -> DataFrame:
    return union_all([table_profile(df, name, approx, distinct=distinct) for name, df in catalog.items()])


def column_profile(catalog: dict[str, DataFrame], approx: bool = False) -> DataFrame:
    """Per column of every table: type, non-null, null and distinct counts."""
    return catalog_profile(catalog, approx).select(
        "table_name", "column_name", "data_type", "non_null_count", "null_count", "distinct_count"
    )


def severity(percent: Column) -> Column:
    return (
        F.when(percent > 50, "CRITICAL").when(percent > 20, "HIGH").when(percent > 5, "MEDIUM").otherwise("LOW")
    )


def _severity_rank() -> Column:
    s = F.col("severity")
    return F.when(s == "CRITICAL", 0).when(s == "HIGH", 1).when(s == "MEDIUM", 2).otherwise(3)


def missing_values(catalog: dict[str, DataFrame], profile: DataFrame | None = None) -> DataFrame:
    """Per column with nulls: count, percent (2 dp), type, table rows and severity, worst first."""
    p = profile if profile is not None else catalog_profile(catalog, distinct=False)
    out = p.filter(F.col("null_count") > 0).withColumn("null_percent", percent_of("null_count", "table_rows"))
    out = out.withColumn("severity", severity(F.col("null_percent")))
    # One row per column: sorted in a single partition, which needs no sampling pass over the profile.
    return (
        out.coalesce(1)
        .sortWithinPartitions(_severity_rank(), F.col("null_percent").desc(), "table_name", "column_name")
        .select("table_name", "column_name", "data_type", "table_rows", "null_count", "null_percent", "severity")
    )


def date_columns(catalog: dict[str, DataFrame], n: int = 3) -> DataFrame:
    """Columns whose name mentions a date or time, with their type and the values of up to ``n`` rows as text."""
    parts = []
    for name, df in catalog.items():
        for f in df.schema.fields:
            if "date" in f.name.lower() or "time" in f.name.lower():
                few = df.select(F.col(f.name).cast("string").alias("v")).where("v is not null").limit(n)
                parts.append(few.agg(F.collect_list("v").alias("samples")).select(
                    F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), F.lit(type_name(f.dataType)).alias("data_type"), "samples"))
    return union_all(parts)


def duplicate_rows(catalog: dict[str, DataFrame], include_clean: bool = False) -> DataFrame:
    """Rows beyond the first of each identical group, per table that has any (nulls equal)."""
    counts = union_all([row_counts(df, name) for name, df in catalog.items()])
    out = counts.select(
        "table_name",
        F.col("rows_before").alias("table_rows"),
        (F.col("rows_before") - F.col("rows_after")).alias("duplicate_rows"),
    ).withColumn("duplicate_percent", percent_of("duplicate_rows", "table_rows"))
    return out if include_clean else out.filter(F.col("duplicate_rows") > 0)


def duplicate_columns(catalog: dict[str, DataFrame]) -> DataFrame:
    """Pairs of same-typed columns equal on every row (null equal to null), first before second."""
    parts = []
    for name, df in catalog.items():
        fields = df.schema.fields
        pairs = [
            (a.name, b.name)
            for i, a in enumerate(fields)
            for b in fields[i + 1 :]
            if a.dataType == b.dataType
        ]
        if not pairs:
            continue
        wide = df.agg(
            *[F.coalesce(F.bool_and(F.col(a).eqNullSafe(F.col(b))), F.lit(True)).alias(f"_p{k}") for k, (a, b) in enumerate(pairs)]
        )
        rows = [
            F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(f"_p{k}").alias("_same"))
            for k, (a, b) in enumerate(pairs)
        ]
        parts.append(wide.select(F.lit(name).alias("table_name"), F.inline(F.array(*rows))))
    if not parts:
        spark = next(iter(catalog.values())).sparkSession
        return spark.createDataFrame([], "table_name string, column_a string, column_b string")
    return union_all(parts).filter("_same").drop("_same")


def date_consistency(orders: DataFrame, max_days: int = 30) -> DataFrame:
    """Order timeline checks in one row; a comparison with a missing date is false."""
    p = F.col("order_purchase_timestamp")
    a = F.col("order_approved_at")
    c = F.col("order_delivered_carrier_date")
    d = F.col("order_delivered_customer_date")
    e = F.col("order_estimated_delivery_date")
    complete = p.isNotNull() & a.isNotNull() & c.isNotNull() & d.isNotNull()
    delivered = F.col("order_status") == "delivered"
    transit = whole_days_between(p, d)
    long = delivered & (transit > max_days)
    out = orders.agg(
        F.count_if(complete & ((a < p) | (c < a) | (d < c))).alias("date_order_violations"),
        F.count_if(complete & (c > d)).alias("carrier_after_delivery"),
        F.count_if(delivered).alias("total_delivered"),
        F.count_if(delivered & d.isNull()).alias("delivered_without_date"),
        F.count_if(delivered & (d > e)).alias("late_deliveries"),
        F.count_if(long).alias("long_transit"),
        F.coalesce(F.max(F.when(long, transit)), F.lit(0)).alias("longest_transit_days"),
        F.count_if(delivered & (c < a)).alias("carrier_before_approval"),
        F.count_if(delivered & (d < c)).alias("delivery_before_carrier"),
        F.count_if(delivered & (p.isNull() | a.isNull() | c.isNull() | d.isNull() | e.isNull())).alias("missing_critical_data"),
    )
    out = out.select(*[F.col(x).cast("long").alias(x) for x in out.columns])
    return out.select(
        "*",
        ratio_percent("late_deliveries", "total_delivered").alias("late_percent"),
        ratio_percent("long_transit", "total_delivered").alias("long_transit_percent"),
        ratio_percent("carrier_before_approval", "total_delivered").alias("carrier_before_approval_percent"),
    )


def numeric_values(catalog: dict[str, DataFrame]) -> DataFrame:
    """Long table (table_name, column_name, v) of every non-null numeric value as a double."""
    parts = []
    for name, df in catalog.items():
        fields = [f for f in df.schema.fields if is_numeric_type(f.dataType)]
        if not fields:
            continue
        stacked = F.array(
            *[F.struct(F.lit(f.name).alias("column_name"), _cell(f).cast("double").alias("v")) for f in fields]
        )
        parts.append(df.select(F.lit(name).alias("table_name"), F.inline(stacked)).filter(F.col("v").isNotNull()))
    return union_all(parts)


def _outlier_counts(values: DataFrame, quartiles: DataFrame, k: float) -> DataFrame:
    fences = quartiles.withColumn("iqr", F.col("q3") - F.col("q1")).withColumns(
        {"lower_fence": F.col("q1") - k * F.col("iqr"), "upper_fence": F.col("q3") + k * F.col("iqr")}
    )
    keys = ["table_name", "column_name"]
    joined = values.join(F.broadcast(fences), keys)
    outside = (F.col("v") < F.col("lower_fence")) | (F.col("v") > F.col("upper_fence"))
    return joined.groupBy(*keys, "q1", "q3", "iqr", "lower_fence", "upper_fence").agg(
        F.count_if(outside).cast("long").alias("outlier_count"),
        F.count(F.lit(1)).alias("_n"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    ).withColumn("outlier_percent", percent_of("outlier_count", "_n"))


_IQR_COLS = ["table_name", "column_name", "q1", "q3", "iqr", "lower_fence", "upper_fence", "outlier_count", "outlier_percent", "min", "max"]


def iqr_outlier_stats(catalog: dict[str, DataFrame], k: float = 1.5, approx: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Per numeric column: quartiles, fences, outliers strictly outside them, share of non-null values, range."""
    values = numeric_values(catalog)
    keys = ["table_name", "column_name"]
    if approx:
        q = values.groupBy(*keys).agg(F.percentile_approx("v", [0.25, 0.75], accuracy).alias("_q"))
        quartiles = q.select(*keys, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    else:
        quartiles = grouped_quantiles(values, "v", [0.25, 0.75], ["q1", "q3"], keys)
    return _outlier_counts(values, quartiles, k)


def iqr_outliers(catalog: dict[str, DataFrame], k: float = 1.5, top: int = 10, approx: bool = False) -> DataFrame:
    """The ``top`` numeric columns with the most IQR outliers (ties by table, then column)."""
    stats = iqr_outlier_stats(catalog, k, approx)
    return (
        stats.filter(F.col("outlier_count") > 0)
        .orderBy(F.col("outlier_count").desc(), "table_name", "column_name")
        .limit(top)
        .select(*_IQR_COLS)
    )


def quality_summary(catalog: dict[str, DataFrame], profile: DataFrame | None = None) -> DataFrame:
    """Per table: size, column kinds, missing cells, columns with nulls and duplicate rows."""
    p = profile if profile is not None else catalog_profile(catalog, distinct=False)
    kinds = []
    for name, df in catalog.items():
        numeric = sum(1 for f in df.schema.fields if is_numeric_type(f.dataType))
        text = sum(1 for f in df.schema.fields if isinstance(f.dataType, T.StringType))
        kinds.append((name, len(df.columns), numeric, text))
    spark = next(iter(catalog.values())).sparkSession
    kind_df = spark.createDataFrame(kinds, "table_name string, columns int, numeric_columns int, text_columns int")
    per_table = p.groupBy("table_name").agg(
        F.max("table_rows").alias("rows"),
        F.sum("null_count").cast("long").alias("missing_cells"),
        F.count_if(F.col("null_count") > 0).cast("int").alias("columns_with_nulls"),
    )
    dups = duplicate_rows(catalog, include_clean=True).select("table_name", "duplicate_rows")
    out = per_table.join(F.broadcast(kind_df), "table_name").join(dups, "table_name", "left")
    return out.select(
        "table_name",
        "rows",
        "columns",
        "numeric_columns",
        "text_columns",
        "missing_cells",
        percent_of("missing_cells", F.col("rows") * F.col("columns")).alias("missing_percent"),
        "columns_with_nulls",
        F.coalesce(F.col("duplicate_rows"), F.lit(0)).cast("long").alias("duplicate_rows"),
    )


def cleaning_recommendations(
    catalog: dict[str, DataFrame], outlier_share: float = 5.0, k: float = 1.5, policy: str = "script"
) -> DataFrame:
    """Graded recommendations from null shares, duplicate rows and outlier shares.

    ``policy='script'`` grades nulls above 50% drop_column/HIGH, above 20%
    impute_or_drop_rows/HIGH, above 5% impute/MEDIUM, else impute/LOW, and adds
    outlier findings. ``policy='notebook'`` is the exploratory variant: above 50%
    HIGH, above 20% MEDIUM, below 5% impute/LOW, between 5% and 20% review/MEDIUM,
    and no outlier rule.
    """
    missing = missing_values(catalog)
    pct = F.col("null_percent")
    if policy == "notebook":
        action = (
            F.when(pct > 50, "drop_column").when(pct > 20, "impute_or_drop_rows").when(pct < 5, "impute").otherwise("review")
        )
        priority = F.when(pct > 50, "HIGH").when(pct > 20, "MEDIUM").when(pct < 5, "LOW").otherwise("MEDIUM")
    elif policy == "script":
        action = F.when(pct > 50, "drop_column").when(pct > 20, "impute_or_drop_rows").otherwise("impute")
        priority = F.when(pct > 20, "HIGH").when(pct > 5, "MEDIUM").otherwise("LOW")
    else:
        raise ValueError(f"unknown policy {policy!r}")
    m = missing.select(
        "table_name",
        "column_name",
        F.lit("missing").alias("issue"),
        pct.alias("metric"),
        action.alias("action"),
        priority.alias("priority"),
    )
    d = duplicate_rows(catalog).select(
        "table_name",
        F.lit(None).cast("string").alias("column_name"),
        F.lit("duplicates").alias("issue"),
        F.col("duplicate_percent").alias("metric"),
        F.lit("remove_duplicates").alias("action"),
        F.lit("MEDIUM").alias("priority"),
    )
    if policy == "notebook":
        return m.unionByName(d)
    o = (
        iqr_outlier_stats(catalog, k)
        .filter(F.col("outlier_count") * 100 > F.col("_n") * outlier_share)
        .select(
            "table_name",
            "column_name",
            F.lit("outliers").alias("issue"),
            F.col("outlier_percent").alias("metric"),
            F.lit("treat_outliers").alias("action"),
            F.lit("MEDIUM").alias("priority"),
        )
    )
    return m.unionByName(d).unionByName(o)


MISSING_BY_STATUS_COLUMNS = ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")


def missing_by_group(df: DataFrame, cols: tuple[str, ...], by: str) -> DataFrame:
    """Rows per group and null counts of each column, one row per (group, column)."""
    wide = df.groupBy(by).agg(F.count(F.lit(1)).alias("orders"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_count")) for c in cols]
    return wide.select(by, F.inline(F.array(*rows)), "orders").select(by, "column_name", "orders", "null_count")


def value_counts(df: DataFrame, col: str, attribute: str | None = None, top: int | None = None) -> DataFrame:
    """Frequencies of the non-null values of a column, as text; the ``top`` most frequent (ties by value)."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("count")
    )
    if top is not None:
        counts = counts.orderBy(F.col("count").desc(), F.col("value").asc()).limit(top)
    return counts.select(F.lit(attribute or col).alias("attribute"), "value", "count")


def describe_measures(measures: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per named measure."""
    long = union_all(
        [df.select(F.lit(name).alias("measure"), F.col(col).cast("double").alias("x")) for name, (df, col) in measures.items()]
    )
    return describe(long, "x", ["measure"])


def average_ranks(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Rank of ``value`` within ``group`` (1 = smallest), tied values taking their average rank.

    Computed on the table of distinct (group, value) counts ordered across the
    cluster, then joined back.
    """
    freq = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    pos = with_position(freq, [F.col(group).asc(), F.col(value).asc()], position="_k", running={"_cum": "_c"})
    start = pos.groupBy(group).agg(F.min(F.col("_cum") - F.col("_c")).alias("_start"))
    ranks = pos.join(F.broadcast(start), group).select(
        group,
        value,
        (F.col("_cum") - F.col("_start") - (F.col("_c") - 1) / 2.0).alias(out),
    )
    return df.join(ranks, [group, value])


def correlation_matrix(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Pearson and Spearman correlation per column pair, over rows where both are non-null."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, INTEGRAL_TYPES + FLOATING_TYPES)]
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1 :]]
    stacked = F.array(
        *[
            F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
            for a, b in pairs
        ]
    )
    long = df.select(F.inline(stacked)).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    long = long.withColumn("pair", F.concat_ws("\u0001", "column_a", "column_b"))
    ranked = average_ranks(average_ranks(long, "pair", "x", "rx"), "pair", "y", "ry")
    pearsons = long.groupBy("column_a", "column_b").agg(F.count(F.lit(1)).alias("pairs"), pearson("x", "y").alias("pearson"))
    spearmans = ranked.groupBy("column_a", "column_b").agg(pearson("rx", "ry").alias("spearman"))
    spark = df.sparkSession
    all_pairs = spark.createDataFrame(pairs, "column_a string, column_b string")
    return (
        all_pairs.join(pearsons, ["column_a", "column_b"], "left")
        .join(spearmans, ["column_a", "column_b"], "left")
        .select("column_a", "column_b", F.coalesce(F.col("pairs"), F.lit(0)).alias("pairs"), "pearson", "spearman")
    )


def cramers_v(df: DataFrame, a: str, b: str) -> DataFrame:
    """Chi-squared and Cramer's V of two categorical columns over rows where both are present.

    With row totals r_i, column totals c_j and n rows, the statistic over all
    cells, empty ones included, equals n x sum(n_ij^2 / (r_i c_j)) - n, so only
    the observed cells are needed.
    """
    base = df.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
    cells = base.groupBy(a, b).agg(F.count(F.lit(1)).cast("double").alias("nij"))
    rows = cells.groupBy(a).agg(F.sum("nij").alias("ri"))
    cols = cells.groupBy(b).agg(F.sum("nij").alias("cj"))
    terms = cells.join(rows, a).join(cols, b)
    out = terms.agg(
        F.sum("nij").cast("long").alias("n"),
        F.count_distinct(a).alias("r"),
        F.count_distinct(b).alias("c"),
        F.sum(F.col("nij") * F.col("nij") / (F.col("ri") * F.col("cj"))).alias("_s"),
    )
    out = out.withColumn("chi2", F.when(F.col("n") > 0, F.col("n") * F.col("_s") - F.col("n")))
    k = F.least("r", "c")
    v = F.when((k >= 2) & (F.col("n") > 0), F.sqrt(F.greatest(F.col("chi2"), F.lit(0.0)) / (F.col("n") * (k - 1))))
    return out.select(F.coalesce(F.col("n"), F.lit(0)).alias("n"), "r", "c", "chi2", v.alias("cramers_v"))


# ------------------------------------------------ reference SQL (DuckDB dialect)

MISSING_BY_STATUS_SQL = """
SELECT order_status, 'order_approved_at' AS column_name, COUNT(*) AS orders, COUNT(*) FILTER (WHERE order_approved_at IS NULL) AS null_count
FROM shop_orders GROUP BY 1
UNION ALL
SELECT order_status, 'order_delivered_carrier_date', COUNT(*), COUNT(*) FILTER (WHERE order_delivered_carrier_date IS NULL)
FROM shop_orders GROUP BY 1
UNION ALL
SELECT order_status, 'order_delivered_customer_date', COUNT(*), COUNT(*) FILTER (WHERE order_delivered_customer_date IS NULL)
FROM shop_orders GROUP BY 1
"""

VALUE_COUNTS_SQL = """
SELECT 'order_status' AS attribute, CAST(order_status AS VARCHAR) AS value, COUNT(*) AS count FROM shop_orders
WHERE order_status IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'payment_type', payment_type, COUNT(*) FROM shop_payments WHERE payment_type IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'review_score', CAST(review_score AS VARCHAR), COUNT(*) FROM shop_reviews WHERE review_score IS NOT NULL GROUP BY 2
UNION ALL
(SELECT 'customer_state', customer_state, COUNT(*) AS n FROM shop_customers WHERE customer_state IS NOT NULL GROUP BY 2
 ORDER BY n DESC, 2 LIMIT 5)
UNION ALL
(SELECT 'seller_state', seller_state, COUNT(*) AS n FROM shop_sellers WHERE seller_state IS NOT NULL GROUP BY 2
 ORDER BY n DESC, 2 LIMIT 5)
"""

DATE_CONSISTENCY_SQL = """
WITH o AS (SELECT *, CAST(FLOOR((EPOCH_US(order_delivered_customer_date) - EPOCH_US(order_purchase_timestamp)) / 86400000000.0) AS BIGINT) AS transit,
                  order_purchase_timestamp IS NOT NULL AND order_approved_at IS NOT NULL
                  AND order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL AS complete,
                  order_status = 'delivered' AS dl
           FROM shop_orders),
c AS (SELECT COUNT(*) FILTER (WHERE complete AND (order_approved_at < order_purchase_timestamp
                                  OR order_delivered_carrier_date < order_approved_at
                                  OR order_delivered_customer_date < order_delivered_carrier_date)) AS date_order_violations,
             COUNT(*) FILTER (WHERE complete AND order_delivered_carrier_date > order_delivered_customer_date) AS carrier_after_delivery,
             COUNT(*) FILTER (WHERE dl) AS total_delivered,
             COUNT(*) FILTER (WHERE dl AND order_delivered_customer_date IS NULL) AS delivered_without_date,
             COUNT(*) FILTER (WHERE dl AND order_delivered_customer_date > order_estimated_delivery_date) AS late_deliveries,
             COUNT(*) FILTER (WHERE dl AND transit > 30) AS long_transit,
             COALESCE(MAX(transit) FILTER (WHERE dl AND transit > 30), 0) AS longest_transit_days,
             COUNT(*) FILTER (WHERE dl AND order_delivered_carrier_date < order_approved_at) AS carrier_before_approval,
             COUNT(*) FILTER (WHERE dl AND order_delivered_customer_date < order_delivered_carrier_date) AS delivery_before_carrier,
             COUNT(*) FILTER (WHERE dl AND (order_purchase_timestamp IS NULL OR order_approved_at IS NULL
                                  OR order_delivered_carrier_date IS NULL OR order_delivered_customer_date IS NULL
                                  OR order_estimated_delivery_date IS NULL)) AS missing_critical_data
      FROM o)
SELECT *, CASE WHEN total_delivered = 0 THEN NULL ELSE late_deliveries * 100.0 / total_delivered END::DOUBLE AS late_percent,
       CASE WHEN total_delivered = 0 THEN NULL ELSE long_transit * 100.0 / total_delivered END::DOUBLE AS long_transit_percent,
       CASE WHEN total_delivered = 0 THEN NULL ELSE carrier_before_approval * 100.0 / total_delivered END::DOUBLE
         AS carrier_before_approval_percent
FROM c
"""

CRAMERS_V_SQL = """
WITH b AS (SELECT payment_type AS a, payment_installments AS b FROM shop_payments
           WHERE payment_type IS NOT NULL AND payment_installments IS NOT NULL),
n AS (SELECT COUNT(*) AS n FROM b),
ra AS (SELECT a, COUNT(*) AS ri FROM b GROUP BY 1),
cb AS (SELECT b, COUNT(*) AS cj FROM b GROUP BY 1),
cell AS (SELECT a, b, COUNT(*) AS nij FROM b GROUP BY 1, 2),
grid AS (SELECT ra.a, cb.b, ra.ri, cb.cj, COALESCE(cell.nij, 0) AS nij FROM ra CROSS JOIN cb
         LEFT JOIN cell ON cell.a = ra.a AND cell.b = cb.b),
x AS (SELECT SUM(POWER(nij - ri * cj / n.n, 2) / (ri * cj / n.n)) AS chi2 FROM grid, n)
SELECT n.n, (SELECT COUNT(*) FROM ra) AS r, (SELECT COUNT(*) FROM cb) AS c, x.chi2,
       CASE WHEN LEAST((SELECT COUNT(*) FROM ra), (SELECT COUNT(*) FROM cb)) < 2 THEN NULL
            ELSE SQRT(x.chi2 / (n.n * (LEAST((SELECT COUNT(*) FROM ra), (SELECT COUNT(*) FROM cb)) - 1))) END AS cramers_v
FROM n, x
"""


# Reference SQL for the catalog-wide reports, generated from the declared
# schemas of the nine raw tables (one SELECT per table and column).


def _catalog_sql_parts():
    from marketlens.sources.schemas import RAW_SCHEMAS

    return RAW_SCHEMAS


def _cell_sql(f: T.StructField) -> str:
    if isinstance(f.dataType, FLOATING_TYPES):
        return f"(CASE WHEN isnan({f.name}) THEN NULL ELSE {f.name} END)"
    return f.name


def _profile_sql() -> str:
    parts = []
    for table, schema in _catalog_sql_parts().items():
        for f in schema.fields:
            c = _cell_sql(f)
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, '{type_name(f.dataType)}' AS data_type, "
                f"COUNT(*) AS table_rows, COUNT({c}) AS non_null_count, COUNT(*) - COUNT({c}) AS null_count, "
                f"COUNT(DISTINCT {c}) AS distinct_count FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


CATALOG_PROFILE_SQL = _profile_sql()

COLUMN_PROFILE_SQL = f"""
SELECT table_name, column_name, data_type, non_null_count, null_count, distinct_count FROM ({CATALOG_PROFILE_SQL})
"""

_PCT = "CASE WHEN {d} = 0 THEN NULL ELSE ROUND(CAST({n} AS DECIMAL(38,10)) * 100 / {d}, 2)::DOUBLE END"

MISSING_VALUES_SQL = f"""
WITH p AS ({CATALOG_PROFILE_SQL}),
m AS (SELECT *, {_PCT.format(n="null_count", d="table_rows")} AS null_percent FROM p WHERE null_count > 0)
SELECT table_name, column_name, data_type, table_rows, null_count, null_percent,
       CASE WHEN null_percent > 50 THEN 'CRITICAL' WHEN null_percent > 20 THEN 'HIGH' WHEN null_percent > 5 THEN 'MEDIUM' ELSE 'LOW' END
         AS severity
FROM m
"""

_DUP_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS table_rows, "
    f"(SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows"
    for t in _catalog_sql_parts()
)

DUPLICATE_ROWS_SQL = f"""
WITH d AS ({_DUP_COUNTS_SQL})
SELECT table_name, table_rows, duplicate_rows, {_PCT.format(n="duplicate_rows", d="table_rows")} AS duplicate_percent
FROM d WHERE duplicate_rows > 0
"""


def _duplicate_columns_sql() -> str:
    parts = []
    for table, schema in _catalog_sql_parts().items():
        fields = schema.fields
        for i, a in enumerate(fields):
            for b in fields[i + 1 :]:
                if a.dataType == b.dataType:
                    parts.append(
                        f"SELECT '{table}' AS table_name, '{a.name}' AS column_a, '{b.name}' AS column_b, "
                        f"COALESCE(BOOL_AND({a.name} IS NOT DISTINCT FROM {b.name}), TRUE) AS same FROM {table}"
                    )
    return "SELECT table_name, column_a, column_b FROM (" + "\nUNION ALL\n".join(parts) + ") WHERE same"


DUPLICATE_COLUMNS_SQL = _duplicate_columns_sql()


def _numeric_values_sql() -> str:
    parts = []
    for table, schema in _catalog_sql_parts().items():
        for f in schema.fields:
            if is_numeric_type(f.dataType):
                parts.append(
                    f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, CAST({_cell_sql(f)} AS DOUBLE) AS v FROM {table}"
                )
    return "SELECT * FROM (" + "\nUNION ALL\n".join(parts) + ") WHERE v IS NOT NULL"


NUMERIC_VALUES_SQL = _numeric_values_sql()

IQR_STATS_SQL = f"""
WITH v AS ({NUMERIC_VALUES_SQL}),
q AS (SELECT table_name, column_name, QUANTILE_CONT(v, 0.25) AS q1, QUANTILE_CONT(v, 0.75) AS q3 FROM v GROUP BY 1, 2),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.table_name, f.column_name, q1, q3, iqr, lower_fence, upper_fence,
       COUNT(*) FILTER (WHERE v.v < lower_fence OR v.v > upper_fence) AS outlier_count, COUNT(*) AS n,
       MIN(v.v) AS min, MAX(v.v) AS max
FROM f JOIN v ON v.table_name = f.table_name AND v.column_name = f.column_name
GROUP BY f.table_name, f.column_name, q1, q3, iqr, lower_fence, upper_fence
"""

IQR_OUTLIERS_SQL = f"""
WITH s AS ({IQR_STATS_SQL})
SELECT table_name, column_name, q1, q3, iqr, lower_fence, upper_fence, outlier_count,
       {_PCT.format(n="outlier_count", d="n")} AS outlier_percent, min, max
FROM s WHERE outlier_count > 0 ORDER BY outlier_count DESC, table_name, column_name LIMIT 10
"""


def _kinds_sql() -> str:
    rows = []
    for table, schema in _catalog_sql_parts().items():
        numeric = sum(1 for f in schema.fields if is_numeric_type(f.dataType))
        text = sum(1 for f in schema.fields if isinstance(f.dataType, T.StringType))
        rows.append(f"('{table}', {len(schema.fields)}, {numeric}, {text})")
    return "SELECT * FROM (VALUES " + ", ".join(rows) + ") AS k(table_name, columns, numeric_columns, text_columns)"


QUALITY_SUMMARY_SQL = f"""
WITH p AS ({CATALOG_PROFILE_SQL}),
t AS (SELECT table_name, MAX(table_rows) AS rows, SUM(null_count) AS missing_cells,
             COUNT(*) FILTER (WHERE null_count > 0) AS columns_with_nulls FROM p GROUP BY 1),
k AS ({_kinds_sql()}),
d AS ({_DUP_COUNTS_SQL})
SELECT t.table_name, t.rows, CAST(k.columns AS INTEGER) AS columns, CAST(k.numeric_columns AS INTEGER) AS numeric_columns,
       CAST(k.text_columns AS INTEGER) AS text_columns, CAST(t.missing_cells AS BIGINT) AS missing_cells,
       {_PCT.format(n="t.missing_cells", d="(t.rows * k.columns)")} AS missing_percent,
       CAST(t.columns_with_nulls AS INTEGER) AS columns_with_nulls, d.duplicate_rows
FROM t JOIN k ON k.table_name = t.table_name JOIN d ON d.table_name = t.table_name
"""

CLEANING_RECOMMENDATIONS_SQL = f"""
WITH m AS ({MISSING_VALUES_SQL}), d AS ({DUPLICATE_ROWS_SQL}), s AS ({IQR_STATS_SQL})
SELECT table_name, column_name, 'missing' AS issue, null_percent AS metric,
       CASE WHEN null_percent > 50 THEN 'drop_column' WHEN null_percent > 20 THEN 'impute_or_drop_rows' ELSE 'impute' END AS action,
       CASE WHEN null_percent > 20 THEN 'HIGH' WHEN null_percent > 5 THEN 'MEDIUM' ELSE 'LOW' END AS priority
FROM m
UNION ALL
SELECT table_name, NULL, 'duplicates', duplicate_percent, 'remove_duplicates', 'MEDIUM' FROM d
UNION ALL
SELECT table_name, column_name, 'outliers', {_PCT.format(n="outlier_count", d="n")}, 'treat_outliers', 'MEDIUM'
FROM s WHERE outlier_count * 100 > n * 5
"""


def _correlation_sql() -> str:
    cols = [f.name for f in _catalog_sql_parts()["shop_products"].fields if isinstance(f.dataType, INTEGRAL_TYPES)]
    parts = []
    for i, a in enumerate(cols):
        for b in cols[i + 1 :]:
            parts.append(
                f"""SELECT '{a}' AS column_a, '{b}' AS column_b, COUNT(*) AS pairs,
       CASE WHEN COUNT(*) < 2 OR STDDEV_SAMP(x) = 0 OR STDDEV_SAMP(y) = 0 THEN NULL ELSE CORR(x, y) END AS pearson,
       CASE WHEN COUNT(*) < 2 OR STDDEV_SAMP(rx) = 0 OR STDDEV_SAMP(ry) = 0 THEN NULL ELSE CORR(rx, ry) END AS spearman
FROM (SELECT x, y, RANK() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
             RANK() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry
      FROM (SELECT CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM shop_products
            WHERE {a} IS NOT NULL AND {b} IS NOT NULL))"""
            )
    return "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _correlation_sql()


def _describe_numeric_sql() -> str:
    from marketlens.operators.customers import CUSTOMER_PAYMENT_RANK_SQL, ORDER_INTERVALS_SQL

    return f"""
WITH m AS (SELECT 'price' AS measure, CAST(price AS DOUBLE) AS x FROM shop_order_items
           UNION ALL SELECT 'total_payment', CAST(total_payment AS DOUBLE) FROM ({CUSTOMER_PAYMENT_RANK_SQL})
           UNION ALL SELECT 'days_since_previous', CAST(days_since_previous AS DOUBLE) FROM ({ORDER_INTERVALS_SQL}))
SELECT measure, COUNT(x) AS count, AVG(x) AS mean, STDDEV_SAMP(x) AS std, MIN(x) AS min,
       QUANTILE_CONT(x, 0.25) AS q25, QUANTILE_CONT(x, 0.5) AS q50, QUANTILE_CONT(x, 0.75) AS q75, MAX(x) AS max
FROM m WHERE x IS NOT NULL GROUP BY measure
"""


DESCRIBE_NUMERIC_SQL = _describe_numeric_sql()


def data_quality_report(catalog: dict[str, DataFrame], orders_table: str = "shop_orders") -> DataFrame:
    """The full data-quality report as one long table: section, table, column and a JSON detail per finding.

    Sections: summary, missing values, duplicates, outliers, the order
    timeline check, value frequencies of the order status and the graded
    recommendations. Write it with ``table_sink(..., fmt='json')``.
    """

    def section(name: str, df: DataFrame, table: str | None, column: str | None) -> DataFrame:
        t = F.col(table) if table else F.lit(None).cast("string")
        c = F.col(column) if column else F.lit(None).cast("string")
        return df.select(
            F.lit(name).alias("section"), t.alias("table_name"), c.alias("column_name"), F.to_json(F.struct(*df.columns)).alias("detail")
        )

    parts = [
        section("summary", quality_summary(catalog), "table_name", None),
        section("missing_values", missing_values(catalog), "table_name", "column_name"),
        section("duplicate_rows", duplicate_rows(catalog), "table_name", None),
        section("outliers", iqr_outliers(catalog), "table_name", "column_name"),
        section("recommendations", cleaning_recommendations(catalog), "table_name", "column_name"),
    ]
    if orders_table in catalog:
        parts.append(section("order_timeline", date_consistency(catalog[orders_table]), None, None))
        parts.append(section("order_status", value_counts(catalog[orders_table], "order_status"), None, "attribute"))
    return union_all(parts)
