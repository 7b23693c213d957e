"""Sales, customer and cohort KPIs.

Revenue is the sum of item ``price`` (freight excluded) over items of sold
orders (status delivered, shipped or approved). Exactly repeated rows count
once. An order id names one order, and repeated rows of an order are copies,
so orders are reduced to one row per ``order_id``.

Scale notes. Items are de-duplicated inside a hash partitioning on
``order_id`` and summed per order before the join, so the join with orders
is one-to-one and needs no further shuffle. Per-customer tables are
aggregated with partial (map-side) aggregation, which keeps a customer with a
huge share of the rows cheap. Quintiles and ranks over all customers use the
range-partitioned helpers in :mod:`marketlens.functions.ordering` instead of
a single-partition window.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.expr import (
    SOLD_STATUSES,
    decimal_growth_percent,
    decimal_mean,
    distinct_rows,
    is_sold,
    money_sum,
    month_start,
    months_between_starts,
    percent_of,
    ratio_percent,
)
from marketlens.functions.ordering import with_ntiles
from marketlens.functions.stats import grouped_quantiles

_SOLD_SQL = "('" + "', '".join(SOLD_STATUSES) + "')"


def unique_orders(orders: DataFrame, *cols: str) -> DataFrame:
    """One row per order id with the given columns (repeated order rows are copies)."""
    keep = ["order_id", *[c for c in cols if c != "order_id"]]
    return orders.select(*keep).dropDuplicates(["order_id"])


def order_item_revenue(items: DataFrame) -> DataFrame:
    """Per order: the sum of non-null item prices and the number of distinct item rows."""
    return (
        distinct_rows(items, "order_id")
        .groupBy("order_id")
        .agg(F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("item_rows"))
    )


def sold_orders_with_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Sold orders that have items: order_id, customer_id, purchase time, revenue and item rows."""
    sold = unique_orders(orders.filter(is_sold()), "customer_id", "order_purchase_timestamp")
    return sold.join(order_item_revenue(items), "order_id")


def _with_person(df: DataFrame, key: str, customers: DataFrame | None) -> DataFrame:
    if key == "customer_id":
        return df
    if customers is None:
        raise ValueError(f"key {key!r} needs the customers table")
    people = customers.select("customer_id", key).dropDuplicates(["customer_id"])
    return df.join(people, "customer_id")


# ---------------------------------------------------------------- revenue


def revenue_daily(orders: DataFrame, items: DataFrame, limit: int | None = None, latest: bool = False) -> DataFrame:
    """Sold revenue per purchase date; dates without sold items are absent.

    ``limit`` keeps the first ``limit`` dates ascending (the dashboard's
    "last 30 days" view), or the latest ones with ``latest=True``.
    """
    out = (
        sold_orders_with_items(orders, items)
        .groupBy(F.to_date("order_purchase_timestamp").alias("order_date"))
        .agg(money_sum("revenue").alias("revenue"))
    )
    if limit is not None:
        out = out.orderBy(F.col("order_date").desc() if latest else F.col("order_date").asc()).limit(limit)
    return out


def revenue_monthly(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Sold revenue per purchase month, keyed by the month's first day."""
    return (
        sold_orders_with_items(orders, items)
        .groupBy(month_start("order_purchase_timestamp").alias("month"))
        .agg(money_sum("revenue").alias("revenue"))
    )


def revenue_yearly(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Sold revenue per purchase year."""
    return (
        sold_orders_with_items(orders, items)
        .groupBy(F.year("order_purchase_timestamp").cast("int").alias("year"))
        .agg(money_sum("revenue").alias("revenue"))
    )


def revenue_yoy(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Monthly revenue against the value twelve listed months earlier.

    The comparison is by row, as the dashboard panel defines it: after a
    month without sales the twelfth row back is not the same calendar month
    a year before. The monthly table has one row per month, so the window over
    it is small.
    """
    monthly = revenue_monthly(orders, items)
    w = Window.orderBy("month")
    return monthly.select(
        F.year("month").cast("int").alias("year"),
        F.month("month").cast("int").alias("month"),
        F.col("revenue").alias("monthly_revenue"),
        F.lag("revenue", 12).over(w).alias("prev_year_revenue"),
    ).withColumn("yoy_growth_percent", decimal_growth_percent("monthly_revenue", "prev_year_revenue"))


def revenue_yoy_calendar(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Monthly revenue against the same calendar month one year earlier (null when that month had no sales).

    A self-join of the monthly table on month minus twelve months, so a month
    without sales does not shift the comparison as the row-based form does.
    """
    monthly = revenue_monthly(orders, items)
    prev = monthly.select(F.add_months("month", 12).alias("month"), F.col("revenue").alias("prev_year_revenue"))
    return (
        monthly.join(prev, "month", "left")
        .select(
            F.year("month").cast("int").alias("year"),
            F.month("month").cast("int").alias("month"),
            F.col("revenue").alias("monthly_revenue"),
            "prev_year_revenue",
        )
        .withColumn("yoy_growth_percent", decimal_growth_percent("monthly_revenue", "prev_year_revenue"))
    )


def revenue_mom(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Monthly revenue against the previous calendar month (null when that month had no sales)."""
    monthly = revenue_monthly(orders, items)
    w = Window.orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_rev = F.lag("revenue").over(w)
    out = monthly.select(
        "month",
        "revenue",
        F.when(prev_month == F.add_months("month", -1), prev_rev).alias("prev_month_revenue"),
    )
    return out.withColumn("mom_growth_percent", decimal_growth_percent("revenue", "prev_month_revenue"))


# ---------------------------------------------------------------- products


def _product_sales(items: DataFrame) -> DataFrame:
    """Per product over distinct item rows: rows, sum and count of non-null prices.

    A product with a large share of the lines is summed map-side first.
    """
    return (
        items.dropDuplicates()
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("price").alias("_price_sum"),
            F.count("price").alias("_price_n"),
        )
    )


def top_products(items: DataFrame, products: DataFrame, translation: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest item revenue over all orders (no status filter)."""
    sales = _product_sales(items)
    prod = products.select("product_id", "product_category_name")
    names = translation.select("product_category_name", "product_category_name_english")
    ranked = (
        sales.join(prod, "product_id")
        .join(names, "product_category_name", "left")
        .select(
            "product_id",
            "product_category_name",
            "product_category_name_english",
            "total_orders",
            F.col("_price_sum").cast("decimal(20,2)").alias("total_revenue"),
            F.try_divide(F.col("_price_sum").cast("double"), F.col("_price_n").cast("double")).alias("avg_price"),
            F.try_divide(F.col("_price_sum").cast("double"), F.col("total_orders").cast("double")).alias("revenue_per_order"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc())
        .limit(n)
    )
    rank = F.row_number().over(Window.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc()))
    return ranked.select(rank.cast("int").alias("rank"), *ranked.columns)


def top_categories(items: DataFrame, products: DataFrame, translation: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` English categories with the highest item revenue; a missing name is one group."""
    sales = _product_sales(items)
    prod = products.select("product_id", "product_category_name")
    names = translation.select("product_category_name", "product_category_name_english")
    per_cat = (
        sales.join(prod, "product_id")
        .join(names, "product_category_name", "left")
        .groupBy("product_category_name_english")
        .agg(
            F.sum("total_orders").cast("long").alias("total_orders"),
            F.sum("_price_sum").alias("_s"),
            F.sum("_price_n").alias("_n"),
        )
        .select(
            "product_category_name_english",
            "total_orders",
            F.col("_s").cast("decimal(20,2)").alias("total_revenue"),
            F.try_divide(F.col("_s").cast("double"), F.col("_n").cast("double")).alias("avg_price"),
        )
    )
    order = [F.col("total_revenue").desc_nulls_last(), F.col("product_category_name_english").asc_nulls_first()]
    top = per_cat.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *top.columns)


# ---------------------------------------------------------------- customers


def new_vs_returning(orders: DataFrame, key: str = "customer_id", customers: DataFrame | None = None) -> DataFrame:
    """Buyers with exactly one sold order are new, the others returning; counts and shares."""
    sold = _with_person(unique_orders(orders.filter(is_sold()), "customer_id"), key, customers)
    per_key = sold.groupBy(key).agg(F.count(F.lit(1)).alias("_orders"))
    kind = F.when(F.col("_orders") == 1, F.lit("New Customer")).otherwise(F.lit("Returning Customer"))
    counts = per_key.groupBy(kind.alias("customer_type")).agg(F.count(F.lit(1)).alias("customer_count"))
    total = F.sum("customer_count").over(Window.partitionBy())
    return counts.select("customer_type", "customer_count", percent_of("customer_count", total).alias("percentage"))


def average_cart(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Mean item total of sold orders that have items."""
    return sold_orders_with_items(orders, items).agg(decimal_mean("revenue").alias("avg_cart_value"))


def conversion_rate(orders: DataFrame) -> DataFrame:
    """Delivered orders as an unrounded percent of all orders."""
    o = unique_orders(orders, "order_status")
    return o.agg(
        ratio_percent(F.count_if(F.col("order_status") == "delivered"), F.count(F.lit(1))).alias("conversion_rate_percent")
    )


def headline_metrics(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Sold revenue, sold orders, buying customers and conversion rate in one row."""
    o = unique_orders(orders, "customer_id", "order_status")
    counts = o.agg(
        F.count_if(is_sold()).cast("long").alias("total_orders"),
        F.count_distinct(F.when(is_sold(), F.col("customer_id"))).alias("total_customers"),
        ratio_percent(F.count_if(F.col("order_status") == "delivered"), F.count(F.lit(1))).alias("conversion_rate_percent"),
    )
    revenue = sold_orders_with_items(orders, items).agg(
        F.coalesce(money_sum("revenue"), F.lit(0).cast("decimal(20,2)")).alias("total_revenue")
    )
    return revenue.crossJoin(counts).select("total_revenue", "total_orders", "total_customers", "conversion_rate_percent")


def _rfm_base(orders: DataFrame, items: DataFrame, as_of: _dt.date, key: str, customers: DataFrame | None) -> DataFrame:
    per_order = _with_person(sold_orders_with_items(orders, items), key, customers)
    return per_order.groupBy(key).agg(
        F.datediff(F.lit(as_of), F.max(F.to_date("order_purchase_timestamp"))).cast("int").alias("recency_days"),
        F.sum("item_rows").cast("long").alias("frequency"),
        money_sum("revenue").alias("monetary"),
    )


def rfm_scores(
    orders: DataFrame,
    items: DataFrame,
    as_of: _dt.date = _dt.date(2019, 1, 1),
    key: str = "customer_id",
    customers: DataFrame | None = None,
) -> DataFrame:
    """Recency, frequency and spend quintiles of every key with sold items.

    Frequency counts item rows. Each score cuts the keys, sorted by the
    measure and then by key, into five tiles of sizes that differ by at most
    one; 5 is the most recent, most frequent, highest spend.
    """
    base = _rfm_base(orders, items, as_of, key, customers)
    measures = {"r_score": ("recency_days", True), "f_score": ("frequency", False), "m_score": ("monetary", False)}
    scored = with_ntiles(base, key, measures, 5)
    return scored.withColumn(
        "rfm_segment", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string"))
    )


def rfm_segments(
    orders: DataFrame,
    items: DataFrame,
    as_of: _dt.date = _dt.date(2019, 1, 1),
    key: str = "customer_id",
    n: int = 20,
    customers: DataFrame | None = None,
) -> DataFrame:
    """The ``n`` highest spenders with their RFM scores and segment code."""
    scored = rfm_scores(orders, items, as_of, key, customers)
    cols = [key, "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score", "rfm_segment"]
    return scored.select(*cols).orderBy(F.col("monetary").desc_nulls_last(), F.col(key).asc()).limit(n)


def rfm_grid(
    orders: DataFrame,
    items: DataFrame,
    as_of: _dt.date = _dt.date(2019, 1, 1),
    key: str = "customer_id",
    customers: DataFrame | None = None,
) -> DataFrame:
    """Keys per (recency score, frequency score) cell, over all keys."""
    scored = rfm_scores(orders, items, as_of, key, customers)
    return scored.groupBy("r_score", "f_score").agg(F.count(F.lit(1)).alias("customer_count"))


def _key_months(orders: DataFrame, key: str, customers: DataFrame | None) -> DataFrame:
    """Per (key, purchase month): whether any order of that month sold, and the key's cohort month.

    The window over a key sees at most one row per month, so it stays small
    even for a key with a huge number of orders.
    """
    o = _with_person(orders.select("customer_id", "order_status", "order_purchase_timestamp"), key, customers)
    km = o.groupBy(key, month_start("order_purchase_timestamp").alias("month")).agg(
        F.max(is_sold().cast("int")).alias("_sold")
    )
    return km.withColumn("cohort_month", F.min("month").over(Window.partitionBy(key)))


def cohort_retention(orders: DataFrame, key: str = "customer_id", customers: DataFrame | None = None) -> DataFrame:
    """Distinct keys with a sold order per (cohort month, month offset), cohort size and retention.

    The cohort is the month of a key's first order of any status. The cohort
    size is the count at the smallest offset present, so retention can exceed 100.
    """
    km = _key_months(orders, key, customers).filter(F.col("_sold") == 1)
    cells = km.groupBy("cohort_month", months_between_starts("month", "cohort_month").alias("period_number")).agg(
        F.count(F.lit(1)).alias("customer_count")
    )
    first = Window.partitionBy("cohort_month").orderBy("period_number")
    return cells.withColumn("cohort_size", F.first("customer_count").over(first)).withColumn(
        "retention_rate", percent_of("customer_count", "cohort_size")
    )


def retention_matrix(retention: DataFrame, periods: range = range(36)) -> DataFrame:
    """Cohorts as rows and month offsets as ``period_N`` columns; empty cells are null."""
    wide = retention.groupBy("cohort_month").pivot("period_number", list(periods)).agg(F.first("retention_rate"))
    return wide.select("cohort_month", *[F.col(str(p)).cast("double").alias(f"period_{p}") for p in periods])


def cohort_ltv(
    orders: DataFrame, items: DataFrame, key: str = "customer_id", customers: DataFrame | None = None
) -> DataFrame:
    """Lifetime sold revenue per key summarised by cohort month: keys, mean, median, total."""
    o = _with_person(unique_orders(orders, "customer_id", "order_status", "order_purchase_timestamp"), key, customers)
    revenue = order_item_revenue(items)
    joined = o.join(revenue, "order_id", "left")
    sold_items = is_sold() & F.col("item_rows").isNotNull()
    per_key = (
        joined.groupBy(key)
        .agg(
            month_start(F.min("order_purchase_timestamp")).alias("cohort_month"),
            F.sum(F.when(sold_items, F.col("revenue"))).alias("ltv"),
            F.count_if(sold_items).alias("_sold_orders"),
        )
        .filter(F.col("_sold_orders") > 0)
    )
    summary = per_key.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        decimal_mean("ltv").alias("avg_ltv"),
        money_sum("ltv").alias("total_cohort_ltv"),
    )
    median = grouped_quantiles(per_key, "ltv", [0.5], ["median_ltv"], ["cohort_month"])
    return summary.join(median, "cohort_month", "left").select(
        "cohort_month", "cohort_size", "avg_ltv", "median_ltv", "total_cohort_ltv"
    )


# ------------------------------------------------ reference SQL (DuckDB dialect)

_DISTINCT = """o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM shop_order_items)"""

SOLD_REVENUE_BY_DATE_SQL = f"""
WITH {_DISTINCT}
SELECT CAST(o.order_purchase_timestamp AS DATE) AS order_date, CAST(SUM(i.price) AS DECIMAL(20,2)) AS revenue
FROM o JOIN i ON i.order_id = o.order_id
WHERE o.order_status IN {_SOLD_SQL}
GROUP BY 1
"""

SOLD_REVENUE_BY_MONTH_SQL = f"""
WITH {_DISTINCT}
SELECT CAST(DATE_TRUNC('month', o.order_purchase_timestamp) AS DATE) AS month, CAST(SUM(i.price) AS DECIMAL(20,2)) AS revenue
FROM o JOIN i ON i.order_id = o.order_id
WHERE o.order_status IN {_SOLD_SQL}
GROUP BY 1
"""

SOLD_REVENUE_BY_YEAR_SQL = f"""
WITH {_DISTINCT}
SELECT CAST(YEAR(o.order_purchase_timestamp) AS INTEGER) AS year, CAST(SUM(i.price) AS DECIMAL(20,2)) AS revenue
FROM o JOIN i ON i.order_id = o.order_id
WHERE o.order_status IN {_SOLD_SQL}
GROUP BY 1
"""

REVENUE_YEAR_OVER_YEAR_SQL = f"""
WITH m AS ({SOLD_REVENUE_BY_MONTH_SQL}),
l AS (SELECT month, revenue, LAG(revenue, 12) OVER (ORDER BY month) AS prev FROM m)
SELECT CAST(YEAR(month) AS INTEGER) AS year, CAST(MONTH(month) AS INTEGER) AS month, revenue AS monthly_revenue,
       prev AS prev_year_revenue,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL
            ELSE CAST(ROUND(CAST(revenue - prev AS DECIMAL(38,10)) * 100 / prev, 2) AS DOUBLE) END AS yoy_growth_percent
FROM l
"""

REVENUE_MONTH_OVER_MONTH_SQL = f"""
WITH m AS ({SOLD_REVENUE_BY_MONTH_SQL})
SELECT m.month, m.revenue, p.revenue AS prev_month_revenue,
       CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL
            ELSE CAST(ROUND(CAST(m.revenue - p.revenue AS DECIMAL(38,10)) * 100 / p.revenue, 2) AS DOUBLE) END AS mom_growth_percent
FROM m LEFT JOIN m p ON p.month = m.month - INTERVAL 1 MONTH
"""

TOP_PRODUCTS_SQL = """
WITH i AS (SELECT DISTINCT * FROM shop_order_items),
a AS (SELECT product_id, COUNT(*) AS total_orders, SUM(price) AS s, COUNT(price) AS n FROM i GROUP BY product_id),
j AS (SELECT a.product_id, p.product_category_name, t.product_category_name_english, a.total_orders,
             CAST(a.s AS DECIMAL(20,2)) AS total_revenue, CAST(a.s AS DOUBLE) / a.n AS avg_price,
             CAST(a.s AS DOUBLE) / a.total_orders AS revenue_per_order
      FROM a JOIN shop_products p ON p.product_id = a.product_id
      LEFT JOIN shop_category_translation t ON t.product_category_name = p.product_category_name)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank, *
FROM j ORDER BY rank LIMIT 10
"""

TOP_CATEGORIES_SQL = """
WITH i AS (SELECT DISTINCT * FROM shop_order_items),
g AS (SELECT t.product_category_name_english, COUNT(*) AS total_orders,
             CAST(SUM(i.price) AS DECIMAL(20,2)) AS total_revenue, AVG(CAST(i.price AS DOUBLE)) AS avg_price
      FROM i JOIN shop_products p ON p.product_id = i.product_id
      LEFT JOIN shop_category_translation t ON t.product_category_name = p.product_category_name
      GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_revenue DESC NULLS LAST, product_category_name_english ASC NULLS FIRST) AS INTEGER) AS rank, *
FROM g ORDER BY rank LIMIT 10
"""

NEW_VS_RETURNING_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM shop_orders),
c AS (SELECT customer_id, COUNT(*) AS n FROM o WHERE order_status IN {_SOLD_SQL} GROUP BY 1),
t AS (SELECT CASE WHEN n = 1 THEN 'New Customer' ELSE 'Returning Customer' END AS customer_type, COUNT(*) AS customer_count
      FROM c GROUP BY 1)
SELECT customer_type, customer_count,
       CAST(ROUND(CAST(customer_count AS DECIMAL(38,10)) * 100 / SUM(customer_count) OVER (), 2) AS DOUBLE) AS percentage
FROM t
"""

AVERAGE_CART_SQL = f"""
WITH {_DISTINCT},
c AS (SELECT o.order_id, SUM(i.price) AS total FROM o JOIN i ON i.order_id = o.order_id
      WHERE o.order_status IN {_SOLD_SQL} GROUP BY 1)
SELECT AVG(CAST(total AS DOUBLE)) AS avg_cart_value FROM c
"""

CONVERSION_RATE_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT CASE WHEN COUNT(*) = 0 THEN NULL
            ELSE COUNT(*) FILTER (WHERE order_status = 'delivered') * 100.0 / COUNT(*) END::DOUBLE AS conversion_rate_percent
FROM o
"""

HEADLINE_METRICS_SQL = f"""
WITH {_DISTINCT}
SELECT (SELECT COALESCE(CAST(SUM(i.price) AS DECIMAL(20,2)), 0) FROM o JOIN i ON i.order_id = o.order_id
        WHERE o.order_status IN {_SOLD_SQL}) AS total_revenue,
       (SELECT COUNT(DISTINCT order_id) FROM o WHERE order_status IN {_SOLD_SQL}) AS total_orders,
       (SELECT COUNT(DISTINCT customer_id) FROM o WHERE order_status IN {_SOLD_SQL}) AS total_customers,
       (SELECT CASE WHEN COUNT(*) = 0 THEN NULL
               ELSE COUNT(*) FILTER (WHERE order_status = 'delivered') * 100.0 / COUNT(*) END::DOUBLE FROM o)
           AS conversion_rate_percent
"""

_RFM_SCORES_SQL = f"""
WITH {_DISTINCT},
b AS (SELECT o.customer_id, CAST(DATE '2019-01-01' - MAX(CAST(o.order_purchase_timestamp AS DATE)) AS INTEGER) AS recency_days,
             COUNT(*) AS frequency, CAST(SUM(i.price) AS DECIMAL(20,2)) AS monetary
      FROM o JOIN i ON i.order_id = o.order_id WHERE o.order_status IN {_SOLD_SQL} GROUP BY 1),
s AS (SELECT *, CAST(NTILE(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
             CAST(NTILE(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
             CAST(NTILE(5) OVER (ORDER BY monetary ASC NULLS FIRST, customer_id) AS INTEGER) AS m_score
      FROM b)
"""

RFM_SEGMENTS_SQL = f"""
{_RFM_SCORES_SQL}
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_segment
FROM s ORDER BY monetary DESC NULLS LAST, customer_id LIMIT 20
"""

RFM_GRID_SQL = f"""
{_RFM_SCORES_SQL}
SELECT r_score, f_score, COUNT(*) AS customer_count FROM s GROUP BY 1, 2
"""

COHORT_RETENTION_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM shop_orders),
c AS (SELECT customer_id, CAST(DATE_TRUNC('month', MIN(order_purchase_timestamp)) AS DATE) AS cohort_month FROM o GROUP BY 1),
a AS (SELECT DISTINCT o.customer_id, c.cohort_month, CAST(DATE_TRUNC('month', o.order_purchase_timestamp) AS DATE) AS m
      FROM o JOIN c ON c.customer_id = o.customer_id WHERE o.order_status IN {_SOLD_SQL}),
p AS (SELECT cohort_month, CAST((YEAR(m) - YEAR(cohort_month)) * 12 + MONTH(m) - MONTH(cohort_month) AS INTEGER) AS period_number,
             COUNT(DISTINCT customer_id) AS customer_count FROM a GROUP BY 1, 2),
z AS (SELECT *, FIRST_VALUE(customer_count) OVER (PARTITION BY cohort_month ORDER BY period_number) AS cohort_size FROM p)
SELECT cohort_month, period_number, customer_count, cohort_size,
       CAST(ROUND(CAST(customer_count AS DECIMAL(38,10)) * 100 / cohort_size, 2) AS DOUBLE) AS retention_rate
FROM z
"""

RETENTION_MATRIX_SQL = f"""
WITH r AS ({COHORT_RETENTION_SQL})
SELECT cohort_month, {", ".join(f"MAX(retention_rate) FILTER (WHERE period_number = {p}) AS period_{p}" for p in range(36))}
FROM r GROUP BY cohort_month
"""

COHORT_LTV_SQL = f"""
WITH {_DISTINCT},
c AS (SELECT customer_id, CAST(DATE_TRUNC('month', MIN(order_purchase_timestamp)) AS DATE) AS cohort_month FROM o GROUP BY 1),
l AS (SELECT o.customer_id, SUM(i.price) AS ltv FROM o JOIN i ON i.order_id = o.order_id
      WHERE o.order_status IN {_SOLD_SQL} GROUP BY 1)
SELECT c.cohort_month, COUNT(*) AS cohort_size, AVG(CAST(l.ltv AS DOUBLE)) AS avg_ltv,
       QUANTILE_CONT(CAST(l.ltv AS DOUBLE), 0.5) AS median_ltv, CAST(SUM(l.ltv) AS DECIMAL(20,2)) AS total_cohort_ltv
FROM l JOIN c ON c.customer_id = l.customer_id GROUP BY 1
"""

NEW_VS_RETURNING_PEOPLE_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM shop_orders),
cu AS (SELECT DISTINCT customer_id, customer_unique_id FROM shop_customers),
c AS (SELECT cu.customer_unique_id, COUNT(*) AS n FROM o JOIN cu ON cu.customer_id = o.customer_id
      WHERE o.order_status IN {_SOLD_SQL} GROUP BY 1),
t AS (SELECT CASE WHEN n = 1 THEN 'New Customer' ELSE 'Returning Customer' END AS customer_type, COUNT(*) AS customer_count
      FROM c GROUP BY 1)
SELECT customer_type, customer_count,
       CAST(ROUND(CAST(customer_count AS DECIMAL(38,10)) * 100 / SUM(customer_count) OVER (), 2) AS DOUBLE) AS percentage
FROM t
"""

REVENUE_YOY_CALENDAR_SQL = f"""
WITH m AS ({SOLD_REVENUE_BY_MONTH_SQL})
SELECT CAST(YEAR(m.month) AS INTEGER) AS year, CAST(MONTH(m.month) AS INTEGER) AS month, m.revenue AS monthly_revenue,
       p.revenue AS prev_year_revenue,
       CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL
            ELSE CAST(ROUND(CAST(m.revenue - p.revenue AS DECIMAL(38,10)) * 100 / p.revenue, 2) AS DOUBLE) END AS yoy_growth_percent
FROM m LEFT JOIN m p ON p.month = m.month - INTERVAL 12 MONTH
"""

# The same reports keyed by the person: orders take their customer's
# customer_unique_id in place of the per-order customer id.
_PEOPLE_ORDERS = """o AS (SELECT d.* REPLACE (cu.customer_unique_id AS customer_id)
           FROM (SELECT DISTINCT * FROM shop_orders) d
           JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM shop_customers) cu ON cu.customer_id = d.customer_id)"""
_DISTINCT_ORDERS = "o AS (SELECT DISTINCT * FROM shop_orders)"

RFM_SEGMENTS_PEOPLE_SQL = f"""
SELECT customer_id AS customer_unique_id, * EXCLUDE (customer_id)
FROM ({RFM_SEGMENTS_SQL.replace(_DISTINCT_ORDERS, _PEOPLE_ORDERS)})
"""

COHORT_RETENTION_PEOPLE_SQL = COHORT_RETENTION_SQL.replace(_DISTINCT_ORDERS, _PEOPLE_ORDERS)

COHORT_LTV_PEOPLE_SQL = COHORT_LTV_SQL.replace(_DISTINCT_ORDERS, _PEOPLE_ORDERS)
