"""Customer payment and repeat-purchase analytics.

These group by the person (``customer_unique_id``), who can hold several
customer ids, and apply no status filter. Exactly repeated rows of every
table count once; an order id names one order and a customer id one customer,
so those two tables are reduced to one row per id.

Scale notes. Payments are summed per order before any join. Per-person means
are an aggregate joined back on the person rather than a window over the
person, so one person with a huge share of the orders is summed map-side and
split by adaptive skew handling in the join. The previous order of a person
is found day by day (:func:`marketlens.functions.ordering.lag_by_day`), and
ranks, running totals and quantiles over all people use the range-partitioned
helpers instead of single-partition windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.expr import decimal_mean, distinct_rows, money_sum, ratio_percent, whole_days_between
from marketlens.functions.ordering import lag_by_day, with_position, with_rank_desc
from marketlens.functions.stats import describe, grouped_quantiles, pearson
from marketlens.operators.kpi import unique_orders

PERSON = "customer_unique_id"


def unique_customers(customers: DataFrame, *cols: str) -> DataFrame:
    keep = ["customer_id", *[c for c in cols if c != "customer_id"]]
    return customers.select(*keep).dropDuplicates(["customer_id"])


def _order_people(orders: DataFrame, customers: DataFrame, *order_cols: str) -> DataFrame:
    """Orders (one row per id) with the person who placed them; orders without a customer are dropped."""
    o = unique_orders(orders, "customer_id", *order_cols)
    return o.join(unique_customers(customers, PERSON), "customer_id")


# ---------------------------------------------------------------- payments


def person_totals(payments: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Total paid per person."""
    per_order = distinct_rows(payments, "order_id").groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))
    people = per_order.join(_order_people(orders, customers), "order_id")
    return people.groupBy(PERSON).agg(money_sum("_paid").alias("total_payment"))


def customer_payment_rank(payments: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Total paid per person and its rank from the highest payer; ties share a rank, the next skips."""
    totals = person_totals(payments, orders, customers)
    return with_rank_desc(totals, "total_payment", rank="payment_rank").select(PERSON, "total_payment", "payment_rank")


def payment_overview(ranked: DataFrame) -> DataFrame:
    """People, total and mean paid, the largest total and people who paid exactly zero."""
    return ranked.agg(
        F.count(F.lit(1)).alias("people"),
        money_sum("total_payment").alias("total_paid"),
        decimal_mean("total_payment").alias("mean_paid"),
        F.max("total_payment").alias("max_paid"),
        F.count_if(F.col("total_payment") == 0).cast("long").alias("zero_payers"),
    )


def pareto_curve(ranked: DataFrame, share: float = 80.0) -> DataFrame:
    """Running share of all spend by descending payer; ``within_share`` marks the first ``share`` percent."""
    ordered = with_position(
        ranked.select(PERSON, "total_payment"),
        [F.col("total_payment").desc_nulls_last(), F.col(PERSON).asc()],
        position="position",
        running={"cumulative_payment": "total_payment"},
    )
    grand = ranked.agg(F.sum("total_payment").alias("_grand"))
    pct = ratio_percent("cumulative_payment", "_grand")
    return ordered.crossJoin(F.broadcast(grand)).select(
        PERSON,
        "position",
        "total_payment",
        F.col("cumulative_payment").cast("decimal(20,2)").alias("cumulative_payment"),
        pct.alias("cumulative_percent"),
        (pct <= share).alias("within_share"),
    )


def rank_deciles(ranked: DataFrame) -> DataFrame:
    """Spend statistics per decile of the payment rank.

    Edges are the interpolated 0, 0.1, ..., 1 quantiles of the rank; a row's
    decile is the number of inner edges strictly below its rank, so equal
    ranks share a decile.
    """
    names = [f"e{i}" for i in range(11)]
    edges = grouped_quantiles(ranked, "payment_rank", [i / 10 for i in range(11)], names)
    decile = sum((F.col("payment_rank") > F.col(f"e{i}")).cast("int") for i in range(1, 10))
    binned = ranked.crossJoin(F.broadcast(edges)).select(decile.cast("int").alias("decile"), "total_payment")
    stats = describe(binned, "total_payment", ["decile"])
    return stats.select("decile", F.col("count").alias("people"), "mean", "std", "min", "q25", "q50", "q75", "max")


def payment_rows(payments: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Amount per (person, order, payment type)."""
    p = distinct_rows(payments, "order_id").select("order_id", "payment_type", "payment_value")
    return (
        p.join(_order_people(orders, customers), "order_id")
        .groupBy(PERSON, "order_id", "payment_type")
        .agg(money_sum("payment_value").alias("payment_amount"))
    )


def order_payment_details(payments: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Amount per (person, order, payment type) and the person's mean over those rows."""
    rows = payment_rows(payments, orders, customers)
    # Stored rows and means meet in a join of their own, which Spark splits where one person holds a large share of the rows.
    rows = rows.checkpoint()
    means = rows.groupBy(PERSON).agg(decimal_mean("payment_amount").alias("customer_avg_payment")).checkpoint()
    return rows.join(means, PERSON).select(PERSON, "order_id", "payment_type", "payment_amount", "customer_avg_payment")


def payment_method_mix(details: DataFrame) -> DataFrame:
    """Rows, total and mean amount per payment type."""
    return details.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("rows"),
        money_sum("payment_amount").alias("total_amount"),
        F.try_divide(F.sum("payment_amount").cast("double"), F.count(F.lit(1)).cast("double")).alias("mean_amount"),
    )


def customer_spend_summary(details: DataFrame) -> DataFrame:
    """Per person: total spent, mean per (order, type) row and the number of such rows."""
    return details.groupBy(PERSON).agg(
        money_sum("payment_amount").alias("total_spent"),
        decimal_mean("payment_amount").alias("avg_per_row"),
        F.count(F.lit(1)).alias("row_count"),
    )


def frequency_spend_correlation(summary: DataFrame) -> DataFrame:
    """Pearson correlation of a person's payment rows and total spend."""
    return summary.agg(F.count(F.lit(1)).alias("people"), pearson("row_count", "total_spent").alias("correlation"))


def payment_method_diversity(details: DataFrame) -> DataFrame:
    """People per number of distinct payment types used."""
    per_person = details.groupBy(PERSON).agg(F.count_distinct("payment_type").alias("payment_types_used"))
    return per_person.groupBy("payment_types_used").agg(F.count(F.lit(1)).alias("people"))


def spend_histogram(ranked: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram of total spend per person; the last bin is closed, empty bins included."""
    x = F.col("total_payment").cast("double")
    bounds = ranked.agg(F.min(x).alias("_lo"), F.max(x).alias("_hi")).withColumn(
        "_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    )
    raw = F.floor((x - F.col("_lo")) / F.col("_w"))
    b = F.when(F.col("_w") == 0, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1))).cast("int")
    counts = ranked.crossJoin(F.broadcast(bounds)).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spark = ranked.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(bounds)
    return (
        grid.join(counts, "bin", "left")
        .filter(F.col("_lo").isNotNull())
        .select(
            "bin",
            (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
            (F.col("_lo") + F.col("bin") * F.col("_w") + F.col("_w")).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )


# ---------------------------------------------------------------- intervals


def order_intervals(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order with the person's previous purchase time and the whole days since it."""
    rows = _order_people(orders, customers, "order_purchase_timestamp").select(PERSON, "order_id", "order_purchase_timestamp")
    lagged = lag_by_day(rows, PERSON, "order_purchase_timestamp", "order_id", out="previous_purchase_timestamp")
    return lagged.select(
        PERSON,
        "order_id",
        "order_purchase_timestamp",
        "previous_purchase_timestamp",
        whole_days_between("previous_purchase_timestamp", "order_purchase_timestamp").alias("days_since_previous"),
    )


def _per_person(intervals: DataFrame) -> DataFrame:
    gap = F.col("days_since_previous")
    return intervals.groupBy(PERSON).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(gap).alias("_gaps"),
        F.sum(gap).alias("_gap_sum"),
        F.count_if(gap <= 1).alias("_le1"),
        F.count_if(gap >= 365).alias("_ge365"),
    )


def interval_overview(intervals: DataFrame) -> DataFrame:
    """Orders, people, repeat buyers, mean gap, repeat share, busiest buyer, very short and very long gaps."""
    per = _per_person(intervals)
    busiest = F.min(F.struct((-F.col("orders")).alias("neg"), F.col(PERSON).alias("who")))
    return per.agg(
        F.sum("orders").cast("long").alias("total_orders"),
        F.count(F.lit(1)).alias("total_people"),
        F.count_if(F.col("orders") >= 2).cast("long").alias("repeat_buyers"),
        F.try_divide(F.sum("_gap_sum").cast("double"), F.sum("_gaps").cast("double")).alias("mean_gap_days"),
        ratio_percent(F.sum("_gaps"), F.sum("orders")).alias("repeat_order_percent"),
        busiest.alias("_b"),
        F.sum("_le1").cast("long").alias("orders_gap_le_1"),
        F.count_if(F.col("_le1") > 0).cast("long").alias("people_gap_le_1"),
        F.sum("_ge365").cast("long").alias("orders_gap_ge_365"),
        F.count_if(F.col("_ge365") > 0).cast("long").alias("people_gap_ge_365"),
    ).select(
        "total_orders",
        "total_people",
        "repeat_buyers",
        "mean_gap_days",
        "repeat_order_percent",
        F.col("_b.who").alias("busiest_buyer"),
        (-F.col("_b.neg")).cast("long").alias("busiest_orders"),
        "orders_gap_le_1",
        "people_gap_le_1",
        "orders_gap_ge_365",
        "people_gap_ge_365",
    )


def repeat_customer_cadence(intervals: DataFrame) -> DataFrame:
    """People with two or more orders: order count and mean gap."""
    return intervals.groupBy(PERSON).agg(
        F.count(F.lit(1)).alias("order_count"), F.avg(F.col("days_since_previous").cast("double")).alias("mean_gap_days")
    ).filter(F.col("order_count") >= 2)


def monthly_repeat_orders(intervals: DataFrame) -> DataFrame:
    """Per purchase month: all orders and orders that follow an earlier order of the same person."""
    return intervals.groupBy(F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("total_orders"), F.count("days_since_previous").alias("repeat_orders")
    )


def same_day_orders(intervals: DataFrame) -> DataFrame:
    """Orders placed less than 24 hours after the person's previous order, and their buyers."""
    same = intervals.filter(F.col("days_since_previous") == 0)
    return same.agg(F.count(F.lit(1)).alias("orders"), F.count_distinct(PERSON).alias("buyers"))


def purchase_regularity(intervals: DataFrame) -> DataFrame:
    """People with at least three orders: the sample variance of their gaps."""
    return intervals.groupBy(PERSON).agg(
        F.count(F.lit(1)).alias("order_count"), F.var_samp(F.col("days_since_previous").cast("double")).alias("gap_variance")
    ).filter(F.col("order_count") >= 3)


def top_n(df: DataFrame, n: int, *order) -> DataFrame:
    """The first ``n`` rows in ``order`` (a dashboard cut; sorted map-side, no global window)."""
    return df.orderBy(*order).limit(n)


# ------------------------------------------------ reference SQL (DuckDB dialect)

_PAY_PEOPLE = """p AS (SELECT DISTINCT * FROM shop_payments),
     o AS (SELECT DISTINCT * FROM shop_orders),
     c AS (SELECT DISTINCT * FROM shop_customers)"""

CUSTOMER_PAYMENT_RANK_SQL = f"""
WITH {_PAY_PEOPLE},
t AS (SELECT c.customer_unique_id, CAST(SUM(p.payment_value) AS DECIMAL(20,2)) AS total_payment
      FROM p JOIN o ON o.order_id = p.order_id JOIN c ON c.customer_id = o.customer_id GROUP BY 1)
SELECT customer_unique_id, total_payment, CAST(RANK() OVER (ORDER BY total_payment DESC NULLS LAST) AS INTEGER) AS payment_rank
FROM t
"""

PAYMENT_OVERVIEW_SQL = f"""
WITH r AS ({CUSTOMER_PAYMENT_RANK_SQL})
SELECT COUNT(*) AS people, CAST(SUM(total_payment) AS DECIMAL(20,2)) AS total_paid,
       CAST(SUM(total_payment) AS DOUBLE) / NULLIF(COUNT(total_payment), 0) AS mean_paid,
       MAX(total_payment) AS max_paid, COUNT(*) FILTER (WHERE total_payment = 0) AS zero_payers
FROM r
"""

PARETO_CURVE_SQL = f"""
WITH r AS ({CUSTOMER_PAYMENT_RANK_SQL}),
s AS (SELECT customer_unique_id, total_payment,
             ROW_NUMBER() OVER (ORDER BY total_payment DESC NULLS LAST, customer_unique_id) AS position,
             SUM(total_payment) OVER (ORDER BY total_payment DESC NULLS LAST, customer_unique_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             SUM(total_payment) OVER () AS grand
      FROM r)
SELECT customer_unique_id, position, total_payment, CAST(cum AS DECIMAL(20,2)) AS cumulative_payment,
       CASE WHEN grand = 0 THEN NULL ELSE CAST(cum AS DOUBLE) * 100 / CAST(grand AS DOUBLE) END AS cumulative_percent,
       CASE WHEN grand = 0 THEN NULL ELSE CAST(cum AS DOUBLE) * 100 / CAST(grand AS DOUBLE) <= 80 END AS within_share
FROM s
"""

RANK_DECILES_SQL = f"""
WITH r AS ({CUSTOMER_PAYMENT_RANK_SQL}),
e AS (SELECT QUANTILE_CONT(payment_rank, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS q FROM r),
d AS (SELECT CAST((payment_rank > ROUND(q[1], 6))::INT + (payment_rank > ROUND(q[2], 6))::INT + (payment_rank > ROUND(q[3], 6))::INT
             + (payment_rank > ROUND(q[4], 6))::INT + (payment_rank > ROUND(q[5], 6))::INT + (payment_rank > ROUND(q[6], 6))::INT
             + (payment_rank > ROUND(q[7], 6))::INT + (payment_rank > ROUND(q[8], 6))::INT + (payment_rank > ROUND(q[9], 6))::INT AS INTEGER) AS decile,
             CAST(total_payment AS DOUBLE) AS x
      FROM r, e)
SELECT decile, COUNT(*) AS people, AVG(x) AS mean, STDDEV_SAMP(x) AS std, MIN(x) AS min,
       QUANTILE_CONT(x, 0.25) AS q25, QUANTILE_CONT(x, 0.5) AS q50, QUANTILE_CONT(x, 0.75) AS q75, MAX(x) AS max
FROM d GROUP BY decile
"""

ORDER_PAYMENT_DETAILS_SQL = f"""
WITH {_PAY_PEOPLE},
d AS (SELECT c.customer_unique_id, p.order_id, p.payment_type, CAST(SUM(p.payment_value) AS DECIMAL(20,2)) AS payment_amount
      FROM p JOIN o ON o.order_id = p.order_id JOIN c ON c.customer_id = o.customer_id GROUP BY 1, 2, 3)
SELECT *, AVG(CAST(payment_amount AS DOUBLE)) OVER (PARTITION BY customer_unique_id) AS customer_avg_payment FROM d
"""

PAYMENT_METHOD_MIX_SQL = f"""
WITH d AS ({ORDER_PAYMENT_DETAILS_SQL})
SELECT payment_type, COUNT(*) AS rows, CAST(SUM(payment_amount) AS DECIMAL(20,2)) AS total_amount,
       CAST(SUM(payment_amount) AS DOUBLE) / COUNT(*) AS mean_amount
FROM d GROUP BY 1
"""

CUSTOMER_SPEND_SUMMARY_SQL = f"""
WITH d AS ({ORDER_PAYMENT_DETAILS_SQL})
SELECT customer_unique_id, CAST(SUM(payment_amount) AS DECIMAL(20,2)) AS total_spent,
       AVG(CAST(payment_amount AS DOUBLE)) AS avg_per_row, COUNT(*) AS row_count
FROM d GROUP BY 1
"""

FREQUENCY_SPEND_CORRELATION_SQL = f"""
WITH s AS ({CUSTOMER_SPEND_SUMMARY_SQL})
SELECT COUNT(*) AS people,
       CASE WHEN COUNT(*) < 2 OR STDDEV_SAMP(row_count) = 0 OR STDDEV_SAMP(CAST(total_spent AS DOUBLE)) = 0 THEN NULL
            ELSE CORR(CAST(row_count AS DOUBLE), CAST(total_spent AS DOUBLE)) END AS correlation
FROM s
"""

PAYMENT_METHOD_DIVERSITY_SQL = f"""
WITH d AS ({ORDER_PAYMENT_DETAILS_SQL}),
n AS (SELECT customer_unique_id, COUNT(DISTINCT payment_type) AS payment_types_used FROM d GROUP BY 1)
SELECT payment_types_used, COUNT(*) AS people FROM n GROUP BY 1
"""

SPEND_HISTOGRAM_SQL = f"""
WITH r AS ({CUSTOMER_PAYMENT_RANK_SQL}),
b AS (SELECT MIN(CAST(total_payment AS DOUBLE)) AS lo, MAX(CAST(total_payment AS DOUBLE)) AS hi FROM r),
w AS (SELECT lo, hi, (hi - lo) / 50.0 AS width FROM b WHERE lo IS NOT NULL),
x AS (SELECT CAST(CASE WHEN width = 0 THEN 0 ELSE LEAST(FLOOR((CAST(total_payment AS DOUBLE) - lo) / width), 49) END AS INTEGER) AS bin
      FROM r, w),
c AS (SELECT bin, COUNT(*) AS n FROM x GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * width AS lower, lo + g.bin * width + width AS upper,
       COALESCE(c.n, 0) AS count
FROM (SELECT range AS bin FROM range(50)) g CROSS JOIN w LEFT JOIN c ON c.bin = g.bin
"""

ORDER_INTERVALS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     c AS (SELECT DISTINCT * FROM shop_customers),
j AS (SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp FROM o JOIN c ON c.customer_id = o.customer_id),
l AS (SELECT *, LAG(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id
                                                     ORDER BY order_purchase_timestamp, order_id) AS previous_purchase_timestamp
      FROM j)
SELECT *, CAST(FLOOR((EPOCH_US(order_purchase_timestamp) - EPOCH_US(previous_purchase_timestamp)) / 86400000000.0) AS BIGINT)
          AS days_since_previous
FROM l
"""

INTERVAL_OVERVIEW_SQL = f"""
WITH i AS ({ORDER_INTERVALS_SQL}),
p AS (SELECT customer_unique_id, COUNT(*) AS n FROM i GROUP BY 1),
b AS (SELECT customer_unique_id AS busiest_buyer, n AS busiest_orders FROM p ORDER BY n DESC, customer_unique_id LIMIT 1)
SELECT (SELECT COUNT(*) FROM i) AS total_orders, (SELECT COUNT(*) FROM p) AS total_people,
       (SELECT COUNT(*) FROM p WHERE n >= 2) AS repeat_buyers,
       (SELECT AVG(CAST(days_since_previous AS DOUBLE)) FROM i) AS mean_gap_days,
       (SELECT CAST(COUNT(days_since_previous) AS DOUBLE) * 100 / NULLIF(COUNT(*), 0) FROM i) AS repeat_order_percent,
       b.busiest_buyer, b.busiest_orders,
       (SELECT COUNT(*) FROM i WHERE days_since_previous <= 1) AS orders_gap_le_1,
       (SELECT COUNT(DISTINCT customer_unique_id) FROM i WHERE days_since_previous <= 1) AS people_gap_le_1,
       (SELECT COUNT(*) FROM i WHERE days_since_previous >= 365) AS orders_gap_ge_365,
       (SELECT COUNT(DISTINCT customer_unique_id) FROM i WHERE days_since_previous >= 365) AS people_gap_ge_365
FROM b
"""

REPEAT_CUSTOMER_CADENCE_SQL = f"""
WITH i AS ({ORDER_INTERVALS_SQL})
SELECT customer_unique_id, COUNT(*) AS order_count, AVG(CAST(days_since_previous AS DOUBLE)) AS mean_gap_days
FROM i GROUP BY 1 HAVING COUNT(*) >= 2
"""

MONTHLY_REPEAT_ORDERS_SQL = f"""
WITH i AS ({ORDER_INTERVALS_SQL})
SELECT CAST(DATE_TRUNC('month', order_purchase_timestamp) AS DATE) AS month, COUNT(*) AS total_orders,
       COUNT(days_since_previous) AS repeat_orders
FROM i GROUP BY 1
"""

SAME_DAY_ORDERS_SQL = f"""
WITH i AS ({ORDER_INTERVALS_SQL})
SELECT COUNT(*) AS orders, COUNT(DISTINCT customer_unique_id) AS buyers FROM i WHERE days_since_previous = 0
"""

PURCHASE_REGULARITY_SQL = f"""
WITH i AS ({ORDER_INTERVALS_SQL})
SELECT customer_unique_id, COUNT(*) AS order_count, VAR_SAMP(CAST(days_since_previous AS DOUBLE)) AS gap_variance
FROM i GROUP BY 1 HAVING COUNT(*) >= 3
"""
