"""Revenue forecast and customer churn.

Both work on small derived series (one row per month or per cohort) after a
distributed aggregation of the large tables, so windows over those series
stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expr import month_start, months_between_starts, percent_of
from marketlens.operators.customers import PERSON, unique_customers
from marketlens.operators.kpi import revenue_monthly, unique_orders


def revenue_forecast(orders: DataFrame, items: DataFrame, horizon: int = 6) -> DataFrame:
    """Monthly sold revenue with a trend-times-season fit and a forecast ``horizon`` months ahead.

    The trend is the least-squares line of revenue on the month index
    (months since the first month with sales). Each calendar month's seasonal
    index is the mean ratio of revenue to trend over its past occurrences
    (1 when it has none or the trend is not positive). ``fitted`` is trend x
    index on history rows and ``forecast`` the same on the following months.
    """
    monthly = revenue_monthly(orders, items).withColumn("y", F.col("revenue").cast("double"))
    first = monthly.agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    series = monthly.crossJoin(first).withColumn("t", months_between_starts("month", "_first").cast("double"))
    line = series.agg(
        F.regr_slope("y", "t").alias("_slope"),
        F.regr_intercept("y", "t").alias("_icpt"),
        F.avg("y").alias("_mean"),
    )
    trend = F.coalesce(F.col("_icpt") + F.col("_slope") * F.col("t"), F.col("_mean"))
    fitted = series.crossJoin(line).withColumn("trend", trend)
    season = fitted.groupBy(F.month("month").alias("moy")).agg(
        F.avg(F.when(F.col("trend") > 0, F.col("y") / F.col("trend"))).alias("_idx")
    )
    future = first.select(
        F.explode(F.sequence(F.add_months("_last", 1), F.add_months("_last", horizon), F.expr("INTERVAL 1 MONTH"))).alias("month"),
        "_first",
    ).withColumn("t", months_between_starts("month", "_first").cast("double"))
    future = future.crossJoin(line).withColumn("trend", trend)
    rows = fitted.select("month", "revenue", "trend", F.lit("history").alias("kind")).unionByName(
        future.select("month", F.lit(None).cast("decimal(20,2)").alias("revenue"), "trend", F.lit("forecast").alias("kind"))
    )
    out = rows.join(F.broadcast(season), F.month("month") == F.col("moy"), "left")
    value = F.col("trend") * F.coalesce(F.col("_idx"), F.lit(1.0))
    return out.select(
        "month",
        "kind",
        "revenue",
        F.when(F.col("kind") == "history", value).alias("fitted"),
        F.when(F.col("kind") == "forecast", value).alias("forecast"),
    )


def customer_activity(orders: DataFrame, customers: DataFrame, inactive_days: int = 180) -> DataFrame:
    """Per person: first and last purchase, orders, days since the last purchase and whether they churned.

    The reference date is the latest purchase in the data; a person churned
    when their last order is more than ``inactive_days`` days before it.
    """
    o = unique_orders(orders, "customer_id", "order_purchase_timestamp").join(unique_customers(customers, PERSON), "customer_id")
    per = o.groupBy(PERSON).agg(
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.count(F.lit(1)).alias("orders"),
    )
    as_of = o.agg(F.max("order_purchase_timestamp").alias("_as_of"))
    days = F.datediff(F.to_date("_as_of"), F.to_date("last_purchase"))
    return (
        per.crossJoin(F.broadcast(as_of))
        .withColumn("days_since_last", days.cast("int"))
        .withColumn("churned", F.col("days_since_last") > inactive_days)
        .drop("_as_of")
    )


def customer_churn(orders: DataFrame, customers: DataFrame, inactive_days: int = 180) -> DataFrame:
    """Churn per monthly cohort (month of a person's first purchase): people, churned, rate, repeat buyers."""
    act = customer_activity(orders, customers, inactive_days)
    return act.groupBy(month_start("first_purchase").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if("churned").cast("long").alias("churned"),
        F.count_if(F.col("orders") >= 2).cast("long").alias("repeat_customers"),
        F.avg(F.col("days_since_last").cast("double")).alias("avg_days_since_last"),
    ).withColumn("churn_rate", percent_of("churned", "customers"))
