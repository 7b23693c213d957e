"""Ad hoc SQL over the loaded tables, in Spark's SQL dialect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.catalog import register_views


def run_sql(spark: SparkSession, catalog: dict[str, DataFrame], text: str) -> DataFrame:
    """Expose every table of the catalog as a view under its name and run ``text``."""
    register_views(catalog)
    return spark.sql(text)


# The dashboard's daily sales panel, as the text a user runs.
DASHBOARD_DAILY_SALES = """
SELECT to_date(o.order_purchase_timestamp) AS order_date,
       count(DISTINCT o.order_id) AS orders,
       CAST(sum(i.price) AS DECIMAL(20,2)) AS revenue
FROM (SELECT DISTINCT * FROM shop_orders) o
JOIN (SELECT DISTINCT * FROM shop_order_items) i ON i.order_id = o.order_id
WHERE o.order_status IN ('delivered', 'shipped', 'approved')
GROUP BY to_date(o.order_purchase_timestamp)
"""

DASHBOARD_DAILY_SALES_SQL = """
SELECT CAST(o.order_purchase_timestamp AS DATE) AS order_date,
       COUNT(DISTINCT o.order_id) AS orders,
       CAST(SUM(i.price) AS DECIMAL(20,2)) AS revenue
FROM (SELECT DISTINCT * FROM shop_orders) o
JOIN (SELECT DISTINCT * FROM shop_order_items) i ON i.order_id = o.order_id
WHERE o.order_status IN ('delivered', 'shipped', 'approved')
GROUP BY 1
"""
