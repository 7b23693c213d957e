"""Products that are bought together.

Two products count once for every order that holds both. Most orders hold few products, and their pairs are formed in place. The
products of a large order are dealt into blocks; each pair of blocks is then a row of its own that goes to any task, so the pairs
of one order with thousands of products are spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.expr import ratio_percent

# Products of a block, about.
BLOCK = 64


def product_pairs(held: DataFrame, block: int = BLOCK) -> DataFrame:
    """Ordered pairs of different products of the same order, from distinct ``order_id`` and ``product_id``."""
    sizes = held.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block)
    lists = held.join(sizes, "order_id").groupBy("order_id", "n", F.pmod(F.xxhash64("product_id"), blocks).alias("block")).agg(
        F.collect_list("product_id").alias("products"))
    small = lists.where(F.col("n") <= block).select("products", F.col("products").alias("companions"))
    large = lists.where(F.col("n") > block)
    others = large.select("order_id", F.col("block").alias("other"), F.col("products").alias("companions"))
    # The whole row decides the task, not the order alone.
    dealt = large.join(others, "order_id").repartition("order_id", "block", "other").select("products", "companions")
    pairs = small.union(dealt).select(F.explode("products").alias("product_id"), "companions")
    return pairs.select("product_id", F.explode("companions").alias("companion_id")).where("product_id != companion_id")


def bought_together(items: DataFrame, top: int = 5) -> DataFrame:
    """For each product the products most often in the same order, with the share of its orders that hold them, and the lift.

    A lift above 1 means that the two are bought together more often than if buyers chose them independently.
    """
    held = items.select("order_id", "product_id").where("product_id is not null").distinct()
    together = product_pairs(held).groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("orders_together"))
    order = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "companion_id")
    best = together.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    holding = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    all_orders = items.agg(F.count_distinct("order_id").alias("all_orders"))
    companions = holding.select(F.col("product_id").alias("companion_id"), F.col("orders").alias("companion_orders"))
    return best.join(holding, "product_id").join(companions, "companion_id").crossJoin(F.broadcast(all_orders)).select(
        "product_id", "rank", "companion_id", "orders_together", ratio_percent("orders_together", "orders").alias("share_percent"),
        (F.col("orders_together").cast("double") * F.col("all_orders") / (F.col("orders").cast("double") * F.col("companion_orders"))).alias("lift"))


# ------------------------------------------------ reference SQL (DuckDB dialect)

BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT order_id, product_id FROM shop_order_items),
n AS (SELECT product_id, count(*) AS orders FROM h GROUP BY 1),
p AS (SELECT a.product_id, b.product_id AS companion_id, count(*) AS orders_together
      FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, companion_id) AS INT) AS rank FROM p)
SELECT r.product_id, r.rank, r.companion_id, r.orders_together, 100.0::DOUBLE * orders_together / n.orders AS share_percent,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM shop_order_items) / (n.orders::DOUBLE * c.orders) AS lift
FROM r JOIN n ON n.product_id = r.product_id JOIN n c ON c.product_id = r.companion_id WHERE rank <= 5
"""
