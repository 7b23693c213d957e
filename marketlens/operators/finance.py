"""Financial reconciliation and repair of orders, items and payments.

All money stays an exact decimal. Items and payments are aggregated per
order before they meet the orders table, so joins are one-to-one and all
three sides are hash-partitioned on ``order_id`` once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.expr import flag
from marketlens.operators.kpi import unique_orders

ITEM_KEY = ("order_id", "order_item_id")
PAYMENT_KEY = ("order_id", "payment_sequential")


def _item_totals(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.count_distinct("seller_id").alias("seller_count"),
        F.sum("price").cast("decimal(20,2)").alias("total_price"),
        F.sum("freight_value").cast("decimal(20,2)").alias("total_freight"),
        F.sum(F.col("price") + F.col("freight_value")).alias("_item_total"),
    )


def _payment_totals(payments: DataFrame) -> DataFrame:
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.count_distinct("payment_type").alias("payment_type_count"),
        F.sum("payment_value").alias("_paid"),
        F.array_join(F.array_sort(F.collect_set("payment_type")), ", ").alias("payment_types"),
        F.max("payment_installments").alias("max_installments"),
    )


def order_reconciliation(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    tolerance: float = 0.01,
    many_payments: int = 10,
    many_items: int = 15,
) -> DataFrame:
    """One row per order: item and payment totals, their absolute difference and six flags.

    Items and payments are taken as given, repeats included; orphans of
    either give no row. A difference of exactly ``tolerance`` is not a mismatch.
    """
    rec = (
        unique_orders(orders, "order_status")
        .join(_item_totals(items), "order_id", "left")
        .join(_payment_totals(payments), "order_id", "left")
    )
    item_total = F.coalesce(F.col("_item_total"), F.lit(0)).cast("decimal(21,2)")
    payment_total = F.coalesce(F.col("_paid"), F.lit(0)).cast("decimal(20,2)")
    rec = rec.withColumns({"item_total": item_total, "payment_total": payment_total})
    rec = rec.withColumn("amount_difference", F.abs(F.col("item_total") - F.col("payment_total")).cast("decimal(22,2)"))
    no_pay = F.col("payment_count").isNull()
    return rec.select(
        "order_id",
        "order_status",
        "item_count",
        "seller_count",
        "total_price",
        "total_freight",
        "item_total",
        "payment_count",
        "payment_type_count",
        "payment_total",
        "payment_types",
        "max_installments",
        "amount_difference",
        F.col("item_count").isNull().alias("anomaly_no_items"),
        no_pay.alias("anomaly_no_payment"),
        flag(F.col("amount_difference") > F.lit(tolerance).cast("decimal(10,2)")).alias("anomaly_amount_mismatch"),
        flag(F.col("payment_count") > many_payments).alias("anomaly_many_payments"),
        flag(F.col("item_count") > many_items).alias("anomaly_many_items"),
        flag((F.col("order_status") == "delivered") & no_pay).alias("anomaly_delivered_no_payment"),
    )


def payment_anomalies(payments: DataFrame) -> DataFrame:
    """Payments with zero or negative value, credit cards with 0 installments, undefined types."""
    zero = flag(F.col("payment_value") == 0)
    zero_inst = flag((F.col("payment_type") == "credit_card") & (F.col("payment_installments") == 0))
    invalid = flag(F.col("payment_type") == "not_defined")
    return payments.select(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
        zero.alias("anomaly_zero_amount"),
        flag(F.col("payment_value") < 0).alias("anomaly_negative_amount"),
        zero_inst.alias("anomaly_zero_installments"),
        invalid.alias("anomaly_invalid_type"),
        (zero | zero_inst | invalid).alias("is_suspicious"),
    )


def top_discrepancies(recon: DataFrame, floor: float = 50.0, n: int = 5) -> DataFrame:
    """The ``n`` largest item/payment differences above ``floor``."""
    order = [F.col("amount_difference").desc(), F.col("order_id").asc()]
    top = recon.filter(F.col("amount_difference") > F.lit(floor)).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "order_id",
        "order_status",
        "item_total",
        "payment_total",
        "amount_difference",
    )


def key_occurrences(df: DataFrame, key: tuple[str, ...], out: str = "occurrences") -> DataFrame:
    """Every row with the number of rows sharing its key (the groups are small, one order each)."""
    return df.withColumn(out, F.count(F.lit(1)).over(Window.partitionBy(*key)))


def duplicate_members(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """All rows whose key occurs on two or more rows, with the number of occurrences."""
    return key_occurrences(df, key).filter(F.col("occurrences") > 1)


def drop_repeated_keys(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Rows whose key occurs exactly once; every row of a repeated key is removed."""
    return key_occurrences(df, key, "_n").filter(F.col("_n") == 1).drop("_n")


def items_drop_repeated_keys(items: DataFrame) -> DataFrame:
    return drop_repeated_keys(items, ITEM_KEY).withColumn("is_duplicate", F.lit(False))


def payments_drop_repeated_keys(payments: DataFrame) -> DataFrame:
    return drop_repeated_keys(payments, PAYMENT_KEY)


def financial_anomaly_report(recon: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Headline counts of the reconciliation and of rows removed as repeated keys."""
    r = recon.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(~F.col("anomaly_no_items")).alias("orders_with_items"),
        F.count_if(~F.col("anomaly_no_payment")).alias("orders_with_payments"),
        F.count_if("anomaly_delivered_no_payment").alias("delivered_without_payment"),
        F.count_if("anomaly_amount_mismatch").alias("amount_mismatches"),
    )
    i = key_occurrences(items, ITEM_KEY, "_n").agg(F.count_if(F.col("_n") > 1).alias("item_rows_removed"))
    p = key_occurrences(payments, PAYMENT_KEY, "_n").agg(
        F.count_if(F.col("_n") > 1).alias("payment_rows_removed"),
        F.count_if((F.col("_n") == 1) & (F.col("payment_value") == 0)).alias("zero_payments_kept"),
    )
    out = r.crossJoin(i).crossJoin(p)
    return out.select(*[F.col(c).cast("long").alias(c) for c in out.columns])


def corrupt_order_ids(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Ids of shipped orders with no item row."""
    shipped = orders.filter(F.col("order_status") == "shipped").select("order_id").distinct()
    return shipped.join(items.select("order_id"), "order_id", "left_anti")


def drop_corrupt_orders(orders: DataFrame, items: DataFrame, payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove shipped orders without items and their payments; returns (orders, payments)."""
    bad = corrupt_order_ids(orders, items)
    return orders.join(bad, "order_id", "left_anti"), payments.join(bad, "order_id", "left_anti")


def flag_gift_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Delivered orders without any payment row are gifts given for acquisition marketing."""
    paid = payments.select("order_id").distinct().withColumn("_paid", F.lit(True))
    out = orders.join(paid, "order_id", "left")
    gift = flag((F.col("order_status") == "delivered") & F.col("_paid").isNull())
    return out.withColumn("is_gift_order", gift).withColumn(
        "gift_reason", F.when(gift, F.lit("acquisition_marketing")).cast("string")
    ).drop("_paid")


def repair_payments(payments: DataFrame) -> DataFrame:
    """Undefined types become vouchers, zero-installment cards get one, zero amounts are free vouchers."""
    zero_inst = flag((F.col("payment_type") == "credit_card") & (F.col("payment_installments") == 0))
    zero = flag(F.col("payment_value") == 0)
    return payments.select(
        "order_id",
        "payment_sequential",
        F.when(F.col("payment_type") == "not_defined", F.lit("voucher")).otherwise(F.col("payment_type")).alias("payment_type"),
        F.when(zero_inst, F.lit(1)).otherwise(F.col("payment_installments")).cast("int").alias("payment_installments"),
        "payment_value",
        zero.alias("is_free_voucher"),
        zero.alias("anomaly_zero_amount"),
        zero_inst.alias("anomaly_zero_installments"),
    )


def estimate_tax(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order with items and payments: the positive excess of payments over prices and freight."""
    i = items.groupBy("order_id").agg(
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(20,2)").alias("item_subtotal"),
        F.coalesce(F.sum("freight_value"), F.lit(0)).cast("decimal(20,2)").alias("freight_subtotal"),
    )
    p = payments.groupBy("order_id").agg(
        F.coalesce(F.sum("payment_value"), F.lit(0)).cast("decimal(20,2)").alias("payment_total")
    )
    out = i.join(p, "order_id")
    out = out.withColumn("subtotal", (F.col("item_subtotal") + F.col("freight_subtotal")).cast("decimal(21,2)"))
    out = out.withColumn("difference", (F.col("payment_total") - F.col("subtotal")).cast("decimal(22,2)"))
    return out.withColumn("estimated_icms", F.greatest(F.lit(0).cast("decimal(22,2)"), F.col("difference")))


def items_with_tax_fields(items: DataFrame) -> DataFrame:
    """Items as given plus ``icms_value`` 0 and ``is_gift_item`` false (the estimate stays per order)."""
    return items.withColumn("icms_value", F.lit(0).cast("decimal(10,2)")).withColumn("is_gift_item", F.lit(False))


def flag_fragmented_payments(orders: DataFrame, payments: DataFrame, n: int = 10) -> DataFrame:
    """Per order row: its payment rows and whether there are more than ``n``."""
    counts = payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("_rows"))
    out = orders.join(counts, "order_id", "left").withColumn("payment_rows", F.coalesce(F.col("_rows"), F.lit(0)).cast("long"))
    return out.withColumn("has_fragmented_vouchers", F.col("payment_rows") > n).drop("_rows")


def financial_cleaning(
    orders: DataFrame, items: DataFrame, payments: DataFrame, n: int = 10
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Drop corrupt orders, flag gifts, repair payments, add tax fields, flag fragmentation.

    Returns (orders, items, payments) in the warehouse shape.
    """
    kept_orders, kept_payments = drop_corrupt_orders(orders, items, payments)
    gifts = flag_gift_orders(kept_orders, kept_payments)
    repaired = repair_payments(kept_payments)
    taxed_items = items_with_tax_fields(items)
    cleaned = flag_fragmented_payments(gifts, kept_payments, n).drop("payment_rows")
    cols = [
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        "is_gift_order",
        "gift_reason",
        "has_fragmented_vouchers",
    ]
    return cleaned.select(*cols), taxed_items, repaired


def financial_cleaning_report(orders: DataFrame, items: DataFrame, payments: DataFrame, n: int = 10) -> DataFrame:
    """What financial cleaning did, in one row."""
    cleaned, _, repaired = financial_cleaning(orders, items, payments, n)
    before = orders.agg(F.count(F.lit(1)).alias("orders_before"))
    after = cleaned.agg(
        F.count(F.lit(1)).alias("orders_after"),
        F.count_if("is_gift_order").alias("gift_orders"),
        F.count_if("has_fragmented_vouchers").alias("fragmented_orders"),
    )
    bad = corrupt_order_ids(orders, items)
    removed = payments.join(bad, "order_id", "left_semi").agg(F.count(F.lit(1)).alias("payments_removed"))
    kept = payments.join(bad, "order_id", "left_anti")
    fixes = kept.agg(F.count_if(F.col("payment_type") == "not_defined").alias("types_corrected"))
    rep = repaired.agg(
        F.count_if("anomaly_zero_installments").alias("installments_corrected"),
        F.count_if("is_free_voucher").alias("free_vouchers"),
    )
    out = before.crossJoin(after).crossJoin(removed).crossJoin(fixes).crossJoin(rep)
    out = out.withColumn("orders_removed", F.col("orders_before") - F.col("orders_after"))
    cols = [
        "orders_before",
        "orders_after",
        "orders_removed",
        "payments_removed",
        "installments_corrected",
        "types_corrected",
        "free_vouchers",
        "gift_orders",
        "fragmented_orders",
    ]
    return out.select(*[F.col(c).cast("long").alias(c) for c in cols])


# ------------------------------------------------ reference SQL (DuckDB dialect)

ORDER_RECONCILIATION_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
it AS (SELECT order_id, COUNT(*) AS item_count, COUNT(DISTINCT seller_id) AS seller_count,
              CAST(SUM(price) AS DECIMAL(20,2)) AS total_price, CAST(SUM(freight_value) AS DECIMAL(20,2)) AS total_freight,
              SUM(price + freight_value) AS s
       FROM shop_order_items GROUP BY 1),
py AS (SELECT order_id, COUNT(*) AS payment_count, COUNT(DISTINCT payment_type) AS payment_type_count,
              SUM(payment_value) AS s, ARRAY_TO_STRING(LIST_SORT(LIST_DISTINCT(LIST(payment_type))), ', ') AS payment_types,
              MAX(payment_installments) AS max_installments
       FROM shop_payments GROUP BY 1),
r AS (SELECT o.order_id, o.order_status, it.item_count, it.seller_count, it.total_price, it.total_freight,
             CAST(COALESCE(it.s, 0) AS DECIMAL(21,2)) AS item_total, py.payment_count, py.payment_type_count,
             CAST(COALESCE(py.s, 0) AS DECIMAL(20,2)) AS payment_total, py.payment_types, py.max_installments
      FROM o LEFT JOIN it ON it.order_id = o.order_id LEFT JOIN py ON py.order_id = o.order_id)
SELECT *, CAST(ABS(item_total - payment_total) AS DECIMAL(22,2)) AS amount_difference,
       item_count IS NULL AS anomaly_no_items, payment_count IS NULL AS anomaly_no_payment,
       COALESCE(ABS(item_total - payment_total) > 0.01, FALSE) AS anomaly_amount_mismatch,
       COALESCE(payment_count > 10, FALSE) AS anomaly_many_payments, COALESCE(item_count > 15, FALSE) AS anomaly_many_items,
       COALESCE(order_status = 'delivered' AND payment_count IS NULL, FALSE) AS anomaly_delivered_no_payment
FROM r
"""

PAYMENT_ANOMALIES_SQL = """
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value,
       COALESCE(payment_value = 0, FALSE) AS anomaly_zero_amount,
       COALESCE(payment_value < 0, FALSE) AS anomaly_negative_amount,
       COALESCE(payment_type = 'credit_card' AND payment_installments = 0, FALSE) AS anomaly_zero_installments,
       COALESCE(payment_type = 'not_defined', FALSE) AS anomaly_invalid_type,
       COALESCE(payment_value = 0, FALSE) OR COALESCE(payment_type = 'credit_card' AND payment_installments = 0, FALSE)
         OR COALESCE(payment_type = 'not_defined', FALSE) AS is_suspicious
FROM shop_payments
"""

TOP_DISCREPANCIES_SQL = f"""
WITH r AS ({ORDER_RECONCILIATION_SQL})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY amount_difference DESC, order_id) AS INTEGER) AS rank,
       order_id, order_status, item_total, payment_total, amount_difference
FROM r WHERE amount_difference > 50 ORDER BY rank LIMIT 5
"""

DUPLICATE_ITEM_KEYS_SQL = """
SELECT *, COUNT(*) OVER (PARTITION BY order_id, order_item_id) AS occurrences FROM shop_order_items
QUALIFY COUNT(*) OVER (PARTITION BY order_id, order_item_id) > 1
"""

ITEMS_DROP_REPEATED_KEYS_SQL = """
SELECT *, FALSE AS is_duplicate FROM shop_order_items
QUALIFY COUNT(*) OVER (PARTITION BY order_id, order_item_id) = 1
"""

PAYMENTS_DROP_REPEATED_KEYS_SQL = """
SELECT * FROM shop_payments QUALIFY COUNT(*) OVER (PARTITION BY order_id, payment_sequential) = 1
"""

FINANCIAL_ANOMALY_REPORT_SQL = f"""
WITH r AS ({ORDER_RECONCILIATION_SQL}),
ic AS (SELECT COUNT(*) OVER (PARTITION BY order_id, order_item_id) AS n FROM shop_order_items),
pc AS (SELECT payment_value, COUNT(*) OVER (PARTITION BY order_id, payment_sequential) AS n FROM shop_payments)
SELECT (SELECT COUNT(*) FROM r) AS total_orders,
       (SELECT COUNT(*) FROM r WHERE NOT anomaly_no_items) AS orders_with_items,
       (SELECT COUNT(*) FROM r WHERE NOT anomaly_no_payment) AS orders_with_payments,
       (SELECT COUNT(*) FROM r WHERE anomaly_delivered_no_payment) AS delivered_without_payment,
       (SELECT COUNT(*) FROM r WHERE anomaly_amount_mismatch) AS amount_mismatches,
       (SELECT COUNT(*) FROM ic WHERE n > 1) AS item_rows_removed,
       (SELECT COUNT(*) FROM pc WHERE n > 1) AS payment_rows_removed,
       (SELECT COUNT(*) FROM pc WHERE n = 1 AND payment_value = 0) AS zero_payments_kept
"""

_CORRUPT = """bad AS (SELECT DISTINCT order_id FROM shop_orders o WHERE order_status = 'shipped'
                AND NOT EXISTS (SELECT 1 FROM shop_order_items i WHERE i.order_id = o.order_id))"""

DROP_CORRUPT_ORDERS_SQL = f"""
WITH {_CORRUPT}
SELECT * FROM shop_payments p WHERE p.order_id NOT IN (SELECT order_id FROM bad)
"""

FLAG_GIFT_ORDERS_SQL = """
SELECT o.order_id, o.order_status,
       COALESCE(o.order_status = 'delivered' AND NOT EXISTS (SELECT 1 FROM shop_payments p WHERE p.order_id = o.order_id), FALSE)
         AS is_gift_order,
       CASE WHEN o.order_status = 'delivered' AND NOT EXISTS (SELECT 1 FROM shop_payments p WHERE p.order_id = o.order_id)
            THEN 'acquisition_marketing' END AS gift_reason
FROM shop_orders o
"""

REPAIR_PAYMENTS_SQL = """
SELECT order_id, payment_sequential,
       CASE WHEN payment_type = 'not_defined' THEN 'voucher' ELSE payment_type END AS payment_type,
       CAST(CASE WHEN payment_type = 'credit_card' AND payment_installments = 0 THEN 1 ELSE payment_installments END AS INTEGER)
         AS payment_installments,
       payment_value,
       COALESCE(payment_value = 0, FALSE) AS is_free_voucher, COALESCE(payment_value = 0, FALSE) AS anomaly_zero_amount,
       COALESCE(payment_type = 'credit_card' AND payment_installments = 0, FALSE) AS anomaly_zero_installments
FROM shop_payments
"""

ESTIMATE_TAX_SQL = """
WITH i AS (SELECT order_id, CAST(COALESCE(SUM(price), 0) AS DECIMAL(20,2)) AS item_subtotal,
                  CAST(COALESCE(SUM(freight_value), 0) AS DECIMAL(20,2)) AS freight_subtotal FROM shop_order_items GROUP BY 1),
p AS (SELECT order_id, CAST(COALESCE(SUM(payment_value), 0) AS DECIMAL(20,2)) AS payment_total FROM shop_payments GROUP BY 1),
j AS (SELECT i.order_id, item_subtotal, freight_subtotal, payment_total,
             CAST(item_subtotal + freight_subtotal AS DECIMAL(21,2)) AS subtotal FROM i JOIN p ON p.order_id = i.order_id)
SELECT *, CAST(payment_total - subtotal AS DECIMAL(22,2)) AS difference,
       CAST(GREATEST(0, payment_total - subtotal) AS DECIMAL(22,2)) AS estimated_icms
FROM j
"""

FLAG_FRAGMENTED_PAYMENTS_SQL = """
WITH c AS (SELECT order_id, COUNT(*) AS n FROM shop_payments GROUP BY 1)
SELECT o.order_id, COALESCE(c.n, 0) AS payment_rows, COALESCE(c.n, 0) > 10 AS has_fragmented_vouchers
FROM shop_orders o LEFT JOIN c ON c.order_id = o.order_id
"""

FINANCIAL_CLEANING_SQL = f"""
WITH {_CORRUPT},
kp AS (SELECT * FROM shop_payments WHERE order_id NOT IN (SELECT order_id FROM bad)),
c AS (SELECT order_id, COUNT(*) AS n FROM kp GROUP BY 1)
SELECT o.*,
       COALESCE(o.order_status = 'delivered' AND NOT EXISTS (SELECT 1 FROM kp WHERE kp.order_id = o.order_id), FALSE) AS is_gift_order,
       CASE WHEN o.order_status = 'delivered' AND NOT EXISTS (SELECT 1 FROM kp WHERE kp.order_id = o.order_id)
            THEN 'acquisition_marketing' END AS gift_reason,
       COALESCE(c.n, 0) > 10 AS has_fragmented_vouchers
FROM shop_orders o LEFT JOIN c ON c.order_id = o.order_id
WHERE o.order_id NOT IN (SELECT order_id FROM bad)
"""

FINANCIAL_CLEANING_REPORT_SQL = f"""
WITH f AS ({FINANCIAL_CLEANING_SQL}),
{_CORRUPT},
kp AS (SELECT * FROM shop_payments WHERE order_id NOT IN (SELECT order_id FROM bad))
SELECT (SELECT COUNT(*) FROM shop_orders) AS orders_before, (SELECT COUNT(*) FROM f) AS orders_after,
       (SELECT COUNT(*) FROM shop_orders) - (SELECT COUNT(*) FROM f) AS orders_removed,
       (SELECT COUNT(*) FROM shop_payments) - (SELECT COUNT(*) FROM kp) AS payments_removed,
       (SELECT COUNT(*) FROM kp WHERE payment_type = 'credit_card' AND payment_installments = 0) AS installments_corrected,
       (SELECT COUNT(*) FROM kp WHERE payment_type = 'not_defined') AS types_corrected,
       (SELECT COUNT(*) FROM kp WHERE payment_value = 0) AS free_vouchers,
       (SELECT COUNT(*) FROM f WHERE is_gift_order) AS gift_orders,
       (SELECT COUNT(*) FROM f WHERE has_fragmented_vouchers) AS fragmented_orders
"""
