"""Customer payment and repeat-purchase reports over a folder of marketplace tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import customers as cust
from marketlens.sources.catalog import CUSTOMERS, ORDERS, PAYMENTS, read_table


def _pay_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return read_table(spark, root, PAYMENTS), read_table(spark, root, ORDERS), read_table(spark, root, CUSTOMERS)


def customer_payment_rank(spark: SparkSession, root: str) -> DataFrame:
    return cust.customer_payment_rank(*_pay_tables(spark, root))


def payment_overview(spark: SparkSession, root: str) -> DataFrame:
    return cust.payment_overview(cust.person_totals(*_pay_tables(spark, root)))


def pareto_curve(spark: SparkSession, root: str) -> DataFrame:
    return cust.pareto_curve(cust.person_totals(*_pay_tables(spark, root)))


def rank_deciles(spark: SparkSession, root: str) -> DataFrame:
    return cust.rank_deciles(customer_payment_rank(spark, root))


def spend_histogram(spark: SparkSession, root: str) -> DataFrame:
    return cust.spend_histogram(cust.person_totals(*_pay_tables(spark, root)))


def order_payment_details(spark: SparkSession, root: str) -> DataFrame:
    return cust.order_payment_details(*_pay_tables(spark, root))


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    return cust.payment_method_mix(cust.payment_rows(*_pay_tables(spark, root)))


def customer_spend_summary(spark: SparkSession, root: str) -> DataFrame:
    return cust.customer_spend_summary(cust.payment_rows(*_pay_tables(spark, root)))


def frequency_spend_correlation(spark: SparkSession, root: str) -> DataFrame:
    return cust.frequency_spend_correlation(customer_spend_summary(spark, root))


def payment_method_diversity(spark: SparkSession, root: str) -> DataFrame:
    return cust.payment_method_diversity(cust.payment_rows(*_pay_tables(spark, root)))


def order_intervals(spark: SparkSession, root: str) -> DataFrame:
    return cust.order_intervals(read_table(spark, root, ORDERS), read_table(spark, root, CUSTOMERS))


def interval_overview(spark: SparkSession, root: str) -> DataFrame:
    return cust.interval_overview(order_intervals(spark, root))


def repeat_customer_cadence(spark: SparkSession, root: str) -> DataFrame:
    return cust.repeat_customer_cadence(order_intervals(spark, root))


def monthly_repeat_orders(spark: SparkSession, root: str) -> DataFrame:
    return cust.monthly_repeat_orders(order_intervals(spark, root))


def same_day_orders(spark: SparkSession, root: str) -> DataFrame:
    return cust.same_day_orders(order_intervals(spark, root))


def purchase_regularity(spark: SparkSession, root: str) -> DataFrame:
    return cust.purchase_regularity(order_intervals(spark, root))
