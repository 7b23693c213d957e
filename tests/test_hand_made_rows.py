"""Reports over small made-up rows with results worked out by hand."""

from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.functions.expr import fractional_days_between, whole_days_between
from marketlens.operators.customers import rank_deciles
from marketlens.operators.finance import estimate_tax
from marketlens.operators.quality import date_columns


def test_tax_of_an_order_without_freight(spark):
    items = spark.createDataFrame([("a", Decimal("73.97"), None)], "order_id string, price decimal(10,2), freight_value decimal(10,2)")
    payments = spark.createDataFrame([("a", Decimal("84.21"))], "order_id string, payment_value decimal(10,2)")
    row = estimate_tax(items, payments).first()
    assert (row.freight_subtotal, row.estimated_icms) == (Decimal("0.00"), Decimal("10.24"))


def test_deciles_of_91_people(spark):
    ranked = spark.range(1, 92).select(F.col("id").cast("int").alias("payment_rank"), F.col("id").cast("decimal(20,2)").alias("total_payment"))
    assert [r.people for r in rank_deciles(ranked).orderBy("decile").collect()] == [10, *[9] * 9]


def test_date_samples_come_from_different_rows(spark):
    table = spark.createDataFrame([("2020-01-01",), ("2020-01-02",), (None,)], "order_date string")
    assert sorted(date_columns({"t": table}).first().samples) == ["2020-01-01", "2020-01-02"]


def test_days_do_not_depend_on_the_session_time_zone(spark):
    # Clocks in this zone went forward in the night between these two noons.
    rows = spark.sql("select timestamp_ntz'2018-11-03 12:00:00' a, timestamp_ntz'2018-11-04 12:00:00.5' b")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = rows.select(whole_days_between("a", "b").alias("whole"), fractional_days_between("a", "b").alias("part")).first()
            assert row.whole == 1 and abs(row.part - 1 - 0.5 / 86400) < 1e-12
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
