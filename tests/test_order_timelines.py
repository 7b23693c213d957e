import os
from datetime import date, datetime
from decimal import Decimal

import pytest

from marketlens.operators import comments, orphans, settlement, timelines
from marketlens.plans import marts as jobs
from marketlens.sources.catalog import load_catalog
from tests.oracle import assert_same

CASES = [
    (jobs.order_backlog, timelines.ORDER_BACKLOG_SQL),
    (jobs.customer_address_history, timelines.CUSTOMER_ADDRESS_HISTORY_SQL),
    (jobs.seller_settlement, settlement.SELLER_SETTLEMENT_SQL),
    (jobs.orphan_quarantine, orphans.QUARANTINED_ROWS_SQL),
    (jobs.seller_track_record, timelines.SELLER_TRACK_RECORD_SQL),
    (jobs.complaint_terms, comments.COMPLAINT_TERMS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, root), root, sql)


def test_states_of_an_order_day_by_day(spark):
    orders = spark.sql("""select id order_id, status order_status, timestamp_ntz'2018-01-01 10:00:00' order_purchase_timestamp, cast(a as timestamp_ntz) order_approved_at,
        cast(c as timestamp_ntz) order_delivered_carrier_date, cast(d as timestamp_ntz) order_delivered_customer_date, timestamp_ntz'2018-01-03' order_estimated_delivery_date
        from values ('a', 'delivered', '2018-01-02', '2018-01-04', '2018-01-04'), ('b', 'canceled', null, null, null), ('c', 'delivered', null, null, null) as t(id, status, a, c, d)""")
    later = orders.where("order_id = 'a'").selectExpr(
        "'z' order_id", "'created' order_status", "timestamp_ntz'2018-01-04 23:59:59' order_purchase_timestamp", "* except (order_id, order_status, order_purchase_timestamp)")
    rows = timelines.order_backlog(orders.union(orders).union(later.select(*orders.columns))).orderBy("backlog_date").collect()
    assert [tuple(r)[1:] for r in rows] == [(1, 0, 0, 0), (0, 1, 0, 0), (0, 1, 0, 1), (0, 0, 0, 0)]
    assert rows[0].backlog_date == date(2018, 1, 1)
    assert timelines.order_backlog(orders.where("false")).count() == 0


def test_a_return_to_an_address_starts_a_new_period(spark):
    homes = "AABABBBA"
    at = [datetime(2018, 1, d, h) for d, h in ((1, 1), (1, 2), (1, 3), (2, 1), (3, 1), (3, 1), (5, 1), (5, 2))]
    orders = spark.createDataFrame([(f"o{i}", f"c{i}", t) for i, t in enumerate(at)] + [("x", "unknown", at[0])], "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz")
    customers = spark.createDataFrame([(f"c{i}", "p", 1, s) for i, s in enumerate(homes)] * 2,
                                      "customer_id string, customer_unique_id string, customer_zip_code_prefix int, customer_state string")
    rows = timelines.customer_address_history(orders, customers).orderBy("period_number").collect()
    assert [(r.customer_state, r.order_count, r.valid_from, r.valid_to) for r in rows] == [
        ("A", 2, at[0], at[2]), ("B", 1, at[2], at[3]), ("A", 1, at[3], at[4]), ("B", 3, at[4], at[7]), ("A", 1, at[7], None)]


def test_payments_are_split_to_the_cent(spark):
    items = spark.sql("""select o order_id, s seller_id, cast(p as decimal(10,2)) price, cast(null as decimal(10,2)) freight_value from values
        ('a', 'r', 5), ('a', 's', 5), ('a', 't', 5), ('b', 'r', 1), ('b', 's', 2), ('c', 'r', 0), ('d', 'r', 9) as t(o, s, p)""")
    payments = spark.sql("""select o order_id, n payment_sequential, cast(v as decimal(10,2)) payment_value from values
        ('a', 1, 4), ('a', 2, 6), ('a', 2, 6), ('b', 1, -1), ('c', 1, 3), ('e', 1, 7) as t(o, n, v)""")
    orders = spark.sql("select 'a' order_id, timestamp_ntz'2018-02-03' order_purchase_timestamp")
    result = settlement.seller_settlement(orders, items, payments)
    paid = {(r.order_id, r.seller_id): r.paid_amount for r in result.collect()}
    assert paid == {k: Decimal(v) for k, v in {
        ("a", "r"): "3.34", ("a", "s"): "3.33", ("a", "t"): "3.33", ("b", "r"): "-0.33", ("b", "s"): "-0.67",
        ("c", "r"): "0", ("c", None): "3", ("d", "r"): "0", ("e", None): "7"}.items()}
    assert {r.purchase_month for r in result.where("order_id = 'a'").collect()} == {date(2018, 2, 1)}
    months = {(r.seller_id, r.purchase_month): r.paid_amount for r in settlement.due_per_month(result).collect()}
    assert months["r", None] == Decimal("-0.33") and months[None, None] == 10


def test_kept_rows_find_their_links(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    given = load_catalog(spark, root)
    # One customer, seller and product less than the tables had.
    for name, key in (("shop_customers", "customer_id"), ("shop_sellers", "seller_id"), ("shop_products", "product_id")):
        given[name] = given[name].where(f"{key} <> '{given[name].agg({key: 'min'}).first()[0]}'")
    for name, rows in given.items():
        rows.write.parquet(f"{tmp_path}/in/{name}.parquet")
    listed = jobs.orphan_quarantine(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_same(listed, f"{tmp_path}/in", orphans.QUARANTINED_ROWS_SQL)
    kept = {name: spark.read.parquet(f"{tmp_path}/out/kept/{name}.parquet") for name in orphans.ROW_IDS}
    for name, rows in kept.items():
        aside = spark.read.parquet(f"{tmp_path}/out/quarantined/{name}.parquet").drop("reasons")
        assert rows.union(aside).exceptAll(given[name]).isEmpty() and given[name].exceptAll(rows.union(aside)).isEmpty()
    again = orphans.with_reasons(given | kept)
    assert all(rows.where("size(reasons) > 0").isEmpty() for rows in again.values())


def test_a_seller_is_judged_by_the_past_only(spark):
    orders = spark.sql("""select id order_id, cast(t as timestamp_ntz) order_purchase_timestamp, cast(d as timestamp_ntz) order_delivered_customer_date,
        timestamp_ntz'2018-01-03' order_estimated_delivery_date from values ('a', '2018-01-01 08:00:00', '2018-01-04 08:00:00'), ('b', '2018-01-01 08:00:00', '2018-01-02'),
        ('c', '2018-01-01 09:00:00', null), ('d', '2018-01-04 08:00:00', null), ('e', '2018-01-04 08:00:01', null) as t(id, t, d)""")
    items = spark.createDataFrame([(o, "s") for o in "aabcde"] + [("unknown", "s")], "order_id string, seller_id string")
    reviews = spark.sql("""select o order_id, r review_id, s review_score, timestamp_ntz'2018-01-02' review_creation_date
        from values ('a', 'x', 5), ('a', 'x', 5), ('b', 'x', 2), ('c', 'y', 9), ('e', 'z', 1) as t(o, r, s)""")
    rows = {r.order_id: tuple(r)[2:] for r in timelines.seller_track_record(orders, items, reviews).collect()}
    assert rows == {"a": (0, 0, None, None), "b": (0, 0, None, None), "c": (2, 0, None, None), "d": (3, 1, 0.0, 3.5), "e": (4, 2, 50.0, 3.5)}


def test_terms_ignore_case_and_diacritics(spark):
    # Made-up comments; one has its tilde as a character of its own.
    made = [("1", 1, "NÃO", "não, chegou!"), ("1", 1, "NÃO", "não, chegou!"), ("2", 5, None, "na\u0303o 2 chegou"), ("3", 3, "ruim", None), ("4", 4, "", "..."), ("5", 2, None, "é")]
    reviews = spark.createDataFrame([(r, "o", s, t, m) for r, s, t, m in made],
                                    "review_id string, order_id string, review_score int, review_comment_title string, review_comment_message string")
    rows = {r.term: (r.low_reviews, r.high_reviews, r.low_percent, r.high_percent) for r in comments.complaint_terms(reviews).collect()}
    assert rows == {t: (1, 1, 50.0, 100.0) for t in ("nao", "chegou", "nao chegou")} | {"e": (1, 0, 50.0, 0.0)}


def test_comments_are_taken_apart_once(spark):
    reviews = spark.createDataFrame([("1", "o", 1, "a b", "c d e")], "review_id string, order_id string, review_score int, review_comment_title string, review_comment_message string")
    plan = comments.complaint_terms(reviews)._jdf.queryExecution().optimizedPlan().toString()
    # Title and message, for the terms and for the totals; within a lambda it would happen again for every word.
    assert plan.count("split(") == 4
