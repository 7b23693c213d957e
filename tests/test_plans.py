"""Plan checks: no Python in the hot path, filters and column pruning reach the scan."""

import contextlib
import io

import pytest

from marketlens.plans import customers, finance, geography, quality, sales


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


JOBS = [
    sales.revenue_daily,
    sales.top_categories,
    sales.new_vs_returning,
    sales.cohort_retention,
    customers.order_intervals,
    customers.order_payment_details,
    finance.order_reconciliation,
    finance.review_anomalies,
    geography.customers_geo_enrich,
    quality.column_profile,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for op in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert op not in text


def test_status_filter_and_pruning_reach_the_orders_scan(spark, sf0001):
    text = plan_text(sales.revenue_daily(spark, sf0001))
    orders_scan = [line for line in text.splitlines() if "PushedFilters" in line and "order_status" in line]
    assert orders_scan, text
    assert "In(order_status" in orders_scan[0]
    schemas = [line for line in text.splitlines() if "ReadSchema" in line and "order_purchase_timestamp" in line]
    assert schemas and "order_approved_at" not in schemas[0]


def test_items_are_shuffled_once_on_order_id(spark, sf0001):
    text = plan_text(sales.revenue_daily(spark, sf0001))
    args = [line for line in text.splitlines() if line.startswith("Arguments:") and "hashpartitioning" in line]
    item_shuffles = [line for line in args if "REPARTITION_BY_COL" in line and "order_id" in line]
    assert len(item_shuffles) == 1, text
