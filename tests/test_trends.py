import json
import os

import numpy as np
import pandas as pd

from marketlens.operators import kpi, trends
from marketlens.plans import quality as quality_jobs
from marketlens.plans import sales
from tests.oracle import duck


def test_forecast_matches_numpy_least_squares(spark, sf001):
    _, rows = duck(sf001, kpi.SOLD_REVENUE_BY_MONTH_SQL)
    hist = pd.DataFrame(rows, columns=["month", "revenue"]).sort_values("month").reset_index(drop=True)
    first = hist.month.iloc[0]
    hist["t"] = [(m.year - first.year) * 12 + m.month - first.month for m in hist.month]
    y = hist.revenue.astype(float).to_numpy()
    slope, icpt = np.polyfit(hist.t.to_numpy(dtype=float), y, 1)
    hist["trend"] = icpt + slope * hist.t
    idx = (y / hist.trend).groupby(hist.month.map(lambda m: m.month)).mean()
    got = sales.revenue_forecast(spark, sf001).toPandas()
    h = got[got.kind == "history"].sort_values("month").reset_index(drop=True)
    f = got[got.kind == "forecast"].sort_values("month").reset_index(drop=True)
    assert len(h) == len(hist) and len(f) == 6
    expected_fit = hist.trend * hist.month.map(lambda m: idx[m.month]).to_numpy()
    assert np.allclose(h.fitted.to_numpy(dtype=float), expected_fit.to_numpy(), rtol=1e-6)
    last_t = hist.t.iloc[-1]
    for k, row in f.iterrows():
        t = last_t + k + 1
        m = row.month.month
        assert abs(row.forecast - (icpt + slope * t) * idx.get(m, 1.0)) <= 1e-6 * max(1.0, abs(row.forecast))


def test_churn_matches_pandas(spark, sf001):
    orders = pd.read_parquet(os.path.join(sf001, "shop_orders.parquet")).drop_duplicates("order_id")
    customers = pd.read_parquet(os.path.join(sf001, "shop_customers.parquet")).drop_duplicates("customer_id")
    j = orders.merge(customers, on="customer_id")
    as_of = j.order_purchase_timestamp.max().normalize()
    per = j.groupby("customer_unique_id").agg(first=("order_purchase_timestamp", "min"), last=("order_purchase_timestamp", "max"), n=("order_id", "count"))
    per["days"] = (as_of - per["last"].dt.normalize()).dt.days
    per["cohort"] = per["first"].dt.to_period("M").dt.to_timestamp().dt.date
    exp = per.groupby("cohort").agg(customers=("n", "size"), churned=("days", lambda d: int((d > 180).sum())), rep=("n", lambda n: int((n >= 2).sum())))
    got = {r.cohort_month: r for r in sales.customer_churn(spark, sf001).collect()}
    assert set(got) == set(exp.index)
    for cohort, e in exp.iterrows():
        g = got[cohort]
        assert (g.customers, g.churned, g.repeat_customers) == (e.customers, e.churned, e.rep)


def test_quality_report_sections_agree_with_reports(spark, sf001):
    report = quality_jobs.data_quality_report(spark, sf001)
    counts = {r.section: r["count"] for r in report.groupBy("section").count().collect()}
    assert counts["missing_values"] == quality_jobs.missing_values(spark, sf001).count()
    assert counts["summary"] == 9
    detail = json.loads(report.filter("section = 'order_timeline'").first().detail)
    assert "total_delivered" in detail
