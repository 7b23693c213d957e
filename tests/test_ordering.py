"""The distributed ordering helpers give the same answers as plain windows, ties included."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.functions.ordering import lag_by_day, with_ntiles, with_position, with_rank_desc


@pytest.fixture(scope="module")
def data(spark):
    rng = random.Random(7)
    # A third of the rows share one value, as a hot key would.
    rows = [(f"k{i:05d}", 5 if i % 3 == 0 else rng.choice([1, 2, 3, 8, 13, None]), rng.random()) for i in range(3000)]
    return spark.createDataFrame(rows, "k string, v int, x double")


def test_position_and_running_sum(data):
    order = [F.col("v").desc_nulls_last(), F.col("k")]
    got = with_position(data, order, running={"cx": "x"}, buckets=7)
    w = Window.orderBy(*order)
    ref = data.select("k", F.row_number().over(w).alias("rp"), F.sum("x").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("rcx"))
    bad = got.join(ref, "k").filter((F.col("position") != F.col("rp")) | (F.abs(F.col("cx") - F.col("rcx")) > 1e-9))
    assert bad.count() == 0


def test_rank_with_ties(data):
    got = with_rank_desc(data, "v", "r", buckets=5)
    ref = data.select("k", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())).alias("r2"))
    assert got.join(ref, "k").filter(F.col("r") != F.col("r2")).count() == 0


def test_ntiles_match_window_ntile(data):
    measures = {"tv": ("v", True), "tx": ("x", False)}
    got = with_ntiles(data, "k", measures, 5, buckets=6)
    ref = data.select(
        "k",
        F.ntile(5).over(Window.orderBy(F.col("v").desc_nulls_last(), "k")).alias("tv2"),
        F.ntile(5).over(Window.orderBy(F.col("x").asc_nulls_first(), "k")).alias("tx2"),
    )
    # Descending tiles are taken on the negated value, so nulls come first there too.
    ref_nulls_first = data.select("k", F.ntile(5).over(Window.orderBy((-F.col("v")).asc_nulls_first(), "k")).alias("tv3"))
    joined = got.join(ref, "k").join(ref_nulls_first, "k")
    assert joined.filter((F.col("tv") != F.col("tv3")) | (F.col("tx") != F.col("tx2"))).count() == 0


def test_lag_by_day_equals_plain_lag(spark):
    rng = random.Random(3)
    base = dt.datetime(2018, 1, 1)
    rows = [(f"p{rng.randint(0, 5)}", f"o{i:04d}", base + dt.timedelta(hours=rng.randint(0, 24 * 20))) for i in range(600)]
    df = spark.createDataFrame(rows, "p string, o string, ts timestamp_ntz")
    got = lag_by_day(df, "p", "ts", "o", out="prev")
    ref = df.select("o", F.lag("ts").over(Window.partitionBy("p").orderBy("ts", "o")).alias("prev2"))
    assert got.join(ref, "o").filter(~F.col("prev").eqNullSafe(F.col("prev2"))).count() == 0
