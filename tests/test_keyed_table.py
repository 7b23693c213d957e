"""A stored table fed with late, repeated and interrupted exports of made-up changes."""

import random

import pytest
from pyspark.sql import functions as F

from marketlens.sources import keyed_table
from marketlens.sources.keyed_table import KeyedTable

CHANGES = "id string, status string, changed_at int"


def content(table):
    return sorted(map(tuple, table.read().collect()))


def test_neither_order_nor_repeats_matter(spark, tmp_path):
    rng = random.Random(1)
    exports = {f"day {i}": [(f"k{rng.randrange(40)}", f"s{rng.randrange(99)}", rng.randrange(20)) for _ in range(30)] for i in range(6)}
    exports["day 0"] += [("late", "old", None), ("tie", "a", 5)]
    exports["day 3"] += [("late", "new", 0), ("tie", "b", 5)]
    want = {}
    for row in (row for rows in exports.values() for row in rows):
        want[row[0]] = max(want.get(row[0], row), row, key=lambda r: (r[2] is not None, r[2], r[1]))
    for run in range(2):
        table = KeyedTable(spark, str(tmp_path / str(run)), "id", "changed_at")
        for name in rng.sample([*exports, *rng.sample([*exports], 2)], 8):
            table.apply(name, spark.createDataFrame(exports[name], CHANGES))
        assert content(table) == sorted(want.values())
        assert table.ledger().where("export is not null").count() == 6


def test_a_stop_between_part_and_ledger_loses_nothing(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "id", "changed_at")
    first, second = spark.createDataFrame([("a", "x", 1), ("b", "x", 1)], CHANGES), spark.createDataFrame([("a", "y", 2)], CHANGES)
    table.apply("first", first)
    # What a stopped run leaves: a part without an entry.
    second.write.parquet(str(tmp_path / "t/parts/half-written"))
    assert content(table) == [("a", "x", 1), ("b", "x", 1)]
    assert table.apply("second", second) and not table.apply("second", second)
    assert content(table) == [("a", "y", 2), ("b", "x", 1)]


def test_small_exports_do_not_rewrite_the_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MOST_PARTS", 4)
    table = KeyedTable(spark, str(tmp_path / "t"), "id", "changed_at")
    table.apply("all", spark.range(1000).select(F.col("id").cast("string").alias("id"), F.lit("x").alias("status"), F.lit(0).alias("changed_at")))
    for day in range(1, 4):
        table.apply(f"day {day}", spark.createDataFrame([(str(day), "y", day)], CHANGES))
        assert not table.replaced_parts()
    table.apply("day 4", spark.createDataFrame([("1", "late", 0), ("new", "y", 4)], CHANGES))
    assert len(table.replaced_parts()) == 5
    assert table.read().count() == 1001
    assert table.read().where("status = 'y'").count() == 4
