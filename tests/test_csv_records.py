"""Records of CSV files that many tasks read, and exports whose headers differ. All files are made up."""

import csv
import io
import random

import pytest

from marketlens.sources import csv_records
from marketlens.sources.csv_records import read_records, split_fields
from marketlens.sources.export_merge import merge_exports


@pytest.fixture
def small_blocks(spark):
    """Files are cut into blocks of 300 bytes, so that most records cross from one to the next."""
    settings = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("seed", range(4))
def test_one_file_is_read_by_many_tasks(spark, tmp_path, small_blocks, seed):
    rng, want = random.Random(seed), []
    texts = ["x", "", 'é "q"', "two\nlines", "two\r\nlines\n\n", ",", "\n" * 5 + "y" * 700]
    for number in range(2):
        rows = [["a", "b"], *([rng.choice(texts) for _ in range(2)] for _ in range(60 * number))]
        out = io.StringIO()
        csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator=["\n", "\r\n"][seed % 2]).writerows(rows)
        text = "﻿" * (seed // 2) + (out.getvalue() if number else out.getvalue().rstrip("\r\n"))
        (tmp_path / f"{number}.csv").write_bytes(text.encode())
        want += [(*row, None) for row in rows]
    records = read_records(spark, str(tmp_path))
    assert records.rdd.getNumPartitions() > 10
    assert records.where("first").count() == 2
    assert sorted(map(tuple, split_fields(records, ["a", "b"]).collect())) == sorted(want)


def test_blocks_without_quotes_are_not_searched(spark, tmp_path, small_blocks, monkeypatch):
    find = csv_records._piece_finder()

    def find_near_quotes(batches):
        for batch in batches:
            if batch.column("block")[0].as_py() and not any('"' in line for line in batch.column("value").to_pylist()):
                raise ValueError("a block was searched that has no quotes")
            yield from find(iter([batch]))

    monkeypatch.setattr(csv_records, "_piece_finder", lambda: find_near_quotes)
    lines = ["a,b", *(f"{i},plain" for i in range(300)), '300,"two\nlines"', *(f"{i},plain" for i in range(301, 600))]
    (tmp_path / "some.csv").write_text("\n".join(lines))
    records = read_records(spark, str(tmp_path / "some.csv"))
    assert sorted(r.record for r in records.collect()) == sorted(lines)
    assert [r.record for r in records.where("first").collect()] == ["a,b"]


def test_merge_of_exports_with_other_headers(spark, tmp_path):
    exports = tmp_path / "exports"
    (exports / "old").mkdir(parents=True)
    (exports / "a.csv").write_text('zip_code_prefix,lat,lng,city,state\n01037,-23.5,,"são\npaulo",NA\n01037,-23.5,,"são\npaulo",NA\n1,2,3\n7,north,1,x,SP\n')
    (exports / "old" / "b.csv").write_text('State,extra,geolocation_city,geolocation_long,latitude,customer_zip_code_prefix\nRJ,?,"",1e-3,2,\n')
    (exports / "c.csv").write_text("zip_code_prefix,lng,city,state\n1,2,x,SP\n")
    (exports / "d.csv").write_text("")
    merged = merge_exports(spark, str(exports), str(tmp_path / "out"))
    assert sorted(map(tuple, merged.collect()), key=str) == [(1037, -23.5, None, "são\npaulo", "NA")] * 2 + [(None, 2.0, 0.001, "", "RJ")]
    set_aside = spark.read.parquet(str(tmp_path / "out/quarantine")).collect()
    assert {(r.record, r.reason) for r in set_aside} == {("1,2,3", "wrong number of fields"), ("7,north,1,x,SP", "latitude is no double")}
    skipped = {r.path.rsplit("/")[-1]: r.missing_columns for r in spark.read.parquet(str(tmp_path / "out/skipped_files")).collect()}
    assert skipped == {"c.csv": ["latitude"]}


def test_no_usable_export(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n1,2\n")
    with pytest.raises(ValueError, match="no file"):
        merge_exports(spark, str(tmp_path), str(tmp_path / "out"))
