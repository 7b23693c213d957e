"""Raw CSV files that are incomplete, misspelt or damaged (all made up)."""

import pytest

from marketlens.sources.csv_ingest import ingest_csv_folder

PRODUCTS = "product_category_name,product_category_name_english\n"


def test_damaged_records_do_not_cost_the_table(spark, tmp_path):
    (tmp_path / "shop_category_translation.csv").write_text(PRODUCTS + "casa,house\ntoo,many,fields\nNA,none\n")
    (tmp_path / "notes.csv").write_text("a,b\n1,2,3\n")
    rows = ingest_csv_folder(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert [tuple(r) for r in rows] == [("shop_category_translation", 2, 2)]
    assert {tuple(r) for r in spark.read.parquet(str(tmp_path / "out/shop_category_translation.parquet")).collect()} == {("casa", "house"), ("NA", "none")}
    assert spark.read.parquet(str(tmp_path / "out/_rejects/shop_category_translation.parquet")).count() == 1


def test_other_spellings_and_missing_columns(spark, tmp_path):
    (tmp_path / "shop_geolocation.csv").write_text("zip_code_prefix,lat,lng,city,state\n01037,-23.5,-46.6,sao paulo,SP\n")
    ingest_csv_folder(spark, str(tmp_path), str(tmp_path / "out"))
    row = spark.read.parquet(str(tmp_path / "out/shop_geolocation.parquet")).first()
    assert (row.geolocation_zip_code_prefix, row.geolocation_lat, row.geolocation_state) == (1037, -23.5, "SP")
    (tmp_path / "shop_geolocation.csv").write_text("zip_code_prefix,lat\n01037,-23.5\n")
    with pytest.raises(ValueError, match="missing"):
        ingest_csv_folder(spark, str(tmp_path), str(tmp_path / "out"))


def test_two_files_of_one_name_are_an_error(spark, tmp_path):
    (tmp_path / "sub").mkdir()
    for folder in (tmp_path, tmp_path / "sub"):
        (folder / "notes.csv").write_text("a\n1\n")
    with pytest.raises(ValueError, match="same table"):
        ingest_csv_folder(spark, str(tmp_path), str(tmp_path / "out"))
