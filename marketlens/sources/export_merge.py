"""Merge exports of one kind whose column names and order differ from file to file.

Each file names its columns in its header, in one of several known spellings. Files with the same header are read together. Whatever
cannot be read is set aside with its reason and stops nothing: files that lack a required column, records with too few or too many
fields, and values that do not have their column's type.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.csv_ingest import header_of, list_csv_files, write_fitting
from marketlens.sources.csv_records import DAMAGED, read_records, split_fields

# For each column its type and the names it has in exports, which depend on the system that wrote them.
COORDINATES = {
    "zip_code_prefix": ("int", ("zip_code_prefix", "geolocation_zip_code_prefix", "customer_zip_code_prefix")),
    "latitude": ("double", ("latitude", "lat", "geolocation_lat")),
    "longitude": ("double", ("longitude", "lng", "geolocation_lng", "geolocation_long")),
    "city": ("string", ("city", "geolocation_city", "customer_city")),
    "state": ("string", ("state", "geolocation_state", "customer_state")),
}

Columns = dict[str, tuple[str, tuple[str, ...]]]


def columns_in(header: list[str], columns: Columns) -> dict[str, str]:
    """The header's name of each column that it has, ignoring case and white space around names; the first known spelling counts."""
    written = {name.strip().lower(): name for name in reversed(header)}
    named = {column: next((written[s] for s in spellings if s in written), None) for column, (_, spellings) in columns.items()}
    return {column: name for column, name in named.items() if name is not None}


def merge_exports(spark: SparkSession, folder: str, out_root: str, columns: Columns = COORDINATES) -> DataFrame:
    """Merge all CSV files in ``folder`` and its direct subfolders, and return the merged table.

    Writes below ``out_root``: ``merged``; ``quarantine`` with the text of every record that was set aside and the reason, if there are
    any; and ``skipped_files`` with each file that could not be used and the columns that it lacks. A rerun replaces them. Files without content are ignored.
    """
    paths, out_root = list_csv_files(spark, folder), out_root.rstrip("/")
    # Only the first line of each file is read here.
    with ThreadPoolExecutor(16) as pool:
        headers = dict(zip(paths, pool.map(lambda path: tuple(header_of(spark, path) or ()), paths)))
    skipped = [(p, [c for c in columns if c not in columns_in(h, columns)]) for p, h in headers.items() if len(columns_in(h, columns)) < len(columns)]
    spark.createDataFrame(skipped, "path string, missing_columns array<string>").write.mode("overwrite").parquet(f"{out_root}/skipped_files")
    unusable, parts = {path for path, _ in skipped}, []
    for header in sorted({h for p, h in headers.items() if p not in unusable}):
        records = read_records(spark, [p for p in paths if headers[p] == header]).where("not first")
        names, fields = columns_in(header, columns), split_fields(records, [f"_{i}" for i in range(len(header))], "path", "record")
        parts.append(fields.select("path", "record", DAMAGED, *(F.col(f"_{header.index(name)}").alias(column) for column, name in names.items())))
    if not parts:
        raise ValueError(f"no file in {folder} has all of the columns {', '.join(columns)}")
    text = reduce(DataFrame.unionByName, parts)
    values = {column: F.col(column).try_cast(kind) for column, (kind, _) in columns.items()}
    reason = F.when(F.col(DAMAGED).isNotNull(), "wrong number of fields")
    for column, (kind, _) in columns.items():
        reason = reason.when(F.col(column).isNotNull() & values[column].isNull(), f"{column} is no {kind}")
    rows = text.select("path", "record", reason.alias("reason"), *(value.alias(column) for column, value in values.items()))
    write_fitting(rows, F.col("reason"), f"{out_root}/merged", f"{out_root}/quarantine", list(columns), ["path", "record"])
    return spark.read.parquet(f"{out_root}/merged")
