"""Raw CSV exports to typed Parquet tables.

Every CSV file in a folder and its direct subfolders is one table, named by
the file stem. Records are found by many tasks, also where quoted fields hold
line breaks (see ``csv_records``), and each column is then converted to its
declared type with ``try_cast``, so an empty field, the token ``NA`` or an
unparseable value becomes null instead of failing the load or changing the
column's type. In text columns that are always filled, ``NA`` is a value.
Zip prefixes written with a leading zero ('01037') become the integer 1037.

Records that do not fit their header go to ``_rejects/<table>.parquet``; the
others load. Unknown files without a single fitting record are logged and
skipped. Every other failure ends the ingest.
"""

from __future__ import annotations

import csv
import logging
import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources.catalog import COLUMN_ALIASES, conform_columns
from marketlens.sources.csv_records import DAMAGED, read_records, split_fields
from marketlens.sources.schemas import RAW_SCHEMAS

LOG = logging.getLogger(__name__)
NULL_TOKENS = ("NA",)
# Text columns that every row fills.
ALWAYS_FILLED = {
    "shop_orders": ("order_id", "customer_id", "order_status"),
    "shop_order_items": ("order_id", "product_id", "seller_id"),
    "shop_payments": ("order_id", "payment_type"),
    "shop_reviews": ("review_id", "order_id"),
    "shop_customers": ("customer_id", "customer_unique_id", "customer_state"),
    "shop_sellers": ("seller_id", "seller_state"),
    "shop_products": ("product_id",),
    "shop_geolocation": ("geolocation_city", "geolocation_state"),
    "shop_category_translation": ("product_category_name", "product_category_name_english"),
}


def list_csv_files(spark: SparkSession, root: str) -> list[str]:
    """CSV files directly in ``root`` and in its direct subfolders (only their paths are read)."""
    found: set[str] = set()
    for pattern in ("*.csv", "*/*.csv"):
        try:
            found |= {r.path for r in spark.read.format("binaryFile").load(f"{root.rstrip('/')}/{pattern}").select("path").collect()}
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    return sorted(found)


def table_name_of(path: str) -> str:
    return os.path.splitext(os.path.basename(path))[0]


def typed(df: DataFrame, schema: T.StructType, filled: tuple[str, ...] = (), kept: tuple[str, ...] = ()) -> DataFrame:
    """Text columns converted to the declared types; empty, NA and unparseable values become null.

    NA stays a value in the text columns named by ``filled``. Columns named by ``kept`` stay as they are.
    """
    out = []
    for f in schema.fields:
        raw = F.col(f.name)
        text = F.when(~raw.isin(*NULL_TOKENS) & (raw != ""), raw)
        if isinstance(f.dataType, T.StringType):
            value = raw if f.name in filled else F.when(~raw.isin(*NULL_TOKENS), raw)
        elif isinstance(f.dataType, T.IntegerType):
            value = F.coalesce(text.try_cast("int"), text.try_cast("double").try_cast("int"))
        else:
            value = text.try_cast(f.dataType)
        out.append(value.cast(f.dataType).alias(f.name))
    return df.select(*out, *kept)


def header_of(spark: SparkSession, path: str) -> list[str] | None:
    """The column names in the first line of a file; none if there is no line, or a name is empty or repeated."""
    lines = spark.read.text(path).limit(1).collect()
    names = next(csv.reader([lines[0].value.removeprefix("\ufeff")]), []) if lines else []
    return names if names and all(names) and len(set(names)) == len(names) else None


def write_fitting(rows: DataFrame, reason: Column, target: str, rejects: str, columns: list[str], rejected_columns: list[str]) -> int:
    """Write the rows without a ``reason`` to ``target`` and the others, if any, to ``rejects``; returns the number of these."""
    seen = Observation()
    marked = rows.withColumn("reason", reason).observe(seen, F.count("reason").alias("rejected"))
    marked.where("reason is null").select(*columns).write.mode("overwrite").parquet(target)
    if rejected := seen.get["rejected"]:
        marked.where("reason is not null").select(*rejected_columns, "reason").write.mode("overwrite").parquet(rejects)
    return rejected


def _declared_names(header: list[str], schema: T.StructType) -> dict[str, str]:
    """For each column written in another known spelling, its declared name."""
    common = lambda name: COLUMN_ALIASES.get(name, name)
    declared = {common(c): c for c in schema.names}
    return {h: declared[common(h)] for h in header if h not in schema.names and common(h) in declared}


def ingest_csv_folder(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Parse every CSV under ``root`` into ``out_root/<table>.parquet`` and report rows and columns per table.

    Known tables use their declared schema; other files keep text columns
    named by their header. Output is overwritten, so a rerun after a stop
    leaves the same tables. Two files of one name are an error, as is a known
    table without one of its columns.
    """
    paths = list_csv_files(spark, root)
    names = [table_name_of(p) for p in paths]
    if repeated := sorted({n for n in names if names.count(n) > 1}):
        raise ValueError(f"several files for the same table: {repeated}")
    results, out_root = [], out_root.rstrip("/")
    for name, path in zip(names, paths):
        schema, header = RAW_SCHEMAS.get(name), header_of(spark, path)
        if header is None:
            if schema is not None:
                raise ValueError(f"{path} has no usable header")
            LOG.warning("skipping %s: no usable header", path)
            continue
        records = read_records(spark, path).where("not first")
        table, fits = split_fields(records, header), F.col(DAMAGED).isNull()
        if schema is not None:
            declared = conform_columns(table, _declared_names(header, schema), tuple(schema.names))
            table = typed(declared, schema, ALWAYS_FILLED.get(name, ()), (DAMAGED,))
        elif table.where(fits).isEmpty() and not records.isEmpty():
            LOG.warning("skipping %s: no record fits its header", path)
            continue
        target = f"{out_root}/{name}.parquet"
        rejected = write_fitting(
            table, F.when(~fits, "wrong number of fields"), target, f"{out_root}/_rejects/{name}.parquet",
            [c for c in table.columns if c != DAMAGED], [DAMAGED])
        if rejected:
            LOG.warning("%s: %d records do not fit its header and are in %s/_rejects", path, rejected, out_root)
        written = spark.read.parquet(target)
        results.append((name, written.count(), len(written.columns)))
    return spark.createDataFrame(results, "table_name string, row_count bigint, column_count int")
