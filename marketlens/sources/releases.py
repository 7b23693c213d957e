"""Publish several tables at once, so that readers see all of the new ones or all of the old ones.

Each release is written to a folder of its own. Only then does a small entry name it, and readers follow the highest entry. A stop
before that leaves the old release in place. Earlier releases stay for readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

ENTRY = "number long, folder string, tables array<string>"


def releases(spark: SparkSession, root: str) -> DataFrame:
    """All finished releases below ``root``: number, folder and tables."""
    try:
        return spark.read.schema(ENTRY).parquet(f"{root.rstrip('/')}/releases/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ENTRY)


def publish(tables: dict[str, DataFrame], root: str) -> int:
    """Write the tables as the next release and switch to it; returns its number."""
    spark, root = next(iter(tables.values())).sparkSession, root.rstrip("/")
    folder = f"data/{uuid.uuid4().hex}"
    for name, table in tables.items():
        table.write.parquet(f"{root}/{folder}/{name}")
    number = 1 + max((entry.number for entry in releases(spark, root).collect()), default=0)
    # A single row makes a single file, which appears whole or not at all.
    spark.createDataFrame([(number, folder, list(tables))], ENTRY).coalesce(1).write.mode("overwrite").parquet(f"{root}/releases/{number}")
    return number


def read_release(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the latest release, all of the same one."""
    entries = releases(spark, root).collect()
    if not entries:
        raise ValueError(f"nothing has been published to {root}")
    latest = max(entries, key=lambda entry: entry.number)
    return {name: spark.read.parquet(f"{root.rstrip('/')}/{latest.folder}/{name}") for name in latest.tables}
