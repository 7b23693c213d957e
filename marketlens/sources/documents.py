"""Findings as a written document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_document(findings: DataFrame, subject: str, title: str, target: str) -> DataFrame:
    """Write findings below ``target`` as a table and as a Markdown text, and return the table.

    ``findings`` has a ``section``, a ``table_name``, a column named by ``subject`` and a ``detail``; there are some per column of the
    tables that were looked at, so one task writes the text. A rerun replaces both.
    """
    spark: SparkSession = findings.sparkSession
    target = target.rstrip("/")
    findings.write.mode("overwrite").parquet(f"{target}/findings")
    stored = spark.read.parquet(f"{target}/findings")
    entries = stored.select("section", F.lit(1).alias("place"), F.concat(
        F.lit("- "), F.concat_ws(" ", F.concat(F.lit("**"), "table_name", F.lit("**")), subject), F.lit(": "), "detail").alias("value"))
    heads = stored.select("section").distinct().select("section", F.lit(0).alias("place"), F.concat(
        F.lit("\n## "), F.initcap(F.replace("section", F.lit("_"), F.lit(" "))), F.lit("\n")).alias("value"))
    first = spark.createDataFrame([("", 0, f"# {title}")], "section string, place int, value string")
    text = first.union(heads).union(entries).coalesce(1).sortWithinPartitions("section", "place", "value").select("value")
    text.write.mode("overwrite").text(f"{target}/document")
    return stored
