"""Relational database export and read-back through JDBC.

Writes append a DataFrame to a table; reads load a table or a query, split
into parallel range reads on a numeric or date column so that no single
connection carries the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, mode: str = "append", batch_size: int = 10_000) -> None:
    """Append (or ``mode``) ``df`` to ``table``; each partition writes over its own connection."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.mode(mode).jdbc(url, table, properties=props)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a table, or a query when the text starts with SELECT, optionally as parallel range reads."""
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if table_or_query.lstrip().lower().startswith("select"):
        reader = reader.option("dbtable", f"({table_or_query}) AS q")
    else:
        reader = reader.option("dbtable", table_or_query)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load()
