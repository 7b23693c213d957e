"""Helpers shared by the text operators."""

from __future__ import annotations

import ctypes
import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import marketlens

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body or a lambda in it reads it."""
    return F.get(F.transform(F.array(value), lambda v: body(v)), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space; a null text has none."""
    # Splitting at one plain character is much faster than splitting at a pattern.
    return F.array_remove(F.split(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " "), " "), "")


def remainder(key: Column, divisor: int) -> Column:
    """CRC-32 of the key written as text, modulo ``divisor``; a null key counts as an empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % divisor


def different_texts(rows: DataFrame, label: str, text: str, per_label: int, in_all: int) -> DataFrame:
    """Columns ``label``, ``n`` and ``text``: up to ``per_label`` texts of each label, chosen by hash, copies counting once."""
    hashed = rows.select(label, text, F.xxhash64(text).alias("_hash"))
    rank = F.row_number().over(Window.partitionBy(label).orderBy("_hash"))
    # Texts are chosen by their hashes alone, so that only the chosen ones are shuffled.
    chosen = hashed.select(label, "_hash").distinct().withColumn("n", rank).where(F.col("n") <= per_label).orderBy("n", label).limit(in_all)
    return hashed.join(F.broadcast(chosen), [label, "_hash"]).groupBy(label, "n").agg(F.min(text).alias(text))


def ship_library(spark: SparkSession) -> None:
    """Send this package to the executors once per application, for tasks that run Python."""
    context = spark.sparkContext
    if getattr(context, "_marketlens_shipped", False):
        return
    root = os.path.dirname(os.path.abspath(marketlens.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="marketlens-"), "marketlens_library.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(root)))
    context.addPyFile(archive)
    context._marketlens_shipped = True


def release_memory() -> None:
    """Give back to the system what a finished task no longer needs; its Python process lives on for other tasks."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table below ``root``."""
    return spark.read.parquet(f"{root}/documents.parquet")


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = 4_000_000) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Consecutive rows whose texts together stay below ``most_bytes`` (one row at least), and these texts, null as empty."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // most_bytes
        starts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
        for start, end in zip(starts, starts[1:]):
            if end > start:
                rows = batch.slice(start, end - start)
                yield rows, [t or "" for t in rows.column(column).to_pylist()]
