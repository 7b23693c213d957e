"""Records of large CSV files, found by many tasks.

A line break inside a quoted field does not end a record, so a task that starts in the middle of a file cannot know by itself whether
its first line is inside quotes. Quotes are therefore counted first, per block of the file that a task reads: an odd number before a
block means that it starts inside quotes. Every task then puts together the records of its own blocks; the few that cross from one
block to the next are joined afterwards. Where no line of a block breaks inside quotes, its lines are its records and need no such
search. Fields are split by Spark's own parser.

Quotes are expected around whole fields only, and doubled inside them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DAMAGED = "_damaged_record"
FIELD_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": DAMAGED,
    # An unquoted empty field is null; a quoted empty field ("") stays an empty string.
    "nullValue": "\u0001",
}


def _piece_finder() -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that tasks can run without this library, as it is sent to them whole."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Lines in file order to records; ``piece`` is 0 for the end or middle of a record from an earlier block, 1 for the start of one that goes on."""
        names = ["path", "block", "piece", "first", "record"]

        def rows(block: tuple[str, int], records: pa.Array, pieces: list[int | None], first: bool) -> pa.RecordBatch:
            path, start = block
            count = len(records)
            heads = [first and i == 0 for i in range(count)]
            return pa.RecordBatch.from_arrays(
                [pa.array([path] * count, pa.string()), pa.array([start] * count, pa.int64()), pa.array(pieces, pa.int32()), pa.array(heads, pa.bool_()), records], names)

        def joined(lines: pa.Array, starts: np.ndarray) -> pa.Array:
            return pc.binary_join(pa.ListArray.from_arrays(pa.array([*starts, len(lines)], pa.int32()), lines), "\n")

        # Lines of a record that has not ended yet, whether each starts inside quotes, and whether the block's first record is still to come.
        block, lines, inside, first = None, None, np.zeros(0, np.int64), False
        for batch in batches:
            path, start, text = (batch.column(c) for c in ("path", "block", "value"))
            odd, opening = (batch.column(c).to_numpy() for c in ("odd", "inside"))
            changed = np.zeros(len(batch), bool)
            changed[1:] = pc.or_(pc.not_equal(path[1:], path[:-1]), pc.not_equal(start[1:], start[:-1])).to_numpy(zero_copy_only=False)
            bounds = [0, *np.flatnonzero(changed).tolist(), len(batch)]
            for a, b in zip(bounds, bounds[1:]):
                if a == b:
                    continue
                here = (path[a].as_py(), start[a].as_py())
                if here != block:
                    if lines is not None and len(lines):
                        yield rows(block, joined(lines, [0]), [1 - int(inside[0])], first)
                    block, lines, inside, first, state = here, text[:0], np.zeros(0, np.int64), here[1] == 0, int(opening[a])
                after = (state + np.cumsum(odd[a:b])) % 2
                inside = np.concatenate([inside, [state], after[:-1]])
                lines, state = pa.concat_arrays([lines, text[a:b]]), int(after[-1])
                starts = np.flatnonzero(inside == 0)
                starts = starts if len(starts) and starts[0] == 0 else np.concatenate([[0], starts])
                end = len(lines) if state == 0 else int(starts[-1])
                whole = starts[starts < end]
                if len(whole):
                    yield rows(block, joined(lines[:end], whole), [0 if inside[0] else None, *[None] * (len(whole) - 1)], first)
                    first = False
                lines, inside = lines[end:], inside[end:]
        if lines is not None and len(lines):
            yield rows(block, joined(lines, [0]), [1 - int(inside[0])], first)

    return pieces


def read_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every record of the files as ``path``, ``record`` and ``first``, which marks the first record of each file. Empty lines are left out.

    Only one row per block of a file is broadcast.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), "value",
        F.expr("""(octet_length(value) - octet_length(replace(value, '"', ''))) % 2""").cast("long").alias("odd"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2
    blocks = lines.groupBy("path", "block").agg(F.sum("odd").alias("odd")).select("path", "block", "odd", inside.alias("inside")).checkpoint()
    # The first block of a file is searched for the file's first record, others only if a line breaks inside quotes.
    searched = (F.col("block") == 0) | (F.col("odd") > 0) | (F.col("inside") == 1)
    whole = lines.join(F.broadcast(blocks.where(~searched)), ["path", "block"], "left_semi").select("path", F.lit(False).alias("first"), F.col("value").alias("record"))
    states = blocks.where(searched).select("path", "block", "inside")
    schema = "path string, block long, piece int, first boolean, record string"
    found = lines.join(F.broadcast(states), ["path", "block"]).mapInArrow(_piece_finder(), schema)
    # Searching takes longest, so it comes first.
    records = found.where("piece is null").select("path", "first", "record").union(whole)
    crossing = blocks.where("inside = 1").select("path").distinct()
    if not crossing.isEmpty():
        # Only blocks that start or end inside quotes have parts of records.
        cut = blocks.where("inside = 1 or odd % 2 = 1").join(crossing, "path", "left_semi").select("path", "block", "inside")
        number = F.sum("piece").over(Window.partitionBy("path").orderBy("block", "piece"))
        pieces = lines.join(F.broadcast(cut), ["path", "block"]).mapInArrow(_piece_finder(), schema).where("piece is not null").withColumn("number", number)
        parts = F.array_sort(F.collect_list(F.struct("block", "piece", "record")))
        records = records.union(pieces.groupBy("path", "number").agg(F.bool_or("first").alias("first"), F.array_join(F.transform(
            parts, lambda p: p["record"]), "\n").alias("record")).select("path", "first", "record"))
    record = F.col("record")
    plain = F.when(record.endswith("\r"), record.substr(F.lit(1), F.length(record) - 1)).otherwise(record)
    return records.withColumn("record", F.when(F.col("first"), F.regexp_replace(plain, r"\A\x{FEFF}", "")).otherwise(plain)).where("record != ''")


def split_fields(records: DataFrame, columns: list[str], *kept: str) -> DataFrame:
    """The fields of each record as text; a record with too few or too many is in ``DAMAGED``, which is null for all others.

    Columns of ``records`` named by ``kept`` stay.
    """
    names = [f"c{i}" for i in range(len(columns))]
    schema = ", ".join(f"{c} string" for c in (*names, DAMAGED))
    fields = records.select(*kept, F.from_csv("record", schema, FIELD_OPTIONS).alias("_fields"))
    return fields.select(*kept, *(F.col(f"_fields.{n}").alias(c) for n, c in zip(names, columns)), f"_fields.{DAMAGED}")
