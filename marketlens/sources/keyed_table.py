"""A stored table with one row per key that grows by exports of changes, without being rewritten for each.

Every export becomes a part of its own, holding the latest change of each of its keys. The table is the latest change of every key over
all parts, so neither the order of the exports nor a repeated one matters. Parts are merged into one once the later ones have grown to a
fair share of the whole; each row is thus rewritten a few times only, however many exports come.

The ledger has one entry per part, written after it: an export that was stopped half way has none and is applied again, as if it had
never come. Nothing is deleted; parts that a merged one replaces can be removed once no reader uses them (see ``replaced_parts``).
"""

from __future__ import annotations

import uuid
from functools import reduce
from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEDGER = "export string, part string, row_count long, replaces array<string>"
# Later parts are merged with the rest when they hold more than this share of its rows, or when there are too many of them.
MERGE_SHARE, MOST_PARTS = 0.25, 50


class KeyedTable:
    """The table below ``root``: one row per ``key``, of which the latest by ``changed_at`` counts.

    Changes of the same key and time are compared by their other columns, so that one of them always wins. A null time is older than
    any other. Only one job may write to the table at a time; readers always see whole exports.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, changed_at: str):
        self.spark, self.root, self.key, self.changed_at = spark, root.rstrip("/"), key, changed_at

    def ledger(self) -> DataFrame:
        """The parts written so far: the export each came from (null if merged), its rows and the parts that it replaces."""
        try:
            return self.spark.read.schema(LEDGER).parquet(f"{self.root}/ledger/*")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LEDGER)

    def _current(self) -> list:
        entries = self.ledger().collect()
        replaced = {part for entry in entries for part in entry.replaces}
        return [entry for entry in entries if entry.part not in replaced]

    def replaced_parts(self) -> list[str]:
        """Folders that no longer belong to the table."""
        return sorted({f"{self.root}/{part}" for entry in self.ledger().collect() for part in entry.replaces})

    def _latest(self, changes: DataFrame) -> DataFrame:
        others = [c for c in changes.columns if c not in (self.key, self.changed_at)]
        latest = changes.groupBy(self.key).agg(F.max(F.struct(self.changed_at, *others)).alias("_latest"))
        return latest.select(*(self.key if c == self.key else F.col("_latest")[c].alias(c) for c in changes.columns))

    def _write(self, rows: DataFrame, entry: str, export: str | None, replaces: list[str]) -> None:
        part = f"parts/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.root}/{part}")
        count = self.spark.read.parquet(f"{self.root}/{part}").count()
        # A single row makes a single file, which appears whole or not at all.
        self.spark.createDataFrame([(export, part, count, replaces)], LEDGER).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/ledger/{entry}")

    def apply(self, export: str, changes: DataFrame) -> bool:
        """Add the changes of an export, known by its name; one that was applied before changes nothing and returns False."""
        if not self.ledger().where(F.col("export") == export).isEmpty():
            return False
        self._write(self._latest(changes), f"export-{sha256(export.encode()).hexdigest()}", export, [])
        parts = sorted(self._current(), key=lambda entry: entry.row_count)
        later = sum(entry.row_count for entry in parts[:-1])
        if len(parts) > MOST_PARTS or later > MERGE_SHARE * parts[-1].row_count:
            self.merge()
        return True

    def merge(self) -> None:
        """Write the whole table as one part."""
        parts = [entry.part for entry in self._current()]
        if len(parts) > 1:
            self._write(self.read(), f"merged-{uuid.uuid4().hex}", None, parts)

    def read(self) -> DataFrame:
        """The table as it is now. A column that some exports lack is null for their rows."""
        parts = [self.spark.read.parquet(f"{self.root}/{entry.part}") for entry in self._current()]
        if not parts:
            raise ValueError(f"no export has been applied to {self.root}")
        if len(parts) == 1:
            return parts[0]
        return self._latest(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts))
