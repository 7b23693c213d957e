"""From raw documents to training sequences: quality rules, language, near-duplicates, packing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm.common import documents
from marketlens.llm.language_id import keep_known_languages
from marketlens.llm.ngram_join import keep_one_of_each_class
from marketlens.llm.packing import pack_kept_documents
from marketlens.llm.quality_rules import keep_good_documents
from marketlens.session import scratch_path

# Each function takes (spark, docs, root) and returns what it keeps; the last one returns placed pieces.
STAGES = [
    ("quality rules", keep_good_documents),
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_each_class),
    ("packing", pack_kept_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``; each result is stored in the shared folder and read by the next."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
