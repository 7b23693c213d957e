"""Language of whole texts, by a string kernel.

A text is the set of its 1- to 3-grams of letters (hashed); the kernel of two texts is the cosine of their sets. Kernels with a
few landmark texts (Nyström) are the features of a one-versus-rest kernel ridge regression, and a batch of texts is scored
with two matrix products.

The model is fitted on a bounded sample, ``PER_LANGUAGE`` different texts of each language with at most ``MOST_SAMPLED`` in all; every
text is scored whole.

Defined cases: a null text or one without letters is ``und`` with score 0, as are all texts if nothing can be learned from; rows
with a null language are not learned from; repeated rows get equal results. Every other column is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import different_texts, documents, release_memory, remainder, ship_library, text_slices

BUCKETS = 1 << 14
LONGEST_GRAM = 3
PER_LANGUAGE = 200
MOST_SAMPLED = 10_000
LANDMARKS = 128
RIDGE = 0.1
TEXTS_AT_ONCE = 128
UNKNOWN = "und"
# In a corpus filter, a text is rejected if no language reaches this score.
MIN_SCORE = 0.5


@cache
def _letters() -> np.ndarray:
    """Code of each character: itself if it is a letter, else a space."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(0x110000)], np.uint32)


def gram_sets(texts: list[str]) -> np.ndarray:
    """A row per text with 1 for each gram that it holds; all 0 without letters."""
    gap = " " * LONGEST_GRAM
    parts = [t.lower() + gap for t in texts]
    codes = _letters()[np.frombuffer("".join(parts).encode("utf-32-le", "replace"), np.uint32)]
    row = np.repeat(np.arange(len(texts)) * BUCKETS, list(map(len, parts)))
    out = np.zeros((len(texts), BUCKETS), np.float32)
    gram = np.zeros(len(codes), np.uint32)
    for n in range(LONGEST_GRAM):
        gram[: len(codes) - n] = gram[: len(codes) - n] * np.uint32(0x9E3779B1) + codes[n:] + np.uint32(n)
        out.reshape(-1)[row + (gram >> np.uint32(18))] = 1
    starts = np.cumsum([0, *map(len, parts[:-1])])
    out[~np.logical_or.reduceat(codes != 32, starts)] = 0
    return out


def _unit(sets: np.ndarray) -> np.ndarray:
    return sets / np.sqrt(np.maximum(1, sets.sum(1, keepdims=True)))


def _sample(docs: DataFrame, text: str, lang: str) -> tuple[list[str], np.ndarray]:
    """Languages and gram sets of texts to learn from, as many of each language as possible."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "text", 500_000):
            packed = np.packbits(gram_sets(texts).astype(bool), axis=1)
            yield pa.RecordBatch.from_arrays([rows.column("lang"), pa.array([x.tobytes() for x in packed])], ["lang", "sets"])

    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    few = different_texts(known, "lang", "text", PER_LANGUAGE, MOST_SAMPLED).orderBy("n", "lang")
    rows = few.select("lang", "text").mapInArrow(sets, "lang string, sets binary").collect()
    bits = np.array([np.frombuffer(r["sets"], np.uint8) for r in rows], np.uint8).reshape(len(rows), BUCKETS // 8)
    return [r["lang"] for r in rows], np.unpackbits(bits, axis=1).astype(np.float32)


def fit(docs: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, landmarks, and the weight of each landmark for each language."""
    ship_library(docs.sparkSession)
    labels, sets = _sample(docs, text, lang)
    languages = sorted(set(labels))
    if not languages:
        return [], np.zeros((1, BUCKETS), np.float32), np.zeros((1, 0), np.float32)
    sets = _unit(sets)
    marks = sets[np.unique(np.linspace(0, len(sets) - 1, LANDMARKS).astype(int))]
    among, kernel = (marks @ marks.T).astype(float), (sets @ marks.T).astype(float)
    target = 2.0 * (np.array(labels)[:, None] == np.array(languages)) - 1
    weights = np.linalg.solve(kernel.T @ kernel + RIDGE * among + 1e-6 * np.eye(len(marks)), kernel.T @ target)
    return languages, marks, weights.astype(np.float32)


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray], text: str = "text", language: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the ``language`` and its ``score``, 0 to 1."""
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in (language, score)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, marks, weights = shared.value
        for rows, texts in text_slices(batches, text, 1_000_000):
            names, scores = [], []
            for i in range(0, len(texts), TEXTS_AT_ONCE):
                sets = gram_sets(texts[i : i + TEXTS_AT_ONCE])
                margin = (_unit(sets) @ marks.T) @ weights
                some = sets.any(1) & bool(languages)
                best = margin.argmax(1) if languages else np.zeros(len(sets), int)
                names += [languages[b] if s else UNKNOWN for b, s in zip(best, some)]
                top = margin.max(1) if languages else np.full(len(sets), -1.0)
                scores += np.where(some, np.clip((1 + top) / 2, 0, 1), 0).tolist()
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in kept), pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*kept, language, score])
        release_memory()

    schema = docs.select(*kept, F.lit("").alias(language), F.lit(0.0).alias(score)).schema
    return docs.select(*kept).mapInArrow(run, schema)


def _held_out(key: str = "doc_id") -> Column:
    return remainder(F.col(key), 3) == 1


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a third of them, chosen by their id, is held out from training."""
    docs = documents(spark, root)
    found = identify(docs.select("doc_id", "text"), fit(docs.where(~_held_out())))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents in which a language is recognised, with their columns unchanged."""
    found = identify(docs, fit(docs.where(~_held_out())), language="_language", score="_certainty")
    return found.where((F.col("_language") != UNKNOWN) & (F.col("_certainty") >= MIN_SCORE)).select(*docs.columns)
