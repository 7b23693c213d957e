"""Similarity self-join of texts by the Jaccard similarity of their sets of word 5-grams.

Equal texts are compared once. Texts that agree in a band of MinHash values share a bucket and are candidates; buckets with
the same members are looked at once. Within a bucket MinHash values are compared a few at a time, and a pair is dropped as soon as
the posterior probability that it reaches the threshold, given the values that agreed so far, is below a tolerance. What is left
is verified on the sets themselves. Pairs are counted where they are found and never written out, so a group of copies costs
rows in proportion to its size; the members of a large bucket are dealt over many tasks, each of which compares two blocks.

A pair at the threshold shares a bucket with probability 1 - (1 - 0.8**4)**25, all but 2 in a million, and more similar pairs
almost surely.

Defined cases: a null text is compared with nothing and is a class of its own; texts without words equal only themselves; a text
shorter than five words has one gram, the text itself; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import documents, ship_library, text_slices

GRAM_WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_VALUES = 25, 4
# Values compared before each decision, and the posterior probability below which a pair is dropped.
STEP_VALUES = 20
TOLERANCE = 1e-6
BLOCK_TEXTS = 512

VALUES = BANDS * BAND_VALUES
FACTORS = np.random.default_rng(7).integers(1, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def grams(text: str) -> np.ndarray:
    """Hashes of the word 5-grams of a text, in order."""
    words = text.encode().split()
    if len(words) < GRAM_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    out = hashes[: len(words) - GRAM_WORDS + 1].copy()
    for k in range(1, GRAM_WORDS):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
        out += hashes[k : len(hashes) - GRAM_WORDS + 1 + k]
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(32))


def min_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """A row of MinHash values for each set; none may be empty."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    every = np.concatenate(sets)
    return np.column_stack([np.minimum.reduceat((every * f) >> np.uint64(32), starts) for f in FACTORS]).astype(np.uint32)


def needed_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> dict[int, int]:
    """After n compared values, the fewest agreeing ones with which a pair stays; every similarity is equally likely before."""
    def posterior(m: int, n: int) -> float:
        return sum(math.comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k) for k in range(m + 1))

    return {n: next(m for m in range(n + 1) if posterior(m, n) >= tolerance) for n in range(STEP_VALUES, VALUES + 1, STEP_VALUES)}


def _surviving(values: np.ndarray, alive: np.ndarray, needed: dict[int, int]) -> np.ndarray:
    """The pairs of ``alive`` that no decision drops."""
    equal = np.zeros(alive.shape, np.int16)
    for n, least in needed.items():
        for k in range(n - STEP_VALUES, n):
            equal += values[:, k, None] == values[None, :, k]
        alive = alive & (equal >= least)
        if not alive.any():
            break
    return alive


def _similar(sets: list[np.ndarray], pairs: np.ndarray) -> np.ndarray:
    """Which of the pairs (a boolean matrix, upper half) reach the threshold on their sets."""
    out = np.zeros_like(pairs)
    _, number = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array(list(map(len, sets)))
    ends = np.cumsum(sizes)
    held = np.zeros(number.max() + 1, bool)
    for a in np.flatnonzero(pairs.any(1)).tolist():
        own = number[ends[a] - sizes[a] : ends[a]]
        held[own] = True
        for b in np.flatnonzero(pairs[a]).tolist():
            common = np.count_nonzero(held[number[ends[b] - sizes[b] : ends[b]]])
            out[a, b] = common >= THRESHOLD * (sizes[a] + sizes[b] - common) - 1e-9
        held[own] = False
    return out


def _links(bucket: int, block: np.ndarray, buckets: list[list[int]], sets: list[np.ndarray], needed: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Links of each text within this task's pairs, and the first text of its connected group."""
    n = len(sets)
    pairs = np.triu(np.ones((n, n), bool), 1)
    if block[0] != block[-1] or (block != block[0]).any():
        pairs &= block[:, None] != block[None, :]
    # A pair that shares several buckets belongs to the smallest.
    earlier = [[b for b in x if b < bucket] for x in buckets]
    names = {b: i for i, b in enumerate({b for x in earlier for b in x})}
    if names:
        member = np.zeros((n, len(names)), np.float32)
        for row, x in zip(member, earlier):
            row[[names[b] for b in x]] = 1
        pairs &= member @ member.T == 0
    if pairs.any():
        pairs = _surviving(min_hashes(sets), pairs, needed)
    if pairs.any():
        pairs = _similar(sets, pairs)
    linked = pairs | pairs.T
    first = np.arange(n)
    while True:
        lower = np.minimum(first, np.where(linked, first[None, :], n).min(1))
        if (lower == first).all():
            return linked.sum(1), first
        first = lower


def _bucketed(texts: DataFrame) -> DataFrame:
    """(text_key, buckets): its bucket in each band, for every different text that has words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in text_slices(batches, "text", 500_000):
            sets = [grams(t) for t in found]
            some = [i for i, x in enumerate(sets) if len(x)]
            if some:
                values = min_hashes([sets[i] for i in some]).reshape(len(some), BANDS, BAND_VALUES)
                buckets = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None, :], len(some), 0)
                for k in range(BAND_VALUES):
                    buckets = (buckets ^ values[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
                    buckets ^= buckets >> np.uint64(31)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, buckets.size + 1, BANDS, dtype=np.int32)), pa.array(buckets.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([rows.column("text_key").take(pa.array(some)), lists], ["text_key", "buckets"])

    return texts.mapInArrow(run, "text_key binary, buckets array<bigint>").dropDuplicates(["text_key"])


def _compare(cells: DataFrame) -> DataFrame:
    """(text_key, first, links) from the rows of each cell, which are dealt to one task together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        needed = needed_matches()
        out: list[tuple] = []

        def finish(cell: tuple, rows: list[tuple]) -> None:
            keys, blocks, buckets, sets = zip(*rows)
            links, first = _links(cell[0], np.array(blocks), buckets, [np.frombuffer(x, np.uint64) for x in sets], needed)
            out.extend((keys[i], keys[first[i]], int(links[i])) for i in np.flatnonzero(links).tolist())

        def packed() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.binary(), pa.binary(), pa.int64()))]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, ["text_key", "first", "links"])

        cell, rows = None, []
        for batch in batches:
            columns = [batch.column(c) for c in ("bucket", "low", "high", "text_key", "block", "buckets", "grams")]
            for i in range(len(batch)):
                here = tuple(c[i].as_py() for c in columns[:3])
                if here != cell:
                    if len(rows) > 1:
                        finish(cell, rows)
                    cell, rows = here, []
                rows.append(tuple(c[i].as_py() for c in columns[3:]))
            if len(out) > 50_000:
                yield packed()
        if len(rows) > 1:
            finish(cell, rows)
        if out:
            yield packed()

    dealt = cells.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    return dealt.mapInArrow(run, "text_key binary, first binary, links bigint")


def _with_grams(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in text_slices(batches):
            yield pa.RecordBatch.from_arrays([rows.column("text_key"), pa.array([np.unique(grams(t)).tobytes() for t in found], pa.binary())], ["text_key", "grams"])

    return texts.mapInArrow(run, "text_key binary, grams binary")


def text_key(text: Column) -> Column:
    """The same for equal texts only; null for a null text."""
    return F.unhex(F.md5(text.cast("binary")))


def text_links(docs: DataFrame, text: str = "text") -> DataFrame:
    """(text_key, first, links) of every text with links: partial counts, and a text that it is connected to."""
    ship_library(docs.sparkSession)
    texts = docs.select(text_key(F.col(text)).alias("text_key"), F.col(text).alias("text")).where("text is not null")
    keyed = _bucketed(texts).checkpoint()
    members = keyed.select("text_key", F.explode("buckets").alias("bucket"))
    mark = lambda salt: F.bit_xor(F.xxhash64("text_key", F.lit(salt)))
    crowded = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), mark(1).alias("a"), mark(2).alias("b")).where("n > 1")
    chosen = crowded.groupBy("n", "a", "b").agg(F.min("bucket").alias("bucket"))
    placed = members.join(chosen.select("bucket", "n"), "bucket").groupBy("text_key").agg(F.collect_list(F.struct("bucket", "n")).alias("places")).checkpoint()
    needed = texts.join(placed.select("text_key"), "text_key", "left_semi").dropDuplicates(["text_key"])
    whole = placed.join(_with_grams(needed), "text_key").select("text_key", "grams", F.col("places.bucket").alias("buckets"), F.explode("places").alias("p"))
    blocks = F.ceil(F.col("p.n") / BLOCK_TEXTS)
    own = whole.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("text_key"), F.col("blocks")).cast("int"))
    cells = own.withColumn("other", F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int")))).select(
        F.col("p.bucket").alias("bucket"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "text_key", "block", "buckets", "grams")
    return _compare(cells).checkpoint()


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node but the roots, from edges (a, b); the root is the smallest node of its component.

    Each round links every node's larger neighbours, then its smaller ones, to the smallest, until nothing changes.
    """
    edges, before = edges.where("a != b").distinct(), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = large.join(small, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").union(small.select("a", "m")).distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``class_id``, the smallest key of all documents connected by links; ``n_links``, the number of
    different texts similar to its own; ``n_copies``, the documents with the same text, itself included."""
    links = text_links(docs, text)
    roots = connected(links.select(F.col("text_key").alias("a"), F.col("first").alias("b")))
    counts = links.groupBy("text_key").agg(F.sum("links").alias("n_links"))
    keys = docs.select(F.col(key), text_key(F.col(text)).alias("text_key"))
    texts = keys.where("text_key is not null").groupBy("text_key").agg(F.min(key).alias("least"), F.count(F.lit(1)).alias("n_copies"))
    texts = texts.join(counts, "text_key", "left").join(roots.withColumnRenamed("node", "text_key"), "text_key", "left")
    texts = texts.withColumn("root", F.coalesce("root", "text_key"))
    classes = texts.groupBy("root").agg(F.min("least").alias("class_id"))
    # Most texts are alone or copies; only classes of several texts need the join.
    found = texts.join(classes, "root").select("text_key", "class_id", "n_links", "n_copies")
    return keys.join(found, "text_key", "left").select(
        key, F.coalesce("class_id", key).alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_copies", F.lit(1)).alias("n_copies"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates and the number of links of every document."""
    return similar_texts(documents(spark, root))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near-duplicates, with its columns unchanged; documents without text all stay.

    Of equal texts the one with the smallest ``doc_id`` stays.
    """
    links = text_links(docs)
    roots = connected(links.select(F.col("text_key").alias("a"), F.col("first").alias("b")))
    rows = docs.select(text_key(F.col("text")).alias("_text_key"), F.struct(*docs.columns).alias("_row"))
    order = F.struct("_row.doc_id", F.xxhash64("_row"))
    # Copies are dropped in every task before the texts meet.
    texts = rows.where("_text_key is not null").groupBy("_text_key").agg(F.min_by("_row", order).alias("_row"))
    first = texts.join(roots.select(F.col("node").alias("_text_key")), "_text_key", "left_anti")
    return first.select("_row.*").unionByName(rows.where("_text_key is null").select("_row.*"))
