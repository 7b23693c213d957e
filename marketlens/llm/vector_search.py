"""Exact search for the rows with the largest inner product, by best-first search in M-trees.

Vectors become integers, so scores are exact. One more coordinate gives all vectors of a tree the same length; the largest
inner product is then the smallest Euclidean distance, a metric. Rows are cut into blocks and each block becomes a tree of
pages. A page knows a centre, the radius that covers all below it, and its distance to the page above; every vector knows its
distance to the centre of its page. With these, the triangle inequality rules out pages and vectors unseen. Each block of queries
meets each tree, and the best rows of all trees are ranked. Equal vectors spread over pages like any others.

Defined cases: vectors that are null, empty or hold a null or a non-finite component take no part, nor do rows without an
id; rows with equal id and vector count once; rows that share an id never answer each other; a shorter vector is filled up
with zeros; an empty table gives an empty result. Scores are exact while vectors are shorter than 2**26.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import ship_library

SCALE = 256
TREE_ROWS = 32_768
PAGE_ROWS = 1024
FAN_OUT = 32
QUERY_ROWS = 4096


def quantized(vector: Column) -> Column:
    """floor(256 * x) of each component, or null if the vector takes no part."""
    x = vector.cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(finite & (F.size(x) > 0), F.transform(x, lambda v: F.floor(v * SCALE).cast("double")))


class MTree:
    """Pages of vectors of equal length under the Euclidean metric; page 0 holds all others."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        lengths = (vectors**2).sum(1)
        self.length = lengths.max()
        self.ids, self.vectors = ids, vectors
        self.points = np.column_stack([vectors, np.sqrt(np.maximum(0, self.length - lengths))])
        self.pages: list[dict] = []
        self._page(np.arange(len(ids)), self.points.mean(0), 0.0)

    def _page(self, rows: np.ndarray, centre: np.ndarray, to_parent: float) -> int:
        distance = np.linalg.norm(self.points[rows] - centre, axis=1)
        number, page = len(self.pages), {"centre": centre, "to_parent": to_parent, "radius": distance.max()}
        self.pages.append(page)
        if len(rows) <= PAGE_ROWS:
            page |= {"ids": self.ids[rows], "vectors": self.vectors[rows], "distance": distance}
            return number
        # Centres lie evenly on the way from the nearest to the farthest vector.
        fan_out = min(FAN_OUT, 1 + 2 * len(rows) // PAGE_ROWS)
        chosen = self.points[rows[np.argsort(distance)[np.linspace(0, len(rows) - 1, fan_out).astype(int)]]]
        near = np.argmax(self.points[rows] @ chosen.T - (chosen**2).sum(1) / 2, axis=1)
        if (near == near[0]).all():  # equal vectors: no centre tells them apart
            near = np.arange(len(rows)) * fan_out // len(rows)
        below = []
        for k in np.unique(near):
            own = rows[near == k]
            middle = self.points[own].mean(0)
            below.append(self._page(own, middle, float(np.linalg.norm(middle - centre))))
        stack = lambda name: np.array([self.pages[p][name] for p in below])
        page |= {"below": np.array(below), "centres": stack("centre"), "radii": stack("radius"), "to_centre": stack("to_parent")}
        return number

    def search(self, own: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` best rows with another id for each query: positions of queries, scores and ids; equal scores by smaller id.

        Every query opens its most promising pages first, twice as many each time, and never one that its ``k``-th best score rules
        out. Queries that open the same page at the same time share one matrix product.
        """
        far = np.column_stack([queries, np.zeros(len(queries))])
        squares = (queries**2).sum(1) + self.length
        least = np.full(len(queries), -np.inf)  # the k-th best score so far
        reach = np.full(len(queries), np.inf)  # its distance, a little widened against rounding
        best = (np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))
        away = np.linalg.norm(far - self.pages[0]["centre"], axis=1)
        # One entry per query and page still to open: both, the least distance of a row in it, the distance of its centre.
        queue = (np.arange(len(queries)), np.zeros(len(queries), np.int64), np.maximum(0, away - self.pages[0]["radius"]), away)
        stride = 1
        while len(queue[0]):
            order = np.lexsort((queue[2], queue[0]))
            queue = tuple(c[order] for c in queue)
            now = _place(queue[0]) < stride
            taken, queue = tuple(c[now] for c in queue), [tuple(c[~now] for c in queue)]
            by_page = np.argsort(taken[1], kind="stable")
            found = [best]
            for entries in np.split(by_page, np.flatnonzero(np.diff(taken[1][by_page])) + 1):
                page, asking, away = self.pages[taken[1][entries[0]]], taken[0][entries], taken[3][entries]
                if "below" in page:
                    open_ = np.abs(away[:, None] - page["to_centre"]) - page["radii"] <= reach[asking, None]
                    some = np.flatnonzero(open_.any(0))
                    distance = _distances(far[asking], page["centres"][some])
                    bound = np.maximum(0, distance - page["radii"][some])
                    i, j = np.nonzero(open_[:, some])
                    queue.append((asking[i], page["below"][some[j]], bound[i, j], distance[i, j]))
                    continue
                some = np.flatnonzero((np.abs(away[:, None] - page["distance"]) <= reach[asking, None]).any(0))
                ids, scores = page["ids"][some], queries[asking] @ page["vectors"][some].T
                scores[ids == own[asking, None]] = -np.inf
                floor = least[asking]
                if len(some) > k:
                    floor = np.maximum(floor, np.partition(scores, -k, axis=1)[:, -k])
                i, j = np.nonzero((scores >= floor[:, None]) & (scores > -np.inf))
                found.append((asking[i], scores[i, j], ids[j]))
            best = tuple(np.concatenate(c) for c in zip(*found))
            order = np.lexsort((best[2], -best[1], best[0]))
            best = tuple(c[order] for c in best)
            place = _place(best[0])
            best, last = tuple(c[place < k] for c in best), place == k - 1
            full = best[0][last[place < k]]
            least[full] = best[1][last[place < k]]
            reach[full] = np.sqrt(np.maximum(0, squares[full] - 2 * least[full])) + 1e-6 * np.sqrt(squares[full])
            queue = tuple(np.concatenate(c) for c in zip(*queue))
            queue = tuple(c[queue[2] <= reach[queue[0]]] for c in queue)
            stride *= 2
        return best


def _place(groups: np.ndarray) -> np.ndarray:
    """Position of each entry within its group, for sorted groups."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T))


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """One row per vector, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = vectors.flatten().to_numpy()
    return out


def _blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Rows of (id, v) gathered into lists of at most ``size``; no shuffle."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        def block():
            table = pa.Table.from_batches(held).combine_chunks()
            one = [pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), table[c].chunk(0)) for c in ("id", "v")]
            return pa.RecordBatch.from_arrays(one, [f"{name}_ids", f"{name}_vectors"])
        for batch in batches:
            for start in range(0, len(batch), size):
                part = batch.slice(start, size)
                if n + len(part) > size:
                    yield block()
                    held, n = [], 0
                held.append(part)
                n += len(part)
        if n:
            yield block()

    return rows.mapInArrow(gather, f"{name}_ids array<bigint>, {name}_vectors array<array<double>>")


def top_inner_products(rows: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each row where ``is_query`` holds, its ``k`` best other rows: query_id, rank, ``key`` and score."""
    ship_library(rows.sparkSession)
    all_rows = rows.select(F.col(key).cast("long").alias("id"), quantized(F.col(vector)).alias("v"), F.coalesce(is_query, F.lit(False)).alias("q"))
    all_rows = all_rows.where("id is not null and v is not null").distinct()
    trees = _blocks(all_rows.select("id", "v"), TREE_ROWS, "tree")
    queries = _blocks(all_rows.where("q").select("id", "v").repartition(1 + all_rows.where("q").count() // QUERY_ROWS), QUERY_ROWS, "query")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                tree_ids, tree_vectors, own, asked = (batch.column(c)[i].values for c in ("tree_ids", "tree_vectors", "query_ids", "query_vectors"))
                width = max(pc.max(v.value_lengths()).as_py() for v in (tree_vectors, asked))
                own, queries = own.to_numpy(), _matrix(asked, width)
                n, scores, ids = MTree(tree_ids.to_numpy(), _matrix(tree_vectors, width)).search(own, queries, k)
                # Tells apart different vectors under one id.
                vector = np.array([zlib.crc32(q[:size].tobytes()) for q, size in zip(queries, asked.value_lengths().to_pylist())])
                columns = own[n], vector[n], ids, scores.astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vector", key, "score"])

    # Each block of queries meets each tree: a given set of queries is answered from all rows.
    found = trees.crossJoin(queries).mapInArrow(search, f"query_id long, vector long, {key} long, score long")
    order = Window.partitionBy("query_id", "vector").orderBy(F.desc("score"), key)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", key, "score")


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector."""
    return top_inner_products(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
