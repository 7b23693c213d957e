"""Runs of repeated words: stretches in which a phrase follows itself again and again.

An enhanced suffix array of all words finds them. Two suffixes of one text that agree in exactly as many words as they lie apart
mark the last square (a phrase written twice) of a run. Such pairs meet where a stretch of the sorted suffixes with a common
prefix splits: each suffix of the smaller part looks up, through the inverse array, whether the suffix one prefix length before or
behind it is in the other part. Rotating a square to the left, as long as its words agree, gives the whole run.

Sorting doubles the compared length in each round and goes on only with suffixes that are still tied. Many texts are sorted
together; their words are numbered apart, so they never mix.

Defined cases: a null or empty text has no words and no runs; repeated rows get equal results; every other column is kept, and one
whose name is that of a result is replaced. A text is handled whole, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import ship_library, text_slices

# A run has at least so many words and so many repeats of its phrase.
LEAST_WORDS, LEAST_REPEATS = 6, 4
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
BYTES_AT_ONCE = 2_000_000
WHITE = bytes(32 if 9 <= b <= 13 else b for b in range(256))


def split_words(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in one array, and the place where each text begins in it, followed by the end."""
    plain = pa.array([t.encode("utf-8", "replace").translate(WHITE) for t in texts], pa.binary()).cast(pa.string())
    split = pc.split_pattern(plain, " ")
    filled = pc.not_equal(split.values, "")
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return split.values.filter(filled), before[split.offsets.to_numpy()]


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The sorted suffixes, the place of each suffix among them, and the ranks after 1, 2, 4... symbols."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    tied, keys, span = np.arange(n), symbols[order].astype(np.int64), 1
    rank, levels = np.full(n + 1, -1, np.int64), []
    while True:
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank[order[tied]] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        levels.append(rank[:n].astype(np.int32))
        alone = new & np.concatenate([new[1:], [True]])
        tied = tied[~alone]
        if not len(tied):
            return order, rank[:n], levels
        suffixes = order[tied]
        keys = rank[suffixes] * (n + 1) + rank[np.minimum(suffixes + span, n)] + 1
        by_key = np.argsort(keys, kind="stable")
        order[tied], keys = suffixes[by_key], keys[by_key]
        span *= 2


def common_prefixes(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """How many symbols each sorted suffix shares with the one before it."""
    out = np.zeros(len(order), np.int64)
    if len(order) < 2:
        return out
    at = 1 + np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]])
    a, b, shared = order[at - 1].copy(), order[at].copy(), np.zeros(len(at), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        ranks = np.append(levels[level], -1)
        ends = np.maximum(a, b) >= len(order)
        same = ~ends & (ranks[np.minimum(a, len(order))] == ranks[np.minimum(b, len(order))])
        a[same] += 1 << level
        b[same] += 1 << level
        shared[same] += 1 << level
    out[at] = shared
    return out


def split_intervals(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each place where suffixes with a common prefix part: the first suffix of the left part, the place, and the end of the right part."""
    places = np.flatnonzero(shared)
    first, last = [], [0] * len(places)
    stack: list[tuple[int, int, int]] = []  # prefix length, number of the place, first suffix of its left part
    previous = -1
    for number, (place, depth) in enumerate(zip(places.tolist(), shared[places].tolist())):
        if place != previous + 1:
            for _, k, _ in stack:
                last[k] = previous + 1
            stack = []
        begin = place - 1
        while stack and stack[-1][0] >= depth:
            _, k, begin = stack.pop()
            last[k] = place
        stack.append((depth, number, begin))
        first.append(begin)
        previous = place
    for _, k, _ in stack:
        last[k] = previous + 1
    return np.array(first, np.int64), places, np.array(last, np.int64)


def last_squares(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of each square whose run ends with it, sorted by end and period."""
    order, place_of, levels = suffix_order(symbols)
    shared = common_prefixes(order, levels)
    first, middle, last = split_intervals(shared)
    depth = shared[middle]
    left_smaller = middle - first <= last - middle
    low, high = np.where(left_smaller, first, middle), np.where(left_smaller, middle, last)
    other_low, other_high = np.where(left_smaller, middle, first), np.where(left_smaller, last, middle)
    sizes = high - low
    starts, periods = [], []
    # The smaller parts of all intervals, in groups of a bounded number of suffixes.
    group = np.cumsum(sizes) // max(4 * len(symbols), 1)
    for g in np.unique(group):
        of = np.flatnonzero(group == g)
        interval = np.repeat(of, sizes[of])
        within = np.arange(len(interval)) - np.repeat(np.cumsum(sizes[of]) - sizes[of], sizes[of])
        suffix, step = order[low[interval] + within], depth[interval]
        for other, begin in ((suffix + step, suffix), (suffix - step, suffix - step)):
            inside = (other >= 0) & (other < len(symbols))
            place = place_of[np.where(inside, other, 0)]
            found = inside & (place >= other_low[interval]) & (place < other_high[interval])
            starts.append(begin[found])
            periods.append(step[found])
    start, period = np.concatenate([*starts, np.zeros(0, np.int64)]), np.concatenate([*periods, np.zeros(0, np.int64)])
    by_end = np.lexsort((period, start + 2 * period))
    return start[by_end], period[by_end]


def rotate_left(symbols: np.ndarray, start: int, period: int) -> int:
    """How far the words before ``start`` still agree with those one period later: the start of the whole run."""
    size = 64
    while start:
        low = max(0, start - size)
        differ = np.flatnonzero(symbols[low:start] != symbols[low + period : start + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        start, size = low, 2 * size
    return 0


def find_runs(symbols: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every long enough run, by start and period."""
    start, period = last_squares(symbols)
    # Most squares stand alone: the word before a long enough run's last square agrees with the one a period later.
    reach = start - np.maximum(LEAST_REPEATS * period, LEAST_WORDS) + 2 * period
    near = np.maximum(start - 1, 0)
    long = (reach >= 0) & (symbols[np.maximum(reach, 0)] == symbols[np.maximum(reach, 0) + period]) & (symbols[near] == symbols[near + period])
    runs, end_before, covered = [], -1, 0
    for s, p in zip(start[long].tolist(), period[long].tolist()):
        end = s + 2 * p
        # A square inside a run that ends with it and has a smaller period only repeats that run's phrase.
        if end == end_before and s >= covered:
            continue
        begin = rotate_left(symbols, s, p)
        covered = min(covered, begin) if end == end_before else begin
        end_before = end
        if end - begin >= max(LEAST_WORDS, LEAST_REPEATS * p):
            runs.append((begin, end - begin, p))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def runs_of_texts(texts: list[str]) -> tuple[pa.Array, pa.Array, pa.Array]:
    """For each text its number of words, its runs, and its words without the repeats inside runs, joined by single spaces."""
    words, bounds = split_words(texts)
    text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
    codes = words.dictionary_encode()
    symbols = text_of * (len(codes.dictionary) + 1) + codes.indices.to_numpy()
    runs = find_runs(symbols) if len(symbols) else []
    kept = np.ones(len(symbols), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    first = np.array([r[0] for r in runs], np.int64)
    number = text_of[first] if runs else first
    offsets = pa.array(np.searchsorted(number, np.arange(len(texts) + 1)), pa.int32())
    fields = [first - bounds[number], *(np.array([r[k] for r in runs], np.int64) for k in (1, 2))]
    found = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(f) for f in fields], fields=list(RUN)))
    left = pa.array(np.concatenate([[0], np.cumsum(kept)])[bounds], pa.int32())
    collapsed = pc.binary_join(pa.ListArray.from_arrays(left, words.filter(pa.array(kept))), " ")
    return pa.array(np.diff(bounds), pa.int64()), found, collapsed


def mark_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``runs`` (start, length and period, in words) and ``collapsed``, the text without repeats inside runs."""
    ship_library(docs.sparkSession)
    new = ("n_words", "runs", "collapsed")
    others = [c for c in docs.columns if c not in new]
    source = "_text_of_runs"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, source, BYTES_AT_ONCE):
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in others), *runs_of_texts(texts)], [*others, *new])

    schema = docs.select(
        *others, F.lit(0).cast("long").alias("n_words"),
        F.lit(None).cast("array<struct<start:bigint,length:bigint,period:bigint>>").alias("runs"), F.lit("").alias("collapsed")).schema
    return docs.select(*others, F.col(text).alias(source)).mapInArrow(run, schema)
