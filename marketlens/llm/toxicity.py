"""Toxic spans and document scores from a linear-chain conditional random field.

Each word is in one of two states, clean or toxic. Word weights and transitions are learned from labelled tokens; where only
documents are labelled, the words that are found almost only in toxic documents are the toxic tokens. Forward and backward passes give each
word's marginal probability; words above one half form the offending spans, and a logistic function of the largest marginal and
of their sum gives the document's score.

Toxic words are found in all labelled texts. Their weights are fitted on a bounded sample, ``PER_LABEL`` different documents of each label with at most ``MOST_CHARS`` characters each; every
text is scored whole.

Defined cases: a null or empty text has the score of a text without suspicious words and no spans; rows with a null label
are not learned from; without examples of both labels every score is 0; repeated rows get equal results.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import different_texts, documents, let, remainder, ship_library, text_slices
from marketlens.session import scratch_path

WORD = re.compile(r"\w+")
PER_LABEL = 1000
MOST_CHARS = 8000
# A toxic token's word follows this many different words in toxic documents, and is this much likelier there than in clean ones.
MIN_PLACES = 5
MIN_LOG_ODDS = 3.0
# Most words that are looked up in clean texts, the most frequent first, and the relative error of their counts there.
MOST_CANDIDATES = 100_000
SKETCH_ERROR = 0.1
STEPS, RATE, DECAY = 25, 0.3, 1e-3
# Words of a group of texts that are tagged together, fillers included.
CELLS_AT_ONCE = 500_000
THRESHOLD = 0.7


@dataclass
class Tagger:
    words: dict[str, int]  # number of each known word; others are 0
    weights: np.ndarray  # toxic against clean, by word number
    moves: np.ndarray  # 2 x 2 transition weights
    document: np.ndarray  # bias, weight of the largest marginal's log odds and of the log of their sum

    def numbers(self, text: str) -> np.ndarray:
        found = WORD.findall(text)
        return np.fromiter((self.words.get(w.lower(), 0) for w in found), np.int32, len(found))


def _ratios(odds: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of toxic against clean, per position and text; ``odds`` likewise."""
    (a, b), (c, d) = np.exp(moves)
    forward, backward = np.empty_like(odds), np.ones_like(odds)
    forward[0] = odds[0]
    for t in range(1, len(odds)):
        f = forward[t - 1]
        forward[t] = odds[t] * (b + f * d) / (a + f * c)
    for t in range(len(odds) - 2, -1, -1):
        g = odds[t + 1] * backward[t + 1]
        backward[t] = (c + d * g) / (a + b * g)
    return forward, backward


def marginals(numbers: list[np.ndarray], tagger: Tagger) -> list[np.ndarray]:
    """Probability of the toxic state for each word of each text."""
    out: list[np.ndarray] = [np.empty(0)] * len(numbers)
    odds_of = np.exp(tagger.weights)
    order = sorted((i for i, x in enumerate(numbers) if len(x)), key=lambda i: len(numbers[i]))
    while order:
        # The longest texts first, as many as fit when all are filled up to the same length.
        group = order[-max(1, CELLS_AT_ONCE // len(numbers[order[-1]])) :]
        del order[-len(group) :]
        # Texts end together and each starts after a filler, which counts as surely clean, so that none depends on the others.
        odds = np.zeros((len(numbers[group[-1]]) + 1, len(group)))
        for j, i in enumerate(group):
            odds[len(odds) - len(numbers[i]) :, j] = odds_of[numbers[i]]
        forward, backward = _ratios(odds, tagger.moves)
        both = forward * backward
        toxic = both / (1 + both)
        for j, i in enumerate(group):
            out[i] = toxic[len(odds) - len(numbers[i]) :, j]
    return out


def _evidence(toxic: list[np.ndarray]) -> np.ndarray:
    """Per text: 1, log odds of its largest marginal, log of their sum."""
    top = np.array([x.max() if len(x) else 0.0 for x in toxic]).clip(1e-6, 1 - 1e-6)
    total = np.array([x.sum() for x in toxic])
    return np.column_stack([np.ones(len(toxic)), np.log(top / (1 - top)), np.log(total + 0.01)])


def _train(tagger: Tagger, numbers: list[np.ndarray], toxic_word: np.ndarray) -> None:
    """Raise the likelihood of the labelled tokens by gradient steps with momentum (Adam)."""
    length = max(map(len, numbers))
    index = np.zeros((length, len(numbers)), np.int32)
    there = np.zeros((length, len(numbers)))
    for j, x in enumerate(numbers):
        index[length - len(x) :, j], there[length - len(x) :, j] = x, 1
    state = toxic_word[index] * there
    follows = there[:-1] * there[1:]
    pairs = lambda x, y: np.array([[((1 - x) * (1 - y) * follows).sum(), ((1 - x) * y * follows).sum()], [(x * (1 - y) * follows).sum(), (x * y * follows).sum()]])
    seen, words = pairs(state[:-1], state[1:]), np.bincount(index.ravel(), (state * there).ravel(), len(tagger.weights))
    mean, spread = [0.0, 0.0], [0.0, 0.0]
    for step in range(1, STEPS + 1):
        odds = np.exp(tagger.weights)[index] * there
        forward, backward = _ratios(odds, tagger.moves)
        both = forward * backward
        toxic = both / (1 + both)
        (a, b), (c, d) = np.exp(tagger.moves)
        g = odds[1:] * backward[1:]
        joint = np.array([np.broadcast_to(a, g.shape), b * g, forward[:-1] * c, forward[:-1] * d * g])
        expected = (joint / joint.sum(0) * follows).sum((1, 2)).reshape(2, 2)
        gradients = (
            words - np.bincount(index.ravel(), (toxic * there).ravel(), len(words)) - DECAY * tagger.weights,
            seen - expected - DECAY * tagger.moves,
        )
        for i, (value, gradient) in enumerate(zip((tagger.weights, tagger.moves), gradients)):
            mean[i] = 0.9 * mean[i] + 0.1 * gradient
            spread[i] = 0.99 * spread[i] + 0.01 * gradient**2
            value += RATE * (mean[i] / (1 - 0.9**step)) / (np.sqrt(spread[i] / (1 - 0.99**step)) + 1e-3)
            np.clip(value, -12, 12, out=value)


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with a small ridge, by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
    return w


def toxic_words(labelled: DataFrame) -> DataFrame:
    """The words that are found almost only in toxic texts, from columns ``text`` and ``toxic`` (0 or 1).

    A word counts once for each word before it, so that copies of a text do not make its words look toxic. Only words that toxic
    texts hold often enough are counted in the clean ones, each in a small sketch.
    """
    found = F.transform(F.regexp_extract_all("text", F.lit(r"[\p{L}\p{N}_]+"), F.lit(0)), F.lower)
    pairs = let(found, lambda w: F.transform(w, lambda x, i: F.struct(x.alias("word"), F.xxhash64(x, F.get(w, i - 1)).alias("place"))))
    places = lambda toxic: labelled.where(F.col("toxic") == toxic).select(F.inline(pairs))
    in_toxic = places(1).distinct().groupBy("word").agg(F.count(F.lit(1)).alias("t")).checkpoint()
    often = in_toxic.where(F.col("t") >= MIN_PLACES).orderBy(F.desc("t"), "word").limit(MOST_CANDIDATES)
    known = F.broadcast(often.select(F.col("word").alias("candidate")))
    in_clean = places(0).join(known, F.col("word") == F.col("candidate"), "left").groupBy("candidate").agg(
        F.approx_count_distinct("place", SKETCH_ERROR).alias("c")).checkpoint()
    all_t, all_c = (rows.agg(F.coalesce(F.sum(n), F.lit(0))).first()[0] for rows, n in ((in_toxic, "t"), (in_clean, "c")))
    clean = F.coalesce("c", F.lit(0))
    log_odds = F.log((F.col("t") + 0.5) / (all_t + 1)) - F.log((clean + 0.5) / (all_c + 1))
    return often.join(in_clean, F.col("word") == F.col("candidate"), "left").where(log_odds >= MIN_LOG_ODDS).select("word")


def fit(labelled: DataFrame) -> Tagger | None:
    """A tagger from columns ``text`` and ``toxic`` (0 or 1), or None without examples of both."""
    spark, path = labelled.sparkSession, scratch_path(labelled.sparkSession, "labelled-texts")
    # Stored, because it is read several times and joining texts to their labels moves all of them.
    labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where(F.col("text").isNotNull() & F.col("toxic").isin(0, 1)).write.parquet(path)
    usable = spark.read.parquet(path)
    rows = different_texts(usable.where(F.length("text") <= MOST_CHARS), "toxic", "text", PER_LABEL, 2 * PER_LABEL).orderBy("toxic", "n").select("text", "toxic").collect()
    y = np.array([r["toxic"] for r in rows], float)
    if len(set(y.tolist())) < 2:
        return None
    toxic = {r["word"] for r in toxic_words(usable).collect()}
    seen = Counter(w.lower() for r in rows for w in WORD.findall(r["text"]))
    names = sorted(toxic | {w for w, n in seen.items() if n >= MIN_PLACES})
    toxic_word = np.array([0.0, *(float(w in toxic) for w in names)])
    tagger = Tagger({w: i + 1 for i, w in enumerate(names)}, np.where(toxic_word, 3.0, -3.0), np.zeros((2, 2)), np.zeros(3))
    numbers = [tagger.numbers(r["text"]) for r in rows]
    _train(tagger, [x for x in numbers if len(x)] or [np.zeros(1, np.int32)], toxic_word)
    # Toxic words that the sample lacks weigh as much as the others usually do.
    sampled = np.array([False, *(w in seen for w in names)])
    if (toxic_word * sampled).any():
        tagger.weights[(toxic_word > 0) & ~sampled] = np.median(tagger.weights[(toxic_word > 0) & sampled])
    tagger.document = _logistic(_evidence(marginals(numbers, tagger)), y)
    return tagger


def _spans(text: str, toxic: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of toxic words."""
    spans: list[tuple[int, int]] = []
    before = False
    for word, p in zip(WORD.finditer(text), toxic.tolist()):
        if p >= 0.5:
            spans = [*spans[:-1], (spans[-1][0], word.end())] if before else [*spans, (word.start(), word.end())]
        before = p >= 0.5
    return spans


def tag(docs: DataFrame, tagger: Tagger | None, text: str = "text") -> DataFrame:
    """Add the document ``score`` (0 to 1) and ``spans``, the offending character ranges."""
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    kept = [c for c in docs.columns if c not in (text, "score", "spans")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for rows, texts in text_slices(batches, text):
            scores, spans = [0.0] * len(texts), [[] for _ in texts]
            if model:
                toxic = marginals([model.numbers(t) for t in texts], model)
                scores = (1 / (1 + np.exp(-np.clip(_evidence(toxic) @ model.document, -30, 30)))).tolist()
                spans = [[{"start": a, "end": b} for a, b in _spans(t, p)] if len(p) and p.max() >= 0.5 else [] for t, p in zip(texts, toxic)]
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), pa.array(scores, pa.float64()), pa.array(spans, kind)], [*kept, "score", "spans"])

    empty = F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("end")))
    schema = docs.select(*kept, F.lit(0.0).alias("score"), empty.alias("spans")).schema
    return docs.select(*kept, text).mapInArrow(run, schema)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a third of them, chosen by their id, is held out from training."""
    held_out = remainder(F.col("doc_id"), 3) == 1
    docs = documents(spark, root).select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    # Labels grow with the documents, so they are not broadcast, however few there are at first.
    scored = tag(docs, fit(docs.where(~held_out).join(labels.hint("merge"), "doc_id")))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")
