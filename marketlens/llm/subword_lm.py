"""Probability of whole texts under a language model that sums over all segmentations into subwords.

A known word has its share of the training tokens. The rest of the probability goes to new spellings (Witten-Bell), shared out
by a subword lattice: each piece of an existing tokenizer's vocabulary has a unigram score, and a forward recursion in log
space adds up every way to cut the word into pieces. No piece crosses a space, so a text's probability is the product over
its words and one end mark. Letters outside the vocabulary are spelled in bytes.

All words of all texts are counted. Frequent words, whose number is bounded because each holds a fixed share of all tokens,
travel to every task; the others are joined, so the broadcast does not grow with the corpus.

Defined cases: a null or empty text is just the end mark; repeated rows are scored and learned from once per row; a null
key counts as an empty text when the training part is chosen; without training texts every word is new.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import documents, remainder, ship_library, text_slices

# The end of a text is counted as this token, which no word can equal.
END = b"\n"
# A word with at least this share of all training tokens is frequent: there are at most 1 / share of them.
FREQUENT_SHARE = 2e-6
MOST_WORDS_HELD = 300_000


def _tokens(text: str) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, then the end mark."""
    return [*text.encode().lower().split(), END]


def word_counts(docs: DataFrame, training: Column) -> DataFrame:
    """``word`` and ``n``, its training occurrences, for the words of all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        def flush():
            out = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["word", "n"])
            held.clear()
            return out
        for rows, texts in text_slices(batches):
            for text, learn in zip(texts, rows.column("learn").to_pylist()):
                if learn:
                    held.update(_tokens(text))
                else:
                    held.update(dict.fromkeys(_tokens(text), 0))
            if len(held) > MOST_WORDS_HELD:
                yield flush()
        yield flush()

    return docs.select("text", training.alias("learn")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def piece_counts(words: DataFrame, vocabulary: str | None = None) -> dict[int, int]:
    """How often each vocabulary piece occurs in the known words, each counted once; at most one entry per piece."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _pieces(vocabulary)
        total = np.zeros(model.get_piece_size(), np.int64)
        for batch in batches:
            ids = model.encode([w.decode() for w in batch.column("word").to_pylist()], num_threads=1)
            total += np.bincount(np.array([i for x in ids for i in x], np.int64), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "n"])

    known = words.where((F.col("n") > 0) & (F.col("word") != F.lit(END))).select("word")
    return {r["piece"]: r["n"] for r in known.mapInArrow(count, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect()}


def _pieces(path: str | None):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


class Lattice:
    """Natural log probability of a new word over all its segmentations."""

    def __init__(self, model, counts: dict[int, int], n_words: int):
        size = model.get_piece_size()
        usable = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i))]
        total = math.log(sum(counts.values()) + 0.5 * len(usable) + n_words + 1)
        score = {i: math.log(counts.get(i, 0) + 0.5) - total for i in usable}
        self.stop = math.log(n_words + 1) - total
        self.bytes = [score[model.piece_to_id(f"<0x{b:02X}>")] for b in range(256)]
        self.score = {model.id_to_piece(i): s for i, s in score.items() if not model.is_byte(i)}
        self.longest = max(map(len, self.score))

    def __call__(self, word: str) -> float:
        text, score, longest = "▁" + word, self.score.get, self.longest
        forward = [0.0]
        for end in range(1, len(text) + 1):
            ways = [forward[end - 1] + sum(self.bytes[b] for b in text[end - 1].encode())]
            for start in range(max(0, end - longest), end):
                if (s := score(text[start:end])) is not None:
                    ways.append(forward[start] + s)
            most = max(ways)
            forward.append(most + math.log(sum([math.exp(w - most) for w in ways])))
        return forward[-1] + self.stop


def word_scores(words: DataFrame, n_tokens: int, n_words: int, vocabulary: str | None = None) -> DataFrame:
    """log10 probability of every word: ``base`` with half a count added to each word, ``score`` under the model."""
    pieces = piece_counts(words, vocabulary)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(_pieces(vocabulary), pieces, n_words)
        # One more than the number of words, so that new words keep some probability without training texts.
        new, total = math.log(n_words + 1), math.log(n_tokens + n_words + 1)
        for batch in batches:
            counts = batch.column("n").to_numpy()
            scores = []
            for word, n in zip(batch.column("word").to_pylist(), counts.tolist()):
                ways = [math.log(n)] if n else []
                if word != END or not n:
                    ways.append(new + lattice(word.decode()))
                most = max(ways)
                scores.append((most + math.log(sum(math.exp(w - most) for w in ways)) - total) / math.log(10))
            base = np.log10((counts + 0.5) / (n_tokens + 0.5 * (n_words + 1)))
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(base), pa.array(scores)], ["word", "n", "base", "score"])

    return words.mapInArrow(score, "word binary, n long, base double, score double")


def score_texts(docs: DataFrame, key: str, training: Column, vocabulary: str | None = None) -> DataFrame:
    """n_tokens, n_known, train_tokens, base_score and score of every text, learned from the rows where ``training`` holds."""
    ship_library(docs.sparkSession)
    words = word_counts(docs, training).checkpoint()
    n_tokens, n_words = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    scores = word_scores(words, n_tokens, n_words, vocabulary).checkpoint()
    frequent = F.col("n") >= max(1, FREQUENT_SHARE * n_tokens)
    common = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in scores.where(frequent).select("word", "base", "score").collect()])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per text with the sums over its frequent words, and a row per other word of the text."""
        number = {w: i for i, (w, _, _) in enumerate(common.value)}.get
        values = np.array([(b, s) for _, b, s in common.value] + [(0.0, 0.0)])
        row = TaskContext.get().partitionId() << 33
        for rows, texts in text_slices(batches):
            ids, words, times, index, sums = [], [], [], [], []
            for i, text in enumerate(texts):
                tokens = _tokens(text)
                at = np.array([number(w, -1) for w in tokens])
                rare = Counter([tokens[j] for j in np.flatnonzero(at < 0).tolist()])
                sums.append((len(tokens), len(tokens) - rare.total(), *values[at].sum(0).tolist()))
                # The text's own row has a name that no word can have and that spreads over the join's tasks.
                words += [b" %d" % row, *rare]
                times += [0, *rare.values()]
                ids += [row] * (1 + len(rare))
                index += [i, *[None] * len(rare)]
                row += 1
            own = pa.StructArray.from_arrays([rows.column("key"), *map(pa.array, zip(*sums))], ["key", "n_tokens", "n_known", "base", "score"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(words, pa.binary()), pa.array(times), own.take(pa.array(index, pa.int64()))], ["row", "word", "times", "own"])

    kind = docs.schema[key].dataType.simpleString()
    parts = docs.select(F.col(key).alias("key"), "text").mapInArrow(
        look_up, f"row long, word binary, times long, own struct<key:{kind},n_tokens:bigint,n_known:bigint,base:double,score:double>")
    times = F.col("times")
    joined = parts.join(scores.where(~frequent), "word", "left").select(
        "row", F.col("own.key").alias(key),
        F.col("own.n_tokens").alias("n_tokens"),
        F.coalesce("own.n_known", F.when(F.col("n") > 0, times)).alias("n_known"),
        F.coalesce("own.base", times * F.col("base")).alias("base_score"),
        F.coalesce("own.score", times * F.col("score")).alias("score"),
    )
    sums = [F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
    out = joined.groupBy("row").agg(F.max(key).alias(key), *sums)
    return out.select(key, "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; a fifth of them, chosen by their id, is held out from training."""
    held_out = remainder(F.col("doc_id"), 5) == 1
    scored = score_texts(documents(spark, root), "doc_id", ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
