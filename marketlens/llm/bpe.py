"""Byte-level BPE encoding and decoding that computes the encoding of a shared prefix once.

The distinct words of a batch form a trie, walked depth first in sorted order; only the path to the current word is held.
Each node on the path knows the last token of the encoding of its prefix. The last token of a longer prefix is the longest
vocabulary entry that ends there and may follow the last token before it, so a word costs only the bytes that it does not
share with the word before. Splitting into words, special tokens and results are those of the ``tokenizers`` library.

Defined cases: a null text is empty and has no tokens; null ids decode to an empty text; every other column is kept.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import documents, ship_library, text_slices

# How byte-level vocabularies split a text.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# White space and what follows it up to the next white space: no word crosses the border between two of these.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


# Marks borders between pieces; texts that hold this character are split one by one.
BORDER = "\U0010ffff"


def _byte_letters() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the others as letters from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixEncoder:
    MOST_CHUNKS, LONGEST_KEPT = 700_000, 64

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        letters = _byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        vocabulary = file["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.ids = {raw(t): i for t, i in vocabulary.items() if t not in self.special}
        # Every ending of a vocabulary entry, with the entry's id if it is one itself.
        self.endings = {t[k:]: -1 for t in self.ids for k in range(1, len(t))} | self.ids
        self.bytes_of = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        # Rank of each merge by its two tokens, and the two tokens that made each token.
        self.merges, self.parts = {}, {}
        for rank, merge in enumerate(file["model"]["merges"]):
            left, right = map(raw, merge.split(" ") if isinstance(merge, str) else merge)
            pair = self.ids[left], self.ids[right]
            self.merges[pair] = rank
            self.parts.setdefault(self.ids[left + right], (rank, *pair))
        self.follows: dict[tuple[int, int], bool] = {}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.tokens: pa.Array | None = None

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the text of both tokens is encoded as just these two.

        It is not if, at some moment while both are being built, the tokens that touch at the border would merge first.
        Undo the later of the two last merges again and again to visit these moments.
        """
        pair = left, right
        if (known := self.follows.get(pair)) is not None:
            return known
        undone, verdict = float("inf"), True
        while True:
            # At equal ranks the merge further left goes first, so a border merge loses to the left token's own.
            if (rank := self.merges.get((left, right), undone)) < undone:
                verdict = False
                break
            a, b = self.parts.get(left), self.parts.get(right)
            if a is None and b is None:
                break
            if b is None or a is not None and a[0] > b[0]:
                undone, left = a[0], a[2]
            else:
                # The right token's merge comes after a border merge of the same rank.
                undone, right = b[0] + 0.5, b[1]
        if len(self.follows) > 2_000_000:
            self.follows.clear()
        self.follows[pair] = verdict
        return verdict

    def encode_words(self, words: set[bytes]) -> dict[bytes, list[int]]:
        """Token ids of each word."""
        ending, whole, follows, out = self.endings.get, self.ids.get, self.may_follow, {}
        last, before = [-1], b""
        for word in sorted(words):
            shared = len(os.path.commonprefix((before, word)))
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                if (token := whole(word[:end])) is not None:
                    last.append(token)
                    continue
                fitting, start = [], end - 1
                while start >= 0 and (token := ending(word[start:end])) is not None:
                    if token >= 0:
                        fitting.append((start, token))
                    start -= 1
                last.append(next(t for s, t in reversed(fitting) if follows(last[s], t)))
            tokens, end = [], len(word)
            while end:
                tokens.append(last[end])
                end -= len(self.bytes_of[last[end]])
            out[word], before = tokens[::-1], word
        return out

    def _chunks(self, text: str) -> list[str]:
        """Pieces that can be encoded one by one."""
        if self.split_special and any(s in text for s in self.special):
            parts = self.split_special.split(text)
            return [c for i, p in enumerate(parts) for c in ([p] if i % 2 else CHUNK.findall(p))]
        return CHUNK.findall(text)

    def _split(self, texts: list[str]) -> pa.ListArray:
        """The pieces of each text."""
        whole = pa.array(texts, pa.string())
        if any(pc.any(pc.match_substring(whole, s)).as_py() for s in (BORDER, *self.special)):
            return pa.array([self._chunks(t) for t in texts], pa.list_(pa.string()))
        # Arrow marks where white space begins and cuts there; an empty piece has no tokens.
        return pc.split_pattern(pc.replace_substring_regex(whole, f"([{SPACE}]+)", BORDER + r"\1"), BORDER)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """For each text its ids."""
        split = self._split(texts)
        coded = split.flatten().dictionary_encode()
        found = coded.dictionary.to_pylist()
        if len(self.known) > self.MOST_CHUNKS:
            self.known = {c: self.known[c] for c in found if c in self.known}
        if len(self.words) > self.MOST_CHUNKS:
            self.words.clear()
        known, words = self.known, self.words
        known.update((s, array("i", [i]).tobytes()) for s, i in self.special.items())
        new = {c: WORD.findall(c) for c in found if c not in known}
        unknown = {w for x in new.values() for w in x} - words.keys()
        encoded = self.encode_words({w.encode() for w in unknown})
        words.update((w, array("i", encoded[w.encode()]).tobytes()) for w in unknown)
        known.update([(c, b"".join(map(words.__getitem__, x))) for c, x in new.items()])
        ids = [known[c] for c in found]
        for held, fresh in ((known, new), (words, unknown)):
            for piece in fresh:
                if len(piece) > self.LONGEST_KEPT:
                    del held[piece]
        # The ids of each piece become a list; taking these in order gives the ids of all texts one after another.
        ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))
        taken = lists.take(coded.indices)
        before = np.concatenate([[0], np.cumsum(taken.value_lengths().to_numpy())])
        bounds = np.concatenate([[0], np.cumsum(split.value_lengths().to_numpy())])
        return pa.ListArray.from_arrays(pa.array(before[bounds], pa.int32()), taken.flatten())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; bytes that are no UTF-8 become U+FFFD."""
        if self.tokens is None:
            self.tokens = pa.array([self.bytes_of.get(i) for i in range(max(self.bytes_of) + 1)], pa.binary())
        bounds = np.concatenate([[0], np.cumsum(pc.fill_null(ids.value_lengths(), 0).to_numpy())])
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), self.tokens.take(ids.flatten())), b"")
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode("utf-8", "replace") for t in joined.to_pylist()], pa.string())


@cache
def _encoder(path: str) -> PrefixEncoder:
    """Kept for the later tasks of the same worker process."""
    return PrefixEncoder(path)


def _vocabulary(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_texts(docs: DataFrame, text: str = "text", ids: str = "ids", vocabulary: str | None = None, decoded: str | None = None) -> DataFrame:
    """Replace the column ``text`` by the token ids of its texts; ``decoded`` names a column for what these ids decode to."""
    ship_library(docs.sparkSession)
    kept, added = [c for c in docs.columns if c not in (text, ids, decoded)], [ids, decoded] if decoded else [ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(_vocabulary(vocabulary))
        for rows, texts in text_slices(batches, text, 2_000_000):
            found = encoder.encode(texts)
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), found, *([encoder.decode(found)] if decoded else [])], [*kept, *added])

    frame = docs.select(*kept, text)
    schema = docs.select(*kept, F.array(F.lit(0)).alias(ids), *([F.lit("").alias(decoded)] if decoded else [])).schema
    return frame.mapInArrow(run, schema)


def decode_ids(tokens: DataFrame, ids: str = "ids", text: str = "decoded", vocabulary: str | None = None) -> DataFrame:
    """Add the text that the token ids stand for; bytes that are no UTF-8 become U+FFFD."""
    ship_library(tokens.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(_vocabulary(vocabulary))
        for rows in batches:
            for start in range(0, len(rows), 256):
                part = rows.slice(start, 256)
                yield pa.RecordBatch.from_arrays([*part.columns, encoder.decode(part.column(ids))], [*part.schema.names, text])

    schema = tokens.withColumn(text, F.lit("")).schema
    return tokens.mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return encode_texts(documents(spark, root).select("doc_id", "text"), decoded="decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
