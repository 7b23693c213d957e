"""Packing of tokenised documents into training sequences of fixed capacity.

Hierarchical best fit: every task packs its own items, largest first, each into the fullest sequence that has room.
Sequences that are nearly full are done. The underfull ones travel on as items to fewer tasks, which pack them again,
until one task is left or merging no longer needs fewer tasks. Only lengths and document keys travel, never texts.

Defined cases: a null text is empty and still takes one token, the separator; repeated rows are packed once per row; a
null key stays null; an empty table gives an empty result. Columns beside key and text are ignored.
"""

from __future__ import annotations

import math
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import documents, release_memory, ship_library, text_slices

CAPACITY = 2048
# A sequence with less room than this is done.
SMALL_REST = 8
# Tasks whose underfull sequences meet in one task of the next round, and the sequences such a task should get.
FAN_IN = 8
ITEMS_PER_TASK = 100_000
SEPARATOR = 0

PIECE = "struct<doc:{key},piece:int,start:bigint,length:bigint,ids_crc32:bigint,offset:bigint>"


@cache
def _tokenizer(path: str):
    """Kept for the later tasks of the same worker process; the words that a task has encoded are not."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


class WordEncoder:
    """Token ids of texts, for a vocabulary that drops white space and case, so that every word can be encoded by itself."""

    MOST_WORDS, LONGEST_KEPT = 200_000, 64
    # A mark after a Latin letter at the end of a word; the vocabulary cuts there too.
    END_MARK = r"([A-Za-zÀ-ÖØ-öø-ž])([.,;:!?])( |$)"
    # With accents as separate characters or special tokens, the case of ASCII letters can matter.
    CASE_MATTERS = r"\p{M}|<\|"

    def __init__(self, path: str):
        self.tokenizer, self.known = _tokenizer(path), {"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        """For each text its ids as little-endian unsigned 32-bit integers."""
        # Arrow splits the texts and numbers their distinct words; only these become Python strings.
        lines = pc.replace_substring(pa.array(texts, pa.string()), "\n", " ")
        lines = pc.if_else(pc.match_substring_regex(lines, self.CASE_MATTERS), lines, pc.ascii_lower(lines))
        split = pc.split_pattern(pc.replace_substring_regex(lines, self.END_MARK, r"\1 \2\3"), " ")
        coded = split.values.dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > self.MOST_WORDS:
            self.known = {w: self.known[w] for w in words if w in self.known} | {"": b""}
        known = self.known
        new = [w for w in words if w not in known]
        for i in range(0, len(new), 10_000):
            part = new[i : i + 10_000]
            known.update(zip(part, [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]))
        ids = pa.array(list(map(known.__getitem__, words)), pa.large_binary()).take(coded.indices)
        out = pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), pa.scalar(b"", pa.large_binary())).to_pylist()
        for word in new:
            if len(word) > self.LONGEST_KEPT:
                del known[word]
        return out


def tokenized_pieces(docs: DataFrame, key: str, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """One item per piece of a document; only documents longer than ``capacity`` have several pieces."""
    ship_library(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        for rows, texts in text_slices(batches, most_bytes=2_000_000):
            row, piece, start, length, crc = [], [], [], [], []
            for i, ids in enumerate(encoder.encode(texts)):
                ids += SEPARATOR.to_bytes(4, "little")
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    row.append(i), piece.append(k), start.append(at // 4), length.append(len(part) // 4), crc.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc").take(pa.array(row)), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                ["doc", "piece", "start", "length", "ids_crc32"])
        del encoder
        release_memory()

    flat = docs.select(F.col(key).alias("doc"), "text").mapInArrow(pieces, f"doc {kind}, piece int, start long, length long, ids_crc32 long")
    item = F.struct("doc", "piece", "start", "length", "ids_crc32", F.lit(0).cast("long").alias("offset"))
    return flat.select("length", F.array(item).cast(f"array<{PIECE.format(key=kind)}>").alias("members"))


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The number of the sequence that each item goes to."""
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, n = 0, 0  # bit r of rooms is set while a sequence has room for exactly r more tokens
    out = np.empty(len(lengths), np.int64)
    sizes = lengths.tolist()
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = sizes[i]
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            sequence = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            sequence, room, n = n, capacity, n + 1
        out[i] = sequence
        if left := room - size:
            with_room[left].append(sequence)
            rooms |= 1 << left
    return out


def _merge(items: pa.Table, capacity: int) -> pa.RecordBatch:
    """Pack items, each a length and its members, into new items."""
    lengths = items["length"].to_numpy()
    sequence = best_fit(lengths, capacity)
    order = np.argsort(sequence, kind="stable")
    members = items["members"].combine_chunks().take(pa.array(order))
    counts = members.value_lengths().to_numpy()
    pieces = members.flatten()
    first = np.flatnonzero(np.diff(sequence[order], prepend=-1))
    bounds = np.concatenate([np.concatenate([[0], np.cumsum(counts)])[first], [len(pieces)]]).astype(np.int32)
    sizes = pieces.field("length").to_numpy()
    ends = np.cumsum(sizes)
    before = ends - sizes
    offset = before - np.repeat(before[bounds[:-1]], np.diff(bounds))
    fields = [pieces.type.field(i).name for i in range(pieces.type.num_fields)]
    pieces = pa.StructArray.from_arrays([pa.array(offset) if f == "offset" else pieces.field(f) for f in fields], fields)
    return pa.RecordBatch.from_arrays([pa.array(np.add.reduceat(sizes, bounds[:-1])), pa.ListArray.from_arrays(pa.array(bounds), pieces)], ["length", "members"])


def pack(items: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Sequences of ``length`` tokens and their ``members`` in order, from items of the same form."""
    ship_library(items.sparkSession)

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += len(batch)
            if n >= ITEMS_PER_TASK:
                yield _merge(pa.Table.from_batches(held), capacity)
                held, n = [], 0
        if n:
            yield _merge(pa.Table.from_batches(held), capacity)

    done, tasks = [], None
    while True:
        packed = items.mapInArrow(local, items.schema).checkpoint()
        full = F.col("length") > capacity - SMALL_REST
        rest = packed.where(~full)
        tasks = tasks or packed.rdd.getNumPartitions()
        fewer = max(math.ceil(tasks / FAN_IN), math.ceil(rest.count() / ITEMS_PER_TASK))
        if fewer >= tasks:
            return _union([*done, packed])
        done.append(packed.where(full))
        items, tasks = rest.repartition(fewer), fewer


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def pack_texts(docs: DataFrame, key: str, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: where it lies in its document and in which sequence at which offset it is placed."""
    packed = pack(tokenized_pieces(docs, key, vocabulary, capacity), capacity)
    numbered = packed.withColumn("sequence_id", F.monotonically_increasing_id())
    return numbered.select("sequence_id", F.inline("members")).select(
        F.col("doc").alias(key), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document placed in training sequences."""
    return pack_texts(documents(spark, root), "doc_id")


def pack_kept_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences of the documents that earlier stages kept."""
    return pack_texts(docs, "doc_id")
