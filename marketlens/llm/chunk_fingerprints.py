"""Document fingerprints from content-defined chunks.

A rolling gear hash over the last 32 bytes decides where a text is cut, so an edit moves only the cuts beside it. Cuts are
normalised: few places qualify until a chunk has its usual length, many afterwards, which keeps lengths close together. A
fingerprint is the set of chunk digests with their lengths; the share of a document's length whose chunks another fingerprint
holds measures how much of it that other text contains.

Defined cases: a null text is empty and has an empty fingerprint; equal texts have equal fingerprints; a chunk that a text repeats
counts once; two empty fingerprints contain each other fully, an empty and a filled one not at all. All columns are kept; one whose
name is that of a result is replaced.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import ship_library, text_slices

# Bytes of a chunk: at least, usually and at most (a length is stored in one byte). The last chunk of a text may be shorter.
LEAST, USUAL, MOST = 16, 64, 255
# A place is a cut if these bits of its hash are all zero: 1 place in 256 below the usual length, 1 in 16 beyond it.
FEW, MANY = np.uint32(0xFF000000), np.uint32(0xF0000000)
WINDOW = 32
# A digest of 7 bytes and the length.
ENTRY = 8
BYTES_AT_ONCE = 1_000_000

# A random number per byte value; 0 for the byte that separates texts, so that no hash depends on an earlier text.
GEAR = np.array([0, *(int.from_bytes(blake2b(bytes([b]), digest_size=4).digest(), "little") for b in range(1, 256))], np.uint32)


def _hashes(data: bytes) -> np.ndarray:
    """The gear hash at every byte: the sum of the last 32 bytes' numbers, each shifted by its distance."""
    out = GEAR[np.frombuffer(data, np.uint8)]
    span = 1
    while span < WINDOW:
        out[span:] += out[:-span] << np.uint32(span)
        span *= 2
    return out


def chunk_bounds(texts: list[bytes]) -> Iterator[tuple[bytes, list[int]]]:
    """For each text, the joined bytes of all texts and the places in them where its chunks begin, followed by its end."""
    gap = bytes(WINDOW)
    data = gap.join(texts) + gap
    hashes = _hashes(data)
    many = np.flatnonzero((hashes & MANY) == 0)
    few = [*many[(hashes[many] & FEW) == 0].tolist(), len(data) + MOST]
    many = [*many.tolist(), len(data) + MOST]
    start = i = j = 0
    for text in texts:
        end, bounds = start + len(text), [start]
        while end - start > LEAST:
            i = bisect_left(few, start + LEAST - 1, i)
            cut = few[i] + 1
            if cut > start + USUAL:
                j = bisect_left(many, start + USUAL, j)
                cut = min(many[j] + 1, start + MOST)
            if cut >= end:
                break
            bounds.append(cut)
            start = cut
        if end > start:
            bounds.append(end)
        yield data, bounds
        start = end + WINDOW


def fingerprints(texts: list[str]) -> list[str]:
    """The sorted chunk entries of each text, as base64."""
    out = []
    for data, bounds in chunk_bounds([t.encode("utf-8", "replace") for t in texts]):
        entries = {blake2b(data[a:b], digest_size=ENTRY - 1).digest() + bytes((b - a,)) for a, b in zip(bounds, bounds[1:])}
        out.append(b64encode(b"".join(sorted(entries))).decode())
    return out


def _entries(fingerprint: str | None) -> set[bytes]:
    data = b64decode(fingerprint or "")
    return {data[i : i + ENTRY] for i in range(0, len(data), ENTRY)}


def contained_share(inner: str | None, outer: str | None) -> float:
    """The share of the inner document's length whose chunks the outer one holds too, 0 to 1."""
    if inner == outer:
        return 1.0
    entries = _entries(inner)
    total = sum(e[-1] for e in entries)
    return sum(e[-1] for e in entries & _entries(outer)) / total if total else float(not outer)


def add_fingerprints(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Add a fingerprint column for each text column; ``texts`` maps the new column to the text."""
    ship_library(docs.sparkSession)

    @F.arrow_udf("string")
    def fingerprint(text: pa.Array) -> pa.Array:
        slices = text_slices([pa.RecordBatch.from_arrays([text], ["text"])], most_bytes=BYTES_AT_ONCE)
        return pa.array([found for _, texts in slices for found in fingerprints(texts)], pa.string())

    return docs.withColumns({new: fingerprint(F.col(text)) for new, text in texts.items()})


def add_containment(docs: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add for each pair of fingerprint columns how much of the first document the second one contains."""
    ship_library(docs.sparkSession)

    @F.arrow_udf("double")
    def containment(inner: pa.Array, outer: pa.Array) -> pa.Array:
        return pa.array(map(contained_share, inner.to_pylist(), outer.to_pylist()), pa.float64())

    return docs.withColumns({new: containment(F.col(a), F.col(b)) for new, (a, b) in pairs.items()})
