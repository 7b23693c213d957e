"""Chunk fingerprints: cuts against a byte-by-byte version, and what edits do to them."""

import random

from marketlens.llm.chunk_fingerprints import GEAR, LEAST, MOST, USUAL, add_containment, add_fingerprints, chunk_bounds, contained_share, fingerprints


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijkléßж") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def cuts(text):
    """Ends of the chunks, found one byte at a time."""
    out, start, value = [], 0, 0
    for i, byte in enumerate(text, 1):
        value = (2 * value + int(GEAR[byte])) % 2**32
        size = i - start
        if size >= LEAST and (value >> 24 == 0 or size > USUAL and value >> 28 == 0) or size == MOST or i == len(text):
            out.append(i)
            start = i
    return out


def test_cuts_equal_a_version_that_reads_byte_by_byte():
    texts = [prose(i, n).encode() for i, n in enumerate([0, 1, 3, 40, 400, 3000])] + [b"a" * 1000, bytes(300)]
    begin = 0
    for text, (data, bounds) in zip(texts, chunk_bounds(texts)):
        assert data[bounds[0] : bounds[-1]] == text
        assert [b - bounds[0] for b in bounds[1:]] == cuts(text)


def test_edits_change_only_chunks_beside_them():
    text = prose(1, 2000)
    same, moved, half, other = fingerprints([text, "new start " + text, text[: len(text) // 2] + prose(2, 1000), prose(3, 2000)])
    assert same == fingerprints([prose(9, 50), text])[1]
    assert contained_share(same, moved) > 0.97
    assert 0.45 < contained_share(same, half) < 0.55
    assert contained_share(same, other) == 0
    part = fingerprints([text[3000:5000]])[0]
    assert contained_share(part, same) > 0.8 > 0.3 > contained_share(same, part)


def test_odd_rows(spark):
    rows = [(1, None, ""), (2, "", "x"), (2, "", "x"), (None, "same", "same"), (3, "word " * 100_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").withColumnRenamed("fingerprint", "other")
    marked = add_containment(add_fingerprints(docs, {"a": "text", "b": "other"}), {"share": ("a", "b")})
    assert marked.columns == ["doc_id", "text", "other", "a", "b", "share"]
    assert [r.share for r in marked.orderBy("doc_id", "text").collect()] == [1, 1, 0, 0, 0]
    assert add_fingerprints(docs.limit(0), {"a": "text"}).count() == 0
