"""Runs of repeated words against a search that tries every period."""

import random

from marketlens.llm.word_runs import mark_runs, runs_of_texts


def every_run(words):
    """Start, length and smallest period of each long enough run, by comparing words at every distance."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > start and i + period - start >= max(6, 4 * period):
                found.setdefault((start, i + period), period)
            i += 1
    return sorted(((a, b - a, p) for (a, b), p in found.items()), key=lambda r: (r[0], r[2]))


def without_repeats(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def test_runs_equal_an_exhaustive_search():
    rng = random.Random(1)
    for _ in range(300):
        texts = []
        for _ in range(rng.randrange(1, 6)):
            letters = "abcde"[: rng.choice([1, 2, 3, 5])]
            words = [rng.choice(letters) for _ in range(rng.randrange(60))]
            phrase = [rng.choice("abcde") for _ in range(rng.randrange(1, 6))]
            at = rng.randrange(len(words) + 1)
            texts.append(" ".join(words[:at] + phrase * rng.randrange(8) + words[at:]))
        counts, runs, collapsed = runs_of_texts(texts)
        for text, n, found, short in zip(texts, counts.to_pylist(), runs.to_pylist(), collapsed.to_pylist()):
            words = text.split()
            assert n == len(words)
            assert [(r["start"], r["length"], r["period"]) for r in found] == every_run(words)
            assert short == without_repeats(words, every_run(words))


def test_odd_rows(spark):
    long = "tick " * 50_000 + "tock"
    rows = [(1, None, 5), (2, "", 5), (2, "", 5), (None, " \t\n", None), (3, "É x\vb " * 6, 5), (4, long, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    got = sorted(mark_runs(docs).collect(), key=lambda r: r.doc_id or 0)
    assert [r.n_words for r in got] == [0, 0, 0, 0, 12, 50_001]
    assert [[tuple(x) for x in r.runs] for r in got] == [[], [], [], [], [(0, 12, 2)], [(0, 50_000, 1)]]
    assert [r.collapsed for r in got] == ["", "", "", "", "É x b", "tick tock"]
    assert mark_runs(docs.limit(0)).count() == 0
