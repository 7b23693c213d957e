"""Text operators on small made-up rows: nulls, empty texts, repeated rows, empty tables, extra columns."""

import hashlib
import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import bpe, chat_format, language_id, ngram_join, packing, quality_rules, subword_lm, toxicity, vector_search, warc
from marketlens.llm.common import different_texts

DOCS = "doc_id long, text string, lang string, score string"
ODD = [(1, None, "en", "x"), (2, "", "en", "x"), (None, "no key here", None, None), (3, "again  and\n\nagain ", "en", "x"), (3, "again  and\n\nagain ", "en", "x"), (4, "wörd " * 3000, "de", "x")]


def vocabulary(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def words(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(500)}" for _ in range(n)]


def test_repeated_words_and_lines(spark):
    texts = ["a b c d e x a b c d e", "one\none\n \none", "", None, "a " * 9]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    rows = {r.doc_id: r for r in quality_rules.judge(docs, quality_rules.language_references(docs)).collect()}
    assert [rows[i].n_repeat_words for i in range(5)] == [10, 0, 0, 0, 9]
    assert [rows[i].n_dup_lines for i in range(5)] == [0, 2, 0, 0, 0]
    assert [rows[i].n_words for i in range(5)] == [11, 3, 0, 0, 9]
    assert not any(rows[i].kept for i in range(5))


def test_text_far_from_its_language_is_rejected(spark):
    usual = [(i, " ".join(words(i, 80)) + " the of and to a in" * 3, "en") for i in range(40)]
    docs = spark.createDataFrame([*usual, (99, " ".join(f"§{i}§§§" for i in range(100)), "en")], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality_rules.judge(docs, quality_rules.language_references(docs)).where("kept").collect()}
    assert 99 not in kept


def test_texts_without_common_words_are_rejected(spark):
    # Made up: two languages of random words, half of each text being common ones.
    rng = random.Random(7)
    rare = lambda: "".join(rng.choices("abdeilmnorstu", k=5))
    common = {lang: [rare() + lang for _ in range(100)] for lang in ("en", "de")}
    text = lambda lang, n=150: " ".join(rng.choice(common[lang]) if lang and rng.random() < 0.5 else rare() for _ in range(n))
    good = [(i, text(lang, n), label) for i, (lang, label, n) in enumerate([("en", "en", 150), ("de", "de", 150), ("en", None, 150), ("en", "en", 60), ("de", None, 60)] * 20)]
    bad = [(1000, text(None), "en"), (1001, text("de"), "en"), (1002, text(None), None), (1003, text(None, 60), "de")]
    docs = spark.createDataFrame([*good, *bad], "doc_id long, text string, lang string")
    judged = quality_rules.judge(docs, quality_rules.language_references(docs)).where("kept").collect()
    assert {r.doc_id for r in judged} == {r[0] for r in good}


def test_chat_layouts_become_the_same_turns(spark):
    want = [("user", "<|turn|> \\b?"), ("assistant", "<|end|>\nok")]  # made up: texts that imitate marks
    messages = spark.createDataFrame([(1, [{"role": r, "content": t} for r, t in want])], "id long, messages array<struct<role:string,content:string>>")
    prompt = spark.createDataFrame([(1, want[0][1], want[1][1])], "id long, prompt string, response string")
    for records in (messages, prompt):
        done = chat_format.format_turns(chat_format.to_turns(records).withColumn("n", F.lit(0)), "id", "n")
        assert [tuple(t) for t in done.select(chat_format.read_turns(F.col("formatted"))).first()[0]] == want


def test_turns_without_a_number_stay(spark):
    rows = [(1, 0, "user", "b"), (1, None, "assistant", "a"), (2, None, "assistant", "alone"), (3, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    done = chat_format.format_turns(chat_format.to_turns(table), "conv_id", "turn")
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.loss_turns) for r in done.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"), "loss_turns").collect()}
    assert got == {1: ([("assistant", "a"), ("user", "b")], [True, False]), 2: ([("assistant", "alone")], [True]), 3: ([("", "")], [False])}


def test_packing_places_every_token_once(spark):
    docs = spark.createDataFrame(ODD, DOCS)
    rows = packing.pack_texts(docs, "doc_id", capacity=64).collect()
    encode = lambda t: [*vocabulary("word_bpe_49k.json").encode(t or "", add_special_tokens=False).ids, 0]
    want = []
    for _, text, *_ in ODD:
        ids = np.array(encode(text), "<u4")
        want += [(k // 64, k, len(ids[k : k + 64]), zlib.crc32(ids[k : k + 64].tobytes())) for k in range(0, len(ids), 64)]
    assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(want)
    by_sequence = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == by_sequence.get(r.sequence_id, 0)
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= 64
    assert packing.pack_texts(docs.where("false"), "doc_id").count() == 0


def test_best_fit_uses_the_fullest_sequence():
    assert packing.best_fit(np.array([5, 7, 3, 5]), 10).tolist() == [1, 0, 0, 1]


def test_bpe_equals_the_tokenizers_library(spark):
    marks = ["<|endoftext|>x<|endoftext|>", "\x1c a\x85b \xa0 x", "don't we'LL 's", "aaaa" * 40, "漢字 😀😀 é", "½² 1234", " \n \t x  "]
    rng = random.Random(3)
    texts = [None, "", *marks, *("".join(rng.choices("abtheing 's\n.,0é", k=60)) for _ in range(200))]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = bpe.decode_ids(bpe.encode_texts(docs, decoded="at_once")).collect()
    assert [r.at_once for r in rows] == [r.decoded for r in rows]
    known = vocabulary("byte_bpe_50k.json")
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == known.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.decoded == (texts[r.doc_id] or "")


def test_lattice_adds_up_all_segmentations():
    model = subword_lm._pieces(None)
    lattice = subword_lm.Lattice(model, {}, 10)

    def brute(text):
        if not text:
            return 1.0
        by_bytes = np.exp(sum(lattice.bytes[b] for b in text[0].encode())) * brute(text[1:])
        return by_bytes + sum(np.exp(lattice.score[text[:k]]) * brute(text[k:]) for k in range(1, len(text) + 1) if text[:k] in lattice.score)

    assert lattice("ably") == pytest.approx(np.log(brute("▁ably")) + lattice.stop)


def test_scores_of_odd_texts(spark):
    docs = spark.createDataFrame(ODD, DOCS)
    rows = subword_lm.score_texts(docs, "doc_id", F.coalesce(F.col("doc_id") != 4, F.lit(True))).collect()
    assert sorted(r.n_tokens for r in rows) == [1, 1, 4, 4, 4, 3001]
    assert all(r.score < 0 and r.train_tokens == 14 for r in rows)
    assert subword_lm.score_texts(docs.where("false"), "doc_id", F.lit(True)).count() == 0


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(700, 5)).round(1)] + [[0.5] * 5] * 40  # many ties
    odd = [(9001, None), (9002, [1.0, None]), (9003, [float("nan")] * 5), (None, [9.0] * 5), (3, vectors[3])]
    table = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<double>")
    got = {tuple(r) for r in vector_search.top_inner_products(table, F.col("vec_id") % 50 == 0).collect()}
    whole = np.floor(256 * np.array(vectors))
    want = set()
    for q in range(0, len(vectors), 50):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert got == want


def test_links_equal_brute_force(spark):
    base = words(5, 120)
    near = [" ".join(base[:k] + ["changed"] + base[k:]) for k in range(0, 120, 3)]
    texts = [*near, near[0], " ".join(words(6, 120)), "too short", "too  short", "", None, None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, class_id string")
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    similar = lambda a, b: texts[a] != texts[b] and bool(sets[a] & sets[b]) and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    rows = {r.doc_id: r for r in ngram_join.similar_texts(docs).collect()}
    for i in rows:
        assert rows[i].n_links == len({texts[j] for j in range(len(texts)) if similar(i, j)})
    assert {rows[i].class_id for i in range(41)} == {0} and rows[0].n_copies == 2
    assert [rows[i].class_id for i in (41, 42, 43, 44, 45, 46)] == [41, 42, 42, 44, 45, 46]
    assert sorted(r.doc_id for r in ngram_join.keep_one_of_each_class(spark, docs, "").collect())[-3:] == [44, 45, 46]
    assert ngram_join.keep_one_of_each_class(spark, docs, "").count() == 6


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 8)
    base = words(8, 300)
    docs = spark.createDataFrame([(i, " ".join([*base, f"end{i}"])) for i in range(50)], "doc_id long, text string")
    assert {(r.class_id, r.n_links) for r in ngram_join.similar_texts(docs).collect()} == {(0, 49)}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 51)], "a long, b long")
    assert {tuple(r) for r in ngram_join.connected(edges).collect()} == {*((i, 0) for i in range(1, 31)), (51, 50)}


def test_toxic_spans(spark):
    # Made up: the words "foul" and "vile" stand for insults.
    rng = random.Random(2)
    rows = []
    for i in range(120):
        text = words(i, 40)
        if i % 3 == 0:
            for _ in range(3):
                text.insert(rng.randrange(40), rng.choice(["foul", "vile"]))
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    docs = spark.createDataFrame([(1, "w1 w2 Foul w3"), (2, "w1 w2 w3 w4"), (3, None), (4, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in toxicity.tag(docs, model).collect()}
    assert [found[i].score >= toxicity.THRESHOLD for i in (1, 2, 3, 4)] == [True, False, False, False]
    assert [tuple(s) for s in found[1].spans] == [(6, 10)] and not found[2].spans
    assert {r.score for r in toxicity.tag(docs, None).collect()} == {0.0}


def labellings(odds, moves):
    """Probability of the toxic state at each place, from all labellings of the words after a clean one."""
    total, toxic = 0.0, np.zeros(len(odds))
    for states in itertools.product((0, 1), repeat=len(odds)):
        weight = math.prod(o if s else 1 for o, s in zip(odds, states)) * math.exp(sum(moves[a][b] for a, b in zip((0, *states), states)))
        total, toxic = total + weight, toxic + weight * np.array(states)
    return toxic / total


def test_marginals_equal_all_labellings(monkeypatch):
    rng = np.random.default_rng(2)
    tagger = toxicity.Tagger({}, rng.normal(size=6), rng.normal(size=(2, 2)), np.zeros(3))
    numbers = [rng.integers(0, 6, n).astype(np.int32) for n in (3, 0, 1, 9, 4, 9)]
    for cells in (1, 20, 1000):
        monkeypatch.setattr(toxicity, "CELLS_AT_ONCE", cells)
        for x, found in zip(numbers, toxicity.marginals(numbers, tagger)):
            assert np.allclose(found, labellings(np.exp(tagger.weights[x]), tagger.moves))


def test_offsets_fit_texts_whose_lower_case_is_longer(spark):
    tagger = toxicity.Tagger({"foul": 1}, np.array([-5.0, 9.0]), np.zeros((2, 2)), np.array([0.0, 1.0, 0.0]))
    text = "\u0130stanbul foul end x"
    row = toxicity.tag(spark.createDataFrame([(1, text)], "doc_id long, text string"), tagger).first()
    assert [text[s.start : s.end] for s in row.spans] == ["foul"]


def test_rare_toxic_words_are_found(spark, monkeypatch):
    # Made up: "foul" stands for a common insult, "vile" for a rare one that the small sample may lack.
    monkeypatch.setattr(toxicity, "PER_LABEL", 40)
    rows = [(" ".join([*words(i, 20), "w1" if i % 6 else "foul" if i > 36 else "vile", *words(i + 900, 20)]), int(i % 6 == 0)) for i in range(720)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    docs = spark.createDataFrame([(1, "w1 w2 vile w3"), (2, "w1 w2 w3")], "doc_id long, text string")
    assert {r.doc_id: len(r.spans) for r in toxicity.tag(docs, model).collect()} == {1: 1, 2: 0}


def test_held_out_languages(spark):
    alphabets = {"aa": "abcde", "bb": "cdefg", "cc": "éèàçu"}
    rng = random.Random(4)
    text = lambda lang: " ".join("".join(rng.choices(alphabets[lang], k=5)) for _ in range(30))
    train = spark.createDataFrame([(lang, text(lang)) for lang in alphabets for _ in range(30)], "lang string, text string")
    docs = spark.createDataFrame([(lang, text(lang)) for lang in alphabets for _ in range(10)] + [("und", None), ("und", "12 3"), ("und", "")], "want string, text string")
    assert all(r.want == r.lang_pred and 0 <= r.score <= 1 for r in language_id.identify(docs, language_id.fit(train)).collect())
    assert {r.lang_pred for r in language_id.identify(docs, language_id.fit(train.where("false"))).collect()} == {"und"}


def test_emoji_are_no_letters():
    assert language_id.gram_sets(["😀 🎉", "𐐀", "a"]).any(1).tolist() == [False, True, True]


def test_copies_do_not_fill_the_sample(spark):
    rows = [("aa", "copy")] * 50 + [("aa", f"text {i}") for i in range(5)] + [("bb", "copy")]
    table = spark.createDataFrame(rows, "lang string, text string")
    got = sorted((r.lang, r.text) for r in different_texts(table, "lang", "text", 6, 100).collect())
    assert got == sorted(set(rows))
    assert sorted(language_id._sample(table, "text", "lang")[0]) == ["aa"] * 6 + ["bb"]


def test_archives_give_back_every_page(spark, tmp_path):
    long = "<p>é</p>\r\n\r\n" * 20
    pages = [(5, "http://a\r\nX: y", long), (2, "http://b", long), (7, None, long), (8, "u", "short"), (9, "u", "short"), (10, "u", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    paths = warc.write_archives(warc.with_references(table), f"file://{tmp_path}")
    rows = {r.page_id: r for r in warc.read_archives(paths).collect()}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert (rows[page].payload_bytes, rows[page].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert rows[page].payload == (None if page in (5, 7) else payload)
    assert {p: rows[p].refers_to for p in rows} == {5: 2, 2: None, 7: 2, 8: None, 9: None, 10: None}


def test_damaged_records_are_reported():
    record = warc._record(1, "u", b"payload", hashlib.sha256(b"payload").hexdigest(), None)
    assert warc.parse_record(record)[2] == 7
    with pytest.raises(ValueError):
        warc.parse_record(re.sub(b"payload", b"paylOad", record))


def test_stages_keep_columns_and_the_smallest_key(spark):
    # Columns that carry names which the stages use themselves.
    names = ["score", "n_words", "node", "kept", "lang_pred"]
    texts = [" ".join(words(i, 120)) for i in range(3)]
    rows = [(key, texts[key % 3], "en", *(f"{n}-{key}" for n in names)) for key in (7, 4, 1, 5, 8, 2, 6, 3)]
    docs = spark.createDataFrame(rows * 2, ["doc_id", "text", "lang", *names]).repartition(5)
    one = ngram_join.keep_one_of_each_class(spark, docs, "")
    assert sorted(map(tuple, one.collect())) == sorted(r for r in rows if r[0] in (1, 2, 3))
    for stage in (quality_rules.keep_good_documents, language_id.keep_known_languages):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert set(map(tuple, kept.collect())) <= set(rows)
    assert language_id.keep_known_languages(spark, docs, "").count() == 16
