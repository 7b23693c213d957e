"""Rule-based document quality: length, repetition, and distance from how a language usually looks.

A document is compared with its language in two histograms: the share of characters per class (lower case,
upper case, digit, everyday punctuation, other symbols) and the share of words per common word.
The distance is the Jensen-Shannon distance (square root of the divergence in bits, 0 to 1). Everything runs as
built-in expressions; the texts are never shuffled.

Common words tell little one by one in a text that is short or of unknown language; there, their sum is compared.

Defined cases: a null or empty text has no words and is rejected; a null or rare language is compared with the characters of
all documents together, and a null one with the common words of every language too. The words of a rare language are not judged:
its good texts hold none of the other languages' common words; repeated rows give repeated results; an empty table gives an empty result. Input columns other than
``text`` and ``lang`` are carried along; result columns replace input columns of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import documents, let, words
from marketlens.session import scratch_path

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
COMMON_WORDS = 100
# Languages with a reference of their own, by number of documents; the others share the reference of all documents.
MAX_LANGUAGES = 200
# Below these sizes a histogram says little, so its distance is not judged.
MIN_CLASS_CHARS = 100
MIN_COMMON_WORDS = 50
MIN_WORDS_APART = 100
MAX_CLASS_DISTANCE = 0.2
# Part of the distance that a text without any common word has.
MAX_WORD_DISTANCE = 0.9
# Where common words make up less of a language, as in scripts without spaces, good texts may hold none.
MIN_COMMON_SHARE = 0.2

ALL = "*"
# What a text holds beside lower-case letters and white space is short; the other classes are counted in it.
PLAIN = r"[\p{Ll}\x20\x09-\x0D]+"
CLASSES = (r"[^\p{Lu}]+", r"[^\p{Nd}]+", r"[^.,;:!?'\"()\-]+")
SYMBOLS = r"[^#*$%&|<>]+"


def _class_counts(marks: Column, total: Column) -> Column:
    """Characters per class: lower case, upper case, digit, everyday punctuation, other.

    ``marks`` is the text without ``PLAIN``, ``total`` the number of characters in words.
    """
    counts = F.array(*[F.length(F.regexp_replace(marks, c, "")).cast("double") for c in CLASSES])
    return let(counts, lambda c: F.concat(F.array((total - F.length(marks)).cast("double")), c, F.array(F.length(marks) - _sum(c))))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def _shares(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda c: F.when(total > 0, c / total).otherwise(F.lit(0.0)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of equal length whose entries add up to 1."""
    def half(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(F.lit(0.0))

    terms = F.zip_with(p, q, lambda a, b: half(a, b) + half(b, a))
    return F.sqrt(F.greatest(F.lit(0.0), _sum(terms) / 2))


def repeated_window_words(tokens: Column, width: int = WINDOW_WORDS) -> Column:
    """Words that lie in a window of ``width`` words found at least twice in the text, the first one included."""
    def covered(windows: Column) -> Column:
        keyed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        def starts(s: Column) -> Column:
            same = lambda e, o: F.coalesce(F.get(s, o)["h"] == e["h"], F.lit(False))
            return F.sort_array(F.transform(F.filter(s, lambda e, i: same(e, i - 1) | same(e, i + 1)), lambda e: e["i"]))
        def total(p: Column) -> Column:
            gaps = F.transform(p, lambda x, i: F.least(F.lit(width), F.coalesce(F.get(p, i + 1) - x, F.lit(width))))
            return F.aggregate(gaps, F.lit(0), lambda a, x: a + x)
        return let(let(keyed, starts), total)

    def in_windows(h: Column) -> Column:
        n = F.greatest(F.lit(0), F.size(h) - (width - 1))
        windows = F.transform(F.slice(h, F.lit(1), n), lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, width)]))
        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))

    return let(F.transform(tokens, lambda w: F.xxhash64(w)), in_windows)


def _word_distance(tokens: Column, every: list[str], ref: Column, known: Column, apart: Column) -> Column:
    """Distance in the shares of the common words and of all others; unless ``apart``, the common words count as one.

    ``every`` holds the common words of all languages, of which a text of a ``known`` language counts its own.
    """
    n, rest = F.size(tokens), F.element_at(ref["word_shares"], -1)
    def own(found: Column) -> Column:
        """Occurrences of each common word, from the lengths of the runs in the sorted words."""
        starts = F.array_compact(F.transform(found, lambda w, i: F.when(w.eqNullSafe(F.get(found, i - 1)), None).otherwise(i)))
        def counts(p: Column) -> Column:
            lengths = F.transform(p, lambda x, i: F.coalesce(F.get(p, i + 1), F.size(found)) - x)
            return let(F.struct(F.transform(p, lambda x: F.get(found, x)).alias("w"), lengths.alias("n")), lambda runs: F.transform(
                ref["common"], lambda c: F.coalesce(F.get(runs["n"], (F.array_position(runs["w"], c) - 1).cast("int")), F.lit(0)).cast("double")))
        return let(starts, counts)

    def of(found: Column) -> Column:
        joint = F.when(known, _sum(own(found))).otherwise(F.size(found).cast("double"))
        return let(F.when(apart, own(found)).otherwise(F.array(joint)), distance)

    def distance(counts: Column) -> Column:
        return jensen_shannon(_shares(F.concat(counts, F.array(n - _sum(counts))), n), F.when(apart, ref["word_shares"]).otherwise(F.array(1 - rest, rest)))

    return let(F.sort_array(F.filter(tokens, lambda w: w.isin(every))), of)


def language_references(docs: DataFrame, max_languages: int = MAX_LANGUAGES) -> DataFrame:
    """Class histogram, common words and their shares per language, over the words of every document.

    Words with table or markup symbols are left out, so that junk does not shape what a language looks like.

    The row with a null ``key`` holds the class histogram of all documents and no words of its own; documents whose language is
    null or not among the ``max_languages`` largest are compared with it. The result has ``max_languages`` + 1 rows at most.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "word-counts")
    counts = docs.select(F.col("lang").alias("key"), F.explode(words(F.col("text"))).alias("word")).groupBy("key", "word").count()
    # Stored, because the classes and the common words both need them.
    counts.where(~F.col("word").rlike(r"[#*$%&|<>]")).write.parquet(path)
    counts = spark.read.parquet(path)
    n_classes = len(CLASSES) + 2
    summed = [F.sum(F.col("count") * F.get("c", F.lit(i))).alias(f"c{i}") for i in range(n_classes)]
    classes = F.array(*[F.col(f"c{i}") for i in range(n_classes)])
    sums = (
        counts.withColumn("c", _class_counts(F.regexp_replace("word", PLAIN, ""), F.length("word")))
        .groupBy("key").agg(F.sum("count").alias("total"), *summed)
        .rollup("key").agg(F.grouping("key").alias("every"), F.sum("total").alias("total"), *[F.sum(f"c{i}").alias(f"c{i}") for i in range(n_classes)])
        .where("every = 1 or key is not null")
        .orderBy(F.desc("every"), F.desc("total"), "key").limit(max_languages + 1)
        .select(F.when(F.col("every") == 0, F.col("key")).alias("key"), "total", let(classes, lambda c: _shares(c, _sum(c))).alias("class_shares"))
    )
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("count"), "word"))
    common = (
        counts.select("key", "word", "count").withColumn("r", rank).where(F.col("r") <= COMMON_WORDS)
        .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("r", "word", "count"))).alias("w"))
    )
    shares = let(F.transform("w.count", lambda c: c / F.col("total")), lambda s: F.concat(s, F.array(1 - _sum(s))))
    return sums.join(common, "key", "left").select("key", "total", "class_shares", F.col("w.word").alias("common"), shares.alias("word_shares"))


def _with_joint_share(rows: list[Row]) -> list[tuple]:
    """The references, the one of all documents with the joint share of every language's common words."""
    own = [r for r in rows if r["common"]]
    rest = sum(r["total"] * r["word_shares"][-1] for r in own) / max(1, sum(r["total"] for r in own))
    return [tuple(r) if r["key"] is not None else (None, r["total"], r["class_shares"], None, [1 - rest, rest] if own else None) for r in rows]


def judge(docs: DataFrame, references: DataFrame) -> DataFrame:
    """Add the measures, both distances, ``base_failed`` and ``kept`` to every document."""
    spark = docs.sparkSession
    rows = references.collect()  # one row per language, bounded by language_references
    known = [r["key"] for r in rows if r["key"] is not None]
    every = sorted({w for r in rows for w in r["common"] or []})
    rest = F.element_at("word_shares", -1)
    without = jensen_shannon(F.array(F.lit(0.0), F.lit(1.0)), F.array(1 - rest, rest))
    limit = F.when(1 - rest >= MIN_COMMON_SHARE, MAX_WORD_DISTANCE * without).alias("word_limit")
    small = spark.createDataFrame(_with_joint_share(rows), references.schema).select(
        F.coalesce("key", F.lit("")).alias("_key"), F.struct("class_shares", "common", "word_shares", limit).alias("_ref"))
    key = F.when(F.col("lang").isin(known), F.col("lang")).otherwise(F.lit(""))
    text = F.coalesce(F.col("text"), F.lit(""))

    def measures(tokens: Column) -> Column:
        return let(F.regexp_replace(text, PLAIN, ""), lambda marks: let(F.length(F.array_join(tokens, "")), lambda chars: of(tokens, marks, chars)))

    def of(tokens: Column, marks: Column, chars: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        ref, n = F.col("_ref"), F.size(tokens)
        judged = (n >= MIN_COMMON_WORDS) & ref["word_limit"].isNotNull() & (F.col("lang").isNull() | F.col("lang").isin(known))
        named = F.col("lang").isNotNull()
        return F.struct(
            n.cast("long").alias("n_words"),
            chars.cast("long").alias("word_chars"),
            F.length(F.regexp_replace(marks, SYMBOLS, "")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_window_words(tokens).cast("long").alias("n_repeat_words"),
            F.when(chars >= MIN_CLASS_CHARS, jensen_shannon(_shares(_class_counts(marks, chars), chars), ref["class_shares"])).alias("class_distance"),
            F.when(judged, _word_distance(tokens, every, ref, named, named & (n >= MIN_WORDS_APART))).alias("word_distance"),
        )

    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "word_distance"]
    out = docs.withColumn("_key", key).join(F.broadcast(small), "_key", "left").withColumn("_m", let(words(text), measures))
    out = out.withColumns({c: F.col("_m")[c] for c in added})
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    far = (F.coalesce("class_distance", F.lit(0.0)) > MAX_CLASS_DISTANCE) | F.coalesce(F.col("word_distance") > F.col("_ref")["word_limit"], F.lit(False))
    return out.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~far).drop("_m", "_ref", "_key")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = documents(spark, root).select("doc_id", "text", "lang")
    return judge(docs, language_references(docs)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance")


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that pass the rules, with their columns unchanged."""
    # Packed, the columns cannot clash with the measures.
    rows = docs.select("text", "lang", F.struct(*docs.columns).alias("_row"))
    return judge(rows, language_references(docs)).where("kept").select("_row.*")
