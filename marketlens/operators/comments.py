"""What unhappy buyers write about."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expr import ratio_percent


@cache
def _plain_letters() -> tuple[str, str]:
    """Letters that carry diacritics, and the same letters without, by Unicode's own decompositions."""
    pairs = []
    for code in range(128, min(sys.maxunicode, 0xFFFF)):
        base, *marks = unicodedata.normalize("NFD", chr(code))
        if marks and base.isalpha() and all(unicodedata.category(m).startswith("M") for m in marks):
            pairs.append((chr(code), base))
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


def plain_words(text: Column) -> Column:
    """The runs of letters in a text, in lower case and without diacritics, whether these are part of a letter or follow it."""
    plain = F.translate(F.lower(F.coalesce(text, F.lit(""))), *_plain_letters())
    return F.array_remove(F.split(F.regexp_replace(plain, r"\p{M}+", ""), r"\P{L}+"), "")


def _terms(words: Column) -> Column:
    """The words and all pairs of successive words."""
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(words, F.array_compact(pairs))


def complaint_terms(reviews: DataFrame) -> DataFrame:
    """How often each word or pair of words occurs in reviews with 1 or 2 points and in those with 4 or 5.

    A positive ``log_odds`` marks a complaint. A review counts once for a term, however often it repeats it.
    """
    texts = reviews.select("review_id", "order_id", "review_score", "review_comment_title", "review_comment_message").dropDuplicates(["review_id", "order_id"])
    judged = texts.where("review_score in (1, 2, 4, 5)").select(
        (F.col("review_score") <= 2).alias("low"), plain_words(F.col("review_comment_title")).alias("title"), plain_words(F.col("review_comment_message")).alias("message"))
    held = judged.select("low", F.array_distinct(F.concat(_terms(F.col("title")), _terms(F.col("message")))).alias("terms"))
    worded = F.size("title") + F.size("message") > 0
    totals = judged.agg(F.count_if(F.col("low") & worded).alias("all_low"), F.count_if(~F.col("low") & worded).alias("all_high"))
    # Reviews without terms are dropped after the explode: a filter on the terms before it would make Spark take the texts apart several times.
    found = held.select("low", F.explode_outer("terms").alias("term")).where("term is not null")
    counts = found.groupBy("term").agg(F.count_if("low").alias("low_reviews"), F.count_if(~F.col("low")).alias("high_reviews"))
    odds = lambda part, whole: F.log((F.col(part) + 0.5) / (F.col(whole) - F.col(part) + 0.5))
    return counts.crossJoin(F.broadcast(totals)).select(
        "term", "low_reviews", "high_reviews", ratio_percent("low_reviews", "all_low").alias("low_percent"), ratio_percent("high_reviews", "all_high").alias("high_percent"),
        (odds("low_reviews", "all_low") - odds("high_reviews", "all_high")).alias("log_odds"))


# ------------------------------------------------ reference SQL (DuckDB dialect)

COMPLAINT_TERMS_SQL = r"""
WITH r AS (SELECT DISTINCT review_id, order_id, review_score <= 2 AS low,
                  regexp_extract_all(strip_accents(lower(coalesce(review_comment_title, ''))), '\p{L}+') AS a,
                  regexp_extract_all(strip_accents(lower(coalesce(review_comment_message, ''))), '\p{L}+') AS b
           FROM shop_reviews WHERE review_score IN (1, 2, 4, 5)),
t AS (SELECT low, list_distinct(a || b || list_transform(range(1, len(a)), lambda i: a[i] || ' ' || a[i + 1])
                                       || list_transform(range(1, len(b)), lambda i: b[i] || ' ' || b[i + 1])) AS terms FROM r WHERE len(a || b) > 0),
n AS (SELECT count(*) FILTER (low) AS l, count(*) FILTER (NOT low) AS h FROM t),
c AS (SELECT term, count(*) FILTER (low) AS a, count(*) FILTER (NOT low) AS b FROM (SELECT low, unnest(terms) AS term FROM t) GROUP BY 1)
SELECT term, a AS low_reviews, b AS high_reviews, 100::DOUBLE * a / nullif(l, 0) AS low_percent, 100::DOUBLE * b / nullif(h, 0) AS high_percent,
       ln((a + 0.5::DOUBLE) / (l - a + 0.5::DOUBLE)) - ln((b + 0.5::DOUBLE) / (h - b + 0.5::DOUBLE)) AS log_odds FROM c, n
"""
