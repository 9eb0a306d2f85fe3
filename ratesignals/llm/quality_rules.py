"""Quality rules: plain counts, then likeness to trusted text.

Documents that are too short or repeat themselves fail at once.  The others are
judged by how their words resemble trusted documents rather than the raw corpus.
Words and word pairs are hashed into a fixed number of buckets.  Each bucket's
share among trusted documents over its share in the whole corpus gives a log
likelihood ratio, and a document is kept if its mean ratio reaches a fixed
threshold.  All of it runs in Spark's own functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesignals.llm.joins import small_side
from ratesignals.session import materialize

SPACES = r"[\x20\x09-\x0D]+"
#: A power of two: half for single words, half for pairs.
BUCKETS = 1 << 14

#: Documents with a lower mean log likelihood ratio per word or pair go.
THRESHOLD = -0.1


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))


def _grams(words: Column) -> Column:
    """Buckets of all words and, in the upper half, of all pairs of neighbours."""
    half = BUCKETS // 2

    def with_pairs(own: Column) -> Column:
        pairs = F.transform(F.slice(own, F.lit(1), F.greatest(F.size(own) - 1, F.lit(0))),
                            lambda w, i: (w * 31 + F.get(own, i + 1)).bitwiseAND(half - 1).bitwiseOR(half))
        return F.concat(own, pairs)

    return bind(F.transform(words, lambda w: F.xxhash64(w).bitwiseAND(half - 1)), with_pairs)


def repeated_window_words(words: Column) -> Column:
    """Number of words inside windows of three words that occur twice or more."""
    hashes = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
                         lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    # A window's place takes the low 24 bits of its hash, so that sorting plain
    # numbers brings equal windows together; the full hashes then decide.
    def places(own: Column, ordered: Column) -> Column:
        return bind(F.transform(ordered, lambda x: x.bitwiseAND((1 << 24) - 1).cast("int")), lambda at: F.sort_array(F.filter(at, lambda p, i: F.coalesce(
            (F.get(own, p) == F.get(own, F.get(at, i - 1)))
            | (F.get(own, p) == F.get(own, F.get(at, i + 1))), F.lit(False)))))

    def covered(at: Column) -> Column:
        # A window adds its words up to the start of the next one.
        steps = F.zip_with(at, F.slice(at, F.lit(2), F.size(at)), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return bind(hashes, lambda own: F.when(F.size(F.array_distinct(own)) == F.size(own), F.lit(0)).otherwise(
        bind(places(own, F.sort_array(F.transform(own, lambda h, i: F.shiftleft(F.shiftright(h, 24), 24) + i))), covered))).cast("long")


def likelihood_ratios(documents: DataFrame, trusted: DataFrame) -> list[float]:
    """Log ratio of each bucket's share in trusted documents to that in all.

    ``trusted`` holds the ``doc_id`` of trusted documents.  All ratios are zero
    if there are none.
    """
    ids = materialize(trusted.select(F.col("doc_id").alias("_id"), F.lit(1).alias("trusted")).distinct(), "trusted")
    texts = documents.select("doc_id", _words(F.col("text")).alias("words")).join(small_side(ids), F.col("doc_id") == F.col("_id"), "left")
    buckets = texts.select("trusted", F.explode(_grams(F.col("words"))).alias("bucket"))
    # The result has one row per bucket, whatever the size of the corpus.
    counts = {r["bucket"]: (r["own"], r["all"]) for r in buckets.groupBy("bucket").agg(F.count("trusted").alias("own"), F.count("*").alias("all")).collect()}
    own, every = (sum(c[k] for c in counts.values()) + BUCKETS for k in (0, 1))
    if own == BUCKETS:
        return [0.0] * BUCKETS
    return [math.log((counts.get(b, (0, 0))[0] + 1) / own) - math.log((counts.get(b, (0, 0))[1] + 1) / every) for b in range(BUCKETS)]


def apply_quality_rules(documents: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Counts and verdict for every document.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, likeness``.  ``base_failed`` marks texts
    of fewer than 50 words and those with over half their words in repeated
    three-word windows.  ``likeness`` is the mean log likelihood ratio.  A null
    text has no words.  Repeated rows are judged one by one.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    table = F.split(F.lit(",".join(f"{r:.6f}" for r in likelihood_ratios(documents, trusted))), ",").cast("array<double>")
    words = documents.withColumn("words", _words(F.col("text")))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    likeness = bind(_grams(F.col("words")), lambda grams: F.aggregate(
        grams, F.lit(0.0), lambda total, g: total + F.get(table, g.cast("int"))) / F.greatest(F.size(grams), F.lit(1)))
    counted = words.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        bind(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"), likeness.alias("likeness"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                          (~failed & (F.col("likeness") >= threshold)).alias("kept"), "likeness")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rules over all ``documents``; those labelled good and not toxic are trusted."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return apply_quality_rules(spark.read.parquet(f"{folder}/documents.parquet"), labels.where("quality = 1 and coalesce(toxic, 0) != 1"))
