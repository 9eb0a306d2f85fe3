"""Speech documents: normalisation, lookback, term counts and their summaries.

Every step here is a projection over whole document rows or an aggregation
keyed by month.  Term counting runs in the JVM as regular-expression counts
on the full text, so no document text crosses to Python and no shuffle ever
carries text: the only shuffles group small per-document counts by month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratesignals.functions import document_timestamp, is_blank
from ratesignals.functions.vocab import TERM_FAMILIES, count_hits, family_patterns

OPTIONAL_TEXT = ["title", "description", "author", "url"]
DEFAULT_TODAY = "2026-12-01"
DEFAULT_YEARS = 2

# Column names accepted for the date and the text of a document, first present wins.
DATE_SYNONYMS = ["date", "publication_date", "published"]
TEXT_SYNONYMS = ["text", "speech", "content"]


class MissingDocumentColumnError(ValueError):
    """A document batch has no date or no text column under any accepted name."""


def find_column(columns: list[str], names: list[str]) -> str | None:
    """The first of ``names`` present in ``columns``, ignoring case and outer spaces."""
    by_key = {}
    for c in columns:
        by_key.setdefault(c.strip().lower(), c)
    for name in names:
        if name in by_key:
            return by_key[name]
    return None


def normalize_documents(raw: DataFrame, id_column: str = "speech_id",
                        keep: list[str] | None = None) -> DataFrame:
    """Dated, non-blank documents with a fixed schema.

    The date and text columns are found by synonym.  Rows whose date does not
    parse, or whose text is null or white space only, are dropped; absent
    optional text columns become empty strings.  ``keep`` names extra input
    columns carried through unchanged (for example ``archive_year``).
    """
    date_col = find_column(raw.columns, DATE_SYNONYMS)
    text_col = find_column(raw.columns, TEXT_SYNONYMS)
    if date_col is None or text_col is None:
        missing = [kind for kind, c in (("date", date_col), ("text", text_col)) if c is None]
        raise MissingDocumentColumnError("document batch lacks: " + ", ".join(missing))
    optional = []
    for name in OPTIONAL_TEXT:
        found = find_column(raw.columns, [name])
        value = F.col(found) if found else F.lit(None).cast("string")
        optional.append(F.coalesce(value, F.lit("")).alias(name))
    staged = raw.select(
        F.col(id_column).alias("speech_id"),
        document_timestamp(F.col(date_col)).alias("date"),
        F.col(text_col).alias("text"),
        *optional,
        *[F.col(c) for c in (keep or [])])
    return staged.where(F.col("date").isNotNull() & ~is_blank("text"))


def lookback_window(today: str | dt.date = DEFAULT_TODAY,
                    years: int = DEFAULT_YEARS) -> tuple[Column, Column]:
    """Midnight ``years`` calendar years before ``today`` and midnight of ``today``.

    29 February maps to 28 February in a year without it.
    """
    day = F.lit(str(today)).cast("date")
    start = F.add_months(day, -12 * int(years)).cast("timestamp_ntz")
    return start, day.cast("timestamp_ntz")


def lookback_filter(docs: DataFrame, today: str | dt.date = DEFAULT_TODAY,
                    years: int = DEFAULT_YEARS) -> DataFrame:
    """Documents dated from the window's start to today's midnight, both inclusive."""
    start, end = lookback_window(today, years)
    return docs.where(F.col("date").between(start, end))


def lookback_years(today: str | dt.date = DEFAULT_TODAY,
                   years: int = DEFAULT_YEARS) -> list[int]:
    """Archive years a lookback touches: ``year(today) - years`` to ``year(today)``."""
    year = dt.date.fromisoformat(str(today)).year
    return list(range(year - int(years), year + 1))


def union_batches(batches: list[DataFrame]) -> DataFrame:
    """Stack batches by column name, keeping duplicates; absent columns are null."""
    if not batches:
        raise ValueError("no document batches to stack")
    out = batches[0]
    for batch in batches[1:]:
        out = out.unionByName(batch, allowMissingColumns=True)
    return out


def term_count_columns(text: Column, families: dict[str, list[str]] | None = None) -> list[Column]:
    """Per family, non-overlapping whole-word hits in the lower-cased text."""
    patterns = family_patterns(families)
    return [count_hits(text, pattern).alias(name) for name, pattern in patterns.items()]


def document_term_counts(docs: DataFrame, families: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per document with the hits of each term family and their sum."""
    families = families or TERM_FAMILIES
    counted = docs.select("speech_id", *term_count_columns(F.col("text"), families))
    total = sum((F.col(name) for name in families), F.lit(0).cast("long"))
    return counted.withColumn("total_term_hits", total.cast("long"))


def monthly_term_frequencies(docs: DataFrame,
                             families: dict[str, list[str]] | None = None) -> DataFrame:
    """Per calendar month with documents: document count and summed hits per family.

    Counting happens in the same narrow stage as the scan; the shuffle to
    months carries only a handful of integers per document, and the partial
    aggregate folds them per partition first.
    """
    families = families or TERM_FAMILIES
    counted = docs.select(F.trunc("date", "month").alias("month"),
                          *term_count_columns(F.col("text"), families))
    sums = [F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in families]
    monthly = counted.groupBy("month").agg(F.count(F.lit(1)).alias("speech_count"), *sums)
    total = sum((F.col(name) for name in families), F.lit(0).cast("long"))
    return monthly.withColumn("total_term_hits", total.cast("long"))


def term_summary(monthly: DataFrame, families: dict[str, list[str]] | None = None) -> DataFrame:
    """Per family: total mentions and mentions per document, rounded half up to 0.01.

    The rounding is done in integer arithmetic, so it is exact; an empty
    corpus gives zeros.
    """
    names = list(families or TERM_FAMILIES)
    totals = monthly.agg(F.coalesce(F.sum("speech_count"), F.lit(0)).cast("long").alias("_docs"),
                         *[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in names])
    long_form = totals.select(
        "_docs",
        F.inline(F.array(*[F.struct(F.lit(i).alias("_order"), F.lit(n).alias("term"),
                                    F.col(n).alias("mentions"))
                           for i, n in enumerate(names)])))
    docs, mentions = F.col("_docs"), F.col("mentions")
    hundredths = F.expr("(mentions * 200 + _docs) div nullif(_docs * 2, 0)")
    per_speech = F.when(docs > 0, hundredths / 100.0).otherwise(F.lit(0.0))
    return long_form.orderBy("_order").select(
        "term", mentions.cast("long").alias("mentions"),
        per_speech.cast("double").alias("mentions_per_speech"))


def corpus_month_range(docs: DataFrame) -> DataFrame:
    """First and last month of the corpus as ``YYYY-MM`` and the number of documents."""
    return docs.agg(
        F.date_format(F.min("date"), "yyyy-MM").alias("first_month"),
        F.date_format(F.max("date"), "yyyy-MM").alias("last_month"),
        F.count(F.lit(1)).alias("documents"))


def month_range(monthly: DataFrame) -> DataFrame:
    """``corpus_month_range`` from the corpus' monthly document counts."""
    return monthly.agg(
        F.date_format(F.min("month"), "yyyy-MM").alias("first_month"),
        F.date_format(F.max("month"), "yyyy-MM").alias("last_month"),
        F.coalesce(F.sum("speech_count"), F.lit(0)).cast("long").alias("documents"))


def first_month(monthly: DataFrame) -> Column:
    """The first ``month``, as a scalar subquery; pass a small written table."""
    return monthly.select(F.min("month")).scalar()


def line_up_with_moves(monthly: DataFrame, moves: DataFrame, columns: list[str]) -> DataFrame:
    """Full outer match of monthly text measures with area moves on month.

    One row per moves row, with the month's measures (null without
    documents), plus one row per text month that no moves row has.
    """
    text_side = monthly.select("month", *columns)
    return (moves.join(text_side, "month", "full_outer")
            .select("month", "ref_area_code", "policy_move_bps", *columns))
