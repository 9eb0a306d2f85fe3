"""Text-signal jobs over a folder of landed tables: terms, stance and their moves.

Each function takes a session and the folder holding ``speeches`` (and, where
moves are lined up, ``rate_records``) and returns a lazy DataFrame.  The
whole jobs, :func:`text_signal_job` and :func:`stance_job`, also write their
side outputs under a folder the caller names.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesignals.operators import archives as ar
from ratesignals.operators import documents as dc
from ratesignals.operators import series as sr
from ratesignals.operators import stance as stn
from ratesignals.operators.speakers import speaker_stance as by_speaker
from ratesignals.plans.observations import series_frequencies, series_rows
from ratesignals.session import fresh_dir, materialize
from ratesignals.sources import sinks
from ratesignals.sources.tables import read_table

TODAY = dc.DEFAULT_TODAY
YEARS = dc.DEFAULT_YEARS
TERM_COLUMNS = ["speech_count", "inflation", "rate", "tightening", "total_term_hits"]
STANCE_COLUMNS = ["speech_count", "net_hawkish_score", "average_confidence"]


def speeches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "speeches")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return dc.normalize_documents(speeches(spark, folder))


def recent_documents(spark: SparkSession, folder: str, today: str = TODAY,
                     years: int = YEARS) -> DataFrame:
    return dc.lookback_filter(documents(spark, folder), today, years)


def normalize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Dated, non-blank documents with the fixed document schema."""
    return documents(spark, folder)


def lookback_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the two calendar years up to today's midnight."""
    return recent_documents(spark, folder)


def document_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hits of each policy term family in every document."""
    return dc.document_term_counts(documents(spark, folder))


def monthly_term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of the recent corpus: documents and hits per term family."""
    return dc.monthly_term_frequencies(recent_documents(spark, folder))


def term_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Total mentions and mentions per document of each term family."""
    return dc.term_summary(monthly_term_frequencies(spark, folder))


def corpus_month_range(spark: SparkSession, folder: str) -> DataFrame:
    """First and last month of the recent corpus."""
    return dc.corpus_month_range(recent_documents(spark, folder))


def area_moves_from(spark: SparkSession, folder: str, monthly: DataFrame) -> DataFrame:
    """Monthly moves of every area from the first month of ``monthly`` on."""
    return sr.moves_from(series_rows(spark, folder), dc.first_month(monthly), freqs=series_frequencies(spark, folder))


def terms_vs_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly term counts of recent speeches beside every area's monthly moves.

    The monthly counts are written first, so the texts are read once.
    """
    monthly = materialize(monthly_term_frequencies(spark, folder), "monthly-terms")
    return dc.line_up_with_moves(monthly, area_moves_from(spark, folder, monthly), TERM_COLUMNS)


# --- stance -----------------------------------------------------------------

def split_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Sentences of every document, short ones dropped and long ones cut."""
    return stn.split_sentences(documents(spark, folder))


def relevant_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Sentences that mention monetary-policy vocabulary."""
    return stn.relevant_sentences(documents(spark, folder))


def cap_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's first twelve relevant sentences with its attributes."""
    return stn.cap_sentences(documents(spark, folder))


def classify_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Capped sentences with a stance label and score from the keyword classifier."""
    return stn.classify_sentences(stn.cap_sentences(documents(spark, folder)))


def normalize_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw classifier outputs beside their readable label and score."""
    raw = stn.raw_predictions(stn.cap_sentences(documents(spark, folder)))
    return stn.normalize_predictions(raw).select("speech_id", "relevant_pos", "raw_label",
                                                 "label", "score")


def stance_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hawkish, dovish, neutral and other sentences per document."""
    return stn.stance_counts(classify_sentences(spark, folder))


def dominant_stance(spark: SparkSession, folder: str) -> DataFrame:
    """The dominant stance of each classified document."""
    return stn.with_dominant_stance(stance_counts(spark, folder)).select(
        "speech_id", "dominant_stance")


def document_stance(spark: SparkSession, folder: str) -> DataFrame:
    """Per classified document: counts, shares, net score, dominant stance, confidence."""
    return stn.document_stance(classify_sentences(spark, folder))


def monthly_stance(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: documents, sentences and mean document measures."""
    return stn.monthly_stance(document_stance(spark, folder))


def recent_document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve newest scored documents with shortened titles."""
    return stn.recent_document_scores(document_stance(spark, folder))


# --- archives ---------------------------------------------------------------

def select_archive_member(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV member to read from each landed archive, or why it is rejected."""
    return ar.select_archive_member(read_table(spark, folder, "archive_members"))


def scan_yearly_archives(spark: SparkSession, folder: str, today: str = TODAY,
                         years: int = YEARS) -> DataFrame:
    """Speech rows of the archive years the lookback touches, nothing else read."""
    return ar.rows_of_years(speeches(spark, folder), dc.lookback_years(today, years))


def archive_year_status(spark: SparkSession, folder: str, today: str = TODAY,
                        years: int = YEARS) -> DataFrame:
    """One status row per archive year in the lookback."""
    wanted = dc.lookback_years(today, years)
    return ar.year_status(spark, scan_yearly_archives(spark, folder, today, years),
                          select_archive_member(spark, folder), wanted)


# --- whole jobs -------------------------------------------------------------

@dataclass
class TextSignalResult:
    lined_up: DataFrame
    monthly_terms: DataFrame
    summary: DataFrame
    month_range: DataFrame
    year_status: DataFrame
    paths: dict[str, str] = field(default_factory=dict)


def text_signal_job(spark: SparkSession, folder: str, out_dir: str, today: str = TODAY,
                    years: int = YEARS, series: DataFrame | None = None) -> TextSignalResult:
    """Yearly speech archives to monthly term counts lined up with area moves.

    Reads only the archive years the lookback touches, in one scan, applies
    the lookback, counts terms per month and lines them up with moves from
    the first document month.  The monthly
    counts, the term summary, the month range and the per-year status are
    written under ``out_dir``; with no surviving document every output is
    empty but keeps its columns.  ``series`` may pass valid dated
    observations another job already prepared, so they are not derived again.
    """
    wanted = dc.lookback_years(today, years)
    raw = scan_yearly_archives(spark, folder, today, years)
    recent = dc.lookback_filter(dc.normalize_documents(raw), today, years)
    base = out_dir.rstrip("/")
    paths = {name: f"{base}/{name}" for name in
             ("monthly_terms", "term_summary", "month_range", "year_status", "lined_up")}
    sinks.write_parquet(dc.monthly_term_frequencies(recent), paths["monthly_terms"])
    monthly = spark.read.parquet(paths["monthly_terms"])
    sinks.write_parquet(dc.term_summary(monthly), paths["term_summary"])
    sinks.write_parquet(dc.month_range(monthly), paths["month_range"])
    status = ar.year_status(spark, raw, select_archive_member(spark, folder), wanted)
    sinks.write_parquet(status, paths["year_status"])
    moves = (area_moves_from(spark, folder, monthly) if series is None
             else sr.moves_from(series, dc.first_month(monthly)))
    sinks.write_parquet(dc.line_up_with_moves(monthly, moves, TERM_COLUMNS), paths["lined_up"])
    return TextSignalResult(
        lined_up=spark.read.parquet(paths["lined_up"]),
        monthly_terms=spark.read.parquet(paths["monthly_terms"]),
        summary=spark.read.parquet(paths["term_summary"]),
        month_range=spark.read.parquet(paths["month_range"]),
        year_status=spark.read.parquet(paths["year_status"]),
        paths=paths)


def speech_terms_vs_moves(spark: SparkSession, folder: str) -> DataFrame:
    """The whole text-signal job; returns the lined-up monthly table."""
    return text_signal_job(spark, folder, fresh_dir(spark, "text-signals")).lined_up


@dataclass
class StanceResult:
    documents: DataFrame
    sentences: DataFrame
    monthly: DataFrame
    newest: DataFrame
    paths: dict[str, str] = field(default_factory=dict)


def stance_job(spark: SparkSession, docs: DataFrame, out_dir: str,
               classifier_factory=stn.keyword_classifier_factory,
               cap: int | None = stn.DEFAULT_CAP, batch_size: int = stn.DEFAULT_BATCH,
               newest: int = 12) -> StanceResult:
    """Documents to classified sentences, document and monthly stance, newest scores.

    Relevance and the cap are applied before the classifier, so no other
    sentence is ever classified.  The classified sentences are written once
    and every aggregate reads them back, so the model runs exactly once per
    sentence even when several outputs are produced.
    """
    base = out_dir.rstrip("/")
    paths = {name: f"{base}/{name}" for name in
             ("sentences", "documents", "monthly", "newest")}
    classified = stn.classify_sentences(stn.cap_sentences(docs, cap), classifier_factory,
                                        batch_size)
    sinks.write_parquet(classified, paths["sentences"])
    sentences = spark.read.parquet(paths["sentences"])
    sinks.write_parquet(stn.document_stance(sentences), paths["documents"])
    doc_stance = spark.read.parquet(paths["documents"])
    sinks.write_parquet(stn.monthly_stance(doc_stance), paths["monthly"])
    sinks.write_parquet(stn.recent_document_scores(doc_stance, newest), paths["newest"])
    return StanceResult(documents=doc_stance, sentences=sentences,
                        monthly=spark.read.parquet(paths["monthly"]),
                        newest=spark.read.parquet(paths["newest"]), paths=paths)


def speech_stance(spark: SparkSession, folder: str) -> DataFrame:
    """The whole stance job over the recent corpus; returns document stance."""
    return stance_job(spark, recent_documents(spark, folder),
                      fresh_dir(spark, "stance")).documents


def stance_classified_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """The sentences of recent speeches that the stance job classified, as it wrote them."""
    return stance_job(spark, recent_documents(spark, folder), fresh_dir(spark, "stance")).sentences


def speaker_stance(spark: SparkSession, folder: str) -> DataFrame:
    """Stance of every speaker per year, measured against all speeches of the same months."""
    scored = document_stance(spark, folder).select("speech_id", "date", "month", "author", "net_hawkish_score")
    return by_speaker(materialize(scored, "speech-scores"))


def stance_vs_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly stance of recent speeches beside every area's monthly moves."""
    recent = recent_documents(spark, folder)
    result = stance_job(spark, recent, fresh_dir(spark, "stance"))
    # Documents without a classified sentence count for the first month too.
    months = materialize(recent.select(F.trunc("date", "month").alias("month")).distinct(), "document-months")
    return dc.line_up_with_moves(result.monthly, area_moves_from(spark, folder, months), STANCE_COLUMNS)
