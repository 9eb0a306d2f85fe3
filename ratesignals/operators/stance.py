"""Sentence stance: splitting, relevance, capping, classification and scores.

Splitting, relevance filtering and the per-document cap are array
expressions on each document row, so they run in the JVM in one narrow stage
with no shuffle and no window.  Only the capped, relevant sentences cross to
Python, in Arrow batches, for the pluggable classifier; the scores come back
as two small columns and every later step is an aggregation keyed by
document, then by month.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratesignals.functions import collapse_whitespace, dominant_stance, readable_label, readable_score
from ratesignals.functions.text import WHITESPACE_CLASS
from ratesignals.functions.vocab import RELEVANCE_VOCABULARY, whole_word_pattern
from ratesignals.session import ship_package

# Sentence boundary: a space right after '.', '!' or '?' and right before an
# ASCII capital or digit.  The punctuation stays with the earlier sentence.
SENTENCE_BREAK = r"(?<=[.!?]) (?=[A-Z0-9])"
MIN_SENTENCE_CHARS = 30
MAX_SENTENCE_CHARS = 2000
DEFAULT_CAP = 12
DEFAULT_BATCH = 32
SHORT_TITLE_CHARS = 90

DOCUMENT_ATTRIBUTES = ["date", "month", "title", "author", "url"]


def sentence_array(text: Column) -> Column:
    """Kept sentences of a text, in order: long enough, and cut to the maximum length."""
    pieces = F.split(collapse_whitespace(text), SENTENCE_BREAK)
    trimmed = F.transform(pieces, lambda s: F.trim(s))
    kept = F.filter(trimmed, lambda s: F.length(s) >= MIN_SENTENCE_CHARS)
    return F.transform(kept, lambda s: F.substring(s, 1, MAX_SENTENCE_CHARS))


def numbered(sentences: Column) -> Column:
    """Array of ``(sentence_pos, sentence)`` structs, positions 1-based."""
    return F.transform(sentences, lambda s, i: F.struct((i + 1).cast("int").alias("sentence_pos"),
                                                         s.alias("sentence")))


def relevant_array(sentences: Column, vocabulary: list[str] | None = None) -> Column:
    """Numbered sentences that mention the policy vocabulary as a whole word."""
    pattern = whole_word_pattern(vocabulary or RELEVANCE_VOCABULARY)
    return F.filter(numbered(sentences), lambda s: F.lower(s["sentence"]).rlike(pattern))


def split_sentences(docs: DataFrame) -> DataFrame:
    """One row per kept sentence: ``speech_id``, ``sentence_pos``, ``sentence``."""
    return docs.select("speech_id", F.inline(numbered(sentence_array(F.col("text")))))


def relevant_sentences(docs: DataFrame, vocabulary: list[str] | None = None) -> DataFrame:
    """Kept sentences with a vocabulary hit, numbered among the document's hits."""
    rel = relevant_array(sentence_array(F.col("text")), vocabulary)
    return (docs.select("speech_id", F.posexplode(rel).alias("p", "s"))
            .select("speech_id", F.col("s.sentence_pos").alias("sentence_pos"),
                    (F.col("p") + 1).cast("int").alias("relevant_pos"),
                    F.col("s.sentence").alias("sentence")))


def cap_sentences(docs: DataFrame, cap: int | None = DEFAULT_CAP,
                  vocabulary: list[str] | None = None) -> DataFrame:
    """A document's first ``cap`` relevant sentences with its date, month and labels.

    ``None`` keeps every relevant sentence.  The cap is an array slice on the
    document row, so it costs no shuffle however many documents there are.
    """
    rel = relevant_array(sentence_array(F.col("text")), vocabulary)
    if cap is not None:
        if int(cap) < 0:
            raise ValueError("the sentence cap must be zero or more, or None for no cap")
        rel = F.slice(rel, 1, int(cap))
    return (docs.select("speech_id", "date", F.trunc("date", "month").alias("month"),
                        "title", "author", "url", F.posexplode(rel).alias("p", "s"))
            .select("speech_id", (F.col("p") + 1).cast("int").alias("relevant_pos"),
                    "date", "month", "title", "author", "url",
                    F.col("s.sentence").alias("sentence")))


# --- classification ---------------------------------------------------------

# Raw-output schema of a classifier call: the label and score as returned.
RAW_PREDICTION = T.StructType([T.StructField("raw_label", T.StringType()),
                               T.StructField("raw_score", T.DoubleType())])


def _first_prediction(result: Any) -> tuple[str | None, float | None]:
    """One raw prediction as ``(label, score)``; a list result uses its first element."""
    if isinstance(result, (list, tuple)):
        result = result[0] if result else None
    if result is None:
        return None, None
    if isinstance(result, dict):
        label, score = result.get("label"), result.get("score")
    else:
        label, score = getattr(result, "label", None), getattr(result, "score", None)
    label = None if label is None else str(label)
    try:
        score = None if score is None else float(score)
    except (TypeError, ValueError):
        score = None
    return label, score


def prediction_udf(classifier_factory: Callable[[], Callable[[list[str]], list[Any]]],
                   batch_size: int = DEFAULT_BATCH):
    """An Arrow-batched pandas UDF that classifies a column of sentences.

    ``classifier_factory`` runs once per task on the executor and returns a
    callable from a list of sentences to one prediction each (a mapping with
    ``label`` and ``score``, or a list whose first element is one).  Each
    Arrow batch is fed to it in slices of ``batch_size``.
    """
    size = int(batch_size)
    if size < 1:
        raise ValueError("batch_size must be positive")
    ship_package()

    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = classifier_factory()
        for sentences in batches:
            texts = sentences.fillna("").astype(str).tolist()
            labels: list[str | None] = []
            scores: list[float | None] = []
            for start in range(0, len(texts), size):
                chunk = texts[start:start + size]
                results = list(model(chunk))
                if len(results) != len(chunk):
                    raise ValueError(f"classifier returned {len(results)} predictions "
                                     f"for {len(chunk)} sentences")
                for result in results:
                    label, score = _first_prediction(result)
                    labels.append(label)
                    scores.append(score)
            yield pd.DataFrame({"raw_label": labels, "raw_score": scores})

    return F.pandas_udf(classify, RAW_PREDICTION)


# Words that make the keyword stand-in call a sentence hawkish, then dovish.
STAND_IN_HAWKISH = ["tighter", "tighten", "tightens", "tightened", "tightening", "hike",
                    "hikes", "hiked", "hiking", "restrictive"]
STAND_IN_DOVISH = ["ease", "eases", "eased", "easing", "cut", "slack", "stimulus",
                   "accommodative"]


class KeywordStanceClassifier:
    """A deterministic keyword classifier in the shape of a three-class stance model.

    It labels a sentence ``LABEL_2`` (hawkish, score 0.875) when it holds a
    tightening word, else ``LABEL_1`` (dovish, 0.75) for an easing word, else
    ``LABEL_0`` (neutral, 0.5).  It stands in for a real model offline and
    in tests, and exercises exactly the batching path a real model uses.
    """

    def __init__(self, hawkish: list[str] | None = None, dovish: list[str] | None = None):
        def pattern(words: list[str]) -> re.Pattern:
            alternatives = "|".join(re.escape(w) for w in words)
            return re.compile(rf"(?<!\w)(?:{alternatives})(?!\w)", re.IGNORECASE)
        self._hawkish = pattern(hawkish or STAND_IN_HAWKISH)
        self._dovish = pattern(dovish or STAND_IN_DOVISH)

    def __call__(self, sentences: list[str]) -> list[dict]:
        out = []
        for s in sentences:
            if self._hawkish.search(s):
                out.append({"label": "LABEL_2", "score": 0.875})
            elif self._dovish.search(s):
                out.append({"label": "LABEL_1", "score": 0.75})
            else:
                out.append({"label": "LABEL_0", "score": 0.5})
        return out


def keyword_classifier_factory() -> Callable[[list[str]], list[dict]]:
    return KeywordStanceClassifier()


def raw_predictions(capped: DataFrame, classifier_factory=keyword_classifier_factory,
                    batch_size: int = DEFAULT_BATCH) -> DataFrame:
    """``capped`` with the classifier's raw ``raw_label`` and ``raw_score``."""
    predict = prediction_udf(classifier_factory, batch_size)
    return (capped.withColumn("_p", predict(F.col("sentence")))
            .select(*capped.columns, F.col("_p.raw_label").alias("raw_label"),
                    F.col("_p.raw_score").alias("raw_score")))


def normalize_predictions(raw: DataFrame, label_map: dict[str, str] | None = None) -> DataFrame:
    """Readable ``label`` and ``score`` from raw outputs; blank labels are ``unknown``."""
    return raw.withColumn("label", readable_label(F.col("raw_label"), label_map)).withColumn(
        "score", readable_score(F.col("raw_score")))


def classify_sentences(capped: DataFrame, classifier_factory=keyword_classifier_factory,
                       batch_size: int = DEFAULT_BATCH) -> DataFrame:
    """Every capped sentence with one normalised prediction: ``label`` and ``score``."""
    scored = normalize_predictions(raw_predictions(capped, classifier_factory, batch_size))
    return scored.select(*capped.columns, "label", "score")


# --- aggregation ------------------------------------------------------------

def _count_label(name: str) -> Column:
    return F.count_if(F.col("label") == name).cast("long")


def stance_counts(classified: DataFrame) -> DataFrame:
    """Per document: hawkish, dovish, neutral and other-label sentence counts."""
    return classified.groupBy("speech_id").agg(
        _count_label("hawkish").alias("hawkish_sentences"),
        _count_label("dovish").alias("dovish_sentences"),
        _count_label("neutral").alias("neutral_sentences"),
        F.count_if(~F.col("label").isin("hawkish", "dovish", "neutral")).cast("long")
        .alias("other_sentences"))


def with_dominant_stance(counts: DataFrame) -> DataFrame:
    return counts.withColumn("dominant_stance", dominant_stance(
        F.col("hawkish_sentences"), F.col("dovish_sentences"), F.col("neutral_sentences")))


def _share(part: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col("sentence_count")),
                      F.lit(0.0))


def document_stance(classified: DataFrame) -> DataFrame:
    """Per classified document: counts, shares, net score, dominant stance, confidence.

    One aggregation keyed by document computes the counts and the mean
    score together, so no join is needed; document attributes ride along
    as ``any_value`` since they are the same on every sentence of a document.
    """
    agg = classified.groupBy("speech_id").agg(
        *[F.any_value(c).alias(c) for c in DOCUMENT_ATTRIBUTES],
        _count_label("hawkish").alias("hawkish_sentences"),
        _count_label("dovish").alias("dovish_sentences"),
        _count_label("neutral").alias("neutral_sentences"),
        F.avg("score").alias("average_confidence"))
    counted = agg.withColumn("sentence_count", (F.col("hawkish_sentences")
                                                + F.col("dovish_sentences")
                                                + F.col("neutral_sentences")).cast("long"))
    net = F.coalesce(F.try_divide((F.col("hawkish_sentences") - F.col("dovish_sentences"))
                                  .cast("double"), F.col("sentence_count")), F.lit(0.0))
    return with_dominant_stance(counted).select(
        "speech_id", *DOCUMENT_ATTRIBUTES, "sentence_count",
        "hawkish_sentences", "dovish_sentences", "neutral_sentences",
        _share("hawkish_sentences").alias("hawkish_share"),
        _share("dovish_sentences").alias("dovish_share"),
        _share("neutral_sentences").alias("neutral_share"),
        net.alias("net_hawkish_score"),
        "dominant_stance", "average_confidence")


def monthly_stance(documents: DataFrame) -> DataFrame:
    """Per month: documents, sentences and plain means of the document measures.

    ``documents`` has one row per document, so a row count is the distinct
    document count and needs no extra distinct stage.
    """
    means = ["hawkish_share", "dovish_share", "neutral_share", "net_hawkish_score",
             "average_confidence"]
    return documents.groupBy("month").agg(
        F.count(F.lit(1)).alias("speech_count"),
        F.coalesce(F.sum("sentence_count"), F.lit(0)).cast("long").alias("sentence_count"),
        *[F.avg(c).alias(c) for c in means])


def short_title(title: Column, limit: int = SHORT_TITLE_CHARS) -> Column:
    """``title`` when at most ``limit`` characters, else its first ``limit - 3``,
    right-trimmed of white space, followed by ``...``."""
    head = F.regexp_replace(F.substring(title, 1, limit - 3), f"{WHITESPACE_CLASS}+$", "")
    return F.when(F.length(title) <= limit, title).otherwise(F.concat(head, F.lit("...")))


def recent_document_scores(documents: DataFrame, k: int = 12) -> DataFrame:
    """The ``k`` newest scored documents; equal dates by smaller ``speech_id``.

    Planned as a top-k (each partition keeps its best ``k``), never a full sort.
    """
    return (documents.orderBy(F.desc("date"), F.asc("speech_id")).limit(k)
            .select("speech_id", "date", short_title(F.col("title")).alias("short_title"),
                    "author", "dominant_stance", "net_hawkish_score", "average_confidence"))
