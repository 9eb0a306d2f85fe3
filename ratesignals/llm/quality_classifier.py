"""Document quality by co-training on two views.

One classifier sees a document's words, the other only facts about it: language,
source, size and layout.  Both are naive Bayes models over sets of features.
They start from the labelled documents.  In each round, either view labels the
unlabelled documents that it is sure of, and the other view learns from them
too.  The calibrated evidence of both views is then combined into one
probability of good quality.  Insults leave no trace in the facts, so a further
model over the words alone, without exchange, tells how likely a document is
toxic.  Every document gets both scores; their product decides.

The labelled documents are a sample of bounded size (``labelled_rows``), chosen by a
hash of their ids.  Unlabelled ones take part without a bound: each round is one pass
over the corpus that counts, per feature, the documents that a view is sure of.  Only
these counts reach the driver, one row per feature.  Taken together, unlabelled
documents weigh no more than the labelled ones, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesignals.llm.joins import without
from ratesignals.llm.words import hashed_blocks
from ratesignals.session import ship_package

#: Number of hashed features per view.
WORD_BUCKETS, FACT_BUCKETS = BUCKETS = 1 << 18, 1 << 12

#: A feature counts if its likelihood ratio lies so many standard deviations out.
SIGNIFICANT = 4.5

SCORES = ["by_words", "by_facts", "good_quality", "toxicity", "probability"]

_MARK, _CAPITAL = np.zeros(256, dtype=np.int64), np.zeros(256, dtype=np.int64)
_MARK[[*range(33, 65), *range(91, 97), *range(123, 127)]] = 1
_CAPITAL[65:91] = 1


def _features(batch: pa.RecordBatch) -> Iterator[tuple[int, int, tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]]:
    """Per block: first and end row, then ``(row, feature)`` pairs of each view."""
    ids, texts, facts = batch.columns[:3]
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    facts = facts.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
    for row, end, words, firsts in hashed_blocks(texts):
        n = end - row
        owner = np.repeat(np.arange(n), np.diff(firsts))
        pairs = np.sort((owner << 18) | (words & np.uint64(WORD_BUCKETS - 1)).astype(np.int64))
        pairs = pairs[np.concatenate([[True], pairs[1:] != pairs[:-1]])] if len(pairs) else pairs
        owner, word = pairs >> 18, pairs & (WORD_BUCKETS - 1)

        part = texts.slice(row, n)
        bounds = np.frombuffer(part.buffers()[1], dtype=np.int64)[part.offset:part.offset + n + 1]
        data = np.frombuffer(part.buffers()[2] or b"", dtype=np.uint8)[bounds[0]:bounds[-1]]
        total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[bounds - bounds[0]])
        size, counts = np.maximum(np.diff(bounds), 1), np.maximum(np.diff(firsts), 1)
        layout = np.stack([
            np.log2(size), 20 * total(_MARK[data]) / size, 20 * total(_CAPITAL[data]) / size,
            10 * np.bincount(owner, minlength=n) / counts, size / counts, np.log2(1 + size / (1 + total(data == 10)))], axis=1)
        layout = np.minimum(layout, 63).astype(np.int64) + 64 * np.arange(layout.shape[1])
        known = 512 + facts[row:end] % (FACT_BUCKETS - 512)
        fact = np.concatenate([layout, known], axis=1)
        yield row, end, (owner, word), (np.repeat(np.arange(n), fact.shape[1]), fact.ravel())


@dataclass
class View:
    """A naive Bayes model over one view's features, with its calibration."""

    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    @classmethod
    def fit(cls, seen: np.ndarray) -> View:
        """``seen`` counts the good documents with each feature, then the others; the last column counts all documents."""
        seen, sizes = seen[:, :-1], seen[:, -1] + 1.0
        weights = np.log((seen[0] + 0.5) / sizes[0]) - np.log((seen[1] + 0.5) / sizes[1])
        ratio = 0.0
        for count, size in zip(seen, sizes):
            expected = (seen[0] + seen[1]) * size / sum(sizes)
            ratio = ratio + 2 * count * np.log(np.maximum(count, 1e-9) / np.maximum(expected, 1e-9))
        weights[ratio < SIGNIFICANT**2] = 0
        return cls(weights)

    def calibrate(self, rows: np.ndarray, features: np.ndarray, good: np.ndarray, held: np.ndarray) -> View:
        """Fits slope and shift on the rows marked ``held``."""
        slope, self.shift = logistic(self.evidence(rows, features, len(good))[held, None] / 10, good[held])
        self.slope = slope / 10
        return self

    def evidence(self, rows: np.ndarray, features: np.ndarray, n: int) -> np.ndarray:
        """Calibrated log odds that each of ``n`` rows is good."""
        return self.slope * np.bincount(rows, self.weights[features], minlength=n) + self.shift


def logistic(columns: np.ndarray, good: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression with an intercept, by Newton's method."""
    x = np.column_stack([columns, np.ones(len(good))])
    w = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], 1e-2)
    for _ in range(steps):
        p = probability(x @ w)
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (p - good) + penalty * w)
    return w


def probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def counted(features: tuple[np.ndarray, np.ndarray], buckets: int, good: np.ndarray, use: np.ndarray) -> np.ndarray:
    """What ``View.fit`` takes, for the documents marked ``use``."""
    rows, values = features
    return np.stack([np.append(np.bincount(values[side[rows]], minlength=buckets), side.sum()) for side in (good & use, ~good & use)])


@dataclass
class CoTrained:
    """The two quality views, how their evidence is combined, and the toxicity model."""

    views: list[View]
    combination: np.ndarray
    clean: View | None

    def score(self, features: list[tuple[np.ndarray, np.ndarray]], n: int) -> list[np.ndarray]:
        """Good quality by words, by facts and by both; toxicity; good and not toxic."""
        evidence = [view.evidence(*seen, n) for view, seen in zip(self.views, features)]
        by_words, by_facts, both = (probability(e) for e in (*evidence, np.column_stack(evidence) @ self.combination[:2] + self.combination[2]))
        clean = probability(self.clean.evidence(*features[0], n)) if self.clean else np.ones(n)
        return [by_words, by_facts, both, 1 - clean, both * clean]


def _viewed(documents: DataFrame) -> DataFrame:
    fact = lambda name: F.xxhash64(F.lit(name), F.col(name).cast("string")) if name in documents.columns else F.xxhash64(F.lit(name))
    return documents.select(F.col("doc_id").cast("long"), "text", F.array(fact("lang"), fact("source")).alias("facts"))


def _sure_documents(documents: DataFrame, views: list[View], labelled: np.ndarray, sure: float) -> list[np.ndarray]:
    """Counts for each view of the unlabelled documents that the other view is sure of."""
    firsts = np.cumsum([0, *[b + 1 for b in BUCKETS]])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((2, b + 1), dtype=np.int64) for b in BUCKETS]
        for batch in batches:
            fresh = ~np.isin(batch.column(0).fill_null(-1).to_numpy(), labelled) | np.asarray(batch.column(0).is_null())
            for row, end, *features in _features(batch):
                for teacher, pupil in ((0, 1), (1, 0)):
                    p = probability(views[teacher].evidence(*features[teacher], end - row))
                    totals[pupil] += counted(features[pupil], BUCKETS[pupil], p > 0.5, fresh[row:end] & (np.maximum(p, 1 - p) >= sure))
        both = np.concatenate(totals, axis=1)
        found = np.flatnonzero(both.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, both[:, found])], names=["feature", "good", "other"])

    sums = _viewed(documents).mapInArrow(count, "feature long, good long, other long").groupBy("feature").agg(F.sum("good"), F.sum("other")).toArrow()
    both = np.zeros((2, firsts[-1]))
    both[:, sums.column(0).to_numpy()] = [sums.column(c).to_numpy() for c in (1, 2)]
    return [both[:, a:b] for a, b in zip(firsts, firsts[1:])]


def train(documents: DataFrame, labels: DataFrame, labelled_rows: int = 20_000, rounds: int = 3, sure: float = 0.98) -> CoTrained | None:
    """Fits the model; None unless ten labelled documents have quality 1 and ten have not.

    Every fifth labelled document calibrates the models and isn't learned from.
    """
    spark = documents.sparkSession
    labels = labels.where("doc_id is not null and quality is not null").select(
        F.col("doc_id").cast("long").alias("_id"),
        (F.col("quality") == 1).alias("good"), (F.coalesce("toxic", F.lit(0)) == 1).alias("toxic"))
    # The sample has a fixed largest size, so it can go to the driver and to all tasks.
    chosen = spark.createDataFrame(labels.orderBy(F.xxhash64("_id"), "good", "toxic").limit(labelled_rows).toArrow())
    rows = _viewed(documents).join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("doc_id", "text", "facts", "good", "toxic")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, *views in _features(batch):
                lists = [pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(end - row + 1)).astype(np.int32)),
                                                  pa.array(values.astype(np.int32))) for owner, values in views]
                known = [batch.column(c).slice(row, end - row) for c in (0, 3, 4)]
                yield pa.RecordBatch.from_arrays([*known, *lists], names=["doc_id", "good", "toxic", "words", "facts"])

    table = rows.mapInArrow(gather, "doc_id long, good boolean, toxic boolean, words array<int>, facts array<int>").toArrow().sort_by("doc_id").combine_chunks()
    good, toxic = (table[c].to_numpy().astype(bool) for c in ("good", "toxic"))
    if min(good.sum(), (~good).sum()) < 10:
        return None
    features = []
    for name in ("words", "facts"):
        column = table[name].combine_chunks()
        column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
        features.append((np.repeat(np.arange(len(good), dtype=np.int32), column.value_lengths().to_numpy()), column.flatten().to_numpy()))

    held = np.arange(len(good)) % 5 == 4
    clean = None
    if min((toxic & held).sum(), (~toxic & held).sum()) > 0:
        clean = View.fit(counted(features[0], WORD_BUCKETS, ~toxic, ~held)).calibrate(*features[0], ~toxic, held)
    own = [counted(seen, buckets, good, ~held) for seen, buckets in zip(features, BUCKETS)]
    views = [View.fit(seen) for seen in own]
    for turn in range(rounds + 1):
        views = [view.calibrate(*seen, good, held) for view, seen in zip(views, features)]
        if turn < rounds:
            others = _sure_documents(documents, views, np.unique(table["doc_id"].to_numpy()), sure)
            views = [View.fit(mine + more * min(1, mine[:, -1].sum() / max(more[:, -1].sum(), 1))) for mine, more in zip(own, others)]
    evidence = np.column_stack([view.evidence(*seen, len(good)) for view, seen in zip(views, features)])
    return CoTrained(views, logistic(evidence[held] / 10, good[held]) / [10, 10, 1], clean)


def score_quality(documents: DataFrame, labels: DataFrame, threshold: float = 0.5, **training: float) -> DataFrame:
    """Quality of every document.

    Returns ``doc_id, by_words, by_facts, good_quality, toxicity, probability, kept``:
    the probability of good quality by either view and by both, that of being
    toxic, that of being good and not toxic, and whether the last reaches
    ``threshold``.  Null texts count as empty.  If there are too few labels to
    learn from, the probabilities are null and all documents are kept.
    """
    ship_package(documents.sparkSession)
    model = train(documents, labels, **training)
    if model is None:
        unknown = [F.lit(None).cast("double").alias(c) for c in SCORES]
        return documents.select(F.col("doc_id").cast("long"), *unknown, F.lit(True).alias("kept"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, *views in _features(batch):
                scores = shared.value.score(views, end - row)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), *map(pa.array, scores), pa.array(scores[-1] >= threshold)],
                                                 names=["doc_id", *SCORES, "kept"])

    return _viewed(documents).mapInArrow(score, f"doc_id long, {' double, '.join(SCORES)} double, kept boolean")


def good_documents(documents: DataFrame, labels: DataFrame, threshold: float = 0.5, **training: float) -> DataFrame:
    """The documents that the classifier doesn't reject."""
    return without(documents, score_quality(documents, labels, threshold, **training).where("not kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all ``documents``, learned from ``labels``."""
    return score_quality(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
