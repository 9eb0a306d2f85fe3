"""Ranked lexical search: the best documents for each of many query texts.

1. One pass over the texts keeps, per document, its length and how often it has
   each term that a query uses.
2. A term's *impact* in a document is its part of the score.  Rare and common terms
   of a query are paired by weight, and for each term and pair the highest impact is
   looked up once: for a pair, the highest sum in any document that has both.  Two
   terms seldom peak in the same document, so this is less than the sum of their
   highest impacts.
3. MaxScore then skips documents.  The most common terms of a query, whose bounds
   together stay below the score of the last rank, can't bring a document in by
   themselves; their lists are only consulted for documents that other terms brought
   in, and only while the bounds of what is left could still lift them high enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratesignals.llm.words import hashed_blocks
from ratesignals.session import materialize, ship_package

#: Queries answered in one pass over the documents; more take further passes.
QUERIES_AT_ONCE = 5_000

_NO_ID = np.iinfo(np.int64).max

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_TERM_BYTES = np.full(256, 0x20, dtype=np.uint8)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _TERM_BYTES[_first:_last + 1] = np.arange(_first, _last + 1)


def _term_blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Hashes of all terms, block by block, as ``hashed_blocks`` gives those of words."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    if data is not None:
        data = pa.py_buffer(_TERM_BYTES[np.frombuffer(data, dtype=np.uint8)])
        texts = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, offsets, data], offset=texts.offset)
    return hashed_blocks(texts)


@dataclass
class Query:
    """Terms as places in the vocabulary, the most common first, and how often the query has each."""

    item_id: int | None
    terms: np.ndarray
    repeats: np.ndarray
    #: ``bounds[k]`` is the most that the first ``k`` terms can add to a score.
    bounds: np.ndarray | None = None
    #: A score that enough documents are known to reach.
    reached: int = 1


@dataclass
class Corpus:
    documents: int
    terms: int
    weights: np.ndarray


class Postings:
    """Documents and impacts of every term, for one batch of documents."""

    def __init__(self, batch: pa.RecordBatch, corpus: Corpus):
        lengths = batch["n_terms"].to_numpy()
        sizes = np.diff(batch["terms"].offsets.to_numpy())
        terms, counts = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        self.size = len(batch)
        norm = 75 + 25 * lengths * corpus.documents // max(corpus.terms, 1)
        documents = np.repeat(np.arange(self.size), sizes)
        impacts = corpus.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * norm[documents]))
        order = np.argsort(terms, kind="stable")
        self._documents, self._impacts = documents[order], impacts[order]
        self._starts = np.searchsorted(terms[order], np.arange(len(corpus.weights) + 1))

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self._starts[term], self._starts[term + 1])
        return self._documents[part], self._impacts[part]


def _counted_terms(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id, n_terms`` and the counts of the vocabulary's terms, for every document."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, hashes, firsts in _term_blocks(batch.column(1)):
                lengths = np.diff(firsts)
                places = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[places] == hashes
                keys, counts = np.unique(np.repeat(np.arange(end - row), lengths)[known] * len(vocabulary) + places[known], return_counts=True)
                offsets = pa.array(np.searchsorted(keys, np.arange(end - row + 1) * len(vocabulary)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(v.astype(np.int32))) for v in (keys % len(vocabulary), counts)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(lengths), *lists], names=["doc_id", "n_terms", "terms", "counts"])

    return materialize(documents.mapInArrow(counted, "doc_id long, n_terms long, terms array<int>, counts array<int>"), "term-counts")


def _statistics(counted: DataFrame, size: int) -> Corpus:
    total = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = np.zeros(size, dtype=np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    weights = [math.floor(1000 * math.log((2 * total[0] + 2) / (2 * n + 1))) for n in held.tolist()]
    return Corpus(total[0], total[1], np.array(weights, dtype=np.int64))


def _highest_impacts(counted: DataFrame, corpus: Corpus, pairs: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
    """For each term, then each pair of terms: its highest impact, and one that ``best`` documents reach."""
    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = np.zeros((2, len(corpus.weights) + len(pairs)), dtype=np.int64)
        for batch in batches:
            postings = Postings(batch, corpus)

            def note(entry: int, impacts: np.ndarray) -> None:
                if len(impacts):
                    most[0, entry] = max(most[0, entry], impacts.max())
                if len(impacts) >= best:
                    most[1, entry] = max(most[1, entry], np.partition(impacts, -best)[-best])

            for term in range(len(corpus.weights)):
                note(term, postings.of(term)[1])
            other = np.zeros(postings.size, dtype=np.int64)
            for entry, (a, b) in enumerate(pairs, len(corpus.weights)):
                (in_a, impacts_a), (in_b, impacts_b) = postings.of(a), postings.of(b)
                other[in_a] = impacts_a
                joint = other[in_b]
                note(entry, (joint + impacts_b)[joint > 0])
                other[in_a] = 0
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(most.shape[1])), pa.array(most[0]), pa.array(most[1])], names=["entry", "most", "reached"])

    found = counted.mapInArrow(highest, "entry long, most long, reached long").groupBy("entry").agg(F.max("most"), F.max("reached")).toPandas()
    most = np.zeros((2, len(corpus.weights) + len(pairs)), dtype=np.int64)
    most[:, found["entry"]] = found.to_numpy().T[1:]
    return most[0], most[1]


def _with_bounds(queries: list[Query], counted: DataFrame, corpus: Corpus, best: int) -> None:
    """Orders each query's terms by weight and combines the bounds of neighbours."""
    for query in queries:
        order = np.argsort(corpus.weights[query.terms], kind="stable")
        query.terms, query.repeats = query.terms[order], query.repeats[order]
    pairs = sorted({(int(a), int(b)) for q in queries for a, b in zip(q.terms[::2], q.terms[1::2])})
    entries = {pair: k for k, pair in enumerate(pairs, len(corpus.weights))}
    most, reached = _highest_impacts(counted, corpus, np.array(pairs, dtype=np.int64).reshape(-1, 2), best)
    for query in queries:
        alone = most[query.terms]
        bounds = np.concatenate([[0], np.cumsum(alone * query.repeats)])
        query.reached = max(1, *(reached[query.terms] * query.repeats))
        for k in range(0, len(alone) - 1, 2):
            entry = entries[int(query.terms[k]), int(query.terms[k + 1])]
            both = min(query.repeats[k:k + 2])
            joint = both * max(most[entry], *alone[k:k + 2]) + sum(alone[k:k + 2] * (query.repeats[k:k + 2] - both))
            bounds[k + 2:] += bounds[k] + joint - bounds[k + 2]
            query.reached = max(query.reached, both * reached[entry])
        query.bounds = bounds


def _matches(postings: Postings, query: Query, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of one batch that score ``least`` or more, with their scores."""
    optional = int(np.searchsorted(query.bounds, least)) - 1
    scores = np.zeros(postings.size, dtype=np.int64)
    for term, repeats in zip(query.terms[optional:], query.repeats[optional:]):
        documents, impacts = postings.of(term)
        scores[documents] += repeats * impacts
    found = np.flatnonzero(scores)
    for k in range(optional, 0, -1):
        found = found[scores[found] + query.bounds[k] >= least]
        if not len(found):
            break
        documents, impacts = postings.of(query.terms[k - 1])
        if len(documents):
            places = np.minimum(np.searchsorted(documents, found), len(documents) - 1)
            scores[found] += np.where(documents[places] == found, query.repeats[k - 1] * impacts[places], 0)
    found = found[scores[found] >= least]
    return found, scores[found]


def _best(counted: DataFrame, queries: list[Query], corpus: Corpus, best: int) -> DataFrame:
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranked = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for _ in queries]
        for batch in batches:
            postings = Postings(batch, corpus)
            ids = batch["doc_id"].fill_null(_NO_ID).to_numpy()
            for k, query in enumerate(queries):
                top, scores = ranked[k]
                least = max(query.reached, scores[-1] if len(scores) == best else 1)
                if query.bounds[-1] < least:
                    continue
                found, new = _matches(postings, query, least)
                if len(found):
                    top, scores = np.concatenate([top, ids[found]]), np.concatenate([scores, new])
                    order = np.lexsort((top, -scores))[:best]
                    ranked[k] = top[order], scores[order]
        sizes = [len(top) for top, _ in ranked]
        top = np.concatenate([top for top, _ in ranked])
        numbers = np.repeat(np.arange(len(queries)), sizes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(numbers), pa.array([queries[k].item_id for k in numbers], pa.int64()), pa.array(top, mask=top == _NO_ID), pa.array(np.concatenate([s for _, s in ranked]))],
            names=["query", "item_id", "doc_id", "score"])

    found = counted.mapInArrow(searched, "query long, item_id long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def ranked_documents(documents: DataFrame, items: DataFrame, best: int = 20) -> DataFrame:
    """The ``best`` documents for each item's text: ``item_id, rank, doc_id, score``.

    Scores follow BM25 with whole numbers.  Only documents that share a term with
    the item are listed; of equal scores the smaller ``doc_id`` comes first, and a
    row without an id last.  Null texts have no terms.  Each row of ``documents``
    is ranked for itself, repeated ids too.  Equal rows of ``items`` count once;
    items that share an id but not the text are ranked separately.
    """
    spark = documents.sparkSession
    ship_package(spark)
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    items = items.select(F.col("item_id").cast("long"), "text").distinct()
    passes = max(1, -(-items.count() // QUERIES_AT_ONCE))
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for part in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).toArrow().combine_chunks()
        terms = [hashes[a:b] for _, _, hashes, firsts in _term_blocks(pa.array(rows["text"].to_pylist(), pa.string())) for a, b in zip(firsts[:-1], firsts[1:])]
        vocabulary = np.unique(np.concatenate([*terms, np.zeros(0, dtype=np.uint64)]))
        queries = [Query(i, *np.unique(np.searchsorted(vocabulary, t), return_counts=True)) for i, t in zip(rows["item_id"].to_pylist(), terms) if len(t)]
        if queries:
            counted = _counted_terms(documents, vocabulary)
            corpus = _statistics(counted, len(vocabulary))
            _with_bounds(queries, counted, corpus, best)
            result = result.union(_best(counted, queries, corpus, best))
    return result


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents most like each ``benchmark`` item."""
    return ranked_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
