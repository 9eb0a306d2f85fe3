"""N-gram language model in Elias-Fano tries, built from and applied to a corpus.

The model interpolates the discounted frequency of each n-gram with that of the
n-gram one word shorter, down to single words.  N-grams form a trie: each is its
context, a node of the level above, plus one word.  A level stores, in sorted
order, the contexts, the pointers to where each one's words begin, and the words.
Within a context, words are counted on from the last number of the context
before, so that the whole level is one rising sequence, and a word is looked up
by successor search relative to its context.  Probabilities take eight bits.

Spark counts each level in two steps, first by a hash of the whole n-gram, so that
no frequent word gathers in one task, then by context, where each n-gram is left
once.  All n-grams are kept, also those that occur a single time.  The levels lie
in files of bounded size in the shared folder.  Tasks map them into memory instead
of loading them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesignals.llm.elias_fano import Sequence, pack, unpack
from ratesignals.llm.words import hashed_blocks, mix
from ratesignals.session import fresh_dir, ship_package

ORDER = 3
DISCOUNT = 0.75
#: Text bytes per file of a level, and words that a task handles at once.  Merging the
#: n-grams of one file takes about ten times its text in memory.
FILE_BYTES = 16 << 20
TASK_WORDS = 1 << 19

#: Stands for the end of a text, and before its first word for the beginning.
END = np.uint64(0)

#: Steps of the eight-bit scale for probabilities, in log10.
_STEP = 8 / 255


def quantise(p: np.ndarray) -> np.ndarray:
    return np.clip(np.round(-np.log10(np.maximum(p, 1e-12)) / _STEP), 0, 255).astype(np.uint8)


_SCALE = 10.0 ** (-_STEP * np.arange(256))


def save(path: str, data: bytes) -> None:
    where, name = fs.FileSystem.from_uri(path)
    where.create_dir(name.rpartition("/")[0])
    with where.open_output_stream(name) as out:
        out.write(data)


@lru_cache(maxsize=4096)
def load(path: str) -> dict:
    """A file's parts: mapped where the shared folder is mounted, else read."""
    where, name = fs.FileSystem.from_uri(path)
    if isinstance(where, fs.LocalFileSystem):
        return unpack(np.memmap(name, dtype=np.uint8, mode="r"))
    with where.open_input_file(name) as file:
        return unpack(np.frombuffer(file.read(), dtype=np.uint8))


@dataclass
class Level:
    """Files of one level in order, with the first node of each."""

    paths: list[str]
    firsts: np.ndarray
    size: int


@dataclass
class Model:
    """Total and distinct training tokens, and the levels built so far."""

    tokens: int = 0
    words: int = 0
    levels: list[Level] = field(default_factory=list)

    def word(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and count of each word, -1 and 0 for unknown ones; ``hashes`` are sorted."""
        ids, counts = np.full(len(hashes), -1), np.zeros(len(hashes), dtype=np.int64)
        level = self.levels[0]
        bounds = np.searchsorted(_shard(hashes, len(level.paths)), np.arange(len(level.paths) + 1))
        for path, first, a, b in zip(level.paths, level.firsts, bounds[:-1], bounds[1:]):
            if a < b and path:
                part = load(path)
                at = part["words"].find(hashes[a:b])
                known = np.flatnonzero(at >= 0)
                ids[a + known] = first + at[known]
                counts[a + known] = _count(part, at[known])
        return ids, counts

    def extend(self, depth: int, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Node, discounted probability, and weight of the shorter context, per n-gram.

        ``depth`` is the level below the context's.  The queries are sorted.
        """
        node, own, rest = np.full(len(word), -1), np.zeros(len(word)), np.ones(len(word))
        level = self.levels[depth]
        shards = _context_shard(context, self.levels[depth - 1].size, len(level.paths))
        bounds = np.searchsorted(shards, np.arange(len(level.paths) + 1))
        for path, first, a, b in zip(level.paths, level.firsts, bounds[:-1], bounds[1:]):
            if a == b or not path:
                continue
            part = load(path)
            own_contexts, which = np.unique(context[a:b], return_inverse=True)
            at = part["contexts"].find(own_contexts.astype(np.uint64))
            known = np.maximum(at, 0)
            start, stop = (part["pointers"].get(known + k).astype(np.int64) for k in (0, 1))
            base = np.where(start > 0, part["children"].get(np.maximum(start - 1, 0)), np.uint64(0))
            rest[a:b] = np.where(at >= 0, _SCALE[part["rest"][known]], 1.0)[which]
            wanted = base[which] + word[a:b].astype(np.uint64) + np.uint64(1)
            place = part["children"].find(wanted)
            hit = np.flatnonzero((at[which] >= 0) & (place >= start[which]) & (place < stop[which]))
            node[a + hit] = first + place[hit]
            own[a + hit] = _SCALE[part["own"][place[hit]]]
        return node, own, rest

    def count(self, depth: int, nodes: np.ndarray) -> np.ndarray:
        """Exact counts of a level's sorted nodes."""
        level = self.levels[depth]
        counts = np.zeros(len(nodes), dtype=np.int64)
        bounds = np.searchsorted(nodes, np.append(level.firsts, level.size))
        for path, first, a, b in zip(level.paths, level.firsts, bounds[:-1], bounds[1:]):
            if a < b and path:
                counts[a:b] = _count(load(path), nodes[a:b] - first)
        return counts


def _count(part: dict, at: np.ndarray) -> np.ndarray:
    return (part["totals"].get(at + 1) - part["totals"].get(at)).astype(np.int64)


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _context_shard(context: np.ndarray, contexts: int, shards: int) -> np.ndarray:
    return context * shards // max(contexts, 1)


def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.Array], np.ndarray, np.ndarray]]:
    """Other columns, tokens and first token per text, for about ``TASK_WORDS`` at once.

    The first column of a batch is the text; each text ends with ``END``.
    """
    def joined(waiting: list) -> tuple[list[pa.Array], np.ndarray, np.ndarray]:
        sizes = np.concatenate([np.diff(firsts) + 1 for _, _, firsts in waiting])
        starts = np.concatenate([[0], np.cumsum(sizes)])
        tokens = np.zeros(starts[-1], dtype=np.uint64)
        is_word = np.ones(starts[-1], dtype=bool)
        is_word[starts[1:] - 1] = False
        tokens[is_word] = np.concatenate([words for _, words, _ in waiting])
        return [pa.concat_arrays(c) for c in zip(*(columns for columns, _, _ in waiting))], tokens, starts

    waiting, size = [], 0
    for batch in batches:
        for row, end, words, firsts in hashed_blocks(batch.column(0)):
            waiting.append(([c.slice(row, end - row) for c in batch.columns[1:]], words, firsts))
            size += len(words)
            if size >= TASK_WORDS:
                yield joined(waiting)
                waiting, size = [], 0
    if waiting:
        yield joined(waiting)


def follow(model: Model, tokens: np.ndarray, starts: np.ndarray, depths: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Walks all tokens down the trie, one level after the other.

    Yields for single words ``(ids, counts)``, then per deeper level ``(own,
    rest)``, and last ``(contexts, ids)``, the n-grams of the level not yet built.
    """
    distinct, which = np.unique(tokens, return_inverse=True)
    ids, counts = (values[which] for values in model.word(distinct))
    yield ids, counts
    first = starts[:-1]
    end = model.word(np.array([END]))[0][0]
    context = np.concatenate([[end], ids[:-1]])
    context[first] = end
    for depth in range(1, depths):
        # Known contexts give unknown words less, so those are looked up as well.
        asked = np.flatnonzero(context >= 0)
        key = context[asked].astype(np.uint64) * np.uint64(model.words + 1) + np.where(ids[asked] >= 0, ids[asked], model.words).astype(np.uint64)
        distinct, which = np.unique(key, return_inverse=True)
        found = model.extend(depth, (distinct // np.uint64(model.words + 1)).astype(np.int64), (distinct % np.uint64(model.words + 1)).astype(np.int64))
        node, own, rest = np.full(len(ids), -1), np.zeros(len(ids)), np.ones(len(ids))
        for target, values in zip((node, own, rest), found):
            target[asked] = values[which]
        yield own, rest
        context = np.concatenate([[-1], node[:-1]])
        context[first] = -1
    yield context, ids


def _emit(keys: np.ndarray, counts: np.ndarray, shard: np.ndarray, shards: int) -> pa.RecordBatch:
    """One row per shard with its sorted keys and their counts; both as columns of bytes."""
    shard = shard.astype(np.min_scalar_type(shards))  # short numbers sort much faster
    order = np.argsort(shard, kind="stable")
    bounds = np.searchsorted(shard[order], np.arange(shards + 1))
    rows = [(s, planes(np.diff(keys[order[a:b]], prepend=np.uint64(0))), planes(counts[order[a:b]].astype(np.uint32)))
            for s, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if a < b]
    shard_column, key_column, count_column = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(shard_column, pa.int32()), pa.array(key_column, pa.binary()), pa.array(count_column, pa.binary())], names=["shard", "keys", "counts"])


def planes(values: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second bytes and so on; zeros compress away."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(size, -1).T).view(kind).ravel()


def summed(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all rows, sorted, and the sums of their counts."""
    ends = np.cumsum([len(c) // 4 for c in group["counts"]])
    keys, counts = np.empty(ends[-1], dtype=np.uint64), np.empty(ends[-1], dtype=np.uint32)
    for k, c, end in zip(group["keys"], group["counts"], ends):
        np.cumsum(from_planes(k, np.uint64), out=keys[end - len(c) // 4:end])
        counts[end - len(c) // 4:end] = from_planes(c, np.uint32)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    del order
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first, dtype=np.int64)


_COUNTED = "shard int, keys binary, counts binary"
_SAVED = "shard int, path string, size long, tokens long"


def build(training: DataFrame, order: int = ORDER) -> Model:
    """Model of the column ``text``; null texts count as empty."""
    spark = training.sparkSession
    folder = fresh_dir(spark, "language-model")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    size = training.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    model = Model()
    if not size[1]:
        return model
    shards = int((size[0] or 0) // FILE_BYTES) + 1

    def level(saved: DataFrame) -> Level:
        files = {r["shard"]: r for r in saved.collect()}  # one row per file
        sizes = [files[s]["size"] if s in files else 0 for s in range(shards)]
        model.tokens = model.tokens or sum(r["tokens"] for r in files.values())
        return Level([files[s]["path"] if s in files else "" for s in range(shards)], np.concatenate([[0], np.cumsum(sizes)])[:-1], sum(sizes))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, _ in texts(batches):
            keys, counts = np.unique(tokens, return_counts=True)
            yield _emit(keys, counts, _shard(keys, shards), shards)

    def save_words(group: pd.DataFrame) -> pd.DataFrame:
        keys, counts = summed(group)
        shard = int(group["shard"].iloc[0])
        path = f"{folder}/1/{shard}-{np.random.default_rng().integers(1 << 62)}"
        save(path, pack({"words": Sequence.encode(keys), "totals": Sequence.encode(np.concatenate([[0], np.cumsum(counts)]))}))
        return pd.DataFrame([(shard, path, len(keys), counts.sum())], columns=["shard", "path", "size", "tokens"])

    model.levels.append(level(training.select("text").mapInArrow(words, _COUNTED).groupBy("shard").applyInPandas(save_words, _SAVED)))
    model.words = model.levels[0].size

    for depth in range(1, order):
        known = spark.sparkContext.broadcast(model)  # names and sizes of files only
        base, above = np.uint64(model.words), model.levels[-1].size

        def ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, tokens, starts in texts(batches):
                *_, (context, ids) = follow(known.value, tokens, starts, depth)
                use = context >= 0
                keys, counts = np.unique(context[use].astype(np.uint64) * base + ids[use].astype(np.uint64), return_counts=True)
                yield _emit(keys, counts, _shard(mix(keys), shards), shards)

        def by_context(group: pd.DataFrame) -> pd.DataFrame:
            keys, counts = summed(group)
            return _emit(keys, counts, _context_shard((keys // base).astype(np.int64), above, shards), shards).to_pandas()

        def save_level(group: pd.DataFrame) -> pd.DataFrame:
            keys, counts = summed(group)
            shard = int(group["shard"].iloc[0])
            contexts, start, sizes = np.unique((keys // base).astype(np.int64), return_index=True, return_counts=True)
            total = known.value.count(depth - 1, contexts)
            own = (counts - DISCOUNT) / np.repeat(total, sizes)
            rest = 1 - np.add.reduceat(own, start)
            word = keys % base + np.uint64(1)
            last = word[start + sizes - 1]
            children = word + np.repeat(np.concatenate([[0], np.cumsum(last)[:-1]]).astype(np.uint64), sizes)
            path = f"{folder}/{depth + 1}/{shard}-{np.random.default_rng().integers(1 << 62)}"
            save(path, pack({
                "contexts": Sequence.encode(contexts), "pointers": Sequence.encode(np.append(start, len(keys))), "children": Sequence.encode(children),
                "totals": Sequence.encode(np.concatenate([[0], np.cumsum(counts)])), "own": quantise(own), "rest": quantise(rest)}))
            return pd.DataFrame([(shard, path, len(keys), counts.sum())], columns=["shard", "path", "size", "tokens"])

        counted = training.select("text").mapInArrow(ngrams, _COUNTED).groupBy("shard").applyInPandas(by_context, _COUNTED)
        model.levels.append(level(counted.groupBy("shard").applyInPandas(save_level, _SAVED)))
    return model


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, base_score, score`` of every document.

    ``documents`` has ``doc_id``, ``text`` and ``held_out``.  Both scores are
    log10 probabilities of the text and its end: ``base_score`` by single words
    with half a count added to each, ``score`` by the whole model.
    """
    known = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = known.value
        for (doc_ids, held_out), tokens, starts in texts(batches):
            if model.levels:
                steps = follow(model, tokens, starts, len(model.levels))
                _, counts = next(steps)
                single = (counts + 0.5) / (model.tokens + 0.5 * (model.words + 1))
                p = single
                for _, (own, rest) in zip(model.levels[1:], steps):
                    p = own + rest * p
            else:
                counts, p = np.zeros(len(tokens)), np.ones(len(tokens))
                single = p
            sums = [np.add.reduceat(v, starts[:-1]) for v in ((counts > 0).astype(np.int64), np.log10(single), np.log10(p))]
            yield pa.RecordBatch.from_arrays([doc_ids, held_out, pa.array(np.diff(starts)), *map(pa.array, sums)],
                                             names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    return documents.select("text", "doc_id", "held_out").mapInArrow(
        scored, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all ids; rows without an id are trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 1, F.lit(False))


def score_corpus(documents: DataFrame, order: int = ORDER) -> DataFrame:
    """Scores every document by a model learned from all but the held-out fifth.

    Adds ``train_tokens`` to the columns of ``score``.  Null texts count as
    empty; repeated rows are learned from, and scored, as often as they occur.
    """
    ship_package(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long"), "text", held_out(F.col("doc_id")).alias("held_out"))
    model = build(documents.where("not held_out"), order)
    scores = score(documents, model)
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def corpus_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all ``documents``."""
    return score_corpus(spark.read.parquet(f"{folder}/documents.parquet"))
