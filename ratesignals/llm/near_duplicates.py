"""Near-duplicate documents by MinHash bands and odd sketches.

A document is the set of its distinct two-word shingles.  Two documents are
linked if their sets overlap by at least ``similarity`` (intersection over
union); linked documents, directly or through others, form a group.

1. One pass makes a small signature per document: MinHash samples, folded into
   band keys for finding candidates and into an *odd sketch*, a bitmap in which
   every sample flips one bit.  The set bits of two sketches' XOR estimate how
   many samples differ, most precisely where similarity is high.
2. Documents with equal words collapse into their smallest id.
3. Documents that share a band key are candidates.  Within a key, members are
   compared with one anchor first.  A large group of near copies thus costs as
   many comparisons as it has members.  Large keys that still hold members of
   different groups come from passages common to unlike documents.  Their members
   are dealt anew by rare shingles: sets that overlap by ``similarity`` share at
   least one of the rarest shingles that make up the rest of either set.  These keys
   are compared with more and more anchors until nothing is left to compare.  At the
   first rare shingle that two sets share, only those after it can be common too, so
   most unlike pairs are ruled out by their places alone.
4. Sketches sort out unlike pairs; the full shingle sets confirm the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratesignals.llm.joins import components, small_side, without
from ratesignals.llm.words import hashed_blocks, mix
from ratesignals.session import materialize, ship_package

#: 24 bands of 4 samples miss a pair of similarity 0.8 three times in a million.
BANDS, ROWS = 24, 4
SKETCH_BITS = 256
#: How far a sketch's estimate may fall below the wanted similarity; over five
#: standard deviations, so that a true link is lost less than once in a million.
SKETCH_MARGIN = 0.25
#: Keys with at most so many members have all their pairs compared at once.
SMALL_KEY = 8
#: Shingles are ranked by counts in so many hash buckets (2**20, 8 MB at any size of corpus).
COUNT_BITS = 20

_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two-word shingles per text, repeats included; a single word is its own shingle."""
    counts = np.diff(firsts)
    pairs = np.empty(len(words), dtype=np.uint64)
    pairs[:-1] = mix(words[:-1] * np.uint64(0x9FB21C651E98DF25) + words[1:])
    last = firsts[1:][counts > 0] - 1
    keep = np.ones(len(words), dtype=bool)
    keep[last[counts[counts > 0] > 1]] = False
    single = last[counts[counts > 0] == 1]
    pairs[single] = words[single]
    return pairs[keep], np.concatenate([[0], np.cumsum(np.where(counts > 1, counts - 1, counts))])


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for row, end, words, firsts in hashed_blocks(batch.column(1)):
            sets, starts = shingles(words, firsts)
            filled = np.flatnonzero(np.diff(starts))
            sizes = np.zeros(end - row, dtype=np.int64)
            digests: list[bytes | None] = [None] * (end - row)
            for i in filled:
                sizes[i] = len(distinct(sets[starts[i]:starts[i + 1]]))
                digests[i] = hashlib.blake2b(words[firsts[i]:firsts[i + 1]].tobytes(), digest_size=16).digest()
            samples = np.zeros((BANDS * ROWS, end - row), dtype=np.uint64)
            if len(filled):
                for j, factor in enumerate(_FACTORS):
                    samples[j, filled] = np.minimum.reduceat(sets * factor, starts[filled])
            keys = np.zeros((BANDS, end - row), dtype=np.uint64)
            for j, sample in enumerate(samples):
                keys[j // ROWS] = mix(keys[j // ROWS] + sample + np.uint64(j + 1))
            sketch = np.zeros((end - row, SKETCH_BITS // 64), dtype=np.uint64)
            rows = np.arange(end - row)
            for j, sample in enumerate(samples):
                bit = mix(sample + np.uint64(j)) % np.uint64(SKETCH_BITS)
                sketch[rows, (bit >> np.uint64(6)).astype(np.int64)] ^= np.uint64(1) << (bit & np.uint64(63))
            lists = lambda values: pa.ListArray.from_arrays(
                pa.array(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)), pa.array(values.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [ids.slice(row, end - row), pa.array(sizes), pa.array(digests, pa.binary()), lists(np.ascontiguousarray(keys.T)), lists(sketch)],
                names=["doc_id", "n_shingles", "digest", "bands", "sketch"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, words, firsts in hashed_blocks(batch.column(1)):
            values, starts = shingles(words, firsts)
            parts = [distinct(values[a:b]) for a, b in zip(starts[:-1], starts[1:])]
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
            flat = np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, end - row), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))],
                names=["node", "shingles"])


def _rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``key, node, size, rest`` for each node's rarest shingles, one of which any similar set has too.

    ``size`` counts the node's shingles and ``rest`` those from this one on.

    Every order of shingles that all nodes share gives whole results; the one by
    frequency leaves the fewest nodes to a key.
    """
    bucket = F.shiftrightunsigned(F.col("shingle"), 64 - COUNT_BITS)
    counted = sets.select(F.explode("shingles").alias("shingle")).groupBy(bucket.alias("bucket")).count().where("count > 1").toArrow()
    counts = np.zeros(1 << COUNT_BITS, dtype=np.int64)
    counts[counted["bucket"].to_numpy()] = counted["count"].to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, values in zip(batch.column(0), batch.column(1)):
                values = values.values.to_numpy().view(np.uint64)
                order = np.lexsort((values, shared.value[values >> np.uint64(64 - COUNT_BITS)]))
                keys = values[order[:len(values) - -(-percent * len(values) // 100) + 1]]
                columns = [keys.view(np.int64), np.full(len(keys), node.as_py()), np.full(len(keys), len(values)), len(values) - np.arange(len(keys))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "node", "size", "rest"])

    return sets.select("node", "shingles").mapInArrow(rarest, "key long, node long, size long, rest long")


def _estimate(a: str, b: str) -> Column:
    """Similarity that two odd sketches stand for."""
    differing = sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    inner = F.greatest(1 - 2.0 * differing / SKETCH_BITS, F.lit(1e-3))
    return 1 + SKETCH_BITS / (4.0 * BANDS * ROWS) * F.log(inner)


def _confirm(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` whose full sets are similar enough."""
    for side in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("n_shingles").alias(f"n{side}"), F.col("sketch").alias(f"s{side}")), side)
    pairs = pairs.where((100 * F.least("na", "nb") >= percent * F.greatest("na", "nb"))
                        & (_estimate("sa", "sb") >= percent / 100 - SKETCH_MARGIN)).select("a", "b").distinct()
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"x{side}")), side)
    common = F.size(F.array_intersect("xa", "xb"))
    pairs = pairs.select("a", "b", common.alias("both"), (F.size("xa") + F.size("xb")).alias("sizes"))
    return pairs.where(100 * F.col("both") >= percent * (F.col("sizes") - F.col("both"))).select("a", "b").distinct()


def _groups(documents: DataFrame, nodes: DataFrame, percent: int) -> DataFrame | None:
    """``node, component`` of every node with a link to a different text."""
    banded = nodes.select("node", F.col("n_shingles").alias("size"), F.col("n_shingles").alias("rest"), F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    members = materialize(banded.join(shared, "key"), "candidates")
    wanted = materialize(members.select("node").distinct(), "candidate-nodes")
    if wanted.isEmpty():
        return None
    texts = documents.join(small_side(wanted.withColumnRenamed("node", "doc_id")), "doc_id", "left_semi")
    sets = materialize(texts.select("doc_id", "text").mapInArrow(_sets, "node long, shingles array<long>"), "shingle-sets")
    nodes = materialize(nodes.join(small_side(wanted), "node", "left_semi"), "candidate-sketches")

    links, groups, first, last, refined = None, None, 0, 0, False
    members = _placed(members)
    while True:
        mixed = members.where(F.col("members") > max(first + 1, first and SMALL_KEY)).withColumn("component", F.col("node"))
        if groups is not None:
            mixed = mixed.drop("component").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
            several = mixed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
            mixed = mixed.join(several.select("key"), "key", "left_semi")
        mixed = mixed.checkpoint()
        if first and not refined:
            unsettled = materialize(mixed.select("node").distinct(), "unsettled")
            members = _placed(_rare_shingles(sets.join(small_side(unsettled), "node", "left_semi"), percent))
            first, last, refined = 0, 0, True
            continue
        if mixed.isEmpty():
            return groups
        anchors = mixed.where(F.col("place").between(first, last) | (F.lit(first == 0) & (F.col("members") <= SMALL_KEY)))
        anchors = anchors.select("key", F.col("node").alias("a"), F.col("component").alias("ca"), F.col("place").alias("pa"), F.col("size").alias("sa"), F.col("rest").alias("ra"))
        possible = 100 * F.least("rest", "ra") >= percent * (F.col("size") + F.col("sa") - F.least("rest", "ra"))
        pairs = mixed.join(anchors, "key").where(F.expr("place > pa and component != ca") & possible).select("a", F.col("node").alias("b")).distinct()
        found = _confirm(pairs, nodes, sets, percent).checkpoint()
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            groups = components(links)
        first, last = last + 1, 16 * last + 16


def _placed(members: DataFrame) -> DataFrame:
    """``key, node, size, rest`` rows with each node's place in its key; single members go."""
    key = Window.partitionBy("key")
    counted = members.select("key", "node", "size", "rest", (F.row_number().over(key.orderBy("node")) - 1).alias("place"), F.count("*").over(key).alias("members"))
    return materialize(counted.where("members > 1"), "candidate-places")


def near_duplicate_groups(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Group of every document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest ``doc_id`` of the group and ``kept`` marks
    the document that has it.  A null text counts as empty; documents without a
    word stand alone.  Rows that repeat an id are one document and share its
    group.  A row without an id stays alone, with a null group, and is kept.
    """
    ship_package(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    signatures = materialize(documents.mapInArrow(
        _signatures, "doc_id long, n_shingles long, digest binary, bands array<long>, sketch array<long>"), "signatures")
    usable = signatures.where("digest is not null and doc_id is not null")
    copies = materialize(usable.groupBy("digest").agg(F.min("doc_id").alias("node")), "copies")
    firsts = small_side(copies.withColumnRenamed("digest", "_digest"))
    nodes = usable.join(firsts, (F.col("digest") == F.col("_digest")) & (F.col("doc_id") == F.col("node")), "left_semi")
    nodes = nodes.select(F.col("doc_id").alias("node"), "n_shingles", "bands", "sketch")
    groups = _groups(documents, nodes, round(100 * similarity))
    result = signatures.select("doc_id", "n_shingles", "digest").join(small_side(copies), "digest", "left")
    if groups is not None:
        result = result.join(small_side(groups), "node", "left")
    else:
        result = result.withColumn("component", F.lit(None).cast("long"))
    component = F.coalesce("component", "node", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def without_near_duplicates(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents left when one of each near-duplicate group stays."""
    groups = near_duplicate_groups(documents, similarity)
    return without(documents, groups.where("not kept"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document of the ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
