"""Exact duplicates by exchanging compressed fingerprints.

Texts are equal if they are the same after lower-casing A-Z.

1. Every task reads its documents once and digests them.  Short fingerprints, cut
   from the digests, go to their *owners*: each owner has one range of them.  A list
   is sorted and Golomb-coded, which takes about a byte and a half per document.
2. An owner answers each list with a bitmap of the fingerprints that other lists hold
   too.  A text that a task has many times is in its list only once, so a very common
   text makes no owner busy.
3. Only the texts of these suspects are read again and shuffled.  Grouping compares
   them byte by byte, after each task has folded its own copies.
"""

from __future__ import annotations

import hashlib
import math
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesignals.llm.joins import small_side
from ratesignals.session import materialize, ship_package

#: Documents whose fingerprints are sent together, and about how many an owner gets.
LIST_ROWS, OWNER_ROWS = 1 << 17, 1 << 20
#: Fingerprints have so many times more values than there are documents (as a power of two):
#: about one unique document in 250 is suspected without reason, and cleared by its text.
SPARE_BITS = 8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HEADER = struct.Struct("<IB")


def golomb_encode(values: np.ndarray, span: int) -> bytes:
    """Sorted distinct numbers below ``span``: quotients of all gaps in unary, then their remainders."""
    gaps = np.diff(values, prepend=0)
    width = max(int(span * math.log(2) / max(len(values), 1)).bit_length() - 1, 0)
    ends = np.cumsum((gaps >> width) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1 if len(ends) else 0, dtype=np.uint8)
    unary[ends] = 1
    rests = ((gaps[:, None] >> np.arange(width)) & 1).astype(np.uint8)
    return _HEADER.pack(len(values), width) + np.packbits(unary).tobytes() + np.packbits(rests).tobytes()


def golomb_decode(code: bytes) -> np.ndarray:
    """The numbers that ``golomb_encode`` packed."""
    size, width = _HEADER.unpack_from(code)
    bits = np.unpackbits(np.frombuffer(code, dtype=np.uint8, offset=_HEADER.size))
    ends = np.flatnonzero(bits)[:size]
    start = (int(ends[-1]) // 8 + 1) * 8 if size else 0
    rests = bits[start:start + size * width].reshape(size, width) @ (1 << np.arange(width, dtype=np.int64))
    return np.cumsum((np.diff(ends, prepend=-1) - 1 << width) + rests)


def _lists(ids: list, digests: list[bytes], bits: int, owner_bits: int, first_row: int) -> pa.RecordBatch:
    """One row per owner: the fingerprints it is sent, and the documents behind them, which stay."""
    heads = np.frombuffer(b"".join(d[:8] for d in digests), dtype=">u8") >> np.uint64(64 - bits)
    heads = heads.astype(np.int64)
    order = np.argsort(heads, kind="stable")
    owners, starts = np.unique(heads[order] >> (bits - owner_bits), return_index=True)
    rows = []
    for owner, places in zip(owners.tolist(), np.split(order, starts[1:])):
        values, entries = np.unique(heads[places] & ((1 << bits - owner_bits) - 1), return_inverse=True)
        rows.append((first_row, owner, golomb_encode(values, 1 << bits - owner_bits), [ids[p] for p in places],
                     b"".join(digests[p] for p in places), entries.astype(np.int32), first_row + places))
    kinds = [pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      names=["list", "owner", "code", "ids", "digests", "entries", "rows"])


def _answers(lists: pa.Table) -> pa.Table:
    """For each list that one owner received, which of its fingerprints came in other lists too."""
    parts = [golomb_decode(code.as_py()) for code in lists["code"]]
    _, entries, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    shared = np.split(counts[entries] > 1, np.cumsum([len(p) for p in parts])[:-1])
    return pa.table({"list": lists["list"], "owner": lists["owner"], "shared": pa.array([np.packbits(s).tobytes() for s in shared], pa.binary())})


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Opens lists into documents again, each with whether another one may be equal."""
    for batch in batches:
        for ids, digests, entries, rows, shared in zip(*(batch[c] for c in ("ids", "digests", "entries", "rows", "shared"))):
            entries = entries.values.to_numpy()
            suspect = np.unpackbits(np.frombuffer(shared.as_py(), dtype=np.uint8))[entries].astype(bool) | (np.bincount(entries) > 1)[entries]
            offsets = pa.py_buffer(np.arange(0, 32 * len(entries) + 1, 32, dtype=np.int32))
            digest = pa.Array.from_buffers(pa.binary(), len(entries), [None, offsets, digests.as_buffer()])
            yield pa.RecordBatch.from_arrays([ids.values, digest, rows.values, pa.array(suspect)], names=["doc_id", "digest", "row", "suspect"])


def _documents_with_suspicion(documents: DataFrame) -> DataFrame:
    """``doc_id, digest, row, suspect`` of every document, ``row`` being unique."""
    total = documents.count()
    owner_bits = max(total // OWNER_ROWS, 1).bit_length() - 1
    bits = min(total.bit_length() + SPARE_BITS, 62)

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        ids, digests = [], []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary())):
                ids.append(doc_id)
                digests.append(hashlib.sha256((text.as_py() or b"").lower()).digest())
                if len(ids) == LIST_ROWS:
                    yield _lists(ids, digests, bits, owner_bits, row)
                    row, ids, digests = row + LIST_ROWS, [], []
        if ids:
            yield _lists(ids, digests, bits, owner_bits, row)

    lists = materialize(documents.mapInArrow(
        digested, "list long, owner int, code binary, ids array<long>, digests binary, entries array<int>, rows array<long>"), "fingerprints")
    answers = lists.select("list", "owner", "code").groupBy("owner").applyInArrow(_answers, "list long, owner int, shared binary")
    marked = lists.drop("code").join(answers, ["list", "owner"]).select("ids", "digests", "entries", "rows", "shared")
    return materialize(marked.mapInArrow(_marked, "doc_id long, digest binary, row long, suspect boolean"), "suspects")


def exact_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Which documents have equal texts: ``doc_id, keep_id, group_size, kept, text_sha256``.

    One row per row of ``documents``.  Of equal texts the one with the largest
    ``doc_id`` stays; if several rows have that id, exactly one of them does.  A
    null text counts as empty.  A row without an id counts in its group, and stays
    only if no row of the group has an id; ``keep_id`` is null then.
    """
    ship_package(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    marked = _documents_with_suspicion(documents)
    suspects = marked.where("suspect")
    ids = materialize(suspects.select(F.col("doc_id").alias("_id")).distinct(), "suspect-ids")
    texts = documents.join(small_side(ids), F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    equal = texts.groupBy(F.translate(F.coalesce("text", F.lit("")), _UPPER, _LOWER).alias("normal")).count().where("count > 1")
    equal = equal.select(F.unhex(F.sha2("normal", 256)).alias("digest"), F.col("count").alias("size"))
    stays = suspects.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("stays"))
    groups = materialize(equal.join(stays, "digest"), "equal-texts")
    keep_id = F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("stays.doc_id"))
    return marked.join(small_side(groups), "digest", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("row") == F.col("stays.row"), F.lit(True)).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document of the ``documents`` table."""
    return exact_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
