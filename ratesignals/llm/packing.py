"""Packing of documents into training sequences of a fixed length.

A document longer than a sequence is cut into whole sequences and a rest.  Rests
and shorter documents share sequences by best fit: the longest come first, and
each goes to the sequence with the least room that still holds it.  Two rules
restrict which documents may meet:

- documents of one duplicate cluster never share a sequence;
- a source may fill only part of a sequence, as long as other sources have
  enough words left to fill the rest of the open ones.

Each open sequence carries two bitmaps, of the clusters in it and of the sources
that have used up their part.  If the tightest sequence conflicts, the search
goes on to the next larger room until one is compatible.

Documents are dealt at random into groups of bounded size, which are packed side
by side.  Only lengths and keys move, never texts.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesignals.session import materialize, ship_package

#: Words in a sequence.
SEQUENCE_WORDS = 2048
#: Documents that are packed together, on average.
GROUP_DOCUMENTS = 4_000

_PLACED = "doc_id long, part long, first_word long, n_words long, sequence long, offset long"


class Sequences:
    """Open sequences, found by the room they have left."""

    def __init__(self, size: int, source_part: float):
        self.size, self.limit = size, int(size * source_part)
        self.room: list[int] = []
        self.clusters: list[int] = []
        self.full_sources: list[int] = []
        self.source_words: list[Counter] = []
        self.by_room: dict[int, dict[int, None]] = defaultdict(dict)
        self.rooms = 0  # bit r is set if a sequence has room r
        self.free = 0  # room of all open sequences

    def _file(self, sequence: int) -> None:
        room = self.room[sequence]
        self.by_room[room][sequence] = None
        self.rooms |= 1 << room

    def _unfile(self, sequence: int) -> None:
        room = self.room[sequence]
        del self.by_room[room][sequence]
        if not self.by_room[room]:
            self.rooms &= ~(1 << room)

    def tightest(self, words: int, source: int, cluster: int, limited: bool = True) -> int | None:
        """The sequence with least room that can take the document, or None.

        Unless ``limited``, its source may fill the sequence.
        """
        larger = self.rooms >> words
        room = words
        while larger:
            step = (larger & -larger).bit_length() - 1
            room += step
            for sequence in self.by_room[room]:
                if not (self.clusters[sequence] & cluster or limited and (
                        self.full_sources[sequence] & source or self.source_words[sequence][source] + words > self.limit)):
                    return sequence
            larger >>= step + 1
            room += 1
        return None

    def place(self, words: int, source: int, cluster: int, others: int | None = None) -> tuple[int, int]:
        """Puts a document into a sequence; returns that and the offset.

        ``others`` is how many words of other sources are still to come.  If the
        open sequences have more room than that, the source may fill them.
        """
        sequence = self.tightest(words, source, cluster, others is None or others >= self.free)
        if sequence is None:
            sequence = len(self.room)
            self.room.append(self.size)
            self.clusters.append(0)
            self.full_sources.append(0)
            self.source_words.append(Counter())
            self.free += self.size
        else:
            self._unfile(sequence)
        offset = self.size - self.room[sequence]
        self.room[sequence] -= words
        self.free -= words
        self.clusters[sequence] |= cluster
        self.source_words[sequence][source] += words
        if self.source_words[sequence][source] >= self.limit:
            self.full_sources[sequence] |= source
        self._file(sequence)
        return sequence, offset


def pack_group(group: pd.DataFrame, size: int, source_part: float) -> pd.DataFrame:
    """Places the documents of one group; see ``pack_documents``."""
    group = group.sort_values(["n_words", "doc_id", "cluster"], ascending=[False, True, True], kind="stable")
    source_bits = {s: 1 << i for i, s in enumerate(sorted(set(group["source"])))}
    repeated = sorted(c for c, n in Counter(group["cluster"]).items() if n > 1)
    cluster_bits = {c: 1 << i for i, c in enumerate(repeated)}
    rows, rests = [], []
    whole = 0
    for doc, n, source, cluster in zip(group["doc_id"], group["n_words"], group["source"], group["cluster"]):
        for part in range(n // size):
            rows.append((doc, part, part * size, size, whole, 0))
            whole += 1
        if n % size or not n:
            rests.append((n % size, doc, n // size, source_bits[source], cluster_bits.get(cluster, 0)))
    rests.sort(key=lambda r: -r[0])
    open_sequences = Sequences(size, source_part)
    left = Counter()
    for n, _, _, source, _ in rests:
        left[source] += n
    total = left.total()
    for n, doc, part, source, cluster in rests:
        if n:
            sequence, offset = open_sequences.place(n, source, cluster, total - left[source])
            total -= n
            left[source] -= n
            rows.append((doc, part, part * size, n, whole + sequence, offset))
        else:
            rows.append((doc, 0, 0, 0, None, None))
    placed = pd.DataFrame(rows, columns=["doc_id", "part", "first_word", "n_words", "sequence", "offset"]).astype("Int64")
    placed["sequence"] += int(group["group"].iloc[0]) << 32
    return placed


def pack_documents(documents: DataFrame, size: int = SEQUENCE_WORDS, source_part: float = 0.5, cluster: Column | None = None) -> DataFrame:
    """Place of every document part: ``doc_id, part, first_word, n_words, sequence, offset``.

    ``sequence`` numbers the training sequences and ``offset`` says where in it
    the part begins, both counted in words.  ``cluster`` names a document's
    duplicate cluster; by default documents with equal words form one.  A
    document without words has one row with a null sequence.  Null sources
    count as one source; repeated rows are packed as often as they occur.
    """
    ship_package(documents.sparkSession)
    words = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    sized = documents.select(
        F.col("doc_id").cast("long"), F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("n_words"),
        (F.xxhash64(F.col("source").cast("string")) if "source" in documents.columns else F.lit(0).cast("long")).alias("source"),
        (F.xxhash64(F.trim(words)) if cluster is None else F.xxhash64(cluster)).alias("cluster"))
    sized = materialize(sized.withColumn("n_words", F.coalesce("n_words", F.lit(0).cast("long"))), "lengths")
    groups = max(1, -(-sized.count() // GROUP_DOCUMENTS))
    # The row number within the task deals out even copies that repeat one id.
    dealt = F.pmod(F.xxhash64("doc_id", "n_words", F.monotonically_increasing_id()), F.lit(groups))
    sized = materialize(sized.withColumn("group", dealt), "packing-groups")
    return sized.groupBy("group").applyInPandas(lambda group: pack_group(group, size, source_part), _PLACED)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` packed into training sequences."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
