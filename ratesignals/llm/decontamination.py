"""Documents that contain benchmark items, by SimHash windows.

Every stretch of a document about as long as a benchmark item gets a SimHash
fingerprint of its words and is looked up among the items' fingerprints.  The
lookup is a multi-index: a fingerprint has four blocks of 16 bits, and two
fingerprints that differ in at most three bits have an equal block, so equal
blocks find every fingerprint within that radius.  What they find is then
compared word for word: the item counts as contained if the five-word shingles
of item and document, weighted by how few items have them, overlap by at least
0.8.  At that overlap only words close to a short item's ends can differ.  Windows
are therefore a little shorter than the item and taken at its start, middle and
end, so that one of them has no changed word.  In a longer item words in the
middle can differ too, about one in 45.  It is also looked up by separate tiles,
one more than the changes it can have, so that one tile is unchanged.

The benchmark is small next to the corpus.  Its index goes to all tasks, in
slices of a fixed number of items if the benchmark is larger than that.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesignals.llm.joins import without
from ratesignals.llm.words import hashed_blocks, mix
from ratesignals.session import materialize, ship_package

SHINGLE = 5
RADIUS = 3
BLOCKS = 4
#: Items in one index; a larger benchmark is looked up slice by slice.
SLICE_ITEMS = 20_000
#: Window lengths, each a sixth above the last.
LENGTHS = sorted({round(SHINGLE * (7 / 6) ** k) for k in range(21)})
#: A window covers at most this part of its item.
COVER = 0.88
#: Overlap from which an item counts as contained.
SIMILARITY = 0.8

_LANES = np.array([sum(((b >> k) & 1) << (8 * k) for k in range(8)) for b in range(256)], dtype=np.uint64)
_TOPS = np.uint64(0x8080808080808080)


def window_fingerprints(sums: np.ndarray, length: int) -> np.ndarray:
    """SimHash of every window of ``length`` words.

    ``sums`` has running totals of the words' bits, eight 8-bit counters to a
    number, so that one subtraction counts eight bits over a window.
    """
    counts = sums[:, length:] - sums[:, :-length]
    counts += np.uint64(0x0101010101010101) * np.uint64(127 - length // 2)
    counts &= _TOPS
    result = counts[0] >> np.uint64(7)
    for k in range(1, 8):
        result |= counts[k] >> np.uint64(7 - k)
    return result


def running_sums(words: np.ndarray) -> np.ndarray:
    """Running totals of the 64 bits of the words' hashes, for ``window_fingerprints``."""
    sums = np.zeros((8, len(words) + 1), dtype=np.uint64)
    octets = words.view(np.uint8).reshape(-1, 8)
    for k in range(8):
        np.cumsum(_LANES[octets[:, k]], out=sums[k, 1:])
    return sums


def shingle_counts(words: np.ndarray) -> Counter:
    """Shingles of five words; a shorter sequence is one shingle."""
    if len(words) < SHINGLE:
        return Counter([words.tobytes()] if len(words) else [])
    return Counter(words[i:i + SHINGLE].tobytes() for i in range(len(words) - SHINGLE + 1))


class BlockTable:
    """Probes by the 16-bit value of one block of their fingerprints."""

    def __init__(self, prints: np.ndarray, block: int):
        values = ((prints >> np.uint64(16 * block)) & np.uint64(0xFFFF)).astype(np.int64)
        self.probes = np.argsort(values, kind="stable")
        self.values = values[self.probes].astype(np.uint16)
        self.taken = np.zeros(1 << 16, dtype=bool)
        self.taken[values] = True

    def pairs(self, values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions in ``values`` and the probes with the same value there, a bounded number at a time."""
        at = np.flatnonzero(self.taken[values])
        firsts = np.searchsorted(self.values, values[at])
        counts = np.searchsorted(self.values, values[at], side="right") - firsts
        for part in np.array_split(np.arange(len(at)), int(counts.sum()) // 4_000_000 + 1):
            n = counts[part]
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            yield np.repeat(at[part], n), self.probes[np.repeat(firsts[part], n) + within]


class ItemIndex:
    """Fingerprints, shingles and shingle weights of benchmark items."""

    def __init__(self, ids: list[int], texts: pa.Array, least: float = SIMILARITY):
        self.ids, self.words = [], []
        for row, _, words, firsts in hashed_blocks(texts):
            for i in range(len(firsts) - 1):
                if firsts[i] < firsts[i + 1]:
                    self.ids.append(ids[row + i])
                    self.words.append(words[firsts[i]:firsts[i + 1]])
        self.shingles = [shingle_counts(w) for w in self.words]
        spread = Counter(s for shingles in self.shingles for s in shingles)
        self.weights = {s: 1 / n for s, n in spread.items()}
        probes = defaultdict(list)  # window length: (fingerprint, item, where the window begins in the item)
        for item, words in enumerate(self.words):
            length = max((n for n in LENGTHS if n <= COVER * len(words)), default=len(words))
            spare = len(words) - length
            places = {(length, start) for start in (*range(0, spare + 1, length), spare // 2, spare)}
            for length, start in sorted(places | self._tiles(words, least)):
                probes[length].append((window_fingerprints(running_sums(words[start:start + length]), length)[0], item, start))
        self.probes = {length: tuple(map(np.array, zip(*found))) for length, found in probes.items()}
        self.tables = {length: [BlockTable(found[0], block) for block in range(BLOCKS)] for length, found in self.probes.items()}

    def _tiles(self, words: np.ndarray, least: float) -> set[tuple[int, int]]:
        """Length and start of separate windows, more than there can be changes at an overlap of ``least``.

        A change costs the item the shingles around it and adds as many others.
        Four words between tiles, and at both ends, make every tile that a
        change reaches cost five shingles.
        """
        weights = np.array([self.weights[words[i:i + SHINGLE].tobytes()] for i in range(len(words) - SHINGLE + 1)])
        if len(weights) < SHINGLE or least <= 0:
            return set()
        cost = SHINGLE * least + np.convolve(weights, np.ones(SHINGLE), "valid").min()
        tiles = int((1 - least) * weights.sum() / cost + 1e-9) + 1
        gap = SHINGLE - 1
        room = (len(words) - gap) // tiles
        length = max((n for n in LENGTHS if n <= room - gap), default=0)
        return {(length, gap + k * room) for k in range(tiles)} if tiles > 1 and length else set()

    def similarity(self, item: int, window: np.ndarray) -> float:
        """Weighted overlap of an item's shingles with a window's."""
        own, other = self.shingles[item], shingle_counts(window)
        both = sum(self.weights.get(s, 1.0) * min(n, other[s]) for s, n in own.items() if s in other)
        either = sum(self.weights.get(s, 1.0) * max(own[s], other[s]) for s in own.keys() | other.keys())
        return both / either if either else 0.0

    def find(self, words: np.ndarray, firsts: np.ndarray, least: float) -> Iterator[tuple[int, int, int, float]]:
        """``(text, item, first word, similarity)`` of each contained item at its best place."""
        sums = running_sums(words)
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for length, (prints, items, starts) in self.probes.items():
            if len(words) < length:
                continue
            found = window_fingerprints(sums, length)
            blocks = found.view(np.uint16).reshape(-1, BLOCKS)
            near = [np.zeros((0, 3), dtype=np.int64)]  # bits apart, window, probe
            for block, table in enumerate(self.tables[length]):
                for window, probe in table.pairs(blocks[:, block]):
                    apart = np.bitwise_count(found[window] ^ prints[probe])
                    close = apart <= RADIUS
                    near.append(np.column_stack((apart[close], window[close], probe[close])))
            for _, w, p in np.unique(np.concatenate(near), axis=0):
                text = int(np.searchsorted(firsts, w, side="right")) - 1
                begin, item = int(w) - int(starts[p]), int(items[p])
                end = begin + len(self.words[item])
                if w + length > firsts[text + 1] or (text, item) in best and best[text, item][0] == 1:
                    continue
                begin, end = max(begin, int(firsts[text])), min(end, int(firsts[text + 1]))
                score = self.similarity(item, words[begin:end])
                if score >= least and score > best.get((text, item), (0,))[0]:
                    best[text, item] = (score, begin - int(firsts[text]))
        for (text, item), (score, begin) in sorted(best.items()):
            yield text, item, begin, score


def contained_items(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Items found in documents: ``doc_id, item_id, first_word, similarity``.

    One row per document and item, for the item's best place.  Letters A-Z
    count as lower case.  An item of fewer than five words must occur whole and
    unchanged.  Null and empty texts and items match nothing; copies of an item
    are found under each of their ids.
    """
    ship_package(documents.sparkSession)
    # `item_id` ranges cut the benchmark into slices of a bounded size.
    items = materialize(benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null"), "benchmark")
    slices = max(1, -(-items.count() // SLICE_ITEMS))
    found = None
    for part in range(slices):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == part).toArrow()
        index = documents.sparkSession.sparkContext.broadcast(ItemIndex(own["item_id"].to_pylist(), own["text"].combine_chunks(), similarity))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, _, words, firsts in hashed_blocks(batch.column(1)):
                    rows = [(batch.column(0)[row + text].as_py(), index.value.ids[item], begin, score)
                            for text, item, begin, score in index.value.find(words, firsts, similarity)]
                    yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["doc_id", "item_id", "first_word", "similarity"]), schema=_FOUND, preserve_index=False)

        hits = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "doc_id long, item_id long, first_word long, similarity double")
        found = hits if found is None else found.union(hits)
    return found


_FOUND = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("first_word", pa.int64()), ("similarity", pa.float64())])


def without_benchmark_items(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents that contain no benchmark item."""
    return without(documents, contained_items(documents, benchmark, similarity))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``benchmark`` item that a text of ``documents`` contains."""
    return contained_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
