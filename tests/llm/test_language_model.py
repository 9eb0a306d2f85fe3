import math
import re
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
from texts import ODD, prose

from ratesignals.llm.elias_fano import Sequence, pack, unpack
from ratesignals.llm.language_model import DISCOUNT, FILE_BYTES, build, planes, score, summed


def test_sequences_answer_like_sorted_arrays():
    draw = np.random.default_rng(3)
    for top, n in ((10, 50), (1 << 20, 3000), (1 << 63, 5000), (5, 1)):
        values = np.sort(draw.integers(0, top, n, dtype=np.uint64))
        data = np.frombuffer(pack({"s": Sequence.encode(values)}), dtype=np.uint8)
        sequence = unpack(data)["s"]
        assert (sequence.get(np.arange(n)) == values).all()
        asked = np.concatenate([values, draw.integers(0, top, 500, dtype=np.uint64)])
        assert (sequence.successor(asked) == np.searchsorted(values, asked)).all()


def test_scores_equal_a_plain_model(spark, documents):
    train = [(k, " ".join(prose(k % 15, 40).split()[:10 + k])) for k in range(40)]
    asked = [*train[:5], (100, prose(3, 20) + " unseen " + prose(4, 10)), (101, ""), (102, None)]
    tokens = lambda text: [*re.findall(r"[^\x20\x09-\x0D]+", text or ""), None]
    grams = {n: Counter() for n in (1, 2, 3)}
    for _, text in train:
        sequence = [None, *tokens(text)]
        grams[1].update((t,) for t in sequence[1:])
        for n in (2, 3):
            grams[n].update(tuple(sequence[k:k + n]) for k in range(len(sequence) - n + 1))
    total, kinds = sum(grams[1].values()), len(grams[1])

    def p(gram):
        if len(gram) == 1:
            return (grams[1][gram] + 0.5) / (total + 0.5 * (kinds + 1))
        kept = {g: c for g, c in grams[len(gram)].items() if g[:-1] == gram[:-1]}
        if not kept:
            return p(gram[1:])
        seen = grams[len(gram) - 1][gram[:-1]]
        return max(kept.get(gram, 0) - DISCOUNT, 0) / seen + (1 - sum(c - DISCOUNT for c in kept.values()) / seen) * p(gram[1:])

    table = spark.createDataFrame([(i, t, False) for i, t in asked], "doc_id long, text string, held_out boolean")
    found = {r["doc_id"]: r for r in score(table, build(documents(train))).collect()}
    for i, text in asked:
        sequence = [None, *tokens(text)]
        wanted = sum(math.log10(p(tuple(sequence[max(0, k - 2):k + 1]))) for k in range(1, len(sequence)))
        assert abs(found[i]["score"] - wanted) <= 0.02 * len(sequence)
        assert math.isclose(found[i]["base_score"], sum(math.log10(p((t,))) for t in sequence[1:]))


def test_odd_rows_and_empty_table(spark, documents):
    table = documents(ODD).selectExpr("doc_id", "text", "false as held_out")
    assert score(table, build(table)).count() == len(ODD)
    assert score(table, build(table.limit(0))).count() == len(ODD)
    assert score(table.limit(0), build(table)).count() == 0


def test_looking_up_many_numbers_takes_little_more_memory_than_the_answer():
    values = np.arange(1_000_000, dtype=np.uint64) * np.uint64(3)
    sequence = Sequence.encode(values)
    tracemalloc.start()
    try:
        assert (sequence.find(values) == np.arange(len(values))).all()
        assert tracemalloc.get_traced_memory()[1] < 4 * values.nbytes
    finally:
        tracemalloc.stop()


def test_merging_the_ngrams_of_a_file_takes_little_memory():
    draw = np.random.default_rng(5)
    rows, size = 8, FILE_BYTES // 6 // 8  # a word and its space take about six bytes
    steps = [draw.integers(1, 1 << 40, size, dtype=np.uint64) for _ in range(rows)]
    group = pd.DataFrame({"keys": [planes(s) for s in steps], "counts": [planes(np.ones(size, dtype=np.uint32))] * rows})
    tracemalloc.start()
    try:
        keys, counts = summed(group)
        assert tracemalloc.get_traced_memory()[1] < 128 << 20
    finally:
        tracemalloc.stop()
    assert (keys == np.unique(np.concatenate([np.cumsum(s) for s in steps]))).all() and counts.sum() == rows * size
