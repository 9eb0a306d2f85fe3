import math
import random
import re
from collections import Counter

import pytest
from texts import ODD, prose

from ratesignals.llm import lexical_search
from ratesignals.llm.lexical_search import ranked_documents


def in_order(row):
    return str(row[0]), row[1]


def terms(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def brute_force(rows, items, best=20):
    docs = [(i, Counter(terms(t))) for i, t in rows]
    n, total = sum(bool(c) for _, c in docs), sum(c.total() for _, c in docs)
    held = Counter(t for _, c in docs for t in c)
    result = []
    for item_id, text in items:
        scores = []
        for doc_id, counts in docs:
            m = 100 - 25 + 25 * counts.total() * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scores.append((-score, doc_id))
        result += [(item_id, rank, doc_id, -minus) for rank, (minus, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return sorted(result, key=in_order)


@pytest.fixture
def search(spark, documents):
    def run(rows, items, parts=5, **options):
        items = spark.createDataFrame(items, "item_id long, text string")
        return sorted(map(tuple, ranked_documents(documents(rows).repartition(parts), items, **options).collect()), key=in_order)
    return run


def corpus(seed):
    """Common words, some rare ones, passages of some items, and copies that tie."""
    draw = random.Random(seed)
    common = prose(0, 30).split()
    rows = [(k, " ".join(draw.choices(common, range(1, 31), k=draw.randint(1, 60))) + " " + prose(k % 90, draw.randint(0, 25))) for k in range(400)]
    items = [(k, " ".join(draw.choices(common, k=8)) + " " + prose(k, 12)) for k in range(25)]
    return rows + [(1000 + k, items[k % 3][1].upper()) for k in range(70)], items


def test_ranks_equal_brute_force(search):
    for seed, best in ((1, 20), (2, 3), (3, 1)):
        rows, items = corpus(seed)
        assert search(rows, items, best=best) == brute_force(rows, items, best)


def test_bounds_skip_most_documents_and_pairs_tighten_them(spark, documents, monkeypatch):
    rows, items = corpus(4)
    queries = {}
    monkeypatch.setattr(lexical_search, "_best", lambda counted, found, *rest: queries.update({q.item_id: q for q in found}) or counted.selectExpr("1L", "1", "1L", "1L"))
    ranked_documents(documents(rows), spark.createDataFrame(items, "item_id long, text string"), 20)
    assert len(queries) == 25 and all((q.bounds[1:] >= q.bounds[:-1]).all() for q in queries.values())
    assert all(q.bounds[1] < q.reached for q in queries.values())


def test_several_passes_over_the_documents(search, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 10)
    rows, items = corpus(5)
    assert search(rows, items) == brute_force(rows, items)


def test_terms_are_ascii_letters_digits_and_all_else_beyond(search):
    rows = [(1, "Été-2024 a_b"), (2, "été"), (3, "ÉTÉ 2024\x00b"), (4, "x y"), (5, "x y")]
    items = [(1, "été"), (2, "B 2024"), (3, "x"), (4, "x Y"), (5, "?!"), (6, None)]
    assert search(rows, items) == brute_force(rows, items)


def test_odd_rows_clashing_columns_and_empty_tables(spark, documents, search):
    text = prose(2, 5)
    found = search(ODD, [(1, text), (1, text), (None, "word"), (2, "word")])
    assert [r[2] for r in found if r[0] is None] == [r[2] for r in found if r[0] == 2] == [9006]
    assert {r[2] for r in found if r[0] == 1} == {9004, 9005}
    assert search([], [(1, "a")]) == [] and search([(1, "a")], []) == []
    table = documents([(1, "a b"), (2, "b"), (None, "b")])
    for name in ("terms", "counts", "score", "item_id", "rank"):
        table = table.selectExpr("*", f"1 as {name}")
    rows = ranked_documents(table, spark.createDataFrame([(7, "b", 1)], "item_id long, text string, rank int")).collect()
    assert [(r.rank, r.doc_id) for r in rows] == [(1, 2), (2, None), (3, 1)]
