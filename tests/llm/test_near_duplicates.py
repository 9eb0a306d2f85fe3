import random
import re

from texts import ODD, prose

from ratesignals.llm.joins import components
from ratesignals.llm.near_duplicates import near_duplicate_groups, without_near_duplicates


def edited(text: str, edits: int, seed: int) -> str:
    draw, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


def brute_force(rows):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 2]) for k in range(max(len(words) - 1, 1))} if words else set()
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {i: (len(sets[i]), top(i)) for i in ids}


def test_groups_equal_brute_force(documents):
    rows = [(k, prose(k, 80)) for k in range(1, 40)]
    rows += [(100 + k, edited(prose(5, 80), k % 8, k)) for k in range(60)]          # near copies of one text
    rows += [(200 + k, f"{prose(77, 25)} {prose(1000 + k, 12)}") for k in range(60)]  # one common passage, unlike otherwise
    rows += [(300 + k, prose(6, 80).upper()) for k in range(5)] + [(400, "word"), (401, "Word"), (402, ""), (403, None)]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(documents(rows)).collect()}
    assert found == brute_force(rows)


def test_odd_rows_and_empty_table(documents):
    result = near_duplicate_groups(documents(ODD)).collect()
    assert len(result) == len(ODD)
    assert [r["kept"] for r in result if r["doc_id"] is None] == [True]
    assert {r["component_id"] for r in result if r["doc_id"] == 9004} == {9004}
    assert near_duplicate_groups(documents([])).count() == 0


def test_one_document_of_a_group_stays(documents):
    rows = [(1, prose(1, 90)), (2, prose(2, 90)), (3, prose(1, 90)), (4, edited(prose(2, 90), 1, 0))]
    assert sorted(r["doc_id"] for r in without_near_duplicates(documents(rows)).collect()) == [1, 2]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(50)] + [(100, 101)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(edges).collect()}
    assert found == {k: 0 for k in range(51)} | {100: 100, 101: 100}
