import hashlib
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from texts import ODD, prose

from ratesignals.llm import exact_duplicates as ed


def normal(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_force(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(normal(text), []).append(doc_id)
    return sorted((i, max(groups[normal(t)]), len(groups[normal(t)]), i == max(groups[normal(t)]),
                   hashlib.sha256(normal(t).encode()).hexdigest()) for i, t in rows)


@given(st.sets(st.integers(0, 1 << 40)), st.integers(41, 60))
def test_golomb_codes_return_their_numbers(values, bits):
    values = np.array(sorted(values), dtype=np.int64)
    assert ed.golomb_decode(ed.golomb_encode(values, 1 << bits)).tolist() == values.tolist()


def test_golomb_codes_are_short():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 26, 100_000))
    assert len(ed.golomb_encode(values, 1 << 26)) * 8 / len(values) < 12


def test_groups_equal_brute_force(documents):
    rows = [(k, prose(k, 30)) for k in range(50)] + [(100 + k, prose(3, 30)) for k in range(300)]
    rows += [(500, prose(4, 30).upper()), (501, prose(4, 30) + " "), (502, "É"), (503, "é"), (504, ""), (505, None), (506, "x" * 3_000_000), (507, "X" * 3_000_000)]
    assert sorted(map(tuple, ed.exact_duplicate_groups(documents(rows).repartition(7)).collect())) == brute_force(rows)


def test_many_owners_and_lists_with_false_suspects(documents, monkeypatch):
    monkeypatch.setattr(ed, "LIST_ROWS", 16)
    monkeypatch.setattr(ed, "OWNER_ROWS", 20)
    monkeypatch.setattr(ed, "SPARE_BITS", 0)
    rows = [(k, prose(k % 150, 10)) for k in range(400)]
    assert sorted(map(tuple, ed.exact_duplicate_groups(documents(rows)).collect())) == brute_force(rows)


def test_repeated_and_missing_ids(documents):
    rows = [(1, "a b"), (1, "a b"), (1, "c"), (None, "A b"), (None, "d"), (None, "d"), (2, "c")]
    found = ed.exact_duplicate_groups(documents(rows)).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in found) == [
        ("1", "1", 3, False), ("1", "1", 3, True), ("1", "2", 2, False), ("2", "2", 2, True),
        ("None", "1", 3, False), ("None", "None", 2, False), ("None", "None", 2, True)]


def test_odd_rows_clashing_columns_and_empty_table(documents):
    table = documents(ODD)
    for name in ("digest", "row", "count", "size", "_id", "owner"):
        table = table.selectExpr("*", f"1 as {name}")
    assert ed.exact_duplicate_groups(table).count() == len(ODD)
    assert ed.exact_duplicate_groups(documents([])).count() == 0
