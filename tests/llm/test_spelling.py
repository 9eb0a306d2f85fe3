import random
import re
import zlib
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st
from texts import ODD, prose

from ratesignals.llm import spelling


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_counts(rows, noise):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if noise and h % noise == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    return {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}


def plain_variants(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = []
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, counts[word], len(near[word]), counts[form[word]] if form[word] else None))
    return sorted(rows)


@given(st.sets(st.text("abc", max_size=5), min_size=1, max_size=40))
def test_composition_accepts_exactly_the_near_pairs(words):
    words = sorted(words)
    states = spelling.minimal_acceptor(words)
    found = sorted(tuple(sorted(pair)) for pair in spelling.one_edit_pairs(states))
    assert found == sorted((a, b) for a in words for b in words if a < b and one_edit(a, b))


def test_equal_endings_share_their_states():
    assert len(spelling.minimal_acceptor(sorted(a + b + "ing" for a in "abcd" for b in "xyz"))) == 6


def test_variants_equal_brute_force(documents):
    draw = random.Random(1)
    words = ["".join(draw.choices("abcé", k=draw.randint(4, 8))) for _ in range(500)]
    rows = [(k, " ".join(draw.choices(words, k=60)) + ". Shiperlo ÉCOLE-" + prose(k, 20)) for k in range(120)]
    counts = plain_counts(rows, 5)
    found = spelling.spelling_variants(spelling.vocabulary(documents(rows), noise=5))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == plain_variants(counts)
    assert any(r[1] for r in plain_variants(counts))


def test_chains_of_forms_lead_to_one_root(spark):
    chain = ["abcdefgh"[:3] + "x" * k + "defgh" for k in range(12)]
    words = spark.createDataFrame([(w, 3 * 2**k) for k, w in enumerate(chain)], "word string, n long")
    assert {r.root for r in spelling.spelling_variants(words).collect()} == {chain[-1]}


def test_a_very_long_text_counts_whole(documents, monkeypatch):
    monkeypatch.setattr(spelling, "SLICE", 50)
    text = prose(1, 4000) + " " + "q" * 700
    assert [s for part in spelling._slices(text) for s in re.findall("[a-z]+", part)] == re.findall("[a-z]+", text)
    endless = "z" * 200_000
    found = {r.word: r.n_near for r in spelling.spelling_variants(spelling.vocabulary(documents([(k, endless + "a" * (k % 2)) for k in range(8)]))).collect()}
    assert found == {endless: 1, endless + "a": 1}


def test_odd_rows_clashing_columns_and_empty_table(documents):
    table = documents(ODD)
    for name in ("word", "n", "length", "form"):
        table = table.selectExpr("*", f"1 as {name}")
    assert spelling.spelling_variants(spelling.vocabulary(table)).count() > 0
    assert spelling.spelling_variants(spelling.vocabulary(documents([]))).count() == 0
