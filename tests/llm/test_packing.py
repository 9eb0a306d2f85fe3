import random
from collections import Counter, defaultdict

from texts import ODD, prose

from ratesignals.llm.packing import Sequences, pack_documents


def test_every_word_has_its_place_and_rules_hold(documents):
    rows = [(k, prose(k % 50, 5 + k * 13 % 240)) for k in range(200)] + [(900 + k, prose(3, 30)) for k in range(20)]
    placed = pack_documents(documents(rows), size=100).collect()
    words, sequences = defaultdict(list), defaultdict(list)
    for r in placed:
        words[r["doc_id"]].append((r["first_word"], r["n_words"]))
        sequences[r["sequence"]].append(r)
    for i, text in rows:
        at = 0
        for first, n in sorted(words[i]):
            assert first == at
            at += n
        assert at == len(text.split())
    for parts in sequences.values():
        parts.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in parts] == [sum(q["n_words"] for q in parts[:k]) for k in range(len(parts))]
        assert sum(r["n_words"] for r in parts) <= 100
        assert sum(r["doc_id"] >= 900 for r in parts) <= 1


def test_tightest_compatible_sequence_wins():
    open_sequences = Sequences(100, source_part=1.0)
    assert [open_sequences.place(n, 1, c)[0] for n, c in ((90, 1), (80, 2), (60, 4))] == [0, 1, 2]
    assert open_sequences.place(10, 1, 0) == (0, 90)
    assert open_sequences.place(15, 1, 2) == (2, 60)


def test_placement_equals_a_plain_search():
    """Every document goes where a search through all sequences finds least room."""
    draw = random.Random(3)
    own, sequences = Sequences(100, source_part=0.5), []  # per sequence: room, clusters, words per source
    for _ in range(600):
        words, source, cluster, others = draw.randint(1, 70), 1 << draw.randint(0, 3), draw.choice([0, 0, 1, 2, 4]), draw.choice([0, 10**6])
        limited = others >= sum(room for room, *_ in sequences)
        fit = [room for room, clusters, held in sequences
               if room >= words and not clusters & cluster and not (limited and held[source] + words > 50)]
        at, offset = own.place(words, source, cluster, others)
        if at == len(sequences):
            assert not fit
            sequences.append([100, 0, Counter()])
        else:
            assert sequences[at][0] == min(fit)
        assert offset == 100 - sequences[at][0]
        sequences[at][0] -= words
        sequences[at][1] |= cluster
        sequences[at][2][source] += words


def test_one_source_fills_its_sequences(documents):
    for share in (0, 5):  # other sources: none, or a fifth of the documents
        rows = documents([(k, prose(k, 5 + k * 13 % 60)) for k in range(300)])
        rows = rows.selectExpr("doc_id", "text", f"if({share} > 0 and doc_id % greatest({share}, 1) = 0, 'b', 'a') as source")
        placed = [r for r in pack_documents(rows, size=100).collect() if r["n_words"]]
        assert sum(r["n_words"] for r in placed) / 100 / len({r["sequence"] for r in placed}) > 0.95


def test_odd_rows_and_empty_table(documents):
    result = pack_documents(documents(ODD)).collect()
    assert {r["doc_id"] for r in result if r["sequence"] is None} == {9001, 9002, 9003}
    assert sum(r["doc_id"] == 9004 for r in result) == 2
    assert pack_documents(documents([])).count() == 0
