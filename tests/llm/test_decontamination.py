import random
from collections import Counter

from texts import ODD, prose

from ratesignals.llm.decontamination import contained_items, without_benchmark_items


def test_planted_items_are_found_and_no_others(spark, documents):
    items = [(k, prose(k, 8 + 3 * k)) for k in range(45)] + [(50, None), (51, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(k, f"{prose(900 + k, 40)} {items[k][1].upper()} {prose(950 + k, 40)}") for k in range(45)]
    rows += [(100 + k, prose(2000 + k, 120)) for k in range(40)]
    rows.append((200, f"{prose(7005, 30)} changed {' '.join(items[30][1].split()[1:])} {prose(7006, 9)}"))
    found = {(r["doc_id"], r["item_id"]) for r in contained_items(documents(rows), benchmark).collect()}
    assert found == {(k, k) for k in range(45)} | {(200, 30)}
    kept = {r["doc_id"] for r in without_benchmark_items(documents(rows), benchmark).collect()}
    assert kept == {100 + k for k in range(40)}


def test_long_items_with_changed_middle_words_are_found(spark, documents):
    items = [(k, prose(k, 49 + 3 * k)) for k in range(60)]
    rows = []
    for k, text in items:
        words = text.split()
        changes = (len(words) - 4) // 45
        for c in range(changes):
            words[(2 * c + 1) * len(words) // (2 * changes)] = f"changed{c}"
        rows.append((k, f"{prose(900 + k, 40)} {' '.join(words)} {prose(980 + k, 40)}"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in contained_items(documents(rows), benchmark).collect()}
    assert found == {(k, k) for k, _ in items}


def test_findings_equal_a_comparison_at_every_place(spark, documents):
    """Items with up to three changed words, some of them too many to count."""
    draw = random.Random(11)
    items = [(k, prose(k, draw.randint(5, 110))) for k in range(60)]
    rows = []
    for k, text in items:
        words = text.split()
        for c in range(k % 4):
            words[draw.randrange(len(words))] = f"changed{c}"
        rows.append((k, f"{prose(900 + k, 20)} {' '.join(words)} {prose(980 + k, 20)}"))
    shingles = {k: Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)) for k, t in items for w in [t.split()]}
    spread = Counter(s for own in shingles.values() for s in own)

    def overlap(own, other):
        weight = lambda counts: sum(n / spread.get(s, 1) for s, n in counts.items())
        return weight(own & other) / weight(own | other)

    expected = set()
    for k, text in rows:
        words = text.split()
        for item, own in shingles.items():
            n = own.total() + 4
            if own.keys() & {tuple(words[i:i + 5]) for i in range(len(words) - 4)} and any(
                    overlap(own, Counter(tuple(words[i:i + 5]) for i in range(b, b + n - 4))) >= 0.8 for b in range(len(words) - n + 1)):
                expected.add((k, item))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in contained_items(documents(rows), benchmark).collect()} == expected
    assert 20 < len(expected) < 60


def test_odd_rows_and_empty_tables(spark, documents):
    benchmark = spark.createDataFrame([(1, prose(2, 60))], "item_id long, text string")
    assert [r["doc_id"] for r in contained_items(documents(ODD), benchmark).collect()] == [9004, 9004]
    assert contained_items(documents([]), benchmark).count() == 0
    assert contained_items(documents(ODD), benchmark.limit(0)).count() == 0
