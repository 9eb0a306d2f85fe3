import random
import re
from collections import Counter

from texts import ODD, prose

from ratesignals.llm.quality_rules import apply_quality_rules


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    often = Counter(windows)
    inside = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside),
            len(words) < 50 or 100 * len(inside) > 50 * len(words))


def test_counts_equal_plain_python(documents):
    rows = [*ODD, (1, "a b c a b c a b"), (2, "x\nx\n\n x\nx"), (3, (prose(1, 30) + "\n") * 3), (4, "é|ü #$  \U0001f600 <a>"), (5, "\x0ba\x0c b\r")]
    result = apply_quality_rules(documents(rows), documents([])).collect()
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert sorted((str(r["doc_id"]), tuple(r[c] for c in columns)) for r in result) == sorted((str(i), counts(t or "")) for i, t in rows)


def test_text_unlike_trusted_documents_goes(documents):
    vocabulary, draw = prose(0, 150).split(), random.Random(1)
    good = [(k, " ".join(draw.choices(vocabulary, k=200))) for k in range(300)]
    junk = [(1000 + k, text.replace(" ", " | ")) for k, text in good[:30]]
    docs = documents(good + junk)
    kept = {r["doc_id"] for r in apply_quality_rules(docs, docs.where("doc_id < 200")).where("kept").collect()}
    assert kept == set(range(300))
