"""Spelling variants: words of the corpus that are one edit apart.

The vocabulary is composed, as an automaton, with a one-edit transducer and with
itself again: whatever the composition accepts is a pair of near words.

Two words that differ by one edit share their first half, or else all that follows
it.  So the vocabulary is dealt by the state that a word's first half leads to, and
once more, with the words reversed, by the state of the rest.  Each such state is the
initial state of a small automaton that holds the remaining letters.  It is minimised
and composed on its own, so that no task needs the whole vocabulary, and accepting
pairs are enumerated without ever comparing words that aren't near.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesignals.llm.joins import small_side
from ratesignals.session import materialize, ship_package

MIN_LETTERS, MIN_COUNT = 5, 3
#: Letters of a text handled at once, and distinct words counted before they are handed on.
SLICE, COUNTED = 1 << 20, 1 << 18

_RUN = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

State = tuple[bool, tuple[tuple[str, int], ...]]


def _slices(text: str) -> Iterator[str]:
    """Cuts a long text between runs of letters."""
    start = 0
    while len(text) - start > SLICE:
        end = start + SLICE
        run = _RUN.match(text, end)
        end = run.end() if run else end
        yield text[start:end]
        start = end
    yield text[start:]


def _word_counts(batches: Iterator[pa.RecordBatch], noise: int) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        kept = [w for w in counts if len(w) >= MIN_LETTERS]
        return pa.RecordBatch.from_arrays([pa.array(kept, pa.string()), pa.array([counts[w] for w in kept], pa.int64())], names=["word", "n"])

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            salt = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
            for part in _slices((text.as_py() or "").translate(_LOWER)):
                for word, n in Counter(_RUN.findall(part)).items():
                    if noise:
                        hashed = zlib.crc32(word.encode(), salt)
                        if hashed % noise == 0:
                            place = hashed % len(word)
                            word = word[:place] + word[place + 1:]
                    counts[word] += n
            if len(counts) >= COUNTED:
                yield counted()
                counts.clear()
    yield counted()


def vocabulary(documents: DataFrame, noise: int = 0, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: runs of Latin letters, A-Z lower-cased, that occur ``min_count`` times or more.

    With ``noise``, about one in so many different words of a document loses a
    letter, always the same one: made-up typing errors, for measuring how many
    variants are found.
    """
    counts = documents.select("doc_id", "text").mapInArrow(lambda batches: _word_counts(batches, noise), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def minimal_acceptor(words: list[str]) -> list[State]:
    """Smallest deterministic automaton of sorted distinct words; its last state is the initial one.

    A state says whether a word may end there and which letter leads where.
    Equal states are one, so words share endings as well as beginnings.
    """
    numbers: dict[State, int] = {}
    open_states: list[tuple[bool, list]] = [(False, [])]
    before = ""

    def close(depth: int) -> None:
        while len(open_states) > depth + 1:
            final, moves = open_states.pop()
            state = numbers.setdefault((final, tuple(moves)), len(numbers))
            open_states[-1][1].append((before[len(open_states) - 1], state))

    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(word, before)) if a != b), min(len(word), len(before)))
        close(shared)
        open_states.extend((False, []) for _ in word[shared:])
        open_states[-1] = (True, open_states[-1][1])
        before = word
    close(0)
    return [*numbers, (open_states[0][0], tuple(open_states[0][1]))]


def one_edit_pairs(states: list[State]) -> Iterator[tuple[str, str]]:
    """Pairs that the acceptor, composed with a one-edit transducer and itself, accepts, each once.

    Before the edit both sides are in the same state.  It replaces a letter or
    inserts one on the right; from there on both sides read the same letters.  In a
    run of equal letters only the last one counts as inserted.
    """
    moves = [dict(moves) for _, moves in states]
    ahead = [("", len(states) - 1)]
    while ahead:
        read, state = ahead.pop()
        after = [(read + a, p, read + b, q, "") for (a, p), (b, q) in combinations(moves[state].items(), 2)]
        after += [(read, state, read + a, p, a) for a, p in moves[state].items()]
        while after:
            left, p, right, q, inserted = after.pop()
            if states[p][0] and states[q][0]:
                yield left, right
            after += [(left + a, moves[p][a], right + a, moves[q][a], "") for a in moves[p].keys() & moves[q].keys() if a != inserted]
        ahead += [(read + a, p) for a, p in moves[state].items()]


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Composes each run of rows with the same initial state; rows come sorted by it."""
    rows = (row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in range(5))))
    found: dict[str, list] = defaultdict(list)
    for (reverse, length, start), group in groupby(rows, key=lambda row: row[:3]):
        counts = {rest: n for _, _, _, rest, n in group}
        if len(counts) == 1:
            continue
        cut = length // 2
        for left, right in one_edit_pairs(minimal_acceptor(sorted(counts))):
            if min(len(left), len(right)) + len(start) != length:
                continue  # found among shorter or longer words
            words = [(start + w)[::-1] if reverse else start + w for w in (left, right)]
            if reverse and words[0][:cut] == words[1][:cut]:
                continue  # found by the first half
            for (word, near), n in zip((words, words[::-1]), (counts[right], counts[left])):
                found["word"].append(word)
                found["near"].append(near)
                found["near_n"].append(n)
        if len(found["word"]) >= 10_000:
            yield pa.RecordBatch.from_pydict(found)
            found.clear()
    if found:
        yield pa.RecordBatch.from_pydict(found)


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for every two of ``words`` (``word, n``) that are one edit apart, both ways round."""
    length = F.char_length("word")
    # A word meets words of its own length, and one letter longer or shorter.
    dealt = words.withColumn("length", F.explode(F.array(length, length - 1))).withColumn("half", F.floor(F.col("length") / 2).cast("int"))
    forward = dealt.select(F.lit(False).alias("reverse"), "length", F.col("word").alias("read"), "half", "n")
    backward = dealt.select(F.lit(True).alias("reverse"), "length", F.reverse("word").alias("read"), (F.col("length") - F.col("half")).alias("half"), "n")
    states = forward.union(backward).select(
        "reverse", "length", F.expr("left(read, half)").alias("start"), F.expr("substring(read, half + 1)").alias("rest"), "n")
    keys = ["reverse", "length", "start"]
    return states.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_near_words, "word string, near string, near_n long")


def spelling_variants(words: DataFrame) -> DataFrame:
    """Form and root of every word: ``word, form, root, n, n_near, form_n``.

    ``words`` has distinct ``word`` and its count ``n``.  A word's form is the
    near word that occurs most often (the first in code-point order of several),
    if that is at least twice as often as the word itself.  Forms of forms lead to
    the ``root``; a word without a form is its own root.
    """
    ship_package(words.sparkSession)
    words = materialize(words.select("word", "n"), "vocabulary")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), F.col("near").alias("form"))).alias("best"))
    best = materialize(best.select("word", "n_near", "best.form", (-F.col("best.minus")).alias("form_n")), "near-words")
    has_form = F.col("form_n") >= 2 * F.col("n")
    forms = words.join(best, "word", "left").select(
        "word", F.when(has_form, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("form_n")).alias("form_n"))
    forms = materialize(forms, "forms")
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each turn doubles the steps taken, and counts at least double with a step: six turns at most
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(small_side(further), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        moved = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
        if not moved:
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def corpus_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants in the ``documents`` table, with about one word in 97 mistyped on purpose."""
    return spelling_variants(vocabulary(spark.read.parquet(f"{folder}/documents.parquet"), noise=97))
