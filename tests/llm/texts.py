"""Made-up texts for the tests, drawn from a fixed seed."""

import random

SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "ta", "vo", "shi", "per", "dan"]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words))


#: Rows that every operator must take: no text, no words, no id, a repeated row, a very long text.
ODD = [(9001, None), (9002, ""), (9003, " \n\t "), (None, prose(1, 60)), (9004, prose(2, 60)), (9004, prose(2, 60)), (9005, prose(3, 60_000)), (9006, "word")]
