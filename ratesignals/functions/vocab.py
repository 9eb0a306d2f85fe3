"""Policy vocabularies and the whole-word patterns built from them.

A word is whole when no letter, digit or underscore touches it on either
side.  Patterns are matched against lower-cased text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHAR = r"[\p{L}\p{N}_]"

# Term families counted per document: each maps a family to its words and phrases.
TERM_FAMILIES = {
    "inflation": ["inflation", "inflationary", "consumer price", "consumer prices",
                  "price stability", "cpi"],
    "rate": ["policy rate", "policy rates", "interest rate", "interest rates",
             "bank rate", "bank rates", "rate", "rates"],
    "tightening": ["tighten", "tightens", "tightened", "tightening", "tighter", "hike",
                   "hikes", "hiked", "hiking", "restrictive"],
}

# Vocabulary that makes a sentence relevant to monetary policy.
RELEVANCE_VOCABULARY = [
    "inflation", "inflationary", "price stability", "consumer price", "consumer prices",
    "cpi", "policy rate", "policy rates", "interest rate", "interest rates", "bank rate",
    "bank rates", "monetary policy", "policy stance", "tighten", "tightens", "tightened",
    "tightening", "tighter", "hike", "hikes", "hiked", "hiking", "restrictive", "ease",
    "eases", "eased", "easing", "accommodative", "stimulus", "rate cut", "rate cuts",
    "lower rate", "lower rates", "disinflation", "downside risk", "downside risks", "slack",
]


def whole_word_pattern(words: list[str]) -> str:
    """Java regex matching any of ``words`` as a whole word, longest first.

    Longest-first alternation makes a phrase win over a word it contains, so
    ``interest rates`` counts once and not also as ``rates``.
    """
    ordered = sorted(dict.fromkeys(w.lower() for w in words), key=lambda w: (-len(w), w))
    body = "|".join(re.escape(w).replace("\\ ", " ") for w in ordered)
    return f"(?<!{WORD_CHAR})(?:{body})(?!{WORD_CHAR})"


def family_patterns(families: dict[str, list[str]] | None = None) -> dict[str, str]:
    return {name: whole_word_pattern(words)
            for name, words in (families or TERM_FAMILIES).items()}


def count_hits(text: Column, pattern: str) -> Column:
    """Non-overlapping left-to-right matches of ``pattern`` in lower-cased text."""
    return F.coalesce(F.regexp_count(F.lower(text), F.lit(pattern)), F.lit(0)).cast("long")


def mentions_any(text: Column, words: list[str] | None = None) -> Column:
    return F.lower(text).rlike(whole_word_pattern(words or RELEVANCE_VOCABULARY))
