"""Native Column expressions: no Python runs per row."""

from ratesignals.functions.numbers import with_canonical_decimal
from ratesignals.functions.periods import document_timestamp, to_calendar_date, with_period_start
from ratesignals.functions.stance import dominant_stance, readable_label, readable_score
from ratesignals.functions.text import clean_text, collapse_whitespace, is_blank, split_code_label

__all__ = [
    "clean_text",
    "collapse_whitespace",
    "document_timestamp",
    "dominant_stance",
    "is_blank",
    "readable_label",
    "readable_score",
    "split_code_label",
    "to_calendar_date",
    "with_canonical_decimal",
    "with_period_start",
]
