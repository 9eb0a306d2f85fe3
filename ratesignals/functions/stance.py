"""Stance label expressions: readable predictions and the dominant stance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the default three-class stance model and their readable names.
MODEL_LABELS = {"LABEL_0": "neutral", "LABEL_1": "dovish", "LABEL_2": "hawkish"}

STANCES = ["hawkish", "dovish", "neutral"]


def readable_label(raw_label: Column, label_map: dict[str, str] | None = None) -> Column:
    """Model label to a lower-case stance; blank or missing becomes ``unknown``."""
    mapping = label_map or MODEL_LABELS
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    mapped = F.try_element_at(lookup, raw_label)
    return (F.when(raw_label.isNull() | (F.trim(raw_label) == ""), F.lit("unknown"))
            .otherwise(F.coalesce(mapped, F.lower(raw_label))))


def readable_score(raw_score: Column) -> Column:
    return F.coalesce(raw_score.cast("double"), F.lit(0.0))


def dominant_stance(hawkish: Column, dovish: Column, neutral: Column) -> Column:
    """The stance with the most sentences; ties go hawkish, dovish, neutral."""
    top = F.greatest(hawkish, dovish, neutral)
    return (F.when(top <= 0, F.lit("unknown"))
            .when(hawkish == top, F.lit("hawkish"))
            .when(dovish == top, F.lit("dovish"))
            .otherwise(F.lit("neutral")))
