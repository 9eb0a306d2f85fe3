"""Period and date parsing as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratesignals.functions.text import clean_text, collapse_whitespace

MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])$"
QUARTER_PATTERN = r"^([0-9]{4})-Q([1-4])$"
YEAR_PATTERN = r"^[0-9]{4}$"


def is_period_text(p: Column) -> Column:
    """Whether cleaned text is empty, a day-shaped value, a month, quarter or year."""
    return ((p == "") | ((F.length(p) == 10) & (F.substring(p, 5, 1) == "-")
                         & (F.substring(p, 8, 1) == "-"))
            | p.rlike(MONTH_PATTERN) | p.rlike(QUARTER_PATTERN) | p.rlike(YEAR_PATTERN))


def with_period_start(df: DataFrame, source: str, period: str = "time_period",
                      start: str = "period_start", is_period: str | None = None,
                      cleaned: bool = False) -> DataFrame:
    """Add the cleaned period and the first day of the period it names.

    Days (any ten characters with hyphens in places five and eight) pass
    through unchecked; months, quarters and years map to their first day;
    other shapes, such as weeks or half-years, have a null start.
    """
    out = df.withColumn(period, F.col(source) if cleaned else clean_text(source))
    p = F.col(period)
    quarter = F.regexp_extract(p, QUARTER_PATTERN, 2).try_cast("int")
    first_day = (
        F.when(p == "", F.lit(""))
        .when((F.length(p) == 10) & (F.substring(p, 5, 1) == "-")
              & (F.substring(p, 8, 1) == "-"), p)
        .when(p.rlike(MONTH_PATTERN), F.concat(p, F.lit("-01")))
        .when(p.rlike(QUARTER_PATTERN),
              F.concat(F.substring(p, 1, 4), F.lit("-"),
                       F.lpad((quarter * 3 - 2).cast("string"), 2, "0"), F.lit("-01")))
        .when(p.rlike(YEAR_PATTERN), F.concat(p, F.lit("-01-01")))
    )
    out = out.withColumn(start, first_day)
    if is_period:
        out = out.withColumn(is_period, F.col(start).isNotNull())
    return out


def to_calendar_date(text: Column | str) -> Column:
    """A ``YYYY-MM-DD`` string as a date; null when empty or impossible."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), c.try_cast("date"))


DOCUMENT_DATE_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:\.[0-9]{1,9})?)?"
    r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$"
)


def document_timestamp(raw: Column | str) -> Column:
    """Wall-clock ``timestamp_ntz`` of a document date.

    Accepts an ISO date (midnight), an ISO date-time with ``T`` or a space,
    and a date-time with a zone offset, whose offset is dropped.  Anything
    else, including impossible dates, is null.
    """
    text = collapse_whitespace(F.col(raw) if isinstance(raw, str) else raw)
    day = F.regexp_extract(text, DOCUMENT_DATE_PATTERN, 1)
    clock = F.regexp_extract(text, DOCUMENT_DATE_PATTERN, 2)
    seconds = F.regexp_extract(text, DOCUMENT_DATE_PATTERN, 3)
    stamp = F.concat(day, F.lit(" "),
                     F.when(clock == "", F.lit("00:00")).otherwise(clock),
                     F.when(seconds == "", F.lit(":00")).otherwise(seconds))
    return F.when(text.rlike(DOCUMENT_DATE_PATTERN), stamp.try_cast("timestamp_ntz"))
