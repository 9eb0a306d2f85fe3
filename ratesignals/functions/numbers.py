"""Canonical decimal text, computed on strings.

A cast to a decimal type would pad every value to one scale and hide the
difference between ``5.5`` and ``5.50``; a cast to double would lose it too.
The canonical form is that of Python's ``format(Decimal(text), 'f')``: plain
notation, sign of negative values kept, surplus leading zeros dropped and the
written scale kept after the exponent has moved the point.

Intermediate values are named columns of staged projections, so each
regular expression runs once per row and the expression stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratesignals.functions.text import clean_text

NUMBER_PATTERN = r"^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?$"
NAN_PATTERN = r"^[nN][aA][nN]$"
INFINITY_PATTERN = r"^([+-]?)(?:[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])$"
# A value is written out in full, so its exponent is also the length of its
# text.  One cell of this many characters still fits a task's memory with ease;
# a number that needs more has no plain form and counts as not a number.
LONGEST_EXPONENT = 10_000_000


STRICT_NUMBER_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
EXPONENT_PATTERN = r"[eE]([+-]?[0-9]+)$"


def is_decimal_text(value: Column) -> Column:
    """Whether cleaned text is empty, NaN, an infinity or a decimal number.

    A compact predicate on its own, so that filters on validity stay cheap
    when the optimizer pushes them below the projection that builds the
    canonical text.
    """
    exponent = F.regexp_extract(value, EXPONENT_PATTERN, 1)
    bounded = (exponent == "") | F.coalesce(
        exponent.try_cast("long").between(-LONGEST_EXPONENT, LONGEST_EXPONENT), F.lit(False))
    return ((value == "") | value.rlike(NAN_PATTERN) | value.rlike(INFINITY_PATTERN)
            | (value.rlike(STRICT_NUMBER_PATTERN) & bounded))


def _strip_leading_zeros(c: Column) -> Column:
    return F.coalesce(F.nullif(F.regexp_replace(c, r"^0+", ""), F.lit("")), F.lit("0"))


def with_canonical_decimal(df: DataFrame, source: str, canonical: str = "canonical",
                           is_number: str | None = None, cleaned: bool = False) -> DataFrame:
    """Add the canonical decimal text of ``source`` and, optionally, a number flag.

    Empty text stays empty.  ``NaN`` in any case gives ``NaN``; ``inf`` and
    ``infinity`` give ``Infinity`` with the sign kept; text that is not a
    number gives null.

    The work is staged over a few projections, each naming its
    intermediate values, so every regular expression runs once per row and
    the optimizer never has to copy a large expression into another.
    """
    tmp = "__dec_"
    v, digits, scale, sign = (f"{tmp}v", f"{tmp}digits", f"{tmp}scale", f"{tmp}sign")
    value = F.col(source) if cleaned else clean_text(source)
    out = df.withColumn(v, value)
    groups = {name: F.regexp_extract(F.col(v), NUMBER_PATTERN, i)
              for i, name in enumerate(["sign", "int", "frac", "exp"], start=1)}
    exponent = F.when(groups["exp"] == "", F.lit(0)).otherwise(groups["exp"].try_cast("long"))
    exponent = F.when(exponent.between(-LONGEST_EXPONENT, LONGEST_EXPONENT), exponent.cast("int"))
    out = out.withColumns({
        sign: groups["sign"],
        digits: F.concat(groups["int"], groups["frac"]),
        scale: F.length(groups["frac"]) - exponent,
    })
    d, sc = F.col(digits), F.col(scale)
    whole_number = _strip_leading_zeros(
        F.concat(d, F.repeat(F.lit("0"), F.greatest(-sc, F.lit(0)))))
    padded = F.lpad(d, F.greatest(F.length(d), sc + 1), "0")
    split_at = F.greatest(F.length(d), sc + 1) - sc
    with_point = F.concat(_strip_leading_zeros(F.substring(padded, F.lit(1), split_at)),
                          F.lit("."), F.substring(padded, split_at + 1, sc))
    plain = F.concat(F.when(F.col(sign) == "-", F.lit("-")).otherwise(F.lit("")),
                     F.when(sc <= 0, whole_number).otherwise(with_point))
    infinity_sign = F.regexp_extract(F.col(v), INFINITY_PATTERN, 1)
    vc = F.col(v)
    result = (
        F.when(vc == "", F.lit(""))
        .when(vc.rlike(NAN_PATTERN), F.lit("NaN"))
        .when(vc.rlike(INFINITY_PATTERN),
              F.when(infinity_sign == "-", F.lit("-Infinity")).otherwise(F.lit("Infinity")))
        .when(is_decimal_text(vc), plain)
    )
    out = out.withColumn(canonical, result).drop(v, digits, scale, sign)
    if is_number:
        out = out.withColumn(is_number, F.col(canonical).isNotNull())
    return out
