from decimal import Decimal, InvalidOperation

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from ratesignals.functions import clean_text, is_blank, split_code_label
from ratesignals.functions.numbers import with_canonical_decimal
from ratesignals.functions.periods import document_timestamp, with_period_start


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_clean_text_collapses_unicode_space(spark):
    values = [None, "  a   b c\u001f ", "x\t\ny", "plain"]
    got = [r[0] for r in one_column(spark, values).select(clean_text("v")).collect()]
    assert got == ["", "a b c", "x y", "plain"]


def test_blank_texts_are_told_without_rewriting_them(spark):
    spaces = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
    found = one_column(spark, [None, "", spaces, f"{spaces}x", "\u200b"]).select(is_blank("v"))
    assert [r[0] for r in found.collect()] == [True, True, True, False, False]
    assert "regexp_replace" not in found._jdf.queryExecution().toString()


def test_split_code_label(spark):
    df = one_column(spark, ["US: United States", "a: b: c", "Target rate.", None])
    code, label = split_code_label("v")
    got = [tuple(r) for r in df.select(code, label).collect()]
    assert got == [("US", "United States"), ("a", "b: c"), ("Target rate.", ""), ("", "")]


CASES = {
    "5.50": "5.50", "+05.50": "5.50", ".5": "0.5", "5.": "5", "1e-3": "0.001",
    "1.50E+1": "15.0", "1E+2": "100", "-0.0": "-0.0", "nan": "NaN", "inf": "Infinity",
    "-Infinity": "-Infinity", "": "", " 5.25E+00 ": "5.25",
    "5,25": None, "n.a.": None, "1_000": None, "4.5%": None, "NaN ": "NaN",
    "1e1001": "1" + "0" * 1001, "1.5e-2147483647": None, "-nan": None, "1e99999999999999999999": None,
}


def canonical(spark, values):
    df = with_canonical_decimal(one_column(spark, values), "v", "c", "ok")
    return {r["v"]: (r["c"], r["ok"]) for r in df.collect()}


def test_canonical_decimal_examples(spark):
    got = canonical(spark, list(CASES))
    for raw, want in CASES.items():
        assert got[raw] == (want, want is not None), raw


@settings(max_examples=40, deadline=None)
@given(st.lists(st.from_regex(r"[+-]?[0-9]{0,4}(\.[0-9]{0,4})?([eE][+-]?[0-9]{1,2})?",
                              fullmatch=True), min_size=1, max_size=20))
def test_canonical_decimal_agrees_with_python(spark, values):
    got = canonical(spark, values)
    for v in values:
        try:
            want = format(Decimal(v), "f") if v else ""
        except InvalidOperation:
            want = None
        assert got[v][0] == want, v


def test_period_start(spark):
    values = ["2024-01", "2024-Q3", "2024", "2024-13", "2024-S1", "2024-W05",
              "2024-13-45", "", " 2024-02-29 "]
    df = with_period_start(one_column(spark, values), "v", is_period="ok")
    got = [(r["period_start"], r["ok"]) for r in df.collect()]
    assert got == [("2024-01-01", True), ("2024-07-01", True), ("2024-01-01", True),
                   (None, False), (None, False), (None, False), ("2024-13-45", True),
                   ("", True), ("2024-02-29", True)]


def test_document_timestamp(spark):
    values = ["2024-06-01", "2024-06-01T09:30", "2024-06-01 09:30:15",
              "2020-06-29 10:00:00+02:00", "", "TBC", "31/02/2024", "2024-02-30"]
    got = [r[0] for r in one_column(spark, values).select(
        F.date_format(document_timestamp("v"), "yyyy-MM-dd HH:mm:ss")).collect()]
    assert got == ["2024-06-01 00:00:00", "2024-06-01 09:30:00", "2024-06-01 09:30:15",
                   "2020-06-29 10:00:00", None, None, None, None]
