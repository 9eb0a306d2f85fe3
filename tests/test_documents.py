import datetime as dt

from ratesignals.operators import documents as dc


def docs(spark, rows):
    return spark.createDataFrame(rows, "speech_id bigint, date string, text string")


def test_normalize_drops_undated_and_blank(spark):
    raw = docs(spark, [(1, "2024-06-01", "Inflation."), (2, "TBC", "x"), (3, "2024-06-02", "  "),
                       (4, "2024-06-03T10:00:00+02:00", "ok"), (5, "", "y")])
    got = {r["speech_id"]: r["date"] for r in dc.normalize_documents(raw).collect()}
    assert got == {1: dt.datetime(2024, 6, 1), 4: dt.datetime(2024, 6, 3, 10)}


def test_lookback_edges(spark):
    raw = docs(spark, [(1, "2024-06-01", "a"), (2, "2024-06-01T09:00", "b"),
                       (3, "2022-06-01", "c"), (4, "2022-05-31T23:59", "d")])
    norm = dc.normalize_documents(raw)
    assert {r[0] for r in dc.lookback_filter(norm, "2024-06-01", 0).select("speech_id").collect()} == {1}
    assert {r[0] for r in dc.lookback_filter(norm, "2024-06-01", 2).select("speech_id").collect()} == {1, 3}
    leap = dc.normalize_documents(docs(spark, [(1, "2023-02-28", "a"), (2, "2023-02-27", "b")]))
    assert [r[0] for r in dc.lookback_filter(leap, "2024-02-29", 1).select("speech_id").collect()] == [1]


def test_term_counts_whole_words_and_phrases(spark):
    text = ("Inflation and inflationary CPI; interest rates, the bank rate and rates. "
            "Consumer\nprices, ratepayers, hikes and tightening-bias hike_x.")
    got = dc.document_term_counts(dc.normalize_documents(docs(spark, [(1, "2024-01-01", text)]))).first()
    assert (got["inflation"], got["rate"], got["tightening"]) == (3, 3, 2)
    assert got["total_term_hits"] == 8


def test_monthly_counts_and_summary(spark):
    raw = docs(spark, [(1, "2024-06-03", "inflation inflation rate"), (2, "2024-06-20", "nothing"),
                       (3, "2024-07-01", "inflation")])
    monthly = dc.monthly_term_frequencies(dc.normalize_documents(raw))
    got = {r["month"].month: (r["speech_count"], r["inflation"], r["rate"]) for r in monthly.collect()}
    assert got == {6: (2, 2, 1), 7: (1, 1, 0)}
    summary = [tuple(r) for r in dc.term_summary(monthly).collect()]
    assert summary == [("inflation", 3, 1.0), ("rate", 1, 0.33), ("tightening", 0, 0.0)]
    empty = dc.term_summary(monthly.limit(0)).collect()
    assert [tuple(r) for r in empty] == [("inflation", 0, 0.0), ("rate", 0, 0.0),
                                         ("tightening", 0, 0.0)]


def test_summary_rounds_half_up(spark):
    monthly = spark.createDataFrame([(dt.date(2024, 1, 1), 8, 1, 0, 0, 1)],
                                    "month date, speech_count bigint, inflation bigint, "
                                    "rate bigint, tightening bigint, total_term_hits bigint")
    assert dc.term_summary(monthly).first()["mentions_per_speech"] == 0.13


def test_month_range_and_union(spark):
    norm = dc.normalize_documents(docs(spark, [(1, "2024-06-03", "a"), (2, "2023-01-20", "b")]))
    r = dc.corpus_month_range(norm).first()
    assert (r["first_month"], r["last_month"], r["documents"]) == ("2023-01", "2024-06", 2)
    empty = dc.corpus_month_range(norm.limit(0)).first()
    assert (empty["first_month"], empty["documents"]) == (None, 0)
    stacked = dc.union_batches([norm.drop("author"), norm.drop("description")])
    assert stacked.count() == 4 and stacked.where("author IS NULL").count() == 2
