import datetime as dt

from pyspark.sql import functions as F

from ratesignals.operators import documents as dc
from ratesignals.operators import stance as stn


def docs(spark, rows):
    raw = spark.createDataFrame(rows, "speech_id bigint, date string, text string, title string")
    return dc.normalize_documents(raw)


LONG = "Monetary policy remains restrictive for now, said the panel. "


def test_split_relevant_and_cap(spark):
    text = ("Short one. " + LONG + "The weather was pleasant in the city today indeed. "
            "We may ease policy soon if inflation falls further! 3 cuts? Maybe.")
    d = docs(spark, [(1, "2024-01-05", text, "t")])
    split = [(r["sentence_pos"], r["sentence"]) for r in stn.split_sentences(d).collect()]
    assert [p for p, _ in split] == [1, 2, 3]
    assert split[0][1] == LONG.strip()
    rel = [(r["sentence_pos"], r["relevant_pos"]) for r in stn.relevant_sentences(d).collect()]
    assert rel == [(1, 1), (3, 2)]
    assert stn.cap_sentences(d, 1).count() == 1
    assert stn.cap_sentences(d, None).count() == 2


def test_keyword_past_cut_is_not_relevant(spark):
    text = "A" + " filler" * 400 + " inflation."
    d = docs(spark, [(1, "2024-01-05", text, "t")])
    assert stn.split_sentences(d).count() == 1
    assert stn.relevant_sentences(d).count() == 0


def test_document_stance_ties_and_unknown(spark):
    rows = [(1, "hawkish", 0.9), (1, "dovish", 0.7), (2, "unknown", 0.7)]
    classified = spark.createDataFrame(rows, "speech_id bigint, label string, score double") \
        .withColumn("date", F.lit(dt.datetime(2024, 1, 2))) \
        .withColumn("month", F.lit(dt.date(2024, 1, 1))) \
        .withColumn("title", F.lit("t")).withColumn("author", F.lit("a")) \
        .withColumn("url", F.lit("u"))
    got = {r["speech_id"]: r for r in stn.document_stance(classified).collect()}
    assert (got[1]["dominant_stance"], got[1]["net_hawkish_score"], got[1]["sentence_count"]) == (
        "hawkish", 0.0, 2)
    assert abs(got[1]["average_confidence"] - 0.8) < 1e-12
    assert (got[2]["dominant_stance"], got[2]["hawkish_share"], got[2]["average_confidence"]) == (
        "unknown", 0.0, 0.7)
    monthly = stn.monthly_stance(stn.document_stance(classified)).first()
    assert (monthly["speech_count"], monthly["sentence_count"]) == (2, 2)


def test_normalised_labels(spark):
    raw = spark.createDataFrame([("LABEL_2", 0.5), ("Hawkish", None), ("", 0.2), (None, 0.1)],
                                "raw_label string, raw_score double")
    got = [(r["label"], r["score"]) for r in stn.normalize_predictions(raw).collect()]
    assert got == [("hawkish", 0.5), ("hawkish", 0.0), ("unknown", 0.2), ("unknown", 0.1)]


def test_classification_does_not_depend_on_batch_size(spark):
    text = " ".join([LONG, "We eased conditions as the slack grew in the economy overall.",
                     "Inflation was broadly stable over the whole of the last year."] * 5)
    d = docs(spark, [(i, "2024-01-05", text, "t") for i in range(1, 6)])
    capped = stn.cap_sentences(d, None).repartition(3)
    a = sorted(tuple(r) for r in stn.classify_sentences(capped, batch_size=1)
               .select("speech_id", "relevant_pos", "label", "score").collect())
    b = sorted(tuple(r) for r in stn.classify_sentences(capped, batch_size=32)
               .select("speech_id", "relevant_pos", "label", "score").collect())
    assert a == b and len(a) == 5 * 15
    assert {x[2] for x in a} == {"hawkish", "dovish", "neutral"}


def test_recent_scores_shorten_titles(spark):
    long_title = "x" * 86 + "   tail of a long title"
    rows = [(i, dt.datetime(2024, 1, 1 + i % 3), long_title if i == 2 else "short", "a",
             "neutral", 0.0, 0.5) for i in range(1, 15)]
    documents = spark.createDataFrame(rows, "speech_id bigint, date timestamp_ntz, title string, "
                                            "author string, dominant_stance string, "
                                            "net_hawkish_score double, average_confidence double")
    top = stn.recent_document_scores(documents).collect()
    assert len(top) == 12 and top[0]["speech_id"] == 2
    assert top[0]["short_title"] == "x" * 86 + "..."
