from texts import ODD, prose

from ratesignals.llm.quality_classifier import good_documents, score_quality


def corpus(documents, spark):
    """Good texts, lists of fragments, and texts with made-up insults."""
    rows, labels = [], []
    for k in range(600):
        text = prose(k, 60)
        kind = k % 6
        if kind == 0:
            text = text.replace(" ", " | ")
        elif kind == 1:
            text = text.replace(" ", " zonk ", 1) + " blarg zonk"
        rows.append((k, text))
        labels.append((k, int(kind != 0), int(kind == 1)))
    return documents(rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_held_out_accuracy(spark, documents):
    docs, labels = corpus(documents, spark)
    scores = {r["doc_id"]: r["kept"] for r in score_quality(docs, labels.where("doc_id % 5 > 0")).collect()}
    right = [kept == (i % 6 > 1) for i, kept in scores.items() if i % 5 == 0]
    assert len(scores) == 600 and sum(right) >= 0.95 * len(right)


def test_odd_rows_and_missing_labels(spark, documents):
    docs, labels = corpus(documents, spark)
    assert score_quality(documents(ODD), labels).count() == len(ODD)
    assert score_quality(docs.union(documents(ODD)), labels).count() == 600 + len(ODD)
    assert good_documents(documents(ODD), labels.limit(0)).count() == len(ODD)
    assert score_quality(documents([]), labels).count() == 0
