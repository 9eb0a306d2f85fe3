import datetime as dt
import os
import random
import statistics
from collections import defaultdict

import pytest
from ratesignals.operators.speakers import speaker_stance
from ratesignals.operators.stance import document_stance, stance_counts
from ratesignals.plans import speeches
from ratesignals.session import fresh_dir

CLOSE = dict(abs=1e-9)


def test_speakers_equal_a_plain_version(spark):
    """Made-up speeches; one speaker is spelled in three ways, some have no name."""
    draw = random.Random(9)
    rows = [(k, dt.datetime(2020, 1, 1) + draw.randrange(1400) * dt.timedelta(days=1), draw.choice(["Ann  Lee", "ann lee", "ANN LEE ", "Bo Ek", None, " "]), draw.uniform(-1, 1))
            for k in range(300)]
    months, own, names = defaultdict(list), defaultdict(list), {}
    for k, date, author, score in sorted(rows, key=lambda r: (r[1], r[0])):
        months[date.year, date.month].append(score)
        if name := " ".join((author or "").split()):
            own[name.lower(), date.year].append((date, score))
            names[name.lower()] = name
    expected, last = [], {}
    for (key, year), speeches_ in sorted(own.items()):
        relative = statistics.mean(s - statistics.mean(months[d.year, d.month]) for d, s in speeches_)
        expected.append((names[key], year, len(speeches_), pytest.approx(statistics.mean(s for _, s in speeches_), **CLOSE), pytest.approx(relative, **CLOSE),
                         pytest.approx(relative - last[key], **CLOSE) if key in last else None))
        last[key] = relative
    table = spark.createDataFrame(rows, "speech_id long, date timestamp_ntz, author string, net_hawkish_score double").selectExpr("*", "trunc(date, 'month') as month")
    assert sorted(map(tuple, speaker_stance(table).collect()), key=lambda r: (r[0].lower(), r[1])) == expected


def test_stance_job_writes_what_it_counts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    result = speeches.stance_job(spark, speeches.recent_documents(spark, folder), fresh_dir(spark, "stance"))
    rows = result.sentences.collect()
    counts = defaultdict(lambda: defaultdict(int))
    for r in rows:
        counts[r.speech_id][r.label] += 1
    found = {r.speech_id: tuple(r)[1:] for r in stance_counts(result.sentences).collect()}
    assert rows and found == {k: (*(c[s] for s in ("hawkish", "dovish", "neutral")), sum(n for s, n in c.items() if s not in ("hawkish", "dovish", "neutral"))) for k, c in counts.items()}
    assert {r.speech_id: r.hawkish_sentences for r in result.documents.collect()} == {k: c["hawkish"] for k, c in counts.items()}
    assert result.documents.count() == document_stance(result.sentences).count() == sum(r.speech_count for r in result.monthly.collect())
    newest = [r.date for r in result.newest.collect()]
    assert len(newest) == min(12, len(counts)) and min(newest) >= sorted((r.date for r in result.documents.collect()), reverse=True)[len(newest) - 1]
