import csv
import io
import os
import random
import zipfile

import pytest

from ratesignals.operators import observations as obs
from ratesignals.plans.deliveries import ArchiveFaultsError, ingest_archives
from ratesignals.plans.ingest import ConflictingKeysError
from ratesignals.schema import RAW_FIELDS, RAW_HEADERS, TIDY_COLUMNS
from ratesignals.session import fresh_dir
from tests.rows import DEFAULT, RAW_DDL


def zipped(folder, member, rows, fields=RAW_FIELDS, archive=None):
    """Made-up delivery: one CSV of ``rows``, with its columns in the order of ``fields``."""
    text = io.StringIO()
    writer = csv.writer(text, lineterminator="\n")
    writer.writerow([RAW_HEADERS[RAW_FIELDS.index(f)] for f in fields])
    writer.writerows([["" if (v := dict(DEFAULT, **row)[f]) is None else v for f in fields] for row in rows])
    with zipfile.ZipFile(f"{folder}/{archive or member}.zip", "w") as out:
        out.writestr("readme.txt", "made up for a test")
        out.writestr(member, "\ufeff" + text.getvalue())


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


def test_one_order_over_all_archives(spark, folder):
    draw = random.Random(2)
    files = {name: [{"time_period": f"2021-{draw.randint(1, 12):02}", "obs_value": draw.choice(["1", "1", "", "1,5"])} for _ in range(n)]
             for name, n in (("b.csv", 30), ("B.csv", 25), ("aé.csv", 20), ("empty.csv", 0))}
    for k, (name, rows) in enumerate(files.items()):
        zipped(folder, name, rows, RAW_FIELDS[::-1] if k % 2 else RAW_FIELDS, archive=f"{9 - k}")
    places, raw = [], []
    for name in sorted(files):
        for k, row in enumerate(files[name], 1):
            places.append((name, k))
            raw.append((len(places), name, *["" if (v := dict(DEFAULT, **row)[f]) is None else v for f in RAW_FIELDS]))
    checked = obs.checked_records(spark.createDataFrame(raw, RAW_DDL))
    expected = sorted((*places[r.record_id - 1], *[r[c] for c in TIDY_COLUMNS], r.copies) for r in obs.deduplicate(obs.accepted_records(checked)).collect())

    result = ingest_archives(spark, folder, fresh_dir(spark, "t-out"), lenient=True)
    assert sorted(map(tuple, result.tidy.collect())) == expected
    rejected = {places[r.record_id - 1] for r in obs.rejected_records(checked).collect()}
    assert {(r.source_file, r.source_row) for r in result.quarantine.collect()} == rejected
    runs = {r.source_file: r for r in result.runs.collect()}
    assert {name: r.rows_read for name, r in runs.items()} == {name: len(rows) for name, rows in files.items()}
    for name, run in runs.items():
        assert run.rows_written == sum(row[0] == name for row in expected)
        assert run.duplicates_dropped == run.rows_read - run.rows_written - sum(place[0] == name for place in rejected)
    assert result.audit.count() == sum(r.missing_observation_rows for r in runs.values()) == sum("" == row[2 + TIDY_COLUMNS.index("obs_value")] for row in expected)


def test_every_fault_of_every_archive_is_named_and_nothing_is_published(spark, folder):
    zipped(folder, "good.csv", [{}])
    zipped(folder, "good.csv", [{}], archive="twin")
    zipped(folder, "short.csv", [{}], [f for f in RAW_FIELDS if f not in ("title", "freq")])
    zipped(folder, "notes.txt", [{}])
    zipped(folder, "damaged.csv", [{}])
    content = open(f"{folder}/damaged.csv.zip", "rb").read().replace(b"Northvale", b"Southvale")
    open(f"{folder}/damaged.csv.zip", "wb").write(content)
    open(f"{folder}/broken.zip", "wb").write(b"made up, not an archive")
    out = fresh_dir(spark, "t-out")
    with pytest.raises(ArchiveFaultsError) as error:
        ingest_archives(spark, folder, out, lenient=True)
    assert [archive for archive, _ in error.value.faults] == ["broken.zip", "damaged.csv.zip", "notes.txt.zip", "short.csv.zip", "short.csv.zip", "twin.zip"]
    assert "short.csv lacks FREQ:Frequency" in str(error.value) and "short.csv lacks TITLE:Title" in str(error.value)
    assert not os.path.exists(out)


def test_conflicts_stop_the_default_run(spark, folder):
    zipped(folder, "a.csv", [{"obs_value": "5.5"}])
    zipped(folder, "b.csv", [{"obs_value": "5.50"}])
    out = fresh_dir(spark, "t-out")
    with pytest.raises(ConflictingKeysError):
        ingest_archives(spark, folder, out)
    assert os.listdir(out) == ["conflicts"]
    assert ingest_archives(spark, folder, fresh_dir(spark, "t-out"), lenient=True).tidy.count() == 2
