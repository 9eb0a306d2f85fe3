import csv
import io
import zipfile

import pytest
from ratesignals.plans.speech_corpus import build_corpus
from ratesignals.session import fresh_dir

HEADER = ["speech_id", "date", "title", "description", "author", "url", "text"]
ODD_HEADER = [" Speech_ID ", "Publication_Date", "Title", "Description", "Author", "URL", "Content"]


def csv_bytes(header, rows, encoding="utf-8"):
    text = io.StringIO()
    csv.writer(text).writerows([header, *rows])
    return text.getvalue().encode(encoding)


@pytest.fixture
def land(tmp_path):
    """Writes a made-up archive of the given members."""
    def write(name, members):
        with zipfile.ZipFile(tmp_path / name, "w") as out:
            for member, content in members.items():
                out.writestr(member, content)
        return str(tmp_path)
    return write


def speech(i, text, date="2022-05-01"):
    return [i, date, "Outlook", "", "A. Writer", "", text]


def test_members_encodings_and_headers(spark, land):
    land("speeches_2022_0.zip", {
        "readme.txt": b"made up", "index.csv": csv_bytes(HEADER, []) + b" " * 9999,
        "speeches_2022.csv": b"\xef\xbb\xbf" + csv_bytes(HEADER, [speech(1, "Zürich, \"rates\"\nup 日本"), speech(2, "  "), speech(3, "x", "TBC")])})
    path = land("speeches_2023_0.zip", {"index.csv": csv_bytes(HEADER, []), "FULL.CSV": csv_bytes(ODD_HEADER, [speech(4, "Zürich", "2023-01-02T10:00:00"), ["5", "2023-01-03"]], "latin-1")})
    result = build_corpus(spark, path, fresh_dir(spark, "t-corpus"))
    found = {r.speech_id: (r.archive_year, str(r.date), r.text, r.author, r.encoding) for r in result.documents.collect()}
    assert found == {1: (2022, "2022-05-01 00:00:00", "Zürich, \"rates\"\nup 日本", "A. Writer", "utf-8"),
                     4: (2023, "2023-01-02 10:00:00", "Zürich", "A. Writer", "latin-1")}
    assert {r.archive: (r.member_name, r.status, r.documents) for r in result.archives.collect()} == {
        "speeches_2022_0.zip": ("speeches_2022.csv", "ok", 1), "speeches_2023_0.zip": ("FULL.CSV", "ok", 1)}
