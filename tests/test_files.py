import csv
import json
import zipfile

from ratesignals.plans import speeches
from ratesignals.schema import HEADER_TO_FIELD
from ratesignals.sources.archives import read_csv_any_encoding, read_zipped_records


def test_long_records_and_header_only_members(spark, tmp_path):
    header = ",".join(f'"{h}"' for h in HEADER_TO_FIELD)
    note = "n" * 3_000_000
    with zipfile.ZipFile(tmp_path / "delivery.zip", "w") as archive:
        archive.writestr("empty.csv", header)
        archive.writestr("full.csv", f"{header}\n{','.join(['x'] * (len(HEADER_TO_FIELD) - 1))},{note}\n")
    rows = read_zipped_records(spark, f"file://{tmp_path}").collect()
    assert [(r["source_file"], r["source_row"]) for r in rows] == [("full.csv", 1)]
    assert note in rows[0].asDict().values()


def test_encoding_is_chosen_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("title,text\nÉté,one\n".encode("latin-1"))
    (tmp_path / "b.csv").write_bytes("title,text\nÉté,\n".encode())
    found = {r["file_name"]: (r["encoding"], r["title"], r["text"]) for r in read_csv_any_encoding(spark, f"file://{tmp_path}", ["title", "text"]).collect()}
    assert found == {"a.csv": ("latin-1", "Été", "one"), "b.csv": ("utf-8", "Été", "")}


def test_only_archives_of_the_lookback_are_read(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    all_rows = speeches.speeches(spark, folder).select("speech_id", "archive_year").collect()
    found = speeches.scan_yearly_archives(spark, folder, "2024-06-30", 1)
    assert sorted(r.speech_id for r in found.collect()) == sorted(r.speech_id for r in all_rows if r.archive_year in (2023, 2024)) != []
    assert speeches.scan_yearly_archives(spark, folder, "1990-01-01", 1).count() == 0


def test_a_csv_file_is_parsed_in_order_from_many_parts(spark, tmp_path):
    """Made-up texts with quotes and line breaks, in a file that is read in several parts."""
    texts = [f'{i} "é",\r\nx\r\n\n{"y" * (i % 50)}\ry' for i in range(3000)]
    with open(tmp_path / "a b.csv", "w", encoding="latin-1", newline="") as out:
        csv.writer(out).writerows([["id", "text"], *enumerate(texts)])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        found = read_csv_any_encoding(spark, f"file://{tmp_path}", ["id", "text", "none"])
        # That source holds whole files.
        assert "binaryFile" not in found._jdf.queryExecution().toString()
        rows = sorted(found.collect(), key=lambda r: r["file_row"])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [tuple(r) for r in rows] == [("a b.csv", "latin-1", i + 1, str(i), text, None) for i, text in enumerate(texts)]
