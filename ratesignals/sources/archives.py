"""Readers for landed CSV files, zipped or plain, as DataFrames of strings.

Archives are listed with Spark's ``binaryFile`` source and decoded on the
executors, plain files are read as lines; one task parses one file, so
parallelism follows the number of files.  Rows are emitted in bounded record
batches; neither a ZIP member nor a plain file is held whole.  Cells are read
literally: empty cells are empty strings and ``NA`` or ``NaN`` stay text.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import unquote

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesignals.schema import HEADER_TO_FIELD, RAW_FIELDS
from ratesignals.session import ship_package

BATCH_RECORDS = 10_000
#: Records that may hold whole speeches.
BATCH_TEXTS = 1_000


def _header_names(first_line: bytes) -> list[str]:
    text = first_line.decode("utf-8-sig", errors="replace").rstrip("\r\n")
    return next(csv.reader([text])) if text else []


def _string_batches(stream, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Record batches of a headerless UTF-8 CSV stream with every column as text.

    Records may be of any length; empty lines are skipped, and a record with too
    few cells is filled up with empty ones.
    """
    csv.field_size_limit(sys.maxsize)
    text = io.TextIOWrapper(stream, encoding="utf-8", errors="replace", newline="")
    records = (row for row in csv.reader(text) if row)
    while rows := list(islice(records, BATCH_RECORDS)):
        columns = zip(*([*row, *[""] * (len(names) - len(row))][:len(names)] for row in rows))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], names=names)


def _csv_members(archive: zipfile.ZipFile) -> list[str]:
    return [m for m in archive.namelist() if m.lower().endswith(".csv")]


def _zipped_record_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for content in frame["content"]:
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                for member in _csv_members(archive):
                    with archive.open(member) as raw:
                        names = _header_names(raw.readline())
                        fields = [HEADER_TO_FIELD.get(n.strip(), None) for n in names]
                        position = 0
                        for batch in _string_batches(raw, [f"c{i}" for i in range(len(names))]):
                            out = {"source_file": [member] * batch.num_rows,
                                   "source_row": list(range(position + 1,
                                                            position + 1 + batch.num_rows))}
                            position += batch.num_rows
                            by_field = {f: batch.column(i).to_pylist()
                                        for i, f in enumerate(fields) if f}
                            for f in RAW_FIELDS:
                                out[f] = by_field.get(f, [None] * batch.num_rows)
                            yield pd.DataFrame(out)


ZIPPED_RECORD_DDL = ("source_file string, source_row bigint, "
                     + ", ".join(f"{c} string" for c in RAW_FIELDS))


def list_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def read_zipped_records(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """Rate records from zipped flat CSV deliveries, as strings in file order.

    Every CSV member of every archive under ``path`` yields one row per
    record with ``source_file`` (the member name), ``source_row`` (1-based)
    and the 18 raw fields; a field whose header is absent is null.  Each
    archive is read by one task, so callers with few, large archives should
    repartition the result before heavy work.
    """
    ship_package(spark)
    files = list_files(spark, path, glob).select("content")
    return files.mapInPandas(_zipped_record_rows, ZIPPED_RECORD_DDL)


def _zipped_headers(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for path, content in zip(frame["path"], frame["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                for member in _csv_members(archive):
                    with archive.open(member) as raw:
                        rows.append((path, member, [n.strip() for n in _header_names(raw.readline())]))
        yield pd.DataFrame(rows, columns=["archive_path", "source_file", "header"])


def read_zipped_headers(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """The header of every CSV member of every archive: only first lines are read."""
    ship_package(spark)
    files = list_files(spark, path, glob).select("path", "content")
    return files.mapInPandas(
        _zipped_headers, "archive_path string, source_file string, header array<string>")


def missing_required_columns(headers: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Per file: every required header it lacks, in schema order (empty when complete)."""
    wanted = F.array(*[F.lit(h) for h in (required or list(HEADER_TO_FIELD))])
    missing = F.filter(wanted, lambda h: ~F.array_contains(F.col("header"), h))
    return headers.select("archive_path", "source_file", missing.alias("missing_columns"))


def _parsed_lines(columns: list[str]):
    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(sys.maxsize)
        lines = (line for frame in frames for line in zip(frame["path"], frame["encoding"], frame["text"]))
        for (path, encoding), of_file in groupby(lines, key=itemgetter(0, 1)):
            names = [n.strip() for n in _header_names(next(of_file)[2].encode("utf-8"))]
            places = {n: i for i, n in enumerate(names)}
            # A lone carriage return ends a line too.
            pieces = (piece for _, _, text in of_file for piece in (io.StringIO(text + "\n", newline="") if "\r" in text else [text + "\n"]))
            records, position = (r for r in csv.reader(pieces) if r), 0
            while rows := list(islice(records, BATCH_TEXTS)):
                out = {"file_name": unquote(path.rsplit("/", 1)[-1]), "encoding": encoding, "file_row": range(position + 1, position + 1 + len(rows))}
                position += len(rows)
                for c in columns:
                    k = places.get(c)
                    out[c] = [None if k is None else r[k] if k < len(r) else "" for r in rows]
                yield pd.DataFrame(out)
    return parse


def read_csv_any_encoding(spark: SparkSession, path: str, columns: list[str],
                          glob: str = "*.csv") -> DataFrame:
    """CSV files decoded as UTF-8, or as Latin-1 when a whole file is not UTF-8.

    Returns ``file_name``, ``encoding``, ``file_row`` and the named columns
    as text.  The choice is made per file, never per row.

    A first pass checks the lines of all files, in parts.  The second brings each
    file's lines to one task, in order, and parses them as they come, so a file may
    be larger than memory.
    """
    ship_package(spark)
    lines = spark.read.option("lineSep", "\n").option("pathGlobFilter", glob).text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), "value")
    # One narrow row per file, and the driver lists all files anyway.
    checked = lines.groupBy("path").agg(F.bool_and(F.is_valid_utf8("value")).alias("utf8")).collect()
    files = spark.createDataFrame([(r.path, "utf-8" if r.utf8 else "latin-1", i) for i, r in enumerate(checked)],
                                  "path string, encoding string, place int")
    text = F.when(F.col("encoding") == "utf-8", F.col("value")).otherwise(F.decode(F.col("value").cast("binary"), "ISO-8859-1"))
    ordered = (lines.join(F.broadcast(files), "path").repartitionById(max(len(checked), 1), F.col("place"))
               .sortWithinPartitions("path", "block", "line").select("path", "encoding", text.alias("text")))
    ddl = "file_name string, encoding string, file_row bigint, " + ", ".join(
        f"{c} string" for c in columns)
    return ordered.mapInPandas(_parsed_lines(columns), ddl)


def archive_year_of(file_name: str = "file_name"):
    """The four-digit year in a yearly file name such as ``speeches_2024.csv``."""
    return F.regexp_extract(F.col(file_name), r"([0-9]{4})", 1).try_cast("int")


def _inspected_archives(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for path, content in zip(frame["path"], frame["content"]):
            name = path.rsplit("/", 1)[-1]
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    damaged, members = archive.testzip(), _csv_members(archive)
                    faults = [f"{damaged} is damaged"] if damaged else [] if members else ["no CSV member"]
                    rows += [(name, None, fault) for fault in faults]
                    for member in () if damaged else members:
                        with archive.open(member) as raw:
                            header = {n.strip() for n in _header_names(raw.readline())}
                        missing = [f"{member} lacks {h}" for h in HEADER_TO_FIELD if h not in header]
                        rows += [(name, member, fault) for fault in missing or [None]]
            except (zipfile.BadZipFile, NotImplementedError, RuntimeError) as error:
                rows.append((name, None, f"unreadable: {error}"))
        yield pd.DataFrame(rows, columns=["archive", "source_file", "fault"])


def inspect_zipped_records(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """``archive, source_file, fault``: every CSV member, with a row for each fault of it or of its archive.

    A sound member has one row, without a fault.  Faults are an archive that can't be
    read, damaged data, no CSV member, a missing required column, and a member name
    that several archives share.
    """
    ship_package(spark)
    found = list_files(spark, path, glob).select("path", "content").mapInPandas(
        _inspected_archives, "archive string, source_file string, fault string")
    shared = (found.where("source_file is not null").groupBy("source_file").agg(F.array_sort(F.collect_set("archive")).alias("archives"))
              .where(F.size("archives") > 1)
              .select(F.element_at("archives", -1).alias("archive"), "source_file",
                      F.concat("source_file", F.lit(" is also in "), F.col("archives")[0]).alias("fault")))
    return found.unionByName(shared)
