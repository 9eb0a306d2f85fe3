"""Reader for landed speech archives: ZIP files that each hold one CSV of speeches.

A first pass lists the members of every archive and checks their CSV files: whether
they are whole, how they are encoded, and whether they have the needed columns.  With
that known, the second pass only reads members without a fault, in small batches.
"""

from __future__ import annotations

import codecs
import csv
import io
import sys
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesignals.operators.archives import MAX_ARCHIVE_BYTES, MAX_MEMBER_BYTES
from ratesignals.operators.documents import DATE_SYNONYMS, OPTIONAL_TEXT, TEXT_SYNONYMS, find_column
from ratesignals.session import ship_package
from ratesignals.sources.archives import archive_year_of, list_files

#: Accepted header names per column; the first three columns must be there.
COLUMNS = {"speech_id": ["speech_id"], "date": DATE_SYNONYMS, "text": TEXT_SYNONYMS} | {c: [c] for c in OPTIONAL_TEXT}
NEEDED = ["speech_id", "date", "text"]

BATCH_SPEECHES, CHUNK_BYTES = 500, 1 << 20

MEMBERS_DDL = "archive_id string, archive_bytes bigint, member_pos int, member_name string, member_bytes bigint, encoding string, fault string"


def _encoding(archive: zipfile.ZipFile, member: str) -> str:
    """UTF-8 if the whole member is, else Latin-1; damaged data raises ``BadZipFile``."""
    decoder, encoding = codecs.getincrementaldecoder("utf-8")(), "utf-8"
    with archive.open(member) as raw:
        while encoding == "utf-8":
            chunk = raw.read(CHUNK_BYTES)
            try:
                decoder.decode(chunk, final=not chunk)
            except UnicodeDecodeError:
                encoding = "latin-1"
            if not chunk:
                break
        while raw.read(CHUNK_BYTES):
            pass
    return encoding


def _records(archive: zipfile.ZipFile, member: str, encoding: str) -> Iterator[list[str]]:
    csv.field_size_limit(sys.maxsize)
    with archive.open(member) as raw:
        text = io.TextIOWrapper(raw, "utf-8-sig" if encoding == "utf-8" else encoding, newline="")
        yield from (record for record in csv.reader(text) if record)


def _listed_members(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for path, size, content in zip(frame["path"], frame["length"], frame["content"]):
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    members = archive.infolist()
                    if not members:
                        rows.append((path, size, None, None, None, None, None))
                    for place, member in enumerate(members):
                        encoding = fault = None
                        if member.filename.lower().endswith(".csv") and member.file_size <= MAX_MEMBER_BYTES:
                            try:
                                encoding = _encoding(archive, member.filename)
                                header = next(_records(archive, member.filename, encoding), [])
                                absent = [c for c in NEEDED if find_column(header, COLUMNS[c]) is None]
                                fault = f"no column for {', '.join(absent)}" if absent else None
                            except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError) as error:
                                fault = f"damaged: {error}"
                        rows.append((path, size, place, member.filename, member.file_size, encoding, fault))
            except zipfile.BadZipFile as error:
                rows.append((path, size, None, None, None, None, f"unreadable: {error}"))
        yield pd.DataFrame(rows, columns=["archive_id", "archive_bytes", "member_pos", "member_name", "member_bytes", "encoding", "fault"]).astype(
            {"member_pos": "Int32", "member_bytes": "Int64"})


def list_members(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """Every member of every archive, with the archive's name and the year in it.

    ``fault`` says what is wrong with a CSV member or, on a row without a member, with
    the whole archive.  An empty archive has such a row without a fault.  Archives over
    the size limit aren't opened and have one too.
    """
    ship_package(spark)
    files = list_files(spark, path, glob)
    opened = files.where(F.col("length") <= MAX_ARCHIVE_BYTES).select("path", "length", "content").mapInPandas(_listed_members, MEMBERS_DDL)
    unopened = files.where(F.col("length") > MAX_ARCHIVE_BYTES).select(F.col("path").alias("archive_id"), F.col("length").alias("archive_bytes"))
    members = opened.unionByName(unopened, allowMissingColumns=True)
    return members.withColumn("archive", F.substring_index("archive_id", "/", -1)).withColumn("archive_year", archive_year_of("archive"))


def _speeches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for path, content, member, encoding in frame[["path", "content", "member_name", "encoding"]].itertuples(index=False):
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                records = _records(archive, member, encoding)
                header = next(records)
                places = {c: header.index(found) for c, names in COLUMNS.items() if (found := find_column(header, names)) is not None}
                while batch := list(islice(records, BATCH_SPEECHES)):
                    columns = {c: [r[k] if k < len(r) else "" for r in batch] for c, k in places.items()}
                    yield pd.DataFrame({"archive_id": path} | {c: columns.get(c, [None] * len(batch)) for c in COLUMNS})


def read_speeches(spark: SparkSession, path: str, chosen: DataFrame, glob: str = "*.zip") -> DataFrame:
    """Speeches of the ``chosen`` members (``archive_id, member_name, encoding``) as text, with ``archive_id``."""
    ship_package(spark)
    # One narrow row per archive, and the driver lists all archives anyway.
    wanted = F.broadcast(chosen.select(F.col("archive_id").alias("path"), "member_name", "encoding"))
    files = list_files(spark, path, glob).where(F.col("length") <= MAX_ARCHIVE_BYTES).select("path", "content")
    return files.join(wanted, "path").mapInPandas(_speeches, "archive_id string, " + ", ".join(f"{c} string" for c in COLUMNS))
