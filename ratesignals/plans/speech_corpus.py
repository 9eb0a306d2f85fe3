"""The landing job for speeches: yearly ZIP archives to one table of documents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesignals.operators.archives import select_archive_member
from ratesignals.operators.documents import normalize_documents
from ratesignals.session import materialize
from ratesignals.sources import sinks
from ratesignals.sources import speech_archives as sa


@dataclass
class CorpusResult:
    documents: DataFrame
    archives: DataFrame


def chosen_members(members: DataFrame) -> DataFrame:
    """One row per archive: the member to read, its encoding, and a status.

    The status is that of ``select_archive_member``, or ``unreadable`` with the reason in
    ``fault`` where the archive or the chosen member can't be read.
    """
    chosen = select_archive_member(members).drop("archive_year")
    of_member = members.where("member_name is not null").groupBy("archive_id", "member_name").agg(F.any_value("encoding").alias("encoding"), F.any_value("fault").alias("member_fault"))
    of_archive = members.groupBy("archive_id").agg(
        F.any_value("archive").alias("archive"), F.any_value("archive_year").alias("archive_year"),
        F.max(F.when(F.col("member_name").isNull(), F.col("fault"))).alias("archive_fault"))
    joined = of_archive.join(chosen, "archive_id").join(of_member, ["archive_id", "member_name"], "left")
    fault = F.coalesce("archive_fault", F.when(F.col("status") == "ok", F.col("member_fault")))
    return joined.select("archive_id", "archive", "archive_year", "member_name", "encoding", fault.alias("fault"),
                         F.when(fault.isNotNull(), "unreadable").otherwise(F.col("status")).alias("status"))


def build_corpus(spark: SparkSession, path: str, out_dir: str) -> CorpusResult:
    """Reads every archive in ``path`` and writes ``documents`` and ``archives`` under ``out_dir``.

    ``documents`` has the dated, non-blank speeches of all archives in one schema, with
    ``archive``, ``archive_year`` and ``encoding``.  ``archives`` has one row per archive
    with its status and how many documents it gave.  An archive that can't be read
    gives none and doesn't stop the others.
    """
    base = out_dir.rstrip("/")
    chosen = materialize(chosen_members(materialize(sa.list_members(spark, path), "archive-members")), "chosen-members")
    readable = chosen.where("status = 'ok'")
    speeches = sa.read_speeches(spark, path, readable).join(F.broadcast(readable.select("archive_id", "archive", "archive_year", "encoding")), "archive_id")
    speeches = speeches.withColumn("speech_id", F.col("speech_id").try_cast("bigint"))
    sinks.write_parquet(normalize_documents(speeches, keep=["archive", "archive_year", "encoding"]), f"{base}/documents")
    documents = spark.read.parquet(f"{base}/documents")
    counts = documents.groupBy("archive").agg(F.count("*").alias("documents"))
    archives = chosen.drop("archive_id").join(counts, "archive", "left").na.fill(0, ["documents"])
    sinks.write_parquet(archives, f"{base}/archives")
    return CorpusResult(documents, spark.read.parquet(f"{base}/archives"))
