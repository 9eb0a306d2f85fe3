"""Training corpus from raw documents, in five stages.

``STAGES`` lists them in order.  Each takes the session, the documents that the
stage before it kept, and the folder of the other tables.  ``run`` writes every
stage's result as Parquet and reads it again for the next, so a lost executor
never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratesignals.llm.decontamination import without_benchmark_items
from ratesignals.llm.line_duplicates import without_repeated_lines
from ratesignals.llm.near_duplicates import without_near_duplicates
from ratesignals.llm.packing import pack_documents
from ratesignals.llm.quality_classifier import good_documents
from ratesignals.session import materialize


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts lines that repeat an earlier line; a document left without text goes."""
    cut = without_repeated_lines(docs)
    return cut.where("lines_removed = 0 or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'").select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return without_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the remaining documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", quality),
    ("line dedup", repeated_lines),
    ("near-duplicate removal", near_duplicates),
    ("benchmark decontamination", benchmark_items),
    ("sequence packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed corpus made from the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
