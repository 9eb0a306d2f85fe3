"""Secrets in every version of every document, found once per distinct text.

A text version is a *blob*, named by its SHA-256.  The *ledger* records which
rules, in which version, have been run over which blob, and what they found.
``scan_new`` runs only what the ledger lacks: new blobs against all rules, and
known blobs against new or changed rules.  ``locate`` joins the findings back to
every document that has the blob.  Findings name their rule's version, so those
of a replaced version stay in the ledger but no longer count.  ``update_ledger``
keeps a ledger in a folder.  All of it runs in Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratesignals.session import fresh_dir, materialize


@dataclass(frozen=True)
class Rule:
    """A pattern whose group ``group`` must have at least ``least`` characters."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 0

    @property
    def key(self) -> str:
        return f"{self.kind}:{self.version}"


RULES = (
    Rule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

LEDGER = "blob binary, rules array<string>, spans array<struct<kind: string, version: int, start: bigint, end: bigint>>"

#: Kinds that every scan has; others may be added to them.
BASE_KINDS = ("assign", "access", "hex")


def blob_id(text: str) -> Column:
    return F.unhex(F.sha2(F.col(text).cast("binary"), 256))


def scan_new(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for what ``ledger`` lacks: ``blob, rules, spans``.

    ``versions`` has a column ``text``; a null text counts as empty.  ``rules``
    lists the keys of the rules run, ``spans`` their findings as ``kind, version,
    start, end`` in characters, the end excluded.  Append the rows to the ledger.
    """
    blobs = versions.select(F.coalesce("text", F.lit("")).alias("text"))
    blobs = blobs.select(blob_id("text").alias("blob"), "text").groupBy("blob").agg(F.first("text").alias("text"))
    due = F.array(*[F.lit(rule.key) for rule in rules])
    if ledger is not None:
        seen = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
        blobs = blobs.join(seen, "blob", "left")
        due = F.array_except(due, F.coalesce("seen", F.array().cast("array<string>")))
    blobs = blobs.select("blob", "text", due.alias("due")).where(F.size("due") > 0)

    def matches(rule: Rule) -> Column:
        """What lies between matches, the matches, and the group that is measured."""
        pattern = F.lit(rule.pattern)
        found = F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"), F.lit(rule.least).alias("least"), F.arrays_zip(
            F.transform(F.split("text", rule.pattern), F.length).alias("gap"),
            F.transform(F.regexp_extract_all("text", pattern, 0), F.length).alias("size"),
            F.transform(F.regexp_extract_all("text", pattern, rule.group), F.length).alias("value")).alias("parts"))
        return F.when(F.array_contains("due", rule.key) & F.col("text").rlike(rule.pattern), found)

    scanned = materialize(blobs.select("blob", F.col("due").alias("rules"), F.filter(
        F.array(*map(matches, rules)), lambda m: m.isNotNull()).alias("found")), "scanned-blobs")
    parts = scanned.select("blob", F.explode("found").alias("f")).select("blob", "f.kind", "f.version", "f.least", F.posexplode("f.parts").alias("i", "part"))
    before = Window.partitionBy("blob", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("part.gap") + F.coalesce("part.size", F.lit(0))).over(before)
    spans = parts.withColumn("end", end).where("part.size is not null and part.value >= least")
    spans = spans.select("blob", F.struct("kind", "version", (F.col("end") - F.col("part.size")).alias("start"), "end").alias("span"))
    spans = spans.groupBy("blob").agg(F.collect_list("span").alias("spans"))
    return scanned.select("blob", "rules").join(spans, "blob", "left").withColumn(
        "spans", F.coalesce("spans", F.array().cast("array<struct<kind:string,version:int,start:bigint,end:bigint>>")))


def locate(documents: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """What ``rules`` found in every document: ``doc_id`` and ``found``, an array of spans.

    Spans are ordered by start, then by the order of ``rules``.  Documents
    without findings have an empty array; repeated rows each get theirs.
    """
    order = F.array(*[F.lit(rule.kind) for rule in rules])
    spans = ledger.where(F.size("spans") > 0).select("blob", F.explode("spans").alias("s"))
    found = spans.where(F.concat_ws(":", "s.kind", "s.version").isin(*[rule.key for rule in rules])).distinct().groupBy("blob").agg(F.sort_array(F.collect_list(
        F.struct(F.col("s.start").alias("start"), F.array_position(order, F.col("s.kind")).alias("rank"), F.col("s.end").alias("end"), F.col("s.kind").alias("kind")))).alias("found"))
    named = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).select("doc_id", blob_id("text").alias("blob"))
    return named.join(found, "blob", "left").select("doc_id", F.coalesce(
        "found", F.array().cast("array<struct<start:bigint,rank:bigint,end:bigint,kind:string>>")).alias("found"))


def update_ledger(versions: DataFrame, path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scans what the ledger in folder ``path`` lacks, adds it there, and returns the ledger.

    A folder that doesn't exist yet is an empty ledger.  If a run is repeated
    after it failed half-way, rows that are there twice do no harm.
    """
    spark = versions.sparkSession
    try:
        ledger = spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        ledger = None
    scan_new(versions, ledger, rules).write.mode("append").parquet(path)
    return spark.read.schema(LEDGER).parquet(path)


def document_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets in all ``documents``: counts by kind, and all spans as text.

    With the folder of a ``ledger``, later runs scan only texts and rules that are new to it.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = locate(documents, update_ledger(documents, ledger or fresh_dir(spark, "secret-ledger")))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size("found") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))
