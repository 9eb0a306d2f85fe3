"""Statistical-exchange structure references and stored structure messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratesignals.functions import clean_text

# AGENCY:ID(VERSION), anything after the closing bracket ignored.
REFERENCE_PATTERN = r"^([^:()]+):([^:()]+)\(([^)]+)\)"
# The same reference as the part of a URN after '='.
URN_PATTERN = r"=([^:()=]+):([^:()]+)\(([^)]+)\)"

STRUCTURE_MESSAGE_SCHEMA = (
    "struct<data: struct<"
    "dataflows: array<struct<id: string, structure: string>>, "
    "dataStructures: array<struct<id: string, dataStructureComponents: struct<"
    "dimensionList: struct<dimensions: array<struct<id: string, "
    "localRepresentation: struct<enumeration: string>>>>>>>>>"
)


def reference_parts(text: Column, pattern: str = REFERENCE_PATTERN) -> Column:
    """Struct ``(agency, id, version)`` of a reference, null when malformed."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, pattern, i)
    return F.when(F.coalesce(text.rlike(pattern), F.lit(False)),
                  F.struct(part(1).alias("agency"), part(2).alias("id"),
                           part(3).alias("version")))


def reference_text(agency: Column, ident: Column, version: Column) -> Column:
    return F.concat(agency, F.lit(":"), ident, F.lit("("), version, F.lit(")"))


def dataflow_references(records: DataFrame) -> DataFrame:
    """Distinct dataflows named by the records, with their record counts."""
    refs = (records.where(clean_text("structure") == "dataflow")
            .select(reference_parts(clean_text("structure_id")).alias("r"))
            .where(F.col("r").isNotNull()))
    return (refs.groupBy(F.col("r.agency").alias("agency"), F.col("r.id").alias("flow_id"),
                         F.col("r.version").alias("version"))
            .agg(F.count(F.lit(1)).alias("records")))


def dimension_codelists(messages: DataFrame, dimension: str = "REF_AREA") -> DataFrame:
    """Per message: the codelist reference of ``dimension``, or nulls.

    Follows the first dataflow to the data structure its URN names, then to
    the dimension, then parses that dimension's enumeration URN.
    """
    body = F.from_json("body", STRUCTURE_MESSAGE_SCHEMA)
    staged = messages.select("message_id", "dataflow", body.alias("m"))
    flow = F.get(F.col("m.data.dataflows"), 0)
    structure_ref = reference_parts(flow["structure"], URN_PATTERN)
    matching = F.filter(F.col("m.data.dataStructures"), lambda s: s["id"] == structure_ref["id"])
    dims = F.get(matching, 0)["dataStructureComponents"]["dimensionList"]["dimensions"]
    dim = F.get(F.filter(dims, lambda d: d["id"] == dimension), 0)
    codelist = reference_parts(dim["localRepresentation"]["enumeration"], URN_PATTERN)
    return staged.select(
        "message_id", "dataflow",
        codelist["agency"].alias("codelist_agency"),
        codelist["id"].alias("codelist_id"),
        codelist["version"].alias("codelist_version"))


def codelist_for_dataflows(flows: DataFrame, messages: DataFrame,
                           codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Codes of the area codelist each dataflow uses, and dataflows lacking one.

    Returns ``(codes, unresolved)``: the first has one row per dataflow and
    code; the second lists dataflows with no message, no codelist, or a
    codelist without stored codes.
    """
    dims = dimension_codelists(messages).where(F.col("codelist_id").isNotNull()).select(
        "dataflow",
        reference_text(F.col("codelist_agency"), F.col("codelist_id"),
                       F.col("codelist_version")).alias("codelist"))
    keyed = flows.select("agency", "flow_id", "version",
                         reference_text(F.col("agency"), F.col("flow_id"),
                                        F.col("version")).alias("dataflow"))
    resolved = keyed.join(dims, "dataflow")
    matched = (resolved.join(codes, "codelist")
               .select("agency", "flow_id", "version", "code", "name").distinct())
    usable = dims.join(codes.select("codelist").distinct(), "codelist", "left_semi")
    unresolved = keyed.join(usable, "dataflow", "left_anti").select("agency", "flow_id", "version")
    return matched, unresolved
