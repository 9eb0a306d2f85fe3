"""The ingest job: raw policy-rate records to a published tidy table.

Steps: check the required raw fields, tidy every record, quarantine records
whose value or period is malformed, deduplicate, stop on conflicting keys
unless the run is lenient, then write the tidy table (Parquet), the
missing-value audit (CSV with header), the quarantine and one metrics row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ratesignals.operators import observations as obs
from ratesignals.schema import AUDIT_COLUMNS, PUBLISHED_DDL
from ratesignals.sources import sinks


class MissingColumnsError(ValueError):
    """The delivered records lack required exchange fields."""


class ConflictingKeysError(ValueError):
    """Series keys occur with different contents; nothing was published."""

    def __init__(self, total: int, path: str):
        self.total = total
        self.path = path
        super().__init__(f"{total} series keys have conflicting versions; {path} lists them")


@dataclass
class IngestResult:
    tidy: DataFrame
    audit: DataFrame
    quarantine: DataFrame
    metrics: DataFrame
    paths: dict[str, str]


def ingest_records(spark: SparkSession, records: DataFrame, out_dir: str, *,
                   lenient: bool = False) -> IngestResult:
    """Run the ingest over ``records`` and write every output under ``out_dir``.

    Conflicting keys fail the run before anything is published: all of them are
    written to ``conflicts``, which the error names.  A lenient run publishes anyway.
    """
    missing = obs.missing_required_fields(records.columns)
    if missing:
        raise MissingColumnsError("missing required columns: " + ", ".join(missing))

    base = out_dir.rstrip("/")
    checked = obs.checked_records(records)
    deduped = obs.deduplicate(obs.accepted_records(checked)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not lenient:
            conflicts = obs.conflicting_duplicates(deduped)
            total = conflicts.count()
            if total:
                sinks.write_parquet(conflicts, f"{base}/conflicts")
                raise ConflictingKeysError(total, f"{base}/conflicts")
        paths = {name: f"{base}/{name}" for name in ("tidy", "audit", "quarantine", "metrics")}
        sinks.write_parquet(obs.published(deduped), paths["tidy"],
                            sort_within=["ref_area_code", "period_start"])
        sinks.write_csv(obs.missing_observations(deduped), paths["audit"])
        sinks.write_parquet(obs.rejected_records(checked), paths["quarantine"])
        quarantine = spark.read.parquet(paths["quarantine"])
        sinks.write_parquet(obs.ingest_metrics(quarantine, deduped), paths["metrics"])
    finally:
        deduped.unpersist()

    return IngestResult(
        tidy=sinks.read_parquet(spark, paths["tidy"], PUBLISHED_DDL),
        audit=sinks.read_csv(spark, paths["audit"], AUDIT_COLUMNS),
        quarantine=spark.read.parquet(paths["quarantine"]),
        metrics=spark.read.parquet(paths["metrics"]),
        paths=paths,
    )
