"""The ingest job for delivered ZIP archives.

All archives are checked before any record is read.  Their records then have one order:
by file name, and by place within the file.  They are unpacked and tidied once, into a
staging table that splits into as many tasks as it needs, however large one archive is.
Nothing is published unless every check has passed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesignals.operators import observations as obs
from ratesignals.plans.ingest import ConflictingKeysError
from ratesignals.schema import AUDIT_COLUMNS, TIDY_COLUMNS
from ratesignals.session import materialize
from ratesignals.sources import archives as arc
from ratesignals.sources import sinks

PLACE = ["source_file", "source_row"]


class ArchiveFaultsError(ValueError):
    """Delivered archives can't be ingested; nothing was published.  ``faults`` has ``(archive, fault)`` pairs."""

    def __init__(self, faults: list[tuple[str, str]]):
        self.faults = faults
        super().__init__("; ".join(f"{archive}: {fault}" for archive, fault in faults))


@dataclass
class DeliveryResult:
    tidy: DataFrame
    audit: DataFrame
    quarantine: DataFrame
    runs: DataFrame


def _placed(rows: DataFrame) -> DataFrame:
    """``record_id`` as the two columns it is made of."""
    return rows.select(*[F.col(f"record_id.{c}").alias(c) for c in PLACE], *[c for c in rows.columns if c not in ("record_id", *PLACE)])


def archive_runs(members: DataFrame, checked: DataFrame, deduped: DataFrame) -> DataFrame:
    """Counters per archive member: every record read is rejected, dropped as a duplicate, or written."""
    read = checked.groupBy("source_file").agg(
        F.count("*").alias("rows_read"), F.count_if(F.col("bad_value") | F.col("bad_period")).alias("rows_rejected"))
    written = deduped.groupBy(F.col("record_id.source_file").alias("source_file")).agg(
        F.count("*").alias("rows_written"), F.count_if("_missing").alias("missing_observation_rows"))
    counts = members.select("archive", "source_file").join(read, "source_file", "left").join(written, "source_file", "left").na.fill(0)
    return counts.select("archive", "source_file", "rows_read", "rows_rejected", "rows_written",
                         (F.col("rows_read") - F.col("rows_rejected") - F.col("rows_written")).alias("duplicates_dropped"), "missing_observation_rows")


def ingest_archives(spark: SparkSession, path: str, out_dir: str, *, lenient: bool = False) -> DeliveryResult:
    """Reads every ZIP archive in ``path`` and writes the results under ``out_dir``.

    ``tidy`` has each distinct valid observation once, with the place of its first copy
    and its ``copies`` in all archives; ``audit`` those without a usable value;
    ``quarantine`` the place of each record with a bad value or period, and why; ``runs``
    the counters of each archive.

    Faulty archives raise ``ArchiveFaultsError`` with all faults of all archives.  Series
    keys that were delivered with different contents raise ``ConflictingKeysError``
    unless ``lenient``; they are listed in ``conflicts``.
    """
    members = materialize(arc.inspect_zipped_records(spark, path), "archive-members")
    faults = members.where("fault is not null").select("archive", "fault").orderBy("archive", "fault").collect()
    if faults:
        raise ArchiveFaultsError([tuple(row) for row in faults])
    records = arc.read_zipped_records(spark, path).withColumn("record_id", F.struct(*PLACE))
    checked = materialize(obs.checked_records(records), "delivered-records")
    deduped = materialize(obs.deduplicate(obs.accepted_records(checked)), "delivered-observations")

    base = out_dir.rstrip("/")
    if not lenient:
        conflicts = materialize(obs.conflicting_duplicates(deduped), "conflicts")
        total = conflicts.count()
        if total:
            sinks.write_parquet(conflicts, f"{base}/conflicts")
            raise ConflictingKeysError(total, f"{base}/conflicts")
    audit_columns = [*PLACE, *[c for c in AUDIT_COLUMNS if c != "record_id"]]
    sinks.write_csv(_placed(obs.missing_observations(deduped)), f"{base}/audit")
    sinks.write_parquet(_placed(obs.rejected_records(checked)), f"{base}/quarantine")
    sinks.write_parquet(archive_runs(members, checked, deduped), f"{base}/runs")
    sinks.write_parquet(_placed(deduped.select("record_id", *TIDY_COLUMNS, "copies")), f"{base}/tidy")
    return DeliveryResult(tidy=spark.read.parquet(f"{base}/tidy"), audit=sinks.read_csv(spark, f"{base}/audit", audit_columns),
                          quarantine=spark.read.parquet(f"{base}/quarantine"), runs=spark.read.parquet(f"{base}/runs"))
