"""The update job: a stored table of current observations, kept up to date by deliveries.

Each delivery adds only the keys that it holds.  Rows already stored stay where they
are, and reading the table picks the newest version of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesignals.operators import observations as obs
from ratesignals.operators import revisions as rev
from ratesignals.plans.observations import rate_records
from ratesignals.schema import TIDY_COLUMNS
from ratesignals.session import fresh_dir, materialize
from ratesignals.sources.runs import RunStore

QUARANTINE_DDL = "record_id bigint, source_file string, reason string"


def apply_delivery(records: DataFrame, store: RunStore) -> None:
    """Merges raw records into ``store``: its ``versions``, ``revisions`` log and ``quarantine``.

    Deliveries come in ``record_id`` order.  Records up to the last one applied are
    skipped, so applying a delivery again changes nothing.  Records with a bad value
    or period go to the quarantine.
    """
    applied = store.last_id()
    if applied is not None:
        records = records.where(F.col("record_id") > applied)
    checked = materialize(obs.checked_records(records), "delivery")
    last_id = checked.agg(F.max("record_id")).first()[0]
    if last_id is None:
        return
    accepted = rev.with_row_hash(obs.accepted_records(checked))
    versions = store.read("versions", rev.VERSIONS_DDL)
    run = store.start()
    store.write(run, "quarantine", obs.rejected_records(checked))
    store.write(run, "revisions", rev.revision_log(accepted, versions))
    store.write(run, "versions", rev.revised_versions(accepted, versions))
    store.publish(run, last_id)


def current_observations(store: RunStore) -> DataFrame:
    """The stored table: one row per series key with its newest version."""
    versions = rev.current_versions(store.read("versions", rev.VERSIONS_DDL))
    return versions.select("record_id", *TIDY_COLUMNS, "first_record_id", "revisions")


def apply_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the landed records up to the newest delivery, applies that one, and returns the table."""
    records = rate_records(spark, folder)
    store = RunStore(spark, fresh_dir(spark, "observations"))
    newest = records.agg(F.max_by("source_file", "record_id")).first()[0]
    start = records.where(F.col("source_file").eqNullSafe(newest)).agg(F.min("record_id")).first()[0]
    if start is not None:
        apply_delivery(records.where(F.col("record_id") < start), store)
        apply_delivery(records, store)
    return current_observations(store)
