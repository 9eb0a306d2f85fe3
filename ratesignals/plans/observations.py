"""Observation jobs over a folder of landed tables.

Each function takes a session and the folder holding ``rate_records`` and
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratesignals.operators import observations as obs
from ratesignals.operators import series as sr
from ratesignals.operators.completeness import series_gaps
from ratesignals.plans.ingest import ingest_records
from ratesignals.schema import AUDIT_COLUMNS, PUBLISHED_DDL, RAW_FIELDS, SERIES_KEY
from ratesignals.session import fresh_dir
from ratesignals.sources import sinks
from ratesignals.sources.tables import read_table


def rate_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rate_records").select("record_id", "source_file", *RAW_FIELDS)


def accepted(spark: SparkSession, folder: str) -> DataFrame:
    return obs.accepted_records(obs.checked_records(rate_records(spark, folder)))


def deduplicated(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return obs.deduplicate(accepted(spark, folder), columns)


def series_rows(spark: SparkSession, folder: str, labels: list[str] | None = None) -> DataFrame:
    """Valid, dated observations with the ``labels`` columns, none by default."""
    columns = list(dict.fromkeys([*sr.SERIES_COLUMNS, *(labels or [])]))
    return sr.series_rows(deduplicated(spark, folder, columns), labels or [])


def series_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Frequencies at which each area has valid, dated observations."""
    return sr.recorded_frequencies(accepted(spark, folder))


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw text field of every record, cleaned as the tidy table stores it."""
    return obs.cleaned_fields(rate_records(spark, folder))


def split_code_label(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``CODE: Label`` field split into code and label."""
    return obs.code_label_fields(rate_records(spark, folder))


def normalize_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical decimal text of every observation value."""
    return obs.decimal_values(rate_records(spark, folder))


def period_start(spark: SparkSession, folder: str) -> DataFrame:
    """First day of every record's time period."""
    return obs.period_starts(rate_records(spark, folder))


def tidy_observations(spark: SparkSession, folder: str) -> DataFrame:
    """All records in the 26-column tidy layout, before deduplication."""
    return obs.tidy_observations(rate_records(spark, folder))


def dedupe_observations(spark: SparkSession, folder: str) -> DataFrame:
    """One row per set of identical tidy rows, with its first record id and copies."""
    return obs.published(deduplicated(spark, folder))


def conflicting_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Series keys delivered with different contents."""
    return obs.conflicting_duplicates(deduplicated(spark, folder, SERIES_KEY))


def missing_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of deduplicated rows without a usable value."""
    return obs.missing_observations(deduplicated(spark, folder))


def ingest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Counters of one ingest: read, rejected, written, duplicates, missing, conflicts."""
    checked = obs.checked_records(rate_records(spark, folder))
    return obs.ingest_metrics(obs.rejected_records(checked),
                              obs.deduplicate(obs.accepted_records(checked), SERIES_KEY))


def scan_tidy_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated rows with their parsed date and numeric value."""
    return obs.typed_observations(deduplicated(spark, folder))


def audit_series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every stretch of periods in which a rate series has no usable value."""
    return series_gaps(scan_tidy_typed(spark, folder))


def valid_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a usable number and a status other than missing."""
    return obs.valid_observations(obs.typed_observations(deduplicated(spark, folder)))


def available_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Area codes present in the data, with counts of all and of valid rows."""
    return obs.available_codes(deduplicated(spark, folder, ["ref_area_code", "obs_status_code"]))


def ingest_policy_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ingest job, run leniently, returning the published tidy table.

    The landed records carry a few conflicting repeats by design, so the
    strict default would stop; the lenient run publishes and still reports
    the conflicts in its metrics.
    """
    result = ingest_records(spark, read_table(spark, folder, "rate_records"), fresh_dir(spark, "ingest"),
                            lenient=True)
    return result.tidy


def sink_tidy_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated tidy rows written to a new Parquet folder and read back."""
    path = fresh_dir(spark, "tidy")
    sinks.write_parquet(obs.published(deduplicated(spark, folder)), path)
    return sinks.read_parquet(spark, path, PUBLISHED_DDL)


def sink_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The missing-value audit written as CSV with a header and read back as text."""
    path = fresh_dir(spark, "audit")
    sinks.write_csv(obs.missing_observations(deduplicated(spark, folder)), path)
    return sinks.read_csv(spark, path, AUDIT_COLUMNS)


def sink_json_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed observations written as JSON records and read back."""
    path = fresh_dir(spark, "typed-json")
    typed = obs.typed_observations(deduplicated(spark, folder))
    sinks.write_json_records(typed, path)
    return sinks.read_json_records(
        spark, path,
        "record_id bigint, freq_code string, ref_area_code string, period_date string, "
        "value double").select("record_id", "freq_code", "ref_area_code", "period_date", "value")
