"""Report jobs: code checks, series selection, snapshots and monthly moves.

Each function takes a session and the folder holding the landed tables and
returns a lazy DataFrame.  The observation table is the only large input;
requests, aliases and the codelist are joined to small per-series results,
so observation rows are shuffled once per job, never once per request.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesignals.operators import codes as cd
from ratesignals.operators import series as sr
from ratesignals.operators import structure as st
from ratesignals.plans.observations import available_codes, rate_records, series_frequencies, series_rows
from ratesignals.session import fresh_dir, materialize
from ratesignals.sources import sinks
from ratesignals.sources.tables import read_table

DEFAULT_AS_OF = "2026-12-01"


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_requests")


def _aliases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "code_aliases")


def codelist(spark: SparkSession, folder: str) -> DataFrame:
    return cd.codelist(read_table(spark, folder, "area_codes"))


def scan_codelist(spark: SparkSession, folder: str) -> DataFrame:
    """The stored area codelist with upper-case codes and display names."""
    return codelist(spark, folder)


def parse_code_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's comma list as cleaned, upper-case codes in typed order."""
    return cd.parse_code_lists(_requests(spark, folder))


def resolve_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Requested codes mapped through the alias table in one hop."""
    return cd.resolve_aliases(parse_code_lists(spark, folder), _aliases(spark, folder))


def validate_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved codes flagged as known or unknown to the codelist."""
    return cd.validate_codes(resolve_aliases(spark, folder), codelist(spark, folder))


def suggest_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Up to three codelist suggestions for every unknown requested code."""
    return cd.suggest_codes(validate_codes(spark, folder), codelist(spark, folder),
                            _aliases(spark, folder))


def check_code_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Status per requested code: unknown, no_data, no_valid_data or ok."""
    return cd.check_code_coverage(validate_codes(spark, folder), available_codes(spark, folder))


def request_code_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: whether it can run, with unknown and unusable codes."""
    coverage = check_code_coverage(spark, folder)
    return cd.request_code_status(_requests(spark, folder), coverage,
                                  suggest_codes(spark, folder))


def report_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: whether it can run, and every code that stops it, with the reason."""
    return cd.request_validation(_requests(spark, folder), check_code_coverage(spark, folder), suggest_codes(spark, folder))


def parse_structure_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct dataflow references named by the delivered records."""
    return st.dataflow_references(rate_records(spark, folder))


def dimension_codelists(spark: SparkSession, folder: str) -> DataFrame:
    """Area-dimension codelist reference of every stored structure message."""
    return st.dimension_codelists(read_table(spark, folder, "structure_messages"))


def codelist_from_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the area codelist that the records' dataflow uses."""
    matched, _ = st.codelist_for_dataflows(
        parse_structure_refs(spark, folder), read_table(spark, folder, "structure_messages"),
        codelist(spark, folder))
    return matched


def unresolved_dataflows(spark: SparkSession, folder: str) -> DataFrame:
    """Dataflows of the records without a usable area codelist."""
    _, unresolved = st.codelist_for_dataflows(
        parse_structure_refs(spark, folder), read_table(spark, folder, "structure_messages"),
        codelist(spark, folder))
    return unresolved


def choose_frequency(spark: SparkSession, folder: str, preferred: str = "D") -> DataFrame:
    """One frequency per area: the preferred one when it has valid data."""
    return sr.choose_frequency(series_frequencies(spark, folder), preferred)


def _chosen(spark: SparkSession, folder: str) -> DataFrame:
    """Series per request: each known code with valid data, at one frequency."""
    wanted = sr.known_request_codes(_requests(spark, folder), validate_codes(spark, folder))
    return sr.choose_frequency_per_request(wanted, series_frequencies(spark, folder))


def select_series(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows of each usable requested area at its chosen frequency."""
    return sr.select_series(series_rows(spark, folder), _chosen(spark, folder))


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested series: latest and previous value, change, age, attributes."""
    rows = series_rows(spark, folder, sr.LABEL_COLUMNS)
    return sr.latest_snapshot(rows, _chosen(spark, folder), _requests(spark, folder))


def series_since(spark: SparkSession, folder: str) -> DataFrame:
    """History of each requested series from the request's start date on."""
    rows = series_rows(spark, folder, ["ref_area"])
    return sr.series_since(rows, _chosen(spark, folder), _requests(spark, folder))


def latest_rates_all_areas(spark: SparkSession, folder: str,
                           as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Latest and previous rate of every area at its chosen frequency."""
    rows = series_rows(spark, folder, ["ref_area"])
    return sr.latest_rates_all_areas(rows, as_of, freqs=series_frequencies(spark, folder))


def keep_last_per_date(spark: SparkSession, folder: str) -> DataFrame:
    """One value per area and date, the last delivered row winning."""
    return sr.keep_last_per_date(
        sr.chosen_series(series_rows(spark, folder), freqs=series_frequencies(spark, folder)))


def monthly_last(spark: SparkSession, folder: str) -> DataFrame:
    """Last value of each area in each month it has data."""
    return sr.monthly_last(keep_last_per_date(spark, folder))


def monthly_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly area series with absent months carried forward."""
    return sr.monthly_gap_fill(monthly_last(spark, folder))


def monthly_moves_bps(spark: SparkSession, folder: str, start: str | None = None) -> DataFrame:
    """Month-on-month change of every area's rate in basis points."""
    begin = F.lit(start).cast("date") if start else None
    return sr.moves_from(series_rows(spark, folder), begin, freqs=series_frequencies(spark, folder))


@dataclass
class ReportResult:
    snapshot: DataFrame
    history: DataFrame
    validation: DataFrame
    text_signals: object | None = None
    text_error: str | None = None
    paths: dict[str, str] = field(default_factory=dict)


def report_job(spark: SparkSession, folder: str, out_dir: str,
               text_branch: Callable[[str, DataFrame], object] | None = None) -> ReportResult:
    """Validate every request, then write snapshots and histories of runnable ones.

    Requests with an empty list, unknown codes or codes without valid data
    are not runnable: they get no snapshot rows and are listed in the
    validation output with every unknown code and its suggestions.  The
    snapshot is written as CSV with a header and as JSON records, the
    history from each request's start date as JSON records.  ``text_branch``,
    when given, runs last with its own output folder and the report's valid
    dated observations; its failure is recorded in the result, written as
    ``text_status``, and never fails the report.
    """
    requests = _requests(spark, folder)
    # Snapshot, history and text branch all read these rows.
    rows = materialize(series_rows(spark, folder, sr.LABEL_COLUMNS), "report-series")
    chosen = materialize(_chosen(spark, folder), "report-choices")
    status = request_code_status(spark, folder)
    base = out_dir.rstrip("/")
    paths = {name: f"{base}/{name}" for name in
             ("validation", "snapshot", "snapshot_csv", "snapshot_json", "history",
              "history_json", "text", "text_status")}
    sinks.write_json_records(status, paths["validation"])
    validation = spark.read.json(paths["validation"], schema=status.schema)
    runnable = validation.where(F.col("runnable")).select("request_id")
    # Each result is computed once into Parquet; the CSV and JSON copies scan it.
    sinks.write_parquet(sr.latest_snapshot(rows, chosen, requests).join(
        runnable, "request_id", "left_semi"), paths["snapshot"])
    snapshot = spark.read.parquet(paths["snapshot"])
    sinks.write_csv(snapshot, paths["snapshot_csv"])
    sinks.write_json_records(snapshot, paths["snapshot_json"])
    sinks.write_parquet(sr.series_since(rows, chosen, requests).join(
        runnable, "request_id", "left_semi"), paths["history"])
    history = spark.read.parquet(paths["history"])
    sinks.write_json_records(history, paths["history_json"])
    text_result, text_error = None, None
    if text_branch is not None:
        try:
            text_result = text_branch(paths["text"], rows)
        except Exception as exc:
            # The optional branch is contained: its failure is reported, not raised.
            text_error = f"{type(exc).__name__}: {exc}"
        sinks.write_json_records(spark.createDataFrame([(text_error is None, text_error)], "complete boolean, error string"),
                                 paths["text_status"])
    return ReportResult(snapshot=snapshot, history=history, validation=validation,
                        text_signals=text_result, text_error=text_error, paths=paths)


def report_policy_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The whole report job; returns the snapshot rows of runnable requests."""
    from ratesignals.plans import speeches as sp

    def text_branch(path: str, rows: DataFrame):
        return sp.text_signal_job(spark, folder, path, series=rows)
    return report_job(spark, folder, fresh_dir(spark, "report"), text_branch).snapshot
