"""Policy-rate observations: tidy layout, checks, deduplication and audits.

Everything here is one narrow projection or an aggregation; the only wide
step is the shuffle by series key inside :func:`deduplicate`, which both the
duplicate removal and the conflict check reuse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratesignals.functions.numbers import is_decimal_text
from ratesignals.functions.periods import is_period_text
from ratesignals.functions import (
    clean_text,
    split_code_label,
    to_calendar_date,
    with_canonical_decimal,
    with_period_start,
)
from ratesignals.schema import (
    AUDIT_COLUMNS,
    CODE_LABEL_FIELDS,
    FREE_TEXT_FIELDS,
    RAW_FIELDS,
    SERIES_KEY,
    TIDY_COLUMNS,
)


def missing_required_fields(columns: list[str], required: list[str] | None = None) -> list[str]:
    """Required raw fields absent from ``columns``, in schema order."""
    present = {c.lower() for c in columns}
    return [c for c in (required or RAW_FIELDS) if c.lower() not in present]


def cleaned_fields(records: DataFrame) -> DataFrame:
    """One row per record and raw field: the field's cleaned text."""
    wide = records.select("record_id", *[clean_text(f).alias(f) for f in RAW_FIELDS])
    return wide.unpivot("record_id", RAW_FIELDS, "field", "cleaned")


def code_label_fields(records: DataFrame) -> DataFrame:
    """One row per record and ``CODE: Label`` field: its code and label."""
    parts = []
    for field in CODE_LABEL_FIELDS:
        code, label = split_code_label(field)
        parts.append(F.struct(F.lit(field).alias("field"), code.alias("code"),
                              label.alias("label")))
    return (records.select("record_id", F.inline(F.array(*parts)))
            .select("record_id", "field", "code", "label"))


def decimal_values(records: DataFrame) -> DataFrame:
    """Canonical decimal text of every ``obs_value`` and whether it is a number."""
    staged = records.select("record_id", F.col("obs_value").alias("raw"))
    return with_canonical_decimal(staged, "raw", "canonical", "is_number").select(
        "record_id", "raw", "canonical", "is_number")


def period_starts(records: DataFrame) -> DataFrame:
    """First day of every record's time period and whether it is a period."""
    staged = records.select("record_id", "time_period")
    return with_period_start(staged, "time_period", is_period="is_period").select(
        "record_id", "time_period", "period_start", "is_period")


def checked_records(records: DataFrame) -> DataFrame:
    """Tidy layout of every record with its rejection flags.

    Columns: ``record_id``, ``source_file``, the 26 tidy columns, and
    ``bad_value`` / ``bad_period``.  A rejected value or period is null.
    """
    tidy = {}
    for field in FREE_TEXT_FIELDS:
        tidy[field] = clean_text(field)
    for field, (code_col, label_col) in CODE_LABEL_FIELDS.items():
        code, label = split_code_label(field)
        tidy[code_col] = code
        tidy[label_col] = label
    tidy["obs_value"] = clean_text("obs_value")
    tidy["period_start"] = F.lit(None).cast("string")
    source = F.col("source_file") if "source_file" in records.columns else F.lit(None).cast("string")
    staged = records.select(
        "record_id", source.alias("source_file"), *[tidy[c].alias(c) for c in TIDY_COLUMNS],
        (~is_decimal_text(clean_text("obs_value"))).alias("bad_value"),
        (~is_period_text(clean_text("time_period"))).alias("bad_period"))
    staged = with_canonical_decimal(staged, "obs_value", "obs_value", cleaned=True)
    staged = with_period_start(staged, "time_period", cleaned=True)
    return staged.select("record_id", "source_file", *TIDY_COLUMNS, "bad_value", "bad_period")


def tidy_observations(records: DataFrame) -> DataFrame:
    """Every record in the 26-column tidy layout, before deduplication."""
    return checked_records(records).select("record_id", *TIDY_COLUMNS)


def rejected_records(checked: DataFrame) -> DataFrame:
    """Records whose value or period failed: the quarantine."""
    reason = F.concat_ws(",", F.when(F.col("bad_value"), F.lit("value")),
                         F.when(F.col("bad_period"), F.lit("period")))
    return (checked.where(F.col("bad_value") | F.col("bad_period"))
            .select("record_id", "source_file", reason.alias("reason")))


def accepted_records(checked: DataFrame) -> DataFrame:
    return checked.where(~F.col("bad_value") & ~F.col("bad_period"))


# Typed companions of a deduplicated row, computed once per group.
TYPED_COLUMNS = ["_value", "_period_date", "_missing"]


def deduplicate(accepted: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per set of rows equal in all 26 tidy columns.

    With ``columns``, only those tidy columns are returned.  The others, long
    notes among them, then count through a SHA-256 of the whole row and never
    cross the network.

    ``record_id`` is the first delivered copy and ``copies`` the group size.
    The map-side partial aggregate folds exact repeats (the bulk of a
    re-delivered history) before anything crosses the network, and hashing
    on all 26 columns spreads even a hot area over every partition.

    The parsed value, the period's date and the missing flag ride along as
    aggregate outputs (``_value``, ``_period_date``, ``_missing``).  Later
    filters on them therefore stay above the aggregation instead of being
    pushed below it, where they would re-derive the canonical decimal text
    from the raw field once per reference.
    """
    kept = TIDY_COLUMNS if columns is None else columns
    whole_row = F.sha2(F.to_json(F.struct(*TIDY_COLUMNS)), 256).alias("_row")
    keys = [F.col(c) for c in kept] + ([] if columns is None else [F.col("_row")])
    staged = accepted.select(
        "record_id", *kept, *([] if columns is None else [whole_row]),
        numeric_value().alias("_v"), to_calendar_date("period_start").alias("_d"),
        is_missing().alias("_m"))
    return (staged.groupBy(*keys)
            .agg(F.min("record_id").alias("record_id"),
                 F.count(F.lit(1)).alias("copies"),
                 F.any_value("_v").alias("_value"),
                 F.any_value("_d").alias("_period_date"),
                 F.any_value("_m").alias("_missing"))
            .select("record_id", *kept, "copies", *TYPED_COLUMNS))


def published(deduped: DataFrame) -> DataFrame:
    """The published layout: record id, the 26 tidy columns and copies."""
    return deduped.select("record_id", *TIDY_COLUMNS, "copies")


def with_typed(deduped: DataFrame) -> DataFrame:
    """Deduplicated rows with ``_value``, ``_period_date`` and ``_missing``.

    Rows read back from a published table lack them; they are derived then.
    """
    if all(c in deduped.columns for c in TYPED_COLUMNS):
        return deduped
    return deduped.select("*", numeric_value().alias("_value"),
                          to_calendar_date("period_start").alias("_period_date"),
                          is_missing().alias("_missing"))


def conflicting_duplicates(deduped: DataFrame) -> DataFrame:
    """Series keys whose deduplicated rows disagree in any column."""
    return (deduped.groupBy(*SERIES_KEY)
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.sum("copies").alias("records"),
                 F.min("record_id").alias("first_record_id"))
            .where(F.col("versions") > 1))


def is_missing(obs_value: str = "obs_value", status: str = "obs_status_code"):
    return F.col(obs_value).isin("", "NaN") | (F.col(status) == "M")


def missing_observations(deduped: DataFrame) -> DataFrame:
    """Deduplicated rows without a usable value: empty, NaN or status M.

    They are copied to the audit and stay in the tidy table.
    """
    return with_typed(deduped).where(F.col("_missing")).select(*AUDIT_COLUMNS)


def numeric_value(obs_value: str = "obs_value"):
    """Canonical decimal text as a double; null for empty, non-numeric or NaN."""
    value = F.col(obs_value).try_cast("double")
    return F.when(F.isnan(value), F.lit(None).cast("double")).otherwise(value)


def typed_observations(deduped: DataFrame) -> DataFrame:
    """Deduplicated rows with a calendar date and a numeric value."""
    return with_typed(deduped).select(
        "record_id", "freq_code", "ref_area_code", "ref_area", "obs_status_code",
        F.col("_period_date").alias("period_date"),
        F.col("_value").alias("value"),
        F.trim(F.col("obs_value")).alias("obs_value_clean"),
    )


def is_valid(value: str = "value", status: str = "obs_status_code"):
    return F.col(value).isNotNull() & ~F.col(status).eqNullSafe("M")


def valid_observations(typed: DataFrame) -> DataFrame:
    """Rows with a usable number and a status other than M; the date may be null."""
    return typed.where(is_valid()).select(
        "record_id", "freq_code", "ref_area_code", "period_date", "value")


def valid_dated(typed: DataFrame) -> DataFrame:
    """Valid rows that also have a date, with the area upper-cased.

    This is what every series computation starts from.
    """
    return (typed.where(is_valid() & F.col("period_date").isNotNull())
            .withColumn("area", F.upper("ref_area_code")))


def available_codes(deduped: DataFrame) -> DataFrame:
    """Per upper-cased area code: all rows and valid rows, in one aggregation."""
    valid = is_valid("value", "obs_status_code")
    return (with_typed(deduped).select(F.upper("ref_area_code").alias("code"), "obs_status_code",
                                       F.col("_value").alias("value"))
            .groupBy("code")
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.count_if(valid).cast("long").alias("valid_observations")))


def ingest_metrics(rejected: DataFrame, deduped: DataFrame) -> DataFrame:
    """One row of ingest counters from the quarantine and the deduplicated rows.

    Every record read is either rejected or accepted, and the accepted ones
    are the deduplicated rows' copies, so the raw records are not scanned
    again: the counters come from two small aggregates and no join.
    """
    zero = F.lit(0).cast("long")
    names = ["rows_read", "rows_rejected", "rows_written", "accepted",
             "missing_observation_rows", "conflicting_keys"]
    read_side = rejected.agg(F.count(F.lit(1)).alias("rows_rejected")).select(
        *[F.col(n) if n == "rows_rejected" else zero.alias(n) for n in names])
    per_key = with_typed(deduped).groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("copies").alias("copies"),
        F.count_if(F.col("_missing")).alias("missing"))
    write_side = per_key.agg(
        F.sum("versions").cast("long").alias("rows_written"),
        F.sum("copies").cast("long").alias("accepted"),
        F.sum("missing").cast("long").alias("missing_observation_rows"),
        F.count_if(F.col("versions") > 1).cast("long").alias("conflicting_keys"),
    ).select(*[F.col(n) if n in ("rows_written", "accepted", "missing_observation_rows",
                                 "conflicting_keys") else zero.alias(n) for n in names])
    totals = read_side.unionByName(write_side).agg(
        *[F.coalesce(F.sum(c), zero).cast("long").alias(c) for c in names])
    return totals.select(
        (F.col("accepted") + F.col("rows_rejected")).alias("rows_read"),
        "rows_rejected", "rows_written",
        (F.col("accepted") - F.col("rows_written")).alias("duplicates_dropped"),
        "missing_observation_rows", "conflicting_keys")
