import pytest

from ratesignals.operators import observations as obs
from ratesignals.plans.ingest import ConflictingKeysError, MissingColumnsError, ingest_records
from ratesignals.session import fresh_dir
from tests.rows import records


def test_tidy_row_keeps_scale_and_splits_codes(spark):
    row = obs.tidy_observations(records(spark, {})).first()
    assert (row["obs_value"], row["period_start"]) == ("1.750", "2021-06-01")
    assert (row["ref_area_code"], row["decimals"], row["decimals_label"]) == ("NV", "3", "Three")
    assert (row["title"], row["compilation"], row["obs_pre_break"]) == ("Key rate, Northvale", "Set by the board", "")


def test_redelivered_history_collapses_to_first_delivery(spark):
    months = [{"time_period": f"2021-{m:02d}", "obs_value": v} for m, v in ((1, "2.0"), (2, ""), (3, "nan"))]
    raw = records(spark, *months, *months, {**months[0], "title": "Key rate,  Northvale "})
    checked = obs.checked_records(raw)
    deduped = obs.deduplicate(obs.accepted_records(checked))
    assert sorted((r["time_period"], r["record_id"], r["copies"]) for r in deduped.collect()) == [
        ("2021-01", 1, 3), ("2021-02", 2, 2), ("2021-03", 3, 2)]
    assert sorted(r["record_id"] for r in obs.missing_observations(deduped).collect()) == [2, 3]
    counted = obs.ingest_metrics(obs.rejected_records(checked), deduped).first()
    assert (counted["rows_read"], counted["rows_written"], counted["duplicates_dropped"]) == (7, 3, 4)


def test_conflicts_and_rejections(spark):
    raw = records(spark, {"obs_value": "5.5"}, {"obs_value": "5.50"},
                  {"time_period": "2024-13"}, {"obs_value": "5,25"},
                  {"time_period": "2024-03", "obs_value": "1.00",
                   "obs_status": "M: Missing value"})
    checked = obs.checked_records(raw)
    rejected = {r["record_id"]: r["reason"] for r in obs.rejected_records(checked).collect()}
    assert rejected == {3: "period", 4: "value"}
    deduped = obs.deduplicate(obs.accepted_records(checked))
    conflicts = obs.conflicting_duplicates(deduped).collect()
    m = obs.ingest_metrics(obs.rejected_records(checked), deduped).first()
    assert (m["rows_read"], m["rows_rejected"], m["rows_written"], m["duplicates_dropped"]) == (
        5, 2, 3, 0)
    assert [(r["time_period"], r["versions"]) for r in conflicts] == [("2021-06", 2)]
    typed = obs.typed_observations(deduped)
    valid = {r["record_id"] for r in obs.valid_observations(typed).collect()}
    missing = {r["record_id"] for r in obs.missing_observations(deduped).collect()}
    assert 5 not in valid and 5 in missing


def test_strict_ingest_stops_on_conflict_and_lenient_publishes(spark):
    raw = records(spark, {"obs_value": "5.5"}, {"obs_value": "5.50"}, {"time_period": "2024-02"})
    try:
        ingest_records(spark, raw, fresh_dir(spark, "t-ingest"))
        raise AssertionError("expected a conflict")
    except ConflictingKeysError as err:
        assert err.total == 1 and spark.read.parquet(err.path).count() == 1
    result = ingest_records(spark, raw, fresh_dir(spark, "t-ingest"), lenient=True)
    assert result.tidy.count() == 3
    assert result.audit.count() == 0
    assert result.metrics.first()["conflicting_keys"] == 1


def test_empty_input_still_writes_readable_outputs(spark):
    raw = records(spark, {}).limit(0)
    result = ingest_records(spark, raw, fresh_dir(spark, "t-empty"))
    assert result.tidy.count() == 0 and len(result.tidy.columns) == 28
    assert result.audit.count() == 0


def test_all_conflicts_are_listed(spark):
    changes = [{"time_period": f"{1800 + k}-01", "obs_value": v} for k in range(150) for v in ("1", "1.0")]
    with pytest.raises(ConflictingKeysError) as stopped:
        ingest_records(spark, records(spark, *changes), fresh_dir(spark, "t-conflicts"))
    assert spark.read.parquet(stopped.value.path).count() == stopped.value.total == 150


def test_missing_column_is_named(spark):
    with pytest.raises(MissingColumnsError, match="(?i)title"):
        ingest_records(spark, records(spark, {}).drop("title"), fresh_dir(spark, "t-columns"))
