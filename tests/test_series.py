import datetime as dt

from pyspark.sql import functions as F
from ratesignals.operators import observations as obs
from ratesignals.operators import series as sr
from tests.rows import records

DAILY = {"freq": "D: Daily"}


def day(d, value, area="NV: Northvale", status="A: Normal value", freq=DAILY):
    return dict(freq, time_period=d, obs_value=value, ref_area=area, obs_status=status)


def deduped(spark, *rows):
    return obs.deduplicate(obs.accepted_records(obs.checked_records(records(spark, *rows))))


def test_single_observation_has_no_previous(spark):
    rows = sr.series_rows(deduped(spark, day("2024-01-01", "5.00")))
    top = sr.latest_rates_all_areas(rows, "2024-01-02").first()
    assert top["previous_rate"] is None and top["change_from_previous"] is None
    assert top["days_since_latest"] == 1


def test_preferred_frequency_wins_else_first_valid(spark):
    rows = sr.series_rows(deduped(
        spark,
        day("2024-01-01", "n.a.", area="GB: United Kingdom"),
        dict(freq="Q: Quarterly", time_period="2023-Q1", obs_value="3.0", ref_area="GB: UK"),
        dict(freq="M: Monthly", time_period="2023-02", obs_value="3.0", ref_area="GB: UK"),
        day("2020-01-01", "1.0", area="CA: Canada"),
        dict(freq="M: Monthly", time_period="2024-02", obs_value="2.0", ref_area="CA: Canada")))
    got = {r[0]: r[1] for r in sr.choose_frequency(sr.area_frequencies(rows)).collect()}
    assert got == {"GB": "Q", "CA": "D"}


def test_monthly_moves_fill_gaps(spark):
    rows = sr.series_rows(deduped(
        spark, day("2024-01-31", "5.00"), day("2024-04-15", "5.25"), day("2024-04-30", "5.50")))
    moves = [(r["month"].month, r["policy_move_bps"]) for r in
             sr.moves_from(rows).orderBy("month").collect()]
    assert moves == [(2, 0.0), (3, 0.0), (4, 50.0)]
    later = sr.moves_from(rows, F.lit("2024-02-01").cast("date")).collect()
    assert later == []


def test_moves_sum_to_total_change(spark):
    values = ["5.00", "5.25", "4.75", "4.75", "6.00"]
    rows = sr.series_rows(deduped(spark, *[
        day(f"2023-{m:02d}-10", v) for m, v in zip([1, 3, 4, 7, 12], values)]))
    total = sum(r["policy_move_bps"] for r in sr.moves_from(rows).collect())
    assert abs(total - 100 * (6.00 - 5.00)) < 1e-9


def test_request_gets_its_series_from_the_start_date_on(spark):
    rows = sr.series_rows(deduped(spark, day("2022-05-01", "1"), day("2022-05-02", "2"), day("2022-05-03", "3"),
                                  dict(freq="M: Monthly", time_period="2022-05", obs_value="9")))
    requests = spark.createDataFrame([(1, "2022-05-02", None), (2, None, "m")], "request_id bigint, start_date string, preferred_freq string")
    codes = spark.createDataFrame([(1, 1, "nv", "nv", True), (1, 2, "nv", "nv", True), (2, 1, "NV", "NV", True), (2, 2, "XX", "XX", False)],
                                  "request_id bigint, position int, requested_code string, resolved_code string, known boolean")
    chosen = sr.choose_frequency_per_request(sr.known_request_codes(requests, codes), sr.area_frequencies(rows))
    picked = sr.select_series(rows, chosen).select("request_id", "freq_code", "value").collect()
    assert sorted(map(tuple, picked)) == [(1, "D", 1.0), (1, "D", 2.0), (1, "D", 3.0), (2, "M", 9.0)]
    since = sr.series_since(rows, chosen, requests).select("request_id", "label", "value").collect()
    assert sorted(map(tuple, since)) == [(1, "nv - Northvale", 2.0), (1, "nv - Northvale", 3.0), (2, "NV - Northvale", 9.0)]


def test_few_columns_keep_rows_apart_that_differ_elsewhere(spark):
    accepted = obs.accepted_records(obs.checked_records(records(
        spark, day("2022-05-01", "1"), day("2022-05-01", "1"), dict(day("2022-05-01", "1"), title="Other"),
        dict(day("2022-05-01", "1"), title=None), day("2022-05-02", ""))))
    narrow = obs.deduplicate(accepted, ["freq_code", "ref_area_code", "obs_status_code"])
    assert "title" not in narrow.columns
    key = ["record_id", "copies", "_value"]
    assert sorted(map(repr, narrow.select(*key).collect())) == sorted(map(repr, obs.deduplicate(accepted).select(*key).collect()))
    assert sr.recorded_frequencies(accepted).collect() == sr.area_frequencies(sr.series_rows(obs.deduplicate(accepted))).collect()


def test_rows_of_one_series_are_copied_by_many_tasks(spark):
    rows = sr.series_rows(deduped(spark, *[day(f"2024-01-{d:02}", str(d)) for d in range(1, 11)]), [])
    chosen = spark.range(2000).select(F.col("id").alias("request_id"), F.lit("NV").alias("requested_code"), F.lit("NV").alias("area"), F.lit("D").alias("freq_code"))
    found = sr.select_series(rows, chosen).withColumn("task", F.spark_partition_id()).cache()
    assert found.count() == found.select("request_id", "record_id").distinct().count() == 20_000
    assert found.groupBy("task").count().count() > 1
