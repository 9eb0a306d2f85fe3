"""Whole jobs over the smallest landed tables."""

import os

from pyspark.sql import functions as F

from ratesignals.plans import reports, speeches
from ratesignals.session import checkpoint_root, fresh_dir


def test_report_job_keeps_runnable_requests_and_contains_text_failures(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")

    def failing_branch(path, rows):
        raise RuntimeError("text branch unavailable")

    result = reports.report_job(spark, folder, fresh_dir(spark, "t-report"), failing_branch)
    assert result.text_error.startswith("RuntimeError")
    validation = result.validation
    runnable = {r[0] for r in validation.where("runnable").select("request_id").collect()}
    snap_requests = {r[0] for r in result.snapshot.select("request_id").distinct().collect()}
    assert snap_requests <= runnable
    blocked = validation.where(~F.col("runnable") & (F.size("unknown_codes") > 0)).collect()
    for row in blocked:
        assert len(row["suggestions"]) >= 1
    assert os.path.isdir(result.paths["snapshot_csv"])
    status = spark.read.json(result.paths["text_status"]).first()
    assert not status["complete"] and "text branch unavailable" in status["error"]
    history = {r[0] for r in result.history.select("request_id").distinct().collect()}
    assert history and history <= snap_requests


def test_series_queries_write_nothing(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    root = checkpoint_root(spark)
    before = set(os.listdir(root))
    for query in (reports.latest_snapshot, reports.series_since, reports.select_series, reports.monthly_moves_bps):
        query(spark, folder)
    assert set(os.listdir(root)) == before


def test_terms_line_up_with_every_months_moves(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    monthly = {r["month"]: r["speech_count"] for r in speeches.monthly_term_frequencies(spark, folder).collect()}
    moves = {(r["ref_area_code"], r["month"]) for r in reports.monthly_moves_bps(spark, folder, str(min(monthly))).collect()}
    lined = speeches.terms_vs_moves(spark, folder).collect()
    assert {(r["ref_area_code"], r["month"]) for r in lined if r["ref_area_code"]} == moves
    assert {r["month"] for r in lined} >= set(monthly)
    assert all(r["speech_count"] == monthly.get(r["month"]) for r in lined)


def test_text_signal_job_empty_window_keeps_schemas(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    result = speeches.text_signal_job(spark, folder, fresh_dir(spark, "t-text"),
                                      today="1990-01-01", years=1)
    assert result.lined_up.count() == 0
    assert result.monthly_terms.columns == ["month", "speech_count", "inflation", "rate",
                                            "tightening", "total_term_hits"]
    assert [r["mentions"] for r in result.summary.collect()] == [0, 0, 0]
    status = result.year_status.collect()
    assert [r["year"] for r in status] == [1989, 1990] and not any(r["readable"] for r in status)
