"""Time-series jobs over valid, dated observations.

The heavy side is the observation table, where one area may hold a third of
all rows.  Every step that groups by area therefore either aggregates with a
map-side partial aggregate, or keeps only the top rows per series before the
shuffle (``row_number() <= 2`` is planned as a partial ``WindowGroupLimit``).
Per-request work joins small per-series results to the requests.  Only
histories copy observation rows once per request; :func:`rows_per_request`
spreads that over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratesignals.functions import to_calendar_date
from ratesignals.operators.observations import is_valid, with_typed

LABEL_COLUMNS = ["ref_area", "frequency", "unit_measure", "unit_mult", "decimals", "title",
                 "source_ref", "compilation", "obs_status_code", "obs_status"]

#: Columns that every series computation needs, besides value and date.
SERIES_COLUMNS = ["freq_code", "ref_area_code", "obs_status_code"]

#: Requests that share one copy of a series while its rows are multiplied.
REQUESTS_PER_SHARE = 200


def series_rows(deduped: DataFrame, labels: list[str] = LABEL_COLUMNS) -> DataFrame:
    """Valid dated rows with the area upper-cased and the ``labels`` columns kept."""
    typed = with_typed(deduped).select(
        "record_id", *dict.fromkeys([*SERIES_COLUMNS, *labels]),
        F.col("_period_date").alias("period_date"),
        F.col("_value").alias("value"))
    return (typed.where(is_valid() & F.col("period_date").isNotNull())
            .withColumn("area", F.upper("ref_area_code")))


def area_frequencies(rows: DataFrame) -> DataFrame:
    """Per area and frequency: the first record id, for the fallback choice."""
    return rows.groupBy("area", "freq_code").agg(F.min("record_id").alias("first_record_id"))


def recorded_frequencies(accepted: DataFrame) -> DataFrame:
    """``area_frequencies`` straight from accepted records.

    Repeated records don't change the first record id, so nothing needs to be
    deduplicated and only a few rows per task are shuffled.
    """
    usable = is_valid("_value") & F.col("_period_date").isNotNull()
    return (with_typed(accepted).groupBy(F.upper("ref_area_code").alias("area"), "freq_code")
            .agg(F.min(F.when(usable, F.col("record_id"))).alias("first_record_id"))
            .where(F.col("first_record_id").isNotNull()))


def choose_frequency(freqs: DataFrame, preferred: str = "D") -> DataFrame:
    """Per area: ``preferred`` if the area has valid rows at it, else its first row's."""
    return (freqs.groupBy("area")
            .agg(F.bool_or(F.col("freq_code") == preferred).alias("has_pref"),
                 F.min_by("freq_code", "first_record_id").alias("fallback"))
            .select(F.col("area").alias("ref_area_code"),
                    F.when(F.col("has_pref"), F.lit(preferred))
                    .otherwise(F.col("fallback")).alias("freq_code")))


def choose_frequency_per_request(wanted: DataFrame, freqs: DataFrame) -> DataFrame:
    """Frequency per ``(request_id, requested_code, area, preferred)`` row of ``wanted``."""
    joined = wanted.join(freqs, "area")
    return (joined.groupBy("request_id", "requested_code", "area", "preferred")
            .agg(F.bool_or(F.col("freq_code") == F.col("preferred")).alias("has_pref"),
                 F.min_by("freq_code", "first_record_id").alias("fallback"))
            .select("request_id", "requested_code", "area",
                    F.when(F.col("has_pref"), F.col("preferred"))
                    .otherwise(F.col("fallback")).alias("freq_code")))


def known_request_codes(requests: DataFrame, validated: DataFrame) -> DataFrame:
    """Distinct known codes per request with the request's preferred frequency.

    Codes without valid data drop out when a frequency is chosen for them.
    """
    ok = (validated.where("known")
          .groupBy("request_id", "requested_code")
          .agg(F.min_by("resolved_code", "position").alias("resolved_code")))
    prefs = requests.select("request_id",
                            F.coalesce(F.upper(F.trim("preferred_freq")), F.lit("D")).alias("preferred"))
    return ok.join(prefs, "request_id").select(
        "request_id", "requested_code", F.upper("resolved_code").alias("area"), "preferred")


def rows_per_request(rows: DataFrame, chosen: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """``rows`` of each request's chosen series, once per request.

    The result is far larger than both inputs, so their sizes can't tell how many tasks
    it needs.  The requests of a series are therefore dealt to shares, each with its own
    copy of the series, and the shares to a fixed number of partitions.  ``wanted`` may
    pass ``chosen`` with more columns; ``chosen`` is read twice.
    """
    series = ["area", "freq_code"]
    shares = chosen.groupBy(*series).agg(F.ceil(F.count(F.lit(1)) / REQUESTS_PER_SHARE).cast("int").alias("shares"))
    copies = rows.join(shares, series).withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))).drop("shares")
    dealt = ((chosen if wanted is None else wanted).join(shares, series)
             .withColumn("share", F.pmod(F.xxhash64("request_id", "requested_code"), "shares").cast("int")).drop("shares"))
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*series, "share"]
    return copies.repartition(partitions, *keys).join(dealt.repartition(partitions, *keys), keys).drop("share")


def select_series(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of each request's chosen series; this copies rows per request."""
    return (rows_per_request(rows, chosen)
            .select("request_id", "requested_code", F.col("area").alias("ref_area_code"),
                    "freq_code", "period_date", "value", "record_id"))


def latest_two(rows: DataFrame, keys: list[str], carry: list[str]) -> DataFrame:
    """Latest and previous row per series, ordered by date then record id.

    Returns one row per series with ``latest`` and ``previous`` structs of
    ``period_date``, ``value``, ``record_id`` and ``carry`` columns.
    """
    order = Window.partitionBy(*keys).orderBy(F.desc("period_date"), F.desc("record_id"))
    fields = ["period_date", "value", "record_id", *carry]
    top = rows.withColumn("rn", F.row_number().over(order)).where(F.col("rn") <= 2)
    return top.groupBy(*keys).agg(
        F.max(F.when(F.col("rn") == 1, F.struct(*fields))).alias("latest"),
        F.max(F.when(F.col("rn") == 2, F.struct(*fields))).alias("previous"))


def change_columns(as_of: Column | None = None) -> list[Column]:
    cols = [
        F.col("latest.period_date").alias("latest_date"),
        F.col("latest.value").alias("latest_rate"),
    ]
    if as_of is not None:
        cols.append(F.datediff(as_of, F.col("latest.period_date")).cast("long")
                    .alias("days_since_latest"))
    cols += [
        F.col("previous.period_date").alias("previous_date"),
        F.col("previous.value").alias("previous_rate"),
        (F.col("latest.value") - F.col("previous.value")).alias("change_from_previous"),
    ]
    return cols


def latest_snapshot(rows: DataFrame, chosen: DataFrame, requests: DataFrame) -> DataFrame:
    """Per requested series: latest and previous value, change, age and attributes."""
    top = latest_two(rows, ["area", "freq_code"], LABEL_COLUMNS)
    as_of = requests.select("request_id", F.coalesce(
        F.col("as_of"), F.to_date("requested_at")).alias("as_of"))
    joined = chosen.join(top, ["area", "freq_code"]).join(as_of, "request_id")
    return joined.select(
        "request_id", "requested_code", F.col("area").alias("ref_area_code"),
        F.col("latest.ref_area").alias("ref_area"),
        F.col("latest.frequency").alias("frequency"),
        *change_columns(F.col("as_of")),
        *[F.col(f"latest.{c}").alias(c) for c in
          ["unit_measure", "unit_mult", "decimals", "title", "source_ref", "compilation",
           "obs_status_code", "obs_status"]])


def series_since(rows: DataFrame, chosen: DataFrame, requests: DataFrame) -> DataFrame:
    """Selected rows from each request's start date on, labelled with the area name."""
    first_name = rows.groupBy("area", "freq_code").agg(
        F.min_by("ref_area", F.struct("period_date", "record_id")).alias("first_name"))
    starts = requests.select("request_id", to_calendar_date("start_date").alias("start"))
    labelled = (chosen.join(first_name, ["area", "freq_code"]).join(starts, "request_id"))
    return (rows_per_request(rows, chosen, labelled)
            .where(F.col("start").isNull() | (F.col("period_date") >= F.col("start")))
            .select("request_id", "requested_code",
                    F.concat(F.col("requested_code"), F.lit(" - "), F.col("first_name")).alias("label"),
                    "period_date", "value", "record_id"))


def latest_rates_all_areas(rows: DataFrame, as_of: str = "2026-12-01", preferred: str = "D",
                           freqs: DataFrame | None = None) -> DataFrame:
    """Latest and previous rate of every area at its chosen frequency.

    ``freqs`` may pass the result of ``area_frequencies`` or ``recorded_frequencies``.
    """
    top = latest_two(rows, ["area", "freq_code"], ["ref_area", "obs_status_code"])
    return chosen_series(top, preferred, area_frequencies(rows) if freqs is None else freqs).select(
        F.col("area").alias("ref_area_code"), "freq_code",
        F.col("latest.ref_area").alias("ref_area"),
        *change_columns(F.lit(as_of).cast("date"))[:3],
        *change_columns()[2:],
        F.col("latest.obs_status_code").alias("obs_status_code"))


def chosen_series(rows: DataFrame, preferred: str = "D", freqs: DataFrame | None = None) -> DataFrame:
    """Rows of every area at the frequency chosen with ``preferred``."""
    freqs = area_frequencies(rows) if freqs is None else freqs
    chosen = choose_frequency(freqs, preferred).withColumnRenamed("ref_area_code", "area")
    return rows.join(chosen, ["area", "freq_code"])


def keep_last_per_date(series: DataFrame) -> DataFrame:
    """One value per area and date: the last delivered row wins."""
    return (series.groupBy("area", "period_date")
            .agg(F.max_by("value", "record_id").alias("value"),
                 F.max("record_id").alias("record_id"))
            .select(F.col("area").alias("ref_area_code"), "period_date", "value", "record_id"))


def monthly_last(per_date: DataFrame) -> DataFrame:
    """Last value of each area in each calendar month it has data."""
    return (per_date.groupBy("ref_area_code",
                             F.trunc("period_date", "month").alias("month"))
            .agg(F.max_by("value", "period_date").alias("value")))


def monthly_gap_fill(monthly: DataFrame) -> DataFrame:
    """Every month from each area's first to its last, carrying values forward.

    Each observed month expands to itself and the absent months before the
    next observed one, so no calendar table or join is needed.
    """
    w = Window.partitionBy("ref_area_code").orderBy("month")
    nxt = monthly.withColumn("next_month", F.lead("month").over(w))
    span = F.sequence(F.col("month"),
                      F.coalesce(F.add_months("next_month", -1), F.col("month")),
                      F.expr("INTERVAL 1 MONTH"))
    return (nxt.select("ref_area_code", "value", F.col("month").alias("observed"),
                       F.explode(span).alias("month"))
            .select("ref_area_code", F.col("month").cast("date").alias("month"), "value",
                    (F.col("month") != F.col("observed")).alias("filled")))


def monthly_moves_bps(filled: DataFrame) -> DataFrame:
    """Signed month-on-month change in basis points; each series' first month has none."""
    w = Window.partitionBy("ref_area_code").orderBy("month")
    return (filled.withColumn("prev", F.lag("value").over(w))
            .where(F.col("prev").isNotNull())
            .select("ref_area_code", "month",
                    ((F.col("value") - F.col("prev")) * 100).alias("policy_move_bps")))


def moves_from(rows: DataFrame, start: Column | None = None, preferred: str = "D",
               freqs: DataFrame | None = None) -> DataFrame:
    """Monthly moves of every area from ``start`` on (rows before it dropped first)."""
    series = chosen_series(rows, preferred, freqs)
    if start is not None:
        series = series.where(F.col("period_date") >= start)
    return monthly_moves_bps(monthly_gap_fill(monthly_last(keep_last_per_date(series))))
