"""Stretches of time for which a rate series has no usable value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratesignals.operators.observations import is_valid


def period_number(date: Column, freq: Column) -> Column:
    """Days, months, quarters or years up to ``date``; null for other frequencies."""
    year = F.year(date)
    return (F.when(freq == "D", F.unix_date(date)).when(freq == "M", year * 12 + F.month(date) - 1)
            .when(freq == "Q", year * 4 + F.quarter(date) - 1).when(freq == "A", year))


def period_date(number: Column, freq: Column) -> Column:
    """First day of the period with that number."""
    def month(per_year: int) -> Column:
        return F.make_date(F.floor(number / per_year).cast("int"), (F.pmod(number, F.lit(per_year)) * (12 // per_year) + 1).cast("int"), F.lit(1))

    return F.when(freq == "D", F.date_from_unix_date(number)).when(freq == "M", month(12)).when(freq == "Q", month(4)).when(freq == "A", month(1))


def series_gaps(typed: DataFrame) -> DataFrame:
    """Every unbroken run of periods between a series' first and last valid ones that has no valid row.

    ``typed`` has deduplicated rows with their date and value.  A gap's
    ``delivered_periods`` are those that came with unusable rows only; the
    publisher skipped the rest.  Rows are first reduced to one per period, so the
    windows hold at most as many rows as the calendar has periods.
    """
    series = ["ref_area_code", "freq_code"]
    rows = typed.select(F.upper("ref_area_code").alias("ref_area_code"), "freq_code", "period_date", "value", "record_id", is_valid().alias("valid"),
                        period_number(F.col("period_date"), F.col("freq_code")).alias("period")).where("period is not null and ref_area_code is not null")

    def usable(order: Column) -> Column:
        return F.when(F.col("valid"), F.struct("period_date", order.alias("order"), "value"))

    periods = rows.groupBy(*series, "period").agg(
        F.max(usable(F.col("record_id"))).alias("last"), F.min(usable(-F.col("record_id"))).alias("first"))
    # A covered period and the delivered but unusable ones after it share a number.
    run = F.count("last").over(Window.partitionBy(*series).orderBy("period"))
    runs = periods.withColumn("run", run).where("run > 0").groupBy(*series, "run").agg(
        F.min("period").alias("at"), F.count("*").alias("rows"), F.max("last.value").alias("value_before"), F.max("first.value").alias("first_value"))
    following = Window.partitionBy(*series).orderBy("run")
    gaps = runs.withColumn("next", F.lead("at").over(following)).withColumn("value_after", F.lead("first_value").over(following)).where("next - at > 1")
    freq = F.col("freq_code")
    return gaps.select(
        *series, period_date(F.col("at") + 1, freq).alias("gap_start"), period_date(F.col("next") - 1, freq).alias("gap_end"),
        (F.col("next") - F.col("at") - 1).cast("long").alias("periods"), (F.col("rows") - 1).alias("delivered_periods"), "value_before", "value_after")
