"""The policy rate in force in an area on a date, for the records of any table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rates_in_force(per_date: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Each area's rates with the day from which they are known: ``area, since, rate_date, policy_rate``.

    ``per_date`` has one value per area and date, ``frequencies`` each area's
    frequency.  A monthly, quarterly or yearly rate is known at its period's end.
    Of rates that become known on one day, the one with the latest date counts.
    """
    date, freq = F.col("period_date"), F.col("freq_code")
    end = (F.when(freq == "M", F.last_day(date)).when(freq == "Q", F.last_day(F.add_months(F.trunc(date, "quarter"), 2)))
           .when(freq == "A", F.last_day(F.add_months(F.trunc(date, "year"), 11))).otherwise(date))
    return (per_date.join(frequencies, "ref_area_code").groupBy(F.col("ref_area_code").alias("area"), end.alias("since"))
            .agg(F.max("period_date").alias("rate_date"), F.max_by("value", "period_date").alias("policy_rate")))


def attach_rates(records: DataFrame, rates: DataFrame, area: str = "ref_area_code", date: str = "record_date") -> DataFrame:
    """``records`` with ``policy_rate``, ``rate_date`` and ``days_old`` of the rate in force; see ``rates_in_force``.

    The last rate holds however old it is.  Records before an area's first rate,
    of unknown areas, or without an area or date stay, with nulls.

    Rates are laid out by day up to the last new one, so that records find theirs
    by equal area and day: no record meets more than one rate, and adaptive
    execution can split an area or day that many records share.
    """
    last = rates.select(F.max("since")).scalar()
    until = F.coalesce(F.date_sub(F.lead("since").over(Window.partitionBy("area").orderBy("since")), 1), last)
    daily = rates.withColumn("until", until).select(
        F.col("area").alias("_area"), F.explode(F.sequence("since", "until")).alias("_day"), "rate_date", "policy_rate")
    found = records.join(daily, (F.col(area) == F.col("_area")) & (F.least(F.col(date), last) == F.col("_day")) & F.col(date).isNotNull(), "left")
    return found.select(*[records[c] for c in records.columns], "policy_rate", "rate_date", F.datediff(date, "rate_date").cast("long").alias("days_old"))
