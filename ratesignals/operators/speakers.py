"""How hawkish or dovish each speaker is, next to everyone who spoke in the same months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratesignals.functions.text import clean_text


def speaker_stance(scored: DataFrame) -> DataFrame:
    """One row per speaker and year: number of speeches, mean score, mean distance from the months' means, and its change.

    ``scored`` has one row per speech: ``speech_id, date, month, author,
    net_hawkish_score``.  Names that differ only in case are one speaker, spelled as
    in the newest speech.  Speeches without an author count in the months' means only.
    ``change`` compares with the speaker's previous year that has speeches.
    """
    months = scored.groupBy("month").agg(F.avg("net_hawkish_score").alias("usual"))
    name = clean_text("author")
    named = scored.withColumn("name", name).where("name != ''").join(months, "month")
    years = named.groupBy(F.lower("name").alias("key"), F.year("date").alias("year")).agg(
        F.count("*").alias("speeches"), F.avg("net_hawkish_score").alias("net_hawkish_score"),
        F.avg(F.col("net_hawkish_score") - F.col("usual")).alias("relative_score"),
        F.max(F.struct("date", "speech_id", "name")).alias("newest"))
    speaker = Window.partitionBy("key")
    return years.select(
        F.max("newest").over(speaker)["name"].alias("speaker"), "year", "speeches", "net_hawkish_score", "relative_score",
        (F.col("relative_score") - F.lag("relative_score").over(speaker.orderBy("year"))).alias("change"))
