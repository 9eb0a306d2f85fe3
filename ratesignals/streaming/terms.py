"""Monthly term counts kept current while speech rows arrive as a stream.

A native streaming aggregation keyed by month: its state is one row of
counters per month, so it stays small however many documents arrive, and a
document landing in a later year's archive simply updates its own month.
There is no watermark, because a late archive may carry any earlier month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratesignals.functions.vocab import TERM_FAMILIES
from ratesignals.operators import documents as dc

SPEECH_DDL = ("speech_id bigint, archive_year int, date string, title string, "
              "description string, author string, url string, text string")


def read_landed_speeches(spark: SparkSession, landing: str,
                         files_per_batch: int | None = 1) -> DataFrame:
    reader = spark.readStream.schema(SPEECH_DDL)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(landing)


def start_term_frequencies(spark: SparkSession, landing: str, out_dir: str, checkpoints: str,
                           available_now: bool = True, files_per_batch: int | None = 1
                           ) -> StreamingQuery:
    """Count terms per month over every landed speech; each micro-batch writes
    the months it changed, tagged with the batch id."""
    docs = dc.normalize_documents(read_landed_speeches(spark, landing, files_per_batch))
    counted = docs.select(F.trunc("date", "month").alias("month"),
                          *dc.term_count_columns(F.col("text")))
    monthly = counted.groupBy("month").agg(
        F.count(F.lit(1)).alias("speech_count"),
        *[F.sum(name).cast("long").alias(name) for name in TERM_FAMILIES])
    target = f"{out_dir.rstrip('/')}/monthly_terms"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Re-running a batch after a failure overwrites its own partition only.
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(target))

    writer = (monthly.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", f"{checkpoints.rstrip('/')}/monthly_terms"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_term_frequencies(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current monthly counts: per month, the row of its latest micro-batch."""
    cols = ["speech_count", *TERM_FAMILIES]
    schema = f"month date, {', '.join(f'{c} bigint' for c in cols)}, batch_id bigint"
    updates = spark.read.schema(schema).parquet(f"{out_dir.rstrip('/')}/monthly_terms")
    last = updates.groupBy("month").agg(F.max_by(F.struct(*cols), "batch_id").alias("s"))
    total = sum((F.col(f"s.{n}") for n in TERM_FAMILIES), F.lit(0).cast("long"))
    return last.select("month", *[F.col(f"s.{c}").cast("long").alias(c) for c in cols],
                       total.cast("long").alias("total_term_hits"))
