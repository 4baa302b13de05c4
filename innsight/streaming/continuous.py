"""Silver and KPIs kept up to date as bronze rows arrive.

Streams apply the same DataFrame functions as the batch layers, so a row
cleaned by a stream equals the row cleaned in batch.

Appending streams (cleaned bookings, flagged payments) write through the
file sink, which commits each micro-batch exactly once. Running aggregates
keep their per-key totals in the checkpointed state store and emit, per
micro-batch, only the keys that changed (update mode). `foreachBatch` writes
those rows to `<sink>/batch=<id>`, replacing that folder if the batch is
replayed after a failure, and the current KPI is the latest row per key.
Nothing is held on the driver; restarts resume from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from innsight.functions import rounded_percent, safe_ratio
from innsight.operators.dedupe import keep_last
from innsight.plans import gold, silver
from innsight.session import checkpoint_dir
from innsight.streaming.ingest import NEVER_EXPIRE

BATCH_COLUMN = "batch"


def table_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of the rows of Parquet files arriving in `path`, oldest files first."""
    reader = spark.readStream.schema(schema).option("maxFileAge", NEVER_EXPIRE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def append_to(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append `stream` to the Parquet folder `sink`, exactly once per micro-batch."""
    writer = stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def stream_clean_bookings(bookings: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Clean arriving bronze bookings and append them to the silver folder `sink`."""
    return append_to(silver.clean_bookings(bookings), sink, checkpoint, available_now)


def stream_payment_flags(
    payments: DataFrame, clean_bookings: DataFrame, sink: str, checkpoint: str, available_now: bool = True
):
    """Type and flag arriving payments against cleaned bookings built beforehand, and append them.

    The total of every booking is stored once before the stream starts, so
    micro-batches do not read the bookings again.
    """
    checkpoint_dir(payments.sparkSession)
    totals = silver.booking_totals(clean_bookings).withColumnRenamed("_booking_total", "total_amount").checkpoint()
    return append_to(silver.clean_payments(payments, totals), sink, checkpoint, available_now)


def upsert_running(aggregated: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run a streaming aggregate in update mode, logging changed keys per micro-batch."""
    root = sink.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/{BATCH_COLUMN}={batch_id}")

    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, available_now)


def current_totals(spark: SparkSession, sink: str, keys: Sequence[str]) -> DataFrame:
    """The latest logged row of every key of a running aggregate."""
    log = spark.read.parquet(sink)
    return keep_last(log, list(keys), [BATCH_COLUMN]).drop(BATCH_COLUMN)


# Running KPIs: the streaming aggregate, and how to read the current table.


def running_daily_revenue(bookings: DataFrame) -> DataFrame:
    """Per check-in date: running sum of confirmed totals and count of confirmed rows."""
    return (
        gold.confirmed(silver.clean_bookings(bookings))
        .groupBy(F.to_date("checkin_date").alias("date"))
        .agg(F.sum("total_amount").alias("_sum"), F.count(F.lit(1)).alias("bookings_count"))
    )


def daily_revenue_table(spark: SparkSession, sink: str) -> DataFrame:
    """Current daily revenue KPI from the running aggregate's log."""
    totals = current_totals(spark, sink, ["date"])
    return totals.select(
        "date",
        F.coalesce(F.col("_sum"), F.lit(0)).cast(gold.MONEY_SUM).alias("gross_revenue"),
        "bookings_count",
    )


def running_cancellations(bookings: DataFrame) -> DataFrame:
    """Per sales channel: running counts of booking rows and cancelled rows."""
    return (
        silver.clean_bookings(bookings)
        .groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("total_bookings"),
            F.count_if(F.col("status") == gold.CANCELLED).alias("cancelled"),
        )
    )


def cancellation_rate_table(spark: SparkSession, sink: str) -> DataFrame:
    """Current cancellation rate per channel from the running aggregate's log."""
    totals = current_totals(spark, sink, ["source"])
    return totals.select(
        "source",
        "total_bookings",
        "cancelled",
        rounded_percent("cancelled", "total_bookings").alias("cancellation_rate_pct"),
    )


def running_customer_totals(bookings: DataFrame) -> DataFrame:
    """Per customer id: running count of booking rows and sum of totals."""
    return (
        silver.clean_bookings(bookings)
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("bookings_count"), F.sum("total_amount").alias("_sum"))
    )


def customer_value_table(spark: SparkSession, sink: str, clean_customers: DataFrame) -> DataFrame:
    """Current customer value: running totals joined to the known customers."""
    totals = current_totals(spark, sink, ["customer_id"])
    joined = totals.join(clean_customers, "customer_id")
    revenue = F.coalesce(F.col("_sum"), F.lit(0)).cast(gold.MONEY_SUM)
    return joined.select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "bookings_count",
        revenue.alias("revenue_sum"),
        safe_ratio(revenue, F.col("bookings_count")).alias("avg_ticket"),
    )
