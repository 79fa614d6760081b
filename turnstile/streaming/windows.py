"""Event-time windows with a watermark over a streamed silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile import paths as P
from turnstile.domains import Domain
from turnstile.operators.layers import silver_schema
from turnstile.sources.layers import require_rows, stream_layer


def late_event_windows(silver_stream: DataFrame, domain: Domain, delay: str = "1 hour") -> DataFrame:
    """Hourly event-time revenue windows without rows that arrive too late.

    A window closes, and its state is freed, when a batch has seen an event more
    than ``delay`` after its end. Rows for it are dropped from the batch after the
    next one on, as Spark filters by the watermark of the batch before.
    """
    ts = domain.time_col
    return (
        silver_stream.filter(F.col(ts).isNotNull())
        .withWatermark(ts, delay)
        .groupBy(F.window(ts, "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.sum(domain.revenue).cast("long").alias("revenue"),
            F.sum(F.col(domain.quantity).cast("long")).alias("tickets"),
        )
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events", "revenue", "tickets")
    )


def run_late_event_windows(
    spark: SparkSession,
    domain: Domain,
    root: str,
    delay: str = "1 hour",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bounded run over a pipeline root's silver table; returns the stored windows.

    Every batch stores the windows it changed, so those still open at the end are
    there too. The last state of each window counts.
    """
    r = P.PipelineRoot(root, domain.name)
    require_rows(spark, r.layer("silver"), silver_schema(domain), "silver")
    stream = stream_layer(spark, r.layer("silver"), silver_schema(domain), max_files_per_trigger)
    windows = late_event_windows(stream, domain, delay)
    sink = P.join(root, "windows", domain.name)

    def store(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(P.join(sink, f"batch_id={batch_id}"))

    query = (
        windows.writeStream.foreachBatch(store)
        .outputMode("update")
        .option("checkpointLocation", r.checkpoint("late_windows"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    stored = spark.read.parquet(sink)
    last = F.max(F.struct("batch_id", "events", "revenue", "tickets")).alias("last")
    return stored.groupBy("window_start", "window_end").agg(last).select(
        "window_start", "window_end", "last.events", "last.revenue", "last.tickets"
    )
