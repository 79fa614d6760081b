"""Gold tables as they stood after every ingest batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.domains import GoldSpec
from turnstile.operators.gold import finish_gold, part_columns, part_expressions

STRETCH = 65_536  # offsets that one join key covers


def batch_ranges(batches: DataFrame) -> DataFrame:
    """The offsets from ``begin`` up to ``end_offset`` that each batch took from a partition."""
    earlier = Window.partitionBy("topic", "partition").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.coalesce(F.max("end_offset").over(earlier), F.lit(0))
    return batches.select("topic", "partition", "batch_id", begin.alias("begin"), "end_offset").filter("end_offset > begin")


def with_batch(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``batch_id``, the batch whose range holds the row's offset; drops rows in none.

    Both sides meet by stretches of offsets, so a long partition is spread over many tasks.
    """
    stretches = F.sequence(F.floor(F.col("begin") / STRETCH), F.floor((F.col("end_offset") - 1) / STRETCH))
    ranges = ranges.withColumn("stretch", F.explode(stretches))
    inside = (F.col("offset") >= F.col("begin")) & (F.col("offset") < F.col("end_offset"))
    met = rows.withColumn("stretch", F.floor(F.col("offset") / STRETCH)).join(ranges, ["topic", "partition", "stretch"])
    return met.filter(inside).drop("stretch", "begin", "end_offset")


def batch_progress(messages: DataFrame, batches: DataFrame) -> DataFrame:
    """Size, rejects and longest wait of every ingest batch, also of empty ones.

    ``messages`` have ``topic``, ``batch_id``, ``kafka_timestamp`` and ``reason``, the
    rule that a rejected one breaks. They are counted by reason first, so that a large
    batch is never one task's work.
    """
    rows, rejected = F.count(F.lit(1)).alias("rows"), F.col("reason").isNotNull()
    counted = messages.groupBy("topic", "batch_id", "reason").agg(rows, F.min("kafka_timestamp").alias("first"))
    summed = counted.groupBy("topic", "batch_id").agg(
        F.sum("rows").alias("messages"),
        F.sum(F.when(rejected, F.col("rows")).otherwise(0)).alias("rejected"),
        F.min(F.when(rejected, F.struct(-F.col("rows"), "reason")))["reason"].alias("top_reason"),
        F.min("first").alias("first"),
    )
    started = batches.groupBy("topic", "batch_id").agg(F.min("started_at").alias("started_at"))
    return started.join(summed, ["topic", "batch_id"], "left").select(
        "topic",
        "batch_id",
        "started_at",
        F.coalesce("messages", F.lit(0)).alias("messages"),
        F.coalesce("rejected", F.lit(0)).alias("rejected"),
        "top_reason",
        ((F.unix_micros("started_at") - F.unix_micros("first")) / 1_000_000).alias("longest_wait"),
    )


def gold_history(rows: DataFrame, spec: GoldSpec) -> DataFrame:
    """The gold table's rows after each batch that changed them.

    ``rows`` are silver rows with ``batch_id``. They are summed up per batch and
    group first; running totals then go over those sums alone.
    """
    batch = spec.key, "batch_id"
    sums = rows.groupBy(*batch).agg(*part_expressions(spec))
    so_far = Window.partitionBy(spec.key).orderBy("batch_id")
    totals = sums.select(*batch, *[F.sum(c).over(so_far).alias(c) for c in part_columns(spec)])
    return finish_gold(totals, spec, keep=["batch_id"]).drop("gold_updated_at")
