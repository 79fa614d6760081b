"""Publishing refined rows back to a topic as keyed JSON messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.domains import IPL, MOVIES, Domain
from turnstile.functions import utc_iso_text


def message_key(domain: Domain) -> Column:
    """Film title, ``<team1>_vs_<team2>``, or show type."""
    if domain is IPL:
        return F.concat(F.col("team1"), F.lit("_vs_"), F.col("team2"))
    if domain is MOVIES:
        return F.col("movie")
    return F.col("event_type")


def encode_messages(silver: DataFrame, domain: Domain, *keep: Column | str) -> DataFrame:
    """One (topic, key, value) message per row, with the columns to ``keep``.

    The value is a JSON object of the seven payload fields in message order,
    with the payload time as UTC ISO-8601 text; null fields are left out.
    """
    body = F.struct(
        *[F.col(f) for f in domain.fields[:6]],
        utc_iso_text(F.col(domain.time_col)).alias("timestamp"),
    )
    return silver.select(
        F.lit(domain.topic).alias("topic"),
        message_key(domain).alias("key"),
        F.to_json(body).alias("value"),
        *keep,
    )


def in_log_order(messages: DataFrame, partitions: int) -> DataFrame:
    """Give every message its ``partition`` and ``offset`` in a new log.

    Equal keys share a partition. Offsets are gapless from 0 and follow the broker
    time, then the source position (``timestamp``, ``source_partition``,
    ``source_offset``). Messages are ordered within minutes in parallel; the offset at
    which a minute begins comes from the much smaller table of minutes.
    """
    rows = messages.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"))
    rows = rows.withColumn("_minute", F.floor(F.unix_micros("timestamp") / 60_000_000))
    minutes = rows.groupBy("topic", "partition", "_minute").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("topic", "partition").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    starts = minutes.select("topic", "partition", "_minute", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    order = Window.partitionBy("topic", "partition", "_minute").orderBy("timestamp", "source_partition", "source_offset")
    placed = rows.withColumn("_place", F.row_number().over(order) - 1).join(starts, ["topic", "partition", "_minute"])
    return placed.withColumn("offset", F.col("_start") + F.col("_place")).drop("_minute", "_rows", "_start", "_place")


def as_log_records(messages: DataFrame) -> DataFrame:
    """Messages with binary key and value, as Spark's Kafka sink and the
    file-backed log expect them."""
    return messages.select(
        "topic", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")
    )


def for_broker(messages: DataFrame) -> DataFrame:
    """Messages from :func:`in_log_order` as the Kafka sink takes them, each partition in order in one task."""
    ordered = messages.repartition("topic", "partition").sortWithinPartitions("topic", "partition", "offset")
    return ordered.select("topic", "partition", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))


def publish_to_kafka(messages: DataFrame, servers: str) -> None:
    """Send messages to their places in the topics named in their ``topic`` column."""
    for_broker(messages).write.format("kafka").option("kafka.bootstrap.servers", servers).save()
