"""Operators over raw message logs and consumer offset commits.

These watch the transport rather than the sales: delivery volume, skew,
redelivery, schema drift and consumer lag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.domains import TOPIC_LABELS, UNKNOWN_TOPIC_LABEL
from turnstile.functions import decode_utf8, hour_window_start
from turnstile.functions.text import json_object
from turnstile.functions.times import MICROS_PER_HOUR


def route_topics(logs: DataFrame) -> DataFrame:
    """Decode messages of several topics and label each by its topic.

    ``is_object`` tells whether the value parses as a JSON object; a bad
    message is labelled like any other and never stops the job.
    """
    label = F.lit(UNKNOWN_TOPIC_LABEL)
    for topic, name in reversed(list(TOPIC_LABELS.items())):
        label = F.when(F.col("topic") == topic, F.lit(name)).otherwise(label)
    value = decode_utf8("value")
    return logs.select(
        "topic",
        "partition",
        "offset",
        decode_utf8("key").alias("key"),
        value.alias("value"),
        label.alias("label"),
        (label != F.lit(UNKNOWN_TOPIC_LABEL)).alias("is_known"),
        F.coalesce(json_object(value, "map<string,string>").isNotNull(), F.lit(False)).alias("is_object"),
    )


def log_end_offsets(logs: DataFrame) -> DataFrame:
    """Next offset to be written, per topic and partition."""
    return logs.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("log_end_offset"))


def offset_report(logs: DataFrame, commits: DataFrame) -> DataFrame:
    """Consumer lag per group, topic and partition.

    The latest commit by time wins (on equal times the larger offset), so a
    reset to a lower offset counts when it is the latest. A partition absent
    from the logs has log end 0.
    """
    latest = commits.groupBy("group_id", "topic", "partition").agg(
        F.max(F.struct("commit_time", "committed_offset")).alias("_last")
    )
    ends = log_end_offsets(logs)
    return (
        latest.join(ends, ["topic", "partition"], "left")
        .select(
            "group_id",
            "topic",
            "partition",
            F.col("_last.committed_offset").alias("committed_offset"),
            F.col("_last.commit_time").alias("last_commit_time"),
            F.coalesce("log_end_offset", F.lit(0)).cast("long").alias("log_end_offset"),
        )
        .withColumn("lag", F.col("log_end_offset") - F.col("committed_offset"))
    )


def commit_regressions(commits: DataFrame) -> DataFrame:
    """Commits that moved a group's offset backwards on a partition.

    Identical commit rows count once. Commits are ordered by time, then
    offset. To keep a busy partition from landing in one task, rows are
    ordered within hourly buckets in parallel; the first commit of a bucket is
    compared with the last commit of the previous non-empty bucket, found on
    the much smaller table of bucket ends.
    """
    keys = ["group_id", "topic", "partition"]
    rows = commits.select(*keys, "commit_time", "committed_offset").dropDuplicates().withColumn(
        "_bucket", F.floor(F.unix_micros("commit_time") / F.lit(MICROS_PER_HOUR)).cast("long")
    )
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy("commit_time", "committed_offset")
    rows = rows.withColumn("_prev", F.lag("committed_offset").over(in_bucket))

    ends = rows.groupBy(*keys, "_bucket").agg(F.max(F.struct("commit_time", "committed_offset")).alias("_end"))
    before = Window.partitionBy(*keys).orderBy("_bucket")
    carried = ends.select(*keys, "_bucket", F.lag("_end.committed_offset").over(before).alias("_carry"))

    rows = rows.join(carried, [*keys, "_bucket"], "left").withColumn("_prev", F.coalesce("_prev", "_carry"))
    return rows.filter(F.col("committed_offset") < F.col("_prev")).select(
        *keys,
        "commit_time",
        F.col("_prev").alias("previous_offset"),
        "committed_offset",
        (F.col("_prev") - F.col("committed_offset")).alias("rewind"),
    )


def commit_lag(logs: DataFrame, commits: DataFrame) -> DataFrame:
    """How far each consumer group was behind the log at every commit.

    Of several offsets committed at one time the largest counts. The log end is
    taken from the messages up to the commit's time. Messages and commits are
    ordered within hourly buckets in parallel; the log end before a bucket comes
    from the much smaller table of bucket maxima.
    """
    partition = ["topic", "partition"]
    rows = commits.groupBy("group_id", *partition, F.col("commit_time").alias("_at")).agg(
        F.max("committed_offset").alias("committed_offset")
    )
    rows = rows.withColumn("_is_commit", F.lit(True)).unionByName(
        logs.select(*partition, F.col("timestamp").alias("_at"), "offset", F.lit(False).alias("_is_commit")),
        allowMissingColumns=True,
    )
    rows = rows.withColumn("_bucket", F.floor(F.unix_micros("_at") / F.lit(MICROS_PER_HOUR)).cast("long"))
    tops = rows.groupBy(*partition, "_bucket").agg(F.max("offset").alias("_top"))
    before = Window.partitionBy(*partition).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.select(*partition, "_bucket", F.max("_top").over(before).alias("_carry"))

    up_to_now = Window.partitionBy(*partition, "_bucket").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_seen", F.max("offset").over(up_to_now)).filter("_is_commit")
    return (
        rows.join(carried, [*partition, "_bucket"])
        .withColumn("log_end_offset", F.coalesce(F.greatest("_seen", "_carry") + 1, F.lit(0)).cast("long"))
        .select(
            "group_id",
            *partition,
            F.col("_at").alias("commit_time"),
            "committed_offset",
            "log_end_offset",
            (F.col("log_end_offset") - F.col("committed_offset")).alias("lag"),
        )
    )


def duplicate_deliveries(logs: DataFrame, silver_ids: DataFrame) -> DataFrame:
    """Per topic: messages, null values, distinct values (exact bytes), repeats,
    and extra copies of ids among kept rows (``silver_ids``: topic, id).

    Values are told apart by their SHA-256 digests, which are much shorter to shuffle.
    """
    per_log = logs.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("value").isNull().cast("long")).alias("null_values"),
        F.countDistinct(F.unhex(F.sha2("value", 256))).alias("distinct_values"),
    )
    per_ids = silver_ids.groupBy("topic").agg(
        (F.count(F.lit(1)) - F.countDistinct("id")).alias("repeated_ids")
    )
    return per_log.join(per_ids, "topic", "left").select(
        "topic",
        "messages",
        "null_values",
        "distinct_values",
        (F.col("messages") - F.col("null_values") - F.col("distinct_values")).alias("repeated"),
        F.coalesce("repeated_ids", F.lit(0)).cast("long").alias("repeated_ids"),
    )


def ingest_rate(logs: DataFrame) -> DataFrame:
    """Messages, value bytes and keyless messages per topic and broker-time hour."""
    return (
        logs.groupBy("topic", hour_window_start("timestamp").alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("long").alias("value_bytes"),
            F.sum(F.col("key").isNull().cast("long")).alias("keyless"),
        )
        .select(
            "topic",
            "window_start",
            (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
            "messages",
            "value_bytes",
            "keyless",
        )
    )


def partition_skew(logs: DataFrame) -> DataFrame:
    """Size, distinct keys, keyless rows, end offset, time range and share per partition."""
    parts = logs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("key").alias("distinct_keys"),
        F.sum(F.col("key").isNull().cast("long")).alias("keyless"),
        (F.max("offset") + 1).alias("end_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    share = F.col("messages") / F.sum("messages").over(Window.partitionBy("topic"))
    return parts.withColumn("share", share)


def hot_keys(logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent decoded keys per topic with their share of all rows."""
    per_key = logs.groupBy("topic", decode_utf8("key").alias("key")).agg(F.count(F.lit(1)).alias("messages"))
    totals = per_key.groupBy("topic").agg(F.sum("messages").alias("_total"))
    w = Window.partitionBy("topic").orderBy(F.col("messages").desc(), F.col("key").asc())
    ranked = (
        per_key.filter(F.col("key").isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
    )
    return ranked.join(totals, "topic").select(
        "topic", "rank", "key", "messages", (F.col("messages") / F.col("_total")).alias("share")
    )


JSON_TYPE_OF_VARIANT = (
    "CASE WHEN t = 'STRING' THEN 'string' WHEN t = 'VOID' THEN 'null' WHEN t = 'BOOLEAN' THEN 'boolean' "
    "WHEN t LIKE 'OBJECT%' THEN 'object' WHEN t LIKE 'ARRAY%' THEN 'array' ELSE 'number' END"
)


def fields_and_types(value: Column) -> Column:
    """The top-level fields (``key``, ``kind``) of a JSON object, null for any other text.

    An object inside that repeats a name is no variant; the fields of such a message
    are read as text and their types told from how that text looks.
    """
    exact = F.map_entries(json_object(value, "map<string,variant>"))
    texts = F.map_entries(json_object(value, "map<string,string>"))
    look = lambda v: (
        F.when(v.isNull(), "VOID").when(v.startswith("{"), "OBJECT").when(v.startswith("["), "ARRAY")
        .when(v.isin("true", "false"), "BOOLEAN").when(v.try_cast("double").isNotNull(), "DOUBLE").otherwise("STRING")
    )
    return F.coalesce(
        F.transform(exact, lambda e: F.struct(e["key"].alias("key"), F.schema_of_variant(e["value"]).alias("kind"))),
        F.transform(texts, lambda e: F.struct(e["key"].alias("key"), look(e["value"]).alias("kind"))),
    )


def payload_field_census(logs: DataFrame) -> DataFrame:
    """Top-level JSON field names per topic, how many messages hold each, and
    the JSON types seen. Only values that parse as a JSON object count."""
    fields = logs.select("topic", fields_and_types(decode_utf8("value")).alias("entries"))
    # A name that a message repeats counts once, with the types of all its values.
    types_of = lambda name: F.transform(F.filter("entries", lambda e: e["key"] == name), lambda e: e["kind"])
    names = F.array_distinct(F.transform("entries", lambda e: e["key"]))
    held = fields.select("topic", F.explode(F.transform(names, lambda n: F.struct(n.alias("field"), types_of(n).alias("ts")))).alias("one"))
    counted = held.groupBy("topic", "one.field", "one.ts").agg(F.count(F.lit(1)).alias("messages"))
    typed = counted.select("topic", "field", "messages", F.expr(f"transform(ts, t -> {JSON_TYPE_OF_VARIANT})").alias("types"))
    return typed.groupBy("topic", "field").agg(
        F.sum("messages").alias("messages"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("json_types"),
    )


__all__ = [
    "commit_regressions",
    "duplicate_deliveries",
    "hot_keys",
    "ingest_rate",
    "log_end_offsets",
    "offset_report",
    "partition_skew",
    "payload_field_census",
    "route_topics",
]
