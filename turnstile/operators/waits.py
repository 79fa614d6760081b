"""How long messages waited until a consumer group had read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions import utc_date
from turnstile.functions.times import MICROS_PER_HOUR

OFFSETS = 1 << 16
MICROS_PER_MINUTE = 60_000_000


def least_beyond(rows: DataFrame, points: DataFrame, keys: list[str], by: str, result: str, width: int) -> DataFrame:
    """``rows`` with the smallest ``result`` of all points whose ``by`` is not below their own; null if there is none.

    Rows meet only points of the same ``keys``. They are ordered within stretches of
    ``width`` in parallel; what lies beyond a stretch comes from the much smaller table
    of the stretches' minima.
    """
    marked = points.select(*keys, by, F.col(result).alias("_point"), F.lit(True).alias("_is_point"))
    both = rows.withColumn("_is_point", F.lit(False)).unionByName(marked, allowMissingColumns=True)
    both = both.withColumn("_stretch", F.floor(F.col(by) / F.lit(width)))
    beyond = Window.partitionBy(*keys).orderBy(F.desc("_stretch")).rowsBetween(Window.unboundedPreceding, -1)
    minima = both.groupBy(*keys, "_stretch").agg(F.min("_point").alias("_least"))
    carried = minima.select(*keys, "_stretch", F.min("_least").over(beyond).alias("_beyond"))
    here = Window.partitionBy(*keys, "_stretch").orderBy(F.desc(by)).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("_here", F.min("_point").over(here)).filter("NOT _is_point").join(carried, [*keys, "_stretch"])
    return found.select(*rows.columns, F.least("_here", "_beyond").alias(result))


def blocks(first: str) -> str:
    """SQL for the blocks of time that together hold everything from the microsecond ``first`` on.

    At level n a block is 2^n microseconds long. Only blocks with an odd number are used,
    at most one for each level.
    """
    number = f"shiftright({first} + shiftleft(1L, n) - 1, n)"
    return f"filter(transform(sequence(0, 51), n -> struct(n AS level, {number} AS block)), b -> b.block & 1 = 1)"


HELD_BY = "filter(transform(sequence(0, 51), n -> struct(n AS level, shiftright(at, n) AS block)), b -> b.block & 1 = 1)"


def read_times(logs: DataFrame, commits: DataFrame) -> DataFrame:
    """Each message of each group that commits on its partition, with the time ``at`` of the first commit that covers it.

    Such a commit comes at or after the message's broker time and has an offset above the
    message's. Offsets may fall again, so neither order alone decides. All messages with
    the same next commit in time and the same next committed offset share one answer;
    there are about as many such cases as commits. A case looks into the blocks of time
    after it and takes the first commit that reaches far enough.
    """
    partition = ["group_id", "topic", "partition"]
    made = commits.groupBy(*partition, F.unix_micros("commit_time").alias("at")).agg(F.max("committed_offset").alias("reach"))
    made = made.withColumns({"sent": F.col("at"), "next": F.col("at"), "last": F.col("reach") - 1})
    messages = logs.select("topic", "partition", F.col("offset").alias("last"), F.unix_micros("timestamp").alias("sent"))
    rows = messages.join(made.select(*partition).distinct(), ["topic", "partition"])
    rows = least_beyond(rows, made, partition, "sent", "next", MICROS_PER_HOUR)
    rows = least_beyond(rows, made, partition, "last", "reach", OFFSETS)

    case = [*partition, "next", "reach"]
    cases = rows.select(*case).dropna().distinct()
    asked = cases.select("*", F.expr(f"inline({blocks('next')})"))
    held = made.select(*partition, "reach", "at", F.expr(f"inline({HELD_BY})"))
    answers = least_beyond(asked, held, [*partition, "level", "block"], "reach", "at", OFFSETS)
    return rows.join(answers.groupBy(*case).agg(F.min("at").alias("at")), case, "left").select(*partition, "sent", "at")


def wait_times(read: DataFrame) -> DataFrame:
    """Messages, unread ones and exact median, 95th percentile and longest wait for each group, topic and UTC day.

    ``read`` holds the rows of :func:`read_times`; store them first, as they are used twice.
    Equal waits are counted before they are ranked, and ranked within minutes in parallel.
    """
    day = ["group_id", "topic", "day"]
    waits = read.select(
        "group_id", "topic", utc_date(F.timestamp_micros("sent")).alias("day"), (F.col("at") - F.col("sent")).alias("wait")
    )
    counted = waits.groupBy(*day, "wait").agg(F.count(F.lit(1)).alias("n"))
    counted = counted.withColumn("minute", F.coalesce(F.floor(F.col("wait") / MICROS_PER_MINUTE), F.lit(-1)))
    counted = counted.withColumn("done", F.when(F.col("wait").isNull(), 0).otherwise(F.col("n")))
    whole = Window.partitionBy(*day)
    earlier = whole.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = counted.groupBy(*day, "minute").agg(F.sum("done").alias("in_minute"))
    minutes = minutes.select(
        *day,
        "minute",
        F.coalesce(F.sum("in_minute").over(earlier), F.lit(0)).alias("before"),
        F.sum("in_minute").over(whole).alias("all"),
    )
    so_far = F.sum("done").over(Window.partitionBy(*day, "minute").orderBy("wait"))
    ranked = counted.join(minutes, [*day, "minute"]).withColumn("rank", F.col("before") + so_far)

    def seconds(wait):
        return F.min(wait) / F.lit(1e6)

    return ranked.groupBy(*day).agg(
        F.sum("n").alias("messages"),
        F.sum(F.col("n") - F.col("done")).alias("unread"),
        seconds(F.when(F.col("rank") * 2 >= F.col("all"), F.col("wait"))).alias("median_wait"),
        seconds(F.when(F.col("rank") * 100 >= F.col("all") * 95, F.col("wait"))).alias("p95_wait"),
        (F.max("wait") / F.lit(1e6)).alias("max_wait"),
    )
