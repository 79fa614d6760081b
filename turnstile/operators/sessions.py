"""Bursts of sales separated by quiet gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.domains import Domain
from turnstile.functions.times import hour_window_start

GAP_HOURS = 6


def sale_sessions(silver: DataFrame, domain: Domain, item: str, gap_hours: int = GAP_HOURS) -> DataFrame:
    """Sessions of each ``item``: rows at most ``gap_hours`` apart in payload time.

    Rows of one clock hour always share a session, so they are summed up first.
    Only hours are put in order, and an item with most of the sales has no more of
    them than any other.
    """
    ts = F.col(domain.time_col)
    hours = silver.filter(ts.isNotNull()).groupBy(item, hour_window_start(domain.time_col).alias("hour")).agg(
        F.min(ts).alias("first"),
        F.max(ts).alias("last"),
        F.count(F.lit(1)).alias("sales"),
        F.sum(F.col(domain.quantity).cast("long")).alias("quantity"),
        F.sum(domain.revenue).alias("revenue"),
    )
    in_order = Window.partitionBy(item).orderBy("hour")
    quiet = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    opens = F.coalesce(quiet > gap_hours * 3_600_000_000, F.lit(True)).cast("int")
    numbered = hours.withColumn("opens", opens).withColumn("session", F.sum("opens").over(in_order))
    return numbered.groupBy(item, "session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("sales").alias("sales"),
        F.sum("quantity").alias(domain.quantity),
        F.sum("revenue").alias("revenue"),
    ).drop("session")
