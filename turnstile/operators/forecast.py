"""Next-day demand forecast per item from its daily history.

A least-squares trend line per item over every day of the history span,
days without sales counting as zero. The zero days are never materialised:
the sums over the day index (``sum d``, ``sum d^2``) follow from the span
length in closed form, so only days with sales are aggregated and the job is
one grouped aggregation with no item x day grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions import utc_date


def daily_counts(rows: DataFrame, item: str, ts: str) -> DataFrame:
    """Rows per item and UTC day of ``ts``."""
    return rows.groupBy(item, utc_date(ts).alias("day")).agg(F.count(F.lit(1)).alias("n"))


def trend_forecast(daily: DataFrame, item: str, first_day: Column, last_day: Column) -> DataFrame:
    """Forecast for the day after ``last_day`` from days ``first_day..last_day``.

    ``first_day`` and ``last_day`` are date columns (literals, or columns of
    a one-row span table already joined in) bounding the training span.
    Returns item, forecast_date, days in the span, total rows, mean per day,
    trend per day and the forecast, which is never below zero.
    """
    span = daily.filter((F.col("day") >= first_day) & (F.col("day") <= last_day))
    d = F.datediff(F.col("day"), first_day).cast("double")
    n_days = (F.datediff(last_day, first_day) + 1).cast("double")
    sums = span.groupBy(item).agg(
        F.sum("n").cast("double").alias("sy"),
        F.sum(d * F.col("n")).alias("sdy"),
    )
    sd = n_days * (n_days - 1) / 2
    sdd = (n_days - 1) * n_days * (2 * n_days - 1) / 6
    denom = n_days * sdd - sd * sd
    slope = F.when(denom > 0, (n_days * F.col("sdy") - sd * F.col("sy")) / denom).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * sd) / n_days
    return sums.select(
        item,
        F.date_add(last_day, 1).alias("forecast_date"),
        n_days.cast("int").alias("history_days"),
        F.col("sy").cast("long").alias("history_rows"),
        (F.col("sy") / n_days).alias("mean_per_day"),
        slope.alias("trend_per_day"),
        F.greatest(F.lit(0.0), intercept + slope * n_days).alias("forecast"),
    )
