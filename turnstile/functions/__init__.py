"""Column expressions shared by all layers.

Every helper returns a :class:`pyspark.sql.Column` built from Spark's own
functions, so it stays inside whole-stage code generation and works the same
on batch and streaming DataFrames. None depends on the session time zone.
"""

from turnstile.functions.numbers import avg_half_up, half_up_ratio
from turnstile.functions.text import decode_utf8, tidy_text
from turnstile.functions.times import (
    hour_window_start,
    parse_payload_time,
    utc_date,
    utc_hour,
    utc_iso_text,
    utc_weekday,
)

__all__ = [
    "avg_half_up",
    "decode_utf8",
    "half_up_ratio",
    "hour_window_start",
    "parse_payload_time",
    "tidy_text",
    "utc_date",
    "utc_hour",
    "utc_iso_text",
    "utc_weekday",
]
