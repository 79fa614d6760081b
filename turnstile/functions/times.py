"""Payload time parsing and UTC calendar parts.

Spark renders and splits timestamps in the session time zone. These helpers
work on epoch microseconds instead, so the results are UTC whatever the
session's zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Accepted payload time text: a date, optionally followed by T or a space,
# HH:MM:SS, an optional fraction and an optional Z or +HH:MM / -HH:MM offset.
PAYLOAD_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_payload_time(text: Column | str) -> Column:
    """Payload time text to a TIMESTAMP instant, or null.

    Zone-less times are UTC and offsets convert to UTC. Text in any other
    form, and impossible dates such as 30 February, give null. An explicit
    zone is appended before the cast so the session time zone never matters.
    """
    t = _col(text)
    zoned = (
        F.when(t.rlike(_ZONE_SUFFIX), t)
        .when(F.length(t) == 10, F.concat(t, F.lit("T00:00:00Z")))
        .otherwise(F.concat(t, F.lit("Z")))
    )
    return F.when(t.rlike(PAYLOAD_TIME_PATTERN), zoned.try_cast("timestamp"))


def _micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    micros = _micros(ts)
    # An exact multiple of a day divides to an exact whole number of days.
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day, 0 to 23, of an instant in UTC."""
    of_day = F.pmod(_micros(ts), F.lit(MICROS_PER_DAY))
    return F.floor(of_day / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_weekday(ts: Column | str) -> Column:
    """ISO weekday in UTC: 1 for Monday to 7 for Sunday."""
    return (F.weekday(utc_date(ts)) + 1).cast("int")


def hour_window_start(ts: Column | str) -> Column:
    """Start of the hour-aligned UTC window holding an instant."""
    micros = _micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_iso_text(ts: Column | str) -> Column:
    """An instant as UTC ``YYYY-MM-DDTHH:MM:SS``, plus ``.ffffff`` when the fraction is non-zero."""
    micros = _micros(ts)
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    secs = F.floor(of_day / F.lit(1_000_000)).cast("long")
    frac = F.pmod(micros, F.lit(1_000_000))

    def two(v: Column) -> Column:
        return F.lpad(v.cast("string"), 2, "0")

    clock = F.concat_ws(":", two(F.floor(secs / 3600)), two(F.pmod(F.floor(secs / 60), F.lit(60))), two(F.pmod(secs, F.lit(60))))
    base = F.concat(utc_date(ts).cast("string"), F.lit("T"), clock)
    return F.when(
        micros.isNotNull(),
        F.when(frac == 0, base).otherwise(F.concat(base, F.lit("."), F.lpad(frac.cast("string"), 6, "0"))),
    )
