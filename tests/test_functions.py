import datetime as dt

from pyspark.sql import functions as F

from tests import brute
from turnstile.functions import decode_utf8, parse_payload_time, tidy_text, utc_date, utc_hour, utc_iso_text, utc_weekday
from turnstile.operators.forecast import trend_forecast
from turnstile.sources.logs import kafka_options

TIMES = [
    "2026-03-05T10:15:00", "2026-03-05 10:15:00", "2026-03-05T10:15:00.123456", "2026-03-05T10:15:00Z",
    "2026-03-05T10:15:00+05:30", "2026-03-05T23:30:00-03:00", "2026-03-05", "2024-02-29", "2026-02-30T10:00:00",
    "31/12/2025 10:00", "not-a-date", "", " 2026-03-05", "2026-3-5", "2026-03-05T24:00:00", "2026-03-05T10:15",
    "2026-03-05Z", "2026-03-05T10:15:00+0530", None,
]


def test_payload_time_accepts_only_the_documented_forms(spark):
    df = spark.createDataFrame([(t,) for t in TIMES], "t string").select("t", parse_payload_time("t").alias("ts"))
    for t, ts in df.collect():
        exp = brute.parse_time(t)
        got = None if ts is None else ts.astimezone(dt.timezone.utc)
        assert got == exp, (t, got, exp)


def test_utc_parts_ignore_the_session_zone(spark):
    rows = [(dt.datetime(2026, 3, 1, 0, 30, tzinfo=dt.timezone.utc),), (dt.datetime(2026, 2, 28, 23, 59, 59, 999999, tzinfo=dt.timezone.utc),)]
    df = spark.createDataFrame(rows, "ts timestamp").select(
        utc_date("ts").alias("d"), utc_hour("ts").alias("h"), utc_weekday("ts").alias("w"), utc_iso_text("ts").alias("s")
    )
    assert [tuple(r) for r in df.collect()] == [
        (dt.date(2026, 3, 1), 0, 7, "2026-03-01T00:30:00"),
        (dt.date(2026, 2, 28), 23, 6, "2026-02-28T23:59:59.999999"),
    ]


def test_tidy_and_decode(spark):
    # Made-up names and byte strings for the test, including invalid UTF-8.
    names = ["  o'BRIEN smith-JONES  ", "Comedy  Night\t", "   ", " ysn", "éLAN", None]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string").select(tidy_text("n")).collect()]
    assert got == [brute.tidy(n) for n in names]
    raw = [b"ok\xe2\x82\xac", b"\xff", b"a\xe2\x82b", b"", None]
    got = [r[0] for r in spark.createDataFrame([(b,) for b in raw], "b binary").select(decode_utf8(F.col("b"))).collect()]
    assert got == [brute.decode(b) for b in raw]


def test_forecast_follows_a_hand_worked_trend(spark):
    day = lambda d: dt.date(2026, 3, d)
    daily = spark.createDataFrame([("rising", day(d), d) for d in (1, 2, 3, 4)] + [("once", day(1), 4)], "movie string, day date, n long")
    got = {r["movie"]: r for r in trend_forecast(daily, "movie", F.lit(day(1)), F.lit(day(4))).collect()}
    assert abs(got["rising"]["forecast"] - 5) < 1e-9 and got["rising"]["forecast_date"] == day(5)
    # 4, 0, 0, 0: mean 1 and slope -1.2 would lead below zero.
    assert got["once"]["forecast"] == 0 and abs(got["once"]["trend_per_day"] + 1.2) < 1e-9


def test_kafka_source_starts_at_the_first_offset():
    options = kafka_options("broker:9092", "movies", 500)
    assert options["startingOffsets"] == "earliest" and options["failOnDataLoss"] == "false"
    assert options["subscribe"] == "movies" and options["maxOffsetsPerTrigger"] == "500"
    assert "maxOffsetsPerTrigger" not in kafka_options("broker:9092", "movies")
