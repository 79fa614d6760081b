"""Small hand-worked message logs. All names, ids and amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from turnstile.domains import Domain
from turnstile.sources.logs import RAW_LOG_SCHEMA

BROKEN = "{broken"

MOVIES_PAYLOADS = [
    ["b1", " ann LEE ", "dune", "pune", 2, 200, "2024-03-05T10:15:00"],
    ["b2", "bo", " DUNE ", None, 3, 301, "2024-03-05T10:45:00"],
    ["b3", "cy", "the matrix", "PUNE", 1, 500, "oops"],
    ["b4", "di", "dune", "pune", 0, 200, "2024-03-05T11:00:00"],
    [None, "ed", "dune", "pune", 1, 200, "2024-03-05T11:00:00"],
    ["b6", "fi", "dune", "pune", "2", 200, "2024-03-05T11:00:00"],
    BROKEN,
    ["b1", " ann LEE ", "dune", "pune", 2, 200, "2024-03-05T10:15:00"],
    ["b9", "gus", "   ", "goa", 1, 150, "2024-03-05T23:59:59"],
]

IPL_PAYLOADS = [
    ["m1", "CSK", "MI", "chennai", 1000, 500, "2024-03-05T19:30:00"],
    ["m2", " csk ", "RCB", "CHENNAI", 50000, 3000, "2024-03-05T19:00:00"],
    ["m3", "MI", "CSK", "mumbai", 2000, 1000, "2024-03-05T15:30:00"],
    ["m4", "MI", None, "mumbai", 2000, 1000, "2024-03-05T15:30:00"],
    ["m5", "GT", "RR", "jaipur", 50000, 50000, "2024-03-05T15:00:00"],
]

LIVE_PAYLOADS = [
    ["e1", "concert", "mia o'neil", "goa", 100, 200, "2024-03-05T20:00:00"],
    ["e2", "CONCERT", "MIA O'NEIL", "pune", 50, 2000, "2024-03-05T20:30:00"],
    ["e3", "tech meetup", "raj", "Goa", 5000, 201, "2024-03-05T09:00:00"],
    ["e4", "theatre", "raj", None, 60, 300, "2024-03-05T09:00:00"],
]


def message(domain: Domain, payload) -> bytes:
    if payload == BROKEN:
        return BROKEN.encode()
    return json.dumps(dict(zip(domain.fields, payload))).encode()


def log_frame(spark: SparkSession, domain: Domain, payloads, first_offset: int = 0) -> DataFrame:
    base = dt.datetime(2024, 3, 5, 12, 0, tzinfo=dt.timezone.utc)
    rows = [
        (b"k", message(domain, p), domain.topic, 0, first_offset + i, base + dt.timedelta(seconds=first_offset + i), 0)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, RAW_LOG_SCHEMA)
