"""Erasing customers from stored layers, against plain Python over the same log."""

import glob
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.test_backfill import values
from tests.test_warehouse import clean
from turnstile.domains import MOVIES
from turnstile.operators.gold import gold_table, ranked
from turnstile.operators.layers import to_landing
from turnstile.plans.inputs import landing_of
from turnstile.sources.logs import RAW_LOG_SCHEMA
from turnstile.streaming.erasure import LANDING, PLACE, SILVER, ErasableLayers, messages_of, without
from turnstile.streaming.pipeline import read_gold


def owners(value, names):
    """Which of ``names`` a message's text belongs to."""
    try:
        found = json.loads(value, object_pairs_hook=lambda pairs: pairs and tuple(pairs))
    except (TypeError, ValueError):
        found = None
    text = (value or "").strip()
    if isinstance(found, tuple) and text.startswith("{") or text == "{}":
        return {clean(v) for k, v in found or () if k.lower() == "user" and k.isascii() and isinstance(v, str)} & names
    return {n for n in names if n.lower() in (clean(value) or "").lower()}


def contents(df):
    """All rows as text, whatever the order of rows and columns."""
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def expected(data_dir, names):
    """Position of each message that belongs to one of ``names``, and the layer that holds it."""
    rows = brute.bronze(data_dir, MOVIES)
    places = [(r["partition"], r["offset"], "rejects" if brute.broken_rules(r, MOVIES) else "silver") for r in rows]
    return {place for place, r in zip(places, rows, strict=True) if owners(r["value"], names)}


def test_customers_leave_every_layer(spark, odd_dir, tmp_path):
    landing, silver = landing_of(spark, odd_dir, MOVIES), brute.silver(odd_dir, MOVIES)
    names = {clean(r["user"]) for r in silver[::400]} - {None}
    customers = spark.createDataFrame([(n,) for n in names], "name string")
    layers = ErasableLayers(spark, MOVIES, str(tmp_path))
    layers.load(landing)
    gone = expected(odd_dir, names)
    places = spark.createDataFrame([g[:2] for g in gone], "partition int, offset bigint")
    others = {name: contents(t.read().join(places, PLACE, "left_anti")) for name, t in layers.tables.items()}

    assert layers.erase(customers) == []
    assert gone and set(map(tuple, layers.erased_messages().collect())) == gone
    assert {name: contents(t.read()) for name, t in layers.tables.items()} == others
    rest = layers.tables[SILVER].read()
    for spec in MOVIES.gold:
        assert values(read_gold(spark, MOVIES, str(tmp_path))[spec.name]) == values(ranked(gold_table(rest, spec), spec))
    for path in glob.glob(f"{tmp_path}/by_day/landing/**/*.parquet", recursive=True):
        for r in pq.ParquetFile(path).read(["partition", "offset"]).to_pylist():
            assert (r["partition"], r["offset"]) not in {g[:2] for g in gone}

    layers.erase(customers)
    assert {name: contents(t.read()) for name, t in layers.tables.items()} == others
    layers.load(landing)
    assert contents(layers.tables[LANDING].read()) == others[LANDING]


def test_messages_are_never_broadcast(spark, data_dir):
    customers = spark.createDataFrame([("Ann Lee",)], "name string")
    found = messages_of(landing_of(spark, data_dir, MOVIES), MOVIES, "user", customers)
    places = spark.read.schema("partition int, offset bigint").parquet(f"{data_dir}/booking_log.parquet")
    for df in (found, without(landing_of(spark, data_dir, MOVIES), places)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Join" in plan and "BuildLeft" not in plan and "BroadcastExchange" not in plan


@pytest.mark.parametrize(
    "value, erased",
    [
        ('{"user": " ann  LEE"}', True),
        ('{"USER": "Ann Lee", "user": "Bo"}', True),
        ('{"user": "Ann Leeds"}', False),
        ('{"user": 5, "note": "Ann Lee"}', False),
        ('{"user": "Jo", "note": {"user": "Ann Lee"}}', False),
        ('{"user": "ann\tlee", "mov', True),
        ('["xANN LEEx"]', True),
        ("Ann", False),
        ("", False),
        (None, False),
    ],
)
def test_whose_message(spark, value, erased):
    # These messages are made up for the test.
    row = (None, None if value is None else value.encode(), "movies", 0, 0, None, 0)
    raw = spark.createDataFrame([row], RAW_LOG_SCHEMA).withColumn("timestamp", F.timestamp_seconds(F.lit(1772500000)))
    customers = spark.createDataFrame([("Ann Lee",), ("Zed",)], "name string")
    assert messages_of(to_landing(raw), MOVIES, "user", customers).count() == erased
