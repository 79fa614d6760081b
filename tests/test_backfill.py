"""Reprocessing days from stored layers, and merging batches into keyed tables by bucket."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests import brute
from turnstile.domains import DOMAINS, MOVIES
from turnstile.operators.gold import gold_table, ranked
from turnstile.operators.layers import to_silver
from turnstile.plans import streams
from turnstile.plans.inputs import bronze_of, landing_of
from turnstile.sources.layers import LayerUnavailable
from turnstile.streaming import backfill, upserts
from turnstile.streaming.pipeline import read_gold


def values(df):
    """Rows without processing stamps."""
    return sorted(map(str, df.drop("ingested_at", "bronze_ingested_at", "silver_ingested_at", "gold_updated_at").collect()))


def test_backfill_per_day(spark, data_dir):
    days = defaultdict(lambda: [0, 0, 0])
    for d in DOMAINS:
        for r in brute.bronze(data_dir, d):
            days[d.name, r["kafka_timestamp"].date()][0] += 1
        for r in brute.silver(data_dir, d):
            day = days[d.name, r["kafka_timestamp"].date()]
            day[1], day[2] = day[1] + 1, day[2] + r[d.revenue]
    april = lambda day: dt.date(2026, 4, 1) <= day <= dt.date(2026, 4, 30)
    got = [tuple(r) for r in streams.layer_backfill(spark, data_dir).collect()]
    assert sorted(got) == sorted((*k, *v, april(k[1])) for k, v in days.items())


def test_only_chosen_days_are_read_and_replaced(spark, odd_dir, tmp_path):
    root, april = str(tmp_path), backfill.between("2026-04-01", "2026-04-30")
    with pytest.raises(LayerUnavailable):
        backfill.refill(spark, MOVIES, root, backfill.LANDING)
    backfill.store_days(landing_of(spark, odd_dir, MOVIES), MOVIES, root, backfill.LANDING)
    backfill.refill(spark, MOVIES, root, backfill.LANDING, lambda day: not april(day))
    silver = backfill.day_table(spark, MOVIES, root, backfill.SILVER)
    others = silver.parts()
    assert others and not [day for day in others if april(day)]

    landed = backfill.day_table(spark, MOVIES, root, backfill.LANDING).read(april)
    assert {f.split("broker_day=")[1][:7] for f in landed.inputFiles()} == {"2026-04"}
    for start in (backfill.LANDING, backfill.BRONZE, backfill.SILVER):
        backfill.refill(spark, MOVIES, root, start, april)
        whole = to_silver(bronze_of(spark, odd_dir, MOVIES), MOVIES)
        assert values(silver.read().drop("broker_day")) == values(whole)
        assert {day: w for day, w in silver.parts().items() if not april(day)} == others
        gold = read_gold(spark, MOVIES, root)
        for spec in MOVIES.gold:
            assert values(gold[spec.name]) == values(ranked(gold_table(whole, spec), spec))


def test_a_day_without_rows_goes_and_wrong_days_are_refused(spark, odd_dir, tmp_path):
    root, rows = str(tmp_path), bronze_of(spark, odd_dir, MOVIES)
    days = backfill.store_days(rows, MOVIES, root, backfill.BRONZE)
    table = backfill.day_table(spark, MOVIES, root, backfill.BRONZE)
    with pytest.raises(ValueError):
        backfill.store_days(rows, MOVIES, root, backfill.BRONZE, lambda day: day == days[0])
    assert sorted(table.parts()) == days
    backfill.store_days(rows.limit(0), MOVIES, root, backfill.BRONZE, lambda day: day == days[0])
    assert sorted(table.parts()) == days[1:]
    backfill.store_days(rows.limit(0), MOVIES, root, backfill.BRONZE)
    assert table.read().count() == 0


def test_small_batch_rewrites_few_buckets(spark, tmp_path):
    rows = spark.range(5000).select(F.col("id").cast("string").alias("key"), F.lit(1).alias("at"), F.lit("old").alias("text"))
    table = upserts.keyed_table(spark, str(tmp_path / "table"), rows.schema)
    merge = upserts.upsert_writer(table, "key", ["at"])
    merge(rows, 0)
    before = table.parts()
    assert len(before) == upserts.BUCKETS
    batch = rows.limit(10).withColumns({"at": F.lit(2), "text": F.lit("new")})
    merge(batch, 1)
    changed = {bucket for bucket, write in table.parts().items() if before[bucket] != write}
    assert 0 < len(changed) <= 10
    stored = values(table.read())
    assert len(stored) == 5000 and sum("new" in r for r in stored) == 10
    merge(batch, 1)
    merge(rows, 2)
    assert values(table.read()) == stored
    with pytest.raises(ValueError):
        upserts.keyed_table(spark, str(tmp_path / "table"), rows.schema, buckets=8).read()
