"""Progress of ingest batches and of live triggers."""

import os
import time
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tests import brute, golden
from turnstile import paths as P
from turnstile.domains import DOMAINS, MOVIES
from turnstile.plans import streams
from turnstile.streaming import pipeline
from turnstile.streaming.progress import TriggerLog, read_triggers


def expected_progress(data_dir):
    ends, started = defaultdict(list), {}
    for r in pq.read_table(os.path.join(data_dir, "ingest_batches.parquet")).to_pylist():
        ends[r["topic"], r["partition"]].append((r["batch_id"], r["end_offset"]))
        key = r["topic"], r["batch_id"]
        started[key] = min(started.get(key, r["started_at"]), r["started_at"])
    batches = {key: [] for key in started}
    for d in DOMAINS:
        for r in brute.bronze(data_dir, d):
            own = [b for b, end in ends[r["topic"], r["partition"]] if end > r["offset"]]
            if own:
                batches[r["topic"], min(own)].append((r["kafka_timestamp"], (brute.broken_rules(r, d) or [None])[0]))
    for key, rows in batches.items():
        reasons = Counter(reason for _, reason in rows if reason)
        top = min(reasons, key=lambda x: (-reasons[x], x)) if reasons else None
        wait = (started[key] - min(t for t, _ in rows)).total_seconds() if rows else None
        yield key, (len(rows), reasons.total(), top, wait)


def test_progress_of_every_batch(spark, odd_dir):
    got = streams.stream_progress(spark, odd_dir).collect()
    assert {(r["topic"], r["batch_id"]): tuple(r)[3:] for r in got} == dict(expected_progress(odd_dir))
    assert len(got) == len({(r["topic"], r["batch_id"]) for r in got})


def test_a_later_run_adds_only_new_batches(spark, odd_dir, tmp_path):
    root = str(tmp_path / "progress")
    batches = spark.read.parquet(os.path.join(odd_dir, "ingest_batches.parquet"))
    early = tmp_path / "early"
    early.mkdir()
    for d in DOMAINS:
        os.symlink(os.path.join(odd_dir, f"{d.log_table}.parquet"), early / f"{d.log_table}.parquet")
    batches.filter("batch_id < 3").write.parquet(str(early / "ingest_batches.parquet"))
    first = {tuple(r) for r in streams.store_progress(spark, str(early), root).collect()}
    whole = streams.store_progress(spark, odd_dir, root).collect()
    assert first and first < {tuple(r) for r in whole}
    assert {(r["topic"], r["batch_id"]): tuple(r)[3:] for r in whole} == dict(expected_progress(odd_dir))
    assert streams.store_progress(spark, odd_dir, root).count() == len(whole)


def test_triggers_are_recorded_once_over_restarts(spark, tmp_path):
    root, topic, folder = (str(tmp_path / x) for x in ("root", "topic", "triggers"))
    listener = TriggerLog(spark, folder)
    spark.streams.addListener(listener)
    try:
        for part in (golden.MOVIES_PAYLOADS[:4], golden.MOVIES_PAYLOADS[4:], []):
            golden.log_frame(spark, MOVIES, part).coalesce(1).write.mode("append").parquet(topic) if part else None
            pipeline.run_layers(spark, MOVIES, topic, root)
        until = time.time() + 30
        landed = lambda: read_triggers(spark, folder).filter("query LIKE 'landing%'").orderBy("batch_id").collect()
        while not (P.exists(spark, folder) and sum(r["rows"] for r in landed()) == 9) and time.time() < until:
            time.sleep(0.2)
    finally:
        spark.streams.removeListener(listener)
    assert [(r["batch_id"], r["rows"]) for r in landed() if r["rows"]] == [(0, 4), (1, 5)]
    assert len({r["query_id"] for r in landed()}) == 1 and all(r["duration_ms"] > 0 for r in landed())
