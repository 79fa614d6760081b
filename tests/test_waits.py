"""Waits of messages until consumer groups read them, against plain Python."""

import datetime as dt
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests import brute
from turnstile.domains import DOMAINS
from turnstile.operators.waits import read_times, wait_times
from turnstile.plans import monitoring

MICROSECOND = dt.timedelta(microseconds=1)


def expected(logs, commits):
    made, days = defaultdict(list), defaultdict(list)
    for c in commits:
        made[c["topic"], c["partition"], c["group_id"]].append((c["commit_time"], c["committed_offset"]))
    by_partition = defaultdict(list)
    for (topic, partition, group), times in made.items():
        by_partition[topic, partition].append((group, sorted(set(times))))
    for m in logs:
        for group, times in by_partition[m["topic"], m["partition"]]:
            at = next((t for t, reach in times if t >= m["timestamp"] and reach > m["offset"]), None)
            days[group, m["topic"], m["timestamp"].date()].append(at and (at - m["timestamp"]) // MICROSECOND)
    for key, waits in days.items():
        done = sorted(w for w in waits if w is not None)
        ranks = (-(-len(done) // 2), -(-len(done) * 95 // 100), len(done))
        yield (*key, len(waits), len(waits) - len(done), *(done[r - 1] / 1e6 if done else None for r in ranks))


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_waits_of_all_topics(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    logs = [r for d in DOMAINS for r in brute.log_rows(data_dir, d)]
    commits = pq.read_table(f"{data_dir}/offset_commits.parquet").to_pylist()
    got = list(map(tuple, monitoring.message_wait_times(spark, data_dir).collect()))
    assert sorted(got, key=str) == sorted(expected(logs, commits), key=str)


def test_commits_in_any_order_with_many_resets(spark):
    pick = random.Random(5)
    time = lambda: dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + pick.choice([1, 1_000_000, 5_000_000_000]) * pick.randrange(60) * MICROSECOND
    logs = [{"topic": "t", "partition": p, "offset": o, "timestamp": time()} for p in (0, 1) for o in range(0, 200_000, 1999)]
    commits = [
        {"group_id": g, "topic": "t", "partition": 0, "committed_offset": pick.randrange(200_000), "commit_time": time()}
        for g in ("a", "b")
        for _ in range(40)
    ]
    frames = (
        spark.createDataFrame(logs, "topic string, partition int, offset bigint, timestamp timestamp"),
        spark.createDataFrame(commits, "group_id string, topic string, partition int, committed_offset bigint, commit_time timestamp"),
    )
    got = list(map(tuple, wait_times(read_times(*frames)).collect()))
    assert got and sorted(got, key=str) == sorted(expected(logs, commits), key=str)
    assert wait_times(read_times(frames[0], frames[1].limit(0))).isEmpty()
