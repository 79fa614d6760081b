"""Sales sent to new topics as a log that the layers can read again."""

from collections import Counter, defaultdict

from tests import brute
from turnstile import paths as P
from turnstile.domains import DOMAINS, IPL, MOVIES
from turnstile.operators.feeds import for_broker, in_log_order
from turnstile.plans import streams
from turnstile.plans.inputs import silver_of

STAMPS = ("bronze_ingested_at", "silver_ingested_at")


def test_every_sale_has_a_place_in_the_new_logs(spark, data_dir):
    got = streams.topics_republish(spark, data_dir).collect()
    expected = {}
    for d in DOMAINS:
        for r in brute.silver(data_dir, d):
            key = f"{r['team1']}_vs_{r['team2']}" if d is IPL else r["movie" if d is MOVIES else "event_type"]
            expected[d.topic, r["partition"], r["offset"]] = (r["kafka_timestamp"], key, r[d.id_col], r[d.quantity], r["price"])
    as_utc = lambda rows: {tuple(r)[:3]: (r["timestamp"].astimezone(brute.UTC), *tuple(r)[6:]) for r in rows}
    assert len(got) == len(expected)
    assert as_utc(got) == {k: (v[0].astimezone(brute.UTC), *v[1:]) for k, v in expected.items()}

    partitions, of_key = defaultdict(list), defaultdict(set)
    for r in got:
        partitions[r["topic"], r["partition"]].append(r)
        of_key[r["topic"], r["key"]].add(r["partition"])
    assert {len(p) for p in of_key.values()} == {1}
    for (topic, number), rows in partitions.items():
        rows.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in rows] == list(range(len(rows)))
        order = [(r["timestamp"], r["source_partition"], r["source_offset"]) for r in rows]
        assert order == sorted(order) and number < len({k[1] for k in expected if k[0] == topic})


def test_silver_of_the_new_log_is_the_same(spark, odd_dir):
    root = P.new_run_root(spark, "republish-test")
    for d in DOMAINS:
        streams.republish(spark, odd_dir, d, root)
        old, new = (Counter(map(tuple, silver_of(spark, at, d).drop(*STAMPS).collect())) for at in (odd_dir, root))
        assert old == new


def test_messages_for_a_broker_stand_in_order(spark):
    rows = [("t", f"k{i % 5}", str(i), 0, i, i) for i in range(200)]
    df = spark.createDataFrame(rows, "topic string, key string, value string, source_partition int, source_offset long, at long")
    sent = for_broker(in_log_order(df.selectExpr("*", "timestamp_seconds(at) AS timestamp"), 3))
    assert sent.columns == ["topic", "partition", "key", "value"] and dict(sent.dtypes)["key"] == "binary"
    order = defaultdict(list)
    for r in sent.collect():
        order[r["partition"]].append(int(r["value"]))
    assert sum(map(len, order.values())) == 200 and all(x == sorted(x) for x in order.values())
