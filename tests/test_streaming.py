import os
import tempfile
import time

import pytest

from tests import golden
from turnstile import paths as P
from turnstile.domains import IPL, LIVE, MOVIES
from turnstile.operators.gold import gold_table, ranked
from turnstile.operators.layers import to_bronze, to_landing, to_silver
from turnstile.sources.layers import LayerUnavailable, SinkConflict, append_layer
from turnstile.sources.logs import stream_log
from turnstile.sources.releases import current_release
from turnstile.streaming import pipeline as S
from turnstile.streaming.windows import run_late_event_windows

G1 = [("Dune", 1703, 3, 233.67, 7), ("The Matrix", 500, 1, 500.0, 1), ("", 150, 1, 150.0, 1)]
G2 = [("Pune", 1300, 3, 433.33), (None, 903, 1, 903.0), ("Goa", 150, 1, 150.0)]
G3 = [("Dune", 7, 3, 2.33), ("", 1, 1, 1.0), ("The Matrix", 1, 1, 1.0)]
G4 = [(None, 1, 500, 500.0), (10, 3, 1703, 567.67), (23, 1, 150, 150.0)]


def rows(df):
    return [tuple(r)[:-1] for r in df.collect()]


def stage(spark, topic_dir, payloads, first):
    golden.log_frame(spark, MOVIES, payloads, first).coalesce(1).write.mode("append").parquet(topic_dir)


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="turnstile-stream-")


def test_batch_golden_tables_for_all_domains(spark):
    expected = {
        MOVIES: {"revenue_per_movie": G1, "revenue_per_city": G2, "seats_per_movie": G3, "bookings_by_hour": G4},
        IPL: {
            "revenue_per_team": [("Gt", 2500000000, 1, 50000.0, 50000), ("Csk", 150500000, 2, 1750.0, 51000), ("Mi", 2000000, 1, 1000.0, 2000)],
            "revenue_per_stadium": [("Jaipur", 2500000000, 1, 2500000000.0, 50000), ("Chennai", 150500000, 2, 75250000.0, 51000), ("Mumbai", 2000000, 1, 2000000.0, 2000)],
            "tickets_per_team": [("Csk", 51000, 2, 25500.0), ("Gt", 50000, 1, 50000.0), ("Mi", 2000, 1, 2000.0)],
            "matches_by_hour": [(15, 2, 2502000000, 1251000000.0), (19, 2, 150500000, 75250000.0)],
        },
        LIVE: {
            "revenue_per_artist": [("Raj", 1005000, 1, 201.0, 5000), ("Mia O'neil", 120000, 2, 1100.0, 150)],
            "revenue_per_event_type": [("Tech Meetup", 1005000, 1, 1005000.0, 5000), ("Concert", 120000, 2, 60000.0, 150)],
            "tickets_per_location": [("Goa", 5100, 2, 2550.0, 1025000), ("Pune", 50, 1, 50.0, 100000)],
            "events_by_hour": [(9, 1, 1005000, 1005000.0), (20, 2, 120000, 60000.0)],
        },
    }
    payloads = {MOVIES: golden.MOVIES_PAYLOADS, IPL: golden.IPL_PAYLOADS, LIVE: golden.LIVE_PAYLOADS}
    for domain, tables in expected.items():
        silver = to_silver(to_bronze(to_landing(golden.log_frame(spark, domain, payloads[domain])), domain), domain)
        for name, want in tables.items():
            spec = domain.gold_spec(name)
            assert rows(ranked(gold_table(silver, spec), spec)) == want, (domain.name, name)


def test_slices_cumulative_and_latest_batch(spark, root):
    topic = P.join(root, "topic")
    a, b, c = golden.MOVIES_PAYLOADS[:3], golden.MOVIES_PAYLOADS[3:7], golden.MOVIES_PAYLOADS[7:]
    cum, last = P.join(root, "cum"), P.join(root, "last")

    stage(spark, topic, a, 0)
    assert S.run_layers(spark, MOVIES, topic, cum)["silver"] == 3
    S.run_layers(spark, MOVIES, topic, last)
    g = S.run_gold(spark, MOVIES, cum, S.CUMULATIVE)
    assert rows(g["revenue_per_movie"]) == [("Dune", 1303, 2, 250.5, 5), ("The Matrix", 500, 1, 500.0, 1)]
    S.run_gold(spark, MOVIES, last, S.LATEST_BATCH)

    stage(spark, topic, b, 3)
    counts = S.run_layers(spark, MOVIES, topic, cum)
    assert (counts["bronze"], counts["silver"]) == (7, 3)
    S.run_layers(spark, MOVIES, topic, last)
    g = S.run_gold(spark, MOVIES, cum, S.CUMULATIVE)
    assert rows(g["revenue_per_movie"]) == [("Dune", 1303, 2, 250.5, 5), ("The Matrix", 500, 1, 500.0, 1)]

    stage(spark, topic, c, 7)
    S.run_layers(spark, MOVIES, topic, cum)
    S.run_layers(spark, MOVIES, topic, last)
    g = S.run_gold(spark, MOVIES, cum, S.CUMULATIVE)
    assert rows(g["revenue_per_movie"]) == G1
    assert rows(g["revenue_per_city"]) == G2
    assert rows(g["seats_per_movie"]) == G3
    assert rows(g["bookings_by_hour"]) == G4
    latest = S.run_gold(spark, MOVIES, last, S.LATEST_BATCH)
    assert rows(latest["revenue_per_movie"]) == [("Dune", 400, 1, 200.0, 2), ("", 150, 1, 150.0, 1)]

    # A restart with no new input changes no layer and no gold table.
    before = S.run_layers(spark, MOVIES, topic, cum)
    assert S.run_layers(spark, MOVIES, topic, cum) == before
    assert rows(S.run_gold(spark, MOVIES, cum, S.CUMULATIVE)["revenue_per_movie"]) == G1


def test_retried_gold_batch_changes_nothing(spark, root):
    topic = P.join(root, "topic")
    stage(spark, topic, golden.MOVIES_PAYLOADS, 0)
    S.run_layers(spark, MOVIES, topic, root)
    silver = spark.read.parquet(P.PipelineRoot(root, "movies").layer("silver"))
    handler = S.gold_writer(spark, MOVIES, root, S.CUMULATIVE)
    handler(silver, 0)
    handler(silver, 0)
    assert rows(S.read_gold(spark, MOVIES, root)["revenue_per_movie"]) == G1
    handler(silver.limit(0), 1)
    assert rows(S.read_gold(spark, MOVIES, root)["revenue_per_movie"]) == G1


def test_replay_into_new_root_and_refusals(spark, root):
    topic = P.join(root, "topic")
    stage(spark, topic, golden.MOVIES_PAYLOADS, 0)
    first = P.join(root, "first")
    S.run_layers(spark, MOVIES, topic, first)
    counts = S.replay(spark, MOVIES, topic, P.join(root, "second"))
    assert (counts["bronze"], counts["silver"]) == (9, 5)
    with pytest.raises(SinkConflict):
        S.replay(spark, MOVIES, topic, first)
    # A fresh checkpoint over a sink with committed batches is refused.
    r = P.PipelineRoot(first, "movies")
    with pytest.raises(SinkConflict):
        append_layer(to_landing(stream_log(spark, topic)), r.layer("landing"), P.join(root, "new-ckpt"), "fresh", available_now=True)


def test_missing_or_empty_upstream_is_refused(spark, root):
    r = P.PipelineRoot(root, "movies")
    with pytest.raises(LayerUnavailable, match="landing"):
        S.start_bronze(spark, r, MOVIES, available_now=True)
    golden.log_frame(spark, MOVIES, []).write.parquet(r.layer("landing"))
    with pytest.raises(LayerUnavailable, match="landing"):
        S.start_bronze(spark, r, MOVIES, available_now=True)


def test_gold_versions_stay_few_and_failures_leave_the_old_tables(spark, root, monkeypatch):
    topic = P.join(root, "topic")
    stage(spark, topic, golden.MOVIES_PAYLOADS, 0)
    S.run_layers(spark, MOVIES, topic, root)
    silver = spark.read.parquet(P.PipelineRoot(root, "movies").layer("silver"))
    handler = S.gold_writer(spark, MOVIES, root, S.CUMULATIVE)
    for i in range(4):
        handler(silver, i)
    home = P.PipelineRoot(root, "movies").gold()
    assert len([x for x in os.listdir(home) if x.startswith("version=")]) == 2
    before = rows(S.read_gold(spark, MOVIES, root)["revenue_per_city"])
    assert before == [(k, 4 * total, 4 * n, mean) for k, total, n, mean in G2]

    def fail(*_):
        raise OSError("no space left")

    monkeypatch.setattr(S, "gold_from_parts", fail)
    with pytest.raises(OSError):
        handler(silver, 4)
    assert rows(S.read_gold(spark, MOVIES, root)["revenue_per_city"]) == before
    monkeypatch.undo()
    handler(silver, 4)
    assert rows(S.read_gold(spark, MOVIES, root)["revenue_per_city"])[0][1] == 5 * 1300


@pytest.mark.parametrize("domain, payloads", [(IPL, golden.IPL_PAYLOADS), (LIVE, golden.LIVE_PAYLOADS)], ids=["ipl", "live"])
def test_layers_stopped_midway_store_each_row_once(spark, root, domain, payloads):
    topic = P.join(root, "topic")
    for i in range(len(payloads)):
        stage_domain(spark, domain, topic, payloads[i : i + 1], i)
    counts = S.run_layers_interrupted(spark, domain, topic, root)
    assert counts["landing"] == counts["bronze"] == len(payloads)
    assert [r["copies"] for r in S.stored_copies(spark, root, domain).collect()] == [1] * len(payloads)
    assert S.run_layers(spark, domain, topic, root) == counts


def stage_domain(spark, domain, topic_dir, payloads, first):
    golden.log_frame(spark, domain, payloads, first).coalesce(1).write.mode("append").parquet(topic_dir)


def test_continuous_pipeline_waits_for_an_empty_topic(spark, root):
    topic = P.join(root, "topic")
    P.make_folder(spark, topic)
    fast = S.Triggers("1 second", "1 second", "1 second", "1 second")
    queries = S.start_pipeline(spark, MOVIES, stream_log(spark, topic), P.join(root, "lake"), fast)
    try:
        stage(spark, topic, golden.MOVIES_PAYLOADS, 0)
        deadline = time.monotonic() + 120
        while time.monotonic() < deadline and not current_release(spark, P.PipelineRoot(P.join(root, "lake"), "movies").gold()):
            assert all(q.isActive for q in queries)
            time.sleep(0.5)
    finally:
        S.stop_all(queries)
    assert rows(S.read_gold(spark, MOVIES, P.join(root, "lake"))["revenue_per_movie"]) == G1


def test_pipeline_that_cannot_start_stops_what_it_started(spark, root):
    topic, lake = P.join(root, "topic"), P.join(root, "lake")
    P.make_folder(spark, topic)
    golden.log_frame(spark, MOVIES, golden.MOVIES_PAYLOADS).write.parquet(P.PipelineRoot(lake, "movies").layer("silver"))
    before = len(spark.streams.active)
    with pytest.raises(SinkConflict):
        S.start_pipeline(spark, MOVIES, stream_log(spark, topic), lake)
    assert len(spark.streams.active) == before


def test_an_empty_topic_holds_up_no_other(spark, root):
    P.make_folder(spark, P.join(root, "quiet"))
    stage(spark, P.join(root, "topic"), golden.MOVIES_PAYLOADS, 0)
    served = S.run_together(spark, {LIVE: P.join(root, "quiet"), MOVIES: P.join(root, "topic")}, P.join(root, "lake"))
    assert list(served) == [MOVIES] and rows(served[MOVIES]["revenue_per_movie"]) == G1


def test_late_rows_are_dropped_and_open_windows_kept(spark, root):
    show = lambda i, hour, price: [f"e{i}", "concert", "mia", "goa", 1, price, f"2024-03-05T{hour:02}:30:00"]
    topic = P.join(root, "topic")
    # The last file brings a show of hour 9, long past by then, and one of the open hour 20.
    for i, payloads in enumerate([[show(0, 9, 1), show(1, 20, 10)], [show(2, 20, 20)], [show(3, 20, 100), show(4, 9, 7), show(5, 20, 1000)]]):
        stage_domain(spark, LIVE, topic, payloads, 2 * i)
        S.run_layers(spark, LIVE, topic, root)
    got = run_late_event_windows(spark, LIVE, root, max_files_per_trigger=1).orderBy("window_start").collect()
    assert [(r["events"], r["revenue"]) for r in got] == [(1, 1), (4, 1130)]
