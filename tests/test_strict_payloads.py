"""Malformed messages, all made up for these tests, and guards of the stored layers."""

import datetime

import pytest

from turnstile.domains import DOMAINS, MOVIES
from turnstile.operators.analytics import approx_distinct_users
from turnstile.operators.layers import to_bronze, to_landing
from turnstile.operators.logs import payload_field_census, route_topics
from turnstile.sources.layers import SinkConflict, guard_fresh_checkpoint
from turnstile.sources.logs import RAW_LOG_SCHEMA, stream_log

NOW = datetime.datetime(2026, 3, 5)


def log(spark, *values):
    rows = [(b"k", v.encode(), "movies", 0, i, NOW, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RAW_LOG_SCHEMA)


@pytest.mark.parametrize("domain", DOMAINS)
def test_text_fields_take_only_json_strings(spark, domain):
    name = domain.fields[0]
    values = [f'{{"{name}":{x}}}' for x in ('"a"', "5", "true", '{"x":1}', "null")]
    got = to_bronze(to_landing(log(spark, *values)), domain).orderBy("offset").collect()
    assert [r[name] for r in got] == ["a", None, None, None, None]


def test_only_one_whole_object_counts(spark):
    values = ['{"movie":"a"}', '{"movie":"a"} trailing', "{'movie':'a'}", '{"movie":"a"},{"movie":"b"}', "[]", "5", "", "null"]
    rows = log(spark, *values)
    got = to_bronze(to_landing(rows), MOVIES).orderBy("offset").collect()
    assert [r["movie"] for r in got] == ["a"] + [None] * 7
    assert [r["is_object"] for r in route_topics(rows).orderBy("offset").collect()] == [True] + [False] * 7


@pytest.mark.parametrize("domain", DOMAINS)
def test_broken_tails_numbers_and_repeated_names(spark, domain):
    name, number = domain.fields[0], domain.quantity
    values = [
        f'{{"{name}":"a","{number}":2}}] trailing',
        f'{{"{name}":"a","{number}":2}} ]',
        f'{{"{name}":"a","{number}":2,"x":NaN}}',
        f'{{"{name}":"a","{number}":2}}}} trailing',
        f'{{"{name}":"a","x":{{"k":1,"k":2}},"{number}":2}}',
        f'{{"{name}":"a","x":[{{"k":1}}],"{number}":2}}',
    ]
    rows = log(spark, *values)
    got = to_bronze(to_landing(rows), domain).orderBy("offset").collect()
    assert [(r[name], r[number]) for r in got] == [(None, None)] * 4 + [("a", 2)] * 2
    assert [r["is_object"] for r in route_topics(rows).orderBy("offset").collect()] == [False] * 4 + [True] * 2
    census = {r["field"]: (r["messages"], r["json_types"]) for r in payload_field_census(rows).collect()}
    assert census == {name: (2, ["string"]), number: (2, ["number"]), "x": (2, ["array", "object"])}


def test_repeated_field_name_counts_once(spark):
    got = payload_field_census(log(spark, '{"c":1,"c":"x"}', '{"c":2}')).collect()
    assert [(r["field"], r["messages"]) for r in got] == [("c", 2)]


def test_time_with_newline_is_no_time(spark):
    rows = log(spark, '{"timestamp":"2026-03-05T10:00:00Z\\n"}', '{"timestamp":"2026-03-05T10:00:00Z"}')
    got = to_bronze(to_landing(rows), MOVIES).orderBy("offset").collect()
    assert [r[MOVIES.time_col] is None for r in got] == [True, False]


def test_empty_user_is_a_user(spark):
    sales = spark.createDataFrame([("m", "")], "movie string, user string")
    assert approx_distinct_users(sales, "movie", "user").first()["users_estimate"] == 1


def test_log_folder_is_read_by_uri(spark, tmp_path):
    folder = tmp_path / "booking_log.parquet"
    log(spark, "a", "b").write.parquet(str(folder))
    query = stream_log(spark, f"file:{folder}").writeStream.format("memory").queryName("by_uri").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("by_uri").count() == 2


def test_new_checkpoint_needs_an_empty_sink(spark, tmp_path):
    sink, checkpoint = tmp_path / "sink", tmp_path / "checkpoint"
    log(spark, "a").write.parquet(str(sink))
    with pytest.raises(SinkConflict):
        guard_fresh_checkpoint(spark, str(sink), str(checkpoint))
    (checkpoint / "offsets").mkdir(parents=True)
    (checkpoint / "offsets" / "0").write_text("planned, never finished")
    guard_fresh_checkpoint(spark, str(sink), str(checkpoint))
