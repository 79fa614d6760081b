"""One stream landing several topics."""

import re

import pytest
from pyspark.sql import functions as F

from tests.test_backfill import values
from turnstile.domains import DOMAINS, MOVIES
from turnstile.operators.layers import to_bronze, to_landing
from turnstile.plans.inputs import all_logs, bronze_of, landing_of
from turnstile.sources.layers import SinkConflict
from turnstile.sources.logs import stream_log
from turnstile.streaming import shared


def land(spark, log, root):
    query = shared.start_shared_landing(stream_log(spark, log, 1), root, available_now=True)
    query.awaitTermination()
    return sum(p["numInputRows"] for p in query.recentProgress)


def test_topics_share_one_stream(spark, odd_dir, tmp_path):
    log, root = str(tmp_path / "log"), str(tmp_path / "lake")
    logs = all_logs(spark, odd_dir)
    strange = logs.limit(7).withColumn("topic", F.lit("audit"))
    logs.repartition(3).write.parquet(log)
    assert land(spark, log, root) == logs.count()
    strange.coalesce(1).write.mode("append").parquet(log)
    assert land(spark, log, root) == 7
    assert land(spark, log, root) == 0

    for d in DOMAINS:
        rows = shared.landed(spark, root, d)
        assert values(rows) == values(landing_of(spark, odd_dir, d))
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert re.search(rf"PartitionFilters: \[[^\]]*{shared.PART}#\d+ = {d.topic}\)", plan)
    assert values(shared.landed(spark, root)) == values(to_landing(strange))

    bronze = to_bronze(shared.stream_landed(spark, root, MOVIES), MOVIES)
    path = str(tmp_path / "bronze")
    writer = bronze.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "ck"))
    writer.trigger(availableNow=True).start(path).awaitTermination()
    assert values(spark.read.parquet(path)) == values(bronze_of(spark, odd_dir, MOVIES))


def test_a_new_checkpoint_is_refused(spark, odd_dir, tmp_path):
    root = str(tmp_path / "lake")
    all_logs(spark, odd_dir).limit(3).write.parquet(f"{shared.shared_home(root)}/{shared.PART}=movies")
    all_logs(spark, odd_dir).limit(3).write.parquet(str(tmp_path / "log"))
    with pytest.raises(SinkConflict):
        land(spark, str(tmp_path / "log"), root)
