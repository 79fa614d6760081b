"""What every trigger of every streaming query did, kept as a table."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener

from turnstile import paths as P

COLUMNS = "query string, query_id string, batch_id long, started_at timestamp, rows long, duration_ms long, backlog long"
#: Source metrics that tell how much still waits: messages of a topic, or files.
WAITING = ("maxOffsetsBehindLatest", "numFilesOutstanding")


class TriggerLog(StreamingQueryListener):
    """Stores the rows, duration and backlog of each trigger under ``folder``.

    Add it with ``spark.streams.addListener``. A query keeps its id over restarts, and
    each of its batches has one small file, so a batch that is repeated counts once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        done = event.progress
        waiting = [int(float(s.metrics[m])) for s in done.sources for m in WAITING if m in (s.metrics or {})]
        row = {
            "query": done.name,
            "query_id": str(done.id),
            "batch_id": done.batchId,
            "started_at": done.timestamp,
            "rows": done.numInputRows,
            "duration_ms": done.batchDuration,
            "backlog": sum(waiting) if waiting else None,
        }
        path = P.join(self.folder, f"{done.id}-{done.batchId}.json")
        if done.numInputRows or not P.exists(self.spark, path):  # a trigger without rows may report the last batch again
            P.write_text(self.spark, path, json.dumps(row))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def read_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each batch that a query under watch has run."""
    return spark.read.schema(COLUMNS).json(folder)
