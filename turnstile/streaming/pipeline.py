"""Checkpointed Structured Streaming jobs chaining the layers through storage.

    topic ─▶ landing ─▶ bronze ─▶ silver (+ rejects) ─▶ four gold tables

Each layer is its own streaming query with its own checkpoint, reading the
previous layer's Parquet table as a file stream. In a bounded run a layer refuses
to start when its upstream table is missing or empty; in a continuous one it waits
for rows. A fresh checkpoint is never allowed over a sink that already holds rows. Bounded runs use the
``availableNow`` trigger: they process everything present, then stop; run
again on the same root to resume after the last committed batch.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from turnstile import paths as P
from turnstile.domains import Domain
from turnstile.operators.gold import domain_parts, gold_from_parts, merge_parts, ranked
from turnstile.operators.layers import (
    LANDING_SCHEMA,
    bronze_schema,
    silver_schema,
    to_bronze,
    to_landing,
    to_rejects,
    to_silver,
)
from turnstile.sources.layers import (
    LayerUnavailable,
    SinkConflict,
    append_layer,
    current_path,
    read_layer,
    require_rows,
    stream_layer,
)
from turnstile.sources.logs import stream_log
from turnstile.sources.releases import Release, Releases, current_release, new_version


@dataclass(frozen=True)
class Triggers:
    """Processing-time trigger of each layer for continuous runs."""

    landing: str = "5 seconds"
    bronze: str = "10 seconds"
    silver: str = "15 seconds"
    gold: str = "20 seconds"


CUMULATIVE = "cumulative"
LATEST_BATCH = "latest_batch"


def _name(layer: str, domain: Domain, root: P.PipelineRoot) -> str:
    return f"{layer}_{domain.name}_{abs(hash(root.root)) % 10**8}"


def start_landing(
    source: DataFrame,
    root: P.PipelineRoot,
    domain: Domain,
    trigger: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Land raw log rows (a streaming frame of the raw log schema) as text."""
    return append_layer(
        to_landing(source), root.layer("landing"), root.checkpoint("landing"),
        _name("landing", domain, root), trigger, available_now,
    )


def _upstream(
    spark: SparkSession, root: P.PipelineRoot, layer: str, schema: StructType, wait: bool, max_files: int | None = None
) -> DataFrame:
    """Stream of a stored layer, which must hold rows unless the caller can ``wait`` for them."""
    if wait:
        P.make_folder(spark, root.layer(layer))
    else:
        require_rows(spark, root.layer(layer), schema, layer)
    return stream_layer(spark, root.layer(layer), schema, max_files)


def start_bronze(
    spark: SparkSession, root: P.PipelineRoot, domain: Domain, trigger: str | None = None,
    available_now: bool = False, max_files_per_trigger: int | None = None, wait: bool = False,
) -> StreamingQuery:
    """Parse newly landed rows into bronze."""
    stream = _upstream(spark, root, "landing", LANDING_SCHEMA, wait, max_files_per_trigger)
    return append_layer(
        to_bronze(stream, domain), root.layer("bronze"), root.checkpoint("bronze"),
        _name("bronze", domain, root), trigger, available_now,
    )


def start_silver(
    spark: SparkSession, root: P.PipelineRoot, domain: Domain, trigger: str | None = None,
    available_now: bool = False, max_files_per_trigger: int | None = None, wait: bool = False,
) -> StreamingQuery:
    """Keep, tidy and enrich newly parsed rows into silver."""
    stream = _upstream(spark, root, "bronze", bronze_schema(domain), wait, max_files_per_trigger)
    return append_layer(
        to_silver(stream, domain), root.layer("silver"), root.checkpoint("silver"),
        _name("silver", domain, root), trigger, available_now,
    )


def start_rejects(
    spark: SparkSession, root: P.PipelineRoot, domain: Domain, trigger: str | None = None,
    available_now: bool = False, max_files_per_trigger: int | None = None, wait: bool = False,
) -> StreamingQuery:
    """Quarantine the rows silver drops, with their raw text, beside silver."""
    stream = _upstream(spark, root, "landing", LANDING_SCHEMA, wait, max_files_per_trigger)
    return append_layer(
        to_rejects(stream, domain), root.layer("rejects"), root.checkpoint("rejects"),
        _name("rejects", domain, root), trigger, available_now,
    )


def _finish(query: StreamingQuery, timeout_s: float | None) -> None:
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"streaming query {query.name} did not drain within {timeout_s} s")
    if query.exception() is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {query.exception()}")


def run_layers(
    spark: SparkSession,
    domain: Domain,
    log_path: str,
    root: str,
    max_files_per_trigger: int | None = None,
    timeout_s: float | None = None,
) -> dict[str, int]:
    """Bounded run of landing, bronze, silver and rejects: drain, then stop.

    Reading ``log_path`` (a file-backed log) from the last committed batch of
    each layer's checkpoint, so calling it again resumes without losing or
    repeating rows. Returns the row count of each stored layer.
    """
    r = P.PipelineRoot(root, domain.name)
    _finish(start_landing(stream_log(spark, log_path, max_files_per_trigger), r, domain, available_now=True), timeout_s)
    _finish(start_bronze(spark, r, domain, available_now=True, max_files_per_trigger=max_files_per_trigger), timeout_s)
    _finish(start_silver(spark, r, domain, available_now=True, max_files_per_trigger=max_files_per_trigger), timeout_s)
    _finish(start_rejects(spark, r, domain, available_now=True), timeout_s)
    return stored_layer_counts(spark, r, domain)


def run_layers_interrupted(spark: SparkSession, domain: Domain, log_path: str, root: str) -> dict[str, int]:
    """Like :func:`run_layers`, but every layer is stopped once in the midst of its
    work and then started again on the same checkpoint."""
    r = P.PipelineRoot(root, domain.name)
    starts = {
        "landing": lambda: start_landing(stream_log(spark, log_path), r, domain, available_now=True),
        "bronze": lambda: start_bronze(spark, r, domain, available_now=True),
        "silver": lambda: start_silver(spark, r, domain, available_now=True),
        "rejects": lambda: start_rejects(spark, r, domain, available_now=True),
    }
    for layer, start in starts.items():
        query = start()
        while query.isActive and not P.exists(spark, P.join(r.checkpoint(layer), "offsets", "0")):
            time.sleep(0.05)
        query.stop()
        _finish(start(), None)
    return stored_layer_counts(spark, r, domain)


def run_together(spark: SparkSession, logs: dict[Domain, str], root: str) -> dict[Domain, dict[str, DataFrame]]:
    """Bounded run of several topics from their logs to gold, side by side.

    All domains' queries of one layer run at the same time. A topic without
    messages, or without valid ones, holds up no other and has no gold tables in
    the result. Run again on the same root to resume.
    """
    roots = {d: P.PipelineRoot(root, d.name) for d in logs}
    layers = (
        lambda d: start_landing(stream_log(spark, logs[d]), roots[d], d, available_now=True),
        lambda d: start_bronze(spark, roots[d], d, available_now=True),
        lambda d: start_silver(spark, roots[d], d, available_now=True),
        lambda d: start_gold(spark, d, root, available_now=True),
    )
    waiting = list(logs)
    for start in layers:
        queries, served = [], []
        try:
            for d in waiting:
                try:
                    queries.append(start(d))
                    served.append(d)
                except LayerUnavailable:
                    continue  # nothing has arrived for this layer yet
            for query in queries:
                _finish(query, None)
        finally:
            stop_all(queries)
        waiting = served
    return {d: read_gold(spark, d, root) for d in waiting}


def stop_all(queries: list[StreamingQuery]) -> None:
    for query in queries:
        if query.isActive:
            query.stop()


def start_pipeline(
    spark: SparkSession,
    domain: Domain,
    source: DataFrame,
    root: str,
    triggers: Triggers = Triggers(),
    gold_mode: str = CUMULATIVE,
) -> list[StreamingQuery]:
    """Continuous run: start every layer on its own trigger.

    Layers wait for rows of the one before, so the topic may still be empty.
    ``source`` is a streaming raw-log frame, from
    :func:`turnstile.sources.logs.read_topic` or :func:`stream_log`. If a layer
    cannot start, those already started are stopped.
    """
    r = P.PipelineRoot(root, domain.name)
    queries: list[StreamingQuery] = []
    try:
        queries.append(start_landing(source, r, domain, triggers.landing))
        queries.append(start_bronze(spark, r, domain, triggers.bronze, wait=True))
        queries.append(start_silver(spark, r, domain, triggers.silver, wait=True))
        queries.append(start_rejects(spark, r, domain, triggers.silver, wait=True))
        queries.append(start_gold(spark, domain, root, gold_mode, trigger=triggers.gold, wait=True))
    except Exception:
        stop_all(queries)
        raise
    return queries


def stored_layer_counts(spark: SparkSession, root: P.PipelineRoot, domain: Domain) -> dict[str, int]:
    schemas = {
        "landing": LANDING_SCHEMA,
        "bronze": bronze_schema(domain),
        "silver": silver_schema(domain),
    }
    out = {}
    for layer, schema in schemas.items():
        out[layer] = read_layer(spark, root.layer(layer), schema).count()
    return out


# ---------------------------------------------------------------- gold

TOTALS = "totals"


def write_gold(totals: DataFrame, domain: Domain, path: str) -> None:
    """Store a domain's four gold tables under ``path``, with the totals that they come from."""
    totals.write.parquet(P.join(path, TOTALS))
    stored = totals.sparkSession.read.parquet(P.join(path, TOTALS))
    for spec in domain.gold:
        gold_from_parts(stored, spec).write.parquet(P.join(path, spec.name))


def gold_writer(spark: SparkSession, domain: Domain, root: str, mode: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler that publishes the four gold tables of a domain together.

    One pass over the batch gives the partial sums of all four. They are stored, and
    in cumulative mode added to the running totals of the release before; means come
    from summed parts and are rounded once. A release knows its batch and the release
    before that, so a repeated batch starts from the same totals and changes nothing.
    In latest-batch mode the tables hold the current batch alone. An empty batch leaves
    the tables in place.
    """
    r = P.PipelineRoot(root, domain.name)
    releases = Releases(spark, r.gold())

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        now = current_release(spark, r.gold())
        repeated = now is not None and now.batch is not None and now.batch >= batch_id
        before = None if now is None else now.before if repeated else now.version
        version = new_version()
        domain_parts(batch, domain).write.mode("overwrite").parquet(r.gold_parts(batch_id))
        parts = spark.read.parquet(r.gold_parts(batch_id))
        if mode == CUMULATIVE and before:
            parts = parts.unionByName(spark.read.parquet(P.join(r.gold(), before, TOTALS)))
        write_gold(merge_parts(parts, domain), domain, P.join(r.gold(), version))
        releases.publish(Release(version, before, batch_id))

    return handle


def start_gold(
    spark: SparkSession,
    domain: Domain,
    root: str,
    mode: str = CUMULATIVE,
    trigger: str | None = None,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    wait: bool = False,
) -> StreamingQuery:
    """Stream silver into the four gold tables of a domain."""
    r = P.PipelineRoot(root, domain.name)
    stream = _upstream(spark, r, "silver", silver_schema(domain), wait, max_files_per_trigger)
    checkpoint = r.checkpoint(f"gold_{mode}")
    if not P.has_entries(spark, P.join(checkpoint, "offsets")) and current_release(spark, r.gold()):
        raise SinkConflict(f"gold tables under {r.gold()} exist but checkpoint {checkpoint} is new")
    writer = (
        stream.writeStream.foreachBatch(gold_writer(spark, domain, root, mode))
        .option("checkpointLocation", checkpoint)
        .queryName(_name(f"gold_{mode}", domain, r))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def run_gold(
    spark: SparkSession,
    domain: Domain,
    root: str,
    mode: str = CUMULATIVE,
    max_files_per_trigger: int | None = None,
    timeout_s: float | None = None,
) -> dict[str, DataFrame]:
    """Bounded gold run; returns the stored gold tables in report order."""
    _finish(start_gold(spark, domain, root, mode, available_now=True, max_files_per_trigger=max_files_per_trigger), timeout_s)
    return read_gold(spark, domain, root)


def read_gold(spark: SparkSession, domain: Domain, root: str) -> dict[str, DataFrame]:
    """The stored gold tables of a domain, each in its report order."""
    r = P.PipelineRoot(root, domain.name)
    path = current_path(spark, r.gold())
    return {spec.name: ranked(spark.read.parquet(P.join(path, spec.name)), spec) for spec in domain.gold}


def replay(
    spark: SparkSession,
    domain: Domain,
    log_path: str,
    new_root: str,
    max_files_per_trigger: int | None = None,
) -> dict[str, int]:
    """Reprocess a whole log from its first offset into a new, empty root.

    Fresh checkpoints and fresh tables; an existing root is refused rather
    than reused, so the old tables are never touched and no batch id is
    silently skipped.
    """
    if P.has_entries(spark, new_root):
        raise SinkConflict(f"replay root {new_root} is not empty")
    counts = run_layers(spark, domain, log_path, new_root, max_files_per_trigger)
    run_gold(spark, domain, new_root, CUMULATIVE)
    return counts


def stored_copies(spark: SparkSession, root: str, domain: Domain) -> DataFrame:
    """How many times each log row is stored in the landing table (one is right)."""
    r = P.PipelineRoot(root, domain.name)
    landing = read_layer(spark, r.layer("landing"), LANDING_SCHEMA)
    return landing.groupBy("topic", "partition", "offset").count().withColumnRenamed("count", "copies")
