"""Mixing sources to target weights by Pfair scheduling.

Every source is cut into blocks of documents. On a clock that gives a source of
weight w its k-th block between k / w and (k + 1) / w, a block is released when its
time begins and due when it ends. Taking the released block that is due first keeps
every source within one block of its exact target at every point, however long the
data. When a source runs out, the clock runs faster and the others share its weight.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.frames import packed, rank_in_group

BLOCK_ROWS = 16
CHUNK = 65_536  # slots handed on at a time


def pfair_slots(rows: np.ndarray, weights: np.ndarray, block_rows: int = BLOCK_ROWS) -> Iterator[pd.DataFrame]:
    """All slots in order: ``source``, its ``block``, ``phase`` and the ``start`` among all rows.

    Source i has ``rows[i]`` rows, one at least, and the positive weight
    ``weights[i]``. Its last block may be short and then takes up no more than its
    rows. A phase ends when a source runs out.
    """
    ends = rows / weights
    order = np.argsort(ends, kind="stable")
    speeds = np.cumsum(weights[order][::-1])[::-1]  # of all sources that have not run out
    marks = np.cumsum(speeds * np.diff(ends[order], prepend=0.0)).tolist()  # rows placed when each one does
    clock, speeds = ends[order].tolist(), speeds.tolist()
    left, share, done = rows.tolist(), weights.tolist(), [0] * len(rows)
    waiting = [(0.0, s) for s in range(len(left))]
    ready: list[tuple[float, int]] = []
    found, at, phase, last = [], 0, 0, len(left) - 1
    while waiting or ready:
        while phase < last and marks[phase] <= at + block_rows:
            phase += 1
        now = (clock[phase] - (marks[phase] - at - block_rows) / speeds[phase]) * (1 - 1e-12)
        while waiting and (waiting[0][0] < now or not ready):
            _, s = heapq.heappop(waiting)
            heapq.heappush(ready, (min(done[s] + block_rows, left[s]) / share[s], s))
        _, s = heapq.heappop(ready)
        found.append((s, done[s] // block_rows, phase, at))
        size = min(block_rows, left[s] - done[s])
        at, done[s] = at + size, done[s] + size
        if done[s] < left[s]:
            heapq.heappush(waiting, (done[s] / share[s], s))
        if len(found) == CHUNK or not (waiting or ready):
            yield pd.DataFrame(found, columns=["source", "block", "phase", "start"])
            found = []


def tempered_weights(df: DataFrame, power: float = 0.5) -> DataFrame:
    """Target weights by size to a power below 1, so that small sources gain.

    Every source has its own (columns ``source``, ``weight``). Rows without a
    source are one more, named ``""``.
    """
    sizes = df.groupBy(F.coalesce("source", F.lit("")).alias("source")).count()
    return sizes.select("source", F.pow("count", F.lit(power)).alias("weight"))


def mix_sources(df: DataFrame, weights: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Place every row of ``df`` in one order that follows ``weights``.

    ``df`` has a column ``source``, ``weights`` has a positive ``weight`` for each
    ``source``; null counts as ``""``. Returns the row in a struct ``row`` with
    ``phase``, ``slot`` (of its block) and ``position``, by which the rows are to
    be read. No row is dropped or repeated. Inside a source the order is a
    shuffle that depends on the rows alone. An empty input gives an empty result.
    """
    rows = df.select(packed(df).alias("row"), F.coalesce("source", F.lit("")).alias("pool")).withColumn(
        "order", F.xxhash64("row").bitwiseAND(2**63 - 1)
    )
    sizes = rows.groupBy("pool").count().join(weights.withColumnRenamed("source", "pool"), "pool", "left")

    def schedule(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = pd.concat([pd.DataFrame({"pool": [], "count": [], "weight": []}), *batches]).sort_values("pool")
        if table.empty:
            return
        if not (table["weight"] > 0).all():
            raise ValueError("every source needs a positive weight")
        names, slot = table["pool"].to_numpy(), 0
        for slots in pfair_slots(table["count"].to_numpy(np.int64), table["weight"].to_numpy(np.float64), block_rows):
            slots = slots.assign(of_pool=names[slots["source"]], slot=np.arange(slot, slot + len(slots)))
            yield slots.drop(columns="source")
            slot += len(slots)

    # One task reads a row for each source and deals out slots, never documents.
    plan = sizes.repartition(1).mapInPandas(schedule, "of_pool string, block long, phase long, slot long, start long")
    placed = rank_in_group(rows, "pool", "order", df.count()).withColumn("own_block", F.floor(F.col("rank") / block_rows))
    placed = placed.join(plan, (F.col("pool") == F.col("of_pool")) & (F.col("own_block") == F.col("block")))
    return placed.select("row", "phase", "slot", (F.col("start") + F.col("rank") % block_rows).alias("position"))


def in_mixed_order(docs: DataFrame) -> DataFrame:
    """``docs`` sorted so that files written from it hold the mix, one after the other."""
    mixed = mix_sources(docs, tempered_weights(docs))
    return mixed.repartitionByRange("position").sortWithinPartitions("position").select("row.*")


def with_position(stored: DataFrame) -> DataFrame:
    """Add ``position`` to rows read from files that :func:`in_mixed_order` filled; it rises along the mix.

    Spark reads files in any order. The number in a file's name and the row's place in
    the file tell where each row stands.
    """
    number = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    return stored.select("*", (F.shiftleft(number, 36) + F.col("_metadata.row_index")).alias("position"))


def documents_in_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document in a mix that raises small sources."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "n_chars")
    mixed = mix_sources(docs, tempered_weights(docs))
    return mixed.select("row.doc_id", "row.source", "phase", "slot", "position")
