"""Uniform shuffle into shards of exact size.

The row count of every partition is known once the rows are settled. From the
counts the driver draws a communication matrix: how many rows each partition
sends to each shard, distributed exactly as in a uniform shuffle (multivariate
hypergeometric). Each task then permutes the shard labels over its own rows,
one exchange moves the rows, and a second permutation inside each shard fixes
their order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from turnstile.llm.frames import packed, rank_in_group, settle


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of ``taken`` items, drawn without replacement, are good ones.

    Inverts the distribution within 12 deviations of its mean, which leaves out
    less than double precision can tell; populations may be of any size.
    """
    low, high = max(0, taken - bad), min(good, taken)
    total = good + bad
    if low == high:
        return low
    mean = taken * good / total
    spread = np.sqrt(mean * (bad / total) * ((total - taken) / max(1, total - 1))) * 12 + 12
    low, high = max(low, int(mean - spread)), min(high, int(mean + spread) + 1)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(good - k) + np.log(taken - k) - np.log(k + 1) - np.log(bad - taken + k + 1)
    weights = np.concatenate([[0.0], np.cumsum(steps)])
    weights = np.cumsum(np.exp(weights - weights.max()))
    return low + int(np.searchsorted(weights, rng.random() * weights[-1], side="right"))


def communication_matrix(partition_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard; shard totals differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(partition_rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = np.zeros((len(partition_rows), shards), dtype=np.int64)
    for p, rows in enumerate(partition_rows):
        rest = sum(room)
        for s in range(shards):
            rest -= room[s]
            sent = draw_hypergeometric(rng, room[s], rest, rows)
            matrix[p, s] = sent
            room[s] -= sent
            rows -= sent
    return matrix


def shard_uniformly(df: DataFrame, shards: int, seed: int = 42) -> DataFrame:
    """Deal all rows of ``df`` uniformly at random into ``shards`` shards.

    Returns the columns of ``df`` in a struct ``row``, with ``shard`` (from 0)
    and ``slot`` (the row's place in its shard, gapless from 0). Shard sizes
    differ by one row at most. Equal rows are dealt as separate rows; nulls play
    no part in the dealing; an empty input gives an empty result.
    """
    rows = settle(df.select(packed(df).alias("row")))
    counted = rows.groupBy(F.spark_partition_id().alias("p")).count().collect()  # one number per partition
    sizes = {r["p"]: r["count"] for r in counted}
    total = sum(sizes.values())
    matrix = communication_matrix([sizes.get(p, 0) for p in range(max(sizes, default=-1) + 1)], shards, seed)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = TaskContext.get().partitionId()
        labels, done, rng = None, 0, np.random.default_rng([seed, p])
        for batch in batches:
            if labels is None:
                labels = rng.permutation(np.repeat(np.arange(shards, dtype=np.int32), matrix[p]))
            shard = pa.array(labels[done : done + batch.num_rows])
            order = pa.array(rng.integers(0, 2**63 - 1, batch.num_rows))
            done += batch.num_rows
            yield pa.RecordBatch.from_arrays([*batch.columns, shard, order], ["row", "shard", "order"])

    schema = StructType([*rows.schema, StructField("shard", IntegerType()), StructField("order", LongType())])
    dealt = rows.mapInArrow(deal, schema)
    return rank_in_group(dealt, "shard", "order", total).select("row", "shard", F.col("rank").alias("slot"))


def documents_in_shards(spark: SparkSession, sf_dir: str, shards: int = 16) -> DataFrame:
    """Every document's shard and place in it, with the size and checksum of the text that arrived there."""
    text = F.coalesce(F.col("row.text"), F.lit(""))
    return shard_uniformly(spark.read.parquet(f"{sf_dir}/documents.parquet"), shards).select(
        "row.doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
