"""Small DataFrame helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.paths import work_root

RANK_BUCKET_ROWS = 100_000


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there.

    Later steps then see fixed rows in fixed partitions, whatever executor is
    lost, and never repeat the work behind them.
    """
    root = work_root(df.sparkSession)
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint()


def packed(df: DataFrame) -> Column:
    """The whole input row as one struct, so that added columns cannot clash."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def first_rows(df: DataFrame, key: Column, count: int) -> DataFrame:
    """Up to ``count`` rows with the smallest ``key``.

    Finds the largest key that still belongs before it reads whole rows, so that
    not every task sends ``count`` wide rows to be compared.
    """
    keyed = df.select(packed(df).alias("row"), key.alias("key"))
    last = keyed.select("key").orderBy("key").limit(count).agg(F.max("key")).first()[0]
    return keyed.filter(F.col("key") <= F.lit(last)).limit(count).select("row.*")


def rank_in_group(df: DataFrame, group: str, key: str, rows: int) -> DataFrame:
    """Add ``rank``: the 0-based place of each row in its ``group`` by ``key``.

    ``key`` holds evenly spread non-negative 63-bit numbers. Their leading bits
    cut every group into buckets of about ``RANK_BUCKET_ROWS``, so a group with
    most of the rows is still ranked by many tasks. ``rows`` is the row count.
    """
    bits = max(0, (rows // RANK_BUCKET_ROWS).bit_length())
    df = df.withColumn("bucket", F.shiftright(F.col(key), 63 - bits))
    sizes = df.groupBy(group, "bucket").agg(F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        F.col(group).alias("start_group"),
        F.col("bucket").alias("start_bucket"),
        F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"),
    )
    within = Window.partitionBy(group, "bucket").orderBy(key)
    placed = df.withColumn("place", F.row_number().over(within) - 1)
    return (
        placed.join(starts, (F.col(group) == F.col("start_group")) & (F.col("bucket") == F.col("start_bucket")))
        .withColumn("rank", F.col("start") + F.col("place"))
        .drop("bucket", "place", "start", "start_group", "start_bucket")
    )
