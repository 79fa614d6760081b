"""A stored table with one row per key, merged batch by batch.

Keys are dealt into buckets by a hash. A batch rewrites only the buckets that hold one
of its keys, so a small batch costs little however large the table is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.operators.analytics import latest_by_key, merge_latest
from turnstile.sources.parts import SplitTable

BUCKETS = 64


def keyed_table(spark: SparkSession, home: str, schema: T.StructType, buckets: int = BUCKETS) -> SplitTable:
    """The keyed table under ``home``. The number of buckets stays as it was at the first write."""
    return SplitTable(spark, home, schema, T.StructField(f"bucket_of_{buckets}", T.IntegerType()))


def upsert_writer(table: SplitTable, key: str, order: list[str], buckets: int = BUCKETS) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler merging each batch into a keyed ``table``.

    The row with the highest ``order`` stays, so a repeated batch changes nothing.
    """
    bucket = table.by.name

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = latest_by_key(batch, key, order).withColumn(bucket, F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")).persist()
        try:
            touched = {str(r[0]) for r in rows.select(bucket).distinct().collect()}  # at most one row for each bucket
            if touched:
                held = not touched.isdisjoint(table.parts())
                merged = merge_latest(table.read(touched.__contains__), rows, key, order) if held else rows
                table.replace(merged.repartition(bucket), touched.__contains__)
        finally:
            rows.unpersist()

    return handle


def run_upsert(rows: DataFrame, home: str, checkpoint: str, key: str, order: list[str]) -> DataFrame:
    """Merge all that a stream holds now; returns the stored table. Run again to resume."""
    table = keyed_table(rows.sparkSession, home, rows.schema)
    query = (
        rows.writeStream.foreachBatch(upsert_writer(table, key, order))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.read().drop(table.by.name)
