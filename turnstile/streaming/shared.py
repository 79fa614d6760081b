"""One stream that lands several topics at once, each in its own part of one table.

Every message is read once, however many topics there are. The table is split by topic,
so the next layers read only the files of theirs. Messages of topics that no domain
declares are kept apart, under a part of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from turnstile import paths as P
from turnstile.domains import TOPIC_LABELS, Domain
from turnstile.operators.layers import LANDING_SCHEMA, to_landing
from turnstile.sources.layers import guard_fresh_checkpoint, read_layer, stream_layer

PART = "landed_as"
UNKNOWN = "unknown"
SHARED_SCHEMA = T.StructType([*LANDING_SCHEMA, T.StructField(PART, T.StringType())])


def shared_home(root: str) -> str:
    return P.join(root, "landing", "shared")


def start_shared_landing(
    source: DataFrame, root: str, trigger: str | None = None, available_now: bool = False
) -> StreamingQuery:
    """Land the raw messages of all topics in ``source``.

    The file sink records each batch in its commit log, so a repeated batch stores nothing
    twice. Run again on the same ``root`` to resume.
    """
    spark, checkpoint = source.sparkSession, P.join(root, "checkpoints", "landing", "shared")
    guard_fresh_checkpoint(spark, shared_home(root), checkpoint)
    part = F.when(F.col("topic").isin(*TOPIC_LABELS), F.col("topic")).otherwise(UNKNOWN)
    writer = (
        to_landing(source)
        .withColumn(PART, part)
        .writeStream.format("parquet")
        .partitionBy(PART)
        .option("path", shared_home(root))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def landed(spark: SparkSession, root: str, domain: Domain | None = None) -> DataFrame:
    """Landing rows of one domain's topic, or those of unknown topics."""
    return _of(read_layer(spark, shared_home(root), SHARED_SCHEMA), domain)


def stream_landed(spark: SparkSession, root: str, domain: Domain | None = None) -> DataFrame:
    """The same rows as a stream, for the domain's next layer."""
    return _of(stream_layer(spark, shared_home(root), SHARED_SCHEMA), domain)


def _of(rows: DataFrame, domain: Domain | None) -> DataFrame:
    return rows.filter(F.col(PART) == (domain.topic if domain else UNKNOWN)).select(*LANDING_SCHEMA.names)
