"""Message-log sources.

A topic is read either from Kafka (``read_topic``) or from a file-backed log:
Parquet files holding exactly the rows Spark's Kafka source delivers (binary
key and value, topic, partition, offset, broker timestamp and its type).
Both give the same DataFrame schema, so every downstream operator is the same.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from turnstile.paths import is_folder

# A failed batch repeats at most this much; smaller batches cost more table writes.
BATCH_BYTES = 64 * 2**30

RAW_LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("commit_time", T.TimestampType()),
        T.StructField("leader_epoch", T.IntegerType()),
        T.StructField("metadata", T.StringType()),
    ]
)


def table_path(data_dir: str, table: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{table}.parquet")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Batch scan of a file-backed message log under the raw log schema."""
    return spark.read.schema(RAW_LOG_SCHEMA).parquet(path)


def file_stream(spark: SparkSession, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataStreamReader:
    """Reader of new files in micro-batches of up to ``BATCH_BYTES``, or of so many files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.option("maxBytesPerTrigger", str(BATCH_BYTES))


def stream_log(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a file-backed message log from its first file.

    ``path`` is a folder of log segment files, or a single Parquet file. A
    file source cannot watch a lone file, so a file path streams its folder
    with a glob filter that admits only that file name. Each segment file is
    read exactly once per checkpoint, which gives the earliest-offset,
    resume-after-commit behaviour of a Kafka source.
    """
    reader = file_stream(spark, RAW_LOG_SCHEMA, max_files_per_trigger)
    if path.endswith(".parquet") and not is_folder(spark, path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def kafka_options(servers: str, topic: str, max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options for Spark's Kafka source: subscribe from the earliest offset and
    keep going when retention has already removed old offsets."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def read_topic(spark: SparkSession, servers: str, topic: str, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream a Kafka topic (several topics when ``topic`` is comma-separated).

    Needs the ``spark-sql-kafka-0-10`` package matching the running Spark on
    the classpath; its rows have :data:`RAW_LOG_SCHEMA`.
    """
    return spark.readStream.format("kafka").options(**kafka_options(servers, topic, max_offsets_per_trigger)).load()


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    """Batch scan of a consumer-group offset commit log."""
    return spark.read.schema(COMMIT_SCHEMA).parquet(path)
