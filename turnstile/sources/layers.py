"""Parquet layer tables: batch and streaming reads, guarded appends and replaces."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from turnstile import paths as P
from turnstile.sources.logs import file_stream
from turnstile.sources.releases import Release, current_release, new_version, publish


class LayerUnavailable(RuntimeError):
    """An upstream layer table is missing or holds no rows."""


class SinkConflict(RuntimeError):
    """A fresh checkpoint would write into a sink that already committed batches."""


def read_layer(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Batch scan of a layer. Files written by a streaming sink are read
    through its commit log, so half-written batches never show."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def stream_layer(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a layer's newly committed files under its declared schema."""
    return file_stream(spark, schema, max_files_per_trigger).parquet(path)


def require_rows(spark: SparkSession, path: str, schema: T.StructType, layer: str) -> None:
    """Refuse to go on when the upstream layer at ``path`` is missing or empty."""
    try:
        empty = spark.read.schema(schema).parquet(path).isEmpty()
    except AnalysisException as exc:
        raise LayerUnavailable(f"{layer} layer is missing at {path}") from exc
    if empty:
        raise LayerUnavailable(f"{layer} layer at {path} holds no rows")


def guard_fresh_checkpoint(spark: SparkSession, sink: str, checkpoint: str) -> None:
    """Refuse a new checkpoint over a sink that already holds rows.

    A file sink skips batch ids it has already committed, so restarting with a
    fresh checkpoint over an old sink would silently drop the first batches; and
    its commit log would hide files that a batch job wrote there. A checkpoint
    that has planned a batch is not new, even if that batch never finished.
    Replays must go into a new root instead.
    """
    if P.has_entries(spark, P.join(checkpoint, "offsets")):
        return
    if P.has_entries(spark, P.join(sink, "_spark_metadata")) or P.has_entries(spark, sink, besides="_spark_metadata"):
        raise SinkConflict(
            f"sink {sink} already holds rows but checkpoint {checkpoint} is new; "
            "replay into a new root instead"
        )


def append_layer(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    name: str,
    processing_time: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Append each micro-batch to a Parquet layer under a checkpoint.

    The file sink records every batch in its own commit log, so a restarted
    query neither loses nor repeats rows.
    """
    guard_fresh_checkpoint(stream.sparkSession, sink, checkpoint)
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def describe_table(df: DataFrame) -> DataFrame:
    """One row per column: position, name, type, the table's rows and the column's nulls."""
    nulls = [F.count(F.when(F.col(c).isNull(), 1)) for c in df.columns]
    columns = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.count(F.lit(1)).alias("rows"),
                n.alias("nulls"),
            )
            for i, (f, n) in enumerate(zip(df.schema, nulls, strict=True), 1)
        ]
    )
    return df.agg(columns.alias("columns")).select(F.inline("columns"))


def layer_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes of the data files under a layer folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def compact_layer(spark: SparkSession, source: str, home: str, target_file_bytes: int = 128 * 1024 * 1024) -> str:
    """Rewrite a layer's many small files into files of about ``target_file_bytes``.

    The rows are read through the source's commit log (so only committed
    batches count) and published as a release of ``home``. The source folder is
    left untouched, so a stream reading it keeps its own checkpointed progress and
    reads no row twice. Returns the path of the new files.
    """
    files = max(1, -(-layer_bytes(spark, source) // target_file_bytes))
    before, version = current_release(spark, home), new_version()
    target = P.join(home, version)
    spark.read.parquet(source).repartition(files).write.parquet(target)
    publish(spark, home, Release(version, before.version if before else None))
    return target


def current_path(spark: SparkSession, home: str) -> str:
    """Folder of the current release under ``home``."""
    release = current_release(spark, home)
    if release is None:
        raise LayerUnavailable(f"nothing has been published under {home}")
    return P.join(home, release.version)
