"""From raw documents to training tokens, in five stored stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.llm import languages, line_runs, mixing, simhash, subwords
from turnstile.paths import join, new_run_root


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose text is in none of the corpus's languages."""
    return languages.keep_identified(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has; every document stays."""
    return line_runs.without_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts the documents in an order that follows the sources' target weights."""
    return mixing.in_mixed_order(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turns every text into subword tokens, to be read by their ``position`` in the mix."""
    return subwords.encoded_documents(mixing.with_position(docs), keep=("position", "doc_id", "source"))


STAGES = [
    ("identify languages", identify_languages),
    ("remove repeated lines", remove_repeated_lines),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    root, docs = new_run_root(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = join(root, name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
