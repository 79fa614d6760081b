"""The layers of each domain, derived from its message log as batch plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.domains import DOMAINS, Domain
from turnstile.operators.layers import bronze_with_value, to_bronze, to_landing, to_silver
from turnstile.sources.logs import read_commits, read_log, table_path


def log_of(spark: SparkSession, data_dir: str, domain: Domain) -> DataFrame:
    return read_log(spark, table_path(data_dir, domain.log_table))


def all_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three topics' logs as one frame (a union, no shuffle)."""
    frames = [log_of(spark, data_dir, d) for d in DOMAINS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def commits_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_commits(spark, table_path(data_dir, "offset_commits"))


def landing_of(spark: SparkSession, data_dir: str, domain: Domain) -> DataFrame:
    return to_landing(log_of(spark, data_dir, domain))


def bronze_of(spark: SparkSession, data_dir: str, domain: Domain) -> DataFrame:
    return to_bronze(landing_of(spark, data_dir, domain), domain)


def bronze_value_of(spark: SparkSession, data_dir: str, domain: Domain) -> DataFrame:
    return bronze_with_value(landing_of(spark, data_dir, domain), domain)


def silver_of(spark: SparkSession, data_dir: str, domain: Domain) -> DataFrame:
    return to_silver(bronze_of(spark, data_dir, domain), domain)
