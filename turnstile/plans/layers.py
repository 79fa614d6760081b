"""Batch views of each domain's refinement layers over its whole log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.domains import IPL, LIVE, MOVIES
from turnstile.operators.layers import rejects
from turnstile.plans import duckdb_sql
from turnstile.plans.inputs import bronze_of, bronze_value_of, landing_of, silver_of


def movies_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every booking message as text with its log position."""
    return landing_of(spark, data_dir, MOVIES)


def ipl_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match message as text with its log position."""
    return landing_of(spark, data_dir, IPL)


def live_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every show message as text with its log position."""
    return landing_of(spark, data_dir, LIVE)


def movies_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking messages parsed into typed payload columns."""
    return bronze_of(spark, data_dir, MOVIES)


def ipl_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match messages parsed into typed payload columns."""
    return bronze_of(spark, data_dir, IPL)


def live_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show messages parsed into typed payload columns."""
    return bronze_of(spark, data_dir, LIVE)


def movies_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid bookings, tidied, with revenue and UTC calendar parts."""
    return silver_of(spark, data_dir, MOVIES)


def ipl_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid match sales, tidied, with revenue and UTC calendar parts."""
    return silver_of(spark, data_dir, IPL)


def live_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid show sales, tidied, with revenue and UTC calendar parts."""
    return silver_of(spark, data_dir, LIVE)


def movies_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking messages silver drops, with the first rule each breaks."""
    return rejects(bronze_value_of(spark, data_dir, MOVIES), MOVIES)


def ipl_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match messages silver drops, with the first rule each breaks."""
    return rejects(bronze_value_of(spark, data_dir, IPL), IPL)


def live_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show messages silver drops, with the first rule each breaks."""
    return rejects(bronze_value_of(spark, data_dir, LIVE), LIVE)


# Reference SQL (DuckDB) for the layer views; stamp columns hold the run time.
MOVIES_LANDING_SQL = duckdb_sql.landing_sql(MOVIES)
IPL_LANDING_SQL = duckdb_sql.landing_sql(IPL)
LIVE_LANDING_SQL = duckdb_sql.landing_sql(LIVE)
MOVIES_BRONZE_SQL = duckdb_sql.bronze_sql(MOVIES)
IPL_BRONZE_SQL = duckdb_sql.bronze_sql(IPL)
LIVE_BRONZE_SQL = duckdb_sql.bronze_sql(LIVE)
MOVIES_SILVER_SQL = duckdb_sql.silver_sql(MOVIES)
IPL_SILVER_SQL = duckdb_sql.silver_sql(IPL)
LIVE_SILVER_SQL = duckdb_sql.silver_sql(LIVE)
MOVIES_REJECTS_SQL = duckdb_sql.rejects_sql(MOVIES)
IPL_REJECTS_SQL = duckdb_sql.rejects_sql(IPL)
LIVE_REJECTS_SQL = duckdb_sql.rejects_sql(LIVE)
