"""Reprocessing some days from a stored layer, without reading the topic again.

Landing, bronze and silver are kept by broker day, the UTC date on which a message
reached the log. The parts of the gold tables are summed up by day too, so that a day's
new rows change the gold tables without another look at all other days.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from turnstile import paths as P
from turnstile.domains import Domain
from turnstile.functions import utc_date
from turnstile.operators.gold import domain_parts, merge_parts
from turnstile.operators.layers import LANDING_SCHEMA, bronze_schema, silver_schema, to_bronze, to_silver
from turnstile.sources.layers import LayerUnavailable
from turnstile.sources.parts import SplitTable, every
from turnstile.sources.releases import Release, current_release, new_version, publish
from turnstile.streaming.pipeline import write_gold

DAY = T.StructField("broker_day", T.DateType())
LANDING, BRONZE, SILVER = "landing", "bronze", "silver"


def day_table(spark: SparkSession, domain: Domain, root: str, layer: str) -> SplitTable:
    """A layer's table by broker day."""
    schema = {LANDING: LANDING_SCHEMA, BRONZE: bronze_schema(domain), SILVER: silver_schema(domain)}[layer]
    return SplitTable(spark, P.join(root, "by_day", layer, domain.name), schema, DAY)


def store_days(rows: DataFrame, domain: Domain, root: str, layer: str, chosen: Callable[[str], bool] = every) -> list[str]:
    """Put a layer's ``rows`` in the place of its ``chosen`` days."""
    time = "timestamp" if layer == LANDING else "kafka_timestamp"
    return day_table(rows.sparkSession, domain, root, layer).replace(rows.withColumn(DAY.name, utc_date(time)), chosen)


def between(first: str, last: str) -> Callable[[str], bool]:
    """Chooses the days from ``first`` to ``last``, both ISO dates and included."""
    return lambda day: first <= day <= last


def refill(spark: SparkSession, domain: Domain, root: str, start: str, chosen: Callable[[str], bool] = every) -> None:
    """Derive the ``chosen`` days of all that follows the stored layer ``start``, and the gold tables.

    Reads only these days of ``start`` and leaves all other days as they are. The same
    call again gives the same rows.
    """
    if not day_table(spark, domain, root, start).parts():
        raise LayerUnavailable(f"{domain.name} {start} layer under {root} is missing or empty")
    if start == LANDING:
        landed = day_table(spark, domain, root, LANDING).read(chosen)
        store_days(to_bronze(landed, domain), domain, root, BRONZE, chosen)
    if start != SILVER:
        parsed = day_table(spark, domain, root, BRONZE).read(chosen)
        store_days(to_silver(parsed, domain), domain, root, SILVER, chosen)
    sums = domain_parts(day_table(spark, domain, root, SILVER).read(chosen), domain, DAY.name)
    parts = SplitTable(spark, P.join(root, "by_day", "gold_parts", domain.name), sums.schema, DAY)
    parts.replace(sums.hint("rebalance", DAY.name), chosen)  # few files for each day
    gold, version = P.PipelineRoot(root, domain.name).gold(), new_version()
    write_gold(merge_parts(parts.read(), domain), domain, P.join(gold, version))
    before = current_release(spark, gold)
    publish(spark, gold, Release(version, before.version if before else None))
