"""Erasing customers from every stored layer of a domain, down to the raw messages.

Layers are kept by broker day, like those of :mod:`turnstile.streaming.backfill`, so an
erasure rewrites only days on which one of the customers appears. The positions of erased
messages are kept, without names, so that a later load of the same log leaves them out.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile import paths as P
from turnstile.domains import Domain
from turnstile.functions import utc_date
from turnstile.functions.text import json_object
from turnstile.operators.layers import (
    REJECTS_SCHEMA,
    bronze_with_value,
    first_broken_rule,
    is_valid,
    keep_valid,
    silver_columns,
    silver_schema,
    to_bronze,
)
from turnstile.operators.repair import text_of
from turnstile.operators.warehouse import clean_name
from turnstile.sources.parts import SplitTable, every
from turnstile.streaming.backfill import BRONZE, DAY, LANDING, SILVER, day_table, refill

REJECTS = "rejects"
POSITION = [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]
PLACE = [f.name for f in POSITION]
ERASED_SCHEMA = T.StructType([*POSITION, T.StructField("erased_from", T.StringType()), DAY])
LOAD = T.StructField("load", T.IntegerType())


def pieces(text: Column) -> Column:
    """All runs of one, two and three characters in ``text``."""
    runs = [F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in (1, 2, 3)]
    return F.array_distinct(F.concat(*runs))


def without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """``rows`` but for those at the log positions of ``gone``, which may be too many for one process."""
    return rows.join(gone.select(*PLACE).hint("shuffle_hash"), PLACE, "left_anti")


def messages_of(landing: DataFrame, domain: Domain, field: str, customers: DataFrame) -> DataFrame:
    """Positions of the messages that belong to ``customers`` (clean names in ``name``), and the layer that holds each.

    A JSON object belongs to the customer whom its ``field`` names, in any ASCII case of
    the field's name. Any other text belongs to every customer whose name it contains,
    whatever the case. Such texts are first matched by the three characters that a name
    begins with, so no text meets all names. Both are semi joins, in which Spark may
    broadcast the names but never the messages.
    """
    held = F.when(is_valid(domain), SILVER).otherwise(REJECTS)
    found = (*PLACE, "erased_from", DAY.name)
    # A generator, so that the filters below do not parse each message again.
    messages = bronze_with_value(landing, domain).select(
        *PLACE,
        "value",
        held.alias("erased_from"),
        utc_date("kafka_timestamp").alias(DAY.name),
        F.explode(F.array(json_object(F.col("value"), "map<string,variant>"))).alias("fields"),
    )
    lower = lambda key: F.translate(key, string.ascii_uppercase, string.ascii_lowercase)
    named = F.filter(F.map_entries("fields"), lambda entry: lower(entry["key"]) == field)
    by_field = (
        messages.filter("fields IS NOT NULL")
        .select(*found, F.explode(named).alias("entry"))
        .select(*found, clean_name(text_of(F.col("entry.value"))).alias("name"))
        .join(customers, "name", "left_semi")
    )
    names = customers.select(F.lower("name").alias("name")).withColumn("start", F.substring("name", 1, 3))
    by_text = (
        messages.filter("fields IS NULL")
        .select(*found, F.lower(clean_name("value")).alias("text"))
        .select(*found, "text", F.explode(pieces(F.col("text"))).alias("piece"))
        .join(names, (F.col("piece") == F.col("start")) & F.contains("text", "name"), "left_semi")
    )
    return by_field.select(*found).union(by_text.select(*found)).distinct()


class ErasableLayers:
    """A domain's stored landing, bronze, silver, rejects and gold tables, from which customers can be erased.

    ``field`` is the payload field that names the customer. Silver rows keep their log
    position here.
    """

    def __init__(self, spark: SparkSession, domain: Domain, root: str, field: str = "user"):
        self.spark, self.domain, self.root, self.field = spark, domain, root, field
        home = lambda layer: P.join(root, "by_day", layer, domain.name)
        self.tables = {
            SILVER: SplitTable(spark, home(SILVER), T.StructType([*silver_schema(domain), *POSITION]), DAY),
            BRONZE: day_table(spark, domain, root, BRONZE),
            REJECTS: SplitTable(spark, home(REJECTS), REJECTS_SCHEMA, DAY),
            LANDING: day_table(spark, domain, root, LANDING),
        }
        self.erased = SplitTable(spark, P.join(root, "erased", domain.name), ERASED_SCHEMA, LOAD)

    def put(self, layer: str, rows: DataFrame, chosen: Callable[[str], bool] = every) -> None:
        """Replace the ``chosen`` days of a layer; a large day is spread over several files."""
        self.tables[layer].replace(rows.hint("rebalance", DAY.name), chosen)

    def load(self, landing: DataFrame) -> None:
        """Store the layers of a whole log anew, without the messages erased before."""
        day = utc_date("kafka_timestamp").alias(DAY.name)
        kept = without(landing, self.erased.read()) if self.erased.parts() else landing
        self.put(LANDING, kept.withColumn(DAY.name, utc_date("timestamp")))
        landed = self.tables[LANDING].read()
        self.put(BRONZE, to_bronze(landed, self.domain).select("*", day))
        valid = keep_valid(self.tables[BRONZE].read(), self.domain)
        self.put(SILVER, valid.select(*silver_columns(self.domain), *PLACE, DAY.name))
        dropped = bronze_with_value(landed, self.domain).filter(~is_valid(self.domain))
        self.put(REJECTS, dropped.select("*", first_broken_rule(self.domain).alias("reason"), day))
        refill(self.spark, self.domain, self.root, SILVER)

    def erase(self, customers: DataFrame) -> list[str]:
        """Erase all messages of ``customers`` (clean names in ``name``) and bring the gold tables up to date.

        Other rows stay as they are, stamps included. Landing goes last, so a run that
        failed on the way finds all messages again. Files with erased rows are removed if
        this object wrote them; folders that another run wrote are returned, for their
        owner to remove.
        """
        load = str(len(self.erased.parts()))
        customers = customers.select("name").distinct().persist()
        customers.count()  # From here on Spark knows how few they are.
        found = messages_of(self.tables[LANDING].read(), self.domain, self.field, customers)
        self.erased.replace(found.withColumn(LOAD.name, F.lit(int(load))), load.__eq__)
        customers.unpersist()
        gone = self.erased.read(load.__eq__)
        days = {str(r[0]) for r in gone.select(DAY.name).distinct().collect()}
        if days:
            for layer, table in self.tables.items():
                self.put(layer, without(table.read(days.__contains__), gone), days.__contains__)
                if layer == SILVER:
                    refill(self.spark, self.domain, self.root, SILVER, days.__contains__)
        return [folder for table in self.tables.values() for folder in table.clear()]

    def erased_messages(self) -> DataFrame:
        """Position of every message erased so far, and the layer that held it."""
        return self.erased.read().select(*PLACE, "erased_from").distinct()
