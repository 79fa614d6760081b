"""Second reading of quarantined messages that mends two common faults."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.domains import Domain
from turnstile.functions import tidy_text
from turnstile.functions.text import json_object
from turnstile.operators.layers import is_valid


def mended_field(found: Column, name: str) -> Column:
    """The field ``name``, or if it is absent the only one that differs in ASCII case alone."""
    lower = lambda key: F.translate(key, string.ascii_uppercase, string.ascii_lowercase)
    alike = F.filter(F.map_keys(found), lambda key: lower(key) == name)
    return F.when(F.map_contains_key(found, name), found[name]).when(F.size(alike) == 1, found[F.get(alike, F.lit(0))])


def text_of(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def number_of(value: Column) -> Column:
    """A 32-bit number, also where it was sent as text of digits."""
    digits = F.when(text_of(value).rlike(r"^[0-9]+\z"), text_of(value))
    whole = F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "int"))
    return F.coalesce(whole, digits.try_cast("int"))


def repair_rejects(rejects: DataFrame, domain: Domain) -> tuple[DataFrame, DataFrame]:
    """Sales recovered from ``rejects``, and the rejects that stay."""
    # A generator, so that the filter below does not parse each message again.
    found = F.explode(F.array(json_object(F.col("value"), "map<string,variant>"))).alias("found")
    numbers = (domain.quantity, domain.price)
    mended = rejects.select("*", found).select(
        *rejects.columns,
        *[(number_of if f in numbers else text_of)(mended_field(F.col("found"), f)).alias(f) for f in domain.fields[:6]],
    )
    recovered = mended.filter(is_valid(domain)).select(
        F.lit(domain.name).alias("domain"),
        "topic",
        "partition",
        "offset",
        F.col(domain.id_col).alias("id"),
        tidy_text(domain.gold[0].key).alias("item"),
        F.col(domain.quantity).alias("quantity"),
        "price",
        (F.col(domain.quantity).cast("long") * F.col("price")).alias("revenue"),
        "reason",
    )
    return recovered, mended.filter(~is_valid(domain)).select(*rejects.columns)
