"""Data-quality accounting: rule breaches, name variants and cross-layer totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.domains import IPL, Domain
from turnstile.functions import parse_payload_time, tidy_text
from turnstile.operators.layers import is_valid, parse_payload

QUALITY_RULES = (
    "unreadable",
    "missing_id",
    "missing_text",
    "bad_quantity",
    "bad_price",
    "bad_time",
    "int32_overflow",
    "same_teams",
)


def _stack(pairs: list[tuple[str, Column]], name_col: str, value_col: str) -> Column:
    """``stack`` expression turning named columns into (name, value) rows."""
    args = ", ".join(f"'{n}', `{c}`" for n, c in pairs)
    return F.expr(f"stack({len(pairs)}, {args}) AS (`{name_col}`, `{value_col}`)")


def quality_flags(landing: DataFrame, domain: Domain) -> DataFrame:
    """One row per message with a boolean per quality rule (a row may break several)."""
    parsed = landing.select(F.inline(F.array(parse_payload(F.col("value"), domain))))
    q, price = F.col(domain.quantity), F.col(domain.price)
    missing_text = F.lit(False)
    for c in domain.required_text:
        missing_text = missing_text | F.col(c).isNull()
    unreadable = F.lit(True)
    for f in domain.fields:
        unreadable = unreadable & F.col(f).isNull()
    if domain is IPL:
        same = F.coalesce(tidy_text("team1") == tidy_text("team2"), F.lit(False))
    else:
        same = F.lit(False)
    return parsed.select(
        unreadable.alias("unreadable"),
        F.col(domain.id_col).isNull().alias("missing_id"),
        missing_text.alias("missing_text"),
        F.coalesce(q <= 0, F.lit(True)).alias("bad_quantity"),
        F.coalesce(price <= 0, F.lit(True)).alias("bad_price"),
        parse_payload_time(F.col("timestamp")).isNull().alias("bad_time"),
        F.coalesce((q > 0) & (price > 0) & (q.cast("long") * price.cast("long") > 2147483647), F.lit(False)).alias(
            "int32_overflow"
        ),
        same.alias("same_teams"),
    )


def quality_report(landing: DataFrame, domain: Domain) -> DataFrame:
    """Rows breaking each rule, and their share of the domain's messages; one
    aggregation pass, zero counts included."""
    flags = quality_flags(landing, domain)
    sums = flags.agg(
        F.count(F.lit(1)).alias("_total"), *[F.sum(F.col(r).cast("long")).alias(r) for r in QUALITY_RULES]
    )
    long = sums.select("_total", _stack([(r, r) for r in QUALITY_RULES], "rule", "rows"))
    return long.select(
        F.lit(domain.name).alias("domain"),
        "rule",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        (F.coalesce("rows", F.lit(0)) / F.col("_total")).alias("share"),
    )


def name_variants(bronze: DataFrame, domain: Domain) -> DataFrame:
    """Per text column and tidied value of kept rows: distinct raw spellings and rows.

    Only tidied names reached by more than one raw spelling are returned.
    """
    kept = bronze.filter(is_valid(domain))
    pairs = [(c, c) for c in domain.text_cols]
    raw = kept.select(_stack(pairs, "column", "raw"))
    return (
        raw.filter(F.col("raw").isNotNull())
        .groupBy(F.lit(domain.name).alias("domain"), "column", tidy_text("raw").alias("tidied"))
        .agg(F.countDistinct("raw").alias("spellings"), F.count(F.lit(1)).alias("rows"))
        .filter(F.col("spellings") > 1)
    )


def domain_totals(bronze: DataFrame, domain: Domain) -> DataFrame:
    """Messages, kept rows, revenue, quantity and distinct ids of one domain,
    in a single pass over its bronze rows."""
    ok = is_valid(domain)
    revenue = F.col(domain.quantity).cast("long") * F.col(domain.price).cast("long")
    return bronze.agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(ok.cast("long")).alias("kept"),
        F.sum(F.when(ok, revenue)).alias("revenue"),
        F.sum(F.when(ok, F.col(domain.quantity).cast("long"))).alias("quantity"),
        F.countDistinct(F.when(ok, F.col(domain.id_col))).alias("distinct_ids"),
    ).select(
        F.lit(domain.name).alias("domain"),
        "messages",
        F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
        F.coalesce("revenue", F.lit(0)).cast("long").alias("revenue"),
        F.coalesce("quantity", F.lit(0)).cast("long").alias("quantity"),
        "distinct_ids",
    )
