"""The refinement layers: raw log -> landing -> bronze -> silver (+ rejects).

Every function is a pure ``DataFrame -> DataFrame`` projection or filter with
no shuffle, so the same code serves batch jobs and micro-batches, and Catalyst
fuses each layer into one whole-stage-codegen scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.domains import Domain
from turnstile.functions import decode_utf8, parse_payload_time, tidy_text, utc_date, utc_hour
from turnstile.functions.text import json_object

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)


def payload_schema(domain: Domain) -> T.StructType:
    """JSON payload: four text fields, two 32-bit integers, the time as text."""
    types = [T.StringType()] * 4 + [T.IntegerType()] * 2 + [T.StringType()]
    return T.StructType([T.StructField(n, t) for n, t in zip(domain.fields, types)])


def bronze_schema(domain: Domain) -> T.StructType:
    head = [
        T.StructField("key", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("kafka_timestamp", T.TimestampType()),
    ]
    body = list(payload_schema(domain).fields[:6])
    tail = [T.StructField(domain.time_col, T.TimestampType()), T.StructField("ingested_at", T.TimestampType())]
    return T.StructType(head + body + tail)


def silver_schema(domain: Domain) -> T.StructType:
    p = domain.time_prefix
    fields = list(payload_schema(domain).fields[:6])
    fields += [
        T.StructField(domain.revenue, T.LongType()),
        T.StructField(domain.time_col, T.TimestampType()),
        T.StructField(f"{p}_year", T.IntegerType()),
        T.StructField(f"{p}_month", T.IntegerType()),
        T.StructField(f"{p}_day", T.IntegerType()),
        T.StructField(f"{p}_hour", T.IntegerType()),
        T.StructField("kafka_timestamp", T.TimestampType()),
        T.StructField("bronze_ingested_at", T.TimestampType()),
        T.StructField("silver_ingested_at", T.TimestampType()),
    ]
    return T.StructType(fields)


REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def to_landing(raw: DataFrame) -> DataFrame:
    """Decode key and value to text; keep the log position and broker time."""
    return raw.select(
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )


def parse_payload(value: Column, domain: Domain) -> Column:
    """Parse message text into the payload struct.

    Field names are case-sensitive and extra fields are ignored. A field that
    is absent, null or of the wrong JSON type (a number given as text, a
    fraction, beyond 32 bits) is null; text that is not a JSON object gives a
    struct of nulls.
    """
    strict = T.StructType(
        [T.StructField(f.name, T.VariantType() if f.dataType == T.StringType() else f.dataType) for f in payload_schema(domain)]
    )
    texts = {f.name for f in strict if f.dataType == T.VariantType()}

    def text(found: Column) -> Column:
        return F.when(F.schema_of_variant(found) == "STRING", F.variant_get(found, "$", "string"))

    def typed(found: Column) -> Column:
        return F.struct(*[(text(found[n]) if n in texts else found[n]).alias(n) for n in strict.names])

    # The lambda sees the parsed message as a value, so it is parsed once.
    return F.get(F.transform(F.array(json_object(value, strict)), typed), F.lit(0))


def _bronze(landing: DataFrame, domain: Domain, stamp: Column | None, keep_value: bool) -> DataFrame:
    stamp = F.current_timestamp() if stamp is None else stamp
    raw = ["value"] if keep_value else []
    # ``inline`` flattens the parsed struct in a generator. Filters on the
    # payload fields cannot be pushed below a generator, so each message is
    # parsed once; pushed through a plain projection, every field test would
    # re-parse the JSON text.
    parsed = landing.select(
        "key",
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("kafka_timestamp"),
        *raw,
        F.inline(F.array(parse_payload(F.col("value"), domain))),
    )
    return parsed.select(
        "key",
        "topic",
        "partition",
        "offset",
        "kafka_timestamp",
        *raw,
        *domain.fields[:6],
        parse_payload_time(F.col("timestamp")).alias(domain.time_col),
        stamp.alias("ingested_at"),
    )


def to_bronze(landing: DataFrame, domain: Domain, stamp: Column | None = None) -> DataFrame:
    """Typed payload columns beside the log position. Drops no rows."""
    return _bronze(landing, domain, stamp, keep_value=False)


def bronze_with_value(landing: DataFrame, domain: Domain, stamp: Column | None = None) -> DataFrame:
    """Bronze columns plus the raw ``value`` text, computed in one pass."""
    return _bronze(landing, domain, stamp, keep_value=True)


def rules(domain: Domain) -> list[tuple[str, Column]]:
    """Validity rules in order, each as (reason, column that is true when broken).

    Null checks run on the raw text, before tidying; quantity and price must
    be present and above zero.
    """
    out = [(f"missing_{domain.id_col}", F.col(domain.id_col).isNull())]
    out += [(f"missing_{c}", F.col(c).isNull()) for c in domain.required_text]
    for c in (domain.quantity, domain.price):
        out.append((f"bad_{c}", F.coalesce(F.col(c) <= 0, F.lit(True))))
    return out


def is_valid(domain: Domain) -> Column:
    """True exactly when a bronze row breaks none of the rules."""
    ok = F.lit(True)
    for _, broken in rules(domain):
        ok = ok & ~broken
    return ok


def keep_valid(bronze: DataFrame, domain: Domain) -> DataFrame:
    return bronze.filter(is_valid(domain))


def first_broken_rule(domain: Domain) -> Column:
    """Name of the first rule a row breaks, null when it breaks none."""
    expr = None
    for reason, broken in rules(domain):
        expr = F.when(broken, F.lit(reason)) if expr is None else expr.when(broken, F.lit(reason))
    return expr


def silver_columns(domain: Domain, stamp: Column | None = None) -> list[Column]:
    """Projection from valid bronze rows to silver columns."""
    stamp = F.current_timestamp() if stamp is None else stamp
    p = domain.time_prefix
    ts = F.col(domain.time_col)
    day = utc_date(ts)
    text = set(domain.text_cols)
    cols = [tidy_text(f).alias(f) if f in text else F.col(f) for f in domain.fields[:6]]
    cols += [
        (F.col(domain.quantity).cast("long") * F.col(domain.price).cast("long")).alias(domain.revenue),
        ts.alias(domain.time_col),
        F.year(day).alias(f"{p}_year"),
        F.month(day).alias(f"{p}_month"),
        F.dayofmonth(day).alias(f"{p}_day"),
        utc_hour(ts).alias(f"{p}_hour"),
        F.col("kafka_timestamp"),
        F.col("ingested_at").alias("bronze_ingested_at"),
        stamp.alias("silver_ingested_at"),
    ]
    return cols


def to_silver(bronze: DataFrame, domain: Domain, stamp: Column | None = None) -> DataFrame:
    """Valid rows, tidied, with 64-bit revenue and UTC calendar parts.

    No deduplication: a repeated message or id counts every time.
    """
    return keep_valid(bronze, domain).select(*silver_columns(domain, stamp))


def rejects(bronze: DataFrame, domain: Domain) -> DataFrame:
    """Bronze rows that silver drops, with the first rule each breaks.

    ``bronze`` must carry the raw ``value`` text (see :func:`bronze_with_value`),
    so unparseable messages show what arrived. Rejects and silver partition
    the bronze rows: every row lands in exactly one of them.
    """
    return bronze.filter(~is_valid(domain)).select(
        "topic", "partition", "offset", "value", first_broken_rule(domain).alias("reason")
    )


def to_rejects(landing: DataFrame, domain: Domain) -> DataFrame:
    """Rejects straight from landing rows in one pass, no join."""
    return rejects(bronze_with_value(landing, domain), domain)
