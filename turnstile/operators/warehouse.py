"""One clean sales table over all domains, as facts with shared dimensions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from turnstile.domains import Domain
from turnstile.functions import tidy_text, utc_date

SALE_ORDER = ["kafka_timestamp", "partition", "offset"]
UNKNOWN = "unknown"


@F.pandas_udf(StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Unicode NFC: letters with their accents as one character."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def clean_name(name: Column | str) -> Column:
    """A name that accents, white space and case do not split; null if nothing is left.

    Plain ASCII never leaves the JVM.
    """
    c = F.col(name) if isinstance(name, str) else name
    text = F.coalesce(composed(F.when(c.rlike(r"[^\x00-\x7F]"), c)), c)
    return F.nullif(tidy_text(F.regexp_replace(text, r"(?U)\s+", " ")), F.lit(""))


def sales_of(silver: DataFrame, domain: Domain) -> DataFrame:
    """Silver rows (with their log position) as sales: what was sold, to or against whom, where and when."""
    item, place = domain.gold[0].key, domain.text_cols[2]
    detail = next(c for c in domain.text_cols if c not in (item, place))
    return silver.select(
        F.lit(domain.name).alias("domain"),
        F.col(domain.id_col).alias("sale_id"),
        F.col(domain.time_col).alias("sold_at"),
        clean_name(item).alias("item"),
        clean_name(detail).alias("detail"),
        clean_name(place).alias("place"),
        F.col(domain.quantity).alias("quantity"),
        "price",
        F.col(domain.revenue).alias("revenue"),
        *SALE_ORDER,
    )


def latest_sales(sales: DataFrame) -> DataFrame:
    """One row per domain and sale id, the latest delivery; combined before the shuffle."""
    others = [c for c in sales.columns if c not in ("domain", "sale_id")]
    latest = sales.groupBy("domain", "sale_id").agg(F.max_by(F.struct(*others), F.struct(*SALE_ORDER)).alias("_row"))
    return latest.select("domain", "sale_id", "_row.*").drop(*SALE_ORDER)


def name_key(name: str) -> Column:
    """Key of a name in its dimension. It comes from the name alone, so later loads keep it."""
    return F.coalesce(F.left(F.sha2(name, 256), F.lit(32)), F.lit(UNKNOWN))


def facts(sales: DataFrame) -> DataFrame:
    """Sales with a key into every dimension in place of names and dates."""
    return sales.select(
        F.concat_ws(":", "domain", "sale_id").alias("sale"),
        "domain",
        "sale_id",
        "sold_at",
        name_key("item").alias("item_key"),
        name_key("detail").alias("detail_key"),
        name_key("place").alias("place_key"),
        date_key(F.col("sold_at")).alias("date_key"),
        "quantity",
        "price",
        "revenue",
        *SALE_ORDER,
    )


def date_key(sold_at: Column) -> Column:
    """The UTC date as a number such as 20260401, 0 if unknown."""
    day = utc_date(sold_at)
    return F.coalesce(F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day), F.lit(0))


def dimensions(sales: DataFrame) -> dict[str, DataFrame]:
    """The names, places and dates that the sales need, each with its ``key``; unknown ones included."""
    named = lambda column: sales.select(name_key(column).alias("key"), F.col(column).alias("name"))
    day = utc_date("sold_at")
    dates = sales.select(
        date_key(F.col("sold_at")).alias("key"),
        day.alias("day"),
        F.trunc(day, "month").alias("month"),
        (F.weekday(day) + 1).alias("weekday"),
    )
    return {"names": named("item").union(named("detail")).distinct(), "places": named("place").distinct(), "dates": dates.distinct()}


def star_join(stored: DataFrame, names: DataFrame, places: DataFrame) -> DataFrame:
    """Facts with their names again."""
    for role, table in (("item", names), ("detail", names), ("place", places)):
        stored = stored.join(table.select(F.col("key").alias(f"{role}_key"), F.col("name").alias(role)), f"{role}_key")
    return stored.select("domain", "sale_id", "sold_at", "item", "detail", "place", "quantity", "price", "revenue")


def sales_cube(sales: DataFrame) -> DataFrame:
    """Totals by domain, place and month of sale, with every subtotal.

    Sales are summed up per group and item first, so that eight ways of grouping
    multiply those sums and not the sales. ``items`` counts distinct items of a domain.
    """
    keys = ["domain", "place", "sold_month"]
    item = F.when(F.col("item").isNotNull(), F.struct("domain", "item")).alias("item")
    total = lambda c: F.sum(F.col(c).cast("long")).alias(c)
    rows = sales.select(*keys[:2], F.trunc(utc_date("sold_at"), "month").alias("sold_month"), item, "quantity", "revenue")
    summed = rows.groupBy(*keys, "item").agg(F.count(F.lit(1)).alias("sales"), total("quantity"), total("revenue"))
    left_out = [(F.grouping(k) == 1).alias(name) for k, name in zip(keys, ("all_domains", "all_places", "all_months"), strict=True)]
    cube = summed.cube(*keys).agg(*left_out, total("sales"), F.countDistinct("item").alias("items"), total("quantity"), total("revenue"))
    return cube.filter("sales > 0")  # without sales there is no grand total
