"""Sales analytics over silver rows: trends, rankings, mixes and estimates.

All are aggregations that Spark plans as partial + final hash aggregates, so
a film or team holding a large share of all rows costs one partial row per
input partition rather than one overloaded task. Per-group rankings filter
``row_number`` windows, which Spark turns into a partial group limit before
the shuffle, so only the leading candidates of each partition move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.domains import Domain
from turnstile.functions import avg_half_up, half_up_ratio, hour_window_start, utc_date, utc_hour, utc_weekday


def domain_sales(silver: DataFrame, domain: Domain) -> DataFrame:
    """Common columns of any domain's silver rows: domain, id, quantity, price,
    revenue and payload time."""
    return silver.select(
        F.lit(domain.name).alias("domain"),
        F.col(domain.id_col).alias("id"),
        F.col(domain.quantity).cast("long").alias("quantity"),
        F.col(domain.price).alias("price"),
        F.col(domain.revenue).alias("revenue"),
        F.col(domain.time_col).alias("payload_time"),
        F.col("kafka_timestamp"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Rows, revenue and quantity per domain and UTC payload date (null date kept)."""
    return sales.groupBy("domain", utc_date("payload_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("revenue").cast("long").alias("revenue"),
        F.sum("quantity").cast("long").alias("quantity"),
    )


def monthly_revenue(silver: DataFrame, domain: Domain, title_col: str) -> DataFrame:
    """Bookings, revenue, quantity and distinct titles per payload year and month."""
    p = domain.time_prefix
    return silver.groupBy(f"{p}_year", f"{p}_month").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum(domain.revenue).cast("long").alias("revenue"),
        F.sum(F.col(domain.quantity).cast("long")).alias("seats"),
        F.countDistinct(title_col).alias("titles"),
    )


def top_per_group(
    silver: DataFrame,
    group_col: str,
    item_col: str,
    k: int,
    measures: list[tuple[str, Column]],
    rank_by: str,
) -> DataFrame:
    """The ``k`` items with the highest ``rank_by`` within each group.

    Items are first aggregated per (group, item); ties go to the item that
    sorts first by code point. Groups with fewer items give fewer rows.
    """
    agg = silver.groupBy(group_col, item_col).agg(*[e.alias(n) for n, e in measures])
    w = Window.partitionBy(group_col).orderBy(F.col(rank_by).desc(), F.col(item_col).asc_nulls_first())
    ranked = agg.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select(group_col, "rank", item_col, *[n for n, _ in measures])


def credited_to_both_teams(silver: DataFrame) -> DataFrame:
    """Each match credited to both teams (once when they are the same team)."""
    team = F.explode(F.array_distinct(F.array("team1", "team2"))).alias("team")
    return silver.select(team, "total_revenue", "tickets_sold").groupBy("team").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("total_revenue").cast("long").alias("revenue"),
        F.sum(F.col("tickets_sold").cast("long")).alias("tickets"),
    )


def fixture_revenue(silver: DataFrame) -> DataFrame:
    """Per unordered pair of teams: matches, revenue, tickets and mean price."""
    return (
        silver.select(
            F.least("team1", "team2").alias("team_a"),
            F.greatest("team1", "team2").alias("team_b"),
            "total_revenue",
            "tickets_sold",
            "price",
        )
        .groupBy("team_a", "team_b")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.sum("total_revenue").cast("long").alias("revenue"),
            F.sum(F.col("tickets_sold").cast("long")).alias("tickets"),
            F.sum(F.col("price").cast("long")).alias("_price_sum"),
        )
        .select("team_a", "team_b", "matches", "revenue", "tickets", avg_half_up("_price_sum", "matches").alias("avg_price"))
    )


def weighted_ticket_price(silver: DataFrame) -> DataFrame:
    """Per film: seats, revenue, seat-weighted price and plain mean price per booking."""
    return (
        silver.groupBy("movie")
        .agg(
            F.sum(F.col("seats").cast("long")).alias("seats"),
            F.sum("total_amount").cast("long").alias("revenue"),
            F.sum(F.col("price").cast("long")).alias("_price_sum"),
            F.count(F.lit(1)).alias("_rows"),
        )
        .select(
            "movie",
            "seats",
            "revenue",
            half_up_ratio("revenue", "seats").alias("weighted_price"),
            avg_half_up("_price_sum", "_rows").alias("mean_price"),
        )
    )


def hourly_windows(silver: DataFrame, domain: Domain) -> DataFrame:
    """Bookings, revenue and quantity per hour-aligned UTC window of payload time.

    Every row counts in its own window however late it arrived.
    """
    ts = F.col(domain.time_col)
    return (
        silver.filter(ts.isNotNull())
        .groupBy(hour_window_start(ts).alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.sum(domain.revenue).cast("long").alias("revenue"),
            F.sum(F.col(domain.quantity).cast("long")).alias("seats"),
        )
        .select(
            "window_start",
            (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
            "bookings",
            "revenue",
            "seats",
        )
    )


def weekday_hour(sales: DataFrame) -> DataFrame:
    """Rows and revenue per domain, ISO weekday and hour of payload time (UTC)."""
    return (
        sales.filter(F.col("payload_time").isNotNull())
        .groupBy("domain", utc_weekday("payload_time").alias("weekday"), utc_hour("payload_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("revenue").cast("long").alias("revenue"))
    )


def latest_by_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per key: the one with the largest ``order`` tuple.

    An aggregate (``max_by``), not a sort: it combines map-side, so a key
    with many deliveries never gathers all of them in one task.
    """
    others = [c for c in df.columns if c != key]
    best = F.max_by(F.struct(*others), F.struct(*order)).alias("_row")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def merge_latest(table: DataFrame | None, batch: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Merge a batch into a keyed table, the latest delivery winning.

    Keeping the maximum is associative, commutative and idempotent, so
    merging the same rows again, or in any split, gives the same table.
    """
    rows = batch if table is None else table.unionByName(batch)
    return latest_by_key(rows, key, order)


def distinct_users(silver: DataFrame, item: str, user: str) -> DataFrame:
    """Exact distinct users and rows per item.

    Spark first de-duplicates (item, user) pairs, shuffled on both columns,
    so a hot item is spread over many tasks before the final count.
    """
    return silver.groupBy(item).agg(F.countDistinct(user).alias("users"), F.count(F.lit(1)).alias("bookings"))


def approx_distinct_users(silver: DataFrame, item: str, user: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct users per item, never above the exact row count.

    Uses an HLL sketch (``hll_sketch_agg``): below a few thousand distinct
    values it keeps exact hash coupons, above that its relative standard
    error is about ``1.04 / sqrt(2 ** lg_config_k)`` (0.8% at the default).
    Sketches combine map-side and can be stored and merged later, so no
    shuffle of (item, user) pairs is needed. Sketches skip empty text, so each
    value gets a mark in front.
    """
    est = F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), user), lg_config_k))
    return (
        silver.groupBy(item)
        .agg(est.alias("_est"), F.count(F.lit(1)).alias("bookings"))
        .select(item, F.least("_est", "bookings").cast("long").alias("users_estimate"), "bookings")
    )


def price_quantiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact row count and approximate median and 90th percentile price per domain.

    ``percentile_approx`` returns prices present in the data, with rank error
    at most ``n / accuracy``.
    """
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return sales.groupBy("domain").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "domain", "n", F.col("_q")[0].cast("int").alias("p50_price"), F.col("_q")[1].cast("int").alias("p90_price")
    )


DELAY_BUCKETS = ("future", "<1m", "1m-1h", "1h-1d", ">=1d")


def delay_histogram(sales: DataFrame) -> DataFrame:
    """Rows per domain by delay between payload time and broker time, with shares."""
    delay = F.unix_micros("kafka_timestamp") - F.unix_micros("payload_time")
    s = 1_000_000
    bucket = (
        F.when(delay < 0, "future")
        .when(delay < 60 * s, "<1m")
        .when(delay < 3600 * s, "1m-1h")
        .when(delay < 86400 * s, "1h-1d")
        .otherwise(">=1d")
    )
    counts = sales.filter(F.col("payload_time").isNotNull()).groupBy("domain", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    total = F.sum("rows").over(Window.partitionBy("domain"))
    return counts.select("domain", "bucket", "rows", (F.col("rows") / total).alias("share"))


def retention(silver: DataFrame, domain: Domain, customer: str) -> DataFrame:
    """Customers who buy again, per UTC month of their first sale and month since.

    Each customer is reduced to a set of calendar months before the shuffle, so
    a customer with very many sales costs no more than one with few.
    """
    month = F.trunc(utc_date(domain.time_col), "month")
    months = silver.filter(F.col(domain.time_col).isNotNull()).groupBy(customer).agg(F.collect_set(month).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = active.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("customers") / F.col("cohort_size"))
