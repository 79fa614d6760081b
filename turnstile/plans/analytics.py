"""Sales analytics jobs over the whole silver layer of one or all domains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.domains import DOMAINS, IPL, LIVE, MOVIES
from turnstile.operators import analytics as A
from turnstile.operators.layers import keep_valid, silver_columns
from turnstile.operators.sessions import sale_sessions
from turnstile.plans import duckdb_sql as S
from turnstile.plans.inputs import silver_of


def _all_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.union_all([A.domain_sales(silver_of(spark, data_dir, d), d) for d in DOMAINS])


def daily_revenue_all_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, revenue and quantity per domain and UTC payload date."""
    return A.daily_revenue(_all_sales(spark, data_dir))


def movies_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly bookings, revenue, seats and distinct films."""
    return A.monthly_revenue(silver_of(spark, data_dir, MOVIES), MOVIES, "movie")


def movies_top_movies_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest-earning films in each city."""
    measures = [("revenue", F.sum("total_amount").cast("long")), ("bookings", F.count(F.lit(1)))]
    return A.top_per_group(silver_of(spark, data_dir, MOVIES), "city", "movie", 3, measures, "revenue")


def live_top_artists_per_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest-earning artists within each show type."""
    measures = [
        ("revenue", F.sum("total_revenue").cast("long")),
        ("events", F.count(F.lit(1))),
        ("tickets", F.sum(F.col("tickets").cast("long"))),
    ]
    return A.top_per_group(silver_of(spark, data_dir, LIVE), "event_type", "artist", 5, measures, "revenue")


def ipl_team_revenue_both_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match revenue, matches and tickets credited to both teams."""
    return A.credited_to_both_teams(silver_of(spark, data_dir, IPL))


def ipl_fixture_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, tickets, matches and mean price per unordered pair of teams."""
    return A.fixture_revenue(silver_of(spark, data_dir, IPL))


def movies_weighted_ticket_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seat-weighted price beside the plain mean price per film."""
    return A.weighted_ticket_price(silver_of(spark, data_dir, MOVIES))


def movies_hourly_revenue_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings and revenue in hourly UTC windows of payload time, late rows included."""
    return A.hourly_windows(silver_of(spark, data_dir, MOVIES), MOVIES)


def live_session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each artist's bursts of sales, at least six quiet hours apart."""
    return sale_sessions(silver_of(spark, data_dir, LIVE), LIVE, "artist")


def movies_customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cinema customers who book again, per month of first booking and month since."""
    return A.retention(silver_of(spark, data_dir, MOVIES), MOVIES, "user")


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and revenue per domain, weekday and hour of payload time."""
    return A.weekday_hour(_all_sales(spark, data_dir))


UPSERT_ORDER = ["kafka_timestamp", "partition", "offset"]


def upsert_rows(bronze: DataFrame) -> DataFrame:
    """Valid booking rows with their log position, ready to merge by booking id."""
    keep = ["booking_id", "user", "movie", "city", "seats", "price", "total_amount", "booking_timestamp", "kafka_timestamp"]
    silver = keep_valid(bronze, MOVIES).select(*silver_columns(MOVIES), "partition", "offset")
    return silver.select(*keep, "partition", "offset")


def movies_distinct_users_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct customers and bookings per film."""
    return A.distinct_users(silver_of(spark, data_dir, MOVIES), "movie", "user")


def approx_distinct_users_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per film from mergeable HLL sketches."""
    return A.approx_distinct_users(silver_of(spark, data_dir, MOVIES), "movie", "user")


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile ticket price per domain."""
    return A.price_quantiles(_all_sales(spark, data_dir))


def event_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per domain by delay between payload time and broker time."""
    return A.delay_histogram(_all_sales(spark, data_dir))


# Reference SQL (DuckDB) stating what the jobs above return.
DAILY_REVENUE_ALL_DOMAINS_SQL = S.with_all(
    "SELECT domain, CAST(payload_time AS DATE) AS event_date, count(*) AS rows, "
    "CAST(sum(revenue) AS BIGINT) AS revenue, CAST(sum(quantity) AS BIGINT) AS quantity "
    "FROM sales GROUP BY ALL"
)
MOVIES_MONTHLY_REVENUE_SQL = S.with_layers(
    (MOVIES,),
    "SELECT booking_year, booking_month, count(*) AS bookings, CAST(sum(total_amount) AS BIGINT) AS revenue, "
    "CAST(sum(seats) AS BIGINT) AS seats, count(DISTINCT movie) AS titles FROM movies_silver GROUP BY ALL",
)
MOVIES_TOP_MOVIES_PER_CITY_SQL = S.with_layers(
    (MOVIES,),
    "SELECT city, CAST(rank AS INTEGER) AS rank, movie, revenue, bookings FROM ("
    "SELECT city, movie, revenue, bookings, row_number() OVER (PARTITION BY city ORDER BY revenue DESC, movie) AS rank "
    "FROM (SELECT city, movie, CAST(sum(total_amount) AS BIGINT) AS revenue, count(*) AS bookings "
    "FROM movies_silver GROUP BY ALL)) WHERE rank <= 3",
)
LIVE_TOP_ARTISTS_PER_EVENT_TYPE_SQL = S.with_layers(
    (LIVE,),
    "SELECT event_type, CAST(rank AS INTEGER) AS rank, artist, revenue, events, tickets FROM ("
    "SELECT *, row_number() OVER (PARTITION BY event_type ORDER BY revenue DESC, artist) AS rank "
    "FROM (SELECT event_type, artist, CAST(sum(total_revenue) AS BIGINT) AS revenue, count(*) AS events, "
    "CAST(sum(tickets) AS BIGINT) AS tickets FROM live_silver GROUP BY ALL)) WHERE rank <= 5",
)
IPL_TEAM_REVENUE_BOTH_SIDES_SQL = S.with_layers(
    (IPL,),
    "SELECT team, count(*) AS matches, CAST(sum(total_revenue) AS BIGINT) AS revenue, "
    "CAST(sum(tickets_sold) AS BIGINT) AS tickets FROM ("
    "SELECT team1 AS team, total_revenue, tickets_sold FROM ipl_silver UNION ALL "
    "SELECT team2, total_revenue, tickets_sold FROM ipl_silver WHERE team2 <> team1) GROUP BY team",
)
IPL_FIXTURE_REVENUE_SQL = S.with_layers(
    (IPL,),
    "SELECT least(team1, team2) AS team_a, greatest(team1, team2) AS team_b, count(*) AS matches, "
    "CAST(sum(total_revenue) AS BIGINT) AS revenue, CAST(sum(tickets_sold) AS BIGINT) AS tickets, "
    "CAST((200 * sum(price) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_price FROM ipl_silver GROUP BY ALL",
)
MOVIES_WEIGHTED_TICKET_PRICE_SQL = S.with_layers(
    (MOVIES,),
    "SELECT movie, CAST(sum(seats) AS BIGINT) AS seats, CAST(sum(total_amount) AS BIGINT) AS revenue, "
    "CAST((200 * sum(total_amount) + sum(seats)) // (2 * sum(seats)) AS DOUBLE) / 100 AS weighted_price, "
    "CAST((200 * sum(price) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS mean_price FROM movies_silver GROUP BY movie",
)
MOVIES_HOURLY_REVENUE_WINDOWS_SQL = S.with_layers(
    (MOVIES,),
    "SELECT date_trunc('hour', booking_timestamp) AS window_start, "
    "date_trunc('hour', booking_timestamp) + INTERVAL 1 HOUR AS window_end, count(*) AS bookings, "
    "CAST(sum(total_amount) AS BIGINT) AS revenue, CAST(sum(seats) AS BIGINT) AS seats "
    "FROM movies_silver WHERE booking_timestamp IS NOT NULL GROUP BY ALL",
)
LIVE_SESSION_WINDOWS_SQL = S.with_layers(
    (LIVE,),
    "SELECT artist, min(t) AS session_start, max(t) AS session_end, count(*) AS sales, "
    "CAST(sum(tickets) AS BIGINT) AS tickets, CAST(sum(total_revenue) AS BIGINT) AS revenue FROM ("
    "SELECT *, sum(CASE WHEN t - before <= INTERVAL 6 HOUR THEN 0 ELSE 1 END) OVER (PARTITION BY artist ORDER BY t, before NULLS FIRST "
    "ROWS UNBOUNDED PRECEDING) AS session FROM (SELECT *, event_timestamp AS t, "
    "lag(event_timestamp) OVER (PARTITION BY artist ORDER BY event_timestamp) AS before "
    "FROM live_silver WHERE event_timestamp IS NOT NULL)) GROUP BY artist, session",
)
MOVIES_CUSTOMER_RETENTION_SQL = S.with_layers(
    (MOVIES,),
    "SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, "
    "count(DISTINCT user) AS customers, any_value(cohort_size) AS cohort_size, "
    "count(DISTINCT user) / any_value(cohort_size) AS share FROM ("
    "SELECT s.user, CAST(date_trunc('month', booking_timestamp) AS DATE) AS month, cohort_month, cohort_size "
    "FROM movies_silver s JOIN (SELECT user, cohort_month, count(*) OVER (PARTITION BY cohort_month) AS cohort_size "
    "FROM (SELECT user, CAST(date_trunc('month', min(booking_timestamp)) AS DATE) AS cohort_month FROM movies_silver "
    "WHERE booking_timestamp IS NOT NULL GROUP BY user)) f ON s.user = f.user "
    "WHERE booking_timestamp IS NOT NULL) GROUP BY ALL",
)
WEEKDAY_HOUR_HEATMAP_SQL = S.with_all(
    "SELECT domain, CAST(isodow(payload_time) AS INTEGER) AS weekday, CAST(hour(payload_time) AS INTEGER) AS hour, "
    "count(*) AS rows, CAST(sum(revenue) AS BIGINT) AS revenue FROM sales WHERE payload_time IS NOT NULL GROUP BY ALL"
)
MOVIES_BOOKINGS_UPSERT_SQL = S.with_layers(
    (MOVIES,),
    "SELECT booking_id, user, movie, city, seats, price, total_amount, booking_timestamp, kafka_timestamp, "
    '"partition", "offset" FROM (SELECT *, row_number() OVER (PARTITION BY booking_id '
    'ORDER BY kafka_timestamp DESC, "partition" DESC, "offset" DESC) AS rn FROM movies_silver) WHERE rn = 1',
)
MOVIES_DISTINCT_USERS_PER_MOVIE_SQL = S.with_layers(
    (MOVIES,), "SELECT movie, count(DISTINCT user) AS users, count(*) AS bookings FROM movies_silver GROUP BY movie"
)
EVENT_DELAY_HISTOGRAM_SQL = S.with_all(
    "SELECT domain, bucket, rows, rows / sum(rows) OVER (PARTITION BY domain) AS share FROM ("
    "SELECT domain, CASE WHEN d < 0 THEN 'future' WHEN d < 60000000 THEN '<1m' WHEN d < 3600000000 THEN '1m-1h' "
    "WHEN d < 86400000000 THEN '1h-1d' ELSE '>=1d' END AS bucket, count(*) AS rows FROM ("
    "SELECT domain, epoch_us(kafka_timestamp) - epoch_us(payload_time) AS d FROM sales WHERE payload_time IS NOT NULL) "
    "GROUP BY ALL)"
)
