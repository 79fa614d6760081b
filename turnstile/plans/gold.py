"""The twelve gold tables over each domain's whole silver layer, in report order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.domains import IPL, LIVE, MOVIES, Domain
from turnstile.operators.gold import gold_table, ranked
from turnstile.plans.duckdb_sql import gold_sql
from turnstile.plans.inputs import silver_of


def gold_query(spark: SparkSession, data_dir: str, domain: Domain, table: str) -> DataFrame:
    spec = domain.gold_spec(table)
    return ranked(gold_table(silver_of(spark, data_dir, domain), spec), spec)


def movies_revenue_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, bookings, mean ticket price and seats sold per film."""
    return gold_query(spark, data_dir, MOVIES, "revenue_per_movie")


def movies_revenue_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, bookings and mean booking value per city."""
    return gold_query(spark, data_dir, MOVIES, "revenue_per_city")


def movies_seats_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats sold, bookings and mean seats per booking per film."""
    return gold_query(spark, data_dir, MOVIES, "seats_per_movie")


def movies_bookings_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings, revenue and mean revenue per UTC hour of day."""
    return gold_query(spark, data_dir, MOVIES, "bookings_by_hour")


def ipl_revenue_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, matches, mean ticket price and tickets per first-named team."""
    return gold_query(spark, data_dir, IPL, "revenue_per_team")


def ipl_revenue_per_stadium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, matches, mean match revenue and tickets per stadium."""
    return gold_query(spark, data_dir, IPL, "revenue_per_stadium")


def ipl_tickets_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets, matches and mean tickets per match per first-named team."""
    return gold_query(spark, data_dir, IPL, "tickets_per_team")


def ipl_matches_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches, revenue and mean match revenue per UTC hour of day."""
    return gold_query(spark, data_dir, IPL, "matches_by_hour")


def live_revenue_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, shows, mean ticket price and tickets per artist."""
    return gold_query(spark, data_dir, LIVE, "revenue_per_artist")


def live_revenue_per_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, shows, mean show revenue and tickets per show type."""
    return gold_query(spark, data_dir, LIVE, "revenue_per_event_type")


def live_tickets_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets, shows, mean tickets per show and revenue per location."""
    return gold_query(spark, data_dir, LIVE, "tickets_per_location")


def live_events_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows, revenue and mean show revenue per UTC hour of day."""
    return gold_query(spark, data_dir, LIVE, "events_by_hour")


# Reference SQL (DuckDB) for the twelve gold tables, in report order.
MOVIES_REVENUE_PER_MOVIE_SQL = gold_sql(MOVIES, MOVIES.gold_spec("revenue_per_movie"))
MOVIES_REVENUE_PER_CITY_SQL = gold_sql(MOVIES, MOVIES.gold_spec("revenue_per_city"))
MOVIES_SEATS_PER_MOVIE_SQL = gold_sql(MOVIES, MOVIES.gold_spec("seats_per_movie"))
MOVIES_BOOKINGS_BY_HOUR_SQL = gold_sql(MOVIES, MOVIES.gold_spec("bookings_by_hour"))
IPL_REVENUE_PER_TEAM_SQL = gold_sql(IPL, IPL.gold_spec("revenue_per_team"))
IPL_REVENUE_PER_STADIUM_SQL = gold_sql(IPL, IPL.gold_spec("revenue_per_stadium"))
IPL_TICKETS_PER_TEAM_SQL = gold_sql(IPL, IPL.gold_spec("tickets_per_team"))
IPL_MATCHES_BY_HOUR_SQL = gold_sql(IPL, IPL.gold_spec("matches_by_hour"))
LIVE_REVENUE_PER_ARTIST_SQL = gold_sql(LIVE, LIVE.gold_spec("revenue_per_artist"))
LIVE_REVENUE_PER_EVENT_TYPE_SQL = gold_sql(LIVE, LIVE.gold_spec("revenue_per_event_type"))
LIVE_TICKETS_PER_LOCATION_SQL = gold_sql(LIVE, LIVE.gold_spec("tickets_per_location"))
LIVE_EVENTS_BY_HOUR_SQL = gold_sql(LIVE, LIVE.gold_spec("events_by_hour"))
