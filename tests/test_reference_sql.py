"""Each job against its reference SQL, run by DuckDB over the same Parquet tables."""

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from turnstile.plans import analytics, gold, layers, monitoring, streams

STAMPS = {"gold_updated_at", "ingested_at", "bronze_ingested_at", "silver_ingested_at"}

CASES = {
    "movies_landing": (layers.movies_landing, layers.MOVIES_LANDING_SQL),
    "ipl_landing": (layers.ipl_landing, layers.IPL_LANDING_SQL),
    "live_landing": (layers.live_landing, layers.LIVE_LANDING_SQL),
    "movies_bronze": (layers.movies_bronze, layers.MOVIES_BRONZE_SQL),
    "ipl_bronze": (layers.ipl_bronze, layers.IPL_BRONZE_SQL),
    "live_bronze": (layers.live_bronze, layers.LIVE_BRONZE_SQL),
    "movies_silver": (layers.movies_silver, layers.MOVIES_SILVER_SQL),
    "ipl_silver": (layers.ipl_silver, layers.IPL_SILVER_SQL),
    "live_silver": (layers.live_silver, layers.LIVE_SILVER_SQL),
    "layer_row_counts": (streams.layer_row_counts, streams.LAYER_ROW_COUNTS_SQL),
    "movies_rejects": (layers.movies_rejects, layers.MOVIES_REJECTS_SQL),
    "ipl_rejects": (layers.ipl_rejects, layers.IPL_REJECTS_SQL),
    "live_rejects": (layers.live_rejects, layers.LIVE_REJECTS_SQL),
    "movies_revenue_per_movie": (gold.movies_revenue_per_movie, gold.MOVIES_REVENUE_PER_MOVIE_SQL),
    "movies_revenue_per_city": (gold.movies_revenue_per_city, gold.MOVIES_REVENUE_PER_CITY_SQL),
    "movies_seats_per_movie": (gold.movies_seats_per_movie, gold.MOVIES_SEATS_PER_MOVIE_SQL),
    "movies_bookings_by_hour": (gold.movies_bookings_by_hour, gold.MOVIES_BOOKINGS_BY_HOUR_SQL),
    "ipl_revenue_per_team": (gold.ipl_revenue_per_team, gold.IPL_REVENUE_PER_TEAM_SQL),
    "ipl_revenue_per_stadium": (gold.ipl_revenue_per_stadium, gold.IPL_REVENUE_PER_STADIUM_SQL),
    "ipl_tickets_per_team": (gold.ipl_tickets_per_team, gold.IPL_TICKETS_PER_TEAM_SQL),
    "ipl_matches_by_hour": (gold.ipl_matches_by_hour, gold.IPL_MATCHES_BY_HOUR_SQL),
    "live_revenue_per_artist": (gold.live_revenue_per_artist, gold.LIVE_REVENUE_PER_ARTIST_SQL),
    "live_revenue_per_event_type": (gold.live_revenue_per_event_type, gold.LIVE_REVENUE_PER_EVENT_TYPE_SQL),
    "live_tickets_per_location": (gold.live_tickets_per_location, gold.LIVE_TICKETS_PER_LOCATION_SQL),
    "live_events_by_hour": (gold.live_events_by_hour, gold.LIVE_EVENTS_BY_HOUR_SQL),
    "daily_revenue_all_domains": (analytics.daily_revenue_all_domains, analytics.DAILY_REVENUE_ALL_DOMAINS_SQL),
    "movies_monthly_revenue": (analytics.movies_monthly_revenue, analytics.MOVIES_MONTHLY_REVENUE_SQL),
    "movies_top_movies_per_city": (analytics.movies_top_movies_per_city, analytics.MOVIES_TOP_MOVIES_PER_CITY_SQL),
    "live_top_artists_per_event_type": (analytics.live_top_artists_per_event_type, analytics.LIVE_TOP_ARTISTS_PER_EVENT_TYPE_SQL),
    "ipl_team_revenue_both_sides": (analytics.ipl_team_revenue_both_sides, analytics.IPL_TEAM_REVENUE_BOTH_SIDES_SQL),
    "ipl_fixture_revenue": (analytics.ipl_fixture_revenue, analytics.IPL_FIXTURE_REVENUE_SQL),
    "movies_weighted_ticket_price": (analytics.movies_weighted_ticket_price, analytics.MOVIES_WEIGHTED_TICKET_PRICE_SQL),
    "movies_hourly_revenue_windows": (analytics.movies_hourly_revenue_windows, analytics.MOVIES_HOURLY_REVENUE_WINDOWS_SQL),
    "movies_customer_retention": (analytics.movies_customer_retention, analytics.MOVIES_CUSTOMER_RETENTION_SQL),
    "live_session_windows": (analytics.live_session_windows, analytics.LIVE_SESSION_WINDOWS_SQL),
    "movies_gold_history": (streams.movies_gold_history, streams.MOVIES_GOLD_HISTORY_SQL),
    "weekday_hour_heatmap": (analytics.weekday_hour_heatmap, analytics.WEEKDAY_HOUR_HEATMAP_SQL),
    "movies_bookings_upsert": (streams.movies_bookings_upsert, analytics.MOVIES_BOOKINGS_UPSERT_SQL),
    "movies_distinct_users_per_movie": (analytics.movies_distinct_users_per_movie, analytics.MOVIES_DISTINCT_USERS_PER_MOVIE_SQL),
    "event_delay_histogram": (analytics.event_delay_histogram, analytics.EVENT_DELAY_HISTOGRAM_SQL),
    "route_topics": (monitoring.route_topics, monitoring.ROUTE_TOPICS_SQL),
    "offset_report": (monitoring.offset_report, monitoring.OFFSET_REPORT_SQL),
    "commit_regressions": (monitoring.commit_regressions, monitoring.COMMIT_REGRESSIONS_SQL),
    "commit_lag_over_time": (monitoring.commit_lag_over_time, monitoring.COMMIT_LAG_OVER_TIME_SQL),
    "duplicate_deliveries": (monitoring.duplicate_deliveries, monitoring.DUPLICATE_DELIVERIES_SQL),
    "ingest_rate_per_hour": (monitoring.ingest_rate_per_hour, monitoring.INGEST_RATE_PER_HOUR_SQL),
    "partition_skew": (monitoring.partition_skew, monitoring.PARTITION_SKEW_SQL),
    "hot_keys": (monitoring.hot_keys, monitoring.HOT_KEYS_SQL),
    "name_variants": (monitoring.name_variants, monitoring.NAME_VARIANTS_SQL),
    "domain_totals": (monitoring.domain_totals, monitoring.DOMAIN_TOTALS_SQL),
    "quality_report": (monitoring.quality_report, monitoring.QUALITY_REPORT_SQL),
}


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9) if math.isfinite(v) else v
    if isinstance(v, list):
        return tuple(v)
    return v


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("booking_log", "match_log", "show_log", "offset_commits", "ingest_batches"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    job, sql = CASES[name]
    df = job(spark, folder)
    res = duck(folder).execute(sql)
    cols = [c[0] for c in res.description]
    assert cols == df.columns
    keep = [i for i, c in enumerate(cols) if c not in STAMPS]
    expected = [tuple(norm(r[i]) for i in keep) for r in res.fetchall()]
    got = [tuple(norm(r[i]) for i in keep) for r in df.collect()]
    assert Counter(got) == Counter(expected)
    if "ORDER BY" in sql.rsplit("FROM", 1)[-1]:
        assert got == expected
