"""Transport and data-quality jobs over the raw logs and offset commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile import paths as P
from turnstile.domains import DOMAINS
from turnstile.operators import logs as LG
from turnstile.operators import quality as Q
from turnstile.operators.analytics import union_all
from turnstile.operators.waits import read_times, wait_times
from turnstile.plans import duckdb_sql as S
from turnstile.plans.inputs import all_logs, bronze_of, commits_of, landing_of, silver_of


def route_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three topics read together, decoded and labelled by topic."""
    return LG.route_topics(all_logs(spark, data_dir))


def offset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumer lag per group, topic and partition."""
    return LG.offset_report(all_logs(spark, data_dir), commits_of(spark, data_dir))


def commit_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits that moved a consumer group's offset backwards."""
    return LG.commit_regressions(commits_of(spark, data_dir))


def commit_lag_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumer lag per group and partition at the time of every commit."""
    return LG.commit_lag(all_logs(spark, data_dir), commits_of(spark, data_dir))


def message_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each day's messages waited until each consumer group had read them.

    The time at which each message was read is stored on the way.
    """
    path = P.join(P.new_run_root(spark, "waits"), "read_times")
    read_times(all_logs(spark, data_dir), commits_of(spark, data_dir)).write.parquet(path)
    return wait_times(spark.read.parquet(path))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivered messages and repeated ids per topic."""
    ids = union_all(
        [silver_of(spark, data_dir, d).select(F.lit(d.topic).alias("topic"), F.col(d.id_col).alias("id")) for d in DOMAINS]
    )
    return LG.duplicate_deliveries(all_logs(spark, data_dir), ids)


def ingest_rate_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals, bytes and keyless messages per topic and broker-time hour."""
    return LG.ingest_rate(all_logs(spark, data_dir))


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: size, keys, keyless rows, time range and share."""
    return LG.partition_skew(all_logs(spark, data_dir))


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent message keys of each topic."""
    return LG.hot_keys(all_logs(spark, data_dir), 10)


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON field names per topic, their frequency and JSON types."""
    return LG.payload_field_census(all_logs(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each quality rule, per domain."""
    return union_all([Q.quality_report(landing_of(spark, data_dir, d), d) for d in DOMAINS])


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spellings that collapse into each tidied name."""
    return union_all([Q.name_variants(bronze_of(spark, data_dir, d), d) for d in DOMAINS])


def domain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, kept rows, revenue, quantity and distinct ids per domain."""
    return union_all([Q.domain_totals(bronze_of(spark, data_dir, d), d) for d in DOMAINS])


# Reference SQL (DuckDB) stating what the jobs above return.
_LOGS = S.all_logs()

ROUTE_TOPICS_SQL = (
    "SELECT topic, \"partition\", \"offset\", " + S.decode('"key"') + ' AS "key", v AS "value", '
    "CASE topic WHEN 'movies' THEN 'MOVIE BOOKING' WHEN 'ipl2026' THEN 'IPL MATCH' "
    "WHEN 'events' THEN 'EVENT BOOKING' ELSE 'UNKNOWN TOPIC' END AS label, "
    "topic IN ('movies', 'ipl2026', 'events') AS is_known, "
    "coalesce(CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' END, false) AS is_object "
    "FROM (SELECT *, " + S.decode('"value"') + " AS v FROM (" + _LOGS + "))"
)
OFFSET_REPORT_SQL = (
    "WITH ends AS (SELECT topic, \"partition\", max(\"offset\") + 1 AS log_end_offset FROM (" + _LOGS + ") GROUP BY ALL), "
    "latest AS (SELECT group_id, topic, \"partition\", "
    "arg_max(committed_offset, (commit_time, committed_offset)) AS committed_offset, max(commit_time) AS last_commit_time "
    "FROM offset_commits GROUP BY ALL) "
    "SELECT group_id, topic, \"partition\", committed_offset, make_timestamp(epoch_us(last_commit_time)) AS last_commit_time, "
    "CAST(coalesce(log_end_offset, 0) AS BIGINT) AS log_end_offset, "
    "CAST(coalesce(log_end_offset, 0) - committed_offset AS BIGINT) AS lag "
    "FROM latest LEFT JOIN ends USING (topic, \"partition\")"
)
COMMIT_REGRESSIONS_SQL = (
    "SELECT group_id, topic, \"partition\", make_timestamp(epoch_us(commit_time)) AS commit_time, previous_offset, "
    "committed_offset, previous_offset - committed_offset AS rewind FROM ("
    "SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, \"partition\" "
    "ORDER BY commit_time, committed_offset) AS previous_offset FROM ("
    "SELECT DISTINCT group_id, topic, \"partition\", commit_time, committed_offset FROM offset_commits)) "
    "WHERE committed_offset < previous_offset"
)
COMMIT_LAG_OVER_TIME_SQL = (
    'WITH messages AS (SELECT topic, "partition", "offset", "timestamp" FROM booking_log UNION ALL '
    'SELECT topic, "partition", "offset", "timestamp" FROM match_log UNION ALL '
    'SELECT topic, "partition", "offset", "timestamp" FROM show_log), '
    'commits AS (SELECT group_id, topic, "partition", commit_time, max(committed_offset) AS committed_offset '
    "FROM offset_commits GROUP BY ALL) "
    'SELECT group_id, topic, "partition", make_timestamp(epoch_us(commit_time)) AS commit_time, committed_offset, '
    "log_end_offset, log_end_offset - committed_offset AS lag FROM ("
    'SELECT c.group_id, c.topic, c."partition", c.commit_time, c.committed_offset, '
    'coalesce(max(m."offset") + 1, 0) AS log_end_offset '
    'FROM commits c LEFT JOIN messages m ON m.topic = c.topic AND m."partition" = c."partition" '
    'AND m."timestamp" <= c.commit_time GROUP BY c.group_id, c.topic, c."partition", c.commit_time, c.committed_offset)'
)
DUPLICATE_DELIVERIES_SQL = S.with_layers(
    DOMAINS,
    "SELECT l.topic, messages, null_values, distinct_values, messages - null_values - distinct_values AS repeated, "
    "CAST(coalesce(repeated_ids, 0) AS BIGINT) AS repeated_ids FROM ("
    "SELECT topic, count(*) AS messages, count(*) - count(\"value\") AS null_values, count(DISTINCT \"value\") AS distinct_values "
    "FROM (" + _LOGS + ") GROUP BY topic) l LEFT JOIN ("
    + " UNION ALL ".join(
        f"SELECT '{d.topic}' AS topic, count(*) - count(DISTINCT {d.id_col}) AS repeated_ids FROM {d.name}_silver"
        for d in DOMAINS
    )
    + ") s USING (topic)",
)
INGEST_RATE_PER_HOUR_SQL = (
    "SELECT topic, w AS window_start, w + INTERVAL 1 HOUR AS window_end, count(*) AS messages, "
    "CAST(coalesce(sum(octet_length(\"value\")), 0) AS BIGINT) AS value_bytes, count(*) - count(\"key\") AS keyless "
    "FROM (SELECT *, date_trunc('hour', make_timestamp(epoch_us(\"timestamp\"))) AS w FROM (" + _LOGS + ")) GROUP BY topic, w"
)
PARTITION_SKEW_SQL = (
    "SELECT *, messages / sum(messages) OVER (PARTITION BY topic) AS share FROM ("
    "SELECT topic, \"partition\", count(*) AS messages, count(DISTINCT \"key\") AS distinct_keys, "
    "count(*) - count(\"key\") AS keyless, max(\"offset\") + 1 AS end_offset, "
    "make_timestamp(epoch_us(min(\"timestamp\"))) AS first_time, make_timestamp(epoch_us(max(\"timestamp\"))) AS last_time "
    "FROM (" + _LOGS + ") GROUP BY ALL)"
)
HOT_KEYS_SQL = (
    "WITH k AS (SELECT topic, " + S.decode('"key"') + " AS \"key\" FROM (" + _LOGS + ")), "
    "g AS (SELECT topic, \"key\", count(*) AS messages FROM k GROUP BY topic, \"key\"), "
    "c AS (SELECT *, sum(messages) OVER (PARTITION BY topic) AS total FROM g) "
    "SELECT topic, CAST(rank AS INTEGER) AS rank, \"key\", messages, messages / total AS share FROM ("
    "SELECT *, row_number() OVER (PARTITION BY topic ORDER BY messages DESC, \"key\") AS rank FROM c WHERE \"key\" IS NOT NULL) "
    "WHERE rank <= 10"
)
NAME_VARIANTS_SQL = S.with_layers(
    DOMAINS,
    " UNION ALL ".join(
        f"SELECT '{d.name}' AS domain, '{c}' AS \"column\", {S.tidy(c)} AS tidied, count(DISTINCT {c}) AS spellings, "
        f"count(*) AS rows FROM {d.name}_bronze WHERE {c} IS NOT NULL AND {d.id_col} IS NOT NULL AND "
        + " AND ".join(f"{r} IS NOT NULL" for r in d.required_text)
        + f" AND {d.quantity} > 0 AND price > 0 GROUP BY tidied HAVING count(DISTINCT {c}) > 1"
        for d in DOMAINS
        for c in d.text_cols
    ),
)
DOMAIN_TOTALS_SQL = S.with_layers(
    DOMAINS,
    " UNION ALL ".join(
        f"SELECT '{d.name}' AS domain, (SELECT count(*) FROM {d.log_table}) AS messages, count(*) AS kept, "
        f"CAST(coalesce(sum({d.revenue}), 0) AS BIGINT) AS revenue, CAST(coalesce(sum({d.quantity}), 0) AS BIGINT) AS quantity, "
        f"count(DISTINCT {d.id_col}) AS distinct_ids FROM {d.name}_silver"
        for d in DOMAINS
    ),
)
QUALITY_REPORT_SQL = S.with_layers(
    DOMAINS,
    "SELECT domain, rule, CAST(rows AS BIGINT) AS rows, rows / total AS share FROM ("
    + " UNION ALL ".join(
        f"SELECT '{d.name}' AS domain, count(*) AS total, "
        f"count(*) FILTER (WHERE {' AND '.join(f'{x} IS NULL' for x in d.fields[:6])} AND ts_text IS NULL) AS unreadable, "
        f"count(*) FILTER (WHERE {d.id_col} IS NULL) AS missing_id, "
        f"count(*) FILTER (WHERE {' OR '.join(f'{x} IS NULL' for x in d.required_text)}) AS missing_text, "
        f"count(*) FILTER (WHERE coalesce({d.quantity} <= 0, true)) AS bad_quantity, "
        f"count(*) FILTER (WHERE coalesce(price <= 0, true)) AS bad_price, "
        f"count(*) FILTER (WHERE {d.time_col} IS NULL) AS bad_time, "
        f"count(*) FILTER (WHERE {d.quantity} > 0 AND price > 0 AND CAST({d.quantity} AS BIGINT) * price > 2147483647) AS int32_overflow, "
        + (f"count(*) FILTER (WHERE {S.tidy('team1')} = {S.tidy('team2')}) AS same_teams " if d.name == "ipl" else "0 AS same_teams ")
        + f"FROM {d.name}_bronze"
        for d in DOMAINS
    )
    + ") UNPIVOT (rows FOR rule IN (unreadable, missing_id, missing_text, bad_quantity, bad_price, bad_time, int32_overflow, same_teams))",
)
