"""Jobs that store tables before answering: streamed layers, streamed gold,
replays, read-back reports, stored-layer counts, compaction and forecasts.

Each run writes under a new folder inside the shared work folder
(``spark.checkpoint.dir``) and returns a DataFrame read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile import paths as P
from turnstile.domains import DOMAINS, IPL, LIVE, MOVIES, Domain
from turnstile.functions import utc_date
from turnstile.operators.analytics import union_all
from turnstile.operators.feeds import as_log_records, encode_messages, in_log_order, publish_to_kafka
from turnstile.operators.forecast import daily_counts, trend_forecast
from turnstile.operators.gold import domain_parts, report_rows
from turnstile.operators.history import batch_progress, batch_ranges, gold_history, with_batch
from turnstile.operators.layers import (
    LANDING_SCHEMA,
    REJECTS_SCHEMA,
    bronze_schema,
    first_broken_rule,
    keep_valid,
    silver_columns,
    silver_schema,
    to_bronze,
    to_landing,
    to_rejects,
    to_silver,
)
from turnstile.operators.recommendations import baskets, choices_of, film_similarities, numbered, recommend
from turnstile.operators.repair import repair_rejects
from turnstile.operators.warehouse import SALE_ORDER, clean_name, dimensions, facts, latest_sales, sales_of, star_join
from turnstile.operators.warehouse import sales_cube as cube_of
from turnstile.plans import duckdb_sql
from turnstile.plans.analytics import UPSERT_ORDER, upsert_rows
from turnstile.plans.inputs import bronze_of, landing_of, log_of, silver_of
from turnstile.sources.layers import compact_layer, current_path, describe_table, read_layer, require_rows
from turnstile.sources.logs import RAW_LOG_SCHEMA, stream_log, table_path
from turnstile.sources.parts import SplitTable
from turnstile.sources.releases import Release, new_version, publish
from turnstile.streaming import pipeline as S
from turnstile.streaming.backfill import BRONZE, SILVER, between, day_table, refill, store_days
from turnstile.streaming.upserts import keyed_table, run_upsert, upsert_writer
from turnstile.streaming.windows import run_late_event_windows


WAREHOUSE_BUCKETS = 16
PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("messages", T.LongType()),
        T.StructField("rejected", T.LongType()),
        T.StructField("top_reason", T.StringType()),
        T.StructField("longest_wait", T.DoubleType()),
    ]
)


def _log_path(data_dir: str, domain: Domain) -> str:
    return table_path(data_dir, domain.log_table)


def _counts_row(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(
        [(counts["landing"], counts["bronze"], counts["silver"])],
        "layer_rows_landing bigint, layer_rows_bronze bigint, layer_rows_silver bigint",
    )


def stream_layers(spark: SparkSession, data_dir: str, domain: Domain) -> DataFrame:
    root = P.new_run_root(spark, f"{domain.name}-layers")
    return _counts_row(spark, S.run_layers(spark, domain, _log_path(data_dir, domain), root))


def movies_stream_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking log streamed through landing, bronze and silver; final layer counts."""
    return stream_layers(spark, data_dir, MOVIES)


def ipl_stream_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match log streamed through landing, bronze and silver; final layer counts."""
    return stream_layers(spark, data_dir, IPL)


def live_stream_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show log streamed through landing, bronze and silver; final layer counts."""
    return stream_layers(spark, data_dir, LIVE)


def stream_gold(spark: SparkSession, data_dir: str, domain: Domain, mode: str) -> DataFrame:
    """Stream the log to silver, then silver to gold."""
    root = P.new_run_root(spark, f"{domain.name}-gold")
    S.run_layers(spark, domain, _log_path(data_dir, domain), root)
    tables = S.run_gold(spark, domain, root, mode)
    return tables[domain.gold[0].name]


def movies_stream_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative streamed gold: revenue per film over all micro-batches."""
    return stream_gold(spark, data_dir, MOVIES, S.CUMULATIVE)


def ipl_stream_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative streamed gold: revenue per first-named team over all micro-batches."""
    return stream_gold(spark, data_dir, IPL, S.CUMULATIVE)


def live_stream_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative streamed gold: revenue per artist over all micro-batches."""
    return stream_gold(spark, data_dir, LIVE, S.CUMULATIVE)


def movies_gold_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold replaced by each non-empty micro-batch alone: revenue per film of the last batch."""
    return stream_gold(spark, data_dir, MOVIES, S.LATEST_BATCH)


def ipl_gold_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold replaced by each non-empty micro-batch alone: revenue per team of the last batch."""
    return stream_gold(spark, data_dir, IPL, S.LATEST_BATCH)


def live_gold_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold replaced by each non-empty micro-batch alone: revenue per artist of the last batch."""
    return stream_gold(spark, data_dir, LIVE, S.LATEST_BATCH)


def all_topics_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three topics streamed to their twelve gold tables by one application; every group's totals."""
    root = P.new_run_root(spark, "all-topics")
    served = S.run_together(spark, {d: _log_path(data_dir, d) for d in DOMAINS}, root)
    groups = []
    for d, tables in served.items():
        for spec in d.gold:
            sales = next(m.name for m in spec.measures if m.kind == "count")
            groups.append(
                tables[spec.name].select(
                    F.lit(f"{d.name}_{spec.name}").alias("gold_table"),
                    F.col(spec.key).cast("string").alias("group_value"),
                    F.col(sales).alias("sales"),
                    F.col(spec.measures[0].name).alias("first_total"),
                )
            )
    return union_all(groups)


def stream_resume(spark: SparkSession, data_dir: str, domain: Domain) -> DataFrame:
    """Stop every layer in the midst of its work, start it again, then once more without new input."""
    root = P.new_run_root(spark, f"{domain.name}-resume")
    drained = S.run_layers_interrupted(spark, domain, _log_path(data_dir, domain), root)
    again = S.run_layers(spark, domain, _log_path(data_dir, domain), root)
    if again != drained:
        raise RuntimeError(f"a restart without new input changed the layers: {drained} -> {again}")
    return S.stored_copies(spark, root, domain)


def ipl_stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each match message is stored after every layer was stopped and restarted."""
    return stream_resume(spark, data_dir, IPL)


def live_stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each show message is stored after every layer was stopped and restarted."""
    return stream_resume(spark, data_dir, LIVE)


def movies_bookings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored table of bookings keyed by id, the latest delivery replacing earlier ones."""
    root = P.new_run_root(spark, "movies-upsert")
    bronze = to_bronze(to_landing(stream_log(spark, _log_path(data_dir, MOVIES))), MOVIES)
    return run_upsert(upsert_rows(bronze), P.join(root, "bookings"), P.join(root, "checkpoint"), "booking_id", UPSERT_ORDER)


def publish_messages(spark: SparkSession, data_dir: str, domain: Domain) -> DataFrame:
    """Write each valid, tidied row to a message log and return what the log holds."""
    path = P.join(P.new_run_root(spark, f"{domain.name}-messages"), domain.topic)
    as_log_records(encode_messages(silver_of(spark, data_dir, domain), domain)).write.parquet(path)
    log = spark.read.parquet(path)
    return log.select("topic", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def movies_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid, tidied booking as one keyed JSON message for topic movies."""
    return publish_messages(spark, data_dir, MOVIES)


def ipl_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid, tidied match sale as one keyed JSON message for topic ipl2026."""
    return publish_messages(spark, data_dir, IPL)


def live_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid, tidied show sale as one keyed JSON message for topic events."""
    return publish_messages(spark, data_dir, LIVE)


def republish(spark: SparkSession, data_dir: str, domain: Domain, root: str, servers: str | None = None) -> DataFrame:
    """Send a domain's valid, tidied sales to a new topic; returns them with their old and new positions.

    They go to the broker at ``servers`` if one is given, else to a log under ``root``
    that has the source's layout and name.
    """
    log = log_of(spark, data_dir, domain)
    source = F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset")
    silver = keep_valid(to_bronze(to_landing(log), domain), domain).select(*silver_columns(domain), "partition", "offset")
    sales = encode_messages(silver, domain, *source, F.col("kafka_timestamp").alias("timestamp"))
    stored = P.join(root, "sent", domain.topic)
    in_log_order(sales, log.select("partition").distinct().count() or 1).write.parquet(stored)
    sent = spark.read.parquet(stored)
    if servers:
        publish_to_kafka(sent, servers)
    else:
        typed = {"key": F.col("key").cast("binary"), "value": F.col("value").cast("binary"), "timestampType": F.lit(0)}
        sent.withColumns(typed).select(*RAW_LOG_SCHEMA.names).write.parquet(table_path(root, domain.log_table))
    return sent


def topics_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, tidied sales of all domains sent to new topics and read back through the landing job."""
    root, found = P.new_run_root(spark, "republish"), []
    for d in DOMAINS:
        places = republish(spark, data_dir, d, root).select("partition", "offset", "source_partition", "source_offset")
        landed = bronze_of(spark, root, d).join(places, ["partition", "offset"])
        found.append(
            landed.select(
                "topic",
                "source_partition",
                "source_offset",
                "partition",
                "offset",
                F.col("kafka_timestamp").alias("timestamp"),
                "key",
                F.col(d.id_col).alias("id"),
                F.col(d.quantity).alias("quantity"),
                "price",
            )
        )
    return union_all(found)


def movies_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole booking log reprocessed into a new root; final row count per layer."""
    root = P.new_run_root(spark, "movies-replay")
    counts = S.replay(spark, MOVIES, _log_path(data_dir, MOVIES), root)
    return spark.createDataFrame([(k, counts[k]) for k in ("landing", "bronze", "silver")], "layer string, rows bigint")


# ------------------------------------------------------------ batch publishing


def publish_gold(silver: DataFrame, domain: Domain, root: str) -> None:
    """Store a domain's four gold tables, from one pass over ``silver``, and publish them together."""
    spark, r, version = silver.sparkSession, P.PipelineRoot(root, domain.name), new_version()
    S.write_gold(domain_parts(silver, domain), domain, P.join(r.gold(), version))
    publish(spark, r.gold(), Release(version))


def gold_report(spark: SparkSession, domain: Domain, root: str) -> DataFrame:
    """Top rows of each stored gold table, read back from storage."""
    tables = S.read_gold(spark, domain, root)
    return union_all([report_rows(tables[spec.name], spec, f"{domain.name}_{spec.name}") for spec in domain.gold])


def report(spark: SparkSession, data_dir: str, domain: Domain) -> DataFrame:
    root = P.new_run_root(spark, f"{domain.name}-report")
    publish_gold(silver_of(spark, data_dir, domain), domain, root)
    return gold_report(spark, domain, root)


def movies_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top rows of the four stored movies gold tables."""
    return report(spark, data_dir, MOVIES)


def ipl_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top rows of the four stored match gold tables."""
    return report(spark, data_dir, IPL)


def live_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top rows of the four stored show gold tables."""
    return report(spark, data_dir, LIVE)


def publish_layers(spark: SparkSession, data_dir: str, domain: Domain, root: str) -> None:
    """Batch-write a domain's landing, bronze, silver and rejects tables."""
    r = P.PipelineRoot(root, domain.name)
    landing_of(spark, data_dir, domain).write.mode("overwrite").parquet(r.layer("landing"))
    landing = read_layer(spark, r.layer("landing"), LANDING_SCHEMA)
    to_bronze(landing, domain).write.mode("overwrite").parquet(r.layer("bronze"))
    bronze = read_layer(spark, r.layer("bronze"), bronze_schema(domain))
    to_silver(bronze, domain).write.mode("overwrite").parquet(r.layer("silver"))
    to_rejects(landing, domain).write.mode("overwrite").parquet(r.layer("rejects"))


def stored_layer_rows(spark: SparkSession, root: str, domains=DOMAINS) -> DataFrame:
    """Row count of each stored layer per domain; fails naming a missing or empty layer."""
    frames = []
    for d in domains:
        r = P.PipelineRoot(root, d.name)
        schemas = {
            "landing": LANDING_SCHEMA,
            "bronze": bronze_schema(d),
            "silver": silver_schema(d),
            "rejects": REJECTS_SCHEMA,
        }
        for layer, schema in schemas.items():
            if layer != "rejects":
                require_rows(spark, r.layer(layer), schema, f"{d.name} {layer}")
            df = read_layer(spark, r.layer(layer), schema)
            frames.append(
                df.agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit(d.name).alias("domain"), F.lit(layer).alias("layer"), "rows"
                )
            )
    return union_all(frames)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every domain's layers, then count each stored layer."""
    root = P.new_run_root(spark, "layers")
    for d in DOMAINS:
        publish_layers(spark, data_dir, d, root)
    return stored_layer_rows(spark, root)


def layer_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, row counts and nulls of every stored table from landing to gold.

    Shows the first 20 rows of each table on the way.
    """
    root, described = P.new_run_root(spark, "inspection"), []
    for d in DOMAINS:
        r = P.PipelineRoot(root, d.name)
        publish_layers(spark, data_dir, d, root)
        publish_gold(read_layer(spark, r.layer("silver"), silver_schema(d)), d, root)
        schemas = {"landing": LANDING_SCHEMA, "bronze": bronze_schema(d), "silver": silver_schema(d)}
        for layer, schema in schemas.items():
            require_rows(spark, r.layer(layer), schema, f"{d.name} {layer}")
        tables = {layer: read_layer(spark, r.layer(layer), schema) for layer, schema in schemas.items()}
        for name, table in (tables | S.read_gold(spark, d, root)).items():
            table.show(20, truncate=False)
            described.append(describe_table(table).select(F.lit(f"{d.name}_{name}").alias("table_name"), "*"))
    return union_all(described)


def rejects_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales recovered from the quarantine of all domains after mending field names and numbers.

    Recovered rows and the remaining rejects are stored and published together, so
    another run replaces both and recovers no message twice.
    """
    root, recovered = P.new_run_root(spark, "repair"), []
    for d in DOMAINS:
        home, version = P.join(root, "repaired", d.name), new_version()
        good, rest = repair_rejects(to_rejects(landing_of(spark, data_dir, d), d), d)
        good.write.parquet(P.join(home, version, "recovered"))
        rest.write.parquet(P.join(home, version, "rejects"))
        publish(spark, home, Release(version))
        recovered.append(spark.read.parquet(P.join(current_path(spark, home), "recovered")))
    return union_all(recovered)


def movies_gold_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored history of each film's running totals, one row per ingest batch that sold it."""
    columns = [*silver_columns(MOVIES), "topic", "partition", "offset"]
    silver = keep_valid(bronze_of(spark, data_dir, MOVIES), MOVIES).select(*columns)
    batches = spark.read.parquet(table_path(data_dir, "ingest_batches"))
    path = P.join(P.new_run_root(spark, "movies-history"), "revenue_per_movie")
    gold_history(with_batch(silver, batch_ranges(batches)), MOVIES.gold_spec("revenue_per_movie")).write.parquet(path)
    return spark.read.parquet(path)


def store_progress(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Add the ingest batches that the table under ``root`` lacks; returns the whole table.

    Only messages of these batches are read again. A run that fails adds nothing.
    """
    table = SplitTable(spark, P.join(root, "batches"), PROGRESS_SCHEMA, T.StructField("load", T.IntegerType()))
    batches = spark.read.parquet(table_path(data_dir, "ingest_batches"))
    new = batches.join(table.read().select("topic", "batch_id"), ["topic", "batch_id"], "left_anti")
    ranges = batch_ranges(batches).join(new.select("topic", "batch_id").distinct(), ["topic", "batch_id"])
    starts = ranges.groupBy("topic", "partition").agg(F.min("begin").alias("from"))
    judged = []
    for d in DOMAINS:
        landed = landing_of(spark, data_dir, d).join(F.broadcast(starts), ["topic", "partition"]).filter("offset >= from")
        judged.append(to_bronze(landed, d).select("topic", "partition", "offset", "kafka_timestamp", first_broken_rule(d).alias("reason")))
    load = str(len(table.parts()))
    found = batch_progress(with_batch(union_all(judged), ranges), new).withColumn("load", F.lit(int(load)))
    table.replace(found, load.__eq__)
    return table.read().drop("load")


def stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored size, rejects and longest wait of every ingest batch of the three topics."""
    return store_progress(spark, data_dir, P.new_run_root(spark, "progress"))


def load_sales(sales: DataFrame, root: str) -> dict[str, SplitTable]:
    """Merge ``sales`` into the warehouse under ``root``: its facts and its dimensions.

    Dimensions go first, so that every stored fact finds its names. The same load again
    changes nothing.
    """
    spark, loads = sales.sparkSession, dimensions(sales)
    tables = {}
    for name, rows, key, order in [*((n, r, "key", ["key"]) for n, r in loads.items()), ("sales", facts(sales), "sale", SALE_ORDER)]:
        tables[name] = keyed_table(spark, P.join(root, name), rows.schema, WAREHOUSE_BUCKETS)
        upsert_writer(tables[name], key, order, WAREHOUSE_BUCKETS)(rows, 0)
    return tables


def all_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid sale of the three domains under clean names, repeats included."""
    positions = "partition", "offset"
    silver = {d: keep_valid(bronze_of(spark, data_dir, d), d).select(*silver_columns(d), *positions) for d in DOMAINS}
    return union_all([sales_of(rows, d) for d, rows in silver.items()])


def sales_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of all domains stored as facts with names, places and dates, and joined again."""
    root = P.new_run_root(spark, "warehouse")
    staged = P.join(root, "staged")
    all_sales(spark, data_dir).write.parquet(staged)
    tables = load_sales(spark.read.parquet(staged), root)
    return star_join(*(tables[name].read() for name in ("sales", "names", "places")))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of all domains' sales by domain, place and month, with every subtotal."""
    return cube_of(latest_sales(all_sales(spark, data_dir)))


def movies_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five films for each cinema customer that customers with the same films booked.

    The customers' films and the similarities of all films are stored on the way.
    """
    root = P.new_run_root(spark, "recommendations")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(P.join(root, name))
        return spark.read.schema(rows.schema).parquet(P.join(root, name))

    bookings = silver_of(spark, data_dir, MOVIES).select(clean_name("user").alias("user"), clean_name("movie").alias("movie"))
    customers = stored(baskets(bookings), "customers")
    catalogue = stored(numbered(customers.select(F.explode("films").alias("movie"))), "films")
    choices, count = stored(choices_of(customers, catalogue), "choices"), catalogue.count()
    similarities = film_similarities(choices, count).join(catalogue, "film")
    similarities = stored(similarities.join(catalogue.toDF("other_movie", "other"), "other"), "similarities")
    best = recommend(choices, similarities, count).join(catalogue, "film")
    return customers.select("user", "basket").join(best, "basket").select("user", "rank", "movie", "score")


def layer_backfill(spark: SparkSession, data_dir: str, first: str = "2026-04-01", last: str = "2026-04-30") -> DataFrame:
    """Days from ``first`` to ``last`` reprocessed from stored bronze; rows and revenue per domain and broker day.

    Silver and gold are first built for all other days.
    """
    root, chosen, found = P.new_run_root(spark, "backfill"), between(first, last), []
    for d in DOMAINS:
        store_days(bronze_of(spark, data_dir, d), d, root, BRONZE)
        refill(spark, d, root, BRONZE, lambda day: not chosen(day))
        refill(spark, d, root, BRONZE, chosen)
        parsed, kept = (day_table(spark, d, root, layer).read() for layer in (BRONZE, SILVER))
        rows, replayed = F.count(F.lit(1)), F.col("broker_day").between(first, last)
        sales = kept.groupBy("broker_day").agg(rows.alias("silver_rows"), F.sum(d.revenue).alias("revenue"))
        days = parsed.groupBy("broker_day").agg(rows.alias("bronze_rows")).join(sales, "broker_day", "left").na.fill(0)
        found.append(days.select(F.lit(d.name).alias("domain"), "*", replayed.alias("replayed")))
    return union_all(found)


def layer_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the booking log into landing, then compact landing's files."""
    root = P.new_run_root(spark, "compaction")
    r = P.PipelineRoot(root, MOVIES.name)
    S.start_landing(stream_log(spark, _log_path(data_dir, MOVIES)), r, MOVIES, available_now=True).awaitTermination()
    home = P.join(root, "compacted", "landing", MOVIES.name)
    return read_layer(spark, compact_layer(spark, r.layer("landing"), home), LANDING_SCHEMA)


def live_late_event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly show revenue windows of event time with a one-hour watermark."""
    root = P.new_run_root(spark, "live-windows")
    S.run_layers(spark, LIVE, _log_path(data_dir, LIVE), root)
    return run_late_event_windows(spark, LIVE, root, "1 hour")


def movies_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day bookings per film from a trend over its daily bookings.

    History is counted by the UTC day each booking reached the log, over the
    log's whole span of broker days.
    """
    day = utc_date(F.col("timestamp"))
    first, last = log_of(spark, data_dir, MOVIES).agg(F.min(day), F.max(day)).first()
    daily = daily_counts(silver_of(spark, data_dir, MOVIES), "movie", "kafka_timestamp")
    return trend_forecast(daily, "movie", F.lit(first), F.lit(last))


# Reference SQL (DuckDB) for the stored-layer counts.
LAYER_ROW_COUNTS_SQL = duckdb_sql.layer_counts_sql()
MOVIES_GOLD_HISTORY_SQL = duckdb_sql.with_layers(
    (MOVIES,),
    "SELECT b.batch_id, s.movie, CAST(sum(total_amount) AS BIGINT) AS total_revenue, count(*) AS total_bookings, "
    "CAST((200 * sum(price) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_ticket_price, "
    "CAST(sum(seats) AS BIGINT) AS total_seats_sold FROM ("
    "SELECT *, (SELECT min(i.batch_id) FROM ingest_batches i WHERE i.topic = m.topic "
    'AND i."partition" = m."partition" AND i.end_offset > m."offset") AS in_batch FROM movies_silver m) s '
    "JOIN (SELECT DISTINCT batch_id FROM ingest_batches WHERE topic = 'movies') b ON s.in_batch <= b.batch_id "
    "GROUP BY b.batch_id, s.movie HAVING max(s.in_batch) = b.batch_id",
)
