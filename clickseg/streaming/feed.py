"""Streaming jobs over the daily feed loads.

The feed arrives as files in a landing folder, one or more per daily load;
the file source reads them in arrival order, `max_files` per micro-batch.
Every job keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off:

* aggregate jobs drop repeated deliveries with streaming deduplication on
  the nine event columns (RocksDB state) and publish their complete result
  in each micro-batch as a new version of the sink, so replaying a batch
  after a crash publishes the same rows again;
* the ingest job publishes each micro-batch into its own batch folder, and
  readers take each folder's newest finished version, so a replayed batch
  supersedes its own earlier output instead of doubling it; repeated
  deliveries are removed by an anti-join against the earlier batches,
  restricted to the event dates the batch mentions.

Nothing is ever deleted (see `clickseg.sources.versions`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickseg.functions.numeric import money
from clickseg.functions.timeparse import parse_event_time, utc_date
from clickseg.operators.events import is_type
from clickseg.operators.features import feature_aggregates, finish_features, prepare_events
from clickseg.operators.reports import funnel_columns, type_counts
from clickseg.plans.ingest import CLEAN_COLUMNS, validate
from clickseg.plans.scoring import ScoringModel, score_users
from clickseg.sources.versions import latest_of_each, publish, read_latest, read_versions
from clickseg.sources.tables import EVENT_COLUMNS, FEED_SCHEMA


def feed_stream(spark: SparkSession, landing: str, max_files: int = 1) -> DataFrame:
    """The landing folder as a stream under the feed's declared schema."""
    return (spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", max_files)
            .parquet(landing))


def distinct_events(stream: DataFrame) -> DataFrame:
    """Each event once, however often or late it is delivered."""
    return stream.dropDuplicates(list(EVENT_COLUMNS))


def _complete_sink(result: DataFrame, sink: str, checkpoint: str) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        publish(batch, sink)

    query = (result.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def run_complete(spark: SparkSession, result: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Runs an aggregate stream over everything available; returns its result."""
    _complete_sink(result, sink, checkpoint)
    return read_latest(spark, sink)


def event_type_counts(stream: DataFrame) -> DataFrame:
    """Delivered rows per non-NULL event type, repeats included."""
    return (stream.where(F.col("event_type").isNotNull()).groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("events")))


def daily_sales(stream: DataFrame) -> DataFrame:
    """Purchases and exact revenue per event date over distinct dated events."""
    dated = (distinct_events(stream).withColumn("ts", parse_event_time(F.col("event_time")))
             .where(F.col("ts").isNotNull()).withColumn("event_date", utc_date(F.col("ts"))))
    purchase = is_type("purchase")
    return dated.groupBy("event_date").agg(
        F.count_if(purchase).alias("purchases"),
        F.coalesce(F.sum(F.when(purchase, money(F.col("price")))),
                   F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias("revenue"))


def user_activity(stream: DataFrame) -> DataFrame:
    """Per-user counts and last event time over distinct valid events."""
    valid = (distinct_events(stream).withColumn("ts", parse_event_time(F.col("event_time")))
             .where(F.col("ts").isNotNull() & F.col("user_id").isNotNull()))
    return valid.groupBy("user_id").agg(
        F.count_if(is_type("view")).alias("views"), F.count_if(is_type("cart")).alias("carts"),
        F.count_if(is_type("purchase")).alias("purchases"), F.count(F.lit(1)).alias("events"),
        F.max("ts").alias("last_event_time"))


def funnel_counts(stream: DataFrame) -> DataFrame:
    """Global view, cart and purchase counts over distinct events."""
    return distinct_events(stream).agg(*type_counts())


def funnel_rates(counts: DataFrame) -> DataFrame:
    """Conversion rates from the funnel counts."""
    return counts.select(*funnel_columns())


def watermarked_daily_sales(stream: DataFrame, delay: str = "2 days") -> DataFrame:
    """Daily purchases and revenue with an event-time watermark.

    State is bounded: repeats are dropped within the watermark, each day's
    totals are emitted once the watermark passes the day's end, and events
    arriving later than `delay` behind the newest event are dropped.
    """
    dated = (stream.withColumn("ts", parse_event_time(F.col("event_time")))
             .where(F.col("ts").isNotNull()).withWatermark("ts", delay)
             .dropDuplicatesWithinWatermark(list(EVENT_COLUMNS)))
    purchase = is_type("purchase")
    days = dated.groupBy(F.window("ts", "1 day").alias("w")).agg(
        F.count_if(purchase).alias("purchases"),
        F.coalesce(F.sum(F.when(purchase, money(F.col("price")))),
                   F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias("revenue"))
    return days.select(utc_date(F.col("w.start")).alias("event_date"), "purchases", "revenue")


def _batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/b{batch_id:012d}"


def _batch_partitioned_sink(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        publish(batch, _batch_folder(path, batch_id))
    return write


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Every micro-batch's newest finished output below `path`."""
    out = read_versions(spark, latest_of_each(spark, path))
    if out is None:
        return spark.createDataFrame([], schema) if schema else spark.createDataFrame([], "x int")
    return out


def run_append(spark: SparkSession, result: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Runs an append-mode stream into batch partitions; returns the sink."""
    query = (result.writeStream.outputMode("append").foreachBatch(_batch_partitioned_sink(sink))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_batches(spark, sink)


def ingest_stream(spark: SparkSession, stream: DataFrame, clean_sink: str, quarantine_sink: str,
                  checkpoint: str) -> DataFrame:
    """Validated, first-arrival-only events in a restartable clean sink."""
    keys = [c for c in CLEAN_COLUMNS if c != "event_date"]

    def write(batch: DataFrame, batch_id: int) -> None:
        _, quarantine = validate(batch)
        publish(quarantine, _batch_folder(quarantine_sink, batch_id))
        loaded = batch.withColumn("ts", parse_event_time(F.col("event_time")))
        valid = (loaded.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
                 .withColumn("event_time", F.col("ts")).withColumn("event_date", utc_date(F.col("ts"))))
        firsts = valid.groupBy(*CLEAN_COLUMNS).agg(F.min("loaded_at").alias("loaded_at"))
        earlier = read_versions(spark, latest_of_each(spark, clean_sink, exclude=[f"b{batch_id:012d}"]))
        if earlier is not None:
            days = [r["event_date"] for r in valid.select("event_date").distinct().collect()]
            stored = earlier.where(F.col("event_date").isin(days)).select(*CLEAN_COLUMNS)
            cond = None
            for c in ["event_date", *keys]:
                term = firsts[c] == stored[c] if c == "event_date" else firsts[c].eqNullSafe(stored[c])
                cond = term if cond is None else cond & term
            firsts = firsts.join(stored, cond, "left_anti")
        publish(firsts, _batch_folder(clean_sink, batch_id), ("event_date",))

    query = (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    clean_schema = ("event_time timestamp, event_type string, product_id bigint, category_id bigint, "
                    "category_code string, brand string, price double, user_id bigint, "
                    "user_session string, event_date date, loaded_at timestamp")
    return read_batches(spark, clean_sink, clean_schema).select(*CLEAN_COLUMNS, "loaded_at")


# Cross-check SQL (DuckDB): final results of the feed streams over the whole feed.
_DISTINCT_FEED = """
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
       user_session, min(loaded_at) AS loaded_at FROM event_feed GROUP BY ALL
"""
_PARSED = ("CASE WHEN regexp_full_match(event_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2} UTC') "
           "THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') END")

STREAM_EVENT_FREQUENCIES_SQL = """
SELECT event_type, count(*) AS events FROM event_feed WHERE event_type IS NOT NULL GROUP BY event_type
"""

STREAM_DAILY_SALES_SQL = f"""
SELECT CAST(ts AS DATE) AS event_date, count_if(event_type = 'purchase') AS purchases,
       CAST(coalesce(sum(CASE WHEN event_type = 'purchase' THEN CAST(price AS DECIMAL(18,2)) END), 0)
            AS DECIMAL(18,2)) AS revenue
FROM (SELECT *, {_PARSED} AS ts FROM ({_DISTINCT_FEED})) WHERE ts IS NOT NULL GROUP BY 1
"""

STREAM_USER_ACTIVITY_SQL = f"""
SELECT user_id, count_if(event_type = 'view') AS views, count_if(event_type = 'cart') AS carts,
       count_if(event_type = 'purchase') AS purchases, count(*) AS events, max(ts) AS last_event_time
FROM (SELECT *, {_PARSED} AS ts FROM ({_DISTINCT_FEED}))
WHERE ts IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id
"""

STREAM_FUNNEL_RATES_SQL = f"""
SELECT views, carts, purchases,
       100.0::DOUBLE * carts / nullif(views, 0) AS view_to_cart,
       100.0::DOUBLE * purchases / nullif(carts, 0) AS cart_to_purchase,
       100.0::DOUBLE * purchases / nullif(views, 0) AS view_to_purchase
FROM (SELECT count_if(event_type = 'view') AS views, count_if(event_type = 'cart') AS carts,
             count_if(event_type = 'purchase') AS purchases FROM ({_DISTINCT_FEED}))
"""

STREAM_EVENTS_INGEST_SQL = f"""
SELECT ts AS event_time, event_type, product_id, category_id, category_code, brand, price,
       user_id, user_session, CAST(ts AS DATE) AS event_date, loaded_at
FROM (SELECT *, {_PARSED} AS ts FROM ({_DISTINCT_FEED}))
WHERE ts IS NOT NULL AND user_id IS NOT NULL
"""


def segment_assignment(spark: SparkSession, stream: DataFrame, model: ScoringModel, centres: DataFrame,
                       sink: str, checkpoint: str) -> DataFrame:
    """Keeps every feed user's segment current with frozen model parameters.

    The stream keeps per-user feature statistics in state (deduplicated
    deliveries, valid events only). Each micro-batch turns them into the
    feature table over the stored vocabulary, robust-scales and projects it
    with the saved scaler and axes, and labels users with the nearest saved
    centre; the sink is rewritten with (user_id, cluster) for every user. The
    statistics are kept while a micro-batch is written, so that the state is
    read once for both passes over them.
    """
    top = [int(c[4:]) for c in model.features if c.startswith("cat_") and c[4:].isdigit()]
    valid = (distinct_events(stream).withColumn("ts", parse_event_time(F.col("event_time")))
             .where(F.col("ts").isNotNull() & F.col("user_id").isNotNull()))
    per_user = prepare_events(valid).groupBy("user_id").agg(*feature_aggregates(top))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        latest = batch.agg(F.max("_last")).first()[0]
        features = finish_features(batch, top, F.lit(latest).cast("timestamp"))
        scored = score_users(features, model, centres)
        publish(scored.select("user_id", "cluster"), sink)
        batch.unpersist()

    query = (per_user.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_latest(spark, sink)
