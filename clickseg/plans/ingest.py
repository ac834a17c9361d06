"""Batch ingest of raw events and incremental, idempotent feed loads.

events_ingest validates raw events under a declared schema, quarantines
rejected rows with a reason, and publishes a clean table partitioned by
event date. Every write is a new version (see `clickseg.sources.versions`):
a rerun publishes the same rows again and replaces the previous version for
readers, so a stopped run is repaired by running again and nothing is
deleted.

The event store is a base version (the events it started from) plus, per
feed load, the version holding that load's new events, each partitioned by
the event time's date text. A load is applied by publishing its new events
and then appending (load, version, latest load time) to a log, so:

* a load re-applied after a crash writes a fresh version and only the
  logged one counts, so nothing is doubled; on restart only rows that landed
  after the logged time are taken;
* the anti-join that drops events already stored reads only the day
  partitions the loads mention, not the whole history, and reads them once
  for all loads that are due.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickseg.functions.timeparse import parse_event_time, utc_date
from clickseg.session import ensure_checkpoint_dir, path_exists
from clickseg.sources.versions import latest, publish, read_versions
from clickseg.sources.tables import EVENT_COLUMNS, FEED_SCHEMA, RAW_EVENTS_SCHEMA, read_events_csv

CLEAN_COLUMNS = ("event_time", "event_type", "product_id", "category_id", "category_code",
                 "brand", "price", "user_id", "user_session", "event_date")


def validate(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine). Clean rows have a parsable time and a user."""
    ts = parse_event_time(F.col("event_time"))
    tagged = raw.withColumn("_ts", ts).withColumn(
        "reason", F.when(F.col("_ts").isNull(), F.lit("bad_time"))
        .when(F.col("user_id").isNull(), F.lit("null_user")))
    clean = (tagged.where(F.col("reason").isNull())
             .withColumn("event_time", F.col("_ts"))
             .withColumn("event_date", utc_date(F.col("_ts")))
             .select(*CLEAN_COLUMNS))
    quarantine = tagged.where(F.col("reason").isNotNull()).select(*raw.columns, "reason")
    return clean, quarantine


def events_ingest(raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Validates and publishes both outputs as new versions; returns the clean table.

    The clean table is partitioned by event_date; the rows of a date are brought together first,
    in parts of bounded size, which each task sorts and writes. A rerun publishes a newer
    version with the same rows, which replaces the previous one for readers.
    """
    spark = raw.sparkSession
    clean, quarantine = validate(raw)
    version = publish(clean.hint("rebalance", F.col("event_date")), clean_path, ("event_date",))
    publish(quarantine, quarantine_path)
    return spark.read.parquet(version).select(*CLEAN_COLUMNS)


def read_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw events under the declared schema, from Parquet or CSV with a header."""
    return read_events_csv(spark, path) if fmt == "csv" else spark.read.schema(RAW_EVENTS_SCHEMA).parquet(path)


def events_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed events from CSV files; a time that is missing or not valid becomes NULL and its row stays."""
    return read_events(spark, path, "csv").withColumn("event_time", parse_event_time(F.col("event_time")))


def _and(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def day_key(text: Column) -> Column:
    """'d' and the date part of the event time text, so it stays text when read back."""
    return F.concat(F.lit("d"), F.coalesce(F.substring(text, 1, 10), F.lit("")))


def source_tag(table: DataFrame) -> str:
    """A short tag of an input's files, with their sizes and times, to keep stores of inputs apart."""
    spark, files = table.sparkSession, []
    for name in sorted(table.inputFiles()):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
        files.append((name, status.getLen(), status.getModificationTime()))
    return hashlib.sha1(repr(files).encode()).hexdigest()[:12]


def init_event_store(events: DataFrame, store_path: str) -> None:
    """Creates the store's base from existing events (loaded_at NULL)."""
    rows = (events.select(*EVENT_COLUMNS)
            .withColumn("loaded_at", F.lit(None).cast("timestamp"))
            .withColumn("day", day_key(F.col("event_time"))))
    publish(rows.hint("rebalance", F.col("day")), f"{store_path}/base", ("day",))


def store_exists(spark: SparkSession, store_path: str) -> bool:
    return latest(spark, f"{store_path}/base") is not None


LOG_SCHEMA = "load string, version string, rows long"


def _log(spark: SparkSession, store_path: str) -> list:
    if not path_exists(spark, f"{store_path}/applied"):
        return []
    return spark.read.schema(LOG_SCHEMA).parquet(f"{store_path}/applied").collect()


def applied_loads(spark: SparkSession, store_path: str) -> dict[str, int]:
    """{load: how many of its rows had landed when it was last applied} of every load recorded."""
    done: dict[str, int] = {}
    for r in _log(spark, store_path):
        done[r["load"]] = max(r["rows"] or 0, done.get(r["load"], 0))
    return done


def load_key(loaded_at: Column) -> Column:
    """The load a feed row belongs to: the UTC date of its load time, as text."""
    return utc_date(loaded_at).cast("string")


def feed_loads(feed: DataFrame) -> list[str]:
    """The loads of a feed, one per load date, in loaded_at order."""
    return list(landed_rows(feed))


def landed_rows(feed: DataFrame) -> dict[str, int]:
    """{load: number of its rows} in loaded_at order."""
    rows = (feed.groupBy(load_key(F.col("loaded_at")).alias("load"))
            .agg(F.min("loaded_at").alias("first"), F.count(F.lit(1)).alias("rows")).orderBy("first").collect())
    return {r["load"]: r["rows"] for r in rows}


def _stored(spark: SparkSession, store_path: str) -> list[str]:
    return [latest(spark, f"{store_path}/base"), *(r["version"] for r in _log(spark, store_path))]


# So many hashes at most are sent to every task.
FEW_HASHES = 1_000_000


def not_stored(events: DataFrame, stored: DataFrame) -> DataFrame:
    """The events that equal no stored one in all columns, NULL equal to NULL.

    Of the stored events, which are many, only hashes are shuffled. The events behind equal
    hashes are then compared in full; they are few unless most of a feed is stored already.
    """
    digest = F.xxhash64(*EVENT_COLUMNS)
    events, stored = events.withColumn("_hash", digest), stored.select(*EVENT_COLUMNS, digest.alias("_hash"))
    equal = stored.select("_hash").join(events.select("_hash"), "_hash", "left_semi").distinct().checkpoint(eager=True)
    if equal.count() <= FEW_HASHES:
        equal = F.broadcast(equal)
    stored = stored.join(equal, "_hash", "left_semi")
    return events.join(stored, _and([events[c].eqNullSafe(stored[c]) for c in ("_hash", *EVENT_COLUMNS)]), "left_anti").drop("_hash")


def new_events(spark: SparkSession, store_path: str, feed: DataFrame, loads: Sequence[str]) -> DataFrame:
    """(event columns, loaded_at, day, load): each event of these loads that the store does not hold yet, with its first load.

    Only the store partitions of the days the rows mention are read: their day keys
    (bounded by the loads' event dates) become a partition filter. All loads are compared
    with the store at once, so that it is not read again for each.
    """
    rows = feed.where(load_key(F.col("loaded_at")).isin(list(loads)))
    distinct = rows.groupBy(*EVENT_COLUMNS).agg(F.min("loaded_at").alias("loaded_at"))
    distinct = distinct.withColumn("day", day_key(F.col("event_time"))).checkpoint(eager=True)
    days = [r["day"] for r in distinct.select("day").distinct().collect()]
    stored = read_versions(spark, _stored(spark, store_path))
    new = distinct if stored is None else not_stored(distinct, stored.where(F.col("day").isin(days)))
    return new.withColumn("load", load_key(F.col("loaded_at"))).checkpoint(eager=True)


def apply_load(spark: SparkSession, store_path: str, new: DataFrame, load: str, landed: int) -> None:
    """Appends the new events of one load, of which `landed` rows are there.

    They are published as a new version of the load's own folder, which is then
    recorded in an append-only log together with `landed`; a version written before
    a crash but never recorded is ignored. A load that grows afterwards is applied
    again, whatever load times its new rows carry, and what is stored is skipped.
    """
    rows = new.where(F.col("load") == F.lit(load)).select(*EVENT_COLUMNS, "loaded_at", "day")
    version = publish(rows.hint("rebalance", F.col("day")), f"{store_path}/loads/{load}", ("day",))
    (spark.createDataFrame([(load, version, landed)], LOG_SCHEMA)
     .write.mode("append").parquet(f"{store_path}/applied"))


def feed_append(spark: SparkSession, store_path: str, feed: DataFrame,
                stop_after: int | None = None) -> DataFrame:
    """Applies every load that is new or has more rows than when it was last applied; returns the store.

    `stop_after` applies at most that many loads, to resume later.
    """
    ensure_checkpoint_dir(spark)
    done = applied_loads(spark, store_path)
    due = [(load, rows) for load, rows in landed_rows(feed).items() if rows > done.get(load, 0)][:stop_after]
    if due:
        new = new_events(spark, store_path, feed, [load for load, _ in due])
        for load, rows in due:
            apply_load(spark, store_path, new, load, rows)
    return read_store(spark, store_path)


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    stored = read_versions(spark, _stored(spark, store_path))
    if stored is None:
        return spark.createDataFrame([], FEED_SCHEMA)
    return stored.select(*EVENT_COLUMNS, "loaded_at")


# Cross-check SQL (DuckDB): the store after all loads, and the clean ingest output.
FEED_APPEND_SQL = """
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
       user_session, NULL::TIMESTAMPTZ AS loaded_at FROM shop_events
UNION ALL
SELECT f.* FROM (
  SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
         user_session, min(loaded_at) AS loaded_at
  FROM event_feed GROUP BY ALL) f
WHERE NOT EXISTS (
  SELECT 1 FROM shop_events s
  WHERE s.event_time IS NOT DISTINCT FROM f.event_time AND s.event_type IS NOT DISTINCT FROM f.event_type
    AND s.product_id IS NOT DISTINCT FROM f.product_id AND s.category_id IS NOT DISTINCT FROM f.category_id
    AND s.category_code IS NOT DISTINCT FROM f.category_code AND s.brand IS NOT DISTINCT FROM f.brand
    AND s.price IS NOT DISTINCT FROM f.price AND s.user_id IS NOT DISTINCT FROM f.user_id
    AND s.user_session IS NOT DISTINCT FROM f.user_session)
"""

EVENTS_INGEST_SQL = """
SELECT ts AS event_time, event_type, product_id, category_id, category_code, brand, price,
       user_id, user_session, CAST(ts AS DATE) AS event_date
FROM (SELECT *, CASE WHEN regexp_full_match(event_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2} UTC')
                     THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') END AS ts
      FROM shop_events)
WHERE ts IS NOT NULL AND user_id IS NOT NULL
"""
