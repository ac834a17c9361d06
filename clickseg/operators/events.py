"""Row-level operators on raw events: parsing, validation, flags, sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickseg.functions.timeparse import (
    parse_event_time, time_period, utc_date, utc_hour, weekday_monday0, weekday_sunday0)
from clickseg.session import ensure_checkpoint_dir
from clickseg.sources.tables import EVENT_COLUMNS

EVENT_TYPES = ("view", "cart", "purchase")


def with_timestamp(events: DataFrame, out: str = "ts") -> DataFrame:
    """Adds the parsed event time; NULL where the text is missing or junk."""
    return events.withColumn(out, parse_event_time(F.col("event_time")))


def time_parts(events: DataFrame, ts: str = "ts", week_start: str = "sunday") -> DataFrame:
    """Adds hour (0-23), day (weekday) and time_period from a parsed time."""
    weekday = weekday_sunday0 if week_start == "sunday" else weekday_monday0
    hour = utc_hour(F.col(ts))
    return (events.withColumn("hour", hour)
            .withColumn("day", weekday(F.col(ts)))
            .withColumn("time_period", time_period(F.col("hour"))))


def event_time_parts(events: DataFrame) -> DataFrame:
    """Every raw row with ts, hour, day (Sunday = 0) and part of day."""
    return time_parts(with_timestamp(events))


def dated_events(events: DataFrame) -> DataFrame:
    """Rows whose event time parses, with `ts` and `event_date` (UTC) added."""
    return (with_timestamp(events).where(F.col("ts").isNotNull())
            .withColumn("event_date", utc_date(F.col("ts"))))


def valid_events(events: DataFrame) -> DataFrame:
    """Dated rows that also name a user: the input of every per-user job."""
    return dated_events(events).where(F.col("user_id").isNotNull())


def is_type(event_type: str) -> Column:
    """Exact, case- and space-sensitive test of the event type."""
    return F.col("event_type") == F.lit(event_type)


def one_hot(df: DataFrame, col: str, required: Sequence[str] = ()) -> DataFrame:
    """Replaces `col` by one 0/1 column per value found, and per required one.

    Meant for columns with few values, since each becomes a column. Names are
    `<col>_<value>`; values that differ only in case get their number appended, as
    column names ignore case. A NULL gives 0 everywhere.
    """
    found = {r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect()}
    flags, taken = [], {c.lower() for c in df.columns if c != col}
    for i, value in enumerate([*required, *sorted(found - set(required))]):
        name = f"{col}_{value}"
        if name.lower() in taken:
            name = f"{name}_{i}"
        taken.add(name.lower())
        flags.append(F.when(F.col(col) == F.lit(value), 1).otherwise(0).alias(name))
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c != col], *flags)


# So many hashes at most are sent to every task.
FEW_HASHES = 1_000_000


def repeated_hashes(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(_hash): every xxhash64 of `columns` that more than one row has.

    All copies of a repeated row are among the rows with these hashes, so only those need to be
    grouped by their full content. Counting hashes takes a task a small part of the memory that
    grouping whole rows would, most of which occur once.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    hashes = (rows.groupBy(F.xxhash64(*columns).alias("_hash")).agg(F.count(F.lit(1)).alias("_rows"))
              .where(F.col("_rows") > 1).select("_hash").checkpoint(eager=True))
    return F.broadcast(hashes) if hashes.count() <= FEW_HASHES else hashes


COPY_BLOCK = 4096


def sample_events(events: DataFrame, fraction: float = 0.001, seed: int = 42,
                  columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Seeded Bernoulli sample of rows, independent of partitioning and layout.

    Copy j of a row is kept when a hash of the seed, the row's content and j
    falls below `fraction`. Rows that occur once are only copy 0 and are drawn
    as they are read. Identical rows are first combined into one row with a
    copy count (a map-side combined aggregation, so even a hot repeated row
    costs one shuffle record per task); copy numbers are drawn in blocks of
    fixed length, however many there are. The result depends only on the content.
    """
    cols = [F.col(c) for c in columns]
    repeated = repeated_hashes(events, columns)
    rows = events.select(*columns, F.xxhash64(*columns).alias("_hash"))
    grouped = rows.join(repeated, "_hash", "left_semi").groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))

    def drawn(j: Column) -> Column:
        h = F.xxhash64(F.lit(seed), *cols, F.lit("copy"), j)
        return (F.pmod(h, F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52) < float(fraction)

    single = rows.where(drawn(F.lit(0).cast("long"))).join(repeated, "_hash", "left_anti").select(*columns)
    last = F.least(F.col("_first") + COPY_BLOCK, F.col("_copies")) - 1
    copies = (grouped.withColumn("_first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1, F.lit(COPY_BLOCK).cast("long"))))
              .withColumn("_copy", F.explode(F.filter(F.sequence(F.col("_first"), last), drawn)))
              .select(*columns))
    return single.unionByName(copies)
