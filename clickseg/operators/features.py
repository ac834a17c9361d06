"""Per-user behavioural features, built in two aggregations per user.

The feature table has one row per user: activity counts, spend, conversion,
recency, time-of-day shares, a circular mean hour and the share of purchases
in each of the top purchased categories. Joining one aggregation per feature
family would scan and shuffle the events once per family; here all features come
from one grouping by user, but for the number of different categories, which a second
one counts. Both combine before their shuffle (which also folds a crawler's millions of
rows into one partial row per task, and one per category).
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickseg.functions.numeric import money, round_ratio_half_up
from clickseg.functions.timeparse import PERIODS, time_period, utc_date, utc_hour
from clickseg.operators.events import dated_events, is_type, valid_events, with_timestamp

_TWO_PI = 2 * math.pi


def purchase_category_counts(events: DataFrame) -> DataFrame:
    """Valid purchases per non-NULL category. Only the times of purchases, which are few, are parsed."""
    return (valid_events(events.where(is_type("purchase") & F.col("category_id").isNotNull()))
            .groupBy("category_id").agg(F.count(F.lit(1)).alias("purchases")))


def category_vocabulary(events: DataFrame, n: int = 20) -> DataFrame:
    """The n most purchased non-NULL categories, ranked, ties to the smaller id.

    The top-n runs as Spark's TakeOrderedAndProject: each task keeps its own
    n best rows, so only n rows per task reach the final merge.
    """
    top = (purchase_category_counts(events)
           .orderBy(F.desc("purchases"), F.asc("category_id")).limit(n))
    rank = F.row_number().over(Window.orderBy(F.desc("purchases"), F.asc("category_id")))
    return top.select(rank.cast("int").alias("rank"), "category_id", "purchases")


def vocabulary_ids(events: DataFrame, n: int = 20) -> list[int]:
    """The vocabulary as a Python list; at most n values reach the driver."""
    return [r["category_id"] for r in category_vocabulary(events, n).orderBy("rank").collect()]


def category_column(category_id: int | str) -> str:
    """Column name of a category share: `cat_` and the id, with -, space, . as _."""
    return "cat_" + re.sub(r"[-\s.]", "_", str(category_id))


def category_purchase_counts(events: DataFrame, top: Sequence[int] | None = None) -> DataFrame:
    """Purchases per buyer in each top category and in 'other', zeros included.

    One aggregation per buyer with a count per bucket, then an unpivot: the
    zero cells come from the unpivot, never from a cross join of buyers and
    buckets.
    """
    top = list(top) if top is not None else vocabulary_ids(events)
    purchases = valid_events(events).where(is_type("purchase"))
    cat = F.col("category_id")
    aggs = [F.count_if(cat == F.lit(c)).alias(f"b{i}") for i, c in enumerate(top)]
    aggs.append(F.count_if(cat.isNull() | ~cat.isin(top) if top else F.lit(True)).alias("other"))
    per_buyer = purchases.groupBy("user_id").agg(*aggs)
    buckets = [F.struct(F.lit(str(c)).alias("category"), F.col(f"b{i}").alias("purchases"))
               for i, c in enumerate(top)]
    buckets.append(F.struct(F.lit("other").alias("category"), F.col("other").alias("purchases")))
    return (per_buyer.select("user_id", F.explode(F.array(*buckets)).alias("b"))
            .select("user_id", "b.category", F.col("b.purchases").cast("long").alias("purchases")))


def _peak_hour(mean_sin: Column, mean_cos: Column, rounded: bool) -> Column:
    angle = F.atan2(mean_sin, mean_cos) * F.lit(24 / _TWO_PI)
    hour = F.when(angle < 0, angle + 24).otherwise(angle)
    if rounded:
        hour = F.round(hour, 2)
    hour = F.when(hour >= 24, hour - 24).otherwise(hour)
    length = F.sqrt(mean_sin * mean_sin + mean_cos * mean_cos)
    return F.when(length < 1e-9, F.lit(0.0)).otherwise(hour)


def _check_names(top: Sequence[int]) -> list[str]:
    names = [category_column(c) for c in top]
    if len(set(names)) != len(names) or "cat_others" in names:
        raise ValueError("category ids give colliding column names")
    return names


def prepare_events(valid: DataFrame) -> DataFrame:
    """Adds the UTC hour and part of day that the aggregates read."""
    ev = valid.withColumn("_hour", utc_hour(F.col("ts")))
    return ev.withColumn("_period", time_period(F.col("_hour")))


def _additive() -> dict[str, Column]:
    """Statistics of a group of events that are the sums of those of its parts."""
    purchase = is_type("purchase")
    theta = F.col("_hour").cast("double") * F.lit(_TWO_PI / 24)
    return {
        "total_views": F.count_if(is_type("view")),
        "total_cart": F.count_if(is_type("cart")),
        "total_purchase": F.count_if(purchase),
        "_events": F.count(F.lit(1)),
        "_spent": F.coalesce(F.sum(F.when(purchase, money(F.col("price")))), F.lit(0).cast("decimal(18,2)")),
        "_sin": F.sum(F.sin(theta)), "_cos": F.sum(F.cos(theta)),
    } | {f"_p_{p}": F.count_if(F.col("_period") == p) for p in PERIODS}


def _in_buckets(top: Sequence[int], variant: str) -> dict[str, Column]:
    """Whether a category belongs to each share column."""
    cat = F.col("category_id")
    other = cat.isNotNull() & (~cat.isin(list(top)) if top else F.lit(True))
    return {f"_c{i}": cat == F.lit(c) for i, c in enumerate(top)} | {
        "_c_other": other if variant == "job" else cat.isNull() | other}


def _in_one_row(top: Sequence[int], variant: str) -> list[Column]:
    """Every statistic of a user but the number of different categories, in a few numbers of fixed size."""
    return [*(c.alias(n) for n, c in _additive().items()), F.max("ts").alias("_last"),
            *(F.count_if(is_type("purchase") & c).alias(n) for n, c in _in_buckets(top, variant).items())]


def feature_aggregates(top: Sequence[int], variant: str = "job") -> list[Column]:
    """Per-user statistics of every feature, as aggregate columns for one grouping.

    Streaming aggregations keep them in state; a user's set of categories is
    bounded by the category universe. Batch jobs use `user_statistics`.
    """
    return [*_in_one_row(top, variant), F.size(F.collect_set("category_id")).alias("unique_categories")]


def user_statistics(ev: DataFrame, top: Sequence[int], variant: str = "job") -> DataFrame:
    """The same statistics for events that all name a user, with the categories counted on their own.

    Different categories are rows to count instead of sets to hold. There are nearly as many pairs
    of user and category as events, so a task holds only the bare pairs, and the statistics once
    per user: with the statistics in every pair, large tasks would spill most of their input.
    """
    pairs = ev.where(F.col("category_id").isNotNull()).select("user_id", "category_id").distinct()
    categories = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("unique_categories"))
    return (ev.groupBy("user_id").agg(*_in_one_row(top, variant)).join(categories, "user_id", "left")
            .withColumn("unique_categories", F.coalesce("unique_categories", F.lit(0))))


def finish_features(per_user: DataFrame, top: Sequence[int], latest: Column,
                    variant: str = "job") -> DataFrame:
    """The feature table from per-user statistics and the latest event time."""
    job = variant == "job"
    names = _check_names(top)
    per_user = per_user.withColumn("_latest", latest)

    def share(num: str, den: str, decimals: int) -> Column:
        if job:
            return F.coalesce(round_ratio_half_up(F.col(num), F.col(den), decimals), F.lit(0.0))
        return F.coalesce(F.try_divide(F.col(num).cast("double"), F.col(den).cast("double")),
                          F.lit(0.0))

    cents = (F.col("_spent") * 100).cast("long")
    spent = F.col("_spent").cast("double")
    if job:
        recency = F.datediff(utc_date(F.col("_latest")), utc_date(F.col("_last"))).cast("long")
        basket = F.coalesce(round_ratio_half_up(cents, F.col("total_purchase") * 100, 2), F.lit(0.0))
    else:
        recency = F.floor((F.unix_micros("_latest") - F.unix_micros("_last")) / 86_400_000_000).cast("long")
        basket = F.coalesce(F.try_divide(spent, F.col("total_purchase").cast("double")), F.lit(0.0))
    events = F.col("_events").cast("double")
    out = [F.col("user_id"), F.col("total_views"), F.col("total_cart"), F.col("total_purchase"),
           F.col("unique_categories").cast("long").alias("unique_categories"),
           spent.alias("total_spent"), basket.alias("avg_basket"),
           share("total_purchase", "total_views", 4).alias("conversion_rate"),
           recency.alias("recency_days")]
    out += [share(f"_p_{p}", "_events", 4).alias(p) for p in PERIODS]
    out.append(_peak_hour(F.col("_sin") / events, F.col("_cos") / events, job).alias("peak_hour"))
    out += [share(f"_c{i}", "total_purchase", 4).alias(n) for i, n in enumerate(names)]
    out.append(share("_c_other", "total_purchase", 4).alias("cat_others"))
    return per_user.select(*out)


def user_features(events: DataFrame, top: Sequence[int] | None = None, top_n: int = 20,
                  variant: str = "job") -> DataFrame:
    """The per-user feature table.

    variant "job": money at 2 decimals, ratios and shares at 4 (half up),
    recency in calendar days, purchases with a NULL category in no bucket.
    variant "study": unrounded values, recency in whole 24-hour spans, and a
    NULL category counted as other.
    Rows without a parsable time or a user are left out. Non-buyers get 0 in
    every money and share column.
    """
    if variant not in ("job", "study"):
        raise ValueError("variant must be 'job' or 'study'")
    top = list(top) if top is not None else vocabulary_ids(events, top_n)
    _check_names(top)
    ev = prepare_events(valid_events(events))
    per_user = user_statistics(ev, top, variant)
    return finish_features(per_user, top, latest_time(events), variant)


def latest_time(events: DataFrame) -> Column:
    """The latest event time of the whole input, events without a user included, as a scalar subquery."""
    return with_timestamp(events).agg(F.max("ts")).scalar()


def feature_history(events: DataFrame) -> DataFrame:
    """The behavioural features (all but the category shares) as they stood at the end of each day of the log.

    Each user's days are summed up first, and then added from day to day, so that an event is read once
    however long the log is. Recency counts to the day itself.
    """
    ev, sums = prepare_events(valid_events(events)), _additive()
    in_category = Window.partitionBy("user_id", "category_id").orderBy("event_date")
    parts = (ev.groupBy("user_id", "category_id", "event_date").agg(*(c.alias(n) for n, c in sums.items()), F.max("ts").alias("_last"))
             .withColumn("unique_categories", (F.col("category_id").isNotNull() & (F.row_number().over(in_category) == 1)).cast("long")))
    daily = parts.groupBy("user_id", "event_date").agg(*(F.sum(n).alias(n) for n in [*sums, "unique_categories"]), F.max("_last").alias("_last"))
    by_day = Window.partitionBy("user_id").orderBy("event_date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    days = dated_events(events).agg(F.sort_array(F.collect_set("event_date"))).scalar()  # one entry per day of the log
    return _day_rows(daily.select("user_id", "event_date", "_last", F.lead("event_date").over(by_day).alias("_next"),
                                  *[F.sum(n).over(so_far).alias(n) for n in [*sums, "unique_categories"]]), days)


def _day_rows(per_day: DataFrame, days: Column) -> DataFrame:
    """One finished feature row for each of `days` from a user's event date up to the next one."""
    lasting = F.filter("_days", lambda d: (d >= F.col("event_date")) & (F.col("_next").isNull() | (d < F.col("_next"))))
    rows = (per_day.withColumn("_days", days).withColumn("as_of", F.explode(lasting))
            .withColumns({"_spent": F.col("_spent").cast("decimal(28,2)"), "_c_other": F.lit(0), "user_id": F.struct("as_of", "user_id")}))
    midnight = F.timestamp_seconds(F.unix_date("as_of").cast("long") * 86_400)
    finished = finish_features(rows, [], midnight)
    return finished.select("user_id.*", *[c for c in finished.columns if c not in ("user_id", "cat_others")])


def by_rank(features: DataFrame, n: int = 20) -> DataFrame:
    """The feature table with its category columns named cat_1 to cat_<n> by rank, not by category id.

    A name then means the same in every run, whatever sold best; ranks that no category has are 0.
    """
    shares = [c for c in features.columns if STORED_CATEGORY.match(c)]
    first = [c for c in features.columns if c not in shares and c != "cat_others"]
    ranked = [(F.col(shares[i]) if i < len(shares) else F.lit(0.0)).alias(f"cat_{i + 1}") for i in range(n)]
    return features.select(*first, *ranked, "cat_others")


STORED_CATEGORY = re.compile(r"^cat_(\d+)$")


def stored_vocabulary(features: DataFrame) -> list[int]:
    """Category ids named by a feature table's cat_<id> columns, in column order."""
    return [int(m.group(1)) for c in features.columns if (m := STORED_CATEGORY.match(c))]


def vocabulary_drift(features: DataFrame, events: DataFrame, n: int = 20) -> DataFrame:
    """Stored versus current vocabulary: rank in each and kept/entered/left."""
    spark = events.sparkSession
    stored = spark.createDataFrame(
        [(c, i + 1) for i, c in enumerate(stored_vocabulary(features))],
        "category_id bigint, stored_rank int")
    new = category_vocabulary(events, n).select("category_id", F.col("rank").alias("new_rank"))
    both = stored.join(new, "category_id", "full_outer")
    status = (F.when(F.col("stored_rank").isNotNull() & F.col("new_rank").isNotNull(), "kept")
              .when(F.col("new_rank").isNotNull(), "entered").otherwise("left"))
    return both.select("category_id", "stored_rank", "new_rank", status.alias("status"))


# Cross-check SQL (DuckDB) for the vocabulary and the buyer × category matrix.
VALID_PURCHASES_SQL = """
SELECT * FROM shop_events
WHERE regexp_full_match(event_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2} UTC')
  AND try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') IS NOT NULL
  AND user_id IS NOT NULL AND event_type = 'purchase'
"""

CATEGORY_VOCABULARY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, category_id) AS INTEGER) AS rank,
       category_id, count(*) AS purchases
FROM ({VALID_PURCHASES_SQL}) WHERE category_id IS NOT NULL
GROUP BY category_id ORDER BY purchases DESC, category_id LIMIT 20
"""

CATEGORY_PURCHASE_COUNTS_SQL = f"""
WITH p AS ({VALID_PURCHASES_SQL}),
     v AS ({CATEGORY_VOCABULARY_SQL}),
     buckets AS (SELECT CAST(category_id AS VARCHAR) AS category, category_id FROM v
                 UNION ALL SELECT 'other', NULL),
     buyers AS (SELECT DISTINCT user_id FROM p)
SELECT b.user_id, k.category,
       (SELECT count(*) FROM p WHERE p.user_id = b.user_id AND
          (CASE WHEN k.category = 'other'
                THEN p.category_id IS NULL OR p.category_id NOT IN (SELECT category_id FROM v)
                ELSE p.category_id = k.category_id END)) AS purchases
FROM buyers b, buckets k
"""


# Each feature family on its own. They share the expressions of the fused
# table, so a caller that needs one family pays for one aggregation of it.

def _family(events: DataFrame, cols: Sequence[str], top: Sequence[int] = (),
            variant: str = "job") -> DataFrame:
    ev = prepare_events(valid_events(events))
    per_user = user_statistics(ev, top, variant)
    return finish_features(per_user, top, latest_time(events), variant).select(
        "user_id", *cols)


def user_activity(events: DataFrame) -> DataFrame:
    """Views, carts, purchases, all events, distinct categories and last event time."""
    ev = prepare_events(valid_events(events))
    return ev.groupBy("user_id").agg(
        F.count_if(is_type("view")).alias("total_views"),
        F.count_if(is_type("cart")).alias("total_cart"),
        F.count_if(is_type("purchase")).alias("total_purchase"),
        F.count(F.lit(1)).alias("total_events"),
        F.size(F.collect_set("category_id")).cast("long").alias("unique_categories"),
        F.max("ts").alias("last_activity"))


def user_spend(events: DataFrame) -> DataFrame:
    """Sum of purchase prices per user at 2 decimals; 0 for non-buyers."""
    return _family(events, ["total_spent"])


def user_kpis(events: DataFrame, variant: str = "job") -> DataFrame:
    """Average basket (spend per purchase) and conversion (purchases per view)."""
    return _family(events, ["avg_basket", "conversion_rate"], variant=variant)


def time_period_shares(events: DataFrame, variant: str = "job") -> DataFrame:
    """Share of each part of the day in the user's events."""
    return _family(events, list(PERIODS), variant=variant)


def peak_hour(events: DataFrame, variant: str = "job") -> DataFrame:
    """Circular mean hour of the user's events."""
    return _family(events, ["peak_hour"], variant=variant)


def recency_days(events: DataFrame, mode: str = "calendar") -> DataFrame:
    """Days from the user's last event to the latest event of the input.

    mode "calendar" counts midnights crossed; "elapsed" whole 24-hour spans.
    """
    return _family(events, ["recency_days"], variant="job" if mode == "calendar" else "study")


def category_shares(events: DataFrame, top: Sequence[int] | None = None,
                    null_as_other: bool = False) -> DataFrame:
    """Share of a buyer's purchases in each top category and in the rest."""
    top = list(top) if top is not None else vocabulary_ids(events)
    names = [category_column(c) for c in top] + ["cat_others"]
    buyers = _family(events, ["total_purchase", *names], top, "study" if null_as_other else "job")
    return buyers.where(F.col("total_purchase") > 0).select("user_id", *names)


def attach_category_shares(features: DataFrame, shares: DataFrame) -> DataFrame:
    """Adds the category columns to a feature table; non-buyers get zeros."""
    cols = [c for c in shares.columns if c != "user_id"]
    return features.join(shares, "user_id", "left").na.fill(0.0, cols)
