"""Reports on what customers do: carts they leave behind, days on which they come back, how often they visit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickseg.functions.numeric import money
from clickseg.operators.events import is_type, valid_events


def abandoned_carts(events: DataFrame) -> DataFrame:
    """(user_id, product_id, last_cart, price) of products put in the cart and neither bought nor removed since.

    The price is that of the last cart event; of several in the same second, the highest. Sums per user and
    product are built before the shuffle, so a user with a million events is no hot key.
    """
    left = F.greatest(*[F.max(F.when(is_type(t), F.col("ts"))) for t in ("purchase", "remove_from_cart")])
    last = F.max(F.when(is_type("cart"), F.struct("ts", "price")))
    return (valid_events(events).groupBy("user_id", "product_id").agg(last.alias("cart"), left.alias("left"))
            .where(F.col("cart.ts").isNotNull() & (F.col("left").isNull() | (F.col("left") < F.col("cart.ts"))))
            .select("user_id", "product_id", F.col("cart.ts").alias("last_cart"), "cart.price"))


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Of the users first active on a day, how many and what percentage are active each number of days later."""
    days = valid_events(events).select("user_id", F.col("event_date").alias("day")).distinct()
    first = days.groupBy("user_id").agg(F.min("day").alias("cohort_date"), F.collect_set("day").alias("days"))
    active = (first.select("cohort_date", F.explode("days").alias("day"))
              .groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("days_later"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    cohorts = first.groupBy("cohort_date").agg(F.count(F.lit(1)).alias("cohort_users"))
    return active.join(cohorts, "cohort_date").select(
        "cohort_date", "days_later", "cohort_users", "active_users",
        (F.lit(100.0) * F.col("active_users") / F.col("cohort_users")).alias("retention"))


def cart_visit_groups(events: DataFrame) -> DataFrame:
    """Users grouped by their number of visits and of cart events, with what each group bought.

    Visits are counted by way of one row per user and session, so no task holds a user's set of sessions.
    """
    bought = is_type("purchase")
    sessions = valid_events(events).groupBy("user_id", "user_session").agg(
        F.count_if(is_type("cart")).alias("carts"), F.count_if(bought).alias("purchases"), F.sum(F.when(bought, money(F.col("price")))).alias("revenue"))
    users = sessions.groupBy("user_id").agg(F.count("user_session").alias("visits"), *[F.sum(c).alias(c) for c in ("carts", "purchases", "revenue")])
    return users.groupBy("visits", "carts").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("purchases") > 0).alias("buyers"), F.sum("purchases").alias("purchases"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"))


# Cross-check SQL (DuckDB), with a row-by-row search for what happened after the last cart event.
_VALID = """
SELECT * FROM (SELECT *, CASE WHEN regexp_full_match(event_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2} UTC')
                              THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') END AS ts FROM {table})
WHERE ts IS NOT NULL AND user_id IS NOT NULL"""

ABANDONED_CARTS_SQL = f"""
WITH e AS ({_VALID.replace('{table}', 'shop_events')}),
     c AS (SELECT user_id, product_id, max(ts) AS last_cart FROM e WHERE event_type = 'cart' GROUP BY ALL)
SELECT user_id, product_id, last_cart,
       (SELECT max(price) FROM e WHERE e.user_id = c.user_id AND e.product_id = c.product_id
          AND ts = last_cart AND event_type = 'cart') AS price
FROM c WHERE NOT EXISTS (
  SELECT 1 FROM e WHERE e.user_id = c.user_id AND e.product_id = c.product_id
    AND event_type IN ('purchase', 'remove_from_cart') AND ts >= last_cart)
"""

RETENTION_COHORTS_SQL = f"""
WITH e AS ({_VALID.replace('{table}', 'shop_events')} UNION BY NAME {_VALID.replace('{table}', 'event_feed')}),
     d AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM e),
     f AS (SELECT user_id, min(day) AS cohort_date FROM d GROUP BY user_id)
SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS days_later,
       (SELECT count(*) FROM f g WHERE g.cohort_date = f.cohort_date) AS cohort_users,
       count(*) AS active_users, 100.0::DOUBLE * count(*) / (SELECT count(*) FROM f g WHERE g.cohort_date = f.cohort_date) AS retention
FROM d JOIN f USING (user_id) GROUP BY cohort_date, days_later
"""

CART_VISIT_GROUPS_SQL = f"""
WITH e AS ({_VALID.replace('{table}', 'shop_events')}),
     u AS (SELECT user_id, count(DISTINCT user_session) AS visits, count(*) FILTER (event_type = 'cart') AS carts,
                  count(*) FILTER (event_type = 'purchase') AS purchases,
                  sum(CAST(price AS DECIMAL(18,2))) FILTER (event_type = 'purchase') AS revenue
           FROM e GROUP BY user_id)
SELECT visits, carts, count(*) AS users, count(*) FILTER (purchases > 0) AS buyers, CAST(sum(purchases) AS BIGINT) AS purchases,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) AS revenue
FROM u GROUP BY visits, carts
"""
