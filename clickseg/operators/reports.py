"""Profiling and sales reports over raw events and stored feature tables.

Every report is a single declarative plan: global figures are one
aggregation with map-side partial aggregation, so a user holding a tenth of
all rows costs no more than any other, and per-column profiles are unpivoted
from one wide aggregation instead of one job per column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickseg.functions.numeric import money, percent, round_ratio_half_up
from clickseg.operators.events import dated_events, is_type, repeated_hashes, with_timestamp
from clickseg.operators.moments import correlation_values
from clickseg.operators.quantiles import exact_quantiles

# Cross-check SQL (DuckDB dialect) for the reports, over tables registered as
# views under their own names; the tests compare each report with it.
PARSED_TIME_SQL = (
    "CASE WHEN regexp_full_match(event_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2} UTC') "
    "THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') END")

EVENT_TYPE_FREQUENCIES_SQL = """
SELECT event_type, count(*) AS events
FROM shop_events WHERE event_type IS NOT NULL
GROUP BY event_type ORDER BY events DESC, event_type
"""

FUNNEL_RATES_SQL = """
SELECT views, carts, purchases,
       100.0::DOUBLE * carts / nullif(views, 0) AS view_to_cart,
       100.0::DOUBLE * purchases / nullif(carts, 0) AS cart_to_purchase,
       100.0::DOUBLE * purchases / nullif(views, 0) AS view_to_purchase
FROM (SELECT count_if(event_type = 'view') AS views,
             count_if(event_type = 'cart') AS carts,
             count_if(event_type = 'purchase') AS purchases
      FROM shop_events)
"""

BUYER_STATS_SQL = """
SELECT buyers, purchases, purchases::DOUBLE / nullif(buyers, 0) AS purchases_per_buyer
FROM (SELECT (count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS buyers,
             count(*) AS purchases
      FROM shop_events WHERE event_type = 'purchase')
"""

MAX_PURCHASES_SQL = """
SELECT (SELECT max(n) FROM (SELECT count(*) AS n FROM shop_events
         WHERE event_type = 'purchase' AND user_id IS NOT NULL GROUP BY user_id)) AS max_per_user,
       (SELECT max(n) FROM (SELECT count(*) AS n FROM shop_events
         WHERE event_type = 'purchase' AND user_session IS NOT NULL GROUP BY user_session)) AS max_per_session
"""

DISTINCT_CATEGORY_COUNT_SQL = """
SELECT count(DISTINCT category_id) AS distinct_categories FROM shop_events
"""

DAILY_FUNNEL_SQL = f"""
SELECT event_date, views, carts, purchases,
       100.0::DOUBLE * carts / nullif(views, 0) AS view_to_cart,
       100.0::DOUBLE * purchases / nullif(carts, 0) AS cart_to_purchase,
       100.0::DOUBLE * purchases / nullif(views, 0) AS view_to_purchase
FROM (SELECT CAST(ts AS DATE) AS event_date,
             count_if(event_type = 'view') AS views,
             count_if(event_type = 'cart') AS carts,
             count_if(event_type = 'purchase') AS purchases
      FROM (SELECT *, {PARSED_TIME_SQL} AS ts FROM shop_events) WHERE ts IS NOT NULL
      GROUP BY 1)
ORDER BY event_date
"""

DAILY_PURCHASES_SQL = f"""
SELECT CAST(ts AS DATE) AS event_date, count_if(event_type = 'purchase') AS purchases
FROM (SELECT *, {PARSED_TIME_SQL} AS ts FROM shop_events) WHERE ts IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

DAILY_REVENUE_SQL = f"""
SELECT CAST(ts AS DATE) AS event_date,
       CAST(coalesce(sum(CASE WHEN event_type = 'purchase' THEN CAST(price AS DECIMAL(18,2)) END), 0)
            AS DECIMAL(18,2)) AS revenue
FROM (SELECT *, {PARSED_TIME_SQL} AS ts FROM shop_events) WHERE ts IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

DUPLICATE_EVENT_REPORT_SQL = """
SELECT event_time, event_type, product_id, category_id, category_code, brand, price,
       user_id, user_session, count(*) AS copies
FROM shop_events
GROUP BY ALL HAVING count(*) >= 2
"""

COLUMN_INFO_SQL = """
SELECT column_name AS "column", position, data_type, non_null, rows
FROM (
  SELECT 'event_time' AS column_name, 1 AS position, 'string' AS data_type, count(event_time) AS non_null, count(*) AS rows FROM shop_events
  UNION ALL SELECT 'event_type', 2, 'string', count(event_type), count(*) FROM shop_events
  UNION ALL SELECT 'product_id', 3, 'bigint', count(product_id), count(*) FROM shop_events
  UNION ALL SELECT 'category_id', 4, 'bigint', count(category_id), count(*) FROM shop_events
  UNION ALL SELECT 'category_code', 5, 'string', count(category_code), count(*) FROM shop_events
  UNION ALL SELECT 'brand', 6, 'string', count(brand), count(*) FROM shop_events
  UNION ALL SELECT 'price', 7, 'double', count(price), count(*) FROM shop_events
  UNION ALL SELECT 'user_id', 8, 'bigint', count(user_id), count(*) FROM shop_events
  UNION ALL SELECT 'user_session', 9, 'string', count(user_session), count(*) FROM shop_events)
ORDER BY position
"""


def _profile_sql(table: str, column: str, is_double: bool) -> str:
    missing = f'("{column}" IS NULL' + (f' OR isnan("{column}"))' if is_double else ")")
    kept = f'CASE WHEN NOT {missing} THEN "{column}" END'
    return (f"SELECT '{column}' AS \"column\", count_if({missing}) AS nulls, "
            f"round(100.0 * count_if({missing}) / count(*), 2)::DOUBLE AS null_pct, "
            f"count(DISTINCT {kept}) AS distinct_values FROM {table}")


NULL_UNIQUE_PROFILE_EVENTS_SQL = "\nUNION ALL\n".join(
    _profile_sql("shop_events", c, c == "price")
    for c in ("event_time", "event_type", "product_id", "category_id", "category_code",
              "brand", "price", "user_id", "user_session"))


def _describe_sql(table: str, column: str, value: str, with_std: bool = True) -> str:
    std = f"stddev_samp({value})" if with_std else "NULL::DOUBLE"
    return (f"SELECT '{column}' AS \"column\", count({value}) AS count, avg({value})::DOUBLE AS mean, "
            f"{std} AS std, min({value})::DOUBLE AS min, "
            f"quantile_cont({value}, 0.25)::DOUBLE AS q25, quantile_cont({value}, 0.5)::DOUBLE AS q50, "
            f"quantile_cont({value}, 0.75)::DOUBLE AS q75, max({value})::DOUBLE AS max FROM {table}")


DESCRIBE_EVENTS_SQL = "\nUNION ALL\n".join(
    [_describe_sql("shop_events", c, f"{c}::DOUBLE")
     for c in ("product_id", "category_id", "price", "user_id")]
    + [_describe_sql(f"(SELECT epoch({PARSED_TIME_SQL}::TIMESTAMPTZ)::DOUBLE AS t FROM shop_events)",
                     "event_time", "t", with_std=False)])


# ---------------------------------------------------------------- reports

def distinct_count(df: DataFrame, col: str, out: str = "distinct_values") -> DataFrame:
    """Exact number of distinct non-NULL values of one column."""
    return df.agg(F.count_distinct(col).alias(out))


def distinct_category_count(events: DataFrame) -> DataFrame:
    """How many different non-NULL category ids the events mention."""
    return distinct_count(events, "category_id", "distinct_categories")


def event_frequencies(events: DataFrame) -> DataFrame:
    """Rows per non-NULL event type as stored, most frequent first."""
    return (events.where(F.col("event_type").isNotNull())
            .groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
            .orderBy(F.desc("events"), F.asc("event_type")))


def funnel_columns(views: str = "views", carts: str = "carts", purchases: str = "purchases"):
    return [F.col(views), F.col(carts), F.col(purchases),
            percent(F.col(carts), F.col(views)).alias("view_to_cart"),
            percent(F.col(purchases), F.col(carts)).alias("cart_to_purchase"),
            percent(F.col(purchases), F.col(views)).alias("view_to_purchase")]


def type_counts() -> list:
    """count_if aggregates for the three funnel event types."""
    return [F.count_if(is_type("view")).alias("views"),
            F.count_if(is_type("cart")).alias("carts"),
            F.count_if(is_type("purchase")).alias("purchases")]


def funnel_rates(events: DataFrame) -> DataFrame:
    """100·cart/view, purchase/cart and purchase/view over event counts."""
    return events.agg(*type_counts()).select(*funnel_columns())


def daily_funnel(events: DataFrame) -> DataFrame:
    """Funnel counts and rates per UTC date of the parsed event time."""
    return (dated_events(events).groupBy("event_date").agg(*type_counts())
            .select("event_date", *funnel_columns()))


def buyer_stats(events: DataFrame) -> DataFrame:
    """Distinct buyers (a NULL user is one more) and purchases per buyer."""
    purchases = events.where(is_type("purchase"))
    return (purchases.agg(
        (F.count_distinct("user_id")
         + F.max(F.when(F.col("user_id").isNull(), 1).otherwise(0))).cast("long").alias("buyers"),
        F.count(F.lit(1)).alias("purchases"))
        .withColumn("buyers", F.coalesce("buyers", F.lit(0)).cast("long"))
        .withColumn("purchases_per_buyer", F.try_divide(F.col("purchases").cast("double"),
                                                        F.col("buyers").cast("double"))))


def max_purchases(events: DataFrame) -> DataFrame:
    """Most purchase rows by one user and within one session."""
    purchases = events.where(is_type("purchase")).select("user_id", "user_session")
    per_user = (purchases.where(F.col("user_id").isNotNull()).groupBy("user_id").count()
                .agg(F.max("count")))
    per_session = (purchases.where(F.col("user_session").isNotNull()).groupBy("user_session")
                   .count().agg(F.max("count")))
    one = purchases.sparkSession.range(1)
    return one.select(per_user.scalar().alias("max_per_user"),
                      per_session.scalar().alias("max_per_session"))


def daily_purchases(events: DataFrame) -> DataFrame:
    """Purchase rows per UTC date; dates with events but no sale give 0."""
    return (dated_events(events).groupBy("event_date")
            .agg(F.count_if(is_type("purchase")).alias("purchases")))


def daily_revenue(events: DataFrame) -> DataFrame:
    """Exact sum of purchase prices at 2 decimals per UTC date."""
    return (dated_events(events).groupBy("event_date")
            .agg(F.coalesce(F.sum(F.when(is_type("purchase"), money(F.col("price")))),
                            F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias("revenue")))


def duplicate_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows occurring at least twice, with their number of copies.

    Grouping treats NULL as equal to NULL and compares text exactly. Only rows whose
    hash occurs more than once are grouped.
    """
    cols = list(columns or df.columns)
    candidates = df.select(*cols, F.xxhash64(*cols).alias("_hash")).join(repeated_hashes(df, cols), "_hash", "left_semi")
    return (candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def column_info(df: DataFrame) -> DataFrame:
    """Type name and non-NULL count per column, with the table's row count."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f.name)).alias(f"_n{i}") for i, f in enumerate(fields)])
    stack = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.lit(i + 1).alias("position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_n{i}").cast("long").alias("non_null"))
        for i, f in enumerate(fields)])).alias("c")
    return counts.select(stack, F.col("_rows").alias("rows")).select(
        "c.column", F.col("c.position").cast("int").alias("position"), "c.data_type",
        "c.non_null", "rows")


def _missing(df: DataFrame, name: str):
    col = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def null_unique_profile(df: DataFrame, approximate: bool = False,
                        rsd: float = 0.01) -> DataFrame:
    """NULL count, NULL share (half up, 2 decimals) and distinct values per column.

    NaN counts as NULL. With `approximate`, distinct values come from
    HyperLogLog++ sketches (relative deviation `rsd`), which need no shuffle
    of the values themselves.
    """
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, name in enumerate(names):
        missing = _missing(df, name)
        kept = F.when(~missing, F.col(name))
        distinct = (F.approx_count_distinct(kept, rsd) if approximate
                    else F.count_distinct(kept))
        aggs += [F.count_if(missing).alias(f"_z{i}"), distinct.alias(f"_d{i}")]
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column"), F.col(f"_z{i}").cast("long").alias("nulls"),
                 F.col(f"_d{i}").cast("long").alias("distinct_values"))
        for i, name in enumerate(names)])).alias("c")
    return (wide.select(stack, "_rows")
            .select("c.column", "c.nulls",
                    round_ratio_half_up(F.col("c.nulls") * 100, F.col("_rows"), 2).alias("null_pct"),
                    "c.distinct_values"))


def _numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                                       T.FloatType, T.DoubleType, T.DecimalType))]


def describe(df: DataFrame, cols: Sequence[str] | None = None,
             no_std: Sequence[str] = (), approximate: bool = False,
             accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column.

    Quartiles are interpolated at position p·(count−1). Exact quartiles come
    from distributed selection (`exact_quantiles`); with `approximate` they
    come from one `percentile_approx` sketch per column. Columns listed in
    `no_std` report a NULL deviation (times described in epoch seconds).
    """
    spark = df.sparkSession
    cols = list(cols) if cols is not None else _numeric_columns(df)
    probs = (0.25, 0.5, 0.75)
    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c)
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"),
                 F.stddev_samp(v).alias(f"s{i}"), F.min(v).alias(f"lo{i}"),
                 F.max(v).alias(f"hi{i}")]
        if approximate:
            aggs.append(F.percentile_approx(v, list(probs), accuracy).alias(f"q{i}"))
    stats = data.agg(*aggs).first()
    if approximate:
        quant = {c: dict(zip(probs, stats[f"q{i}"] or (None,) * 3)) for i, c in enumerate(cols)}
    else:
        quant = exact_quantiles(data, cols, probs)
    rows = []
    for i, c in enumerate(cols):
        n = stats[f"n{i}"]
        std = None if (c in no_std or n < 2) else stats[f"s{i}"]
        rows.append((c, n, stats[f"m{i}"], std, stats[f"lo{i}"], quant[c][0.25],
                     quant[c][0.5], quant[c][0.75], stats[f"hi{i}"]))
    schema = ("column string, count bigint, mean double, std double, min double, "
              "q25 double, q50 double, q75 double, max double")
    return spark.createDataFrame(rows, schema)


def describe_events(events: DataFrame, approximate: bool = False) -> DataFrame:
    """Describe the numeric event columns and the parsed time in epoch seconds."""
    prepared = with_timestamp(events).select(
        "product_id", "category_id", "price", "user_id",
        F.unix_micros("ts").cast("double").__truediv__(1e6).alias("event_time"))
    return describe(prepared, ["product_id", "category_id", "price", "user_id", "event_time"],
                    no_std=("event_time",), approximate=approximate)


def describe_table(df: DataFrame) -> DataFrame:
    """Describe every column of a table, named as in the table."""
    return describe(df, df.columns)


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns.

    Each pair uses the rows where both values are present; a pair with fewer
    than two such rows or a constant column gives NULL. The co-moments come
    from two aggregations (`pairwise_moments`); only p × p numbers per
    missing-value pattern reach the driver.
    """
    cols = list(cols)
    corr = correlation_values(df, cols)
    rows = [(a, b, None if math.isnan(corr[i, j]) else float(corr[i, j]))
            for i, a in enumerate(cols) for j, b in enumerate(cols)]
    return df.sparkSession.createDataFrame(rows, "feature_a string, feature_b string, corr double")


# Cross-check SQL (DuckDB) for whole-table profiles of user_features.
FEATURES_LONG_WITH_NULLS_SQL = """
SELECT * FROM (SELECT COLUMNS(*)::DOUBLE FROM user_features)
UNPIVOT INCLUDE NULLS (value FOR "column" IN (COLUMNS(*)))
"""

DESCRIBE_FEATURES_SQL = f"""
SELECT "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM ({FEATURES_LONG_WITH_NULLS_SQL}) GROUP BY "column"
"""

NULL_UNIQUE_PROFILE_FEATURES_SQL = f"""
SELECT "column", count_if(value IS NULL OR isnan(value)) AS nulls,
       round(100.0 * count_if(value IS NULL OR isnan(value)) / count(*), 2)::DOUBLE AS null_pct,
       count(DISTINCT CASE WHEN NOT (value IS NULL OR isnan(value)) THEN value END) AS distinct_values
FROM ({FEATURES_LONG_WITH_NULLS_SQL}) GROUP BY "column"
"""

EVENT_TIME_PARTS_SQL = f"""
SELECT *, hour(ts)::INTEGER AS hour, dayofweek(ts)::INTEGER AS day,
       CASE WHEN hour(ts) >= 6 AND hour(ts) < 12 THEN 'morning'
            WHEN hour(ts) >= 12 AND hour(ts) < 18 THEN 'afternoon'
            WHEN hour(ts) >= 18 THEN 'evening' ELSE 'night' END AS time_period
FROM (SELECT *, {PARSED_TIME_SQL} AS ts FROM shop_events)
"""
