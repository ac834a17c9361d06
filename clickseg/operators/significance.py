"""Whether groups really differ: features between segments, event types between products and hours, features over time.

Spark reduces the rows to one row of sums per feature or factor; only the last step, the chance
that such figures arise without any difference, is taken from these few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickseg.functions.timeparse import utc_hour, weekday_monday0
from clickseg.operators.events import EVENT_TYPES, with_timestamp
from clickseg.session import ensure_checkpoint_dir


def upper_tail(spark: SparkSession, law: str, x: float, *degrees: int) -> float:
    """The chance that a variable of the law "F" or "ChiSquared" exceeds x."""
    laws = spark.sparkContext._jvm.org.apache.commons.math3.distribution
    return 1.0 - getattr(laws, f"{law}Distribution")(*map(float, degrees)).cumulativeProbability(float(x))


def segment_anova(users: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One-way analysis of variance of each column of `users` between the groups in `cluster`.

    The figures are NULL unless there are two clusters, more users than clusters, and a column
    that varies within some cluster.
    """
    spark = users.sparkSession
    per_cluster = users.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *[
        F.struct(F.lit(c).alias("feature"), F.avg(c).alias("mean"), F.var_pop(c).alias("var"),
                 (F.min(c) < F.max(c)).alias("varies")).alias(c) for c in cols])
    # one row per cluster and feature, so a feature's window is as small as the segment model
    feature = Window.partitionBy("feature")
    rows = (per_cluster.select("n", F.inline(F.array(*[F.col(c) for c in cols])))
            .withColumn("overall", F.sum(F.col("n") * F.col("mean")).over(feature) / F.sum("n").over(feature))
            .groupBy("feature").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("k"),
                                    F.sum(F.col("n") * (F.col("mean") - F.col("overall")) ** 2).alias("between"),
                                    F.sum(F.col("n") * F.col("var")).alias("within"), F.max("varies").alias("varies")))
    found = {r["feature"]: r for r in rows.collect()}
    out = []
    for c in cols:
        r = found.get(c)
        n, k = (r["n"], r["k"]) if r else (0, 0)
        figures = (None, None, None)
        if 2 <= k < n and r["varies"]:
            f = (r["between"] / (k - 1)) / (r["within"] / (n - k))
            figures = f, r["between"] / (r["between"] + r["within"]), upper_tail(spark, "F", f, k - 1, n - k)
        out.append((c, n, k, *figures))
    return spark.createDataFrame(out, "feature string, users long, segments long, f_value double, eta_squared double, p_value double")


def purchase_chi_square(events: DataFrame) -> DataFrame:
    """Chi-square test of each factor (category, brand, hour, weekday) against viewing, carting and buying.

    Rows without the factor are left out of its test. Where a factor or the event type has a
    single value there is nothing to test: no degrees, and NULL figures.
    """
    spark = events.sparkSession
    factors = {"category_id": F.col("category_id"), "brand": F.col("brand"), "hour": utc_hour(F.col("ts")), "weekday": weekday_monday0(F.col("ts"))}
    levels = (with_timestamp(events).where(F.col("event_type").isin(*EVENT_TYPES))
              .select("event_type", F.inline(F.array(*[F.struct(F.lit(name).alias("factor"), x.cast("string").alias("level"))
                                                       for name, x in factors.items()])))
              .where(F.col("level").isNotNull()).groupBy("factor", "level")
              .agg(*[F.count_if(F.col("event_type") == t).alias(t) for t in EVENT_TYPES], F.count(F.lit(1)).alias("n")))
    totals = levels.groupBy("factor").agg(*[F.sum(t).alias(f"all_{t}") for t in EVENT_TYPES], F.sum("n").alias("all_n"))
    gap = F.lit(0.0)
    for t in EVENT_TYPES:
        expected = F.col("n").cast("double") * F.col(f"all_{t}") / F.col("all_n")
        gap = gap + F.when(expected > 0, (F.col(t) - expected) ** 2 / expected).otherwise(0.0)
    types = sum((F.col(f"all_{t}") > 0).cast("int") for t in EVENT_TYPES)
    rows = (levels.join(F.broadcast(totals), "factor")  # one row per factor
            .groupBy("factor").agg(F.max("all_n").alias("n"), F.count(F.lit(1)).alias("levels"), F.max(types).alias("types"), F.sum(gap).alias("chi")))
    found = {r["factor"]: r for r in rows.collect()}
    out = []
    for name in factors:
        r = found.get(name)
        n, k, t, chi = (r["n"], r["levels"], r["types"], r["chi"]) if r else (0, 0, 0, 0.0)
        degrees = max(0, k - 1) * max(0, t - 1)
        out.append((name, n, k, chi, degrees, (chi / (n * min(k - 1, t - 1))) ** 0.5, upper_tail(spark, "ChiSquared", chi, degrees))
                   if degrees else (name, n, k, None, 0, None, None))
    return spark.createDataFrame(out, "factor string, events long, levels long, chi_square double, degrees long, cramers_v double, p_value double")


def feature_drift(stored: DataFrame, new: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Both means of each column, and the largest gap between its two cumulative distributions.

    Values are counted first. The counts are then cut into ordered ranges, summed up within each
    range, and carried on from range to range, so that no task holds all values of a column.
    """
    spark = stored.sparkSession
    ensure_checkpoint_dir(spark)

    def values(users: DataFrame, side: str) -> DataFrame:
        # rounded beyond the tables' own digits, so that equal decimals are equal numbers
        pairs = [F.struct(F.lit(c).alias("feature"), F.round(F.col(c).cast("double"), 6).alias("value")) for c in cols]
        return users.select(F.inline(F.array(*pairs)), *[F.lit(int(s == side)).alias(s) for s in ("stored", "new")])

    counts = (values(stored, "stored").unionByName(values(new, "new")).groupBy("feature", "value")
              .agg(F.sum("stored").alias("stored"), F.sum("new").alias("new")).checkpoint(eager=True))
    ranges = counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()).checkpoint(eager=True)
    feature = Window.partitionBy("feature")
    earlier = feature.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranges.groupBy("feature", "part").agg(*[F.sum(s).alias(s) for s in ("stored", "new")],
                                                     *[F.sum(F.col(s) * F.col("value")).alias(f"{s}_sum") for s in ("stored", "new")])
               .select("feature", "part", *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_before") for s in ("stored", "new")],
                       *[F.sum(s).over(feature).alias(f"{s}_users") for s in ("stored", "new")],
                       *[F.try_divide(F.sum(f"{s}_sum").over(feature), F.sum(s).over(feature)).alias(f"{s}_mean") for s in ("stored", "new")]))
    within = Window.partitionBy("feature", "part").orderBy("value")
    share = {s: F.try_divide(F.col(f"{s}_before") + F.col(f"{s}_so_far"), F.col(f"{s}_users")) for s in ("stored", "new")}
    figures = ["stored_users", "new_users", "stored_mean", "new_mean"]
    gaps = (ranges.withColumns({f"{s}_so_far": F.sum(s).over(within) for s in ("stored", "new")}).join(carried, ["feature", "part"])
            .groupBy("feature").agg(*[F.first(x).alias(x) for x in figures], F.max(F.abs(share["stored"] - share["new"])).alias("distance")))
    every = spark.createDataFrame([(c,) for c in cols], "feature string")
    return every.join(gaps, "feature", "left").select(
        "feature", *[F.coalesce(x, F.lit(0)).alias(x) for x in figures[:2]], *figures[2:], "distance")
