import numpy as np
import pytest
from pyspark.sql import functions as F

from clickseg.functions.timeparse import parse_event_time
from clickseg.operators.events import sample_events
from clickseg.operators.quantiles import exact_quantiles

PROBS = (0.25, 0.5, 0.75)


def test_more_equal_values_than_a_bracket_may_hold(spark):
    df = spark.range(400_003).select(
        F.lit(0.0).alias("same"),
        F.when(F.col("id") < 250_000, 0.0).otherwise(F.col("id").cast("double")).alias("half"),
        F.when(F.col("id") % 2 == 0, 1.0).otherwise(2.0).alias("two"),
        F.when(F.col("id") % 1000 == 0, F.col("id").cast("double")).otherwise(F.col("id") % 2 * 500_000.0).alias("ends"))
    got = exact_quantiles(df, df.columns, PROBS, few=1000)
    for c, values in df.toPandas().items():
        assert [got[c][p] for p in PROBS] == pytest.approx(np.quantile(values, PROBS).tolist())


def test_repeating_a_table_keeps_its_quartiles(spark, sf001):
    features = spark.read.parquet(f"{sf001}/user_features.parquet").select("total_views", "total_spent", "cat_others", "peak_hour")
    ten = features.crossJoin(spark.range(10)).drop("id")
    got = exact_quantiles(ten, features.columns, PROBS, few=500)
    for c, values in ten.toPandas().items():
        assert [got[c][p] for p in PROBS] == pytest.approx(np.quantile(values.dropna(), PROBS).tolist())


def test_rows_with_many_copies_are_sampled_copy_by_copy(spark):
    rows = spark.range(3000).select(F.col("id").alias("event")).crossJoin(spark.range(300).select()).union(
        spark.range(1).select(F.lit(-1).cast("long")).crossJoin(spark.range(600_000).select()))
    n, fraction = 3000 * 300 + 600_000, 0.001
    kept = sample_events(rows, fraction, 42, columns=["event"]).count()
    assert abs(kept - fraction * n) <= 5 * (fraction * (1 - fraction) * n) ** 0.5 + 1


def test_seconds_and_line_ends_of_event_times(spark):
    texts = ["2025-03-01 10:59:59 UTC", "2025-03-01 10:59:60 UTC", "2025-03-01 10:59:59 UTC\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] is None for r in df.select(parse_event_time(F.col("t"))).collect()] == [False, True, True]
