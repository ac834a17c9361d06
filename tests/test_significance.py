"""Tests of differences between groups, against the session's own statistics and plain Python."""

import math
import random

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import functions as F

from clickseg.operators import significance as SI
from clickseg.operators.events import EVENT_TYPES
from clickseg.plans import jobs
from clickseg.sources.tables import feature_columns, read_table, zero_filled_features


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segment_anova(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    features = read_table(spark, root, "user_features")
    cols = feature_columns(features)
    users = zero_filled_features(features).join(jobs.assign_segments(spark, root), "user_id")
    table = users.select("cluster", *cols).toPandas().astype(float)
    got = jobs.segment_anova(spark, root).collect()
    assert [r.feature for r in got] == cols and {(r.users, r.segments) for r in got} == {(len(table), table["cluster"].nunique())}
    for r in got:
        groups = table.groupby("cluster")[r.feature]
        within = ((table[r.feature] - groups.transform("mean")) ** 2).sum()
        between = ((groups.transform("mean") - table[r.feature].mean()) ** 2).sum()
        if r.f_value is None:
            assert within < 1e-12
        else:
            assert math.isclose(r.f_value, between / (r.segments - 1) / within * (r.users - r.segments), rel_tol=1e-6)
            assert math.isclose(r.eta_squared, between / (between + within), rel_tol=1e-6) and 0 <= r.p_value <= 1


def test_chances_at_critical_values(spark):
    # printed tables give these values for a chance of one in twenty
    assert math.isclose(SI.upper_tail(spark, "F", 4.1028, 2, 10), 0.05, abs_tol=1e-5)
    assert math.isclose(SI.upper_tail(spark, "ChiSquared", 9.4877, 4), 0.05, abs_tol=1e-5)


def test_anova_without_spread_or_rows(spark):
    users = spark.createDataFrame([(0, 0.1, 1.0), (0, 0.1, 2.0), (1, 0.3, 2.0), (1, 0.3, 5.0)], "cluster int, a double, b double")
    a, b = SI.segment_anova(users, ["a", "b"]).collect()
    assert a[1:] == (4, 2, None, None, None) and math.isclose(b.f_value, 4 / 2.5)
    assert SI.segment_anova(users.limit(0), ["a"]).collect()[0][1:] == (0, 0, None, None, None)
    assert SI.segment_anova(users.where("cluster = 0"), ["b"]).collect()[0][1:] == (2, 1, None, None, None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chi_square_of_hours(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    got = {r.factor: r for r in jobs.purchase_chi_square(spark, root).collect()}
    assert set(got) == {"category_id", "brand", "hour", "weekday"}
    rows = (jobs.event_time_parts(spark, root).where(F.col("event_type").isin(*EVENT_TYPES) & F.col("ts").isNotNull())
            .select(F.col("hour").cast("double").alias("hour"), F.array_position(F.array(*map(F.lit, EVENT_TYPES)), F.col("event_type")).cast("double").alias("type")))
    want = ChiSquareTest.test(VectorAssembler(inputCols=["hour"], outputCol="x").transform(rows), "x", "type", flatten=True).first()
    r = got["hour"]
    assert (r.events, r.degrees) == (rows.count(), want["degreesOfFreedom"])
    assert math.isclose(r.chi_square, want["statistic"], rel_tol=1e-9) and abs(r.p_value - want["pValue"]) < 1e-6
    pairs = read_table(spark, root, "shop_events").where(F.col("event_type").isin(*EVENT_TYPES)).select("brand", "event_type").dropna().toPandas()
    table = pairs.groupby(["brand", "event_type"]).size().unstack(fill_value=0).to_numpy()
    expected = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
    assert math.isclose(got["brand"].chi_square, ((table - expected) ** 2 / expected).sum(), rel_tol=1e-9)
    assert got["brand"].levels == len(table)


def test_chi_square_of_one_type(spark, data_root):
    events = read_table(spark, f"{data_root}/odd", "shop_events")
    for rows in (events.where("event_type = 'view'"), events.limit(0)):
        assert {tuple(r)[3:] for r in SI.purchase_chi_square(rows).collect()} == {(None, 0, None, None)}


def test_drift_against_plain_distributions(spark):
    draw = random.Random(4)
    old = [(round(draw.gauss(0, 1), 2), float(draw.randrange(5)), 1) for _ in range(700)]
    new = [(round(draw.gauss(0.4, 1), 2), float(draw.randrange(5)), 2) for _ in range(500)]
    cols = ["a", "b", "c"]
    frames = [spark.createDataFrame(rows, "a double, b double, c long").repartition(3) for rows in (old, new)]
    for r in SI.feature_drift(*frames, cols).collect():
        x, y = ([row[cols.index(r.feature)] for row in rows] for rows in (old, new))
        gap = max(abs(sum(v <= at for v in x) / len(x) - sum(v <= at for v in y) / len(y)) for at in {*x, *y})
        assert (r.stored_users, r.new_users) == (700, 500) and math.isclose(r.distance, gap, abs_tol=1e-12)
        assert math.isclose(r.stored_mean, sum(x) / 700, abs_tol=1e-9) and math.isclose(r.new_mean, sum(y) / 500, abs_tol=1e-9)
    alone = SI.feature_drift(frames[0], frames[1].limit(0), cols).collect()
    assert {(r.stored_users, r.new_users, r.new_mean, r.distance) for r in alone} == {(700, 0, None, None)}
    assert SI.feature_drift(frames[0].limit(0), frames[1].limit(0), cols).count() == 3


def test_drift_of_the_stored_features(spark, sf001):
    got = jobs.feature_drift(spark, sf001).collect()
    assert len(got) == 13 and all(0 <= r.distance <= 1 for r in got)
    assert {r.new_users for r in got} == {jobs.user_feature_table(spark, sf001).count()}
