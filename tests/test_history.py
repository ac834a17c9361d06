"""Features over time, the daily refresh of segments, and the purchase forecast."""

import math

import pytest
from pyspark.sql import functions as F

from clickseg.operators import features as FE
from clickseg.operators import forecast as FO
from clickseg.operators.events import dated_events
from clickseg.plans import jobs
from clickseg.sources.tables import RAW_EVENTS_SCHEMA, read_table
from tests.oracle import rows_of


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_day_equals_the_features_of_the_log_up_to_it(spark, data_root, folder):
    events = read_table(spark, f"{data_root}/{folder}", "shop_events")
    history = jobs.feature_backfill(spark, f"{data_root}/{folder}").cache()
    days = sorted(r[0] for r in dated_events(events).select("event_date").distinct().collect())
    assert sorted(r[0] for r in history.select("as_of").distinct().collect()) == days
    for day in (days[0], days[len(days) // 2], days[-1]):
        before = events.where(F.substring("event_time", 1, 10) <= str(day))
        want = FE.user_features(before, []).drop("cat_others")
        assert rows_of(history.where(F.col("as_of") == F.lit(day)).drop("as_of")) == rows_of(want)


def test_recency_counts_to_the_last_event_of_anyone(spark):
    rows = [("2025-03-01 10:00:00 UTC", 1), ("2025-03-04 09:00:00 UTC", None)]
    events = spark.createDataFrame([(at, "view", 1, 2, None, None, 1.0, user, "s") for at, user in rows], RAW_EVENTS_SCHEMA)
    assert [r.recency_days for r in FE.user_features(events, []).collect()] == [3]
    assert [r.recency_days for r in FE.user_features(events, [], variant="study").collect()] == [2]


def test_daily_refresh(spark, odd):
    got = jobs.daily_segment_refresh(spark, odd)
    rows = {r.user_id: r for r in got.collect()}
    assert len(rows) == got.count() and None not in rows
    before = {r.user_id: r.cluster for r in jobs.scoring_job(spark, odd).collect() if r.user_id is not None}
    assert {u: r.previous_cluster for u, r in rows.items() if r.previous_cluster is not None} == before
    active = {r.user_id for r in FE.user_features(jobs.feed_append(spark, odd), []).select("user_id").collect()}
    assert {u for u, r in rows.items() if r.cluster is not None} == active
    assert {tuple(r) for r in jobs.daily_segment_refresh(spark, odd).collect()} == {tuple(r) for r in rows.values()}


def test_forecast_beats_the_overall_share(spark, data_root):
    forecast = jobs.purchase_forecast(spark, f"{data_root}/sf0.1")
    q = FO.forecast_quality(forecast).first()
    assert q.buyers >= 100 and q.log_loss <= 0.97 * q.share_log_loss and math.isclose(q.mean_probability, q.share, rel_tol=0.3)
    assert forecast.where("probability IS NULL OR probability < 0 OR probability > 1").isEmpty()


def test_forecast_without_later_purchases(spark, odd):
    events = read_table(spark, odd, "shop_events")
    examples = FO.forecast_examples(events, events.limit(0), jobs.FORECAST_CUTOFF)
    assert FO.train_forecast(examples) is None
    assert {r.probability for r in FO.purchase_forecast(examples, None).collect()} == {0.0}
