"""Streaming jobs over feed loads landed as files, one folder per load."""

import pytest
from pyspark.sql import functions as F

from clickseg.plans.ingest import feed_loads, load_key
from clickseg.sources.tables import read_table
from clickseg.streaming import feed as FD
from tests.oracle import assert_same


def land(spark, root, landing, first=0, last=None):
    feed = read_table(spark, root, "event_feed")
    for i, load in enumerate(feed_loads(feed)[first:last], start=first):
        (feed.where(load_key(F.col("loaded_at")) == load).coalesce(1)
         .write.parquet(f"{landing}/{i:04d}-{load}"))


JOBS = [
    ("stream_event_frequencies", FD.event_type_counts, None, FD.STREAM_EVENT_FREQUENCIES_SQL),
    ("stream_daily_sales", FD.daily_sales, None, FD.STREAM_DAILY_SALES_SQL),
    ("stream_user_activity", FD.user_activity, None, FD.STREAM_USER_ACTIVITY_SQL),
    ("stream_funnel_rates", FD.funnel_counts, FD.funnel_rates, FD.STREAM_FUNNEL_RATES_SQL),
]


@pytest.mark.parametrize("name,build,finish,sql", JOBS, ids=[j[0] for j in JOBS])
def test_aggregate_stream_restarts_and_matches_sql(spark, odd, scratch_dir, name, build, finish, sql):
    landing, sink, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/sink", f"{scratch_dir}/ckpt"
    land(spark, odd, landing, 0, 3)
    FD.run_complete(spark, build(FD.feed_stream(spark, f"{landing}/*")), sink, ckpt)
    land(spark, odd, landing, 3)
    out = FD.run_complete(spark, build(FD.feed_stream(spark, f"{landing}/*")), sink, ckpt)
    if finish:
        out = finish(out)
    assert_same(out, odd, sql)


def test_ingest_stream_restarts_and_matches_sql(spark, odd, scratch_dir):
    landing = f"{scratch_dir}/landing"
    args = (f"{scratch_dir}/clean", f"{scratch_dir}/quarantine", f"{scratch_dir}/ckpt")
    land(spark, odd, landing, 0, 2)
    FD.ingest_stream(spark, FD.feed_stream(spark, f"{landing}/*"), *args)
    land(spark, odd, landing, 2)
    out = FD.ingest_stream(spark, FD.feed_stream(spark, f"{landing}/*"), *args)
    assert_same(out, odd, FD.STREAM_EVENTS_INGEST_SQL)
    quarantined = FD.read_batches(spark, args[1]).count()
    feed = read_table(spark, odd, "event_feed")
    assert quarantined == feed.count() - feed.where(
        "user_id is not null and event_time rlike '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC$'"
        " and not event_time like '0000%' and not event_time like '%-02-30%'").count()


def test_watermark_bounds_late_events(spark, odd, scratch_dir):
    landing = f"{scratch_dir}/landing"
    land(spark, odd, landing)
    stream = FD.feed_stream(spark, f"{landing}/*")
    out = FD.run_append(spark, FD.watermarked_daily_sales(stream, "1 day"),
                        f"{scratch_dir}/sink", f"{scratch_dir}/ckpt")
    full = FD.run_complete(spark, FD.daily_sales(FD.feed_stream(spark, f"{landing}/*")),
                           f"{scratch_dir}/sink2", f"{scratch_dir}/ckpt2")
    got = {r.event_date: r.purchases for r in out.collect()}
    want = {r.event_date: r.purchases for r in full.collect()}
    assert len(got) == out.count()
    # a finalised day never counts more than the unbounded job, and late
    # deliveries after the first load are dropped, so some days count less
    assert all(got[d] <= want[d] for d in got)
    assert sum(got.values()) < sum(want.values())
    # the newest day is still open: its window has not passed the watermark
    assert max(want) not in got
