import pytest
from pyspark.sql import functions as F

from clickseg.plans import ingest as IN
from clickseg.sources.tables import RAW_EVENTS_SCHEMA, read_table
from clickseg.sources.versions import latest, publish, read_latest
from tests.oracle import assert_same, rows_of


def test_ingest_rerun_gives_same_tables(spark, odd, scratch_dir):
    raw = IN.read_events(spark, f"{odd}/shop_events.parquet")
    clean_path, quarantine_path = f"{scratch_dir}/clean", f"{scratch_dir}/quarantine"
    first = rows_of(IN.events_ingest(raw, clean_path, quarantine_path))
    first_version = latest(spark, clean_path)
    second = IN.events_ingest(raw, clean_path, quarantine_path)
    assert rows_of(second) == first
    assert latest(spark, clean_path) != first_version
    assert rows_of(read_latest(spark, clean_path).select(*IN.CLEAN_COLUMNS)) == first
    quarantine = read_latest(spark, quarantine_path)
    assert second.count() + quarantine.count() == raw.count()
    reasons = {r.reason: r["count"] for r in quarantine.groupBy("reason").count().collect()}
    assert set(reasons) == {"bad_time", "null_user"}
    assert quarantine.where((F.col("reason") == "null_user") & F.col("user_id").isNotNull()).count() == 0
    assert "event_date" in read_latest(spark, clean_path).columns


def test_feed_append_survives_a_stop(spark, odd, scratch_dir):
    events = read_table(spark, odd, "shop_events")
    feed = read_table(spark, odd, "event_feed")
    store = f"{scratch_dir}/store"
    IN.init_event_store(events, store)
    IN.feed_append(spark, store, feed, stop_after=2)
    # a crash after writing the third load's rows but before logging them
    third = IN.feed_loads(feed)[2]
    orphan = feed.where(IN.load_key(F.col("loaded_at")) == third).drop("loaded_at").limit(50)
    publish(orphan.withColumn("loaded_at", F.current_timestamp())
            .withColumn("day", IN.day_key(F.col("event_time"))), f"{store}/loads/{third}", ("day",))
    out = IN.feed_append(spark, store, feed)
    assert_same(out, odd, IN.FEED_APPEND_SQL)
    again = IN.feed_append(spark, store, feed)
    assert again.count() == out.count()


def test_rows_that_land_after_a_load_was_applied_are_not_lost(spark, odd, scratch_dir):
    feed = read_table(spark, odd, "event_feed")
    second = feed.where(IN.load_key(F.col("loaded_at")) == IN.feed_loads(feed)[1])
    times = sorted(r[0] for r in second.select("loaded_at").collect())
    middle = times[len(times) // 2]
    assert times[0] < middle < times[-1]
    store = f"{scratch_dir}/store"
    IN.init_event_store(read_table(spark, odd, "shop_events"), store)
    IN.feed_append(spark, store, feed.where(F.col("loaded_at") < F.lit(middle)))
    assert_same(IN.feed_append(spark, store, feed), odd, IN.FEED_APPEND_SQL)


def test_another_input_gets_another_store(spark, odd, sf001):
    tags = {IN.source_tag(read_table(spark, root, "shop_events")) for root in (odd, odd, sf001)}
    assert len(tags) == 2


def test_rows_that_share_a_load_time_or_come_with_an_earlier_one_are_not_lost(spark, odd, scratch_dir):
    events, feed = read_table(spark, odd, "shop_events"), read_table(spark, odd, "event_feed")
    first = IN.feed_loads(feed)[0]
    one_time = feed.where(IN.load_key(F.col("loaded_at")) == first).withColumn("loaded_at", F.lit(first).cast("timestamp"))
    early = feed.where(IN.load_key(F.col("loaded_at")) != first)
    late = F.pmod(F.xxhash64("product_id", "user_id", "event_time"), F.lit(2)) == 0
    store, whole = f"{scratch_dir}/store", f"{scratch_dir}/whole"
    for path in (store, whole):
        IN.init_event_store(events, path)
    both = one_time.unionByName(early)
    IN.feed_append(spark, store, both.where(late))
    grown = IN.feed_append(spark, store, both).drop("loaded_at")
    assert rows_of(grown) == rows_of(IN.feed_append(spark, whole, both).drop("loaded_at"))


def test_the_store_is_compared_once_with_all_loads(spark, odd, scratch_dir, monkeypatch):
    feed, reads = read_table(spark, odd, "event_feed"), []
    read = IN.read_versions
    monkeypatch.setattr(IN, "read_versions", lambda *args: reads.append(args) or read(*args))
    IN.init_event_store(read_table(spark, odd, "shop_events"), f"{scratch_dir}/store")
    assert len(IN.feed_loads(feed)) > 2
    IN.feed_append(spark, f"{scratch_dir}/store", feed)
    assert len(reads) == 2  # for the comparison and for the result


@pytest.mark.parametrize("few", [0, 1000])
def test_stored_events_are_found_by_all_columns(spark, monkeypatch, few):
    monkeypatch.setattr(IN, "FEW_HASHES", few)
    rows = [("t", "view", 1, None, None, "b", 1.0, 3, "s"), ("t", "view", 1, None, None, "B", 1.0, 3, "s"), (None, None, 1, None, None, None, None, None, None)]
    events, stored = (spark.createDataFrame(r, RAW_EVENTS_SCHEMA) for r in (rows, [rows[0], rows[2], rows[2]]))
    IN.ensure_checkpoint_dir(spark)
    assert [tuple(r) for r in IN.not_stored(events, stored).collect()] == rows[1:2]


def test_each_date_is_written_by_few_tasks(spark, odd, scratch_dir):
    raw = IN.read_events(spark, f"{odd}/shop_events.parquet").repartition(6)
    IN.events_ingest(raw, f"{scratch_dir}/clean", f"{scratch_dir}/quarantine")
    clean = read_latest(spark, f"{scratch_dir}/clean")
    assert len(clean.inputFiles()) == clean.select("event_date").distinct().count()
