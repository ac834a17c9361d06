import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from clickseg.functions.timeparse import parse_event_time
from clickseg.operators import features as FE
from clickseg.sources.tables import RAW_EVENTS_SCHEMA, read_table
from tests.oracle import assert_same


def fixture_events(spark):
    """The small edge-case event set: made up for the test."""
    rows = [
        ("2024-01-01 06:00:00", 1, "view", 10, 5.00, "a"),
        ("2024-01-01 11:59:59", 1, "cart", 10, 5.00, "a"),
        ("2024-01-01 12:00:00", 1, "purchase", 10, 1.00, "a"),
        ("2024-01-01 18:00:00", 1, "purchase", 20, 1.01, "a"),
        ("2024-01-02 01:00:00", 2, "view", 10, 5.00, "b"),
        ("2024-01-02 23:50:00", 2, "view", 30, 7.00, "c"),
        ("2024-01-01 05:10:00", 3, "purchase", None, 4.00, "d"),
        ("2024-01-01 05:20:00", 3, "purchase", None, None, "d"),
        ("2024-01-01 05:30:00", 3, "purchase", None, 2.00, "d"),
        ("2024-01-01 05:59:59", 3, "purchase", 10, 6.00, None),
        ("2024-01-02 12:00:00", 4, "remove", 20, 3.00, "e"),
        ("2024-01-03 00:10:00", 4, "view", 20, 3.00, "f"),
    ]
    data = [(f"{t} UTC", ty, 1000 + i, c, None, None, p, u, s)
            for i, (t, u, ty, c, p, s) in enumerate(rows)]
    return spark.createDataFrame(data, RAW_EVENTS_SCHEMA)


def test_job_features_on_edge_cases(spark):
    events = fixture_events(spark)
    out = {r["user_id"]: r for r in FE.user_features(events, top_n=1).collect()}
    assert FE.vocabulary_ids(events, 1) == [10]
    u1, u2, u3, u4 = out[1], out[2], out[3], out[4]
    assert (u1.total_views, u1.total_cart, u1.total_purchase) == (1, 1, 2)
    assert (u3.total_views, u3.total_cart, u3.total_purchase) == (0, 0, 4)
    assert (u4.total_views, u4.total_cart, u4.total_purchase) == (1, 0, 0)
    assert [out[u].unique_categories for u in (1, 2, 3, 4)] == [2, 2, 1, 1]
    assert [out[u].total_spent for u in (1, 2, 3, 4)] == [2.01, 0, 12.0, 0]
    assert [out[u].avg_basket for u in (1, 2, 3, 4)] == [1.01, 0, 3.0, 0]
    assert [out[u].conversion_rate for u in (1, 2, 3, 4)] == [2, 0, 0, 0]
    assert [out[u].recency_days for u in (1, 2, 3, 4)] == [2, 1, 2, 0]
    assert (u1.morning, u1.afternoon, u1.evening, u1.night) == (0.5, 0.25, 0.25, 0)
    assert (u2.morning, u2.afternoon, u2.evening, u2.night) == (0, 0, 0.5, 0.5)
    assert (u3.morning, u3.afternoon, u3.evening, u3.night) == (0, 0, 0, 1)
    assert (u4.morning, u4.afternoon, u4.evening, u4.night) == (0, 0.5, 0, 0.5)
    assert [out[u].peak_hour for u in (1, 2, 3, 4)] == [11.5, 0, 5, 0]
    assert [(out[u].cat_10, out[u].cat_others) for u in (1, 2, 3, 4)] == [
        (0.5, 0.5), (0, 0), (0.25, 0), (0, 0)]


def test_study_variant(spark):
    events = fixture_events(spark)
    out = {r["user_id"]: r for r in FE.user_features(events, top_n=1, variant="study").collect()}
    assert [out[u].recency_days for u in (1, 2, 3, 4)] == [1, 0, 1, 0]
    assert [(out[u].cat_10, out[u].cat_others) for u in (1, 2, 3, 4)] == [
        (0.5, 0.5), (0, 0), (0.25, 0.75), (0, 0)]


def test_shares_sum_to_one(spark, odd):
    events = read_table(spark, odd, "shop_events")
    feats = FE.user_features(events)
    bad = feats.where(F.abs(F.col("morning") + F.col("afternoon") + F.col("evening")
                            + F.col("night") - 1) > 2e-4).count()
    assert bad == 0
    assert feats.count() == feats.select("user_id").distinct().count()


VALID = ("regexp_full_match(event_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2} UTC') "
         "AND try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') IS NOT NULL AND user_id IS NOT NULL")

VOCAB_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, category_id) AS INTEGER) AS rank,
       category_id, count(*) AS purchases
FROM shop_events WHERE {VALID} AND event_type = 'purchase' AND category_id IS NOT NULL
GROUP BY category_id ORDER BY purchases DESC, category_id LIMIT 20
"""


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_vocabulary_matches_sql(spark, data_root, which):
    root = f"{data_root}/{which}"
    assert_same(FE.category_vocabulary(read_table(spark, root, "shop_events")), root, VOCAB_SQL)


def test_category_counts_sum_to_purchases(spark, odd):
    events = read_table(spark, odd, "shop_events")
    counts = FE.category_purchase_counts(events)
    per_user = counts.groupBy("user_id").agg(F.sum("purchases").alias("s"), F.count("*").alias("k"))
    feats = FE.user_features(events).select("user_id", "total_purchase")
    joined = per_user.join(feats, "user_id")
    assert joined.where(F.col("s") != F.col("total_purchase")).count() == 0
    assert joined.where(F.col("k") != 21).count() == 0
    buyers = feats.where("total_purchase > 0").count()
    assert per_user.count() == buyers


def test_families_agree_with_the_fused_table(spark, odd):
    events = read_table(spark, odd, "shop_events")
    fused = {r.user_id: r for r in FE.user_features(events).collect()}
    act = {r.user_id: r for r in FE.user_activity(events).collect()}
    kpis = {r.user_id: r for r in FE.user_kpis(events).collect()}
    shares = FE.category_shares(events)
    attached = {r.user_id: r for r in FE.attach_category_shares(
        FE.user_activity(events).select("user_id"), shares).collect()}
    cat_cols = [c for c in shares.columns if c != "user_id"]
    for uid, row in fused.items():
        assert (act[uid].total_views, act[uid].unique_categories) == (row.total_views, row.unique_categories)
        assert (kpis[uid].avg_basket, kpis[uid].conversion_rate) == (row.avg_basket, row.conversion_rate)
        assert [attached[uid][c] for c in cat_cols] == [row[c] for c in cat_cols]


def test_pairs_of_user_and_category_hold_no_statistics(spark):
    ev = FE.prepare_events(FE.valid_events(fixture_events(spark)))
    plan = FE.user_statistics(ev, [10])._jdf.queryExecution().sparkPlan().toString()
    by_pair = [line for line in plan.splitlines() if re.search(r"Aggregate\(keys=\[user_id#\w+, category_id#\w+\]", line)]
    assert by_pair and all("functions=[]" in line for line in by_pair)


def test_latest_time_parses_each_time_once(spark):
    latest = spark.range(1).select(FE.latest_time(fixture_events(spark)).alias("t"))
    assert latest.select(F.col("t").cast("string")).first()[0] == "2024-01-03 00:10:00"
    assert latest._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1


def test_impossible_times_are_null_in_any_time_zone(spark):
    texts = {"2024-02-29 23:59:59 UTC": 1709251199, "1969-12-31 23:59:59 UTC": -1, "2025-03-09 02:30:00 UTC": 1741487400,
             "2025-02-30 00:00:00 UTC": None, "2025-01-01 24:00:00 UTC": None, "2025-01-01 00:60:00 UTC": None,
             "2025-01-01 00:00:60 UTC": None, "2025-00-01 00:00:00 UTC": None, "2025-01-01 00:00:00": None, "": None, None: None}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_event_time(F.col("t")).cast("long").alias("s")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {r.t: r.s for r in rows} == texts


def test_zscore_columns(spark):
    from clickseg.operators.scaling import zscore_columns
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 3.0, 5.0)], "id bigint, a double, b double")
    out = zscore_columns(df, ["a", "b"]).orderBy("id").collect()
    assert [(r.a_scaled, r.b_scaled) for r in out] == [(-0.7071, 0.0), (0.7071, 0.0)]
