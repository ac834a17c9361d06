import pytest

from clickseg.operators import reports as R
from clickseg.sources.tables import read_table
from tests.oracle import assert_same

CASES = [
    ("event_type_frequencies", R.event_frequencies, R.EVENT_TYPE_FREQUENCIES_SQL),
    ("funnel_rates", R.funnel_rates, R.FUNNEL_RATES_SQL),
    ("buyer_stats", R.buyer_stats, R.BUYER_STATS_SQL),
    ("max_purchases", R.max_purchases, R.MAX_PURCHASES_SQL),
    ("distinct_category_count", R.distinct_category_count, R.DISTINCT_CATEGORY_COUNT_SQL),
    ("daily_funnel", R.daily_funnel, R.DAILY_FUNNEL_SQL),
    ("daily_purchases", R.daily_purchases, R.DAILY_PURCHASES_SQL),
    ("daily_revenue", R.daily_revenue, R.DAILY_REVENUE_SQL),
    ("duplicate_event_report", R.duplicate_rows, R.DUPLICATE_EVENT_REPORT_SQL),
    ("column_info", R.column_info, R.COLUMN_INFO_SQL),
    ("null_unique_profile_events", R.null_unique_profile, R.NULL_UNIQUE_PROFILE_EVENTS_SQL),
    ("describe_events", R.describe_events, R.DESCRIBE_EVENTS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, name, fn, sql, which):
    root = f"{data_root}/{which}"
    events = read_table(spark, root, "shop_events")
    assert_same(fn(events), root, sql)


def test_approx_profile_close(spark, odd):
    events = read_table(spark, odd, "shop_events")
    exact = {r["column"]: r for r in R.null_unique_profile(events).collect()}
    approx = {r["column"]: r for r in R.null_unique_profile(events, approximate=True).collect()}
    for c, e in exact.items():
        a = approx[c]
        assert a["nulls"] == e["nulls"] and a["null_pct"] == e["null_pct"]
        tol = 2 if e["distinct_values"] < 40 else 0.05 * e["distinct_values"]
        assert abs(a["distinct_values"] - e["distinct_values"]) <= tol
