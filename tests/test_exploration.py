"""The first look at an event log, flags per event type, and events from CSV files."""

import pytest

from clickseg.operators import reports as R
from clickseg.plans import jobs
from clickseg.plans.ingest import events_from_csv
from clickseg.sources.tables import read_table
from tests.oracle import duck

HEADER = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_report_holds_the_figures_of_the_single_reports(spark, data_root, which):
    root = f"{data_root}/{which}"
    got = {(r.section, r.item): r.value for r in jobs.exploration_report(spark, root).collect()}
    want = {}
    for section, sql in (("event_types", R.EVENT_TYPE_FREQUENCIES_SQL), ("daily_purchases", R.DAILY_PURCHASES_SQL),
                         ("daily_revenue", R.DAILY_REVENUE_SQL)):
        want |= {(section, None if r[0] is None else str(r[0])): r[1] for r in duck(root, sql)[1]}
    for section, sql in (("funnel", R.FUNNEL_RATES_SQL), ("buyers", R.BUYER_STATS_SQL), ("buyers", R.MAX_PURCHASES_SQL)):
        names, rows = duck(root, sql)
        want |= {(section, n): v for n, v in zip(names, rows[0]) if (section, n) in got}
    for r in jobs.null_unique_profile_events(spark, root).collect():
        want |= {("missing_pct", r["column"]): r.null_pct, ("distinct_values", r["column"]): r.distinct_values}
    assert set(got) == set(want) and {("funnel", "view_to_cart"), ("buyers", "max_per_session")} <= set(got)
    for key, value in want.items():
        assert got[key] == (None if value is None else pytest.approx(float(value))), key


def test_one_flag_per_event_type(spark, data_root):
    root = f"{data_root}/odd"
    types = [r.event_type for r in read_table(spark, root, "shop_events").select("event_type").collect()]
    out = jobs.event_type_one_hot(spark, root)
    flags = [c for c in out.columns if c.startswith("event_type_")]
    assert len(flags) == len({*types, "view", "cart", "purchase"} - {None})
    rows = out.select(*[f"`{c}`" for c in flags]).collect()
    assert sum(sum(r) for r in rows) == sum(t is not None for t in types) and len(rows) == len(types)
    assert sum(r[0] for r in rows) == types.count("view")


def test_events_from_csv_keep_text_as_it_is(spark, scratch_dir):
    # made-up rows for this test
    with open(f"{scratch_dir}/events.csv", "w", newline="") as f:
        f.write(HEADER + "\n2019-10-01 00:00:05 UTC,view,1,2053013555631882655,\" a,\nb \",\"say \"\"x\"\" \\\",1.5,7,s\n"
                "yesterday,cart,2,,,,,,\n")
    one, two = sorted(events_from_csv(spark, scratch_dir).collect(), key=lambda r: r.product_id)
    assert (one.category_id, one.category_code, one.brand, one.price) == (2053013555631882655, " a,\nb ", 'say "x" \\', 1.5)
    assert one.event_time is not None
    assert two.event_time is None and two.event_type == "cart" and two.user_id is None
