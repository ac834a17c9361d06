import hashlib
import math

import pytest
from pyspark.sql import functions as F

from clickseg.operators import evaluation as EV
from clickseg.operators import events as EVENTS
from clickseg.operators import reports as R
from clickseg.operators.events import sample_events
from clickseg.sources.tables import read_table
from tests.oracle import rows_of


def test_sample_is_layout_independent_and_sized(spark, odd):
    events = read_table(spark, odd, "shop_events")
    a = sample_events(events, 0.05, 42)
    b = sample_events(events.repartition(7).orderBy(F.rand(3)), 0.05, 42)
    assert rows_of(a) == rows_of(b)
    n, k = events.count(), a.count()
    assert abs(k - 0.05 * n) <= 5 * math.sqrt(0.05 * 0.95 * n) + 1
    other = sample_events(events, 0.05, 43)
    assert rows_of(other) != rows_of(a)


def test_sample_draws_copies_independently(spark):
    # one row repeated many times, and a row with few copies: made up for the test
    rows = [("2025-03-01 00:00:00 UTC", "view", 1, 2, None, None, 1.0, 3, "s")] * 4000
    rows += [("2025-03-02 00:00:00 UTC", "cart", 1, 2, None, None, 1.0, 3, "s")] * 40
    from clickseg.sources.tables import RAW_EVENTS_SCHEMA
    df = spark.createDataFrame(rows, RAW_EVENTS_SCHEMA)
    got = sample_events(df, 0.25, 1).groupBy("event_type").count().collect()
    counts = {r.event_type: r["count"] for r in got}
    assert abs(counts["view"] - 1000) <= 5 * math.sqrt(4000 * 0.25 * 0.75) + 1
    assert 0 < counts.get("cart", 0) < 40


def test_evaluation_sample_uses_md5_rule(spark):
    rows = [(i, float(i), 0.0, 0.0, i % 3 - 1) for i in range(1, 3001)]
    df = spark.createDataFrame(rows, "user_id bigint, pc1 double, pc2 double, pc3 double, cluster int")
    got = sorted(r.user_id for r in EV.evaluation_sample(df).collect())

    def h(i):
        return int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16)
    want = sorted(sorted((h(i), i) for i, *_, c in rows if c != -1)[:1000])
    assert got == sorted(i for _, i in want)


@pytest.mark.parametrize("few", [0, 1_000_000])
def test_only_repeated_rows_are_grouped(spark, monkeypatch, few):
    monkeypatch.setattr(EVENTS, "FEW_HASHES", few)
    rows = spark.createDataFrame([(i, None if i % 2 else "a") for i in range(2000)] + [(7, None)] * 3 + [(8, "a")], "n long, t string")
    assert EVENTS.repeated_hashes(rows, ["n", "t"]).count() == 2
    assert sorted(tuple(r) for r in R.duplicate_rows(rows).collect()) == [(7, None, 4), (8, "a", 2)]
    assert rows_of(sample_events(rows, 1.0, 42, ["n", "t"])) == rows_of(rows)
