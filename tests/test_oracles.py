"""Queries compared with their DuckDB cross-check SQL on the sf0.01 and odd tables."""

import pytest

from clickseg.operators import features as FE
from clickseg.operators import knee as KN
from clickseg.operators import neighbors as NB
from clickseg.operators import reports as R
from clickseg.operators import scaling as S
from clickseg.operators import segments as SG
from clickseg.plans import ingest as IN
from clickseg.plans import jobs
from tests.oracle import assert_same

CASES = [
    ("category_vocabulary", jobs.category_vocabulary, FE.CATEGORY_VOCABULARY_SQL),
    ("category_purchase_counts", jobs.category_purchase_counts, FE.CATEGORY_PURCHASE_COUNTS_SQL),
    ("assign_segments", jobs.assign_segments, SG.ASSIGN_SEGMENTS_SQL),
    ("k_distance", jobs.k_distance, NB.K_DISTANCE_SQL),
    ("k_distance_summary", jobs.k_distance_summary, KN.K_DISTANCE_SUMMARY_SQL),
    ("k_distance_curve", jobs.k_distance_curve, KN.K_DISTANCE_CURVE_SQL),
    ("knee_radius", jobs.knee_radius, KN.KNEE_RADIUS_SQL),
    ("standard_scale_features", jobs.standard_scale_features, S.STANDARD_SCALE_FEATURES_SQL),
    ("robust_scale_features", jobs.robust_scale_features, S.ROBUST_SCALE_FEATURES_SQL),
    ("describe_features", jobs.describe_features, R.DESCRIBE_FEATURES_SQL),
    ("null_unique_profile_features", jobs.null_unique_profile_features, R.NULL_UNIQUE_PROFILE_FEATURES_SQL),
    ("event_time_parts", jobs.event_time_parts, R.EVENT_TIME_PARTS_SQL),
    ("events_ingest", jobs.events_ingest, IN.EVENTS_INGEST_SQL),
    ("feed_append", jobs.feed_append, IN.FEED_APPEND_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, name, fn, sql, which):
    root = f"{data_root}/{which}"
    assert_same(fn(spark, root), root, sql, digits=9, rel=1e-7)
