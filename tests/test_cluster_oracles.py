"""Density-cluster queries compared with brute-force DuckDB SQL at sf0.01."""

import pytest

from clickseg.operators import dbscan as DB
from clickseg.operators import evaluation as EV
from clickseg.operators import profiles as PR
from clickseg.plans import jobs
from tests.oracle import assert_same

CASES = [
    ("dbscan_clusters", jobs.dbscan_clusters, DB.DBSCAN_CLUSTERS_SQL),
    ("cluster_summary", jobs.cluster_summary, EV.CLUSTER_SUMMARY_SQL),
    ("cluster_display_points", jobs.cluster_display_points, EV.CLUSTER_DISPLAY_POINTS_SQL),
    ("evaluation_sample", jobs.evaluation_sample, EV.EVALUATION_SAMPLE_SQL),
    ("silhouette_sample", jobs.silhouette_sample, EV.SILHOUETTE_SAMPLE_SQL),
    ("calinski_harabasz", jobs.calinski_harabasz, EV.CALINSKI_HARABASZ_SQL),
    ("davies_bouldin", jobs.davies_bouldin, EV.DAVIES_BOULDIN_SQL),
    ("cluster_means", jobs.cluster_means, PR.CLUSTER_MEANS_SQL),
    ("cluster_deviations", jobs.cluster_deviations, PR.CLUSTER_DEVIATIONS_SQL),
    ("top_cluster_features", jobs.top_cluster_features, PR.TOP_CLUSTER_FEATURES_SQL),
    ("segment_model_from_labels", jobs.segment_model_from_labels, PR.SEGMENT_MODEL_FROM_LABELS_SQL),
    ("eps_sweep", jobs.eps_sweep, EV.EPS_SWEEP_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_cluster_query_matches_sql(spark, sf001, name, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql, digits=9, rel=1e-7)
