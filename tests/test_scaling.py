import numpy as np
import pytest
from pyspark.sql import functions as F

from clickseg.operators import reports as R
from clickseg.operators import scaling as S
from clickseg.plans import jobs
from clickseg.sources.tables import feature_columns, read_table, zero_filled_features
from tests.oracle import duck


def features_np(root, cols):
    names, rows = duck(root, "SELECT * FROM user_features")
    arr = np.array([[np.nan if r[names.index(c)] is None else float(r[names.index(c)]) for c in cols]
                    for r in rows])
    ids = [r[names.index("user_id")] for r in rows]
    return ids, arr


def test_scaling_fixture(spark):
    df = spark.createDataFrame([(i, float(a), float(b), 5.0) for i, (a, b) in
                                enumerate(zip([1, 2, 3, 4, 5, 100], [0, 0, 0, 0, 0, 9]))],
                               "id bigint, a double, b double, c double")
    cols = ["a", "b", "c"]
    sp = S.standard_params(df, cols)
    last = S.apply_scaling(df, {c: sp[c][0] for c in cols}, {c: sp[c][1] for c in cols}, ["id"]) \
        .where("id = 5").first()
    assert (round(last.a, 4), round(last.b, 4), last.c) == (2.2346, 2.2361, 0)
    rp = S.robust_params(df, cols)
    last = S.apply_scaling(df, {c: rp[c][1] for c in cols}, {c: rp[c][3] for c in cols}, ["id"]) \
        .where("id = 5").first()
    assert (round(last.a, 4), last.b, last.c) == (38.6, 9, 0)


def test_correlations_match_numpy(spark, odd):
    features = read_table(spark, odd, "user_features")
    cols = feature_columns(features)
    got = {(r.feature_a, r.feature_b): r.corr for r in R.correlation_matrix(features, cols).collect()}
    _, arr = features_np(odd, cols)
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            ok = ~np.isnan(arr[:, i]) & ~np.isnan(arr[:, j])
            x, y = arr[ok, i], arr[ok, j]
            if ok.sum() < 2 or x.std() == 0 or y.std() == 0:
                assert got[(a, b)] is None, (a, b)
            else:
                assert got[(a, b)] == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9), (a, b)


def test_pca_projection_matches_numpy(spark, sf001):
    out = {r.user_id: (r.pc1, r.pc2, r.pc3) for r in jobs.pca_projection(spark, sf001).collect()}
    features = read_table(spark, sf001, "user_features")
    cols = feature_columns(features)
    ids, arr = features_np(sf001, cols)
    arr = np.nan_to_num(arr)
    sd = arr.std(axis=0)
    sd[sd == 0] = 1
    z = (arr - arr.mean(axis=0)) / sd
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False))
    order = np.argsort(vals)[::-1]
    axes = vecs[:, order[:3]].T
    for row in axes:
        if row[np.argmax(np.abs(row))] < 0:
            row *= -1
    proj = (z - z.mean(axis=0)) @ axes.T
    for uid, want in zip(ids, proj):
        assert np.allclose(out[uid], want, atol=1e-7)
    ev = {r.component: r.variance_ratio for r in jobs.pca_explained_variance(spark, sf001).collect()}
    ratios = vals[order] / vals.sum()
    assert [ev[1], ev[2], ev[3]] == pytest.approx(list(ratios[:3]), abs=1e-9)


def test_robust_params_match_numpy(spark, sf001):
    got = {r.feature: r for r in jobs.robust_scaler_params(spark, sf001).collect()}
    features = read_table(spark, sf001, "user_features")
    cols = feature_columns(features)
    _, arr = features_np(sf001, cols)
    arr = np.nan_to_num(arr)
    for i, c in enumerate(cols):
        q1, med, q3 = np.quantile(arr[:, i], [0.25, 0.5, 0.75])
        assert (got[c].q1, got[c].median, got[c].q3) == pytest.approx((q1, med, q3), abs=1e-9)
        assert got[c].scale == pytest.approx(q3 - q1 if q3 != q1 else 1.0)
        assert got[c].position == i + 1
