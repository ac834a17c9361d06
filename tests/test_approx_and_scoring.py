"""Approximate variants within their stated tolerances; scoring against NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickseg.operators import features as FE
from clickseg.plans import jobs
from clickseg.sources.tables import feature_columns, read_table
from tests.oracle import duck


def rank_ok(values, q, p, tol):
    v = np.sort(np.asarray(values, dtype=float))
    n = len(v)
    near = v[np.argmin(np.abs(v - q))]
    if abs(near - q) <= 1e-9 * max(1.0, abs(q)):
        q = near
    lo, hi = np.searchsorted(v, q, "left"), np.searchsorted(v, q, "right") - 1
    target = p * (n - 1)
    return q in v and (lo - tol * n <= target <= hi + tol * n)


def test_approx_describe_within_rank_tolerance(spark, sf001):
    exact = {r.column: r for r in jobs.describe_events(spark, sf001).collect()}
    approx = {r.column: r for r in jobs.approx_describe_events(spark, sf001).collect()}
    _, rows = duck(sf001, "SELECT product_id, category_id, price, user_id FROM shop_events")
    for i, c in enumerate(["product_id", "category_id", "price", "user_id"]):
        vals = [r[i] for r in rows if r[i] is not None]
        a, e = approx[c], exact[c]
        assert (a["count"], a.min, a.max) == (e["count"], e.min, e.max)
        assert a.mean == pytest.approx(e.mean)
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert rank_ok(vals, a[name], p, 0.01), (c, name)


def test_approx_k_distance_summary(spark, sf001):
    exact = jobs.k_distance_summary(spark, sf001).first()
    approx = jobs.approx_k_distance_summary(spark, sf001).first()
    kd = [r.k_distance for r in jobs.k_distance(spark, sf001).collect()]
    assert (approx.points, approx.min, approx.max) == (exact.points, exact.min, exact.max)
    for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        assert rank_ok(kd, approx[name], p, 0.01)


def test_approx_robust_scale_uses_admissible_quartiles(spark, sf001):
    features = read_table(spark, sf001, "user_features")
    cols = feature_columns(features)
    names, rows = duck(sf001, "SELECT * FROM user_features")
    arr = np.nan_to_num(np.array([[np.nan if r[names.index(c)] is None else r[names.index(c)]
                                   for c in cols] for r in rows], dtype=float))
    ids = [r[names.index("user_id")] for r in rows]
    got = jobs.approx_robust_scale(spark, sf001)
    for j, c in enumerate(cols[:12]):
        vals = {r.user_id: r.value for r in got.where(F.col("feature") == c).collect()}
        x = arr[:, j]
        # recover the triple from two distinct values and check the ranks it implies
        pairs = [(x[i], vals[ids[i]]) for i in range(len(ids)) if ids[i] is not None]
        distinct = sorted({a for a, _ in pairs})
        if len(distinct) < 2:
            continue
        (x1, v1) = next(p for p in pairs if p[0] == distinct[0])
        (x2, v2) = next(p for p in pairs if p[0] == distinct[-1])
        scale = (x2 - x1) / (v2 - v1)
        median = x1 - v1 * scale
        assert rank_ok(x, median, 0.5, 0.001), c


def test_pca_axes_and_scoring_match_numpy(spark, sf001):
    features = read_table(spark, sf001, "user_features")
    cols = feature_columns(features)
    names, rows = duck(sf001, "SELECT * FROM user_features ORDER BY user_id NULLS LAST")
    arr = np.nan_to_num(np.array([[np.nan if r[names.index(c)] is None else r[names.index(c)]
                                   for c in cols] for r in rows], dtype=float))
    q1, med, q3 = np.quantile(arr, [0.25, 0.5, 0.75], axis=0)
    scale = np.where(q3 - q1 == 0, 1.0, q3 - q1)
    z = (arr - med) / scale
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False))
    order = np.argsort(vals)[::-1]
    axes = vecs[:, order[:3]].T
    for row in axes:
        if row[np.argmax(np.abs(row))] < 0:
            row *= -1
    got = {(r.component, r.feature): r for r in jobs.pca_axes(spark, sf001).collect()}
    for k in range(3):
        for i, c in enumerate(cols):
            assert got[(k + 1, c)].loading == pytest.approx(axes[k, i], abs=1e-7)
            assert got[(k + 1, c)].centre == pytest.approx(z[:, i].mean(), abs=1e-9)
    proj = (z - z.mean(axis=0)) @ axes.T
    _, model = duck(sf001, "SELECT pc1, pc2, pc3 FROM segment_model ORDER BY cluster")
    centres = np.array(model, dtype=float)
    dist = np.sqrt(((proj[:, None, :] - centres[None]) ** 2).sum(-1))
    want = dist.argmin(axis=1)
    scored = {r.user_id: r.cluster for r in jobs.scoring_job(spark, sf001).collect()}
    srt = np.sort(dist, axis=1)
    for i, r in enumerate(rows):
        if srt[i, 1] - srt[i, 0] > 1e-9 * max(srt[i, 0], 1.0):
            assert scored[r[names.index("user_id")]] == want[i]
    funnel = {r.cluster: r for r in jobs.funnel_by_segment(spark, sf001).collect()}
    assert sum(r.views for r in funnel.values()) > 0


def test_vocabulary_drift(spark, sf001):
    features = read_table(spark, sf001, "user_features")
    stored = FE.stored_vocabulary(features)
    new = [r.category_id for r in FE.category_vocabulary(read_table(spark, sf001, "shop_events"))
           .orderBy("rank").collect()]
    out = {r.category_id: r for r in jobs.vocabulary_drift(spark, sf001).collect()}
    assert set(out) == set(stored) | set(new)
    for c, r in out.items():
        assert r.stored_rank == (stored.index(c) + 1 if c in stored else None)
        assert r.new_rank == (new.index(c) + 1 if c in new else None)
        assert r.status == ("kept" if c in stored and c in new else "left" if c in stored else "entered")
