import numpy as np
import pytest

from clickseg.operators import segments as SG
from clickseg.operators.features import VALID_PURCHASES_SQL
from clickseg.plans import jobs
from clickseg.sources.tables import read_table
from tests.oracle import duck


def cost(p, centres):
    d = ((p[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    return d.min(axis=1).sum(), d.argmin(axis=1)


def test_kmeans_laws(spark, sf001):
    pts = read_table(spark, sf001, "user_points")
    model = read_table(spark, sf001, "segment_model")
    trained = jobs.train_segment_model(spark, sf001).orderBy("cluster").collect()
    p = np.array([[r.pc1, r.pc2, r.pc3] for r in pts.collect()])
    stored = np.array([[r.pc1, r.pc2, r.pc3] for r in model.orderBy("cluster").collect()])
    centres = np.array([[r.pc1, r.pc2, r.pc3] for r in trained])
    assert [r.cluster for r in trained] == list(range(6))
    assert [tuple(c) for c in centres] == sorted(tuple(c) for c in centres)
    new_cost, label = cost(p, centres)
    assert new_cost <= cost(p, stored)[0] + 1e-9
    for j in range(6):
        members = p[label == j]
        assert len(members) == trained[j].users > 0
        assert np.allclose(members.mean(axis=0), centres[j], rtol=1e-6, atol=1e-9)


def test_assign_ties_to_smaller_cluster(spark):
    pts = spark.createDataFrame([(1, 2.5, 0.0, 0.0), (2, 0.4, 0.0, 0.0)],
                                "user_id bigint, pc1 double, pc2 double, pc3 double")
    model = spark.createDataFrame([(0, 0.5, 0.0, 0.0), (1, 4.5, 0.0, 0.0)],
                                  "cluster int, pc1 double, pc2 double, pc3 double")
    out = {r.user_id: (r.cluster, r.distance) for r in SG.assign_segments(pts, model).collect()}
    assert out[1] == (0, 2.0) and out[2][0] == 0
    assert out[2][1] == pytest.approx(0.1)


def test_many_centres_give_the_nearest_one(spark):
    # made up for the test: clumps, exact ties on a lattice, far, missing and infinite points
    draw = np.random.default_rng(3)
    lattice = np.stack(np.meshgrid(*[np.arange(6.0)] * 3), axis=-1).reshape(-1, 3)
    centres = np.r_[lattice, draw.normal(2, 0.01, (500, 3)), draw.normal(0, 300, (300, 3)), lattice[:5]]
    places = np.r_[lattice[:100] + 0.5, draw.normal(2, 0.02, (500, 3)), draw.normal(0, 400, (500, 3)), draw.normal(0, 1e7, (50, 3)), centres[:50]]
    clusters = draw.permutation(len(centres))
    model = spark.createDataFrame([(int(c), *map(float, x)) for c, x in zip(clusters, centres)], "cluster int, pc1 double, pc2 double, pc3 double")
    rows = [(i, *map(float, x)) for i, x in enumerate(places)] + [(-1, None, 0.0, 0.0), (-2, float("inf"), 0.0, 0.0)]
    pts = spark.createDataFrame(rows, "user_id bigint, pc1 double, pc2 double, pc3 double").repartition(3)
    out = {r.user_id: (r.distance, r.cluster) for r in SG.assign_segments(pts, model).collect()}
    assert out.pop(-1) == (None, 0) and out.pop(-2) == (float("inf"), 0)
    gaps = places[:, None, :] - centres[None]
    apart = np.sqrt(gaps[..., 0] ** 2 + gaps[..., 1] ** 2 + gaps[..., 2] ** 2)
    want = {i: min(zip(map(float, row), map(int, clusters))) for i, row in enumerate(apart)}
    assert out == want


def test_segment_profile_and_revenue_follow_from_the_scored_users(spark, sf001):
    scored = {r.user_id: r for r in jobs.scoring_job(spark, sf001).collect()}
    views = {}
    for r in scored.values():
        views.setdefault(r.cluster, []).append(r.total_views or 0)
    profile = {r.cluster: r for r in jobs.scored_segment_profile(spark, sf001).where("feature = 'total_views'").collect()}
    assert {c: r.users for c, r in profile.items()} == {c: len(v) for c, v in views.items()}
    for c, r in profile.items():
        assert abs(r["mean"] - sum(views[c]) / len(views[c])) < 1e-6
    _, bought = duck(sf001, f"SELECT user_id, count(*) FROM ({VALID_PURCHASES_SQL}) GROUP BY 1")
    want = {}
    for user, n in bought:
        if user in scored:
            want[scored[user].cluster] = want.get(scored[user].cluster, 0) + n
    got = {}
    for r in jobs.revenue_by_segment_daily(spark, sf001).collect():
        got[r.cluster] = got.get(r.cluster, 0) + r.purchases
    assert {c: n for c, n in got.items() if n} == want
    assert {r.cluster: r.purchases for r in jobs.funnel_by_segment(spark, sf001).collect() if r.purchases} == want
