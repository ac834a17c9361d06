import numpy as np
import pytest
from pyspark.sql import functions as F

from clickseg.operators.dbscan import dbscan
from clickseg.operators.neighbors import k_distance


def line_points(spark, xs, shift=0.0):
    rows = [(i, float(x) + shift, 0.0, 0.0) for i, x in enumerate(xs)]
    return spark.createDataFrame(rows, "user_id bigint, pc1 double, pc2 double, pc3 double")


XS = [0, 1, 2, 3, 7, 11, 12, 13, 14, 40]


@pytest.mark.parametrize("shift", [0.0, -20.0])
def test_k_distance_line(spark, shift):
    out = dict(k_distance(line_points(spark, XS, shift), k=4).collect())
    assert [out[i] for i in range(10)] == [3, 2, 2, 3, 5, 3, 2, 2, 3, 28]


@pytest.mark.parametrize("shift", [0.0, -20.0])
@pytest.mark.parametrize("parts", [1, 7])
def test_dbscan_line(spark, shift, parts):
    pts = line_points(spark, XS, shift).repartition(parts)
    out = dict(dbscan(pts, eps=4.0, min_samples=4).collect())
    assert [out[i] for i in range(10)] == [0, 0, 0, 0, 0, 1, 1, 1, 1, -1]


def brute_k_distance(p, k):
    d = np.sqrt(((p[:, None, :] - p[None, :, :]) ** 2).sum(-1))
    return np.sort(d, axis=1)[:, k - 1]


def brute_dbscan(p, eps, m):
    d = np.sqrt(((p[:, None, :] - p[None, :, :]) ** 2).sum(-1))
    adj = d <= eps
    core = adj.sum(1) >= m
    n = len(p)
    comp = -np.ones(n, dtype=int)
    for i in range(n):
        if core[i] and comp[i] < 0:
            stack = [i]
            comp[i] = i
            while stack:
                u = stack.pop()
                for v in np.nonzero(adj[u] & core)[0]:
                    if comp[v] < 0:
                        comp[v] = i
                        stack.append(v)
    roots = sorted({comp[i] for i in range(n) if core[i]})
    number = {r: j for j, r in enumerate(roots)}
    lab = np.full(n, -1)
    for i in range(n):
        if core[i]:
            lab[i] = number[comp[i]]
        else:
            cs = [number[comp[j]] for j in np.nonzero(adj[i] & core)[0]]
            if cs:
                lab[i] = min(cs)
    return lab


def random_points(seed, n=400):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 3, size=(4, 3))
    p = np.concatenate([c + rng.normal(0, 0.3 + i * 0.2, size=(n // 5, 3))
                        for i, c in enumerate(centres)] + [rng.uniform(-8, 8, size=(n // 5, 3))])
    p = np.round(p, 2)
    p[:15] = p[0]  # a pile of identical points
    return p


def as_frame(spark, p):
    return spark.createDataFrame([(int(i), *map(float, r)) for i, r in enumerate(p)],
                                 "user_id bigint, pc1 double, pc2 double, pc3 double")


@pytest.mark.parametrize("seed", [1, 2])
def test_k_distance_equals_brute_force(spark, seed):
    p = random_points(seed)
    got = dict(k_distance(as_frame(spark, p), k=4).collect())
    want = brute_k_distance(p, 4)
    assert np.allclose([got[i] for i in range(len(p))], want, rtol=1e-12, atol=1e-12)


@pytest.mark.parametrize("seed,eps", [(1, 0.5), (2, 0.8), (3, 0.3)])
def test_dbscan_equals_brute_force(spark, seed, eps):
    p = random_points(seed)
    got = dict(dbscan(as_frame(spark, p).repartition(5), eps=eps, min_samples=4).collect())
    want = brute_dbscan(p, eps, 4)
    assert [got[i] for i in range(len(p))] == list(want)


def test_larger_eps_never_adds_noise(spark, sf001):
    pts = spark.read.parquet(f"{sf001}/user_points.parquet")
    small = dbscan(pts, 0.2).withColumnRenamed("cluster", "c1")
    large = dbscan(pts, 0.4).withColumnRenamed("cluster", "c2")
    bad = small.join(large, "user_id").where((F.col("c1") != -1) & (F.col("c2") == -1)).count()
    assert bad == 0


from clickseg.operators import evaluation as EV
from clickseg.operators import knee as KN


def test_scores_on_four_points(spark):
    pts = spark.createDataFrame([(1, 0.0, 0.0, 0.0, 0), (2, 1.0, 0.0, 0.0, 0),
                                 (3, 4.0, 0.0, 0.0, 1), (4, 5.0, 0.0, 0.0, 1)],
                                "user_id bigint, pc1 double, pc2 double, pc3 double, cluster int")
    assert abs(EV.silhouette(pts).first()["silhouette"] - 0.746032) < 1e-6
    assert abs(EV.calinski_harabasz(pts).first()["calinski_harabasz"] - 32) < 1e-9
    assert abs(EV.davies_bouldin(pts).first()["davies_bouldin"] - 0.25) < 1e-9


def curve_of(spark, values):
    return spark.createDataFrame(list(enumerate(map(float, values))), "position bigint, k_distance double")


def test_knee_fixture(spark):
    out = {r["sensitivity"]: r for r in KN.knee_radius(
        curve_of(spark, [1, 2, 3, 4, 5, 10, 15, 20, 40, 100]), (0.5, 1.0, 10.0)).collect()}
    assert (out[0.5]["position"], out[0.5]["radius"]) == (7, 20.0)
    assert (out[1.0]["position"], out[1.0]["radius"]) == (7, 20.0)
    assert out[10.0]["position"] is None and out[10.0]["radius"] is None
    flat = KN.knee_radius(curve_of(spark, [3, 3, 3, 3])).collect()
    assert all(r["position"] is None for r in flat)


def brute_knee(x, s):
    n = len(x)
    if n < 3 or x[-1] == x[0]:
        return None
    y = [(v - x[0]) / (x[-1] - x[0]) for v in x]
    d = [(1 - y[n - 1 - i]) - i / (n - 1) for i in range(n)]
    is_max = [0 < i < n - 1 and d[i - 1] <= d[i] >= d[i + 1] for i in range(n)]
    is_min = [0 < i < n - 1 and d[i - 1] >= d[i] <= d[i + 1] for i in range(n)]
    first = next((i for i in range(n) if is_max[i]), None)
    if first is None:
        return None
    m, t = None, None
    for i in range(first, n - 1):
        if is_max[i]:
            m, t = i, d[i] - s / (n - 1)
        if is_min[i]:
            t = 0.0
        if d[i + 1] < t:
            return n - 1 - m
    return None


@pytest.mark.parametrize("seed", [3, 4, 5])
def test_knee_equals_walk(spark, seed):
    rng = np.random.default_rng(seed)
    x = np.sort(np.round(np.exp(rng.normal(0, 1, size=300)), 3)).tolist()
    got = {r["sensitivity"]: r["position"] for r in KN.knee_radius(curve_of(spark, x), (0.5, 1.0), bucket=64).collect()}
    for s in (0.5, 1.0):
        assert got[s] == brute_knee(x, s)


def test_curve_positions(spark):
    kd = spark.createDataFrame([(i, float(v)) for i, v in enumerate([5, 1, 3, 3, 2])],
                               "user_id bigint, k_distance double")
    rows = KN.k_distance_curve(kd.repartition(3)).orderBy("position").collect()
    assert [(r.position, r.k_distance) for r in rows] == [(0, 1), (1, 2), (2, 3), (3, 3), (4, 5)]


@pytest.mark.parametrize("seed", [7, 8, 9])
def test_dbscan_dense_cells_equal_brute_force(spark, seed):
    # tight blobs make dense cells whose links sit near the radius
    rng = np.random.default_rng(seed)
    eps = 1.0
    centres = rng.uniform(0, 3.5, size=(40, 3))
    p = np.concatenate([c + rng.normal(0, 0.02, size=(int(rng.integers(2, 7)), 3)) for c in centres]
                       + [rng.uniform(0, 3.5, size=(30, 3))])
    got = dict(dbscan(as_frame(spark, p).repartition(3), eps=eps, min_samples=4).collect())
    want = brute_dbscan(p, eps, 4)
    assert [got[i] for i in range(len(p))] == list(want)


def test_dbscan_links_dense_cells_by_exact_pairs(spark):
    # two dense cells two apart: their facing extremes are 1.003 apart, but
    # another pair is 0.604 apart, and the cell between them is empty
    a = [(0.575, 0.0, 0.0), (0.57, 0.5, 0.5), (0.1, 0.1, 0.1), (0.2, 0.2, 0.1)]
    b = [(1.16, 0.576, 0.576), (1.17, 0.55, 0.55), (1.6, 0.3, 0.3), (1.7, 0.2, 0.2)]
    p = np.array(a + b)
    got = dict(dbscan(as_frame(spark, p), eps=1.0, min_samples=4).collect())
    want = brute_dbscan(p, 1.0, 4)
    assert list(want) == [0] * 8
    assert [got[i] for i in range(8)] == list(want)


@pytest.mark.parametrize("distance", [0.99, 1.01])
def test_dbscan_settles_curved_faces_of_dense_cells(spark, distance):
    # two crowded cells with an empty one between them; only one pair of points decides
    rng = np.random.default_rng(5)
    a = np.column_stack([rng.uniform(0.02, 0.3, 200), rng.uniform(0.02, 0.5, (200, 2))])
    b = np.column_stack([rng.uniform(1.45, 1.7, 200), rng.uniform(0.02, 0.5, (200, 2))])
    a[7], b[9] = (0.5, 0.31, 0.22), (0.5 + distance, 0.31, 0.22)
    a[8], b[10] = (0.56, 0.02, 0.02), (1.2, 0.57, 0.57)
    p = np.concatenate([a, b]) if distance < 1 else np.concatenate([a[:8], b[:10]])
    got = dict(dbscan(as_frame(spark, p), eps=1.0, min_samples=4).collect())
    assert [got[i] for i in range(len(p))] == list(brute_dbscan(p, 1.0, 4))


def test_k_distance_across_blocks(spark, monkeypatch):
    from clickseg.operators import neighbors
    monkeypatch.setattr(neighbors, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(9)
    # sparse points around and one right beside a very dense pile
    p = np.concatenate([rng.normal(0, 1e-3, (700, 3)), rng.uniform(-9, 9, (60, 3)), [[0.5, 0, 0]]])
    out = dict(k_distance(as_frame(spark, p), k=5).collect())
    assert np.allclose([out[i] for i in range(len(p))], brute_k_distance(p, 5), rtol=1e-12, atol=0)


@pytest.mark.parametrize("gap", [0.95, 0.999, 1.2])
def test_dbscan_beside_a_large_dense_cell(spark, gap):
    rng = np.random.default_rng(4)
    pile = rng.uniform(0, 0.5, (900, 3))
    beside = [[0.5 + gap * x, 0.25, 0.25] for x in (1, 2, 3)] + [[0.25, -0.9, 0.1], [0.1, 0.2, 1.49]]
    p = np.concatenate([pile, beside])
    out = dict(dbscan(as_frame(spark, p), eps=1.0, min_samples=6).collect())
    assert [out[i] for i in range(len(p))] == brute_dbscan(p, 1.0, 6).tolist()
