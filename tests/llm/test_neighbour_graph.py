"""Recall of the neighbour graph against comparing all vectors, and odd vectors."""

import math

import numpy as np

from clickseg.llm import neighbour_graph


def exact(ids, x, query_id, query, k):
    score = x @ query
    order = [i for i in np.lexsort((ids, -score)) if ids[i] != query_id]
    return [int(ids[i]) for i in order[:k]]


def test_recall_over_several_windows(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "WINDOW", 256)
    draw = np.random.default_rng(5)
    x = draw.normal(size=(3000, 24)) + draw.normal(size=(30, 24))[draw.integers(0, 30, 3000)]
    x[1000:1400] = x[7]  # a vector with many copies
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = neighbour_graph.search(neighbour_graph.build_graph(vectors), vectors.where("vec_id % 20 = 0"), k=20).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        assert math.isclose(r.score, x[r.query_id] @ x[r.vec_id], rel_tol=1e-12)
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert len(got) == 150 and {len(v) for v in got.values()} == {20}
    right = sum(len(set(v) & set(exact(np.arange(3000), x, q, x[q], 20))) for q, v in got.items())
    assert right >= 0.95 * 20 * 150


def test_odd_vectors_and_small_tables(spark):
    schema = "vec_id long, embedding array<float>, score string"
    rows = [(0, [1.0, 0.0]), (1, [0.0, 0.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [1.0, 0.0]),
            (6, [2.0]), (7, [-1.0, 5.0]), (8, []), (9, [float("inf"), 0.0]), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], schema)
    graph = neighbour_graph.build_graph(vectors)
    found = neighbour_graph.search(graph, vectors.where("vec_id in (0, 1, 2, 6)"), k=20).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 6, 2.0), (0, 2, 5, 1.0), (0, 3, 7, -1.0), (6, 1, 0, 2.0), (6, 2, 5, 2.0), (6, 3, 7, -2.0)]
    empty = vectors.limit(0)
    assert neighbour_graph.search(neighbour_graph.build_graph(empty), empty).collect() == []
    assert neighbour_graph.search(graph, empty).collect() == []
