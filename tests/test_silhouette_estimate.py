"""The estimated mean silhouette against brute force, at sizes where it is exact and where it samples."""

import numpy as np
import pytest

from clickseg.operators.evaluation import approx_silhouette


def brute_mean(p, own):
    member = (own[:, None] == np.arange(own.max() + 1)).astype(float)
    sizes, scores = member.sum(0), []
    for start in range(0, len(p), 500):
        block, c = p[start:start + 500], own[start:start + 500]
        rows = np.arange(len(block))
        sums = np.sqrt(((block[:, None, :] - p[None]) ** 2).sum(-1)) @ member
        a = sums[rows, c] / np.maximum(sizes[c] - 1, 1)
        means = sums / sizes
        means[rows, c] = np.inf
        b = means.min(1)
        top = np.maximum(a, b)
        scores.append(np.where((sizes[c] == 1) | (top == 0), 0.0, (b - a) / np.where(top == 0, 1.0, top)))
    return np.concatenate(scores).mean()


def clusters(sizes, spread, seed=1):
    rng = np.random.default_rng(seed)
    own = np.repeat(np.arange(len(sizes)), sizes)
    return rng.uniform(0, 10, (len(sizes), 3))[own] + rng.normal(0, spread, (len(own), 3)), own


def labelled(spark, p, own):
    import pandas as pd

    frame = pd.DataFrame(p, columns=["pc1", "pc2", "pc3"]).assign(user_id=np.arange(len(p)), cluster=own)
    return spark.createDataFrame(frame)


def test_small_tables_are_scored_exactly(spark):
    p, own = clusters([60, 40, 1, 2, 30], 0.7)
    p[:20] = p[0]
    got = approx_silhouette(labelled(spark, p, own)).first()
    assert (got["points"], got["clusters"]) == (133, 5)
    assert got["silhouette"] == pytest.approx(brute_mean(p, own), abs=1e-9)


def test_one_hot_and_many_small_clusters(spark):
    p, own = clusters([15_000, 5_500] + [4] * 200, 0.8)
    got = approx_silhouette(labelled(spark, p, own)).first()
    assert got["silhouette"] == pytest.approx(brute_mean(p, own), abs=0.01)


def test_samples_of_probes_and_references(spark):
    p, own = clusters([3_000, 2_000, 1_000] + [3] * 50, 1.0)
    got = approx_silhouette(labelled(spark, p, own), probes=4_000, references=800).first()
    assert got["silhouette"] == pytest.approx(brute_mean(p, own), abs=0.03)


def test_undefined_without_two_clusters(spark):
    p, own = clusters([5], 1.0)
    assert approx_silhouette(labelled(spark, p, own)).first()["silhouette"] is None
