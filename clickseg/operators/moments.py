"""Pairwise co-moments of many numeric columns in two cheap passes.

Pass one takes each column's mean. Pass two multiplies the centred values of a batch of
rows as matrices: with missing values as 0 and a second matrix that marks the present
ones, four products give every pair's sums over the rows that have both. Each task sends
one row per pair of columns, and Spark adds those up, so p² rows reach the driver however
many rows the table has. Centring on the mean keeps the sums free of cancellation even
for heavy-tailed counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SUMS = ("n", "sx", "sxx", "sxy")


def _q(c: str):
    return F.col(f"`{c}`")


def pairwise_moments(df: DataFrame, cols: Sequence[str]) -> dict[str, np.ndarray]:
    """n, sum x, sum y, sum xx, sum yy and sum xy per pair over complete rows.

    Returned arrays are p × p; entry (i, j) covers rows where columns i and j
    are both non-NULL (NaN counts as missing), in values centred on each
    column's overall mean.
    """
    p = len(cols)
    data = df.select(*[F.when(~F.isnan(_q(c).cast("double")), _q(c).cast("double")).alias(f"v{i}")
                       for i, c in enumerate(cols)])
    row = data.agg(*[F.avg(f"v{i}") for i in range(p)]).first()
    means = np.array([m or 0.0 for m in row])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((4, p, p))
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns]) - means
            there = (~np.isnan(x)).astype(float)
            x = np.nan_to_num(x, posinf=np.inf, neginf=-np.inf)
            sums += np.stack([there.T @ there, x.T @ there, (x * x).T @ there, x.T @ x])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(p * p, dtype=np.int32)), *(pa.array(m.ravel()) for m in sums)], names=["pair", *_SUMS])

    total = data.mapInArrow(products, "pair int, " + ", ".join(f"{c} double" for c in _SUMS))
    rows = total.groupBy("pair").agg(*[F.sum(c).alias(c) for c in _SUMS]).collect()
    out = {c: np.zeros(p * p) for c in _SUMS}
    for r in rows:
        for c in _SUMS:
            out[c][r["pair"]] = r[c]
    n, sx, sxx, sxy = (out[c].reshape(p, p) for c in _SUMS)
    return {"n": n, "sx": sx, "sy": sx.T.copy(), "sxx": sxx, "syy": sxx.T.copy(), "sxy": sxy, "means": means}


def covariance_matrix(df: DataFrame, cols: Sequence[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """Column means and the population covariance matrix of complete rows."""
    m = pairwise_moments(df, cols)
    n = m["n"]
    with np.errstate(invalid="ignore", divide="ignore"):
        cov = (m["sxy"] - m["sx"] * m["sy"] / n) / n
    cov = np.nan_to_num(cov)
    means = m["means"] + np.nan_to_num(np.diag(m["sx"]) / np.diag(n))
    return means, cov, int(n.max()) if n.size else 0


def correlation_values(df: DataFrame, cols: Sequence[str]) -> np.ndarray:
    """Pearson correlations over pairwise complete rows; NaN where undefined."""
    m = pairwise_moments(df, cols)
    n = m["n"]
    with np.errstate(invalid="ignore", divide="ignore"):
        cxy = m["sxy"] - m["sx"] * m["sy"] / n
        vx = m["sxx"] - m["sx"] ** 2 / n
        vy = m["syy"] - m["sy"] ** 2 / n
        scale = np.maximum(np.abs(m["sxx"]), 1.0) * 1e-12
        ok = (n >= 2) & (vx > scale) & (vy > scale.T)
        corr = np.where(ok, cxy / np.sqrt(vx * vy), np.nan)
    corr = np.clip(corr, -1.0, 1.0)
    for i in range(len(cols)):
        if ok[i, i]:
            corr[i, i] = 1.0
    return corr
