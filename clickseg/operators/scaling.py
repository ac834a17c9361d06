"""Standard and robust scaling and principal components of feature tables.

Fitting only brings parameters to the driver: p means and deviations, p
quartile triples, or a p × p covariance matrix from one aggregation of
pairwise co-moments. Applying them is a projection with the parameters as
literals: no join, no shuffle of user rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickseg.operators.moments import covariance_matrix
from clickseg.operators.quantiles import exact_quantiles

FIT_ROWS = 100_000


def _q(c: str):
    return F.col(f"`{c}`")


def standard_params(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """{feature: (mean, population deviation)}; a zero deviation becomes 1."""
    row = df.agg(*[F.avg(_q(c)).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(_q(c)).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    out = {}
    for i, c in enumerate(cols):
        mean = row[f"m{i}"] if row[f"m{i}"] is not None else 0.0
        sd = row[f"s{i}"]
        out[c] = (mean, 1.0 if not sd else sd)
    return out


def robust_params(df: DataFrame, cols: Sequence[str], approximate: bool = False,
                  accuracy: int = 10000) -> dict[str, tuple[float, float, float, float]]:
    """{feature: (q1, median, q3, scale)} with scale = q3 − q1, or 1 when 0."""
    probs = (0.25, 0.5, 0.75)
    if approximate:
        row = df.agg(*[F.percentile_approx(_q(c), list(probs), accuracy).alias(f"q{i}")
                       for i, c in enumerate(cols)]).first()
        quant = {c: dict(zip(probs, row[f"q{i}"])) for i, c in enumerate(cols)}
    else:
        quant = exact_quantiles(df, cols, probs)
    out = {}
    for c in cols:
        q1, med, q3 = quant[c][0.25], quant[c][0.5], quant[c][0.75]
        rng = q3 - q1
        out[c] = (q1, med, q3, 1.0 if rng == 0 else rng)
    return out


def apply_scaling(df: DataFrame, centre: Mapping[str, float], scale: Mapping[str, float],
                  keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """(x − centre)/scale for every listed feature, other key columns kept."""
    return df.select(*keys, *[((_q(c) - F.lit(centre[c])) / F.lit(scale[c])).alias(c) for c in centre])


def to_long(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """(keys..., feature, value) with one row per key row and feature."""
    items = F.array(*[F.struct(F.lit(c).alias("feature"), _q(c).cast("double").alias("value")) for c in cols])
    return df.select(*keys, F.explode(items).alias("_u")).select(*keys, "_u.feature", "_u.value")


def fit_set(features: DataFrame, rows: int = FIT_ROWS) -> DataFrame:
    """The `rows` rows with the smallest user_id, NULL last (bounded top-k)."""
    return features.orderBy(F.asc_nulls_last("user_id")).limit(rows)


def covariance(df: DataFrame, cols: Sequence[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """Means, population covariance matrix and row count from centred co-moments."""
    return covariance_matrix(df, cols)


def principal_axes(cov: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """All eigenvalues (descending) and the top k unit axes as rows.

    Each axis is signed so that its largest-magnitude loading is positive.
    """
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    axes = vectors[:, :k].T.copy()
    for row in axes:
        if row[np.argmax(np.abs(row))] < 0:
            row *= -1
    return values, axes


def fit_pca(df: DataFrame, cols: Sequence[str], k: int = 3) -> dict:
    """{'centre', 'axes', 'eigenvalues'} of the columns' covariance."""
    means, cov, _ = covariance(df, cols)
    values, axes = principal_axes(cov, k)
    return {"centre": means, "axes": axes, "eigenvalues": values}


def project(df: DataFrame, cols: Sequence[str], centre: Sequence[float], axes: np.ndarray,
            keys: Sequence[str] = ("user_id",), names: Sequence[str] = ("pc1", "pc2", "pc3")) -> DataFrame:
    """Centred rows projected on the axes, unwhitened."""
    comps = []
    for name, axis in zip(names, axes):
        total = None
        for c, mu, w in zip(cols, centre, axis):
            term = (_q(c) - F.lit(float(mu))) * F.lit(float(w))
            total = term if total is None else total + term
        comps.append(total.alias(name))
    return df.select(*keys, *comps)


def explained_variance(eigenvalues: np.ndarray, k: int = 3) -> list[tuple[int, float, float]]:
    """(component, share of total variance, running total) for the first k."""
    total = float(np.sum(np.clip(eigenvalues, 0, None)))
    out, running = [], 0.0
    for j in range(k):
        ratio = float(max(eigenvalues[j], 0.0)) / total if total > 0 else 0.0
        running += ratio
        out.append((j + 1, ratio, running))
    return out


# Cross-check SQL (DuckDB) over user_features in long form, NULL read as 0.
FEATURES_LONG_SQL = """
SELECT * FROM (UNPIVOT (SELECT user_id, coalesce(COLUMNS(* EXCLUDE (user_id))::DOUBLE, 0)
                        FROM user_features)
               ON COLUMNS(* EXCLUDE (user_id)) INTO NAME feature VALUE value)
"""

STANDARD_SCALE_FEATURES_SQL = f"""
WITH l AS ({FEATURES_LONG_SQL}),
     s AS (SELECT feature, avg(value) AS m, stddev_pop(value) AS sd FROM l GROUP BY feature)
SELECT l.user_id, l.feature, (l.value - s.m) / coalesce(nullif(s.sd, 0), 1) AS value
FROM l JOIN s USING (feature)
"""

ROBUST_SCALE_FEATURES_SQL = f"""
WITH l AS ({FEATURES_LONG_SQL}),
     s AS (SELECT feature, quantile_cont(value, 0.5) AS med,
                  quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS r
           FROM l GROUP BY feature)
SELECT l.user_id, l.feature, (l.value - s.med) / CASE WHEN s.r = 0 THEN 1 ELSE s.r END AS value
FROM l JOIN s USING (feature)
"""


def take_rows(df: DataFrame, n: int, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first n rows in the given order (ties by every column, so runs agree)."""
    keys = list(order_by) if order_by else []
    keys += [c for c in df.columns if c not in keys]
    return df.orderBy(*[F.asc_nulls_last(F.col(f"`{c}`")) for c in keys]).limit(n)


def zscore_columns(df: DataFrame, cols: Sequence[str], decimals: int = 4) -> DataFrame:
    """z-scores with the sample deviation, as `<col>_scaled`, rounded; other columns pass.

    A NULL mean becomes 0 and a NULL or zero deviation becomes 1.
    """
    row = df.agg(*[F.avg(_q(c)).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[F.stddev_samp(_q(c)).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    out = []
    for c in df.columns:
        if c in cols:
            i = list(cols).index(c)
            mean = row[f"m{i}"] or 0.0
            sd = row[f"s{i}"] or 1.0
            out.append(F.round((_q(c) - F.lit(mean)) / F.lit(sd), decimals).alias(f"{c}_scaled"))
        else:
            out.append(_q(c))
    return df.select(*out)
