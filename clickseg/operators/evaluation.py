"""Cluster-quality scores, the seeded evaluation sample and the radius sweep.

Silhouette needs every pairwise distance, so the study scores a seeded,
bounded sample (at most 1,000 points): that sample is the only data ever
broadcast here, and its size is checked. Calinski–Harabasz and
Davies–Bouldin reduce to per-cluster sums and run over any number of points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickseg.functions.geometry import euclidean
from clickseg.operators.dbscan import NOISE, dbscan_locations, dbscan_sql, label_points, neighbourhood
from clickseg.operators.neighbors import COORDS

SAMPLE_SEED = 42
SAMPLE_SIZE = 1000
BROADCAST_LIMIT = 20_000


def seeded_hash(id_col: str, seed: int = SAMPLE_SEED):
    """Integer of the first 8 hex digits of md5('<seed>:<id>')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def drop_noise(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("cluster") != NOISE)


def evaluation_sample(labelled: DataFrame, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED,
                      id_col: str = "user_id") -> DataFrame:
    """The min(n, available) non-noise points with the smallest seeded hash."""
    return (drop_noise(labelled).withColumn("_h", seeded_hash(id_col, seed))
            .orderBy("_h", id_col).limit(n).drop("_h"))


def cluster_summary(labelled: DataFrame) -> DataFrame:
    """points, clusters (noise excluded) and the share of noise points."""
    return labelled.agg(
        F.count(F.lit(1)).alias("points"),
        F.count_distinct(F.when(F.col("cluster") != NOISE, F.col("cluster"))).alias("clusters"),
        F.try_divide(F.count_if(F.col("cluster") == NOISE).cast("double"),
                     F.count(F.lit(1)).cast("double")).alias("noise_share"))


def _counts(points: DataFrame) -> tuple[int, int]:
    row = points.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("cluster").alias("k")).first()
    return row["n"], row["k"]


def _silhouette_partition(ref_ids, ref_xyz, ref_cluster, clusters, chunk: int = 256):
    """Per-point silhouette against a broadcast comparison set, in numpy."""
    import numpy as np
    import pandas as pd

    index = {c: i for i, c in enumerate(clusters)}
    ref_group = np.array([index[c] for c in ref_cluster], dtype=np.int64)
    sizes = np.bincount(ref_group, minlength=len(clusters)).astype(float)

    def scores(pdf):
        rows = np.arange(len(pdf))
        xyz = pdf[["x", "y", "z"]].to_numpy(dtype=float)
        own = np.array([index[c] for c in pdf["cluster"]], dtype=np.int64)
        diff = xyz[:, None, :] - ref_xyz[None, :, :]
        dist = np.sqrt((diff * diff).sum(axis=2))
        same = pdf["i"].to_numpy()[:, None] == ref_ids[None, :]
        dist = np.where(same, 0.0, dist)
        sums = np.zeros((len(pdf), len(clusters)))
        for g in range(len(clusters)):
            sums[:, g] = dist[:, ref_group == g].sum(axis=1)
        counts = np.tile(sizes, (len(pdf), 1))
        counts[rows, own] -= same.sum(axis=1)
        with np.errstate(invalid="ignore", divide="ignore"):
            means = sums / counts
            a = means[rows, own]
            others = means.copy()
            others[rows, own] = np.inf
            b = others.min(axis=1)
            top = np.maximum(a, b)
            alone = counts[rows, own] <= 0
            s = np.where(alone | (top == 0), 0.0, (b - a) / top)
        return pd.DataFrame({"i": pdf["i"].astype("int64").to_numpy(), "s": s})

    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), chunk):
                yield scores(batch.iloc[start:start + chunk])
    return run


def silhouette_values(points: DataFrame, against: DataFrame, coords: Sequence[str] = COORDS,
                      id_col: str = "user_id", limit: int = BROADCAST_LIMIT) -> DataFrame:
    """(i, s): silhouette of every row of `points` against `against`.

    a is the mean distance to the comparison points of the point's own
    cluster (itself excluded), b the least mean distance to another
    cluster's comparison points. The comparison set is collected once and
    broadcast; its size is checked against `limit` first. The points stream
    through vectorised numpy in Arrow batches, so no pair ever becomes a row.
    """
    spark = points.sparkSession
    size = against.count()
    if size > limit:
        raise ValueError(f"comparison set of {size} points exceeds the broadcast limit {limit}")
    ref = against.select(id_col, "cluster", *coords).toPandas()
    clusters = sorted(ref["cluster"].unique().tolist())
    fn = _silhouette_partition(ref[id_col].to_numpy(), ref[list(coords)].to_numpy(dtype=float),
                               ref["cluster"].tolist(), clusters)
    frame = points.select(F.col(id_col).alias("i"), "cluster",
                          *[F.col(c).alias(a) for c, a in zip(coords, ("x", "y", "z"))])
    return frame.mapInPandas(fn, "i long, s double")


def silhouette(points: DataFrame, coords: Sequence[str] = COORDS, id_col: str = "user_id",
               limit: int = BROADCAST_LIMIT) -> DataFrame:
    """points, clusters and the mean silhouette with plain Euclidean distance.

    s = (b − a)/max(a, b) per point; 0 for a point alone in its cluster or
    when a = b = 0. NULL unless 2 <= clusters < points. Every pair is
    compared, so the point count is checked against `limit`.
    """
    spark = points.sparkSession
    n, k = _counts(points)
    schema = "points bigint, clusters bigint, silhouette double"
    if not (2 <= k < n):
        return spark.createDataFrame([(n, k, None)], schema)
    values = silhouette_values(points, points, coords, id_col, limit)
    mean = values.agg(F.avg("s")).first()[0]
    return spark.createDataFrame([(n, k, mean)], schema)


def _centroids(points: DataFrame, coords: Sequence[str]) -> DataFrame:
    return points.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("nj"), *[F.avg(c).alias(f"c_{c}") for c in coords])


def calinski_harabasz(points: DataFrame, coords: Sequence[str] = COORDS) -> DataFrame:
    """[B/(k − 1)] / [W/(n − k)] with between/within sums of squares; 1 if W = 0."""
    spark = points.sparkSession
    n, k = _counts(points)
    schema = "points bigint, clusters bigint, calinski_harabasz double"
    if not (2 <= k < n):
        return spark.createDataFrame([(n, k, None)], schema)
    cents = _centroids(points, coords)
    overall = points.agg(*[F.avg(c).alias(f"g_{c}") for c in coords]).first()
    between = cents.agg(F.sum(
        F.col("nj") * sum((F.col(f"c_{c}") - F.lit(overall[f"g_{c}"])) ** 2
                          for c in coords))).first()[0]
    within = points.join(F.broadcast(cents), "cluster").agg(F.sum(
        sum((F.col(c) - F.col(f"c_{c}")) ** 2 for c in coords))).first()[0]
    score = 1.0 if within == 0 else (between / (k - 1)) / (within / (n - k))
    return spark.createDataFrame([(n, k, float(score))], schema)


def davies_bouldin(points: DataFrame, coords: Sequence[str] = COORDS) -> DataFrame:
    """Mean over clusters of the largest (s_i + s_j)/|c_i − c_j|."""
    spark = points.sparkSession
    n, k = _counts(points)
    schema = "points bigint, clusters bigint, davies_bouldin double"
    if not (2 <= k < n):
        return spark.createDataFrame([(n, k, None)], schema)
    cents = _centroids(points, coords)
    spread = (points.join(F.broadcast(cents), "cluster")
              .withColumn("_d", euclidean([F.col(c) for c in coords],
                                          [F.col(f"c_{c}") for c in coords]))
              .groupBy("cluster").agg(F.avg("_d").alias("s")))
    table = cents.join(spread, "cluster").collect()  # one row per cluster
    if all(r["s"] == 0 for r in table):
        return spark.createDataFrame([(n, k, 0.0)], schema)
    total = 0.0
    for ri in table:
        worst = 0.0
        for rj in table:
            if rj["cluster"] == ri["cluster"]:
                continue
            sep = sum((ri[f"c_{c}"] - rj[f"c_{c}"]) ** 2 for c in coords) ** 0.5
            r = 0.0 if sep == 0 else (ri["s"] + rj["s"]) / sep
            worst = max(worst, r)
        total += worst
    return spark.createDataFrame([(n, k, total / len(table))], schema)


def labelled_points(pts: DataFrame, labels: DataFrame, id_col: str = "user_id") -> DataFrame:
    return pts.join(labels, id_col)


def eps_sweep(pts: DataFrame, candidates: Sequence[float], min_samples: int = 4,
              id_col: str = "user_id", coords: Sequence[str] = COORDS) -> tuple[DataFrame, dict]:
    """Clusters, noise and the three scores per radius, and the chosen one.

    Identical points are collapsed once and shared by every radius.
    The highest silhouette above −1 wins, ties to the smaller radius; with
    no silhouette at all the smallest radius is chosen. Returns the table and
    {eps: labels} for reuse.
    """
    spark = pts.sparkSession
    radii = sorted({float(e) for e in candidates if e is not None and e > 0})
    if not radii:
        raise ValueError("no positive candidate radius")
    locs = neighbourhood(pts, max(radii), id_col, coords)
    rows, labels = [], {}
    for eps in radii:
        lab = label_points(pts, locs, dbscan_locations(locs, eps, min_samples, coords), id_col, coords)
        lab = lab.checkpoint(eager=True)
        labels[eps] = lab
        summ = cluster_summary(lab).first()
        sil = ch = db = None
        if summ["clusters"] >= 2:
            sample = evaluation_sample(labelled_points(pts, lab, id_col), id_col=id_col)
            sample = sample.checkpoint(eager=True)
            sil = silhouette(sample, coords, id_col).first()["silhouette"]
            ch = calinski_harabasz(sample, coords).first()["calinski_harabasz"]
            db = davies_bouldin(sample, coords).first()["davies_bouldin"]
        rows.append([eps, summ["clusters"], summ["noise_share"], sil, ch, db])
    scored = [r for r in rows if r[3] is not None and r[3] > -1]
    chosen = max(scored, key=lambda r: (r[3], -r[0]))[0] if scored else radii[0]
    table = spark.createDataFrame(
        [tuple(r) + (r[0] == chosen,) for r in rows],
        "eps double, clusters bigint, noise_share double, silhouette double, "
        "calinski_harabasz double, davies_bouldin double, chosen boolean")
    return table, labels


def _cluster_distances(ids, xyz, own, chunk: int = 64):
    """Per task: each probe's mean distance to its own cluster, and the least one to another.

    Comparison points arrive sorted by cluster. `a` is -1 where the task holds no other point
    of the probe's cluster.
    """
    import numpy as np
    import pandas as pd

    def run(batches):
        a, b = np.full(len(ids), -1.0), np.full(len(ids), np.inf)
        current, total, others = None, np.zeros(len(ids)), np.zeros(len(ids))

        def close():
            inside = own == current
            met = inside & (others > 0)
            a[met] = total[met] / others[met]
            b[~inside] = np.minimum(b[~inside], total[~inside] / others[~inside])

        for batch in batches:
            for cluster, rows in batch.groupby("cluster"):
                if cluster != current:
                    if current is not None:
                        close()
                    current, total, others = cluster, np.zeros(len(ids)), np.zeros(len(ids))
                points = rows[["x", "y", "z"]].to_numpy(dtype=float)
                for start in range(0, len(points), chunk):
                    block = points[start:start + chunk]
                    total += np.sqrt(sum((xyz[:, j, None] - block[None, :, j]) ** 2 for j in range(3))).sum(axis=1)
                others += len(points) - np.isin(ids, rows["i"].to_numpy())
        if current is not None:
            close()
            yield pd.DataFrame({"probe": np.arange(len(ids)), "a": a, "b": b})
    return run


def approx_silhouette(labelled: DataFrame, coords: Sequence[str] = COORDS, id_col: str = "user_id",
                      probes: int = 40_000, references: int = 10_000, seed: int = SAMPLE_SEED) -> DataFrame:
    """points, clusters and the estimated mean silhouette over all non-noise points.

    The `probes` points with the smallest seeded hash are scored against the `references` points
    of each cluster with the smallest hash under another seed, so every cluster has comparison
    points and small ones are compared in full. With the defaults the standard error of the mean
    is about 0.003. Only the probes, whose number is bounded, reach the driver and the tasks.
    """
    spark = labelled.sparkSession
    points = drop_noise(labelled)
    n, k = _counts(points)
    schema = "points bigint, clusters bigint, silhouette double"
    if not (2 <= k < n):
        return spark.createDataFrame([(n, k, None)], schema)
    probe = (points.orderBy(seeded_hash(id_col, seed), id_col).limit(probes)
             .select(id_col, "cluster", *coords).toPandas())
    order = Window.partitionBy("cluster").orderBy(seeded_hash(id_col, seed + 1), id_col)
    against = (points.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= references)
               .select(F.col(id_col).alias("i"), "cluster",
                       *[F.col(c).alias(x) for c, x in zip(coords, ("x", "y", "z"))])
               .sortWithinPartitions("cluster"))
    distances = _cluster_distances(probe[id_col].to_numpy(), probe[list(coords)].to_numpy(dtype=float),
                                   probe["cluster"].to_numpy())
    scored = (against.mapInPandas(distances, "probe long, a double, b double")
              .groupBy("probe").agg(F.max("a").alias("a"), F.min("b").alias("b")))
    top = F.greatest("a", "b")
    value = F.when((F.col("a") < 0) | (top == 0), 0.0).otherwise((F.col("b") - F.col("a")) / top)
    return spark.createDataFrame([(n, k, scored.agg(F.avg(value)).first()[0])], schema)


# Cross-check SQL (DuckDB) over the DBSCAN labels at eps 0.3.
def _with_labels(body: str, eps: float = 0.3) -> str:
    return (f"WITH labels AS ({dbscan_sql(eps)}), "
            "lp AS (SELECT p.user_id, p.pc1, p.pc2, p.pc3, l.cluster FROM user_points p "
            "JOIN labels l USING (user_id)), "
            "sample AS (SELECT * FROM lp WHERE cluster <> -1 "
            "ORDER BY ('0x' || substr(md5('42:' || user_id), 1, 8))::BIGINT, user_id LIMIT 1000) "
            + body)


def cluster_summary_sql_at(eps: float = 0.3) -> str:
    return _with_labels(
        "SELECT count(*) AS points, count(DISTINCT CASE WHEN cluster <> -1 THEN cluster END) AS clusters, "
        "count_if(cluster = -1)::DOUBLE / count(*) AS noise_share FROM lp", eps)


CLUSTER_SUMMARY_SQL = cluster_summary_sql_at()

CLUSTER_DISPLAY_POINTS_SQL = _with_labels(
    "SELECT user_id, pc1, pc2, pc3, cluster, CASE WHEN cluster = -1 THEN 'grey' "
    "ELSE 'cluster ' || cluster END AS display FROM lp")

EVALUATION_SAMPLE_SQL = _with_labels("SELECT user_id, pc1, pc2, pc3, cluster FROM sample")

def silhouette_sample_sql_at(eps: float = 0.3) -> str:
    return _with_labels(
        """
, d AS (SELECT a.user_id AS i, a.cluster AS ci, b.cluster AS cj,
               avg(sqrt((a.pc1 - b.pc1) * (a.pc1 - b.pc1) + (a.pc2 - b.pc2) * (a.pc2 - b.pc2)
                        + (a.pc3 - b.pc3) * (a.pc3 - b.pc3))) AS md
        FROM sample a JOIN sample b ON a.user_id <> b.user_id GROUP BY 1, 2, 3),
s AS (SELECT x.user_id,
             (SELECT md FROM d WHERE d.i = x.user_id AND d.cj = x.cluster) AS a,
             (SELECT min(md) FROM d WHERE d.i = x.user_id AND d.cj <> x.cluster) AS b
      FROM sample x),
k AS (SELECT count(*) AS n, count(DISTINCT cluster) AS k FROM sample)
SELECT n AS points, k AS clusters,
       CASE WHEN k >= 2 AND k < n THEN
         (SELECT avg(CASE WHEN a IS NULL OR (a = 0 AND b = 0) THEN 0.0
                          ELSE (b - a) / greatest(a, b) END) FROM s) END AS silhouette
FROM k
""", eps)


SILHOUETTE_SAMPLE_SQL = silhouette_sample_sql_at()

def calinski_harabasz_sql_at(eps: float = 0.3) -> str:
    return _with_labels(
        """
, c AS (SELECT cluster, count(*) AS nj, avg(pc1) AS c1, avg(pc2) AS c2, avg(pc3) AS c3
        FROM sample GROUP BY cluster),
g AS (SELECT avg(pc1) AS g1, avg(pc2) AS g2, avg(pc3) AS g3, count(*) AS n,
             count(DISTINCT cluster) AS k FROM sample),
bw AS (SELECT (SELECT sum(nj * ((c1 - g1) ^ 2 + (c2 - g2) ^ 2 + (c3 - g3) ^ 2)) FROM c, g) AS b,
              (SELECT sum((pc1 - c1) ^ 2 + (pc2 - c2) ^ 2 + (pc3 - c3) ^ 2)
               FROM sample JOIN c USING (cluster)) AS w)
SELECT n AS points, k AS clusters,
       CASE WHEN k >= 2 AND k < n THEN
         CASE WHEN w = 0 THEN 1.0 ELSE (b / (k - 1)) / (w / (n - k)) END END AS calinski_harabasz
FROM g, bw
""", eps)


CALINSKI_HARABASZ_SQL = calinski_harabasz_sql_at()

def davies_bouldin_sql_at(eps: float = 0.3) -> str:
    return _with_labels(
        """
, c AS (SELECT cluster, avg(pc1) AS c1, avg(pc2) AS c2, avg(pc3) AS c3 FROM sample GROUP BY cluster),
s AS (SELECT cluster, avg(sqrt((pc1 - c1) ^ 2 + (pc2 - c2) ^ 2 + (pc3 - c3) ^ 2)) AS s
      FROM sample JOIN c USING (cluster) GROUP BY cluster),
r AS (SELECT x.cluster, max(CASE WHEN sqrt((x.c1 - y.c1) ^ 2 + (x.c2 - y.c2) ^ 2 + (x.c3 - y.c3) ^ 2) = 0
                                 THEN 0.0
                                 ELSE (sx.s + sy.s) / sqrt((x.c1 - y.c1) ^ 2 + (x.c2 - y.c2) ^ 2
                                                          + (x.c3 - y.c3) ^ 2) END) AS r
      FROM c x JOIN c y ON x.cluster <> y.cluster
      JOIN s sx ON sx.cluster = x.cluster JOIN s sy ON sy.cluster = y.cluster GROUP BY x.cluster),
g AS (SELECT count(*) AS n, count(DISTINCT cluster) AS k FROM sample)
SELECT n AS points, k AS clusters,
       CASE WHEN k >= 2 AND k < n THEN
         CASE WHEN (SELECT max(s) FROM s) = 0 THEN 0.0 ELSE (SELECT avg(r) FROM r) END END
         AS davies_bouldin
FROM g
""", eps)


DAVIES_BOULDIN_SQL = davies_bouldin_sql_at()



def eps_sweep_sql(candidates=(0.15, 0.3, 0.6)) -> str:
    """Cross-check SQL (DuckDB) of the radius sweep over user_points."""
    rows = []
    for e in candidates:
        rows.append(
            f"SELECT {e}::DOUBLE AS eps, cs.clusters, cs.noise_share, "
            "CASE WHEN cs.clusters >= 2 THEN sil.silhouette END AS silhouette, "
            "CASE WHEN cs.clusters >= 2 THEN ch.calinski_harabasz END AS calinski_harabasz, "
            "CASE WHEN cs.clusters >= 2 THEN db.davies_bouldin END AS davies_bouldin "
            f"FROM ({cluster_summary_sql_at(e)}) cs, ({silhouette_sample_sql_at(e)}) sil, "
            f"({calinski_harabasz_sql_at(e)}) ch, ({davies_bouldin_sql_at(e)}) db")
    union = " UNION ALL ".join(f"({r})" for r in rows)
    return (f"WITH r AS ({union}), "
            "best AS (SELECT eps FROM r WHERE silhouette > -1 ORDER BY silhouette DESC, eps LIMIT 1) "
            "SELECT eps, clusters, noise_share, silhouette, calinski_harabasz, davies_bouldin, "
            "eps = coalesce((SELECT eps FROM best), (SELECT min(eps) FROM r)) AS chosen FROM r")


EPS_SWEEP_SQL = eps_sweep_sql()
