"""Nearest-centre segment models: scoring, training and storage.

A segment model is a small table of centres. Assigning users never joins
them with it: up to FEW centres become literals of one projection that
computes every distance and keeps the nearest with `array_min` over
(distance, cluster) structs. More centres (their number is checked) go to
the tasks as a grid that gives each point a few candidates. Either way ties
go to the smaller cluster and the user rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickseg.functions.geometry import euclidean
from clickseg.operators.centre_grid import CentreGrid
from clickseg.session import ensure_checkpoint_dir

COORDS = ("pc1", "pc2", "pc3")
MAX_CENTRES = 10_000
FEW = 100


def load_centres(model: DataFrame, coords: Sequence[str] = COORDS) -> list[tuple[int, list[float]]]:
    """The model's centres as (cluster, coordinates), after a size check."""
    n = model.count()
    if n > MAX_CENTRES:
        raise ValueError(f"segment model has {n} centres, more than {MAX_CENTRES}")
    rows = model.select("cluster", *coords).orderBy("cluster").collect()
    return [(int(r["cluster"]), [float(r[c]) for c in coords]) for r in rows]


def nearest(centres: Sequence[tuple[int, Sequence[float]]], coords: Sequence[str] = COORDS):
    """Struct column (distance, cluster) of the nearest centre."""
    if len(centres) > FEW:
        return _nearest_by_grid(centres, coords)
    options = [F.struct(euclidean([F.col(c) for c in coords], [F.lit(x) for x in centre]).alias("distance"),
                        F.lit(cluster).alias("cluster"))
               for cluster, centre in centres]
    return F.array_min(F.array(*options))


def _nearest_by_grid(centres: Sequence[tuple[int, Sequence[float]]], coords: Sequence[str]):
    clusters, places = zip(*centres)

    @F.pandas_udf("distance double, cluster int")
    def search(columns: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        grid = CentreGrid(clusters, places)
        for batch in columns:
            distance, cluster = grid.nearest(np.column_stack([c.to_numpy(float) for c in batch]))
            yield pd.DataFrame({"distance": distance, "cluster": cluster})

    found = search(*[F.col(c).cast("double") for c in coords])
    missing = F.greatest(*[F.col(c).isNull() for c in coords])
    return F.struct(F.when(~missing, found["distance"]).alias("distance"), found["cluster"].alias("cluster"))


def assign_segments(pts: DataFrame, model: DataFrame, id_col: str = "user_id",
                    coords: Sequence[str] = COORDS) -> DataFrame:
    """(id, cluster, distance) of every point's nearest model centre."""
    best = nearest(load_centres(model, coords), coords)
    return pts.select(id_col, best.alias("_n")).select(
        id_col, F.col("_n.cluster").cast("int").alias("cluster"), F.col("_n.distance").alias("distance"))


def train_kmeans(pts: DataFrame, initial: DataFrame, coords: Sequence[str] = COORDS,
                 tol: float = 1e-9) -> DataFrame:
    """k-means (Lloyd) warm-started from an existing model's centres.

    Each iteration is one aggregation over the points with the centres as
    literals. Starting from the stored centres, the total squared distance
    never rises above theirs, and the iteration runs until the centres rest.
    Emptied clusters are re-seeded at the different points farthest from
    their centres. Returns (cluster, pc1, pc2, pc3, users) with
    clusters numbered by ascending centre coordinates.
    """
    ensure_checkpoint_dir(pts.sparkSession)
    points = pts.select(*coords).checkpoint(eager=True)
    centres = [c for _, c in load_centres(initial, coords)]
    k = len(centres)
    while True:
        best = nearest(list(enumerate(centres)), coords)
        stats = {r["cluster"]: r for r in points.withColumn("_n", best)
                 .groupBy(F.col("_n.cluster").alias("cluster"))
                 .agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in coords]).collect()}
        if not stats:
            break
        far = [] if len(stats) == k else (
            points.withColumn("_n", best).where(F.col("_n.distance") > 0).groupBy(*coords).agg(F.max("_n.distance").alias("_d"))
            .orderBy(F.desc("_d"), *coords).limit(k - len(stats)).collect())
        seeds = iter(far)
        new = [[r[c] for c in coords] if (r := stats.get(j) or next(seeds, None)) else centres[j] for j in range(k)]
        shift = max(max(abs(a - b) / max(abs(b), 1.0) for a, b in zip(x, y))
                    for x, y in zip(new, centres))
        centres = new
        if shift <= tol and not far:
            break
    order = sorted(range(k), key=lambda j: tuple(centres[j]))
    renum = [(rank, centres[j]) for rank, j in enumerate(order)]
    best = nearest(renum, coords)
    sizes = {r["cluster"]: r["n"] for r in points.withColumn("_n", best)
             .groupBy(F.col("_n.cluster").alias("cluster")).agg(F.count(F.lit(1)).alias("n")).collect()}
    spark = pts.sparkSession
    return spark.createDataFrame(
        [(j, *c, int(sizes.get(j, 0))) for j, c in renum],
        "cluster int, pc1 double, pc2 double, pc3 double, users bigint")


def model_table(centres: DataFrame) -> DataFrame:
    """The stored form of a model: (cluster, pc1, pc2, pc3)."""
    return centres.select(F.col("cluster").cast("int").alias("cluster"), *COORDS)


# Cross-check SQL (DuckDB): nearest stored centre, ties to the smaller cluster.
ASSIGN_SEGMENTS_SQL = """
SELECT user_id, cluster, distance FROM (
  SELECT p.user_id, m.cluster,
         sqrt((p.pc1 - m.pc1) * (p.pc1 - m.pc1) + (p.pc2 - m.pc2) * (p.pc2 - m.pc2)
              + (p.pc3 - m.pc3) * (p.pc3 - m.pc3)) AS distance,
         row_number() OVER (PARTITION BY p.user_id ORDER BY
           sqrt((p.pc1 - m.pc1) * (p.pc1 - m.pc1) + (p.pc2 - m.pc2) * (p.pc2 - m.pc2)
                + (p.pc3 - m.pc3) * (p.pc3 - m.pc3)), m.cluster) AS rn
  FROM user_points p, segment_model m)
WHERE rn = 1
"""
