"""Distributed, exact DBSCAN (Ester et al., KDD 1996) over projected users.

The plan follows the grid idea of Gan and Tao (SIGMOD 2015) so that dense
regions cost linear, not quadratic, work:

1. Identical points are collapsed into weighted locations.
2. Locations go into cubic cells of side eps/√3, so any two points of one
   cell are within eps. A cell holding at least min_samples points is
   dense: all its points are core and connected, and it needs no pairs.
3. Only locations of sparse cells (fewer than min_samples points, so at most
   min_samples − 1 locations) probe the 125 surrounding cells. Their pairs
   within eps, one per dense cell, give their neighbour weight (itself
   included; a pair at exactly eps is in), hence core status, and later
   their border labels. A dense cell is not compared point by point: parts of
   it that lie wholly within eps count as one, parts wholly outside as none,
   and only the others are halved, until min_samples points are counted.
4. Core cells are the graph nodes. A sparse-cell core links its cell to the
   cells of cores it reaches. Two neighbouring dense cells are linked when
   their facing extreme points are within eps (a real pair, so a real
   link), are apart when their bounding boxes are farther than eps, and
   only otherwise, and only if they are not already connected, are halved
   until their parts settle it.
5. Connected components of the cell graph (star contractions) give the
   clusters, numbered 0, 1, ... by their smallest core id; a border point
   takes the smallest-numbered cluster among its core neighbours, every
   other point is noise (-1). The labels do not depend on row order or
   partitioning.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickseg.functions.geometry import euclidean
from clickseg.operators.components import connected_components
from clickseg.operators.neighbors import COORDS, collapse_points
from clickseg.operators.ordering import dense_numbering
from clickseg.session import ensure_checkpoint_dir

NOISE = -1
KEYS = ("_g0", "_g1", "_g2")
# Strictly below eps/√3, so the diagonal of a cell stays below eps.
_SIDE = (1.0 - 1e-9) / math.sqrt(3.0)
REACH = list(itertools.product(range(-2, 3), repeat=3))
HALF_REACH = [o for o in REACH if o > (0, 0, 0)]
# Parts of a dense cell with so many locations at most are compared point by point.
SMALL_PART = 512
DIRECTIONS = [o for o in itertools.product((-1, 0, 1), repeat=3) if o != (0, 0, 0)]


def neighbourhood(pts: DataFrame, eps: float, id_col: str = "user_id",
                  coords: Sequence[str] = COORDS) -> DataFrame:
    """Collapsed, checkpointed locations (loc, w, coordinates)."""
    ensure_checkpoint_dir(pts.sparkSession)
    return collapse_points(pts, id_col, coords).checkpoint(eager=True)


def _shifted(df: DataFrame, offsets, prefix: str = "") -> DataFrame:
    arr = F.array(*[F.array(*[F.lit(x) for x in o]) for o in offsets])
    out = df.withColumn("_off", F.explode(arr))
    return out.withColumns({f"{prefix}{k}": F.col(f"{prefix}{k}") + F.col("_off")[i]
                            for i, k in enumerate(KEYS)})


def _dist(a: str, b: str, coords: Sequence[str]):
    return euclidean([F.col(f"{a}_{c}") for c in coords], [F.col(f"{b}_{c}") for c in coords])


def _touching(pairs: DataFrame, points: DataFrame, eps: float, side: float, coords: Sequence[str]) -> DataFrame:
    """The pairs (a, b) of cells that have two points within eps.

    Both cells are halved along every axis again and again. Of the parts, those whose bounding
    boxes are farther apart than eps are dropped, and a part's first point within eps of the other
    part's first one settles the pair, so only parts about eps apart are split further.
    """
    involved = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    points = points.join(involved, "node", "left_semi").checkpoint(eager=True)
    found = None
    while found is None or not pairs.isEmpty():
        side /= 2.0
        parts = (points.withColumns({k: F.floor(F.col(c) / F.lit(side)).cast("long") for k, c in zip(KEYS, coords)})
                 .groupBy("node", *KEYS).agg(F.min(F.struct(*coords)).alias("at"), *[F.min(c).alias(f"lo_{c}") for c in coords],
                                             *[F.max(c).alias(f"hi_{c}") for c in coords]))
        both = pairs
        for x in "ab":
            halves = parts.select(F.col("node").alias(x), *[F.shiftright(k, 1).alias(f"{x}{k}") for k in KEYS],
                                  *[F.col(k).alias(f"{x}_part{k}") for k in KEYS],
                                  *[F.col(c).alias(f"{x}_{c}") for c in parts.columns if c not in ("node", *KEYS)])
            both = both.join(halves, [x, *[f"{x}{k}" for k in KEYS]])
        first = euclidean([F.col("a_at")[c] for c in coords], [F.col("b_at")[c] for c in coords])
        gap = F.sqrt(sum(F.greatest(F.lit(0.0), F.col(f"b_lo_{c}") - F.col(f"a_hi_{c}"),
                                    F.col(f"a_lo_{c}") - F.col(f"b_hi_{c}")) ** 2 for c in coords))
        single = F.lit(True)
        for x, c in itertools.product("ab", coords):
            single = single & (F.col(f"{x}_lo_{c}") == F.col(f"{x}_hi_{c}"))
        judged = (both.withColumn("near", first <= F.lit(eps)).where(F.col("near") | ((gap <= F.lit(eps)) & ~single))
                  .select("a", "b", "near", *[F.col(f"{x}_part{k}").alias(f"{x}{k}") for x in "ab" for k in KEYS])
                  .checkpoint(eager=True))
        linked = judged.where("near").select("a", "b").distinct()
        found = linked if found is None else found.unionByName(linked)
        pairs = judged.join(linked, ["a", "b"], "left_anti").drop("near").checkpoint(eager=True)
    return found.checkpoint(eager=True)


def _reach_into_dense(probes: DataFrame, points: DataFrame, eps: float, side: float, min_samples: int,
                      coords: Sequence[str]) -> DataFrame:
    """(p, q, wq): the weight that probe p has within eps in dense cell q, if there is any.

    Counting stops at min_samples, so the weight may be any part of the true one beyond that. `probes` holds
    each p with the KEYS of one cell, `points` the cells' locations. Parts of at most SMALL_PART locations
    are compared one by one, so a probe makes a bounded number of pairs next to a cell of any size.
    """
    at_p = [f"p_{c}" for c in coords]
    open_parts = (probes.join(points.select(*KEYS, "q").distinct(), list(KEYS)).select("p", "q", *at_p, *KEYS))
    counted = None
    while True:
        points = points.withColumns({k: F.floor(F.col(c) / F.lit(side)).cast("long") for k, c in zip(KEYS, coords)})
        parts = points.groupBy("q", *KEYS).agg(
            F.sum("w").alias("wq"), F.count(F.lit(1)).alias("n"), *[F.min(c).alias(f"lo_{c}") for c in coords],
            *[F.max(c).alias(f"hi_{c}") for c in coords])
        zero = [F.lit(0.0)] * len(coords)
        nearest = euclidean([F.greatest(F.lit(0.0), F.col(f"lo_{c}") - F.col(f"p_{c}"), F.col(f"p_{c}") - F.col(f"hi_{c}"))
                             for c in coords], zero)
        farthest = euclidean([F.greatest(F.col(f"hi_{c}") - F.col(f"p_{c}"), F.col(f"p_{c}") - F.col(f"lo_{c}")) for c in coords], zero)
        judged = (open_parts.join(parts, ["q", *KEYS]).where(nearest <= F.lit(eps))
                  .select("p", "q", *at_p, *KEYS, "wq", "n", (farthest <= F.lit(eps)).alias("inside")).checkpoint(eager=True))
        small = judged.where(~F.col("inside") & (F.col("n") <= SMALL_PART)).drop("wq")
        one_by_one = (small.join(points.select("q", *KEYS, F.col("w").alias("wq"), *coords), ["q", *KEYS])
                      .where(euclidean([F.col(c) for c in at_p], [F.col(c) for c in coords]) <= F.lit(eps)).select("p", "q", "wq"))
        found = judged.where("inside").select("p", "q", "wq").unionByName(one_by_one)
        counted = (found if counted is None else counted.unionByName(found)).groupBy("p", "q").agg(F.sum("wq").alias("wq"))
        large = judged.where(~F.col("inside") & (F.col("n") > SMALL_PART))
        if large.isEmpty():
            return counted
        counted = counted.checkpoint(eager=True)
        large = (large.join(counted.where(F.col("wq") >= min_samples).select("p", "q"), ["p", "q"], "left_anti"))
        side /= 2.0
        halves = F.explode(F.array(*[F.array(*map(F.lit, o)) for o in itertools.product((0, 1), repeat=len(coords))]))
        open_parts = (large.withColumn("_half", halves)
                      .withColumns({k: F.col(k) * 2 + F.col("_half")[i] for i, k in enumerate(KEYS)}).select("p", "q", *at_p, *KEYS))
        points = points.join(large.select("q").distinct(), "q", "left_semi")


def dbscan_locations(locs: DataFrame, eps: float, min_samples: int,
                     coords: Sequence[str] = COORDS) -> DataFrame:
    """(loc, cluster) for every collapsed location."""
    side = eps * _SIDE
    cells = locs.withColumns({k: F.floor(F.col(c) / F.lit(side)).cast("long")
                              for k, c in zip(KEYS, coords)})
    weight = cells.groupBy(*KEYS).agg(F.sum("w").alias("_W"), F.min("loc").alias("_first"))
    cells = (cells.join(weight, list(KEYS))
             .withColumn("dense", F.col("_W") >= min_samples).checkpoint(eager=True))

    # 3. pairs from sparse-cell locations only; the points of a dense cell count as its first one
    probe = _shifted(cells.where(~F.col("dense")).select(
        *KEYS, F.col("loc").alias("p"), *[F.col(c).alias(f"p_{c}") for c in coords]), REACH)
    build = cells.where(~F.col("dense")).select(*KEYS, F.col("loc").alias("q"), F.col("w").alias("wq"),
                                                *[F.col(c).alias(f"q_{c}") for c in coords])
    in_dense = _reach_into_dense(probe, cells.where("dense").select(F.col("_first").alias("q"), *KEYS, "w", *coords),
                                 eps, side, min_samples, coords)
    near = (probe.join(build, list(KEYS)).where(_dist("p", "q", coords) <= F.lit(eps)).select("p", "q", "wq")
            .unionByName(in_dense).checkpoint(eager=True))
    reach = near.groupBy("p").agg(F.sum("wq").alias("_nw"))
    status = (cells.join(reach.withColumnRenamed("p", "loc"), "loc", "left")
              .withColumn("core", F.col("dense") | (F.coalesce("_nw", F.lit(0)) >= min_samples))
              .select("loc", *KEYS, "dense", "core", *coords).checkpoint(eager=True))

    # 4. the cell graph: one node per cell with a core, named by its smallest core
    cores = status.where("core")
    nodes = cores.groupBy(*KEYS).agg(F.min("loc").alias("node"), F.first("dense").alias("dense"))
    nodes = nodes.checkpoint(eager=True)
    core_cell = cores.join(nodes.select(*KEYS, "node"), list(KEYS)).select("loc", "node")
    core_cell = core_cell.checkpoint(eager=True)
    sparse_edges = (near.join(core_cell.withColumnRenamed("loc", "p").withColumnRenamed("node", "a"), "p")
                    .join(core_cell.withColumnRenamed("loc", "q").withColumnRenamed("node", "b"), "q")
                    .where(F.col("a") != F.col("b")).select("a", "b"))

    dense_pts = status.where("dense")
    ext = [F.max_by(F.struct(*[F.col(c).alias(c) for c in coords]),
                    sum(F.col(c) * float(u) for c, u in zip(coords, o))).alias(f"x{i}")
           for i, o in enumerate(DIRECTIONS)]
    box = [F.min(c).alias(f"lo_{c}") for c in coords] + [F.max(c).alias(f"hi_{c}") for c in coords]
    summary = dense_pts.groupBy(*KEYS).agg(*ext, *box)
    summary = summary.join(nodes.select(*KEYS, "node"), list(KEYS)).checkpoint(eager=True)
    left = _shifted(summary.select(*[F.col(c).alias(f"a{c}") for c in summary.columns]),
                    HALF_REACH, prefix="a")
    right = summary.select(*[F.col(c).alias(f"b{c}") for c in summary.columns])
    cand = left.join(right, [F.col(f"a{k}") == F.col(f"b{k}") for k in KEYS])
    index = {o: i for i, o in enumerate(DIRECTIONS)}
    toward = F.create_map(*itertools.chain.from_iterable(
        (F.lit(list(o)), F.lit(index[tuple(int(math.copysign(1, x)) if x else 0 for x in o)]))
        for o in HALF_REACH))
    away = F.create_map(*itertools.chain.from_iterable(
        (F.lit(list(o)), F.lit(index[tuple(-int(math.copysign(1, x)) if x else 0 for x in o)]))
        for o in HALF_REACH))
    cand = cand.withColumn("_iu", toward[F.col("_off")]).withColumn("_iv", away[F.col("_off")])
    a_ext = F.element_at(F.array(*[F.col(f"ax{i}") for i in range(len(DIRECTIONS))]), F.col("_iu") + 1)
    b_ext = F.element_at(F.array(*[F.col(f"bx{i}") for i in range(len(DIRECTIONS))]), F.col("_iv") + 1)
    witness = euclidean([a_ext[c] for c in coords], [b_ext[c] for c in coords])
    gap = F.sqrt(sum(F.greatest(F.lit(0.0), F.col(f"blo_{c}") - F.col(f"ahi_{c}"),
                                F.col(f"alo_{c}") - F.col(f"bhi_{c}")) ** 2 for c in coords))
    judged = cand.select(F.col("anode").alias("a"), F.col("bnode").alias("b"),
                         *[F.col(f"a{k}").alias(f"a{k}") for k in KEYS],
                         *[(F.col(f"a{k}") - F.col("_off")[i]).alias(f"o{k}") for i, k in enumerate(KEYS)],
                         F.when(witness <= F.lit(eps), "linked")
                         .when(gap > F.lit(eps), "apart").otherwise("open").alias("verdict"))
    judged = judged.checkpoint(eager=True)
    linked = judged.where(F.col("verdict") == "linked").select("a", "b")
    edges = sparse_edges.unionByName(linked).checkpoint(eager=True)
    comps = connected_components(nodes.select("node"), edges).checkpoint(eager=True)

    # only open pairs of dense cells not yet connected are looked into
    open_pairs = (judged.where(F.col("verdict") == "open")
                  .join(comps.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
                  .join(comps.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b")
                  .where(F.col("ra") != F.col("rb")))
    if not open_pairs.isEmpty():
        points = dense_pts.join(nodes.select(*KEYS, "node"), list(KEYS)).select("node", *coords)
        extra = _touching(open_pairs.select("a", "b", *[F.col(f"o{k}").alias(f"a{k}") for k in KEYS],
                                            *[F.col(f"a{k}").alias(f"b{k}") for k in KEYS]), points, eps, side, coords)
        if not extra.isEmpty():
            base = comps.where(F.col("node") != F.col("root")).select(
                F.col("node").alias("a"), F.col("root").alias("b"))
            comps = connected_components(nodes.select("node"), base.unionByName(extra))
            comps = comps.checkpoint(eager=True)

    # 5. numbering, core labels, border labels
    numbers = dense_numbering(comps, "root", "cluster")
    cell_label = comps.join(numbers, "root").select("node", "cluster")
    core_label = core_cell.join(cell_label, "node").select("loc", "cluster").checkpoint(eager=True)
    border = (near.join(status.where(~F.col("core")).select(F.col("loc").alias("p")), "p")
              .join(core_label.withColumnRenamed("loc", "q"), "q")
              .groupBy("p").agg(F.min("cluster").alias("cluster")).withColumnRenamed("p", "loc"))
    labelled = core_label.unionByName(border)
    return (locs.select("loc").join(labelled, "loc", "left")
            .select("loc", F.coalesce("cluster", F.lit(NOISE)).cast("int").alias("cluster")))


def label_points(pts: DataFrame, locs: DataFrame, loc_labels: DataFrame,
                 id_col: str = "user_id", coords: Sequence[str] = COORDS) -> DataFrame:
    """Spreads location labels back to every point (id, cluster)."""
    located = loc_labels.join(locs.select("loc", *coords), "loc")
    return pts.select(id_col, *coords).join(located, list(coords)).select(id_col, "cluster")


def dbscan(pts: DataFrame, eps: float, min_samples: int = 4, id_col: str = "user_id",
           coords: Sequence[str] = COORDS) -> DataFrame:
    """(id, cluster) for every point; -1 marks noise."""
    locs = neighbourhood(pts, eps, id_col, coords)
    return label_points(pts, locs, dbscan_locations(locs, eps, min_samples, coords), id_col, coords)


# Cross-check SQL (DuckDB): DBSCAN at eps 0.3 and min_samples 4 over user_points by
# brute force, with connected components as a recursive query.
def dbscan_sql(eps: float = 0.3, min_samples: int = 4, points: str = "user_points") -> str:
    return f"""
WITH RECURSIVE
p AS (SELECT user_id, pc1, pc2, pc3 FROM {points}),
pairs AS (
  SELECT a.user_id AS a, b.user_id AS b FROM p a JOIN p b
    ON sqrt((a.pc1 - b.pc1) * (a.pc1 - b.pc1) + (a.pc2 - b.pc2) * (a.pc2 - b.pc2)
            + (a.pc3 - b.pc3) * (a.pc3 - b.pc3)) <= {eps}),
core AS (SELECT a AS node FROM pairs GROUP BY a HAVING count(*) >= {min_samples}),
edges AS (SELECT x.a, x.b FROM pairs x JOIN core c1 ON x.a = c1.node JOIN core c2 ON x.b = c2.node
          WHERE x.a <> x.b),
reach(node, root) AS (
  SELECT node, node FROM core
  UNION
  SELECT e.b, r.root FROM reach r JOIN edges e ON r.node = e.a),
comp AS (SELECT node, min(root) AS root FROM reach GROUP BY node),
numbered AS (SELECT node, (dense_rank() OVER (ORDER BY root) - 1)::INTEGER AS cluster FROM comp),
border AS (
  SELECT x.a AS node, min(n.cluster) AS cluster FROM pairs x
  JOIN numbered n ON x.b = n.node
  WHERE x.a NOT IN (SELECT node FROM core) GROUP BY x.a)
SELECT p.user_id, coalesce(n.cluster, b.cluster, -1)::INTEGER AS cluster
FROM p LEFT JOIN numbered n ON p.user_id = n.node LEFT JOIN border b ON p.user_id = b.node
"""


DBSCAN_CLUSTERS_SQL = dbscan_sql()
