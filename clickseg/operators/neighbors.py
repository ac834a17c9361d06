"""Exact neighbour search for low-dimensional points in compact blocks of bounded size.

A distance predicate alone makes Spark run a nested-loop join, and a grid of fixed cells puts
all points of a dense region into one. Here points are sorted along a space-filling curve and cut
into blocks of equal size, so that every task compares the same number of points however unevenly
they lie:

1. Each point finds its k nearest in its own block, which bounds its k-distance.
2. Where the ball of that radius reaches into another block's bounding box, the point visits that
   block too and brings back the k nearest it meets there. Most points visit none or a few.

The boxes are all that the driver holds; blocks grow with the data beyond MAX_BLOCKS of them.

Identical points (one-visit users often coincide) are first collapsed into one weighted location, so
a pile of a million identical users costs one row, not a trillion pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickseg.session import ensure_checkpoint_dir

COORDS = ("pc1", "pc2", "pc3")
BLOCK_ROWS = 1024
MAX_BLOCKS = 1 << 16
# Distances computed at a time in one task.
_STRIP = 1 << 20


def collapse_points(pts: DataFrame, id_col: str = "user_id",
                    coords: Sequence[str] = COORDS) -> DataFrame:
    """One row per distinct location: its smallest id as `loc`, and weight `w`."""
    return (pts.groupBy(*coords)
            .agg(F.min(id_col).alias("loc"), F.count(F.lit(1)).alias("w")))


def curve_position(points: np.ndarray, low: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Place of each point on a Z-order curve: the bits of its coordinates' cells, interleaved."""
    dims = points.shape[1]
    bits = 62 // dims
    cells = np.clip((points - low) / span * 2.0 ** bits, 0, 2.0 ** bits - 1).astype(np.int64)
    out = np.zeros(len(points), np.int64)
    for bit in range(bits):
        for i in range(dims):
            out |= (cells[:, i] >> bit & 1) << (bit * dims + i)
    return out


def nearest(points: np.ndarray, others: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distances, ascending, from each point to its k nearest others, and their weights.

    The sum of squares runs over the coordinates in order, as in `functions.geometry.euclidean`, so both
    give the same last bit.
    """
    n = min(k, len(others))
    distance, weight = np.empty((len(points), n)), np.empty((len(points), n), np.int64)
    step = max(1, _STRIP // len(others))
    for begin in range(0, len(points), step):
        part = points[begin:begin + step]
        total = np.zeros((len(part), len(others)))
        for i in range(points.shape[1]):
            diff = part[:, i, None] - others[:, i]
            total += diff * diff
        near = np.argpartition(total, n - 1, axis=1)[:, :n]
        found = np.take_along_axis(total, near, 1)
        order = np.argsort(found, axis=1)
        distance[begin:begin + step] = np.sqrt(np.take_along_axis(found, order, 1))
        weight[begin:begin + step] = weights[np.take_along_axis(near, order, 1)]
    return distance, weight


def _reached(distance: np.ndarray, weight: np.ndarray, k: int) -> np.ndarray:
    """The distance at which the weights of each row add up to k; infinite if they do not."""
    enough = np.cumsum(weight, axis=1) >= k
    at = enough.argmax(axis=1)
    return np.where(enough.any(axis=1), distance[np.arange(len(at)), at], np.inf)


def _table(batch: pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    return np.column_stack([batch.column(c).to_numpy() for c in names])


def _blocks(locs: DataFrame, k: int, rows: int, low: np.ndarray, span: np.ndarray, coords: Sequence[str]) -> DataFrame:
    """(block, loc, w, coords, bound): every location with its block and its k-distance within it."""
    fields = ["loc", "w", *coords]
    schema = f"loc long, w long, {', '.join(f'{c} double' for c in coords)}"

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = curve_position(_table(batch, coords), low, span)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at)], names=[*fields, "place"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def block() -> pa.RecordBatch:
            part = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            at = _table(part, coords)
            bound = _reached(*nearest(at, at, part.column("w").to_numpy(), k), k)
            name = pa.array(np.full(part.num_rows, part.column("loc")[0].as_py()))  # no other block has its first location
            return pa.RecordBatch.from_arrays([name, *(part.column(c) for c in fields), pa.array(bound)], names=["block", *fields, "bound"])

        for batch in batches:
            start = 0
            while start < batch.num_rows:
                held.append(batch.slice(start, rows - size))
                size, start = size + held[-1].num_rows, start + held[-1].num_rows
                if size == rows:
                    yield block()
                    held, size = [], 0
        if held:
            yield block()

    return (locs.select("loc", F.col("w").cast("long").alias("w"), *[F.col(c).cast("double").alias(c) for c in coords])
            .mapInArrow(place, f"{schema}, place long")
            .repartitionByRange("place", "loc").sortWithinPartitions("place", "loc")
            .mapInArrow(cut, f"block long, {schema}, bound double"))


def _visits(blocks: DataFrame, boxes: np.ndarray, names: np.ndarray, coords: Sequence[str]) -> DataFrame:
    """(block, loc, coords, bound) for each block but its own whose bounding box lies within a location's bound."""
    dims = len(coords)
    low, high = boxes[:, :dims], boxes[:, dims:]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("block").to_numpy()
            edges = np.flatnonzero(np.r_[True, own[1:] != own[:-1], True]) if len(own) else []
            for begin, end in zip(edges[:-1], edges[1:]):
                part = batch.slice(begin, end - begin)
                at, bound = _table(part, coords), part.column("bound").to_numpy()
                gap = np.maximum(0, np.maximum(low - at.max(axis=0), at.min(axis=0) - high))
                # a hair more than the bound, for rounding must not hide a box at exactly that distance
                near = np.flatnonzero((np.sqrt((gap ** 2).sum(axis=1)) <= bound.max() * (1 + 1e-9)) & (names != own[begin]))
                for some in np.array_split(near, len(near) * len(at) // _STRIP + 1):
                    gap = np.maximum(0, np.maximum(low[some] - at[:, None], at[:, None] - high[some]))
                    row, box = np.nonzero(np.sqrt((gap ** 2).sum(axis=2)) <= bound[:, None] * (1 + 1e-9))
                    row = pa.array(row)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names[some[box]]), *(part.column(c).take(row) for c in ("loc", *coords, "bound"))],
                        names=["block", "loc", *coords, "bound"])

    return blocks.select("block", "loc", *coords, "bound").mapInArrow(
        route, f"block long, loc long, {', '.join(f'{c} double' for c in coords)}, bound double")


def _met(blocks: DataFrame, visits: DataFrame, k: int, coords: Sequence[str]) -> DataFrame:
    """(loc, d, w): the k nearest that each visitor meets in a block, as far as they lie within its bound."""
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, points, weights = None, [], []
        for batch in batches:  # a block's own rows come before its visitors
            name, w = batch.column("block").to_numpy(), batch.column("w").to_numpy()
            at, loc, bound = _table(batch, coords), batch.column("loc").to_numpy(), batch.column("bound").to_numpy()
            edges = np.flatnonzero(np.r_[True, name[1:] != name[:-1], True]) if len(name) else []
            for begin, end in zip(edges[:-1], edges[1:]):
                if name[begin] != current:
                    current, points, weights = name[begin], [], []
                visitors = begin + int(np.count_nonzero(w[begin:end]))
                points.append(at[begin:visitors])
                weights.append(w[begin:visitors])
                if visitors < end:
                    points, weights = [np.concatenate(points)], [np.concatenate(weights)]
                    distance, weight = nearest(at[visitors:end], points[0], weights[0], k)
                    row, place = np.nonzero(distance <= bound[visitors:end, None])
                    yield pa.RecordBatch.from_arrays([pa.array(loc[visitors + row]), pa.array(distance[row, place]), pa.array(weight[row, place])],
                                                     names=["loc", "d", "w"])

    rows = blocks.select("block", "loc", "w", *coords, "bound").unionByName(visits.withColumn("w", F.lit(0).cast("long")))
    return (rows.repartition("block").sortWithinPartitions("block", F.desc("w"))
            .mapInArrow(meet, "loc long, d double, w long"))


def k_distance(pts: DataFrame, k: int = 4, id_col: str = "user_id",
               coords: Sequence[str] = COORDS) -> DataFrame:
    """Exact distance from every point to its k-th nearest point, itself first.

    Returns (id, k_distance); NULL if there are fewer than k points.
    """
    ensure_checkpoint_dir(pts.sparkSession)
    locs = collapse_points(pts, id_col, coords).checkpoint(eager=True)
    box = locs.agg(F.sum("w").alias("n"), F.count(F.lit(1)).alias("locs"), *[F.min(c).alias(f"lo{i}") for i, c in enumerate(coords)],
                   *[F.max(c).alias(f"hi{i}") for i, c in enumerate(coords)]).first()
    if (box["n"] or 0) < k:
        return pts.select(id_col, F.lit(None).cast("double").alias("k_distance"))
    low = np.array([box[f"lo{i}"] for i in range(len(coords))], float)
    span = max(max(box[f"hi{i}"] for i in range(len(coords))) - low.min(), 1e-300)
    rows = max(BLOCK_ROWS, k, -(-box["locs"] // MAX_BLOCKS))
    blocks = _blocks(locs, k, rows, low, np.full(len(coords), span), coords).checkpoint(eager=True)
    boxes = np.array(blocks.groupBy("block").agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(coords)],
                                                 *[F.max(c).alias(f"hi{i}") for i, c in enumerate(coords)]).toPandas())
    visits = _visits(blocks, boxes[:, 1:].astype(float), boxes[:, 0].astype(np.int64), coords).checkpoint(eager=True)
    at_home = blocks.join(visits.select("loc").distinct(), "loc", "left_semi").select("block", "loc", *coords, "bound")
    by_distance = Window.partitionBy("loc").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    settled = (_met(blocks, visits.unionByName(at_home), k, coords).withColumn("reached", F.sum("w").over(by_distance))
               .where(F.col("reached") >= k).groupBy("loc").agg(F.min("d").alias("settled")))
    located = (blocks.join(settled, "loc", "left").select("loc", F.coalesce("settled", "bound").alias("k_distance"))
               .join(locs.select("loc", *coords), "loc"))
    return pts.select(id_col, *coords).join(located, list(coords)).select(id_col, "k_distance")


# Cross-check SQL (DuckDB): brute-force k-th nearest distance, the point itself first.
K_DISTANCE_SQL = """
SELECT user_id, k_distance FROM (
  SELECT a.user_id,
         sqrt((a.pc1 - b.pc1) * (a.pc1 - b.pc1) + (a.pc2 - b.pc2) * (a.pc2 - b.pc2)
              + (a.pc3 - b.pc3) * (a.pc3 - b.pc3)) AS k_distance,
         row_number() OVER (PARTITION BY a.user_id ORDER BY
           sqrt((a.pc1 - b.pc1) * (a.pc1 - b.pc1) + (a.pc2 - b.pc2) * (a.pc2 - b.pc2)
                + (a.pc3 - b.pc3) * (a.pc3 - b.pc3))) AS rn
  FROM user_points a, user_points b)
WHERE rn = 4
"""
